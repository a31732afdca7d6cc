"""Distribution statistics, trimming, histograms and map tables."""

import pytest

from stationkit.operators import climate, stats


def values(spark, xs, col="avg_prcp"):
    return spark.createDataFrame([(None if x is None else float(x),) for x in xs], f"{col} double")


def test_quartiles_interpolate(spark):
    row = stats.distribution_summary(values(spark, [1, 2, 4, 10, None]), "avg_prcp").first()
    assert (row.min, row.q1, row.median, row.q3, row.max) == (1, 1.75, 3, 5.5, 10)
    assert row.mean == pytest.approx(4.25)


def test_fence_with_k(spark):
    df = values(spark, [1, 2, 4, 10])
    assert stats.outlier_fence(df, "avg_prcp", 1.0).first().upper == pytest.approx(9.25)
    assert stats.outlier_fence(df, "avg_prcp", 1.5).first().upper == pytest.approx(11.125)


def test_trim_is_strict_and_drops_nulls(spark):
    df = values(spark, [-1, 0, 5, 77, None])
    assert [r.avg_prcp for r in stats.trim_outliers(df, "avg_prcp", 0.0, 77.0).collect()] == [5]


def test_trim_with_computed_fence(spark):
    df = values(spark, [1, 2, 4, 10])
    assert sorted(r.avg_prcp for r in stats.trim_outliers(df, "avg_prcp").collect()) == [1, 2, 4]


def test_histogram_bins(spark):
    out = stats.histogram(values(spark, [0, 10]), "avg_prcp", 5).collect()
    assert [(r.bin, r.lower, r.upper, r.n) for r in sorted(out)] == [(1, 0, 2, 1), (5, 8, 10, 1)]
    const = stats.histogram(values(spark, [3, 3, 3]), "avg_prcp", 5).collect()
    assert [(r.bin, r.lower, r.upper, r.n, r.mean) for r in const] == [(1, 3, 3, 3, 3)]
    counts = stats.histogram(values(spark, [i * 0.37 for i in range(100)]), "avg_prcp", 15).collect()
    assert sum(r.n for r in counts) == 100


def test_describe_is_typed(spark):
    row = stats.describe_column(values(spark, [1, 2, 3]), "avg_prcp").first()
    assert (row.n, row.mean, row.stddev, row.min, row.max) == (3, 2.0, 1.0, 1.0, 3.0)
    single = stats.describe_column(values(spark, [1]), "avg_prcp").first()
    assert single.stddev is None


def test_pooled_and_per_element_yearly_means(spark):
    temps = spark.createDataFrame([(2000, "TMIN", 100.0), (2000, "TMAX", 200.0)],
                                  "year int, element string, element_value double")
    assert climate.yearly_mean_temperature(temps).first().avg_value == 150
    assert climate.yearly_mean_temperature(temps, by_element=True).count() == 2


def test_totals_and_means_skip_nulls(spark):
    readings = spark.createDataFrame(
        [("AAZ1", 2000, "PRCP", 10.0), ("AAZ1", 2000, "PRCP", 20.0), ("AAZ1", 2000, "PRCP", None),
         ("QQZ9", 2000, "PRCP", None)],
        "station_id string, year int, element string, element_value double")
    enriched = spark.createDataFrame([("AAZ1", "Aland", "AA")],
                                     "station_id string, country_name string, country_code string")
    totals = {r.country_code: r.cumu_rain for r in
              climate.total_precipitation_by_country(readings, enriched).collect()}
    assert totals == {"AA": 30.0, None: None}
    means = {r.country_code: r.avg_prcp for r in
             climate.precipitation_by_country_year(readings, enriched).collect()}
    assert means == {"AA": 15.0, None: None}


def test_map_values_number_regions_by_name(spark):
    regions = spark.createDataFrame([("BB", "Alpha"), ("AA", "Beta"), ("R0", "Alpha")],
                                    "fips string, name string")
    vals = spark.createDataFrame([("AA", 1.0), ("BB", 2.0), ("CC", 3.0)], "country_code string, v double")
    out = sorted(tuple(r) for r in stats.map_values(vals, regions, "v").collect())
    assert out == [("AA", "Beta", 2, 1.0), ("BB", "Alpha", 0, 2.0)]
    top = stats.top_rows(stats.map_values(vals, regions, "v"), 1).collect()
    assert [r.country_code for r in top] == ["BB"]


def test_large_station_table_path_gives_the_same_answer(spark, data_root):
    from stationkit.sources.tables import Archive
    from tests.helpers import assert_close_rows

    a = Archive(spark, f"{data_root}/odd")
    for fn in (climate.precipitation_by_country_year, climate.total_precipitation_by_country):
        small = fn(a.readings, a.enriched).collect()
        large = fn(a.readings, a.enriched, max_broadcast_rows=0)
        assert "BroadcastHashJoin" not in large._jdf.queryExecution().executedPlan().toString()
        assert_close_rows(large.collect(), small)
