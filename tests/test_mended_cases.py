"""Hand-made rows for cases in which rows were once lost, doubled or misread."""

import pytest
from pyspark.sql import functions as F

from stationkit.functions.columns import parse_day
from stationkit.operators import climate, geo, quality, revisions
from stationkit.sources.export import rows_per_file, write_csv
from stationkit.sources.fixed_width import Field, parse_fixed_width

DAILY = ("station_id string, date string, element string, element_value double, measurement_flag string, "
         "quality_flag string, source_flag string, observation_time string, file_name string")


def reading(station="A", date="20000101", element="PRCP", value=1.0, file="2000.csv.gz"):
    return (station, date, element, value, None, None, "S", None, file)


def test_a_file_name_without_a_year_fails_instead_of_losing_rows(spark):
    daily = spark.createDataFrame([reading(file="2000_update.csv.gz")], DAILY)
    with pytest.raises(Exception, match="no year in file name"):
        revisions.latest_revisions(daily).collect()


def test_a_repeated_station_line_counts_its_readings_once(spark):
    readings = spark.createDataFrame([reading(value=20.0), reading(value=30.0)], DAILY).withColumn("year", F.lit(2000))
    sites = spark.createDataFrame([("A", "Land", "LA")] * 2, "station_id string, country_name string, country_code string")
    assert [tuple(r) for r in climate.total_precipitation_by_country(readings, sites).collect()] == [("Land", "LA", 50.0)]


def test_a_single_export_file_is_in_order_and_empty_files_are_listed(spark, scratch):
    write_csv(spark.range(500).repartition(7), f"{scratch}/one", single_file=True, order_by=[F.desc("id")])
    assert [int(r[0]) for r in spark.read.text(f"{scratch}/one").collect()] == list(range(499, -1, -1))
    write_csv(spark.range(4).repartition(1).where("id > 9").union(spark.range(3).coalesce(1)), f"{scratch}/two")
    assert sorted(r.n_rows for r in rows_per_file(spark, f"{scratch}/two").collect())[-1] == 3


def test_station_pairs_of_a_large_country_spread_over_tasks(spark):
    stations = spark.range(400).select(F.concat(F.lit("NZ"), "id").alias("station_id"), (F.col("id") / 10).alias("latitude"),
                                       F.lit(0.0).alias("longitude"), F.lit("x").alias("name"))
    pairs = geo.station_pair_distances(stations, block_rows=50)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        assert pairs.rdd.getNumPartitions() >= 64 and pairs.count() == 400 * 399 // 2
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def test_only_decimal_numbers_and_real_years_parse(spark):
    lines = spark.createDataFrame([(x,) for x in ("1.5", "-2", "1.5D", "NaN", "0x1p3", ".5", "")], "line string")
    values = [r[0] for r in parse_fixed_width(lines, (Field("v", 1, 8, "double"),)).collect()]
    assert values == [1.5, -2.0, None, None, None, 0.5, None]
    assert spark.range(1).select(parse_day(F.lit("00000101"))).first()[0] is None


def test_values_outside_their_range(spark):
    rows = [reading(value=-9999.0), reading(value=20000.0), reading(value=20001.0), reading(element="TMAX", value=float("nan")),
            reading(element="TMAX", value=None), reading(element="AWND", value=-5.0), reading("B", element="TMIN", value=-901.0)]
    found = quality.element_value_ranges(spark.createDataFrame(rows, DAILY)).collect()
    assert sorted(map(tuple, found)) == [("A", "2000.csv.gz", "PRCP", 1, 1), ("B", "2000.csv.gz", "TMIN", 1, 0)]


def test_unknown_elevations(spark):
    rows = [("A", "LA", "Land", -999.9), ("A", "LA", "Land", None), ("B", "LA", "Land", 0.0), ("C", "XX", None, None),
            ("D", "OK", "Fine", -3.0), (None, "OK", "Fine", None)]
    stations = spark.createDataFrame(rows, "station_id string, country_code string, country_name string, elevation double")
    assert sorted(map(tuple, quality.station_elevation_check(stations).collect())) == [("LA", "Land", 2, 1, 1), ("XX", None, 1, 0, 1)]


def test_station_year_coverage_without_copied_rows(spark):
    days = [("A", d, e) for d in ("20000101", "20000101", "20001231", "20000305") for e in ("TMAX", "TMIN")]
    readings = (spark.createDataFrame(days, "station_id string, date string, element string")
                .withColumn("date", parse_day("date")).withColumn("year", F.year("date")))
    found = quality.station_year_coverage(readings)
    assert "Expand" not in found._jdf.queryExecution().executedPlan().toString()
    assert [tuple(r) for r in found.collect()] == [("A", 2000, 3, 2, 8)]


def test_days_are_parsed_without_a_pattern_and_strictly(spark):
    texts = ["20160229", "20170230", "2017015 ", " 2017010", "+2017010", "2017-1-1", "201701011", "2017101", "", None]  # made up
    days = spark.createDataFrame([(t,) for t in texts], "day string").select("day", parse_day("day").alias("date"))
    assert "gettimestamp" not in days._jdf.queryExecution().optimizedPlan().toString()
    assert [r.day for r in days.collect() if r.date is not None] == ["20160229"]
