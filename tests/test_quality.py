"""Quality checks and profiles over hand-made readings."""

from stationkit.operators import quality
from stationkit.sources.daily import DAILY_SCHEMA

SCHEMA = DAILY_SCHEMA


def readings(spark, rows):
    full = [(s, d, e, v, None, None, "S", None, f) for s, d, e, v, f in rows]
    return spark.createDataFrame(full, SCHEMA)


def stations(spark, ids_flags):
    return spark.createDataFrame(
        [(i, 0.0, 0.0, 0.0, None, "x", g, h, None) for i, g, h in ids_flags],
        "station_id string, latitude double, longitude double, elevation double, state_code string, "
        "name string, gsn_flag string, hcn_crn_flag string, wmo_id string")


def test_unpaired_days(spark):
    df = readings(spark, [
        ("A", "20000101", "TMIN", 1.0, "2000.csv.gz"),                      # TMIN only
        ("A", "20000102", "TMAX", 1.0, "2000.csv.gz"),                      # TMAX only
        ("A", "20000103", "TMIN", 1.0, "2000.csv.gz"),
        ("A", "20000103", "TMAX", 1.0, "2000.csv.gz"),                      # both
        ("A", "20000104", "TMIN", 1.0, "2000.csv.gz"),
        ("A", "20000104", "TMIN", None, "2001.csv.gz"),                     # TMIN twice
        ("A", "20000105", "TMIN", 1.0, "2000.csv.gz"),
        ("A", "20000105", "TMAX", None, "2003.csv.gz"),                     # late TMAX, NULL value
    ])
    got = sorted(tuple(r) for r in quality.unpaired_observations(df).collect())
    assert got == [("A", "20000101"), ("A", "20000104")]


def test_network_stations_count_days_not_one_day(spark):
    df = readings(spark, [("G", f"2000010{d}", "TMIN", 1.0, "2000.csv.gz") for d in (3, 1, 2)]
                  + [("N", "20000101", "TMIN", 1.0, "2000.csv.gz")])
    st = stations(spark, [("G", "GSN", None), ("N", None, None)])
    out = quality.unpaired_network_stations(quality.unpaired_observations(df), st).collect()
    assert [(r.station_id, r.first_date, r.n_days) for r in out] == [("G", "20000101", 3)]
    totals = {(r.flag_column, r.flag): (r.n_stations, r.n_days)
              for r in quality.unpaired_counts_by_network(
                  quality.unpaired_network_stations(quality.unpaired_observations(df), st)).collect()}
    assert totals == {("gsn_flag", "GSN"): (1, 3), ("hcn_crn_flag", None): (1, 3)}


def test_orphans_and_coverage_agree(spark):
    st = stations(spark, [("A", None, None)])
    valid = [("A", "20000101", "PRCP", 1.0, "2000.csv.gz")] * 600
    df = readings(spark, valid + [("a", "20000101", "PRCP", 1.0, "2000.csv.gz")])
    assert [r.station_id for r in quality.orphan_observations(df, st).collect()] == ["a"]
    check = quality.station_coverage_check(df, st).first()
    assert (check.n_unknown, check.is_subset) == (1, False)
    clean = quality.station_coverage_check(readings(spark, valid), st).first()
    assert (clean.n_unknown, clean.is_subset) == (0, True)


def test_validation_counts_each_problem(spark):
    st = stations(spark, [("A", None, None)])
    df = readings(spark, [
        ("A", "20000101", "PRCP", 1.0, "2000.csv.gz"),
        ("B", "20000230", "PRCP", None, "2000.csv.gz"),     # all three problems
        ("A", "20000101", "PRCP", -9999.0, "2001.csv.gz"),  # the marker is not a problem
    ])
    got = {r.file_name: tuple(r)[1:] for r in quality.daily_validation(df, st).collect()}
    assert got == {"2000.csv.gz": (2, 1, 1, 1, 1), "2001.csv.gz": (1, 0, 0, 0, 1)}


def test_observation_counts_by_file_year_show_zero(spark):
    df = readings(spark, [("A", "20090101", "PRCP", 1.0, "2010.csv.gz")] * 3)
    got = {r.year: r.n_obs for r in quality.observation_count_by_file_year(df, [2010, 2017]).collect()}
    assert got == {2010: 3, 2017: 0}


def test_sample_is_ordered_top_rows(spark):
    rows = [("B", "20000101", "PRCP", 1.0, "2000.csv.gz"), ("A", "20000102", "PRCP", None, "2000.csv.gz"),
            ("A", "20000102", "PRCP", 2.0, "2000.csv.gz"), ("A", "20000101", "TMAX", 1.0, "2000.csv.gz")]
    out = quality.daily_sample(readings(spark, rows), 3).collect()
    assert [(r.station_id, r.date, r.element_value) for r in out] == [
        ("A", "20000101", 1.0), ("A", "20000102", None), ("A", "20000102", 2.0)]
    plan = quality.daily_sample(readings(spark, rows), 3)._jdf.queryExecution().executedPlan().toString()
    assert "TakeOrderedAndProject" in plan


def test_inventory_mismatch(spark):
    inv = spark.createDataFrame([("A", "PRCP"), ("A", "TMAX"), ("A", None)],
                                "station_id string, element string")
    df = readings(spark, [("A", "20000101", "PRCP", 1.0, "2000.csv.gz"),
                          ("A", "20000101", "SNOW", 1.0, "2000.csv.gz"),
                          ("A", "20000102", "SNOW", None, "2000.csv.gz")])
    got = sorted(tuple(r) for r in quality.inventory_mismatch(inv, df).collect())
    assert got == [("A", "SNOW", "readings_only", 2), ("A", "TMAX", "inventory_only", 0)]


def test_flagged_share(spark):
    rows = [("A", "20000101", "PRCP", 1.0, None, "X", "S", None, "2000.csv.gz"),
            ("A", "20000102", "PRCP", 1.0, None, None, "S", None, "2000.csv.gz")]
    out = quality.flagged_reading_share(spark.createDataFrame(rows, SCHEMA)).first()
    assert (out.n_obs, out.n_flagged, out.flagged_share) == (2, 1, 0.5)


def test_duplicate_station_ids(spark):
    st = spark.createDataFrame(
        [("A", 1.0, 2.0), ("A", 1.0, 2.0), ("A", 3.0, 2.0), ("B", 0.0, 0.0), (None, 0.0, 0.0), (None, 1.0, 1.0)],
        "station_id string, latitude double, longitude double")
    got = [tuple(r) for r in quality.duplicate_station_ids(st).collect()]
    assert got == [("A", 3, 2)]


def test_gap_years_and_late_share(spark):
    import datetime as dt
    rows = [("A", dt.date(y, 1, 1), y, "PRCP", 1.0, None, None, "S", None, f"{fy}.csv.gz")
            for y, fy in ((1990, 1990), (1993, 1993), (1993, 1995), (1991, 1991))]
    df = spark.createDataFrame(rows, "station_id string, date date, year int, element string, "
                               "element_value double, measurement_flag string, quality_flag string, "
                               "source_flag string, observation_time string, file_name string")
    assert [tuple(r) for r in quality.station_gap_years(df).collect()] == [("A", 1992)]
    late = {r.file_name: (r.n_obs, r.n_late) for r in quality.late_reading_share(df).collect()}
    assert late == {"1990.csv.gz": (1, 0), "1991.csv.gz": (1, 0), "1993.csv.gz": (1, 0),
                    "1995.csv.gz": (1, 1)}
