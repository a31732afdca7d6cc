"""Streaming jobs over arriving year files, stopped and restarted."""

import os

import pytest
from pyspark.sql import functions as F

from stationkit.operators import quality
from stationkit.sources.daily import DAILY_SCHEMA, read_readings, to_readings
from stationkit.streaming import jobs as streams

SCHEMA = DAILY_SCHEMA

# Made-up readings: a late TMAX in 2002 pairs a day that 2001 left unpaired.
ROWS = [
    ("NZZ1", "20000101", "TMIN", 1.0, None, None, "S", "0700", "2000.csv.gz"),
    ("NZZ1", "20000102", "TMIN", 2.0, None, None, "S", None, "2000.csv.gz"),
    ("NZZ1", "20000102", "TMAX", 3.0, None, None, "S", None, "2000.csv.gz"),
    ("NZZ1", "20000102", "PRCP", 4.0, None, None, "S", None, "2000.csv.gz"),
    ("NZZ1", "20010105", "TMIN", 5.0, None, None, "S", None, "2001.csv.gz"),
    ("QQZ9", "20010105", "PRCP", 7.0, None, None, "S", None, "2001.csv.gz"),
    ("NZZ1", "20010105", "PRCP", None, None, None, "S", None, "2001.csv.gz"),
    ("NZZ1", "20010105", "TMAX", 6.0, None, None, "S", None, "2002.csv.gz"),
    ("NZZ1", "20000101", "PRCP", 8.0, None, None, "S", None, "2002.csv.gz"),
]


def arrive(df, folder, names):
    for name in names:
        (df.where(F.col("file_name") == name).drop("file_name").coalesce(1)
         .write.option("compression", "gzip").csv(f"{folder}/{name}"))


def run_twice(spark, scratch, run):
    df = spark.createDataFrame(ROWS, SCHEMA)
    source = f"{scratch}/arrivals"
    arrive(df, source, ["2000.csv.gz"])
    run(source)
    run(source)  # nothing new: a no-op
    arrive(df, source, ["2001.csv.gz", "2002.csv.gz"])
    run(source)
    return df


def test_element_counts(spark, scratch):
    table, cp = f"{scratch}/log", f"{scratch}/cp"
    df = run_twice(spark, scratch, lambda s: streams.run_element_counts(spark, s, table, cp))
    got = {r.element: r.n_obs for r in streams.element_counts(spark, table).collect()}
    want = {r.element: r["count"] for r in df.groupBy("element").count().collect()}
    assert got == want


def test_unpaired_days_retract_when_late_rows_arrive(spark, scratch):
    table, cp = f"{scratch}/log", f"{scratch}/cp"
    df = run_twice(spark, scratch, lambda s: streams.run_unpaired_days(spark, s, table, cp))
    got = sorted(tuple(r) for r in streams.unpaired_days(spark, table).collect())
    assert got == sorted(tuple(r) for r in quality.unpaired_observations(df).collect())
    assert got == [("NZZ1", "20000101")]


def test_country_year_precipitation(spark, scratch):
    table, cp = f"{scratch}/log", f"{scratch}/cp"
    enriched = spark.createDataFrame([("NZZ1", "New Zealand", "NZ")],
                                     "station_id string, country_name string, country_code string")
    run_twice(spark, scratch, lambda s: streams.run_country_year_precipitation(spark, s, enriched, table, cp))
    got = sorted((tuple(r) for r in streams.country_year_precipitation(spark, table).collect()), key=repr)
    assert got == sorted([(2000, "New Zealand", "NZ", 6.0), (2001, None, None, 7.0),
                          (2001, "New Zealand", "NZ", None)], key=repr)


def test_ingest_each_file_exactly_once(spark, scratch):
    table, cp = f"{scratch}/readings", f"{scratch}/cp"
    df = run_twice(spark, scratch, lambda s: streams.ingest_daily_files(spark, s, table, cp))
    got = sorted((tuple(r) for r in read_readings(spark, table).collect()), key=repr)
    assert got == sorted((tuple(r) for r in to_readings(df).collect()), key=repr)


def parted_year(spark, scratch):
    """A made-up year file that is a folder of four parts."""
    df = spark.createDataFrame([(f"NZZ{i}", "20000101", "PRCP", 1.0, None, None, "S", None) for i in range(40)],
                               "station_id string, date string, element string, element_value double, measurement_flag string, "
                               "quality_flag string, source_flag string, observation_time string")
    df.repartition(4).write.option("compression", "gzip").csv(f"{scratch}/arrivals/2000.csv.gz")
    return f"{scratch}/arrivals"


def test_country_years_take_a_year_of_many_parts_in_one_batch(spark, scratch):
    table = f"{scratch}/log"
    enriched = spark.createDataFrame([("NZZ1", "New Zealand", "NZ")], "station_id string, country_name string, country_code string")
    streams.run_country_year_precipitation(spark, parted_year(spark, scratch), enriched, table, f"{scratch}/cp")
    assert os.listdir(table) == ["batch_id=0"]
    assert {r.country_code: r.avg_prcp for r in streams.country_year_precipitation(spark, table).collect()} == {"NZ": 1.0, None: 1.0}


def test_ingest_takes_a_year_of_many_parts_in_one_batch(spark, scratch):
    table = f"{scratch}/readings"
    streams.ingest_daily_files(spark, parted_year(spark, scratch), table, f"{scratch}/cp")
    assert [f for f in os.listdir(f"{table}/_spark_metadata") if not f.startswith(".")] == ["0"]
    assert read_readings(spark, table).count() == 40


def test_element_counts_count_a_replayed_batch_once(spark, scratch):
    table = f"{scratch}/log"
    streams.run_element_counts(spark, parted_year(spark, scratch), table, f"{scratch}/cp")
    assert os.listdir(table) == ["batch_id=0"]
    spark.read.parquet(f"{table}/batch_id=0").write.mode("append").parquet(f"{table}/batch_id=0")
    assert [tuple(r) for r in streams.element_counts(spark, table).collect()] == [("PRCP", 40)]


@pytest.mark.parametrize("run", [streams.run_unpaired_days, streams.run_element_counts])
def test_history_is_kept_in_the_table_alone(spark, scratch, run):
    run(spark, parted_year(spark, scratch), f"{scratch}/log", f"{scratch}/cp")
    assert os.listdir(f"{scratch}/log") == ["batch_id=0"]
    assert not os.path.exists(f"{scratch}/cp/state")


def test_batches_are_read_with_the_columns_they_need(spark, scratch, monkeypatch):
    read = []
    monkeypatch.setattr(streams, "run_batch_log", lambda daily, *_: read.append(daily.columns))
    source = parted_year(spark, scratch)
    streams.run_element_counts(spark, source, f"{scratch}/log", f"{scratch}/cp")
    streams.run_unpaired_days(spark, source, f"{scratch}/log", f"{scratch}/cp")
    assert read == [["element"], ["station_id", "date", "element"]]
