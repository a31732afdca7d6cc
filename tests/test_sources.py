"""Readers and writers: fixed-width parsing, daily CSV files, exports."""

import datetime as dt

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from stationkit.sources import daily as daily_src
from stationkit.sources import export
from stationkit.sources.fixed_width import (
    STATION_LAYOUT,
    Field,
    parse_fixed_width,
    parse_inventory,
    parse_stations,
    read_fixed_width,
    render_fixed_width,
)

FULL = "USZ00000001  31.0507  -97.9123 1234.5 SJ ABCDEFGHIJKLMNOPQRSTUVWXYZ1234 GSN HCN 00123"


def lines(spark, *texts):
    return spark.createDataFrame([(t,) for t in texts], "line string")


def test_station_fields_at_full_width(spark):
    row = parse_stations(lines(spark, FULL)).first()
    assert row.station_id == "USZ00000001"
    assert row.latitude == 31.0507 and row.longitude == -97.9123
    assert row.elevation == 1234.5  # six characters wide
    assert row.name == "ABCDEFGHIJKLMNOPQRSTUVWXYZ1234"  # thirty characters wide
    assert (row.gsn_flag, row.hcn_crn_flag, row.wmo_id) == ("GSN", "HCN", "00123")


def test_blank_and_short_fields_are_null_not_errors(spark):
    blank_wmo = FULL[:80] + "     "
    blank_elev = FULL[:31] + "      " + FULL[37:]
    cut_after_name = FULL[:71]
    rows = parse_stations(lines(spark, blank_wmo, blank_elev, cut_after_name, "")).collect()
    assert rows[0].wmo_id is None
    assert rows[1].elevation is None and rows[1].name == "ABCDEFGHIJKLMNOPQRSTUVWXYZ1234"
    assert rows[2].gsn_flag is None and rows[2].wmo_id is None and rows[2].name is not None
    assert all(v is None for v in rows[3])


def test_malformed_numbers_parse_as_null(spark):
    inv = parse_inventory(lines(spark, "USZ00000001  3x.0507  -97.9123 PRCP 19A0 2017")).first()
    assert inv.latitude is None and inv.first_year is None and inv.last_year == 2017
    assert inv.longitude == -97.9123


def test_repeated_lines_stay_repeated(spark):
    assert parse_stations(lines(spark, FULL, FULL)).count() == 2


def test_render_then_parse_round_trip(spark, scratch):
    table = parse_stations(lines(spark, FULL, FULL[:80] + "     ", FULL[:71]))
    path = f"{scratch}/stations.txt"
    render_fixed_width(table, STATION_LAYOUT).write.text(path)
    back = read_fixed_width(spark, path, STATION_LAYOUT)
    assert sorted(back.collect(), key=repr) == sorted(table.collect(), key=repr)


def test_layout_validation(spark):
    with pytest.raises(ValueError):
        parse_fixed_width(lines(spark, "x"), (Field("a", 0, 2),))
    with pytest.raises(ValueError):
        parse_fixed_width(lines(spark, "x"), (Field("a", 1, 2), Field("a", 3, 2)))


def daily_rows(spark):
    # Made-up readings for the test, including an impossible date.
    rows = [
        ("NZZ00000001", "20170203", "TMIN", 12.0, None, None, "S", "0700", "2017.csv.gz"),
        ("NZZ00000001", "20170230", "TMAX", 20.0, "T", None, "S", "700", "2017.csv.gz"),
        ("NZZ00000001", "20161231", "PRCP", None, None, "X", "S", None, "2017.csv.gz"),
        ("USZ00000001", "20100101", "PRCP", 5.0, None, None, "S", None, "2010.csv.gz"),
    ]
    return spark.createDataFrame(rows, daily_src.DAILY_SCHEMA)


def test_readings_parse_dates_and_keep_text(spark):
    got = {(r.date, r.year, r.observation_time) for r in daily_src.to_readings(daily_rows(spark)).collect()}
    assert (dt.date(2017, 2, 3), 2017, "0700") in got
    assert (None, None, "700") in got  # an impossible date is NULL, not an error
    assert (dt.date(2016, 12, 31), 2016, None) in got


def write_year_files(df, folder):
    for name in sorted(r[0] for r in df.select("file_name").distinct().collect()):
        (df.where(F.col("file_name") == name).drop("file_name").coalesce(1)
         .write.option("compression", "gzip").csv(f"{folder}/{name}"))


def test_csv_archive_round_trip_and_year_selection(spark, scratch):
    src = daily_rows(spark)
    write_year_files(src, scratch)
    back = daily_src.read_daily_csv(spark, scratch)
    assert sorted(back.collect(), key=repr) == sorted(src.collect(), key=repr)
    only_2010 = daily_src.read_daily_csv(spark, scratch, years=[2010])
    assert [r.file_name for r in only_2010.collect()] == ["2010.csv.gz"]
    none = daily_src.read_daily_csv(spark, scratch, years=[1999])
    assert none.count() == 0


def test_stored_readings_prune_to_file_years(spark, scratch):
    path = f"{scratch}/readings"
    daily_src.write_readings(daily_src.to_readings(daily_rows(spark)), path)
    picked = daily_src.read_readings(spark, path, years=[2010])
    assert picked.count() == 1
    plan = picked._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan and "file_year" in plan


def test_export_fails_when_folder_exists(spark, scratch):
    df = spark.range(3)
    export.write_csv(df, f"{scratch}/out")
    with pytest.raises(AnalysisException):
        export.write_csv(df, f"{scratch}/out")


def test_single_file_export_keeps_order_and_reads_back(spark, scratch):
    df = spark.createDataFrame([(i % 7, f"n{i}", None if i % 5 == 0 else i / 3) for i in range(200)],
                               "k int, name string, v double").repartition(8)
    path = f"{scratch}/sorted"
    export.write_csv(df, path, single_file=True, order_by=["k", "name"])
    files = export.rows_per_file(spark, path).collect()
    assert len(files) == 1 and files[0].n_rows == 200
    text = [r.value for r in spark.read.text(path).collect()]
    keys = [(int(t.split(",")[0]), t.split(",")[1]) for t in text]
    assert keys == sorted(keys)
    back = export.read_export(spark, path, "k int, name string, v double")
    assert sorted(back.collect(), key=repr) == sorted(df.collect(), key=repr)


def test_header_export(spark, scratch):
    path = f"{scratch}/with_header"
    export.write_csv(spark.createDataFrame([(1, "a")], "id int, label string"), path, header=True)
    assert spark.read.text(path).first().value == "id,label"
