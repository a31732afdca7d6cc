"""Later files replace earlier readings of a key, whatever the merge order."""

from pyspark.sql import functions as F

from stationkit.operators.revisions import latest_revisions, merge_into_table, read_current
from stationkit.sources.daily import DAILY_SCHEMA

SCHEMA = DAILY_SCHEMA


def rows(spark):
    r = [
        ("A", "20000101", "PRCP", 1.0, None, None, "S", None, "2000.csv.gz"),
        ("A", "20000101", "PRCP", 1.0, None, None, "S", None, "2000.csv.gz"),   # exact repeat
        ("A", "20000101", "PRCP", 3.0, None, None, "S", None, "2002.csv.gz"),   # revision
        ("A", "20000101", "PRCP", 4.0, None, None, "S", None, "2002.csv.gz"),   # second row, same file
        ("A", "20000102", "PRCP", 5.0, None, None, "S", None, "2000.csv.gz"),
        ("B", "20010230", "TMAX", 6.0, None, None, "S", None, "2001.csv.gz"),   # impossible date
        ("B", "20010230", "TMAX", 6.0, None, None, "S", None, "2001.csv.gz"),
    ]
    return spark.createDataFrame(r, SCHEMA)


EXPECTED = [("A", "20000101", 3.0, "2002.csv.gz"), ("A", "20000101", 4.0, "2002.csv.gz"),
            ("A", "20000102", 5.0, "2000.csv.gz"), ("B", "20010230", 6.0, "2001.csv.gz")]


def pick(df):
    return sorted((r.station_id, r.date, r.element_value, r.file_name) for r in df.collect())


def test_latest_file_wins_and_repeats_collapse(spark):
    assert pick(latest_revisions(rows(spark))) == EXPECTED


def test_idempotent(spark):
    once = latest_revisions(rows(spark))
    assert pick(latest_revisions(once.unionByName(rows(spark)))) == EXPECTED


def test_incremental_merge_in_any_order_equals_batch(spark, scratch):
    df = rows(spark)
    names = ["2002.csv.gz", "2000.csv.gz", "2001.csv.gz", "2002.csv.gz"]  # out of order, one twice
    table = f"{scratch}/current"
    for name in names:
        merge_into_table(spark, table, df.where(F.col("file_name") == name))
    assert pick(read_current(spark, table)) == EXPECTED
    held = spark.read.parquet(table).count()
    merge_into_table(spark, table, df)
    assert spark.read.parquet(table).count() == held == df.count()
    whole = f"{scratch}/whole"
    merge_into_table(spark, whole, df)
    assert pick(read_current(spark, whole)) == EXPECTED


def test_values_pass_through_with_their_sign(spark):
    import math
    df = spark.createDataFrame(
        [("A", "20000101", "PRCP", -0.0, None, None, "S", None, "2000.csv.gz")] * 2, SCHEMA)
    out = latest_revisions(df).collect()
    assert len(out) == 1 and math.copysign(1.0, out[0].element_value) == -1.0
