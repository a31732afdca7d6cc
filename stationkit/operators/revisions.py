"""Current readings when later files revise earlier ones.

A reading is keyed by station, date text and element. The archive re-sends
revised readings in later year files, so the current value of a key is
whatever its latest file says. :func:`latest_revisions` states that rule
as a pure function; it does not depend on the order files arrive in, and
applying it again to its own output changes nothing, so merging a file
twice is harmless. :func:`merge_into_table` adds arriving files to a stored
table, and :func:`read_current` applies the rule to it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stationkit.operators.joins import partitions_to_group
from stationkit.sources.daily import DAILY_COLUMNS, FILE_YEAR, file_year_of, many_open_folders
from stationkit.sources.export import path_exists

KEY = ["station_id", "date", "element"]
DATE_YEAR = "date_year"


def file_order() -> Column:
    """The year of a row's file, by which later files replace earlier ones.

    Fails the query for a file name without a year.
    """
    unknown = F.concat(F.lit("no year in file name: "), F.coalesce("file_name", F.lit("NULL")))
    return F.coalesce(file_year_of("file_name"), F.raise_error(unknown).cast("int"))


def latest_revisions(daily: DataFrame) -> DataFrame:
    """Rows of each key's latest file, exact repeats kept once.

    A file name that isn't ``<year>.csv.gz`` has no place in the order of
    files, so it fails the query instead of losing its rows.

    The readings are shuffled and sorted once, by key. Within a key the latest
    file's rows come first and exact repeats are neighbours, so a look at the
    first row and at the one before settles each row. A key is one station's
    element on one day, so a station with a third of all rows still spreads
    over many tasks.

    Values pass through unchanged: -0.0 and 0.0 compare as one value, and the
    row keeps the value as it was read.
    """
    rest = [c for c in DAILY_COLUMNS if c not in [*KEY, "file_name"]]  # within a file
    in_order = Window.partitionBy(*KEY).orderBy(F.desc("_fy"), *rest)
    repeated = F.lit(True)
    for c in rest:
        repeated = repeated & F.col(c).eqNullSafe(F.col(f"_before.{c}"))
    file_name = F.concat(F.lpad(F.col("_fy").cast("string"), 4, "0"), F.lit(".csv.gz"))
    return (daily.select(*KEY, *rest, file_order().alias("_fy"))
            .repartition(partitions_to_group(daily), *KEY)
            .withColumns({"_latest": F.first("_fy").over(in_order),
                          "_before": F.lag(F.struct(*rest)).over(in_order)})
            .where((F.col("_fy") == F.col("_latest")) & (F.col("_before").isNull() | ~repeated))
            .withColumn("file_name", file_name)
            .select(*DAILY_COLUMNS))


def read_current(spark: SparkSession, table_path: str) -> DataFrame:
    """The current readings of a table that :func:`merge_into_table` keeps, in the daily column layout.

    All rows of a key share the year in their date, so a filter on
    ``date_year`` added to a read of the table's folder finds whole keys.
    """
    return latest_revisions(spark.read.parquet(table_path))


def merge_into_table(spark: SparkSession, table_path: str, incoming: DataFrame) -> None:
    """Merge newly arrived daily rows, of one file or many, into the table at ``table_path``.

    Only rows that the table doesn't hold yet are appended, each below the
    years of its date and of its file; which of them are current is settled
    when the table is read. So a merge compares the new rows with earlier
    rows of the same files and touches nothing else, merging a file again
    adds nothing, files may come in any order, and two merges at once don't
    lose rows.
    """
    new = (incoming.select(*DAILY_COLUMNS)
           .withColumns({DATE_YEAR: F.substring("date", 1, 4), FILE_YEAR: file_order()}))
    if path_exists(spark, table_path):
        years = [r[0] for r in new.select(FILE_YEAR).distinct().collect()]  # one for each arriving file
        held = spark.read.parquet(table_path).where(F.col(FILE_YEAR).isin(years)).select(*DAILY_COLUMNS)
        same = [new[c].eqNullSafe(held[c]) for c in DAILY_COLUMNS]
        new = new.join(held, same, "left_anti")
    with many_open_folders(spark):
        new.write.mode("append").partitionBy(DATE_YEAR, FILE_YEAR).parquet(table_path)
