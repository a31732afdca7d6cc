"""Structured Streaming jobs over a folder of arriving year files.

Each job reads the archive folder as a file stream and stops once every file
present has been processed (``availableNow``). Run it again after more files
arrive and it resumes from the checkpoint: no file is read twice and none is
skipped. A run takes all files that are new to it in one micro-batch, so they
are read in parallel, however many parts a year file has;
``files_per_trigger`` bounds a batch instead, oldest files first.

Aggregating jobs append what each micro-batch adds to its groups to a table,
under a folder per batch id. That table is the running state: a group's current
value combines its rows of all batches, see :func:`batch_rows`. So a batch costs
as much as its own files, however long the history, and no state has to fit in
memory. A batch replayed after a failure appends the same rows again, which
count once.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stationkit.operators.joins import bounded_broadcast
from stationkit.sources.daily import FILE_YEAR, daily_file_stream, file_year_of, many_open_folders, to_readings

BATCH = "batch_id"


def _run_available(query_builder, checkpoint: str) -> None:
    q = (query_builder.option("checkpointLocation", checkpoint)
         .trigger(availableNow=True)
         .start())
    q.awaitTermination()
    if q.exception() is not None:
        raise q.exception()


def run_batch_log(daily: DataFrame, changes: Callable[[DataFrame], DataFrame], table_path: str, checkpoint: str) -> None:
    """Run a stream of readings, logging the groups that ``changes`` makes of each batch.

    A batch is read with all columns of ``daily``, whatever ``changes`` uses.
    """
    def write_batch(batch: DataFrame, batch_id: int) -> None:
        changes(batch).write.mode("append").parquet(f"{table_path}/{BATCH}={batch_id}")

    _run_available(daily.writeStream.foreachBatch(write_batch), checkpoint)


def batch_rows(spark: SparkSession, table_path: str, keys: Sequence[str]) -> DataFrame:
    """What each batch added to each key, once even if the batch was replayed."""
    log = spark.read.parquet(table_path)
    values = [c for c in log.columns if c not in keys and c != BATCH]
    return log.groupBy(*keys, BATCH).agg(*[F.max(c).alias(c) for c in values])


# --- element counts ------------------------------------------------------------------------

def element_count_changes(daily: DataFrame) -> DataFrame:
    return daily.groupBy("element").agg(F.count(F.lit(1)).alias("n_obs"))


def run_element_counts(spark: SparkSession, source: str, table_path: str, checkpoint: str) -> None:
    run_batch_log(daily_file_stream(spark, source).select("element"), element_count_changes, table_path, checkpoint)


def element_counts(spark: SparkSession, table_path: str) -> DataFrame:
    return batch_rows(spark, table_path, ["element"]).groupBy("element").agg(F.sum("n_obs").alias("n_obs"))


# --- unpaired temperature days -------------------------------------------------------------

def unpaired_day_changes(daily: DataFrame, present: str = "TMIN", absent: str = "TMAX") -> DataFrame:
    """Per station-day, whether a ``present`` and an ``absent`` row have been seen.

    A later file's ``absent`` row flips a day that looked unpaired. Every
    station-day is kept, which is exact however late a reading arrives.
    """
    return (daily.where(F.col("element").isin(present, absent))
            .groupBy("station_id", "date")
            .agg(F.max(F.col("element") == present).alias("has_present"),
                 F.max(F.col("element") == absent).alias("has_absent")))


def run_unpaired_days(spark: SparkSession, source: str, table_path: str, checkpoint: str) -> None:
    daily = daily_file_stream(spark, source).select("station_id", "date", "element")
    run_batch_log(daily, unpaired_day_changes, table_path, checkpoint)


def unpaired_days(spark: SparkSession, table_path: str) -> DataFrame:
    # Having seen a row twice is having seen it, so replayed batches need no care here.
    state = (spark.read.parquet(table_path).groupBy("station_id", "date")
             .agg(F.max("has_present").alias("has_present"), F.max("has_absent").alias("has_absent")))
    return state.where(F.col("has_present") & ~F.col("has_absent")).select("station_id", "date")


# --- country-year precipitation ------------------------------------------------------------

def country_year_changes(daily: DataFrame, enriched: DataFrame, element: str = "PRCP") -> DataFrame:
    """Sum and count of values per year and country name and code.

    The readings are summed per station and year before they are joined to the
    static station table, so the join handles few rows and the readings are
    read once. The table is broadcast when its size is proven small; unknown
    stations form the NULL country group.
    """
    sites = (enriched.where(F.col("station_id").isNotNull())
             .select("station_id", "country_name", "country_code").distinct())
    values = (to_readings(daily).where(F.col("element") == element)
              .groupBy("station_id", "year")
              .agg(F.sum("element_value").alias("sum_value"), F.count("element_value").alias("n_values")))
    return (values.join(bounded_broadcast(sites), "station_id", "left")
            .groupBy("year", "country_name", "country_code")
            .agg(F.sum("sum_value").alias("sum_value"), F.sum("n_values").alias("n_values")))


def run_country_year_precipitation(spark: SparkSession, source: str, enriched: DataFrame,
                                   table_path: str, checkpoint: str) -> None:
    run_batch_log(daily_file_stream(spark, source), lambda daily: country_year_changes(daily, enriched), table_path, checkpoint)


def country_year_precipitation(spark: SparkSession, table_path: str) -> DataFrame:
    keys = ["year", "country_name", "country_code"]
    state = (batch_rows(spark, table_path, keys).groupBy(*keys)
             .agg(F.sum("sum_value").alias("sum_value"), F.sum("n_values").alias("n_values")))
    avg = F.col("sum_value") / F.when(F.col("n_values") > 0, F.col("n_values"))
    return state.select("year", "country_name", "country_code", avg.alias("avg_prcp"))


# --- exactly-once ingestion ----------------------------------------------------------------

def ingest_daily_files(spark: SparkSession, source: str, table_path: str, checkpoint: str,
                       files_per_trigger: int | None = None) -> None:
    """Append each arrived year file's readings to a Parquet table, exactly once.

    The file sink commits each micro-batch to its own log together with the
    checkpoint, so a stop at any point loses and repeats nothing; rows are
    partitioned by file year.
    """
    readings = to_readings(daily_file_stream(spark, source, files_per_trigger))
    out = readings.withColumn(FILE_YEAR, file_year_of("file_name"))
    builder = (out.writeStream.format("parquet").outputMode("append")
               .option("path", table_path).partitionBy(FILE_YEAR))
    with many_open_folders(spark):
        _run_available(builder, checkpoint)
