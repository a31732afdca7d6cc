"""Daily readings: the raw yearly CSV archive and the stored readings table.

The archive keeps one headerless, gzip-compressed CSV file per year,
``<year>.csv.gz``. A gzip file cannot be split, so the parallelism of a raw
scan is the number of year files; :func:`write_readings` turns the archive
into a Parquet table partitioned by file year, which later reads prune to
the years they ask for and split into many tasks.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from contextlib import contextmanager

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stationkit.functions.columns import parse_day

# Columns of a raw daily CSV file, in file order. Every field is nullable and
# read as text except the value, so codes and times keep leading zeros.
DAILY_CSV_SCHEMA = T.StructType([
    T.StructField("station_id", T.StringType(), True),
    T.StructField("date", T.StringType(), True),
    T.StructField("element", T.StringType(), True),
    T.StructField("element_value", T.DoubleType(), True),
    T.StructField("measurement_flag", T.StringType(), True),
    T.StructField("quality_flag", T.StringType(), True),
    T.StructField("source_flag", T.StringType(), True),
    T.StructField("observation_time", T.StringType(), True),
])

# The stored daily table: the CSV columns plus the year file each row came from.
DAILY_SCHEMA = T.StructType(DAILY_CSV_SCHEMA.fields + [T.StructField("file_name", T.StringType(), True)])

DAILY_COLUMNS = [f.name for f in DAILY_SCHEMA.fields]

READING_COLUMNS = [
    "station_id", "date", "year", "element", "element_value", "measurement_flag",
    "quality_flag", "source_flag", "observation_time", "file_name",
]

FILE_YEAR = "file_year"

# Spark's setting for how many folders a writing task may have open at once, and our bound.
OPEN_FOLDERS_CONF = "spark.sql.maxConcurrentOutputFileWriters"
MAX_OPEN_FOLDERS = 300


def year_file_name(year: int) -> str:
    """The archive's name for one year's file."""
    return f"{int(year):04d}.csv.gz"


def file_year_of(file_name: str | Column) -> Column:
    """The year a ``<year>.csv.gz`` file name stands for, as an integer."""
    c = F.col(file_name) if isinstance(file_name, str) else file_name
    return F.regexp_extract(c, r"^([0-9]{4})\.csv\.gz$", 1).try_cast("int")


def _file_name_from_path(path: Column) -> Column:
    # A year file may be a single file (2010.csv.gz) or a folder of part files
    # named like one (2010.csv.gz/part-0000.csv.gz); either way the year file
    # name is the path component that looks like one. This runs for every row,
    # and a pattern searched in the whole path took longer than reading the row.
    last = F.substring_index(path, "/", -1)
    folder = F.substring_index(F.substring_index(path, "/", -2), "/", 1)
    year_file, length = r"[0-9]{4}\.csv\.gz$", F.lit(len("2010.csv.gz"))
    return (F.when(folder.rlike(year_file), F.right(folder, length))
            .when(last.rlike(year_file), F.right(last, length)).otherwise(last))


def _years_list(years: Iterable[int] | None) -> list[int] | None:
    if years is None:
        return None
    out = sorted({int(y) for y in years})
    if not out:
        raise ValueError("years must name at least one year")
    return out


def read_daily_csv(spark: SparkSession, path: str,
                   years: Iterable[int] | None = None) -> DataFrame:
    """Scan the raw archive folder ``path`` with the declared schema.

    ``file_name`` is the year file each row came from. With ``years`` only
    those year files are listed and opened (a brace glob of their names);
    a year with no file simply adds no rows. Never infers a schema.
    """
    reader = (spark.read.schema(DAILY_CSV_SCHEMA)
              .option("header", False)
              .option("recursiveFileLookup", True))
    wanted = _years_list(years)
    target = path
    if wanted is not None:
        names = ",".join(year_file_name(y) for y in wanted)
        target = f"{path.rstrip('/')}/{{{names}}}"
    try:
        df = reader.csv(target)
    except AnalysisException as err:
        if wanted is None or "PATH_NOT_FOUND" not in str(err):
            raise
        df = spark.createDataFrame([], DAILY_CSV_SCHEMA)
        return df.withColumn("file_name", F.lit(None).cast("string"))
    return df.withColumn("file_name", _file_name_from_path(F.col("_metadata.file_path")))


def daily_file_stream(spark: SparkSession, path: str, files_per_trigger: int | None = None) -> DataFrame:
    """The raw archive folder as a stream of arriving year files.

    A micro-batch takes all files that have arrived, or the oldest
    ``files_per_trigger``. The parts of a year file that is a folder count as
    files. Every file is read exactly once per checkpoint.
    """
    if files_per_trigger is not None and files_per_trigger < 1:
        raise ValueError("files_per_trigger must be at least 1")
    reader = (spark.readStream.schema(DAILY_CSV_SCHEMA)
              .option("header", False)
              .option("recursiveFileLookup", True))
    if files_per_trigger is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    df = reader.csv(path)
    return df.withColumn("file_name", _file_name_from_path(F.col("_metadata.file_path")))


def select_file_years(daily: DataFrame, years: Iterable[int] | None = None,
                      first: int | None = None, last: int | None = None) -> DataFrame:
    """Rows of the year files named by ``years`` or by the range ``first..last``.

    The filter is on ``file_name`` itself, so a Parquet scan pushes it down
    and a table partitioned by file year prunes to the named partitions.
    """
    if years is not None:
        names = [year_file_name(y) for y in _years_list(years)]
        cond = F.col("file_name").isin(names)
        if FILE_YEAR in daily.columns:
            cond = F.col(FILE_YEAR).isin(_years_list(years)) & cond
        return daily.where(cond)
    if first is None or last is None:
        raise ValueError("give years, or both first and last")
    if first > last:
        raise ValueError("first must not exceed last")
    names = [year_file_name(y) for y in range(first, last + 1)]
    cond = F.col("file_name").isin(names)
    if FILE_YEAR in daily.columns:
        cond = F.col(FILE_YEAR).between(first, last) & cond
    return daily.where(cond)


def to_readings(daily: DataFrame) -> DataFrame:
    """Parse ``date`` to a calendar date and derive ``year``.

    An impossible date such as 20170230 becomes NULL, never an error, and
    so does its year. Every row is kept and all other columns are copied
    unchanged: values stay in raw units and flags stay text.
    """
    day = parse_day("date")
    return daily.select(
        "station_id",
        day.alias("date"),
        F.year(day).alias("year"),
        "element", "element_value", "measurement_flag", "quality_flag",
        "source_flag", "observation_time", "file_name",
    )


@contextmanager
def many_open_folders(spark: SparkSession) -> Iterator[None]:
    """Let each task of the writes within keep the files of several folders open.

    Otherwise Spark sorts a task's rows by folder first, and as a task reads tens
    of millions of well compressed readings, the sort spills several times the
    size of the table to disk. A task with more folders than the bound sorts
    the rest of its rows.
    """
    before = spark.conf.get(OPEN_FOLDERS_CONF)
    spark.conf.set(OPEN_FOLDERS_CONF, MAX_OPEN_FOLDERS)
    try:
        yield
    finally:
        spark.conf.set(OPEN_FOLDERS_CONF, before)


def write_readings(readings: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Store readings as Parquet partitioned by file year.

    There is no shuffle and no sort: each task writes its own rows to the year
    folders it holds. Input read from year files is already
    clustered by year, so a task touches few folders, and no year is ever
    funnelled into a single task. A later read of some years lists and
    opens only their folders.
    """
    if mode not in ("errorifexists", "error", "append"):
        raise ValueError("mode must be errorifexists or append; stored readings are never replaced")
    out = readings.withColumn(FILE_YEAR, file_year_of("file_name"))
    with many_open_folders(out.sparkSession):
        out.write.mode(mode).partitionBy(FILE_YEAR).parquet(path)


def read_readings(spark: SparkSession, path: str, years: Iterable[int] | None = None,
                  keep_file_year: bool = False) -> DataFrame:
    """Read a table written by :func:`write_readings`, pruned to ``years``."""
    df = spark.read.parquet(path)
    wanted = _years_list(years)
    if wanted is not None:
        df = df.where(F.col(FILE_YEAR).isin(wanted))
    cols = READING_COLUMNS + ([FILE_YEAR] if keep_file_year else [])
    return df.select(*cols)
