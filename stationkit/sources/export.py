"""CSV exports, their read-back, and a check of what was written.

Exports are headerless by default, like the archive's own files. A write
fails when the target folder exists, so an export is never silently
replaced. ``single_file`` gives one part file for small results; with
``order_by`` the one writing task sorts them.
"""

from __future__ import annotations

import logging
import tempfile
import uuid
from collections.abc import Sequence
from typing import NamedTuple
from urllib.parse import unquote

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Exports never replace existing files.
WRITE_MODES = ("errorifexists", "error", "append", "ignore")
# Session setting naming the folder for stored and exported results.
OUTPUT_DIR_CONF = "stationkit.output.dir"
log = logging.getLogger("stationkit")


def shared_dir(spark: SparkSession) -> str:
    """The shared folder for intermediate tables and checkpoints.

    Read from ``spark.checkpoint.dir`` or the context's checkpoint folder.
    Jobs write their intermediate and exported tables below it, so they live
    on storage every executor can reach. Only a local-mode session with no
    setting gets a fresh temporary folder of its own; a cluster session
    without the setting is an error.
    """
    sc = spark.sparkContext
    found = sc.getCheckpointDir() or sc.getConf().get("spark.checkpoint.dir", None)
    if not found:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; set it to a folder on shared storage")
        found = tempfile.mkdtemp(prefix="stationkit-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(found)
    return str(found).rstrip("/")


def new_output_dir(spark: SparkSession, name: str) -> str:
    """A fresh, not yet existing folder below :func:`shared_dir` for one run."""
    return f"{shared_dir(spark)}/{name}-{uuid.uuid4().hex}"


def result_dir(spark: SparkSession, name: str) -> str:
    """The folder for a table that a job stores for its user.

    The session setting ``stationkit.output.dir`` names the parent folder;
    a result that is already there is never replaced, its write fails.
    Without the setting, each run gets a fresh folder in the shared folder.
    The path is logged either way.
    """
    parent = spark.conf.get(OUTPUT_DIR_CONF, None)
    path = f"{parent.rstrip('/')}/{name}" if parent else new_output_dir(spark, name)
    log.info("%s is stored in %s", name, path)
    return path


def write_csv(df: DataFrame, path: str, *, header: bool = False, single_file: bool = False,
              order_by: Sequence[str | Column] | None = None,
              mode: str = "errorifexists") -> None:
    """Write ``df`` as CSV to the folder ``path``.

    NULL is written as an empty field. Fails if ``path`` exists unless
    ``mode`` says otherwise.
    """
    if mode not in WRITE_MODES:
        raise ValueError(f"mode must be one of {WRITE_MODES}")
    out = df
    if single_file:
        # Sorted after the move: merged partitions keep no promised order.
        out = out.repartition(1)
        if order_by:
            out = out.sortWithinPartitions(*order_by)
    elif order_by:
        out = out.orderBy(*order_by)
    # Spaces around a value are part of it.
    (out.write.mode(mode).option("header", header)
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).csv(path))


def read_export(spark: SparkSession, path: str, schema: T.StructType | str,
                header: bool = False) -> DataFrame:
    """Read an exported CSV back with declared column names and types.

    Columns are matched by position; an empty field reads as NULL. No types
    are inferred.
    """
    return (spark.read.schema(schema)
            .option("header", header)
            .option("enforceSchema", True)
            .csv(path))


def rows_per_file(spark: SparkSession, path: str) -> DataFrame:
    """Lines per data file in the folder ``path``: ``file_name, n_rows``.

    Hidden files (``_SUCCESS``, checksums) are not data and are not read.
    """
    lines = spark.read.text(path)
    # An empty file gives no line, so the names come from the file list.
    names = spark.createDataFrame([(unquote(f.rsplit("/", 1)[-1]),) for f in lines.inputFiles()], "file_name string")
    counts = (lines.groupBy(F.col("_metadata.file_name").alias("file_name"))
              .agg(F.count(F.lit(1)).alias("n_rows")))
    return names.join(counts, "file_name", "left").select("file_name", F.coalesce("n_rows", F.lit(0)).alias("n_rows"))


def export_and_count(spark: SparkSession, df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as headerless CSV to a new folder and count its lines per file."""
    write_csv(df, path)
    return rows_per_file(spark, path)


class Export(NamedTuple):
    """A result to export. With ``order_by`` it is written as one file in that order."""

    rows: DataFrame
    order_by: Sequence[str | Column] = ()
    header: bool = False


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder is there, on any storage Spark can read."""
    try:
        spark.read.text(path)
    except AnalysisException as err:
        if "PATH_NOT_FOUND" not in str(err):
            raise
        return False
    return True


def export_results(spark: SparkSession, results: dict[str, Export], folder: str) -> DataFrame:
    """Write each result as CSV to its own folder below ``folder``: ``result, n_rows, path``.

    Nothing is written if any of these folders is there already. The rows are
    counted in what was written, without the header.
    """
    paths = {name: f"{folder.rstrip('/')}/{name}" for name in results}
    taken = [path for path in paths.values() if path_exists(spark, path)]
    if taken:
        raise FileExistsError(f"nothing was written, as these folders exist: {', '.join(taken)}")
    report = []
    for name, result in results.items():
        write_csv(result.rows, paths[name], header=result.header, single_file=bool(result.order_by), order_by=result.order_by)
        written = read_export(spark, paths[name], result.rows.schema, result.header)
        report.append((name, written.count(), paths[name]))
        log.info("%s: %s rows in %s", *report[-1])
    return spark.createDataFrame(report, "result string, n_rows bigint, path string")
