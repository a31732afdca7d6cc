"""Run one named job over an archive folder.

    python -m stationkit <job> <archive_dir> [--raw] [--out DIR] [--results DIR] [--show N]

With ``--raw`` the folder holds the archive as published (fixed-width text
files and a ``daily`` folder of year files) instead of stored tables. With
``--out`` the result is written there as Parquet; otherwise the first rows
are printed. ``--results`` names the folder for what a job stores besides;
each path written is printed. ``python -m stationkit --list`` names every job.
"""

from __future__ import annotations

import argparse
import logging
import sys

from pyspark.sql import SparkSession

from stationkit.plans.catalog import JOBS
from stationkit.plans.jobs import ARCHIVE_LAYOUT_CONF
from stationkit.sources.export import OUTPUT_DIR_CONF


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="stationkit", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?", help="job name")
    parser.add_argument("archive_dir", nargs="?", help="folder holding the archive tables")
    parser.add_argument("--raw", action="store_true", help="read the published text files")
    parser.add_argument("--out", help="write the result as Parquet to this folder")
    parser.add_argument("--results", help="folder for the tables and CSV files that the job itself stores")
    parser.add_argument("--show",type=int, default=20, help="rows to print without --out")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    if args.list:
        print("\n".join(sorted(JOBS)))
        return 0
    if args.job not in JOBS or not args.archive_dir:
        parser.error(f"give a job ({', '.join(sorted(JOBS))}) and an archive folder")
    spark = SparkSession.builder.appName(f"stationkit {args.job}").getOrCreate()
    logging.basicConfig(format="%(message)s")
    logging.getLogger("stationkit").setLevel(logging.INFO)
    if args.raw:
        spark.conf.set(ARCHIVE_LAYOUT_CONF, "raw")
    if args.results:
        spark.conf.set(OUTPUT_DIR_CONF, args.results)
    result = JOBS[args.job](spark, args.archive_dir)
    if args.out:
        result.write.parquet(args.out)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
