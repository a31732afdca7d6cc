"""Jobs give the same answers from the published text files as from the stored tables."""

import pytest
from pyspark.sql import functions as F

from stationkit.plans import jobs
from stationkit.plans.catalog import JOBS
from stationkit.sources.tables import RAW_FILES
from tests.helpers import assert_close_rows

SAME = ["parse_stations", "parse_inventory", "enrich_stations", "precipitation_by_country_year",
        "unpaired_observations", "observation_count_year", "observation_count_years",
        "daily_validation", "load_daily"]


@pytest.fixture(scope="module")
def raw_folder(spark, data_root, tmp_path_factory):
    """The small archive written out in its published form."""
    src = f"{data_root}/sf0.001"
    out = str(tmp_path_factory.mktemp("raw"))
    for table, name in RAW_FILES.items():
        spark.read.parquet(f"{src}/{table}.parquet").coalesce(1).write.text(f"{out}/{name}")
    daily = spark.read.parquet(f"{src}/daily.parquet")
    for (file_name,) in daily.select("file_name").distinct().collect():
        (daily.where(F.col("file_name") == file_name).drop("file_name").coalesce(1)
         .write.option("compression", "gzip").csv(f"{out}/daily/{file_name}"))
    spark.read.parquet(f"{src}/map_regions.parquet").write.parquet(f"{out}/map_regions.parquet")
    return out


@pytest.mark.parametrize("name", SAME)
def test_raw_layout_matches_stored_tables(spark, data_root, raw_folder, name):
    want = JOBS[name](spark, f"{data_root}/sf0.001").collect()
    spark.conf.set(jobs.ARCHIVE_LAYOUT_CONF, "raw")
    try:
        got = JOBS[name](spark, raw_folder).collect()
    finally:
        spark.conf.unset(jobs.ARCHIVE_LAYOUT_CONF)
    assert_close_rows(got, want)


def test_year_counts_open_only_the_named_files(spark, raw_folder):
    from stationkit.sources.tables import Archive

    picked = Archive(spark, raw_folder, layout="raw").daily_files([2010, 2017])
    files = {r[0].split("/daily/")[1].split("/")[0]
             for r in picked.select(F.input_file_name()).distinct().collect()}
    assert files <= {"2010.csv.gz", "2017.csv.gz"} and files
