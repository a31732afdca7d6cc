"""All result files written in one go to a folder the user names."""

import os

import pytest

from stationkit.operators import quality
from stationkit.plans.catalog import JOBS
from stationkit.sources import Archive
from stationkit.sources.export import OUTPUT_DIR_CONF, read_export
from tests.helpers import assert_close_rows


def test_every_result_reads_back_and_nothing_is_replaced(spark, data_root, scratch):
    folder, out = f"{data_root}/odd", f"{scratch}/all"
    spark.conf.set(OUTPUT_DIR_CONF, out)
    try:
        report = {r.result: r for r in JOBS["export_results"](spark, folder).collect()}
        others = f"{scratch}/each"
        spark.conf.set(OUTPUT_DIR_CONF, others)
        assert len(report) == 9
        for name in set(report) - {"rejected_readings"}:
            want = JOBS[name](spark, folder)
            got = read_export(spark, report[name].path, want.schema, header=name == "trimmed_country_precipitation")
            assert report[name].path == f"{out}/{name}" and report[name].n_rows == want.count()
            assert_close_rows(got.collect(), want.collect())
        archive = Archive(spark, folder)
        rejected = quality.flag_readings(archive.daily, archive.stations).where("size(reasons) > 0")
        assert report["rejected_readings"].n_rows == rejected.count()

        # One folder of an earlier run is enough to write nothing.
        spark.conf.set(OUTPUT_DIR_CONF, f"{scratch}/taken")
        os.makedirs(f"{scratch}/taken/stations_per_state")
        with pytest.raises(FileExistsError, match="stations_per_state"):
            JOBS["export_results"](spark, folder)
        assert os.listdir(f"{scratch}/taken") == ["stations_per_state"]
    finally:
        spark.conf.unset(OUTPUT_DIR_CONF)
