"""Writes and groupings of readings that must not sort, copy or shuffle more than they need."""

import pytest
from pyspark.sql import DataFrameWriter
from stationkit.operators.revisions import latest_revisions
from stationkit.plans import jobs
from stationkit.sources.daily import OPEN_FOLDERS_CONF
from stationkit.sources.tables import Archive


@pytest.fixture
def open_folders(spark, monkeypatch):
    """How many folders each Parquet write may keep open."""
    seen, write = [], DataFrameWriter.parquet

    def noted(self, *args, **kwargs):
        seen.append(int(spark.conf.get(OPEN_FOLDERS_CONF)))
        return write(self, *args, **kwargs)

    monkeypatch.setattr(type(spark.range(1).write), "parquet", noted)
    yield seen
    assert int(spark.conf.get(OPEN_FOLDERS_CONF)) == 0


def test_loading_does_not_sort_by_folder(spark, data_root, open_folders):
    jobs.loaded_readings(spark, f"{data_root}/odd")
    assert open_folders and min(open_folders) > 1


def test_validation_does_not_sort_by_folder(spark, data_root, open_folders):
    jobs.validated_daily(spark, f"{data_root}/odd")
    assert open_folders and min(open_folders) > 1


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_current_readings_are_shuffled_once(spark, data_root):
    plan = plan_of(latest_revisions(Archive(spark, f"{data_root}/odd").daily))
    assert plan.count("Exchange") == 1 and "Join" not in plan
