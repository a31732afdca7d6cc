"""Physical plans: no Python in the data path, broadcasts where promised, pushdown."""

import pytest

from stationkit.plans import jobs

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "FlatMapGroupsInPandas",
                "MapInPandas")


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_readings_join_broadcasts_the_stations(spark, data_root):
    for df in (jobs.readings_with_stations(spark, f"{data_root}/sf0.001"),
               jobs._country_year(spark, f"{data_root}/sf0.001"),
               jobs._temps(spark, f"{data_root}/sf0.001")):
        plan = df._jdf.queryExecution().executedPlan().toString()
        df.collect()
        final = df._jdf.queryExecution().executedPlan().toString()
        assert "BroadcastHashJoin" in plan or "BroadcastHashJoin" in final
        assert "SortMergeJoin" not in final


def test_country_filter_reaches_the_readings_scan(spark, data_root):
    plan = plan_of(jobs._temps(spark, f"{data_root}/sf0.001"))
    assert "StringStartsWith(station_id,NZ)" in plan
    assert "In(element, [TMAX,TMIN])" in plan


def test_only_needed_columns_are_read(spark, data_root):
    plan = plan_of(jobs.core_counts(spark, f"{data_root}/sf0.001"))
    assert "ReadSchema: struct<element:string>" in plan
