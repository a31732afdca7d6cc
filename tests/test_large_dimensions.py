"""Joins against readings give the same rows when the station table is too large to broadcast."""

import pytest

from stationkit.operators import climate, enrich, quality
from stationkit.sources.tables import Archive
from tests.helpers import assert_close_rows

CASES = {
    "enrich_daily": lambda a, m: enrich.enrich_daily(a.readings, a.enriched, max_broadcast_rows=m),
    "orphans": lambda a, m: quality.orphan_observations(a.daily, a.stations, m),
    "coverage": lambda a, m: quality.station_coverage_check(a.daily, a.stations, m),
    "validation": lambda a, m: quality.daily_validation(a.daily, a.stations, m),
    "temperatures": lambda a, m: climate.country_temperatures(a.readings, a.enriched,
                                                             max_broadcast_rows=m),
}


@pytest.mark.parametrize("case", sorted(CASES))
def test_fallback_join_matches_broadcast(spark, data_root, case):
    a = Archive(spark, f"{data_root}/odd")
    broadcast = CASES[case](a, 1_000_000).collect()
    # Without the bound's hint and without the planner's own small-table broadcast.
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        shuffled = CASES[case](a, 0)
        assert "BroadcastHashJoin" not in shuffled._jdf.queryExecution().executedPlan().toString()
        assert_close_rows(shuffled.collect(), broadcast)
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
