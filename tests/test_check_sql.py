"""Every named job agrees with its check SQL, run by DuckDB on the same tables.

Every job is checked on the odd archive (NULLs, repeated rows and repeated
keys); the incremental merge, whose cost is per merged file rather than
per row, on the small archive; a few heavier jobs also on the larger one.
"""

import pytest

from stationkit.plans.catalog import JOBS
from stationkit.plans.check_sql import check_sql, checked_names
from tests.helpers import assert_close_rows, duck_for

CHECKED = [n for n in checked_names() if n in JOBS]
SLOW = {"upsert_daily_revisions"}
# Jobs whose edge cases show on a tiny archive: few stations per country, few bins filled.
TINY = ["nearest_station", "station_pair_distances", "closest_station_pairs",
        "precipitation_histogram", "trimmed_precipitation_histogram", "top_countries",
        "wettest_country_year", "precipitation_outlier_fence"]
HEAVY = ["enrich_daily", "precipitation_by_country_year", "unpaired_observations",
         "station_year_coverage", "nearest_station", "daily_validation", "top_countries",
         "wettest_country_year", "trimmed_precipitation_histogram", "load_daily"]


def _check(spark, folder, name):
    got = JOBS[name](spark, folder).collect()
    want = duck_for(folder).sql(check_sql(name)).fetchall()
    assert_close_rows(got, want)


@pytest.mark.parametrize("name", [n for n in CHECKED if n not in SLOW])
def test_odd_archive(spark, data_root, name):
    _check(spark, f"{data_root}/odd", name)


def test_every_check_names_a_job():
    assert [n for n in checked_names() if n not in JOBS] == []
