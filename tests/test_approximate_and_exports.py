"""Jobs without check SQL: sketches against exact answers, exports against their source."""

import pytest

from stationkit.plans.catalog import JOBS
from tests.helpers import duck_for


@pytest.mark.parametrize("archive", ["sf0.01", "odd"])
def test_reporting_stations_within_five_percent(spark, data_root, archive):
    folder = f"{data_root}/{archive}"
    got = {r.year: r.n_stations for r in JOBS["approx_reporting_stations"](spark, folder).collect()}
    exact = dict(duck_for(folder).sql(
        "SELECT CAST(year(CAST(try_strptime(date, '%Y%m%d') AS DATE)) AS INTEGER) AS y, "
        "count(DISTINCT station_id) FROM daily WHERE length(date) = 8 "
        "AND try_strptime(date, '%Y%m%d') IS NOT NULL GROUP BY y").fetchall())
    assert set(got) == set(exact)
    for year, n in exact.items():
        assert abs(got[year] - n) <= 0.05 * n, (year, got[year], n)


@pytest.mark.parametrize("archive", ["sf0.01", "odd"])
def test_raw_quartiles_meet_the_rank_bound(spark, data_root, archive):
    folder = f"{data_root}/{archive}"
    got = JOBS["approx_raw_precipitation_quartiles"](spark, folder).collect()
    con = duck_for(folder)
    con.sql("CREATE TEMP TABLE v AS SELECT substr(station_id, 1, 2) AS c, element_value AS x "
            "FROM daily WHERE element = 'PRCP' AND element_value IS NOT NULL")
    counts = dict(con.sql("SELECT c, count(*) FROM v GROUP BY c").fetchall())
    assert {r.country_code for r in got} == set(counts)
    for r in got:
        n = counts[r.country_code]
        assert r.n_obs == n
        for p, q in ((0.25, r.q1), (0.5, r.median), (0.75, r.q3)):
            below, at_or_below, present = con.sql(
                f"SELECT count(*) FILTER (WHERE x < {q!r}), count(*) FILTER (WHERE x <= {q!r}), "
                f"count(*) FILTER (WHERE x = {q!r}) FROM v WHERE c = '{r.country_code}'").fetchall()[0]
            assert present > 0
            assert below <= p * n + 0.01 * n
            assert at_or_below >= p * n - 0.01 * n


def test_export_line_counts_cover_the_export(spark, data_root):
    folder = f"{data_root}/sf0.01"
    files = JOBS["export_row_counts"](spark, folder).collect()
    names = [r.file_name for r in files]
    assert len(names) == len(set(names)) and all(n.endswith(".csv") for n in names)
    assert sum(r.n_rows for r in files) == JOBS["country_temperatures"](spark, folder).count()
