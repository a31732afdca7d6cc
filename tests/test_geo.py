"""Distances: known values, brute-force agreement and skew-safe pairing."""

import math
import random

import pytest

from stationkit.functions.columns import haversine_km
from stationkit.operators import geo

SCHEMA = ("station_id string, latitude double, longitude double, elevation double, state_code string, "
          "name string, gsn_flag string, hcn_crn_flag string, wmo_id string")


def brute_distance(lat1, lon1, lat2, lon2):
    p1, p2 = math.radians(lat1), math.radians(lat2)
    h = (math.sin((p2 - p1) / 2) ** 2
         + math.cos(p1) * math.cos(p2) * math.sin((math.radians(lon2) - math.radians(lon1)) / 2) ** 2)
    return 2 * 6371.0 * math.asin(math.sqrt(min(h, 1.0)))


@pytest.mark.parametrize("a, b, km", [
    ((0, 0), (0, 1), 111.195), ((0, 0), (0, 90), 10007.543), ((0, 0), (0, 180), 20015.087),
    ((0, 179.5), (0, -179.5), 111.195), ((-41.3, 174.8), (-41.3, 174.8), 0.0),
])
def test_known_distances(spark, a, b, km):
    row = tuple(float(v) for v in (*a, *b))
    df = spark.createDataFrame([row], "la double, lo double, lb double, lob double")
    got = df.select(haversine_km("la", "lo", "lb", "lob").alias("d")).first().d
    assert got == pytest.approx(km, abs=1e-3)


def test_null_coordinate_gives_null(spark):
    df = spark.createDataFrame([(None, 1.0, 2.0, 3.0)], "la double, lo double, lb double, lob double")
    assert df.select(haversine_km("la", "lo", "lb", "lob").alias("d")).first().d is None


def stations(spark, points):
    return spark.createDataFrame([(i, la, lo, 0.0, None, f"n{i}", None, None, None)
                                  for i, la, lo in points], SCHEMA)


def test_equally_distant_pairs_all_kept(spark):
    st = stations(spark, [("NZA", 0.0, 0.0), ("NZB", 0.0, 1.0), ("NZC", 0.0, 2.0)])
    out = geo.station_pair_distances(st, "NZ", 1.0).collect()
    assert len(out) == 3
    assert sorted(round(r.distance, 3) for r in out) == [111.195, 111.195, 222.39]


def random_points(n, seed, country="NZ"):
    rnd = random.Random(seed)
    pts = [(f"{country}{i:05d}", round(rnd.uniform(-47, -34), 3), round(rnd.uniform(166, 179), 3))
           for i in range(n)]
    # Stacked stations, a repeated id at two places, and a missing coordinate.
    pts += [(f"{country}S1", -41.0, 174.0), (f"{country}S2", -41.0, 174.0), (f"{country}S3", -41.0, 174.0)]
    pts += [(f"{country}00001", -35.0, 170.0), (f"{country}NUL", None, 170.0)]
    return pts


def test_pairs_across_many_blocks_match_brute_force(spark):
    pts = random_points(60, 1)
    st = stations(spark, pts)
    got = sorted((r.station_id1, r.station_id2, round(r.distance, 6))
                 for r in geo.station_pair_distances(st, "NZ", 1.0, block_rows=7).collect())
    want = sorted((a[0], b[0], round(brute_distance(a[1], a[2], b[1], b[2]), 6))
                  for a in pts for b in pts
                  if a[0] < b[0] and a[1] is not None and b[1] is not None
                  and brute_distance(a[1], a[2], b[1], b[2]) > 1.0)
    assert got == want


def test_nearest_station_matches_brute_force(spark):
    pts = random_points(120, 2) + [("AUX", 10.0, 10.0), ("AUY", -10.0, -170.0), ("SOLO1", 5.0, 5.0)]
    got = {r.station_id: (r.nearest_id, r.distance) for r in geo.nearest_station(stations(spark, pts)).collect()}
    locs = [p for p in pts if p[1] is not None]
    want = {}
    for a in locs:
        best = None
        for b in locs:
            if a[0] != b[0] and a[0][:2] == b[0][:2]:
                cand = (brute_distance(a[1], a[2], b[1], b[2]), b[0])
                best = cand if best is None or cand < best else best
        if best is not None:
            prev = want.get(a[0])
            want[a[0]] = best if prev is None or best < prev else prev
    assert set(got) == set(want)
    for sid, (dist, nid) in want.items():
        assert got[sid][0] == nid, sid
        assert got[sid][1] == pytest.approx(dist, abs=1e-6)
    assert got["NZS1"] == ("NZS2", 0.0) and got["NZS2"] == ("NZS1", 0.0)


def test_closest_pairs_are_ranked_from_one(spark):
    st = stations(spark, random_points(30, 3))
    pairs = geo.station_pair_distances(st, "NZ", 1.0)
    ranked = geo.closest_station_pairs(pairs).collect()
    ordered = sorted(ranked, key=lambda r: (r.distance, r.station_id1, r.station_id2))
    assert [r.rank for r in ordered] == list(range(1, len(ranked) + 1))


def test_closest_pairs_top_k(spark):
    st = stations(spark, random_points(30, 4))
    pairs = geo.station_pair_distances(st, "NZ", 1.0)
    full = geo.closest_station_pairs(pairs).where("rank <= 5").collect()
    top = geo.closest_station_pairs(pairs, k=5).collect()
    assert sorted(tuple(r) for r in top) == sorted(tuple(r) for r in full)
