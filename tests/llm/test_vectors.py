"""Whitening and hard negatives against plain numpy, on invented vectors with odd rows."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from stationkit.llm.hard_negatives import NormIndex, mine_hard_negatives
from stationkit.llm.whitening import whiten

SCHEMA = "vec_id long, embedding array<float>, label int, _x string, id string"


def invented(n=400, d=19, seed=2):
    """Made-up vectors: every third is one of few copies; the names of the last columns clash with the operators' own."""
    draw = np.random.default_rng(seed)
    vectors = np.round(draw.normal(size=(n, d)) * np.linspace(2, 0.1, d), 2).astype(np.float32)
    vectors[::3] = vectors[draw.integers(0, 4, len(vectors[::3]))]
    rows = [(i, vectors[i].tolist(), int(draw.integers(0, 4)), "x", None) for i in range(n)]
    nan, inf = math.nan, math.inf
    rows += [(1000, None, 1, "x", None), (1001, [1.0] * (d - 1) + [None], 1, "", None), (1002, [nan] * d, 1, None, None),
             (1003, [inf] + [0.0] * (d - 1), 1, None, None), (1004, vectors[1].tolist(), None, None, None), (None, vectors[2].tolist(), 2, None, None),
             (1005, [0.0] * d, 2, None, None), (1006, [0.5, 0.5], 3, None, None), rows[5], rows[5]]
    return rows


def usable(rows, scale, d=19):
    out = []
    for i, v, label, *_ in rows:
        if v is not None and all(c is not None and math.isfinite(c) for c in v):
            out.append((i, label, [math.floor(float(c) * scale) for c in [*v, *[0.0] * (d - len(v))]]))
    return out


def plain_negatives(rows, every, k, m, low, high):
    known = {i: (label, np.array(x)) for i, label, x in usable(rows, 256) if i is not None and label is not None}
    out = []
    for a, (label, x) in known.items():
        if a % every:
            continue
        scored = sorted((-int(x @ y), i, other) for i, (other, y) in known.items() if i != a)
        for ps, p, _ in [s for s in scored if s[2] == label][:k]:
            fitting = [(i, -s) for s, i, other in scored if other != label and low * -ps <= 100 * -s <= high * -ps][:m]
            out += [(a, p, n + 1, i, -ps, s) for n, (i, s) in enumerate(fitting)]
    return sorted(out)


@pytest.mark.parametrize(("every", "k", "m", "low", "high"), [(5, 5, 3, 50, 95), (1, 2, 1, 0, 100), (7, 1000, 4, 10, 60)])
def test_hard_negatives_match_brute_force(spark, every, k, m, low, high):
    rows = invented()
    table = spark.createDataFrame(rows, SCHEMA).repartition(4)
    got = mine_hard_negatives(table, F.col("vec_id") % every == 0, k, m, low, high)
    assert sorted(map(tuple, got.collect())) == plain_negatives(rows, every, k, m, low, high)


def test_hard_negatives_of_several_chunks(spark, monkeypatch):
    monkeypatch.setattr("stationkit.llm.hard_negatives.CHUNK_ROWS", 60)
    monkeypatch.setattr("stationkit.llm.hard_negatives.BLOCK_ROWS", 20)
    monkeypatch.setattr("stationkit.llm.hard_negatives.BROADCAST_BLOCKS", 2)
    rows = invented(seed=5)
    got = mine_hard_negatives(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") % 3 == 0)
    assert sorted(map(tuple, got.collect())) == plain_negatives(rows, 3, 5, 3, 50, 95)


@pytest.mark.parametrize("size", [3, 10 ** 9])
def test_the_index_finds_every_pair_above_the_threshold(size):
    draw = np.random.default_rng(1)
    vectors, queries = draw.integers(-size, size, (200, 21)), draw.integers(-size, size, (9, 21))
    scores = queries @ vectors.T
    least = np.quantile(scores, np.linspace(0.1, 1, 9), axis=None)
    q, v, found = NormIndex(vectors).reaching(queries, least)
    wanted = scores >= least[:, None]
    assert set(zip(q.tolist(), v.tolist())) == set(zip(*(a.tolist() for a in np.nonzero(wanted)))) and (found == scores[q, v]).all()


def test_whitening_matches_numpy(spark):
    rows = invented()
    got = whiten(spark.createDataFrame(rows, SCHEMA).repartition(3), n_components=10).collect()
    known = usable(rows, 64)
    x = np.array([v for *_, v in known], np.int64) + 1_000_000
    n, total = len(x), x.sum(0)
    centred = x - total / n
    values, vectors = np.linalg.eigh(centred.T @ centred / n)
    values, vectors = values[::-1], vectors[:, ::-1]
    wanted = centred @ vectors[:, :10] / np.sqrt(values[:10])
    assert len(got) == n * 10 and {r.n for r in got} == {n}
    by_id = {}
    for r in got:
        by_id.setdefault(r.id, {})[r.component] = r
    mine = np.array([[by_id[i][c + 1].whitened for c in range(10)] for i, *_ in known])
    signs = np.sign((mine * wanted).sum(0))
    assert np.abs(mine * signs - wanted).max() < 1e-8 and got[0].identity_error < 1e-9
    assert all(int(by_id[i][1].deviation) == int(((n * v - total) ** 2).sum()) for (i, *_), v in zip(known, x))
    assert np.allclose([by_id[1][c + 1].explained for c in range(10)], values[:10] / values.sum())
    assert sum(r.id == 5 for r in got) == 30  # the row is there three times


@pytest.mark.parametrize("rows", [[], [(1, [1.0, 2.0], 1, "", "")], [(1, [], 1, "", ""), (2, [], 1, "", "")], [(1, None, 1, "", "")],
                                  [(1, [3.0], 1, "", ""), (2, [3.0], 2, "", "")]])
def test_tables_without_variance_or_negatives_give_no_rows(spark, rows):
    table = spark.createDataFrame(rows, SCHEMA)
    assert whiten(table).count() == 0
    assert mine_hard_negatives(table, F.lit(True)).count() == 0
