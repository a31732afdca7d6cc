import itertools
from collections import Counter

import numpy as np
import pytest
import xxhash

from stationkit.llm import line_dedup, passages, simhash, substrings

from .rows import SCHEMA, invented_documents

WHITE = b" \t\n\x0b\x0c\r"
LAST = 1 << 62


@pytest.fixture(scope="module")
def rows():
    return invented_documents()


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def order(i):
    return LAST if i is None else i


def result(df):
    return Counter(tuple(bytes(x) if isinstance(x, bytearray) else x for x in r) for r in df.collect())


def test_common_lines_match_a_plain_count(docs, rows):
    key = lambda line: line.strip(WHITE).lower()
    seen = Counter(k for _, t, *_ in rows for k in {key(x) for x in (t or "").encode().split(b"\n")})
    expected = Counter()
    for i, t, *_ in rows:
        lines = (t or "").encode().split(b"\n")
        kept = [x for x in lines if not key(x) or seen[key(x)] < 5]
        expected[i, len(lines), len(lines) - len(kept), b"\n".join(kept).decode()] += 1
    assert result(line_dedup.common_line_report(docs, min_docs=5)) == expected
    kept = line_dedup.drop_common_lines(docs, min_docs=5)
    assert kept.columns == docs.columns and kept.count() == len(rows)
    assert all(r.text is None or r.n_chars == len(r.text) for r in kept.collect() if r.doc_id is not None)
    assert kept.where("text is null").count() == 1


def test_perfect_hash_numbers_every_key_once():
    keys = np.unique(np.random.default_rng(3).integers(0, 2**63, 5000).astype(np.uint64))
    table = line_dedup.PerfectHash.load(line_dedup.PerfectHash.build(keys).dump())
    assert sorted(table.find(keys)) == list(range(len(keys)))


def test_passages_match_a_plain_search(docs, rows):
    width, first = 6, {}
    for i, t, *_ in rows:
        words = (t or "").encode().split()
        for j in range(len(words) - width + 1):
            window = tuple(words[j:j + width])
            first[window] = min(order(i), first.get(window, LAST))
    expected = Counter()
    for i, t, *_ in rows:
        words = (t or "").encode().split()
        gone = {k for j in range(len(words) - width + 1) if first[tuple(words[j:j + width])] < order(i) for k in range(j, j + width)}
        expected[i, len(words), len(gone), b" ".join(w for k, w in enumerate(words) if k not in gone).decode()] += 1
    assert sum(n for (_, _, removed, _), n in expected.items() if removed) > 10
    assert result(passages.remove_repeated_passages(docs, width=width)) == expected


@pytest.mark.parametrize("width", [12, 60])
def test_substrings_match_a_plain_search(docs, rows, width, monkeypatch):
    monkeypatch.setattr(substrings, "BATCH", 50)
    first = {}
    for i, t, *_ in rows:
        raw = (t or "").encode()
        for j in range(len(raw) - width + 1):
            first[raw[j:j + width]] = min(order(i), first.get(raw[j:j + width], LAST))
    expected = Counter()
    for i, t, *_ in rows:
        raw, own, gone = (t or "").encode(), set(), np.zeros(len((t or "").encode()), bool)
        for j in range(len(raw) - width + 1):
            part = raw[j:j + width]
            gone[j:j + width] |= first[part] < order(i) or part in own
            own.add(part)
        spans = int((np.diff(gone.astype(int), prepend=0) == 1).sum())
        expected[i, len(raw), int(gone.sum()), spans, bytes(b for b, g in zip(raw, gone) if not g)] += 1
    assert result(substrings.remove_repeated_substrings(docs, width=width)) == expected


def test_suffix_arrays_merge_into_levels_of_doubling_size():
    index = substrings.SuffixArrays()
    for k in range(64):
        index.add(np.array([b"%05d" % (k * 7 % 64)]))
    assert len(index.levels) <= 7 and sum(map(len, index.levels)) == 64
    assert index.seen(np.array([b"00003", b"00099"])).tolist() == [True, False]


def plain_print(text):
    words = (text or "").encode().lower().split()
    shingles = [b" ".join(words[j:j + 3]) for j in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


@pytest.mark.parametrize("pairs_up_to", [32, 1])
def test_simhash_groups_match_all_pairs(docs, rows, pairs_up_to, monkeypatch):
    monkeypatch.setattr(simhash, "PAIRS_UP_TO", pairs_up_to)
    prints = [plain_print(t) for _, t, *_ in rows]
    group = {p: p for p in prints}
    for _ in prints:
        for a, b in itertools.combinations(set(prints), 2):
            if (a ^ b).bit_count() <= 2:
                group[a] = group[b] = min(group[a], group[b])
    least = {}
    for (i, *_), p in zip(rows, prints):
        least[group[p]] = min(order(i), least.get(group[p], LAST))
    found = simhash.near_duplicate_groups(docs).select("doc_id", "fingerprint", "component_id").collect()
    assert Counter((r[0], r[1] % 2**64, r[2]) for r in found) == Counter(
        (i, p, least[group[p]]) for (i, *_), p in zip(rows, prints))
    kept = simhash.keep_one_per_group(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted(least.values())


def test_unrelated_rows_without_ids_or_with_one_id_all_stay(spark):
    texts = ["a river runs past the old mill", "seven ships left the harbour at dawn", "snow fell on the quiet northern town",
             "the baker opens long before the sun"]
    rows = [(None, texts[0]), (None, texts[1]), (5, texts[2]), (5, texts[3]), (None, texts[0]), (6, texts[2])]
    kept = simhash.keep_one_per_group(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert Counter(map(tuple, kept)) == Counter(rows[:4])


def test_near_links_find_every_planted_pair(spark):
    draw = np.random.default_rng(5)
    base = draw.integers(-2**63, 2**63 - 1, 300)
    near = [int(x) ^ (1 << int(a)) ^ (1 << int(b)) for x, a, b in zip(base, draw.integers(0, 63, 300), draw.integers(0, 63, 300))]
    prints = spark.createDataFrame([(int(x),) for x in [*base, *near]], "fingerprint long")
    found = {frozenset((r.a, r.b)) for r in simhash.near_links(prints).collect()}
    assert found == {frozenset((int(a), b)) for a, b in zip(base, near) if a != b}


def test_empty_tables_give_empty_results(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert line_dedup.common_line_report(none).count() == 0
    assert passages.remove_repeated_passages(none).count() == 0
    assert substrings.remove_repeated_substrings(none).count() == 0
    assert simhash.keep_one_per_group(none).count() == 0
