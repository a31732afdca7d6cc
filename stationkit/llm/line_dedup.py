"""Drop lines that many documents repeat.

The distinct lines of the corpus are hashed and dealt to shards. Each shard
builds a minimal perfect hash over its line hashes and lays out two compact
arrays in that order: a fingerprint and the number of documents. Documents
send the hashes of their lines to the shards, which look them up in the
arrays and answer only with the lines to drop. Line texts never travel.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationkit.llm.common import chunks, dealt, mix64, partitions, stored, with_text, wrapped

#: Look-ups of one shard that a single task answers; busier shards are copied to several tasks.
PROBES_PER_TASK = 2_000_000
CHUNK_BYTES = 4 << 20
_PAIR = np.dtype([("slot", "<u8"), ("mark", "<u8")])


def line_hashes(raw: bytes, min_chars: int) -> list[bytes]:
    """A 16-byte hash for each line, empty for lines too short to be dropped."""
    out = []
    for line in raw.split(b"\n"):
        key = line.strip().lower()  # of bytes: ASCII white space and letters only
        enough = len(key) >= 4 * min_chars or len(key.decode(errors="replace")) >= min_chars
        out.append(xxhash.xxh3_128_digest(key) if key and enough else b"")
    return out


class PerfectHash:
    """Minimal perfect hash: a cascade of bit arrays, each holding the keys that fell alone on a bit."""

    def __init__(self, levels: list[np.ndarray]):
        self.levels = levels
        self.ranks = []
        total = 0
        for bits in levels:
            rank = np.cumsum(bits, dtype=np.int64) - bits + total
            self.ranks.append(rank)
            total += int(bits.sum())
        self.size = total

    @staticmethod
    def _spot(keys: np.ndarray, level: int, size: int) -> np.ndarray:
        return (mix64(keys + np.uint64(level * 0x9E3779B9 + 1)) % np.uint64(size)).astype(np.int64)

    @classmethod
    def build(cls, keys: np.ndarray) -> PerfectHash:
        """``keys``: distinct unsigned 64-bit integers."""
        levels = []
        while len(keys):
            size = 2 * len(keys) + 8
            spot = cls._spot(keys, len(levels), size)
            alone = np.bincount(spot, minlength=size) == 1
            levels.append(alone)
            keys = keys[~alone[spot]]
        return cls(levels)

    def find(self, keys: np.ndarray) -> np.ndarray:
        """The index of each key; an arbitrary index or -1 for keys not built in."""
        out = np.full(len(keys), -1, np.int64)
        left = np.arange(len(keys))
        for level, (bits, rank) in enumerate(zip(self.levels, self.ranks)):
            spot = self._spot(keys[left], level, len(bits))
            hit = bits[spot]
            out[left[hit]] = rank[spot[hit]]
            left = left[~hit]
            if not len(left):
                break
        return out

    def dump(self) -> list[bytes]:
        return [len(b).to_bytes(8, "little") + np.packbits(b).tobytes() for b in self.levels]

    @classmethod
    def load(cls, parts: list[bytes]) -> PerfectHash:
        return cls([np.unpackbits(np.frombuffer(p, np.uint8, offset=8), count=int.from_bytes(p[:8], "little")).astype(bool)
                    for p in parts])


def _line_sets(frame: pd.DataFrame, min_chars: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Per chunk of documents: the distinct line hashes of each document, and its key for each."""
    raws = [r or b"" for r in frame["_raw"]]
    for a, b in chunks(np.array([len(r) for r in raws]), CHUNK_BYTES):
        own = [set(line_hashes(r, min_chars)) - {b""} for r in raws[a:b]]
        yield (np.frombuffer(b"".join(h for s in own for h in s), _PAIR),
               np.repeat(frame["_key"].to_numpy(np.int64)[a:b], [len(s) for s in own]))


def _counted(shards: int, min_chars: int):
    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for pairs, _ in _line_sets(frame, min_chars):
                pairs, counts = np.unique(pairs, return_counts=True)
                yield pd.DataFrame([(k, pairs[i].tobytes(), counts[i].astype("<i8").tobytes())
                                    for k, i in dealt(pairs["slot"], shards)], columns=["shard", "lines", "counts"])
    return run


def _index(frame: pd.DataFrame) -> pd.DataFrame:
    """One shard: its perfect hash, and fingerprints and document counts in its order."""
    pairs = np.frombuffer(b"".join(frame["lines"]), _PAIR)
    counts = np.frombuffer(b"".join(frame["counts"]), "<i8")
    slots, first, which = np.unique(pairs["slot"], return_index=True, return_inverse=True)
    totals = np.zeros(len(slots), np.int64)
    np.add.at(totals, which, counts)
    table = PerfectHash.build(slots)
    at = table.find(slots)
    marks, docs = np.empty(len(slots), "<u8"), np.empty(len(slots), "<i8")
    marks[at], docs[at] = pairs["mark"][first], totals
    return pd.DataFrame({"shard": [int(frame["shard"].iloc[0])], "levels": [table.dump()], "marks": [marks.tobytes()],
                         "docs": [docs.tobytes()], "most": [int(totals.max(initial=0))]})


def _probes(shards: int, min_chars: int, copies: dict[int, int]):
    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for pairs, keys in _line_sets(frame, min_chars):
                yield pd.DataFrame([(k, int(keys[i[0]]) % copies.get(k, 1), pairs[i].tobytes(), keys[i].astype("<i8").tobytes())
                                    for k, i in dealt(pairs["slot"], shards)], columns=["shard", "copy", "lines", "keys"])
    return run


def _answer(min_docs: int):
    def run(probes: pd.DataFrame, index: pd.DataFrame) -> pd.DataFrame:
        """The lines to drop, as document key and line hash."""
        out = []
        if len(index):
            row = index.iloc[0]
            table = PerfectHash.load(list(row["levels"]))
            marks, docs = np.frombuffer(row["marks"], "<u8"), np.frombuffer(row["docs"], "<i8")
            for lines, keys in zip(probes["lines"], probes["keys"]):
                pairs = np.frombuffer(lines, _PAIR)
                at = table.find(pairs["slot"])
                drop = (at >= 0) & (marks[at] == pairs["mark"]) & (docs[at] >= min_docs)
                hashes = pairs[drop].tobytes()
                out.append(pd.DataFrame({"_key": np.frombuffer(keys, "<i8")[drop],
                                         "_line": [hashes[i:i + 16] for i in range(0, len(hashes), 16)]}))
        return pd.concat(out) if out else pd.DataFrame({"_key": np.array([], np.int64), "_line": []})
    return run


def _cut(min_chars: int):
    @F.pandas_udf("text string, n_lines long, n_dropped long")
    def cut(raws: pd.Series, drops: pd.Series) -> pd.DataFrame:
        out = []
        for raw, drop in zip(raws, drops):
            raw = raw or b""
            if drop is None or not len(drop):
                out.append((raw.decode(errors="replace"), raw.count(b"\n") + 1, 0))
                continue
            gone, lines = set(drop), raw.split(b"\n")
            kept = [x for x, h in zip(lines, line_hashes(raw, min_chars)) if h not in gone]
            out.append((b"\n".join(kept).decode(errors="replace"), len(lines), len(lines) - len(kept)))
        return pd.DataFrame(out, columns=["text", "n_lines", "n_dropped"])
    return cut


def _measured(docs: DataFrame, min_docs: int, min_chars: int, id_col: str, text_col: str) -> DataFrame:
    """Wrapped rows with ``_cut``: the shortened text and its line counts."""
    rows = wrapped(docs, id_col, text_col)
    shards = partitions(docs)
    slim = rows.select("_key", "_raw")
    index = stored(
        slim.mapInPandas(_counted(shards, min_chars), "shard int, lines binary, counts binary")
        .groupBy("shard").applyInPandas(
            _index, "shard int, levels array<binary>, marks binary, docs binary, most long"), "line-index")
    # A shard is busy only if one of its lines is in very many documents, so few are listed.
    busy = {r["shard"]: -(-r["most"] // PROBES_PER_TASK) for r in
            index.where(F.col("most") > PROBES_PER_TASK).select("shard", "most").collect()}
    copies = F.lit(1)
    for shard, n in busy.items():
        copies = F.when(F.col("shard") == shard, n).otherwise(copies)
    spread = index.where(F.col("most") >= min_docs).withColumn("copy", F.explode(F.sequence(F.lit(0), copies - 1)))
    drops = (slim.mapInPandas(_probes(shards, min_chars, busy), "shard int, copy int, lines binary, keys binary")
             .groupBy("shard", "copy").cogroup(spread.groupBy("shard", "copy"))
             .applyInPandas(_answer(min_docs), "_key long, _line binary")
             .groupBy("_key").agg(F.collect_set("_line").alias("_drop")))
    # The text moves once, inside its row.
    raw = F.col("_row").getField(text_col).cast("binary")
    return rows.drop("_raw").join(drops, "_key", "left").withColumn("_cut", _cut(min_chars)(raw, "_drop"))


def drop_common_lines(docs: DataFrame, min_docs: int = 10, min_chars: int = 1, id_col: str = "doc_id",
                      text_col: str = "text") -> DataFrame:
    """``docs`` without the lines that at least ``min_docs`` of its rows contain.

    Lines are compared without ASCII white space at their ends and with A-Z
    lower-cased; lines of fewer than ``min_chars`` characters always stay. A
    line that repeats within one document counts once for it; repeated rows
    count each. Returns the columns of ``docs``; every row stays, if need be
    with an empty text. A null text stays null. An empty table gives an
    empty result.
    """
    done = _measured(docs, min_docs, min_chars, id_col, text_col)
    text = F.when(F.col("_cut.n_dropped") == 0, F.col("_row").getField(text_col)).otherwise(F.col("_cut.text"))
    return done.select(*with_text(done, docs.columns, text, text_col))


def common_line_report(docs: DataFrame, min_docs: int = 10, min_chars: int = 1, id_col: str = "doc_id",
                       text_col: str = "text") -> DataFrame:
    """``doc_id, n_lines, n_dropped, text`` for every row, by the rules of :func:`drop_common_lines`.

    ``n_lines`` counts the lines before dropping. A null text counts as one
    empty line, and its result is empty.
    """
    done = _measured(docs, min_docs, min_chars, id_col, text_col)
    return done.select(F.col("_row").getField(id_col).alias("doc_id"), "_cut.n_lines", "_cut.n_dropped", "_cut.text")
