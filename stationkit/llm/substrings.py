"""Remove byte strings that the corpus already holds, with a family of suffix arrays.

Two equal strings of a given length hold the same anchor: the 40-byte part
whose hash is the least in them. Anchors met once in the corpus rule out
everything around them. The remaining stretches of text are dealt by anchor,
so that equal strings meet in one group whatever documents they come from.
A group takes its stretches in the order of the documents, in batches. Each
batch gets a suffix array, is scanned for long matches against the arrays of
earlier batches, and becomes the smallest level of a family in which arrays
of equal size merge, so that every suffix is merged only a logarithmic
number of times.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationkit.llm.common import chunks, dealt, packed, partitions, unpacked, wrapped
from stationkit.llm.windows import BYTE_VALUES, covered, runs, sliding_min, span_hashes, window_starts

CHUNK_BYTES = 1 << 20
ANCHOR_BYTES = 40
#: Suffixes in a batch, at least; a level holds this many times a power of two.
BATCH = 1 << 15
#: Groups for each shuffle partition, which keep the arrays of a group small.
GROUPS = 8
NO_ID = np.iinfo(np.int64).max


def _parts(data: np.ndarray, width: int) -> np.ndarray:
    """The hash of the part that starts at each byte."""
    part = min(ANCHOR_BYTES, width)
    at = np.arange(max(0, len(data) - part + 1))
    return span_hashes(BYTE_VALUES[data], at, at + part)


def _joined(raws: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """The texts end to end, and their sizes."""
    return np.frombuffer(b"".join(raws), np.uint8), np.array([len(r) for r in raws], np.int64)


def _anchor_places(raws: list[bytes], width: int) -> tuple[np.ndarray, np.ndarray]:
    """The hash and the text of every part that is the least in some window; each place counts."""
    data, sizes = _joined(raws)
    if len(data) < width:
        return np.array([], np.uint64), np.array([], np.int64)
    parts = _parts(data, width)
    span = width - min(ANCHOR_BYTES, width) + 1
    least = np.pad(sliding_min(parts, span), span - 1)
    # No window around a place has a larger least hash than the place's own.
    places = np.flatnonzero(~sliding_min(~least, span) == parts)
    return parts[places], np.searchsorted(np.cumsum(sizes), places, side="right")


def _window_anchors(raws: list[bytes], width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The texts' bytes, each window's start and text, and the hash of its anchor."""
    data, sizes = _joined(raws)
    starts = window_starts(sizes, width)
    if not len(starts):
        return data, starts, starts, np.array([], np.uint64)
    anchors = sliding_min(_parts(data, width), width - min(ANCHOR_BYTES, width) + 1)[starts]
    return data, starts, np.searchsorted(np.cumsum(sizes), starts, side="right"), anchors


def _changes(*columns: np.ndarray) -> np.ndarray:
    """Where any of the columns differs from the row before."""
    new = np.ones(len(columns[0]), bool)
    new[1:] = np.logical_or.reduce([c[1:] != c[:-1] for c in columns])
    return np.flatnonzero(new)


def _list_anchors(width: int, shards: int):
    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            raws = [r or b"" for r in frame["_raw"]]
            for a, b in chunks(np.array([len(r) for r in raws]), CHUNK_BYTES):
                anchors, owner = _anchor_places(raws[a:b], width)
                keys = frame["_key"].to_numpy(np.int64)[a:b][owner]
                yield pd.DataFrame([(s, anchors[i].astype("<u8").tobytes(), keys[i].astype("<i8").tobytes())
                                    for s, i in dealt(anchors, shards)], columns=["shard", "anchors", "keys"])
    return run


def _shared(frame: pd.DataFrame) -> pd.DataFrame:
    """The anchors of one shard that occur twice or more, with their documents."""
    anchors = np.frombuffer(b"".join(frame["anchors"]), "<u8")
    _, which, times = np.unique(anchors, return_inverse=True, return_counts=True)
    met = times[which] > 1
    return pd.DataFrame({"_key": np.frombuffer(b"".join(frame["keys"]), "<i8")[met], "_anchor": anchors.view("<i8")[met]})


_STRETCH = "group int, _id long, _key long, first int, last int, bytes binary"


def _stretches(width: int, groups: int):
    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Runs of windows that share a repeated anchor, with their bytes.

        Of equal stretches in a chunk, only those of the earliest document
        travel with their bytes; the others are settled.
        """
        for frame in frames:
            raws = unpacked(frame["_text"])
            for a, b in chunks(np.array([len(r) for r in raws]), CHUNK_BYTES):
                part = frame.iloc[a:b]
                data, starts, owner, anchors = _window_anchors(raws[a:b], width)
                if not len(starts):
                    continue
                known = [np.asarray(x, np.int64).view(np.uint64) for x in part["_anchors"]]
                cuts = np.searchsorted(owner, np.arange(b - a + 1))
                near = np.concatenate([np.isin(anchors[i:j], own) for i, j, own in zip(cuts, cuts[1:], known)])
                starts, owner, anchors = starts[near], owner[near], anchors[near]
                if not len(starts):
                    continue
                begins = np.cumsum([0] + [len(r) for r in raws[a:b]])
                first = _changes(owner, anchors, starts - np.arange(len(starts)))
                last = np.append(first[1:], len(starts)) - 1
                ids, keys = part["_id"].to_numpy(np.int64)[owner[first]], part["_key"].to_numpy(np.int64)[owner[first]]
                text = data.tobytes()
                parts = [text[i:j] for i, j in zip(starts[first].tolist(), (starts[last] + width).tolist())]
                least: dict[bytes, int] = {}
                for own, i in zip(parts, ids.tolist()):
                    if i < least.get(own, NO_ID + 1):
                        least[own] = i
                yield pd.DataFrame({
                    "group": (anchors[first] % np.uint64(groups)).astype(np.int32), "_id": ids, "_key": keys,
                    "first": starts[first] - begins[owner[first]], "last": starts[last] - begins[owner[first]],
                    "bytes": [own if least[own] == i else b"" for own, i in zip(parts, ids.tolist())]})
    return run


class SuffixArrays:
    """Sorted suffixes, cut to a fixed length, in levels whose sizes double."""

    def __init__(self):
        self.levels: list[np.ndarray] = []

    def seen(self, suffixes: np.ndarray) -> np.ndarray:
        """Which of the sorted suffixes an earlier batch holds."""
        out = np.zeros(len(suffixes), bool)
        for level in self.levels:
            at = np.minimum(np.searchsorted(level, suffixes), len(level) - 1)
            out |= level[at] == suffixes
        return out

    def add(self, suffixes: np.ndarray) -> None:
        """Take in a sorted batch; arrays merge while the one before is no more than twice as large."""
        while self.levels and len(self.levels[-1]) <= 2 * len(suffixes):
            suffixes = np.sort(np.concatenate([self.levels.pop(), suffixes]), kind="stable")
        if len(suffixes):
            self.levels.append(suffixes)


def _suffixes(texts: list[bytes], width: int) -> np.ndarray:
    """All windows of the texts as fixed-length strings, in order."""
    data = np.frombuffer(b"".join(texts), np.uint8) + np.uint8(1)  # no zero bytes, which numpy strips; UTF-8 has no 255
    starts = window_starts(np.array([len(t) for t in texts]), width)
    rows = np.lib.stride_tricks.sliding_window_view(data, width)[starts]
    return np.ascontiguousarray(rows).view(f"S{width}").ravel()


def _match(width: int):
    def run(frame: pd.DataFrame) -> pd.DataFrame:
        """Runs of windows of one group that also start earlier."""
        settled = frame[frame["bytes"].str.len() == 0]
        found = [(settled["_key"].to_numpy(), settled["first"].to_numpy(), settled["last"].to_numpy())]
        rest = frame[frame["bytes"].str.len() > 0].sort_values(["_id", "_key", "first"], kind="stable")
        index = SuffixArrays()
        for part in _id_batches(rest):
            counts = (part["last"] - part["first"] + 1).to_numpy()
            which = np.repeat(np.arange(len(part)), counts)
            spots = np.arange(len(which)) - np.repeat(np.cumsum(counts) - counts, counts) + part["first"].to_numpy()[which]
            ids, keys = part["_id"].to_numpy()[which], part["_key"].to_numpy()[which]
            suffixes = _suffixes(list(part["bytes"]), width)
            order = np.argsort(suffixes, kind="stable")
            ranked = suffixes[order]
            start = _changes(ranked)
            group = np.repeat(np.arange(len(start)), np.diff(np.append(start, len(ranked))))
            old = index.seen(ranked[start])[group] | (ids[order] > ids[order[start]][group])
            # In the same document: the one before in the array has the same bytes and starts earlier.
            old[1:] |= ((group[1:] == group[:-1]) & (keys[order[1:]] == keys[order[:-1]])
                        & (spots[order[1:]] > spots[order[:-1]]))
            index.add(ranked[start])
            late = np.zeros(len(order), bool)
            late[order] = old
            found.append(runs(keys[late], spots[late]))
        keys, first, last = (np.concatenate(x) for x in zip(*found))
        return pd.DataFrame({"_key": keys, "_first": first, "_last": last})
    return run


def _id_batches(rows: pd.DataFrame) -> Iterator[pd.DataFrame]:
    """Consecutive rows with :data:`BATCH` windows or more; a document is never split."""
    windows = np.cumsum((rows["last"] - rows["first"] + 1).to_numpy())
    new = np.append(_changes(rows["_id"].to_numpy()), len(rows)) if len(rows) else np.array([0])
    start = 0
    for end in new[1:].tolist():
        if end == len(rows) or windows[end - 1] - (windows[start - 1] if start else 0) >= BATCH:
            yield rows.iloc[start:end]
            start = end


def _cut(width: int):
    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            out = []
            for raw, own in zip(unpacked(frame["_text"]), frame["_runs"]):
                kept, spans = raw, 0
                if own is not None and len(own):
                    at = np.array([(r["_first"], r["_last"]) for r in own])
                    gone = covered(len(raw), at[:, 0], at[:, 1], width)
                    kept = np.frombuffer(raw, np.uint8)[~gone].tobytes()
                    spans = int((np.diff(gone.astype(np.int8), prepend=0) == 1).sum())
                out.append((len(raw), len(raw) - len(kept), spans, kept))
            result = pd.DataFrame(out, columns=["n_bytes", "n_removed", "n_spans", "kept"])
            result.insert(0, "doc_id", frame["doc_id"].astype("Int64").to_numpy())
            yield result
    return run


def remove_repeated_substrings(docs: DataFrame, width: int = 100, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, n_bytes, n_removed, n_spans, kept`` for every row of ``docs``.

    A byte of a text's UTF-8 form is removed if it lies in a string of
    ``width`` bytes that also starts earlier: in a document with a smaller
    id, or further ahead in the same one. Strings are judged on the input.
    ``n_spans`` counts the removed runs; ``kept`` joins the remaining bytes,
    which may split a character. Null texts count as empty. Rows without an
    id come after all others; rows that share an id don't remove each
    other's bytes.
    """
    if width < 2:
        raise ValueError("width must be at least 2")
    shards = partitions(docs)
    rows = wrapped(docs, id_col, text_col).select(
        "_key", "_raw", F.col("_row").getField(id_col).cast("long").alias("doc_id"))
    anchors = (rows.select("_key", "_raw").mapInPandas(_list_anchors(width, shards), "shard int, anchors binary, keys binary")
               .groupBy("shard").applyInPandas(_shared, "_key long, _anchor long")
               .groupBy("_key").agg(F.collect_set("_anchor").alias("_anchors")))
    texts = rows.select("_key", "doc_id", packed("_raw").alias("_text"))
    found = (texts.withColumn("_id", F.coalesce("doc_id", F.lit(int(NO_ID)))).join(anchors, "_key")
             .select("_key", "_id", "_text", "_anchors").mapInPandas(_stretches(width, shards * GROUPS), _STRETCH)
             .groupBy("group").applyInPandas(_match(width), "_key long, _first int, _last int"))
    runs_ = found.groupBy("_key").agg(F.collect_set(F.struct("_first", "_last")).alias("_runs"))
    return texts.join(runs_, "_key", "left").select("doc_id", "_text", "_runs").mapInPandas(
        _cut(width), "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")
