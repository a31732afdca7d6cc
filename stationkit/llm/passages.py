"""Remove passages that an earlier document already holds, word by word.

Every document is cut into blocks of half a window. The blocks form the
index; the hash of every rolling window of a block's length, at every word
of every document, probes it. A block that is met elsewhere is an anchor.
Any repeated passage of a full window covers such a block in each of its
documents, so only windows around anchors are compared in full. Runs of
equal windows are the maximal exact repeats.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationkit.llm.common import chunks, dealt, packed, partitions, unpacked, wrapped
from stationkit.llm.windows import Batch, covered, runs, sliding_min, span_hashes, window_starts

CHUNK_BYTES = 4 << 20
#: Stands for a missing id, which comes after all others.
NO_ID = np.iinfo(np.int64).max


def _batches(raws: list[bytes]) -> Iterator[tuple[int, int, np.ndarray, np.ndarray, np.ndarray]]:
    """Rows from, to, and their words' hashes, owners and numbers, chunk by chunk."""
    for a, b in chunks(np.array([len(r) for r in raws]), CHUNK_BYTES):
        yield a, b, *Batch(raws[a:b]).words()


def _blocks_and_probes(block: int, shards: int):
    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for a, b, words, owner, sizes in _batches([r or b"" for r in frame["_raw"]]):
                keys, begins = frame["_key"].to_numpy(np.int64)[a:b], np.cumsum(sizes) - sizes
                starts = window_starts(sizes, block)
                hashes = span_hashes(words, starts, starts + block)
                number, rest = np.divmod(starts - begins[owner[starts]], block)
                own = np.flatnonzero(rest == 0)
                # Whether a window occurs once or more often is all that counts, so two copies are enough.
                probes, times = np.unique(hashes, return_counts=True)
                probes = np.concatenate([probes, probes[times > 1]])
                rows = {k: [k, (probes[i] >> np.uint64(32)).astype("<u4").tobytes(), b"", b"", b""]
                        for k, i in dealt(probes, shards)}
                for k, i in dealt(hashes[own], shards):
                    rows[k][2:] = [(hashes[own[i]] >> np.uint64(32)).astype("<u4").tobytes(),
                                   keys[owner[starts[own[i]]]].astype("<i8").tobytes(), number[own[i]].astype("<i4").tobytes()]
                yield pd.DataFrame(rows.values(), columns=["shard", "probes", "blocks", "keys", "numbers"])
    return run


def _anchors(frame: pd.DataFrame) -> pd.DataFrame:
    """The blocks of one shard that were probed more often than by themselves."""
    def whole(column: str, kind: str) -> np.ndarray:
        return np.frombuffer(b"".join(frame[column]), kind)
    probes, times = np.unique(whole("probes", "<u4"), return_counts=True)
    blocks = whole("blocks", "<u4")
    met = times[np.searchsorted(probes, blocks)] > 1 if len(blocks) else np.zeros(0, bool)
    return pd.DataFrame({"_key": whole("keys", "<i8")[met], "_block": whole("numbers", "<i4")[met]})


def _near_anchors(sizes: np.ndarray, blocks: list[np.ndarray], width: int, block: int) -> tuple[np.ndarray, np.ndarray]:
    """Starts of the windows whose blocks are all anchors, and their offsets in their texts."""
    starts = window_starts(sizes, width)
    begins = np.cumsum(sizes) - sizes
    owner = np.searchsorted(begins + sizes, starts, side="right")
    offset = starts - begins[owner]
    room = sizes // block + 2
    base = np.cumsum(room) - room
    anchor = np.zeros(int(room.sum()) + 2, bool)
    for at, own in zip(base, blocks):
        anchor[at + own] = True
    number = -(-offset // block)  # of the first block that lies fully in the window
    first = base[owner] + number
    both = anchor[first] & (anchor[first + 1] | ((number + 2) * block > offset + width))
    return starts[both], offset[both]


def _windows(width: int, block: int, shards: int):
    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Windows near anchors, dealt so that neighbours mostly meet in one shard.

        Of equal windows in a chunk only those of the earliest document are
        sent; the others are settled.
        """
        for frame in frames:
            for a, b, words, owner, sizes in _batches(unpacked(frame["_text"])):
                part = frame.iloc[a:b]
                starts, spots = _near_anchors(sizes, list(part["_blocks"]), width, block)
                if not len(starts):
                    continue
                keys, ids = part["_key"].to_numpy(np.int64)[owner[starts]], part["_id"].to_numpy(np.int64)[owner[starts]]
                hashes = span_hashes(words, starts, starts + width)
                inner = span_hashes(words, at := np.arange(len(words) - block + 1), at + block)
                deal = sliding_min(inner, width - block + 1)[starts]
                order = np.lexsort((ids, hashes))
                new = np.append(True, hashes[order[1:]] != hashes[order[:-1]])
                least = np.empty(len(order), np.int64)
                least[order] = ids[order[np.flatnonzero(new)]][np.cumsum(new) - 1]
                settled = ids > least
                k, first, last = runs(keys[settled], spots[settled])
                yield pd.DataFrame([(int(k[0]) % shards, b"", b"", k.astype("<i8").tobytes(), first.astype("<i4").tobytes(),
                                     last.astype("<i4").tobytes())] if len(k) else [], columns=_WINDOW_COLUMNS)
                sent = np.flatnonzero(~settled)
                yield pd.DataFrame([(s, hashes[i].astype("<u8").tobytes(), ids[i].astype("<i8").tobytes(),
                                     keys[i].astype("<i8").tobytes(), spots[i].astype("<i4").tobytes(), b"")
                                    for s, i in ((s, sent[j]) for s, j in dealt(deal[sent], shards))], columns=_WINDOW_COLUMNS)
    return run


_WINDOW_COLUMNS = ["shard", "hashes", "ids", "keys", "spots", "lasts"]


def _repeats(frame: pd.DataFrame) -> pd.DataFrame:
    """Runs of windows that a document with a smaller id also holds."""
    done = frame[frame["hashes"].str.len() == 0]
    open_ = frame[frame["hashes"].str.len() > 0]
    hashes, ids, keys, spots = (np.frombuffer(b"".join(open_[c]), kind) for c, kind in
                                (("hashes", "<u8"), ("ids", "<i8"), ("keys", "<i8"), ("spots", "<i4")))
    _, which = np.unique(hashes, return_inverse=True)
    least = np.full(int(which.max(initial=-1)) + 1, NO_ID)
    np.minimum.at(least, which, ids)
    late = ids > least[which]
    found = [runs(keys[late], spots[late])] + [
        tuple(np.frombuffer(x, kind) for x, kind in zip(row, ("<i8", "<i4", "<i4")))
        for row in zip(done["keys"], done["spots"], done["lasts"])]
    k, first, last = (np.concatenate(x) for x in zip(*found))
    return pd.DataFrame({"_key": k, "_first": first, "_last": last})


def _keep(width: int):
    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            out = []
            for raw, runs_ in zip(unpacked(frame["_text"]), frame["_runs"]):
                words = raw.split()  # of bytes: ASCII white space only
                kept = words
                if runs_ is not None and len(runs_):
                    spans = np.array([(r["_first"], r["_last"]) for r in runs_])
                    gone = covered(len(words), spans[:, 0], spans[:, 1], width)
                    kept = [w for w, g in zip(words, gone.tolist()) if not g]
                out.append((len(words), len(words) - len(kept), b" ".join(kept).decode(errors="replace")))
            result = pd.DataFrame(out, columns=["n_words", "n_removed", "text"])
            result.insert(0, "doc_id", frame["doc_id"].astype("Int64").to_numpy())
            yield result
    return run


def remove_repeated_passages(docs: DataFrame, width: int = 50, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, n_words, n_removed, text`` for every row of ``docs``.

    Words are runs of anything but ASCII white space. A word is removed if a
    window of ``width`` consecutive words covers it whose words also stand,
    in that order, in a document with a smaller id. Windows are judged on
    the input texts. ``text`` joins the remaining words by one space. Null
    texts count as empty; rows without an id come after all others; rows
    that share an id don't remove each other's words. Windows are compared
    by 64-bit hashes.
    """
    if width < 2:
        raise ValueError("width must be at least 2")
    block, shards = width // 2, partitions(docs)
    rows = wrapped(docs, id_col, text_col).select(
        "_key", "_raw", F.col("_row").getField(id_col).cast("long").alias("doc_id"))
    anchors = (rows.select("_key", "_raw")
               .mapInPandas(_blocks_and_probes(block, shards), "shard int, probes binary, blocks binary, keys binary, numbers binary")
               .groupBy("shard").applyInPandas(_anchors, "_key long, _block int")
               .groupBy("_key").agg(F.collect_set("_block").alias("_blocks")))
    texts = rows.select("_key", "doc_id", packed("_raw").alias("_text"))
    found = (texts.withColumn("_id", F.coalesce("doc_id", F.lit(int(NO_ID)))).join(anchors, "_key")
             .select("_key", "_id", "_text", "_blocks")
             .mapInPandas(_windows(width, block, shards),
                          "shard int, hashes binary, ids binary, keys binary, spots binary, lasts binary")
             .groupBy("shard").applyInPandas(_repeats, "_key long, _first int, _last int"))
    runs_ = found.groupBy("_key").agg(F.collect_set(F.struct("_first", "_last")).alias("_runs"))
    return texts.join(runs_, "_key", "left").select("doc_id", "_text", "_runs").mapInPandas(
        _keep(width), "doc_id long, n_words long, n_removed long, text string")
