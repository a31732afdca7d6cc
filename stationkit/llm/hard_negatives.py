"""Hard negatives: rows of another label that are nearly as close to an anchor as its positives.

Rows lie in chunks and anchors in blocks; each task compares its chunks with
one block after the other, which is all the comparing that a set of queries
against all rows takes. Within a chunk an inverted index keeps, for each
dimension, only rows whose remaining dimensions could still lift a score over
the threshold. Partial scores are accumulated from it, and pairs whose
remaining norms can't reach the threshold are dropped before the rest is
added. The threshold starts high and is lowered until every window of an
anchor holds enough rows; what earlier chunks gave keeps it high from then on.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stationkit.llm.common import stored
from stationkit.llm.vectors import as_rows, numbers, whole_vectors

CHUNK_ROWS = 4096
BLOCK_ROWS = 1024
#: Blocks that are broadcast together: 64 blocks of 64 dimensions take 34 MB.
BROADCAST_BLOCKS = 64
#: Dimensions that share a posting list.
STEP = 8
#: How far the threshold falls between the highest useful score and the lowest, round by round.
FALLS = (0.25, 0.4, 0.6, 1.0)
NONE = np.iinfo(np.int64).min


class NormIndex:
    """Vectors of whole numbers, by dimension, with the norms of what follows each step."""

    def __init__(self, vectors: np.ndarray):
        self.order = np.argsort(-(vectors.astype(float) ** 2).sum(0), kind="stable")
        self.vectors = vectors[:, self.order]
        self.tails = self._tails(self.vectors)

    @staticmethod
    def _tails(vectors: np.ndarray) -> np.ndarray:
        """The norm of each vector's dimensions from each step on; the last is 0."""
        starts = np.arange(0, vectors.shape[1], STEP)
        steps = np.add.reduceat(vectors.astype(float) ** 2, starts, axis=1) if len(starts) else np.zeros((len(vectors), 0))
        sums = np.cumsum(steps[:, ::-1], axis=1)[:, ::-1]
        return np.sqrt(np.pad(sums, ((0, 0), (0, 1))))

    def reaching(self, queries: np.ndarray, least: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Every pair of a query and a vector that scores ``least`` or more: their positions and the score."""
        queries = queries[:, self.order]
        tails = self._tails(queries)
        steps = tails.shape[1] - 1
        # Sums of whole numbers are exact in doubles up to 2**53, and products of norms bound them.
        exact = float if tails[:, 0].max() * self.tails[:, 0].max() < 2 ** 53 else np.int64
        queries, vectors = queries.astype(exact), self.vectors.astype(exact)
        # A posting list leaves out vectors whose dimensions from there on add less than any query asks for.
        norms = tails[:, 0]
        asked = np.where(norms > 0, least / np.maximum(norms, 1e-300), np.where(least > 0, np.inf, -np.inf)).min()
        listed = (self.tails[:, :steps] >= asked * (1 - 1e-9)).sum(1) if asked > 0 else np.full(len(vectors), steps)
        longest_first = np.argsort(-listed, kind="stable")
        vectors, listed = vectors[longest_first], listed[longest_first]
        scores = np.zeros((len(queries), len(vectors)), exact)
        for step in range(steps):
            n = np.searchsorted(-listed, -step, side="left")
            if not n:
                break
            part = slice(step * STEP, (step + 1) * STEP)
            scores[:, :n] += queries[:, part] @ vectors[:n, part].T
        bound = scores + tails[:, listed] * self.tails[longest_first, listed] * (1 + 1e-9)
        q, v = np.nonzero(bound >= least[:, None])
        found = scores[q, v]
        short = np.flatnonzero(listed[v] < steps)
        for piece in np.array_split(short, len(short) // 100_000 + 1):
            found[piece] = np.einsum("ij,ij->i", queries[q[piece]], vectors[v[piece]])
        kept = found >= least[q]
        return q[kept], longest_first[v[kept]], found[kept].astype(np.int64)


class Block:
    """Anchors with their score windows and the best rows found for each window so far."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray, low: np.ndarray, high: np.ndarray, n_best: int):
        self.ids, self.labels, self.vectors, self.low, self.high = ids, labels, vectors, low, high
        self.scores = np.full((*low.shape, n_best), NONE)
        self.rows = np.zeros_like(self.scores)

    def search(self, index: NormIndex, ids: np.ndarray, labels: np.ndarray, same: bool) -> None:
        """Take in the rows of a chunk, of the anchors' own labels or of others."""
        limit = np.linalg.norm(self.vectors.astype(float), axis=1) * index.tails[:, 0].max() + 1
        open_windows = self.low <= self.high
        worst = self.scores[:, :, -1]
        full = ((worst > NONE) | ~open_windows).all(1)
        ceiling = np.minimum(np.where(open_windows, self.high, np.inf).min(1), limit)
        floor = np.maximum(np.where(open_windows, np.maximum(self.low, worst), np.inf).min(1), -limit)
        pending = np.flatnonzero(open_windows.any(1) & (floor <= limit))
        for fall in FALLS:
            if not len(pending):
                break
            least = np.where(full, floor, ceiling - fall * (ceiling - floor))[pending]
            least = floor[pending] if fall == 1.0 else np.maximum(least, floor[pending])
            q, v, score = index.reaching(self.vectors[pending], least)
            allowed = ((labels[v] == self.labels[pending[q]]) == same) & (ids[v] != self.ids[pending[q]])
            q, v, score = q[allowed], v[allowed], score[allowed]
            # An anchor is done when each of its windows has enough rows above the threshold.
            enough = np.ones(len(pending), bool)
            for w in range(self.low.shape[1]):
                inside = (score >= self.low[pending[q], w]) & (score <= self.high[pending[q], w])
                held = (self.scores[pending, w] >= least[:, None]).sum(1) + np.bincount(q[inside], minlength=len(pending))
                enough &= (held >= self.scores.shape[2]) | ~open_windows[pending, w]
            done = enough | full[pending] | (fall == 1.0)
            taken = done[q]
            self._keep(pending[q[taken]], ids[v[taken]], score[taken])
            pending = pending[~done]

    def _keep(self, q: np.ndarray, ids: np.ndarray, scores: np.ndarray) -> None:
        """Merge new rows into the best of each window: higher scores first, then smaller ids."""
        touched = np.unique(q)
        n_best = self.scores.shape[2]
        for w in range(self.low.shape[1]):
            inside = (scores >= self.low[q, w]) & (scores <= self.high[q, w])
            owner = np.concatenate([np.repeat(touched, n_best), q[inside]])
            score = np.concatenate([self.scores[touched, w].ravel(), scores[inside]])
            row = np.concatenate([self.rows[touched, w].ravel(), ids[inside]])
            order = np.lexsort((row, ~score, owner))
            owner, score, row = owner[order], score[order], row[order]
            place = np.arange(len(owner)) - np.searchsorted(owner, owner)
            best = place < n_best
            self.scores[owner[best], w, place[best]], self.rows[owner[best], w, place[best]] = score[best], row[best]

    def found(self) -> pa.RecordBatch:
        q, w, k = np.nonzero(self.scores > NONE)
        return pa.RecordBatch.from_pydict({
            "anchor_id": self.ids[q], "position": w, "row_id": self.rows[q, w, k], "score": self.scores[q, w, k]})


FOUND = "anchor_id long, position long, row_id long, score long"
Windows = Callable[[np.ndarray], tuple[np.ndarray, np.ndarray]]


def _search(same: bool, n_best: int, windows: Windows) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """A job for ``mapInArrow`` over pairs of a chunk and a block: the task's best rows for each window."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        blocks: dict[int, Block] = {}
        last = index = None
        for batch in batches:
            for i in range(batch.num_rows):
                row = batch.slice(i, 1)
                ids, labels = numbers(row["ids"]), numbers(row["labels"])
                if row["chunk"][0].as_py() != last:
                    last, index = row["chunk"][0].as_py(), NormIndex(as_rows(row["vectors"], len(ids)))
                number = row["block"][0].as_py()
                if number not in blocks:
                    anchors = numbers(row["anchor_ids"])
                    low, high = windows(as_rows(row["targets"], len(anchors)))
                    vectors = as_rows(row["anchor_vectors"], len(anchors))
                    blocks[number] = Block(anchors, numbers(row["anchor_labels"]), vectors, low, high, n_best)
                blocks[number].search(index, ids, labels, same)
        for block in blocks.values():
            yield block.found()
    return run


def _compare(chunks: DataFrame, anchors: DataFrame, n_anchors: int, job: Callable) -> DataFrame:
    """Run ``job`` on every chunk with every block of anchors; a bounded set of blocks is broadcast at a time."""
    n_blocks = max(1, math.ceil(n_anchors / BLOCK_ROWS))
    blocks = (anchors.groupBy(F.pmod(F.xxhash64("id"), F.lit(n_blocks)).alias("block"))
              .agg(F.collect_list("id").alias("anchor_ids"), F.collect_list("label").alias("anchor_labels"),
                   F.flatten(F.collect_list("_x")).alias("anchor_vectors"), F.flatten(F.collect_list("targets")).alias("targets")))
    blocks = stored(blocks, "anchor-blocks")
    found = None
    for first in range(0, n_blocks, BROADCAST_BLOCKS):
        last = min(first + BROADCAST_BLOCKS, n_blocks) - 1
        every = F.explode(F.sequence(F.lit(first).cast("bigint"), F.lit(last).cast("bigint")))
        pairs = chunks.withColumn("block", every).join(F.broadcast(blocks.where(F.col("block").between(first, last))), "block")
        part = pairs.mapInArrow(job, FOUND)
        found = part if found is None else found.union(part)
    return found


def _best(found: DataFrame, n: int) -> DataFrame:
    """The ``n`` best rows of each anchor and window over all tasks, numbered by ``rank``."""
    order = Window.partitionBy("anchor_id", "position").orderBy(F.desc("score"), "row_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= n)


def mine_hard_negatives(rows: DataFrame, anchor: Column, n_positives: int = 5, n_negatives: int = 3, low: int = 50, high: int = 95,
                        scale: int = 256, id_col: str = "vec_id", label_col: str = "label", vector_col: str = "embedding") -> DataFrame:
    """For each anchor and each of its nearest rows of the same label, the best rows of other labels.

    A row's score is the inner product with the anchor, of vectors scaled by
    ``scale`` and rounded down. A negative scores from ``low`` to ``high``
    percent of the positive. Higher scores come first, ties by smaller id.
    ``anchor`` says which rows are anchors. Returns ``anchor_id, positive_id,
    rank, negative_id, positive_score, negative_score``; a positive without
    negatives has no row.

    Rows with a null id or label or an unusable vector (see
    :func:`~stationkit.llm.vectors.whole_vectors`) take no part. Of rows that
    share an id the one with the least label and vector counts. An empty table
    gives an empty result, and other columns are ignored. Scores must fit 64 bits.
    """
    if min(n_positives, n_negatives) < 1 or not 0 <= low <= high:
        raise ValueError("need at least one positive and one negative, and 0 <= low <= high")
    named = rows.where(F.col(id_col).isNotNull() & F.col(label_col).isNotNull()).select(
        F.col(id_col).cast("bigint").alias("id"), F.col(label_col).cast("bigint").alias("label"), F.col(vector_col).alias("_vector"),
        F.coalesce(anchor, F.lit(False)).alias("_anchor"))
    unique = (whole_vectors(named, "_vector", scale).groupBy("id")
              .agg(F.min(F.struct("label", "_x", "_anchor")).alias("_row")).select("id", "_row.*"))
    unique = stored(unique, "whole-vectors")
    n_rows, n_anchors = unique.agg(F.count(F.lit(1)), F.count_if("_anchor")).first()
    n_chunks = max(1, math.ceil(n_rows / CHUNK_ROWS))
    chunks = (unique.groupBy(F.pmod(F.xxhash64("id"), F.lit(n_chunks)).alias("chunk"))
              .agg(F.collect_list("id").alias("ids"), F.collect_list("label").alias("labels"), F.flatten(F.collect_list("_x")).alias("vectors")))
    chunks = stored(chunks, "vector-chunks")
    anchors = unique.where("_anchor").select("id", "label", "_x")

    def any_score(targets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return np.full(targets.shape, NONE + 1), np.full(targets.shape, -(NONE + 1))

    def below_positive(targets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return -((-low * targets) // 100), (high * targets) // 100

    near = _compare(chunks, anchors.withColumn("targets", F.array(F.lit(0).cast("bigint"))), n_anchors,
                    _search(True, n_positives, any_score))
    positives = stored(_best(near, n_positives).select("anchor_id", F.col("rank").alias("_nth"), F.col("row_id").alias("positive_id"),
                                                       F.col("score").alias("positive_score")), "positives")
    # Windows in the order of the positives; -1 gives an empty one where an anchor has fewer.
    nth = [F.coalesce(F.max(F.when(F.col("_nth") == n + 1, F.col("positive_score"))), F.lit(-1).cast("bigint")) for n in range(n_positives)]
    targets = positives.groupBy(F.col("anchor_id").alias("id")).agg(F.array(*nth).alias("targets"))
    far = _compare(chunks, anchors.join(targets, "id"), n_anchors, _search(False, n_negatives, below_positive))
    negatives = _best(far, n_negatives).withColumn("_nth", (F.col("position") + 1).cast("int"))
    return (negatives.join(positives, ["anchor_id", "_nth"])
            .select("anchor_id", "positive_id", F.col("rank").cast("int").alias("rank"), F.col("row_id").alias("negative_id"),
                    "positive_score", F.col("score").alias("negative_score")))
