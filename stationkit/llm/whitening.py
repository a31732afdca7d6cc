"""Whiten embeddings: uncorrelated components of unit variance.

Equal vectors are grouped first. The covariance weighs each distinct vector
by how often it occurs, each is whitened once, and the rows take the result
of their vector. Vectors are whole numbers here and centred on whole numbers
near their mean, so that the sums behind the covariance are exact and don't
depend on how the rows are spread over tasks.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from decimal import Decimal
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationkit.llm.common import stored
from stationkit.llm.vectors import as_rows, whole_vectors

#: A vector that holds more than this share of the rows is joined by broadcast; there are at most as many as its inverse.
HOT_SHARE = 1e-3
#: Vectors multiplied at a time.
PIECE = 4096
Job = Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]


#: Centred entries are smaller than this, so that a vector's own sums fit 64 bits.
WIDEST = 2 ** 26


def _entries(kind: str) -> str:
    return f"i int, j int, value {kind}"


def _as_entries(sums: np.ndarray) -> pa.RecordBatch:
    i, j = np.indices(sums.shape)
    values = pa.array(sums.ravel()) if sums.dtype.kind == "f" else pa.array(
        [Decimal(int(v)) for v in sums.ravel()], pa.decimal128(38, 0))  # whole sums may pass 64 bits
    return pa.RecordBatch.from_pydict({"i": i.ravel().astype(np.int32), "j": j.ravel().astype(np.int32), "value": values})


def _weighted_products(rows: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Weighted sums of the products of every two columns; exact for whole numbers."""
    if rows.dtype.kind == "f":
        return rows.T @ (rows * weights[:, None])
    largest = int(np.abs(rows).max(initial=0))
    if largest >= WIDEST:
        raise OverflowError("the entries differ too much for exact sums; choose a smaller scale")
    bound = largest ** 2 * int(weights.sum())
    # Doubles are exact up to 2**53 and multiply much faster; Python's numbers have no bound.
    kind = float if bound < 2 ** 53 else np.int64 if bound < 2 ** 63 else object
    sums = rows.T.astype(kind) @ (rows.astype(kind) * weights[:, None].astype(kind))
    return sums.astype(object)


def _product_sums(column: str, center: np.ndarray) -> Job:
    """Per task, the weighted sums of products of every two centred entries, and of single entries in the last row and column."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            for start in range(0, batch.num_rows, PIECE):
                part = batch.slice(start, PIECE)
                rows = as_rows(part[column], part.num_rows) - center
                rows = np.hstack([rows, np.ones((len(rows), 1), rows.dtype)])
                weights = part["weight"].to_numpy(zero_copy_only=False)
                sums = _weighted_products(rows, weights)
                total = sums if total is None else total + sums
        if total is not None:
            yield _as_entries(total)
    return run


def _summed(parts: DataFrame, size: int) -> list[list]:
    """The tasks' sums added up by Spark; only one number per pair of dimensions reaches the driver."""
    table = [[0] * size for _ in range(size)]
    for i, j, value in parts.groupBy("i", "j").agg(F.sum("value")).collect():
        table[i][j] = value if isinstance(value, float) else int(value)
    return table


def _components(products: list[list[int]], n: int, limit: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Unit eigenvectors by falling eigenvalue, the eigenvalues, and each one's share of the variance.

    The covariance is computed in fractions from whole sums, so it is correct
    to the last bit. Directions without variance are left out.
    """
    d = len(products) - 1
    if not d or not n:
        return np.zeros((d, 0)), np.zeros(0), np.zeros(0)
    single = products[d]
    covariance = np.array([[float(Fraction(n * products[i][j] - single[i] * single[j], n * n)) for j in range(d)] for i in range(d)])
    values, vectors = np.linalg.eigh(covariance)
    values, vectors = values[::-1], vectors[:, ::-1]
    used = min(limit, int((values > values.max(initial=0) * d * np.finfo(float).eps).sum()))
    largest = np.abs(vectors).argmax(0)
    vectors = vectors * np.where(vectors[largest, np.arange(d)] < 0, -1, 1)  # one sign for each component
    return vectors[:, :used], values[:used], values[:used] / max(np.trace(covariance), np.finfo(float).tiny)


def _whitened(center: np.ndarray, offset: np.ndarray, single: np.ndarray, projection: np.ndarray) -> Job:
    """Per distinct vector: its whitened components, and two whole sums from which its deviation follows."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            near = as_rows(batch["_x"], batch.num_rows) - center
            result = (near - offset) @ projection
            yield pa.RecordBatch.from_pydict({
                "_x": batch["_x"], "weight": batch["weight"],
                "whitened": pa.array(list(result), pa.list_(pa.float64())),
                "squares": (near * near).sum(1), "crossed": near @ single})
    return run


def whiten(rows: DataFrame, n_components: int = 32, scale: int = 64, offset: int = 1_000_000, id_col: str = "vec_id",
           vector_col: str = "embedding") -> DataFrame:
    """One row per input row and component: ``id, component, n, deviation, whitened, explained, identity_error``.

    Entries ``c`` become whole numbers ``floor(scale * c) + offset``; ``n``
    rows have a usable vector. ``whitened`` is the centred vector projected on
    the component and divided by its standard deviation, ``explained`` the
    component's share of the variance. ``deviation`` (decimal, exact) is the
    sum over the dimensions of ``(n * x - sum of x) ** 2``. ``identity_error``
    is the largest entry by which the covariance of the whitened rows, as
    measured over all of them, differs from the identity.

    Rows with an unusable vector are dropped (see
    :func:`~stationkit.llm.vectors.whole_vectors`). Repeated rows and ids
    count and return as often as they occur; a null id stays null. Directions
    without variance give no component, so equal vectors alone, a single row
    or an empty table give no rows. Other columns are ignored.
    """
    if n_components < 1:
        raise ValueError("n_components must be positive")
    spark = rows.sparkSession
    usable = whole_vectors(rows.select(F.col(id_col).alias("id"), F.col(vector_col).alias("_vector")), "_vector", scale, offset)
    usable = stored(usable.select("id", "_x"), "whole-vectors")
    distinct = stored(usable.groupBy("_x").agg(F.count(F.lit(1)).alias("weight")), "distinct-vectors")
    first = distinct.first()
    d = len(first._x) if first else 0
    # Any vector near the mean will do to centre on: the rounded mean keeps the products small.
    means = distinct.select("weight", F.posexplode("_x")).groupBy("pos").agg(
        (F.sum(F.col("col") * F.col("weight")) / F.sum("weight")).alias("mean")).collect()
    center = np.zeros(d, np.int64)
    for pos, mean in means:
        center[pos] = round(mean)
    products = _summed(distinct.mapInArrow(_product_sums("_x", center), _entries("decimal(38,0)")), d + 1)
    n = products[d][d]
    vectors, values, shares = _components(products, n, n_components)
    single = np.array(products[d][:d], np.int64)
    projection = vectors / np.sqrt(values)
    done = distinct.mapInArrow(_whitened(center, single / max(n, 1), single, projection),
                               "_x array<long>, weight long, whitened array<double>, squares long, crossed long")
    done = stored(done, "whitened-vectors")
    size = len(values)
    spread = np.array(_summed(done.mapInArrow(_product_sums("whitened", np.zeros(size)), _entries("double")), size + 1), float)
    mean = spread[size, :size] / max(n, 1)
    error = np.abs(spread[:size, :size] / max(n, 1) - np.outer(mean, mean) - np.eye(size)).max(initial=0)

    # The deviation is n * (n * squares - 2 * crossed) + the squares of the sums, beyond 64 bits for many rows.
    whole = F.lit(n).cast("decimal(19,0)")
    inner = (whole * F.col("squares").cast("decimal(18,0)") - 2 * F.col("crossed").cast("decimal(19,0)")).cast("decimal(27,0)")
    total = F.lit(str(sum(int(s) ** 2 for s in single))).cast("decimal(38,0)")
    deviation = (whole.cast("decimal(10,0)") * inner + total).cast("decimal(38,0)")
    done = done.select("_x", "weight", "whitened", deviation.alias("deviation"))
    hot = F.broadcast(done.where(F.col("weight") > n * HOT_SHARE).drop("weight"))
    others = done.where(F.col("weight") <= n * HOT_SHARE).drop("weight")
    joined = usable.join(hot, "_x").unionByName(usable.join(hot.select("_x"), "_x", "left_anti").join(others, "_x"))
    explained = F.array(*[F.lit(float(s)) for s in shares]) if size else F.array().cast("array<double>")
    return (joined.select("id", "deviation", F.posexplode("whitened").alias("_at", "whitened"))
            .select("id", (F.col("_at") + 1).cast("int").alias("component"), F.lit(n).cast("long").alias("n"), "deviation", "whitened",
                    F.get(explained, F.col("_at")).alias("explained"), F.lit(float(error)).alias("identity_error")))
