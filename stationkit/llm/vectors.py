"""Embedding vectors as whole numbers, and packed groups of them for numpy."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def whole_vectors(rows: DataFrame, vector_col: str, scale: int, offset: int = 0) -> DataFrame:
    """``rows`` with a usable vector, whose entries ``c`` become ``floor(scale * c) + offset`` in ``_x``.

    A vector that is null or holds null or non-finite entries drops its row.
    A vector shorter than the longest one counts as ending in zeros.
    """
    vector = F.col(f"`{vector_col}`").cast("array<double>")
    finite = F.forall(vector, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    usable = rows.where(vector.isNotNull() & finite)
    length = usable.agg(F.max(F.size(vector))).first()[0] or 0
    whole = F.transform(vector, lambda c: F.floor(c * scale) + offset)
    return usable.withColumn("_x", F.concat(whole, F.array_repeat(F.lit(offset).cast("bigint"), length - F.size(vector))))


def numbers(column: pa.Array) -> np.ndarray:
    """The values of all lists of an Arrow column end to end."""
    return column.flatten().to_numpy(zero_copy_only=False)


def as_rows(column: pa.Array, n: int) -> np.ndarray:
    """The same values as ``n`` rows of equal length."""
    values = numbers(column)
    return values.reshape(n, len(values) // max(n, 1))
