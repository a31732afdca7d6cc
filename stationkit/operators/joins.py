"""Join helpers that keep the readings table from being shuffled.

Readings are the fact table and grow without bound; station metadata is a
dimension of about a hundred thousand rows for the whole world. Joining
the two is cheapest when the dimension is broadcast to every task, but a
broadcast must be backed by a proven bound, so :func:`bounded_broadcast`
counts the (already narrowed) dimension first and only hints a broadcast
when it is under the limit. Above the limit the plain join is left to the
planner, whose adaptive execution splits skewed partitions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Rows of a narrowed dimension that may be broadcast. A station row with an
# id, a code and a name is well under 200 bytes, so this bounds the
# broadcast at roughly 200 MB.
MAX_BROADCAST_ROWS = 1_000_000


def is_bounded(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> bool:
    """True when ``df`` has at most ``max_rows`` rows.

    Counts at most ``max_rows + 1`` rows, so a large input stops early.
    """
    if max_rows < 0:
        raise ValueError("max_rows must not be negative")
    return df.limit(max_rows + 1).count() <= max_rows


def bounded_broadcast(dim: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """``dim`` with a broadcast hint when its row count is proven small."""
    return F.broadcast(dim) if is_bounded(dim, max_rows) else dim


def partitions_to_group(df: DataFrame) -> int:
    """How many partitions to shuffle the rows of a stored table ``df`` into, so that grouping them fits in memory.

    Readings compress so well that a part of a file that one task reads holds
    tens of millions of them. Given a number, Spark doesn't merge partitions
    by their compressed size either.
    """
    return max(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), 8 * df.rdd.getNumPartitions())
