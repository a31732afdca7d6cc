"""Helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stationkit.sources.export import new_output_dir


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a fresh folder in the shared checkpoint folder and read it back.

    Later stages then start from files every executor can reach, so a lost
    executor costs a reread and not a recomputation.
    """
    path = new_output_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def row_key(id_col: str = "doc_id", text_col: str = "text") -> Column:
    """A 64-bit key of a row's id and text. Rows that repeat both share the key."""
    return F.xxhash64(F.col(id_col), F.col(text_col))


def wrapped(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """``_row`` (all columns as one struct), ``_key`` and ``_raw`` (the text as bytes).

    Keeping the caller's columns in a struct lets a job add its own columns
    without clashing with theirs.
    """
    return docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("_row"),
                       row_key(id_col, text_col).alias("_key"),
                       F.col(text_col).cast("binary").alias("_raw"))


@F.pandas_udf(T.BinaryType())
def packed(raws: pd.Series) -> pd.Series:
    """Compressed texts, for shuffles; null as empty."""
    pack = zstandard.ZstdCompressor(level=1, write_content_size=True).compress
    return pd.Series([pack(r or b"") for r in raws], dtype=object)


def unpacked(texts: pd.Series) -> list[bytes]:
    unpack = zstandard.ZstdDecompressor().decompress
    return [unpack(t) for t in texts]


def with_text(rows: DataFrame, columns: list[str], text: Column, text_col: str = "text") -> list[Column]:
    """Select list that restores ``columns`` from ``_row`` with a new text.

    A column ``n_chars`` that counts the characters of the text is kept right.
    """
    out = []
    for c in columns:
        value = F.col("_row").getField(c)
        if c == text_col:
            value = text
        elif c == "n_chars":
            value = F.length(text).cast(rows.schema["_row"].dataType[c].dataType)
        out.append(value.alias(c))
    return out


def chunks(sizes: np.ndarray, limit: int) -> Iterator[tuple[int, int]]:
    """Ranges of consecutive rows of about ``limit`` bytes; one longer row forms its own range."""
    start, total = 0, 0
    for i, size in enumerate(sizes.tolist()):
        if i > start and total + size > limit:
            yield start, i
            start, total = i, 0
        total += size
    if start < len(sizes):
        yield start, len(sizes)


def dealt(slots: np.ndarray, shards: int) -> Iterator[tuple[int, np.ndarray]]:
    """Deal unsigned hashes to shards: each shard that gets some, and their positions in order."""
    shard = (slots % np.uint64(shards)).astype(np.int64)
    order = np.argsort(shard, kind="stable")
    cuts = np.searchsorted(shard[order], np.arange(shards + 1))
    for k in range(shards):
        if cuts[k] < cuts[k + 1]:
            yield k, order[cuts[k]:cuts[k + 1]]


def mix64(x: np.ndarray) -> np.ndarray:
    """Spread the bits of unsigned 64-bit integers (the finaliser of SplitMix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def partitions(df: DataFrame) -> int:
    """The session's number of shuffle partitions, which a deployment sizes to its data."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def connected_components(edges: DataFrame) -> DataFrame:
    """``node, component`` of an undirected graph with edges ``a, b`` (long).

    ``component`` is the smallest node reachable. Alternating star
    contraction: each round points neighbours at the smallest node around
    them, first from the smaller side, then from the larger one, until the
    edges form stars. All steps are joins and grouped minima; no adjacency
    list is gathered in one task. Each round is stored.
    """
    now = stored(edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                 .distinct(), "links")
    seen = None
    while True:
        both = now.union(now.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        large = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a")
        now = stored(small.select("a", F.col("m").alias("b")).union(small.where("b <> m").select("b", "m"))
                     .distinct(), "links")
        state = now.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == seen:
            break
        seen = state
    return now.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        now.select("b", "b").distinct())
