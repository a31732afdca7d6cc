"""Near-duplicate documents by SimHash fingerprints and Golay-code keys.

A fingerprint is the bitwise majority of the hashes of a document's word
shingles. To find all fingerprints within two bits of each other, each is
cut into segments of 23, 23 and 18 bits. Two differing bits leave at least
one segment equal, and the other two segments together hold at most two
errors. A key therefore joins one segment as it is with a 23-bit segment
decoded to a nearby codeword of the perfect binary Golay code: any two
vectors within two bits of each other share one of the codewords that lie
nearest to a vector or to one of its one-bit neighbours, of which there are
at most six. Fingerprints that share a key are compared bit by bit.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stationkit.llm.common import connected_components, row_key, stored

#: x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1, which generates the Golay code of length 23.
GENERATOR = 0b110001110101
#: Fingerprints under one key that are compared pair by pair; fuller keys are linked through shared neighbours.
PAIRS_UP_TO = 32
MAX_BITS = 2
#: The bits of each byte value, highest first.
_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1).astype(np.int64)


def fingerprint(raw: bytes, width: int = 3) -> int:
    """The fingerprint of a text in UTF-8, as a signed integer; see :func:`simhash`."""
    words = raw.lower().split()  # of bytes: ASCII letters and white space only
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.append(np.flatnonzero(np.frombuffer(joined, np.uint8) == 32), len(joined))
    starts = np.append(0, ends[:-1] + 1)
    n = max(1, len(words) - width + 1)
    starts, ends = starts[:n].tolist(), ends[min(width, len(words)) - 1:].tolist()
    ones = np.zeros(64, np.int64)
    for i in range(0, n, 1 << 16):
        spans = zip(starts[i:i + (1 << 16)], ends[i:i + (1 << 16)])
        hashes = np.frombuffer(b"".join([xxhash.xxh64_digest(joined[a:b], 42) for a, b in spans]), np.uint8).reshape(-1, 8)
        for byte in range(8):  # the digest's first byte holds the highest bits
            ones[8 * byte:8 * byte + 8] += np.bincount(hashes[:, byte], minlength=256) @ _BITS
    return int(np.packbits(2 * ones > n).view(">i8")[0])


def simhash(text: Column, width: int = 3) -> Column:
    """The 64-bit SimHash of a text's ``width``-word shingles, as a signed long.

    Words are separated by ASCII white space, with A-Z lower-cased. Repeated
    shingles count each time. A text of fewer words is one shingle; one
    without words, or null, has fingerprint zero.
    """
    @F.pandas_udf("long")
    def of(raws: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(r or b"", width) for r in raws], dtype="int64")
    return of(text.cast("binary"))


def _syndrome(v: np.ndarray) -> np.ndarray:
    """Remainder of 23-bit polynomials by the generator; zero for codewords."""
    v = v.copy()
    for bit in range(22, 10, -1):
        v ^= ((v >> bit) & 1) * (GENERATOR << (bit - 11))
    return v


def _corrections() -> np.ndarray:
    """For each syndrome, the one error of at most three bits that causes it."""
    one = 1 << np.arange(23)
    errors = np.unique(np.concatenate([[0], one, (one[:, None] | one).ravel(),
                                       (one[:, None, None] | one[:, None] | one).ravel()]))
    out = np.zeros(2048, np.int64)
    out[_syndrome(errors)] = errors
    return out


def golay_keys(segment: np.ndarray) -> np.ndarray:
    """Codeword numbers near each 23-bit vector: a row of 24, of which at most six differ."""
    near = segment[:, None] ^ np.append(0, 1 << np.arange(23))
    return (near ^ _corrections()[_syndrome(near)]) >> 11


def _keys(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for frame in frames:
        for i in range(0, len(frame), 1 << 14):
            prints = frame["fingerprint"].to_numpy(np.int64)[i:i + (1 << 14)]
            bits = prints.view(np.uint64)
            low = (bits & np.uint64(0x7FFFFF)).astype(np.int64)
            mid = ((bits >> np.uint64(23)) & np.uint64(0x7FFFFF)).astype(np.int64)
            high = (bits >> np.uint64(46)).astype(np.int64)
            for kind, (same, fuzzy) in enumerate(((low, mid), (mid, low), (high, low))):
                keys = (same[:, None] << 12 | golay_keys(fuzzy)) << 2 | kind
                keys.sort(axis=1)
                new = np.ones(keys.shape, bool)
                new[:, 1:] = keys[:, 1:] != keys[:, :-1]
                yield pd.DataFrame({"key": keys[new], "fingerprint": np.repeat(prints, new.sum(1))})


def near_links(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links ``a, b`` between distinct ``fingerprint`` values at most ``max_bits`` (0 to 2) apart.

    Together the links connect exactly the fingerprints that chains of such
    distances connect. Within a key that few fingerprints share, every pair
    is compared. Within a fuller one, two fingerprints are two bits apart
    just if one bit flipped in each gives the same value, so each is listed
    under its one-bit neighbours, where at most 65 can meet.
    """
    if not 0 <= max_bits <= MAX_BITS:
        raise ValueError("max_bits must be 0, 1 or 2")
    distinct = prints.select("fingerprint").distinct()
    keys = distinct.mapInPandas(_keys, "key long, fingerprint long")
    shared = keys.groupBy("key").agg(F.count("*").alias("n")).where("n > 1")
    met = stored(keys.join(shared, "key"), "fingerprint-keys")
    few = (met.where(F.col("n") <= PAIRS_UP_TO).groupBy("key").agg(F.collect_list("fingerprint").alias("all"))
           .select("all", F.explode("all").alias("a")).select("a", F.explode("all").alias("b")).where("a < b"))
    flips = F.concat(F.array(F.lit(0).cast("long")), F.transform(F.sequence(F.lit(0), F.lit(63)),
                                                               lambda i: F.call_function("shiftleft", F.lit(1).cast("long"), i)))
    # Two bits apart at most: all that meet are linked through the least of them.
    partners = F.array(F.array_min("all")) if max_bits == MAX_BITS else F.col("all")
    many = (met.where(F.col("n") > PAIRS_UP_TO).select("fingerprint").distinct()
            .select("fingerprint", F.explode(flips).alias("flip"))
            .groupBy(F.col("fingerprint").bitwiseXOR(F.col("flip")).alias("middle"))
            .agg(F.collect_list("fingerprint").alias("all")).where(F.size("all") > 1)
            .select(partners.alias("partners"), F.explode("all").alias("a"))
            .select("a", F.explode("partners").alias("b")))
    close = F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_bits
    return few.union(many).where(close & (F.col("a") != F.col("b"))).distinct()


def near_duplicate_groups(docs: DataFrame, width: int = 3, max_bits: int = MAX_BITS, id_col: str = "doc_id",
                          text_col: str = "text") -> DataFrame:
    """``doc_id, row_key, fingerprint, component_id, component`` for every row of ``docs``.

    Documents whose fingerprints lie at most ``max_bits`` apart, directly or
    through a chain of others, share a component, named by its smallest
    ``doc_id`` (null if it has none). ``component`` is one of its fingerprints
    and tells groups apart even if ids are missing or repeated. Empty and null texts have fingerprint
    zero and are linked like any other. An empty table gives an empty result.
    """
    prints = stored(docs.select(F.col(id_col).alias("doc_id"), row_key(id_col, text_col).alias("row_key"),
                                simhash(F.col(text_col), width).alias("fingerprint")), "fingerprints")
    groups = connected_components(near_links(prints, max_bits)).withColumnRenamed("node", "fingerprint")
    classes = (prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first"))
               .join(groups, "fingerprint", "left")
               .withColumn("component", F.coalesce("component", "fingerprint")))
    named = classes.groupBy("component").agg(F.min("first").alias("component_id"))
    return prints.join(classes.join(named, "component").select("fingerprint", "component_id", "component"), "fingerprint") \
        .select("doc_id", "row_key", "fingerprint", "component_id", "component")


def keep_one_per_group(docs: DataFrame, width: int = 3, max_bits: int = MAX_BITS, id_col: str = "doc_id",
                       text_col: str = "text") -> DataFrame:
    """``docs`` with one row for each group of near duplicates, that of the smallest id.

    Rows without an id count as one group's last choice. If the chosen row
    is repeated, one copy stays.
    """
    groups = near_duplicate_groups(docs, width, max_bits, id_col, text_col)
    chosen = groups.groupBy("component").agg(
        F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "row_key"))["row_key"].alias("_key")).select("_key")
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("_row"),
                       row_key(id_col, text_col).alias("_key"))
    return rows.join(chosen, "_key").dropDuplicates(["_key"]).select("_row.*")
