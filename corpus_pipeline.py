"""Prepare a document corpus for training: filter, deduplicate, decontaminate, encode.

STAGES lists the stages in order. Each takes (spark, docs, folder), works on
all documents that the stage before kept, and returns those it keeps with
the columns of the documents table; the last returns the encoded documents.
run() stores each stage's result and reads it again for the next one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stationkit.llm import decontamination, line_dedup, pieces, queries, simhash, toxicity
from stationkit.llm.common import stored


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that score 0.7 or more for toxicity."""
    return toxicity.drop_toxic(docs, queries.toxicity_lexicon(spark, folder))


def drop_common_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop lines that ten documents or more share; every document stays."""
    return line_dedup.drop_common_lines(docs, min_docs=10)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group whose fingerprints lie within two bits of each other."""
    return simhash.keep_one_per_group(docs, width=3, max_bits=2)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold a benchmark item, exactly or nearly."""
    return decontamination.drop_contaminated(docs, queries.table(spark, folder, "benchmark"))


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Encode the remaining documents as vocabulary pieces."""
    return pieces.encode_documents(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", drop_common_lines),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("encoding", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents table in ``folder``."""
    docs = queries.table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), f"corpus-{name}")
    return docs
