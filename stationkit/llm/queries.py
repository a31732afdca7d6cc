"""Ready-made corpus jobs over a folder of stored tables.

Each takes a session and the folder that holds ``documents.parquet`` and the
other tables. Texts are reported as digests and counts where the full text
would only repeat the input.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stationkit.llm import (
    decontamination, fertility, hard_negatives, html_text, language_model, line_dedup, passages, pieces, simhash, substrings,
    toxicity, warc, whitening)
from stationkit.sources.export import new_output_dir


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def held_out(parts: int, part: int) -> Column:
    """Whether a document belongs to the part that models never learn from."""
    return F.coalesce(F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(parts)) == part, F.lit(False))


def line_dedup_report(spark: SparkSession, folder: str) -> DataFrame:
    """Lines that ten documents or more share are dropped: counts and a digest of what stays."""
    report = line_dedup.common_line_report(table(spark, folder, "documents"), min_docs=10)
    return report.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def toxicity_lexicon(spark: SparkSession, folder: str) -> toxicity.Lexicon:
    """A lexicon learned from the labelled documents outside the held-out third."""
    labels = table(spark, folder, "labels").select("doc_id", "toxic").where(~held_out(3, 1))
    texts = table(spark, folder, "documents").select("doc_id", "text").where(~held_out(3, 1))
    return toxicity.learn_lexicon(texts.join(labels, "doc_id"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's toxicity from 0 to 1, and whether it reaches 0.7."""
    score = toxicity.toxicity(toxicity_lexicon(spark, folder))
    return (table(spark, folder, "documents")
            .select("doc_id", held_out(3, 1).alias("held_out"), score(F.col("text")).alias("score"))
            .withColumn("predicted", (F.col("score") >= 0.7).cast("int")))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Each benchmark item found in a document, exactly or nearly, with its edit distance."""
    hits = decontamination.benchmark_hits(table(spark, folder, "documents"), table(spark, folder, "benchmark"))
    return hits.select("doc_id", "item_id", "distance")


def piece_encoding(spark: SparkSession, folder: str) -> DataFrame:
    """Every document as vocabulary pieces, with scores and a digest of the text decoded from them."""
    encoded = pieces.encode_documents(table(spark, folder, "documents"))
    return encoded.select("doc_id", "n_pieces", "score", "margin", "pieces", F.sha2("text", 256).alias("decoded_sha256"))


def simhash_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's SimHash of three-word shingles and its group of near duplicates."""
    groups = simhash.near_duplicate_groups(table(spark, folder, "documents"), width=3, max_bits=2)
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def passage_dedup_report(spark: SparkSession, folder: str) -> DataFrame:
    """Words in 50-word passages that an earlier document holds are removed: counts and a digest of the rest."""
    report = passages.remove_repeated_passages(table(spark, folder, "documents"), width=50)
    return report.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's word counts, tokenizer measures and whether the quality rules keep it."""
    verdicts = fertility.quality_verdicts(table(spark, folder, "documents"))
    return verdicts.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                           "base_failed", "kept", "lang", "n_tokens", *fertility.MEASURES)


def substring_dedup_report(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes in 100-byte strings that start earlier in the corpus are removed: counts and a digest of the rest."""
    report = substrings.remove_repeated_substrings(table(spark, folder, "documents"), width=100)
    return report.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's log10 probability, learned from six sevenths of the documents."""
    return language_model.score_documents(table(spark, folder, "documents"), held_out(7, 2))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Every web page's main text and its number of characters."""
    texts = html_text.extract_main_text(table(spark, folder, "pages"))
    return texts.withColumn("n_chars", F.length("text").cast("long"))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Every web page written to a web archive and read back, with its payload's size, digest and the page it revisits."""
    path = new_output_dir(spark, "captures")
    warc.write_captures(table(spark, folder, "pages"), path)
    found = warc.captures(warc.read_records(spark, path, payloads=False))
    revisited = F.regexp_extract("refers_to", r":(\d+):response>$", 1).try_cast("long")
    return found.select(F.element_at("metadata", F.lit("page-id")).try_cast("long").alias("page_id"), "payload_bytes", "payload_digest",
                        "record_type", revisited.alias("refers_to"))


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Every embedding's 32 strongest whitened components; a deviation beyond 64 bits is null."""
    rows = whitening.whiten(table(spark, folder, "embeddings"), n_components=32)
    return rows.select(F.col("id").alias("vec_id"), "component", "n", F.col("deviation").try_cast("long").alias("deviation"), "whitened",
                       "explained", "identity_error")


def hard_negative_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Hard negatives for every fiftieth embedding; the labels of every seventh are wrong on purpose, as noise."""
    rows = table(spark, folder, "embeddings")
    moved = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    return hard_negatives.mine_hard_negatives(rows.withColumn("label", moved), F.col("vec_id") % 50 == 0)
