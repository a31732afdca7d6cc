"""Quality rules from how a public tokenizer sees a text.

Ordinary prose of a language gives a tokenizer much the same work
everywhere: characters per token, tokens that hold only part of a
character, and the entropy of the tokens stay within narrow bands. Texts
far outside the bands of their language and length are rejected, besides
those that simple counts of words and repeats rule out.
"""

from __future__ import annotations

import base64
import os
import unicodedata
from collections import Counter
from collections.abc import Iterator
from functools import cache

import numpy as np
import pandas as pd
import tiktoken
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stationkit.llm.common import stored
from stationkit.llm.simhash import fingerprint
from stationkit.operators.joins import bounded_broadcast

#: How the vocabulary splits a text before merging bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
MEASURES = ("chars_per_token", "partial_share", "entropy")
#: How many interquartile ranges beyond the quartiles a measure may lie.
REACH = 3.0
#: Different texts that a band needs; rows with fewer like them are judged by a wider band.
LEAST_GROUP = 20
#: Bands from narrow to wide: the column that their texts share, if any, and how many sizes they
#: reach to either side (None: all).
WIDENING = (("lang", 0), ("lang", 1), ("lang", 3), ("lang", None), ("script", 1), ("script", 3), ("script", None),
            (None, 1), (None, None))
#: Bands, of some 200 bytes each, that may be broadcast.
MAX_BROADCAST_BANDS = 100_000
SYMBOLS = "#*$%&|<>"


def repeated_words(words: list[bytes], width: int = 5) -> int:
    """Words that lie in a window of ``width`` words which the text holds twice or more."""
    windows = list(zip(*[words[i:] for i in range(width)]))
    if len(set(windows)) == len(windows):
        return 0
    often = Counter(windows)
    last, total = 0, 0
    for i, window in enumerate(windows):
        if often[window] > 1:
            total += i + width - max(i, last)
            last = i + width
    return total


def text_counts(text: str) -> tuple[int, int, int, int, int]:
    """Words, their characters, symbols, repeated lines and repeated words of a text."""
    raw = text.encode()
    words = raw.split()  # of bytes: ASCII white space only
    seen, repeats = set(), 0
    for line in raw.split(b"\n"):
        if line in seen:
            repeats += bool(line.strip())
        seen.add(line)
    return (len(words), len(text) - sum(map(text.count, " \t\n\v\f\r")), sum(map(text.count, SYMBOLS)), repeats,
            repeated_words(words))


@cache
def _letter_script(letter: str) -> str:
    return unicodedata.name(letter, "").split(" ")[0]


def script(text: str) -> str:
    """The script of most letters of a text, as Unicode names begin with it; empty without letters."""
    if text.isascii():
        return "LATIN" if any(map(str.isalpha, text)) else ""
    counts = Counter()
    for letter, n in Counter(text).items():
        if letter.isalpha():
            counts[_letter_script(letter)] += n
    return max(sorted(counts), key=counts.get, default="")


def _measures(encoding: tiktoken.Encoding, partial: np.ndarray, text: str) -> tuple[int, float, float, float]:
    tokens = np.array(encoding.encode_ordinary(text))
    if not len(tokens):
        return 0, 0.0, 0.0, 0.0
    counts = np.unique(tokens, return_counts=True)[1] / len(tokens)
    return len(tokens), len(text) / len(tokens), float(partial[tokens].mean()), float(-(counts * np.log2(counts)).sum())


def load_ranks(path: str | None = None) -> dict[bytes, int]:
    """A vocabulary file of base64 tokens and ranks; by default the multilingual one in ``TOKENIZER_DIR``."""
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def _is_partial(token: bytes) -> bool:
    try:
        token.decode()
        return False
    except UnicodeDecodeError:
        return True


def measure(docs: DataFrame, vocabulary: str | None = None, id_col: str = "doc_id", text_col: str = "text",
            lang_col: str = "lang") -> DataFrame:
    """Counts, tokenizer measures, SimHash fingerprint and script of every row; null texts count as empty."""
    ranks = load_ranks(vocabulary)

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoding = tiktoken.Encoding("own", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
        partial = np.zeros(max(ranks.values()) + 1)
        partial[[rank for token, rank in ranks.items() if _is_partial(token)]] = 1
        names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_tokens", *MEASURES,
                 "fingerprint", "script"]
        for frame in frames:
            rows = [text_counts(t or "") + _measures(encoding, partial, t or "") + (fingerprint((t or "").encode()), script(t or ""))
                    for t in frame["text"]]
            out = pd.DataFrame(rows, columns=names)
            out.insert(0, "doc_id", frame["doc_id"].astype("Int64").to_numpy())
            out.insert(1, "lang", frame["lang"].to_numpy())
            yield out

    return docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"),
                       F.coalesce(F.col(lang_col).cast("string"), F.lit("")).alias("lang")).mapInPandas(
        run, "doc_id long, lang string, n_words long, word_chars long, n_symbols long, n_dup_lines long, "
             "n_repeat_words long, n_tokens long, chars_per_token double, partial_share double, entropy double, "
             "fingerprint long, script string")


def _base_failed() -> Column:
    return (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))


def _band_keys(around: bool) -> Column:
    """The bands of :data:`WIDENING` that a row belongs to, one a row; with ``around``, all that it counts for."""
    keys = []
    for level, (shared, reach) in enumerate(WIDENING):
        for step in range(-reach, reach + 1) if around and reach else [0]:
            keys.append(F.struct(F.lit(level).alias("level"), (F.col(shared) if shared else F.lit("")).alias("shared"),
                                 (F.lit(-1).cast("long") if reach is None else F.col("size") + step).alias("middle")))
    return F.explode(F.array(*keys)).alias("band")


def judge(measured: DataFrame, reach: float = REACH, least_group: int = LEAST_GROUP) -> DataFrame:
    """Adds ``base_failed`` and ``kept`` to the rows of :func:`measure`.

    The bands come from the quartiles over the texts of a language whose
    number of tokens has the same power of the root of two, without those
    that the counts already rule out. Texts with one fingerprint, which are
    copies or nearly so, count once there, so that a text can't set the band
    by being repeated; each row is judged all the same. Where fewer than
    ``least_group`` texts are left, the narrowest wider band with enough
    decides: neighbouring lengths, the whole language, its script, all rows.
    Only a corpus with fewer texts in all rejects none by measure. Quartiles count as at least a hundredth
    of the median (and 0.005) apart, so that nearly equal texts don't reject
    each other.
    """
    rows = measured.withColumn("base_failed", _base_failed()).withColumn(
        "size", F.floor(2 * F.log2(F.greatest("n_tokens", F.lit(1)))))
    quartiles = [F.percentile_approx(m, [0.25, 0.5, 0.75], 2000).alias(m + "_q") for m in MEASURES]
    usable, kind = rows.where(~F.col("base_failed")), ["lang", "script", "size"]
    texts = usable.groupBy(*kind, "fingerprint").agg(F.min(F.struct(*MEASURES)).alias("one"))
    bands = (texts.select("one.*", _band_keys(around=True)).groupBy("band").agg(F.count("*").alias("n"), *quartiles)
             .where(F.col("n") >= least_group))
    narrowest = F.min_by(F.struct(*[m + "_q" for m in MEASURES]), F.col("band.level")).alias("own")
    bands = stored(usable.select(*kind).distinct().select(*kind, _band_keys(around=False)).join(bands, "band")
                   .groupBy(*kind).agg(narrowest).select(*kind, "own.*"), "token-bands")
    # One language and length may hold most rows, so they stay where they are if the bands are few.
    rows = rows.join(bounded_broadcast(bands, MAX_BROADCAST_BANDS), kind, "left")
    fits = F.lit(True)
    for m in MEASURES:
        low, middle, high = (F.col(m + "_q")[i] for i in range(3))
        room = F.greatest(high - low, 0.01 * middle, F.lit(0.005)) * reach
        # A text may always hold fewer partial characters, or more varied tokens, than others.
        above = F.lit(True) if m == "entropy" else F.col(m) <= high + room
        below = F.lit(True) if m == "partial_share" else F.col(m) >= low - room
        fits = fits & F.coalesce(above & below, F.lit(True))
    return rows.withColumn("kept", ~F.col("base_failed") & fits).drop(*[m + "_q" for m in MEASURES], "script", "size", "fingerprint")


def quality_verdicts(docs: DataFrame, vocabulary: str | None = None, reach: float = REACH, id_col: str = "doc_id",
                     text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """Counts, tokenizer measures, ``base_failed`` and ``kept`` for every row of ``docs``.

    ``base_failed``: fewer than ten words, or more than a fifth of the words
    in five-word windows that repeat. ``kept``: not so, and all measures lie
    within the bands of the row's language and length. A null language forms
    a group of its own. Empty and null texts fail.
    """
    return judge(stored(measure(docs, vocabulary, id_col, text_col, lang_col), "token-measures"), reach)
