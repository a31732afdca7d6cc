"""Toxicity by a weighted lexicon that is learned from labelled documents.

The lexicon holds words and word beginnings that labelled toxic documents
use far more often than others, with their log odds as weights. Texts are
folded first, so that look-alike letters and digits written for letters
match. All entries are searched at once; a word counts once, with its
heaviest entry, and not at all inside an exception phrase. The summed
weight, alone and for the length of the text, gives the score.
"""

from __future__ import annotations

import math
import re
import unicodedata
from bisect import bisect_right
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import accumulate

import ahocorasick
import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


#: Cyrillic and Greek letters that look like Latin ones, and those.
LOOKALIKES = str.maketrans("авекмнорстухіјѕαβεικνορτυχ", "abekmhopctyxijsabeikvoptux")
#: Digits and signs written for letters.
DIGITS = str.maketrans("013457@$", "oieastas")
_OTHER_SCRIPT = re.compile("[Ͱ-ԯ]")
_SIGNS = re.compile(r"[013457@$]+")
_WORD = re.compile(r"[^\W\d_]+")

#: Labelled documents that are learned from, at most about this many.
SAMPLE_ROWS = 12_000
#: Entries kept in the lexicon, the strongest ones.
LEXICON_SIZE = 5_000
#: Least length of a word beginning, and of the longest one that is tried.
STEM_LENGTHS = range(3, 13)
#: Twice the log likelihood ratio, and the log odds, that an entry needs.
EVIDENCE, ODDS = 22.0, 3.0


def _letters(signs: re.Match) -> str:
    """Digits and signs as letters if a letter follows, or single digits at the end of a word."""
    text, end = signs.string, signs.end()
    if text[end:end + 1].isalpha() or len(signs[0]) == 1 and signs[0].isdigit() and text[signs.start() - 1:signs.start()].isalpha():
        return signs[0].translate(DIGITS)
    return signs[0]


def fold(text: str) -> str:
    """Lower case, with compatibility forms, look-alike letters and digits for letters resolved."""
    if not unicodedata.is_normalized("NFKC", text):
        text = unicodedata.normalize("NFKC", text)
    text = text.lower()
    if _OTHER_SCRIPT.search(text):
        # Only within words that also hold Latin letters; Greek and Cyrillic words stay.
        text = _WORD.sub(lambda m: m[0].translate(LOOKALIKES) if re.search("[a-z]", m[0]) else m[0], text)
    return _SIGNS.sub(_letters, text)


def _features(text: str) -> set[str]:
    """Word beginnings, and whole words with a mark at the end."""
    out = set()
    for word in set(_WORD.findall(fold(text))):
        out.add(word + "$")
        out.update(word[:n] for n in STEM_LENGTHS if n <= len(word))
    return out


@dataclass
class Lexicon:
    """Weights of entries (a word beginning, or a whole word ending in ``$``), exceptions and score parameters."""

    weights: dict[str, float]
    exceptions: tuple[str, ...] = ()
    curve: tuple[float, ...] = (-3.0, 1.0, 0.5)
    _machine: ahocorasick.Automaton | None = field(default=None, repr=False)

    def __getstate__(self):
        return {"weights": self.weights, "exceptions": self.exceptions, "curve": self.curve, "_machine": None}

    def _search(self) -> ahocorasick.Automaton:
        if self._machine is None:
            machine = ahocorasick.Automaton()
            entries: dict[str, list] = {}
            for entry, weight in self.weights.items():
                entries.setdefault(entry.removesuffix("$"), []).append((weight, entry.endswith("$")))
            for phrase in self.exceptions:
                entries.setdefault(fold(phrase), []).append((None, True))
            for text, kinds in entries.items():
                machine.add_word(text, (len(text), kinds))
            if entries:
                machine.make_automaton()
            self._machine = machine
        return self._machine

    def weigh(self, text: str) -> tuple[float, int]:
        """The summed weight of a text's matches, and its number of words."""
        text = fold(text)
        words = text.count(" ") + text.count("\n") + 1
        best: dict[int, float] = {}
        spared = []
        if len(machine := self._search()):
            for end, (length, kinds) in machine.iter(text):
                start = end + 1 - length
                if start and text[start - 1].isalpha():
                    continue
                whole = end + 1 == len(text) or not text[end + 1].isalpha()
                for weight, only_whole in kinds:
                    if only_whole and not whole:
                        continue
                    if weight is None:
                        spared.append((start, end))
                    else:
                        best[start] = max(weight, best.get(start, -math.inf))
        # The furthest end of all exceptions that start no later than a match tells whether one covers it.
        spared.sort()
        starts, ends = [a for a, _ in spared], list(accumulate((b for _, b in spared), max))
        return sum(w for s, w in best.items() if not (k := bisect_right(starts, s)) or ends[k - 1] < s), words

    def score(self, text: str) -> float:
        """0 to 1; a text without matches gets the same low score at any length."""
        total, words = self.weigh(text)
        return float(_logistic(self.curve, np.array([[total, words]]))[0])


def _logistic(curve: tuple[float, ...], seen: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(_shape(seen) @ np.array(curve), -30, 30)))


def _shape(seen: np.ndarray) -> np.ndarray:
    """Constant, total weight and weight for the length, the latter two on a log scale."""
    total = np.maximum(seen[:, 0], 0)
    return np.stack([np.ones(len(seen)), np.log1p(total), np.log1p(100 * total / (seen[:, 1] + 20))], axis=1)


def _fit_curve(seen: np.ndarray, toxic: np.ndarray) -> tuple[float, ...]:
    """Logistic regression by Newton's method; slopes below zero are not allowed."""
    x, w = _shape(seen), np.array([-3.0, 1.0, 0.5])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        slope = x.T @ (toxic - p) - 0.1 * w
        bend = (x * (p * (1 - p))[:, None]).T @ x + 0.1 * np.eye(3)
        step = np.linalg.solve(bend, slope)
        w = w + np.clip(step, -2, 2)
        w[1:] = np.maximum(w[1:], 0)
        if np.abs(step).max() < 1e-6:
            break
    return tuple(w.tolist())


def _count_features(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for frame in frames:
        for start in range(0, len(frame), 2000):
            toxic, clean = Counter(), Counter()
            part = frame.iloc[start:start + 2000]
            for text, label in zip(part["text"], part["toxic"]):
                (toxic if label else clean).update(_features(text))
            names = list(toxic | clean)
            yield pd.DataFrame({"entry": names, "toxic": [toxic[n] for n in names], "clean": [clean[n] for n in names]})


def _without_repeats(found: dict[str, tuple[int, float]]) -> dict[str, float]:
    """Weights of the entries (toxic documents, weight) that others don't make superfluous.

    Of a word's beginnings that the same toxic documents use, the longest
    stays; of those, one that weighs no more than a shorter one goes.
    """
    longest = dict(found)
    for entry, (toxic, _) in found.items():
        if not entry.endswith("$"):
            for n in range(1, len(entry)):
                if longest.get(entry[:n], (None,))[0] == toxic:
                    del longest[entry[:n]]
    return {e: w for e, (_, w) in longest.items()
            if not any(longest.get(e[:n], (0, -math.inf))[1] >= w for n in range(1, len(e)))}


def _phrases(lexicon: Lexicon):
    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Two-word phrases around the matches of each document."""
        for frame in frames:
            rows = []
            for text, label in zip(frame["text"], frame["toxic"]):
                if lexicon.weigh(text)[0] > 0:
                    words = _WORD.findall(fold(text))
                    hit = [lexicon.weigh(w)[0] > 0 for w in words]
                    rows += {(f"{a} {b}", label) for a, b, h, k in zip(words, words[1:], hit, hit[1:]) if h or k}
            yield pd.DataFrame(rows, columns=["phrase", "toxic"]).astype({"toxic": "int32"})
    return run


def learn_lexicon(labelled: DataFrame, sample_rows: int = SAMPLE_ROWS, size: int = LEXICON_SIZE,
                  exceptions: tuple[str, ...] = ()) -> Lexicon:
    """A lexicon from ``text, toxic`` (0 or 1) rows.

    About ``sample_rows`` rows are used, chosen by a hash of their text.
    Entries need strong evidence (:data:`EVIDENCE`). Phrases that only clean
    documents use, at least three times, become exceptions, besides those
    given. Without toxic rows the lexicon is empty and scores stay low.
    """
    usable = labelled.where("text is not null and toxic is not null").select("text", F.col("toxic").cast("int").alias("toxic"))
    total = usable.count()
    share = min(1.0, sample_rows / max(total, 1))
    sample = usable.where(F.pmod(F.xxhash64("text", F.lit("sample")), F.lit(1_000_000)) < round(share * 1_000_000))
    totals = sample.groupBy("toxic").count().collect()
    bad, good = (sum(r["count"] for r in totals if bool(r["toxic"]) == kind) for kind in (True, False))
    if not bad:
        return Lexicon({}, exceptions)
    counted = (sample.mapInPandas(_count_features, "entry string, toxic long, clean long")
               .groupBy("entry").agg(F.sum("toxic").alias("a"), F.sum("clean").alias("b"))
               .where(F.col("a") * good > F.col("b") * bad * 5))
    a, b = F.col("a"), F.col("b")
    expected = (a + b) * (bad / (bad + good))
    evidence = 2 * (a * F.log(a / expected) + F.when(b > 0, b * F.log(b / (a + b - expected))).otherwise(0))
    odds = F.log((a + 0.5) / (bad - a + 0.5)) - F.log((b + 0.5) / (good - b + 0.5))
    rows = (counted.select("entry", "a", evidence.alias("evidence"), odds.alias("odds"))
            .where((F.col("evidence") > EVIDENCE) & (F.col("odds") > ODDS)).orderBy(F.desc("evidence"), "entry").limit(size).collect())
    lexicon = Lexicon(_without_repeats({r["entry"]: (r["a"], r["odds"]) for r in rows}), exceptions)
    spared = (sample.mapInPandas(_phrases(lexicon), "phrase string, toxic int").groupBy("phrase")
              .agg(F.sum("toxic").alias("a"), F.count("*").alias("n")).where("a = 0 and n >= 3")
              .orderBy(F.desc("n"), "phrase").limit(size))
    lexicon = Lexicon(lexicon.weights, exceptions + tuple(r["phrase"] for r in spared.collect()))

    def weighed(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            yield pd.DataFrame([(*lexicon.weigh(t), x) for t, x in zip(frame["text"], frame["toxic"])],
                               columns=["total", "words", "toxic"])

    seen = sample.mapInPandas(weighed, "total double, words long, toxic int").toPandas()
    lexicon.curve = _fit_curve(seen[["total", "words"]].to_numpy(float), seen["toxic"].to_numpy(float))
    return lexicon


def toxicity(lexicon: Lexicon):
    """A column function: the score, 0 to 1, of a text column. Null counts as empty."""
    @F.pandas_udf("double")
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series([lexicon.score(t or "") for t in texts], dtype="float64")
    return of


def drop_toxic(docs: DataFrame, lexicon: Lexicon, threshold: float = 0.7, text_col: str = "text") -> DataFrame:
    """``docs`` without the rows that score ``threshold`` or more."""
    return docs.where(toxicity(lexicon)(F.col(f"`{text_col}`")) < threshold)
