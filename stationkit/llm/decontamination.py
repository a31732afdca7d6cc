"""Find benchmark items that leaked into documents, exactly or with small edits.

An item may differ from its copy in a document by a number of edits that
its length allows. If an item is split into one piece more than that, at
least one piece is unchanged in every allowed copy. All pieces are searched
at once; around each hit the edit distance to the whole item is checked
with bit-parallel arithmetic, one step for each character of the document.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import ahocorasick
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationkit.llm.common import row_key

#: Characters of benchmark text that one pass over the documents searches for.
BLOCK_CHARS = 8_000_000


def plain(text: str | None) -> str:
    """Lower case, with each run of white space as one space."""
    return " ".join((text or "").lower().split())


def best_distance(item: str, text: str) -> int:
    """The least edit distance between ``item`` and any part of ``text`` (Myers' algorithm).

    Bit i of the vectors tells whether the distance grows or falls from row
    i to row i + 1 of the usual table; Python's integers hold any length.
    """
    if not item:
        return 0
    where = defaultdict(int)
    for i, c in enumerate(item):
        where[c] |= 1 << i
    full, top = (1 << len(item)) - 1, 1 << (len(item) - 1)
    up, down, now = full, 0, len(item)
    best = now
    for c in text:
        same = where.get(c, 0)
        flat = (((same & up) + up) ^ up) | same | down
        grows, falls = down | ~(flat | up) & full, up & flat
        now += bool(grows & top) - bool(falls & top)
        best = min(best, now)
        grows, falls = (grows << 1) & full, (falls << 1) & full
        up, down = falls | ~((same | down) | grows) & full, grows & (same | down)
    return best


def _pieces(item: str, errors: int) -> Iterator[tuple[str, int]]:
    cuts = [len(item) * i // (errors + 1) for i in range(errors + 2)]
    for a, b in zip(cuts, cuts[1:]):
        yield item[a:b], a


def _is_whole(text: str, start: int, end: int) -> bool:
    """Whether no word goes on across either end of a part of the text."""
    return not (start and text[start - 1:start + 1].isalnum() or end < len(text) and text[end - 1:end + 1].isalnum())


class Finder:
    """Searches texts for a set of items, each with its own error budget; short ones only as they are, in whole words."""

    def __init__(self, items: list[tuple[int, str]], error_rate: float, min_chars: int):
        self.min_chars = min_chars
        self.items = [(i, t, int(len(t) * error_rate) if len(t) >= min_chars else 0) for i, t in items]
        where = defaultdict(list)
        for n, (_, text, errors) in enumerate(self.items):
            for piece, start in _pieces(text, errors):
                where[piece].append((n, start))
        self.machine = ahocorasick.Automaton()
        for piece, places in where.items():
            self.machine.add_word(piece, (len(piece), places))
        if where:
            self.machine.make_automaton()

    def find(self, text: str) -> dict[int, int]:
        """The number of each item found, with its least edit distance."""
        found: dict[int, int] = {}
        tried = set()
        if not len(self.machine):
            return found
        for end, (length, places) in self.machine.iter(text):
            for n, start in places:
                item, errors = self.items[n][1:]
                at = end + 1 - length - start
                if found.get(n) == 0 or (n, at) in tried:
                    continue
                tried.add((n, at))
                if len(item) < self.min_chars and not _is_whole(text, at, at + len(item)):
                    continue
                part = text[max(0, at - errors):at + len(item) + errors]
                distance = 0 if item in part else best_distance(item, part)
                if distance <= min(errors, found.get(n, errors)):
                    found[n] = distance
        return found


def _search(items: list[tuple[int, str]], error_rate: float, min_chars: int):
    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        finder = Finder(items, error_rate, min_chars)
        for frame in frames:
            yield pd.DataFrame([(doc, key, finder.items[n][0], distance)
                                for doc, key, text in zip(frame["doc_id"], frame["row_key"], frame["text"]) if text
                                for n, distance in finder.find(plain(text)).items()],
                               columns=["doc_id", "row_key", "item_id", "distance"]).astype({"doc_id": "Int64"})
    return run


def benchmark_hits(docs: DataFrame, benchmark: DataFrame, error_rate: float = 0.05, min_chars: int = 40,
                   id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, row_key, item_id, distance`` for each benchmark item found in a document.

    Texts are compared in lower case with each run of white space as one
    space. An item of ``n`` characters is found where at most
    ``error_rate * n`` edits turn it into a part of the document;
    ``distance`` is the least number. Items of fewer than ``min_chars``
    characters say too little to allow for edits: they are found only as they
    are and where no word goes on at their ends. Null and blank items are
    found nowhere. The benchmark (``item_id, text``) is a stated query
    set: it is read in blocks of bounded size, each searched in all
    documents. Documents without text have no hits; a repeated row has its
    own.
    """
    squeezed = F.trim(F.regexp_replace("text", r"\s+", " "))
    usable = benchmark.select("item_id", squeezed.alias("text")).where(F.length("text") > 0)
    total = usable.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = -(-total // BLOCK_CHARS) or 1
    source = docs.select(F.col(id_col).cast("long").alias("doc_id"), row_key(id_col, text_col).alias("row_key"),
                         F.col(text_col).alias("text"))
    out = None
    for block in range(blocks):
        own = usable.where(F.pmod(F.xxhash64("text"), F.lit(blocks)) == block)
        items = [(r["item_id"], plain(r["text"])) for r in own.distinct().collect()]
        hits = source.mapInPandas(_search(items, error_rate, min_chars), "doc_id long, row_key long, item_id long, distance int")
        out = hits if out is None else out.union(hits)
    return out


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, error_rate: float = 0.05, min_chars: int = 40,
                      id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` without the rows in which :func:`benchmark_hits` finds an item."""
    hits = benchmark_hits(docs, benchmark, error_rate, min_chars, id_col, text_col).select(
        F.col("row_key").alias("_key")).distinct()
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("_row"),
                       row_key(id_col, text_col).alias("_key"))
    return rows.join(hits, "_key", "left_anti").select("_row.*")
