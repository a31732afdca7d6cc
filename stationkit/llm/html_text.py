"""Main text of web pages, told from page furniture by structure and by a neighbouring page.

Pages of one site repeat their furniture. Each page is paired with the page
of the same host whose URL path is nearest, the lines of both are aligned by
their longest common subsequence, and shared lines go. Markup corrects the
comparison where it names a line's part: lines within an article element are
text even if another page repeats them, and menus, forms, adverts and the
like are furniture even if they are unique.
"""

from __future__ import annotations

import html
import re
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate
from os.path import commonprefix
from urllib.parse import urlsplit

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stationkit.llm.common import packed, partitions, row_key, stored, unpacked

_TAG = re.compile(r"""<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:[^>"']|"[^"]*"|'[^']*')*+)>|<[/!?][^>]*>|<(/?)([a-zA-Z][^\s/>]*)([^>]*)>""",
                  re.S)
_NAMES = re.compile(r"""(?<![\w-])(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
#: Elements without an end tag.
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
#: Elements that don't interrupt a line.
INLINE = frozenset("a abbr b bdi bdo cite code data del dfn em font i ins kbd mark q s samp small span strong sub sup time tt u var wbr".split())
#: Elements whose content is code, not text.
RAW = frozenset("script style template noscript iframe svg textarea title".split())
#: Elements that hold page furniture.
FURNITURE = RAW | frozenset("head nav header footer aside button select dialog menu".split())
#: Names in a class, id or role that mark furniture, whole or as the last word.
MARKS = frozenset("nav navigation navbar menu header masthead footer contentinfo sidebar complementary aside notice notices cookie "
                  "cookies consent banner ad ads advert adverts advertisement sponsored promo comment comments replies form "
                  "search subscribe newsletter share social related breadcrumb breadcrumbs pagination popup modal".split())
#: Marks of sections in which each entry may be an article of its own.
REMARKS = frozenset(["comment", "comments", "replies"])
#: Marks that tell what a single paragraph says; others, such as search, may name its subject or look.
SAID = frozenset("notice notices cookie cookies consent ad ads advert adverts advertisement sponsored promo comment comments "
                 "replies subscribe newsletter".split())
#: Words before a mark that tell of a layout, as in has-sidebar.
LAYOUT = frozenset("has with without no is hide show".split())
ARTICLE = frozenset(["article", "main"])


def _marks(attributes: str) -> set[str]:
    """The furniture marks among an element's classes, id and role."""
    found = set()
    for names in _NAMES.findall(attributes):
        for name in "".join(names).lower().split():
            *before, last = re.split(r"[_-]+", name.split("--")[0])  # what follows -- names a variant
            if last in MARKS and not LAYOUT & set(before):
                found.add(last)
    return found


@dataclass
class _Section:
    """A form, or an element that only its names mark as furniture: its lines, and which articles it holds."""

    start: int
    remarks: bool
    form: bool
    end: int | None = None
    holds: frozenset[str] = frozenset()


def _settled(lines: list[tuple[str, bool, bool]], sections: list[_Section]) -> list[tuple[str, bool, bool]]:
    """The lines, with those of marked sections as furniture.

    A section that holds the main element, or an article and half of the
    page's text, is the page's frame and no furniture, whatever its name. So
    is a form around nearly all of the text, as some sites wrap each page in
    one. Readers' remarks may be long, and are articles themselves.
    """
    def covered(chosen: list[_Section]) -> list[bool]:
        steps = [0] * (len(lines) + 1)
        for section in chosen:
            steps[section.start] += 1
            steps[len(lines) if section.end is None else section.end] -= 1
        return [n > 0 for n in accumulate(steps[:-1])]

    plain = [s for s in sections if not s.holds and not s.form or s.remarks and "main" not in s.holds]
    sums = [0, *accumulate(0 if furniture or within else len(text)
                           for (text, _, furniture), within in zip(lines, covered(plain)))]
    for section in sections:
        if (section.holds or section.form) and not section.remarks and "main" not in section.holds:
            least = 0.5 if section.holds else 0.9
            if sums[len(lines) if section.end is None else section.end] - sums[section.start] < least * sums[-1]:
                plain.append(section)
    return [(text, article, furniture or within) for (text, article, furniture), within in zip(lines, covered(plain))]


def page_lines(page: str) -> list[tuple[str, bool, bool]]:
    """The lines of a page in order, each with whether it lies in an article and in furniture."""
    out, words = [], []
    stack: list[tuple[str, bool, bool, _Section | None]] = []
    sections: list[_Section] = []
    article = furniture = False
    at = 0

    def close() -> None:
        text = " ".join(html.unescape("".join(words)).split())
        if text:
            out.append((text, article, furniture))
        words.clear()

    while True:
        tag = _TAG.search(page, at)
        words.append(page[at:tag.start() if tag else len(page)])
        if not tag:
            close()
            return _settled(out, sections) if sections else out
        at = tag.end()
        name = (tag[2] or tag[5] or "").lower()
        if not name:
            continue
        if name not in INLINE:
            close()
        if tag[1] or tag[4]:
            for depth in range(len(stack) - 1, -1, -1):
                if stack[depth][0] == name:
                    _, article, furniture, _ = stack[depth]
                    for *_, section in stack[depth:]:
                        if section:
                            section.end = len(out)
                    del stack[depth:]
                    break
        elif name in RAW:
            end = re.compile(rf"</{re.escape(name)}\s*>", re.I).search(page, at)
            at = end.end() if end else len(page)
        elif name not in VOID:
            section = None
            if name not in INLINE and name not in FURNITURE | ARTICLE and name not in ("html", "body"):
                marks = _marks(tag[3] or tag[6] or "")
                if name == "p" and article:
                    marks &= SAID
                if marks or name == "form":
                    section = _Section(len(out), bool(marks & REMARKS), name == "form")
                    sections.append(section)
            stack.append((name, article, furniture, section))
            if name in ARTICLE:
                article = True
                for *_, around in stack:
                    if around:
                        around.holds |= {name}
            if name in FURNITURE:
                furniture = True


def shared_lines(own: list[int], other: list[int]) -> set[int]:
    """Positions in ``own`` that a longest common subsequence with ``other`` holds.

    Bit j of a row tells whether the subsequence stays as long when line j
    joins, so a row takes a few operations on Python's integers. The lines
    that both begin and end with, and those that only one has, are settled
    before, so that rows stay short on long pages.
    """
    least = min(len(own), len(other))
    top = next((i for i in range(least) if own[i] != other[i]), least)
    foot = next((i for i in range(least - top) if own[-1 - i] != other[-1 - i]), least - top)
    out = {*range(top), *range(len(own) - foot, len(own))}
    both = set(own[top:len(own) - foot]) & set(other[top:len(other) - foot])
    places = [i for i in range(top, len(own) - foot) if own[i] in both]
    own, other = [own[i] for i in places], [line for line in other[top:len(other) - foot] if line in both]
    where = defaultdict(int)
    for j, line in enumerate(other):
        where[line] |= 1 << j
    full = (1 << len(other)) - 1
    rows = [full]
    for line in own:
        same = rows[-1] & where.get(line, 0)
        rows.append(((rows[-1] + same) | (rows[-1] - same)) & full)
    i, j = len(own), len(other)
    while i and j:
        if rows[i] >> (j - 1) & 1:
            j -= 1
        elif not rows[i - 1] >> (j - 1) & 1:
            i -= 1
        else:
            i, j = i - 1, j - 1
            out.add(places[i])
    return out


def _address(url: str | None) -> tuple[str, str]:
    try:
        parts = urlsplit(url or "")
        return (parts.hostname or "").removeprefix("www."), parts.path or "/"
    except ValueError:
        return "", url or ""


def _hashes(lines: list[tuple[str, bool, bool]]) -> list[int]:
    return [int.from_bytes(xxhash.xxh3_64_digest(text), "big", signed=True) for text, _, _ in lines]


def _outlines(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for frame in frames:
        places = [_address(u) for u in frame["url"]]
        yield pd.DataFrame({"key": frame["key"], "host": [h for h, _ in places], "path": [p for _, p in places],
                            "lines": [np.array(_hashes(page_lines(t or "")), np.int64) for t in frame["html"]]})


def neighbours(outlines: DataFrame) -> DataFrame:
    """``key`` with the outlines before and after it in the order of hosts and paths.

    The table is sorted by range; rows at the edge of a range find their
    neighbour in the next range's first or last row.
    """
    order = ["host", "path", "key"]
    ranged = stored(outlines.repartitionByRange(partitions(outlines), *order).withColumn("part", F.spark_partition_id()),
                    "page-outlines")
    page = F.struct(*order, "lines")
    within, across = Window.partitionBy("part").orderBy(*order), Window.orderBy("part")
    # One row for each range, so a single window may hold them all.
    edges = (ranged.groupBy("part").agg(F.min(page).alias("first"), F.max(page).alias("last"))
             .select("part", F.lag("last").over(across).alias("left"), F.lead("first").over(across).alias("right")))
    return (ranged.select("key", "part", F.lag(page).over(within).alias("before"), F.lead(page).over(within).alias("after"))
            .join(edges, "part")
            .select("key", F.coalesce("before", "left").alias("before"), F.coalesce("after", "right").alias("after"))
            .dropDuplicates(["key"]))


def _nearest(url: str | None, around: list) -> list[int]:
    """The lines of the neighbour on the same host with the longer common path; the earlier one on a tie."""
    host, path = _address(url)
    same = [p for p in around if p is not None and p["host"] == host]
    return list(max(same, key=lambda p: len(commonprefix([path, p["path"]])))["lines"]) if same else []


def main_text(page: str, other: list[int]) -> str:
    """The main text of a page, given the line hashes of its neighbour.

    A page that shares no line with its neighbour has nothing to be compared
    with, so an article element, if there is one, holds all of its text.
    """
    lines = page_lines(page)
    shared = shared_lines(_hashes(lines), other)
    alone = not shared and any(article and not furniture for _, article, furniture in lines)
    return " ".join(text for i, (text, article, furniture) in enumerate(lines)
                    if not furniture and (article or not alone and i not in shared))


def _texts(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for frame in frames:
        texts = [main_text(raw.decode(), _nearest(url, [a, b])) for raw, url, a, b in
                 zip(unpacked(frame["html"]), frame["url"], frame["before"], frame["after"])]
        yield pd.DataFrame({"page_id": frame["page_id"].astype("Int64").to_numpy(), "url": frame["url"], "text": texts})


def extract_main_text(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """``page_id, url, text`` for every row of ``pages``.

    A page gives the lines that its neighbour doesn't share, and those of an
    article or main element even if shared, both without furniture.
    Character references are decoded, white space becomes one space, and
    lines are joined by one space. A null or empty page gives an empty text.
    A page that is alone on its host gives its article's lines or, without
    an article, all lines that are no furniture. Repeated rows each give
    their text, and an empty table gives no rows.
    """
    rows = pages.select(row_key(id_col, html_col).alias("_content"), F.col(url_col).alias("url"), F.col(html_col).alias("html"),
                        F.col(id_col).cast("long").alias("page_id")) \
        .select(F.xxhash64("_content", "url").alias("key"), "page_id", "url", "html")
    around = neighbours(rows.select("key", "url", "html").mapInPandas(_outlines, "key long, host string, path string, lines array<long>"))
    return (rows.select("key", "page_id", "url", packed(F.col("html").cast("binary")).alias("html")).join(around, "key", "left")
            .select("page_id", "url", "html", "before", "after").mapInPandas(_texts, "page_id long, url string, text string"))
