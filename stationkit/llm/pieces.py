"""SentencePiece encoding by search over all segmentations, and exact decoding.

A text's possible segmentations form a lattice: an edge for every vocabulary
piece that matches somewhere. A forward pass gives the best score up to each
position. These scores are the exact remaining cost for a search that walks
back from the end, so an A* search yields segmentations in order of score
without a wasted step. No piece holds a space after another character, so
the lattice falls apart into short stretches; each distinct stretch is
searched once and remembered.
"""

from __future__ import annotations

import heapq
import math
import os
import re
from array import array
from bisect import insort
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SPACE = "▁"
#: Bytes, roughly, of the stretches that a Python worker remembers from one text to the next.
REMEMBERED = 128 << 20
#: Stretches up to this length keep a list of all their pieces while they are searched.
LISTED_CHARS = 1000
#: Log probability that writing one byte by itself costs beyond the rarest piece.
BYTE_PENALTY = 10.0


def load_vocabulary(path: str | None = None) -> tuple[list[str | int | None], list[float]]:
    """Pieces and log probabilities of a SentencePiece model file, by piece id.

    ``path`` defaults to ``piece_bpe_32k.model`` in the folder that
    ``TOKENIZER_DIR`` names. A byte piece is given as its number, a control
    piece as None. The model ranks its pieces by frequency; their log
    probabilities follow from the ranks by Zipf's law.
    """
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    pieces: list[str | int | None] = []
    for i in range(model.vocab_size()):
        text = model.id_to_piece(i)
        pieces.append(int(text[3:5], 16) if model.is_byte(i) else
                      None if model.is_control(i) or model.is_unknown(i) else text)
    norm = math.log(sum(1 / (r + 2) for r in range(len(pieces))))
    ranks = iter(range(len(pieces)))
    scores = [-math.log(next(ranks) + 2) - norm if isinstance(p, str) else -math.log(len(pieces)) - norm - BYTE_PENALTY
              for p in pieces]
    return pieces, scores


class Segmenter:
    """N-best segmentation with one vocabulary."""

    def __init__(self, pieces: list[str | int | None], scores: list[float]):
        self.pieces, self.scores = pieces, scores
        #: What matches: id and score of each piece, and None for a text that only begins one.
        self.edges: dict[str, tuple[tuple[int, ...], float] | None] = {}
        for i, p in enumerate(pieces):
            if isinstance(p, str):
                for n in range(1, len(p)):
                    self.edges.setdefault(p[:n])
                self.edges[p] = (i,), scores[i]
        #: The same by the ends of pieces, for reading backwards.
        self.ends: dict[str, tuple[tuple[int, ...], float] | None] = {}
        for p, piece in self.edges.items():
            if piece:
                for n in range(1, len(p)):
                    self.ends.setdefault(p[-n:])
                self.ends[p] = piece
        self.bytes = {p: i for i, p in enumerate(pieces) if isinstance(p, int)}
        if any(SPACE in p.lstrip(SPACE) for p in self.edges):
            raise ValueError("a piece holds a space after another character")
        long = [p for p in self.edges if len(p) > 1]
        inside = set("".join(long))
        # A stretch may also end between a letter and a sign that follows no letter in any piece.
        after = {b for p in long for a, b in zip(p, p[1:]) if a.isalpha()}
        signs = "".join(re.escape(c) for c in ".,;:!?%&*$#|" if c not in after)
        self.stretches = re.compile((rf"{SPACE}*[^\W\d_]++(?=[{signs}])|" if signs else "")
                                    + (f"{SPACE}+[^{SPACE}\n]*|[^{SPACE}\n]+|\n" if "\n" not in inside
                                       else f"{SPACE}*[^{SPACE}]+|{SPACE}+"))
        self.forget()

    def forget(self) -> None:
        """Start with an empty memory of stretches: each one's number, and by number what was found for it."""
        self.memory: dict[str, int] = {}
        self.remembered = 0
        self.ids, self.ends_at = array("i"), array("q", [0])
        self.totals, self.margins = array("d"), array("d")

    def _spelled(self, char: str) -> tuple[tuple[int, ...], float]:
        ids = tuple(self.bytes[b] for b in char.encode())
        return ids, sum(self.scores[i] for i in ids)

    def _ending(self, stretch: str, at: int) -> Iterator[tuple[int, tuple[tuple[int, ...], float]]]:
        """The start of each piece that ends at a position, and the piece."""
        for start in range(at - 1, -1, -1):
            piece = self.ends.get(stretch[start:at], 0)
            if start == at - 1 and not self.edges.get(stretch[start]):
                yield start, self._spelled(stretch[start])
            elif piece:
                yield start, piece
            if piece == 0:
                break

    def search(self, stretch: str, n: int) -> list[tuple[float, list[int]]]:
        """The ``n`` best segmentations of a text without break points, with their scores.

        Each open way back from the end stands for segmentations of its own,
        the best of which costs exactly what the search expects. So only as
        many ways stay open as results are still to come, and the work grows
        with the text's length, however many segmentations tie.
        """
        size, known = len(stretch), self.edges.get
        best = [0.0] + [-math.inf] * size
        # The pieces that end at each position; of a long stretch they are read again when asked for.
        into: list[list] | None = [[] for _ in range(size + 1)] if size <= LISTED_CHARS else None
        for start in range(size):
            base, end = best[start], start + 1
            piece = known(stretch[start], 0)
            if not piece:
                spelled = self._spelled(stretch[start])
                best[end] = max(best[end], base + spelled[1])
                if into:
                    into[end].append((start, spelled))
            while piece != 0:
                if piece:
                    if base + piece[1] > best[end]:
                        best[end] = base + piece[1]
                    if into:
                        into[end].append((start, piece))
                end += 1
                if end > size:
                    break
                piece = known(stretch[start:end], 0)
        out: list[tuple[float, list[int]]] = []
        count = 0
        ways: list = [(0.0, 0, size, 0.0, None)]
        while ways:
            _, _, at, behind, path = ways.pop(0)
            if not at:
                ids: list[int] = []
                while path:
                    ids += path[0]
                    path = path[1]
                out.append((behind, ids))
                if len(out) == n:
                    break
                continue
            free = n - len(out) - len(ways)
            worst = math.inf if free > 0 else ways[-1][0]
            for start, piece in into[at] if into else self._ending(stretch, at):
                total = piece[1] + behind
                cost = -best[start] - total
                if cost < worst:
                    count += 1
                    insort(ways, (cost, count, start, total, (piece[0], path)))
                    free -= 1
                    if free <= 0:
                        if free < 0:
                            ways.pop()
                            free = 0
                        worst = ways[-1][0]
        return sorted(out, key=lambda found: -found[0])

    def _stretches(self, text: str) -> Iterator[str]:
        """Parts whose segmentations don't depend on each other. A literal piece mark is spelled in bytes."""
        return self.stretches.findall(SPACE + text.replace(" ", SPACE)) if text else []

    def _remember(self, stretch: str | None, ids: Sequence[int], score: float, margin: float) -> int:
        number = len(self.totals)
        self.ids.extend(ids)
        self.ends_at.append(len(self.ids))
        self.totals.append(score)
        self.margins.append(margin)
        if stretch is not None:
            self.memory[stretch] = number
        self.remembered += 150 + 2 * len(stretch or "") + 4 * len(ids)
        return number

    def _best(self, stretch: str) -> int:
        """Search a stretch and remember its best segmentation and the lead over the second best."""
        both = self.search(stretch, 2)
        return self._remember(stretch, both[0][1], both[0][0], both[0][0] - both[1][0] if len(both) > 1 else math.inf)

    def encode(self, text: str) -> tuple[np.ndarray, float, float]:
        """Piece ids of the best segmentation, its log probability, and how far the second best lies behind."""
        if self.remembered > REMEMBERED:
            self.forget()
        found: list[int] = []
        known = self.memory.get
        for k, part in enumerate(text.split(SPACE)):
            if k:
                found.append(self._remember(None, *self._spelled(SPACE), math.inf))
            for stretch in self._stretches(part):
                number = known(stretch)
                found.append(self._best(stretch) if number is None else number)
        if not found:
            return np.array([], "<i4"), 0.0, math.inf
        at = np.array(found)
        # Views for this call only, as the arrays can't grow while they are looked at.
        ends, ids = np.frombuffer(self.ends_at, np.int64), np.frombuffer(self.ids, np.int32)
        sizes = ends[at + 1] - ends[at]
        places = np.repeat(ends[at + 1] - np.cumsum(sizes), sizes) + np.arange(sizes.sum())
        return ids[places], math.fsum(np.frombuffer(self.totals)[at]), float(np.frombuffer(self.margins)[at].min())

    def nbest(self, text: str, n: int) -> list[tuple[float, list[int]]]:
        """The ``n`` best segmentations of a whole text with their log probabilities, best first."""
        out: list[tuple[float, list[int]]] = [(0.0, [])]
        for k, part in enumerate(text.split(SPACE)):
            if k:
                own, score = self._spelled(SPACE)
                out = [(total + score, ids + list(own)) for total, ids in out]
            for stretch in self._stretches(part):
                out = heapq.nlargest(n, ((a + b, x + y) for a, x in out for b, y in self.search(stretch, n)),
                                     key=lambda found: found[0])
        return out

    def decode(self, ids: np.ndarray | list[int]) -> str:
        """The text of piece ids, exactly as it was encoded."""
        own = list(map(self.pieces.__getitem__, np.asarray(ids, int).tolist()))
        try:  # most texts need no bytes
            return "".join(own).replace(SPACE, " ")[1:]
        except TypeError:
            raw = b"".join([bytes([p]) if isinstance(p, int) else p.replace(SPACE, " ").encode() for p in own])
        return SPACE.join(p[1:] for p in raw.decode(errors="replace").split(SPACE))


def encode_documents(docs: DataFrame, vocabulary: str | None = None, id_col: str = "doc_id",
                     text_col: str = "text") -> DataFrame:
    """``doc_id, pieces, n_pieces, score, margin, text`` for every row of ``docs``.

    ``pieces`` are the ids of the best segmentation, ``score`` its log
    probability, ``margin`` the score's lead over the second best (null if
    there is no other). ``text`` is decoded from the ids and equals the
    source text. An empty or null text has no pieces and score 0.
    """
    pieces, scores = load_vocabulary(vocabulary)

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        segmenter = _shared_segmenter(pieces, scores)
        for frame in frames:
            for start in range(0, len(frame), 200):
                part = frame.iloc[start:start + 200]
                found = [segmenter.encode(t or "") for t in part["text"]]
                yield pd.DataFrame({
                    "doc_id": part["doc_id"].astype("Int64").to_numpy(),
                    "pieces": [ids for ids, _, _ in found],
                    "n_pieces": [len(ids) for ids, _, _ in found],
                    "score": [score for _, score, _ in found],
                    "margin": [None if m == math.inf else m for _, _, m in found],
                    "text": [segmenter.decode(ids) for ids, _, _ in found]})

    return docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text")).mapInPandas(
        run, "doc_id long, pieces array<int>, n_pieces int, score double, margin double, text string")


_SEGMENTERS: dict[int, Segmenter] = {}


def _shared_segmenter(pieces: list[str | int | None], scores: list[float]) -> Segmenter:
    """A worker's segmenter for a vocabulary, which remembers stretches from one task to the next."""
    key = hash(tuple(scores)) ^ hash(tuple(pieces))
    if key not in _SEGMENTERS:
        _SEGMENTERS.clear()
        _SEGMENTERS[key] = Segmenter(pieces, scores)
    return _SEGMENTERS[key]
