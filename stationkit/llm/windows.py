"""Hashes of all words and all windows of many texts at once, with numpy.

A window's hash is a polynomial of its elements modulo 2**64. Running sums
give it for every position in a few vector operations.
"""

from __future__ import annotations

import numpy as np

from stationkit.llm.common import mix64

_BASE = 0x9E3779B97F4A7C15
_WHITE = np.zeros(256, bool)
_WHITE[[9, 10, 11, 12, 13, 32]] = True
#: A value for each byte.
BYTE_VALUES = mix64(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))


def _powers(base: int, n: int) -> np.ndarray:
    """1, base, base**2 ... modulo 2**64, kept for later calls."""
    known = _POWERS.get(base)
    if known is None or len(known) < n:
        steps = np.full(max(n, 1 << 16), base, np.uint64)
        steps[0] = 1
        known = _POWERS[base] = np.multiply.accumulate(steps)
    return known[:n]


_POWERS: dict[int, np.ndarray] = {}


def span_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of ``values[start:end]`` for each span."""
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * _powers(_BASE, len(values)), out=sums[1:])
    back = _powers(pow(_BASE, -1, 1 << 64), len(values) + 1)
    return mix64((sums[ends] - sums[starts]) * back[starts] + (ends - starts).astype(np.uint64))


def word_spans(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of each run of bytes between ASCII white space."""
    edge = np.diff(np.concatenate([[True], _WHITE[data], [True]]).astype(np.int8))
    return np.flatnonzero(edge == -1), np.flatnonzero(edge == 1)


class Batch:
    """Texts laid end to end with a space after each, and where each begins."""

    def __init__(self, raws: list[bytes]):
        self.data = np.frombuffer(b" ".join(raws) + b" ", np.uint8)
        self.sizes = np.array([len(r) for r in raws], np.int64)
        self.begins = np.cumsum(self.sizes + 1) - self.sizes - 1

    def words(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """A hash for each word, the text it lies in, and each text's number of words."""
        starts, ends = word_spans(self.data)
        owner = np.searchsorted(self.begins, starts, side="right") - 1
        return (span_hashes(BYTE_VALUES[self.data], starts, ends), owner,
                np.bincount(owner, minlength=len(self.sizes)))


def window_starts(sizes: np.ndarray, width: int) -> np.ndarray:
    """Starts of all windows of ``width`` elements that lie within one of the texts laid end to end."""
    total = int(sizes.sum())
    inside = np.ones(total, bool)
    ends = np.cumsum(sizes)
    for k in range(1, width):
        at = ends - k
        inside[at[(k <= sizes)]] = False
    return np.flatnonzero(inside)


def sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    """The least of each ``width`` consecutive values."""
    done, reach = values, 1
    while reach < width:
        step = min(reach, width - reach)
        done = np.minimum(done[:-step], done[step:])
        reach += step
    return done


def runs(keys: np.ndarray, spots: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Key, first and last spot of each run of consecutive spots. The spots of a key must ascend."""
    if not len(spots):
        return keys, spots, spots
    new = np.ones(len(spots), bool)
    new[1:] = (keys[1:] != keys[:-1]) | (spots[1:] != spots[:-1] + 1)
    first = np.flatnonzero(new)
    return keys[first], spots[first], spots[np.append(first[1:], len(spots)) - 1]


def covered(size: int, firsts: np.ndarray, lasts: np.ndarray, width: int) -> np.ndarray:
    """Which of ``size`` elements lie in a window of ``width`` that starts in one of the runs."""
    steps = np.zeros(size + 1, np.int64)
    np.add.at(steps, firsts, 1)
    np.add.at(steps, np.minimum(lasts + width, size), -1)
    return np.cumsum(steps[:-1]) > 0
