"""Periodic runs in texts: stretches of words that repeat themselves, such as looped boilerplate.

How far two places of a text agree is answered by an index over a difference cover of positions.  Only
suffixes at covered places are sorted; any two places reach covered ones after a few words, which are
compared directly, and from there a minimum over neighbouring suffixes tells how far the texts agree.

A run of period q and four or more repetitions holds two places i and i + q with i on the grid 0, 3q, 6q...
The grids of all periods together have about n log n places, so no pair of words is tried twice.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from secweave.llm.arrow import annotate
from secweave.llm.words import join_words, mix, split_words, window_hashes

#: A difference cover: all differences modulo the period are differences of two members.
_PERIOD, _COVER = 13, (0, 1, 3, 9)
_COVERED = np.isin(np.arange(_PERIOD), _COVER)
#: Steps that bring two places, modulo the period, onto the cover.
_SHIFT = np.array([
    [next(s for s in range(_PERIOD) if _COVERED[(i + s) % _PERIOD] and _COVERED[(j + s) % _PERIOD]) for j in range(_PERIOD)]
    for i in range(_PERIOD)
])
#: A run has at least this many words and this many repetitions of its period.
MIN_WORDS, MIN_REPEATS = 6, 4


class CommonLengths:
    """For pairs of places in a sequence, how many words agree from there on.

    The sequence ends with a value that occurs nowhere else.
    """

    def __init__(self, sequence: np.ndarray) -> None:
        size = len(sequence)
        self.sequence = np.concatenate([sequence, np.arange(1, 2 * _PERIOD + 1, dtype=np.uint64)])
        places = np.flatnonzero(_COVERED[np.arange(size) % _PERIOD])
        sample = np.full(size + _PERIOD, -1)
        sample[places] = np.arange(len(places))
        names = np.unique(window_hashes(self.sequence, _PERIOD)[places], return_inverse=True)[1]
        # Ranks by 1, 2, 4... pieces of one period each, until all suffixes differ.
        ranks, step = [names], _PERIOD
        while len(places) and ranks[-1].max() + 1 < len(places):
            after = places + step
            behind = np.where(after < size, ranks[-1][sample[np.minimum(after, size)]] + 1, 0)
            ranks.append(np.unique(ranks[-1] * (len(places) + 1) + behind, return_inverse=True)[1])
            step *= 2
        self.sample, self.rank = sample, ranks[-1]
        order = np.argsort(ranks[-1])
        left, right, same = places[order[:-1]], places[order[1:]], np.zeros(max(len(places) - 1, 0), np.int64)
        for level in range(len(ranks) - 1, -1, -1):
            inside = (left < size) & (right < size)
            equal = inside & (ranks[level][sample[np.minimum(left, size)]] == ranks[level][sample[np.minimum(right, size)]])
            same += equal << level
            left, right = left + equal * (_PERIOD << level), right + equal * (_PERIOD << level)
        self.minima = [same]
        while 2 << (len(self.minima) - 1) <= len(same):
            half, last = 1 << (len(self.minima) - 1), self.minima[-1]
            self.minima.append(np.minimum(last[:-half], last[half:]))

    def _few(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """How many of the next words agree, up to one period."""
        steps = np.arange(_PERIOD)
        differ = self.sequence[a[:, None] + steps] != self.sequence[b[:, None] + steps]
        return np.where(differ.any(1), differ.argmax(1), _PERIOD)

    def __call__(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        found = self._few(a, b)
        far = np.flatnonzero(found == _PERIOD)
        a, b = a[far], b[far]
        shift = _SHIFT[a % _PERIOD, b % _PERIOD]
        first, last = self.rank[self.sample[a + shift]], self.rank[self.sample[b + shift]]
        first, last = np.minimum(first, last), np.maximum(first, last)
        level = np.frexp((last - first).astype(float))[1] - 1
        pieces = np.zeros(len(far), np.int64)
        for k in np.unique(level):
            here, table = level == k, self.minima[k]
            pieces[here] = np.minimum(table[first[here]], table[last[here] - (1 << k)])
        reached = shift + pieces * _PERIOD
        found[far] = reached + self._few(a + reached, b + reached)
        return found


def find_runs(hashes: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Text, first word, length and period of every run, by text, start and period.

    ``hashes`` are the words of several texts; ``offsets`` tells where each begins.
    """
    counts = np.diff(offsets)
    text = np.repeat(np.arange(len(counts)), counts)
    # Between texts stands a value of its own, so that no run crosses a border.
    sequence = mix(np.arange(len(hashes) + len(counts) + 1, dtype=np.uint64) + np.uint64(1 << 40))
    sequence[np.arange(len(hashes)) + text + 1] = hashes
    grid, periods = [], range(1, int(counts.max(initial=0)) // MIN_REPEATS + 1)
    for period in periods:
        step = (MIN_REPEATS - 1) * period
        grid.append(np.flatnonzero(sequence[:-period:step] == sequence[period::step][: len(sequence[:-period:step])]) * step)
    period = np.repeat(np.arange(1, len(grid) + 1), [len(g) for g in grid])
    at = np.concatenate([np.empty(0, np.int64), *grid])
    if not len(at):
        return (np.empty(0, np.int64),) * 4
    ahead = CommonLengths(sequence)(at, at + period)
    # Backwards from i is forwards in the reversed sequence.
    back = CommonLengths(sequence[::-1])(len(sequence) - 1 - at - period, len(sequence) - 1 - at) - 1
    start, length = at - back, back + ahead + period
    keep = length >= np.maximum(MIN_WORDS, MIN_REPEATS * period)
    start, length, period = start[keep], length[keep], period[keep]
    order = np.lexsort((period, length, start))
    start, length, period = start[order], length[order], period[order]
    # A stretch found again at a multiple of its period counts once, with the smallest.
    new = (np.diff(start, prepend=-1) != 0) | (np.diff(length, prepend=-1) != 0)
    start, length, period = start[new], length[new], period[new]
    borders = offsets[:-1] + np.arange(len(counts)) + 1
    owner = np.searchsorted(borders, start, side="right") - 1
    start = start - borders[owner]
    order = np.lexsort((period, start, owner))
    return owner[order], start[order], length[order], period[order]


def collapse_runs(docs: DataFrame, text: str = "text") -> DataFrame:
    """Replace ``text`` by two columns: ``runs`` and ``collapsed``.

    A run is a stretch of words with smallest period ``period`` that holds it four times or more and has six
    words or more; it can't be made longer with that period.  ``runs`` lists (start, length, period) by start
    and period, in words from 0.  ``collapsed`` is the text with the first period of each run only, its words
    joined by one space.

    Null, blank and short texts have no runs; the collapsed form of a null is empty.  Rows are treated one by
    one, so repeated rows and ids do no harm.  Other columns stay, but for any named like the new ones.
    """

    def compute(column: pa.Array) -> list[pa.Array]:
        words = split_words(column, lower=False)
        owner, start, length, period = find_runs(words.hashes, words.offsets)
        change = np.zeros(len(words.hashes) + 1, np.int64)
        np.add.at(change, words.offsets[owner] + start + period, 1)
        np.add.at(change, words.offsets[owner] + start + length, -1)
        bounds = np.searchsorted(owner, np.arange(len(column) + 1))
        fields = [pa.array(v.astype(np.int64)) for v in (start, length, period)]
        runs = pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.StructArray.from_arrays(fields, ["start", "length", "period"]))
        return [runs, join_words(words, np.cumsum(change[:-1]) == 0)]

    return annotate(docs, text, "runs array<struct<start: bigint, length: bigint, period: bigint>>, collapsed string", compute, (text,))
