"""Words and shingles of Arrow text columns, hashed with numpy instead of one word at a time.

A text is a run of UTF-8 bytes.  Every separator used here is ASCII, so words can be cut on
bytes; a word's 64-bit hash is a polynomial over its bytes, taken for all words of a chunk at
once from one running sum.  Two different words share a hash with a chance of about 2**-60.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

_BYTES = np.arange(256)
#: Words are runs of anything but space, tab, newline, vertical tab, form feed and return.
SPACED = ~np.isin(_BYTES, [0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D])
#: A-Z to a-z; every other byte stays.
LOWER = np.where((_BYTES >= 65) & (_BYTES <= 90), _BYTES + 32, _BYTES).astype(np.uint8)

_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))
_CODES = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64)
_powers: dict[str, np.ndarray] = {}


def _power(base: np.uint64, key: str, n: int) -> np.ndarray:
    have = _powers.get(key)
    if have is None or len(have) < n:
        have = np.full(max(n, 1 << 20), base, dtype=np.uint64)
        have[0] = 1
        _powers[key] = have = np.cumprod(have, dtype=np.uint64)
    return have[:n]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that every bit depends on every input bit."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All UTF-8 bytes of a string column and the offsets of its rows; a null is an empty text."""
    column = column.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(column.buffers()[1], dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    if not len(offsets):
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    data = column.buffers()[2]
    data = np.frombuffer(data, dtype=np.uint8) if data is not None else np.empty(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def chunks(batch: pa.RecordBatch, column: str, limit: int = 1 << 19) -> Iterator[pa.RecordBatch]:
    """Slices of a batch with about ``limit`` text bytes each; a longer text is a slice of its own."""
    _, offsets = text_bytes(batch.column(column))
    first = 0
    while first < len(batch):
        last = int(np.searchsorted(offsets, offsets[first] + limit, side="right")) - 1
        last = min(max(last, first + 1), len(batch))
        yield batch.slice(first, last - first)
        first = last


@dataclass
class Words:
    """Words of several texts, in order: byte spans, hashes, and the first word of each text."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    offsets: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.offsets)

    @property
    def rows(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.offsets) - 1), self.counts)

    def shingles(self, n: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Hashes of every ``n`` words in a row, the text each is in, and its first word.

        A text of fewer words, but not none, has one shingle: the whole sequence.
        """
        counts, rows = self.counts, self.rows
        here = np.arange(len(self.hashes))
        left = self.offsets[1:][rows] - here
        last = len(self.hashes) - 1
        total = np.zeros(len(here), np.uint64)
        for k in range(n):
            word = np.where(left > k, self.hashes[np.minimum(here + k, last)] if last >= 0 else 0, np.uint64(0))
            total = mix(total * np.uint64(3) + word + np.uint64(k + 1))
        keep = (left >= n) | ((counts[rows] < n) & (left == counts[rows]))
        return total[keep], rows[keep], here[keep]


def split_words(column: pa.Array, word_bytes: np.ndarray = SPACED, lower: bool = True) -> Words:
    """Cut every text of a column into words, A-Z read as a-z when ``lower``."""
    data, bounds = text_bytes(column)
    if lower:
        data = LOWER[data]
    inside = word_bytes[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[bounds] = True
    before = np.concatenate([[False], inside[:-1]]) if len(data) else inside
    after = np.concatenate([inside[1:], [False]]) if len(data) else inside
    starts = np.flatnonzero(inside & (~before | edge[:-1]))
    ends = np.flatnonzero(inside & (~after | edge[1:])) + 1
    running = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_CODES[data] * _power(_BASE, "base", len(data)), out=running[1:])
    hashes = mix((running[ends] - running[starts]) * _power(_INVERSE, "inverse", len(data) + 1)[starts])
    return Words(data, starts, ends, hashes, np.searchsorted(starts, bounds))


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """A hash of the ``width`` words from each place on; the last ``width - 1`` places have none."""
    count = len(hashes)
    if count < width:
        return np.empty(0, np.uint64)
    running = np.zeros(count + 1, np.uint64)
    np.cumsum(hashes * _power(_BASE, "base", count), out=running[1:])
    return mix((running[width:] - running[:-width]) * _power(_INVERSE, "inverse", count)[: count - width + 1])


def join_words(words: Words, keep: np.ndarray) -> pa.Array:
    """Per text, the words marked in ``keep`` with one space between them."""
    starts, lengths = words.starts[keep], (words.ends - words.starts)[keep] + 1
    ends = np.cumsum(lengths)
    places = np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - ends + lengths, lengths)
    data = np.append(words.data, np.uint8(32))[places]
    data[ends - 1] = 32
    # Each text ends before the space behind its last word.
    kept = np.concatenate([[0], np.cumsum(keep)])[words.offsets]
    bounds = np.concatenate([[0], ends])[kept]
    last = bounds[1:][np.diff(kept) > 0] - 1
    data = np.delete(data, last)
    bounds = bounds - np.concatenate([[0], np.cumsum(np.diff(kept) > 0)])
    return pa.Array.from_buffers(pa.large_string(), len(bounds) - 1, [None, pa.py_buffer(bounds.astype(np.int64)), pa.py_buffer(data)]).cast(pa.string())
