"""Removal of passages that occur earlier in the corpus, found through a difference cover of positions.

Short windows are hashed only where a position, modulo a period, lies in a difference cover.  For any two
places there is a shift below the period that brings both onto the cover, so two equal passages always
share an aligned short window: the anchor.  Only passages around an anchor that occurs twice are extended
to full width and compared.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from secweave.llm.blocks import Row, answers, ask, each_block, join_blocks, pack_texts
from secweave.llm.words import Words, chunks, join_words, split_words, window_hashes

#: Perfect difference covers: all differences modulo the period are differences of two members.
COVERS = {1: [0], 3: [0, 1], 7: [0, 1, 3], 13: [0, 1, 3, 9], 21: [0, 1, 4, 14, 16], 31: [0, 1, 3, 8, 12, 18]}


def cover_of(width: int) -> tuple[int, np.ndarray]:
    """The longest period that leaves at least a third of ``width`` to the anchors, and its cover as a mask."""
    period = max(p for p in COVERS if 3 * p <= 2 * width or p == 1)
    return period, np.isin(np.arange(period), COVERS[period])


class Passages:
    """The words of a block, the anchors in them and the windows around anchors that repeat."""

    def __init__(self, texts: pa.Array, width: int) -> None:
        self.width = width
        self.parts: list[Words] = [
            split_words(part.column(0), lower=False) for part in chunks(pa.record_batch([texts], ["text"]), "text", 1 << 20)
        ]
        counts = np.concatenate([np.empty(0, np.int64), *[p.counts for p in self.parts]])
        self.hashes = np.concatenate([np.empty(0, np.uint64), *[p.hashes for p in self.parts]])
        self.text = np.repeat(np.arange(len(counts)), counts)
        ends = np.repeat(np.cumsum(counts), counts)
        self.left = ends - np.arange(len(ends))
        self.place = np.repeat(counts, counts) - self.left

    def anchors(self) -> tuple[np.ndarray, np.ndarray]:
        """Where anchors begin, and their hashes."""
        period, cover = cover_of(self.width)
        length = self.width - period + 1
        at = np.flatnonzero(cover[self.place % period] & (self.left >= length))
        return at, window_hashes(self.hashes, length)[at]

    def windows(self, repeated: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where windows begin that hold one of the ``repeated`` anchors, and their hashes."""
        period, _ = cover_of(self.width)
        marks = np.zeros(len(self.hashes) + period + 1, np.int64)
        marks[repeated + 1] = 1
        before = np.cumsum(marks)
        at = np.flatnonzero((before[period:-1] > before[: -period - 1]) & (self.left >= self.width))
        return at, window_hashes(self.hashes, self.width)[at]


def _elsewhere(key: np.ndarray, values: np.ndarray, block: np.ndarray) -> np.ndarray:
    """Whether more than one block has the key."""
    return (np.bincount(key)[key] > 1).astype(np.uint8)


def _later(key: np.ndarray, ids: np.ndarray, block: np.ndarray) -> np.ndarray:
    """Whether another block has the key in a text with a smaller id; at equal ids the smaller block counts."""
    order = np.lexsort((block, ids, key))
    first = np.diff(key[order], prepend=-1) != 0
    answer = np.ones(len(key), np.uint8)
    answer[order[first]] = 0
    return answer


def remove_repeats(docs: DataFrame, width: int = 20, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """Per row: its id, ``n_words``, ``n_removed`` and ``kept``, the words that stay with one space between them.

    A word goes if it lies in a window of ``width`` words that also begins earlier: in a text with a smaller id
    or further ahead in the same text.  Windows are compared as they are in the input, case included.

    Ids are integers.  Rows with one id, or without one, stand in a fixed order of their own, so that one of
    several equal rows keeps its text; rows without an id come last.  Null, empty and short texts lose no
    words, and a null text gives an empty one.  Other columns are not read.
    """
    docs = docs.select(F.col(doc_id).cast("bigint").alias("id"), F.col(text).cast("string").alias("text"))
    blocks = pack_texts(docs, "id")

    def repeated_anchors(passages: Passages, row: Row) -> np.ndarray:
        at, hashes = passages.anchors()
        _, number, times = np.unique(hashes, return_inverse=True, return_counts=True)
        return at[((times > 1) | (answers(row["elsewhere"], np.uint8) > 0))[number]]

    def ask_anchors(row: Row) -> tuple[np.ndarray, np.ndarray]:
        return np.unique(Passages(row["text"].values, width).anchors()[1]), np.empty(0, np.int64)

    def ask_windows(row: Row) -> tuple[np.ndarray, np.ndarray]:
        passages = Passages(row["text"].values, width)
        at, hashes = passages.windows(repeated_anchors(passages, row))
        keys, first = np.unique(hashes, return_index=True)
        ids = row["id"].values.fill_null(np.iinfo(np.int64).max).to_numpy()
        return keys, ids[passages.text[at[first]]]

    def remove(row: Row) -> Iterator[pa.RecordBatch]:
        passages = Passages(row["text"].values, width)
        at, hashes = passages.windows(repeated_anchors(passages, row))
        _, first, number = np.unique(hashes, return_index=True, return_inverse=True)
        again = (answers(row["later"], np.uint8) > 0)[number]
        again |= first[number] != np.arange(len(at))
        change = np.zeros(len(passages.hashes) + 1, np.int64)
        change[at[again]] += 1
        change[at[again] + width] -= 1
        keep = np.cumsum(change[:-1]) == 0
        row_start = word_start = 0
        for part in passages.parts:
            rows, words = len(part.counts), len(part.hashes)
            kept = keep[word_start : word_start + words]
            stay = np.diff(np.concatenate([[0], np.cumsum(kept)])[part.offsets])
            yield pa.RecordBatch.from_arrays(
                [row["id"].values.slice(row_start, rows), pa.array(part.counts), pa.array(part.counts - stay), join_words(part, kept)],
                names=[doc_id, "n_words", "n_removed", "kept"],
            )
            row_start, word_start = row_start + rows, word_start + words

    anchors = ask(blocks, ask_anchors, _elsewhere, "elsewhere")
    marked = join_blocks(blocks, anchors)
    windows = ask(marked, ask_windows, _later, "later")
    return each_block(join_blocks(marked, windows), remove, f"`{doc_id}` bigint, n_words bigint, n_removed bigint, kept string")
