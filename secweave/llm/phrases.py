"""Collocations by relational mining: relations of phrase occurrences, made longer word by word.

An occurrence relation holds, for every block of texts, the sorted positions at which frequent phrases of one
length begin.  Positions jump at the end of a piece, so two occurrences are neighbours only within a piece.
Phrases of the next length come from a merge join of neighbouring occurrences.  They are counted over all
blocks, and a semi-join with the frequent ones gives the next relation, which is written before the next step.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from secweave.llm.blocks import BLOCK_BYTES, Row, answers, ask, each_block, join_blocks, packed
from secweave.llm.blocks import store_blocks, texts_for_a_while, unpack
from secweave.llm.columns import broadcast_up_to
from secweave.llm.words import chunks, mix, split_words

_BYTES = np.arange(256)
#: Pieces end at these characters; words also end at a space or tab.
_ENDS = np.isin(_BYTES, np.frombuffer(b".,;:!?\n\x0b\x0c\r", np.uint8))
_INSIDE = ~(_ENDS | np.isin(_BYTES, [0x20, 0x09]))

_RELATION = "block bigint, position binary, item binary, key binary, total binary, first binary"


def _language_keys(names: pa.Array) -> np.ndarray:
    """A hash per row, equal for equal names."""
    return mix(split_words(names, np.ones(256, bool), lower=False).hashes)


class Occurrences:
    """All words of a block: key, position and place in the text, in order."""

    def __init__(self, row: Row) -> None:
        texts, groups = row["text"].values, row["lang"].values
        table = pa.record_batch([texts, groups], ["text", "lang"])
        keys, breaks, self.parts, rows = [np.empty(0, np.uint64)], [np.empty(0, np.int64)], [], 0
        for part in chunks(table, "text", 1 << 20):
            words = split_words(part.column("text"), _INSIDE)
            ended = np.cumsum(_ENDS[words.data])[words.starts] if len(words.starts) else np.empty(0, np.int64)
            keys.append(mix(words.hashes ^ np.repeat(_language_keys(part.column("lang")), words.counts)))
            breaks.append((np.diff(ended, prepend=-1) != 0) | (np.diff(words.rows, prepend=-1) != 0))
            self.parts.append((words, part.column("lang")))
        self.keys = np.concatenate(keys)
        self.position = np.arange(len(self.keys)) + np.cumsum(np.concatenate(breaks))

    def labels(self, which: np.ndarray) -> tuple[list[str], list[str]]:
        """Language and spelling of the words with the given numbers, which ascend."""
        names, spellings, before = [], [], 0
        for words, groups in self.parts:
            here = which[(which >= before) & (which < before + len(words.hashes))] - before
            names += groups.take(pa.array(words.rows[here])).to_pylist()
            spellings += [words.data[a:b].tobytes().decode() for a, b in zip(words.starts[here], words.ends[here])]
            before += len(words.hashes)
        return names, spellings


def _positions(row: Row, field: str) -> np.ndarray:
    """Positions of a relation, stored as the steps between them."""
    return np.cumsum(unpack(row[field], np.int32), dtype=np.int64)


def _joined(row: Row, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions and keys of phrases whose first and last ``length - 1`` words are frequent."""
    position, item = _positions(row, "position"), unpack(row["item"], np.int32)
    words, word = _positions(row, "word_position"), unpack(row["word_item"], np.int32)
    if not len(position):
        return position, np.empty(0, np.uint64)
    follows = np.append(position[1:] == position[:-1] + 1, False)
    start, item = position[follows], item[follows]
    last = word[np.searchsorted(words, start + length - 1)]
    keys = unpack(row["key"], np.uint64)[item] * np.uint64(3) + unpack(row["word_key"], np.uint64)[last]
    return start, mix(keys + np.uint64(length))


def _totals(least: int):
    """Occurrences of a key in all blocks, or 0 below ``least``; the smallest block gets them as a negative number."""

    def answer(key: np.ndarray, times: np.ndarray, block: np.ndarray) -> np.ndarray:
        order = np.argsort(key, kind="stable")
        starts = np.flatnonzero(np.diff(key[order], prepend=-1))
        totals = np.add.reduceat(times[order], starts)[key]
        first = np.minimum.reduceat(block[order], starts)[key] == block
        return np.where(totals < least, 0, np.where(first, -totals, totals))

    return answer


def _frequent(position: np.ndarray, keys: np.ndarray, totals: np.ndarray) -> tuple[list[np.ndarray], np.ndarray]:
    """Semi-join of occurrences with the frequent keys: the fields of a relation, and a place of each key."""
    distinct, place, number = np.unique(keys, return_index=True, return_inverse=True)
    stays = totals != 0
    item = np.cumsum(stays) - 1
    kept = stays[number]
    steps = np.diff(position[kept], prepend=0).astype(np.int32)
    fields = [steps, item[number][kept].astype(np.int32), distinct[stays], np.abs(totals[stays]), totals[stays] < 0]
    return fields, place[stays]


def _counted(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return np.unique(keys, return_counts=True)


def _word_relation(blocks: DataFrame, least: int) -> DataFrame:
    totals = ask(blocks, lambda row: _counted(Occurrences(row).keys), _totals(least), "totals")

    def relate(row: Row) -> Iterator[pa.RecordBatch]:
        words = Occurrences(row)
        fields, place = _frequent(words.position, words.keys, answers(row["totals"], np.int64))
        order = np.argsort(place)
        names, spellings = (np.array(v, object)[np.argsort(order)] if len(v) else [] for v in words.labels(place[order]))
        strings = [pa.array([list(v)], pa.list_(pa.string())) for v in (names, spellings)]
        yield pa.RecordBatch.from_arrays(
            [pa.array([row["block"].as_py()]), *[packed([f]) for f in fields], *strings],
            names=["block", "position", "item", "key", "total", "first", "lang", "word"],
        )

    return store_blocks(join_blocks(blocks, totals), relate, f"{_RELATION}, lang array<string>, word array<string>")


def _next_relation(shorter: DataFrame, words: DataFrame, length: int, least: int) -> DataFrame:
    fields = ("position", "item", "key")
    both = words.select("block", *[F.col(c).alias(f"word_{c}") for c in fields], *(fields if length == 2 else ()))
    if length > 2:
        both = join_blocks(both, shorter.select("block", *fields))
    totals = ask(both, lambda row: _counted(_joined(row, length)[1]), _totals(least), "totals")

    def relate(row: Row) -> Iterator[pa.RecordBatch]:
        fields, _ = _frequent(*_joined(row, length), answers(row["totals"], np.int64))
        columns = [pa.array([row["block"].as_py()]), *[packed([f]) for f in fields]]
        yield pa.RecordBatch.from_arrays(columns, names=["block", "position", "item", "key", "total", "first"])

    return store_blocks(join_blocks(both, totals), relate, _RELATION)


def _phrases(relations: list[DataFrame]) -> DataFrame:
    """Every frequent phrase of two words or more once, with the counts of its parts.

    A phrase that only ever occurs inside a longer one is left out: the longer one then begins at the same
    place or one word before wherever the phrase occurs, with the same count.
    """
    fields = ("position", "item", "total", "first")
    tables = [r.select("block", *[F.col(c).alias(f"{c}_{k}") for c in fields], *(["lang", "word"] if k == 1 else [])) for k, r in enumerate(relations, 1)]
    longest = len(relations)

    def name(row: Row) -> Iterator[pa.RecordBatch]:
        position = _positions(row, "position_1")
        size = int(position[-1]) + longest + 2 if len(position) else 0
        # Occurrences of the phrase of each length that begins at each position, 0 if it is not frequent.
        counts = np.zeros((longest + 2, size), np.int64)
        word = np.zeros(size, np.int64)
        word[position] = unpack(row["item_1"], np.int32)
        levels = []
        for k in range(1, longest + 1):
            at, item, total = _positions(row, f"position_{k}"), unpack(row[f"item_{k}"], np.int32), unpack(row[f"total_{k}"], np.int64)
            counts[k, at] = total[item]
            distinct, place = np.unique(item, return_index=True)
            levels.append(at[place[unpack(row[f"first_{k}"], np.bool_)[distinct]]])
        for k, at in enumerate(levels[1:], 2):
            total = counts[k, at]
            at = at[(counts[k + 1, at] != total) & (counts[k + 1, at - 1] != total)]
            lefts = np.stack([counts[j, at] for j in range(1, k)], 1)
            rights = np.stack([counts[k - j, at + j] for j in range(1, k)], 1)
            cuts = pa.StructArray.from_arrays([pa.array(lefts.ravel()), pa.array(rights.ravel())], ["l", "r"])
            texts = [row["word"].values.take(pa.array(word[at + j])) for j in range(k)]
            yield pa.RecordBatch.from_arrays(
                [
                    row["lang"].values.take(pa.array(word[at])), pc.binary_join_element_wise(*texts, " "),
                    pa.array(counts[k, at]), pa.ListArray.from_arrays(pa.array(np.arange(len(at) + 1) * (k - 1), pa.int32()), cuts),
                ],
                names=["lang", "phrase", "a", "cuts"],
            )

    return each_block(join_blocks(*tables), name, "lang string, phrase string, a bigint, cuts array<struct<l: bigint, r: bigint>>")


def mine_phrases(docs: DataFrame, longest: int = 5, least: int = 100, text: str = "text", lang: str = "lang") -> DataFrame:
    """Phrases of 2 to ``longest`` words that occur ``least`` times or more in a language, with their scores.

    A-Z count as a-z.  Phrases lie within pieces, which end at ``.,;:!?`` and line ends.  Of all ways to cut a
    phrase in two, the one with the lowest score counts (at ties the shorter first part):
    floor(1000 * a * n / (l * r)), where a, l and r are the occurrences of the phrase and its parts and n is the
    number of words in the language.  Phrases that only occur inside one longer phrase are left out.

    A null language is ``und``; null and blank texts have no words.  Repeated rows count as often as they are
    there.  Other columns are not read.
    """
    docs = docs.select(F.coalesce(F.col(lang).cast("string"), F.lit("und")).alias("lang"), F.col(text).cast("string").alias("text"))

    def count_words(row: Row) -> Iterator[pa.RecordBatch]:
        for words, groups in Occurrences(row).parts:
            yield pa.RecordBatch.from_arrays([groups, pa.array(words.counts)], names=["lang", "n"])

    # Once the words are related, the texts are not needed any more: they would be a third of all files.
    with texts_for_a_while(docs.withColumn("order", F.lit(0)), "order", block_bytes=BLOCK_BYTES // 4) as blocks:
        sizes = each_block(blocks, count_words, "lang string, n bigint").groupBy("lang").agg(F.sum("n").alias("n")).checkpoint()
        relations = [_word_relation(blocks, least)]
    for length in range(2, longest + 1):
        relations.append(_next_relation(relations[-1], relations[0], length, least))
    found = _phrases(relations).join(broadcast_up_to(sizes, 100_000), "lang")
    score = """transform(cuts, (c, k) -> struct(
        (cast(1000 as decimal(4,0)) * cast(a as decimal(16,0)) * cast(n as decimal(17,0)))
            div (cast(c.l as decimal(18,0)) * cast(c.r as decimal(18,0))) as score,
        k, c.l as l, c.r as r))"""
    best = F.array_min(F.expr(score))
    return found.select("lang", "phrase", "a", "n", best.alias("_best")).select("lang", "phrase", "a", "_best.l", "_best.r", "n", "_best.score")
