"""Candidate clusters of sets: sets meet at the rare n-grams that they share.

The n-grams stay packed beside their sets.  Each round asks, for all blocks of sets at once, which n-grams
also occur elsewhere, and drops sets that share too few to have a similar partner.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from secweave.llm.blocks import Row, answers, ask, each_block, join_blocks, pack_rows, packed, store_blocks, unpack
from secweave.llm.words import mix

#: N-grams in a block of sets, at most; a larger set is a block of its own.
_BLOCK_GRAMS = 1 << 18
#: Rounds of dropping sets that share too few keys to have a partner.
_ROUNDS = 3
_NODES = "block bigint, node binary, size binary, least binary, key binary"

#: Nodes, how many keys each has, how many of them it must share, and all keys.
Nodes = tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]


def _cut(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    ends = np.cumsum(pc.list_value_length(batch.column("rare")).to_numpy())
    first = 0
    while first < len(batch):
        before = ends[first - 1] if first else 0
        last = max(first + 1, int(np.searchsorted(ends, before + _BLOCK_GRAMS, side="right")))
        yield batch.slice(first, last - first)
        first = last


def _both_levels(row: Row) -> Nodes:
    """A set takes part in two levels as two nodes, so clusters do not chain from short texts to long ones."""
    ids, rare = row["id"].values.to_numpy(), row["rare"].values
    lengths = pc.list_value_length(rare).to_numpy()
    starts, grams = np.cumsum(lengths) - lengths, rare.flatten().to_numpy().view(np.uint64)
    found = []
    for side in ("lower", "upper"):
        level, prefix, least = (field.to_numpy() for field in row[side].values.flatten())
        size = np.minimum(prefix, lengths)
        ends = np.cumsum(size)
        at = np.arange(ends[-1]) + np.repeat(starts - ends + size, size)
        found.append((ids * 2 + level % 2, size, least, mix(grams[at] + np.repeat(mix(level.astype(np.uint64)), size))))
    return tuple(np.concatenate(pair) for pair in zip(*found))


def _stored_nodes(row: Row) -> Nodes:
    return unpack(row["node"], np.int64), unpack(row["size"], np.int64), unpack(row["least"], np.int64), unpack(row["key"], np.uint64)


def _elsewhere(key: np.ndarray, values: np.ndarray, block: np.ndarray) -> np.ndarray:
    return (np.bincount(key)[key] > 1).astype(np.uint8)


def _smallest(key: np.ndarray, nodes: np.ndarray, block: np.ndarray) -> np.ndarray:
    order = np.argsort(key, kind="stable")
    return np.minimum.reduceat(nodes[order], np.flatnonzero(np.diff(key[order], prepend=-1)))[key]


def _drop_lonely(blocks: DataFrame, nodes_of) -> DataFrame:
    """Keep keys that more than one node has, and nodes with enough of them."""
    repeated = ask(blocks, lambda row: (np.unique(nodes_of(row)[3]), np.empty(0, np.int64)), _elsewhere, "elsewhere")

    def drop(row: Row) -> Iterator[pa.RecordBatch]:
        node, size, least, key = nodes_of(row)
        _, number, times = np.unique(key, return_inverse=True, return_counts=True)
        shared = ((times > 1) | (answers(row["elsewhere"], np.uint8) > 0))[number]
        owner = np.repeat(np.arange(len(node)), size)
        left = np.bincount(owner[shared], minlength=len(node))
        stays = left >= least
        fields = [node[stays], left[stays], least[stays], key[shared & stays[owner]]]
        if stays.any():
            yield pa.RecordBatch.from_arrays([pa.array([row["block"].as_py()]), *[packed([f]) for f in fields]], names=["block", "node", "size", "least", "key"])

    return store_blocks(join_blocks(blocks, repeated), drop, _NODES)


def meeting_sets(sets: DataFrame) -> DataFrame:
    """Links (a, b) that connect all sets that may be similar, from rows (id, rare, lower, upper) of sets.

    A node is twice the id, plus 1 for odd levels.  Nodes that share a key are linked to the smallest of them.
    """
    blocks = _drop_lonely(pack_rows(sets, _cut), _both_levels)
    for _ in range(_ROUNDS - 1):
        blocks = _drop_lonely(blocks, _stored_nodes)

    def first_nodes(row: Row) -> tuple[np.ndarray, np.ndarray]:
        node, size, _, key = _stored_nodes(row)
        keys, number = np.unique(key, return_inverse=True)
        smallest = np.full(len(keys), np.iinfo(np.int64).max)
        np.minimum.at(smallest, number, np.repeat(node, size))
        return keys, smallest

    hubs = ask(blocks, first_nodes, _smallest, "hubs")

    def link(row: Row) -> Iterator[pa.RecordBatch]:
        node, size, _, key = _stored_nodes(row)
        hub = answers(row["hubs"], np.int64)[np.unique(key, return_inverse=True)[1]]
        pairs = np.unique(np.stack([hub, np.repeat(node, size)], 1), axis=0)
        yield pa.RecordBatch.from_arrays([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], names=["a", "b"])

    return each_block(join_blocks(blocks, hubs), link, "a bigint, b bigint")
