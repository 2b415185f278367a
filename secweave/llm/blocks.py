"""Blocks of texts that stay in place, and questions that only all blocks together can answer.

A block is one row that holds some megabytes of texts.  Tables of blocks are bucketed by block number, so
joining them moves no data.  ``ask`` lets every block send its distinct keys, packed and sorted, to the
task that is in charge of them; the task answers each key for each block.  A key that all texts share is
sent once per block, however often it occurs, so no key makes one task slow.

Keys are 64-bit hashes: among ten billion different ones, about two or three pairs agree by chance.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from secweave.llm.words import chunks
from secweave.session import scratch_path

#: Bytes of text in a block, at most; a longer text is a block of its own.
BLOCK_BYTES = 8 << 20
#: Groups of keys per shuffle partition.
_SPREAD = 4

Row = dict[str, pa.Scalar]
#: From a block to its sorted distinct keys and an array of values per key.
Question = Callable[[Row], tuple[np.ndarray, np.ndarray]]
#: From (number of the key, values, block) of every entry to an answer for each.
Answer = Callable[[np.ndarray, np.ndarray, np.ndarray], np.ndarray]


def _partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def _stored(rows: DataFrame, folder: str | None = None) -> DataFrame:
    """The rows written to a new folder of the shared checkpoint folder, bucketed by ``block``."""
    spark, name = rows.sparkSession, f"blocks_{uuid.uuid4().hex}"
    writer = rows.write.option("path", folder or scratch_path(spark, "blocks")).option("compression", "zstd")
    writer.bucketBy(_partitions(spark), "block").saveAsTable(name)
    stored = spark.table(name)
    spark.sql(f"DROP TABLE {name}")  # only the name goes: the files are outside the warehouse
    return stored


@contextmanager
def texts_for_a_while(docs: DataFrame, order: str, text: str = "text", block_bytes: int | None = None) -> Iterator[DataFrame]:
    """Blocks as ``pack_texts`` makes them, whose files go when the ``with`` block ends."""
    spark = docs.sparkSession
    folder = scratch_path(spark, "texts")
    try:
        yield pack_texts(docs, order, text, block_bytes, folder)
    finally:
        path = spark._jvm.org.apache.hadoop.fs.Path(folder)
        path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


def pack_texts(docs: DataFrame, order: str, text: str = "text", block_bytes: int | None = None, folder: str | None = None) -> DataFrame:
    """Blocks with one array per column of ``docs``, in the order of the integer column ``order`` (nulls last)."""
    block_bytes = block_bytes or BLOCK_BYTES

    def parts(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        for part in chunks(batch, text, block_bytes):
            yield part.take(pc.sort_indices(part.column(order)))

    return pack_rows(docs, parts, folder)


def pack_rows(rows: DataFrame, parts: Callable[[pa.RecordBatch], Iterator[pa.RecordBatch]], folder: str | None = None) -> DataFrame:
    """Blocks with one array per column of ``rows``; ``parts`` cuts a batch into what one block holds."""
    fields = rows.schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 32
        for batch in batches:
            for part in parts(batch):
                offsets = pa.array([0, len(part)], pa.int32())
                lists = [pa.ListArray.from_arrays(offsets, c) for c in part.columns]
                yield pa.RecordBatch.from_arrays([pa.array([number]), *lists], names=["block", *fields.names])
                number += 1

    types = T.StructType([T.StructField("block", T.LongType()), *[T.StructField(f.name, T.ArrayType(f.dataType)) for f in fields]])
    return _stored(rows.mapInArrow(run, types), folder)


def each_block(blocks: DataFrame, compute: Callable[[Row], Iterator[pa.RecordBatch]], schema: str) -> DataFrame:
    """Rows that ``compute`` makes of every block."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                yield from compute({name: batch.column(name)[i] for name in batch.schema.names})
                pa.default_memory_pool().release_unused()

    return blocks.mapInArrow(run, schema)


def store_blocks(blocks: DataFrame, compute: Callable[[Row], Iterator[pa.RecordBatch]], schema: str) -> DataFrame:
    """A written table of blocks that ``compute`` makes of others; ``schema`` begins with ``block bigint``."""
    return _stored(each_block(blocks, compute, schema))


def join_blocks(blocks: DataFrame, *others: DataFrame) -> DataFrame:
    """Blocks with the columns of other tables of blocks beside them."""
    for other in others:
        blocks = blocks.join(other.hint("shuffle_hash"), "block", "left")
    return blocks


def unpack(value: pa.Scalar, dtype: type) -> np.ndarray:
    """Numbers of a binary field; null has none."""
    return np.frombuffer(value.as_buffer(), dtype) if value.is_valid else np.empty(0, dtype)


def packed(values: Sequence[np.ndarray]) -> pa.Array:
    """One binary field per array."""
    return pa.array([np.ascontiguousarray(v).tobytes() for v in values], pa.binary())


def _by_byte(values: Sequence[np.ndarray]) -> pa.Array:
    """One binary field per array: all first bytes, then all second ones, and so on.

    High bytes of sorted or small numbers are alike, so a shuffle compresses them away.
    """
    return packed([v.view(np.uint8).reshape(len(v), v.itemsize).T for v in values])


def _from_bytes(field: pa.Scalar, dtype: type) -> np.ndarray:
    planes = np.frombuffer(field.as_buffer(), np.uint8).reshape(np.dtype(dtype).itemsize, -1)
    return np.ascontiguousarray(planes.T).view(dtype)[:, 0]


def answers(value: pa.Scalar, dtype: type) -> np.ndarray:
    """The answers to a block's keys, in the order of the keys."""
    return np.concatenate([np.empty(0, dtype), *[_from_bytes(v, dtype) for v in value.values or ()]])


def ask(blocks: DataFrame, question: Question, answer: Answer, name: str) -> DataFrame:
    """A table of blocks with a column ``name`` that ``answers`` reads: the answers to each block's keys."""
    groups = _partitions(blocks.sparkSession) * _SPREAD

    def send(row: Row) -> Iterator[pa.RecordBatch]:
        keys, values = question(row)
        if len(keys):
            group = ((keys >> np.uint64(32)) * np.uint64(groups)) >> np.uint64(32)
            first = np.flatnonzero(np.diff(group, prepend=np.uint64(groups)))
            bounds = list(zip(first, [*first[1:], len(keys)]))
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(group[first].astype(np.int32)), pa.array(np.full(len(first), row["block"].as_py())),
                    _by_byte([keys[a:b] for a, b in bounds]), _by_byte([values[a:b] for a, b in bounds]),
                ],
                names=["group", "block", "keys", "values"],
            )

    def reply(rows: pa.Table) -> pa.Table:
        keys = [_from_bytes(k, np.uint64) for k in rows["keys"]]
        counts = np.array([len(k) for k in keys])
        values = np.concatenate([_from_bytes(v, np.int64) for v in rows["values"]])
        number = np.unique(np.concatenate(keys), return_inverse=True)[1]
        if len(values) < len(number):
            values = np.zeros(len(number), np.int64)
        replies = answer(number, values, np.repeat(rows["block"].to_numpy(), counts))
        return pa.table({"block": rows["block"], "group": rows["group"], "answer": _by_byte(np.split(replies, np.cumsum(counts)[:-1]))})

    sent = each_block(blocks, send, "group int, block bigint, keys binary, values binary")
    replies = sent.groupBy("group").applyInArrow(reply, "block bigint, group int, answer binary")
    ordered = F.sort_array(F.collect_list(F.struct("group", "answer")))
    return _stored(replies.groupBy("block").agg(ordered["answer"].alias(name)))
