"""Ordered collection and numbering primitives shared by the operators.

Spark aggregates carry no row order, so every "first seen" or "in file order"
list is built from an explicit order column.  Distinct values are reduced with
a partial (map-side) aggregate *before* a list is collected, and lists that keep
every row are joined per slice of their order first, so no task sorts a whole hot
key.  Numbering and "previous row" steps range-partition or slice their keys
instead of using a window over a whole key.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from secweave.session import checkpoint_dir


def nulls_last_key(*cols: Column | str) -> Column:
    """A struct that sorts ascending with nulls last on every field (Spark puts null fields first)."""
    parts = []
    for i, c in enumerate(cols):
        col = F.col(c) if isinstance(c, str) else c
        parts += [col.isNull().alias(f"n{i}"), col.alias(f"v{i}")]
    return F.struct(*parts)


def sorted_values(entries: Column, field: str) -> Column:
    """Sort an array of structs by their first field and keep one field of each."""
    return F.transform(F.array_sort(entries), lambda e: e[field])


def first_seen_lists(
    df: DataFrame,
    keys: Sequence[str],
    values: Mapping[str, Column],
    order: Column,
    sep: str = ", ",
    counts: Mapping[str, str] | None = None,
) -> DataFrame:
    """Per key, each value column's distinct non-null values in first-seen order, joined by ``sep``.

    Runs as three aggregations whatever the number of value columns: the rows are
    unpivoted to (key, column, value), reduced to the first order per distinct value,
    collected per (key, column) and folded back to one row per key.  Columns with no
    value give the empty string.  ``counts`` maps an output column to a value column
    whose number of distinct non-null values it holds.
    """
    names = list(values)
    pairs = F.array(
        *[F.struct(F.lit(n).alias("name"), v.cast("string").alias("value")) for n, v in values.items()],
        F.struct(F.lit("\u0000key").alias("name"), F.lit("").alias("value")),
    )
    long = (
        df.select(*keys, order.alias("_o"), F.explode(pairs).alias("_p"))
        .select(*keys, "_o", F.col("_p.name").alias("_name"), F.col("_p.value").alias("_value"))
        .where(F.col("_value").isNotNull())
    )
    firsts = long.groupBy(*keys, "_name", "_value").agg(F.min("_o").alias("_o"))
    lists = firsts.groupBy(*keys, "_name").agg(
        F.array_join(sorted_values(F.collect_list(F.struct("_o", "_value")), "_value"), sep).alias("_joined"),
        F.count(F.lit(1)).alias("_count"),
    )
    # One (column, list) entry per value column and key: a map collected by a hash-based aggregate.
    folded = lists.groupBy(*keys).agg(
        F.map_from_entries(F.collect_list(F.struct("_name", F.struct("_joined", "_count")))).alias("_m")
    )
    return folded.select(
        *keys,
        *[F.coalesce(F.col("_m")[n]["_joined"], F.lit("")).alias(n) for n in names],
        *[F.coalesce(F.col("_m")[n]["_count"], F.lit(0)).alias(out) for out, n in (counts or {}).items()],
    )


def chunked_join(
    df: DataFrame,
    keys: Sequence[str],
    chunk: Column,
    order: Column,
    text: Column,
    sep: str,
    name: str,
    partial: Sequence[Column] = (),
    final: Sequence[Column] = (),
    also: Mapping[str, tuple[Column, str]] | None = None,
) -> DataFrame:
    """Per key, every row's non-null ``text`` in (``chunk``, ``order``) order joined by ``sep``, repeats kept.

    Rows are first grouped by key and ``chunk`` (a coarse, orderable slice of the order,
    such as a line range), so a hot key is sorted and joined by many tasks in parallel;
    the second aggregation only orders one string per chunk.  A key whose texts are all
    null gets the empty string.  ``also`` maps further output names to (text, sep)
    joined the same way in the same pass.  Other aggregates ride along: ``partial``
    runs per chunk and ``final`` combines its outputs per key.
    """
    texts = {name: (text, sep), **(also or {})}
    stage1, stage2 = [], []
    for i, (out, (t, s)) in enumerate(texts.items()):
        entries = F.collect_list(F.struct(order.alias("k"), t.alias("t")))
        stage1 += [
            F.array_join(sorted_values(entries, "t"), s).alias(f"_slice_text{i}"),
            F.count(t).alias(f"_slice_count{i}"),
        ]
        part = F.when(F.col(f"_slice_count{i}") > 0, F.col(f"_slice_text{i}"))
        stage2.append(
            F.array_join(sorted_values(F.collect_list(F.struct("_chunk", part.alias("p"))), "p"), s).alias(out)
        )
    parts = df.groupBy(*keys, chunk.alias("_chunk")).agg(*stage1, *partial)
    return parts.groupBy(*keys).agg(*stage2, *final)


def global_position(df: DataFrame, order: Sequence[Column], name: str = "pos") -> DataFrame:
    """Number all rows 1..n in ``order`` without pulling them into one partition.

    Rows are range-partitioned and sorted on the order keys, each row gets its index
    inside its partition, and a per-partition offset (one row per partition, a table
    bounded by the partition count) is added.  The sorted, indexed rows are written
    to the checkpoint folder first, so the counts and the final numbering read the
    same partitioning even if tasks are retried.
    """
    spark = df.sparkSession
    checkpoint_dir(spark)
    indexed = (
        df.repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .withColumn("_mid", F.monotonically_increasing_id())
        .withColumn("_pid", F.shiftright("_mid", 33))
        .withColumn("_idx", F.col("_mid").bitwiseAND(F.lit((1 << 33) - 1)))
        .checkpoint(eager=True)
    )
    counts = indexed.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_pid",
        (F.sum("_n").over(_running()) - F.col("_n")).alias("_offset"),
    )
    return (
        indexed.join(F.broadcast(offsets), "_pid")
        .withColumn(name, F.col("_offset") + F.col("_idx") + F.lit(1))
        .drop("_mid", "_pid", "_idx", "_offset")
    )


def running_total(df: DataFrame, position: str, value: str, name: str, width: int = 4096) -> DataFrame:
    """Add the sum of ``value`` over all rows up to each row's ``position``, a number from 1 without gaps.

    Sums run inside slices of ``width`` positions; the total before each slice comes from a table with one row
    per slice.
    """
    sliced = df.withColumn("_part", F.floor(F.col(position) / F.lit(width)))
    totals = sliced.groupBy("_part").agg(F.sum(value).alias("_sum"))
    before = totals.select("_part", (F.sum("_sum").over(Window.orderBy("_part")) - F.col("_sum")).alias("_before"))
    inside = F.sum(value).over(Window.partitionBy("_part").orderBy(position))
    return sliced.join(before, "_part").withColumn(name, F.col("_before") + inside).drop("_part", "_before")


def position_within(df: DataFrame, keys: Sequence[str], order: Sequence[Column], name: str = "pos") -> DataFrame:
    """Number rows 1..n within each key in ``order``, without sorting a whole key in one task.

    Like :func:`global_position`, but the range partitioning runs over (keys, order),
    so a key that holds most of the rows is spread over many sorted partitions; the
    offset of each (partition, key) run is a running sum over a table with at most
    one row per partition and key.
    """
    spark = df.sparkSession
    checkpoint_dir(spark)
    sort = [F.col(k) for k in keys] + list(order)
    indexed = (
        df.repartitionByRange(*sort)
        .sortWithinPartitions(*sort)
        .withColumn("_mid", F.monotonically_increasing_id())
        .withColumn("_pid", F.shiftright("_mid", 33))
        .withColumn("_idx", F.col("_mid").bitwiseAND(F.lit((1 << 33) - 1)))
        .checkpoint(eager=True)
    )
    runs = indexed.groupBy("_pid", *keys).agg(F.count(F.lit(1)).alias("_n"), F.min("_idx").alias("_first"))
    before = Window.partitionBy(*keys).orderBy("_pid").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    offsets = runs.select(
        F.col("_pid").alias("_rp"), *[F.col(k).alias(f"_r_{k}") for k in keys], "_first",
        (F.sum("_n").over(before) - F.col("_n")).alias("_offset"),
    )
    cond = [F.col("_pid") == F.col("_rp")] + [F.col(k).eqNullSafe(F.col(f"_r_{k}")) for k in keys]
    return (
        indexed.join(offsets, cond)
        .withColumn(name, F.col("_offset") + F.col("_idx") - F.col("_first") + F.lit(1))
        .drop("_mid", "_pid", "_idx", "_offset", "_first", "_rp", *[f"_r_{k}" for k in keys])
    )


def previous_row(df: DataFrame, keys: Sequence[str], position: str, cols: Sequence[str], width: int) -> DataFrame:
    """Add ``_prev``, the struct of ``cols`` on the row before in ``position`` order per key.

    ``_prev`` is null on a key's first row.  The lag is taken inside position slices of
    ``width``; the first row of a slice takes the last row of the nearest earlier
    non-empty slice, found in a table of one row per slice, so a long series is
    ordered by many tasks instead of one.
    """
    vals = F.struct(*cols)
    sliced = df.withColumn("_slice", F.floor(F.col(position) / F.lit(width)))
    inner = sliced.withColumn(
        "_prev", F.lag(vals).over(Window.partitionBy(*keys, "_slice").orderBy(position))
    )
    tails = sliced.groupBy(*keys, "_slice").agg(F.max_by(vals, F.col(position)).alias("_tail"))
    carry = tails.select(
        *[F.col(k).alias(f"_c_{k}") for k in keys], F.col("_slice").alias("_c_slice"),
        F.lag("_tail").over(Window.partitionBy(*keys).orderBy("_slice")).alias("_carry"),
    )
    cond = [F.col(k).eqNullSafe(F.col(f"_c_{k}")) for k in keys] + [F.col("_slice") == F.col("_c_slice")]
    return (
        inner.join(carry, cond, "left")
        .withColumn("_prev", F.coalesce("_prev", "_carry"))
        .drop("_slice", "_carry", "_c_slice", *[f"_c_{k}" for k in keys])
    )


def _running():
    from pyspark.sql import Window

    return Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, Window.currentRow)


def empty_like(spark: SparkSession, schema) -> DataFrame:
    return spark.createDataFrame([], schema)
