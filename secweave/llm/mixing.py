"""Mix sources to target weights with a low-discrepancy schedule.

Slot k of the mix takes its source from the golden-ratio point frac(k * phi), mapped through the
cumulative target shares, so every stretch of the mix is close to the targets.  A source's slots are
ranked; slot r reads the r-th equal-sized block of the source's shuffled documents, starting over when
they are used up.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from secweave.llm.columns import SPACE, words
from secweave.session import checkpoint_dir

#: Weights of the sources in code-point order, repeating; null comes last.
WEIGHTS = (5.0, 2.0, 1.0)
#: No source and no document is taken more often than this.
MAX_PASSES = 3
#: Words per block at large scale; a small mix has at least ``MIN_SLOTS`` slots.
BLOCK_WORDS = 4096
MIN_SLOTS = 4096
_GOLDEN = 0.6180339887498949
#: Slots and documents are ranked in slices of about this many rows, so no source is sorted by one task.
_SLICE = 1 << 14


def source_targets(sizes: DataFrame) -> DataFrame:
    """Add ``weight`` and ``target`` to a table of (source, source_size), one row per source.

    Targets share the sum of all sizes by weight.  A target stops at ``MAX_PASSES`` times its source's size;
    the excess is shared by weight among the others until none is above.
    """
    by_name = Window.orderBy(F.col("source").isNull(), F.col("source").cast("binary"))
    turn = (F.row_number().over(by_name) - 1) % len(WEIGHTS)
    table = sizes.withColumn("weight", F.element_at(F.array(*map(F.lit, WEIGHTS)), (turn + 1).cast("int")))
    cap = F.col("source_size") * float(MAX_PASSES)
    # Sources reach their cap in order of cap per weight: find the common rate of those that do not.
    order = Window.orderBy(F.col("source_size") / F.col("weight"), F.col("source").isNull(), "source")
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    rest = order.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    everything = Window.partitionBy()
    rate = (F.sum("source_size").over(everything) - F.coalesce(F.sum(cap).over(before), F.lit(0.0))) / F.sum("weight").over(rest)
    free = F.col("_rate") * F.col("weight") < cap
    return (
        table.withColumn("_rate", rate)
        .withColumn("_common", F.min(F.when(free, F.struct(F.col("source_size") / F.col("weight"), "_rate"))).over(everything)["_rate"])
        .withColumn("target", F.least(cap, F.coalesce(F.col("_common") * F.col("weight"), cap)))
        .drop("_rate", "_common")
    )


def _before(df: DataFrame, slice_: str, order: Column, amount: Column, name: str) -> DataFrame:
    """Add the running sum of ``amount`` before each row per source, slices summed first."""
    inner = Window.partitionBy("sid", slice_).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    outer = Window.partitionBy("sid").orderBy(slice_).rowsBetween(Window.unboundedPreceding, -1)
    sums = df.groupBy("sid", slice_).agg(F.sum(amount).alias("_s"))
    sums = sums.select("sid", slice_, F.coalesce(F.sum("_s").over(outer), F.lit(0)).alias("_base"))
    inside = df.withColumn("_inside", F.coalesce(F.sum(amount).over(inner), F.lit(0)))
    return inside.join(sums, ["sid", slice_]).withColumn(name, F.col("_base") + F.col("_inside")).drop("_base", "_inside", slice_)


def mix_sources(docs: DataFrame, text: str = "text", source: str = "source", doc_id: str = "doc_id", seed: int = 1) -> tuple[DataFrame, DataFrame]:
    """Schedule a mix of all documents; returns (documents, pieces).

    ``documents`` has one row per input row: ``row`` (its number in this run's written table), the id, ``size`` in
    words, ``source_size`` and ``target`` of its source.  ``pieces`` is the mix: ``slot`` (order), ``row``, ``pass``,
    ``first_word`` and ``n_words``.  Sources reach their targets to the word, and no document is used more than
    ``MAX_PASSES`` times.  Null texts and texts without words have size 0 and no piece; null is a source of its own.
    The order of documents depends on id, size and ``seed`` alone, so reruns agree.
    """
    spark = docs.sparkSession
    checkpoint_dir(spark)
    sized = docs.select(
        F.col(doc_id).alias("doc_id"), F.col(source).alias("source"), F.size(words(F.col(text), SPACE)).cast("long").alias("size")
    ).withColumn("row", F.monotonically_increasing_id()).checkpoint()
    totals = sized.groupBy("source").agg(F.sum("size").alias("source_size"), F.count(F.lit(1)).alias("n"))
    targets = source_targets(totals).withColumn("words", F.floor("target").cast("long"))
    targets = targets.withColumn("sid", F.row_number().over(Window.orderBy(F.col("source").isNull(), "source"))).checkpoint()
    documents = sized.join(targets, sized["source"].eqNullSafe(targets["source"])).select(
        "row", "doc_id", "size", "source_size", "target", "sid", "n"
    )

    total = targets.agg(F.sum("words")).first()[0] or 0
    slots = max(MIN_SLOTS, -(-total // BLOCK_WORDS))
    upto = F.sum("words").over(Window.orderBy("sid").rowsBetween(Window.unboundedPreceding, Window.currentRow))
    shares = targets.where("words > 0").select("sid", "source_size", "words", (upto / F.lit(max(total, 1))).alias("high"))
    shares = shares.withColumn("low", F.coalesce(F.lag("high").over(Window.orderBy("sid")), F.lit(0.0))).checkpoint()
    # One array of the sources' bounds, looked up per slot: sources are few, one row each.
    bounds = shares.agg(F.array_sort(F.collect_list(F.struct("high", "sid"))).alias("bounds"))
    point = (F.col("slot") * F.lit(_GOLDEN)) % 1
    schedule = (
        spark.range(slots).withColumnRenamed("id", "slot").withColumn("point", point)
        .crossJoin(F.broadcast(bounds))
        .withColumn("sid", F.get(F.filter("bounds", lambda b: b["high"] > F.col("point")), F.lit(0))["sid"])
        .select("slot", "sid")
    )
    # A source too small for any point of the schedule takes one slot at the end.
    missing = shares.select("sid").join(schedule.select("sid").distinct(), "sid", "left_anti")
    schedule = schedule.where("sid IS NOT NULL").union(missing.select((F.lit(slots) + F.col("sid")).alias("slot"), "sid"))
    ranked = _before(schedule.withColumn("_slice", F.floor(F.col("slot") / _SLICE)), "_slice", F.col("slot"), F.lit(1), "rank")
    counts = schedule.groupBy("sid").agg(F.count(F.lit(1)).alias("n_slots"))
    # Slot r of n takes the words from r/n to (r+1)/n of the target, counted over repeated passes.
    edge = lambda r: F.floor(F.col("words").cast("decimal(38,0)") * r / F.col("n_slots")).cast("long")
    blocks = (
        ranked.join(F.broadcast(counts), "sid").join(F.broadcast(shares), "sid")
        .select("sid", "slot", "source_size", edge(F.col("rank")).alias("a"), edge(F.col("rank") + 1).alias("b"))
        .where("b > a")
        .select("sid", "slot", "source_size", "a", "b", F.explode(F.expr("sequence(a div source_size, (b - 1) div source_size)")).alias("pass"))
        .select(
            "sid", "slot", "pass",
            F.greatest(F.expr("a - pass * source_size"), F.lit(0)).alias("a"),
            F.least(F.expr("b - pass * source_size"), F.col("source_size")).alias("b"),
        )
    )
    shuffled = F.xxhash64(F.lit(seed), "doc_id", "size")
    slices = F.floor(F.col("n") / _SLICE) + 1
    placed = _before(
        documents.where("size > 0").select("row", "sid", "size", shuffled.alias("_h"), F.pmod(F.shiftright(shuffled, 20), slices).alias("_slice")),
        "_slice", F.struct("_h", "row"), F.col("size"), "first",
    )
    # Blocks and documents meet in cells of the source's word positions.
    cells = lambda a, b: F.explode(F.sequence(F.floor(a / BLOCK_WORDS), F.floor((b - 1) / BLOCK_WORDS)))
    left = blocks.withColumn("cell", cells(F.col("a"), F.col("b")))
    right = placed.withColumn("cell", cells(F.col("first"), F.col("first") + F.col("size")))
    start, end = F.greatest("a", "first"), F.least(F.col("b"), F.col("first") + F.col("size"))
    pieces = (
        left.join(right, ["sid", "cell"])
        .where((start < end) & (F.floor(start / BLOCK_WORDS) == F.col("cell")))
        .select("slot", "row", "pass", (start - F.col("first")).alias("first_word"), (end - start).alias("n_words"))
    )
    return documents.select("row", "doc_id", "size", "source_size", "target"), pieces
