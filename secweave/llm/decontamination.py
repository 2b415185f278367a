"""Find benchmark passages in documents: a prefix-filtered set join over word shingles.

An item is cut into windows of consecutive words.  A document holds a window only if it holds every
shingle of it, so one shingle, the rarest, is the window's necessary prefix.  Places of that shingle are
the candidates; bounds on position and length drop those where the window would not fit, and the
window's own shingles, each at its place, decide.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from secweave.llm.columns import PUNCTUATION, ascii_lower, broadcast_up_to, let, shingle_hashes, words
from secweave.session import checkpoint_dir

#: Item shingles are broadcast up to this many rows; more are joined by shuffle.
BROADCAST_ROWS = 1_000_000
#: Words per shingle; windows of fewer words are one shingle.
SHINGLE = 3


def _windows(items: DataFrame, item_id: str, text: str, size: int) -> DataFrame:
    """Distinct (item, window) rows: ``window`` is an array of ``size`` words, or all words of a shorter item."""

    def cut(w: Column) -> Column:
        starts = F.sequence(F.lit(0), F.greatest(F.size(w) - size, F.lit(0)))
        return F.when(F.size(w) > 0, F.transform(starts, lambda i: F.slice(w, i + 1, size)))

    return items.select(
        F.col(item_id).cast("string").alias("item"), F.explode(let(words(ascii_lower(F.col(text)), PUNCTUATION), cut)).alias("window")
    ).distinct()


def find_passages(
    docs: DataFrame, items: DataFrame, doc_id: str = "doc_id", item_id: str = "item_id", text: str = "text", window: int = 10
) -> DataFrame:
    """Per document with a benchmark window: ``n_hit`` words inside windows, ``items`` and ``spans``.

    ``items`` are distinct ids as sorted strings; ``spans`` are (start, length) in words, sorted.  Null and
    blank texts have no words, an item without words no window.  Documents without a window have no row;
    rows that share an id count as one document.
    """
    spark = docs.sparkSession
    checkpoint_dir(spark)
    owned = _windows(items, item_id, text, window).checkpoint()
    windows = owned.select("window").distinct().withColumn("key", F.xxhash64("window"))
    widths = [r[0] for r in windows.select(F.least(F.size("window"), F.lit(SHINGLE))).distinct().collect()]  # at most SHINGLE values

    shingles = [
        windows.where(F.least(F.size("window"), F.lit(SHINGLE)) == width)
        .select("key", "window", F.posexplode(shingle_hashes(F.col("window"), width)).alias("offset", "shingle"))
        .withColumn("width", F.lit(width))
        for width in widths
    ]
    if not shingles:
        return docs.select(doc_id).limit(0).selectExpr(
            doc_id, "0L AS n_hit", "array('') AS items", "array(struct(0 AS start, 0 AS length)) AS spans"
        )
    table = shingles[0]
    for more in shingles[1:]:
        table = table.unionByName(more)
    wanted = broadcast_up_to(table.select("width", "shingle").distinct(), BROADCAST_ROWS)

    def places(w: Column) -> Column:
        """Every shingle of a text with its width and first word."""
        marked = lambda width: lambda h, i: F.struct(F.lit(width).alias("width"), h.alias("shingle"), i.alias("at"))
        return F.concat(*[F.transform(shingle_hashes(w, width), marked(width)) for width in widths])

    n_words = "_n"
    tokens = docs.select(
        doc_id,
        F.explode(let(words(ascii_lower(F.col(text)), PUNCTUATION), lambda w: F.transform(places(w), lambda p: F.struct(p.alias("p"), F.size(w).alias("n"))))).alias("_e"),
    )
    found = (
        tokens.select(doc_id, "_e.p.*", F.col("_e.n").alias(n_words))
        .join(wanted, ["width", "shingle"])
        .checkpoint()
    )
    counts = found.groupBy("width", "shingle").count()
    by_rarity = Window.partitionBy("key").orderBy("count", "shingle", "offset")
    prefix = (
        table.join(counts, ["width", "shingle"], "left")
        .na.fill(0, ["count"])
        .withColumn("rank", F.row_number().over(by_rarity))
        .where((F.col("rank") == 1) & (F.col("count") > 0))
        .select("key", "window", "width", "shingle", "offset")
    )
    start = F.col("at") - F.col("offset")
    candidates = (
        found.join(broadcast_up_to(prefix, BROADCAST_ROWS), ["width", "shingle"])
        .where((start >= 0) & (start + F.size("window") <= F.col(n_words)))
        .select(doc_id, "key", start.alias("start"), F.size("window").alias("length"))
    )
    # All shingles of the window must stand at their places: then its words do.
    expected = candidates.join(broadcast_up_to(table.drop("window"), BROADCAST_ROWS), "key").withColumn("at", F.col("start") + F.col("offset"))
    hits = (
        expected.join(found.drop(n_words).distinct(), [doc_id, "width", "shingle", "at"])
        .groupBy(doc_id, "key", "start", "length").agg(F.countDistinct("at").alias("_seen"))
        .where(F.col("_seen") == F.greatest(F.col("length") - SHINGLE + 1, F.lit(1)))
    )
    spans = hits.groupBy(doc_id).agg(F.array_sort(F.collect_set(F.struct("start", "length"))).alias("spans"))
    held = (
        hits.select(doc_id, "key").distinct()
        .join(broadcast_up_to(owned.select("item", F.xxhash64("window").alias("key")), BROADCAST_ROWS), "key")
        .groupBy(doc_id).agg(F.array_sort(F.collect_set("item")).alias("items"))
    )
    covered = F.aggregate(
        "spans", F.struct(F.lit(0).alias("n"), F.lit(0).alias("end")),
        lambda a, s: F.struct(
            (a["n"] + F.greatest(s["start"] + s["length"] - F.greatest(s["start"], a["end"]), F.lit(0))).alias("n"),
            F.greatest(s["start"] + s["length"], a["end"]).alias("end"),
        ),
        lambda a: a["n"].cast("long"),
    )
    return spans.join(held, doc_id).select(doc_id, covered.alias("n_hit"), "items", "spans")
