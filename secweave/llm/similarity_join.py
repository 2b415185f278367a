"""Exact Jaccard join of texts on word n-grams, by prefix trees over globally ordered sets.

1. Every text becomes a set of n-gram hashes; texts with equal sets form one class.
2. N-grams are ordered from rare to common.  Two sets can only be similar if they share one of the first
   few n-grams, so these link classes of compatible size into candidate clusters.
3. Each cluster's sets, in blocks of bounded size, are stored as a prefix tree.  One walk over the tree
   carries the overlap with every other set, computed once for all sets below a node; a set is left as
   soon as the rest of it is too short for any partner.
4. A cluster of several blocks is linked inside its blocks first, then by some sets of every group found.
   Only groups that are still apart then meet in pairs of blocks, so many copies of one text stay cheap.

The order only steers how many candidates there are: whatever it is, no similar pair is missed.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from secweave.llm.arrow import annotate
from secweave.llm.columns import broadcast_up_to, join_ids
from secweave.llm.components import connected_components
from secweave.llm.meeting_keys import meeting_sets
from secweave.llm.words import chunks, mix, split_words
from secweave.session import checkpoint_dir

_WORD_BITS, _GRAM_BITS = 16, 22
#: Sets by which a group found in one block is offered to those of other blocks, at most.
_SPEAKERS = 16
#: Largest number of sets and n-grams in a block; a tree holds two blocks.
BLOCK_SETS, BLOCK_GRAMS = 1024, 3 << 17
#: Ids are broadcast up to this many: each takes up to 200 bytes of the driver's memory.
_BROADCAST_ROWS = 500_000


@dataclass
class Rarity:
    """How often hashed words and n-grams occur, to order n-grams: 256 times the logarithm, 0 for n-grams that aren't common.

    Every task gets both arrays, whose size is fixed.
    """

    words: np.ndarray
    grams: np.ndarray

    def order(self, grams: np.ndarray, spread: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Sort keys: how common an n-gram is known to be, then how common its words are."""
        return self.grams[(grams >> np.uint64(64 - _GRAM_BITS)).astype(np.int64)], spread


def measure_rarity(docs: DataFrame, text: str, n: int) -> Rarity:
    """Count hashed words and n-grams of all texts; the tables' sizes are fixed, whatever the input.

    The n-grams' counts follow those of the words in one row of numbers, which reaches the driver packed in parts.
    """
    part = 1 << _WORD_BITS

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, grams = np.zeros(1 << _WORD_BITS, np.int64), np.zeros(1 << _GRAM_BITS, np.int32)
        for batch in batches:
            for some in chunks(batch, text):
                found = split_words(some.column(text))
                words += np.bincount((found.hashes >> np.uint64(64 - _WORD_BITS)).astype(np.int64), minlength=len(words))
                np.add.at(grams, (found.shingles(n)[0] >> np.uint64(64 - _GRAM_BITS)).astype(np.int64), 1)
        often = np.flatnonzero(grams > max(4, 4 * grams.mean()))
        used = np.flatnonzero(words)
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.concatenate([used, part + often])), pa.array(np.concatenate([words[used], grams[often]]).astype(np.int64))],
            names=["bucket", "times"],
        )

    def pack(rows: pa.Table) -> pa.Table:
        bucket, logs = rows["bucket"].to_numpy(), np.zeros(part, np.int16)
        logs[bucket % part] = np.round(256 * np.log(rows["times"].to_numpy()))
        return pa.table({"part": bucket[:1] // part, "logs": pa.array([logs.tobytes()], pa.binary())})

    counted = docs.select(text).mapInArrow(run, "bucket bigint, times bigint")
    totals = counted.groupBy("bucket").agg(F.sum("times").alias("times"))
    logs = np.zeros(part + (1 << _GRAM_BITS), np.int16)
    for row in totals.groupBy(F.floor(F.col("bucket") / part)).applyInArrow(pack, "part bigint, logs binary").collect():
        at = row["part"] * part
        logs[at : at + part] = np.frombuffer(row["logs"], np.int16)[: len(logs) - at]
    return Rarity(logs[:part], logs[part:])


def _sets(column: pa.Array, n: int, rarity: Rarity | None = None):
    """Distinct n-grams by text: hashes, the first of each text, and sort keys if ``rarity`` is given."""
    words = split_words(column)
    grams, rows, first = words.shingles(n)
    order = np.lexsort((grams, rows))
    new = np.ones(len(grams), bool)
    new[1:] = (grams[order][1:] != grams[order][:-1]) | (rows[order][1:] != rows[order][:-1])
    order = order[new]
    grams, rows = grams[order], rows[order]
    offsets = np.searchsorted(rows, np.arange(len(column) + 1))
    if rarity is None:
        return grams, offsets, None
    spread = np.concatenate([[0], np.cumsum(rarity.words[(words.hashes >> np.uint64(64 - _WORD_BITS)).astype(np.int64)] / 256)])
    last = np.minimum(first[order] + n, words.offsets[1:][rows])
    return grams, offsets, rarity.order(grams, np.floor(2 * (spread[last] - spread[first[order]])).astype(np.int64))


def _lists(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(values.view(np.int64), pa.int64()))


def describe_sets(docs: DataFrame, text: str, n: int, percent: int, rarity: Rarity) -> DataFrame:
    """Replace ``text`` by ``n_shingles``, a signature of the set, and ``rare``, its rarest n-grams in order.

    Similar sets differ in size by at most one ``level``, so both take part in the lower or in the upper one of
    two.  ``lower`` and ``upper`` say how many n-grams of ``rare`` count there (``prefix``), and how many of them
    any similar set has in common with this one (``least``).
    """

    def compute(column: pa.Array) -> list[pa.Array]:
        grams, offsets, (common, spread) = _sets(column, n, rarity)
        sizes = np.diff(offsets)
        rows = np.repeat(np.arange(len(sizes)), sizes)
        running = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(grams), dtype=np.uint64)])
        order = np.lexsort((grams, spread, common, rows))
        place = np.arange(len(rows)) - offsets[:-1][rows]
        needed = sizes - -(-percent * sizes // 100)
        step = -np.log(percent / 100) * 1.0001
        level = np.floor(np.log(np.maximum(sizes, 1)) / step).astype(np.int64)
        # Prefixes longer by k n-grams have k more in common: a set with fewer shared n-grams has no partner.
        least = [1 + np.floor((1 - percent / 100) / 3 * np.exp((at - 1) * step)).astype(np.int64) for at in (level, level + 1)]
        prefix = [np.minimum(needed + k, sizes) for k in least]
        rare = grams[order[place < prefix[1][rows]]]
        levels = [
            pa.StructArray.from_arrays([pa.array(x) for x in (level + k, prefix[k], least[k])], names=["level", "prefix", "least"])
            for k in (0, 1)
        ]
        signature = (running[offsets[1:]] - running[offsets[:-1]]).view(np.int64)
        starts = np.concatenate([[0], np.cumsum(prefix[1])])
        return [pa.array(sizes, pa.int64()), pa.array(signature), _lists(rare, starts), *levels]

    level = "struct<level: bigint, prefix: bigint, least: bigint>"
    return annotate(docs, text, f"n_shingles bigint, signature bigint, rare array<bigint>, lower {level}, upper {level}", compute, (text,))


def tree_links(ids: np.ndarray, sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Links that join all similar sets of a block: a pair is left out only if others already connect it."""
    count, sizes = len(sets), np.array([len(s) for s in sets])
    everything = np.concatenate(sets)
    _, gram, times = np.unique(everything, return_inverse=True, return_counts=True)
    owner = np.repeat(np.arange(count), sizes)
    shared = times[gram] > 1
    # Frequent n-grams first: sets that share many share a long path from the root.
    rank = np.empty(len(times), np.int64)
    rank[np.argsort(-times, kind="stable")] = np.arange(len(times))
    owner, token = owner[shared], rank[gram[shared]]
    by_token = np.argsort(token, kind="stable")
    holders, places = owner[by_token], np.searchsorted(token[by_token], np.arange(int((times > 1).sum()) + 1))
    paths_order = np.lexsort((token, owner))
    bounds = np.searchsorted(owner[paths_order], np.arange(count + 1))
    ordered = token[paths_order]
    paths = [ordered[a:b] for a, b in zip(bounds[:-1], bounds[1:])]
    walk = sorted(range(count), key=lambda i: paths[i].astype(">u4").tobytes())

    def common(a: np.ndarray, b: np.ndarray) -> int:
        k = min(len(a), len(b))
        differ = np.flatnonzero(a[:k] != b[:k])
        return int(differ[0]) if len(differ) else k

    def overlap(tokens: np.ndarray) -> np.ndarray:
        """For every set, how many of ``tokens`` it holds."""
        lengths = places[tokens + 1] - places[tokens]
        ends = np.cumsum(lengths)
        at = np.arange(ends[-1] if len(ends) else 0) + np.repeat(places[tokens] - ends + lengths, lengths)
        return np.bincount(holders[at], minlength=count)

    links, label = [], np.arange(count)
    stack = [(0, np.zeros(count, np.int64))]
    for position, i in enumerate(walk):
        path = paths[i]
        ahead = common(path, paths[walk[position + 1]]) if position + 1 < count else 0
        depth, seen = stack[-1]
        if ahead > depth:
            seen = seen + overlap(path[depth:ahead])
            depth = ahead
            stack.append((depth, seen))
        # Sets can still reach the needed overlap only if what is left of the path is long enough.
        possible = np.minimum(seen + len(path) - depth, np.minimum(sizes, sizes[i]))
        hopeful = (100 + percent) * possible >= percent * (sizes + sizes[i])
        hopeful &= label != label[i]
        if hopeful.any():
            total = seen + overlap(path[depth:])
            near = hopeful & (100 * total >= percent * (sizes + sizes[i] - total))
            for other in np.unique(label[near]):
                partner = int(np.flatnonzero(near & (label == other))[0])
                links.append((int(ids[i]), int(ids[partner])))
                label[label == other] = label[i]
        while len(stack) > 1 and stack[-1][0] > ahead:
            stack.pop()
    return links


def _join_blocks(blocks: DataFrame, percent: int) -> DataFrame:
    """Links of every block; rows (block, id, grams) of a block are read by one task."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, ids, sets = None, [], []

        def finish() -> pa.RecordBatch:
            links = tree_links(np.array(ids), sets, percent) if len(ids) > 1 else []
            a, b = (pa.array([pair[k] for pair in links], pa.int64()) for k in (0, 1))
            return pa.RecordBatch.from_arrays([a, b], names=["a", "b"])

        for batch in batches:
            grams = batch.column("grams")
            for i, (block, id_) in enumerate(zip(batch.column("block").to_pylist(), batch.column("id").to_pylist())):
                if block != current:
                    yield finish()
                    current, ids, sets = block, [], []
                ids.append(id_)
                sets.append(grams[i].values.to_numpy().copy())
        yield finish()

    placed = blocks.repartition("block").sortWithinPartitions("block", "id")
    return placed.mapInArrow(run, "a bigint, b bigint")


def _with_small_batches(links: DataFrame) -> DataFrame:
    """Write the links with few rows per Arrow batch: a row holds a whole set, so default batches are large."""
    conf, setting = links.sparkSession.conf, "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = conf.get(setting)
    conf.set(setting, "256")
    try:
        return links.checkpoint()
    finally:
        conf.set(setting, before)


def _block_count(chosen: Column | None = None) -> Column:
    """Blocks for all rows of a group, or for those that are ``chosen``."""
    of = lambda value: value if chosen is None else F.when(chosen, value)
    return F.greatest(F.ceil(F.count(of(F.lit(1))) / BLOCK_SETS), F.ceil(F.coalesce(F.sum(of(F.col("n_shingles"))), F.lit(0)) / BLOCK_GRAMS)).cast("int")


def _in_block(blocks: Column) -> Column:
    return F.pmod(F.xxhash64("id"), blocks).cast("int")


def _place(*parts: Column) -> Column:
    return F.concat_ws(":", *[p.cast("string") for p in parts])


def _link_placed(docs: DataFrame, placed: DataFrame, n: int, percent: int) -> DataFrame:
    """Links between the sets of each block, from rows (id, block) and the texts (id, text)."""
    wanted = placed.groupBy("id").agg(F.collect_list("block").alias("blocks")).checkpoint()
    texts = join_ids(docs, wanted, "id", _BROADCAST_ROWS)
    sets = annotate(texts, "text", "grams array<bigint>", lambda column: [_lists(*_sets(column, n)[:2])], ("text",))
    return _with_small_batches(_join_blocks(sets.select("id", "grams", F.explode("blocks").alias("block")), percent))


def _grouped(sets: DataFrame, links: DataFrame) -> DataFrame:
    """Add ``group``, the smallest id that links lead to."""
    joined = connected_components(links)
    return sets.join(joined, sets["id"] == joined["node"], "left").select(*sets.columns, F.coalesce("component", "id").alias("group"))


def places_of_open_groups(grouped: DataFrame) -> DataFrame:
    """Rows (id, block) that bring all sets of different groups of a cluster together, from (id, cluster, n_shingles, group).

    Sets of the largest group meet those outside it, not each other: with few others, each has few places.
    """
    counted = grouped.groupBy("cluster", "group").agg(F.count(F.lit(1)).alias("sets"))
    main = counted.groupBy("cluster").agg(F.max(F.struct("sets", "group"))["group"].alias("main"), F.count(F.lit(1)).alias("groups"))
    apart = grouped.join(main.where("groups > 1"), "cluster").withColumn("in_main", F.col("group") == F.col("main"))
    totals = apart.groupBy("cluster").agg(_block_count(F.col("in_main")).alias("mains"), _block_count(~F.col("in_main")).alias("others"))
    own = _in_block(F.when(F.col("in_main"), F.col("mains")).otherwise(F.col("others")))
    up_to = lambda count: F.sequence(F.lit(0), F.col(count) - 1)
    across = F.when(F.col("in_main"), F.transform(up_to("others"), lambda k: _place(F.col("cluster"), F.lit("main"), F.col("own"), k))).otherwise(
        F.transform(up_to("mains"), lambda k: _place(F.col("cluster"), F.lit("main"), k, F.col("own")))
    )
    # If one block holds all others, they already meet beside each block of the largest group.
    among = F.when(~F.col("in_main") & (F.col("others") > 1), F.transform(
        up_to("others"), lambda k: _place(F.col("cluster"), F.lit("other"), F.least(k, F.col("own")), F.greatest(k, F.col("own")))
    )).otherwise(F.array().cast("array<string>"))
    return apart.join(totals, "cluster").withColumn("own", own).select("id", F.explode(F.concat(across, among)).alias("block"))


def _cluster_links(docs: DataFrame, sets: DataFrame, n: int, percent: int) -> DataFrame:
    """Links that join all similar sets of every cluster, from rows (id, cluster, n_shingles) and the texts."""
    blocks = sets.groupBy("cluster").agg(_block_count().alias("blocks"))
    placed = sets.join(blocks, "cluster")
    links = _link_placed(docs, placed.select("id", _place(F.col("cluster"), _in_block(F.col("blocks"))).alias("block")), n, percent)
    large = placed.where("blocks > 1").drop("blocks").checkpoint()
    if large.isEmpty():
        return links
    share = F.pmod(F.xxhash64("id", F.lit("speaker")), F.lit(_SPEAKERS))
    speakers = _grouped(large, links).groupBy("cluster", "group", share.alias("_s")).agg(F.min(F.struct("id", "n_shingles")).alias("_r")).select("cluster", "_r.*")
    blocks = speakers.groupBy("cluster").agg(_block_count().alias("blocks"))
    places = speakers.join(blocks, "cluster").select("id", _place(F.col("cluster"), _in_block(F.col("blocks"))).alias("block"))
    links = links.union(_link_placed(docs, places, n, percent))
    return links.union(_link_placed(docs, places_of_open_groups(_grouped(large, links).checkpoint()), n, percent))


def similar_texts(docs: DataFrame, n: int = 5, percent: int = 80, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """Per row: its id, ``n_shingles`` and ``component_id``, the smallest id that links lead to.

    Two texts link if their sets of ``n``-word shingles have a Jaccard similarity of ``percent`` or more; A-Z
    count as a-z.  A text of fewer words is one shingle; null and blank texts have none and link with nothing.
    Ids are integers; rows that share an id share its component.
    """
    checkpoint_dir(docs.sparkSession)
    docs = docs.select(F.col(doc_id).cast("bigint").alias("id"), F.col(text).alias("text"))
    described = describe_sets(docs, "text", n, percent, measure_rarity(docs, "text", n)).checkpoint()
    filled = described.where("n_shingles > 0")
    classes = filled.groupBy("signature", "n_shingles").agg(F.min("id").alias("class"))
    members = filled.select("id", "signature", "n_shingles").join(classes, ["signature", "n_shingles"]).select("id", "class").distinct().checkpoint()

    # Rows of ``filled`` hold all rare n-grams of a text: they stay in place as long as the ids of mere copies can be broadcast.
    copies = members.groupBy("id").agg(F.bool_or(F.col("id") == F.col("class")).alias("first")).where("not first").select("id")
    first = filled.where("id is not null").join(broadcast_up_to(copies, _BROADCAST_ROWS), "id", "left_anti")
    # Sets meet under hashes of their ids, which leave room for the level; equal hashes only add candidates.
    short = F.shiftright(F.xxhash64("id"), 2)
    candidates = meeting_sets(first.select(short.alias("id"), "rare", "lower", "upper"))
    clusters = connected_components(candidates).select(F.shiftright("node", 1).alias("_short"), F.col("component").alias("cluster"))
    classes = members.where("id = class").select("id")
    sizes = filled.select("id", "n_shingles").join(classes, "id", "left_semi").distinct().withColumn("_short", short)
    links = _cluster_links(docs, sizes.join(clusters, "_short").drop("_short").checkpoint(), n, percent)
    joined = connected_components(links)
    found = members.join(joined, members["class"] == joined["node"], "left").select("id", F.coalesce("component", "class").alias("component_id"))
    return (
        described.select("id", "n_shingles").join(found, "id", "left")
        .select(F.col("id").alias(doc_id), "n_shingles", F.coalesce("component_id", "id").alias("component_id"))
    )
