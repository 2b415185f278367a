"""Connected components of a link table, by alternating star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from secweave.session import checkpoint_dir

#: Links per task.  Every task leaves small files for each shuffle, so few links are not spread over many tasks.
_TASK_LINKS = 100_000


def connected_components(links: DataFrame) -> DataFrame:
    """From links (a, b) to (node, component), the smallest node that links lead to.

    Nodes without a link to another node are left out.  Each round points every node at the smallest
    neighbour of its neighbourhood, so the number of rounds grows with the logarithm of the longest chain.
    Rounds are written to the checkpoint folder; no step gathers a component's nodes.
    """
    checkpoint_dir(links.sparkSession)
    edges = links.where("a <> b").select(F.greatest("a", "b").alias("v"), F.least("a", "b").alias("u")).distinct().checkpoint()
    tasks = max(links.sparkSession.sparkContext.defaultParallelism, edges.count() // _TASK_LINKS)
    edges = edges.coalesce(tasks)
    state = None
    while True:
        # Large star: every neighbour above a node moves to the smallest of its neighbourhood.
        both = edges.union(edges.select("u", "v")).toDF("v", "u")
        low = both.groupBy("v").agg(F.min("u").alias("m")).select("v", F.least("m", "v").alias("m"))
        edges = both.join(low, "v").where("u > v").select(F.col("u").alias("v"), F.col("m").alias("u")).coalesce(tasks).distinct().coalesce(tasks)
        # Small star: every node and its smaller neighbours move to the smallest of them.
        low = edges.groupBy("v").agg(F.min("u").alias("m"))
        moved = edges.join(low, "v").where("u <> m").select(F.col("u").alias("v"), F.col("m").alias("u"))
        edges = moved.union(low.select("v", "m")).coalesce(tasks).distinct().coalesce(tasks).checkpoint()
        now = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("v", "u").cast("decimal(38,0)"))).first()
        if now == state:
            break
        state = now
    return edges.select(F.col("v").alias("node"), F.col("u").alias("component")).union(edges.select("u", "u").distinct().coalesce(tasks))
