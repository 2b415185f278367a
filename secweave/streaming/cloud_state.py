"""Live cloud posture: the state of every resource under every rule, from collections that arrive in any order.

Each micro-batch is reduced to the worst state per resource, rule and collection and added to the state table.
Taking the worst of equal keys again when reading makes late, repeated and replayed rows harmless, so the stream
itself keeps no state and a restart from its checkpoint ends with the same table.
"""

from __future__ import annotations

import os
import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from secweave.functions import strip_new_marker

COLLECTION_SCHEMA = "account string, collected_at timestamp, rule_title string, region string, resource string, status string"
_RESOURCE = ["account", "rule_title", "region", "resource"]
_STATES = ["OTHER", "PASS", "FAIL"]


def collection_states(checks: DataFrame) -> DataFrame:
    """Per resource, rule and collection: 2 if any row fails, else 1 if any passes, else 0."""
    level = F.when(F.col("status") == "FAIL", 2).when(F.col("status") == "PASS", 1).otherwise(0)
    return checks.withColumn("rule_title", strip_new_marker("rule_title")).groupBy(*_RESOURCE, "collected_at").agg(F.max(level).alias("level"))


def start_cloud_posture(
    spark: SparkSession, source_dir: str, table: str, checkpoint: str, file_glob: str = "*.parquet", files_per_batch: int | None = None,
    available_now: bool = True,
):
    """Start (or resume) the stream from a folder of collections into the state table; returns the running query."""

    def upsert(batch: DataFrame, batch_id: int) -> None:
        # A replayed batch adds another attempt with the same rows.
        collection_states(batch).write.mode("errorifexists").parquet(os.path.join(table, f"batch_id={batch_id}", f"attempt={time.time_ns()}"))

    reader = spark.readStream.schema(COLLECTION_SCHEMA).option("pathGlobFilter", file_glob)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    writer = reader.parquet(source_dir).writeStream.option("checkpointLocation", checkpoint).foreachBatch(upsert)
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")).start()


def read_cloud_posture(spark: SparkSession, table: str) -> DataFrame:
    """Current state of each resource under each rule, when it was seen and since when it fails without a break.

    ``present`` tells whether the account's latest collection still lists the resource under the rule.
    """
    known = spark.read.parquet(table).groupBy(*_RESOURCE, "collected_at").agg(F.max("level").alias("level"))
    # One entry per collection of the account at most.
    current = known.groupBy(*_RESOURCE).agg(
        F.max(F.struct("collected_at", "level")).alias("now"), F.max(F.when(F.col("level") < 2, F.col("collected_at"))).alias("ok_at"),
        F.collect_list(F.when(F.col("level") == 2, F.col("collected_at"))).alias("failed_at"),
    )
    since = F.array_min(F.filter("failed_at", lambda t: F.col("ok_at").isNull() | (t > F.col("ok_at"))))
    latest = known.groupBy(F.col("account").alias("_account")).agg(F.max("collected_at").alias("latest"))
    return current.join(latest, F.col("account").eqNullSafe(F.col("_account"))).select(
        *_RESOURCE, F.element_at(F.array(*[F.lit(s) for s in _STATES]), F.col("now.level") + 1).alias("state"),
        F.col("now.collected_at").alias("seen_at"), since.alias("failing_since"), (F.col("now.collected_at") == F.col("latest")).alias("present"),
    )


def compact_cloud_posture(spark: SparkSession, table: str, target: str) -> str:
    """Write the state table to a new ``target`` folder with one row per resource, rule and collection."""
    known = spark.read.parquet(table).groupBy(*_RESOURCE, "collected_at").agg(F.max("level").alias("level"))
    known.write.mode("errorifexists").parquet(os.path.join(target, "batch_id=0", "attempt=0"))
    return target
