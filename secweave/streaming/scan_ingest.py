"""Incremental scan ingest: scan rows arriving as files fold into a deduplicated findings table.

A Structured Streaming aggregation keeps, per finding key, the first arrival by
(scan_file, line_no), the latest host end time and the number of arrivals.  The
aggregate state lives in the checkpoint, so a restart resumes exactly where the
last committed batch ended.  Each micro-batch's updated keys are upserted into the
findings table as a new version folder (``batch_id=N/attempt=T``; a replayed batch
adds another attempt with the same rows and nothing is deleted); readers take the
newest version of each key, and ``compact_findings`` folds the versions into one.
"""

from __future__ import annotations

import os
import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from secweave.functions import strip_ws
from secweave.sources.scans import SCAN_ROW_SCHEMA

FINDING_KEY = ["plugin_name", "ip_address", "port", "protocol", "cve"]
VALUE_COLUMNS = ["first_file", "first_line", "last_seen", "seen_count"]
STATE_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def _use_rocksdb_state(spark: SparkSession) -> None:
    """Keep large key state off the JVM heap unless the session already chose a store."""
    key = "spark.sql.streaming.stateStore.providerClass"
    current = spark.conf.get(key, None)
    if not current or current.endswith("HDFSBackedStateStoreProvider"):
        spark.conf.set(key, STATE_STORE)


def finding_updates(rows: DataFrame) -> DataFrame:
    """Streaming aggregate per finding key: first arrival, last host end time, arrival count."""
    keyed = rows.select(
        "plugin_name",
        strip_ws("ip_address").alias("ip_address"),
        "port",
        F.lower("protocol").alias("protocol"),
        "cve",
        "scan_file",
        "line_no",
        "host_end",
    )
    return keyed.groupBy(*FINDING_KEY).agg(
        F.min(F.struct("scan_file", "line_no")).alias("_first"),
        F.max("host_end").alias("last_seen"),
        F.count(F.lit(1)).alias("seen_count"),
    ).select(*FINDING_KEY, F.col("_first.scan_file").alias("first_file"),
             F.col("_first.line_no").alias("first_line"), "last_seen", "seen_count")


def _upsert(table: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        attempt = time.time_ns()
        batch.write.mode("errorifexists").parquet(os.path.join(table, f"batch_id={batch_id}", f"attempt={attempt}"))

    return write


def start_scan_ingest(
    spark: SparkSession,
    source_dir: str,
    table: str,
    checkpoint: str,
    file_glob: str = "*.parquet",
    files_per_batch: int | None = None,
    available_now: bool = True,
):
    """Start (or resume) the ingest stream; returns the running ``StreamingQuery``."""
    _use_rocksdb_state(spark)
    reader = spark.readStream.schema(SCAN_ROW_SCHEMA).option("pathGlobFilter", file_glob)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    rows = reader.parquet(source_dir)
    writer = (
        finding_updates(rows)
        .writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(_upsert(table))
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def read_findings(spark: SparkSession, table: str) -> DataFrame:
    """Current findings: the newest version of every key in the table."""
    versions = spark.read.parquet(table)
    latest = versions.groupBy(*FINDING_KEY).agg(
        F.max_by(F.struct(*VALUE_COLUMNS), F.struct("batch_id", "attempt")).alias("_v")
    )
    return latest.select(*FINDING_KEY, *[F.col(f"_v.{c}").alias(c) for c in VALUE_COLUMNS])


def compact_findings(spark: SparkSession, table: str, target: str) -> str:
    """Write the current findings to a new ``target`` folder as a single version (fails if it exists)."""
    compacted = read_findings(spark, table).withColumn("batch_id", F.lit(0)).withColumn("attempt", F.lit(0))
    compacted.write.mode("errorifexists").partitionBy("batch_id", "attempt").parquet(target)
    return target
