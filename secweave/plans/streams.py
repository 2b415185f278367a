"""Streaming plans: each runs its stream over the landed table as a file source until caught up,
then returns the table the stream maintains."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from secweave.session import scratch_path
from secweave.sources.tables import table_path
from secweave.streaming.cloud_state import read_cloud_posture, start_cloud_posture
from secweave.streaming.cpu_stream import start_cpu_stream
from secweave.streaming.scan_ingest import read_findings, start_scan_ingest


def _landed(base: str, name: str) -> str:
    """A pattern for exactly one table, whether it is a file or a folder of files: as a plain path, a stream takes folders only."""
    return table_path(base, f"{{{name}") + "}"


def scan_ingest_incremental(spark: SparkSession, base: str) -> DataFrame:
    """Deduplicated findings table maintained by the restartable scan-row stream."""
    run = scratch_path(spark, "scan-ingest")
    table, checkpoint = os.path.join(run, "findings"), os.path.join(run, "checkpoint")
    start_scan_ingest(spark, _landed(base, "scan_rows"), table, checkpoint).awaitTermination()
    return read_findings(spark, table)


def cpu_utilization_stream(spark: SparkSession, base: str) -> DataFrame:
    """Utilisation table appended by the stateful CPU-line stream."""
    run = scratch_path(spark, "cpu-stream")
    table, checkpoint = os.path.join(run, "utilization"), os.path.join(run, "checkpoint")
    start_cpu_stream(spark, _landed(base, "cpu_lines"), table, checkpoint).awaitTermination()
    return spark.read.parquet(table)


def live_cloud_posture(spark: SparkSession, base: str) -> DataFrame:
    """State of every cloud resource under every rule, kept current by the stream of collections."""
    run = scratch_path(spark, "cloud-posture")
    table, checkpoint = os.path.join(run, "states"), os.path.join(run, "checkpoint")
    start_cloud_posture(spark, _landed(base, "cloud_collections"), table, checkpoint).awaitTermination()
    return read_cloud_posture(spark, table)
