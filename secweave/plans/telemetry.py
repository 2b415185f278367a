"""CPU-capture plans."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from secweave.operators import telemetry as ops
from secweave.sources.tables import read_table
from secweave.sources.writers import write_bundle


def cpu_lines(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "cpu_lines")


def read_cpu_samples(spark: SparkSession, base: str) -> DataFrame:
    samples, _ = ops.read_cpu_samples(cpu_lines(spark, base))
    return samples


def counter_deltas(spark: SparkSession, base: str) -> DataFrame:
    return ops.counter_deltas(read_cpu_samples(spark, base))


def cpu_report(spark: SparkSession, base: str) -> DataFrame:
    return ops.cpu_utilization(counter_deltas(spark, base))


def run_cpu_report(spark: SparkSession, base: str, out: str) -> str:
    """One utilisation table per capture, plus the rejected lines, under a timestamped run folder."""
    samples, rejects = ops.read_cpu_samples(cpu_lines(spark, base))
    report = ops.cpu_utilization(ops.counter_deltas(samples))
    return write_bundle({"utilization": report, "rejects": rejects}, out,
                        partition_by={"utilization": ["capture_id"]})


def cpu_interval_summary(spark: SparkSession, base: str) -> DataFrame:
    return ops.cpu_interval_summary(cpu_report(spark, base))
