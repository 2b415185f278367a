"""Cloud-posture and tracker plans."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from secweave.operators import cloud as ops
from secweave.operators import history
from secweave.operators import tickets as tk
from secweave.sources import cloud_json
from secweave.sources.tables import read_table
from secweave.sources.writers import write_bundle, write_table


def cloud_by_region(spark: SparkSession, base: str) -> DataFrame:
    return ops.cloud_by_region(read_table(spark, base, "cloud_checks"))


def cloud_posture_report(spark: SparkSession, base: str) -> DataFrame:
    return ops.cloud_posture_report(read_table(spark, base, "cloud_checks"))


def run_cloud_posture_report(spark: SparkSession, base: str, out: str) -> str:
    """Raw and consolidated tables side by side, one folder per account (the input file's scope)."""
    checks = read_table(spark, base, "cloud_checks")
    return write_bundle(
        {"raw": checks, "consolidated": ops.cloud_posture_report(checks)},
        out,
        partition_by={"raw": ["account"], "consolidated": ["account"]},
    )


def cloud_rule_summary(spark: SparkSession, base: str) -> DataFrame:
    return ops.cloud_rule_summary(read_table(spark, base, "cloud_checks"))


def cloud_region_matrix(spark: SparkSession, base: str) -> DataFrame:
    """Failing rules per account and region by highest severity, for posture heat maps."""
    return ops.cloud_region_matrix(read_table(spark, base, "cloud_checks"))


def comparison_report_items(spark: SparkSession, base: str) -> DataFrame:
    """Cloud findings of each account's first and latest collection side by side, for a review report."""
    return history.comparison_report_items(read_table(spark, base, "cloud_collections"))


def cloud_rule_drift(spark: SparkSession, base: str) -> DataFrame:
    """Resources that began to fail or pass a cloud rule from one collection to the next."""
    return history.cloud_rule_drift(read_table(spark, base, "cloud_collections"))


def cloud_report_delta(spark: SparkSession, base: str) -> DataFrame:
    """How the flagged items of each cloud finding changed from one report of an account to the next."""
    reports = read_table(spark, base, "cloud_reports")
    return history.cloud_report_delta(cloud_json.readable_reports(reports), cloud_json.report_findings(reports))


def stale_tickets(spark: SparkSession, base: str) -> DataFrame:
    """Open tickets whose cloud finding is gone from every account's latest report, so that they can be closed."""
    reports = read_table(spark, base, "cloud_reports")
    gone = history.gone_findings(cloud_json.readable_reports(reports), cloud_json.report_findings(reports))
    return open_tickets(spark, base).join(gone, F.col("summary") == F.col("description")).select(
        "key", "summary", "status", F.col("last_seen").cast("timestamp").alias("last_seen")
    )


def read_cloud_findings(spark: SparkSession, base: str) -> DataFrame:
    return cloud_json.read_cloud_findings(read_table(spark, base, "cloud_reports"))


def outline_items(spark: SparkSession, base: str) -> DataFrame:
    return ops.outline_items(read_cloud_findings(spark, base))


def ticket_payloads(spark: SparkSession, base: str) -> DataFrame:
    return ops.ticket_payloads(read_cloud_findings(spark, base))


def open_tickets(spark: SparkSession, base: str) -> DataFrame:
    return tk.open_tickets(read_table(spark, base, "tickets"))


def ticket_updates(spark: SparkSession, base: str) -> DataFrame:
    return tk.ticket_updates(ticket_payloads(spark, base), open_tickets(spark, base))


def ticket_creations(spark: SparkSession, base: str) -> DataFrame:
    return tk.ticket_creations(ticket_payloads(spark, base), open_tickets(spark, base))


def ticket_plan(spark: SparkSession, base: str) -> DataFrame:
    return tk.ticket_plan(ticket_payloads(spark, base), open_tickets(spark, base))


def run_ticket_plan(spark: SparkSession, base: str, out: str) -> DataFrame:
    """Write the action list and return the number of creates and updates."""
    actions = ticket_plan(spark, base)
    write_table(actions, out, "parquet")
    written = spark.read.parquet(out)
    return written.groupBy("action").agg(F.count(F.lit(1)).alias("actions"))


def resolve_hosts(spark: SparkSession, base: str) -> DataFrame:
    return tk.resolve_hosts(read_table(spark, base, "host_inventory"), read_table(spark, base, "dns_records"))
