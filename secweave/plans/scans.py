"""Network-scan CSV row plans: consolidated reports, merges across recurring scans, report records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from secweave.operators import history
from secweave.operators import scans as ops
from secweave.sources.tables import read_table
from secweave.sources.writers import write_bundle, write_table


def scan_rows(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "scan_rows")


def plugin_scan_report(spark: SparkSession, base: str) -> DataFrame:
    """One ranked row per vulnerability title per export file, with hosts, endpoints and all evidence."""
    return ops.consolidate_by_title(scan_rows(spark, base))


def run_plugin_scan_report(spark: SparkSession, base: str, out: str) -> str:
    """Write the consolidated report as CSV with a header, one folder per export file."""
    return write_table(plugin_scan_report(spark, base), out, "csv", partition_by=["scan_file"])


def dedup_findings(spark: SparkSession, base: str) -> DataFrame:
    return ops.dedup_findings(scan_rows(spark, base))


def recurring_scan_report(spark: SparkSession, base: str) -> DataFrame:
    return ops.recurring_scan_report(scan_rows(spark, base))


def run_recurring_scan_report(spark: SparkSession, base: str, out: str) -> str:
    """Raw rows and the merged table side by side under one run folder."""
    rows = scan_rows(spark, base)
    return write_bundle({"raw": rows, "merged": ops.recurring_scan_report(rows)}, out)


def finding_trend(spark: SparkSession, base: str) -> DataFrame:
    return history.finding_trend(scan_rows(spark, base), read_table(spark, base, "scan_exports"))


def scan_delta(spark: SparkSession, base: str) -> DataFrame:
    """Findings new, persisting and fixed from one export of a scan scope to the next."""
    return history.scan_delta(scan_rows(spark, base), read_table(spark, base, "scan_exports"))


def remediation_times(spark: SparkSession, base: str) -> DataFrame:
    """How many findings each scope opened and fixed by severity, and how long fixing took."""
    return history.remediation_times(scan_rows(spark, base), read_table(spark, base, "scan_exports"))


def merge_by_name(spark: SparkSession, base: str) -> DataFrame:
    return ops.merge_by_name(ops.dedup_rows_with_family(scan_rows(spark, base)))


def affected_modules(spark: SparkSession, base: str) -> DataFrame:
    return ops.affected_modules(scan_rows(spark, base))


def mask_repeats(spark: SparkSession, base: str) -> DataFrame:
    return ops.mask_repeats(scan_rows(spark, base))


def finding_narratives(spark: SparkSession, base: str) -> DataFrame:
    return ops.finding_narratives(scan_rows(spark, base))


def asset_exposure(spark: SparkSession, base: str) -> DataFrame:
    return ops.asset_exposure(scan_rows(spark, base))


def distinct_findings(spark: SparkSession, base: str) -> DataFrame:
    return ops.distinct_findings(scan_rows(spark, base))


def sort_findings(spark: SparkSession, base: str) -> DataFrame:
    return ops.sort_findings(ops.dedup_findings(scan_rows(spark, base)))


def number_findings(spark: SparkSession, base: str) -> DataFrame:
    return ops.number_findings(plugin_scan_report(spark, base))


def network_report_items(spark: SparkSession, base: str) -> DataFrame:
    return ops.network_report_items(plugin_scan_report(spark, base))


def title_lookup(spark: SparkSession, base: str) -> DataFrame:
    return ops.title_lookup(ops.consolidate_by_title(scan_rows(spark, base), with_test_ids=True))


def categorize_findings(spark: SparkSession, base: str) -> DataFrame:
    return ops.categorize_findings(scan_rows(spark, base))


def group_risk(spark: SparkSession, base: str) -> DataFrame:
    return ops.group_risk(plugin_scan_report(spark, base))


def read_scan_exports(spark: SparkSession, base: str) -> DataFrame:
    clean, _ = ops.validate_scan_rows(scan_rows(spark, base))
    return clean


def run_read_scan_exports(spark: SparkSession, base: str, out: str) -> str:
    """Write clean findings and the quarantine table (with reasons) side by side."""
    clean, bad = ops.validate_scan_rows(scan_rows(spark, base))
    return write_bundle({"findings": clean, "quarantine": bad}, out, fmt="parquet")


def scan_row_count(spark: SparkSession, base: str) -> DataFrame:
    return scan_rows(spark, base).agg(F.count(F.lit(1)).alias("rows"))
