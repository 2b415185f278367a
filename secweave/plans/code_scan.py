"""Static-analysis archive plans."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from secweave.operators import code_scan as ops
from secweave.session import materialize
from secweave.sources.code_archives import parse_code_archives
from secweave.sources.tables import read_table
from secweave.sources.writers import write_table


def archive_records(spark: SparkSession, base: str, shared: bool = True) -> DataFrame:
    """Parse records of every archive; written once when several outputs share them."""
    records = parse_code_archives(read_table(spark, base, "code_archives"))
    return materialize(records) if shared else records


def read_code_issues(spark: SparkSession, base: str) -> DataFrame:
    return ops.code_issues(archive_records(spark, base, shared=False)).drop("seq", "instance_metadata")


def read_code_rules(spark: SparkSession, base: str) -> DataFrame:
    return ops.code_rules(archive_records(spark, base, shared=False))


def read_code_audits(spark: SparkSession, base: str) -> DataFrame:
    return ops.last_audits(ops.code_audits(archive_records(spark, base, shared=False)))


def read_removed_issues(spark: SparkSession, base: str) -> DataFrame:
    return ops.removed_issues(archive_records(spark, base, shared=False)).drop("seq")


def read_code_projects(spark: SparkSession, base: str) -> DataFrame:
    return ops.code_projects(archive_records(spark, base, shared=False))


def read_hide_rules(spark: SparkSession, base: str) -> DataFrame:
    return ops.hide_rules(archive_records(spark, base, shared=False))


def read_field_aliases(spark: SparkSession, base: str) -> DataFrame:
    return ops.field_aliases(archive_records(spark, base, shared=False)).drop("seq")


def attach_rule_metadata(spark: SparkSession, base: str) -> DataFrame:
    records = archive_records(spark, base)
    return ops.attach_rule_metadata(ops.code_issues(records), ops.code_rules(records)).select(
        "archive_id", "instance_id", "rule_id", "accuracy", "impact", "probability", "remediation_effort", "metadata"
    )


def attach_audit(spark: SparkSession, base: str) -> DataFrame:
    records = archive_records(spark, base)
    return ops.attach_audit(ops.code_issues(records), ops.code_audits(records)).select(
        "archive_id", "instance_id", "analysis", "suppressed"
    )


def merged_issues(spark: SparkSession, base: str) -> DataFrame:
    return ops.merged_issues(archive_records(spark, base))


def upsert_issues(spark: SparkSession, base: str) -> DataFrame:
    return merged_issues(spark, base).select(
        "archive_id", "instance_id", "removed", "suppressed", "analysis", "kingdom", "type", "subtype",
        "short_file", "line",
    )


def issue_priority(spark: SparkSession, base: str) -> DataFrame:
    return merged_issues(spark, base).select("archive_id", "instance_id", "category", "likelihood", "priority")


def issue_totals(spark: SparkSession, base: str) -> DataFrame:
    records = archive_records(spark, base)
    return ops.issue_totals(ops.merged_issues(records), ops.readable_archives(records))


def priority_counts(spark: SparkSession, base: str) -> DataFrame:
    records = archive_records(spark, base)
    return ops.priority_counts(ops.merged_issues(records), ops.readable_archives(records))


def code_scan_trend(spark: SparkSession, base: str) -> DataFrame:
    """Active issues by priority per upload and the change since the project's previous upload."""
    return ops.priority_trend(priority_counts(spark, base), read_table(spark, base, "code_archives"))


def noisy_code_rules(spark: SparkSession, base: str) -> DataFrame:
    """How often auditors rejected each rule's issues and what hiding the rule would lose, to cut false alarms."""
    return ops.noisy_rules(merged_issues(spark, base))


def code_scan_report(spark: SparkSession, base: str) -> DataFrame:
    records = archive_records(spark, base)
    return ops.code_scan_summary(ops.code_projects(records), ops.merged_issues(records))


def run_code_scan_report(spark: SparkSession, base: str, out: str) -> str:
    """Per-project summary and quoted issue listing (one folder per archive), plus quarantined archives."""
    records = archive_records(spark, base)
    merged = ops.merged_issues(records)
    write_table(ops.quarantine(records), f"{out}/quarantine", "parquet")
    write_table(ops.sort_issue_listing(ops.issue_listing(merged)), f"{out}/listing", "csv", partition_by=["archive_id"])
    return write_table(ops.code_scan_summary(ops.code_projects(records), merged), f"{out}/summary", "csv",
                       partition_by=["archive_id"])


def issue_listing(spark: SparkSession, base: str) -> DataFrame:
    return ops.issue_listing(merged_issues(spark, base))


def open_high_priority(spark: SparkSession, base: str) -> DataFrame:
    return ops.open_high_priority(merged_issues(spark, base))


def issue_details(spark: SparkSession, base: str) -> DataFrame:
    return ops.issue_details(merged_issues(spark, base))


def active_hide_rules(spark: SparkSession, base: str) -> DataFrame:
    return ops.active_hide_rules(ops.hide_rules(archive_records(spark, base, shared=False)))


def resolve_rule_fields(spark: SparkSession, base: str) -> DataFrame:
    records = archive_records(spark, base)
    return ops.resolve_rule_fields(ops.hide_rules(records), ops.field_aliases(records))


def apply_hide_rules(spark: SparkSession, base: str) -> DataFrame:
    records = archive_records(spark, base)
    return ops.apply_hide_rules(ops.merged_issues(records), ops.hide_rules(records), ops.field_aliases(records))
