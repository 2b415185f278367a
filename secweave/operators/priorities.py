"""What to fix first: remedies by the risk they remove, and one ranked list over all scanners."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from secweave.functions import severity_band, strip_new_marker, strip_ws
from secweave.operators.collect import global_position, running_total
from secweave.operators.scans import with_host

# Severities of the register, worst first; anything else counts as the last.
SEVERITIES = ["Critical", "High", "Medium", "Low", "Information"]


def current_rows(rows: DataFrame, exports: DataFrame) -> DataFrame:
    """Scan rows of each scope's last export by time, then file name; an export without rows leaves its scope clean."""
    last = exports.groupBy("scope").agg(F.max(F.struct("exported_at", "scan_file"))["scan_file"].alias("scan_file"))
    return with_host(rows).join(last, "scan_file", "left_semi")


def remediation_plan(rows: DataFrame, exports: DataFrame) -> DataFrame:
    """Remedies ranked by the summed score of the current findings each would fix.

    A finding is a remedy, name, address and port, with its highest score; those without a score above 0 need no
    remedy.  ``hosts_clean`` counts the hosts that have nothing left once this and all better remedies are applied:
    a host is clean from its lowest-ranked remedy on.
    """
    score = F.max("cvss3_base_score").cast("decimal(3,1)").alias("score")
    found = current_rows(rows, exports).groupBy("solution", "ip_address", "plugin_name", "port").agg(score).where("score > 0")
    per_host = found.groupBy("solution", "ip_address").agg(F.count(F.lit(1)).alias("findings"), F.max("score").alias("worst"), F.sum("score").alias("risk"))
    titles = found.groupBy("solution").agg(F.count_distinct("plugin_name").alias("titles"))
    remedies = per_host.groupBy("solution").agg(
        F.count("ip_address").alias("hosts"), F.sum("findings").alias("findings"), F.max("worst").alias("worst"),
        F.sum("risk").cast("decimal(13,1)").alias("risk"),
    ).join(titles, "solution")
    ranked = global_position(remedies, [F.desc("risk"), F.asc("solution")], "rank")
    last_step = per_host.where(F.col("ip_address").isNotNull()).join(ranked.select("solution", "rank"), "solution").groupBy("ip_address").agg(F.max("rank").alias("rank"))
    cleaned = last_step.groupBy("rank").agg(F.count(F.lit(1)).alias("_cleaned"))
    steps = running_total(ranked.join(cleaned, "rank", "left").fillna(0, ["_cleaned"]), "rank", "_cleaned", "hosts_clean")
    return steps.select(F.col("rank").cast("int").alias("rank"), "solution", "titles", "hosts", "findings", "worst", "risk", "hosts_clean")


def _level(severity: Column) -> Column:
    """Position of a severity among ``SEVERITIES`` from 1, whatever its case."""
    known = F.array_position(F.array(*[F.lit(s.lower()) for s in SEVERITIES]), F.lower(severity))
    return F.when(known > 0, known).otherwise(len(SEVERITIES)).cast("int")


def _risks(source: str, found: DataFrame, title: str, severity: Column, affected: Column) -> DataFrame:
    """One row per title of a source with its worst severity and what it affects."""
    return found.groupBy(F.coalesce(title, F.lit("")).alias("title")).agg(F.min(_level(severity)).alias("level"), affected.alias("affected")).select(
        F.lit(source).alias("source"), "title", "level", "affected"
    )


def scan_risks(rows: DataFrame, exports: DataFrame) -> DataFrame:
    """Titles of each scope's last scan export; affected are addresses."""
    return _risks("scan", current_rows(rows, exports), "plugin_name", severity_band("cvss3_base_score"), F.count_distinct("ip_address"))


def network_risks(findings: DataFrame, rollup: DataFrame) -> DataFrame:
    """Titles of all defined tests found in XML exports; affected are addresses."""
    found = findings.select("test_id", "address").distinct().join(rollup.select("test_id", "title", "severity"), "test_id")
    return _risks("xml", found, "title", F.col("severity"), F.count_distinct("address"))


def cloud_risks(checks: DataFrame) -> DataFrame:
    """Rules that fail in each account's last collection; affected are resources, also those without a name."""
    last = checks.groupBy("account").agg(F.max("collected_at").alias("collected_at"))
    failing = checks.where(F.col("status") == "FAIL").join(last, ["account", "collected_at"], "left_semi")
    # A struct counts even if one of its fields is null.
    resources = F.count_distinct(F.struct("account", "region", "resource"))
    return _risks("cloud", failing.withColumn("rule_title", strip_new_marker("rule_title")), "rule_title", F.col("severity"), resources)


def code_risks(active: DataFrame, archives: DataFrame) -> DataFrame:
    """Categories of active issues in each project's last upload; ``archives`` lists the readable ones."""
    last = archives.groupBy("project").agg(F.max(F.struct("uploaded_at", "archive_id"))["archive_id"].alias("archive_id"))
    return _risks("code", active.join(last, "archive_id", "left_semi"), "category", F.col("priority"), F.count(F.lit(1)))


def web_risks(scored: DataFrame) -> DataFrame:
    """Issues of scored web findings; affected are the distinct hosts listed, one a line."""
    hosts = scored.withColumn("_host", F.explode_outer(F.split("affected_hosts", "\n"))).withColumn("_host", strip_ws("_host"))
    return _risks("web", hosts, "issue_name", F.col("severity"), F.count_distinct(F.when(F.col("_host") != "", F.col("_host"))))


def risk_register(sources: list[DataFrame]) -> DataFrame:
    """All titles of all sources in one order: worst severity, most affected, source, title."""
    everything = reduce(DataFrame.unionByName, sources)
    ranked = global_position(everything, [F.asc("level"), F.desc("affected"), F.asc("source"), F.asc("title")], "rank")
    severity = F.element_at(F.array(*[F.lit(s) for s in SEVERITIES]), F.col("level"))
    return ranked.select("source", "title", severity.alias("severity"), "affected", F.col("rank").cast("int").alias("rank"))
