"""Plans that weigh findings of all scanners against each other."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from secweave.operators import code_scan, network
from secweave.operators import priorities as ops
from secweave.operators.reports import score_findings, unreported
from secweave.plans.code_scan import archive_records
from secweave.plans.network import network_records
from secweave.sources import xml_exports as xml
from secweave.sources.tables import read_table


def remediation_plan(spark: SparkSession, base: str) -> DataFrame:
    """Remedies for the current scan findings, the one that removes most risk first."""
    return ops.remediation_plan(read_table(spark, base, "scan_rows"), read_table(spark, base, "scan_exports"))


def risk_register(spark: SparkSession, base: str) -> DataFrame:
    """Everything that is wrong now in networks, clouds, code and web applications, worst first."""
    table = lambda name: read_table(spark, base, name)
    exports, archives = network_records(spark, base), archive_records(spark, base)
    findings = network.network_findings(xml.host_tests(exports), xml.service_tests(exports))
    uploads = table("code_archives").select("archive_id", "project", "uploaded_at").join(code_scan.readable_archives(archives), "archive_id", "left_semi")
    return ops.risk_register([
        ops.scan_risks(table("scan_rows"), table("scan_exports")),
        ops.network_risks(findings, network.network_rollup(findings, network.score_definitions(xml.vuln_defs(exports)))),
        ops.cloud_risks(table("cloud_collections")),
        ops.code_risks(code_scan.active_issues(code_scan.merged_issues(archives)), uploads),
        ops.web_risks(score_findings(unreported(table("web_findings")))),
    ])
