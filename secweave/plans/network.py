"""XML network-scan and policy-export plans."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from secweave.operators import assets
from secweave.operators import network as ops
from secweave.operators.tickets import resolve_hosts
from secweave.session import materialize
from secweave.sources import xml_exports as xml
from secweave.sources.tables import read_table
from secweave.sources.writers import write_bundle, write_table


def _exports(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "xml_exports")


def network_records(spark: SparkSession, base: str, shared: bool = True) -> DataFrame:
    """Parse records of every network export; written once when several outputs share them."""
    records = xml.parse_network_exports(_exports(spark, base))
    return materialize(records) if shared else records


def policy_records(spark: SparkSession, base: str, shared: bool = True) -> DataFrame:
    records = xml.parse_policy_exports(_exports(spark, base))
    return materialize(records) if shared else records


def read_host_tests(spark: SparkSession, base: str) -> DataFrame:
    return xml.host_tests(network_records(spark, base, shared=False))


def read_service_tests(spark: SparkSession, base: str) -> DataFrame:
    return xml.service_tests(network_records(spark, base, shared=False))


def read_vuln_defs(spark: SparkSession, base: str) -> DataFrame:
    return xml.vuln_defs(network_records(spark, base, shared=False))


def _findings(records: DataFrame) -> DataFrame:
    return ops.network_findings(xml.host_tests(records), xml.service_tests(records))


def network_findings(spark: SparkSession, base: str) -> DataFrame:
    return _findings(network_records(spark, base))


def group_by_evidence(spark: SparkSession, base: str) -> DataFrame:
    return ops.group_by_evidence(network_findings(spark, base))


def consolidate_by_service(spark: SparkSession, base: str) -> DataFrame:
    return ops.consolidate_by_service(network_findings(spark, base))


def consolidate_by_test(spark: SparkSession, base: str) -> DataFrame:
    return ops.consolidate_by_test(network_findings(spark, base))


def cvss2_to_cvss3(spark: SparkSession, base: str) -> DataFrame:
    return ops.convert_definitions(read_vuln_defs(spark, base))


def score_definitions(spark: SparkSession, base: str) -> DataFrame:
    return ops.score_definitions(read_vuln_defs(spark, base)).select(
        "export_id", "test_id", "cvss3_vector", "score", "severity"
    )


def _enriched(records: DataFrame) -> DataFrame:
    consolidated = ops.consolidate_by_service(_findings(records))
    return ops.enrich_findings(consolidated, ops.score_definitions(xml.vuln_defs(records)))


def enrich_findings(spark: SparkSession, base: str) -> DataFrame:
    return _enriched(network_records(spark, base))


def network_scan_report(spark: SparkSession, base: str) -> DataFrame:
    return ops.network_scan_report(_enriched(network_records(spark, base)))


def run_network_scan_report(spark: SparkSession, base: str, out: str) -> str:
    """Consolidated report as CSV with a header (one folder per export) and the quarantined documents."""
    records = network_records(spark, base)
    write_table(xml.quarantine(records), f"{out}/quarantine", "parquet")
    return write_table(ops.network_scan_report(_enriched(records)), f"{out}/report", "csv", partition_by=["export_id"])


def _views(records: DataFrame) -> dict[str, DataFrame]:
    """Raw, enriched, per-service and per-test views of every export."""
    findings = _findings(records)
    return {
        "raw": findings,
        "enriched": _enriched(records),
        "per_service": ops.consolidate_by_service(findings),
        "per_test": ops.consolidate_by_test(findings),
    }


def network_scan_views(spark: SparkSession, base: str) -> DataFrame:
    """All four views of every export in one table; ``view`` names the view, columns that it lacks are null."""
    named = [df.select(F.lit(name).alias("view"), "*") for name, df in _views(network_records(spark, base)).items()]
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), named)


def run_network_scan_views(spark: SparkSession, base: str, out: str) -> str:
    """Raw, enriched, per-service and per-test views side by side, split per export."""
    views = _views(network_records(spark, base))
    return write_bundle(views, out, partition_by={k: ["export_id"] for k in views})


def network_rollup(spark: SparkSession, base: str) -> DataFrame:
    records = network_records(spark, base)
    return ops.network_rollup(_findings(records), ops.score_definitions(xml.vuln_defs(records)))


def exploitable_findings(spark: SparkSession, base: str) -> DataFrame:
    """Tests found in an export whose definition lists exploits or malware kits, with their reach."""
    records = network_records(spark, base)
    return ops.exploitable_findings(_findings(records), ops.score_definitions(xml.vuln_defs(records)))


def sort_by_ip(spark: SparkSession, base: str) -> DataFrame:
    return ops.sort_by_ip(network_findings(spark, base))


def definition_coverage(spark: SparkSession, base: str) -> DataFrame:
    records = network_records(spark, base)
    return ops.definition_coverage(_findings(records), xml.vuln_defs(records))


def read_policy_rules(spark: SparkSession, base: str) -> DataFrame:
    return xml.policy_rules(policy_records(spark, base, shared=False))


def read_policy_results(spark: SparkSession, base: str) -> DataFrame:
    return xml.policy_results(policy_records(spark, base, shared=False))


def compliance_report(spark: SparkSession, base: str) -> DataFrame:
    """Rule text joined to each rule result of the same export (inner join on rule id)."""
    records = policy_records(spark, base)
    return ops.policy_report(xml.grouped_policy_rules(records), xml.policy_results(records))


def run_compliance_report(spark: SparkSession, base: str, out: str) -> str:
    records = policy_records(spark, base)
    write_table(xml.quarantine(records), f"{out}/quarantine", "parquet")
    return write_table(compliance_report(spark, base), f"{out}/report", "csv")


def asset_register(spark: SparkSession, base: str) -> DataFrame:
    """All assets that were scanned or are in the inventory, to show which ones no scanner covers."""
    records = network_records(spark, base)
    tests = xml.host_tests(records).select("export_id", "address", "test_id").union(xml.service_tests(records).select("export_id", "address", "test_id"))
    return assets.asset_register(
        read_table(spark, base, "scan_rows"), _exports(spark, base), xml.nodes(records), tests, ops.score_definitions(xml.vuln_defs(records)),
        resolve_hosts(read_table(spark, base, "host_inventory"), read_table(spark, base, "dns_records")),
    )


def service_inventory(spark: SparkSession, base: str) -> DataFrame:
    """Every network service that either scanner reached, to review what is open and from where."""
    records = network_records(spark, base)
    return assets.service_inventory(
        read_table(spark, base, "scan_rows"), _exports(spark, base), xml.endpoints(records), xml.service_tests(records),
        ops.score_definitions(xml.vuln_defs(records)),
    )


def policy_scorecard(spark: SparkSession, base: str) -> DataFrame:
    """Passed and failed rules per section of each policy export, to show where a system misses its policy."""
    records = policy_records(spark, base)
    return ops.policy_scorecard(xml.policy_sections(records), xml.section_rules(records), xml.policy_results(records))
