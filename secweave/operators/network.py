"""Network-scan XML findings: labelling, consolidation per service and test, definitions and rollups."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from secweave.functions import (
    asset_type,
    blank_if_null,
    cvss2_to_cvss3,
    cvss3_base_score,
    endpoint_label,
    ipv4_to_long,
    normalize_service,
    prefix_title,
    severity_band,
    strip_ws,
)
from secweave.operators.collect import global_position

SERVICE_KEY = ["export_id", "asset_type", "service", "test_id"]


def network_findings(host_tests: DataFrame, service_tests: DataFrame) -> DataFrame:
    """Host tests then service tests, labelled with asset type, normalised service and endpoint."""
    rows = host_tests.unionByName(service_tests, allowMissingColumns=True)
    return rows.select(
        "export_id",
        "seq",
        "address",
        asset_type("address").alias("asset_type"),
        "port",
        "protocol",
        normalize_service("service").alias("service"),
        endpoint_label("address", "port", "protocol").alias("endpoint"),
        "test_id",
        "evidence",
    )


def _evidence_groups(findings: DataFrame) -> DataFrame:
    """Per (export, asset type, service, test, evidence): endpoints in seq order, first seq, row count.

    A network export is parsed whole by one task, so these groups, all inside one
    export, never hold more than that task already held; one aggregation suffices.
    """
    return findings.groupBy(*SERVICE_KEY, "evidence").agg(
        F.array_sort(F.collect_list(F.struct("seq", "endpoint"))).alias("_eps"),
        F.min("seq").alias("_first"),
        F.count(F.lit(1)).alias("n"),
    )


def group_by_evidence(findings: DataFrame) -> DataFrame:
    """Endpoints that showed identical evidence for one test, in seq order, repeats kept."""
    g = _evidence_groups(findings)
    return g.select(*SERVICE_KEY, "evidence",
                    F.array_join(F.transform("_eps", lambda e: e["endpoint"]), "\n").alias("endpoints"), "n")


def consolidate_by_service(findings: DataFrame) -> DataFrame:
    """Per (export, asset type, service, test): evidence blocks with their endpoints, and all endpoints."""
    g = _evidence_groups(findings)
    block = F.concat(blank_if_null("evidence"), F.lit("\n"),
                     F.array_join(F.transform("_eps", lambda e: e["endpoint"]), "\n"))
    s = g.groupBy(*SERVICE_KEY).agg(
        F.array_sort(F.collect_list(F.struct(F.col("_first").alias("k"), block.alias("b")))).alias("_blocks"),
        F.array_sort(F.flatten(F.collect_list("_eps"))).alias("_all"),
        F.sum("n").alias("n"),
    )
    return s.select(
        *SERVICE_KEY,
        F.array_join(F.transform("_blocks", lambda e: e["b"]), "\n\n").alias("blocks"),
        F.array_join(F.array_distinct(F.transform("_all", lambda e: e["endpoint"])), "\n").alias("all_endpoints"),
        "n",
    )


def consolidate_by_test(findings: DataFrame) -> DataFrame:
    """Per (export, test): ``Test Output for [endpoints]:`` blocks per distinct evidence, and the host list."""
    g = findings.groupBy("export_id", "test_id", "evidence").agg(
        F.array_sort(F.collect_list(F.struct("seq", "endpoint", "address"))).alias("_e"),
        F.min("seq").alias("_first"),
    )
    eps = F.array_join(F.array_distinct(F.transform("_e", lambda e: e["endpoint"])), ", ")
    block = F.concat(F.lit("Test Output for ["), eps, F.lit("]: \n"), blank_if_null("evidence"), F.lit("\n"))
    t = g.groupBy("export_id", "test_id").agg(
        F.array_sort(F.collect_list(F.struct(F.col("_first").alias("k"), block.alias("b")))).alias("_blocks"),
        F.array_sort(F.flatten(F.collect_list("_e"))).alias("_all"),
    )
    return t.select(
        "export_id",
        "test_id",
        F.array_join(F.transform("_blocks", lambda e: e["b"]), "\n").alias("output"),
        F.array_join(F.array_distinct(F.transform("_all", lambda e: e["address"])), ", ").alias("hosts"),
    )


def convert_definitions(defs: DataFrame) -> DataFrame:
    """Each definition's v2 vector converted to a v3.0 vector."""
    return defs.select("export_id", "test_id", "cvss2_vector", cvss2_to_cvss3("cvss2_vector").alias("cvss3_vector"))


def score_definitions(defs: DataFrame) -> DataFrame:
    """v3.0 base score and severity band of every definition, from its converted vector.

    Scoring runs on the definitions, the small side, before any join with findings.
    """
    v3 = cvss2_to_cvss3("cvss2_vector")
    return defs.select("*", v3.alias("cvss3_vector")).select(
        "*", cvss3_base_score("cvss3_vector").alias("score")
    ).withColumn("severity", severity_band("score"))


def enrich_findings(consolidated: DataFrame, scored_defs: DataFrame) -> DataFrame:
    """Attach each consolidated finding to its definition in the same export; unmatched findings drop."""
    d = scored_defs.select(
        "export_id", "test_id", F.col("title").alias("_title"), F.col("description").alias("_description"),
        "solution", "cvss3_vector", "score", "severity",
    )
    j = consolidated.join(d, ["export_id", "test_id"])
    title = prefix_title("service", "_title")
    return j.select(
        *SERVICE_KEY,
        title.alias("title"),
        F.concat(blank_if_null(title), F.lit("\n"), blank_if_null("_description")).alias("description"),
        "solution", "cvss3_vector", "score", "severity", "blocks", "all_endpoints",
    )


def network_scan_report(enriched: DataFrame) -> DataFrame:
    """Enriched findings numbered per export in report order (asset type, service, test)."""
    w = Window.partitionBy("export_id").orderBy(
        F.asc_nulls_last("asset_type"), F.asc_nulls_last("service"), F.asc_nulls_last("test_id")
    )
    return enriched.withColumn("pos", F.row_number().over(w))


def network_rollup(findings: DataFrame, scored_defs: DataFrame) -> DataFrame:
    """One row per defined test id across all exports: title, highest score and reach.

    The title comes from the lowest export that defines the test.  A test may be found in one export and defined
    in another; tests without any definition drop.
    """
    one_def = scored_defs.groupBy("test_id").agg(
        F.min_by(F.struct("title"), "export_id")["title"].alias("title"), F.max("score").alias("score")
    )
    reach = (
        findings.select("test_id", "address", "endpoint", "export_id").distinct()
        .groupBy("test_id")
        .agg(
            F.count_distinct("address").alias("assets"),
            F.count_distinct("endpoint").alias("endpoints"),
            F.count_distinct("export_id").alias("exports"),
        )
    )
    return reach.join(one_def, "test_id").select(
        "test_id", "title", "score", severity_band("score").alias("severity"), "assets", "endpoints", "exports"
    )


def exploitable_findings(findings: DataFrame, scored_defs: DataFrame) -> DataFrame:
    """Per export and test whose definition in that export lists exploits or malware kits: the definition's
    score and severity, whether exploits are known, the malware names, and distinct affected assets and endpoints.

    Definitions, the small side, are filtered before the join; distinct counts are
    partial aggregations over the findings.
    """
    malware = F.coalesce(F.array_compact("malware"), F.array())
    has_exploit = F.coalesce(F.length(strip_ws("exploits")) > 0, F.lit(False))
    d = scored_defs.where(has_exploit | (F.size(malware) > 0)).select(
        "export_id", "test_id", "title", "score", "severity", has_exploit.alias("has_exploit"),
        F.array_join(F.array_sort(F.array_distinct(malware)), ", ").alias("malware"),
    )
    reach = findings.groupBy("export_id", "test_id").agg(
        F.count_distinct("address").alias("assets"), F.count_distinct("endpoint").alias("endpoints")
    )
    return reach.join(d, ["export_id", "test_id"]).select(
        "export_id", "test_id", "title", "score", "severity", "has_exploit", "malware", "assets", "endpoints"
    )


def sort_by_ip(findings: DataFrame) -> DataFrame:
    """Global order by numeric IPv4 address (invalid addresses last), then export and seq."""
    keyed = findings.select("export_id", "seq", "address", ipv4_to_long("address").alias("_ip"))
    ordered = global_position(keyed, [F.asc_nulls_last("_ip"), F.asc("export_id"), F.asc("seq")])
    return ordered.select("export_id", "seq", "address", "pos")


def definition_coverage(findings: DataFrame, defs: DataFrame) -> DataFrame:
    """Tests without a definition of exactly that id in the same export: rows and distinct assets."""
    missing = findings.join(defs.select("export_id", "test_id"), ["export_id", "test_id"], "left_anti")
    return missing.groupBy("export_id", "test_id").agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct("address").alias("assets")
    )


def policy_report(rules: DataFrame, results: DataFrame) -> DataFrame:
    """Rule text joined to each result of the same export (inner, one rule to many results)."""
    return rules.join(results.select("export_id", "rule_id", "result"), ["export_id", "rule_id"]).select(
        "export_id", "rule_id", "title", "description", "rationale", "solution", "result"
    )


def policy_scorecard(sections: DataFrame, section_rules: DataFrame, results: DataFrame) -> DataFrame:
    """Per section of each policy export, subsections included: its rules and how their results turned out.

    Results are counted per rule first, so a rule's results meet its sections once, however many there are.
    Results of rules that the benchmark does not hold count nowhere.
    """
    outcomes = ["passed", "failed", "other"]
    outcome = F.when(F.col("result") == "pass", "passed").when(F.col("result") == "fail", "failed").otherwise("other")
    per_rule = results.withColumn("_o", outcome).groupBy("export_id", "rule_id").agg(*[F.count_if(F.col("_o") == o).alias(o) for o in outcomes])
    per_section = section_rules.join(per_rule, ["export_id", "rule_id"], "left").groupBy("export_id", "section").agg(
        F.count(F.lit(1)).alias("rules"), *[F.sum(o).alias(o) for o in outcomes]
    )
    counts = [F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("rules", *outcomes)]
    decided = F.col("passed") + F.col("failed")
    return sections.join(per_section, ["export_id", "section"], "left").select(
        "export_id", "section", "depth", "group_id", "title", *counts
    ).withColumn("pass_pct", F.when(decided > 0, 100.0 * F.col("passed") / decided))
