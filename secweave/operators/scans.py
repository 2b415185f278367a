"""Consolidation of network-scan CSV rows (plugin x host x port x CVE).

Input is the scan-row layout: ``scan_file``, ``line_no``, ``plugin_id``,
``plugin_name``, ``family``, ``severity``, ``cvss3_base_score``, ``cve``,
``ip_address``, ``port``, ``protocol``, ``plugin_text``, ``description``,
``solution``, ``see_also`` and friends.  ``(scan_file, line_no)`` is the row
order used wherever "first" or "in order" matters.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from secweave.functions import blank_if_null, ref_label, severity_band, strip_ws, summarize_hosts
from secweave.operators.collect import chunked_join, first_seen_lists, global_position, nulls_last_key, sorted_values

# Protocols a clean scan row may carry.
VALID_PROTOCOLS = ["tcp", "udp", "icmp"]

# Issue-group keywords in match order, with the group label each belongs to.
DEFAULT_KEYWORDS = [
    ("DNS server", "DNS server"),
    ("sql server", "sql server"),
    ("PHP Vulnerability", "PHP Vulnerability"),
    ("Terminal Services", "Terminal Services/Remote Desktop"),
    ("Remote Desktop", "Terminal Services/Remote Desktop"),
    ("Apache HTTPD", "Apache HTTPD"),
    ("Default or Guessable SNMP community names", "Default or Guessable SNMP community names"),
    ("FTP access with", "FTP access with"),
    ("openssl", "openssl"),
    ("ntp", "ntp"),
    ("smb", "smb"),
    ("TLS/SSL", "TLS/SSL"),
]

DEDUP_KEY = ["plugin_name", "ip_address", "port", "cve"]

# Leading address characters that slice a host list sorted by address.
HOST_PREFIX_CHARS = 7

# Lines per evidence slice: a report's evidence is joined slice by slice before the slices are ordered.
EVIDENCE_CHUNK_LINES = 4096


def with_host(rows: DataFrame) -> DataFrame:
    """Trim the address and lower-case the protocol, as every report does."""
    return rows.withColumn("ip_address", strip_ws("ip_address")).withColumn("protocol", F.lower("protocol"))


def row_order() -> Column:
    return F.struct("scan_file", "line_no")


def endpoint_text(host: str = "ip_address", port: str = "port", protocol: str = "protocol") -> Column:
    """``ip:port (protocol)`` with missing parts shown empty."""
    return F.concat(
        blank_if_null(host), F.lit(":"), blank_if_null(F.col(port).cast("string")),
        F.lit(" ("), blank_if_null(protocol), F.lit(")"),
    )


def consolidate_by_title(
    rows: DataFrame, with_test_ids: bool = False, chunk_lines: int = EVIDENCE_CHUNK_LINES
) -> DataFrame:
    """One ranked report row per (export file, vulnerability title).

    All aggregates are computed per (scan_file, plugin_name) and repeated on every
    distinct combination of family, description, solution and see_also found with
    the title.  Evidence keeps every row, repeats included, in line order; it is
    joined per range of ``chunk_lines`` lines first, so a title that fills most of a
    large export is sorted by many tasks, and the last step only orders the ranges.
    Hosts and endpoints are reduced to distinct values per slice before they are
    collected.
    """
    keys = ["scan_file", "plugin_name"]
    r = with_host(rows)
    ep = endpoint_text()
    # Slices follow line order, so first-seen distinct lists are built per slice and
    # concatenated in slice order, keeping each value's first occurrence.
    seen = F.array_sort(F.collect_list(F.struct("line_no", F.col("ip_address").alias("ip"), ep.alias("ep"))))

    def across_slices(col: str):
        ordered = F.array_sort(F.collect_list(F.struct("_chunk", F.col(col).alias("v"))))
        return F.array_distinct(F.flatten(F.transform(ordered, lambda e: e["v"])))

    partial = [
        F.max("cvss3_base_score").alias("_max"),
        F.collect_set(F.struct("family", "description", "solution", "see_also")).alias("_variants"),
        F.array_distinct(F.transform(seen, lambda e: e["ip"])).alias("_ips"),
        F.array_distinct(F.transform(seen, lambda e: e["ep"])).alias("_eps"),
    ]
    final = [
        F.max("_max").alias("_max"),
        F.array_distinct(F.flatten(F.collect_list("_variants"))).alias("_variants"),
        across_slices("_ips").alias("_ips"),
        across_slices("_eps").alias("_eps"),
    ]
    if with_test_ids:
        partial.append(F.collect_set(F.col("plugin_id").cast("string")).alias("_ids"))
        final.append(F.array_sort(F.array_distinct(F.flatten(F.collect_list("_ids")))).alias("_ids"))
    g = chunked_join(
        r, keys, F.floor(F.col("line_no") / F.lit(chunk_lines)),
        F.struct("line_no", "ip_address", ep.alias("ep")),
        F.concat(ep, F.lit("\n"), blank_if_null("plugin_text")), "\n\n", "evidence", partial, final,
    ).select(
        "*",
        F.array_join("_ips", ", ").alias("ips"),
        F.array_join("_eps", ", ").alias("endpoints"),
        F.size(F.array_compact("_ips")).alias("host_count"),
    )
    score = F.coalesce(F.col("_max"), F.lit(0.0)).cast("decimal(3,1)")
    out = (
        g.select(
            "scan_file",
            "plugin_name",
            F.explode("_variants").alias("_v"),
            score.alias("score"),
            "ips",
            "endpoints",
            "evidence",
            F.col("host_count").cast("long").alias("host_count"),
            *([F.array_join("_ids", "\n").alias("test_ids")] if with_test_ids else []),
        )
        .select("*", "_v.*")
        .drop("_v")
        .withColumn("severity", severity_band("score"))
    )
    w = Window.partitionBy("scan_file").orderBy(
        F.desc("score"), F.asc("family"), F.asc("plugin_name"), F.asc("description"),
        F.asc("solution"), F.asc("see_also"),
    )
    cols = ["scan_file", "plugin_name", "family", "description", "solution", "see_also", "score", "severity",
            "ips", "endpoints", "evidence", "host_count"]
    if with_test_ids:
        cols.append("test_ids")
    return out.select(*cols, F.row_number().over(w).alias("rank"))


def dedup_findings(rows: DataFrame) -> DataFrame:
    """First row per (plugin_name, trimmed address, port, CVE) across all exports; nulls compare equal.

    A min over (scan_file, line_no, protocol) is reduced map-side, so a finding that
    recurs in every scan costs one partial row per task.
    """
    r = with_host(rows)
    kept = r.groupBy(*DEDUP_KEY).agg(F.min(F.struct("scan_file", "line_no", "protocol")).alias("_f"))
    return kept.select(*DEDUP_KEY, "_f.scan_file", "_f.line_no", "_f.protocol")


def recurring_scan_report(rows: DataFrame) -> DataFrame:
    """One row per finding name merged over many exports, with hosts, CVEs and affected modules."""
    kept = dedup_findings(rows).withColumn("_o", row_order())
    # After de-duplication a (name, host) holds one row per port and CVE, so its
    # protocol/port list is collected directly, first-seen, without a per-port stage.
    pair_text = F.concat(blank_if_null("protocol"), F.lit("/"), blank_if_null(F.col("port").cast("string")))
    per_host = kept.groupBy("plugin_name", "ip_address").agg(
        F.min("_o").alias("_o"),
        F.count(F.lit(1)).alias("_n"),
        F.array_distinct(sorted_values(F.collect_list(F.struct("_o", pair_text.alias("p"))), "p")).alias("_pairs"),
    )
    line = F.concat(blank_if_null("ip_address"), F.lit(" ("), F.array_join("_pairs", ", "), F.lit(")"))
    slice_ = F.struct(F.col("_o.scan_file"), F.floor(F.col("_o.line_no") / F.lit(EVIDENCE_CHUNK_LINES)))
    per_name = chunked_join(
        per_host, ["plugin_name"], slice_, F.col("_o"), blank_if_null("ip_address"), ", ", "hosts",
        partial=[F.min("_o").alias("_o1"), F.sum("_n").alias("_n1")],
        final=[F.min("_o1").alias("_o"), F.sum("_n1").alias("row_count")],
        also={"affected_modules": (line, "\n")},
    )
    # The earliest kept row of a (name, CVE) is its earliest row overall, so the raw rows
    # give the same first-seen CVE order without a second de-duplication.
    cves = first_seen_lists(rows, ["plugin_name"], {"cves": F.col("cve")}, row_order())
    return per_name.join(cves, "plugin_name", "left").select(
        "plugin_name",
        "hosts",
        F.coalesce("cves", F.lit("")).alias("cves"),
        "affected_modules",
        F.col("_o.scan_file").alias("first_file"),
        "row_count",
    )


def merge_by_name(kept: DataFrame) -> DataFrame:
    """Per finding name, each other column's distinct values in report order, joined by comma.

    Rows are put in order first and numbered: the least number of a value is found by hashing, where the least
    of several columns would take a sort of every value of every row.
    """
    order = [F.asc_nulls_last(c) for c in ("ip_address", "port", "cve")]
    numbered = kept.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("_at", F.monotonically_increasing_id())
    return first_seen_lists(
        numbered,
        ["plugin_name"],
        {
            "ip_address": F.col("ip_address"),
            "port": F.col("port"),
            "protocol": F.col("protocol"),
            "cve": F.col("cve"),
            "family": F.col("family"),
        },
        F.col("_at"),
    )


def dedup_rows_with_family(rows: DataFrame) -> DataFrame:
    """Dedup kept rows with their family, for name merges that list it."""
    r = with_host(rows)
    kept = r.groupBy(*DEDUP_KEY).agg(F.min(F.struct("scan_file", "line_no", "protocol", "family")).alias("_f"))
    return kept.select(*DEDUP_KEY, "_f.scan_file", "_f.line_no", "_f.protocol", "_f.family")


def affected_modules(rows: DataFrame) -> DataFrame:
    """Per finding name, one sorted line per host: ``host (tcp/80, tcp/443)``."""
    r = with_host(rows)
    pairs = r.groupBy("plugin_name", "ip_address", "port", "protocol").agg(F.lit(1).alias("_x"))
    text = F.concat(blank_if_null("protocol"), F.lit("/"), blank_if_null(F.col("port").cast("string")))
    per_host = pairs.groupBy("plugin_name", "ip_address").agg(
        F.array_join(
            sorted_values(F.collect_list(F.struct(nulls_last_key("port", "protocol").alias("k"), text.alias("t"))), "t"),
            ", ",
        ).alias("_pairs")
    )
    line = F.concat(blank_if_null("ip_address"), F.lit(" ("), F.col("_pairs"), F.lit(")"))
    # Address prefixes slice the sorted host list: prefix order never contradicts full-address order.
    slice_ = nulls_last_key(F.substring("ip_address", 1, HOST_PREFIX_CHARS))
    modules = chunked_join(
        per_host, ["plugin_name"], slice_, nulls_last_key("ip_address"), line, "\n", "modules",
        partial=[F.count(F.lit(1)).alias("_h")], final=[F.sum("_h").alias("hosts")],
    )
    return modules.select("plugin_name", "modules", "hosts")


def mask_repeats(rows: DataFrame) -> DataFrame:
    """Keep the host on the first row of each (name, host) and blank it on the rest.

    Order is port, CVE, export file, line (nulls last).  The first row per (name, host)
    is a map-side reduced minimum joined back, so no task sorts a whole (name, host);
    exact copies of a row are counted once and re-emitted, the host on one copy only.
    """
    key = ["plugin_name", "ip_address"]
    r = with_host(rows).select(*key, nulls_last_key("port", "cve", "scan_file", "line_no").alias("_o"),
                               "scan_file", "line_no")
    copies = r.groupBy(*key, "_o", "scan_file", "line_no").agg(F.count(F.lit(1)).alias("_copies"))
    first = copies.groupBy(*key).agg(F.min("_o").alias("_first")).select(
        *[F.col(k).alias(f"_f_{k}") for k in key], "_first"
    )
    cond = [F.col(k).eqNullSafe(F.col(f"_f_{k}")) for k in key]
    joined = copies.join(first, cond).select(
        "scan_file", "line_no", "ip_address", (F.col("_o") == F.col("_first")).alias("_is_first"),
        F.explode(F.sequence(F.lit(1), F.col("_copies").cast("int"))).alias("_copy"),
    )
    return joined.select(
        "scan_file", "line_no", F.when(F.col("_is_first") & (F.col("_copy") == 1), F.col("ip_address")).alias("host_shown")
    )


def compose_narrative(rows: DataFrame) -> DataFrame:
    """Report text columns of a scan row, missing parts shown empty.

    ``evidence`` is the endpoint, a newline and the plugin text; ``remediation`` the
    solution followed by ``Ref:`` and the references; ``narrative`` the title, a
    newline and the description.
    """
    ep = endpoint_text()
    return rows.withColumns(
        {
            "endpoint": ep,
            "evidence": F.concat(ep, F.lit("\n"), blank_if_null("plugin_text")),
            "remediation": F.concat(blank_if_null("solution"), F.lit("\nRef: "), blank_if_null("see_also")),
            "narrative": F.concat(blank_if_null("plugin_name"), F.lit("\n"), blank_if_null("description")),
        }
    )


def finding_narratives(rows: DataFrame) -> DataFrame:
    """Report text per scan row: endpoint evidence, remediation with references, prefixed description."""
    return compose_narrative(with_host(rows)).select(
        "scan_file", "line_no", "endpoint", "evidence", "remediation", "narrative",
        F.coalesce(F.col("cvss3_base_score"), F.lit(0.0)).cast("decimal(3,1)").alias("score"),
    )


def asset_exposure(rows: DataFrame) -> DataFrame:
    """Per export and host: distinct findings per severity band, worst score and distinct ports.

    Distinct counts are taken after reducing to (file, host, plugin, severity) and
    (file, host, port) so no multi-distinct expansion multiplies the input.
    """
    r = with_host(rows)
    by_plugin = r.groupBy("scan_file", "ip_address", "plugin_id", "severity").agg(
        F.max("cvss3_base_score").alias("_w")
    )
    bands = by_plugin.groupBy("scan_file", "ip_address").agg(
        *[
            F.count(F.when(F.col("severity") == s, F.col("plugin_id"))).alias(s.lower())
            for s in ["Critical", "High", "Medium", "Low", "Info"]
        ],
        F.max("_w").alias("worst"),
    )
    ports = (
        r.groupBy("scan_file", "ip_address", "port").agg(F.lit(1).alias("_x"))
        .groupBy("scan_file", "ip_address").agg(F.count("port").alias("ports"))
    )
    keys = [F.col("b.scan_file").eqNullSafe(F.col("p.scan_file")), F.col("b.ip_address").eqNullSafe(F.col("p.ip_address"))]
    return bands.alias("b").join(ports.alias("p"), keys, "left").select(
        "b.scan_file", "b.ip_address", "critical", "high", "medium", "low", "info", "worst",
        F.coalesce("p.ports", F.lit(0)).alias("ports"),
    )


DISTINCT_COLUMNS = ["plugin_id", "plugin_name", "family", "cvss3_base_score", "ip_address", "port", "protocol",
                    "plugin_text"]


def distinct_findings(rows: DataFrame, cols: Sequence[str] = DISTINCT_COLUMNS) -> DataFrame:
    """Whole-row distinct of the chosen columns, with the number of copies of each."""
    return rows.groupBy(*cols).agg(F.count(F.lit(1)).alias("copies"))


def sort_findings(kept: DataFrame) -> DataFrame:
    """Report order of deduplicated findings: name, host, port, CVE ascending, nulls last."""
    order = [F.asc_nulls_last(c) for c in DEDUP_KEY]
    return global_position(kept.select(*DEDUP_KEY), order)


def number_findings(report: DataFrame) -> DataFrame:
    """``REF-01``, ``REF-02`` ... per export by score descending, family, name, description."""
    return report.select("scan_file", "plugin_name", "family", "description", ref_label("rank").alias("ref"))


def network_report_items(report: DataFrame) -> DataFrame:
    """A report record per consolidated finding, long host lists replaced by a pointer."""
    see_also = blank_if_null("see_also")
    return report.select(
        "scan_file",
        ref_label("rank").alias("ref"),
        F.col("plugin_name").alias("title"),
        F.concat(F.format_number("score", 1), F.lit(" "), F.col("severity")).alias("rating"),
        summarize_hosts("ips", "host_count").alias("affected"),
        F.col("ips").alias("all_hosts"),
        F.col("evidence").alias("output"),
        "description",
        F.when(see_also == "", blank_if_null("solution"))
        .otherwise(F.concat(blank_if_null("solution"), F.lit("\nRef: "), see_also))
        .alias("remediation"),
    )


def title_lookup(report: DataFrame) -> DataFrame:
    """Split each record's newline-joined test ids into (title, test id) rows, once each."""
    pieces = report.select("plugin_name", F.explode(F.split("test_ids", "\n")).alias("test_id"))
    return (
        pieces.select("plugin_name", strip_ws("test_id").alias("test_id"))
        .where(F.col("test_id") != "")
        .groupBy("plugin_name", "test_id")
        .agg(F.lit(1).alias("_x"))
        .drop("_x")
    )


def issue_group(title: Column | str, keywords: Sequence[tuple[str, str]] = DEFAULT_KEYWORDS) -> Column:
    """Group label of the first keyword the title contains, ignoring case; null when none does."""
    t = F.lower(F.col(title) if isinstance(title, str) else title)
    expr = None
    for word, label in keywords:
        cond = F.contains(t, F.lit(word.lower()))
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr


def categorize_findings(rows: DataFrame, keywords: Sequence[tuple[str, str]] = DEFAULT_KEYWORDS) -> DataFrame:
    """Issue group per distinct finding name."""
    names = rows.select("plugin_name").distinct()
    return names.select("plugin_name", issue_group("plugin_name", keywords).alias("group_label"))


def group_risk(report: DataFrame, keywords: Sequence[tuple[str, str]] = DEFAULT_KEYWORDS) -> DataFrame:
    """Stamp each finding with its issue group, the group's highest score and the group's rank."""
    label = F.coalesce(issue_group("plugin_name", keywords), F.col("plugin_name"))
    r = report.withColumn("group_label", label)
    group_max = r.groupBy("scan_file", "group_label").agg(F.max("score").alias("group_max"))
    ranked = group_max.withColumn(
        "group_no",
        F.dense_rank().over(Window.partitionBy("scan_file").orderBy(F.desc("group_max"), F.asc("group_label"))),
    )
    return r.join(ranked, ["scan_file", "group_label"]).select(
        "scan_file", "plugin_name", "family", "description", "group_label", "group_max",
        F.col("group_no").cast("int").alias("group_no"),
    )


def validate_scan_rows(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split scan rows into clean typed findings and quarantined rows with the reason."""
    host = strip_ws("ip_address")
    proto = F.lower("protocol")
    reason = (
        F.when(F.coalesce(F.col("plugin_name"), F.lit("")) == "", F.lit("missing plugin name"))
        .when(F.coalesce(host, F.lit("")) == "", F.lit("missing address"))
        .when(F.col("port").isNull() | ~F.col("port").between(0, 65535), F.lit("port out of range"))
        .when(~F.coalesce(proto.isin(VALID_PROTOCOLS), F.lit(False)), F.lit("unknown protocol"))
    )
    tagged = rows.withColumn("_reason", reason)
    clean = tagged.where(F.col("_reason").isNull()).select(
        F.col("scan_file").alias("source"),
        F.col("line_no").alias("seq"),
        F.col("plugin_id").alias("test_id"),
        F.col("plugin_name").alias("title"),
        "family",
        "severity",
        "risk_factor",
        F.col("cvss3_base_score").cast("decimal(3,1)").alias("score"),
        F.col("cvss3_vector").alias("vector"),
        "cve",
        host.alias("host"),
        "port",
        proto.alias("protocol"),
        F.col("plugin_text").alias("evidence"),
        "synopsis",
        "description",
        "solution",
        "see_also",
    )
    quarantine = tagged.where(F.col("_reason").isNotNull()).withColumnRenamed("_reason", "reason")
    return clean, quarantine
