"""Static-analysis issues: rule metadata, audit decisions, removed issues, priority and counts.

Every lookup is keyed by ``archive_id`` as well as its own id, so rules, audits and
aliases of one archive never leak into another.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from secweave.functions import issue_category
from secweave.operators.collect import position_within
from secweave.sources.code_archives import of_kind

DEC = "decimal(9,6)"
NOT_AN_ISSUE = "Not an Issue"
REMOVED_KINGDOM = "Unknown - Custom Issue"
# Both factors at or above this make a priority critical.
PRIORITY_THRESHOLD = 2.5
PRIORITIES = ["Critical", "High", "Medium", "Low"]
HIDE_ACTION = "hide"
ALIAS_FIELD = "altcategory"
# Issue columns a hide rule may name; any other field is looked up in the rule metadata.
ISSUE_FIELDS = ["category", "kingdom", "file", "analysis"]


def _dec(c: str) -> Column:
    return F.col(c).try_cast(DEC)


# --- typed tables ---------------------------------------------------------------------------------


def readable_archives(records: DataFrame) -> DataFrame:
    return of_kind(records, "project").select("archive_id")


def quarantine(records: DataFrame) -> DataFrame:
    return of_kind(records, "error").select("archive_id", F.col("error").alias("reason"))


def _basename(path: Column) -> Column:
    return F.substring_index(path, "/", -1)


def issue_location(issues: DataFrame) -> DataFrame:
    """``file``, ``short_file`` and ``line`` of each issue from the location facts found in its record.

    ``file`` is the function declaration's path, else the first trace node's path.
    ``short_file`` and ``line`` come from the first trace node, else the primary-location
    replacement definitions, else the declaration.
    """
    has_trace, has_primary, has_decl = F.col("has_trace"), F.col("has_primary"), F.col("has_decl")
    return issues.withColumns(
        {
            "file": F.when(has_decl, F.col("decl_path")).when(has_trace, F.col("trace_path")),
            "short_file": F.when(has_trace, _basename(F.col("trace_path")))
            .when(has_primary, F.col("primary_file"))
            .when(has_decl, _basename(F.col("decl_path"))),
            "line": F.when(has_trace, F.col("trace_line"))
            .when(has_primary, F.col("primary_line"))
            .when(has_decl, F.col("decl_line"))
            .try_cast("int"),
        }
    )


def issue_scope(issues: DataFrame) -> DataFrame:
    """Package and class from the enclosing function; package only from a class identifier; else null."""
    return issues.withColumns(
        {
            "package": F.when(F.col("has_function"), F.col("func_namespace")).when(
                F.col("has_ident"), F.col("ident_namespace")
            ),
            "class": F.when(F.col("has_function"), F.col("func_class")),
        }
    )


def code_issues(records: DataFrame) -> DataFrame:
    located = issue_scope(issue_location(of_kind(records, "issue").drop("file", "short_file", "line", "package", "class")))
    return located.select(
        "archive_id", "seq", "instance_id", "rule_id", "kingdom", "type", "subtype",
        _dec("severity").alias("severity"), _dec("confidence").alias("confidence"),
        _dec("probability").alias("probability"), "file", "short_file", "line", "package", "class",
        F.col("metadata").alias("instance_metadata"),
    )


def code_rules(records: DataFrame) -> DataFrame:
    return of_kind(records, "rule").select("archive_id", "rule_id", "metadata")


def code_audits(records: DataFrame) -> DataFrame:
    return of_kind(records, "audit").select("archive_id", "seq", "instance_id", "analysis", "suppressed")


def audit_edits(records: DataFrame) -> DataFrame:
    """When each audited issue was last edited, as UTC wall-clock time; null if absent or unreadable.

    Understood are ISO 8601 times with or without offset and times like ``Mar 5, 2026 3:04:05 PM``; without an
    offset they are UTC.
    """
    text = F.trim("edit_time")
    moment = F.convert_timezone(F.current_timezone(), F.lit("UTC"), text.try_cast("timestamp").cast("timestamp_ntz"))
    wall = F.coalesce(text.try_cast("timestamp_ntz"), F.try_to_timestamp(text, F.lit("MMM d, yyyy h:mm:ss a")).cast("timestamp_ntz"))
    return of_kind(records, "audit").select(
        "archive_id", "instance_id", F.when(text.rlike(r"\d(Z|[+-]\d\d(:?\d\d)?)$") & text.contains(":"), moment).otherwise(wall).alias("edited_at")
    )


def removed_issues(records: DataFrame) -> DataFrame:
    return of_kind(records, "removed").select(
        "archive_id", "seq", "instance_id", "type", "subtype", F.lit(REMOVED_KINGDOM).alias("kingdom"),
        "file", "short_file", F.col("line").try_cast("int").alias("line"),
        _dec("confidence").alias("confidence"), _dec("severity").alias("severity"),
        _dec("probability").alias("probability"), _dec("accuracy").alias("accuracy"), _dec("impact").alias("impact"),
    )


def scan_time(date: Column, time: Column) -> Column:
    """UTC time of a scan from its ``yyyy-MM-dd`` date and ``HH:mm:ss[.fff]`` time; null when either is malformed."""
    date_ok = date.rlike(r"^\d{4}-\d{2}-\d{2}$")
    time_ok = time.rlike(r"^\d{2}:\d{2}:\d{2}(\.\d+)?$")
    d = F.split(date, "-")
    t = F.split(time, ":")
    return F.when(
        date_ok & time_ok,
        F.try_make_timestamp(
            F.get(d, 0).cast("int"), F.get(d, 1).cast("int"), F.get(d, 2).cast("int"),
            F.get(t, 0).cast("int"), F.get(t, 1).cast("int"), F.get(t, 2).cast("decimal(16,6)"), F.lit("UTC"),
        ),
    )


def scan_identity(records: DataFrame) -> DataFrame:
    """Scan id and typed creation time of each readable archive."""
    return of_kind(records, "project").select(
        "archive_id", "scan_uuid", scan_time(F.col("created_date"), F.col("created_time")).alias("created_at")
    )


def code_projects(records: DataFrame, eloc_type: str = "ELOC", loc_type: str = "Line Count") -> DataFrame:
    """Project name and version, code size counts, scan id and creation time (UTC) per archive."""
    projects = of_kind(records, "project").select(
        "archive_id", "name", "version_id",
        F.try_element_at("metadata", F.lit(eloc_type)).try_cast("long").alias("eloc"),
        F.try_element_at("metadata", F.lit(loc_type)).try_cast("long").alias("loc"),
    )
    return projects.join(scan_identity(records), "archive_id")


def hide_rules(records: DataFrame) -> DataFrame:
    """Filter rows: ``field:text`` and ``[field]:!text`` queries split into field, needle and negation."""
    q = F.col("query")
    positive = r"^([^\[\]:]+):(.*)$"
    negative = r"^\[([^\[\]:]+)\]:!(.*)$"
    is_neg = F.coalesce(q.rlike(negative), F.lit(False))
    is_pos = F.coalesce(q.rlike(positive), F.lit(False)) & ~is_neg
    return of_kind(records, "filter").select(
        "archive_id", "seq", "filter_set", "enabled", "action",
        F.when(is_neg, F.regexp_extract(q, negative, 1)).when(is_pos, F.regexp_extract(q, positive, 1)).alias("field"),
        F.when(is_neg, F.regexp_extract(q, negative, 2)).when(is_pos, F.regexp_extract(q, positive, 2)).alias("needle"),
        is_neg.alias("negated"),
    )


def field_aliases(records: DataFrame) -> DataFrame:
    return of_kind(records, "alias").select("archive_id", "seq", "name", "shortcut")


# --- lookups -------------------------------------------------------------------------------------


def attach_rule_metadata(issues: DataFrame, rules: DataFrame) -> DataFrame:
    """Left lookup of each issue's rule in its own archive; instance probability beats the rule's.

    ``metadata`` is null for an issue whose rule the archive lacks.
    """
    r = rules.select("archive_id", "rule_id", F.col("metadata").alias("_rule_meta"))
    j = issues.join(r, ["archive_id", "rule_id"], "left")

    def rule_value(name: str) -> Column:
        return F.try_element_at("_rule_meta", F.lit(name)).try_cast(DEC)

    merged = F.map_zip_with(
        F.coalesce(F.col("instance_metadata"), F.create_map().cast("map<string,string>")),
        F.coalesce(F.col("_rule_meta"), F.create_map().cast("map<string,string>")),
        lambda k, inst, rule: F.when(k == "Probability", F.coalesce(inst, rule)).otherwise(F.coalesce(rule, inst)),
    )
    return j.select(
        *[c for c in issues.columns if c not in ("probability", "instance_metadata")],
        rule_value("Accuracy").alias("accuracy"),
        rule_value("Impact").alias("impact"),
        F.coalesce(F.col("probability"), rule_value("Probability")).alias("probability"),
        rule_value("RemediationEffort").alias("remediation_effort"),
        F.when(F.col("_rule_meta").isNotNull(), merged).alias("metadata"),
    )


def last_audits(audits: DataFrame) -> DataFrame:
    """One audit per issue; when an issue is listed twice the later entry counts."""
    return audits.groupBy("archive_id", "instance_id").agg(
        F.max_by(F.struct("analysis", "suppressed"), "seq").alias("_a")
    ).select("archive_id", "instance_id", "_a.analysis", "_a.suppressed")


def attach_audit(issues: DataFrame, audits: DataFrame) -> DataFrame:
    """Suppressed flag (false without an audit) and analysis value from each issue's audit."""
    a = last_audits(audits).withColumnRenamed("analysis", "_analysis").withColumnRenamed("suppressed", "_sup")
    j = issues.join(a, ["archive_id", "instance_id"], "left")
    return j.withColumn("suppressed", F.coalesce("_sup", F.lit(False))).withColumn(
        "analysis", F.col("_analysis")
    ).drop("_sup", "_analysis")


MERGED_COLUMNS = ["archive_id", "instance_id", "removed", "suppressed", "analysis", "rule_id", "kingdom", "type",
                  "subtype", "file", "short_file", "line", "package", "class", "severity", "confidence",
                  "probability", "accuracy", "impact", "remediation_effort", "metadata"]


def upsert_issues(live: DataFrame, removed: DataFrame) -> DataFrame:
    """One row per (archive, instance id): the last removed record if any, else the last live issue.

    A single keyed aggregate picks the winner by (stage, position), so a removed
    record replaces the live issue whole, audit state included.
    """
    live_rows = live.select(
        F.lit(0).alias("_stage"), "seq", F.lit(False).alias("removed"),
        *[c for c in MERGED_COLUMNS if c not in ("removed",)],
    )
    removed_rows = removed.select(
        F.lit(1).alias("_stage"), "seq", F.lit(True).alias("removed"),
        "archive_id", "instance_id", F.lit(False).alias("suppressed"), F.lit(None).cast("string").alias("analysis"),
        F.lit(None).cast("string").alias("rule_id"), "kingdom", "type", "subtype", "file", "short_file", "line",
        F.lit(None).cast("string").alias("package"), F.lit(None).cast("string").alias("class"),
        "severity", "confidence", "probability", "accuracy", "impact",
        F.lit(None).cast(DEC).alias("remediation_effort"),
        F.lit(None).cast("map<string,string>").alias("metadata"),
    )
    rows = live_rows.unionByName(removed_rows)
    value_cols = [c for c in MERGED_COLUMNS if c not in ("archive_id", "instance_id")]
    win = rows.groupBy("archive_id", "instance_id").agg(
        F.max_by(F.struct(*value_cols), F.struct("_stage", "seq")).alias("_w")
    )
    return win.select("archive_id", "instance_id", *[F.col(f"_w.{c}").alias(c) for c in value_cols])


def likelihood(accuracy: Column, confidence: Column, probability: Column) -> Column:
    """accuracy x confidence x probability / 25 in exact decimals, rounded half-even to one place."""
    product = accuracy * confidence * probability * F.lit(0.04).cast("decimal(3,2)")
    return F.bround(product, 1).cast("decimal(3,1)")


def priority(impact: Column, like: Column) -> Column:
    """Critical, High, Medium or Low from impact and likelihood; null if either is missing."""
    hi_impact = impact >= F.lit(PRIORITY_THRESHOLD)
    hi_like = like >= F.lit(PRIORITY_THRESHOLD)
    return (
        F.when(impact.isNull() | like.isNull(), F.lit(None).cast("string"))
        .when(hi_impact & hi_like, "Critical")
        .when(hi_impact, "High")
        .when(hi_like, "Medium")
        .otherwise("Low")
    )


def with_priority(merged: DataFrame) -> DataFrame:
    like = likelihood(F.col("accuracy"), F.col("confidence"), F.col("probability"))
    return merged.withColumn("category", issue_category("type", "subtype")).withColumn(
        "likelihood", like
    ).withColumn("priority", priority(F.col("impact"), F.col("likelihood")))


def merged_issues(records: DataFrame) -> DataFrame:
    """Issues with rule metadata, then audit decisions, then removed records, then priority."""
    issues = attach_rule_metadata(code_issues(records), code_rules(records))
    audited = attach_audit(issues, code_audits(records))
    return with_priority(upsert_issues(audited, removed_issues(records)))


def is_nai() -> Column:
    return F.coalesce(F.col("analysis") == NOT_AN_ISSUE, F.lit(False))


def active() -> Column:
    return ~F.col("removed") & ~is_nai() & ~F.col("suppressed")


def issue_flags(merged: DataFrame) -> DataFrame:
    """Review flags of each merged issue: ``hidden`` (a removed issue), ``suppressed`` (false when
    unaudited) and ``nai`` (analysed as not an issue)."""
    return merged.withColumns(
        {"hidden": F.col("removed"), "suppressed": F.coalesce("suppressed", F.lit(False)), "nai": is_nai()}
    )


def active_issues(merged: DataFrame) -> DataFrame:
    """Issues that are neither hidden, nor not-an-issue, nor suppressed."""
    return issue_flags(merged).where(~F.col("hidden") & ~F.col("nai") & ~F.col("suppressed"))


# --- counts and listings -------------------------------------------------------------------------


def issue_totals(merged: DataFrame, archives: DataFrame) -> DataFrame:
    """Per readable archive: all, hidden (= removed), not-an-issue, suppressed and removed counts."""
    t = merged.groupBy("archive_id").agg(
        F.count(F.lit(1)).alias("total"),
        F.count_if("removed").alias("hidden"),
        F.count_if(is_nai()).alias("nai"),
        F.count_if("suppressed").alias("suppressed"),
        F.count_if("removed").alias("removed"),
    )
    cols = ["total", "hidden", "nai", "suppressed", "removed"]
    return archives.join(t, "archive_id", "left").select(
        "archive_id", *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in cols]
    )


def priority_counts(merged: DataFrame, archives: DataFrame) -> DataFrame:
    """Per readable archive: active issues per priority, zero-filled; null priorities count nowhere."""
    t = active_issues(merged).groupBy("archive_id").agg(
        *[F.count_if(F.col("priority") == p).alias(p.lower()) for p in PRIORITIES]
    )
    return archives.join(t, "archive_id", "left").select(
        "archive_id", *[F.coalesce(p.lower(), F.lit(0)).cast("long").alias(p.lower()) for p in PRIORITIES]
    )


def location() -> Column:
    return F.when(F.col("short_file").isNotNull() & F.col("line").isNotNull(),
                  F.concat(F.col("short_file"), F.lit(":"), F.col("line").cast("string")))


def issue_listing(merged: DataFrame) -> DataFrame:
    """Every unsuppressed issue's location and category, numbered per archive by category then location.

    Numbered by range partitioning over (archive, order), so an archive with most of
    the issues is sorted by many tasks.
    """
    rows = merged.where(~F.col("suppressed")).select("archive_id", "instance_id", location().alias("location"),
                                                     "category")
    order = [F.asc_nulls_last("category"), F.asc_nulls_last("location"), F.asc_nulls_last("instance_id")]
    numbered = position_within(rows, ["archive_id"], order, "pos")
    return numbered.select("archive_id", "instance_id", "location", "category", F.col("pos").cast("int").alias("pos"))


def sort_issue_listing(listing: DataFrame) -> DataFrame:
    """Listing rows in reading order: archive, then category, then ``file:line`` location."""
    return listing.orderBy("archive_id", F.asc_nulls_last("category"), F.asc_nulls_last("location"))


def open_high_priority(merged: DataFrame) -> DataFrame:
    return active_issues(merged).where(F.col("priority").isin("Critical", "High")).select(
        "archive_id", "instance_id", "category", "priority", "file", "line"
    )


def issue_details(merged: DataFrame, high_only: bool = False) -> DataFrame:
    rows = merged.where(active() & F.col("priority").isin("Critical", "High")) if high_only else merged
    return rows.select(
        "archive_id", "instance_id", location().alias("location"), "file", "kingdom", "category", "priority",
        is_nai().alias("nai"),
        F.when(F.col("priority").isin("Critical", "High"), "H").otherwise("V").alias("hv"),
        "suppressed", "removed", "analysis",
    )


def priority_trend(counts: DataFrame, archives: DataFrame) -> DataFrame:
    """Per readable archive: active issues by priority, the upload's number within its project and the
    change since the project's previous upload (null on a project's first upload).

    ``counts`` has one row per archive, so the window orders one row per upload of a project.
    """
    cols = [p.lower() for p in PRIORITIES]
    a = archives.select("archive_id", "project", F.col("uploaded_at").cast("timestamp").alias("uploaded_at"))
    w = Window.partitionBy("project").orderBy("uploaded_at", "archive_id")
    return counts.join(a, "archive_id").select(
        "project", "archive_id", "uploaded_at", F.row_number().over(w).alias("upload_no"), *cols,
        *[(F.col(c) - F.lag(c).over(w)).alias(f"change_{c}") for c in cols],
    )


def is_judged() -> Column:
    """Whether an auditor decided on an issue: it is suppressed or has an analysis."""
    return F.col("suppressed") | F.coalesce(F.col("analysis") != "", F.lit(False))


def noisy_rules(merged: DataFrame) -> DataFrame:
    """Per rule over all archives: issues, how many auditors reviewed and rejected, and high ones still open.

    Issues replaced by a removed record and those without a rule are left out.
    """
    rejected = is_nai() | F.col("suppressed")
    counts = merged.where(~F.col("removed") & F.col("rule_id").isNotNull()).groupBy("rule_id").agg(
        F.min("category").alias("category"), F.count(F.lit(1)).alias("issues"), F.count_distinct("archive_id").alias("archives"),
        F.count_if(is_judged()).alias("reviewed"), F.count_if(rejected).alias("rejected"),
        F.count_if(active() & F.col("priority").isin("Critical", "High")).alias("high_open"),
    )
    share = F.when(F.col("reviewed") > 0, 100.0 * F.col("rejected") / F.col("reviewed"))
    return counts.select("rule_id", "category", "issues", "archives", "reviewed", "rejected", share.alias("rejected_pct"), "high_open")


def audit_carryover(issues: DataFrame) -> DataFrame:
    """Per upload and issue, the auditors' decision that holds: the upload's own or the latest earlier one.

    ``issues`` has one row per ``project``, ``archive_id`` (with its ``uploaded_at``) and ``issue_id``, an id that
    names the same issue in all uploads of the project.  Decisions outlast uploads that lack the issue.  The window
    orders one row per upload of an issue.
    """
    uploads = Window.partitionBy("project", "issue_id").orderBy("uploaded_at", "archive_id")
    decision = F.last(F.when(is_judged(), F.struct("archive_id", "analysis", "suppressed")), ignorenulls=True)
    decided = issues.select(
        "archive_id", "issue_id", is_judged().alias("own"), (F.row_number().over(uploads) == 1).alias("is_new"),
        decision.over(uploads.rowsBetween(Window.unboundedPreceding, Window.currentRow)).alias("d"),
    )
    origin = F.when(F.col("own"), "own").when(F.col("d").isNotNull(), "carried").otherwise("none")
    return decided.select(
        "archive_id", "issue_id", origin.alias("origin"), F.col("d.analysis").alias("analysis"),
        F.coalesce("d.suppressed", F.lit(False)).alias("suppressed"), F.col("d.archive_id").alias("decided_in"), "is_new",
    )


def code_scan_summary(projects: DataFrame, merged: DataFrame) -> DataFrame:
    archives = projects.select("archive_id")
    return (
        projects.select("archive_id", "name", "version_id", "eloc", "loc")
        .join(issue_totals(merged, archives), "archive_id")
        .join(priority_counts(merged, archives), "archive_id")
    )


# --- hide rules ----------------------------------------------------------------------------------


def active_hide_rules(rules: DataFrame) -> DataFrame:
    """``hide`` rules of the lowest-numbered enabled filter set of each archive."""
    first_set = rules.where(F.col("enabled")).groupBy("archive_id").agg(F.min("filter_set").alias("filter_set"))
    return rules.join(first_set, ["archive_id", "filter_set"]).where(F.col("action") == HIDE_ACTION).select(
        "archive_id", "seq", "field", "needle", "negated"
    )


def resolve_rule_fields(rules: DataFrame, aliases: DataFrame) -> DataFrame:
    """Fields naming an external list become one ``altcategory`` row per space-free shortcut."""
    lists = aliases.select("archive_id", F.col("name").alias("field")).distinct().withColumn("_list", F.lit(True))
    tagged = rules.select("archive_id", "seq", "field").join(lists, ["archive_id", "field"], "left")
    plain = tagged.where(F.col("_list").isNull()).select("archive_id", "seq", "field",
                                                         F.lit(None).cast("string").alias("alias"))
    shortcuts = aliases.where(~F.col("shortcut").contains(" ")).select(
        "archive_id", F.col("name").alias("field"), F.col("shortcut").alias("alias")
    )
    listed = tagged.where(F.col("_list")).join(shortcuts, ["archive_id", "field"]).select(
        "archive_id", "seq", F.lit(ALIAS_FIELD).alias("field"), "alias"
    )
    return plain.unionByName(listed)


def apply_hide_rules(merged: DataFrame, rules: DataFrame, aliases: DataFrame) -> DataFrame:
    """Flag issues hidden by their archive's active hide rules.

    Issue fields are unpivoted to (archive, instance, field, value) rows and joined to
    the rules on (archive, field) - an equi-join, so each value meets only the rules
    naming its field.  A missing field never matches.
    """
    lists = aliases.select("archive_id", F.col("name").alias("field")).distinct().withColumn("_list", F.lit(True))
    act = active_hide_rules(rules).join(lists, ["archive_id", "field"], "left").withColumn(
        "field", F.when(F.col("_list"), F.lit(ALIAS_FIELD)).otherwise(F.col("field"))
    ).where(F.col("field").isNotNull())
    fixed = F.array(*[F.struct(F.lit(f).alias("field"), F.col(f).cast("string").alias("value")) for f in ISSUE_FIELDS])
    meta = F.transform(
        F.map_entries(F.coalesce("metadata", F.create_map().cast("map<string,string>"))),
        lambda e: F.struct(e["key"].alias("field"), e["value"].alias("value")),
    )
    values = merged.select("archive_id", "instance_id", F.explode(F.concat(fixed, meta)).alias("_v")).select(
        "archive_id", "instance_id", "_v.field", "_v.value"
    ).where(F.col("value").isNotNull())
    hit = F.contains(F.lower("value"), F.lower(F.coalesce("needle", F.lit(""))))
    matched = (
        values.join(act.select("archive_id", "field", "needle", "negated"), ["archive_id", "field"])
        .where(F.when(F.col("negated"), ~hit).otherwise(hit))
        .select("archive_id", "instance_id")
        .distinct()
        .withColumn("hidden", F.lit(True))
    )
    return merged.select("archive_id", "instance_id").join(matched, ["archive_id", "instance_id"], "left").select(
        "archive_id", "instance_id", F.coalesce("hidden", F.lit(False)).alias("hidden")
    )
