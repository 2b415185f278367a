"""Queries without reference SQL, checked against plain-Python versions over the same parsed inputs."""

from collections import defaultdict
from secweave.operators import network
from secweave.plans.cloud import read_cloud_findings
from secweave.plans.network import network_findings
from secweave.sources.tables import read_table


def _nk(v):
    # Spark sorts nulls first in ascending order.
    return (0, "") if v is None else (1, v)


def _first_seen(rows, value, order):
    first = {}
    for r in rows:
        v = r[value]
        if v is None:
            continue
        k = order(r)
        if v not in first or k < first[v]:
            first[v] = k
    return [v for v, _ in sorted(first.items(), key=lambda kv: (kv[1], kv[0]))]


def test_consolidate_by_service_matches_python(spark, data_dir):
    findings = network_findings(spark, f"{data_dir}/sf0.01")
    rows = [r.asDict() for r in findings.collect()]
    groups = defaultdict(list)
    for r in rows:
        groups[(r["export_id"], r["asset_type"], r["service"], r["test_id"])].append(r)
    want = {}
    for key, rs in groups.items():
        by_ev = defaultdict(list)
        for r in rs:
            by_ev[r["evidence"]].append(r)
        blocks = []
        for ev, es in by_ev.items():
            ordered = sorted(es, key=lambda r: (r["seq"], _nk(r["endpoint"])))
            eps = "\n".join(r["endpoint"] for r in ordered if r["endpoint"] is not None)
            blocks.append((min(r["seq"] for r in es), (ev or "") + "\n" + eps))
        text = "\n\n".join(b for _, b in sorted(blocks))
        alls = "\n".join(_first_seen(rs, "endpoint", lambda r: (r["seq"], _nk(r["endpoint"]))))
        want[key] = (text, alls, len(rs))
    got = {(r.export_id, r.asset_type, r.service, r.test_id): (r.blocks, r.all_endpoints, r.n)
           for r in network.consolidate_by_service(findings).collect()}
    assert got == want


def test_consolidate_by_test_matches_python(spark, data_dir):
    findings = network_findings(spark, f"{data_dir}/sf0.01")
    rows = [r.asDict() for r in findings.collect()]
    def order(r):
        return (r["seq"], _nk(r["endpoint"]), _nk(r["address"]))

    groups = defaultdict(list)
    for r in rows:
        groups[(r["export_id"], r["test_id"])].append(r)
    want = {}
    for key, rs in groups.items():
        by_ev = defaultdict(list)
        for r in rs:
            by_ev[r["evidence"]].append(r)
        blocks = []
        for ev, es in by_ev.items():
            eps = ", ".join(_first_seen(es, "endpoint", order))
            blocks.append((min(r["seq"] for r in es), f"Test Output for [{eps}]: \n{ev or ''}\n"))
        want[key] = ("\n".join(b for _, b in sorted(blocks)), ", ".join(_first_seen(rs, "address", order)))
    got = {(r.export_id, r.test_id): (r.output, r.hosts) for r in network.consolidate_by_test(findings).collect()}
    assert got == want


def test_exploitable_findings_match_python(spark, data_dir):
    from secweave.plans.network import exploitable_findings, read_vuln_defs

    base = f"{data_dir}/sf0.01"
    defs = {}
    for d in read_vuln_defs(spark, base).collect():
        exploit = bool(d.exploits and d.exploits.strip())
        kits = sorted({m for m in (d.malware or []) if m is not None})
        if exploit or kits:
            defs[(d.export_id, d.test_id)] = (exploit, ", ".join(kits))
    reach = defaultdict(lambda: (set(), set()))
    for r in network_findings(spark, base).collect():
        assets, endpoints = reach[(r.export_id, r.test_id)]
        if r.address is not None:
            assets.add(r.address)
        if r.endpoint is not None:
            endpoints.add(r.endpoint)
    want = {k: (*defs[k], len(a), len(e)) for k, (a, e) in reach.items() if k in defs}
    got = {(r.export_id, r.test_id): (r.has_exploit, r.malware, r.assets, r.endpoints)
           for r in exploitable_findings(spark, base).collect()}
    assert want and got == want


def test_code_scan_counts_match_python(spark, data_dir):
    from secweave.operators import code_scan as cs
    from secweave.plans.code_scan import archive_records

    records = archive_records(spark, f"{data_dir}/sf0.01")
    merged = [r.asDict() for r in cs.merged_issues(records).collect()]
    archives = [r.archive_id for r in cs.readable_archives(records).collect()]
    assert archives
    for archive in archives:
        rows = [r for r in merged if r["archive_id"] == archive]
        nai = [r["analysis"] == cs.NOT_AN_ISSUE for r in rows]
        active = [not r["removed"] and not n and not r["suppressed"] for r, n in zip(rows, nai)]
        want_totals = (len(rows), sum(r["removed"] for r in rows), sum(nai), sum(r["suppressed"] for r in rows),
                       sum(r["removed"] for r in rows))
        want_prio = tuple(sum(1 for r, a in zip(rows, active) if a and r["priority"] == p) for p in cs.PRIORITIES)
        t = cs.issue_totals(cs.merged_issues(records), cs.readable_archives(records)).where(f"archive_id = {archive}").first()
        p = cs.priority_counts(cs.merged_issues(records), cs.readable_archives(records)).where(
            f"archive_id = {archive}").first()
        assert (t.total, t.hidden, t.nai, t.suppressed, t.removed) == want_totals
        assert (p.critical, p.high, p.medium, p.low) == want_prio


def test_network_rollup_and_definition_coverage_match_python(spark, data_dir):
    from secweave.plans.network import definition_coverage, network_records, network_rollup
    from secweave.sources import xml_exports

    base = f"{data_dir}/sf0.01"
    rows = [r.asDict() for r in network_findings(spark, base).collect()]
    scored = network.score_definitions(xml_exports.vuln_defs(network_records(spark, base))).collect()
    defs = {}
    for d in sorted(scored, key=lambda d: d.export_id):
        title, worst = defs.get(d.test_id, (d.title, (None, None)))
        if d.score is not None and (worst[0] is None or d.score > worst[0]):
            worst = d.score, d.severity
        defs[d.test_id] = title, worst
    reach = defaultdict(lambda: (set(), set(), set()))
    for r in rows:
        a, e, x = reach[r["test_id"]]
        if r["address"] is not None:
            a.add(r["address"])
        if r["endpoint"] is not None:
            e.add(r["endpoint"])
        x.add(r["export_id"])
    want = {t: (defs[t][0], *defs[t][1], len(a), len(e), len(x))
            for t, (a, e, x) in reach.items() if t in defs}
    got = {r.test_id: (r.title, r.score, r.severity, r.assets, r.endpoints, r.exports)
           for r in network_rollup(spark, base).collect()}
    assert want and got == want

    defined = {(d.export_id, d.test_id) for d in scored}
    missing = defaultdict(lambda: [0, set()])
    for r in rows:
        if (r["export_id"], r["test_id"]) not in defined:
            m = missing[(r["export_id"], r["test_id"])]
            m[0] += 1
            if r["address"] is not None:
                m[1].add(r["address"])
    got = {(r.export_id, r.test_id): (r.rows, r.assets) for r in definition_coverage(spark, base).collect()}
    assert got == {k: (n, len(a)) for k, (n, a) in missing.items()}


def test_hide_rules_match_python(spark, data_dir):
    from secweave.operators import code_scan as cs
    from secweave.plans.code_scan import archive_records

    records = archive_records(spark, f"{data_dir}/sf0.01")
    merged = cs.merged_issues(records)
    rules = [r.asDict() for r in cs.hide_rules(records).collect()]
    aliases = [r.asDict() for r in cs.field_aliases(records).collect()]
    list_names = {(a["archive_id"], a["name"]) for a in aliases}
    enabled_sets = defaultdict(list)
    for r in rules:
        if r["enabled"]:
            enabled_sets[r["archive_id"]].append(r["filter_set"])
    active = [r for r in rules if enabled_sets.get(r["archive_id"]) and r["filter_set"] == min(enabled_sets[r["archive_id"]])
              and r["action"] == cs.HIDE_ACTION]
    want = {}
    for issue in merged.collect():
        values = defaultdict(list)
        for f in cs.ISSUE_FIELDS:
            if issue[f] is not None:
                values[f].append(str(issue[f]))
        for k, v in (issue["metadata"] or {}).items():
            if v is not None:
                values[k].append(v)
        hidden = False
        for r in active:
            if r["archive_id"] != issue["archive_id"] or r["field"] is None:
                continue
            field = cs.ALIAS_FIELD if (r["archive_id"], r["field"]) in list_names else r["field"]
            needle = (r["needle"] or "").lower()
            for v in values.get(field, []):
                hit = needle in v.lower()
                if hit != bool(r["negated"]):
                    hidden = True
        want[(issue["archive_id"], issue["instance_id"])] = hidden
    got = {(r.archive_id, r.instance_id): r.hidden
           for r in cs.apply_hide_rules(merged, cs.hide_rules(records), cs.field_aliases(records)).collect()}
    assert any(want.values()) and got == want


def test_sort_by_ip_and_issue_listing_numbering_match_python(spark, data_dir):
    import ipaddress

    from secweave.operators import code_scan as cs
    from secweave.plans.code_scan import archive_records

    base = f"{data_dir}/sf0.01"
    rows = [r.asDict() for r in network_findings(spark, base).collect()]

    def ip_number(a):
        # Leading zeros and other spellings that Python's parser refuses count as invalid, as in the query.
        try:
            return int(ipaddress.IPv4Address(a)) if a is not None else None
        except ValueError:
            return None

    ordered = sorted(rows, key=lambda r: (ip_number(r["address"]) is None, ip_number(r["address"]) or 0,
                                          r["export_id"], r["seq"]))
    want = {(r["export_id"], r["seq"], r["address"]): i + 1 for i, r in enumerate(ordered)}
    got = {(r.export_id, r.seq, r.address): r.pos for r in network.sort_by_ip(network_findings(spark, base)).collect()}
    assert got == want

    records = archive_records(spark, base)
    merged = [r.asDict() for r in cs.merged_issues(records).collect() if not r.suppressed]
    want = {}
    for archive in {r["archive_id"] for r in merged}:
        def loc(r):
            return None if r["short_file"] is None or r["line"] is None else f"{r['short_file']}:{r['line']}"
        items = sorted((r for r in merged if r["archive_id"] == archive),
                       key=lambda r: (r["category"] is None, r["category"] or "", loc(r) is None, loc(r) or "",
                                      r["instance_id"] is None, r["instance_id"] or ""))
        want.update({(archive, r["instance_id"]): (i + 1, loc(r), r["category"]) for i, r in enumerate(items)})
    got = {(r.archive_id, r.instance_id): (r.pos, r.location, r.category)
           for r in cs.issue_listing(cs.merged_issues(records)).collect()}
    assert got == want


def test_upsert_issues_match_python(spark, data_dir):
    from secweave.operators import code_scan as cs
    from secweave.plans.code_scan import archive_records

    records = archive_records(spark, f"{data_dir}/sf0.01")
    live = cs.attach_audit(cs.attach_rule_metadata(cs.code_issues(records), cs.code_rules(records)), cs.code_audits(records))
    winners = {}
    for r in live.collect():
        key = (r.archive_id, r.instance_id)
        if key not in winners or (0, r.seq) > winners[key][0]:
            winners[key] = ((0, r.seq), (False, r.suppressed, r.analysis, r.kingdom, r.type, r.subtype, r.short_file, r.line))
    for r in cs.removed_issues(records).collect():
        key = (r.archive_id, r.instance_id)
        if key not in winners or (1, r.seq) > winners[key][0]:
            winners[key] = ((1, r.seq), (True, False, None, r.kingdom, r.type, r.subtype, r.short_file, r.line))
    got = {(r.archive_id, r.instance_id): (r.removed, r.suppressed, r.analysis, r.kingdom, r.type, r.subtype,
                                           r.short_file, r.line)
           for r in cs.upsert_issues(live, cs.removed_issues(records)).collect()}
    assert any(v[1][0] for v in winners.values())
    assert got == {k: v for k, (_, v) in winners.items()}


def test_network_views_bundle_reads_back(spark, data_dir, tmp_path):
    from secweave.plans.network import run_network_scan_views

    base = f"{data_dir}/sf0.001"
    folder = run_network_scan_views(spark, base, str(tmp_path / "views"))
    findings = network_findings(spark, base)
    expected = {
        "raw": findings.count(),
        "per_service": network.consolidate_by_service(findings).count(),
        "per_test": network.consolidate_by_test(findings).count(),
    }
    for name, rows in expected.items():
        back = spark.read.option("header", True).option("multiLine", True).option("escape", '"').csv(f"{folder}/{name}")
        assert back.count() == rows, name
        assert "export_id" in back.columns


def test_network_views_hold_the_rows_of_each_view(spark, data_dir):
    from secweave.plans.network import enrich_findings, network_scan_views

    base = f"{data_dir}/sf0.001"
    findings = network_findings(spark, base)
    expected = {
        "raw": findings,
        "enriched": enrich_findings(spark, base),
        "per_service": network.consolidate_by_service(findings),
        "per_test": network.consolidate_by_test(findings),
    }
    views = network_scan_views(spark, base).cache()
    assert {r.view for r in views.select("view").distinct().collect()} == set(expected)
    for name, rows in expected.items():
        got = views.where(views.view == name).select(*rows.columns)
        assert sorted(map(repr, got.collect())) == sorted(map(repr, rows.collect())), name
