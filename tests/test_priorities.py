"""Remedies, the risk register and reviews of audits against plain-Python versions on made-up rows."""

from __future__ import annotations

import datetime as dt
import random
from collections import defaultdict
from decimal import Decimal

import pytest

from secweave.operators import code_scan, priorities
from secweave.operators.collect import running_total
from secweave.sources.tables import read_table

START = dt.datetime(2026, 2, 3, 4, 5)
BANDS = ((9, "Critical"), (7, "High"), (4, "Medium"), (0.1, "Low"))
LEVELS = ["Critical", "High", "Medium", "Low", "Information"]


def band(score):
    return next((name for low, name in BANDS if score is not None and score >= low), "Information")


@pytest.fixture(scope="module")
def scans(spark):
    """Three scopes: two exports at one time, a last export without rows, and rows of a file that is not registered."""
    draw = random.Random(5)
    exports = [("b", "A", START), ("c", "A", START), ("a", "A", START - dt.timedelta(1)), ("d", "a", START), ("e", "gone", START), ("f", "gone", START + dt.timedelta(1))]
    rows = [
        (draw.choice("abcdeu"), draw.choice(["T", "t", "U ", None]), draw.choice(["10.0.0.1", " 10.0.0.1", "h2", "h3", "h4", "h5"]), draw.choice([0, 80, None]), draw.choice(["tcp", "TCP"]), draw.choice(["", "fix", "Fix", "update", "é"]), draw.choice([None, 0.0, 0.1, 5.5, 9.8]))
        for _ in range(260)
    ]
    rows += rows[:40]
    table = spark.createDataFrame(rows, "scan_file string, plugin_name string, ip_address string, port int, protocol string, solution string, cvss3_base_score double")
    current = [(title, ip.strip(), port, solution, score) for file, title, ip, port, _, solution, score in rows if file in "cd"]
    return current, table, spark.createDataFrame(exports, "scan_file string, scope string, exported_at timestamp_ntz")


def test_remedies_by_the_risk_they_remove(scans):
    current, table, exports = scans
    found = defaultdict(Decimal)
    for title, ip, port, solution, score in current:
        if score:
            found[solution, title, ip, port] = max(found[solution, title, ip, port], Decimal(str(score)))
    risk = defaultdict(Decimal)
    for (solution, *_), score in found.items():
        risk[solution] += score
    want, applied = [], set()
    for rank, solution in enumerate(sorted(risk, key=lambda s: (-risk[s], s)), 1):
        own = {k: v for k, v in found.items() if k[0] == solution}
        applied.add(solution)
        clean = {k[2] for k in found} - {k[2] for k in found if k[0] not in applied}
        want.append((rank, solution, len({k[1] for k in own} - {None}), len({k[2] for k in own}), len(own), max(own.values()), risk[solution], len(clean)))
    got = [tuple(r) for r in priorities.remediation_plan(table, exports).orderBy("rank").collect()]
    assert got == want and got[-1][-1] == len({k[2] for k in found})


def test_running_total_over_several_slices(spark):
    values = [random.Random(6).randint(0, 9) for _ in range(50)]
    rows = spark.createDataFrame(list(enumerate(values, 1)), "n int, v int")
    assert {r.n: r.total for r in running_total(rows, "n", "v", "total", width=7).collect()} == {n: sum(values[:n]) for n in range(1, 51)}


def test_register_ranks_all_sources_together(spark, scans):
    current, table, exports = scans
    draw, want = random.Random(7), defaultdict(lambda: [set(), "Information"])

    def add(source, title, thing, severity):
        entry = want[source, title or ""]
        entry[0] |= set() if thing is None else {thing}
        entry[1] = min(entry[1], severity, key=LEVELS.index)

    for title, ip, _, _, score in current:
        add("scan", title, ip, band(score))
    checks = [(account, START + dt.timedelta(day), draw.choice(["Rule", "[New] Rule", "a [New] b"]), draw.choice(["HIGH", "low", "odd", None]), "r", draw.choice([None, "x", "y"]), draw.choice(["FAIL", "fail", "PASS"])) for account in "pq" for day in range(3) for _ in range(12)]
    for account, at, title, severity, region, resource, status in checks:
        if at == START + dt.timedelta(2) and status == "FAIL":
            add("cloud", title.split("[New] ")[-1], (account, region, resource), {"HIGH": "High", "low": "Low"}.get(severity, "Information"))
    issues = [(archive, str(i), draw.choice(["Category", None]), draw.choice(["Critical", "Low", None])) for archive in (1, 2, 3) for i in range(5)]
    archives = [(1, "one", START), (2, "one", START), (3, "two", START)]
    for archive, issue, title, severity in issues:
        if archive != 1:
            add("code", title, (archive, issue), severity or "Information")
    web = [("Issue", "a\n b \n\na", "Medium"), ("Issue", "b\r\nc", None), ("Nowhere", None, "High"), ("Nowhere", " \n", None)]
    for title, hosts, severity in web:
        for host in (hosts or "").split("\n"):
            add("web", title, host.strip() or None, severity or "Information")
    tests = [("t1", "10.0.0.1"), ("t1", "h2"), ("t2", "h2"), ("t2", "h2"), ("undefined", "h9")]
    rollup = [("t1", "Same title", "Low"), ("t2", "Same title", "High")]
    for test, address in tests[:4]:
        add("xml", "Same title", address, dict((r[0], r[2]) for r in rollup)[test])
    sources = [
        priorities.scan_risks(table, exports),
        priorities.network_risks(spark.createDataFrame(tests, "test_id string, address string"), spark.createDataFrame(rollup, "test_id string, title string, severity string")),
        priorities.cloud_risks(spark.createDataFrame(checks, "account string, collected_at timestamp_ntz, rule_title string, severity string, region string, resource string, status string")),
        priorities.code_risks(spark.createDataFrame(issues, "archive_id long, instance_id string, category string, priority string"), spark.createDataFrame(archives, "archive_id long, project string, uploaded_at timestamp_ntz")),
        priorities.web_risks(spark.createDataFrame(web, "issue_name string, affected_hosts string, severity string")),
    ]
    order = sorted(want, key=lambda k: (LEVELS.index(want[k][1]), -len(want[k][0]), k))
    got = [tuple(r) for r in priorities.risk_register(sources).orderBy("rank").collect()]
    assert got == [(*k, want[k][1], len(want[k][0]), rank) for rank, k in enumerate(order, 1)]


@pytest.fixture(scope="module")
def audited():
    """Issues of six uploads in two projects; some uploads lack an issue, two came at the same time."""
    draw = random.Random(8)
    return [
        ("PQ"[archive % 2], archive, START + dt.timedelta(archive // 4), issue, draw.choice([None, None, "", "Not an Issue", "Exploitable"]), draw.random() < 0.2)
        for archive in range(12) for issue in "abcde" if draw.random() < 0.7
    ]


def test_decisions_carry_over_within_a_project(spark, audited):
    want, seen, decided = {}, set(), {}
    for project, archive, _, issue, analysis, suppressed in sorted(audited, key=lambda r: (r[2], r[1])):
        judged = suppressed or bool(analysis)
        if judged:
            decided[project, issue] = analysis, suppressed, archive
        held = decided.get((project, issue), (None, False, None))
        origin = "own" if judged else "carried" if held[2] is not None else "none"
        want[archive, issue] = (origin, *held, (project, issue) not in seen)
        seen.add((project, issue))
    table = spark.createDataFrame(audited, "project string, archive_id long, uploaded_at timestamp_ntz, issue_id string, analysis string, suppressed boolean")
    assert {(r[0], r[1]): tuple(r)[2:] for r in code_scan.audit_carryover(table).collect()} == want
    assert {w[0] for w in want.values()} == {"own", "carried", "none"}


def test_rules_that_auditors_reject(spark, data_dir):
    from secweave.plans.code_scan import archive_records, noisy_code_rules, open_high_priority

    base = f"{data_dir}/sf0.01"
    merged = code_scan.merged_issues(archive_records(spark, base)).collect()
    high = {(r.archive_id, r.instance_id) for r in open_high_priority(spark, base).collect()}
    want = defaultdict(list)
    for r in merged:
        if not r.removed and r.rule_id is not None:
            want[r.rule_id].append(r)
    got = {r.rule_id: r for r in noisy_code_rules(spark, base).collect()}
    assert read_table(spark, base, "code_archives").count() and got.keys() == want.keys()
    for rule, issues in want.items():
        reviewed = [r for r in issues if r.suppressed or r.analysis]
        rejected = [r for r in reviewed if r.suppressed or r.analysis == "Not an Issue"]
        assert tuple(got[rule])[2:6] == (len(issues), len({r.archive_id for r in issues}), len(reviewed), len(rejected))
        assert got[rule].category == min(r.category for r in issues)
        assert got[rule].rejected_pct == (pytest.approx(100 * len(rejected) / len(reviewed)) if reviewed else None)
        assert got[rule].high_open == sum((r.archive_id, r.instance_id) in high for r in issues)
