"""Readers of analyst-edited inputs and the generic table operators, on small made-up files and rows."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from secweave.operators.tables import (
    annotate_group_list,
    distinct_rows,
    fill_missing,
    rank_by_score,
    report_columns,
    union_scans,
)
from secweave.sources.report_inputs import read_cloud_checks, read_report_input, read_tickets


def _write(path, text):
    path.write_text(text, encoding="utf-8")
    return str(path)


def test_web_report_input_keeps_multiline_cells_and_positions(spark, tmp_path):
    # Made-up analyst table with quoted cells spanning lines.
    header = ("Reported,Issue Name,Description,Impact,Remediation and Further Information,CVSS3 Vector,"
              "OWASP Category,Affected Hosts\n")
    body = 'n,XSS,"desc\nmore",imp,fix,CVSS:3.0/AV:N,A7,"h1\nh2"\n y,SQLi,d,i,r,,A1,h3\n'
    df = read_report_input(spark, _write(tmp_path / "web.csv", header + body), "web")
    rows = [(r.line_no, r.reported, r.issue_name, r.description, r.affected_hosts) for r in df.orderBy("line_no").collect()]
    assert rows == [(1, "n", "XSS", "desc\nmore", "h1\nh2"), (2, " y", "SQLi", "d", "h3")]
    with pytest.raises(ValueError, match="unknown report layout"):
        read_report_input(spark, str(tmp_path / "web.csv"), "slides")


def test_cloud_checks_and_tickets(spark, tmp_path):
    cols = ["Rule Title", "Description", "Implication", "Recommendation", "References", "Account", "Severity",
            "Status", "Region", "Resource Type", "Resource", "Resource Name", "Account GID", "Notes", "Scoring"]
    line = ",".join(f"v{i}" for i in range(len(cols)))
    checks = read_cloud_checks(spark, _write(tmp_path / "c.csv", ",".join(cols) + ",Extra\n" + line + ",x\n"))
    assert checks.columns[0] == "rule_title" and len(checks.columns) == 15 and checks.first().scoring == "v14"
    # Made-up tracker snapshot.
    snap = _write(tmp_path / "t.json", '{"key":"SEC-1","project":"SEC","summary":"s","status":"Plan",'
                                       '"created":"2026-01-05T10:00:00Z"}\n')
    t = read_tickets(spark, snap).first()
    assert t.key == "SEC-1" and t.created == dt.datetime(2026, 1, 5, 10, 0)


def test_table_steps(spark):
    df = spark.createDataFrame(
        [("a", None, None, "F2"), ("b", 7.5, "x", "F1"), ("b", 7.5, "x", "F1"), ("c", 9.0, None, None)],
        "plugin_name string, score double, note string, family string",
    )
    filled = fill_missing(df, ["score"], ["note"], "-")
    assert sorted((r.plugin_name, r.score, r.note) for r in filled.collect())[0] == ("a", 0.0, "-")
    assert distinct_rows(df).count() == 3 and distinct_rows(df, ["plugin_name"]).count() == 3
    assert report_columns(df, [("plugin_name", "Name"), ("score", "Score")]).columns == ["Name", "Score"]
    with pytest.raises(ValueError):
        report_columns(df, [("nope", "X")])
    u = union_scans(df.select("plugin_name"), df.select("plugin_name", "note"))
    assert u.columns == ["plugin_name", "note"] and u.count() == 8
    ranked = [r.plugin_name for r in rank_by_score(df).collect()]
    assert ranked == ["c", "b", "b", "a"]


def test_annotate_group_list_on_a_hot_group(spark):
    rows = [("hot", f"h{i % 50}", i) for i in range(2000)] + [("cold", None, 0), (None, "z", 1)]
    df = spark.createDataFrame(rows, "k string, host string, o long")
    sorted_lists = {(r.k, r.host_list) for r in annotate_group_list(df, ["k"], "host").collect()}
    assert (None, "z") in sorted_lists and ("cold", "") in sorted_lists
    hot = [v for k, v in sorted_lists if k == "hot"]
    assert hot == [", ".join(sorted(f"h{i}" for i in range(50)))]
    first_seen = annotate_group_list(df, ["k"], "host", order=F.col("o"), name="seen").where("k = 'hot'")
    assert {r.seen for r in first_seen.collect()} == {", ".join(f"h{i}" for i in range(50))}
    assert first_seen.count() == 2000
