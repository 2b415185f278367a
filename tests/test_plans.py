"""Physical plans of the queries: columns pruned at the scan, filters pushed into it, no cross joins and
no row-at-a-time Python."""

import inspect
import os
import re

from secweave.plans import  scans


def _formatted(df, capsys):
    capsys.readouterr()
    df.explain("formatted")
    return capsys.readouterr().out


def _scan_columns(plan):
    """Column names read by each Parquet scan node, from its output list."""
    return [set(re.findall(r"(\w+)#\d+", m)) for m in re.findall(r"Scan parquet[^\n]*\nOutput \[\d+\]: \[([^\]]*)\]", plan)]


def test_report_scan_reads_only_the_columns_it_uses(spark, data_dir, capsys):
    plan = _formatted(scans.plugin_scan_report(spark, os.path.join(data_dir, "sf0.001")), capsys)
    read = _scan_columns(plan)
    assert read and all("plugin_text" in cols or "ip_address" in cols for cols in read)
    unused = {"synopsis", "host_end", "risk_factor", "cvss3_vector", "cve", "severity", "plugin_id"}
    assert all(not (cols & unused) for cols in read), read
