"""Upload intake, the asset register and audit times on made-up files and rows."""

from __future__ import annotations

import datetime as dt
import io
import zipfile

import pytest

from secweave.operators import assets
from secweave.sources.code_archives import archive_records
FINDINGS = "<FVDL><Vulnerabilities><Vulnerability><InstanceInfo><InstanceID>A</InstanceID></InstanceInfo></Vulnerability></Vulnerabilities></FVDL>"
AUDIT = "<Audit><IssueList>{}</IssueList></Audit>"


def export(headers, rows):
    quote = lambda cell: '"' + str(cell).replace('"', '""') + '"'
    return "\n".join(",".join(quote(row.get(h, "")) for h in headers) for row in [dict(zip(headers, headers)), *rows]) + "\n"


def archive(audit=AUDIT.format(""), findings=FINDINGS):
    out = io.BytesIO()
    with zipfile.ZipFile(out, "w", zipfile.ZIP_DEFLATED) as z:
        z.writestr("audit.fvdl", findings)
        z.writestr("audit.xml", audit)
    return out.getvalue()


def finding(n, text):
    return {"Plugin": n, "Plugin Name": f"P{n}", "Family": "f", "Severity": "High", "CVSS V3 Base Score": "7.5", "CVE": "", "IP Address": " 10.0.0.1 ",
            "Port": 443, "Protocol": "TCP", "Plugin Text": text, "Host End": "2026-03-01 10:00:00"}


TEXTS = ['say "hi", then\nleave\r\n', "é\\\"ß\\", " spaced "]


def test_damaged_and_encrypted_members_refuse_only_their_archive():
    whole = archive(findings=FINDINGS + "<!--" + "".join(chr(97 + i * i % 23) for i in range(3_000)) + "-->")
    damaged = whole[:80] + bytes(200) + whole[280:]
    encrypted = bytearray(whole)
    for signature, flags in ((b"PK\x03\x04", 6), (b"PK\x01\x02", 8)):
        encrypted[whole.index(signature) + flags] |= 1
    assert [r["kind"] for r in archive_records(1, damaged)] == ["error"]
    assert [r["kind"] for r in archive_records(1, bytes(encrypted))] == ["error"]
    assert "issue" in [r["kind"] for r in archive_records(1, whole)]


def test_register_names_every_asset_once(spark):
    day = lambda n: dt.datetime(2026, 1, n)
    rows = [(" 10.0.0.1", "P", 5.0, day(3), "tcp"), ("10.0.0.1 ", "P", None, day(4), "udp"), ("10.0.0.1", "Q", 9.1, day(2), "tcp"), ("10.0.0.2", "P", None, day(1), "tcp")]
    table = spark.createDataFrame(rows, "ip_address string, plugin_name string, cvss3_base_score double, host_end timestamp, protocol string")
    exports = spark.createDataFrame([(1, day(9)), (2, day(8))], "export_id long, exported_at timestamp_ntz")
    nodes = spark.createDataFrame([(1, "10.0.0.1"), (2, "10.0.0.3"), (2, None)], "export_id long, address string")
    tests = spark.createDataFrame([(1, "10.0.0.1", "t"), (1, "10.0.0.1", "t"), (1, "10.0.0.1", "T")], "export_id long, address string, test_id string")
    definitions = spark.createDataFrame([(1, "t", 9.8), (2, "T", 10.0)], "export_id long, test_id string, score double")
    hosts = spark.createDataFrame([("b", "10.0.0.1"), ("B", "10.0.0.1"), ("b", "10.0.0.1"), ("c", ""), ("d", "10.0.0.4")], "hostname string, address string")
    got = assets.asset_register(table, exports, nodes, tests, definitions, hosts).orderBy("address").collect()
    assert [tuple(r) for r in got] == [
        ("10.0.0.1", "B, b", 2, 2, 9.8, day(9)), ("10.0.0.2", "", 1, 0, None, day(1)),
        ("10.0.0.3", "", 0, 0, None, day(8)), ("10.0.0.4", "d", 0, 0, None, None),
    ]
