"""Services and policy sections read from small hand-written exports, and the live cloud table from split streams."""

import datetime as dt
import random
from collections import defaultdict

from secweave.operators import assets, network
from secweave.sources import xml_exports as xml
from secweave.streaming.cloud_state import compact_cloud_posture, read_cloud_posture, start_cloud_posture

DAY = dt.datetime(2026, 4, 1)

SCAN = """<Scan><nodes><node address=" 10.0.0.5"><endpoints>
<endpoint port="443" protocol="TCP"><services><service name="HTTPS"><tests><test id="t"/><test id="t"/></tests></service><service name="HTTP"/><service name="SSH"/></services></endpoint>
<endpoint port="53" protocol="udp" status="closed"/><endpoint port="70000" protocol="tcp"/><endpoint port="x" protocol="tcp"/><endpoint port="9"/>
</endpoints></node></nodes><VulnerabilityDefinitions><vulnerability id="t" title="T" cvssVector="(AV:N/AC:L/Au:N/C:C/I:C/A:C)"/></VulnerabilityDefinitions></Scan>"""

POLICY = """<b:Benchmark xmlns:b="urn:b"><b:Rule id="top"/><b:Group id="g"><b:title> One </b:title>
<b:Group><b:Rule id="r1"/><b:Rule id="r1"/><b:Rule id="r2"/><b:Rule/></b:Group><b:Rule id="r3"/></b:Group><b:Group id="empty"/>
<b:TestResult><b:rule-result idref="r1"><b:result> pass </b:result></b:rule-result><b:rule-result idref="r1"><b:result>fail</b:result></b:rule-result>
<b:rule-result idref="r2"><b:result>PASS</b:result></b:rule-result><b:rule-result idref="r3"/><b:rule-result idref="top"><b:result>pass</b:result></b:rule-result>
<b:rule-result idref="unknown"><b:result>fail</b:result></b:rule-result><b:rule-result><b:result>fail</b:result></b:rule-result></b:TestResult></b:Benchmark>"""


def exports(spark):
    rows = [(1, "network", DAY, SCAN), (2, "network", DAY + dt.timedelta(2), SCAN), (3, "policy", DAY, POLICY), (4, "policy", DAY, POLICY[:200]), (5, "policy", DAY, "<x/>")]
    return spark.createDataFrame(rows, "export_id long, kind string, exported_at timestamp, body string")


def test_services_of_both_scanners(spark):
    rows = [
        ("10.0.0.5 ", 443, "tcp", "P", 5.0, DAY - dt.timedelta(1)), ("10.0.0.5", 443, "TCP", "P", None, DAY), ("10.0.0.5", 443, "tcp", "p", 1.0, DAY),
        ("8.8.8.8", 25, None, "P", None, DAY), ("8.8.8.8", 0, "tcp", "P", 9.0, DAY), ("8.8.8.8", None, "tcp", "P", 9.0, DAY), (None, 5, "tcp", "P", 9.0, DAY),
    ]
    table = spark.createDataFrame(rows, "ip_address string, port int, protocol string, plugin_name string, cvss3_base_score double, host_end timestamp")
    records = xml.parse_network_exports(exports(spark))
    got = assets.service_inventory(table, exports(spark), xml.endpoints(records), xml.service_tests(records), network.score_definitions(xml.vuln_defs(records)))
    later = DAY + dt.timedelta(2)
    assert {tuple(r) for r in got.collect()} == {
        ("10.0.0.5", 443, "tcp", "INT", "HTTP(S), SSH", "both", 2, 1, 9.8, DAY - dt.timedelta(1), later),
        ("10.0.0.5", 53, "udp", "INT", "", "xml", 0, 0, None, DAY, later),
        ("10.0.0.5", 9, "", "INT", "", "xml", 0, 0, None, DAY, later),
        ("8.8.8.8", 25, "", "EXT", "", "csv", 1, 0, None, DAY, DAY),
    }


def test_results_per_policy_section(spark):
    records = xml.parse_policy_exports(exports(spark))
    got = network.policy_scorecard(xml.policy_sections(records), xml.section_rules(records), xml.policy_results(records))
    assert [tuple(r) for r in got.orderBy("export_id", "section").collect()] == [
        (3, 0, 0, None, None, 4, 2, 1, 2, 200 / 3),
        (3, 1, 1, "g", "One", 3, 1, 1, 2, 50.0),
        (3, 2, 2, None, None, 2, 1, 1, 1, 50.0),
        (3, 3, 1, "empty", None, 0, 0, 0, 0, None),
        (5, 0, 0, None, None, 0, 0, 0, 0, None),
    ]
    assert [r.export_id for r in xml.quarantine(records).collect()] == [4]


def posture(rows):
    """The state of every resource, from all rows at once."""
    states, latest = defaultdict(dict), {}
    rank = ["OTHER", "PASS", "FAIL"]
    for account, at, title, region, resource, status in rows:
        held = states[account, title.split("[New] ")[-1], region, resource]
        held[at] = max(held.get(at, "OTHER"), status if status in rank else "OTHER", key=rank.index)
        latest[account] = max(latest.get(account, at), at)
    for key, held in states.items():
        times, since = sorted(held), None
        for at in times:
            since = (since or at) if held[at] == "FAIL" else None
        yield (*key, held[times[-1]], times[-1], since, times[-1] == latest[key[0]])


def test_live_posture_from_late_and_repeated_rows(spark, tmp_path):
    draw = random.Random(9)
    rows = [
        (draw.choice("pq"), DAY + dt.timedelta(draw.randint(0, 5)), draw.choice(["Rule", "x [New] Rule", "Other"]), draw.choice("rs"), draw.choice([None, "i"]), draw.choice(["FAIL", "FAIL", "FAIL", "PASS", "warn"]))
        for _ in range(120)
    ]
    source, table, checkpoint = (str(tmp_path / name) for name in ("in", "states", "checkpoint"))
    schema = "account string, collected_at timestamp, rule_title string, region string, resource string, status string"
    arrived = []
    for part in (rows[:50], rows[50:90], rows[30:60] + rows[90:]):
        spark.createDataFrame(part, schema).repartition(3).write.mode("append").parquet(source)
        start_cloud_posture(spark, source, table, checkpoint, files_per_batch=2).awaitTermination()
        arrived += part
        got = [tuple(r) for r in read_cloud_posture(spark, table).collect()]
        assert len(got) == len(set(got)) and set(got) == set(posture(arrived))
    compacted = read_cloud_posture(spark, compact_cloud_posture(spark, table, str(tmp_path / "compact")))
    assert {tuple(r) for r in compacted.collect()} == set(got)
