"""Document readers on small hand-written XML, ZIP and JSON inputs, including broken ones."""

import datetime as dt
import io
import zipfile
from decimal import Decimal

from secweave.operators import code_scan as cs
from secweave.operators import network as net
from secweave.sources import xml_exports as xml
from secweave.sources.code_archives import parse_code_archives

EXPORTS = "export_id long, file_name string, kind string, exported_at timestamp, body string"
T0 = dt.datetime(2026, 3, 1)

NETWORK = """<?xml version="1.0"?>
<ScanReport xmlns="urn:test"><nodes>
<node address="10.0.0.5"><names><name>a.example</name><name>b.example</name></names>
 <tests><test id="T1" scan-id="9" status="vulnerable">
   <ContainerBlockElement><Paragraph>First   line
   wraps [x] <URLLink LinkURL="https://kb.example/1"/> after link</Paragraph>
   <Paragraph>Tab\there &amp; entity</Paragraph></ContainerBlockElement></test></tests>
 <endpoints><endpoint protocol="tcp" port="443"><services><service name="HTTPS"><tests>
   <test id="T2" scan-id="9" status="potential"><Paragraph>Same</Paragraph></test>
   <test id="T9" scan-id="9" status="potential"></test>
 </tests></service></services></endpoint></endpoints></node>
<node address="8.8.8.8"><endpoints><endpoint protocol="tcp" port="443"><services><service name="HTTPS"><tests>
   <test id="T2" scan-id="9" status="potential"><Paragraph>Same</Paragraph></test>
 </tests></service></services></endpoint></endpoints></node>
</nodes>
<VulnerabilityDefinitions>
 <vulnerability id="T1" title="Old TLS" cvssScore="6.8" cvssVector="(AV:N/AC:M/Au:N/C:P/I:P/A:P)">
  <description><Paragraph>Desc one</Paragraph>tail text</description>
  <references><reference source="URL">ref-1</reference><reference source="CVE">CVE-1</reference></references>
  <tags><tag>TLS</tag></tags><exploits><exploit title="e1"/><exploit title="e2"/></exploits></vulnerability>
 <vulnerability id="T2" title="Weak cipher" cvssScore="n/a" cvssVector="()"/>
</VulnerabilityDefinitions></ScanReport>"""

POLICY = """<Benchmark xmlns="urn:policy"><Group><Group><Rule id="r1"><title> Rule one </title>
<description><Paragraph>About r1</Paragraph></description><fixtext>Fix r1</fixtext></Rule>
<Group><Rule id="r2"><rationale>Why r2</rationale></Rule></Group></Group></Group>
<TestResult><rule-result idref="r1"><result> pass </result></rule-result>
<rule-result idref="r2"><result>fail</result></rule-result><rule-result idref="zz"><result>fail</result></rule-result>
</TestResult></Benchmark>"""


def exports(spark):
    rows = [(1, "n1.xml", "network", T0, NETWORK), (2, "n2.xml", "network", T0, NETWORK[:300]),
            (3, "p.xml", "policy", T0, POLICY), (4, "d.xml", "network", T0, '<!DOCTYPE x [<!ENTITY a "b">]><x/>')]
    return spark.createDataFrame(rows, EXPORTS)


def test_network_export_parse(spark):
    records = xml.parse_network_exports(exports(spark)).cache()
    bad = {r.export_id: r.reason for r in xml.quarantine(records).collect()}
    assert set(bad) == {2, 4}
    hosts = xml.host_tests(records).collect()
    assert len(hosts) == 1
    h = hosts[0]
    assert h.hostnames == ["a.example", "b.example"] and h.test_id == "T1" and h.seq == 0
    assert h.evidence == "First line wraps x\nhttps://kb.example/1\nafter link\nTabhere & entity"
    svc = xml.service_tests(records).orderBy("seq").collect()
    assert [(r.seq, r.port, r.service, r.test_id) for r in svc] == [(1, 443, "HTTPS", "T2"), (2, 443, "HTTPS", "T9"),
                                                                   (3, 443, "HTTPS", "T2")]
    assert svc[1].evidence is None
    defs = {r.test_id: r for r in xml.vuln_defs(records).collect()}
    assert defs["T1"].cvss2_vector == "AV:N/AC:M/Au:N/C:P/I:P/A:P" and defs["T1"].cvss2_score == Decimal("6.8")
    assert defs["T1"].description == "Desc one\ntail text" and defs["T1"].exploits == "e1\ne2"
    assert defs["T1"].references == ["URL: ref-1", "CVE: CVE-1"] and defs["T1"].malware == []
    assert defs["T2"].cvss2_vector is None and defs["T2"].cvss2_score is None and defs["T2"].description is None

    findings = net.network_findings(xml.host_tests(records), xml.service_tests(records))
    by_service = {(r.asset_type, r.test_id): r for r in net.consolidate_by_service(findings).collect()}
    assert by_service[("INT", "T2")].blocks == "Same\n10.0.0.5:443 (tcp)"
    assert by_service[("EXT", "T2")].all_endpoints == "8.8.8.8:443 (tcp)"
    report = net.enrich_findings(net.consolidate_by_service(findings), net.score_definitions(xml.vuln_defs(records)))
    rows = {(r.asset_type, r.test_id): r for r in report.collect()}
    assert rows[("INT", "T1")].title == "Old TLS" and rows[("INT", "T1")].score == Decimal("5.6")
    assert rows[("INT", "T2")].title == "HTTP(S) - Weak cipher" and rows[("INT", "T2")].score is None
    assert ("INT", "T9") not in rows
    cover = {(r.export_id, r.test_id): (r.rows, r.assets) for r in net.definition_coverage(findings, xml.vuln_defs(records)).collect()}
    assert cover == {(1, "T9"): (1, 1)}


def test_policy_export_parse(spark):
    records = xml.parse_policy_exports(exports(spark))
    rules = {r.rule_id: r for r in xml.policy_rules(records).collect()}
    assert rules["r1"].title == "Rule one" and rules["r1"].solution == "Fix r1" and rules["r1"].rationale is None
    assert rules["r2"].title is None and rules["r2"].rationale == "Why r2"
    results = xml.policy_results(records).orderBy("seq").collect()
    assert [(r.rule_id, r.result) for r in results] == [("r1", "pass"), ("r2", "fail"), ("zz", "fail")]


def _zip(members: dict) -> bytes:
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z:
        for name, text in members.items():
            z.writestr(name, text)
    return buf.getvalue()


FVDL = """<FVDL xmlns="urn:f"><CreatedTS date="2026-02-03" time="04:05:06"/><UUID>u-1</UUID>
<Build><LOC type="ELOC">100</LOC><LOC type="Line Count">250</LOC></Build><Vulnerabilities>
<Vulnerability><ClassInfo><ClassID>R1</ClassID><Kingdom>K</Kingdom><Type>Injection</Type><Subtype>SQL</Subtype></ClassInfo>
 <InstanceInfo><InstanceID>I1</InstanceID><InstanceSeverity>4.0</InstanceSeverity><Confidence>5.0</Confidence></InstanceInfo>
 <AnalysisInfo><Unified><Context><Function namespace="com.x" enclosingClass="C"/>
 <FunctionDeclarationSourceLocation path="src/a/Decl.java" line="7"/></Context>
 <Trace><Primary><Entry><Node><SourceLocation path="src/a/Trace.java" line="9"/></Node></Entry></Primary></Trace>
 </Unified></AnalysisInfo></Vulnerability>
<Vulnerability><ClassInfo><ClassID>R2</ClassID><Kingdom>K</Kingdom><Type>Leak</Type></ClassInfo>
 <InstanceInfo><InstanceID>I2</InstanceID><InstanceSeverity>1.0</InstanceSeverity><Confidence>5.0</Confidence>
 <MetaInfo><Group name="Probability">3.0</Group></MetaInfo></InstanceInfo>
 <AnalysisInfo><Unified><Context><ClassIdent namespace="com.y"/></Context>
 <ReplacementDefinitions><Def key="PrimaryLocation.file" value="B.java"/><Def key="PrimaryLocation.line" value="3"/></ReplacementDefinitions>
 </Unified></AnalysisInfo></Vulnerability>
<Vulnerability><ClassInfo><ClassID>R9</ClassID><Kingdom>K</Kingdom><Type>Other</Type></ClassInfo>
 <InstanceInfo><InstanceID>I3</InstanceID><InstanceSeverity>1.0</InstanceSeverity><Confidence>1.0</Confidence></InstanceInfo>
 <AnalysisInfo><Unified/></AnalysisInfo></Vulnerability>
</Vulnerabilities><EngineData><RuleInfo>
<Rule id="R1"><MetaInfo><Group name="Accuracy">1.0</Group><Group name="Impact">1.0</Group><Group name="Probability">3.0</Group>
 <Group name="Impact">4.0</Group><Group name="audience">broad</Group></MetaInfo></Rule>
<Rule id="R2"><MetaInfo><Group name="Accuracy">3.5</Group><Group name="Impact">4.0</Group><Group name="Probability">1.0</Group></MetaInfo></Rule>
</RuleInfo></EngineData></FVDL>"""

AUDIT = """<Audit xmlns="urn:a"><ProjectInfo><Name>proj</Name><ProjectVersionId>12</ProjectVersionId></ProjectInfo><IssueList>
<Issue instanceId="I1" suppressed="true"><Tag id="87f2364f-dcd4-49e6-861d-f8d3f351686b"><Value>Exploitable</Value></Tag></Issue>
<Issue instanceId="I2"><Tag id="other"><Value>x</Value></Tag></Issue>
<RemovedIssue instanceId="I1"><Category>A: B: C</Category><File>R.java</File><Line>5</Line><Confidence>2</Confidence>
<Severity>1</Severity><Probability>2</Probability><Accuracy>2</Accuracy><Impact>3</Impact></RemovedIssue>
</IssueList></Audit>"""

FILTERS = """<FilterTemplate><FilterSet enabled="false"><Filter><action>hide</action><query>kingdom:k</query></Filter></FilterSet>
<FilterSet enabled="true"><Filter><action>hide</action><query>category:LEAK</query></Filter>
<Filter><action>hide</action><query>[audience]:!narrow</query></Filter><Filter><action>hide</action><query>odd</query></Filter>
</FilterSet></FilterTemplate>"""

EXTERNAL = """<ExternalMetadataPack><ExternalList><Name>audience</Name><Shortcut>AUD</Shortcut><Shortcut>a b</Shortcut>
</ExternalList></ExternalMetadataPack>"""


def archives(spark):
    good = _zip({"audit.fvdl": FVDL, "audit.xml": AUDIT, "filtertemplate.xml": FILTERS,
                 "ExternalMetadata/externalmetadata.xml": EXTERNAL})
    rows = [(1, "a.fpr", "proj", T0, good), (2, "b.fpr", "proj", T0, _zip({"audit.fvdl": FVDL})),
            (3, "c.fpr", "proj", T0, b"not a zip"), (4, "d.fpr", "proj", T0, good)]
    return spark.createDataFrame(rows, "archive_id long, file_name string, project string, uploaded_at timestamp, content binary")


def test_code_archive_pipeline(spark):
    records = parse_code_archives(archives(spark)).cache()
    assert {r.archive_id: r.reason for r in cs.quarantine(records).collect()}.keys() == {2, 3}
    issues = {r.instance_id: r for r in cs.code_issues(records).where("archive_id = 1").collect()}
    assert issues["I1"].file == "src/a/Decl.java" and issues["I1"].short_file == "Trace.java" and issues["I1"].line == 9
    assert (issues["I1"].package, issues["I1"].__getitem__("class")) == ("com.x", "C")
    assert issues["I2"].short_file == "B.java" and issues["I2"].line == 3 and issues["I2"].package == "com.y"
    assert issues["I2"].probability == Decimal("3") and issues["I3"].short_file is None
    rules = {r.rule_id: r.metadata for r in cs.code_rules(records).where("archive_id = 1").collect()}
    assert rules["R1"]["Impact"] == "4.0"

    merged = {r.instance_id: r for r in cs.merged_issues(records).where("archive_id = 1").collect()}
    assert merged["I1"].removed and not merged["I1"].suppressed and merged["I1"].analysis is None
    assert (merged["I1"].type, merged["I1"].subtype, merged["I1"].kingdom) == ("A", "B: C", "Unknown - Custom Issue")
    assert merged["I2"].probability == Decimal("3") and merged["I2"].accuracy == Decimal("3.5")
    assert merged["I2"].likelihood == Decimal("2.1") and merged["I2"].priority == "High"
    assert merged["I3"].priority is None and merged["I3"].category == "Other"

    projects = {r.archive_id: r for r in cs.code_projects(records).collect()}
    assert projects[1].eloc == 100 and projects[1].loc == 250 and projects[1].name == "proj"
    assert projects[1].created_at == dt.datetime(2026, 2, 3, 4, 5, 6)
    summary = {r.archive_id: r for r in cs.code_scan_summary(cs.code_projects(records), cs.merged_issues(records)).collect()}
    assert set(summary) == {1, 4}
    s = summary[4]
    assert (s.total, s.hidden, s.nai, s.suppressed, s.removed) == (3, 1, 0, 0, 1)
    assert (s.critical, s.high, s.medium, s.low) == (0, 1, 0, 0)

    rules = cs.hide_rules(records).where("archive_id = 1")
    assert [(r.filter_set, r.field, r.needle, r.negated) for r in rules.orderBy("seq").collect()] == [
        (0, "kingdom", "k", False), (1, "category", "LEAK", False), (1, "audience", "narrow", True), (1, None, None, False)]
    active = cs.active_hide_rules(cs.hide_rules(records)).where("archive_id = 1").collect()
    assert sorted(r.seq for r in active) == [1, 2, 3]
    resolved = cs.resolve_rule_fields(cs.hide_rules(records), cs.field_aliases(records)).where("archive_id = 1")
    assert sorted((r.seq, r.field, r.alias) for r in resolved.collect() if r.field) == [
        (0, "kingdom", None), (1, "category", None), (2, "altcategory", "AUD")]
    hidden = {r.instance_id: r.hidden for r in cs.apply_hide_rules(
        cs.merged_issues(records), cs.hide_rules(records), cs.field_aliases(records)).where("archive_id = 1").collect()}
    assert hidden == {"I1": False, "I2": True, "I3": False}
