"""Documents that are unusual but valid are read whole; unreadable parts are named."""

import io
import tracemalloc
import zipfile
from types import SimpleNamespace

import pytest

from secweave.session import checkpoint_dir
from secweave.sources.code_archives import archive_records
from secweave.sources.xml_exports import markup_parts, parse_document, policy_records


def test_doctype_text_inside_evidence_is_text():
    root, reason = parse_document("<a><![CDATA[<!DOCTYPE html>]]></a>")
    assert reason is None and root.text == "<!DOCTYPE html>"


def test_only_entity_declarations_are_refused():
    assert parse_document("<!DOCTYPE a><a>k</a>")[0].text == "k"
    root, reason = parse_document("<!DOCTYPE a [<!ENTITY b 'c'>]><a>&b;</a>")
    assert root is None and "entity" in reason


def test_deep_markup_keeps_text_order():
    depth = 1200
    root, _ = parse_document("<p>a" + "<i>b" * depth + "</i>t" * depth + "<i>x</i>y</p>")
    assert markup_parts(root) == ["a"] + ["b"] * depth + ["t"] * depth + ["x", "y"]


def test_policy_rules_in_deep_groups():
    depth = 1200
    body = "<B>" + "<Group>" * depth + '<Rule id="r1"/>' + "</Group>" * depth + '<Rule id="r2"/></B>'
    assert [(r["rule_id"], r["in_group"], r["seq"]) for r in policy_records(1, body)] == [("r1", True, 0), ("r2", False, 1)]


def _archive(**members):
    names = {"findings": "audit.fvdl", "audit": "audit.xml", "filters": "filtertemplate.xml"}
    out = io.BytesIO()
    with zipfile.ZipFile(out, "w") as z:
        for key, data in members.items():
            z.writestr(names[key], data)
    return out.getvalue()


def test_archive_members_keep_their_encoding():
    audit = '<?xml version="1.0" encoding="ISO-8859-1"?><P><ProjectInfo><Name>café</Name></ProjectInfo></P>'.encode("latin-1")
    records = list(archive_records(1, _archive(findings="<F/>", audit=audit)))
    assert [(r["kind"], r["name"]) for r in records] == [("project", "café")]


def test_broken_optional_member_is_named():
    # The filter member is cut off on purpose for this test.
    records = list(archive_records(1, _archive(findings="<F/>", audit="<P/>", filters="<Filter")))
    assert [r["kind"] for r in records] == ["project", "error"]
    assert "filtertemplate.xml" in records[1]["error"]


def test_archives_of_any_declared_size_are_read():
    issue = "<Vulnerability><InstanceInfo><InstanceID>i1</InstanceID></InstanceInfo></Vulnerability>"
    out = io.BytesIO()
    with zipfile.ZipFile(out, "w") as z:
        z.writestr("audit.fvdl", f"<F><Vulnerabilities>{issue}</Vulnerabilities></F>")
        z.writestr("audit.xml", "<P/>")
        z.writestr("sources.bin", b"")
        # The archive's directory states a made-up size for a member that is never read.
        z.getinfo("sources.bin").file_size = 3 << 30
    assert sorted(r["kind"] for r in archive_records(1, out.getvalue())) == ["issue", "project"]


def test_archive_members_are_not_held_whole():
    issue = f"<Vulnerability><InstanceInfo><InstanceID>i</InstanceID></InstanceInfo><Note>{'n' * 2000}</Note></Vulnerability>"
    out = io.BytesIO()
    with zipfile.ZipFile(out, "w", zipfile.ZIP_DEFLATED) as z:
        z.writestr("audit.fvdl", f"<F><Vulnerabilities>{issue * 10_000}</Vulnerabilities><Text>{'<a>b</a>' * 200_000}</Text></F>")
        z.writestr("audit.xml", "<P/>")
    content = out.getvalue()
    tracemalloc.start()
    try:
        assert sum(r["kind"] == "issue" for r in archive_records(1, content)) == 10_000
        assert tracemalloc.get_traced_memory()[1] < 8 << 20
    finally:
        tracemalloc.stop()


def _session(master, current=None):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: current)
    return SimpleNamespace(sparkContext=context, conf=SimpleNamespace(get=lambda name, default: default))


def test_checkpoint_folder_of_the_context_is_kept():
    assert checkpoint_dir(_session("yarn", "hdfs://shared/x")) == "hdfs://shared/x"


def test_cluster_without_checkpoint_folder_fails_clearly():
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        checkpoint_dir(_session("yarn"))
