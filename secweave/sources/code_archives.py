"""Static-analysis result archives (ZIP files holding the findings, audit and filter XML).

One ``mapInArrow`` pass opens each archive on an executor and emits flat records
of several kinds (issue, rule, audit, removed issue, project, filter, alias) plus an
``error`` record for an archive that cannot be used.  Elements are matched by local
name; all typing, joining and scoring afterwards is plain Spark.  Members are
unpacked and parsed as a stream, one issue or rule at a time, so they may have any size.
"""

from __future__ import annotations

import io
import xml.etree.ElementTree as ET
import zipfile
import zlib
from collections.abc import Callable, Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from secweave.sources.xml_exports import BATCH_ROWS, child, children, declares_entities, local

FINDINGS_MEMBER = "audit.fvdl"
AUDIT_MEMBER = "audit.xml"
FILTER_MEMBER = "filtertemplate.xml"
EXTERNAL_MEMBER = "ExternalMetadata/externalmetadata.xml"

# Tag holding the analyst's analysis decision in the audit file.
ANALYSIS_TAG = "87f2364f-dcd4-49e6-861d-f8d3f351686b"

# Bytes of a member that are unpacked at a time.
CHUNK_BYTES = 1 << 20

CODE_RECORD = T.StructType(
    [
        T.StructField("kind", T.StringType()),
        T.StructField("archive_id", T.LongType()),
        T.StructField("seq", T.IntegerType()),
        T.StructField("instance_id", T.StringType()),
        T.StructField("rule_id", T.StringType()),
        T.StructField("kingdom", T.StringType()),
        T.StructField("type", T.StringType()),
        T.StructField("subtype", T.StringType()),
        T.StructField("severity", T.StringType()),
        T.StructField("confidence", T.StringType()),
        T.StructField("probability", T.StringType()),
        T.StructField("accuracy", T.StringType()),
        T.StructField("impact", T.StringType()),
        T.StructField("file", T.StringType()),
        T.StructField("short_file", T.StringType()),
        T.StructField("line", T.StringType()),
        T.StructField("package", T.StringType()),
        T.StructField("class", T.StringType()),
        T.StructField("has_decl", T.BooleanType()),
        T.StructField("decl_path", T.StringType()),
        T.StructField("decl_line", T.StringType()),
        T.StructField("has_trace", T.BooleanType()),
        T.StructField("trace_path", T.StringType()),
        T.StructField("trace_line", T.StringType()),
        T.StructField("has_primary", T.BooleanType()),
        T.StructField("primary_file", T.StringType()),
        T.StructField("primary_line", T.StringType()),
        T.StructField("has_function", T.BooleanType()),
        T.StructField("func_namespace", T.StringType()),
        T.StructField("func_class", T.StringType()),
        T.StructField("has_ident", T.BooleanType()),
        T.StructField("ident_namespace", T.StringType()),
        T.StructField("metadata", T.MapType(T.StringType(), T.StringType())),
        T.StructField("analysis", T.StringType()),
        T.StructField("suppressed", T.BooleanType()),
        T.StructField("edit_time", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("version_id", T.StringType()),
        T.StructField("scan_uuid", T.StringType()),
        T.StructField("created_date", T.StringType()),
        T.StructField("created_time", T.StringType()),
        T.StructField("filter_set", T.IntegerType()),
        T.StructField("enabled", T.BooleanType()),
        T.StructField("action", T.StringType()),
        T.StructField("query", T.StringType()),
        T.StructField("shortcut", T.StringType()),
        T.StructField("error", T.StringType()),
    ]
)


def _text(elem) -> str | None:
    if elem is None:
        return None
    return "".join(elem.itertext()).strip()


def _path(elem, *names):
    for n in names:
        if elem is None:
            return None
        elem = child(elem, n)
    return elem


def _basename(path: str | None) -> str | None:
    return None if path is None else path.rsplit("/", 1)[-1]


def _groups(meta) -> dict[str, str]:
    """``MetaInfo/Group`` name -> trimmed text; a repeated name keeps its last value."""
    out: dict[str, str] = {}
    if meta is None:
        return out
    for g in children(meta, "Group"):
        name = g.get("name")
        if name is not None:
            out[name] = _text(g) or ""
    return out


def _issue(archive_id: int, seq: int, vuln) -> dict:
    cls = child(vuln, "ClassInfo")
    inst = child(vuln, "InstanceInfo")
    unified = _path(vuln, "AnalysisInfo", "Unified")
    context = child(unified, "Context") if unified is not None else None
    decl = child(context, "FunctionDeclarationSourceLocation") if context is not None else None
    trace = child(unified, "Trace") if unified is not None else None
    trace_loc = None
    if trace is not None:
        trace_loc = next((e for e in trace.iter() if local(e.tag) == "SourceLocation"), None)
    defs = {}
    repl = child(unified, "ReplacementDefinitions") if unified is not None else None
    if repl is not None:
        defs = {d.get("key"): d.get("value") for d in children(repl, "Def")}
    instance_meta = _groups(child(inst, "MetaInfo")) if inst is not None else {}

    func = child(context, "Function") if context is not None else None
    ident = child(context, "ClassIdent") if context is not None else None
    has_primary = "PrimaryLocation.file" in defs or "PrimaryLocation.line" in defs

    return {
        "kind": "issue",
        "archive_id": archive_id,
        "seq": seq,
        "instance_id": _text(child(inst, "InstanceID")) if inst is not None else None,
        "rule_id": _text(child(cls, "ClassID")) if cls is not None else None,
        "kingdom": _text(child(cls, "Kingdom")) if cls is not None else None,
        "type": _text(child(cls, "Type")) if cls is not None else None,
        "subtype": _text(child(cls, "Subtype")) if cls is not None else None,
        "severity": _text(child(inst, "InstanceSeverity")) if inst is not None else None,
        "confidence": _text(child(inst, "Confidence")) if inst is not None else None,
        "probability": instance_meta.get("Probability"),
        "has_decl": decl is not None,
        "decl_path": decl.get("path") if decl is not None else None,
        "decl_line": decl.get("line") if decl is not None else None,
        "has_trace": trace_loc is not None,
        "trace_path": trace_loc.get("path") if trace_loc is not None else None,
        "trace_line": trace_loc.get("line") if trace_loc is not None else None,
        "has_primary": has_primary,
        "primary_file": defs.get("PrimaryLocation.file"),
        "primary_line": defs.get("PrimaryLocation.line"),
        "has_function": func is not None,
        "func_namespace": func.get("namespace") if func is not None else None,
        "func_class": func.get("enclosingClass") if func is not None else None,
        "has_ident": ident is not None,
        "ident_namespace": ident.get("namespace") if ident is not None else None,
        "metadata": instance_meta,
    }


class _Ignored:
    """Parser target that keeps nothing."""

    def close(self) -> None:
        pass


def _fault(archive: zipfile.ZipFile, name: str) -> str | None:
    """Why a member cannot be used, found by reading it once to its end; ``None`` for a sound one."""

    def chunks() -> Iterator[bytes]:
        with archive.open(name) as member:
            while chunk := member.read(CHUNK_BYTES):
                yield chunk

    try:
        if declares_entities(chunks()):
            return f"{name}: entity declarations are not accepted"
        parser = ET.XMLParser(target=_Ignored())
        for chunk in chunks():
            parser.feed(chunk)
        parser.close()
    except (ET.ParseError, LookupError) as exc:
        return f"{name}: not well-formed: {exc}"
    except (zipfile.BadZipFile, zlib.error, OSError, ValueError, EOFError, RuntimeError) as exc:  # also encrypted and unknown packings
        return f"cannot read {name}: {exc}"
    return None


def _subtrees(archive: zipfile.ZipFile, name: str, wanted: Callable[[str, str], bool]) -> Iterator:
    """Outermost elements of a member for which ``wanted(parent name, name)`` holds, each dropped after its turn."""
    with archive.open(name) as member:
        above: list = []
        inside = 0
        for event, elem in ET.iterparse(member, events=("start", "end")):
            if event == "start":
                if inside or wanted(local(above[-1].tag) if above else "", local(elem.tag)):
                    inside += 1
                above.append(elem)
                continue
            above.pop()
            if inside:
                inside -= 1
                if inside:
                    continue
                yield elem
            if above:
                del above[-1][:]


def _entries(parent: str, tree, names: tuple[str, ...]) -> Iterator:
    """``tree`` itself if it has one of the names, then such entries of ``parent`` lists nested in it."""
    if local(tree.tag) in names:
        yield tree
    for nested in (e for e in tree.iter() if local(e.tag) == parent):
        yield from (e for e in nested if local(e.tag) in names)


def _keep_first(found: dict, tree, names: tuple[str, ...]) -> None:
    """Note the first element of each name."""
    for name in names:
        if name not in found:
            first = next((e for e in tree.iter() if local(e.tag) == name), None)
            if first is not None:
                found[name] = first


def _findings_records(archive_id: int, archive: zipfile.ZipFile, found: dict) -> Iterator[dict]:
    """Issues and rules; the elements that describe the scan are left in ``found``."""
    about = ("Build", "CreatedTS", "UUID")
    lists = {("Vulnerabilities", "Vulnerability"), ("RuleInfo", "Rule")}
    issues = rules = 0
    for tree in _subtrees(archive, FINDINGS_MEMBER, lambda parent, name: (parent, name) in lists or (name in about and name not in found)):
        _keep_first(found, tree, about)
        for vuln in _entries("Vulnerabilities", tree, ("Vulnerability",)):
            yield _issue(archive_id, issues, vuln)
            issues += 1
        for rule in _entries("RuleInfo", tree, ("Rule",)):
            yield {"kind": "rule", "archive_id": archive_id, "seq": rules, "rule_id": rule.get("id"),
                   "metadata": _groups(child(rule, "MetaInfo"))}
            rules += 1


def _audit_records(archive_id: int, archive: zipfile.ZipFile, analysis_tag: str, found: dict) -> Iterator[dict]:
    """Audited and removed issues; the element that describes the project is left in ``found``."""
    about = ("ProjectInfo",)
    entries = ("Issue", "RemovedIssue")
    seq = 0
    for tree in _subtrees(
        archive, AUDIT_MEMBER, lambda parent, name: (parent == "IssueList" and name in entries) or (name in about and name not in found)
    ):
        _keep_first(found, tree, about)
        for item in _entries("IssueList", tree, entries):
            name = local(item.tag)
            if name == "Issue":
                tag = next((t for t in children(item, "Tag") if t.get("id") == analysis_tag), None)
                yield {
                    "kind": "audit",
                    "archive_id": archive_id,
                    "seq": seq,
                    "instance_id": item.get("instanceId"),
                    "analysis": _text(child(tag, "Value")) if tag is not None else None,
                    "suppressed": item.get("suppressed") == "true",
                    "edit_time": _text(child(item, "EditTime")),
                }
            else:
                category = _text(child(item, "Category"))
                if category is not None and ":" in category:
                    kind_type, subtype = (p.strip() for p in category.split(":", 1))
                else:
                    kind_type, subtype = category, None
                file = _text(child(item, "File"))
                yield {
                    "kind": "removed",
                    "archive_id": archive_id,
                    "seq": seq,
                    "instance_id": item.get("instanceId"),
                    "type": kind_type,
                    "subtype": subtype,
                    "file": file,
                    "short_file": file,
                    "line": _text(child(item, "Line")),
                    "confidence": _text(child(item, "Confidence")),
                    "severity": _text(child(item, "Severity")),
                    "probability": _text(child(item, "Probability")),
                    "accuracy": _text(child(item, "Accuracy")),
                    "impact": _text(child(item, "Impact")),
                }
            seq += 1


def _project_record(archive_id: int, found: dict) -> dict:
    info, build, created, uuid = (found.get(name) for name in ("ProjectInfo", "Build", "CreatedTS", "UUID"))
    loc = {}
    if build is not None:
        for e in children(build, "LOC"):
            if e.get("type") is not None:
                loc[e.get("type")] = _text(e) or ""
    return {
        "kind": "project",
        "archive_id": archive_id,
        "name": _text(child(info, "Name")) if info is not None else None,
        "version_id": _text(child(info, "ProjectVersionId")) if info is not None else None,
        "metadata": loc,
        "scan_uuid": _text(uuid),
        "created_date": created.get("date") if created is not None else None,
        "created_time": created.get("time") if created is not None else None,
    }


def _filter_records(archive_id: int, archive: zipfile.ZipFile) -> Iterator[dict]:
    seq = 0
    trees = _subtrees(archive, FILTER_MEMBER, lambda _, name: name == "FilterSet")
    for set_pos, fset in enumerate(e for tree in trees for e in tree.iter() if local(e.tag) == "FilterSet"):
        enabled = fset.get("enabled") == "true"
        for flt in children(fset, "Filter"):
            yield {
                "kind": "filter",
                "archive_id": archive_id,
                "seq": seq,
                "filter_set": set_pos,
                "enabled": enabled,
                "action": _text(child(flt, "action")),
                "query": _text(child(flt, "query")),
            }
            seq += 1


def _alias_records(archive_id: int, archive: zipfile.ZipFile) -> Iterator[dict]:
    seq = 0
    trees = _subtrees(archive, EXTERNAL_MEMBER, lambda _, name: name == "ExternalList")
    for lst in (e for tree in trees for e in tree.iter() if local(e.tag) == "ExternalList"):
        name = _text(child(lst, "Name"))
        for sc in children(lst, "Shortcut"):
            yield {"kind": "alias", "archive_id": archive_id, "seq": seq, "name": name, "shortcut": _text(sc)}
            seq += 1


def archive_records(archive_id: int, content: bytes | None, analysis_tag: str = ANALYSIS_TAG) -> Iterator[dict]:
    """Every record of one archive, or a single ``error`` record saying why it cannot be read.

    An optional member that cannot be read gives an ``error`` record beside the others.
    """

    def error(reason: str) -> dict:
        return {"kind": "error", "archive_id": archive_id, "error": reason}

    if content is None:
        yield error("empty archive")
        return
    try:
        zf = zipfile.ZipFile(io.BytesIO(content))
        members = set(zf.namelist())
    except (zipfile.BadZipFile, OSError, ValueError) as exc:
        yield error(f"not a zip archive: {exc}")
        return
    for required in (FINDINGS_MEMBER, AUDIT_MEMBER):
        if required not in members:
            yield error(f"missing {required}")
            return

    for required in (FINDINGS_MEMBER, AUDIT_MEMBER):
        if reason := _fault(zf, required):
            yield error(reason)
            return
    found: dict = {}
    yield from _findings_records(archive_id, zf, found)
    yield from _audit_records(archive_id, zf, analysis_tag, found)
    yield _project_record(archive_id, found)
    for name, emit in ((FILTER_MEMBER, _filter_records), (EXTERNAL_MEMBER, _alias_records)):
        if name in members:
            if reason := _fault(zf, name):
                yield error(reason)
            else:
                yield from emit(archive_id, zf)


def parse_code_archives(archives: DataFrame, analysis_tag: str = ANALYSIS_TAG) -> DataFrame:
    """Flat records of every archive (see ``CODE_RECORD``)."""

    def run(batches):
        import pyarrow as pa

        from pyspark.sql.pandas.types import to_arrow_schema

        arrow_schema = to_arrow_schema(CODE_RECORD)
        names = [f.name for f in CODE_RECORD.fields]
        buffer: list[dict] = []
        for batch in batches:
            ids = batch.column("archive_id").to_pylist()
            contents = batch.column("content").to_pylist()
            for archive_id, content in zip(ids, contents):
                for rec in archive_records(archive_id, content, analysis_tag):
                    row = {n: rec.get(n) for n in names}
                    if isinstance(row["metadata"], dict):
                        row["metadata"] = list(row["metadata"].items())
                    buffer.append(row)
                    if len(buffer) >= BATCH_ROWS:
                        yield pa.RecordBatch.from_pylist(buffer, schema=arrow_schema)
                        buffer = []
        if buffer:
            yield pa.RecordBatch.from_pylist(buffer, schema=arrow_schema)

    return archives.select("archive_id", "content").mapInArrow(run, CODE_RECORD)


def of_kind(records: DataFrame, kind: str) -> DataFrame:
    return records.where(F.col("kind") == kind)
