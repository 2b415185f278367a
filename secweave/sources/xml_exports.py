"""XML scan exports: network host trees with vulnerability definitions, and policy benchmarks.

Each document is parsed once, on the executors, inside ``mapInArrow``: the body
string goes through the standard-library XML parser and comes out as flat records
of several kinds (host test, service test, definition; or rule, result), plus an
``error`` record for a document that is not well-formed.  Elements are matched by
local name, so namespaced and plain documents read the same.  Documents that declare
entities are refused (no entity expansion).  Everything after the parse - typing,
joins, grouping - is plain Spark.
"""

from __future__ import annotations

import xml.etree.ElementTree as ET
from collections.abc import Callable, Iterable, Iterator
from xml.parsers import expat

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from secweave.functions import clean_text

# Records per Arrow batch handed back to Spark; bounds executor memory per document.
BATCH_ROWS = 4096



def local(tag) -> str:
    """Element name without its namespace."""
    return tag.rsplit("}", 1)[-1] if isinstance(tag, str) else ""


def children(elem, name: str) -> list:
    return [c for c in elem if local(c.tag) == name]


def child(elem, name: str):
    for c in elem:
        if local(c.tag) == name:
            return c
    return None


def markup_parts(elem) -> list[str] | None:
    """Text parts of a markup subtree in document order; ``None`` when the element is missing.

    Each element's leading text, each ``URLLink``'s URL, and the text that follows
    each child element.  :func:`secweave.functions.clean_text` turns the parts into
    readable text on the Spark side.
    """
    if elem is None:
        return None
    parts: list[str] = []
    # Elements and the texts behind them, next one last: markup may be nested to any depth.
    ahead = [elem]
    while ahead:
        e = ahead.pop()
        if isinstance(e, str):
            parts.append(e)
            continue
        if local(e.tag) == "URLLink" and e.get("LinkURL"):
            parts.append(e.get("LinkURL"))
        if e.text:
            parts.append(e.text)
        for c in reversed(e):
            if c.tail:
                ahead.append(c.tail)
            ahead.append(c)
    return parts


def plain_text(elem) -> str | None:
    """All text inside an element, trimmed; ``None`` when the element is missing."""
    if elem is None:
        return None
    return "".join(elem.itertext()).strip()


class _RootReached(Exception):
    """Ends the reading of a document's declarations."""


def declares_entities(chunks: Iterable[str | bytes]) -> bool:
    """Whether the declarations before the root element define an entity; reads no further than that element."""
    names: list[str] = []

    def stop(*_) -> None:
        raise _RootReached

    parser = expat.ParserCreate()
    parser.EntityDeclHandler = lambda name, *_: names.append(name)
    parser.StartElementHandler = stop
    try:
        for chunk in chunks:
            parser.Parse(chunk, False)
        parser.Parse(b"", True)
    except (_RootReached, expat.ExpatError):
        pass
    return bool(names)


def parse_document(body: str | bytes | None):
    """Parse one document; returns (root, None) or (None, reason).

    Bytes are read in the encoding that the document declares.  Documents that declare entities are refused.
    """
    if body is None:
        return None, "empty document"
    if declares_entities([body]):
        return None, "entity declarations are not accepted"
    try:
        return ET.fromstring(body), None
    except (ET.ParseError, ValueError, LookupError) as exc:
        return None, f"not well-formed: {exc}"


NETWORK_RECORD = T.StructType(
    [
        T.StructField("kind", T.StringType()),
        T.StructField("export_id", T.LongType()),
        T.StructField("seq", T.LongType()),
        T.StructField("address", T.StringType()),
        T.StructField("hostnames", T.ArrayType(T.StringType())),
        T.StructField("port", T.StringType()),
        T.StructField("protocol", T.StringType()),
        T.StructField("service", T.StringType()),
        T.StructField("test_id", T.StringType()),
        T.StructField("scan_id", T.StringType()),
        T.StructField("status", T.StringType()),
        T.StructField("evidence", T.ArrayType(T.StringType())),
        T.StructField("title", T.StringType()),
        T.StructField("cvss_score", T.StringType()),
        T.StructField("cvss_vector", T.StringType()),
        T.StructField("description", T.ArrayType(T.StringType())),
        T.StructField("solution", T.ArrayType(T.StringType())),
        T.StructField("exploits", T.StringType()),
        T.StructField("references", T.ArrayType(T.StringType())),
        T.StructField("tags", T.ArrayType(T.StringType())),
        T.StructField("malware", T.ArrayType(T.StringType())),
        T.StructField("error", T.StringType()),
    ]
)

POLICY_RECORD = T.StructType(
    [
        T.StructField("kind", T.StringType()),
        T.StructField("export_id", T.LongType()),
        T.StructField("seq", T.LongType()),
        T.StructField("rule_id", T.StringType()),
        T.StructField("in_group", T.BooleanType()),
        T.StructField("sections", T.ArrayType(T.IntegerType())),
        T.StructField("title", T.StringType()),
        T.StructField("description", T.ArrayType(T.StringType())),
        T.StructField("rationale", T.ArrayType(T.StringType())),
        T.StructField("solution", T.ArrayType(T.StringType())),
        T.StructField("result", T.StringType()),
        T.StructField("error", T.StringType()),
    ]
)


def network_records(export_id: int, body: str | None) -> Iterator[dict]:
    """Nodes, host tests, service tests and vulnerability definitions of one network export."""
    root, error = parse_document(body)
    if root is None:
        yield {"kind": "error", "export_id": export_id, "error": error}
        return
    position = {id(e): i for i, e in enumerate(x for x in root.iter() if local(x.tag) == "test")}

    def test_record(kind: str, node, test, extra: dict) -> dict:
        names = child(node, "names")
        rec = {
            "kind": kind,
            "export_id": export_id,
            "seq": position[id(test)],
            "address": node.get("address"),
            "hostnames": [n.text or "" for n in children(names, "name")] if names is not None else [],
            "test_id": test.get("id"),
            "scan_id": test.get("scan-id"),
            "status": test.get("status"),
            "evidence": markup_parts(test),
        }
        rec.update(extra)
        return rec

    for node in (e for e in root.iter() if local(e.tag) == "node"):
        yield {"kind": "node", "export_id": export_id, "address": node.get("address")}
        for tests in children(node, "tests"):
            for test in children(tests, "test"):
                yield test_record("host_test", node, test, {})
        for endpoints in children(node, "endpoints"):
            for endpoint in children(endpoints, "endpoint"):
                offered = [service for services in children(endpoint, "services") for service in children(services, "service")]
                for name in dict.fromkeys(service.get("name") for service in offered) or [None]:
                    yield {
                        "kind": "endpoint",
                        "export_id": export_id,
                        "address": node.get("address"),
                        "port": endpoint.get("port"),
                        "protocol": endpoint.get("protocol"),
                        "service": name,
                    }
                for services in children(endpoint, "services"):
                    for service in children(services, "service"):
                        for tests in children(service, "tests"):
                            for test in children(tests, "test"):
                                yield test_record(
                                    "service_test",
                                    node,
                                    test,
                                    {
                                        "port": endpoint.get("port"),
                                        "protocol": endpoint.get("protocol"),
                                        "service": service.get("name"),
                                    },
                                )
    seq = 0
    for defs in (e for e in root.iter() if local(e.tag) == "VulnerabilityDefinitions"):
        for vuln in children(defs, "vulnerability"):
            refs = child(vuln, "references")
            tags = child(vuln, "tags")
            malware = child(vuln, "malware")
            exploits = child(vuln, "exploits")
            exploit_titles = (
                [x.get("title") for x in children(exploits, "exploit") if x.get("title")] if exploits is not None else []
            )
            yield {
                "kind": "definition",
                "export_id": export_id,
                "seq": seq,
                "test_id": vuln.get("id"),
                "title": vuln.get("title"),
                "cvss_score": vuln.get("cvssScore"),
                "cvss_vector": vuln.get("cvssVector"),
                "description": markup_parts(child(vuln, "description")),
                "solution": markup_parts(child(vuln, "solution")),
                "exploits": "\n".join(exploit_titles) if exploit_titles else None,
                "references": [f"{r.get('source') or ''}: {(r.text or '').strip()}" for r in children(refs, "reference")]
                if refs is not None
                else [],
                "tags": [(t.text or "").strip() for t in children(tags, "tag")] if tags is not None else [],
                "malware": [(m.text or "").strip() for m in children(malware, "name")] if malware is not None else [],
            }
            seq += 1


def policy_records(export_id: int, body: str | None) -> Iterator[dict]:
    """Rules (at any depth) and rule results of one policy export, without its sections."""
    return (record for record in policy_parts(export_id, body) if record["kind"] != "section")


def policy_parts(export_id: int, body: str | None) -> Iterator[dict]:
    """Sections, rules (at any depth) and rule results of one policy export.

    Section 0 is the whole document, the others are its groups, numbered in document order.  ``sections`` of a
    section or rule lists those it lies in, outermost first, a section itself included.
    """
    root, error = parse_document(body)
    if root is None:
        yield {"kind": "error", "export_id": export_id, "error": error}
        return
    seq, sections = 0, 1
    yield {"kind": "section", "export_id": export_id, "sections": [0]}
    ahead = [(root, [0])]
    while ahead:
        e, inside = ahead.pop()
        name = local(e.tag)
        if name == "Group":
            inside = [*inside, sections]
            sections += 1
            yield {"kind": "section", "export_id": export_id, "sections": inside, "rule_id": e.get("id"), "title": plain_text(child(e, "title"))}
        elif name == "Rule":
            yield {
                "kind": "rule",
                "export_id": export_id,
                "seq": seq,
                "rule_id": e.get("id"),
                "in_group": len(inside) > 1,
                "sections": inside,
                "title": plain_text(child(e, "title")),
                "description": markup_parts(child(e, "description")),
                "rationale": markup_parts(child(e, "rationale")),
                "solution": markup_parts(child(e, "fixtext")),
            }
            seq += 1
        elif name == "TestResult":
            for rr in children(e, "rule-result"):
                yield {
                    "kind": "result",
                    "export_id": export_id,
                    "seq": seq,
                    "rule_id": rr.get("idref"),
                    "result": plain_text(child(rr, "result")),
                }
                seq += 1
            continue
        ahead.extend((c, inside) for c in reversed(e))


def _records_in_arrow(parser: Callable[[int, str | None], Iterator[dict]], schema: T.StructType):
    def run(batches):
        import pyarrow as pa

        from pyspark.sql.pandas.types import to_arrow_schema

        arrow_schema = to_arrow_schema(schema)
        names = [f.name for f in schema.fields]
        buffer: list[dict] = []
        for batch in batches:
            ids = batch.column("doc_id").to_pylist()
            bodies = batch.column("body").to_pylist()
            for doc_id, body in zip(ids, bodies):
                for rec in parser(doc_id, body):
                    buffer.append({n: rec.get(n) for n in names})
                    if len(buffer) >= BATCH_ROWS:
                        yield pa.RecordBatch.from_pylist(buffer, schema=arrow_schema)
                        buffer = []
        if buffer:
            yield pa.RecordBatch.from_pylist(buffer, schema=arrow_schema)

    return run


def parse_network_exports(exports: DataFrame) -> DataFrame:
    """Network-kind exports as flat parse records (see ``NETWORK_RECORD``)."""
    docs = exports.where(F.col("kind") == "network").select(F.col("export_id").alias("doc_id"), "body")
    return docs.mapInArrow(_records_in_arrow(network_records, NETWORK_RECORD), NETWORK_RECORD)


def parse_policy_exports(exports: DataFrame) -> DataFrame:
    """Policy-kind exports as flat parse records (see ``POLICY_RECORD``)."""
    docs = exports.where(F.col("kind") == "policy").select(F.col("export_id").alias("doc_id"), "body")
    return docs.mapInArrow(_records_in_arrow(policy_parts, POLICY_RECORD), POLICY_RECORD)


def quarantine(records: DataFrame) -> DataFrame:
    """Documents that could not be parsed, with the reason."""
    return records.where(F.col("kind") == "error").select("export_id", F.col("error").alias("reason"))


def nodes(records: DataFrame) -> DataFrame:
    """Scanned addresses, with or without tests."""
    return records.where(F.col("kind") == "node").select("export_id", "address")


def endpoints(records: DataFrame) -> DataFrame:
    """Ports of scanned addresses, one row per service name; a port without services has one row without a name."""
    return records.where(F.col("kind") == "endpoint").select("export_id", "address", F.col("port").try_cast("int").alias("port"), "protocol", "service")


def host_tests(records: DataFrame) -> DataFrame:
    return records.where(F.col("kind") == "host_test").select(
        "export_id", "seq", "address", "hostnames", "test_id", "scan_id", "status", clean_text("evidence").alias("evidence")
    )


def service_tests(records: DataFrame) -> DataFrame:
    return records.where(F.col("kind") == "service_test").select(
        "export_id", "seq", "address", "hostnames", F.col("port").try_cast("int").alias("port"), "protocol",
        "service", "test_id", "scan_id", "status", clean_text("evidence").alias("evidence"),
    )


def vuln_defs(records: DataFrame) -> DataFrame:
    vector = F.regexp_replace(F.col("cvss_vector"), r"^\s*\(|\)\s*$", "")
    return records.where(F.col("kind") == "definition").select(
        "export_id",
        "test_id",
        "title",
        F.col("cvss_score").try_cast("decimal(3,1)").alias("cvss2_score"),
        F.when(F.trim(vector) != "", vector).alias("cvss2_vector"),
        clean_text("description").alias("description"),
        clean_text("solution").alias("solution"),
        "exploits",
        "references",
        "tags",
        "malware",
    )


def policy_rules(records: DataFrame) -> DataFrame:
    return records.where(F.col("kind") == "rule").select(
        "export_id", "rule_id", "title", *[clean_text(c).alias(c) for c in ("description", "rationale", "solution")]
    )


def policy_results(records: DataFrame) -> DataFrame:
    return records.where(F.col("kind") == "result").select("export_id", "seq", "rule_id", "result")


def policy_sections(records: DataFrame) -> DataFrame:
    """Groups of each benchmark, numbered in document order, and the whole document as section 0."""
    return records.where(F.col("kind") == "section").select(
        "export_id", F.element_at("sections", -1).alias("section"), (F.size("sections") - 1).alias("depth"), F.col("rule_id").alias("group_id"), "title"
    )


def section_rules(records: DataFrame) -> DataFrame:
    """Ids of the rules inside each section, at any depth, once each."""
    rules = records.where((F.col("kind") == "rule") & F.col("rule_id").isNotNull())
    return rules.select("export_id", F.explode("sections").alias("section"), "rule_id").distinct()


def grouped_policy_rules(records: DataFrame) -> DataFrame:
    """Rules that sit inside a ``Group`` element, as the compliance report binds them."""
    return records.where((F.col("kind") == "rule") & F.col("in_group")).select(
        "export_id", "rule_id", "title", *[clean_text(c).alias(c) for c in ("description", "rationale", "solution")]
    )
