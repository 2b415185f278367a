"""Stored web pages: pair the texts of two sets of table cells by position.

Pages are parsed on the executors with the standard-library HTML parser inside
``mapInArrow``; a cell set is chosen by tag name and ``id`` prefix.
"""

from __future__ import annotations

import re
from html import unescape
from html.parser import HTMLParser

from pyspark.sql import DataFrame
from pyspark.sql import types as T

from secweave.sources.xml_exports import BATCH_ROWS

PAIR_SCHEMA = T.StructType(
    [
        T.StructField("page_id", T.LongType()),
        T.StructField("pos", T.IntegerType()),
        T.StructField("left_text", T.StringType()),
        T.StructField("right_text", T.StringType()),
    ]
)

_WS = re.compile(r"\s+")
# HTML elements without content or end tag.
_VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
# Tags that need no parser: end tags, and start tags with quoted values, except of elements whose content is no markup.
_PLAIN_TAG = re.compile(
    r"</([a-zA-Z][a-zA-Z0-9]*)>|<(?!(?i:script|style|title|textarea|iframe|noembed|noframes|noscript|xmp|plaintext|svg|math)\b)"
    r"([a-zA-Z][a-zA-Z0-9]*)((?:[ \n]+[a-zA-Z][a-zA-Z0-9-]*=\"[^\"<>&]*\")*)>"
)
_ATTRIBUTE = re.compile(r'([a-zA-Z0-9-]+)="([^"]*)"')


class CellTexts(HTMLParser):
    """Collects the text of every element matching each (tag, id prefix) selector, in document order."""

    def __init__(self, selectors: list[tuple[str, str]]):
        super().__init__(convert_charrefs=True)
        self.selectors = [(t.lower(), p) for t, p in selectors]
        self.found: list[list[str]] = [[] for _ in selectors]
        self.open: list[tuple[int, str, int, list[str]]] = []
        self.depth = 0

    def read(self, html: str) -> None:
        """Read a whole page; one with plain tags only is cut at them, which takes a fraction of the time."""
        parts = _PLAIN_TAG.split(html)
        if html.count("<") != len(parts) // 4:
            self.feed(html)
            self.close()
            return
        chosen = {tag for tag, _ in self.selectors}
        self.handle_data(unescape(parts[0]))
        for ended, started, attributes, text in zip(parts[1::4], parts[2::4], parts[3::4], parts[4::4]):
            if ended:
                self.handle_endtag(ended.lower())
            else:
                tag = started.lower()
                self.handle_starttag(tag, [(name.lower(), value) for name, value in _ATTRIBUTE.findall(attributes)] if tag in chosen else ())
            if text and self.open:
                self.handle_data(unescape(text))
        self.close()

    def handle_starttag(self, tag, attrs):
        self.depth += tag not in _VOID
        ident = (dict(attrs).get("id") or "") if attrs else ""
        for i, (t, prefix) in enumerate(self.selectors):
            if tag == t and ident.startswith(prefix):
                if tag in _VOID:
                    self.found[i].append("")
                else:
                    self.open.append((i, tag, self.depth, []))

    def handle_startendtag(self, tag, attrs):
        self.handle_starttag(tag, attrs)
        self.handle_endtag(tag)

    def handle_endtag(self, tag):
        if tag in _VOID:
            return
        while self.open and self.open[-1][2] == self.depth and self.open[-1][1] == tag:
            i, _, _, parts = self.open.pop()
            self.found[i].append(_WS.sub(" ", "".join(parts)).strip())
        self.depth = max(self.depth - 1, 0)

    def handle_data(self, data):
        for _, _, _, parts in self.open:
            parts.append(data)

    def close(self):
        super().close()
        while self.open:
            i, _, _, parts = self.open.pop()
            self.found[i].append(_WS.sub(" ", "".join(parts)).strip())


def cell_pairs(html: str | None, left: tuple[str, str], right: tuple[str, str]) -> list[tuple[str, str]]:
    """The i-th left cell text with the i-th right cell text, up to the shorter set."""
    if not html:
        return []
    parser = CellTexts([left, right])
    parser.read(html)
    return list(zip(parser.found[0], parser.found[1]))


def html_cell_pairs(pages: DataFrame, left: tuple[str, str], right: tuple[str, str]) -> DataFrame:
    """One row per page and position where both cell sets have a cell."""

    def run(batches):
        import pyarrow as pa

        from pyspark.sql.pandas.types import to_arrow_schema

        schema = to_arrow_schema(PAIR_SCHEMA)
        out: list[tuple] = []

        def rows() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(column, field.type) for column, field in zip(zip(*out), schema)], schema=schema)

        for batch in batches:
            for page_id, html in zip(batch.column("page_id").to_pylist(), batch.column("html").to_pylist()):
                out += [(page_id, pos, a, b) for pos, (a, b) in enumerate(cell_pairs(html, left, right))]
                if len(out) >= BATCH_ROWS:
                    yield rows()
                    out = []
        if out:
            yield rows()

    return pages.select("page_id", "html").mapInArrow(run, PAIR_SCHEMA)
