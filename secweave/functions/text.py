"""Text clean-up expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Spark's trim() only removes spaces; scanner exports also carry tabs and line breaks.
_EDGE_WS = r"^[\s\x{00A0}]+|[\s\x{00A0}]+$"

# Every character Python's str.strip() removes: ASCII white space, the file, group, record
# and unit separators, next line, no-break space and the Unicode space separators.
_PY_SPACE = r"[\s\x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"
_PY_EDGE_WS = f"^{_PY_SPACE}+|{_PY_SPACE}+$"

# Host lists longer than this are replaced by a pointer to the evidence page.
HOST_LIST_LIMIT = 16
HOST_LIST_PLACEHOLDER = "Multiple Affected Hosts (Refer to output page)"

# Literal heading some cloud reports put in front of a rationale.
RATIONALE_HEADER = "<b>Description:</b><br><br>"

# Marker a cloud-check export puts in front of titles of newly added rules.
NEW_MARKER = "[New] "


def strip_ws(c: Column | str) -> Column:
    """Remove leading and trailing white space of any kind (spaces, tabs, line breaks)."""
    return F.regexp_replace(F.col(c) if isinstance(c, str) else c, _EDGE_WS, "")


def blank_if_null(c: Column | str) -> Column:
    """Missing text becomes the empty string (only real nulls; text is never rewritten)."""
    return F.coalesce(F.col(c) if isinstance(c, str) else c, F.lit(""))


def strip_new_marker(c: Column | str) -> Column:
    """Text after the last ``[New] `` marker, or the whole text when there is none."""
    return F.substring_index(F.col(c) if isinstance(c, str) else c, NEW_MARKER, -1)


def strip_rationale_header(c: Column | str) -> Column:
    """Delete every literal rationale heading."""
    return F.replace(F.col(c) if isinstance(c, str) else c, F.lit(RATIONALE_HEADER), F.lit(""))


def issue_category(type_col: Column | str, subtype_col: Column | str) -> Column:
    """``type: subtype``, or the type alone when there is no subtype."""
    t = F.col(type_col) if isinstance(type_col, str) else type_col
    s = F.col(subtype_col) if isinstance(subtype_col, str) else subtype_col
    return F.when(s.isNull(), t).otherwise(F.concat(t, F.lit(": "), s))


def ref_label(rank: Column | str, prefix: str = "REF-") -> Column:
    """``REF-01``, ``REF-02`` ... ``REF-100``: the rank with at least two digits."""
    r = F.col(rank) if isinstance(rank, str) else rank
    return F.concat(F.lit(prefix), F.format_string("%02d", r))


def clean_text(parts: Column | str) -> Column:
    """Readable text from an array of markup text parts; null when nothing remains.

    Each part has its runs of spaces, carriage returns and line feeds collapsed to
    one space and is trimmed; non-empty parts are joined by newlines; tabs and square
    brackets are deleted, runs of newlines collapsed and the result trimmed.
    """
    p = F.col(parts) if isinstance(parts, str) else parts
    tidy = F.filter(
        F.transform(p, lambda x: F.regexp_replace(F.regexp_replace(x, r"[ \r\n]+", " "), _PY_EDGE_WS, "")),
        lambda x: x != "",
    )
    text = F.regexp_replace(F.regexp_replace(F.array_join(tidy, "\n"), r"[\t\[\]]", ""), r"\n+", "\n")
    text = F.regexp_replace(text, _PY_EDGE_WS, "")
    return F.when(text != "", text)


def summarize_hosts(hosts: Column | str, count: Column | str, limit: int = HOST_LIST_LIMIT) -> Column:
    """The host list, or a pointer to the evidence page when it has more than ``limit`` hosts."""
    h = F.col(hosts) if isinstance(hosts, str) else hosts
    n = F.col(count) if isinstance(count, str) else count
    return F.when(n <= limit, h).otherwise(F.lit(HOST_LIST_PLACEHOLDER))
