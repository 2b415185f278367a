"""Find secrets in texts: fixed patterns, and strings that a primed compressor finds new.

A candidate near a sensitive word is compressed with zstandard, primed with the text around it and with
common identifiers.  Names, paths and repeated values shrink; keys and passwords do not.
"""

from __future__ import annotations

import re
from bisect import bisect_left, bisect_right
from functools import lru_cache

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame

from secweave.llm.arrow import annotate

#: Kinds in the order in which spans with the same start are listed.
KINDS = ("assign", "access", "hex", "novel")
_ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII
)
_ACCESS = re.compile(r"AKIA[A-Z0-9]+")
_HEX = re.compile(r"[0-9a-f]{16,}")
_ASSIGN_WORDS = ("password", "passwd", "secret", "token", "apikey", "api_key")
#: Words that make a following string suspicious, and how far behind them it may start.
_SENSITIVE = re.compile(r"(?:passphrase|password|passwd|secret|token|credential|private[ _-]?key|access[ _-]?key|auth[ _-]?key|api[ _-]?key|bearer)", re.I | re.A)
_REACH = 40
_RUN_START = re.compile(r"(?<![A-Za-z0-9+/_=-])(?=[A-Za-z0-9+/_=-])")
_CANDIDATE = re.compile(r"(?=[A-Za-z+/_=-]*[0-9])(?=[0-9+/_=-]*[A-Za-z])[A-Za-z0-9+/_=-]{16,}")
#: What follows a key that is wrapped over lines or made of parts with dots between: a part, or a line with nothing else on it.
_NEXT_PART = re.compile(
    r"""\.([A-Za-z0-9+/_-]++={0,2})|"""
    r"""[ \t"',;+)]*(?:\\?\r?\n|(?:\\r)?\\n)[ \t"'>|\#*]*([A-Za-z0-9+/_-]++={0,2})(?=[ \t"',;+)]*(?:[\r\n\\]|\Z))"""
)
#: A key line is this long at least if the key goes on behind it.
_WRAPPED = 40
#: The body of a private key block, behind header lines; to its end mark, or as far as key lines go in a text that is cut off.
_BLOCK = re.compile(
    r"""-----BEGIN [A-Z0-9 ]{0,40}PRIVATE KEY(?: BLOCK)?-----"""
    r"""(?:(?:\s|\\[rn])++[A-Za-z-]{1,40}+: [^\s\\]++(?: [^\s\\]{1,15}+(?![^\s\\]))*+)*+(?:[\s"',;+>|\#*]|\\[rn])++"""
    r"""((?=[A-Za-z0-9+/=]{16})(?:[^-]++(?=-----END)|[A-Za-z0-9+/=]++(?:(?:[\s"',;>|\#*]|\\[rn])++[A-Za-z0-9+/=]{40,}+)*+"""
    r"""(?:(?:[\s"',;>|\#*]|\\[rn])++[A-Za-z0-9+/]++={1,2})?))"""
)
#: Longer strings are compressed in pieces: from about 64 bytes on, the compressor also gains from a small alphabet.
_PIECE = 60
_CONTEXT = 600
_IDENTIFIERS = (
    "authentication authorization credentials username password secret_key access_key private_key public_key api_key token "
    "session request response header content_type application/json configuration environment production development "
    "localhost connection database server client version default example placeholder changeme xxxxxxxx 0123456789 "
    "abcdefghijklmnopqrstuvwxyz ABCDEFGHIJKLMNOPQRSTUVWXYZ sha256 base64 encoded certificate http:// https:// www. .com .org"
)


@lru_cache(1)
def _frame_bytes() -> int:
    return len(_compress(b"", b"."))


def _compress(value: bytes, around: bytes) -> bytes:
    primer = zstandard.ZstdCompressionDict(_IDENTIFIERS.encode() + around, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    return zstandard.ZstdCompressor(level=3, dict_data=primer, write_content_size=False, write_dict_id=False).compress(value)


def novelty(value: str, around: str) -> float:
    """Compressed bytes that ``value`` adds to its surroundings, per byte of it; about 1 for random strings."""
    raw = value.encode()
    return (len(_compress(raw, around.encode())) - _frame_bytes()) / max(len(raw), 1)


def _added(text: str, start: int, end: int) -> float:
    """Novelty of a part of a text among the text around it, as the mean over its pieces."""
    count = -(-(end - start) // _PIECE)
    cuts = [start + (end - start) * k // count for k in range(count + 1)]
    return sum(novelty(text[a:b], text[max(0, a - _CONTEXT) : a] + text[b : b + _CONTEXT]) for a, b in zip(cuts, cuts[1:])) / count


class _Covered:
    """Parts of a text that known spans cover, without overlaps and in order."""

    def __init__(self, spans: list[tuple[int, int]]):
        self.starts, self.ends = [], []
        for start, end in sorted(spans):
            if self.ends and start <= self.ends[-1]:
                self.ends[-1] = max(self.ends[-1], end)
            else:
                self.starts.append(start)
                self.ends.append(end)

    def meets(self, start: int, end: int) -> bool:
        at = bisect_right(self.ends, start)
        return at < len(self.starts) and self.starts[at] < end

    def add(self, start: int, end: int) -> list[tuple[int, int]]:
        """Cover a span; returns its parts that were not covered before."""
        first, last = bisect_right(self.ends, start), bisect_left(self.starts, end)
        edges = [start, *(e for k in range(first, last) for e in (self.starts[k], self.ends[k])), end]
        parts = [(a, b) for a, b in zip(edges[::2], edges[1::2]) if a < b]
        if parts:
            self.starts[first:last], self.ends[first:last] = [min([start, *self.starts[first:last]])], [max([end, *self.ends[first:last]])]
        return parts


def _further_parts(text: str, start: int, end: int, threshold: float) -> list[tuple[int, int]]:
    """The lines or dotted parts in which the key at a span goes on."""
    parts = []
    while end - start >= _WRAPPED or text[end : end + 1] == ".":
        m = _NEXT_PART.match(text, end)
        if not m:
            break
        start, end = m.span(m.lastindex)
        part = text[start:end]
        mixed = part.endswith("=") or (re.search("[0-9]", part) and re.search("[A-Za-z]", part))
        if not (mixed or end - start >= _WRAPPED) or _added(text, start, end) < threshold:
            break
        parts.append((start, end))
    return parts


def find_secrets(text: str | None, threshold: float = 0.85) -> list[tuple[str, int, int]]:
    """Spans (kind, start, end) in code points, by start and kind; a null or empty text has none.

    Matches of the patterns always stay; a ``novel`` span never overlaps one of them.  Keys may have any
    length.  One that is wrapped has a span for each of its lines; the body of a private key block has one span.
    """
    if not text:
        return []
    spans = []
    lower = text.lower()
    if any(w in lower for w in _ASSIGN_WORDS):
        spans += [("assign", *m.span()) for m in _ASSIGN.finditer(text) if len(m[2]) >= 12]
    if "AKIA" in text:
        spans += [("access", *m.span()) for m in _ACCESS.finditer(text) if len(m[0]) >= 18]
    spans += [("hex", *m.span()) for m in _HEX.finditer(text)]
    known = _Covered([(s, e) for _, s, e in spans])

    def report(start: int, end: int) -> None:
        spans.extend(("novel", *part) for part in known.add(start, end))

    if "PRIVATE KEY" in text:
        for m in _BLOCK.finditer(text):
            body = m[1].rstrip()
            while body.endswith(("\\n", "\\r")):
                body = body[:-2].rstrip()
            report(m.start(1), m.start(1) + len(body))
    for start, end in [s[1:] for s in spans if s[0] == "assign"]:
        for part in _further_parts(text, start, end, threshold):
            report(*part)
    tried = set()
    for word in _SENSITIVE.finditer(text) if any(w in lower for w in ("pass", "secret", "token", "credential", "key", "bearer")) else ():
        for at in _RUN_START.finditer(text, word.end(), word.end() + _REACH + 1):
            m = None if at.start() in tried else _CANDIDATE.match(text, at.start())
            tried.add(at.start())
            if not m or known.meets(*m.span()):
                continue
            if _added(text, *m.span()) >= threshold:
                report(*m.span())
                for part in _further_parts(text, *m.span(), threshold):
                    report(*part)
    return sorted(spans, key=lambda s: (s[1], KINDS.index(s[0]), s[2]))


def redact(text: str | None, spans: list[tuple[str, int, int]], mark: str = "[secret]") -> str | None:
    """The text with every span, overlapping ones merged, replaced by ``mark``."""
    if not spans:
        return text
    out, at = [], 0
    for _, start, end in spans:
        if start >= at:
            out += [text[at:start], mark]
        at = max(at, end)
    return "".join([*out, text[at:]])


def scan_secrets(docs: DataFrame, text: str = "text", keep_text: bool = True) -> DataFrame:
    """Add ``secrets``, an array of (kind, start, end); rows and other columns stay."""

    def compute(column: pa.Array) -> list[pa.Array]:
        found = [[{"kind": k, "start": s, "end": e} for k, s, e in find_secrets(t)] for t in column.to_pylist()]
        kind = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())])
        return [pa.array(found, pa.list_(kind))]

    return annotate(docs, text, "secrets array<struct<kind: string, start: bigint, end: bigint>>", compute, () if keep_text else (text,))


def redact_secrets(docs: DataFrame, text: str = "text") -> DataFrame:
    """Replace every secret in ``text`` by a mark; texts without one stay as they are."""
    source = "_source_text"
    compute = lambda column: [pa.array([redact(t, find_secrets(t)) for t in column.to_pylist()], pa.string())]
    return annotate(docs.withColumnRenamed(text, source), source, f"`{text}` string", compute, (source,)).select(*docs.columns)
