"""Column expressions (Column -> Column) used by the operators.

Everything here is built from ``pyspark.sql.functions`` so it stays inside the
JVM and whole-stage code generation; nothing evaluates Python per row.
"""

from secweave.functions.cvss import cvss2_to_cvss3, cvss3_base_score, severity_band, valid_cvss3
from secweave.functions.network import asset_type, endpoint_label, ipv4_to_long, normalize_service, prefix_title
from secweave.functions.text import (
    blank_if_null,
    clean_text,
    issue_category,
    ref_label,
    strip_new_marker,
    strip_rationale_header,
    strip_ws,
    summarize_hosts,
)

__all__ = [
    "asset_type",
    "blank_if_null",
    "clean_text",
    "cvss2_to_cvss3",
    "cvss3_base_score",
    "endpoint_label",
    "ipv4_to_long",
    "issue_category",
    "normalize_service",
    "prefix_title",
    "ref_label",
    "severity_band",
    "strip_new_marker",
    "strip_rationale_header",
    "strip_ws",
    "summarize_hosts",
    "valid_cvss3",
]
