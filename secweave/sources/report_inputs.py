"""Analyst-edited CSV inputs (cloud checks, web, compliance, comparison and network report
tables) and tracker snapshots, read into the column names the jobs use."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from secweave.sources.headed_csv import read_all_headed

# Header of each input layout and the column each header lands in, in file order.
LAYOUTS: dict[str, list[tuple[str, str]]] = {
    "cloud_checks": [
        ("Rule Title", "rule_title"), ("Description", "description"), ("Implication", "implication"),
        ("Recommendation", "recommendation"), ("References", "references"), ("Account", "account"),
        ("Severity", "severity"), ("Status", "status"), ("Region", "region"), ("Resource Type", "resource_type"),
        ("Resource", "resource"), ("Resource Name", "resource_name"), ("Account GID", "account_gid"),
        ("Notes", "notes"), ("Scoring", "scoring"),
    ],
    "web": [
        ("Reported", "reported"), ("Issue Name", "issue_name"), ("Description", "description"), ("Impact", "impact"),
        ("Remediation and Further Information", "remediation"), ("CVSS3 Vector", "cvss3_vector"),
        ("OWASP Category", "owasp_category"), ("Affected Hosts", "affected_hosts"),
    ],
    "compliance": [
        ("REF", "ref"), ("Title", "title"), ("Affected Product", "affected_product"), ("Severity", "severity"),
        ("Category", "category"), ("Description", "description"), ("Impact", "impact"),
        ("Recommendation", "recommendation"), ("UI Navigation Check", "ui_check"), ("CMD?", "cmd_flag"),
        ("Command", "command"),
    ],
    "comparison": [
        ("Number", "number"), ("Title", "title"), ("AWS Service", "service"),
        ("No. of Assets affected in Initial VA", "before"), ("No. of Assets Affected in Q2 2020", "after"),
        ("Risk Level", "risk_level"), ("Area", "area"), ("Details of Finding", "finding"),
        ("Description of Risk", "risk"), ("Remediation", "remediation"),
    ],
    "network": [
        ("Title", "title"), ("Title2", "title2"), ("Test ID", "test_ids"), ("HostPort", "hosts"),
        ("CVSS Base Score", "score"), ("Description", "description"), ("Solution", "solution"),
        ("Test Output", "output"),
    ],
}

TICKET_SCHEMA = T.StructType(
    [
        T.StructField("key", T.StringType()),
        T.StructField("project", T.StringType()),
        T.StructField("summary", T.StringType()),
        T.StructField("status", T.StringType()),
        T.StructField("created", T.TimestampType()),
    ]
)


def read_report_input(spark: SparkSession, paths: Sequence[str] | str, layout: str) -> DataFrame:
    """Read analyst-edited CSV files of one layout as strings, with the file and line of each record.

    Columns are found by header in each file; a missing one is an error and others are ignored.  Cells may
    span lines.
    """
    if layout not in LAYOUTS:
        raise ValueError(f"unknown report layout {layout!r}; known: {sorted(LAYOUTS)}")
    return read_all_headed(spark, paths, LAYOUTS[layout]).withColumnRenamed("file", "report_file")


def read_cloud_checks(spark: SparkSession, paths: Sequence[str] | str) -> DataFrame:
    """The fifteen cloud-check columns of a cloud-posture CSV export."""
    return read_report_input(spark, paths, "cloud_checks").drop("report_file", "line_no")


def read_tickets(spark: SparkSession, path: str, fmt: str = "json") -> DataFrame:
    """A tracker snapshot (JSON lines, CSV with header, or Parquet) with the declared ticket schema."""
    reader = spark.read.schema(TICKET_SCHEMA)
    if fmt == "json":
        df = reader.json(path)
    elif fmt == "csv":
        df = reader.option("header", True).option("multiLine", True).option("escape", '"').csv(path)
    elif fmt == "parquet":
        df = spark.read.parquet(path).select(
            *[F.col(f.name).cast(f.dataType).alias(f.name) for f in TICKET_SCHEMA.fields]
        )
    else:
        raise ValueError(f"unsupported ticket snapshot format {fmt!r}")
    return df
