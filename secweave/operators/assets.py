"""Registers of assets and their services from everything that names one."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from secweave.functions import asset_type, normalize_service, strip_ws
from secweave.operators.scans import with_host


def asset_register(rows: DataFrame, exports: DataFrame, nodes: DataFrame, tests: DataFrame, definitions: DataFrame, hosts: DataFrame) -> DataFrame:
    """Per address: inventory names, findings of either scanner, worst score and last scan.

    ``rows`` are CSV scan rows; ``exports``, ``nodes``, ``tests`` and scored ``definitions`` come from XML exports;
    ``hosts`` are resolved inventory names.  Every source is first reduced to one row per address and name of what
    it says about it, so one aggregation over all of them counts without a join, whatever an address has most of.
    """

    def said(table: DataFrame, kind: str, name: str | None, score: Column | None = None, seen: Column | None = None) -> DataFrame:
        text = F.col(name) if name else F.lit(None).cast("string")
        return table.groupBy("address", text.alias("name")).agg(
            F.max(F.lit(None) if score is None else score).cast("double").alias("score"),
            F.max(F.lit(None) if seen is None else seen).cast("timestamp").alias("seen"),
        ).withColumn("kind", F.lit(kind))

    address = strip_ws("address").alias("address")
    worst = definitions.groupBy("export_id", "test_id").agg(F.max("score").alias("score"))
    tested = tests.select("export_id", address, "test_id").distinct().join(worst, ["export_id", "test_id"], "left")
    scanned = nodes.select("export_id", address).join(exports.select("export_id", "exported_at"), "export_id")
    parts = [
        said(with_host(rows).withColumnRenamed("ip_address", "address"), "csv", "plugin_name", F.col("cvss3_base_score"), F.col("host_end")),
        said(tested, "xml", "test_id", F.col("score")),
        said(scanned, "node", None, seen=F.col("exported_at")),
        said(hosts.select(address, "hostname"), "host", "hostname"),
    ]
    everything = parts[0].unionByName(parts[1]).unionByName(parts[2]).unionByName(parts[3]).where("address <> ''")
    names = F.array_sort(F.collect_list(F.when(F.col("kind") == "host", F.col("name"))))
    count = lambda kind: F.count(F.when(F.col("kind") == kind, F.col("name")))
    return everything.groupBy("address").agg(
        F.array_join(names, ", ").alias("hostnames"), count("csv").alias("csv_findings"), count("xml").alias("xml_findings"),
        F.max("score").alias("worst"), F.max("seen").alias("last_scanned"),
    )


def service_inventory(rows: DataFrame, exports: DataFrame, endpoints: DataFrame, tests: DataFrame, definitions: DataFrame) -> DataFrame:
    """Per address, port and protocol that either scanner saw: service names, findings, worst score and sightings.

    ``rows`` are CSV scan rows; ``exports``, ``endpoints``, service ``tests`` and scored ``definitions`` come from
    XML exports.  Protocols compare in lower case, a missing one is empty text.  Rows without an address or with a
    port outside 1 to 65535 name no service.  As in the register, each source is reduced to one row per service and
    name first.
    """
    key = ["address", "port", "protocol"]

    def said(table: DataFrame, kind: str, address: str, name: Column, score: Column, seen: Column) -> DataFrame:
        place = [strip_ws(address).alias("address"), F.col("port").cast("int").alias("port"), F.coalesce(F.lower("protocol"), F.lit("")).alias("protocol")]
        return table.where(F.col("port").between(1, 65535)).groupBy(*place, name.alias("name")).agg(
            F.max(score).cast("double").alias("score"), F.min(seen).cast("timestamp").alias("first"), F.max(seen).cast("timestamp").alias("last")
        ).withColumn("kind", F.lit(kind))

    nothing = F.lit(None)
    worst = definitions.groupBy("export_id", "test_id").agg(F.max("score").alias("score"))
    tested = tests.select("export_id", *key, "test_id").distinct().join(worst, ["export_id", "test_id"], "left")
    scanned = endpoints.join(exports.select("export_id", "exported_at"), "export_id")
    everything = (
        said(rows, "csv", "ip_address", F.col("plugin_name"), F.col("cvss3_base_score"), F.col("host_end"))
        .unionByName(said(scanned, "service", "address", normalize_service("service"), nothing, F.col("exported_at")))
        .unionByName(said(tested, "test", "address", F.col("test_id"), F.col("score"), nothing))
        .where(F.col("address").isNotNull())
    )
    of = lambda kind: F.when(F.col("kind") == kind, F.col("name"))
    in_csv, in_xml = F.bool_or(F.col("kind") == "csv"), F.bool_or(F.col("kind") != "csv")
    return everything.groupBy(*key).agg(
        F.array_join(F.array_sort(F.collect_set(F.when(F.col("name") != "", of("service")))), ", ").alias("services"),
        F.when(in_csv & in_xml, "both").when(in_csv, "csv").otherwise("xml").alias("seen_by"),
        F.count(of("csv")).alias("csv_findings"), F.count(of("test")).alias("xml_findings"),
        F.max("score").alias("worst"), F.min("first").alias("first_seen"), F.max("last").alias("last_seen"),
    ).select(*key, asset_type("address").alias("asset_type"), "services", "seen_by", "csv_findings", "xml_findings", "worst", "first_seen", "last_seen")
