"""Session helpers shared by jobs and tests."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def checkpoint_dir(spark: SparkSession) -> str:
    """Return the folder for intermediate tables, which all executors must share.

    ``spark.checkpoint.dir`` comes first, then a folder set on the Spark context.  A local session without
    either gets a fresh private folder; on a cluster that would lose data, so it is an error there.
    """
    context = spark.sparkContext
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        context.setCheckpointDir(configured)
        return configured
    current = context.getCheckpointDir()
    if current:
        return current
    if not context.master.startswith("local"):
        raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
    local = tempfile.mkdtemp(prefix="secweave-ckpt-")
    spark.conf.set("spark.checkpoint.dir", local)
    context.setCheckpointDir(local)
    return local


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh folder below the checkpoint folder for a job's intermediate tables."""
    base = checkpoint_dir(spark)
    return f"{base.rstrip('/')}/{name}-{uuid.uuid4().hex}"


def local_session(app: str = "secweave", cores: int = 8, partitions: int = 8) -> SparkSession:
    """A local session with the settings the library assumes (UTC, AQE, no UI)."""
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.driver.memory", "8g")
        .getOrCreate()
    )


def materialize(df):
    """Write a DataFrame to the checkpoint folder and continue from the written copy.

    Used after the Python parse of documents, so that several outputs share one parse
    and a lost executor re-reads the written table instead of re-parsing.
    """
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)
