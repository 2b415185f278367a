"""Reading the landed input tables (one Parquet dataset per table under a base folder)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession


def table_path(base: str, name: str) -> str:
    return os.path.join(base, f"{name}.parquet")


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read one landed table; column pruning and filters reach the Parquet scan."""
    return spark.read.parquet(table_path(base, name))
