"""CPU utilisation computed from capture lines read as a stream.

Lines are parsed with the same column expressions as the batch reader; the
per-series previous sample is kept as state by ``applyInPandasWithState`` (one
state row per capture and CPU label), so intervals that span micro-batches are
computed exactly once and a restart from the checkpoint continues the series.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from secweave.operators.telemetry import COUNTERS, HEADER_LINES, is_sample

CPU_LINE_SCHEMA = T.StructType(
    [
        T.StructField("capture_id", T.LongType()),
        T.StructField("host", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("line", T.StringType()),
    ]
)

OUTPUT_SCHEMA = T.StructType(
    [
        T.StructField("capture_id", T.LongType()),
        T.StructField("label", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("idle", T.LongType()),
        T.StructField("used", T.LongType()),
        T.StructField("idle_pct", T.DoubleType()),
        T.StructField("used_pct", T.DoubleType()),
    ]
)

STATE_SCHEMA = T.StructType(
    [T.StructField("line_no", T.LongType())] + [T.StructField(c, T.LongType()) for c in COUNTERS]
)


def stream_samples(lines: DataFrame) -> DataFrame:
    """Two typed samples per valid body line (no header, no ordering needed)."""
    tokens = F.split("line", " ")

    def sample(offset: int):
        return F.struct(
            F.get(tokens, offset).alias("label"),
            *[F.get(tokens, offset + 1 + i).cast("long").alias(c) for i, c in enumerate(COUNTERS)],
        )

    return (
        lines.where((F.col("line_no") > HEADER_LINES) & is_sample("line"))
        .select("capture_id", "line_no", F.explode(F.array(sample(0), sample(11))).alias("_s"))
        .select("capture_id", "line_no", "_s.*")
    )


def _intervals(key, frames: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    capture_id, label = key
    pdf = pd.concat(list(frames), ignore_index=True).sort_values("line_no").drop_duplicates("line_no", keep="last")
    prev = None
    if state.exists:
        prev = dict(zip(["line_no", *COUNTERS], state.get))
        pdf = pdf[pdf["line_no"] > prev["line_no"]]
    if pdf.empty:
        return
    values = pdf[COUNTERS].astype("int64")
    if prev is not None:
        first = pd.DataFrame([[prev[c] for c in COUNTERS]], columns=COUNTERS)
        values = pd.concat([first, values], ignore_index=True)
        lines = pdf["line_no"].to_numpy()
        deltas = values.diff().iloc[1:].reset_index(drop=True)
    else:
        lines = pdf["line_no"].to_numpy()[1:]
        deltas = values.diff().iloc[1:].reset_index(drop=True)
    last = pdf.iloc[-1]
    state.update(tuple([int(last["line_no"])] + [int(last[c]) for c in COUNTERS]))
    if deltas.empty:
        return
    deltas = deltas.astype("int64")
    idle = deltas["idle"] + deltas["iowait"]
    used = deltas[[c for c in COUNTERS if c != "idle"]].sum(axis=1)
    total = idle + used
    safe = total.where(total != 0)
    yield pd.DataFrame(
        {
            "capture_id": capture_id,
            "label": label,
            "line_no": lines.astype("int64"),
            "idle": idle.astype("int64"),
            "used": used.astype("int64"),
            "idle_pct": 100.0 * idle / safe,
            "used_pct": 100.0 * used / safe,
        }
    )


def utilization_stream(samples: DataFrame) -> DataFrame:
    """Per-interval utilisation with the last sample of every series kept as state."""
    return samples.groupBy("capture_id", "label").applyInPandasWithState(
        _intervals, OUTPUT_SCHEMA, STATE_SCHEMA, "append", GroupStateTimeout.NoTimeout
    )


def start_cpu_stream(
    spark: SparkSession,
    source_dir: str,
    table: str,
    checkpoint: str,
    file_glob: str = "*.parquet",
    files_per_batch: int | None = None,
):
    """Start (or resume) the utilisation stream, appending results to a Parquet table."""
    reader = spark.readStream.schema(CPU_LINE_SCHEMA).option("pathGlobFilter", file_glob)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    lines = reader.parquet(source_dir)
    return (
        utilization_stream(stream_samples(lines))
        .writeStream.outputMode("append")
        .format("parquet")
        .option("path", table)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
