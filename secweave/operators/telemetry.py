"""CPU-counter captures: cumulative ``/proc/stat``-style counters to per-interval utilisation.

A capture is a text file landed as one row per line.  Lines 1-4 are the header
(interval, duration, start time twice); every later line carries two samples, the
all-CPU label and ``cpu0``, each with ten cumulative counters.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from secweave.operators.collect import previous_row

# The ten cumulative counters of one sample, in line order.
COUNTERS = ["user", "nice", "system", "idle", "iowait", "irq", "softirq", "steal", "guest", "guest_nice"]
HEADER_LINES = 4
# Lines per slice when samples are differenced against their predecessor.
SLICE_LINES = 4096
START_LINE = 3

# Label + ten integers, twice, separated by single spaces.
SAMPLE_PATTERN = r"^[^ ]+( -?[0-9]+){10} [^ ]+( -?[0-9]+){10}$"
START_PATTERN = r"^(\d{4})\.(\d{2})\.(\d{2})-(\d{2})\.(\d{2})\.(\d{2})$"


def is_sample(line: str) -> Column:
    """Whether a line holds two labels with ten counters each, all of which fit 64 bits."""
    tokens = F.split(line, " ")
    counters = F.concat(F.slice(tokens, 2, 10), F.slice(tokens, 13, 10))
    return F.col(line).rlike(SAMPLE_PATTERN) & F.forall(counters, lambda c: c.try_cast("bigint").isNotNull())


def _unique_lines(lines: DataFrame) -> DataFrame:
    """One line per (capture, line number); repeated copies collapse deterministically."""
    return lines.groupBy("capture_id", "line_no").agg(F.min("line").alias("line"))


def capture_starts(lines: DataFrame) -> DataFrame:
    """Start time per capture from header line 3, read as UTC; null when it does not parse."""
    head = lines.where(F.col("line_no") == START_LINE)
    part = [F.regexp_extract("line", START_PATTERN, i) for i in range(1, 7)]
    ts = F.when(
        F.col("line").rlike(START_PATTERN),
        F.try_make_timestamp(
            part[0].cast("int"), part[1].cast("int"), part[2].cast("int"),
            part[3].cast("int"), part[4].cast("int"), part[5].cast("decimal(16,6)"), F.lit("UTC"),
        ),
    )
    return head.groupBy("capture_id").agg(F.min(ts).alias("started_at"))


def read_cpu_samples(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Typed samples (two per valid line) and the rejected body lines with their reason."""
    u = _unique_lines(lines)
    body = u.where(F.col("line_no") > HEADER_LINES)
    tokens = F.split("line", " ")
    valid = is_sample("line")

    def sample(offset: int):
        return F.struct(
            F.get(tokens, offset).alias("label"),
            *[F.get(tokens, offset + 1 + i).try_cast("long").alias(c) for i, c in enumerate(COUNTERS)],
        )

    samples = (
        body.where(valid)
        .select("capture_id", "line_no", F.explode(F.array(sample(0), sample(11))).alias("_s"))
        .select("capture_id", "line_no", "_s.*")
        .join(capture_starts(u), "capture_id", "left")
        .select("capture_id", "line_no", "label", "started_at", *COUNTERS)
    )
    rejects = body.where(~valid).select(
        "capture_id", "line_no", "line", F.lit("not a 22-token sample line").alias("reason")
    )
    return samples, rejects


def counter_deltas(samples: DataFrame, slice_lines: int = SLICE_LINES) -> DataFrame:
    """Each counter minus its previous sample in the same capture and label; null on the first sample.

    The previous sample is found per slice of ``slice_lines`` lines, so a long capture
    is differenced by many tasks.
    """
    prev = previous_row(samples, ["capture_id", "label"], "line_no", COUNTERS, slice_lines)
    return prev.select(
        "capture_id", "label", "line_no", *[(F.col(c) - F.col(f"_prev.{c}")).alias(f"d_{c}") for c in COUNTERS]
    )


def cpu_utilization(deltas: DataFrame, iowait_as_used: bool = True) -> DataFrame:
    """Idle and used ticks per interval and their percentages of the total; null on an empty interval.

    By default I/O wait counts both as idle and as used, as the captures were always
    reported; ``iowait_as_used=False`` counts it once, as idle.
    """
    d = deltas.where(F.col("d_user").isNotNull())
    idle = F.col("d_idle") + F.col("d_iowait")
    used_cols = [c for c in COUNTERS if c != "idle" and (iowait_as_used or c != "iowait")]
    used = sum((F.col(f"d_{c}") for c in used_cols[1:]), F.col(f"d_{used_cols[0]}"))
    total = F.col("idle") + F.col("used")
    def pct(part: str):
        return F.when(total != 0, F.lit(100.0) * F.col(part) / total)

    return d.select("capture_id", "label", "line_no", idle.alias("idle"), used.alias("used")).select(
        "*", pct("idle").alias("idle_pct"), pct("used").alias("used_pct")
    )


def cpu_interval_summary(utilization: DataFrame) -> DataFrame:
    """Per capture and label: intervals, empty intervals and mean, min and max used percentage."""
    return utilization.groupBy("capture_id", "label").agg(
        F.count(F.lit(1)).alias("intervals"),
        F.count_if(F.col("used_pct").isNull()).alias("zero_intervals"),
        F.avg("used_pct").alias("mean_used_pct"),
        F.min("used_pct").alias("min_used_pct"),
        F.max("used_pct").alias("max_used_pct"),
    )
