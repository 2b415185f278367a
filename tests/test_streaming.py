"""Streams replayed in pieces, stopped and restarted, end where the batch plans end."""

import datetime as dt
import os

import pyarrow.parquet as pq

from secweave.operators import telemetry
from secweave.plans import streams
from secweave.streaming.cloud_state import COLLECTION_SCHEMA
from secweave.streaming.cpu_stream import start_cpu_stream
from secweave.streaming.scan_ingest import finding_updates, read_findings, start_scan_ingest


def _split(table, parts):
    n = table.num_rows
    bounds = [round(i * n / parts) for i in range(parts + 1)]
    return [table.slice(bounds[i], bounds[i + 1] - bounds[i]) for i in range(parts)]


def _drop(table, folder, name, mtime):
    path = os.path.join(folder, name)
    pq.write_table(table, path)
    os.utime(path, (mtime, mtime))


def test_scan_ingest_restart_equals_batch(spark, data_dir, tmp_path):
    src = tmp_path / "incoming"
    src.mkdir()
    rows = pq.read_table(os.path.join(data_dir, "sf0.001", "scan_rows.parquet"))
    pieces = _split(rows, 3)
    table, ckpt = str(tmp_path / "findings"), str(tmp_path / "ckpt")

    _drop(pieces[0], src, "rows-0.parquet", 1_000_000)
    start_scan_ingest(spark, str(src), table, ckpt).awaitTermination()
    first = read_findings(spark, table).count()
    assert first > 0

    for i in (1, 2):
        _drop(pieces[i], src, f"rows-{i}.parquet", 1_000_000 + i)
    start_scan_ingest(spark, str(src), table, ckpt, files_per_batch=1).awaitTermination()
    # A restart with nothing new must not change the table.
    start_scan_ingest(spark, str(src), table, ckpt).awaitTermination()

    got = read_findings(spark, table)
    want = finding_updates(spark.read.parquet(os.path.join(data_dir, "sf0.001", "scan_rows.parquet")))
    assert got.count() == want.count()
    assert got.exceptAll(want.select(*got.columns)).count() == 0


def test_cpu_stream_restart_equals_batch(spark, data_dir, tmp_path):
    src = tmp_path / "lines"
    src.mkdir()
    lines = pq.read_table(os.path.join(data_dir, "sf0.001", "cpu_lines.parquet")).sort_by([("capture_id", "ascending"),
                                                                                            ("line_no", "ascending")])
    df = lines.to_pandas()
    cut = df.groupby("capture_id")["line_no"].transform(lambda s: s <= s.median())
    import pyarrow as pa

    early = pa.Table.from_pandas(df[cut], preserve_index=False)
    late = pa.Table.from_pandas(df[~cut], preserve_index=False)
    table, ckpt = str(tmp_path / "util"), str(tmp_path / "ckpt")
    _drop(early, src, "lines-0.parquet", 1_000_000)
    start_cpu_stream(spark, str(src), table, ckpt).awaitTermination()
    _drop(late, src, "lines-1.parquet", 1_000_001)
    start_cpu_stream(spark, str(src), table, ckpt).awaitTermination()

    got = spark.read.parquet(table)
    samples, _ = telemetry.read_cpu_samples(spark.read.parquet(os.path.join(data_dir, "sf0.001", "cpu_lines.parquet")))
    want = telemetry.cpu_utilization(telemetry.counter_deltas(samples))
    assert got.count() == want.count()
    assert got.exceptAll(want.select(*got.columns)).count() == 0


def test_scan_ingest_replayed_batch_adds_an_attempt_without_changing_results(spark, data_dir, tmp_path):
    src = tmp_path / "incoming"
    src.mkdir()
    rows = pq.read_table(os.path.join(data_dir, "sf0.001", "scan_rows.parquet"))
    _drop(rows, src, "rows-0.parquet", 1_000_000)
    table, ckpt = str(tmp_path / "findings"), str(tmp_path / "ckpt")
    start_scan_ingest(spark, str(src), table, ckpt).awaitTermination()
    before = read_findings(spark, table)
    before_rows = sorted(map(tuple, before.collect()), key=repr)

    # Simulate a crash after the batch was written but before it was committed: the
    # restart replays the batch, which lands in a second attempt folder.
    commits = sorted(os.listdir(os.path.join(ckpt, "commits")), key=lambda n: (len(n), n))
    last = [c for c in commits if c.isdigit()][-1]
    for name in (last, f".{last}.crc"):
        if os.path.exists(os.path.join(ckpt, "commits", name)):
            os.remove(os.path.join(ckpt, "commits", name))
    start_scan_ingest(spark, str(src), table, ckpt).awaitTermination()

    attempts = os.listdir(os.path.join(table, f"batch_id={last}"))
    assert len([a for a in attempts if a.startswith("attempt=")]) == 2
    after_rows = sorted(map(tuple, read_findings(spark, table).collect()), key=repr)
    assert after_rows == before_rows


def _landed_in_parts(spark, tmp_path, name, rows, schema):
    """A made-up table as a folder of several files."""
    spark.createDataFrame(rows, schema).repartition(2).write.parquet(str(tmp_path / f"{name}.parquet"))
    return str(tmp_path)


def test_cpu_stream_reads_a_table_of_several_files(spark, tmp_path):
    lines = [f"cpu {10 * i} 0 0 {30 * i} 0 0 0 0 0 0 cpu0 {i} 0 0 {i} 0 0 0 0 0 0" for i in range(3)]
    rows = [(1, "h", 5 + i, line) for i, line in enumerate(lines)]
    base = _landed_in_parts(spark, tmp_path, "cpu_lines", rows, "capture_id long, host string, line_no long, line string")
    got = sorted((r.label, r.line_no, r.idle, r.used) for r in streams.cpu_utilization_stream(spark, base).collect())
    assert got == [("cpu", 6, 30, 10), ("cpu", 7, 30, 10), ("cpu0", 6, 1, 1), ("cpu0", 7, 1, 1)]


def test_cloud_posture_reads_a_table_of_several_files(spark, tmp_path):
    day = lambda n: dt.datetime(2024, 1, n)
    rows = [("a", day(n), "rule", "eu", resource, status) for n, resource, status in [(1, "x", "PASS"), (2, "x", "FAIL"), (3, "x", "FAIL"), (2, "y", "PASS")]]
    base = _landed_in_parts(spark, tmp_path, "cloud_collections", rows, COLLECTION_SCHEMA)
    got = sorted((r.resource, r.state, r.failing_since, r.present) for r in streams.live_cloud_posture(spark, base).collect())
    assert got == [("x", "FAIL", day(2), True), ("y", "PASS", None, False)]
