"""Operators on small hand-built tables with hand-computed answers."""

import datetime as dt
import random

from secweave.operators import  scans, telemetry
from secweave.sources.html_pages import CellTexts, cell_pairs

SCAN = ("scan_file string, line_no long, plugin_id long, plugin_name string, family string, severity string, "
        "cvss3_base_score double, cve string, ip_address string, port int, protocol string, plugin_text string, "
        "description string, solution string, see_also string")


def scan_rows(spark, rows):
    return spark.createDataFrame(rows, SCAN)


def row(f, n, name, ip, port, proto="tcp", cve=None, score=None, text="t", plugin=1, family="F", desc="d"):
    return (f, n, plugin, name, family, "High", score, cve, ip, port, proto, text, desc, "s", "")


def test_affected_modules_lists_every_port_of_every_host(spark):
    rows = [row("a", 1, "X", "h1", 80), row("a", 2, "X", "h1", 443), row("a", 3, "X", " h2", 80),
            row("a", 4, "X", "h2\t", 443, "TCP"), row("a", 5, "X", "h2", 80)]
    got = scans.affected_modules(scan_rows(spark, rows)).collect()
    assert [(r.modules, r.hosts) for r in got] == [("h1 (tcp/80, tcp/443)\nh2 (tcp/80, tcp/443)", 2)]


def test_plugin_report_keeps_repeats_in_evidence_and_ranks(spark):
    rows = [row("a", 3, "X", "h2", 80, score=5.0, text="e3"), row("a", 1, "X", "h1", 80, score=7.5, text="e1"),
            row("a", 2, "X", "h1", 80, text=None), row("a", 4, "Y", "h1", 22, score=None, text="y"),
            row("b", 1, "X", "h9", 80, score=1.0)]
    got = {(r.scan_file, r.plugin_name): r for r in scans.consolidate_by_title(scan_rows(spark, rows)).collect()}
    x = got[("a", "X")]
    assert x.ips == "h1, h2" and x.endpoints == "h1:80 (tcp), h2:80 (tcp)" and x.host_count == 2
    assert x.evidence == "h1:80 (tcp)\ne1\n\nh1:80 (tcp)\n\n\nh2:80 (tcp)\ne3"
    assert str(x.score) == "7.5" and x.severity == "High" and x.rank == 1
    assert str(got[("a", "Y")].score) == "0.0" and got[("a", "Y")].severity == "Information" and got[("a", "Y")].rank == 2
    assert got[("b", "X")].rank == 1 and got[("b", "X")].severity == "Low"


def test_dedup_and_merge_across_recurring_scans(spark):
    rows = [row("s2", 1, "X", "h1", 80, cve="C1"), row("s1", 5, "X", "h1 ", 80, "UDP", cve="C1"),
            row("s1", 6, "X", "h1", 80, cve=None), row("s1", 7, "X", "h2", 443, cve="C2"),
            row("s2", 2, "X", "h2", 22, cve="C1")]
    df = scan_rows(spark, rows)
    kept = {(r.ip_address, r.port, r.cve): (r.scan_file, r.line_no, r.protocol) for r in scans.dedup_findings(df).collect()}
    assert kept == {("h1", 80, "C1"): ("s1", 5, "udp"), ("h1", 80, None): ("s1", 6, "tcp"),
                    ("h2", 443, "C2"): ("s1", 7, "tcp"), ("h2", 22, "C1"): ("s2", 2, "tcp")}
    merged = scans.recurring_scan_report(df).collect()[0]
    assert merged.hosts == "h1, h2" and merged.cves == "C1, C2" and merged.first_file == "s1" and merged.row_count == 4
    assert merged.affected_modules == "h1 (udp/80, tcp/80)\nh2 (tcp/443, tcp/22)"
    # Dedup is idempotent: deduplicating the kept rows again changes nothing.
    again = scans.dedup_findings(scans.dedup_findings(df).join(df.select("scan_file", "line_no", "plugin_id", "family",
                                                                         "severity", "cvss3_base_score", "plugin_text",
                                                                         "description", "solution", "see_also"),
                                                               ["scan_file", "line_no"]))
    assert sorted(map(tuple, again.collect()), key=repr) == sorted(map(tuple, scans.dedup_findings(df).collect()), key=repr)


def test_results_survive_repartitioning(spark, data_dir):
    df = spark.read.parquet(f"{data_dir}/sf0.001/scan_rows.parquet")
    a = sorted(map(tuple, scans.recurring_scan_report(df).collect()))
    b = sorted(map(tuple, scans.recurring_scan_report(df.repartition(7, "ip_address")).collect()))
    assert a == b


def test_cpu_counters_may_use_all_64_bits(spark):
    line = lambda counter: " ".join(["cpu", *[counter] * 10, "cpu0", *[counter] * 10])
    rows = [(1, 5, line("9223372036854775807")), (1, 6, line("9223372036854775808"))]
    samples, rejects = telemetry.read_cpu_samples(spark.createDataFrame(rows, "capture_id long, line_no long, line string"))
    assert {(r.line_no, r.user) for r in samples.collect()} == {(5, 2**63 - 1)}
    assert [r.line_no for r in rejects.collect()] == [6]


def test_line_breaks_inside_cells_keep_cells_apart():
    html = '<tr><td id="l1">a<br>b</td><td id="r1">c<img src="x"/></td></tr><tr><td id="l2">d</td><td id="r2">e</td></tr>'
    assert cell_pairs(html, ("td", "l"), ("td", "r")) == [("ab", "c"), ("d", "e")]


def test_cpu_utilization_counts_iowait_twice_by_default(spark):
    head = ["interval=1", "duration=2", "2026.03.07-16.28.52", "2026.03.07-16.28.52"]
    c1 = [100, 0, 0, 1000, 50, 0, 0, 0, 0, 0]
    c2 = [110, 0, 0, 1080, 60, 0, 0, 0, 0, 0]
    c3 = [110, 0, 0, 1080, 60, 0, 0, 0, 0, 0]

    def line(c):
        return " ".join(["cpu", *map(str, c), "cpu0", *map(str, c)])

    lines = head + [line(c1), line(c2), "cpu 1 2", line(c3)]
    df = spark.createDataFrame([(1, "h", i + 1, t) for i, t in enumerate(lines)], "capture_id long, host string, line_no long, line string")
    samples, rejects = telemetry.read_cpu_samples(df)
    assert rejects.count() == 1
    assert samples.first().started_at == dt.datetime(2026, 3, 7, 16, 28, 52)
    util = {(r.label, r.line_no): r for r in telemetry.cpu_utilization(telemetry.counter_deltas(samples)).collect()}
    r = util[("cpu", 6)]
    assert (r.idle, r.used) == (90, 20) and abs(r.idle_pct - 100 * 90 / 110) < 1e-9
    assert util[("cpu0", 8)].idle_pct is None and len(util) == 4


def test_chunked_join_matches_one_pass_join(spark):
    from secweave.operators.collect import chunked_join
    from pyspark.sql import functions as F

    # Keys with repeats, null texts, an all-null key and positions spread over many slices.
    data = [("k1", p, None if p % 7 == 0 else f"t{p % 5}") for p in range(60)] + [("k1", 3, "t3")]
    data += [("k2", p, None) for p in range(5)] + [("k3", 0, "only")]
    df = spark.createDataFrame(data, "k string, p long, t string")
    got = {r.k: r.j for r in chunked_join(df, ["k"], F.floor(F.col("p") / 4), F.col("p"), F.col("t"), "|", "j").collect()}
    want = {}
    for k in {d[0] for d in data}:
        texts = [t for _, p, t in sorted((d for d in data if d[0] == k), key=lambda d: (d[1], d[2] or "")) if t is not None]
        want[k] = "|".join(texts)
    assert got == want


def test_plugin_report_same_for_any_slice_width(spark, data_dir):
    df = spark.read.parquet(f"{data_dir}/sf0.001/scan_rows.parquet")
    cols = ["scan_file", "plugin_name", "family", "description", "solution", "see_also", "evidence", "ips", "rank"]
    wide = scans.consolidate_by_title(df).select(*cols)
    narrow = scans.consolidate_by_title(df, chunk_lines=3).select(*cols)
    assert wide.exceptAll(narrow).count() == 0 and narrow.exceptAll(wide).count() == 0


def test_previous_row_matches_plain_lag_across_empty_slices(spark):
    from secweave.operators.collect import previous_row

    # Positions with gaps wider than a slice, so some slices are empty, and a null key.
    data = [("a", p, p * 10) for p in [1, 2, 3, 9, 10, 30, 31, 32, 33, 34, 80]]
    data += [("b", p, -p) for p in [5, 6]] + [(None, 4, 1), (None, 40, 2)]
    df = spark.createDataFrame(data, "k string, p long, v long")
    got = {(r.k, r.p): (r._prev.v if r._prev else None) for r in previous_row(df, ["k"], "p", ["v"], 3).collect()}
    want = {}
    for k in {d[0] for d in data}:
        series = sorted((d for d in data if d[0] == k), key=lambda d: d[1])
        for i, (_, p, _) in enumerate(series):
            want[(k, p)] = series[i - 1][2] if i else None
    assert got == want


def test_position_within_numbers_each_key_from_one(spark):
    from pyspark.sql import Window
    from pyspark.sql import functions as F
    from secweave.operators.collect import position_within

    data = [("hot", i % 17, i) for i in range(300)] + [("cold", 1, i) for i in range(5)] + [(None, 2, 0)]
    df = spark.createDataFrame(data, "k string, s long, n long").repartition(7)
    order = [F.desc("s"), F.asc("n")]
    got = {(r.k, r.n): r.pos for r in position_within(df, ["k"], order).collect()}
    w = Window.partitionBy("k").orderBy(*order)
    want = {(r.k, r.n): r.pos for r in df.select("k", "n", F.row_number().over(w).alias("pos")).collect()}
    assert got == want


def test_priority_trend_differences_per_project(spark):
    from secweave.operators.code_scan import priority_trend

    counts = spark.createDataFrame(
        [(1, 5, 1, 0, 2), (2, 3, 1, 4, 2), (3, 7, 0, 0, 0), (4, 1, 1, 1, 1), (5, 0, 0, 0, 9)],
        "archive_id long, critical long, high long, medium long, low long",
    )
    t0 = dt.datetime(2026, 1, 5)
    # Archive 5 shares its upload time with archive 2; the archive id breaks the tie.
    archives = spark.createDataFrame(
        [(1, "p", t0), (2, "p", t0 + dt.timedelta(days=3)), (3, "q", t0), (4, "p", t0 + dt.timedelta(days=9)),
         (5, "p", t0 + dt.timedelta(days=3))],
        "archive_id long, project string, uploaded_at timestamp",
    )
    got = {r.archive_id: (r.upload_no, r.change_critical, r.change_low) for r in priority_trend(counts, archives).collect()}
    assert got == {1: (1, None, None), 2: (2, -2, 0), 5: (3, -3, 7), 4: (4, 1, -8), 3: (1, None, None)}


def test_merged_names_sort_only_to_drop_repeats(spark):
    """The first place of each value is found by hashing, so no task sorts every value of every row."""
    rows = [row("f", k, "p", f"h{k % 2}", 9 - k) for k in range(3)]
    merged = scans.merge_by_name(scans.dedup_rows_with_family(scan_rows(spark, rows)))
    assert [(r.ip_address, r.port, r.protocol, r.cve) for r in merged.collect()] == [("h0, h1", "7, 9, 8", "tcp", "")]
    assert merged._jdf.queryExecution().sparkPlan().toString().count("SortAggregate") == 2


def test_plain_pages_read_as_the_parser_reads_them(monkeypatch):
    """Random tags, values and texts; pages of plain tags must not need the parser."""
    rng = random.Random(5)
    odd = ["<!-- <td> -->", "<script>a<td id='l'></script>", "<td id=l3>", "<br/>", "<", "<td id='l4'>", "<title><td></title>", '<td id="l&amp;">', "< td>", "</td >"]
    plain = ['<td id="l1">', '<TD class=" id=" ID="r2">', '<td id="r" id="l">', "</td>", "</TD>", "<p>", "</p>", "<br>", "<tr>", "</tr>", " a &amp; b ", "x > y", "&lt", "&", "\n"]
    for k in range(3000):
        page = "".join(rng.choice(plain + odd * (k % 2)) for _ in range(rng.randint(1, 14)))
        got, parsed = (CellTexts([("td", "l"), ("td", "r")]) for _ in range(2))
        parsed.feed(page)
        parsed.close()
        with monkeypatch.context() as patch:
            if k % 2 == 0:
                patch.setattr(CellTexts, "feed", None)
            got.read(page)
        assert got.found == parsed.found, page
