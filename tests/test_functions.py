"""Column expressions against hand-computed answers and exact arithmetic."""

import ipaddress
import itertools
import math
import random
import re
from decimal import ROUND_HALF_EVEN, Decimal
from fractions import Fraction

from pyspark.sql import functions as F

from secweave.functions import (
    asset_type,
    clean_text,
    cvss2_to_cvss3,
    cvss3_base_score,
    ipv4_to_long,
    normalize_service,
    prefix_title,
    ref_label,
    severity_band,
    strip_new_marker,
    strip_rationale_header,
    summarize_hosts,
)
from secweave.operators.code_scan import likelihood, priority


def one(spark, expr, value, schema="v string"):
    return spark.createDataFrame([(value,)], schema).select(expr.alias("r")).first()["r"]


def test_cvss2_conversion_examples(spark):
    rows = [("AV:L/AC:M/Au:S/C:C/I:C/A:P",), ("AV:N/AC:L/Au:N/C:C/I:C/A:C",), ("AV:N/AC:L/Au:N",), (None,)]
    got = spark.createDataFrame(rows, "v string").select(cvss2_to_cvss3("v").alias("r")).collect()
    assert [r.r for r in got] == [
        "CVSS:3.0/AV:L/AC:H/PR:L/UI:N/S:U/C:H/I:H/A:L",
        "CVSS:3.0/AV:N/AC:L/PR:N/UI:N/S:U/C:H/I:H/A:H",
        None,
        None,
    ]


def test_cvss3_score_examples(spark):
    cases = {
        "CVSS:3.0/AV:L/AC:H/PR:L/UI:N/S:U/C:H/I:H/A:L": Decimal("6.5"),
        "CVSS:3.0/AV:N/AC:L/PR:N/UI:N/S:U/C:H/I:H/A:H": Decimal("9.8"),
        "CVSS:3.0/AV:N/AC:L/PR:N/UI:N/S:U/C:L/I:L/A:L": Decimal("7.3"),
        "CVSS:3.0/AV:N/AC:L/PR:N/UI:R/S:C/C:L/I:L/A:N": Decimal("6.1"),
        "CVSS:3.1/AV:N/AC:L/PR:N/UI:N/S:U/C:N/I:N/A:N": Decimal("0.0"),
        "AV:N/AC:L/PR:N/UI:N/S:U/C:H/I:H/A:H": None,
        "n/a": None,
    }
    df = spark.createDataFrame([(k,) for k in cases], "v string").select("v", cvss3_base_score("v").alias("s"))
    assert {r.v: r.s for r in df.collect()} == cases


W = {
    "AV": {"N": Fraction("0.85"), "A": Fraction("0.62"), "L": Fraction("0.55"), "P": Fraction("0.2")},
    "AC": {"L": Fraction("0.77"), "H": Fraction("0.44")},
    "UI": {"N": Fraction("0.85"), "R": Fraction("0.62")},
    "CIA": {"H": Fraction("0.56"), "L": Fraction("0.22"), "N": Fraction(0)},
}


def exact_score(av, ac, pr, ui, s, c, i, a):
    changed = s == "C"
    prw = {"N": Fraction("0.85"), "L": Fraction("0.68") if changed else Fraction("0.62"),
           "H": Fraction("0.5") if changed else Fraction("0.27")}[pr]
    iss = 1 - (1 - W["CIA"][c]) * (1 - W["CIA"][i]) * (1 - W["CIA"][a])
    if changed:
        impact = Fraction("7.52") * (iss - Fraction("0.029")) - Fraction("3.25") * (iss - Fraction("0.02")) ** 15
    else:
        impact = Fraction("6.42") * iss
    if impact <= 0:
        return Decimal("0.0")
    expl = Fraction("8.22") * W["AV"][av] * W["AC"][ac] * prw * W["UI"][ui]
    raw = min((impact + expl) * (Fraction("1.08") if changed else 1), Fraction(10))
    return Decimal(math.ceil(raw * 10)) / 10


def test_cvss3_score_matches_exact_arithmetic_on_every_vector(spark):
    combos = list(itertools.product("NALP", "LH", "NLH", "NR", "UC", "HLN", "HLN", "HLN"))
    vectors = [f"CVSS:3.0/AV:{v[0]}/AC:{v[1]}/PR:{v[2]}/UI:{v[3]}/S:{v[4]}/C:{v[5]}/I:{v[6]}/A:{v[7]}" for v in combos]
    got = spark.createDataFrame([(v,) for v in vectors], "v string").select("v", cvss3_base_score("v").alias("s"))
    scores = {r.v: r.s for r in got.collect()}
    assert len(scores) == 2592
    wrong = [v for v, c in zip(vectors, combos) if scores[v] != exact_score(*c).quantize(Decimal("0.1"))]
    assert wrong == []


def test_severity_bands(spark):
    vals = [0.0, 0.1, 3.9, 4.0, 6.9, 7.0, 8.9, 9.0, 10.0, None]
    df = spark.createDataFrame([(v,) for v in vals], "v double").select(severity_band("v").alias("r"))
    assert [r.r for r in df.collect()] == ["Information", "Low", "Low", "Medium", "Medium", "High", "High",
                                          "Critical", "Critical", None]


def test_asset_type_examples(spark):
    vals = ["10.0.0.1", "192.0.2.1", "172.32.0.1", "100.64.0.1", "::1", "010.0.0.1", "192.0.0.9", "192.0.0.8", None]
    df = spark.createDataFrame([(v,) for v in vals], "v string").select(asset_type("v").alias("r"))
    assert [r.r for r in df.collect()] == ["INT", "INT", "EXT", "EXT", "UNKNOWN", "UNKNOWN", "EXT", "INT", "UNKNOWN"]


def test_asset_type_agrees_with_ipaddress(spark):
    rnd = random.Random(7)
    special = ["0.0.0.0", "127.255.255.255", "169.254.1.1", "172.31.255.255", "198.19.0.1", "198.51.100.7",
               "203.0.113.9", "240.0.0.1", "255.255.255.255", "224.0.0.1", "100.127.0.1"]
    addrs = special + [".".join(str(rnd.randrange(256)) for _ in range(4)) for _ in range(3000)]
    df = spark.createDataFrame([(a,) for a in addrs], "v string").select("v", asset_type("v").alias("r"))
    for r in df.collect():
        want = "INT" if ipaddress.ip_address(r.v).is_private else "EXT"
        assert r.r == want, r.v


def test_ipv4_order_and_service_and_titles(spark):
    df = spark.createDataFrame([("10.0.0.10",), ("10.0.0.9",)], "v string").orderBy(ipv4_to_long("v"))
    assert [r.v for r in df.collect()] == ["10.0.0.9", "10.0.0.10"]
    rows = [("SSH", "Weak MAC"), ("SSH", "Weak SSH MAC"), ("", "X"), (None, "Y"), ("'", "Z")]
    got = spark.createDataFrame(rows, "s string, t string").select(prefix_title("s", "t").alias("r")).collect()
    assert [r.r for r in got] == ["SSH - Weak MAC", "Weak SSH MAC", "X", "Y", "Z"]
    assert one(spark, normalize_service(F.col("v")), "HTTPS") == "HTTP(S)"
    assert one(spark, normalize_service(F.col("v")), "https") == "https"
    assert one(spark, ref_label(F.col("v")), 100, "v int") == "REF-100"
    assert one(spark, ref_label(F.col("v")), 7, "v int") == "REF-07"


def test_text_helpers(spark):
    assert one(spark, strip_new_marker(F.col("v")), "[New] [New] Rule") == "Rule"
    assert one(spark, strip_new_marker(F.col("v")), "Plain") == "Plain"
    assert one(spark, strip_rationale_header(F.col("v")), "<b>Description:</b><br><br>Why") == "Why"


def test_likelihood_and_priority(spark):
    rows = [(Decimal(1), Decimal(5), Decimal(3), Decimal(4)), (Decimal("3.5"), Decimal(5), Decimal("3.5"), Decimal(4)),
            (Decimal(5), Decimal(5), Decimal(5), Decimal(1)), (Decimal(1), Decimal(1), None, Decimal(4)),
            (Decimal(5), Decimal(5), Decimal(5), None)]
    df = spark.createDataFrame(rows, "a decimal(9,6), c decimal(9,6), p decimal(9,6), i decimal(9,6)")
    like = likelihood(F.col("a"), F.col("c"), F.col("p"))
    got = df.select(like.alias("l"), priority(F.col("i"), like).alias("p")).collect()
    assert [(r.l, r.p) for r in got] == [
        (Decimal("0.6"), "High"), (Decimal("2.4"), "High"), (Decimal("5.0"), "Medium"), (None, None), (Decimal("5.0"), None)
    ]
    assert Decimal("2.45").quantize(Decimal("0.1"), ROUND_HALF_EVEN) == Decimal("2.4")


def _clean_text_reference(parts):
    if parts is None:
        return None
    tidy = [re.sub(r"[ \r\n]+", " ", p).strip() for p in parts]
    text = "\n".join(p for p in tidy if p)
    text = text.replace("\t", "").replace("[", "").replace("]", "")
    text = re.sub(r"\n+", "\n", text).strip()
    return text or None


def test_clean_text_matches_plain_python(spark):
    rng = random.Random(7)
    alphabet = ["a", "B", " ", "\n", "\r", "\t", "[", "]", " ", " ", "\x1f", "　", "é", "x y"]
    cases = [None, [], [""], ["  "], ["[]"], ["\t\n a \r\n b \t"], ["x", "", "  y  "]]
    for _ in range(300):
        cases.append(["".join(rng.choice(alphabet) for _ in range(rng.randint(0, 8))) for _ in range(rng.randint(0, 4))])
    df = spark.createDataFrame([(i, c) for i, c in enumerate(cases)], "i int, parts array<string>")
    got = {r.i: r.t for r in df.select("i", clean_text("parts").alias("t")).collect()}
    assert got == {i: _clean_text_reference(c) for i, c in enumerate(cases)}


def test_summarize_hosts(spark):
    df = spark.createDataFrame([("a, b", 2), ("many", 17), ("edge", 16)], "h string, n int")
    got = [r.s for r in df.select(summarize_hosts("h", "n").alias("s")).collect()]
    assert got == ["a, b", "Multiple Affected Hosts (Refer to output page)", "edge"]
