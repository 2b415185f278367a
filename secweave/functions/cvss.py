"""CVSS vectors and scores as column expressions.

The v3.0 base score is computed from the published specification with Spark
doubles; ``ceil(10 x) / 10`` is the specification's "round up to one decimal".
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# CVSS v3.0 metric weights, from the published specification.
AV_WEIGHTS = {"N": 0.85, "A": 0.62, "L": 0.55, "P": 0.2}
AC_WEIGHTS = {"L": 0.77, "H": 0.44}
PR_WEIGHTS_UNCHANGED = {"N": 0.85, "L": 0.62, "H": 0.27}
PR_WEIGHTS_CHANGED = {"N": 0.85, "L": 0.68, "H": 0.5}
UI_WEIGHTS = {"N": 0.85, "R": 0.62}
CIA_WEIGHTS = {"H": 0.56, "L": 0.22, "N": 0.0}

# A complete v2 base vector: six metrics in their fixed order.
CVSS2_PATTERN = r"^AV:[LAN]/AC:[HML]/Au:[MSN]/C:[NPC]/I:[NPC]/A:[NPC]$"
# A complete v3.0 or v3.1 base vector with its version prefix.
CVSS3_PATTERN = r"^CVSS:3\.[01]/AV:[NALP]/AC:[LH]/PR:[NLH]/UI:[NR]/S:[UC]/C:[HLN]/I:[HLN]/A:[HLN]$"

# Severity bands by score, highest first.
SEVERITY_BANDS = [(9.0, "Critical"), (7.0, "High"), (4.0, "Medium"), (0.1, "Low")]


def _c(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _lookup(weights: dict[str, float], key: Column) -> Column:
    expr = None
    for letter, w in weights.items():
        expr = (F.when(key == letter, F.lit(w)) if expr is None else expr.when(key == letter, F.lit(w)))
    return expr


def _metric(vector: Column, name: str) -> Column:
    return F.regexp_extract(vector, rf"(?:^|/){name}:([A-Z])", 1)


def cvss2_to_cvss3(vector: Column | str) -> Column:
    """Map a v2 base vector onto a v3.0 vector, metric by metric; null unless the v2 vector is complete.

    AV is copied; AC L stays L, anything else becomes H; Au N becomes PR:N, else PR:L;
    UI:N and S:U are fixed; C, I and A map N->N, P->L, C->H.
    """
    v = _c(vector)
    av, ac, au = _metric(v, "AV"), _metric(v, "AC"), _metric(v, "Au")
    cia = {"N": "N", "P": "L", "C": "H"}

    def impact(name: str) -> Column:
        m = _metric(v, name)
        return F.when(m == "N", cia["N"]).when(m == "P", cia["P"]).otherwise(cia["C"])

    out = F.concat(
        F.lit("CVSS:3.0/AV:"), av,
        F.lit("/AC:"), F.when(ac == "L", "L").otherwise("H"),
        F.lit("/PR:"), F.when(au == "N", "N").otherwise("L"),
        F.lit("/UI:N/S:U/C:"), impact("C"),
        F.lit("/I:"), impact("I"),
        F.lit("/A:"), impact("A"),
    )
    return F.when(v.rlike(CVSS2_PATTERN), out)


def valid_cvss3(vector: Column | str) -> Column:
    """True when the text is a complete v3.0 or v3.1 base vector."""
    return F.coalesce(_c(vector).rlike(CVSS3_PATTERN), F.lit(False))


def cvss3_base_score(vector: Column | str) -> Column:
    """CVSS v3.0 base score as decimal(3,1); null when the vector is not a complete v3 vector."""
    v = _c(vector)
    changed = _metric(v, "S") == "C"
    av = _lookup(AV_WEIGHTS, _metric(v, "AV"))
    ac = _lookup(AC_WEIGHTS, _metric(v, "AC"))
    pr_letter = _metric(v, "PR")
    pr = F.when(changed, _lookup(PR_WEIGHTS_CHANGED, pr_letter)).otherwise(_lookup(PR_WEIGHTS_UNCHANGED, pr_letter))
    ui = _lookup(UI_WEIGHTS, _metric(v, "UI"))
    c, i, a = (_lookup(CIA_WEIGHTS, _metric(v, m)) for m in ("C", "I", "A"))
    iss = F.lit(1.0) - (F.lit(1.0) - c) * (F.lit(1.0) - i) * (F.lit(1.0) - a)
    impact = F.when(
        changed, F.lit(7.52) * (iss - F.lit(0.029)) - F.lit(3.25) * F.pow(iss - F.lit(0.02), F.lit(15.0))
    ).otherwise(F.lit(6.42) * iss)
    exploitability = F.lit(8.22) * av * ac * pr * ui
    raw = F.when(changed, F.least(F.lit(1.08) * (impact + exploitability), F.lit(10.0))).otherwise(
        F.least(impact + exploitability, F.lit(10.0))
    )
    # Round up to one decimal; the small epsilon absorbs binary noise such as 4.000000000001.
    rounded = F.ceil(raw * F.lit(10.0) - F.lit(1e-9)) / F.lit(10.0)
    score = F.when(impact <= 0, F.lit(0.0)).otherwise(rounded)
    return F.when(valid_cvss3(v), score.cast("decimal(3,1)"))


def severity_band(score: Column | str) -> Column:
    """Critical / High / Medium / Low / Information by score; null score gives null."""
    s = _c(score)
    expr = None
    for floor, label in SEVERITY_BANDS:
        expr = F.when(s >= floor, label) if expr is None else expr.when(s >= floor, label)
    return F.when(s.isNotNull(), expr.otherwise("Information"))
