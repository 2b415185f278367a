"""Rule-based quality filter: a table of thresholds compiled into one projection.

Every measure is a Spark expression over the whole text, so the filter runs inside the scan
stage, without Python and without a shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from secweave.llm.columns import SPACE, let, words

#: Frequent short words of English, French, German and Spanish prose.
STOP_WORDS = """
the of and to in is that for it with was this are be by on at from which or an as not but have he
le la les de des du et un une que qui en est pas dans pour par sur au avec ce il ne se son plus
der die das und ein eine ist nicht mit von zu den dem des auf im sich auch es an werden aus er hat
el los las del y una por con para como su al lo se más o pero sus este ya entre cuando muy sin
""".split()


@dataclass(frozen=True)
class Rule:
    """A measure must lie within ``low`` and ``high``; a null bound is open."""

    name: str
    low: float | None = None
    high: float | None = None


#: Texts outside any of these ranges are rejected.
RULES = (
    Rule("mean_word_chars", 2, 20),
    Rule("symbols_per_word", None, 0.25),
    Rule("stop_word_share", 0.02, None),
    Rule("duplicate_line_share", None, 0.5),
    Rule("ellipsis_line_share", None, 0.3),
    Rule("bullet_line_share", None, 0.9),
)


def _covered(hashes: Column, width: int) -> Column:
    """Words inside windows whose hash occurs twice or more; ``hashes`` has one entry per window."""

    def count(ranked: Column) -> Column:
        same = lambda x, i: F.coalesce(F.get(ranked, i - 1)["h"] == x["h"], F.lit(False)) | F.coalesce(
            F.get(ranked, i + 1)["h"] == x["h"], F.lit(False)
        )
        starts = F.sort_array(F.transform(F.filter(ranked, same), lambda x: x["i"]))
        return F.aggregate(
            starts,
            F.struct(F.lit(0).alias("n"), F.lit(0).alias("end")),
            lambda a, i: F.struct((a["n"] + i + width - F.greatest(i, a["end"])).alias("n"), (i + width).alias("end")),
            lambda a: a["n"],
        )

    # Sorted by the whole hash, equal windows are neighbours.
    ranked = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    return F.when(F.size(F.array_distinct(hashes)) == F.size(hashes), F.lit(0)).otherwise(let(ranked, count))


def _share(part: Column, whole: Column) -> Column:
    return F.when(whole > 0, part / whole).otherwise(F.lit(0.0))


def measure(docs: DataFrame, text: str = "text", window: int = 5) -> DataFrame:
    """Add ``measures``, a struct of counts and ratios of each text; a null text has no words."""
    body = F.coalesce(F.col(text), F.lit(""))

    def of_words(w: Column) -> Column:
        n = F.size(w)
        hashes = F.when(
            n >= window,
            F.transform(F.sequence(F.lit(0), n - window), lambda i: F.xxhash64(*[F.get(w, i + k) for k in range(window)])),
        ).otherwise(F.array().cast("array<bigint>"))
        return F.struct(
            n.cast("long").alias("n_words"),
            let(hashes, lambda h: _covered(h, window)).cast("long").alias("n_repeat_words"),
            F.size(F.filter(w, lambda x: F.lower(x).isin(STOP_WORDS))).alias("stop_words"),
        )

    def of_lines(lines: Column) -> Column:
        return F.struct(
            F.size(lines).alias("n_lines"),
            (F.size(lines) - F.size(F.array_distinct(lines))).cast("long").alias("n_dup_lines"),
            F.size(F.filter(lines, lambda x: F.rtrim(x).endswith("...") | F.rtrim(x).endswith("…"))).alias("ellipsis"),
            F.size(F.filter(lines, lambda x: F.substring(F.ltrim(x), 1, 1).isin("-", "*", "•"))).alias("bullets"),
        )

    def of_parts(part: Column) -> Column:
        w, lines, n = part["w"], part["l"], part["w"]["n_words"]
        return F.struct(
            n.alias("n_words"), part["chars"].alias("word_chars"), part["symbols"].alias("n_symbols"),
            lines["n_dup_lines"].alias("n_dup_lines"), w["n_repeat_words"].alias("n_repeat_words"),
            _share(part["chars"], n).alias("mean_word_chars"),
            _share(part["symbols"], n).alias("symbols_per_word"),
            _share(w["stop_words"], n).alias("stop_word_share"),
            _share(lines["n_dup_lines"], lines["n_lines"]).alias("duplicate_line_share"),
            _share(lines["ellipsis"], lines["n_lines"]).alias("ellipsis_line_share"),
            _share(lines["bullets"], lines["n_lines"]).alias("bullet_line_share"),
        )

    with_words = F.filter(F.split(body, "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
    parts = F.struct(
        let(words(body), of_words).alias("w"),
        let(with_words, of_lines).alias("l"),
        F.length(F.regexp_replace(body, SPACE, "")).cast("long").alias("chars"),
        F.regexp_count(body, F.lit(r"[#*$%&|<>]")).cast("long").alias("symbols"),
    )
    return docs.withColumn("measures", let(parts, of_parts))


def failed_rules(measures: Column, rules: Sequence[Rule] = RULES) -> Column:
    """Names of the rules that a text breaks, in table order."""
    broken = []
    for rule in rules:
        value = measures[rule.name]
        low = value < rule.low if rule.low is not None else F.lit(False)
        high = value > rule.high if rule.high is not None else F.lit(False)
        broken.append(F.when(low | high, F.lit(rule.name)))
    return F.array_compact(F.array(*broken))


def apply_quality_rules(docs: DataFrame, text: str = "text", rules: Sequence[Rule] = RULES) -> DataFrame:
    """Add ``measures``, ``base_failed``, ``failed`` (rule names) and ``kept`` to every row.

    ``base_failed`` marks texts of under ten words, and those with more than a fifth of their words
    in repeated five-word windows.  Null, empty and blank texts have no words and fail.  All other
    columns stay; rows are neither dropped nor merged.
    """
    m = F.col("measures")
    failed = (m["n_words"] < 10) | (100 * m["n_repeat_words"] > 20 * m["n_words"])
    return (
        measure(docs, text)
        .withColumn("base_failed", failed)
        .withColumn("failed", failed_rules(m, rules))
        .withColumn("kept", ~F.col("base_failed") & (F.size("failed") == 0))
    )
