"""Production runs of the training-data operators over the documents and pages of a base folder.

Each function reads whole tables, applies one operator and returns one row per document or page.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from secweave.llm import decontamination, language, licenses, mixing, passage_quality, periodic_runs, phrases
from secweave.llm import repeated_passages, secrets, similarity_join, toxicity, warc
from secweave.llm import quality_rules as rules
from secweave.llm.arrow import labelled_sample
from secweave.llm.columns import PUNCTUATION, words
from secweave.session import scratch_path


def _table(spark: SparkSession, base: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{base}/{name}.parquet")


def quality_rules(spark: SparkSession, base: str) -> DataFrame:
    """Counts, base filter and verdict of the quality rules for every document."""
    docs = _table(spark, base, "documents").select("doc_id", "text")
    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return rules.apply_quality_rules(docs).select("doc_id", *[f"measures.{n}" for n in names], "base_failed", "kept", "failed")


def license_labels(spark: SparkSession, base: str) -> DataFrame:
    """License phrases and labels found in every document."""
    docs = _table(spark, base, "documents").select("doc_id", "text")
    found = F.col("licenses")
    return licenses.detect_licenses(docs).select(
        "doc_id", found["n_words"].alias("n_words"), found["n_base"].alias("n_base"),
        found["first_word"].alias("first_word"), found["last_word"].alias("last_word"),
        F.array_join(found["base_labels"], ",").alias("base_labels"),
        F.array_join(found["labels"], ",").alias("labels"), found["score"].alias("score"),
    )


def benchmark_contamination(spark: SparkSession, base: str) -> DataFrame:
    """Benchmark windows found in every document, with the items they come from."""
    docs = _table(spark, base, "documents").select("doc_id", "text")
    found = decontamination.find_passages(docs, _table(spark, base, "benchmark"))
    n_words = F.size(words(F.col("text"), PUNCTUATION)).cast("long")
    items = F.coalesce(F.col("items"), F.array().cast("array<string>"))
    return docs.select("doc_id", n_words.alias("n_words")).join(found, "doc_id", "left").select(
        "doc_id", "n_words", F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
        F.size(items).cast("long").alias("n_items"),
        F.sha2(F.array_join(items, ",").cast("binary"), 256).alias("items_sha256"),
        (F.coalesce("n_hit", F.lit(0)) > 0).alias("contaminated"),
    )


def source_mix(spark: SparkSession, base: str) -> DataFrame:
    """How many words the mix takes from every document."""
    documents, pieces = mixing.mix_sources(_table(spark, base, "documents"))
    taken = pieces.groupBy("row").agg(F.sum("n_words").alias("taken"))
    return documents.join(taken, "row", "left").select(
        "doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).cast("long").alias("taken")
    )


#: Labelled texts that a classifier is fitted on, at most.
TRAINING_TEXTS = 8_000


def _fold(divisor: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % divisor


def toxicity_model(spark: SparkSession, base: str) -> toxicity.ToxicityModel:
    """Model fitted on labelled documents outside the held-out fold."""
    docs, labels = _table(spark, base, "documents"), _table(spark, base, "labels")
    return toxicity.fit_toxicity(labelled_sample(docs, labels, "toxic", TRAINING_TEXTS, _fold(5) != 0))


def _scored(scores: DataFrame, threshold: float) -> DataFrame:
    return scores.select(
        "doc_id", (_fold(5) == 0).alias("held_out"), "score", (F.col("score") >= threshold).cast("int").alias("predicted"),
        *[c for c in scores.columns if c not in ("doc_id", "score")],
    )


def toxicity_scores(spark: SparkSession, base: str) -> DataFrame:
    """Toxicity of every document and its offending sentences."""
    docs = _table(spark, base, "documents").select("doc_id", "text")
    return _scored(toxicity.score_toxicity(docs, toxicity_model(spark, base), keep_text=False), 0.5)


def quality_scores(spark: SparkSession, base: str) -> DataFrame:
    """Quality of every document as its passages show it."""
    docs, labels = _table(spark, base, "documents").select("doc_id", "text"), _table(spark, base, "labels")
    model = passage_quality.fit_quality(labelled_sample(docs, labels, "quality", TRAINING_TEXTS // 2, _fold(5) != 0).toArrow())
    return _scored(passage_quality.score_quality(docs, model, keep_text=False), 0.3)


def language_labels(spark: SparkSession, base: str) -> DataFrame:
    """Language of every document, learned from the labelled documents outside the held-out fold."""
    docs = _table(spark, base, "documents")
    held_out = _fold(4) == 2
    model = language.fit_languages(labelled_sample(docs.select("doc_id", "text"), docs.select("doc_id", "lang"), "lang", 4_000, ~held_out).toArrow())
    scored = language.identify_languages(docs.select("doc_id", "text"), model, keep_text=False)
    return scored.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def secret_spans(spark: SparkSession, base: str) -> DataFrame:
    """Secrets in every document: counts by kind and all spans as text."""
    found = secrets.scan_secrets(_table(spark, base, "documents").select("doc_id", "text"), keep_text=False)
    base_spans = F.filter("secrets", lambda s: s["kind"] != "novel")
    joined = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    count = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select(
        "doc_id", count("assign"), count("access"), count("hex"),
        F.sha2(joined(base_spans).cast("binary"), 256).alias("base_sha256"), joined(F.col("secrets")).alias("spans"),
    )


def page_archives(spark: SparkSession, base: str) -> DataFrame:
    """Every page written to WARC archives in the shared checkpoint folder and read back."""
    folder = scratch_path(spark, "warc")
    archives = warc.write_archives(_table(spark, base, "pages"), folder)
    names = ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "valid"]
    return warc.read_archives(archives, folder).select(*names)


def near_duplicates(spark: SparkSession, base: str) -> DataFrame:
    """Groups of documents whose three-word shingles agree to 90 percent or more."""
    return similarity_join.similar_texts(_table(spark, base, "documents"), n=3, percent=90)


def repeated_passages_removed(spark: SparkSession, base: str) -> DataFrame:
    """What is left of every document without passages of 20 words that occur earlier."""
    kept = repeated_passages.remove_repeats(_table(spark, base, "documents"), width=20)
    return kept.select("doc_id", "n_words", "n_removed", F.sha2(F.col("kept").cast("binary"), 256).alias("kept_sha256"))


#: Phrases listed per language.
TOP_PHRASES = 2_000


def collocations(spark: SparkSession, base: str) -> DataFrame:
    """The highest-scoring phrases of every language."""
    found = phrases.mine_phrases(_table(spark, base, "documents"), longest=5, least=100)
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= TOP_PHRASES)
    return ranked.select("lang", F.col("rank").cast("bigint").alias("rank"), "phrase", "a", "l", "r", "n", "score")


def run_digests(docs: DataFrame) -> DataFrame:
    """Periodic runs of every document: their number, the longest one, and digests of all runs and of the text without them."""
    found = periodic_runs.collapse_runs(docs.select("doc_id", "text"))
    longest = F.array_max(F.transform("runs", lambda r: F.struct(r["length"].alias("length"), (-r["start"]).alias("start"), (-r["period"]).alias("period"))))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    digest = lambda text: F.sha2(text.cast("binary"), 256)
    return found.withColumn("_longest", longest).select(
        "doc_id", F.size("runs").cast("bigint").alias("n_runs"),
        (-F.col("_longest")["start"]).alias("start"), F.col("_longest")["length"].alias("length"), (-F.col("_longest")["period"]).alias("period"),
        F.expr("1000 * _longest.length div -_longest.period").alias("exponent_milli"),
        digest(F.array_join(lines, "")).alias("runs_sha256"), digest(F.col("collapsed")).alias("collapsed_sha256"),
    )
