"""Stages of the corpus pipeline on made-up documents with odd rows and clashing column names."""

from __future__ import annotations

import os
import tracemalloc

import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from secweave.llm import queries, toxicity

WORDS = [f"w{i}" for i in range(60)]


def text(start, words=30):
    return " ".join(WORDS[(start + i * (start + 1)) % 60] + str(start) for i in range(words))


@pytest.fixture(scope="module")
def base(data_dir):
    return os.path.join(data_dir, "sf0.001")


def rows_of(spark, rows):
    return spark.createDataFrame([(i, t, "s", 0.9, "mine") for i, t in rows], "doc_id long, text string, source string, score double, offending string")


def test_a_long_clean_text_is_not_toxic(spark):
    # Made-up labels: texts with the word "vile" are toxic.
    clean = [" ".join(text(i + k, 8) + "." for k in range(4)) for i in range(200)]
    toxic = [f"{text(i, 5)}. {text(i + 1, 3)} vile {text(i + 2, 3)}." for i in range(60)]
    sample = pa.table({"text": clean + toxic, "label": ["0"] * len(clean) + ["1"] * len(toxic)})
    model = toxicity.fit_toxicity(sample)
    long_text = " ".join(f"{text(i % 300, 7)}." for i in range(5_000))
    docs = spark.createDataFrame([(1, long_text), (2, long_text + " so vile."), (3, toxic[0])], "doc_id long, text string")
    scores = {r.doc_id: r.score for r in toxicity.score_toxicity(docs, model).collect()}
    assert scores[1] < 0.5 < min(scores[2], scores[3])


def test_training_texts_are_not_read_on_the_driver(spark, tmp_path):
    # Made-up labels: every fourth text is toxic and holds the word "vile", each time behind another word.
    docs = spark.range(2_000).select(
        F.col("id").alias("doc_id"), (F.col("id") % 4 == 0).cast("int").alias("toxic"),
        F.expr("array_join(transform(sequence(1, 600), i -> concat('w', pmod(hash(i, id), 900))), ' ')").alias("words"),
    )
    text = F.concat("words", F.when(F.col("toxic") == 1, F.concat(F.lit(" n"), "doc_id", F.lit(" vile"))).otherwise(""))
    docs.select("doc_id", text.alias("text")).write.parquet(f"{tmp_path}/documents.parquet")
    docs.select("doc_id", "toxic").write.parquet(f"{tmp_path}/labels.parquet")
    tracemalloc.start()
    try:
        model = queries.toxicity_model(spark, str(tmp_path))
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert (model.weights > 0).sum() == 1
    assert peak < 20e6, "numbers of a million words take more"
