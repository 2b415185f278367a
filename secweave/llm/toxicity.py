"""Toxicity by multiple-instance learning: only documents are labelled, sentences are scored.

A sentence's score is a logistic function of its words; a document is toxic if any sentence is, so
its probability is the noisy-or of its sentences.  Trained from document labels alone, the sentence
scores then show which sentences offend.  A sentence without a telling word adds nothing, and the chance
of harm that no word shows counts once per document: a text does not turn toxic by being long.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from secweave.llm.arrow import adam, annotate, segments
from secweave.llm.words import chunks, split_words, text_bytes
from secweave.session import materialize

_BYTES = np.arange(256)
_LETTERS = ((_BYTES >= 97) & (_BYTES <= 122)) | ((_BYTES >= 48) & (_BYTES <= 57)) | (_BYTES >= 128)
_STOPS = np.isin(_BYTES, [ord(c) for c in ".!?\n"])
_BITS = 18


def _sentences(column: pa.Array):
    """Word features, the first word of each sentence, each sentence's text, and the words."""
    words = split_words(column, _LETTERS)
    stops = np.concatenate([[0], np.cumsum(_STOPS[words.data])])
    rows, place = words.rows, stops[words.starts]
    first = np.ones(len(rows), bool)
    first[1:] = (rows[1:] != rows[:-1]) | (place[1:] != place[:-1])
    starts = np.flatnonzero(first)
    features = (words.hashes >> np.uint64(64 - _BITS)).astype(np.int64)
    return features, np.append(starts, len(rows)), rows[starts], words


@dataclass
class ToxicityModel:
    """Word weights and bias of the sentence scorer, and the same for a document that shows nothing."""

    weights: np.ndarray
    bias: float
    base: float


def _marked(label: pa.Array) -> np.ndarray:
    return label.to_numpy(zero_copy_only=False).astype(str) == "1"


def _word_places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each word behind each other word: how often texts hold the two, and how often toxic ones do."""
    for part in (part for batch in batches for part in chunks(batch, "text")):
        features, _, _, words = _sentences(part.column("text"))
        before = np.roll(words.hashes, 1)
        before[words.offsets[:-1][words.counts > 0]] = 0
        toxic = _marked(part.column("label"))[words.rows]
        places, new, place = np.unique(before + features.astype(np.uint64), return_index=True, return_inverse=True)
        n = np.bincount(place, minlength=len(places))
        columns = [places.view(np.int64), features[new], n, np.bincount(place, toxic, len(places)).astype(np.int64)]
        yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names=["place", "feature", "n", "toxic"])


def _telling_features(sample: DataFrame, evidence: float, min_places: int) -> np.ndarray:
    """Which features toxic texts hold far more often than chance would have it.

    Behind the same word a word counts once, however many copies of its text there are, else every word of a text with
    many copies would be telling; that place is toxic by the share of toxic texts among those that hold it.
    """
    places = sample.mapInArrow(_word_places, "place long, feature long, n long, toxic long")
    # Decimals add up to the same sum in any order.
    share = (F.sum("toxic") / F.sum("n")).cast("decimal(13, 12)")
    found = places.groupBy("place", "feature").agg(share.alias("share")).groupBy("feature").agg(
        F.count("*").alias("texts"), F.round(F.sum("share"), 6).cast("double").alias("toxic")
    ).toArrow()
    feature, texts, toxic = (found.column(c).to_numpy() for c in ("feature", "texts", "toxic"))
    expected = texts * (toxic.sum() / max(texts.sum(), 1))
    return np.sort(feature[(toxic >= min_places) & (toxic - expected > evidence * np.sqrt(expected + 1))])


def _telling_words(sample: DataFrame, known: np.ndarray) -> pa.Table:
    """For each text its label and its words among the features ``known``, with the sentence each is in."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids = np.full(1 << _BITS, -1, np.int32)
        ids[known] = np.arange(len(known))
        for part in (part for batch in batches for part in chunks(batch, "text")):
            features, starts, _, words = _sentences(part.column("text"))
            word = ids[features]
            used = word >= 0
            sentence = np.repeat(np.arange(len(starts) - 1, dtype=np.int32), np.diff(starts))
            offsets = pa.array(np.concatenate([[0], np.cumsum(used)])[words.offsets], pa.int32())
            lists = [pa.ListArray.from_arrays(offsets, pa.array(x[used], pa.int32())) for x in (word, sentence)]
            yield pa.RecordBatch.from_arrays([pa.array(_marked(part.column("label"))), *lists], names=["toxic", "words", "sentences"])

    return sample.mapInArrow(find, "toxic boolean, words array<int>, sentences array<int>").toArrow().combine_chunks()


def fit_toxicity(sample: DataFrame | pa.Table, steps: int = 150, evidence: float = 6.0, min_places: int = 4) -> ToxicityModel:
    """Fit on whole labelled texts (columns text, label "0"/"1").

    Only words that toxic texts hold in at least ``min_places`` different places, and ``evidence`` standard deviations
    more often than chance would have it, get a weight.  Without both labels the model scores
    every text by the sample's base rate.  Texts are read by Spark's tasks; only the words with a weight come to the driver.
    """
    if isinstance(sample, pa.Table):
        sample = SparkSession.active().createDataFrame(sample)
    sample = materialize(sample)
    known = _telling_features(sample, evidence, min_places)
    found = _telling_words(sample, known)
    y = found.column("toxic").to_numpy()
    if not len(y) or y.all() or not y.any():
        return ToxicityModel(np.zeros(1 << _BITS), 0.0, 20.0 if len(y) and y.all() else -20.0)
    words, sentences = (found.column(c).combine_chunks() for c in ("words", "sentences"))
    feature, place = words.flatten().to_numpy(), sentences.flatten().to_numpy()
    row = np.repeat(np.arange(len(y)), words.value_lengths().to_numpy())
    telling, sentence = np.unique((row << 32) + place, return_inverse=True)
    owner = telling >> 32
    order = np.searchsorted(owner, np.arange(len(y) + 1))
    balance = np.where(y, 0.5 / y.mean(), 0.5 / (1 - y.mean()))
    p = {"w": np.zeros(len(known)), "b": np.array([-4.0]), "c": np.array([-4.0])}

    def gradients(step: int) -> dict[str, np.ndarray]:
        z = p["b"][0] + np.bincount(sentence, p["w"][feature], len(owner))
        total = np.clip(segments(order, np.logaddexp(0, z)) + np.logaddexp(0, p["c"][0]), 1e-9, 50)
        slope = balance * np.where(y, -1 / np.expm1(total), 1.0) / len(y)
        dz = slope[owner] / (1 + np.exp(-np.maximum(z, -500)))
        return {"w": np.bincount(feature, dz[sentence], len(p["w"])), "b": np.array([dz.sum()]), "c": np.array([slope.sum() / (1 + np.exp(-p["c"][0]))])}

    adam(p, gradients, steps, 0.3)
    weights = np.zeros(1 << _BITS)
    weights[known] = p["w"]
    return ToxicityModel(weights, float(p["b"][0]), float(p["c"][0]))


def score_toxicity(docs: DataFrame, model: ToxicityModel, text: str = "text", threshold: float = 0.5, keep_text: bool = True) -> DataFrame:
    """Add ``score`` (0 to 1) and ``offending``, the sentences scored ``threshold`` or more.

    ``offending`` holds (start, end, score) in characters of the text.  Null and blank texts have no sentence:
    they score 0.  Rows and all other columns stay.
    """

    def compute(column: pa.Array) -> list[pa.Array]:
        features, starts, owner, words = _sentences(column)
        telling = segments(starts, (model.weights[features] != 0).astype(float)) > 0
        z = np.where(telling, model.bias + segments(starts, model.weights[features]), -np.inf)
        order = np.searchsorted(owner, np.arange(len(column) + 1))
        base = np.where(np.diff(order) > 0, np.logaddexp(0, model.base), 0)
        score = -np.expm1(-segments(order, np.logaddexp(0, z)) - base)
        p = 1 / (1 + np.exp(-np.maximum(z, -500)))
        bad = np.flatnonzero(p >= threshold)
        chars = np.concatenate([[0], np.cumsum((words.data & 0xC0) != 0x80)])
        origin = chars[text_bytes(column)[1]]
        spans = pa.StructArray.from_arrays(
            [
                pa.array(chars[words.starts[starts[bad]]] - origin[owner[bad]], pa.int64()),
                pa.array(chars[words.ends[starts[bad + 1] - 1]] - origin[owner[bad]], pa.int64()),
                pa.array(p[bad], pa.float64()),
            ],
            names=["start", "end", "score"],
        )
        offsets = pa.array(np.searchsorted(owner[bad], np.arange(len(column) + 1)), pa.int32())
        return [pa.array(np.clip(score, 0, 1), pa.float64()), pa.ListArray.from_arrays(offsets, spans)]

    fields = "score double, offending array<struct<start: bigint, end: bigint, score: double>>"
    return annotate(docs, text, fields, compute, () if keep_text else (text,))

