"""Document quality by attention-based multiple-instance learning.

Every passage of a text is encoded from how it is written: character classes, word lengths and
repetition.  Gated attention, learned from document labels, weighs the passages, and the weighted
representation of the document is scored.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from secweave.llm.arrow import adam, annotate, segments
from secweave.llm.words import chunks, split_words

#: Words per passage; the last passage of a text may be shorter.
PASSAGE_WORDS = 64
_BYTES = np.arange(256)
_CLASSES = np.stack(
    [
        (_BYTES >= 65) & (_BYTES <= 90),
        (_BYTES >= 97) & (_BYTES <= 122),
        (_BYTES >= 48) & (_BYTES <= 57),
        _BYTES >= 128,
        np.isin(_BYTES, [ord(c) for c in "#*$%&|<>"]),
        np.isin(_BYTES, [ord(c) for c in "!?"]),
        np.isin(_BYTES, [ord(c) for c in ".,;:"]),
    ],
    axis=1,
).astype(np.float32)


def _passages(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Features of every passage, and the first passage of each text."""
    words = split_words(column, lower=False)
    if not len(words.starts):
        return np.zeros((0, _CLASSES.shape[1] + 5)), np.zeros(len(column) + 1, np.int64)
    rows = words.rows
    place = (np.arange(len(rows)) - words.offsets[:-1][rows]) // PASSAGE_WORDS
    first = np.ones(len(rows), bool)
    first[1:] = (rows[1:] != rows[:-1]) | (place[1:] != place[:-1])
    starts = np.append(np.flatnonzero(first), len(rows))
    passage = np.cumsum(first) - 1
    count = np.diff(starts).astype(float)

    codes = np.zeros((len(starts) - 1, _CLASSES.shape[1]))
    bounds = words.starts[starts[:-1]]
    for k in range(_CLASSES.shape[1]):
        codes[:, k] = np.add.reduceat(_CLASSES[words.data, k], bounds)
    lengths = (words.ends - words.starts).astype(float)
    size = segments(starts, lengths)
    order = np.lexsort((words.hashes, passage))
    again = np.zeros(len(rows))
    again[1:] = (words.hashes[order][1:] == words.hashes[order][:-1]) & (passage[order][1:] == passage[order][:-1])
    next_same = np.zeros(len(rows))
    next_same[1:] = (words.hashes[1:] == words.hashes[:-1]) & (passage[1:] == passage[:-1])
    features = np.column_stack(
        [
            np.sqrt(codes / size[:, None]),
            np.log(size / count),
            segments(starts, (lengths == 1).astype(float)) / count,
            segments(starts, again) / count,
            np.sqrt(segments(starts, next_same) / count),
            np.log(count) / 4,
        ]
    )
    return features, np.searchsorted(rows[starts[:-1]], np.arange(len(column) + 1))


@dataclass
class QualityModel:
    """Feature scale, encoder, gated attention and scoring weights."""

    mean: np.ndarray
    scale: np.ndarray
    parts: dict[str, np.ndarray]

    def forward(self, x: np.ndarray, offsets: np.ndarray) -> dict[str, np.ndarray]:
        """Passage encodings, attention and score; texts without a passage get the bias alone."""
        p, n = self.parts, np.diff(offsets)
        x = np.clip((x - self.mean) / self.scale, -8, 8)
        h = np.tanh(x @ p["encode"] + p["encode_bias"])
        v, u = np.tanh(h @ p["value"]), 1 / (1 + np.exp(-h @ p["gate"]))
        e = np.exp(np.clip((v * u) @ p["attend"], -30, 30))
        weight = e / np.repeat(segments(offsets, e), n)
        z = segments(offsets, h * weight[:, None])
        score = 1 / (1 + np.exp(-(z @ p["score"] + p["bias"][0])))
        return {"x": x, "h": h, "v": v, "u": u, "a": weight, "z": z, "score": score}


def fit_quality(sample: pa.Table, width: int = 12, steps: int = 150, seed: int = 3) -> QualityModel:
    """Fit on whole labelled texts (columns text, label "0"/"1"); an empty sample gives a model that scores 0.5."""
    sample = sample.combine_chunks()
    y = (sample.column("label").to_numpy(zero_copy_only=False).astype(str) == "1").astype(float)
    parts = [_passages(part.column("text")) for batch in sample.to_batches() for part in chunks(batch, "text")]
    x = np.concatenate([np.zeros((0, _CLASSES.shape[1] + 5)), *(features for features, _ in parts)])
    offsets = np.concatenate([[0], np.cumsum(np.concatenate([np.zeros(0, np.int64), *(np.diff(o) for _, o in parts)]))]).astype(np.int64)
    rng = np.random.default_rng(seed)
    k = x.shape[1]
    p = {
        "encode": rng.normal(0, k**-0.5, (k, width)), "encode_bias": np.zeros(width),
        "value": rng.normal(0, width**-0.5, (width, width)), "gate": rng.normal(0, width**-0.5, (width, width)),
        "attend": rng.normal(0, 0.1, width), "score": rng.normal(0, 0.1, width), "bias": np.zeros(1),
    }
    if not len(x):
        p["score"][:] = 0
        return QualityModel(np.zeros(k), np.ones(k), p)
    model = QualityModel(x.mean(0), x.std(0) + 1e-3, p)
    n, owner = np.diff(offsets), np.repeat(np.arange(len(y)), np.diff(offsets))

    def gradients(_: int) -> dict[str, np.ndarray]:
        f = model.forward(x, offsets)
        d = (f["score"] - y) / len(y)
        dz = np.outer(d, p["score"])[owner]
        da = (f["h"] * dz).sum(1)
        de = f["a"] * (da - np.repeat(segments(offsets, f["a"] * da), n))
        dv, du = np.outer(de, p["attend"]) * f["u"], np.outer(de, p["attend"]) * f["v"]
        dv, du = dv * (1 - f["v"] ** 2), du * f["u"] * (1 - f["u"])
        dh = (dz * f["a"][:, None] + dv @ p["value"].T + du @ p["gate"].T) * (1 - f["h"] ** 2)
        return {
            "encode": f["x"].T @ dh + 1e-5 * p["encode"], "encode_bias": dh.sum(0),
            "value": f["h"].T @ dv, "gate": f["h"].T @ du, "attend": (f["v"] * f["u"]).T @ de,
            "score": f["z"].T @ d + 1e-5 * p["score"], "bias": np.array([d.sum()]),
        }

    adam(p, gradients, steps, 0.03)
    return model


def score_quality(docs: DataFrame, model: QualityModel, text: str = "text", keep_text: bool = True) -> DataFrame:
    """Add ``score``, the chance (0 to 1) that a text is of good quality, and ``focus``.

    ``focus`` is the number of the passage that attention weighs most.  Null and blank texts have no
    passage: they score by the model's bias and have a null ``focus``.  Rows and other columns stay.
    """

    def compute(column: pa.Array) -> list[pa.Array]:
        x, offsets = _passages(column)
        f = model.forward(x, offsets)
        top = [int(np.argmax(f["a"][a:b])) if b > a else None for a, b in zip(offsets[:-1], offsets[1:])]
        return [pa.array(f["score"], pa.float64()), pa.array(top, pa.int64())]

    return annotate(docs, text, "score double, focus bigint", compute, () if keep_text else (text,))
