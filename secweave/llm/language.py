"""Language identification with a bidirectional gated recurrent network over bytes.

The network labels every byte of a text; the mean of those probabilities is the document's.  It is
trained here by backpropagation through time.  Texts are read in segments, so memory and the number
of steps do not depend on their length.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from secweave.llm.arrow import adam, annotate, segments
from secweave.llm.words import LOWER, text_bytes

#: Bytes per segment; the network starts anew at each.
SEGMENT = 64
_BLOCK = 4096


def _squash(x: np.ndarray) -> np.ndarray:
    """Softsign: like tanh between -1 and 1, at a fraction of its time; its slope is (1 - abs(y))**2."""
    return x / (np.abs(x) + np.float32(1))


def _cell(inputs: np.ndarray, state: np.ndarray, recurrent: np.ndarray) -> tuple[np.ndarray, ...]:
    """One step for all columns: rows of ``inputs`` are update, reset and candidate."""
    width = len(state)
    past = recurrent @ state
    gates = _squash(inputs[: 2 * width] + past[: 2 * width]) * np.float32(0.5) + np.float32(0.5)
    update, reset = gates[:width], gates[width:]
    candidate = _squash(inputs[2 * width :] + reset * past[2 * width :])
    return candidate + update * (state - candidate), update, reset, candidate, past[2 * width :]


@dataclass
class LanguageModel:
    """Learned languages and network weights: per direction a byte table and a recurrent matrix."""

    languages: list[str]
    parts: dict[str, np.ndarray]

    def probabilities(self, data: np.ndarray) -> np.ndarray:
        """Probabilities (language, position, column) for bytes given as (position, column)."""
        steps, columns = data.shape
        data = data.astype(np.intp)
        width = self.parts["recur0"].shape[1]
        states = np.empty((2 * width, steps, columns), np.float32)
        for side, order in enumerate((range(steps), range(steps - 1, -1, -1))):
            state = np.zeros((width, columns), np.float32)
            for t in order:
                state = _cell(np.take(self.parts[f"bytes{side}"], data[t], axis=1, mode="clip"), state, self.parts[f"recur{side}"])[0]
                states[side * width : (side + 1) * width, t] = state
        scores = self.parts["out"] @ states.reshape(2 * width, -1) + self.parts["bias"][:, None]
        scores -= scores.max(0)
        np.exp(scores, out=scores)
        scores /= scores.sum(0)
        return scores.reshape(-1, steps, columns)


def _gradients(p: dict[str, np.ndarray], data: np.ndarray, labels: np.ndarray) -> dict[str, np.ndarray]:
    """Backpropagation through time of the mean cross-entropy over all positions."""
    steps, columns = data.shape
    width = p["recur0"].shape[1]
    states, saved = np.zeros((2 * width, steps, columns), np.float32), [[None] * steps, [None] * steps]
    orders = (list(range(steps)), list(range(steps - 1, -1, -1)))
    for side in (0, 1):
        state = np.zeros((width, columns), np.float32)
        for t in orders[side]:
            new, *rest = _cell(np.take(p[f"bytes{side}"], data[t], axis=1), state, p[f"recur{side}"])
            saved[side][t] = (state, *rest)
            states[side * width : (side + 1) * width, t] = state = new
    flat = states.reshape(2 * width, -1)
    scores = p["out"] @ flat + p["bias"][:, None]
    scores = np.exp(scores - scores.max(0))
    error = scores / scores.sum(0)
    error[np.tile(labels, steps), np.arange(steps * columns)] -= 1
    error /= steps * columns
    grads = {"out": error @ flat.T, "bias": error.sum(1)}
    down = (p["out"].T @ error).reshape(2 * width, steps, columns)
    for side in (0, 1):
        recur, d_recur = p[f"recur{side}"], np.zeros_like(p[f"recur{side}"])
        d_bytes, carried = np.zeros((3 * width, 256), np.float32), np.zeros((width, columns), np.float32)
        for t in reversed(orders[side]):
            before, update, reset, candidate, past = saved[side][t]
            d = down[side * width : (side + 1) * width, t] + carried
            d_candidate = d * (1 - update) * (1 - np.abs(candidate)) ** 2
            d_update = d * (before - candidate) * (1 - np.abs(2 * update - 1)) ** 2 / 2
            d_reset = d_candidate * past * (1 - np.abs(2 * reset - 1)) ** 2 / 2
            d_inputs = np.concatenate([d_update, d_reset, d_candidate])
            d_past = np.concatenate([d_update, d_reset, d_candidate * reset])
            d_recur += d_past @ before.T
            carried = d * update + recur.T @ d_past
            one_hot = np.zeros((columns, 256), np.float32)
            one_hot[np.arange(columns), data[t]] = 1
            d_bytes += d_inputs @ one_hot
        grads |= {f"recur{side}": d_recur, f"bytes{side}": d_bytes}
    return grads


def fit_languages(sample: pa.Table, width: int = 8, steps: int = 160, columns: int = 256, seed: int = 5) -> LanguageModel | None:
    """Fit on labelled texts (columns text, label); without any, there is no model and the result is null.

    Languages are drawn equally often, whatever their share of the sample.
    """
    sample = sample.combine_chunks()
    if not len(sample):
        return None
    names = np.array(sample.column("label").to_pylist())
    languages, classes = np.unique(names, return_inverse=True)
    data, bounds = text_bytes(sample.column("text").combine_chunks())
    data, rng = LOWER[data], np.random.default_rng(seed)
    long = bounds[1:] - bounds[:-1] >= SEGMENT
    groups = [np.flatnonzero((classes == k) & (long | ~long[classes == k].any())) for k in range(len(languages))]
    scaled = lambda *shape: rng.normal(0, 0.3, shape).astype(np.float32)
    p = {f"{n}{side}": scaled(3 * width, k) for side in (0, 1) for n, k in (("bytes", 256), ("recur", width))}
    p |= {"out": scaled(len(languages), 2 * width), "bias": np.zeros(len(languages), np.float32)}

    def gradients(_: int) -> dict[str, np.ndarray]:
        labels = rng.integers(0, len(languages), columns)
        rows = np.array([rng.choice(groups[k]) for k in labels])
        room = np.maximum(bounds[rows + 1] - bounds[rows] - SEGMENT, 0)
        starts = bounds[rows] + (rng.random(columns) * (room + 1)).astype(np.int64)
        places = np.minimum(starts + np.arange(SEGMENT)[:, None], bounds[rows + 1] - 1)
        return _gradients(p, data[places], labels)

    adam(p, gradients, steps, 0.03)
    return LanguageModel(languages.tolist(), {k: v.astype(np.float32) for k, v in p.items()})


def label_texts(column: pa.Array, model: LanguageModel) -> np.ndarray:
    """Mean language probabilities of each text, one row per text; empty texts have zeros."""
    data, bounds = text_bytes(column)
    data, sizes = LOWER[data], np.diff(bounds)
    pieces = -(-sizes // SEGMENT)
    owner = np.repeat(np.arange(len(sizes)), pieces)
    order = np.concatenate([[0], np.cumsum(pieces)])
    starts = bounds[owner] + (np.arange(len(owner)) - order[owner]) * SEGMENT
    ends = np.minimum(starts + SEGMENT, bounds[owner + 1])
    sums = np.zeros((len(owner), len(model.languages)))
    for a in range(0, len(owner), _BLOCK):
        s, e = starts[a : a + _BLOCK], ends[a : a + _BLOCK]
        places = s + np.arange(SEGMENT)[:, None]
        inside = places < e
        probability = model.probabilities(np.where(inside, data[np.minimum(places, len(data) - 1)], 32))
        sums[a : a + _BLOCK] = (probability * inside).sum(1).T
    return segments(order, sums) / np.maximum(sizes, 1)[:, None]


def identify_languages(docs: DataFrame, model: LanguageModel | None, text: str = "text", keep_text: bool = True) -> DataFrame:
    """Add ``lang_pred`` and ``score``, the mean probability of that language over the text's bytes.

    A null text and one without a letter are ``und`` with score 0, and so is every text without a model.
    Rows and other columns stay.
    """
    has_letter = "_has_letter"
    marked = docs.withColumn(has_letter, F.coalesce(F.col(text).rlike(r"\p{L}"), F.lit(False)))

    def compute(column: pa.Array) -> list[pa.Array]:
        if model is None:
            return [pa.nulls(len(column), pa.string()), pa.array(np.zeros(len(column)))]
        pooled = label_texts(column, model)
        best = pooled.argmax(1)
        return [pa.array([model.languages[k] for k in best], pa.string()), pa.array(np.clip(pooled[np.arange(len(best)), best], 0, 1))]

    scored = annotate(marked, text, "lang_pred string, score double", compute, () if keep_text else (text,))
    known = F.col(has_letter) & F.col("lang_pred").isNotNull()
    return (
        scored.withColumn("score", F.when(known, F.col("score")).otherwise(F.lit(0.0)))
        .withColumn("lang_pred", F.when(known, F.col("lang_pred")).otherwise(F.lit("und")))
        .drop(has_letter)
    )
