"""Run numpy code over the texts of a DataFrame, batch by batch, and fit on a bounded labelled sample."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from secweave.llm.words import chunks


def annotate(
    docs: DataFrame, text: str, fields: str, compute: Callable[[pa.Array], Sequence[pa.Array]], drop: Sequence[str] = ()
) -> DataFrame:
    """Add columns computed from whole texts; ``compute`` gets about half a megabyte of texts at a time.

    ``fields`` names the new columns and their types; an input column of the same name is replaced.
    Columns in ``drop`` are read but not returned.
    """
    new = T.StructType.fromDDL(fields)
    docs = docs.drop(*[f.name for f in new if f.name != text])
    kept = [f for f in docs.schema if f.name not in drop]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in chunks(batch, text):
                columns = compute(part.column(text))
                yield pa.RecordBatch.from_arrays(
                    [part.column(f.name) for f in kept] + list(columns), names=[f.name for f in kept] + new.names
                )

    return docs.mapInArrow(run, T.StructType(kept + list(new)))


def labelled_sample(
    docs: DataFrame, labels: DataFrame, label: str, rows: int, usable: Column, key: str = "doc_id", text: str = "text", max_chars: int = 20_000
) -> DataFrame:
    """At most ``rows`` labelled texts, the same ones in every run and in the same order (text, label).

    Rows are taken in the order of a hash of their key.  ``usable`` selects keys that may be learned from.
    Texts beyond ``max_chars`` are left out of the sample, so that its size is bounded.
    """
    keys = labels.where(usable & F.col(label).isNotNull()).select(key, F.col(label).cast("string").alias("label"))
    keys = keys.orderBy(F.xxhash64(key), key).limit(rows)
    found = docs.select(key, text).where(F.length(text).between(1, max_chars)).join(F.broadcast(keys), key)
    return found.orderBy(key, F.xxhash64(text)).select(F.col(text).alias("text"), "label")


def segments(starts: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Sums of ``values`` between consecutive ``starts`` (the last entry ends the last segment).

    Each segment is summed by itself, so a small one next to a large one keeps its digits.
    """
    sums = np.zeros((len(starts) - 1,) + values.shape[1:])
    filled = np.flatnonzero(starts[1:] > starts[:-1])
    if len(filled):
        sums[filled] = np.add.reduceat(values[: starts[-1]], starts[filled], axis=0, dtype=np.float64)
    return sums


def adam(parameters: dict[str, np.ndarray], gradients: Callable[[int], dict[str, np.ndarray]], steps: int, rate: float) -> None:
    """Minimise in place with Adam; ``gradients(step)`` reads the current parameters."""
    first = {k: np.zeros_like(v) for k, v in parameters.items()}
    second = {k: np.zeros_like(v) for k, v in parameters.items()}
    for step in range(1, steps + 1):
        for k, g in gradients(step).items():
            first[k] += 0.1 * (g - first[k])
            second[k] += 0.01 * (g * g - second[k])
            scale = rate * min(1.0, 2 * (1 - step / (steps + 1)))
            parameters[k] -= scale * (first[k] / (1 - 0.9**step)) / (np.sqrt(second[k] / (1 - 0.99**step)) + 1e-8)
