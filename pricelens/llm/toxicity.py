"""Toxicity scores from logistic regression on hashed word n-grams, trained with FTRL-proximal.

A text's features are its distinct words, word pairs and skip-grams (pairs with one word between), hashed
to a fixed number of buckets. FTRL-proximal keeps a learning rate per bucket and sets weights whose evidence
stays small to exactly zero, so the model is a short list of buckets. Training runs in one task on a bounded
sample of labelled documents; scoring is one pass over the corpus with the nonzero weights in every task.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricelens.llm.wordspans import (
    ALPHANUMERIC, find_words, shingle_hashes, starts_of_full_runs, text_slices, word_hashes,
)

BUCKET_BITS = 20
SAMPLE_ROWS = 20_000


class Ftrl(NamedTuple):
    """Learning rate scale and offset, L1 and L2 penalties, and passes over the examples."""

    alpha: float = 1.0
    beta: float = 1.0
    l1: float = 5.0
    l2: float = 0.0
    passes: int = 2


class Model(NamedTuple):
    """Nonzero weights by ascending bucket, and the intercept."""

    buckets: np.ndarray
    weights: np.ndarray
    intercept: float


def train_toxicity(
    documents: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS, ftrl: Ftrl = Ftrl()
) -> Model:
    """Learn from at most ``sample_rows`` rows of ``labels`` (``doc_id``, ``toxic`` 0 or 1).

    The sample is drawn by a hash of ``doc_id``, which also fixes the order of the examples. Rows with a null
    are left out; without any example the model scores every text 0.5.
    """
    marked = labels.where("doc_id is not null and toxic is not null").select("doc_id", "toxic").distinct()
    draw = F.xxhash64("doc_id")
    sample = marked.withColumn("draw", draw).orderBy("draw", "toxic").limit(sample_rows)
    examples = documents.select("doc_id", "text").join(F.broadcast(sample), "doc_id").select("draw", "toxic", "text")
    rows = (
        examples.mapInArrow(_example_features, "draw bigint, toxic int, features array<int>")
        .repartition(1).sortWithinPartitions("draw", "toxic", F.hash("features"))
        .mapInArrow(_trainer(ftrl), "bucket int, weight double")
        .orderBy("bucket").collect()
    )
    weights = {bucket: weight for bucket, weight in rows}
    intercept = weights.pop(-1, 0.0)
    return Model(np.array(list(weights), dtype=np.int64), np.array(list(weights.values()), dtype=np.float64), intercept)


def toxicity_scores(documents: DataFrame, model: Model) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1, higher is likelier toxic) for every row of ``documents``.

    Only ``text`` is looked at, whole. A null text or one without words has the score of the intercept.
    """
    doc_id = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(_scorer(model), f"doc_id {doc_id}, score double")


def _features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Rows and buckets of all words, pairs and skip-grams, repeats included."""
    words = find_words(texts, ALPHANUMERIC, lower=True)
    hashes, row = word_hashes(words), words.row_of_word()
    pairs, in_row = shingle_hashes(hashes, 2), starts_of_full_runs(words, 2)
    wide = starts_of_full_runs(words, 3)
    skips = shingle_hashes(np.stack((hashes[:-2], hashes[2:]), axis=1).ravel(), 2)[::2] if len(hashes) > 2 else hashes[:0]
    rows = np.concatenate((row, row[: len(pairs)][in_row], row[: len(skips)][wide]))
    values = np.concatenate((hashes, pairs[in_row], ~skips[wide]))
    return rows, (values >> np.uint64(64 - BUCKET_BITS)).astype(np.int64)


def _example_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in text_slices(batches):
        rows, buckets = _features(batch.column("text"))
        keys = np.unique((rows << BUCKET_BITS) | buckets)
        offsets = np.searchsorted(keys, np.arange(batch.num_rows + 1) << BUCKET_BITS)
        features = pa.ListArray.from_arrays(
            pa.array(offsets.astype(np.int32)), pa.array((keys & ((1 << BUCKET_BITS) - 1)).astype(np.int32))
        )
        yield pa.RecordBatch.from_arrays(
            [batch.column("draw"), batch.column("toxic").cast(pa.int32()), features], names=["draw", "toxic", "features"]
        )


def _trainer(ftrl: Ftrl) -> Callable:
    """FTRL-proximal over all examples; gives the nonzero weights, the intercept as bucket -1."""

    def train(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        examples = [
            (np.append(x, 1 << BUCKET_BITS), y)
            for batch in batches
            for x, y in zip(_lists(batch.column("features")), batch.column("toxic").to_pylist())
        ]
        z, n = np.zeros((2, (1 << BUCKET_BITS) + 1))
        penalty = np.full(len(z), ftrl.l1)
        penalty[-1] = 0.0

        def weights(at: np.ndarray | slice) -> np.ndarray:
            strong = np.sign(z[at]) * np.maximum(np.abs(z[at]) - penalty[at], 0.0)
            return -strong / ((ftrl.beta + np.sqrt(n[at])) / ftrl.alpha + ftrl.l2)

        for _ in range(ftrl.passes):
            for at, toxic in examples:
                w = weights(at)
                gradient = _probability(w.sum()) - toxic
                grown = n[at] + gradient * gradient
                z[at] += gradient - (np.sqrt(grown) - np.sqrt(n[at])) / ftrl.alpha * w
                n[at] = grown
        learnt = weights(slice(None))
        buckets = np.flatnonzero(learnt)
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.where(buckets == len(z) - 1, -1, buckets).astype(np.int32)), pa.array(learnt[buckets])],
            names=["bucket", "weight"],
        )

    return train


def _lists(column: pa.ListArray) -> Iterator[np.ndarray]:
    offsets, values = column.offsets.to_numpy(), column.values.to_numpy()
    return (values[a:b] for a, b in zip(offsets[:-1], offsets[1:]))


def _probability(total: float | np.ndarray) -> float | np.ndarray:
    return 1.0 / (1.0 + np.exp(-np.clip(total, -30.0, 30.0)))


def _scorer(model: Model) -> Callable:
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights = np.zeros(1 << BUCKET_BITS)
        weights[model.buckets] = model.weights
        for batch in text_slices(batches):
            rows, buckets = _features(batch.column("text"))
            known = weights[buckets] != 0
            keys = np.unique((rows[known] << BUCKET_BITS) | buckets[known])
            sums = np.bincount(
                keys >> BUCKET_BITS, weights[keys & ((1 << BUCKET_BITS) - 1)], minlength=batch.num_rows
            )
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(_probability(sums + model.intercept))], names=["doc_id", "score"]
            )

    return score
