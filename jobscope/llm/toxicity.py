"""Toxicity scores by logistic regression over hashed word n-grams and skip-grams.

The model is fitted by FTRL-proximal: every coordinate has its own learning rate, and
the L1 term leaves weights at zero until their gradients agree often enough.  What
remains is a short list of slots and weights that any executor can hold.

Features are the distinct words, word pairs, and pairs with one word between them, all
lower-cased and hashed to ``2 ** SLOT_BITS`` slots.  Insults also come in many inflected
forms, each too rare to learn: so a word beginning is a feature too once the text repeats it.

Results for odd rows: a null or empty text has only the intercept's score; labels other
than 0 and 1 are ignored; a document labelled more than once counts as toxic if any of
its labels says so; without labels every score is 0.5.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobscope.llm.decontamination import split_words

SLOT_BITS = 22
#: Bytes in a word's beginning, and how often a text must use it; each count is a feature.
STEM_BYTES = 6
STEM_COUNTS = (2, 3)
#: Most labelled documents to learn from; those with the smallest hashed ids are taken.
TRAINING_ROWS = 25_000
PASSES = 8
LEARNING_RATE, SMOOTHING, L1, L2 = 3.0, 1.0, 3.0, 0.0

PAIR, SKIP = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xD6E8FEB86659FD93)


def slots(text: str | None) -> np.ndarray:
    """The distinct feature slots of a text; slot 0 is the intercept."""
    found = split_words((text or "").lower())
    words = np.array([zlib.crc32(w) for w in found], np.uint64)
    stems, uses = np.unique(np.array([zlib.crc32(w[:STEM_BYTES]) for w in found], np.uint64), return_counts=True)
    spread = words * PAIR
    hashed = np.concatenate((
        spread,
        (spread[:-1] ^ words[1:]) * SKIP,
        (spread[:-2] + words[2:]) * SKIP * PAIR,
        *((stems[uses >= n] + np.uint64(n << 32)) * SKIP for n in STEM_COUNTS),
    ))
    return np.unique(np.concatenate(([0], hashed >> np.uint64(64 - SLOT_BITS))).astype(np.int64))


def sigmoid(x: float) -> float:
    return float(1 / (1 + np.exp(-np.clip(x, -35, 35))))


def fit(features: list[np.ndarray], toxic: list[int]) -> np.ndarray:
    """Weights for every slot after some passes over the texts' slots in the given order."""
    z, n = np.zeros(1 << SLOT_BITS), np.zeros(1 << SLOT_BITS)

    def weights(at: np.ndarray | slice) -> np.ndarray:
        shrunk = np.sign(z[at]) * np.maximum(np.abs(z[at]) - L1, 0)
        return -shrunk / ((SMOOTHING + np.sqrt(n[at])) / LEARNING_RATE + L2)

    for _ in range(PASSES):
        for at, label in zip(features, toxic, strict=True):
            own = weights(at)
            slope = sigmoid(own.sum()) - label
            z[at] += slope - (np.sqrt(n[at] + slope * slope) - np.sqrt(n[at])) / LEARNING_RATE * own
            n[at] += slope * slope
    return weights(slice(None))


def train(
    documents: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
    label_col: str = "toxic", rows: int = TRAINING_ROWS,
) -> tuple[np.ndarray, np.ndarray]:
    """The slots and values of the non-zero weights.

    Learns from at most ``rows`` labelled documents, whose slots one task reads in the
    order of their hashed ids.
    """
    order = F.xxhash64("id")
    chosen = (
        labels.filter(F.col(label_col).isin(0, 1) & F.col(id_col).isNotNull())
        .groupBy(F.col(id_col).alias("id"))
        .agg(F.max(label_col).cast("int").alias("label"))
        .orderBy(order, "id")
        .limit(rows)
    )

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        features, toxic = [], []
        for batch in batches:
            features += [np.array(own.values, np.int32) for own in batch.column("slots")]
            toxic += batch.column("label").to_pylist()
        weights = fit(features, toxic)
        at = np.flatnonzero(weights)
        yield pa.RecordBatch.from_pydict({"slot": at, "weight": weights[at]})

    hashed = F.pandas_udf(lambda batch: batch.map(slots), "array<int>")
    found = (
        documents.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
        .join(F.broadcast(chosen), "id")
        .select("id", "label", F.xxhash64("text").alias("digest"), hashed("text").alias("slots"))
        .repartition(1)
        .sortWithinPartitions(order, "id", "digest")
        .select("slots", "label")
        .mapInArrow(learn, "slot long, weight double")
        .toPandas()
    )
    return found["slot"].to_numpy(np.int64), found["weight"].to_numpy(np.float64)


def toxicity(text: Column | str, model: tuple[np.ndarray, np.ndarray]) -> Column:
    """The probability, from 0 to 1, that a text is toxic."""

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        weights = np.zeros(1 << SLOT_BITS)
        weights[model[0]] = model[1]
        for batch in batches:
            yield pd.Series([sigmoid(weights[slots(t)].sum()) for t in batch], dtype="float64")

    return score(text)
