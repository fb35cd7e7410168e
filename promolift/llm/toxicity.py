"""Toxicity scores: FTRL-proximal logistic regression over hashed n-grams and skip-grams.

Features are the distinct words, word pairs and pairs with one word between
them, hashed into 2^20 coordinates.  Each coordinate has its own learning rate
and an L1 penalty, so nearly all weights end up exactly zero.  What remains is
a few thousand numbers that travel to every task, however large the corpus.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from promolift.llm.language_id import held_out
from promolift.llm.text_arrays import TextSlice, mix, split_words, text_slices

COORDINATES = 1 << 20

# The classifier is fitted on at most about this many labelled texts.
TRAINING_TEXTS = 12_000
EPOCHS = 6

# Rate and penalties of the follow-the-regularised-leader updates.
ALPHA, BETA, L1, L2 = 5.0, 1.0, 8.0, 0.0

# Toxic texts are the rarer ones; each counts this many times.
TOXIC_WEIGHT = 4.0

TOXIC_FROM = 0.7

# Everything but digits, letters and the bytes of non-ASCII characters.
NOT_WORD = np.zeros(256, bool)
NOT_WORD[:0x30] = NOT_WORD[0x3A:0x61] = NOT_WORD[0x7B:0x80] = True
NOT_WORD[0x41:0x5B] = False  # capitals, read as small letters


def features(part: TextSlice) -> tuple[np.ndarray, np.ndarray]:
    """Rows and coordinates of all words, pairs and skip-pairs of a slice, repeats included."""
    words = split_words(part, NOT_WORD, lower=True)
    rows, h = words.row_of(), words.hashes
    all_rows, all_hashes = [rows], [h]
    for gap in (1, 2):
        same = rows[gap:] == rows[:-gap]
        all_rows.append(rows[gap:][same])
        all_hashes.append(mix(h[:-gap] * np.uint64(2 * gap + 1) + h[gap:])[same])
    return np.concatenate(all_rows), (np.concatenate(all_hashes) >> np.uint64(44)).astype(np.int64)


def _distinct(rows: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    pairs = np.unique(rows * COORDINATES + at)
    return pairs // COORDINATES, pairs % COORDINATES


class FollowTheLeader:
    """Per-coordinate FTRL-proximal state; the last coordinate is the intercept, free of L1."""

    def __init__(self) -> None:
        self.z = np.zeros(COORDINATES + 1)
        self.n = np.zeros(COORDINATES + 1)

    def weights(self, at: np.ndarray | slice = slice(None)) -> np.ndarray:
        z, n = self.z[at], self.n[at]
        l1 = np.full(len(z), L1)
        l1[-1] = 0
        w = -(z - np.sign(z) * l1) / ((BETA + np.sqrt(n)) / ALPHA + L2)
        return np.where(np.abs(z) > l1, w, 0)

    def learn(self, at: np.ndarray, label: int) -> None:
        at = np.append(at, COORDINATES)
        w = self.weights(at)
        g = (_logistic(w.sum()) - label) * (TOXIC_WEIGHT if label else 1)
        n = self.n[at]
        sigma = (np.sqrt(n + g * g) - np.sqrt(n)) / ALPHA
        self.z[at] += g - sigma * w
        self.n[at] = n + g * g


def _logistic(x: np.ndarray | float) -> np.ndarray | float:
    return 1 / (1 + np.exp(-np.clip(x, -35, 35)))


def fit(labelled: DataFrame, text: str = "text", label: str = "toxic") -> tuple[np.ndarray, np.ndarray]:
    """Non-zero coordinates and their weights, learned from the labelled texts given.

    Tasks turn the texts into coordinates; the driver gets those of at most
    about ``TRAINING_TEXTS`` texts, which the caller sees to.
    """

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found: list[bytes] = []
            for part in text_slices(batch.column(0)):
                rows, at = _distinct(*features(part))
                edges = np.searchsorted(rows, np.arange(part.rows + 1))
                found += [at[a:b].astype(np.int32).tobytes() for a, b in zip(edges[:-1], edges[1:])]
            yield pa.RecordBatch.from_arrays([pa.array(found, pa.binary()), batch.column(1)], names=["at", "label"])

    rows = labelled.select(text, F.col(label).cast("int")).mapInArrow(hashed, "at binary, label int").collect()
    examples = sorted((bytes(r.at), r.label) for r in rows)
    model, rng = FollowTheLeader(), np.random.default_rng(0)
    for _ in range(EPOCHS):
        for i in rng.permutation(len(examples)):
            model.learn(np.frombuffer(examples[i][0], np.int32), examples[i][1])
    weights = model.weights()
    at = np.flatnonzero(weights)
    return at, weights[at].astype(np.float32)


def score(
    df: DataFrame, at: np.ndarray, weights: np.ndarray, text: str = "text", score: str = "score"
) -> DataFrame:
    """``df`` with the chance that a text is toxic, from 0 to 1, in place of the text.

    Null is scored as the empty text: by the intercept, or 0.5 if nothing was learned.
    """
    kept = [c for c in df.columns if c != text]
    schema = df.select(*kept).schema.add(score, "double")

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        dense = np.zeros(COORDINATES + 1, np.float32)
        dense[at] = weights
        for batch in batches:
            total = np.full(batch.num_rows, float(dense[-1]))
            for part in text_slices(batch.column(text)):
                rows, found = features(part)
                counts = dense[found] != 0
                rows, found = _distinct(rows[counts], found[counts])
                total[part.first : part.first + part.rows] += np.bincount(rows, dense[found], part.rows)
            arrays = [*(batch.column(c) for c in kept), pa.array(_logistic(total))]
            yield pa.RecordBatch.from_arrays(arrays, names=schema.names)

    return df.mapInArrow(scored, schema)


def training_labels(labels: DataFrame, key: str = "doc_id", label: str = "toxic") -> DataFrame:
    """One label for each key, thinned by a hash of the key to about ``TRAINING_TEXTS``.

    A key with contradictory labels counts as toxic; rows without key or label don't count.
    """
    known = labels.where(F.col(key).isNotNull() & F.col(label).isNotNull())
    share = min(1.0, TRAINING_TEXTS / max(1, known.count()))
    draw = F.pmod(F.xxhash64(F.col(key), F.lit("toxic")), F.lit(1 << 30)) / F.lit(1 << 30)
    return known.where(draw < share).groupBy(key).agg(F.max(label).alias(label))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """The toxicity of every document, learned from two thirds of the labelled ones."""
    documents = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{folder}/labels.parquet").select("doc_id", "toxic")
    # The labels are thinned to a fixed number, so they fit into every task.
    chosen = F.broadcast(training_labels(labels.where(~held_out("doc_id", 3, 1))))
    model = fit(documents.join(chosen, "doc_id").select("text", "toxic"))
    out = score(documents.select("doc_id", held_out("doc_id", 3, 1).alias("held_out"), "text"), *model)
    return out.withColumn("predicted", (F.col("score") >= TOXIC_FROM).cast("int"))
