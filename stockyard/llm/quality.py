"""Text quality by the votes of the most similar labelled texts.

A text is described by the shapes of its characters (small letter, capital, digit,
each other mark), counted in overlapping windows. Latent semantic analysis of the
labelled texts turns these counts into short vectors; a new text is compared with
every labelled vector, and each votes for its own label by its similarity.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import DoubleType, IntegerType, StructField, StructType

from stockyard.llm import sampling, text_arrays

BUCKETS = 1024
#: Letters by case, digits and every other ASCII mark by itself.
_SHAPES = np.array([97 if b >= 128 or 97 <= b <= 122 else 65 if 65 <= b <= 90 else 48 if 48 <= b <= 57 else b
                    for b in range(256)], dtype=np.uint32)


def shape_counts(data: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Counts of hashed windows of two to four character shapes in each row (float32)."""
    n = len(rows) - 1
    counts = np.zeros(n * BUCKETS, dtype=np.float32)
    codes = _SHAPES[data]
    base = np.repeat(np.arange(n, dtype=np.int64) * BUCKETS, np.diff(rows))
    grams = codes
    for size in (2, 3, 4):
        if len(data) < size:
            break
        grams = grams[:-1] * np.uint32(131) + codes[size - 1:]
        inside = base[:len(grams)] == base[size - 1:]
        hashed = ((grams * np.uint32(2654435761)) >> np.uint32(22)).astype(np.int64)
        counts += np.bincount((base[:len(grams)] + hashed)[inside], minlength=len(counts))
    return counts.reshape(n, BUCKETS)


def _unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)


def _shares(counts: np.ndarray) -> np.ndarray:
    """Square roots of the share each window has of its text, so that length does not matter."""
    return np.sqrt(counts / np.maximum(counts.sum(axis=1, keepdims=True), 1))


@dataclass
class QualityModel:
    """Weights of the windows, the latent axes, and the labelled vectors that vote."""

    weights: np.ndarray
    axes: np.ndarray
    neighbours: np.ndarray
    labels: np.ndarray
    sharpness: float

    def scores(self, counts: np.ndarray) -> np.ndarray:
        """Share of label 1 in the similarity-weighted votes for each text."""
        if not len(self.labels):
            return np.full(len(counts), 0.5)
        vectors = _unit((_shares(counts) * self.weights) @ self.axes)
        votes = np.exp(self.sharpness * (vectors @ self.neighbours.T - 1))
        return (votes @ self.labels) / np.maximum(votes.sum(axis=1), 1e-30)


def fit(counts: np.ndarray, labels: np.ndarray, rank: int = 48, sharpness: float = 60.0) -> QualityModel:
    """Latent semantic analysis of the labelled texts, whose vectors become the voters."""
    shares = _shares(counts)
    weights = np.log((1 + len(counts)) / (1 + (counts > 0).sum(axis=0))).astype(np.float32) + 1
    weighted = shares * weights
    _, vectors = np.linalg.eigh((weighted.T @ weighted).astype(np.float64))
    axes = np.ascontiguousarray(vectors[:, ::-1][:, :rank], dtype=np.float32)
    return QualityModel(weights, axes, _unit(weighted @ axes).astype(np.float32), labels.astype(np.float32), sharpness)


def train(labelled: DataFrame, size: int = 2000) -> QualityModel:
    """Learn from about ``size`` rows of ``labelled`` (doc_id, text, quality); null labels are left out."""
    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, data, rows in text_arrays.blocks(batch.column("text"), most_rows=512):
                counts = shape_counts(data, rows)
                part = batch.slice(row, len(counts))
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), part.column("quality"), pa.array([x.tobytes() for x in counts], pa.binary())],
                    names=["doc_id", "quality", "counts"])

    rows = labelled.select("doc_id", "text", "quality").filter("quality is not null")
    kinds = {name: labelled.schema[name].dataType.simpleString() for name in ("doc_id", "quality")}
    sample = sampling.about(rows, size).mapInArrow(
        features, f"doc_id {kinds['doc_id']}, quality {kinds['quality']}, counts binary").collect()
    sample.sort(key=lambda r: (str(r.doc_id), r.quality, bytes(r.counts)))
    counts = np.frombuffer(b"".join(bytes(r.counts) for r in sample), np.float32).reshape(len(sample), BUCKETS)
    labels = np.array([r.quality for r in sample])
    del sample  # the counts are a copy; the rows would double what the driver holds
    return fit(counts, labels)


def with_quality(docs: DataFrame, model: QualityModel, threshold: float = 0.7) -> DataFrame:
    """All columns of ``docs`` (with text), followed by ``score`` and ``predicted``.

    ``score`` is between 0 and 1, higher for better text; ``predicted`` is 1 from
    ``threshold`` on. Null and empty texts share the score of a text without any
    characters; without labelled texts every score is 0.5. Columns of ``docs`` that
    bear the names of the new ones are left out. Each row gives one.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    kept = docs.select([name for name in docs.columns if name not in ("score", "predicted")])

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, data, rows in text_arrays.blocks(batch.column("text"), most_rows=512):
                scores = np.clip(shared.value.scores(shape_counts(data, rows)).astype(np.float64), 0, 1)
                yield pa.RecordBatch.from_arrays(
                    [*batch.slice(row, len(scores)).columns, pa.array(scores), pa.array((scores >= threshold).astype(np.int32))],
                    names=[*batch.schema.names, "score", "predicted"])

    return kept.mapInArrow(predict, StructType([*kept.schema.fields, StructField("score", DoubleType()),
                                                StructField("predicted", IntegerType())]))


def score_quality(docs: DataFrame, model: QualityModel, threshold: float = 0.7) -> DataFrame:
    """Quality of every whole text in ``docs`` (doc_id, text), by :func:`with_quality`: doc_id, score, predicted."""
    return with_quality(docs.select("doc_id", "text"), model, threshold).drop("text")
