"""Language identification with a string kernel on character n-grams.

Two texts are as alike as the n-grams of one to three bytes that both contain. The
kernel is computed only against a few landmark texts (Nyström approximation), and
one ridge regression per language on those values gives its score.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockyard.llm import sampling, text_arrays

BUCKETS = 8192
UNDETERMINED = "und"
#: Small letters and non-ASCII bytes as they are; everything else as one separator.
_LETTERS = np.where(text_arrays.LETTERS, text_arrays.LOWER, 32)


def presence(data: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """For each row, which hashed n-grams of one to three bytes occur in it (uint8, 0 or 1)."""
    n = len(rows) - 1
    seen = np.zeros(n * BUCKETS, dtype=np.uint8)
    codes = _LETTERS[data].astype(np.uint32)
    base = np.repeat(np.arange(n, dtype=np.int64) * BUCKETS, np.diff(rows))
    grams = codes
    for size in (1, 2, 3):
        if size > 1:
            if len(data) < size:
                break
            grams = grams[:-1] * np.uint32(257) + codes[size - 1:]
        inside = base[:len(grams)] == base[size - 1:]
        hashed = ((grams * np.uint32(2654435761)) >> np.uint32(19)).astype(np.int64)
        seen[(base[:len(grams)] + hashed)[inside]] = 1
    return seen.reshape(n, BUCKETS)


def _unit(seen: np.ndarray) -> np.ndarray:
    """Rows scaled to length one, so that products are kernel values between 0 and 1."""
    return seen / np.sqrt(np.maximum(seen.sum(axis=1, keepdims=True, dtype=np.float32), 1))


@dataclass
class LanguageModel:
    """Landmarks, and for each language the weights of its kernel values."""

    languages: list[str]
    landmarks: np.ndarray
    weights: np.ndarray

    def scores(self, seen: np.ndarray) -> np.ndarray:
        """Regression value of each language (columns) for each text (rows)."""
        return (_unit(seen) @ self.landmarks) @ self.weights


def fit(seen: np.ndarray, languages: list[str], landmarks: int = 256, ridge: float = 1e-3) -> LanguageModel:
    """Kernel ridge regression, one language against the rest, on the Nyström features of ``landmarks`` texts."""
    names = sorted(set(languages))
    units = _unit(seen).astype(np.float32)
    chosen = units[np.linspace(0, len(units) - 1, min(landmarks, len(units))).astype(int)] if names else units
    kernel = (chosen @ chosen.T).astype(np.float64)
    values, vectors = np.linalg.eigh(kernel) if len(kernel) else (np.empty(0), kernel)
    kept = values > 1e-6 * max(values, default=1)
    whiten = vectors[:, kept] / np.sqrt(values[kept])
    features = (units @ chosen.T) @ whiten
    targets = np.where(np.array(languages)[:, None] == np.array(names)[None, :], 1.0, -1.0) if names else np.empty((0, 0))
    penalty = ridge * max(1, len(units)) * np.eye(features.shape[1])
    solved = np.linalg.solve(features.T @ features + penalty, features.T @ targets)
    return LanguageModel(names, np.ascontiguousarray(chosen.T), (whiten @ solved).astype(np.float32))


def train(labelled: DataFrame, size: int = 4000, landmarks: int = 256) -> LanguageModel:
    """Learn from about ``size`` rows of ``labelled`` (doc_id, text, lang); null languages are left out."""
    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, data, rows in text_arrays.blocks(batch.column("text"), most_rows=512):
                packed = np.packbits(presence(data, rows), axis=1)
                part = batch.slice(row, len(packed))
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), part.column("lang"), pa.array([x.tobytes() for x in packed], pa.binary())],
                    names=["doc_id", "lang", "seen"])

    rows = labelled.select("doc_id", "text", "lang").filter(F.col("lang").isNotNull() & F.col("text").isNotNull())
    kind = labelled.schema["doc_id"].dataType.simpleString()
    sample = sampling.about(rows, size).mapInArrow(features, f"doc_id {kind}, lang string, seen binary").collect()
    sample.sort(key=lambda r: (str(r.doc_id), r.lang, bytes(r.seen)))
    packed = np.frombuffer(b"".join(bytes(r.seen) for r in sample), dtype=np.uint8).reshape(len(sample), BUCKETS // 8)
    return fit(np.unpackbits(packed, axis=1), [r.lang for r in sample], landmarks)


def identify(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """The language of every text in ``docs`` (doc_id, text): doc_id, lang_pred and score.

    ``score`` is the winning regression value mapped to 0..1. Null texts, texts without
    any letter, and all texts if the model knows no language, give ``und`` and 0.
    Ties go to the language first in order. Each row is scored, repeated ones too.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        ascii_letters = text_arrays.LETTERS & (np.arange(256) < 128)
        for batch in batches:
            for row, data, rows in text_arrays.blocks(batch.column("text"), most_rows=512):
                part = batch.slice(row, len(rows) - 1)
                counts = np.diff(np.r_[0, np.cumsum(ascii_letters[data])][rows])
                lettered = counts > 0
                for i in np.flatnonzero(~lettered & (np.diff(rows) > 0)).tolist():
                    lettered[i] = any(map(str.isalpha, part.column("text")[i].as_py()))
                names, best = np.full(len(part), UNDETERMINED, dtype=object), np.zeros(len(part))
                if known.languages:
                    scores = known.scores(presence(data, rows))
                    top = scores.argmax(axis=1)
                    names[lettered] = np.array(known.languages, dtype=object)[top[lettered]]
                    best[lettered] = np.clip((scores.max(axis=1)[lettered] + 1) / 2, 0, 1)
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array(names, pa.string()), pa.array(best, pa.float64())],
                    names=["doc_id", "lang_pred", "score"])

    return docs.select("doc_id", "text").mapInArrow(
        predict, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, lang_pred string, score double")
