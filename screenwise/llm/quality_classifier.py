"""Quality of whole texts by a small convolutional network over bytes.

The network is plain NumPy.  Its filters look at six bytes in a row; their
responses are max-pooled over chunks of 256 bytes that overlap by half and cover
the whole document.  Each chunk gets a value from its pooled responses, and the
mean and the lowest value of all chunks give the document's probability.

It is fitted on a bounded sample of labelled documents and then scores every
document.  Only the text is an input.  A null text counts as empty; an empty
text gets the score that the network gives to a chunk of padding.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from screenwise.session import ship_library

FILTERS, WIDTH = 24, 6
HALF_CHUNK = 128
#: Labelled documents that the network is fitted on, for each of the two labels.
SAMPLE_DOCUMENTS = 1_500
#: Characters that a document gives to the fit.  A longer one gives excerpts, spread
#: evenly over its whole text; scoring always reads all of it.
SAMPLE_CHARS, EXCERPTS = 50_000, 20
STEPS, BATCH, RATE, SEED = 700, 96, 0.01, 11
MIN_SCORE = 0.3
_SLICE = 64 * HALF_CHUNK


@dataclass
class Network:
    """Filter tables (position, byte, filter), chunk weights, and how the values of
    all chunks combine."""

    tables: np.ndarray
    weights: np.ndarray
    bias: float
    combine: np.ndarray

    def chunk_values(self, text: str | None) -> np.ndarray:
        """One value for each chunk of a text; padding is zero bytes."""
        data = (text or "").encode("utf-8", "surrogatepass")
        halves = max(2, -(-len(data) // HALF_CHUNK))
        padded = np.zeros(halves * HALF_CHUNK + WIDTH - 1, dtype=np.uint8)
        padded[: len(data)] = np.frombuffer(data, dtype=np.uint8)
        pooled = []
        for at in range(0, halves * HALF_CHUNK, _SLICE):
            n = min(_SLICE, halves * HALF_CHUNK - at)
            response = self.tables[0].take(padded[at : at + n], axis=0)
            for k in range(1, WIDTH):
                response += self.tables[k].take(padded[at + k : at + k + n], axis=0)
            pooled.append(response.reshape(-1, HALF_CHUNK, response.shape[1]).max(axis=1))
        half = np.concatenate(pooled)
        return np.maximum(np.maximum(half[:-1], half[1:]), 0) @ self.weights + self.bias

    def score(self, texts: list[str | None]) -> np.ndarray:
        values = [self.chunk_values(t) for t in texts]
        summary = np.array([(v.mean(), v.min(), 1.0) for v in values]).reshape(-1, 3)
        return 1 / (1 + np.exp(-np.clip(summary @ self.combine, -30, 30)))


def _logistic(features: np.ndarray, labels: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Weighted logistic regression with a small ridge, by Newton steps."""
    w = np.zeros(features.shape[1])
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(features @ w, -30, 30)))
        gradient = features.T @ (weights * (p - labels)) + 0.1 * w
        curvature = (features * (weights * p * (1 - p))[:, None]).T @ features + 0.1 * np.eye(len(w))
        w -= np.linalg.solve(curvature, gradient)
    return w


def fit_network(texts: list[str], labels: np.ndarray, share_good: float) -> Network:
    """Fit on whole texts, drawing random chunks of both labels equally often.

    ``share_good`` is the share of label 1 among all labelled documents, which
    the probabilities should reflect.
    """
    rng = np.random.default_rng(SEED)
    tables = rng.normal(0, 0.3, (WIDTH, 256, FILTERS)).astype(np.float32)
    weights, bias = np.zeros(FILTERS, dtype=np.float32), np.zeros(1, dtype=np.float32)
    net = Network(tables, weights, 0.0, np.array([1.0, 0.0, 0.0]))
    share = share_good if 0 < share_good < 1 else 0.5
    groups = [np.flatnonzero(labels == k) for k in (0, 1)]
    if not all(len(g) for g in groups):  # one label only: nothing to tell apart
        net.combine = np.array([0.0, 0.0, 3.0 if len(groups[1]) else -3.0 if len(groups[0]) else 0.0])
        return net
    length = 2 * HALF_CHUNK
    data = [np.frombuffer(t.encode("utf-8", "surrogatepass").ljust(length, b"\0") + b"\0" * (WIDTH - 1), dtype=np.uint8) for t in texts]
    parameters = [tables, weights, bias]
    first, second = ([np.zeros_like(p) for p in parameters] for _ in range(2))
    at, row, column = np.arange(length + WIDTH - 1), np.arange(BATCH)[:, None], np.arange(FILTERS)[None, :]
    for step in range(1, STEPS + 1):
        chosen = np.concatenate([rng.choice(g, BATCH // 2) for g in groups])
        target = np.repeat([0.0, 1.0], BATCH // 2)
        starts = [rng.integers(0, len(data[i]) - length - WIDTH + 2) for i in chosen]
        chunk = np.stack([data[i][s + at] for i, s in zip(chosen, starts, strict=True)])
        response = sum(tables[k][chunk[:, k : k + length]] for k in range(WIDTH))
        place = response.argmax(axis=1)
        pooled = np.maximum(response[row, place, column], 0)
        error = (1 / (1 + np.exp(-(pooled @ weights + bias))) - target) / BATCH
        back = error[:, None] * weights[None, :] * (pooled > 0)
        change = [np.zeros_like(tables), pooled.T @ error + 1e-4 * weights, error.sum(keepdims=True)]
        for k in range(WIDTH):
            np.add.at(change[0][k], (chunk[row, place + k], np.broadcast_to(column, place.shape)), back)
        rate = RATE * (1 - 0.9 * step / STEPS)
        for p, c, m, v in zip(parameters, change, first, second, strict=True):
            m += 0.1 * (c - m)
            v += 0.01 * (c * c - v)
            p -= rate * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.99**step)) + 1e-7)
    net.bias = float(bias[0])
    values = [net.chunk_values(t) for t in texts]
    summary = np.array([(v.mean(), v.min(), 1.0) for v in values])
    balance = np.where(labels == 1, share / len(groups[1]), (1 - share) / len(groups[0])) * len(labels)
    net.combine = _logistic(summary, labels, balance)
    return net


def in_held_out_fold(doc_id: Column, folds: int = 5) -> Column:
    """Whether a document belongs to the fold that is never learned from."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % folds == 0, F.lit(False))


def excerpts(text: Column) -> Column:
    """The text itself, or equal parts of a long one from its beginning to its end."""
    size, length = SAMPLE_CHARS // EXCERPTS, F.length(text)
    starts = F.transform(F.sequence(F.lit(0), F.lit(EXCERPTS - 1)), lambda k: (k * ((length - size) / (EXCERPTS - 1))).cast("int") + 1)
    parts = F.transform(starts, lambda at: F.substring(text, at, F.lit(size)))
    return F.when(length > SAMPLE_CHARS, F.array_join(parts, "")).otherwise(text)


def score_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """One row per document: ``doc_id``, ``held_out``, ``score``, ``predicted``."""
    ship_library(docs.sparkSession)
    known = labels.where(F.col("quality").isin(0, 1) & F.col("doc_id").isNotNull() & ~in_held_out_fold(F.col("doc_id")))
    known = known.groupBy("doc_id").agg(F.max("quality").alias("quality"))
    counts = {r["quality"]: r["count"] for r in known.groupBy("quality").count().collect()}
    usable = docs.where(F.length("text") > 0).select("doc_id", excerpts(F.col("text")).alias("text"))
    drawn = None
    for label in (0, 1):
        part = known.where(F.col("quality") == label).orderBy(F.xxhash64("doc_id"), "doc_id").limit(SAMPLE_DOCUMENTS)
        drawn = part if drawn is None else drawn.union(part)
    sample = usable.join(F.broadcast(drawn), "doc_id").orderBy("doc_id", "text").select("text", "quality").limit(2 * SAMPLE_DOCUMENTS).toArrow()
    net = fit_network(sample["text"].to_pylist(), sample["quality"].to_numpy(), counts.get(1, 0) / max(1, sum(counts.values())))
    kind = dict(docs.dtypes)["doc_id"]

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(net.score(batch.column(1).to_pylist()))], ["doc_id", "score"])

    scored = docs.select("doc_id", "text").mapInArrow(score, f"doc_id {kind}, score double")
    predicted = (F.col("score") >= MIN_SCORE).cast("int")
    return scored.select("doc_id", in_held_out_fold(F.col("doc_id")).alias("held_out"), "score", predicted.alias("predicted"))
