"""Quality of documents from random-indexing word vectors and a small neural network.

Every word has a fixed sparse random index vector. The vector of a word is the sum
of the index vectors of its neighbours over the whole corpus, so words used alike
get similar vectors. Words are counted in a fixed number of buckets; each task
sums its own documents, and what is added up between tasks does not grow with the
corpus. Shapes of words, as letters, capitals, digits and signs, are indexed in
the same way, for words that are seen once.

A document is the mean of its word and shape vectors. A network with one hidden
layer turns it into a probability, whose temperature is set on rows kept apart.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from evlens.llm.arrays import Words, large_strings, run_hashes, text_slices, words_of
from evlens.llm.labels import weights

BUCKET_BITS = 13
DIMENSIONS = 24
PARTS = 16
HIDDEN = 24

_CLASS = np.arange(256, dtype=np.uint64) + np.uint64(10)
_CLASS[ord("a") : ord("z") + 1] = 1
_CLASS[128:] = 1
_CLASS[ord("A") : ord("Z") + 1] = 2
_CLASS[ord("0") : ord("9") + 1] = 3
_CLASS[[0x20, *range(0x09, 0x0E)]] = 0


class QualityModel(NamedTuple):
    vectors: np.ndarray  # words, then shapes
    layers: list[np.ndarray]
    temperature: float


def _buckets(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Bucket of every word and of every word's shape."""
    shift = np.uint64(64 - BUCKET_BITS)
    if not len(words.starts):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    kinds = _CLASS[words.data]
    kept = kinds > 0
    kept[1:] &= kinds[1:] != kinds[:-1]
    kept[words.starts] = True
    starts = (np.cumsum(kept) - 1)[words.starts]
    shapes = run_hashes(kinds[kept], starts)
    return (words.hashes >> shift).astype(np.int64), (shapes >> shift).astype(np.int64) + (1 << BUCKET_BITS)


def _index(bucket: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
    """The two places of a bucket's index vector that are not zero, with their signs."""
    mixed = (bucket + 1) * 2654435761 & 0xFFFFFFFF
    return [((mixed >> s) % DIMENSIONS, 1.0 - 2 * ((mixed >> (s + 9)) & 1)) for s in (3, 15)]


def word_vectors(docs: DataFrame, text: str = "text") -> np.ndarray:
    """One vector for each bucket of words and of shapes, from all documents."""
    size = 2 << BUCKET_BITS

    def gather(batches):
        total = np.zeros(size * DIMENSIONS)
        for batch in batches:
            for part in text_slices(batch, 0):
                words = words_of(part.column(0))
                owner = np.repeat(np.arange(part.num_rows), words.counts())
                together = owner[1:] == owner[:-1]
                for bucket in _buckets(words):
                    left, right = bucket[:-1][together], bucket[1:][together]
                    for word, neighbour in ((left, right), (right, left)):
                        for place, sign in _index(neighbour):
                            total += np.bincount(word * DIMENSIONS + place, sign, len(total))
        parts = [x.astype(np.float64).tobytes() for x in np.split(total, PARTS)]
        yield pa.record_batch([pa.array(range(PARTS), pa.int32()), pa.array(parts, pa.binary())], names=["part", "sums"])

    def add(table: pa.Table) -> pa.Table:
        total = sum(np.frombuffer(x.as_py()) for x in table.column("sums"))
        return pa.table({"part": table.column("part")[:1], "sums": pa.array([total.tobytes()], pa.binary())})

    schema = "part int, sums binary"
    sums = docs.select(text).mapInArrow(gather, schema).groupBy("part").applyInArrow(add, schema).orderBy("part").collect()
    if not sums:
        return np.zeros((size, DIMENSIONS), np.float32)
    found = np.concatenate([np.frombuffer(r.sums) for r in sums]).reshape(size, DIMENSIONS)
    length = np.linalg.norm(found, axis=1, keepdims=True)
    return (found / np.maximum(length, 1e-9)).astype(np.float32)


def _features(texts: pa.Array, vectors: np.ndarray) -> np.ndarray:
    """Mean word and shape vector of each text and the lengths of the two; zeros without words."""
    out = []
    for part in text_slices(pa.record_batch([large_strings(texts)], names=["text"]), 0):
        words = words_of(part.column(0))
        counts = words.counts()
        filled = np.flatnonzero(counts)
        pooled = np.zeros((part.num_rows, 2, DIMENSIONS), np.float32)
        for kind, bucket in enumerate(_buckets(words)):
            if len(filled):
                pooled[filled, kind] = np.add.reduceat(vectors[bucket], words.first[filled]) / counts[filled, None]
        lengths = np.linalg.norm(pooled, axis=2)
        out.append(np.concatenate([pooled.reshape(part.num_rows, -1), lengths], axis=1))
    return np.concatenate(out) if out else np.zeros((0, 2 * DIMENSIONS + 2), np.float32)


def _logits(x: np.ndarray, layers: list[np.ndarray]) -> np.ndarray:
    scale, a, b, c, d = layers
    return np.maximum(x * scale @ a + b, 0) @ c + d


def _train(x, y, importance, rng, epochs: int = 60, batch: int = 64) -> list[np.ndarray]:
    """Both layers by stochastic gradient steps with adapted step lengths."""
    scale = 1 / np.maximum(x.std(0), 1e-3)
    layers = [rng.normal(0, 0.2, (x.shape[1], HIDDEN)), np.zeros(HIDDEN), rng.normal(0, 0.2, HIDDEN), np.zeros(1)]
    memory = [(np.zeros_like(w), np.zeros_like(w)) for w in layers]
    step, x = 0, x * scale
    for _ in range(epochs):
        for part in np.array_split(rng.permutation(len(x)), max(1, len(x) // batch)):
            step += 1
            hidden = np.maximum(x[part] @ layers[0] + layers[1], 0)
            p = 1 / (1 + np.exp(-np.clip(hidden @ layers[2] + layers[3], -30, 30)))
            error = importance[part] * (p - y[part]) / len(part)
            back = np.outer(error, layers[2]) * (hidden > 0)
            slopes = [x[part].T @ back + 1e-4 * layers[0], back.sum(0), hidden.T @ error, error.sum(keepdims=True)]
            for i, (w, g) in enumerate(zip(layers, slopes)):
                mean, square = memory[i]
                mean += 0.1 * (g - mean)
                square += 0.01 * (g * g - square)
                w -= 0.01 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
    return [scale, *layers]


def fit_quality(vectors: np.ndarray, sample: DataFrame, seed: int = 23) -> QualityModel:
    """Fit on a bounded sample (see `labelled_sample`). Without both classes, every score is the class that there is."""
    rows = sample.select("sample_text", "sample_label", "sample_share").toPandas().sort_values(["sample_text", "sample_label"])
    y = rows.sample_label.to_numpy(np.float64)
    width = 2 * DIMENSIONS + 2
    if len(np.unique(y)) < 2:
        sure = np.array([8.0 if y.sum() else -8.0])
        return QualityModel(vectors, [np.zeros(width), np.zeros((width, HIDDEN)), np.zeros(HIDDEN), np.zeros(HIDDEN), sure], 1.0)
    importance = weights(y, rows.sample_share.to_numpy(np.float64))
    x = _features(pa.array(rows.sample_text, pa.string()), vectors).astype(np.float64)
    rng = np.random.default_rng(seed)
    apart = rng.random(len(y)) < 0.2
    if len(np.unique(y[~apart])) < 2:
        apart[:] = False
    layers = _train(x[~apart], y[~apart], importance[~apart], rng)
    judged = apart if apart.any() else ~apart
    logits = _logits(x[judged], layers)

    def loss(temperature: float) -> float:
        signed = np.where(y[judged] > 0, logits, -logits) / temperature
        return float((importance[judged] * np.logaddexp(0, -signed)).sum())

    return QualityModel(vectors, layers, float(min(np.geomspace(0.5, 20, 60), key=loss)))


def quality(text: Column, model: QualityModel) -> Column:
    """Probability that the text is of good quality. Null and empty texts get the score of a text without any sign."""

    @F.arrow_udf(T.DoubleType())
    def score(texts: pa.Array) -> pa.Array:
        logits = _logits(_features(texts, model.vectors), model.layers) / model.temperature
        return pa.array(1 / (1 + np.exp(-np.clip(logits, -30, 30))))

    return score(text)
