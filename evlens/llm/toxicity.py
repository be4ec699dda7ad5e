"""Toxicity of documents from the character n-grams of their words.

Every word is the bag of its character n-grams, so a misspelling or an inflection
that was never seen still shares most of its vectors with known words. The
vectors of a passage are averaged and go into a linear softmax; both are trained
together. Insults are few even in toxic documents, so the text is judged in short
passages and the worst one decides. As labels are known for whole documents only,
training alternates between choosing each document's worst passage and learning
from the chosen passages.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from evlens.llm.arrays import large_strings, text_slices
from evlens.llm.labels import weights

SIZES = (3, 4, 5)
BUCKET_BITS = 18
PASSAGE_WORDS = 8
DIMENSIONS = 8


class ToxicityModel(NamedTuple):
    """What scoring needs: as everything is linear, each n-gram's vector is reduced to its share of the logit."""

    logits: np.ndarray
    bias: float
    scale: float
    shift: float


class _Letters(NamedTuple):
    codes: np.ndarray
    solid: np.ndarray
    passages: np.ndarray  # where the letters of each passage start
    first: np.ndarray  # index of each text's first passage, and the total at the end


def _letters(texts: pa.Array) -> _Letters:
    lowered = [t.lower() for t in texts.to_pylist()]
    joined = "\n" + "".join(t + "\n" for t in lowered) + "\n" * max(SIZES)
    codes = np.frombuffer(joined.encode("utf-32-le", "surrogatepass"), np.uint32)
    offsets = np.cumsum([1, *(len(t) + 1 for t in lowered)])
    solid = (codes != 32) & ((codes < 9) | (codes > 13))
    starts = np.flatnonzero(solid[1:] & ~solid[:-1])
    word = np.searchsorted(starts, offsets - 1)
    number = np.arange(len(starts)) - np.repeat(word[:-1], np.diff(word))
    passages = starts[number % PASSAGE_WORDS == 0]
    return _Letters(codes, solid, passages, np.searchsorted(passages, offsets - 1))


def _buckets(x: _Letters):
    """For each size, the bucket of the n-gram from each letter on, and whether it lies in one word."""
    value, inner = x.codes * np.uint32(0x9E3779B1), np.ones(len(x.codes), bool)
    for k in range(1, max(SIZES)):
        value = (value[:-1] ^ (value[:-1] >> np.uint32(15))) * np.uint32(0x85EBCA6B) + x.codes[k:]
        if k + 1 in SIZES:
            inner_k = inner[: len(value)]
            yield (value * np.uint32(0xC2B2AE35)) >> np.uint32(32 - BUCKET_BITS), inner_k & x.solid[1 : len(value) + 1]
        inner = inner[: len(value)] & x.solid[k : len(value) + k]


def _worst(x: _Letters, logits: np.ndarray, bias: float) -> tuple[np.ndarray, np.ndarray]:
    """Logit of every passage, and of each text: its highest passage, or the bias if it has no words."""
    out = np.full(len(x.first) - 1, bias, np.float64)
    if not len(x.passages):
        return np.zeros(0), out
    total, count = np.zeros(len(x.codes), np.float32), np.zeros(len(x.codes), np.float32)
    for bucket, inner in _buckets(x):
        total[: len(bucket)] += logits[bucket] * inner
        count[: len(bucket)] += inner
    each = np.add.reduceat(total, x.passages) / np.maximum(np.add.reduceat(count, x.passages), 1) + bias
    filled = np.flatnonzero(np.diff(x.first))
    out[filled] = np.maximum.reduceat(each, x.first[filled])
    return each, out


def _bags(x: _Letters) -> tuple[np.ndarray, np.ndarray]:
    """The n-grams of all passages, passage after passage, and where each passage's begin."""
    found, owner = [], []
    for bucket, inner in _buckets(x):
        at = np.flatnonzero(inner)
        found.append(bucket[at])
        owner.append(np.searchsorted(x.passages, at, "right") - 1)
    found, owner = np.concatenate(found), np.concatenate(owner)
    order = np.argsort(owner, kind="stable")
    return found[order], np.searchsorted(owner[order], np.arange(len(x.passages) + 1))


def _train(bags, starts, chosen, labels, importance, state, rng, epochs: int, step: float = 0.5, batch: int = 128) -> None:
    """Stochastic gradient steps on the n-gram vectors and the softmax together."""
    vectors, output, bias = state
    for epoch in range(epochs):
        rate = step * (1 - epoch / epochs)
        for part in np.array_split(rng.permutation(len(chosen)), max(1, len(chosen) // batch)):
            rows = chosen[part]
            sizes = starts[rows + 1] - starts[rows]
            at = np.cumsum(sizes) - sizes
            ids = bags[np.arange(sizes.sum()) + np.repeat(starts[rows] - at, sizes)]
            mean = np.add.reduceat(vectors[ids], at) / sizes[:, None]
            logits = mean @ output + bias
            share = np.exp(logits - logits.max(1, keepdims=True))
            share /= share.sum(1, keepdims=True)
            share[np.arange(len(part)), labels[part]] -= 1
            share *= importance[part, None]
            back = share @ output.T / sizes[:, None]
            output -= rate / len(part) * mean.T @ share
            bias -= rate / len(part) * share.sum(0)
            order = np.argsort(ids)
            ids, first = np.unique(ids[order], return_index=True)
            vectors[ids] -= rate * np.add.reduceat(np.repeat(back, sizes, axis=0)[order], first)


def _calibrate(logits: np.ndarray, labels: np.ndarray, importance: np.ndarray) -> tuple[float, float]:
    """Scale and shift that turn worst-passage logits into document probabilities."""
    if len(np.unique(labels)) < 2:
        return 1.0, 0.0
    spread = max(logits.std(), 1e-6)
    x = np.stack([logits / spread, np.ones(len(logits))], 1)
    w = np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        curve = (x * (importance * p * (1 - p))[:, None]).T @ x + 0.05 * np.eye(2)
        w -= np.linalg.solve(curve, x.T @ (importance * (p - labels)) + 0.05 * w)
    return max(w[0], 1e-3) / spread, w[1]


def fit_toxicity(sample: DataFrame, rounds: int = 3, epochs: int = 5, seed: int = 11) -> ToxicityModel:
    """Fit on a bounded sample (see `labelled_sample`). Without both classes, every score is the class share."""
    rows = sample.select("sample_text", "sample_label", "sample_share").toPandas()
    rows = rows.sort_values(["sample_text", "sample_label"]).reset_index(drop=True)
    labels = rows.sample_label.to_numpy(np.int64)
    table = np.zeros(1 << BUCKET_BITS, np.float32)
    if len(np.unique(labels)) < 2:
        return ToxicityModel(table, 0.0, 1.0, 8.0 if labels.sum() else -8.0)
    importance = weights(labels, rows.sample_share.to_numpy(np.float64))
    rng = np.random.default_rng(seed)
    # Slices keep the driver's memory low; of all passages only the n-gram numbers are held at once.
    texts = pa.record_batch([large_strings(pa.array(rows.sample_text, pa.large_string()))], names=["text"])
    letters = [_letters(part.column(0)) for part in text_slices(texts, 0)]
    bags, sizes = zip(*((b, np.diff(s)) for b, s in map(_bags, letters)))
    bags, starts = np.concatenate(bags), np.concatenate(([0], np.cumsum(np.concatenate(sizes))))
    first = np.concatenate(([0], np.cumsum(np.concatenate([np.diff(x.first) for x in letters]))))
    owner = np.repeat(np.arange(len(labels)), np.diff(first))

    def judge(logits: np.ndarray, bias: float) -> list[np.ndarray]:
        return [np.concatenate(parts) for parts in zip(*(_worst(x, logits, bias) for x in letters))]

    kept_out = rng.random(len(labels)) < 0.2
    if len(np.unique(labels[kept_out])) < 2:
        kept_out[:] = False

    texts_with = np.zeros((2, 1 << BUCKET_BITS))
    edges = starts[first]
    for i in np.flatnonzero(~kept_out):
        texts_with[labels[i], np.unique(bags[edges[i] : edges[i + 1]])] += 1
    # How far each n-gram is over-represented in toxic texts, in standard deviations.
    usual = texts_with.sum(0) * labels[~kept_out].mean()
    first_guess = ((texts_with[1] - usual) / np.sqrt(usual + 1)).astype(np.float32)

    each, _ = judge(first_guess, 0.0)
    vectors = rng.uniform(-1, 1, (1 << BUCKET_BITS, DIMENSIONS)).astype(np.float32) / DIMENSIONS
    vectors[:, 0] = first_guess
    output = np.zeros((DIMENSIONS, 2), np.float32)
    output[0] = -0.5, 0.5
    state = (vectors, output, np.zeros(2, np.float32))
    learnt = np.flatnonzero(np.diff(first) > 0)
    learnt = learnt[~kept_out[learnt]]
    others = np.flatnonzero(~kept_out[owner] & (labels[owner] == 0))
    for _ in range(rounds):
        order = np.lexsort((each, owner))
        worst = order[first[learnt + 1] - 1]
        plain = rng.choice(others, min(len(others), 4 * len(learnt)), replace=False)
        chosen = np.concatenate([worst, plain])
        targets = np.concatenate([labels[learnt], np.zeros(len(plain), np.int64)])
        balance = (len(targets) / (2 * np.bincount(targets, minlength=2).clip(1)))[targets]
        _train(bags, starts, chosen, targets, balance, state, rng, epochs)
        table = (vectors @ (state[1][:, 1] - state[1][:, 0])).astype(np.float32)
        table[texts_with.sum(0) == 0] = 0
        bias = float(state[2][1] - state[2][0])
        each, whole = judge(table, bias)
    judged = kept_out if kept_out.any() else ~kept_out
    return ToxicityModel(table, bias, *_calibrate(whole[judged], labels[judged], importance[judged]))


def toxicity(text: Column, model: ToxicityModel) -> Column:
    """Probability that the text is toxic. A null or empty text gets the score of a passage without signs."""

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        texts = large_strings(texts)
        out = [np.zeros(0)]
        for part in text_slices(pa.record_batch([texts], names=["text"]), 0):
            out.append(_worst(_letters(part.column(0)), model.logits, model.bias)[1])
        logits = np.concatenate(out) * model.scale + model.shift
        return pa.array(1 / (1 + np.exp(-np.clip(logits, -30, 30))))

    return score(text)
