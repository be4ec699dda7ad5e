"""Fingerprints of documents whose likeness estimates generalised Jaccard similarity.

Consistent weighted sampling: for every sample, each term draws gamma-distributed
numbers that depend on the term alone and are combined with its weight; the term
with the smallest value is the sample. Two documents agree in a sample with the
probability sum(min(weights)) / sum(max(weights)). Terms are words, weighted by how
often they occur.

A term's numbers are a stretch of long fixed random tables that starts at a place
given by its hash.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from evlens.llm.arrays import large_strings, mix, text_slices, words_of

SAMPLES = 96
TABLE_BITS = 21
DIGITS = 4


@lru_cache(1)
def _numbers() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Gamma(2, 1), log of Gamma(2, 1) and uniform numbers."""
    rng = np.random.default_rng(17)
    size = (1 << TABLE_BITS) + SAMPLES
    return (
        rng.gamma(2.0, 1.0, size).astype(np.float32),
        np.log(rng.gamma(2.0, 1.0, size)).astype(np.float32),
        rng.random(size, np.float32),
    )


def _signatures(terms: np.ndarray, counts: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Sixteen bits per sample for each document; every document has terms."""
    rate, scale, shift = (np.lib.stride_tricks.sliding_window_view(x, SAMPLES) for x in _numbers())
    out = np.zeros((len(first) - 1, SAMPLES), np.uint16)
    # Documents are taken in groups of some thousand terms, which keeps the work in the processor's cache.
    edges = np.append(np.flatnonzero(np.diff(first[:-1] // 4096, prepend=-1)), len(first) - 1)
    for a, b in zip(edges, edges[1:]):
        mine = terms[first[a] : first[b]]
        at = (mine >> np.uint64(64 - TABLE_BITS)).astype(np.int64)
        r = rate[at]
        step = np.floor(np.log(counts[first[a] : first[b]], dtype=np.float32)[:, None] / r + shift[at])
        value = scale[at] - r * (step - shift[at] + 1)
        starts = first[a:b] - first[a]
        low = np.minimum.reduceat(value, starts)
        won = value == np.repeat(low, np.diff(first[a : b + 1]), axis=0)
        mark = (mine & np.uint64(0xFFFF)).astype(np.uint16)[:, None] + step.astype(np.int16).view(np.uint16) * np.uint16(40503)
        out[a:b] = np.maximum.reduceat(mark * won, starts)
    return out


def fingerprint(text: Column) -> Column:
    """The text's fingerprint, four hexadecimal digits per sample. Texts with the same words have the same.

    A null text counts as empty; all texts without words share one fingerprint.
    """

    @F.arrow_udf(T.StringType())
    def sign(texts: pa.Array) -> pa.Array:
        out = []
        for part in text_slices(pa.record_batch([large_strings(texts)], names=["text"]), 0):
            words = words_of(part.column(0))
            owner = np.repeat(np.arange(part.num_rows), words.counts())
            order = np.lexsort((words.hashes, owner))
            hashes, owner = words.hashes[order], owner[order]
            new = np.ones(len(hashes), bool)
            new[1:] = (hashes[1:] != hashes[:-1]) | (owner[1:] != owner[:-1])
            at = np.flatnonzero(new)
            counts = np.diff(at, append=len(hashes))
            signed = np.zeros((part.num_rows, SAMPLES), np.uint16)
            filled = np.flatnonzero(words.counts())
            if len(filled):
                first = np.append(np.searchsorted(owner[at], filled), len(at))
                signed[filled] = _signatures(mix(hashes[at]), counts, first)
            digits = signed.astype(">u2").tobytes().hex()
            width = SAMPLES * DIGITS
            out += [digits[i : i + width] for i in range(0, len(digits), width)]
        return pa.array(out, pa.string())

    return sign(text)


def likeness(one: Column, other: Column) -> Column:
    """Share of samples in which two fingerprints agree, from 0 to 1; null if either is null."""

    @F.arrow_udf(T.DoubleType())
    def compare(a: pa.Array, b: pa.Array) -> pa.Array:
        known = pc.and_(a.is_valid(), b.is_valid())
        x, y = (np.frombuffer("".join(t.filter(known).to_pylist()).encode(), "S4").reshape(-1, SAMPLES) for t in (a, b))
        out = np.full(len(a), np.nan)
        out[known.to_numpy(zero_copy_only=False)] = (x == y).mean(1)
        return pa.array(out, from_pandas=True)

    return compare(one, other)
