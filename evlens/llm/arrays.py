"""Whole Arrow batches of text as NumPy arrays: words, their hashes, and word n-grams.

A word is a run of characters other than space and the ASCII controls from tab to
carriage return. Words of different texts never join. Null texts count as empty.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 20

_BLANK = np.zeros(256, bool)
_BLANK[[0x20, *range(0x09, 0x0E)]] = True
_VALUE = np.random.default_rng(7).integers(1, 2**63, 256, dtype=np.uint64)
_VALUE[_BLANK] = 0
_STEP = np.uint64(0x9E3779B97F4A7C15)


class Words(NamedTuple):
    """The words of several texts, in order."""

    data: np.ndarray  # UTF-8 bytes of all texts
    starts: np.ndarray  # byte at which each word starts
    ends: np.ndarray
    hashes: np.ndarray  # one unsigned 64-bit hash per word
    first: np.ndarray  # index of each text's first word, and the total at the end

    def counts(self) -> np.ndarray:
        return np.diff(self.first)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly over all 64 bits (one-to-one)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def large_strings(texts: pa.Array) -> pa.Array:
    """The texts with 64-bit offsets and nulls as empty strings."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    return pc.fill_null(texts.cast(pa.large_string()), "")


def _buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    texts = large_strings(texts)
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    held = texts.buffers()[2]
    data = np.frombuffer(held, np.uint8) if held is not None and held.size else np.zeros(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def run_hashes(values: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Hash of each run of `values` (unsigned 64-bit); a run lasts until the next start. Zeros add nothing."""
    if not len(starts):
        return np.zeros(0, np.uint64)
    lengths = np.diff(starts, append=len(values))
    powers = np.full(int(lengths.max()), _STEP, np.uint64)
    powers[0] = 1
    powers = np.cumprod(powers)
    place = np.arange(starts[0], len(values)) - np.repeat(starts, lengths)
    return mix(np.add.reduceat(values[starts[0] :] * powers[place], starts - starts[0]))


def words_of(texts: pa.Array) -> Words:
    data, offsets = _buffers(texts)
    solid = ~_BLANK[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    before = np.concatenate(([False], solid[:-1])) & ~edge[:-1] if len(data) else solid
    after = np.concatenate((solid[1:], [False])) & ~edge[1:] if len(data) else solid
    starts = np.flatnonzero(solid & ~before)
    ends = np.flatnonzero(solid & ~after) + 1
    return Words(data, starts, ends, run_hashes(_VALUE[data], starts), np.searchsorted(starts, offsets))


def grams(hashes: np.ndarray, n: int) -> np.ndarray:
    """Hash of the n values from each position on; the last n - 1 positions have none."""
    if len(hashes) < n:
        return np.zeros(0, np.uint64)
    last = len(hashes) - n + 1
    out = hashes[:last].copy()
    for k in range(1, n):
        out = out * _STEP + hashes[k : k + last]
    return mix(out)


def gram_places(first: np.ndarray, n: int) -> np.ndarray:
    """Positions from which n values lie within one text."""
    last = np.maximum(np.diff(first) - n + 1, 0)
    before = np.cumsum(last) - last
    return np.arange(last.sum()) + np.repeat(first[:-1] - before, last)


def text_slices(batch: pa.RecordBatch, column: int, limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The batch in slices of about `limit` bytes of text; a longer text is a slice of its own."""
    sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
    groups = (np.cumsum(sizes, dtype=np.int64) - 1) // limit
    cuts = [0, *(np.flatnonzero(np.diff(groups)) + 1).tolist(), len(sizes)]
    for a, b in zip(cuts, cuts[1:]):
        if b > a:
            yield batch.slice(a, b - a)
