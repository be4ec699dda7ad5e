"""Byte-level byte-pair encoding by ranked merges, and decoding.

A text is cut into words by a pattern. Every word starts as its single bytes; the
neighbouring pieces whose joined bytes rank lowest in the vocabulary are joined, the
leftmost first, until no neighbours join to a known piece. A word that is a piece of
the vocabulary itself is that piece.

The distinct words of a slice of texts are merged together, one merge of each word at a
time, over one array of pieces. Long words are merged one by one with a heap, so a
text without blanks takes time in proportion to its length.

A null text counts as empty; a null list of ids decodes to null.
"""

from __future__ import annotations

import base64
import heapq
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from evlens.llm.arrays import text_slices

WORD_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
SLICE_BYTES = 1 << 22
LONG_WORD = 128
NO_MERGE = np.int32(2**31 - 1)


class Vocabulary(NamedTuple):
    """Pieces by id, and what joining two of them gives."""

    pieces: pa.Array  # bytes of each id; null where an id is free
    of_byte: np.ndarray  # id of each single byte
    pairs: np.ndarray  # sorted, left id * 2^32 + right id
    joined: np.ndarray  # id of the joined piece


def read_vocabulary(path: str) -> Vocabulary:
    """Vocabulary of a file with one piece in base 64 and its rank on each line."""
    with open(path, "rb") as lines:
        return vocabulary({base64.b64decode(piece): int(rank) for piece, rank in map(bytes.split, lines)})


def vocabulary(ranks: dict[bytes, int]) -> Vocabulary:
    """Vocabulary of pieces with their ranks, which are also their ids. Every single byte must be a piece."""
    by_id: list[bytes | None] = [None] * (max(ranks.values()) + 1)
    pairs = {}
    for piece, rank in ranks.items():
        by_id[rank] = piece
        for cut in range(1, len(piece)):
            left, right = ranks.get(piece[:cut]), ranks.get(piece[cut:])
            if left is not None and right is not None:
                pairs[left << 32 | right] = rank
    keys = np.array(sorted(pairs), np.int64)
    of_byte = np.array([ranks[bytes([b])] for b in range(256)], np.int32)
    return Vocabulary(pa.array(by_id, pa.large_binary()), of_byte, keys, np.array([pairs[k] for k in keys.tolist()], np.int32))


def _join(vocab: Vocabulary, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Id of each left piece joined with its right one, or NO_MERGE."""
    if not len(vocab.pairs):
        return np.full(len(left), NO_MERGE)
    wanted = left.astype(np.int64) << 32 | right
    place = np.minimum(np.searchsorted(vocab.pairs, wanted), len(vocab.pairs) - 1)
    return np.where(vocab.pairs[place] == wanted, vocab.joined[place], NO_MERGE)


def _merge_long(vocab: Vocabulary, ids: np.ndarray) -> np.ndarray:
    """Merge the pieces of one word, in time that grows with n log n."""
    at, after, before = ids.tolist(), list(range(1, len(ids) + 1)), list(range(-1, len(ids) - 1))
    ranks = _join(vocab, ids[:-1], ids[1:]).tolist()
    joined = dict(zip(zip(at, at[1:]), ranks))
    heap = [(rank, i, i + 1) for i, rank in enumerate(ranks) if rank != NO_MERGE]
    heapq.heapify(heap)
    while heap:
        rank, i, j = heapq.heappop(heap)
        if after[i] != j or joined.get((at[i], at[j])) != rank:
            continue  # one of the two has been joined to another piece since
        at[i], at[j], after[i] = rank, None, after[j]
        if after[i] < len(at):
            before[after[i]] = i
        for left, right in ((before[i], i), (i, after[i])):
            if left >= 0 and right < len(at):
                pair = at[left], at[right]
                if pair not in joined:
                    joined[pair] = int(_join(vocab, np.array(pair[:1]), np.array(pair[1:]))[0])
                if joined[pair] != NO_MERGE:
                    heapq.heappush(heap, (joined[pair], left, right))
    return np.array([x for x in at if x is not None], np.int32)


def _merge(vocab: Vocabulary, ids: np.ndarray, word: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Merge the pieces `ids` of many words, where `word` numbers the word of each piece in ascending order."""
    out_ids, out_word = [ids[:0]], [word[:0]]
    rank = np.full(len(ids), NO_MERGE)
    inner = np.flatnonzero(word[:-1] == word[1:])
    rank[inner] = _join(vocab, ids[inner], ids[inner + 1])
    while len(ids):
        starts = np.flatnonzero(np.diff(word, prepend=-1))
        lowest = np.minimum.reduceat(rank, starts)
        lowest = np.repeat(lowest, np.diff(starts, append=len(ids)))
        done = lowest == NO_MERGE
        out_ids.append(ids[done])
        out_word.append(word[done])
        ids, word, rank, lowest = ids[~done], word[~done], rank[~done], lowest[~done]
        hits = np.flatnonzero(rank == lowest)
        hits = hits[np.flatnonzero(np.diff(word[hits], prepend=-1))]  # the leftmost of each word
        ids[hits] = rank[hits]
        stay = np.ones(len(ids), bool)
        stay[hits + 1] = False
        ids, word, rank = ids[stay], word[stay], rank[stay]
        hits -= np.arange(len(hits))  # one piece went from each word before
        changed = np.concatenate((hits, hits[hits > 0] - 1))
        rank[changed] = NO_MERGE
        changed = changed[changed + 1 < len(ids)]
        changed = changed[word[changed] == word[changed + 1]]
        rank[changed] = _join(vocab, ids[changed], ids[changed + 1])
    ids, word = np.concatenate(out_ids), np.concatenate(out_word)
    order = np.argsort(word, kind="stable")
    return ids[order], word[order]


def _ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The numbers start, start + 1, ... of each range, one range after the other."""
    before = np.cumsum(lengths) - lengths
    return np.arange(lengths.sum()) + np.repeat(starts - before, lengths)


def encode_words(vocab: Vocabulary, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Ids of distinct, not empty words (binary), and the number of ids of each word."""
    whole = pc.fill_null(pc.index_in(words, value_set=vocab.pieces), -1).to_numpy(zero_copy_only=False)
    offsets = np.frombuffer(words.buffers()[1], np.int64)[words.offset : words.offset + len(words) + 1]
    data = np.frombuffer(words.buffers()[2], np.uint8)
    lengths = np.diff(offsets)
    short = np.flatnonzero((whole < 0) & (lengths <= LONG_WORD))
    at = _ranges(offsets[short], lengths[short])
    ids, word = _merge(vocab, vocab.of_byte[data[at]], np.repeat(short, lengths[short]))
    known = np.flatnonzero(whole >= 0)
    ids, word = [ids, whole[known].astype(np.int32)], [word, known]
    for w in np.flatnonzero((whole < 0) & (lengths > LONG_WORD)).tolist():
        ids.append(_merge_long(vocab, vocab.of_byte[data[offsets[w] : offsets[w + 1]]]))
        word.append(np.full(len(ids[-1]), w))
    ids, word = np.concatenate(ids), np.concatenate(word)
    return ids[np.argsort(word, kind="stable")], np.bincount(word, minlength=len(words))


def _encode_slice(vocab: Vocabulary, find: regex.Pattern, texts: pa.Array) -> pa.Array:
    found = [find.findall(text or "") for text in texts.to_pylist()]
    words = pa.array([w for words in found for w in words], pa.large_string()).cast(pa.large_binary()).dictionary_encode()
    n_words = np.array([len(words) for words in found], np.int64)
    if not len(words):
        return pa.array([[] for _ in found], pa.list_(pa.int32()))
    ids, lengths = encode_words(vocab, words.dictionary)
    code = words.indices.to_numpy()
    taken = lengths[code]
    ids = ids[_ranges((np.cumsum(lengths) - lengths)[code], taken)]
    ends = np.concatenate(([0], np.cumsum(taken)))[np.concatenate(([0], np.cumsum(n_words)))]
    return pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), pa.array(ids))


def encode(text: Column, vocab: Vocabulary, pattern: str = WORD_PATTERN) -> Column:
    """Ids of the text's pieces."""

    @F.arrow_udf(T.ArrayType(T.IntegerType()))
    def ids_of(texts: pa.Array) -> pa.Array:
        find = regex.compile(pattern)
        batch = pa.RecordBatch.from_arrays([texts], ["text"])
        parts = [_encode_slice(vocab, find, part.column(0)) for part in text_slices(batch, 0, SLICE_BYTES)]
        return pa.concat_arrays(parts) if parts else pa.array([], pa.list_(pa.int32()))

    return ids_of(text)


def decode(ids: Column, vocab: Vocabulary) -> Column:
    """Bytes of the pieces `ids`, joined. An id without a piece is an error."""

    @F.arrow_udf(T.BinaryType())
    def bytes_of(lists: pa.Array) -> pa.Array:
        flat = lists.flatten()
        pieces = vocab.pieces.take(flat)
        if pieces.null_count:
            raise ValueError("An id is not in the vocabulary.")
        sizes = pc.fill_null(pc.list_value_length(lists), 0).to_numpy(zero_copy_only=False)
        bounds = np.concatenate(([0], np.cumsum(sizes)))
        offsets = np.frombuffer(pieces.buffers()[1], np.int64)[bounds] if len(pieces) else bounds
        joined = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(lists), [None, pa.py_buffer(offsets.copy()), pieces.buffers()[2]])
        return pc.if_else(lists.is_valid(), joined, None).cast(pa.binary())

    return bytes_of(ids)
