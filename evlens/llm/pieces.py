"""Encoding and decoding with a SentencePiece byte-pair vocabulary.

A text is cut into marked words, each with the blanks before it as marks, and no
piece crosses from one into the next; it is also cut between any two letters that
never stand side by side in a piece. The distinct marked words of a batch are
sorted, which lays them out as a trie walked depth first: a word keeps the forward
states of the letters that it shares with the word before it.

The state of a prefix is its last piece. A byte-pair vocabulary ranks merges
instead of scoring whole segmentations, so the best path is the one whose every two
neighbouring pieces would stay apart when merging by rank; each prefix has exactly
one such last piece. The ids are those that the sentencepiece library gives.
"""

from __future__ import annotations

from array import array
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from evlens.llm.arrays import large_strings, run_hashes, text_slices

MARK = "▁"
NEVER = float("inf")
KEPT_WORDS = 150_000
KEPT_PAIRS = 1 << 17
DECODED_ROWS = 256


class Vocabulary(NamedTuple):
    ids: dict[str, int]
    ranks: dict[str, float]  # of pieces that merging can reach
    parts: dict[str, tuple[str, str]]  # the last merge of each such piece
    byte_ids: list[int]
    texts: list[bytes]  # what each id stands for
    prefix: bool  # whether a mark is put before every text


def read_vocabulary(path: str) -> Vocabulary:
    """Read a byte-pair model file with byte fallback and without text normalisation."""
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=path)
    size = model.get_piece_size()
    names = [model.id_to_piece(i) for i in range(size)]
    special = [model.is_control(i) or model.is_unknown(i) or model.is_byte(i) for i in range(size)]
    ids = {name: i for i, name in enumerate(names) if not special[i]}
    if any(MARK in name.lstrip(MARK) for name in ids):
        raise ValueError("A piece of this vocabulary crosses from one word into the next.")
    ranks = {name: -model.get_score(i) for name, i in ids.items() if len(name) > 1}
    parts = {}
    for name in ranks:
        left = list(name)
        while len(left) > 1:
            rank, at = min((ranks.get(a + b, NEVER), i) for i, (a, b) in enumerate(zip(left, left[1:])))
            if rank == NEVER:
                break
            last = (left[at], left[at + 1])
            left[at : at + 2] = ["".join(last)]
        if len(left) == 1:
            parts[name] = last
    byte_ids = [model.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
    texts = [b"" if odd else name.replace(MARK, " ").encode() for name, odd in zip(names, special)]
    for b, i in enumerate(byte_ids):
        texts[i] = bytes([b])
    prefix = model.id_to_piece(model.encode("a")[0]).startswith(MARK)
    return Vocabulary(ids, ranks, parts, byte_ids, texts, prefix)


def _neighbours(parts: dict[str, tuple[str, str]]) -> tuple[np.ndarray, np.ndarray]:
    """A number for every letter, 0 for those in no merged piece, and which two numbers stand side by side in a piece."""
    letters = sorted({c for piece in parts for c in piece})
    numbers = np.zeros(0x110000, np.uint16)
    numbers[[ord(c) for c in letters]] = np.arange(1, len(letters) + 1)
    joined = np.zeros((len(letters) + 1, len(letters) + 1), bool)
    for piece in parts:
        at = numbers[[ord(c) for c in piece]]
        joined[at[:-1], at[1:]] = True
    return numbers, joined


def _encoder(vocabulary: Vocabulary):
    """A function from sorted marked words to their ids, as the bytes of 32-bit integers."""
    ids, ranks, parts, byte_ids = vocabulary.ids, vocabulary.ranks, vocabulary.parts, vocabulary.byte_ids

    def spine(piece: str, side: int) -> list[tuple[str, float]]:
        """The letter at one end of the piece, the merges that it went through, and the rank of the merge after each."""
        found, rank = [], NEVER
        while len(piece) > 1:
            found.append((piece, rank))
            rank, piece = ranks[piece], parts[piece][side]
        return [*found, (piece, rank)][::-1]

    ends_with = lru_cache(None)(lambda piece: spine(piece, 1))
    starts_with = lru_cache(None)(lambda piece: spine(piece, 0))

    @lru_cache(KEPT_PAIRS)
    def apart(a: str, b: str) -> bool:
        """Whether merging by rank never joins anything across the border of two pieces."""
        lefts, rights = iter(ends_with(a)), iter(starts_with(b))
        left, grows_left = next(lefts)
        right, grows_right = next(rights)
        while True:
            across = ranks.get(left + right, NEVER)
            if across < grows_left and across <= grows_right:
                return False
            if grows_left == grows_right == NEVER:
                return True
            if grows_left <= grows_right:
                left, grows_left = next(lefts)
            else:
                right, grows_right = next(rights)

    code = {piece: array("i", [i]).tobytes() for piece, i in ids.items()}

    def spelt(piece: str) -> bytes:
        """The piece by its letters, and those that the vocabulary lacks by their bytes."""
        return b"".join(code[c] if c in code else array("i", [byte_ids[b] for b in c.encode()]).tobytes() for c in piece)

    def encode(words: list[str]) -> list[bytes]:
        out, last = [], [""]
        for word, shared in zip(words, _shared(words)):
            del last[shared + 1 :]
            for end in range(shared + 1, len(word) + 1):
                start = end - 1
                piece = word[start]
                if start and not apart(last[start], piece):
                    start -= 1
                    piece = word[start:end]
                    while start and not (piece in parts and apart(last[start], piece)):
                        start -= 1
                        piece = word[start:end]
                last.append(piece)
            end, found = len(word), []
            while end:
                piece = last[end]
                found.append(code[piece] if piece in code else spelt(piece))
                end -= len(piece)
            found.reverse()
            out.append(b"".join(found))
        return out

    return encode


def _shared(words: list[str], most: int = 16) -> list[int]:
    """How many letters each word shares with the one before it, counted up to `most`."""
    if not words:
        return []
    letters = np.array(words, f"U{most}").view(np.uint32).reshape(-1, most)
    differ = np.ones((len(words), most + 1), bool)
    differ[1:, :most] = letters[1:] != letters[:-1]
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    return np.minimum(differ.argmax(1), np.minimum(lengths, np.roll(lengths, 1))).tolist()


def _spread(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """All positions of runs given by start and size."""
    before = np.cumsum(sizes) - sizes
    return np.arange(sizes.sum()) + np.repeat(starts - before, sizes)


def encode(text: Column, path: str) -> Column:
    """Ids of the text's pieces, as array<int>. An empty text has none, a null text gives null.

    The vocabulary is sent to the executors once; its size does not depend on the data.
    Ids leave a slice of texts at a time, so that those of a whole batch are never held.
    """
    vocabulary = read_vocabulary(path)
    shared = SparkSession.getActiveSession().sparkContext.broadcast(vocabulary)

    @F.arrow_udf(T.ArrayType(T.IntegerType()))
    def to_ids(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        known = shared.value
        find = _encoder(known)
        numbers, joined = _neighbours(known.parts)
        cache: dict[str, bytes] = {}
        for texts in batches:
            for part in text_slices(pa.record_batch([large_strings(texts), texts.is_null()], names=["text", "missing"]), 0):
                marked = [(MARK if known.prefix and t else "") + t.replace(" ", MARK) for t in part.column(0).to_pylist()]
                whole = "".join(marked)
                codes = np.frombuffer(whole.encode("utf-32-le"), np.uint32)
                offsets = np.cumsum([0, *map(len, marked)])
                letters = numbers[codes]
                new = np.ones(len(codes) + 1, bool)
                new[1:-1] = ~joined[letters[:-1], letters[1:]]
                new[offsets] = True
                starts = np.flatnonzero(new[:-1])
                hashes = run_hashes((codes + np.uint64(1)) * np.uint64(0xD6E8FEB86659FD93), starts)
                _, first, inverse = np.unique(hashes, return_index=True, return_inverse=True)
                ends = np.append(starts[1:], len(codes))
                words = [whole[a:b] for a, b in zip(starts[first].tolist(), ends[first].tolist())]
                if len(cache) > KEPT_WORDS:
                    cache = {w: cache[w] for w in words if w in cache}
                fresh = sorted(w for w in words if w not in cache)
                cache.update(zip(fresh, find(fresh)))
                lists = [cache[w] for w in words]
                sizes = np.fromiter(map(len, lists), np.int64, len(lists)) // 4
                flat = np.frombuffer(b"".join(lists), np.int32)
                values = flat[_spread((np.cumsum(sizes) - sizes)[inverse], sizes[inverse])]
                before = np.concatenate(([0], np.cumsum(sizes[inverse])))
                bounds = before[np.searchsorted(starts, offsets)].astype(np.int32)
                yield pa.ListArray.from_arrays(pa.array(bounds), pa.array(values), mask=part.column(1))

    return to_ids(text)


def _decoded(batches: Iterator[pa.Array], texts: list[bytes], prefix: bool) -> Iterator[pa.Array]:
    """The texts of lists of ids, some rows at a time, so that those of a whole batch are never held."""
    for lists in batches:
        for start in range(0, len(lists), DECODED_ROWS):
            out = []
            for one in lists.slice(start, DECODED_ROWS):
                if not one.is_valid:
                    out.append(None)
                    continue
                joined = b"".join([texts[i] for i in one.values.drop_null().to_numpy(zero_copy_only=False)])
                out.append((joined[1:] if prefix and joined[:1] == b" " else joined).decode("utf-8", "replace"))
            yield pa.array(out, pa.string())


def decode(ids: Column, path: str) -> Column:
    """Text of an array of ids: the exact inverse of `encode`, but for the mark itself, which becomes a space.

    Bytes that are no valid UTF-8 become replacement characters, null ids nothing.
    """
    vocabulary = read_vocabulary(path)
    shared = SparkSession.getActiveSession().sparkContext.broadcast((vocabulary.texts, vocabulary.prefix))

    @F.arrow_udf(T.StringType())
    def to_text(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return _decoded(batches, *shared.value)

    return to_text(ids)
