"""Log-probability of texts under a word-pair model kept in a log-frequency Bloom filter.

The filter holds pairs of words with their counts in powers of two: a pair is entered
once for each power up to its count, so its count is read by asking for one power after
another until the answer is no. It is cut into stretches, each for one range of hashes,
and a stretch is as large as the pairs counted for it need. No task sees more than one
stretch, so the filter grows with the corpus: texts are dealt into blocks, every block
sends its distinct words and pairs to the stretches that hold them, and gets back the
exact counts of the words and the powers of the pairs.

The base model, single words with exact counts, is computed beside it.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from evlens.llm.arrays import grams, mix, text_slices, words_of
from evlens.sources.sinks import checkpoint_dir

BLOCK_BYTES = 1 << 24
BITS_PER_ENTRY = 8
PROBES = 3
PAIR_SHARE = 0.15
END = np.uint64(0x5851F42D4C957F2D)


def _tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the texts' words, A-Z in lower case, each text with one end token; and where each text begins."""
    lowered = pa.array([(t or b"").lower() for t in texts.cast(pa.large_binary()).to_pylist()], pa.large_binary())
    words = words_of(lowered.cast(pa.large_string()))
    counts = words.counts()
    first = np.concatenate(([0], np.cumsum(counts + 1)))
    out = np.full(first[-1], END, np.uint64)
    inner = np.ones(first[-1], bool)
    inner[first[1:] - 1] = False
    out[inner] = words.hashes
    return out, first


def _block_tokens(block: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """As `_tokens`, for the column `text` of a whole block."""
    parts = [_tokens(x.column(0)) for batch in block.select(["text"]).to_batches() for x in text_slices(batch, 0)]
    return np.concatenate([p[0] for p in parts]), np.concatenate(([0], np.cumsum(np.concatenate([np.diff(p[1]) for p in parts]))))


def _pairs(tokens: np.ndarray) -> np.ndarray:
    """Hash of every token with the one before it; a text's first token follows an end.

    The last 16 bits are zero, which makes them shorter to send. Far fewer pairs share
    the other 48 than the filter takes for each other.
    """
    before = np.concatenate(([END], tokens[:-1]))
    return grams(np.stack([before, tokens], 1).reshape(-1), 2)[::2] & ~np.uint64(0xFFFF)


def _places(hashes: np.ndarray, level: int, bits: int) -> list[np.ndarray]:
    x = mix(hashes + np.uint64(level) * np.uint64(0x9E3779B97F4A7C15))
    step = mix(x) | np.uint64(1)
    return [(x + np.uint64(k) * step) % np.uint64(bits) for k in range(PROBES)]


def fill_stretch(hashes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """A stretch of the filter with room for all of these n-grams, as packed bits."""
    levels = np.frexp(counts.astype(np.float64))[1]
    bits = np.zeros(-(-max(int(levels.sum()), 8) * BITS_PER_ENTRY // 8) * 8, bool)
    for level in range(1, int(levels.max(initial=0)) + 1):
        for place in _places(hashes[levels >= level], level, len(bits)):
            bits[place] = True
    return np.packbits(bits, bitorder="little")


def read_levels(filled: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Power of two, from 1, up to which each n-gram is entered; 0 if it is not."""
    out, left = np.zeros(len(hashes), np.int8), np.arange(len(hashes))
    for level in range(1, 64):
        found = np.ones(len(left), bool)
        for at in _places(hashes[left], level, len(filled) * 8):
            found &= (filled[at >> np.uint64(3)] >> (at & np.uint64(7)).astype(np.uint8)) & 1 == 1
        left = left[found]
        if not len(left):
            break
        out[left] = level
    return out


def _pack(values: np.ndarray) -> bytes:
    """The values' first bytes, then their second bytes and so on, which compresses well."""
    return values.view(np.uint8).reshape(-1, values.itemsize).T.tobytes()


def _unpack(data: bytes, kind: type) -> np.ndarray:
    return np.frombuffer(data, np.uint8).reshape(np.dtype(kind).itemsize, -1).T.copy().view(kind).reshape(-1)


def _requests(blocks: DataFrame, stretches: int) -> DataFrame:
    """Distinct words and pairs of every block for each stretch, with their counts in the texts to learn from."""

    def deal(block: pa.Table) -> pa.Table:
        tokens, first = _block_tokens(block)
        learnt = np.repeat(block.column("learnt").to_numpy(), np.diff(first))
        columns = []
        for values in (tokens, _pairs(tokens)):
            hashes, at = np.unique(values, return_inverse=True)
            counts = np.bincount(at[learnt], minlength=len(hashes)).astype(np.uint32)
            cuts = np.searchsorted(((hashes >> np.uint64(32)) * np.uint64(stretches)) >> np.uint64(32), np.arange(stretches + 1, dtype=np.uint64))
            columns.append([_pack(np.diff(hashes[a:b], prepend=np.uint64(0))) for a, b in zip(cuts, cuts[1:])])
            columns.append([_pack(counts[a:b]) for a, b in zip(cuts, cuts[1:])])
        numbers = pa.array(np.arange(stretches, dtype=np.int32))
        out = pa.table([numbers, pa.repeat(block.column("block")[0], stretches), *(pa.array(c, pa.binary()) for c in columns)], names=names)
        return out.filter(pa.array([bool(w or p) for w, p in zip(columns[0], columns[2])]))

    names = ["stretch", "block", "words", "word_counts", "pairs", "pair_counts"]
    return blocks.groupBy("block").applyInArrow(deal, "stretch int, block long, words binary, word_counts binary, pairs binary, pair_counts binary")


def _answers(requests: DataFrame) -> DataFrame:
    """For every request the counts of its words and the levels of its pairs; and once a stretch its sum of counts and its learnt words."""

    def merge(table: pa.Table, hashes: str, counts: str) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
        parts = [np.cumsum(_unpack(x.as_py(), np.uint64), dtype=np.uint64) for x in table.column(hashes)]
        distinct, at = np.unique(np.concatenate(parts), return_inverse=True)
        added = np.concatenate([_unpack(x.as_py(), np.uint32) for x in table.column(counts)])
        return distinct, np.bincount(at, added, len(distinct)).astype(np.int64), np.split(at, np.cumsum([len(p) for p in parts])[:-1])

    def answer(table: pa.Table) -> pa.Table:
        _, counts, words = merge(table, "words", "word_counts")
        hashes, pair_counts, pairs = merge(table, "pairs", "pair_counts")
        levels = read_levels(fill_stretch(hashes, pair_counts), hashes)
        once = np.arange(len(table)) == 0
        return pa.table({
            "block": table.column("block"), "stretch": table.column("stretch"),
            "words": pa.array([counts[at].tobytes() for at in words], pa.binary()), "pairs": pa.array([levels[at].tobytes() for at in pairs], pa.binary()),
            "total": pa.array(once * counts.sum()), "learnt": pa.array(once * np.count_nonzero(counts)),
        })

    return requests.groupBy("stretch").applyInArrow(answer, "block long, stretch int, words binary, pairs binary, total long, learnt long")


def score_texts(docs: DataFrame, learnt: Column, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(key, n_tokens, n_known, train_tokens, base_score, score) of every row, learning from those where `learnt` holds.

    Scores are sums of log10 probabilities over a text's words and its end. The base
    score is that of single words with half a count added to each. A null text
    counts as empty and has only its end. `docs` is read several times and has to
    give the same rows each time.
    """
    spark = docs.sparkSession
    checkpoint_dir(spark)
    texts = docs.select(F.col(key).cast("long").alias("id"), F.col(text).alias("text"), F.coalesce(learnt, F.lit(False)).alias("learnt"))
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = max(int(spark.conf.get("spark.sql.shuffle.partitions")), -(-size // BLOCK_BYTES))
    # The same row is in the same block each time, so a block's distinct words and pairs are those it asked for.
    blocks = texts.withColumn("block", F.pmod(F.xxhash64("id", "text"), F.lit(parts)).cast("long"))
    answers = _answers(_requests(blocks, parts)).checkpoint()
    total, distinct = answers.agg(F.coalesce(F.sum("total"), F.lit(0)), F.coalesce(F.sum("learnt"), F.lit(0))).first()
    floor = total + 0.5 * (distinct + 1)

    def score(block: pa.Table, answers: pa.Table) -> pa.Table:
        tokens, first = _block_tokens(block)
        answers = answers.sort_by("stretch")
        counts = np.frombuffer(b"".join(answers.column("words").to_pylist()), np.int64)
        levels = np.frombuffer(b"".join(answers.column("pairs").to_pylist()), np.int8)
        exact = counts[np.unique(tokens, return_inverse=True)[1]]
        # A count read from the filter lies between two powers of two; the lower one is taken.
        pair = np.exp2(levels[np.unique(_pairs(tokens), return_inverse=True)[1]] - 1.0) // 1
        before = np.concatenate((exact[-1:], exact[:-1]))
        single = (exact + 0.5) / floor
        follows = np.minimum(pair / np.maximum(before, 1), 1)
        each = np.log10((1 - PAIR_SHARE) * single + PAIR_SHARE * follows)
        sums = [np.add.reduceat(x, first[:-1]) for x in ((exact > 0).astype(np.int64), np.log10(single), each)]
        return pa.table([block.column("id"), pa.array(np.diff(first)), *map(pa.array, sums)], names=["id", "n_tokens", "n_known", "base_score", "score"])

    asked = answers.select("block", "stretch", "words", "pairs").groupBy("block")
    scored = blocks.select("block", "id", "text").groupBy("block").cogroup(asked).applyInArrow(score, "id long, n_tokens long, n_known long, base_score double, score double")
    return scored.select(F.col("id").alias(key), "n_tokens", "n_known", F.lit(total).cast("long").alias("train_tokens"), "base_score", "score")
