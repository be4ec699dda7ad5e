"""Byte-pair ids equal those of a plain merge loop, and of a published encoder where it is installed."""

import os
import random

import pytest
from pyspark.sql import functions as F

from evlens.llm import byte_pairs
from evlens.llm.byte_pairs import WORD_PATTERN, decode, encode, read_vocabulary, vocabulary

# Made-up texts with odd rows: blanks only, line ends, no blanks, other scripts, one very long word.
ODD = [None, "", " ", "   \n\n  x", "it's we'll  don't", "été 你好 \U0001f600\U0001f600", "a" * 3000, "abcde" * 100 + " end ", "12 345,67\t½", "x y z\r\n"]


def merged(ranks, word):
    if word in ranks:
        return [ranks[word]]
    parts = [bytes([b]) for b in word]
    while True:
        found = [(ranks[a + b], i) for i, (a, b) in enumerate(zip(parts, parts[1:])) if a + b in ranks]
        if not found:
            return [ranks[p] for p in parts]
        _, i = min(found)
        parts[i : i + 2] = [parts[i] + parts[i + 1]]


def test_small_vocabulary_against_plain_merges(spark):
    pieces = [bytes([b]) for b in range(256)] + [b"ab", b"bc", b"abab", b"cc", b"bcc", b" a", b"ccc", b"ba", b"abc"]
    ranks = {piece: i for i, piece in enumerate(pieces)}
    draw = random.Random(5)
    words = ["".join(draw.choice("abc") for _ in range(draw.randint(1, 40))) for _ in range(400)] + ["abcc" * 90]
    rows = spark.createDataFrame([(w,) for w in words], "text string")
    for row in rows.select("text", encode(F.col("text"), vocabulary(ranks)).alias("ids")).collect():
        assert row.ids == merged(ranks, row.text.encode()), row.text


@pytest.fixture(scope="module")
def path():
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("no vocabulary files")
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


def test_equals_published_encoder(spark, sf001, path):
    tiktoken = pytest.importorskip("tiktoken")
    vocab = read_vocabulary(path)
    ranks = {piece: i for i, piece in enumerate(vocab.pieces.to_pylist()) if piece is not None}
    plain = tiktoken.Encoding("plain", pat_str=WORD_PATTERN, mergeable_ranks=ranks, special_tokens={})
    docs = spark.read.parquet(f"{sf001}/documents.parquet").select("text")
    rows = docs.union(spark.createDataFrame([(t,) for t in ODD], "text string"))
    rows = rows.withColumn("ids", encode(F.col("text"), vocab)).withColumn("back", decode(F.col("ids"), vocab)).collect()
    assert len(rows) > len(ODD)
    for row in rows:
        assert row.ids == plain.encode_ordinary(row.text or "")
        assert bytes(row.back) == (row.text or "").encode()


def test_no_rows_null_ids_and_unknown_ids(spark, path):
    vocab = read_vocabulary(path)
    none = spark.createDataFrame([], "text string")
    assert none.select(decode(encode(F.col("text"), vocab), vocab)).collect() == []
    ids = spark.createDataFrame([(None,), ([],), ([72, 73],)], "ids array<int>").coalesce(1)
    pieces = vocab.pieces.to_pylist()
    assert [r[0] for r in ids.select(decode(F.col("ids"), vocab)).collect()] == [None, b"", pieces[72] + pieces[73]]
    with pytest.raises(Exception, match="not in the vocabulary|out of bounds"):
        spark.createDataFrame([([len(pieces) + 7],)], "ids array<int>").select(decode(F.col("ids"), vocab)).collect()


def test_whole_words_are_taken_first():
    ranks = {bytes([b]): b for b in range(256)} | {b"xyz": 256}
    ids, counts = byte_pairs.encode_words(vocabulary(ranks), byte_pairs.pa.array([b"xyz", b"xyzx"], byte_pairs.pa.large_binary()))
    assert ids.tolist() == [256, *b"xyzx"] and counts.tolist() == [1, 4]
