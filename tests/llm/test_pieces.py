"""Ids against the sentencepiece library, and exact round trips."""

import os
import random

import pyarrow as pa
import pytest
import sentencepiece
from pyspark.sql import functions as F

from evlens.llm.pieces import _decoded, decode, encode


@pytest.fixture(scope="module")
def path():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(folder, "piece_bpe_32k.model")


def test_equals_library(spark, path, sf001):
    rng = random.Random(8)
    texts = [r.text for r in spark.read.parquet(f"{sf001}/documents.parquet").select("text").limit(400).collect()]
    letters = "aaabeeéthing the  \n\t.,漢字\U0001f600\x00ßing0123"
    texts += ["".join(rng.choice(letters) for _ in range(rng.randint(0, 60))) for _ in range(400)]
    texts += ["", " ", "  a", " " * 40 + "b", "a" * 50_000, "<s> <0x41> </s>", None]
    df = spark.createDataFrame([(t, "x") for t in texts], "text string, ids string").repartition(3)
    rows = df.withColumn("ids", encode(df.text, path)).withColumn("back", decode(F.col("ids"), path)).collect()
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    assert len(rows) == len(texts)
    for r in rows:
        assert r.back == r.text
        assert r.ids == (None if r.text is None else model.encode(r.text)), r.text
    assert df.limit(0).select(encode(df.text, path)).count() == 0


def test_texts_of_a_large_batch_leave_in_parts():
    lists = pa.array([[0, 1], None, []] * 1000, pa.list_(pa.int32()))
    parts = list(_decoded(iter([lists]), [b" a", b"b"], True))
    assert max(map(len, parts)) < 300
    assert pa.concat_arrays(parts).to_pylist() == ["ab", None, ""] * 1000
