"""Mined phrases equal those of plain counting of every phrase."""

import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from evlens.llm.arrays import words_of
from evlens.llm.phrases import _full_counters, _group_hash, _may_be_frequent, collocations


def plain(rows, least, longest, keep):
    counts, totals = defaultdict(Counter), Counter()
    for group, text in rows:
        group = "und" if group is None else group
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lowered):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[group] += len(words)
            for k in range(1, longest + 1):
                counts[group].update(" ".join(words[i : i + k]) for i in range(len(words) - k + 1))
    out = []
    for group, found in counts.items():
        found = {p: a for p, a in found.items() if a >= least}
        inside = {(p, a) for longer, a in found.items() for w in [longer.split(" ")] for i in range(len(w)) for j in range(i + 1, len(w) + 1) if j - i < len(w) for p in [" ".join(w[i:j])]}
        scored = []
        for phrase, a in found.items():
            words = phrase.split(" ")
            cuts = [(found[" ".join(words[:k])], found[" ".join(words[k:])]) for k in range(1, len(words))]
            if cuts and (phrase, a) not in inside:
                score, _, l, r = min((1000 * a * totals[group] // (l * r), k, l, r) for k, (l, r) in enumerate(cuts))
                scored.append((-score, -a, phrase.encode(), l, r))
        out += [(group, rank, p.decode(), -a, l, r, totals[group], -s) for rank, (s, a, p, l, r) in enumerate(sorted(scored)[:keep], 1)]
    return sorted(out)


def mined(docs, *limits):
    return sorted(tuple(row) for row in collocations(docs, "lang", "text", *limits).collect())


@pytest.mark.parametrize("least", [100, 12])
def test_real_texts(spark, sf001, least):
    docs = spark.read.parquet(f"{sf001}/documents.parquet").limit(400).select("lang", "text")
    wanted = plain([tuple(r) for r in docs.collect()], least, 5, 2000)
    assert wanted and mined(docs, least, 5, 2000) == wanted


def test_phrases_that_a_sample_misses(spark):
    """A phrase in few long documents is mostly absent from a sample of the documents."""
    rows = [("en", "Une two THREE four five six seven, " * 60), (None, "a a a a a\ta  a\x0ba b " * 40), ("x y", None), ("en", ""), ("é", "É é é! É é é " * 30)]
    docs = spark.createDataFrame(rows, "lang string, text string").repartition(4)
    assert mined(docs, 20, 5, 50) == plain(rows, 20, 5, 50)


def test_no_documents_and_clashing_names(spark):
    schema = "lang string, text string, phrase string, n int"
    assert mined(spark.createDataFrame([], schema)) == []
    rows = spark.createDataFrame([("en", "b c " * 9, "z", 1)], schema)
    assert [row[2] for row in mined(rows, 5, 3, 10)] == ["b c", "b c b", "c b c"]


def test_rare_phrases_are_told_from_frequent_ones_before_they_are_shuffled(spark):
    rare = [f"w{i}" for i in range(5000)]
    docs = spark.createDataFrame([("en", " ".join(rare)), ("en", "often " * 12), ("en", "often " * 8)], "group string, text string")
    docs = docs.withColumn("text", F.col("text").cast("binary")).repartition(3)
    full = _full_counters(docs, 20, 5, np.zeros(1 << 18, np.uint64))
    with np.errstate(over="ignore"):
        hashes = _group_hash("en") * np.uint64(0x9E3779B97F4A7C15) + words_of(pa.array(["often", *rare])).hashes
    likely = _may_be_frequent(full, hashes)
    assert likely[0] and likely[1:].sum() < 50
