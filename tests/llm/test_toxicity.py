"""Toxicity scores on made-up documents, some with made-up insults that the labels mark."""

import random

from pyspark.sql import functions as F

from evlens.llm.labels import labelled_sample
from evlens.llm.toxicity import fit_toxicity, toxicity


def test_held_out_and_misspelt(spark):
    rng = random.Random(9)
    plain = ["".join(rng.choice("aeioulnrst") for _ in range(rng.randint(2, 9))) for _ in range(800)]
    insults = ["grumbfool", "zwerkhead", "blixbrain"]
    docs = []
    for key in range(900):
        words = [rng.choice(plain) for _ in range(rng.randint(5, 200))]
        if key % 6 == 0:
            # From 600 on only misspelt forms occur, which training never sees.
            insult = rng.choice(insults)
            words[rng.randrange(len(words))] = insult if key < 600 else insult[:-1] + "k" + insult[-1]
        docs.append((key, " ".join(words), int(key % 6 == 0)))
    df = spark.createDataFrame(docs, "doc_id long, text string, toxic int")
    model = fit_toxicity(labelled_sample(df, df.where("doc_id < 600"), "toxic"))
    rows = df.withColumn("score", toxicity(F.col("text"), model)).collect()
    new = [r for r in rows if r.doc_id >= 600]
    right = sum((r.score >= 0.3) == bool(r.toxic) for r in new) / len(new)
    assert right > 0.95
    odd = spark.createDataFrame([(None,), ("",), (" \n",), ("x " * 100_000,)], "text string")
    scores = [r[0] for r in odd.select(toxicity(F.col("text"), model)).collect()]
    assert all(0 <= s <= 1 for s in scores) and scores[0] == scores[1] == scores[2] < 0.3


def test_without_both_classes(spark):
    df = spark.createDataFrame([(1, "a b", 0), (None, None, None)], "doc_id long, text string, toxic int")
    for sample in (df, df.limit(0)):
        model = fit_toxicity(labelled_sample(sample, sample, "toxic"))
        assert all(r[0] < 0.01 for r in df.select(toxicity(F.col("text"), model)).collect())
