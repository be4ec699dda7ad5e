"""Likeness of fingerprints against the exact generalised Jaccard similarity."""

import random
from collections import Counter

from evlens.llm.fingerprints import fingerprint, likeness


def similarity(a, b):
    x, y = Counter((a or "").split()), Counter((b or "").split())
    return sum((x & y).values()) / max(1, sum((x | y).values()))


def test_estimates_similarity(spark):
    rng = random.Random(6)
    pairs = []
    for _ in range(400):
        a = [f"w{int(rng.paretovariate(0.6)) % 500}" for _ in range(rng.randint(1, 300))]
        b = a[: int(len(a) * rng.random())] + [f"w{int(rng.paretovariate(0.6)) % 500}" for _ in range(rng.randint(0, 100))]
        rng.shuffle(b)
        pairs.append((" ".join(a), " ".join(b)))
    long = " ".join(f"x{i}" for i in range(200_000))
    pairs += [("a b", "b  a\n"), ("", None), ("a", ""), (long, long + " y"), (long, " ".join(f"y{i}" for i in range(200_000)))]
    df = spark.createDataFrame(pairs, "a string, b string")
    df = df.select("a", "b", fingerprint(df.a).alias("x"), fingerprint(df.b).alias("y"))
    rows = df.withColumn("found", likeness(df.x, df.y)).collect()
    errors = [r.found - similarity(r.a, r.b) for r in rows if r.a and r.b]
    assert max(map(abs, errors)) < 0.22
    assert abs(sum(errors) / len(errors)) < 0.01
    exact = {(r.a, r.b): r.found for r in rows}
    assert exact["a b", "b  a\n"] == 1 and exact["", None] == 1 and exact["a", ""] < 0.05
    assert df.limit(0).select(likeness(df.x, df.y)).count() == 0
