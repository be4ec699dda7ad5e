"""Base scores against plain counting; the pair model on texts it has and has not seen."""

import math
import random
import re
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from evlens.llm.language_model import PAIR_SHARE, fill_stretch, read_levels, score_texts


def tokens(text):
    lowered = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    return re.findall(r"[^\x20\x09-\x0D]+", lowered) + [None]


def test_scores(spark, monkeypatch):
    monkeypatch.setattr("evlens.llm.language_model.BLOCK_BYTES", 2000)
    rng = random.Random(5)
    words = [f"W{int(rng.paretovariate(0.7))}É" for _ in range(600)]
    rows = [(i, " ".join(rng.choice(words) for _ in range(rng.randint(0, 60)))) for i in range(200)]
    rows += [(200, None), (201, ""), (202, rows[0][1]), (None, "x")]
    df = spark.createDataFrame(rows, "doc_id long, text string").repartition(4)
    got = {r.doc_id: r for r in score_texts(df, F.col("doc_id") < 150).collect()}
    c = Counter(t for i, text in rows if i is not None and i < 150 for t in tokens(text))
    n, v = sum(c.values()), len(c)
    for key, text in rows:
        r, t = got[key], tokens(text)
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(t), sum(c[x] > 0 for x in t), n)
        assert math.isclose(r.base_score, sum(math.log10((c[x] + 0.5) / (n + 0.5 * (v + 1))) for x in t), rel_tol=1e-9)
    assert got[202].score > got[202].base_score
    assert score_texts(df.limit(0), F.lit(True)).count() == 0


def test_every_learnt_pair_is_entered(spark):
    rows = [(i, " ".join(f"w{(i * 7 + j * j) % 5000}" for j in range(40))) for i in range(3000)]
    df = spark.createDataFrame(rows, "doc_id long, text string")
    texts = [tokens(text) for _, text in rows]
    c = Counter(t for text in texts for t in text)
    pairs = Counter(p for text in texts for p in zip([None, *text], text))
    floor = sum(c.values()) + 0.5 * (len(c) + 1)

    def least(text):
        follows = (2 ** (pairs[a, b].bit_length() - 1) / c[a] for a, b in zip([None, *text], text))
        return sum(math.log10((1 - PAIR_SHARE) * (c[b] + 0.5) / floor + PAIR_SHARE * f) for b, f in zip(text, follows))

    got = {r.doc_id: r.score for r in score_texts(df, F.lit(True)).collect()}
    assert all(got[i] >= least(text) - 1e-6 for i, text in enumerate(texts))


def test_filter_grows_with_its_entries():
    rng = np.random.default_rng(2)
    for n in (0, 10, 3_000_000):
        hashes, counts = rng.integers(0, 2**63, n, dtype=np.uint64), rng.integers(1, 9, n)
        filled = fill_stretch(hashes, counts)
        assert (read_levels(filled, hashes) >= np.frexp(counts.astype(float))[1]).all()
        unseen = rng.integers(2**63, 2**64, 100_000, dtype=np.uint64)
        assert n < 100 or (read_levels(filled, unseen) > 0).mean() < 0.05
