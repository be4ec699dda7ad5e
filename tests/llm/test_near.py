"""The n-gram similarity join against a comparison of all pairs."""

import random

from evlens.llm.components import components
from evlens.llm.near import choose_bands, similar_documents


def sets(text, n=5):
    words = (text or "").split()
    if 0 < len(words) < n:
        return {tuple(words)}
    return {tuple(words[i : i + n]) for i in range(len(words) - n + 1)}


def expected(rows, similarity=0.8):
    grams = {key: sets(text) for key, text in rows if key is not None}
    links = {k: set() for k in grams}
    for a in grams:
        for b in grams:
            if a < b and grams[a] and grams[b] and len(grams[a] & grams[b]) >= similarity * len(grams[a] | grams[b]):
                links[a].add(b)
                links[b].add(a)
    out = {}
    for k in grams:
        seen, todo = {k}, [k]
        while todo:
            new = links[todo.pop()] - seen
            seen |= new
            todo += new
        different = {frozenset(grams[x]) for x in links[k]} - {frozenset(grams[k])}
        out[k] = (min(seen), len(links[k]), len(different))
    return out


def test_equals_all_pairs(spark):
    rng = random.Random(1)
    rows, key = [], 0
    for size in (1, 1, 2, 3, 900, 40, 2, 1):
        words = [f"w{rng.randint(0, 10**6)}" for _ in range(rng.randint(60, 90))]
        for _ in range(size):
            copy = list(words)
            for _ in range(rng.choice([0, 0, 1, 1, 2])):
                copy[rng.randrange(len(copy))] = f"e{rng.randint(0, 50)}"
            rows.append((key, " ".join(copy)))
            key += 7
    rows += [(key, "one two"), (key + 1, "one  two\n"), (key + 2, "two one"), (key + 3, ""), (key + 4, None), (key + 5, "")]
    want = expected(rows)
    df = spark.createDataFrame(rows + [(None, "one two"), rows[3]], "doc_id long, text string").repartition(7)
    got = similar_documents(df).collect()
    assert len(got) == len(rows) + 2
    found = {r.doc_id: (r.class_id, r.n_links, r.n_similar_texts) for r in got if r.doc_id is not None}
    assert {k: v[0] for k, v in found.items()} == {k: v[0] for k, v in want.items()}
    missed = sum(abs(found[k][1] - want[k][1]) for k in want) / sum(v[1] for v in want.values())
    assert missed < 0.004
    assert all(found[k][1] <= want[k][1] and found[k][2] <= want[k][2] for k in want)
    assert [(r.class_id, r.n_links) for r in got if r.doc_id is None] == [(None, 0)]


def test_bands_reach_the_recall():
    for similarity, recall in ((0.8, 0.998), (0.5, 0.9), (0.95, 0.9999)):
        bands, values = choose_bands(similarity, recall)
        assert 1 - (1 - similarity**values) ** bands >= recall and bands * values <= 128


def test_components(spark):
    rng = random.Random(2)
    pairs = [(i, i + 1) for i in range(0, 60)] + [(1000, 1000 + i) for i in range(1, 50)] + [(2000, 2000)]
    rng.shuffle(pairs)
    rows = components(spark.createDataFrame(pairs, "a long, b long")).collect()
    assert {r.node: r.component for r in rows} == {i: 0 for i in range(61)} | {1000 + i: 1000 for i in range(50)}
    assert len(rows) == 111


def test_empty_table(spark):
    assert similar_documents(spark.createDataFrame([], "doc_id long, text string")).count() == 0
