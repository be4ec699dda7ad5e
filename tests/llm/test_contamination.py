"""Benchmark items in documents against a direct search at every place."""

import random

import pytest

from evlens.llm.contamination import contaminated


def test_equals_direct_search(spark):
    rng = random.Random(4)
    vocabulary = [f"v{i}" for i in range(400)]
    items = [(i, [rng.choice(vocabulary) for _ in range(rng.randint(10, 40))]) for i in range(20)]
    docs = []
    for key in range(150):
        words = [rng.choice(vocabulary) for _ in range(rng.randint(0, 80))]
        if key % 3 == 0:
            held = [w if rng.random() > 0.12 else "other" for w in rng.choice(items)[1]]
            at = rng.randint(0, len(words))
            words[at:at] = [w.upper() for w in held[: len(held) - rng.choice([0, 4]) * (len(held) >= 16)]]
        docs.append((key, rng.choice([" ", "\n", "  "]).join(words)))
    want = {}
    for key, text in docs:
        words = text.lower().split()
        for item, held in items:
            best = 0
            for o in range(1 - len(held), len(words)):
                best = max(best, sum(0 <= o + i < len(words) and words[o + i] == w for i, w in enumerate(held)))
            if best >= 0.6 * len(held):
                want[key, item] = best
    df = spark.createDataFrame(docs, "doc_id long, text string")
    bench = spark.createDataFrame([(i, " ".join(w)) for i, w in items], "item_id long, text string")
    got = {(r.doc_id, r.item_id): r.n_matched for r in contaminated(df, bench).collect()}
    assert len(want) > 30 and set(got) <= set(want)
    assert len(got) >= 0.97 * len(want)
    assert all(want[k] == v for k, v in got.items())
    clean = [k for k in want if want[k] == len(dict(items)[k[1]])]
    assert clean and all(k in got for k in clean)


def test_odd_rows(spark):
    item = "Alpha beta gamma delta epsilon zeta eta theta iota kappa lambda mu"
    bench = spark.createDataFrame([(1, item), (1, item), (2, None), (3, "one two"), (None, "")], "item_id long, text string")
    long = " ".join(f"x{i}" for i in range(300_000))
    rows = [(1, None, "a"), (2, "", "a"), (3, f"{long} {item.lower()}", None), (3, f"{long} {item.lower()}", None), (None, item, "b"), (4, "one two", "")]
    df = spark.createDataFrame(rows, "doc_id long, text string, item_id string")
    got = {tuple(r) for r in contaminated(df, bench).collect()}
    assert got == {(3, 1, 12, 12, 1.0, 300_000), (None, 1, 12, 12, 1.0, 0)}
    assert contaminated(df.limit(0), bench).count() == 0
    assert contaminated(df, bench.limit(0)).count() == 0


@pytest.mark.parametrize("length", [8, 10, 12, 16, 20, 30])
def test_finds_nine_of_ten_items_with_replaced_words(spark, length):
    rng = random.Random(length)
    items = [(i, [f"w{rng.randrange(10**6)}" for _ in range(length)]) for i in range(400)]
    docs = []
    for key, item in items:
        replaced = set(rng.sample(range(length), int(0.4 * length)))
        held = ["other" if i in replaced else w for i, w in enumerate(item)]
        docs.append((key, " ".join(["before"] * rng.randrange(9) + held + ["after"] * rng.randrange(9))))
    bench = spark.createDataFrame([(i, " ".join(w)) for i, w in items], "item_id long, text string")
    found = contaminated(spark.createDataFrame(docs, "doc_id long, text string"), bench).collect()
    assert all(r.doc_id == r.item_id for r in found)
    assert len(found) >= 0.9 * len(items)


def test_short_items_count_only_whole(spark):
    bench = spark.createDataFrame([(1, "red green blue cyan"), (2, "one two three four five six"), (3, "a b c")], "item_id long, text string")
    texts = ["x red green blue cyan", "red green blue x cyan", "one two three four five six", "one two three four five x", "a b c", "green blue cyan"]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert {(r.doc_id, r.item_id, r.position) for r in contaminated(df, bench).collect()} == {(0, 1, 1), (2, 2, 0)}


def test_long_runs_of_one_word(spark):
    bench = spark.createDataFrame([(1, "na " * 12)], "item_id long, text string")
    df = spark.createDataFrame([(1, "na " * 300_000), (2, "na " * 5)], "doc_id long, text string")
    assert [tuple(r) for r in contaminated(df, bench).collect()] == [(1, 1, 12, 12, 1.0, 0)]


def test_no_python_in_the_plan(spark, capsys):
    df = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    contaminated(df, df.withColumnRenamed("doc_id", "item_id")).explain()
    plan = capsys.readouterr().out
    assert "BroadcastHashJoin" in plan and "Python" not in plan and "Arrow" not in plan
