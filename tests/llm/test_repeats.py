"""Removal of repeated passages against a direct search over all windows."""

import random
import re

from evlens.llm.repeats import remove_repeats

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def expected(rows, length):
    """For each row: number of words, number removed, words kept."""
    words = [WORD.findall(text or "") for _, text in rows]
    first = {}
    for (key, _), w in zip(rows, words):
        rank = -1 if key is None else key
        for i in range(len(w) - length + 1):
            seed = tuple(w[i : i + length])
            first[seed] = min(first.get(seed, rank), rank)
    out = []
    for (key, text), w in zip(rows, words):
        rank = -1 if key is None else key
        gone = set()
        for i in range(len(w) - length + 1):
            if first[tuple(w[i : i + length])] < rank:
                gone.update(range(i, i + length))
        out.append((key, len(w), len(gone), tuple(x for i, x in enumerate(w) if i not in gone)))
    return sorted(out, key=repr)


def found(df):
    rows = df.select("doc_id", "n_words", "n_removed", "text").collect()
    return sorted(((r[0], r[1], r[2], tuple(WORD.findall(r[3] or ""))) for r in rows), key=repr)


def test_equals_direct_search(spark):
    rng = random.Random(3)
    passages = [[rng.choice("abcdé") * rng.randint(1, 3) for _ in range(rng.randint(3, 30))] for _ in range(12)]
    rows = []
    for key in rng.sample(range(1000), 120):
        parts = [w for _ in range(rng.randint(0, 5)) for w in rng.choice(passages)]
        rows.append((key, rng.choice([" ", "\n", " \t "]).join(parts)))
    rows += [(None, rows[0][1]), (None, None), (2000, None), (2001, ""), (2002, "  \n"), rows[5], rows[5]]
    df = spark.createDataFrame(rows, "doc_id long, text string").repartition(5)
    for length, block in ((4, 16), (13, 1000)):
        assert found(remove_repeats(df, length=length, block_rows=block)) == expected(rows, length)


def test_long_text_and_other_columns(spark):
    passage = " ".join(f"w{i}" for i in range(50))
    long = " ".join(f"x{i}" for i in range(900_000))
    rows = [(1, passage + "\nend", "a", 7), (2, f"Start\n\n {passage}\n{long}", None, 8)]
    df = spark.createDataFrame(rows, "doc_id long, text string, seeds string, block int")
    out = {r.doc_id: r for r in remove_repeats(df).withColumnRenamed("n_removed", "gone").collect()}
    assert out[1].text == rows[0][1] and out[1].gone == 0 and (out[1].seeds, out[1].block) == ("a", 7)
    assert out[2].text == "Start\n\n " + long and out[2].gone == 50


def test_empty_table(spark):
    df = spark.createDataFrame([], "doc_id long, text string")
    assert remove_repeats(df).count() == 0
