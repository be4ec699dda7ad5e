"""Samples to fit classifiers on hold texts of every length."""

from evlens.llm.labels import labelled_sample


def test_long_texts_give_a_passage_from_anywhere(spark):
    texts = {i: "".join(chr(0x4E00 + (i * 997 + j) % 20_000) for j in range(300)) for i in range(40)} | {90: "short", 91: None, 92: ""}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i) % 2) for i in texts] + [(None, 1), (95, 0), (3, None)], "doc_id long, good int")
    found = [r.sample_text for r in labelled_sample(docs, labels, "good", passage=50).collect()]
    assert len(found) == 42 and {"short", ""} <= set(found)
    whole = [t for t in texts.values() if t]
    starts = [next(t.index(f) for t in whole if f in t) for f in found if len(f) == 50]
    assert len(starts) == 40 and min(starts) < 60 and max(starts) > 190


def test_rows_are_bounded_per_class(spark):
    docs = spark.createDataFrame([(i, f"t{i}") for i in range(50)], "doc_id long, text string")
    labels = spark.createDataFrame([(i, i % 2) for i in range(50)], "doc_id long, good int")
    assert labelled_sample(docs, labels, "good", rows=7).count() == 14
