"""Streamed search results equal a plain scoring of every document for every query."""

import math
import re

from pyspark.sql import Row

from evlens.llm import ranked_search
from evlens.llm.ranked_search import search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def lowered(text):
    return TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def plain(docs, queries, k):
    texts = {doc: lowered(text) for doc, text in docs}
    total, length = sum(map(bool, texts.values())), sum(map(len, texts.values()))
    out = []
    for query, text in queries:
        scores = []
        for doc, words in texts.items():
            score = 0
            for term in lowered(text):
                if tf := words.count(term):
                    df = sum(term in other for other in texts.values())
                    m = 100 - 25 + 25 * len(words) * total // length
                    score += math.floor(1000 * math.log((2 * total + 2) / (2 * df + 1))) * (10**9 * tf // (1000 * tf + 12 * m))
            if score > 0:
                scores.append((-score, doc))
        out += [(query, rank, doc, -score) for rank, (score, doc) in enumerate(sorted(scores)[:k], 1)]
    return sorted(out, key=str)


def found(spark, docs, queries, k=20):
    docs = spark.createDataFrame(docs, "doc_id long, text string").repartition(5)
    rows = search(docs, spark.createDataFrame(queries, "item_id long, text string"), k).collect()
    return sorted([tuple(row) for row in rows], key=str)


def test_real_texts(spark, sf001):
    docs = [tuple(r) for r in spark.read.parquet(f"{sf001}/documents.parquet").where("length(text) < 900").select("doc_id", "text").collect()]
    queries = [tuple(r) for r in spark.read.parquet(f"{sf001}/benchmark.parquet").select("item_id", "text").limit(8).collect()]
    assert found(spark, docs, queries) == plain(docs, queries, 20)


def test_odd_rows_ties_and_blocks(spark, monkeypatch):
    docs = [(i, "one Two two") for i in range(9)] + [(9, None), (10, ""), (11, "?!"), (12, "ÉTÉ été"), (13, "two " * 500 + "one"), (14, "x9 y")]
    queries = [(1, "two two one"), (2, None), (3, "été"), (4, "absent"), (5, "TWO"), (None, "one")]
    wanted = plain(docs, queries, 4)
    assert found(spark, docs, queries, 4) == wanted
    monkeypatch.setattr(ranked_search, "BLOCK_BYTES", 10)
    assert found(spark, docs, queries, 4) == wanted


def test_empty_tables_missing_ids_and_clashing_names(spark):
    assert found(spark, [], [(1, "a")]) == []
    assert found(spark, [(1, "a")], []) == []
    docs = spark.createDataFrame([Row(doc_id=None, text="a b", _text=1, score=2), Row(doc_id=3, text="a", _text=1, score=2)])
    queries = spark.createDataFrame([Row(item_id="q", text="a b", rank=7)])
    assert [(r.item_id, r.rank, r.doc_id) for r in search(docs, queries).collect()] == [("q", 1, 3)]
