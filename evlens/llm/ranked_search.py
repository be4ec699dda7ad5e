"""Ranked lexical search turned around: documents stream past an index of the queries.

The queries are few and known beforehand, the documents many. So the inverted index is
built over the terms of the queries and broadcast, and every document's term counts are
run through it once. Each task keeps the best documents of every query in a bounded heap,
and the heaps are merged. No document is shuffled, and no index of the documents is built.

Queries are taken in blocks of bounded size, one pass over the documents each, so the
broadcast index and the heaps stay bounded however many queries there are.

A term is a run of ASCII letters and digits and of characters beyond ASCII, A-Z in lower
case. Scores are whole numbers, so they don't depend on the order of additions:
a document scores the sum over the query's terms, repeats included, of
weight * (10^9 tf div (1000 tf + 12 m)), with m = 75 + 25 n N div L for a document of n
terms among N documents of L terms, and weight = floor(1000 ln((2N + 2) / (2df + 1))).

Texts that are null or have no terms are never found. Rows of the documents are taken as
they are: a repeated row is found twice. Queries without an id keep a null id.
"""

from __future__ import annotations

import heapq
import math
import re
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

TERM = re.compile(rb"[0-9A-Za-z\x80-\xff]+")
BLOCK_BYTES = 8 << 20
MERGE_GROUPS = 64


class QueryIndex(NamedTuple):
    """Postings of the queries' terms: for each term the queries that hold it, and how often."""

    terms: dict[bytes, int]
    first: np.ndarray  # where each term's postings begin, and the total at the end
    query: np.ndarray
    times: np.ndarray


def terms_of(text: bytes | None) -> list[bytes]:
    return TERM.findall((text or b"").lower())


def index_queries(texts: list[bytes | None]) -> QueryIndex:
    """Inverted index over the terms of the queries, which are numbered in the given order."""
    terms: dict[bytes, int] = {}
    postings: list[tuple[int, int, int]] = []
    for query, text in enumerate(texts):
        for term, times in Counter(terms_of(text)).items():
            postings.append((terms.setdefault(term, len(terms)), query, times))
    held = np.array(sorted(postings), np.int64).reshape(-1, 3)
    first = np.searchsorted(held[:, 0], np.arange(len(terms) + 1))
    return QueryIndex(terms, first, held[:, 1], held[:, 2])


def _document_frequencies(docs: DataFrame, terms: dict[bytes, int]) -> tuple[int, int, np.ndarray]:
    """Number of documents that have terms, number of all their terms, and in how many of them each of `terms` is."""
    shared = docs.sparkSession.sparkContext.broadcast(terms)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, found = shared.value, Counter()
        for batch in batches:
            for text in batch.column(0):
                words = terms_of(text.as_py())
                if words:
                    found[-1] += 1
                    found[-2] += len(words)
                    found.update(known[w] for w in known.keys() & set(words))
        yield pa.RecordBatch.from_arrays([pa.array(found.keys(), pa.int64()), pa.array(found.values(), pa.int64())], ["term", "n"])

    counts = docs.select("_text").mapInArrow(count, "term long, n long").groupBy("term").agg(F.sum("n").alias("n"))
    n = dict(counts.toLocalIterator())
    shared.unpersist()
    return n.get(-1, 0), n.get(-2, 0), np.array([n.get(t, 0) for t in range(len(terms))], np.int64)


def _best(docs: DataFrame, index: QueryIndex, queries: int, k: int) -> DataFrame:
    """The k best documents of every query within each task, as (_query, _doc, score)."""
    total, length, holding = _document_frequencies(docs, index.terms)
    weights = np.array([math.floor(1000 * math.log((2 * total + 2) / (2 * n + 1))) for n in holding.tolist()], np.int64)
    shared = docs.sparkSession.sparkContext.broadcast((index, weights))

    def stream(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index, weights = shared.value
        heaps: list[list[tuple[int, int]]] = [[] for _ in range(queries)]
        least = np.zeros(queries, np.int64)  # what a document has to pass
        for batch in batches:
            for text, doc in zip(batch.column(0), batch.column(1).to_pylist()):
                words = terms_of(text.as_py())
                counts = Counter(words)
                known = [(index.terms[w], counts[w]) for w in index.terms.keys() & counts.keys()]
                if doc is None or not known:
                    continue
                term, tf = np.array(known, np.int64).T
                m = 75 + 25 * len(words) * total // length
                gains = weights[term] * (1_000_000_000 * tf // (1000 * tf + 12 * m))
                sizes = index.first[term + 1] - index.first[term]
                at = np.arange(sizes.sum()) + np.repeat(index.first[term] - np.cumsum(sizes) + sizes, sizes)
                scores = np.zeros(queries, np.int64)
                np.add.at(scores, index.query[at], index.times[at] * np.repeat(gains, sizes))
                for query in np.flatnonzero((scores >= least) & (scores > 0)).tolist():
                    heap, entry = heaps[query], (int(scores[query]), -doc)
                    if len(heap) < k:
                        heapq.heappush(heap, entry)
                    else:
                        heapq.heappushpop(heap, entry)
                    if len(heap) == k:
                        least[query] = heap[0][0]
        rows = [(query, -doc, score) for query, heap in enumerate(heaps) for score, doc in heap]
        columns = zip(*rows) if rows else ([], [], [])
        yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["_query", "_doc", "score"])

    return docs.select("_text", "_doc").mapInArrow(stream, "_query long, _doc long, score long")


def _merged(found: DataFrame, k: int) -> DataFrame:
    """Merge the tasks' heaps, first in groups of tasks, so that no task gets the heaps of all."""
    order = [F.desc("score"), F.asc("_doc")]
    part = Window.partitionBy("_query", "_group").orderBy(*order)
    found = found.withColumn("_group", F.spark_partition_id() % MERGE_GROUPS)
    found = found.withColumn("rank", F.row_number().over(part)).where(F.col("rank") <= k)
    return found.withColumn("rank", F.row_number().over(Window.partitionBy("_query").orderBy(*order))).where(F.col("rank") <= k)


def _blocks(queries: DataFrame, key: str, text: str) -> Iterator[list]:
    """The queries as lists of (id, text), each of a bounded number of bytes or with a single query."""
    block, size = [], 0
    for row in queries.select(F.col(key), F.col(text).cast("binary")).toLocalIterator():
        if block and size + len(row[1] or b"") > BLOCK_BYTES:
            yield block
            block, size = [], 0
        block.append(row)
        size += len(row[1] or b"") + 100
    yield block


def search(
    docs: DataFrame, queries: DataFrame, k: int = 20, doc_key: str = "doc_id", query_key: str = "item_id", text: str = "text"
) -> DataFrame:
    """The k highest-scoring documents of every query, as (query_key, rank, doc_key, score); equal scores by ascending id.

    Document ids are whole numbers; rows without an id can't be named and are left out of
    the results, but count in the statistics.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col(text).cast("binary").alias("_text"), F.col(doc_key).cast("long").alias("_doc"))
    kind, result = queries.schema[query_key].dataType.simpleString(), None
    for block in _blocks(queries, query_key, text):
        index = index_queries([row[1] for row in block])
        found = _merged(_best(docs, index, len(block), k), k)
        names = spark.createDataFrame([(i, row[0]) for i, row in enumerate(block)], f"_query long, _name {kind}")
        found = found.join(F.broadcast(names), "_query")
        found = found.select(F.col("_name").alias(query_key), "rank", F.col("_doc").alias(doc_key), "score")
        result = found if result is None else result.union(found)
    return result
