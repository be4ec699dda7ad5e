"""Removal of passages that an earlier document already holds.

Documents are parsed against the text before them in the manner of relative
Lempel-Ziv compression. Blocks of documents with neighbouring ids are the
reference. Each block is indexed by its seeds, the hashes of all runs of
`length` words, and the index is dealt over the cluster by hash, so that one
lookup covers every earlier block. From its first word on, a document is then cut
greedily into factors: a factor goes on as long as each next seed is known, and
every seed at its ends is looked up by itself, so a factor never reaches
beyond what one earlier document holds. Factors are at least one seed long.

Within a block the text is compared directly. Between blocks only hashes
travel, once per block however often a passage occurs in it.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from evlens.llm.arrays import Words, gram_places, grams, text_slices, words_of
from evlens.llm.blocks import BLOCK_ROWS, block_bounds, block_of

WINDOW_WORDS = 13


def _seeds(texts: pa.Array, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash and text number of every run of `length` words."""
    hashes, rows, before = [np.zeros(0, np.uint64)], [np.zeros(0, np.int32)], 0
    for part in text_slices(pa.record_batch([texts], names=["text"]), 0):
        words = words_of(part.column(0))
        places = gram_places(words.first, length)
        hashes.append(grams(words.hashes, length)[places])
        per_text = np.maximum(words.counts() - length + 1, 0)
        rows.append(np.repeat(np.arange(before, before + part.num_rows, dtype=np.int32), per_text))
        before += part.num_rows
    return np.concatenate(hashes), np.concatenate(rows)


def _ranks(ids: pa.ChunkedArray) -> np.ndarray:
    """Place of each id among the distinct ids; a null id comes first."""
    order = ids.combine_chunks().dictionary_encode()
    values = order.dictionary.to_numpy(zero_copy_only=False)
    place = np.empty(len(values) + 1, np.int64)
    place[np.argsort(values, kind="stable")] = np.arange(1, len(values) + 1)
    place[-1] = 0
    return place[order.indices.fill_null(len(values)).to_numpy(zero_copy_only=False)]


def _string_column(table: pa.Table, name: str) -> pa.Array:
    return table.column(name).cast(pa.large_string()).combine_chunks()


def _covered(known: np.ndarray, first: np.ndarray, length: int) -> np.ndarray:
    """Words that lie in a factor, given for every word whether a known seed starts there."""
    steps = np.zeros(len(known) + length + 1, np.int32)
    at = np.flatnonzero(known)
    np.add.at(steps, at, 1)
    np.add.at(steps, at + length, -1)
    return np.cumsum(steps)[: first[-1]] > 0


def _without(words: Words, offsets: np.ndarray, gone: np.ndarray) -> pa.Array:
    """The texts without the words marked in `gone` and the white space after each of them."""
    ends = np.append(words.starts[1:], len(words.data))
    filled = np.flatnonzero(np.diff(words.first))
    ends[words.first[filled + 1] - 1] = offsets[filled + 1]
    steps = np.zeros(len(words.data) + 1, np.int32)
    np.add.at(steps, words.starts[gone], 1)
    np.add.at(steps, ends[gone], -1)
    kept = np.cumsum(steps)[:-1] == 0
    places = np.concatenate(([0], np.cumsum(kept)))[offsets]
    data = pa.py_buffer(words.data[kept].tobytes())
    return pa.LargeStringArray.from_buffers(len(offsets) - 1, pa.py_buffer(places.astype(np.int64)), data)


def remove_repeats(
    docs: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    length: int = WINDOW_WORDS,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """`docs` with passages of `length` or more words removed where a document with a smaller id has them.

    Every word covered by a run of `length` words that also occurs in a document
    with a smaller id is cut out together with the white space after it; the rest
    of the text stays as it is. What counts as a repeat is judged on the texts as
    given, not on what is left of them. `n_words` and `n_removed` are added, and
    replace columns of those names.

    A null text stays null and has no words. Rows with equal ids never remove
    each other's text; a row without an id counts as the first. Repeats within
    one document stay. An empty table gives an empty table.
    """
    spark = docs.sparkSession
    docs = docs.drop("n_words", "n_removed")
    buckets = 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    place = "_block"
    blocked = docs.withColumn(place, block_of(key, block_bounds(docs, key, block_rows)))

    def index(table: pa.Table) -> pa.Table:
        hashes = np.unique(_seeds(_string_column(table, text), length)[0])
        dealt = ((hashes >> np.uint64(32)) * np.uint64(buckets)) >> np.uint64(32)
        numbers, at = np.unique(dealt, return_index=True)
        parts = [x.tobytes() for x in np.split(hashes, at[1:])] if len(at) else []
        block = table.column(place)[0].as_py()
        return pa.table(
            {"bucket": pa.array(numbers.astype(np.int32)), "block": pa.array([block] * len(parts), pa.int32()), "seeds": pa.array(parts, pa.binary())}
        )

    def seen_before(table: pa.Table) -> pa.Table:
        table = table.sort_by("block")
        parts = [np.frombuffer(x.as_py(), np.uint64) for x in table.column("seeds")]
        hashes = np.concatenate(parts)
        order = np.argsort(hashes, kind="stable")
        hashes = hashes[order]
        again = order[1:][hashes[1:] == hashes[:-1]]
        mask = np.zeros(len(order), bool)
        mask[again] = True
        cuts = np.cumsum([len(x) for x in parts])[:-1]
        known = [x[m].tobytes() for x, m in zip(parts, np.split(mask, cuts))]
        out = pa.table({"block": table.column("block"), "seeds": pa.array(known, pa.binary())})
        return out.filter(pa.array([len(x) > 0 for x in known]))

    fields = [*docs.schema.fields, T.StructField("n_words", T.LongType()), T.StructField("n_removed", T.LongType())]

    def parse(table: pa.Table, earlier: pa.Table) -> pa.Table:
        texts = _string_column(table, text)
        hashes, rows = _seeds(texts, length)
        rank = _ranks(table.column(key))[rows] if len(rows) else rows
        distinct, inverse = np.unique(hashes, return_inverse=True)
        lowest = np.full(len(distinct), np.iinfo(np.int64).max)
        np.minimum.at(lowest, inverse, rank)
        sent = [np.frombuffer(x.as_py(), np.uint64) for x in earlier.column("seeds")]
        if sent:
            lowest[np.isin(distinct, np.concatenate(sent), assume_unique=True)] = -1
        known = lowest[inverse] < rank
        kept, total, removed, done = [], [], [], 0
        for part in text_slices(pa.record_batch([texts], names=["text"]), 0):
            words = words_of(part.column(0))
            places = gram_places(words.first, length)
            starts = np.zeros(words.first[-1], bool)
            starts[places] = known[done : done + len(places)]
            done += len(places)
            gone = _covered(starts, words.first, length)
            count = np.concatenate(([0], np.cumsum(gone)))[words.first]
            total.append(words.counts())
            removed.append(np.diff(count))
            sizes = pc.fill_null(pc.binary_length(part.column(0)), 0).to_numpy(zero_copy_only=False)
            kept.append(_without(words, np.concatenate(([0], np.cumsum(sizes))).astype(np.int64), gone))
        whole = pa.concat_arrays(kept)
        whole = pc.if_else(texts.is_null(), pa.scalar(None, pa.large_string()), whole)
        table = table.drop_columns([place])
        table = table.set_column(table.column_names.index(text), text, whole.cast(table.schema.field(text).type))
        return table.append_column("n_words", pa.array(np.concatenate(total).astype(np.int64))).append_column(
            "n_removed", pa.array(np.concatenate(removed).astype(np.int64))
        )

    seeds = blocked.groupBy(place).applyInArrow(index, "bucket int, block int, seeds binary")
    known = seeds.groupBy("bucket").applyInArrow(seen_before, "block int, seeds binary")
    return blocked.groupBy(place).cogroup(known.groupBy("block")).applyInArrow(parse, T.StructType(fields))
