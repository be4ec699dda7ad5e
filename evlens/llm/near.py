"""Documents whose sets of word n-grams are similar: an exact join on Jaccard similarity.

Candidates come from MinHash signatures cut into bands; the numbers of bands and
of values in a band follow from the similarity and the share of similar pairs to
be found. Only band hashes are shuffled for all documents. Documents that meet in
a band are compared on their full n-gram sets.

Documents with the same n-grams form one class and take part once. A band value
that many classes share is cut into cells of two bounded parts each, which
together hold every pair, so no task sees the whole bucket; a cell returns
counts and a forest of its links, never its pairs. Buckets with the same members
are compared once, and a pair is counted in the first band that it shares.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from evlens.llm.arrays import gram_places, grams, mix, run_hashes, text_slices, words_of
from evlens.llm.components import components
from evlens.sources.sinks import checkpoint_dir

GRAM_WORDS = 5
SIMILARITY = 0.8
RECALL = 0.998
MOST_HASHES = 128
CELL_ROWS = 400


def choose_bands(similarity: float, recall: float, most_hashes: int = MOST_HASHES) -> tuple[int, int]:
    """(bands, values in a band) that find pairs at `similarity` with probability `recall`, with the fewest false candidates."""
    best = (1, 1)
    for values in range(1, most_hashes + 1):
        met = similarity**values
        bands = 1 if met >= recall else int(np.ceil(np.log1p(-recall) / np.log1p(-met)))
        if bands * values > most_hashes:
            break
        best = (bands, values)
    return best


def gram_sets(texts: pa.Array, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct n-gram hashes of each text, text after text, and where each text's begin.

    A text with fewer than n words has one n-gram, all of its words; one without words has none.
    """
    words = words_of(texts)
    counts = words.counts()
    places = gram_places(words.first, n)
    owner = np.repeat(np.arange(len(counts)), np.maximum(counts - n + 1, 0))
    short = np.flatnonzero((counts > 0) & (counts < n))
    filled = np.flatnonzero(counts)
    whole = run_hashes(words.hashes, words.first[filled])[np.searchsorted(filled, short)]
    hashes = np.concatenate([grams(words.hashes, n)[places], whole])
    owner = np.concatenate([owner, short])
    order = np.lexsort((hashes, owner))
    hashes, owner = hashes[order], owner[order]
    new = np.ones(len(hashes), bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (owner[1:] != owner[:-1])
    return hashes[new], np.searchsorted(owner[new], np.arange(len(counts) + 1))


def _signatures(hashes: np.ndarray, first: np.ndarray, bands: int, values: int) -> np.ndarray:
    """One hash per set and band. All sets must hold something."""
    rng = np.random.default_rng(5)
    start = first[:-1]
    short = (hashes >> np.uint64(32)).astype(np.uint32)
    out = np.zeros((len(start), bands), np.uint64)
    for band in range(bands):
        for _ in range(values):
            flip, odd = rng.integers(0, 2**32, 2, dtype=np.uint32)
            each = (short ^ flip) * (odd | np.uint32(1))
            each ^= each >> np.uint32(15)
            each *= np.uint32(0x2C1B3C6D)
            out[:, band] = mix(out[:, band] + np.minimum.reduceat(each, start) + np.uint64(1))
    return out


def _links(table: pa.Table, n: int, similarity: float) -> pa.Table:
    """Compare the texts of one cell: each text's links, and the smallest id that they lead to."""
    ids = table.column("id").to_numpy()
    side = table.column("side").to_numpy()
    band = table.column("band")[0].as_py()
    bands = np.stack(table.column("bands").to_numpy(zero_copy_only=False))
    hashes, first = gram_sets(table.column("text").combine_chunks(), n)
    sizes = np.diff(first)
    owner = np.repeat(np.arange(len(ids)), sizes)
    distinct, column, uses = np.unique(hashes, return_inverse=True, return_counts=True)
    column, owner = column[uses[column] > 1], owner[uses[column] > 1]
    common = np.zeros((len(ids), len(ids)), np.float32)
    order = np.argsort(column, kind="stable")
    column, owner = column[order], owner[order]
    column = np.cumsum(np.diff(column, prepend=column[:1]) > 0)
    width = 2048
    for begin in range(0, int(column[-1]) + 1 if len(column) else 0, width):
        a, b = np.searchsorted(column, [begin, begin + width])
        held = np.zeros((len(ids), width), np.float32)
        held[owner[a:b], column[a:b] - begin] = 1
        common += held @ held.T
    linked = common >= similarity * (sizes[:, None] + sizes[None] - common) - 1e-6
    np.fill_diagonal(linked, False)
    if table.column("sides")[0].as_py() == 2:
        linked &= side[:, None] != side[None]
    for earlier in range(band):
        linked &= bands[:, earlier, None] != bands[None, :, earlier]
    root = np.argsort(np.argsort(ids))
    while True:
        near = np.where(linked, root[None], len(ids)).min(1)
        new = np.minimum(root, near)
        if (new == root).all():
            break
        root = new
    copies = table.column("copies").to_numpy()
    out = {"a": ids, "b": np.sort(ids)[root], "texts": linked.sum(1), "docs": linked @ copies}
    return pa.table({k: pa.array(v.astype(np.int64)) for k, v in out.items()}).filter(pa.array(linked.any(1)))


def similar_documents(
    docs: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    n: int = GRAM_WORDS,
    similarity: float = SIMILARITY,
    recall: float = RECALL,
) -> DataFrame:
    """One row per document: (key, class_id, n_links, n_similar_texts).

    Two documents are linked if the Jaccard similarity of their sets of word
    n-grams is at least `similarity`. `class_id` is the smallest id that links
    lead to, `n_links` the number of documents linked to this one, and
    `n_similar_texts` the number of different n-gram sets among them, without
    its own.

    Ids must be integers. A document without words is linked to nothing, and so
    is a row without an id, whose class is null. Rows that repeat an id and its
    n-grams count as one document; if an id comes with different texts, it has
    the links of them all. Other columns are not read.
    """
    checkpoint_dir(docs.sparkSession)
    bands, values = choose_bands(similarity, recall)
    texts = docs.select(F.col(key).cast("long").alias("id"), F.col(text).alias("text"))

    def sign(batches):
        for batch in batches:
            for part in text_slices(batch, 1):
                hashes, first = gram_sets(part.column(1), n)
                filled = np.flatnonzero(np.diff(first))
                total = np.zeros((part.num_rows, 2), np.uint64)
                signed = [None] * part.num_rows
                if len(filled):
                    starts = first[np.append(filled, len(first) - 1)]
                    total[filled, 0] = np.add.reduceat(mix(hashes), starts[:-1])
                    total[filled, 1] = np.add.reduceat(mix(hashes ^ np.uint64(99)), starts[:-1])
                    for row, bands_of_row in zip(filled, _signatures(hashes, starts, bands, values).view(np.int64)):
                        signed[row] = bands_of_row
                keys = total.view(np.int64)
                yield pa.record_batch(
                    [part.column(0), pa.array(keys[:, 0]), pa.array(keys[:, 1]), pa.array(signed, pa.list_(pa.int64()))],
                    names=["id", "k1", "k2", "bands"],
                )

    signed = texts.mapInArrow(sign, "id long, k1 long, k2 long, bands array<long>").checkpoint()
    usable = signed.where("id is not null and bands is not null")
    classes = usable.groupBy("k1", "k2").agg(F.min("id").alias("rep"), F.count_distinct("id").alias("copies"))
    signs = usable.dropDuplicates(["id", "k1", "k2"])
    leaders = classes.withColumnRenamed("rep", "id").join(signs, ["id", "k1", "k2"]).drop("k1", "k2")

    rows = leaders.select("id", F.posexplode("bands").alias("band", "value"))
    buckets = rows.groupBy("band", "value").agg(
        F.count("*").alias("size"), F.min("id").alias("low"), F.sum(F.xxhash64("id").cast("decimal(20,0)")).alias("members")
    )
    buckets = buckets.where("size > 1").groupBy("size", "low", "members").agg(F.min(F.struct("band", "value")).alias("b"))
    met = rows.join(buckets.select("b.*", "size"), ["band", "value"])
    parts = F.ceil(F.col("size") / CELL_ROWS).cast("int")
    met = met.withColumn("parts", parts).withColumn("part", F.pmod(F.xxhash64("id"), F.col("parts")).cast("int"))
    cells = met.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1))).select(
        "id", "band", "value", F.least("part", "other").alias("p"), F.greatest("part", "other").alias("q"), F.col("part").alias("side"),
        F.when(F.col("part") == F.col("other"), 1).otherwise(2).alias("sides"),
    )
    # Only texts that meet others are read again.
    cells = cells.join(leaders.join(texts, "id"), "id")
    schema = "a long, b long, texts long, docs long"
    links = cells.groupBy("band", "value", "p", "q").applyInArrow(lambda t: _links(t, n, similarity), schema).checkpoint()

    groups = components(links.select("a", "b"))
    counts = links.groupBy("a").agg(F.sum("texts").alias("texts"), F.sum("docs").alias("docs"))
    found = classes.join(groups, F.col("rep") == F.col("node"), "left").join(counts, F.col("rep") == F.col("a"), "left")
    found = found.select(
        "k1", "k2", F.coalesce("component", "rep").alias("class_id"), "copies", F.coalesce("texts", F.lit(0)).alias("texts"), F.coalesce("docs", F.lit(0)).alias("docs")
    )
    out = signed.select("id", "k1", "k2", F.col("bands").isNotNull().alias("words")).join(found, ["k1", "k2"], "left")
    usable_row = F.col("words") & F.col("id").isNotNull()
    return out.select(
        F.col("id").alias(key),
        F.when(usable_row, F.col("class_id")).otherwise(F.col("id")).alias("class_id"),
        F.when(usable_row, F.col("docs") + F.col("copies") - 1).otherwise(0).cast("long").alias("n_links"),
        F.when(usable_row, F.col("texts")).otherwise(0).cast("long").alias("n_similar_texts"),
    )
