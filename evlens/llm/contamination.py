"""Documents that hold items of a benchmark, word for word or with substitutions.

Spaced seeds find them: masks slide over the words and only the words at their
marked places are hashed, so a replaced word at an unmarked place changes
nothing. Hashes of benchmark and documents are joined. Around every hit the whole
item is laid over the document, and the words that agree are counted.

Everything is made of built-in functions. Only hashes take part in the join, and
texts are read again for the documents with hits. The sides that are usually
small, seeds and hits, are counted first: few rows are broadcast, so documents are
not shuffled; more are joined by shuffling.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from evlens.sources.sinks import checkpoint_dir

# One marks a word that has to agree, zero one that is ignored. Of items in which 0.6 of the words agree, at random
# places, these find 0.91 with 8 words, 0.97 with 10 and 0.99 or more from 11 on.
MASKS = ("10111", "1100101", "1111", "101011", "1010011", "11000101", "11001001")
LONGEST_MASK, SHORTEST_MASK = 8, 4
WHOLE_BELOW = 8
OVERLAP = 0.6
BROADCAST_ROWS = 200_000


def words(text: Column) -> Column:
    """Lower-case words between spaces and ASCII controls; a null text has none."""
    blank = F.translate(F.lower(F.coalesce(text, F.lit(""))), "\t\n\x0b\f\r", "     ")
    return F.array_remove(F.split(blank, " "), "")


def _seeds(df: DataFrame, keys: list[str], text: str, filler: int) -> DataFrame:
    """(*keys, _place, seed) for every place of every text and every mask. Only the keys travel with the hashes.

    `filler` stands behind the last word, so that long masks reach as far as short ones. With different
    fillers for documents and items, seeds that touch it never meet.
    """
    filling = F.array_repeat(F.lit(filler).cast("long"), LONGEST_MASK - SHORTEST_MASK)
    df = df.select(*keys, F.concat(F.transform(words(F.col(text)), lambda w: F.xxhash64(w)), filling).alias("_words"))
    masked = []
    for number, mask in enumerate(MASKS):
        marked = ", ".join(f"_words[i + {place}]" for place, sign in enumerate(mask) if sign == "1")
        masked.append(f"transform(sequence(0, size(_words) - {LONGEST_MASK}), i -> xxhash64({number}, {marked}))")
    every = f"if(size(_words) < {LONGEST_MASK}, cast(array() as array<bigint>), concat({', '.join(masked)}))"
    df = df.select(*keys, F.expr(every).alias("_seeds"))
    # The outer form: for the plain one Spark first filters on the array's size, and so computes it again and again.
    df = df.select(*keys, (F.size("_seeds") / len(MASKS)).cast("int").alias("_n"), F.posexplode_outer("_seeds").alias("_at", "seed"))
    return df.select(*keys, (F.col("_at") % F.col("_n")).alias("_place"), "seed")


def _if_small(df: DataFrame) -> DataFrame:
    """Mark `df` for broadcast if it has few rows; a larger one is joined by shuffling."""
    return F.broadcast(df) if df.count() <= BROADCAST_ROWS else df


def contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    item_key: str = "item_id",
    item_text: str = "text",
    overlap: float = OVERLAP,
) -> DataFrame:
    """(key, item_key, n_words, n_matched, overlap, position) for every document that holds a benchmark item.

    `overlap` is the share of the item's words that stand in the document in the
    same order and at the same distances; the best place counts and `position` is
    its first word there, from 0. Letter case is ignored.

    Items of less than eight words count only where all their words stand in the
    document, and items of less than four words never do: so few meet by chance.
    Null texts have no words. Repeated rows and items with the same id are reported
    once. Other columns are not read.
    """
    checkpoint_dir(docs.sparkSession)
    items = benchmark.select(F.col(item_key).alias("_item"), words(F.col(item_text)).alias("_item_words")).distinct()
    items = items.withColumn("_item_mark", F.xxhash64("_item_words"))
    texts = docs.select(F.col(key).alias("_doc"), F.xxhash64(text).alias("_mark"), F.col(text).alias("_text"))
    item_seeds = items.withColumn("_item_text", F.array_join("_item_words", " "))
    item_seeds = _seeds(item_seeds, ["_item_mark"], "_item_text", 1).withColumnRenamed("_place", "_item_place").distinct()
    hits = _seeds(texts, ["_doc", "_mark"], "_text", 2).join(_if_small(item_seeds), "seed")
    hits = hits.select("_doc", "_mark", "_item_mark", (F.col("_place") - F.col("_item_place")).alias("_offset")).distinct().checkpoint()

    # One row per text, so that its words are found once, with the places to look at for each item.
    places = hits.groupBy("_doc", "_mark", "_item_mark").agg(F.collect_list("_offset").alias("offsets"))
    places = places.join(_if_small(items), "_item_mark")
    places = places.groupBy(F.col("_doc").alias("_d"), F.col("_mark").alias("_m")).agg(
        F.collect_list(F.struct("_item", F.col("_item_words").alias("words"), "offsets")).alias("_places")
    )
    places = F.broadcast(places) if hits.count() <= BROADCAST_ROWS else places
    laid = texts.join(places, (F.col("_mark") == F.col("_m")) & F.col("_doc").eqNullSafe(F.col("_d")))

    def best_place(held: Column, item: Column) -> Column:
        agreeing = lambda offset: F.size(F.filter(item["words"], lambda word, i: F.get(held, offset + i) == word))
        best = F.array_max(F.transform(item["offsets"], lambda o: F.struct(agreeing(o).alias("matched"), (-o).alias("place"))))
        return F.struct(item["_item"].alias("_item"), F.size(item["words"]).alias("_n"), best.alias("_best"))

    # The array of one element binds the words, which Spark would otherwise find anew for every place.
    found = F.transform(F.array(words(F.col("_text"))), lambda held: F.transform("_places", lambda item: best_place(held, item)))
    hits = laid.select("_doc", F.explode(F.flatten(found)).alias("f")).select("_doc", "f._item", "f._n", "f._best.*")
    share = F.col("matched") / F.col("_n")
    best = hits.where(share >= F.when(F.col("_n") < WHOLE_BELOW, 1.0).otherwise(overlap)).groupBy("_doc", "_item").agg(
        F.max(F.struct(share.alias("overlap"), "place", "_n", "matched")).alias("b")
    )
    return best.select(
        F.col("_doc").alias(key),
        F.col("_item").alias(item_key),
        F.col("b._n").cast("long").alias("n_words"),
        F.col("b.matched").cast("long").alias("n_matched"),
        F.col("b.overlap").alias("overlap"),
        (-F.col("b.place")).cast("long").alias("position"),
    )
