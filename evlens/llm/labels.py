"""Bounded samples of labelled documents, to fit classifiers on."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SAMPLE_ROWS = 1500
PASSAGE_CHARS = 20_000


def fold(key: Column, folds: int) -> Column:
    """The row's fold: CRC-32 of the id written as text, modulo the number of folds."""
    return F.crc32(key.cast("string").cast("binary")) % folds


def labelled_sample(
    docs: DataFrame,
    labels: DataFrame,
    label: str,
    key: str = "doc_id",
    text: str = "text",
    rows: int = SAMPLE_ROWS,
    passage: int = PASSAGE_CHARS,
) -> DataFrame:
    """Up to `rows` documents of each class as (sample_text, sample_label, sample_share).

    The choice depends only on a hash of the id, so it is the same on every run.
    A text of more than `passage` characters gives a passage of that length from anywhere
    in it, placed by the hash of the text. `sample_share` is the class's share of all
    labelled rows, for weights. Rows without a label, an id or a text are left out.
    """
    known = labels.select(F.col(key).alias("_id"), F.col(label).cast("int").alias("sample_label")).dropna()
    n = {r[0]: r[1] for r in known.groupBy("sample_label").count().collect()}
    chosen = None
    for value in (0, 1):
        part = known.where(F.col("sample_label") == value).orderBy(F.xxhash64("_id"), "_id").limit(rows)
        part = part.withColumn("sample_share", F.lit(n.get(value, 0) / max(1, sum(n.values()))))
        chosen = part if chosen is None else chosen.union(part)
    texts = docs.select(F.col(key).alias("_id"), F.col(text).alias("_text")).dropna()
    texts = texts.join(F.broadcast(chosen.dropDuplicates(["_id"])), "_id")
    spare = F.greatest(F.length("_text") - passage, F.lit(0))
    start = (F.pmod(F.xxhash64("_text"), spare + 1) + 1).cast("int")
    return texts.select(F.substring("_text", start, F.lit(passage)).alias("sample_text"), "sample_label", "sample_share")


def weights(labels: np.ndarray, shares: np.ndarray) -> np.ndarray:
    """Weight of each sampled row, so that the classes count as in all labelled rows; the mean is one."""
    out = np.ones(len(labels))
    for value in np.unique(labels):
        mine = labels == value
        out[mine] = max(shares[mine].mean(), 1e-6) * len(labels) / mine.sum()
    return out / max(out.mean(), 1e-12) if len(out) else out
