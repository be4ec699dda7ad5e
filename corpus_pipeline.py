"""Cleaning of a document table for language-model training, in stages.

Each stage takes the documents that the one before kept, as (spark, docs,
data_dir), and returns a DataFrame, which `run` writes as Parquet to the shared
checkpoint folder and reads again, so a lost executor never costs more than a stage.
What a stage wrote is removed once the next one has written its own.

All stages but the last return the columns of the documents table. Rows with a
null text pass through them; rows without an id cannot be named by a finding about
ids, so they are only ever removed for their toxicity.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from evlens.llm.contamination import contaminated
from evlens.llm.labels import fold, labelled_sample
from evlens.llm.near import similar_documents
from evlens.llm.pieces import encode
from evlens.llm.queries import piece_model
from evlens.llm.repeats import remove_repeats
from evlens.llm.toxicity import fit_toxicity, toxicity
from evlens.sources.sinks import checkpoint_dir, remove_work
from evlens.sources.tables import table_path

TOXIC = 0.5
BROADCAST_IDS = 200_000


def _without(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """The documents whose id is not in `ids`. A short list is broadcast, so the texts are not shuffled."""
    checkpoint_dir(docs.sparkSession)
    ids = ids.select("doc_id").distinct().checkpoint()
    return docs.join(F.broadcast(ids) if ids.count() <= BROADCAST_IDS else ids, "doc_id", "left_anti")


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep documents that are more likely not toxic than toxic. A quarter of the labels is left for measuring."""
    labels = spark.read.parquet(table_path(data_dir, "labels")).where(fold(F.col("doc_id"), 4) != 2)
    model = fit_toxicity(labelled_sample(docs, labels, "toxic"))
    return docs.where(toxicity(F.col("text"), model) < TOXIC)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each class of similar documents, and one of rows that repeat id and text."""
    kept = _without(docs, similar_documents(docs).where("doc_id <> class_id"))
    kept = kept.withColumn("_text_hash", F.xxhash64("text"))
    return kept.dropDuplicates(["doc_id", "_text_hash"]).select(*docs.columns)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut out passages that an earlier document holds. A text may become empty."""
    cut = remove_repeats(docs)
    if "n_chars" in docs.columns:
        cut = cut.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return cut.select(*docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep documents that hold no benchmark item."""
    return _without(docs, contaminated(docs, spark.read.parquet(table_path(data_dir, "benchmark"))))


def encode_texts(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Ids of the pieces of every text that is left."""
    return docs.select("doc_id", "source", "lang", encode(F.col("text"), piece_model()).alias("ids")).withColumn("n_ids", F.size("ids"))


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", cut_repeated_passages),
    ("benchmark leaks", drop_benchmark_leaks),
    ("pieces", encode_texts),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents table of a data folder."""
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    folder = f"{checkpoint_dir(spark).rstrip('/')}/corpus-{uuid.uuid4().hex}"
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
        if number:
            remove_work(spark, f"{folder}/{number - 1}")
    return docs
