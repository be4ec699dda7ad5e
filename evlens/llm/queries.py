"""Corpus operations applied to whole tables of a data folder."""

from __future__ import annotations

import hashlib
import os

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from evlens.llm import byte_pairs
from evlens.llm.contamination import contaminated
from evlens.llm.labels import fold, labelled_sample
from evlens.llm.language_model import score_texts
from evlens.llm.near import similar_documents
from evlens.llm.pages import extract
from evlens.llm.phrases import collocations
from evlens.llm.pieces import decode, encode
from evlens.llm.quality import fit_quality, quality, word_vectors
from evlens.llm.ranked_search import search
from evlens.llm.repeats import remove_repeats
from evlens.llm.toxicity import fit_toxicity, toxicity
from evlens.sources.sinks import checkpoint_dir
from evlens.sources.tables import table_path


def _read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document; labels of the held-out quarter are never learnt from."""
    docs = _read(spark, data_dir, "documents")
    labels = _read(spark, data_dir, "labels").where(fold(F.col("doc_id"), 4) != 2)
    model = fit_toxicity(labelled_sample(docs, labels, "toxic"))
    scored = docs.select("doc_id", (fold(F.col("doc_id"), 4) == 2).alias("held_out"), toxicity(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.3).cast("int"))


@F.arrow_udf(T.StringType())
def _digest_of_words(texts: pa.Array) -> pa.Array:
    """SHA-256 of the text's words joined by single spaces."""
    joined = (b" ".join((t.as_py() or "").encode().split()) for t in texts)
    return pa.array([hashlib.sha256(t).hexdigest() for t in joined], pa.string())


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of every document, how many lie in passages that earlier documents hold, and a digest of the rest."""
    docs = remove_repeats(_read(spark, data_dir, "documents").select("doc_id", "text"))
    return docs.select("doc_id", "n_words", "n_removed", _digest_of_words("text").alias("kept_sha256"))


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class of similar texts and number of links of every document."""
    return similar_documents(_read(spark, data_dir, "documents"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold a benchmark item, with the item and the share of it that they hold."""
    return contaminated(_read(spark, data_dir, "documents"), _read(spark, data_dir, "benchmark"))


def piece_model() -> str:
    """The byte-pair model file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def piece_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ids of the pieces of every document, and whether they decode to the very same text."""
    docs = _read(spark, data_dir, "documents").select("doc_id", "text")
    docs = docs.withColumn("ids", encode(F.col("text"), piece_model()))
    same = decode(F.col("ids"), piece_model()).eqNullSafe(F.col("text"))
    return docs.select("doc_id", "ids", F.size("ids").alias("n_ids"), same.alias("round_trip"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document; labels of the held-out fifth are never learnt from."""
    docs = _read(spark, data_dir, "documents")
    labels = _read(spark, data_dir, "labels").where(fold(F.col("doc_id"), 5) != 0)
    model = fit_quality(word_vectors(docs), labelled_sample(docs, labels, "quality"))
    scored = docs.select("doc_id", (fold(F.col("doc_id"), 5) == 0).alias("held_out"), quality(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.3).cast("int"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every web page."""
    checkpoint_dir(spark)
    pages = extract(_read(spark, data_dir, "pages").select("page_id", "url", "html"))
    return pages.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log-probability of every document; a fifth of the documents is never learnt from."""
    scores = score_texts(_read(spark, data_dir, "documents"), fold(F.col("doc_id"), 5) != 1)
    held_out = (fold(F.col("doc_id"), 5) == 1).alias("held_out")
    return scores.select("doc_id", held_out, "n_tokens", "n_known", "train_tokens", "base_score", "score")


def byte_pair_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number and digest of every document's byte-pair ids, and the digest of the bytes that they decode to."""
    vocab = byte_pairs.read_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))
    docs = _read(spark, data_dir, "documents").select("doc_id", byte_pairs.encode(F.col("text"), vocab).alias("ids"))
    return docs.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ",").cast("binary"), 256).alias("ids_sha256"),
        F.sha2(byte_pairs.decode(F.col("ids"), vocab), 256).alias("decoded_sha256"),
    )


def benchmark_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 documents that score highest for each benchmark item."""
    return search(_read(spark, data_dir, "documents"), _read(spark, data_dir, "benchmark"))


def phrase_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2,000 strongest collocations of each language."""
    return collocations(_read(spark, data_dir, "documents")).withColumnRenamed("group", "lang")
