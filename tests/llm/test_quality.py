"""Quality scores against labels that were held out."""

from pyspark.sql import functions as F

from evlens.llm.labels import labelled_sample
from evlens.llm.quality import fit_quality, quality, word_vectors


def test_held_out_accuracy(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    labels = spark.read.parquet(f"{sf001}/labels.parquet")
    model = fit_quality(word_vectors(docs), labelled_sample(docs, labels.where("doc_id % 4 <> 0"), "quality"))
    rows = docs.join(labels.where("doc_id % 4 = 0"), "doc_id").select("quality", quality(F.col("text"), model).alias("s")).collect()
    good, bad = [r.s for r in rows if r.quality == 1], [r.s for r in rows if r.quality == 0]
    ordered = sum((g > b) + 0.5 * (g == b) for g in good for b in bad) / (len(good) * len(bad))
    assert ordered > 0.9


def test_odd_rows(spark):
    rows = [(1, None, 1), (2, "", 0), (3, "a b c", 1), (4, "A!! B!! 9", 0), (4, "x " * 300_000, None)]
    df = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    for docs in (df, df.limit(0)):
        model = fit_quality(word_vectors(docs), labelled_sample(docs, docs, "quality"))
        assert all(0 <= r[0] <= 1 for r in df.select(quality(F.col("text"), model)).collect())
