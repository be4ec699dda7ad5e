"""The corpus pipeline on a folder of small tables."""

import corpus_pipeline


def test_stages_keep_columns(spark, odd_dir):
    docs = spark.read.parquet(f"{odd_dir}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        out = stage(spark, docs, odd_dir)
        assert out.schema.simpleString() == docs.schema.simpleString()
        docs = out.checkpoint()
        assert docs.count() > 100


def test_run(spark, sf0001):
    out = corpus_pipeline.run(spark, sf0001)
    assert {"doc_id", "ids"} <= set(out.columns)
    n = spark.read.parquet(f"{sf0001}/documents.parquet").count()
    assert 0.5 * n < out.count() < n
