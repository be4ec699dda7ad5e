"""Results stay exact when one key holds a third of all rows (made-up rows)."""

from __future__ import annotations

import tempfile

from pyspark.sql import functions as F
from evlens.operators.versions import transitions


def skewed(spark, n=30000):
    # A third of the rows belong to county "Hot" and to vehicle -1 (as exact copies and versions).
    ids = spark.range(n).withColumnRenamed("id", "i")
    return ids.select(
        F.when(F.col("i") % 3 == 0, F.lit(-1)).otherwise(F.col("i")).alias("k"),
        F.when(F.col("i") % 3 == 0, F.lit("Hot")).otherwise(F.concat(F.lit("c"), (F.col("i") % 50).cast("string"))).alias("county"),
        F.when(F.col("i") % 3 == 0, F.col("i") % 600).otherwise(F.lit(0)).alias("t"),
        (F.col("i") % 97).cast("int").alias("v"),
    ).repartition(16)


def test_hot_key_transitions(spark):
    df = skewed(spark).select("k", "t", "county")
    moves = transitions(df, "k", "t", "county", tempfile.mkdtemp(prefix="evlens-skew-"))
    assert moves.count() == 0  # the hot vehicle never changes county; others have one version
