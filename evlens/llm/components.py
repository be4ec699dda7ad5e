"""Connected components of a graph given as rows of linked ids."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from evlens.sources.sinks import checkpoint_dir


def components(links: DataFrame) -> DataFrame:
    """(node, component) for every node in `links` (columns a, b), where component is the smallest linked id.

    Every pass first links the larger neighbours of each node to its smallest
    neighbour, then the smaller ones. The number of rows never grows, and the
    number of passes grows with the logarithm of the longest chain. Each pass is
    written to the checkpoint folder, so a lost executor costs one pass at most.
    A node with very many links is only ever grouped by partial minima.
    """
    checkpoint_dir(links.sparkSession)
    links = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a <> b").distinct()
    links, before = links.checkpoint(), None
    while True:
        both = links.union(links.select("b", "a"))
        smallest = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        links = both.where("b > a").join(smallest, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        smallest = links.groupBy("a").agg(F.min("b").alias("m"))
        small = links.join(smallest, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).where("a <> b")
        links = small.union(smallest.select("a", F.col("m").alias("b"))).distinct().checkpoint()
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
    roots = links.select(F.col("b").alias("node"), F.col("b").alias("component"))
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(roots.distinct())
