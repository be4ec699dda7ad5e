"""Data-quality checks: rule violations, conflicting keys and reproducible samples."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from evlens.functions.hashing import keyed_uniform
from evlens.operators.cleaning import _q


def rule_violations(
    df: DataFrame, rules: Mapping[str, Column], keep: Sequence[str]
) -> DataFrame:
    """One row per (input row, broken rule): the `keep` columns and the rule name.

    Each rule is a boolean column that is true when the row breaks it; NULL
    counts as not broken. Rules are evaluated in one pass and the matches are
    exploded, so no row is read twice.
    """
    names = list(rules)
    broken = F.filter(
        F.array(*[F.when(F.coalesce(rules[n], F.lit(False)), F.lit(n)) for n in names]),
        lambda r: r.isNotNull(),
    )
    return df.select(*[_q(c) for c in keep], F.explode(broken).alias("rule"))


def key_conflicts(
    df: DataFrame, key: str, attributes: Sequence[str], variants: str = "n_variants", rows: str = "n_rows"
) -> DataFrame:
    """Keys mapping to more than one distinct combination of `attributes`.

    Two aggregations: distinct (key, attributes) with their row counts, then
    per key the number of combinations and rows. Both combine map-side.
    """
    per_variant = df.groupBy(_q(key), *[_q(a) for a in attributes]).agg(
        F.count(F.lit(1)).alias("__rows")
    )
    return (
        per_variant.groupBy(_q(key))
        .agg(F.count(F.lit(1)).alias(variants), F.sum("__rows").cast("bigint").alias(rows))
        .filter(F.col(variants) > 1)
    )


def stratified_sample(
    df: DataFrame, key: str, fraction: float, seed: int = 42
) -> DataFrame:
    """Keep each row when a fixed hash of (seed, key) falls below `fraction`.

    The decision depends only on the seed and the key, never on partitioning
    or order, so reruns return the same rows, and every stratum is sampled at
    the same rate. Rows sharing a key are kept or dropped together.
    """
    return df.filter(keyed_uniform(_q(key), seed) < F.lit(float(fraction)))
