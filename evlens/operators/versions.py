"""Versioned records: current row per key, change-feed merges, histories and transitions.

"Latest row per key" is an aggregation, `max(struct(order, row...))`, not a
window: Spark reduces it map-side, so a key with millions of rows (or copies)
costs one partial row per partition instead of one task holding them all.

"Previous / next row of the same key" (`with_neighbor`) is not a window over
the key either. Rows are range-partitioned and sorted on (key, order), so a
key with a huge history spans many partitions; each row gets a position id,
and its neighbour is found by an equi-join on unique ids. Only a table with
one row per partition is used to step across partition boundaries.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from evlens.sources.sinks import new_version, write_table

from evlens.operators.cleaning import _q


def latest_per_key(
    df: DataFrame,
    key: str,
    order_cols: Sequence[str],
    versions_name: str | None = None,
) -> DataFrame:
    """One row per `key`: the row with the greatest `order_cols`, columns in input order.

    Ties in `order_cols` resolve by the remaining columns, so the pick is
    deterministic. With `versions_name`, also counts the key's distinct
    `order_cols` values.
    """
    others = [c for c in df.columns if c != key and c not in order_cols]
    best = F.max(F.struct(*[_q(c) for c in order_cols], *[_q(c) for c in others])).alias("__r")
    if versions_name is None:
        agg = df.groupBy(_q(key)).agg(best)
    else:
        per_version = df.groupBy(_q(key), *[_q(c) for c in order_cols]).agg(
            F.max(F.struct(*[_q(c) for c in order_cols], *[_q(c) for c in others])).alias("__r")
        )
        agg = per_version.groupBy(_q(key)).agg(
            F.max("__r").alias("__r"), F.count(F.lit(1)).alias(versions_name)
        )
    cols = [_q(key)] + [F.col("__r")[c].alias(c) for c in df.columns if c != key]
    if versions_name is not None:
        cols.append(F.col(versions_name))
    return agg.select(*cols).select(*df.columns, *([versions_name] if versions_name else []))


def normalized_op(col: str = "op") -> F.Column:
    """Change operation trimmed and upper-cased: 'UPSERT', 'DELETE' or something to ignore."""
    return F.upper(F.trim(_q(col)))


def valid_changes(
    changes: DataFrame, op_col: str = "op", id_col: str = "change_id"
) -> DataFrame:
    """Changes with a known operation (UPSERT or DELETE), one row per change id.

    Redeliveries repeat a change id with identical content, so any copy will do.
    """
    return (
        changes.withColumn(op_col, normalized_op(op_col))
        .filter(F.col(op_col).isin("UPSERT", "DELETE"))
        .dropDuplicates([id_col])
    )


def apply_changes(
    base: DataFrame,
    changes: DataFrame,
    key: str,
    attributes: Sequence[str],
    seq_cols: Sequence[str] = ("changed_at", "change_id"),
    op_col: str = "op",
    id_col: str = "change_id",
    time_col: str = "changed_at",
) -> DataFrame:
    """Merge a change feed into a table with one row per `key`.

    The winning change of a key has the greatest `seq_cols`; it replaces the
    base row whatever the base's times. UPSERT writes the change's image (even
    for a new key); DELETE removes the key. Keys without a valid change keep
    their base row with NULL `last_<id_col>` and `last_<time_col>`.
    Idempotent: applying the same feed again changes nothing.

    Both sides are reduced to one row per key before the join, and both are
    hash-partitioned by the key by those aggregations, so the join adds no
    shuffle. Redelivered changes are identical rows and cannot change a
    maximum, so they need no separate de-duplication pass.
    """
    valid = changes.withColumn(op_col, normalized_op(op_col)).filter(
        F.col(op_col).isin("UPSERT", "DELETE")
    )
    winners = valid.groupBy(_q(key)).agg(
        F.max(
            F.struct(*[_q(c) for c in seq_cols], _q(op_col), *[_q(a) for a in attributes])
        ).alias("w")
    )
    joined = base.select(_q(key), *[_q(a) for a in attributes]).alias("b").join(
        winners.alias("c"), key, "full_outer"
    )
    has_change = F.col("w").isNotNull()
    out = joined.filter(~has_change | (F.col("w")[op_col] != F.lit("DELETE"))).select(
        _q(key),
        *[
            F.when(has_change, F.col("w")[a]).otherwise(F.col(f"b.{a}")).alias(a)
            for a in attributes
        ],
        F.col("w")[id_col].alias(f"last_{id_col}"),
        F.col("w")[time_col].alias(f"last_{time_col}"),
    )
    return out


POSITION_BITS = 33  # monotonically_increasing_id keeps the row number in its low 33 bits


def with_neighbor(
    df: DataFrame,
    key: str,
    order_cols: Sequence[str],
    carry: Sequence[str],
    direction: str,
    work_path: str,
    keep: Sequence[str] = (),
    distinct: bool = False,
) -> DataFrame:
    """Add `<direction>_<c>` for `c` in `carry`: that column of the previous or next row of the same key.

    The result holds the key, `order_cols`, `carry` and `keep` columns. With
    `distinct`, exact repeats of those columns are removed first; when they
    are all order columns, the range partitioning already places repeats
    together and the de-duplication needs no shuffle of its own.

    Order is (key, order_cols); a key's first row has no previous row and its
    last no next row (NULLs). `order_cols` should make rows of a key unique.
    Positions are written once below `work_path` (a shared folder) so that both
    sides of the join see the same numbering, and the lineage is cut there.
    """
    if direction not in ("prev", "next"):
        raise ValueError("direction must be 'prev' or 'next'")
    cols = list(dict.fromkeys([key, *order_cols, *carry, *keep]))
    order = [_q(key), *[_q(c) for c in order_cols]]
    ranged = df.select(*[_q(c) for c in cols]).repartitionByRange(*order)
    if distinct:
        ranged = ranged.dropDuplicates(cols)
    ranged = ranged.sortWithinPartitions(*order)
    stored = write_table(ranged.withColumn("__rid", F.monotonically_increasing_id()), new_version(work_path))
    mask = (1 << POSITION_BITS) - 1
    rid = F.col("__rid")
    positioned = stored.withColumn("__part", F.shiftright(rid, POSITION_BITS)).withColumn(
        "__pos", F.col("__rid").bitwiseAND(F.lit(mask))
    )
    # One row per stored partition: its first and last position, and its neighbours'.
    w = Window.orderBy("__part")
    edges = (
        positioned.groupBy("__part")
        .agg(F.min("__pos").alias("__first"), F.max("__pos").alias("__last"))
        .select(
            "__part",
            "__first",
            "__last",
            (F.shiftleft(F.lag("__part").over(w), POSITION_BITS) + F.lag("__last").over(w)).alias("__prev_end"),
            (F.shiftleft(F.lead("__part").over(w), POSITION_BITS) + F.lead("__first").over(w)).alias("__next_start"),
        )
    )
    if direction == "prev":
        target = F.when(F.col("__pos") > F.col("__first"), rid - 1).otherwise(F.col("__prev_end"))
    else:
        target = F.when(F.col("__pos") < F.col("__last"), rid + 1).otherwise(F.col("__next_start"))
    rows = positioned.join(F.broadcast(edges), "__part").withColumn("__target", target)
    other = stored.select(
        F.col("__rid").alias("__target"),
        F.col(f"`{key}`").alias("__other_key"),
        *[_q(c).alias(f"__o_{i}") for i, c in enumerate(carry)],
    )
    joined = rows.join(other, "__target", "left")
    same_key = F.col("__other_key").eqNullSafe(_q(key))
    return joined.select(
        *[_q(c) for c in cols],
        *[F.when(same_key, F.col(f"__o_{i}")).alias(f"{direction}_{c}") for i, c in enumerate(carry)],
        same_key.alias(f"has_{direction}"),
    )


def change_history(
    changes: DataFrame,
    key: str,
    work_path: str,
    order_cols: Sequence[str] = ("changed_at", "change_id"),
    op_col: str = "op",
    id_col: str = "change_id",
    time_col: str = "changed_at",
) -> DataFrame:
    """Validity intervals per change: valid_from, valid_to (next change's time), is_current, is_deleted.

    Redeliveries are removed first; the next change of a key is found with
    `with_neighbor`, so no task has to hold all changes of one key.
    """
    valid = valid_changes(changes, op_col, id_col).select(
        _q(id_col), _q(key), _q(time_col), _q(op_col)
    )
    linked = with_neighbor(
        valid, key, list(order_cols), [time_col], "next", work_path, keep=[id_col, op_col]
    )
    return linked.select(
        _q(id_col),
        _q(key),
        _q(time_col).alias("valid_from"),
        F.col(f"next_{time_col}").alias("valid_to"),
        (~F.col("has_next")).alias("is_current"),
        (F.col(op_col) == F.lit("DELETE")).alias("is_deleted"),
    )


def transitions(
    df: DataFrame, key: str, order_col: str, value: str, work_path: str
) -> DataFrame:
    """(key, from_value, to_value) for consecutive distinct rows of a key whose value differs.

    NULL differs from a value and equals NULL. Exact copies are removed first;
    consecutive rows are paired with `with_neighbor`, so no task has to hold
    all versions of one key.
    """
    linked = with_neighbor(df, key, [order_col, value], [value], "prev", work_path, distinct=True)
    return linked.filter(
        F.col("has_prev") & ~F.col(f"prev_{value}").eqNullSafe(_q(value))
    ).select(_q(key), F.col(f"prev_{value}").alias("from_value"), _q(value).alias("to_value"))
