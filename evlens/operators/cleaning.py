"""Projection, filtering and cleaning operators.

Each takes a DataFrame and column names and returns a new lazy DataFrame, so
they chain with `df.transform(...)`. None of them filters for a later step:
the caller names the rows it wants.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from evlens.functions.text import split_part_or_null, unicode_upper


def _q(name: str) -> Column:
    """Column by exact name, quoted so names with spaces or dots work."""
    return F.col(f"`{name}`")


def _is_float(df: DataFrame, name: str) -> bool:
    return isinstance(df.schema[name].dataType, (T.FloatType, T.DoubleType))


def select_columns(df: DataFrame, cols: Iterable[str]) -> DataFrame:
    """Keep the named columns, in the given order."""
    return df.select(*[_q(c) for c in cols])


def drop_columns(df: DataFrame, cols: Iterable[str]) -> DataFrame:
    """Remove the named columns."""
    return df.drop(*list(cols))


def rename_columns(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Give columns new names; unknown names are ignored."""
    return df.withColumnsRenamed(dict(mapping))


def filter_not_null(df: DataFrame, col: str) -> DataFrame:
    """Keep rows whose value is not NULL. NaN is a value and survives."""
    return df.filter(_q(col).isNotNull())


def filter_equals(df: DataFrame, col: str, value: object) -> DataFrame:
    """Keep rows whose value equals `value` exactly (case-sensitive, untrimmed)."""
    return df.filter(_q(col) == F.lit(value))


def missing(df: DataFrame, col: str) -> Column:
    """True where the value is NULL, or NaN in a floating-point column."""
    c = _q(col)
    return (c.isNull() | F.isnan(c)) if _is_float(df, col) else c.isNull()


def drop_missing(df: DataFrame, cols: Iterable[str]) -> DataFrame:
    """Drop a row if any listed column is NULL, or NaN in floating-point columns.

    Written as explicit `IS NOT NULL` terms so that they reach the Parquet scan
    as pushed filters, which `dropna` does not.
    """
    cond = F.lit(True)
    for c in cols:
        cond = cond & ~missing(df, c)
    return df.filter(cond)


def fill_constant(df: DataFrame, values: Mapping[str, object]) -> DataFrame:
    """Replace NULL with a constant per column; other values pass unchanged."""
    return df.withColumns({c: F.coalesce(_q(c), F.lit(v)) for c, v in values.items()})


def sentinel_to_null(df: DataFrame, cols: Iterable[str], sentinel: object = 0) -> DataFrame:
    """Turn placeholder values (zero by default) into NULL in the listed columns."""
    return df.withColumns({c: F.nullif(_q(c), F.lit(sentinel)) for c in cols})


def cast_columns(df: DataFrame, types: Mapping[str, str]) -> DataFrame:
    """Cast columns to new types; a value that cannot be cast becomes NULL."""
    return df.withColumns({c: _q(c).try_cast(t) for c, t in types.items()})


def uppercase(df: DataFrame, cols: Iterable[str]) -> DataFrame:
    """Upper-case text columns with full Unicode mapping, without trimming."""
    return df.withColumns({c: unicode_upper(_q(c)) for c in cols})


def split_into(
    df: DataFrame, col: str, names: Iterable[str], sep: str = ","
) -> DataFrame:
    """Split `col` at every `sep` and assign parts 1, 2, ... to the named columns.

    Parts are not trimmed; a missing part is NULL and an empty part is ''.
    Parts beyond the named columns are ignored.
    """
    return df.withColumns(
        {name: split_part_or_null(_q(col), sep, i + 1) for i, name in enumerate(names)}
    )


def impute_mode(
    df: DataFrame, col: str, among: Column | None = None
) -> DataFrame:
    """Fill NULLs in `col` with its most frequent non-NULL value.

    The mode is counted over rows matching `among` (all rows when omitted),
    ties going to the smallest value. If there is no value to count, NULLs
    stay. The mode is one row, joined to every row by broadcast.
    """
    from evlens.operators.profiling import most_frequent

    source = df if among is None else df.filter(among)
    mode = most_frequent(source, col).select(F.col("value").alias("__fill"))
    return (
        df.crossJoin(F.broadcast(mode))
        .withColumn(col, F.coalesce(_q(col), F.col("__fill")))
        .drop("__fill")
    )


def drop_duplicates(df: DataFrame, cols: Iterable[str] | None = None) -> DataFrame:
    """One row per distinct row (NULLs compare equal), or per distinct `cols` when given.

    Runs as a hash aggregation with a map-side partial step, so many copies of
    one row collapse before the shuffle.
    """
    return df.dropDuplicates() if cols is None else df.dropDuplicates(list(cols))
