"""Numeric and date column expressions used as model features and chart keys."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from evlens.functions.text import ColumnOrName, col


def null_if_zero(c: ColumnOrName, sentinel: object = 0) -> Column:
    """NULL where the value equals the placeholder `sentinel`, else the value unchanged."""
    return F.nullif(col(c), F.lit(sentinel))


def is_known(c: ColumnOrName) -> Column:
    """True when the value is neither NULL nor the placeholder zero."""
    return col(c).isNotNull() & (col(c) != F.lit(0))


def log1p_or_null(c: ColumnOrName) -> Column:
    """ln(1 + x) as a double; NULL when x <= -1 or x is NULL."""
    x = col(c).cast("double")
    return F.when(x > F.lit(-1.0), F.log1p(x))


def product(a: ColumnOrName, b: ColumnOrName) -> Column:
    """a * b computed in doubles, so large years times ranges cannot overflow."""
    return col(a).cast("double") * col(b).cast("double")


def month_of(c: ColumnOrName) -> Column:
    """Calendar month 1-12 of a date or timestamp.

    Timestamps without a time zone are taken as written, so the month does not
    depend on the session time zone. For numbers use `month_of_epoch_seconds`.
    """
    return F.month(col(c))


def month_of_epoch_seconds(c: ColumnOrName) -> Column:
    """Calendar month of a number read as seconds since the epoch, in UTC.

    Works on whole days since the epoch, so the session time zone plays no part.
    """
    days = F.floor(col(c).cast("double") / F.lit(86400.0)).cast("int")
    return F.month(F.date_from_unix_date(days))


def month_end(c: ColumnOrName) -> Column:
    """Last day of the calendar month of a date or timestamp."""
    return F.last_day(F.to_date(col(c)))


def safe_pearson(n: Column, sxy: Column, sxx: Column, syy: Column) -> Column:
    """Pearson r from co-moment sums; NULL when fewer than two rows or a column is constant."""
    denom = F.sqrt(sxx * syy)
    return F.when((n >= F.lit(2)) & (denom > F.lit(0.0)), sxy / denom)


def microseconds_between(start: Column, end: Column) -> Column:
    """Microseconds from one time-zone-free timestamp to another, whatever the session's time zone."""
    gap = end - start
    seconds = F.date_part(F.lit("DAY"), gap).cast("bigint") * 86_400 + F.date_part(F.lit("HOUR"), gap) * 3_600
    seconds = seconds + F.date_part(F.lit("MINUTE"), gap) * 60
    return seconds * 1_000_000 + (F.date_part(F.lit("SECOND"), gap) * 1_000_000).cast("bigint")
