"""String column expressions, all built from Spark SQL functions.

They stay inside whole-stage code generation: no Python runs per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str

# A location that holds a map point: 'POINT (' longitude, one space, latitude ')'.
POINT_PATTERN = r"^POINT \((-?[0-9]+(?:\.[0-9]+)?) (-?[0-9]+(?:\.[0-9]+)?)\)\z"

# Five digits, optionally followed by a hyphen and four digits (ZIP+4).
POSTAL_CODE_PATTERN = r"^[0-9]{5}(-[0-9]{4})?\z"


def col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def unicode_upper(c: ColumnOrName) -> Column:
    """Upper case with full Unicode case mapping ('é' -> 'É'); blanks kept, NULL stays NULL."""
    return F.upper(col(c))


def normalized_label(c: ColumnOrName) -> Column:
    """Trimmed of blanks and upper-cased: '  voltara ' and 'VOLTARA' become one label.

    An empty result becomes NULL, so that blank labels drop out with the NULLs.
    """
    v = F.upper(F.trim(col(c)))
    return F.when(v != F.lit(""), v)


def split_part_or_null(c: ColumnOrName, sep: str, index: int) -> Column:
    """Part `index` (from 1) of the text split at every `sep`, untrimmed.

    A part that does not exist is NULL, unlike `split_part`, which returns ''.
    An existing empty part stays ''. A NULL input gives NULL.
    """
    parts = F.split(col(c), _regex_literal(sep), -1)
    return F.get(parts, index - 1)


def point_longitude(c: ColumnOrName) -> Column:
    """Longitude of a 'POINT (lon lat)' text after trimming, else NULL."""
    return _point_part(c, 1)


def point_latitude(c: ColumnOrName) -> Column:
    """Latitude of a 'POINT (lon lat)' text after trimming, else NULL."""
    return _point_part(c, 2)


def _point_part(c: ColumnOrName, group: int) -> Column:
    text = F.trim(col(c))
    matched = text.rlike(POINT_PATTERN)
    return F.when(matched, F.regexp_extract(text, POINT_PATTERN, group).cast("double"))


def zip5(c: ColumnOrName) -> Column:
    """First five digits of a trimmed five-digit or ZIP+4 postal code, else NULL."""
    text = F.trim(col(c))
    return F.when(text.rlike(POSTAL_CODE_PATTERN), F.substring(text, 1, 5))


def split_list(c: ColumnOrName, sep: str) -> Column:
    """Array of the distinct, trimmed, non-empty pieces of a `sep`-joined list."""
    pieces = F.transform(F.split(col(c), _regex_literal(sep), -1), lambda p: F.trim(p))
    return F.array_distinct(F.filter(pieces, lambda p: p != F.lit("")))


def _regex_literal(sep: str) -> str:
    return "".join("\\" + ch if not ch.isalnum() and ch != " " else ch for ch in sep)
