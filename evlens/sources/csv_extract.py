"""Parse raw extract lines (one row per physical line) into typed registrations.

The extract is comma-separated with RFC 4180 quoting. Lines are parsed with
Spark SQL expressions only, so parsing runs in generated code on every
executor and works the same on a batch table and on a stream:

1. Drop a leading byte-order mark and one trailing carriage return.
2. Line 1 of each file is the header; empty lines carry nothing.
3. An odd number of double quotes means a quoted field never closes.
4. Split at commas outside quotes; a quoted field loses its outer quotes and
   its doubled inner quotes become single ones. An empty field is NULL.
5. Numeric fields must be empty or an optional minus sign and digits that fit
   their type.

Each line is either loaded or quarantined with the first reason that applies.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Columns of the extract in the order of the publisher's header:
# VIN (1-10), County, City, State, Postal Code, Model Year, Make, Model,
# Electric Vehicle Type, Clean Alternative Fuel Vehicle (CAFV) Eligibility,
# Electric Range, Base MSRP, Legislative District, DOL Vehicle ID,
# Vehicle Location, Electric Utility, 2020 Census Tract.
EXTRACT_COLUMNS = [
    ("vin_prefix", "string"),
    ("county", "string"),
    ("city", "string"),
    ("state", "string"),
    ("postal_code", "string"),
    ("model_year", "int"),
    ("make", "string"),
    ("model", "string"),
    ("ev_type", "string"),
    ("cafv_eligibility", "string"),
    ("electric_range", "int"),
    ("base_msrp", "int"),
    ("legislative_district", "int"),
    ("dol_vehicle_id", "bigint"),
    ("vehicle_location", "string"),
    ("electric_utility", "string"),
    ("census_tract", "bigint"),
]

N_FIELDS = len(EXTRACT_COLUMNS)

INTEGER_TEXT = r"^-?[0-9]+\z"

TYPED_COLUMNS = ["source_file", "line_no"] + [name for name, _ in EXTRACT_COLUMNS]
QUARANTINE_COLUMNS = ["source_file", "line_no", "line", "reason"]


def _clean_text(line: Column) -> Column:
    no_bom = F.regexp_replace(line, "^\ufeff", "")
    return F.regexp_replace(no_bom, "\r\\z", "")


def _split_fields(line: Column) -> Column:
    """The line's fields, quotes included, in time linear in its length.

    Cut at every quote, only the pieces with an even number of quotes before them
    lie outside quoted fields. Their commas become line feeds, which a line never
    holds, and the line is split there.
    """
    pieces = F.transform(F.split(line, '"'), lambda p, i: F.when(i % 2 == 0, F.translate(p, ",", "\n")).otherwise(p))
    return F.split(F.array_join(pieces, '"'), "\n")


def _unquote(field: Column) -> Column:
    quoted = field.rlike(r'(?s)^".*"$') & (F.length(field) >= 2)
    inner = F.regexp_replace(F.substring(field, F.lit(2), F.length(field) - 2), '""', '"')
    value = F.when(quoted, inner).otherwise(field)
    return F.when(value != F.lit(""), value)


def parse_lines(lines: DataFrame) -> DataFrame:
    """Annotate extract lines: `reason` (NULL when valid) and the typed fields.

    Header and empty lines are removed. Lines are not deduplicated here, so
    the function also serves streams; see `distinct_lines`.
    """
    text = _clean_text(F.col("line"))
    body = lines.withColumn("__text", text).filter(
        (F.col("line_no") != F.lit(1)) & (F.col("__text") != F.lit(""))
    )
    n_quotes = F.length("__text") - F.length(F.regexp_replace("__text", '"', ""))
    fields = _split_fields(F.col("__text"))
    parsed = body.withColumn("__fields", fields).withColumn(
        "__values", F.transform("__fields", _unquote)
    )
    numeric_bad = F.lit(False)
    typed = []
    for i, (name, dtype) in enumerate(EXTRACT_COLUMNS):
        raw = F.get(F.col("__values"), i)
        if dtype == "string":
            typed.append(raw.alias(name))
            continue
        ok = raw.isNull() | (raw.rlike(INTEGER_TEXT) & raw.try_cast(dtype).isNotNull())
        numeric_bad = numeric_bad | ~ok
        typed.append(F.when(ok, raw.try_cast(dtype)).alias(name))
    reason = (
        F.when(n_quotes % 2 == 1, F.lit("unbalanced_quote"))
        .when(F.size("__fields") != F.lit(N_FIELDS), F.lit("field_count"))
        .when(numeric_bad, F.lit("bad_number"))
    )
    return parsed.select("source_file", "line_no", "line", reason.alias("reason"), *typed)


def distinct_lines(lines: DataFrame) -> DataFrame:
    """One row per (source_file, line_no): re-sent copies of a line count once."""
    return lines.dropDuplicates(["source_file", "line_no"])


def typed_rows(parsed: DataFrame) -> DataFrame:
    """Valid lines as typed registration rows."""
    return parsed.filter(F.col("reason").isNull()).select(*TYPED_COLUMNS)


def quarantined_lines(parsed: DataFrame) -> DataFrame:
    """Invalid lines with the stored text and the reason they were rejected."""
    return parsed.filter(F.col("reason").isNotNull()).select(*QUARANTINE_COLUMNS)
