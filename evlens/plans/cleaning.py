"""Cleaning queries: the study's cleaned table, imputation, location parsing, validation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from evlens.functions.text import (
    POSTAL_CODE_PATTERN,
    normalized_label,
    point_latitude,
    point_longitude,
)
from evlens.operators import cleaning
from evlens.operators.charts import value_counts_by_key
from evlens.operators.quality import rule_violations
from evlens.plans import populations as pop
from evlens.sources.sinks import publish_table, table_location

LOCATION_COLUMNS = [
    "county",
    "city",
    "postal_code",
    "electric_utility",
    "census_tract",
    "vehicle_location",
]


def clean_registrations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the cleaned table (zeros to NULL, make and model upper-cased) and return it.

    Every row is kept, repeats included; rerunning replaces the table.
    """
    cleaned = pop.clean(pop.raw(spark, data_dir))
    return publish_table(cleaned, table_location(spark, data_dir, "clean_registrations"))


def impute_missing_make(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows with a range, a missing make filled with the most frequent make among them."""
    rows = pop.raw(spark, data_dir).filter(F.col(pop.RANGE).isNotNull())
    filled = cleaning.impute_mode(rows, "make")
    return filled.select(pop.VEHICLE_KEY, pop.LOAD_TIME, "make")


def drop_incomplete_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows whose six location and utility fields are present, without the district column."""
    kept = cleaning.drop_missing(pop.raw(spark, data_dir), LOCATION_COLUMNS)
    return cleaning.drop_columns(kept, [pop.DISTRICT])


def split_vehicle_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """The location split at commas into untrimmed city, state and country parts."""
    rows = pop.raw(spark, data_dir).select(pop.VEHICLE_KEY, pop.LOAD_TIME, "vehicle_location")
    return cleaning.split_into(rows, "vehicle_location", ["loc_city", "loc_state", "loc_country"])


def parse_location_point(spark: SparkSession, data_dir: str) -> DataFrame:
    """Longitude and latitude of each vehicle's current location when it is a point."""
    cur = pop.current(pop.raw(spark, data_dir).select(pop.VEHICLE_KEY, pop.LOAD_TIME, "vehicle_location"))
    return cur.select(
        pop.VEHICLE_KEY,
        point_longitude("vehicle_location").alias("longitude"),
        point_latitude("vehicle_location").alias("latitude"),
    )


def drop_duplicate_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Complete rows with exact repeats removed."""
    return pop.modelling(pop.raw(spark, data_dir))


def validation_rules() -> dict:
    """Field rules of a registration row; each column is true when the row breaks the rule."""
    return {
        "future_model_year": F.col(pop.YEAR) > F.year(pop.LOAD_TIME) + 1,
        "range_out_of_bounds": (F.col(pop.RANGE) < 0) | (F.col(pop.RANGE) > 600),
        "bad_postal_code": F.col("postal_code").isNotNull()
        & ~F.col("postal_code").rlike(POSTAL_CODE_PATTERN),
        "unknown_ev_type": ~F.col("ev_type").isin(pop.BEV, pop.PHEV),
        "bad_state": ~F.col("state").rlike(r"^[A-Z]{2}\z"),
    }


def registration_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per (row, broken rule), written as a quarantine table for review."""
    flagged = rule_violations(
        pop.raw(spark, data_dir), validation_rules(), [pop.VEHICLE_KEY, pop.LOAD_TIME]
    )
    return publish_table(flagged, table_location(spark, data_dir, "registration_violations"))


# A stored range of exactly 999 miles is a placeholder of the publisher, not a measurement.
RANGE_PLACEHOLDER = 999


def range_outliers(spark: SparkSession, data_dir: str, factor: float = 5.0) -> DataFrame:
    """Known ranges implausible for their model, for review before any range statistic.

    A row is flagged 'placeholder_999' when its range is the 999 placeholder,
    else 'over_median_factor' when its range is at least `factor` times the
    median known range of its model (normalised make and model, model year).
    Medians come from (model, range, count) rows, so a popular model costs its
    distinct ranges, not its rows.
    """
    rows = pop.raw(spark, data_dir).filter(pop.ranged_condition()).select(
        pop.VEHICLE_KEY,
        pop.LOAD_TIME,
        normalized_label("make").alias("make_norm"),
        normalized_label("model").alias("model_norm"),
        pop.YEAR,
        pop.RANGE,
    )
    grouped = rows.withColumn("g", F.struct("make_norm", "model_norm", pop.YEAR))
    medians = (
        value_counts_by_key(grouped.select("g", pop.RANGE), "g", pop.RANGE)
        .groupBy("g")
        .agg(F.percentile(F.col(pop.RANGE).cast("double"), F.lit(0.5), F.col("cnt")).alias("group_median"))
    )
    reason = F.when(F.col(pop.RANGE) == RANGE_PLACEHOLDER, F.lit("placeholder_999")).when(
        F.col(pop.RANGE) >= F.lit(factor) * F.col("group_median"), F.lit("over_median_factor")
    )
    return (
        grouped.join(medians, "g")
        .withColumn("reason", reason)
        .filter(F.col("reason").isNotNull())
        .select(pop.VEHICLE_KEY, pop.LOAD_TIME, "make_norm", "model_norm", pop.YEAR, pop.RANGE, "group_median", "reason")
    )


SEGMENTS = {"BEV": pop.BEV, "PHEV": pop.PHEV}
SEGMENT_NUMBERS = [pop.YEAR, pop.DISTRICT, pop.RANGE, pop.PRICE]


def segment_extracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write one narrow numeric table per vehicle type, of rows with a known range, and return both together.

    Rerunning replaces the tables. Repeated rows stay repeated, and missing numbers stay NULL.
    """
    rows = cleaning.sentinel_to_null(pop.raw(spark, data_dir), [pop.RANGE, pop.PRICE])
    both = None
    for segment, ev_type in SEGMENTS.items():
        part = cleaning.filter_not_null(cleaning.filter_equals(rows, "ev_type", ev_type), pop.RANGE)
        part = cleaning.select_columns(part, [pop.VEHICLE_KEY, *SEGMENT_NUMBERS])
        part = cleaning.cast_columns(part, dict.fromkeys(SEGMENT_NUMBERS, "double"))
        part = part.select(F.lit(segment).alias("segment"), "*")
        part = publish_table(part, table_location(spark, data_dir, f"segment_{segment.lower()}"))
        both = part if both is None else both.unionByName(part)
    return both
