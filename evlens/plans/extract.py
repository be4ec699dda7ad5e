"""Loading the raw extract lines into typed registrations, with a quarantine for bad lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from evlens.sources.csv_extract import distinct_lines, parse_lines, quarantined_lines, typed_rows
from evlens.sources.sinks import publish_table, remove_work, table_location, work_location, write_table
from evlens.sources.tables import read_csv_lines


def parsed_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct non-header, non-empty line with its rejection reason (NULL when valid)."""
    return parse_lines(distinct_lines(read_csv_lines(spark, data_dir)))


def load_extract(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Write the typed table and the quarantine table beside it; return both.

    The parsed lines are written once and both outputs are split from that
    stored copy, so the lines are read and parsed a single time. A rerun
    replaces both tables.
    """
    work = work_location(spark, data_dir, "extract_parsed")
    parsed = write_table(parsed_extract(spark, data_dir), work)
    typed = publish_table(typed_rows(parsed), table_location(spark, data_dir, "extract_registrations"))
    bad = publish_table(
        quarantined_lines(parsed), table_location(spark, data_dir, "extract_quarantine")
    )
    remove_work(spark, work)
    return typed, bad


def ingest_registration_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed registration rows of every valid distinct extract line."""
    return load_extract(spark, data_dir)[0]


def quarantine_csv_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Invalid extract lines with the first reason they fail."""
    return load_extract(spark, data_dir)[1]


# Rejection reasons of the extract parser, in the order they are checked.
REASONS = ["unbalanced_quote", "field_count", "bad_number"]


def extract_file_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per extract file: distinct data lines, lines loaded, and lines rejected for each reason.

    Header and empty lines are not counted. A file with any rejected line
    needs fixing and resending; the per-reason counts say what to fix.
    """
    parsed = parsed_extract(spark, data_dir)
    return parsed.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.count_if(F.col("reason").isNull()).alias("n_loaded"),
        *[F.count_if(F.col("reason") == r).alias(f"n_{r}") for r in REASONS],
    )
