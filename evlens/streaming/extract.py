"""Continuous loading of extract lines, with invalid lines quarantined as a side output."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from evlens.sources.csv_extract import (
    QUARANTINE_COLUMNS,
    TYPED_COLUMNS,
    distinct_lines,
    parse_lines,
    quarantined_lines,
    typed_rows,
)
from evlens.sources.tables import CSV_LINE_SCHEMA, CSV_LINES
from evlens.streaming.common import batch_writer, file_stream, read_batches, run_available, stream_paths


def _schema_of(columns: list[str], spark: SparkSession) -> T.StructType:
    empty = parse_lines(spark.createDataFrame([], CSV_LINE_SCHEMA))
    return T.StructType([empty.schema[c] for c in columns])


def ingest_extract_stream(
    spark: SparkSession,
    source_dir: str,
    table_path: str,
    quarantine_path: str,
    checkpoint: str,
    file_pattern: str | None = None,
    max_files_per_trigger: int | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Load extract lines as files arrive: valid lines to `table_path`, invalid to `quarantine_path`.

    A (file, line number) already handled is skipped (keyed state), and both
    outputs of a micro-batch are written to folders named by its batch id,
    replaced if the batch is replayed after a stop.
    """
    lines = file_stream(spark, source_dir, CSV_LINE_SCHEMA, file_pattern, max_files_per_trigger)
    parsed = parse_lines(distinct_lines(lines))
    to_table, to_quarantine = batch_writer(table_path), batch_writer(quarantine_path)

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        to_table(typed_rows(batch), batch_id)
        to_quarantine(quarantined_lines(batch), batch_id)
        batch.unpersist()

    run_available(parsed.writeStream.foreachBatch(write), checkpoint)
    typed = read_batches(spark, table_path, _schema_of(TYPED_COLUMNS, spark))
    bad = read_batches(spark, quarantine_path, _schema_of(QUARANTINE_COLUMNS, spark))
    return typed, bad


def streaming_csv_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the extract lines of `data_dir` into typed rows, quarantining invalid lines."""
    table, checkpoint = stream_paths(spark, data_dir, "csv_ingest")
    typed, _ = ingest_extract_stream(
        spark, data_dir, table, table + "_quarantine", checkpoint, f"{CSV_LINES}.parquet"
    )
    return typed
