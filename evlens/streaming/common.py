"""Building blocks of the restartable streaming jobs.

Every job keeps its progress in a checkpoint folder under the shared output
root, so a stopped job restarted with the same folders resumes where it
stopped: Spark replays the unfinished micro-batch and skips committed ones.
Sinks are exactly-once: the Parquet file sink records committed files in
its own log, and `foreachBatch` writers put each micro-batch in a folder
named after its batch id and overwrite it, so a replayed batch replaces its
own earlier attempt instead of adding to it.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from evlens.functions.numeric import microseconds_between
from evlens.sources.sinks import table_location

BATCH_COLUMN = "batch_id"
MAX_FILES_PER_TRIGGER = 1000


def file_stream(
    spark: SparkSession,
    source_dir: str,
    schema: T.StructType,
    file_pattern: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Parquet files arriving in `source_dir`, or in its entries whose names match `file_pattern`.

    An entry may be one file or a folder of part files: a pattern finds both,
    while a plain path to a single file is refused as a stream source. Files are
    taken in arrival order; `max_files_per_trigger` bounds each micro-batch.
    """
    reader = spark.readStream.schema(schema)
    reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger or MAX_FILES_PER_TRIGGER))
    if not file_pattern:
        return reader.parquet(source_dir)
    if not any(c in file_pattern for c in "*?[{"):
        file_pattern = f"{file_pattern[:-1]}[{file_pattern[-1]}]"
    return reader.parquet(f"{source_dir.rstrip('/')}/{file_pattern}")


def run_available(writer: DataStreamWriter, checkpoint: str) -> StreamingQuery:
    """Process everything available now in micro-batches, then stop; raise on failure."""
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise RuntimeError(f"streaming query failed: {error}")
    return query


def batch_writer(path: str):
    """foreachBatch function storing each micro-batch under `path/batch_id=<id>`, replaced on replay."""

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{path}/{BATCH_COLUMN}={batch_id}")

    return write


def read_batches(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """All micro-batch folders written by `batch_writer`, without the batch id column."""
    full = T.StructType(list(schema.fields) + [T.StructField(BATCH_COLUMN, T.LongType())])
    try:
        return spark.read.schema(full).parquet(path).drop(BATCH_COLUMN)
    except AnalysisException as exc:
        if exc.getCondition() == "PATH_NOT_FOUND":  # no micro-batch has written yet
            return spark.createDataFrame([], schema)
        raise


def utc_instant(ts_ntz: str | Column) -> Column:
    """A time-zone-free timestamp read as UTC wall-clock time, as an instant (TIMESTAMP).

    Watermarks and event-time windows need instants; computing microseconds
    since the epoch keeps the conversion independent of the session time zone.
    """
    c = F.col(ts_ntz) if isinstance(ts_ntz, str) else ts_ntz
    return F.timestamp_micros(microseconds_between(F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), c))


def utc_date(instant: str | Column) -> Column:
    """The UTC calendar date of an instant, independent of the session time zone."""
    c = F.col(instant) if isinstance(instant, str) else instant
    return F.date_from_unix_date(F.floor(F.unix_micros(c) / F.lit(86_400_000_000)).cast("int"))


def stream_paths(spark: SparkSession, data_dir: str, name: str) -> tuple[str, str]:
    """(output table, checkpoint) folders of stream job `name` for input folder `data_dir`."""
    base = table_location(spark, data_dir, f"streams/{name}")
    return f"{base}/table", f"{base}/checkpoint"
