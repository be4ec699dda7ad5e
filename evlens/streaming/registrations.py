"""Streaming jobs over registration rows arriving in load order.

Each job is a function of explicit folders (source, output, checkpoint),
plus a `(spark, data_dir)` entry point that streams the registration table
of `data_dir` into the shared output root and returns the resulting table.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from evlens.functions.numeric import month_end
from evlens.plans import populations as pop
from evlens.sources.sinks import publish_table, read_published
from evlens.sources.tables import REGISTRATION_SCHEMA, REGISTRATIONS
from evlens.streaming.common import (
    batch_writer,
    file_stream,
    read_batches,
    run_available,
    stream_paths,
    utc_date,
    utc_instant,
)

TABLE_FILE = f"{REGISTRATIONS}.parquet"


def _source(spark, source_dir, file_pattern, max_files_per_trigger) -> DataFrame:
    return file_stream(spark, source_dir, REGISTRATION_SCHEMA, file_pattern, max_files_per_trigger)


# ------------------------------------------------------------------ cleaned ingest


def ingest_registrations(
    spark: SparkSession,
    source_dir: str,
    table_path: str,
    checkpoint: str,
    file_pattern: str | None = None,
    max_files_per_trigger: int | None = None,
    repeat_horizon: str | None = None,
) -> DataFrame:
    """Append the cleaned form of arriving rows to `table_path`, each (vehicle, load time) once.

    Repeats of a (vehicle, load time) already seen are dropped by keyed state
    in the checkpoint, however late they arrive; re-registrations (another
    load time) are kept. The file sink's commit log makes the output
    exactly-once across restarts.

    The de-duplication state holds one key per distinct row. Where repeats
    are known to arrive within a bounded time of the row's load time, pass
    `repeat_horizon` (for example "7 days"): keys older than the watermark on
    load time are then evicted, and rows older than the watermark are dropped.
    """
    rows = _source(spark, source_dir, file_pattern, max_files_per_trigger)
    if repeat_horizon is None:
        unique = rows.dropDuplicates([pop.VEHICLE_KEY, pop.LOAD_TIME])
    else:
        unique = (
            rows.withColumn("__load_instant", utc_instant(pop.LOAD_TIME))
            .withWatermark("__load_instant", repeat_horizon)
            .dropDuplicatesWithinWatermark([pop.VEHICLE_KEY, pop.LOAD_TIME])
            .drop("__load_instant")
        )
    cleaned = pop.clean(unique)
    run_available(cleaned.writeStream.format("parquet").option("path", table_path), checkpoint)
    return spark.read.schema(REGISTRATION_SCHEMA).parquet(table_path)


def streaming_registration_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the registration table of `data_dir` into the cleaned table, each (vehicle, load time) once."""
    table, checkpoint = stream_paths(spark, data_dir, "registration_ingest")
    return ingest_registrations(spark, data_dir, table, checkpoint, TABLE_FILE)


# ------------------------------------------------------------------ monthly counts

MONTH_SCHEMA = T.StructType(
    [T.StructField("month_end", T.DateType()), T.StructField("n", T.LongType())]
)


def _read_or_empty(spark: SparkSession, read: Callable[[], DataFrame], schema: T.StructType | str) -> DataFrame:
    """What `read` finds, or no rows if no run has written yet."""
    try:
        return read()
    except AnalysisException as exc:
        if exc.getCondition() == "PATH_NOT_FOUND":
            return spark.createDataFrame([], schema)
        raise


def _publish(path: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        publish_table(batch, path)

    return write


def monthly_counts(
    spark: SparkSession,
    source_dir: str,
    table_path: str,
    checkpoint: str,
    file_pattern: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Keep registrations per month of taking effect current in `table_path`.

    A registration is a distinct (vehicle, registration time); later repeats
    do not count again and late rows, however late, update their month. The
    month table is small (one row per month), so each micro-batch rewrites it
    whole from the aggregation state.
    """
    rows = _source(spark, source_dir, file_pattern, max_files_per_trigger)
    counts = (
        rows.select(pop.VEHICLE_KEY, pop.EVENT_TIME)
        .dropDuplicates([pop.VEHICLE_KEY, pop.EVENT_TIME])
        .groupBy(month_end(pop.EVENT_TIME).alias("month_end"))
        .agg(F.count(F.lit(1)).alias("n"))
    )
    run_available(
        counts.writeStream.outputMode("complete").foreachBatch(_publish(table_path)), checkpoint
    )
    return _read_or_empty(spark, lambda: read_published(spark, table_path), MONTH_SCHEMA)


def streaming_monthly_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the registration table of `data_dir` into monthly registration counts, late rows included."""
    table, checkpoint = stream_paths(spark, data_dir, "monthly_counts")
    return monthly_counts(spark, data_dir, table, checkpoint, TABLE_FILE)


DAY_SCHEMA = T.StructType(
    [T.StructField("day", T.DateType()), T.StructField("n", T.LongType())]
)


def watermarked_monthly_counts(
    spark: SparkSession,
    source_dir: str,
    table_path: str,
    checkpoint: str,
    lateness: str = "30 days",
    file_pattern: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Monthly registrations with a lateness limit, finalising days as the watermark passes.

    The watermark trails the latest registration time seen by `lateness`.
    Registrations older than the watermark are dropped, which keeps the
    de-duplication and counting state bounded. Counts are kept per UTC day
    (event-time windows need a fixed length) and each day is written once,
    when it is final. Returns (month_end, n, is_final): a month is final when
    the watermark has passed its last day; a month still open shows the days
    finalised so far. The watermark of every run is kept beside the table, so a
    final month stays final when a later run finds no new data.
    """
    rows = _source(spark, source_dir, file_pattern, max_files_per_trigger).select(
        pop.VEHICLE_KEY, utc_instant(pop.EVENT_TIME).alias("event_time")
    )
    days = (
        rows.withWatermark("event_time", lateness)
        .dropDuplicatesWithinWatermark([pop.VEHICLE_KEY, "event_time"])
        .groupBy(F.window("event_time", "1 day"))
        .agg(F.count(F.lit(1)).alias("n"))
        .select(utc_date(F.col("window.start")).alias("day"), "n")
    )
    query = run_available(
        days.writeStream.outputMode("append").foreachBatch(batch_writer(table_path)), checkpoint
    )
    reached = (query.lastProgress or {}).get("eventTime", {}).get("watermark")
    if reached:
        day = spark.range(1).select(F.to_date(F.lit(reached[:10])).alias("day"))
        day.write.mode("append").parquet(f"{table_path}-watermarks")
    daily = read_batches(spark, table_path, DAY_SCHEMA)
    # A written day is final too, should a run have stopped before it kept its watermark.
    passed = daily.select(F.date_add("day", 1).alias("day")).union(_watermarks(spark, table_path))
    return (
        daily.groupBy(F.last_day("day").alias("month_end"))
        .agg(F.sum("n").cast("bigint").alias("n"))
        .crossJoin(F.broadcast(passed.agg(F.max("day").alias("final_before"))))
        .select("month_end", "n", (F.col("month_end") < F.col("final_before")).alias("is_final"))
    )


def _watermarks(spark: SparkSession, table_path: str) -> DataFrame:
    return _read_or_empty(spark, lambda: spark.read.parquet(f"{table_path}-watermarks"), "day date")


def streaming_watermarked_monthly_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the registration table of `data_dir` into monthly counts with a 30-day lateness limit."""
    table, checkpoint = stream_paths(spark, data_dir, "watermarked_monthly_counts")
    return watermarked_monthly_counts(spark, data_dir, table, checkpoint, file_pattern=TABLE_FILE)


# ------------------------------------------------------------------ vehicles per county

CURRENT_ROW_SCHEMA = T.StructType(
    [
        T.StructField(pop.VEHICLE_KEY, T.LongType()),
        T.StructField(pop.LOAD_TIME, T.TimestampNTZType()),
        T.StructField("county", T.StringType()),
    ]
)


def county_vehicle_counts(
    spark: SparkSession,
    source_dir: str,
    table_path: str,
    checkpoint: str,
    file_pattern: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Current vehicles per county, maintained as vehicles arrive and move.

    The stream keeps each vehicle's current row (greatest load time) in the
    state store with a built-in `max(struct(load time, county))` aggregation,
    so a late, older row never displaces a newer one. Each micro-batch writes
    the current rows of the vehicles it touched to its own batch folder; the
    counts are taken over the latest entry per vehicle in those folders.
    """
    rows = _source(spark, source_dir, file_pattern, max_files_per_trigger)
    current_rows = (
        rows.groupBy(pop.VEHICLE_KEY)
        .agg(F.max(F.struct(pop.LOAD_TIME, "county")).alias("cur"))
        .select(pop.VEHICLE_KEY, F.col("cur")[pop.LOAD_TIME].alias(pop.LOAD_TIME), F.col("cur")["county"].alias("county"))
    )
    run_available(
        current_rows.writeStream.outputMode("update").foreachBatch(batch_writer(table_path)), checkpoint
    )
    return current_county_counts(spark, table_path)


def current_county_counts(spark: SparkSession, table_path: str) -> DataFrame:
    """(county, n_vehicles) from the current-row batches of `county_vehicle_counts`."""
    log = read_batches(spark, table_path, CURRENT_ROW_SCHEMA)
    return (
        pop.current(log)
        .groupBy("county")
        .agg(F.count(F.lit(1)).alias("n_vehicles"))
    )


def streaming_county_vehicle_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the registration table of `data_dir` into current vehicles per county."""
    table, checkpoint = stream_paths(spark, data_dir, "county_vehicle_counts")
    return county_vehicle_counts(spark, data_dir, table, checkpoint, TABLE_FILE)
