"""Streaming application of the registration change feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from evlens.operators.versions import apply_changes, normalized_op
from evlens.plans import populations as pop
from evlens.sources.sinks import publish_table
from evlens.sources.tables import UPDATE_SCHEMA, UPDATES, VEHICLE_ATTRIBUTES, read_registrations
from evlens.streaming.common import batch_writer, file_stream, read_batches, run_available, stream_paths

WINNER_SCHEMA = T.StructType(
    [UPDATE_SCHEMA[pop.VEHICLE_KEY], UPDATE_SCHEMA["changed_at"], UPDATE_SCHEMA["change_id"], UPDATE_SCHEMA["op"]]
    + [UPDATE_SCHEMA[a] for a in VEHICLE_ATTRIBUTES]
)
MERGED_COLUMNS = [pop.VEHICLE_KEY, *VEHICLE_ATTRIBUTES, "last_change_id", "last_changed_at"]


def apply_update_stream(
    spark: SparkSession,
    base: DataFrame,
    source_dir: str,
    table_path: str,
    log_path: str,
    checkpoint: str,
    file_pattern: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Consume changes in arrival order and keep the merged table at `table_path` current.

    Changes with an unknown operation are dropped. The stream keeps each
    vehicle's winning change, the greatest (changed_at, change_id), in the
    state store with a built-in `max(struct(...))` aggregation: a late change
    never displaces a newer one and a redelivered change id changes nothing.
    Each micro-batch writes the winners of the vehicles it touched to its own
    folder under `log_path`. After the stream has caught up, the merged table
    is rebuilt from `base` (one row per vehicle) and the latest winner per
    vehicle, and replaces the previous one, so a restart neither loses nor
    doubles a change.
    """
    changes = file_stream(spark, source_dir, UPDATE_SCHEMA, file_pattern, max_files_per_trigger)
    valid = changes.withColumn("op", normalized_op("op")).filter(F.col("op").isin("UPSERT", "DELETE"))
    order = ["changed_at", "change_id", "op", *VEHICLE_ATTRIBUTES]
    winners = (
        valid.groupBy(pop.VEHICLE_KEY)
        .agg(F.max(F.struct(*order)).alias("w"))
        .select(pop.VEHICLE_KEY, *[F.col("w")[c].alias(c) for c in order])
    )
    run_available(
        winners.writeStream.outputMode("update").foreachBatch(batch_writer(log_path)), checkpoint
    )
    merged = merged_view(spark, base, log_path)
    return publish_table(merged.sortWithinPartitions(pop.VEHICLE_KEY), table_path)


def merged_view(spark: SparkSession, base: DataFrame, log_path: str) -> DataFrame:
    """The merged table as of the last committed micro-batch, read on demand.

    Merge-on-read: the base rows overlaid with the latest winner per vehicle
    in the change log. It is current after every micro-batch, while a running
    stream is still going; `apply_update_stream` writes it out when it stops.
    """
    log = read_batches(spark, log_path, WINNER_SCHEMA)
    return apply_changes(base, log, pop.VEHICLE_KEY, VEHICLE_ATTRIBUTES).select(*MERGED_COLUMNS)


def streaming_update_apply(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the change feed of `data_dir` into the merged registration table."""
    table, checkpoint = stream_paths(spark, data_dir, "update_apply")
    base = pop.current(read_registrations(spark, data_dir))
    return apply_update_stream(
        spark, base, data_dir, table, table + "_log", checkpoint, f"{UPDATES}.parquet"
    )
