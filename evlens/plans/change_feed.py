"""Applying the registration change feed: the merged current table and version history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from evlens.operators.versions import apply_changes, change_history as history_of
from evlens.plans import populations as pop
from evlens.sources.sinks import publish_table, remove_work, table_location, work_location
from evlens.sources.tables import VEHICLE_ATTRIBUTES, read_updates

MERGED_COLUMNS = [pop.VEHICLE_KEY, *VEHICLE_ATTRIBUTES, "last_change_id", "last_changed_at"]


def merged_registrations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current registrations with the change feed applied (lazy; see merge_registration_updates)."""
    base = pop.current(pop.raw(spark, data_dir))
    merged = apply_changes(base, read_updates(spark, data_dir), pop.VEHICLE_KEY, VEHICLE_ATTRIBUTES)
    return merged.select(*MERGED_COLUMNS)


def merge_registration_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the merged table, one row per surviving vehicle, and return it.

    The table is rebuilt from the current registrations and the whole feed and
    replaces the previous output, so a rerun with the same feed leaves it
    unchanged and a rerun after a stop neither loses nor doubles a change.
    The join leaves rows hash-partitioned by vehicle id; sorting within each
    partition clusters the files by vehicle id for keyed reads, without
    another shuffle.
    """
    merged = merged_registrations(spark, data_dir)
    return publish_table(
        merged.sortWithinPartitions(pop.VEHICLE_KEY),
        table_location(spark, data_dir, "merged_registrations"),
    )


def change_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return each change's validity interval per vehicle."""
    work = work_location(spark, data_dir, "change_order")
    history = publish_table(
        history_of(read_updates(spark, data_dir), pop.VEHICLE_KEY, work), table_location(spark, data_dir, "change_history")
    )
    remove_work(spark, work)
    return history
