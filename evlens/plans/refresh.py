"""Vehicle tables rebuilt from several sources, and what the change feed found out about vehicles."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from evlens.functions.numeric import null_if_zero
from evlens.functions.text import normalized_label
from evlens.operators.versions import normalized_op, valid_changes, with_neighbor
from evlens.plans import populations as pop
from evlens.plans.extract import parsed_extract
from evlens.sources.csv_extract import QUARANTINE_COLUMNS
from evlens.sources.sinks import publish_table, remove_work, table_location, work_location, write_table
from evlens.sources.tables import VEHICLE_ATTRIBUTES, read_updates

# Sources of a vehicle's row; a later one replaces an earlier one.
ORIGINS = ["registration", "extract", "change"]


def registration_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the current vehicle table from registrations, the new extract and the change feed.

    A vehicle's change wins over its extract row, and that over its registration.
    Within a source the latest load, the last line of the last file, or the latest
    change wins. A winning deletion removes the vehicle. As the winner is a
    maximum, one aggregation over all three sources finds it without any join.
    Extract lines that are invalid or name no vehicle go to a quarantine table
    with the reason.
    """
    work = work_location(spark, data_dir, "refresh_parsed")
    parsed = write_table(parsed_extract(spark, data_dir), work)
    reason = F.coalesce("reason", F.when(F.col(pop.VEHICLE_KEY).isNull(), F.lit("missing_vehicle_id")))
    checked = parsed.withColumn("reason", reason)
    publish_table(
        checked.filter(F.col("reason").isNotNull()).select(*QUARANTINE_COLUMNS),
        table_location(spark, data_dir, "refresh_quarantine"),
    )

    def candidates(rows: DataFrame, origin: str, at: Column, file: Column, number: Column, present: Column) -> DataFrame:
        order = [
            F.lit(ORIGINS.index(origin)).alias("source"), at.cast("timestamp_ntz").alias("at"),
            file.cast("string").alias("file"), number.cast("bigint").alias("number"), present.alias("present"),
        ]
        return rows.select(pop.VEHICLE_KEY, F.struct(*order, *VEHICLE_ATTRIBUTES).alias("r"))

    none, kept, op = F.lit(None), F.lit(True), normalized_op()
    rows = candidates(pop.raw(spark, data_dir), "registration", F.col(pop.LOAD_TIME), none, none, kept)
    valid = checked.filter(F.col("reason").isNull())
    rows = rows.unionByName(candidates(valid, "extract", none, F.col("source_file"), F.col("line_no"), kept))
    changes = read_updates(spark, data_dir).filter(op.isin("UPSERT", "DELETE"))
    rows = rows.unionByName(candidates(changes, "change", F.col("changed_at"), none, F.col("change_id"), op == "UPSERT"))
    winners = rows.groupBy(pop.VEHICLE_KEY).agg(F.max("r").alias("r")).filter("r.present")
    origin = F.element_at(F.array(*[F.lit(o) for o in ORIGINS]), F.col("r.source") + 1)
    refreshed = winners.select(pop.VEHICLE_KEY, *[F.col("r")[a].alias(a) for a in VEHICLE_ATTRIBUTES], origin.alias("origin"))
    current = publish_table(refreshed, table_location(spark, data_dir, "refreshed_vehicles"))
    remove_work(spark, work)
    return current


def price_change_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every change of a vehicle's known list price or electric range, and whether research made it known.

    Each UPSERT is compared with the vehicle's image before it; the first is its
    current registration, if it has one. Zero and NULL both mean unknown. Only
    registrations of vehicles that the feed names are read into the comparison.
    """
    attributes = [pop.RANGE, pop.PRICE]
    known = [F.nullif(F.col(a), F.lit(0)).alias(a) for a in attributes]
    updates = read_updates(spark, data_dir).select("change_id", pop.VEHICLE_KEY, "op", "changed_at", *attributes)
    changes = valid_changes(updates).filter(F.col("op") == "UPSERT")
    changes = changes.select(pop.VEHICLE_KEY, F.lit(1).alias("is_change"), "changed_at", "change_id", *known)
    named = updates.select(pop.VEHICLE_KEY).distinct()
    first = pop.current(
        pop.raw(spark, data_dir).select(pop.VEHICLE_KEY, pop.LOAD_TIME, *attributes).join(named, pop.VEHICLE_KEY, "left_semi")
    ).select(
        pop.VEHICLE_KEY, F.lit(0).alias("is_change"), F.lit(None).cast("timestamp_ntz").alias("changed_at"),
        F.lit(None).cast("bigint").alias("change_id"), *known,
    )
    linked = with_neighbor(
        first.unionByName(changes), pop.VEHICLE_KEY, ["is_change", "changed_at", "change_id"], attributes, "prev",
        work_location(spark, data_dir, "price_images"),
    ).filter((F.col("is_change") == 1) & F.col("has_prev"))
    compared = F.array(
        *[F.struct(F.lit(a).alias("attribute"), F.col(f"prev_{a}").alias("old_value"), F.col(a).alias("new_value")) for a in attributes]
    )
    return (
        linked.select("change_id", pop.VEHICLE_KEY, "changed_at", F.inline(compared))
        .filter(~F.col("old_value").eqNullSafe(F.col("new_value")))
        .select(
            "change_id", "attribute", pop.VEHICLE_KEY, "changed_at", "old_value", "new_value",
            (F.col("old_value").isNull() & F.col("new_value").isNotNull()).alias("is_researched"),
        )
    )


def vin_prefix_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return current vehicles with unknown values filled from those with the same VIN prefix.

    Makes and model years get the most frequent value, ranges and prices the lower
    median. Both are found from counted values, so a prefix that many vehicles share
    costs its distinct values. `filled` names the columns that received a value.
    """
    filled = ["make", pop.YEAR, pop.RANGE, pop.PRICE]
    vehicles = pop.current(pop.raw(spark, data_dir).select(pop.VEHICLE_KEY, pop.LOAD_TIME, "vin_prefix", *filled))
    vehicles = vehicles.select(
        pop.VEHICLE_KEY, "vin_prefix", F.when(normalized_label("make").isNotNull(), F.col("make")).alias("make"), pop.YEAR,
        null_if_zero(pop.RANGE).alias(pop.RANGE), null_if_zero(pop.PRICE).alias(pop.PRICE),
    )
    usual = vehicles.groupBy("vin_prefix").agg(
        F.mode(normalized_label("make"), deterministic=True).alias("usual_make"),
        F.mode(pop.YEAR, deterministic=True).alias(f"usual_{pop.YEAR}"),
        *[F.expr(f"percentile_disc(0.5) WITHIN GROUP (ORDER BY {c})").cast("int").alias(f"usual_{c}") for c in (pop.RANGE, pop.PRICE)],
    )
    received = [F.when(F.col(c).isNull() & F.col(f"usual_{c}").isNotNull(), F.lit(c)) for c in filled]
    completed = vehicles.join(usual, "vin_prefix", "left").select(
        pop.VEHICLE_KEY, "vin_prefix", *[F.coalesce(c, f"usual_{c}").alias(c) for c in filled],
        F.array_compact(F.array(*received)).alias("filled"),
    )
    return publish_table(completed, table_location(spark, data_dir, "completed_vehicles"))
