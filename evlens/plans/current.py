"""Queries over current vehicles: each vehicle's most recently loaded row.

The current row per vehicle is a map-side-combined aggregation (see
`evlens.operators.versions.latest_per_key`); every query here first narrows
the table to the columns it needs, so the shuffle carries only those.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from evlens.functions.numeric import is_known
from evlens.functions.text import normalized_label, point_latitude, point_longitude, split_list, zip5
from evlens.operators.quality import key_conflicts, stratified_sample
from evlens.operators.versions import transitions
from evlens.plans import populations as pop
from evlens.sources.sinks import work_location


def _current(spark: SparkSession, data_dir: str, *cols: str) -> DataFrame:
    rows = pop.raw(spark, data_dir).select(pop.VEHICLE_KEY, pop.LOAD_TIME, *cols)
    return pop.current(rows)


def latest_registration_per_vehicle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each vehicle's latest row, all columns, with its number of distinct load times."""
    return pop.current(pop.raw(spark, data_dir), versions_name="n_versions")


def bev_share_by_model_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current vehicles per model year, battery-electric and plug-in hybrid counts and share."""
    cur = _current(spark, data_dir, pop.YEAR, "ev_type").filter(F.col(pop.YEAR).isNotNull())
    agg = cur.groupBy(pop.YEAR).agg(
        F.count(F.lit(1)).alias("n_vehicles"),
        F.count_if(F.col("ev_type") == pop.BEV).alias("n_bev"),
        F.count_if(F.col("ev_type") == pop.PHEV).alias("n_phev"),
    )
    typed = F.col("n_bev") + F.col("n_phev")
    return agg.withColumn(
        "bev_share", F.when(typed > 0, F.col("n_bev").cast("double") / typed)
    )


def cafv_eligibility_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current vehicles per (model year, eligibility label) and those with an unknown range."""
    cur = _current(spark, data_dir, pop.YEAR, "cafv_eligibility", pop.RANGE)
    return cur.groupBy(pop.YEAR, "cafv_eligibility").agg(
        F.count(F.lit(1)).alias("n_vehicles"),
        F.count_if(~is_known(pop.RANGE)).alias("n_range_unknown"),
    )


def county_adoption_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per county: current vehicles, battery-electric share, mean known range and price."""
    cur = _current(spark, data_dir, "county", "ev_type", pop.RANGE, pop.PRICE).filter(
        F.col("county").isNotNull()
    )
    rng = F.nullif(F.col(pop.RANGE), F.lit(0)).cast("double")
    price = F.nullif(F.col(pop.PRICE), F.lit(0)).cast("double")
    return cur.groupBy("county").agg(
        F.count(F.lit(1)).alias("n_vehicles"),
        F.avg(pop.is_bev().cast("double")).alias("bev_share"),
        F.avg(rng).alias("mean_range"),
        F.count(rng).alias("n_range"),
        F.avg(price).alias("mean_msrp"),
        F.count(price).alias("n_msrp"),
    )


def make_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per normalised make: current vehicles, distinct models, type mix, mean range and price."""
    cur = _current(spark, data_dir, "make", "model", "ev_type", pop.RANGE, pop.PRICE)
    rows = cur.withColumn("make_norm", normalized_label("make")).filter(
        F.col("make_norm").isNotNull()
    )
    return rows.groupBy("make_norm").agg(
        F.count(F.lit(1)).alias("n_vehicles"),
        F.count_distinct(F.upper(F.trim("model"))).alias("n_models"),
        F.avg(pop.is_bev().cast("double")).alias("bev_share"),
        F.avg(F.nullif(F.col(pop.RANGE), F.lit(0)).cast("double")).alias("mean_range"),
        F.avg(F.nullif(F.col(pop.PRICE), F.lit(0)).cast("double")).alias("mean_msrp"),
    )


def utility_vehicle_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current vehicles per electric utility, multi-utility entries split at '||'."""
    cur = _current(spark, data_dir, "electric_utility", "ev_type")
    lists = cur.select(
        split_list("electric_utility", "||").alias("utilities"), "ev_type"
    ).filter(F.col("utilities").isNotNull())
    exploded = lists.select(
        F.explode("utilities").alias("utility"),
        pop.is_bev().alias("bev"),
        (F.size("utilities") > 1).alias("shared"),
    )
    return exploded.groupBy("utility").agg(
        F.count(F.lit(1)).alias("n_vehicles"),
        F.count_if("bev").alias("n_bev"),
        F.count_if("shared").alias("n_shared"),
    )


def vehicles_per_postal_code(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current vehicles per five-digit postal code, ZIP+4 and stray blanks normalised."""
    cur = _current(spark, data_dir, "postal_code", "ev_type")
    rows = cur.select(zip5("postal_code").alias("zip5"), "ev_type").filter(F.col("zip5").isNotNull())
    return rows.groupBy("zip5").agg(
        F.count(F.lit(1)).alias("n_vehicles"), F.count_if(pop.is_bev()).alias("n_bev")
    )


def location_grid_counts(spark: SparkSession, data_dir: str, cell: float = 0.1) -> DataFrame:
    """Current vehicles per map cell (south-west corner) from point locations."""
    cur = _current(spark, data_dir, "vehicle_location")
    scale = 1.0 / cell
    pts = cur.select(
        point_longitude("vehicle_location").alias("lon"), point_latitude("vehicle_location").alias("lat")
    ).filter(F.col("lon").isNotNull())
    return pts.groupBy(
        (F.floor(F.col("lon") * scale) / scale).alias("cell_lon"),
        (F.floor(F.col("lat") * scale) / scale).alias("cell_lat"),
    ).agg(F.count(F.lit(1)).alias("n_vehicles"))


SAMPLE_COLUMNS = [pop.VEHICLE_KEY, "ev_type", "make", "model", pop.YEAR, pop.RANGE, pop.PRICE]


def stratified_sample_by_ev_type(
    spark: SparkSession, data_dir: str, fraction: float = 0.01, seed: int = 42
) -> DataFrame:
    """About `fraction` of the current vehicles of every vehicle type, reproducibly.

    Each vehicle is kept by a fixed hash of (seed, vehicle id), which samples
    every type at the same rate without counting the types first.
    """
    cur = _current(spark, data_dir, *SAMPLE_COLUMNS[1:])
    return stratified_sample(cur, pop.VEHICLE_KEY, fraction, seed).select(*SAMPLE_COLUMNS)


def county_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Moves between consecutive distinct rows of a vehicle whose county differs."""
    moves = transitions(
        pop.raw(spark, data_dir),
        pop.VEHICLE_KEY,
        pop.LOAD_TIME,
        "county",
        work_location(spark, data_dir, "county_versions"),
    )
    return moves.groupBy(
        F.col("from_value").alias("from_county"), F.col("to_value").alias("to_county")
    ).agg(
        F.count(F.lit(1)).alias("n_moves"),
        F.count_distinct(pop.VEHICLE_KEY).alias("n_vehicles"),
    )


def vin_prefix_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """VIN prefixes whose rows name more than one (make, model, model year)."""
    rows = pop.raw(spark, data_dir).select(
        "vin_prefix",
        F.upper(F.trim("make")).alias("make"),
        F.upper(F.trim("model")).alias("model"),
        pop.YEAR,
    ).filter(F.col("make").isNotNull() & F.col("model").isNotNull() & F.col(pop.YEAR).isNotNull())
    return key_conflicts(rows, "vin_prefix", ["make", "model", pop.YEAR])


def make_model_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per normalised (make, model) of current vehicles: count, year span, type mix, median range and price.

    A reference table of the models on the road; medians are over known
    (non-NULL, non-zero) values and interpolate between order statistics.
    """
    cur = _current(spark, data_dir, "make", "model", pop.YEAR, "ev_type", pop.RANGE, pop.PRICE)
    rows = cur.select(
        normalized_label("make").alias("make_norm"),
        normalized_label("model").alias("model_norm"),
        pop.YEAR,
        "ev_type",
        F.nullif(F.col(pop.RANGE), F.lit(0)).cast("double").alias("rng"),
        F.nullif(F.col(pop.PRICE), F.lit(0)).cast("double").alias("price"),
    ).filter(F.col("make_norm").isNotNull() & F.col("model_norm").isNotNull())
    return rows.groupBy("make_norm", "model_norm").agg(
        F.count(F.lit(1)).alias("n_vehicles"),
        F.min(pop.YEAR).alias("first_model_year"),
        F.max(pop.YEAR).alias("last_model_year"),
        F.count_if(pop.is_bev()).alias("n_bev"),
        F.percentile("rng", 0.5).alias("median_range"),
        F.percentile("price", 0.5).alias("median_msrp"),
    )


def utility_vehicles_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current battery-electric and plug-in hybrid vehicles per electric utility and model year.

    Utility lists are split at '||', trimmed, and each distinct utility of a
    vehicle counts it once; NULL model years are their own group. For grid
    planning: which utilities serve which vintages of each vehicle type.
    """
    cur = _current(spark, data_dir, "electric_utility", "ev_type", pop.YEAR)
    rows = cur.select(
        F.explode(split_list("electric_utility", "||")).alias("utility"), pop.YEAR, "ev_type"
    )
    return rows.groupBy("utility", pop.YEAR).agg(
        F.count(F.lit(1)).alias("n_vehicles"),
        F.count_if(F.col("ev_type") == pop.BEV).alias("n_bev"),
        F.count_if(F.col("ev_type") == pop.PHEV).alias("n_phev"),
    )


def vin_prefix_make_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each normalised make among the rows of its VIN prefix, largest first.

    A VIN prefix belongs to one maker, so any make other than the prefix's
    dominant one (rank above 1) is likely mis-keyed. Rows with a NULL or empty
    make are skipped. The window runs over one row per (prefix, make).
    """
    rows = pop.raw(spark, data_dir).select(
        "vin_prefix", normalized_label("make").alias("make_norm")
    ).filter(F.col("make_norm").isNotNull())
    counts = rows.groupBy("vin_prefix", "make_norm").agg(F.count(F.lit(1)).alias("n_rows"))
    per_prefix = Window.partitionBy("vin_prefix")
    ranked = Window.partitionBy("vin_prefix").orderBy(F.desc("n_rows"), F.asc("make_norm"))
    return counts.select(
        "vin_prefix",
        "make_norm",
        "n_rows",
        (F.col("n_rows") / F.sum("n_rows").over(per_prefix)).alias("share"),
        F.row_number().over(ranked).cast("int").alias("rank"),
    )
