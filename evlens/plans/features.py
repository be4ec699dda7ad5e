"""Model features over the modelling rows (complete rows, exact repeats once)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from evlens.functions.hashing import keyed_split
from evlens.functions.numeric import log1p_or_null, month_of, product
from evlens.operators import features
from evlens.plans import populations as pop

KEY = [pop.VEHICLE_KEY, pop.LOAD_TIME]

# Inputs of the price models, in the order the vectors hold them.
BASE_FEATURES = [pop.RANGE, pop.YEAR]
FOREST_FEATURES = ["log_range", pop.YEAR]
ENGINEERED_FEATURES = ["interaction", pop.YEAR, "year_squared", "month"]

# Stored columns that the features and the label are made of.
MODEL_COLUMNS = [pop.RANGE, pop.YEAR, pop.EVENT_TIME, pop.PRICE]


def modelling_rows(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """The modelling rows with their key and `columns`."""
    return pop.modelling(pop.raw(spark, data_dir), *KEY, *columns)


def with_model_features(df: DataFrame) -> DataFrame:
    """Adds every engineered feature column used by the price models."""
    return df.withColumns(
        {
            "log_range": log1p_or_null(pop.RANGE),
            "interaction": product(pop.YEAR, pop.RANGE),
            "year_squared": product(pop.YEAR, pop.YEAR),
            "month": month_of(pop.EVENT_TIME).cast("int"),
        }
    )


def log_range_feature(spark: SparkSession, data_dir: str) -> DataFrame:
    """ln(1 + range) per modelling row."""
    return features.log_feature(modelling_rows(spark, data_dir, pop.RANGE), pop.RANGE, "log_range").select(
        *KEY, "log_range"
    )


def interaction_feature(spark: SparkSession, data_dir: str) -> DataFrame:
    """model year * range per modelling row, in doubles."""
    return features.interaction_term(
        modelling_rows(spark, data_dir, pop.YEAR, pop.RANGE), pop.YEAR, pop.RANGE, "interaction"
    ).select(*KEY, "interaction")


def month_feature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calendar month of the registration time per modelling row."""
    return features.month_feature(modelling_rows(spark, data_dir, pop.EVENT_TIME), pop.EVENT_TIME, "month").select(
        *KEY, "month"
    )


def polynomial_year_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """[year, year^2] per modelling row."""
    rows = modelling_rows(spark, data_dir, pop.YEAR).select(*KEY, F.col(pop.YEAR).cast("double").alias("y"))
    return features.polynomial_features(rows, ["y"], "year_poly", degree=2).select(*KEY, "year_poly")


def assemble_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Base and engineered feature vectors and the label per modelling row."""
    rows = with_model_features(modelling_rows(spark, data_dir, *MODEL_COLUMNS))
    base = features.assemble_features(rows, BASE_FEATURES, "features")
    both = features.assemble_features(base, ENGINEERED_FEATURES, "engineered")
    both = features.as_array(features.as_array(both, "features"), "engineered")
    return both.select(*KEY, "features", "engineered", F.col(pop.PRICE).cast("double").alias("label"))


def keyed_train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """'train' or 'test' per modelling row from the seeded md5 of the vehicle id."""
    rows = modelling_rows(spark, data_dir)
    return rows.select(*KEY, keyed_split(pop.VEHICLE_KEY, 42, 80).alias("split"))
