"""The row populations the registration study works on.

Each population is a lazy DataFrame over the registration table; queries
name the one they use instead of inheriting filters from earlier steps.

raw        every stored row, repeats included
clean      raw with placeholder zeros in range and price set to NULL and
           make and model upper-cased; no row is dropped
ranged     rows whose electric range is known (neither NULL nor 0)
districted ranged rows with a model year and a legislative district
complete   districted rows whose list price is known
modelling  complete rows with exact repeats removed
current    one row per vehicle: its most recently loaded row
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from evlens.functions.numeric import is_known
from evlens.operators.cleaning import drop_duplicates, sentinel_to_null, uppercase
from evlens.operators.versions import latest_per_key
from evlens.sources.tables import read_registrations

VEHICLE_KEY = "dol_vehicle_id"
LOAD_TIME = "loaded_at"
EVENT_TIME = "registered_at"
RANGE = "electric_range"
PRICE = "base_msrp"
YEAR = "model_year"
DISTRICT = "legislative_district"

# The two vehicle-type labels of the registration data, exactly as published.
BEV = "Battery Electric Vehicle (BEV)"
PHEV = "Plug-in Hybrid Electric Vehicle (PHEV)"


def raw(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_registrations(spark, data_dir)


def clean(df: DataFrame) -> DataFrame:
    """Placeholder zeros in range and price become NULL; make and model are upper-cased."""
    return uppercase(sentinel_to_null(df, [RANGE, PRICE]), ["make", "model"])


def ranged_condition() -> Column:
    return is_known(RANGE)


def complete_condition() -> Column:
    return (
        is_known(RANGE)
        & is_known(PRICE)
        & F.col(YEAR).isNotNull()
        & F.col(DISTRICT).isNotNull()
    )


def ranged(df: DataFrame) -> DataFrame:
    return df.filter(ranged_condition())


def districted(df: DataFrame) -> DataFrame:
    return ranged(df).filter(F.col(YEAR).isNotNull() & F.col(DISTRICT).isNotNull())


def complete(df: DataFrame) -> DataFrame:
    return df.filter(complete_condition())


def modelling(df: DataFrame, *columns: str) -> DataFrame:
    """Complete rows, each distinct row once: the input of every price model.

    Rows with one vehicle id and load time are copies of each other. With
    `columns`, only these and the two are kept, so only they are shuffled.
    """
    rows = complete(df)
    if columns:
        rows = rows.select(*dict.fromkeys([VEHICLE_KEY, LOAD_TIME, *columns]))
    return drop_duplicates(rows)


def current(df: DataFrame, versions_name: str | None = None) -> DataFrame:
    """Each vehicle's row with the greatest load time."""
    return latest_per_key(df, VEHICLE_KEY, [LOAD_TIME], versions_name)


def is_bev(col: str = "ev_type") -> Column:
    return F.col(col) == F.lit(BEV)
