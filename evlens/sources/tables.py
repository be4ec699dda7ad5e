"""Readers for the registration tables.

Every reader declares its schema instead of inferring it, so a file with an
unexpected layout fails at read time rather than deep inside a query, and
Spark can prune columns and push filters into the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# Attribute columns of one vehicle record, shared by the registration table
# and the images carried by the change feed.
VEHICLE_FIELDS = [
    T.StructField("vin_prefix", T.StringType()),
    T.StructField("county", T.StringType()),
    T.StructField("city", T.StringType()),
    T.StructField("state", T.StringType()),
    T.StructField("postal_code", T.StringType()),
    T.StructField("model_year", T.IntegerType()),
    T.StructField("make", T.StringType()),
    T.StructField("model", T.StringType()),
    T.StructField("ev_type", T.StringType()),
    T.StructField("cafv_eligibility", T.StringType()),
    T.StructField("electric_range", T.IntegerType()),
    T.StructField("base_msrp", T.IntegerType()),
    T.StructField("legislative_district", T.IntegerType()),
    T.StructField("vehicle_location", T.StringType()),
    T.StructField("electric_utility", T.StringType()),
    T.StructField("census_tract", T.LongType()),
]

VEHICLE_ATTRIBUTES = [f.name for f in VEHICLE_FIELDS]

REGISTRATION_SCHEMA = T.StructType(
    [T.StructField("dol_vehicle_id", T.LongType())]
    + VEHICLE_FIELDS
    + [
        T.StructField("registered_at", T.TimestampNTZType()),
        T.StructField("loaded_at", T.TimestampNTZType()),
    ]
)

REGISTRATION_COLUMNS = [f.name for f in REGISTRATION_SCHEMA.fields]

UPDATE_SCHEMA = T.StructType(
    [
        T.StructField("change_id", T.LongType()),
        T.StructField("dol_vehicle_id", T.LongType()),
        T.StructField("op", T.StringType()),
        T.StructField("changed_at", T.TimestampNTZType()),
        T.StructField("received_at", T.TimestampNTZType()),
    ]
    + VEHICLE_FIELDS
)

CSV_LINE_SCHEMA = T.StructType(
    [
        T.StructField("source_file", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("line", T.StringType()),
    ]
)

COMBUSTION_SCHEMA = T.StructType(
    [
        T.StructField("dol_vehicle_id", T.LongType()),
        T.StructField("county", T.StringType()),
        T.StructField("city", T.StringType()),
        T.StructField("state", T.StringType()),
        T.StructField("postal_code", T.StringType()),
        T.StructField("model_year", T.IntegerType()),
        T.StructField("make", T.StringType()),
        T.StructField("model", T.StringType()),
        T.StructField("fuel_type", T.StringType()),
        T.StructField("base_msrp", T.IntegerType()),
        T.StructField("legislative_district", T.IntegerType()),
        T.StructField("census_tract", T.LongType()),
        T.StructField("registered_at", T.TimestampNTZType()),
        T.StructField("loaded_at", T.TimestampNTZType()),
    ]
)

REGISTRATIONS = "ev_registrations"
COMBUSTION = "combustion_registrations"
UPDATES = "registration_updates"
CSV_LINES = "registration_csv_lines"

SCHEMAS = {
    REGISTRATIONS: REGISTRATION_SCHEMA,
    COMBUSTION: COMBUSTION_SCHEMA,
    UPDATES: UPDATE_SCHEMA,
    CSV_LINES: CSV_LINE_SCHEMA,
}


def table_path(data_dir: str, name: str) -> str:
    """Location of table `name` inside a folder of Parquet tables."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def scan_table(
    spark: SparkSession, source: str, schema: T.StructType | None = None
) -> DataFrame:
    """Read a table by catalog name, or by path when `source` names a file or folder.

    A path is anything holding a slash or ending in `.parquet`; everything else
    is looked up in the session catalog. With `schema`, Parquet columns are read
    as declared instead of as discovered.
    """
    if "/" in source or source.endswith(".parquet"):
        reader = spark.read
        if schema is not None:
            reader = reader.schema(schema)
        return reader.parquet(source)
    return spark.read.table(source)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one of the known tables from `data_dir` with its declared schema."""
    return scan_table(spark, table_path(data_dir, name), SCHEMAS.get(name))


def read_registrations(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, REGISTRATIONS)


def read_combustion(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, COMBUSTION)


def read_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, UPDATES)


def read_csv_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, CSV_LINES)
