"""Table readers: catalog names, Parquet paths and declared schemas."""

from __future__ import annotations

from evlens.sources.tables import (
    CSV_LINE_SCHEMA,
    REGISTRATION_SCHEMA,
    UPDATE_SCHEMA,
    read_csv_lines,
    read_registrations,
    read_updates,
    scan_table,
    table_path,
)


def test_catalog_name_and_path_read_the_same_rows(spark, sf0001):
    by_path = scan_table(spark, table_path(sf0001, "ev_registrations"), REGISTRATION_SCHEMA)
    by_path.createOrReplaceTempView("registrations_view")
    by_name = scan_table(spark, "registrations_view")
    assert by_name.count() == by_path.count() > 0
    assert by_name.schema == by_path.schema


def test_declared_schemas_match_the_tables(spark, sf0001):
    for reader, schema in (
        (read_registrations, REGISTRATION_SCHEMA),
        (read_updates, UPDATE_SCHEMA),
        (read_csv_lines, CSV_LINE_SCHEMA),
    ):
        df = reader(spark, sf0001)
        assert [(f.name, f.dataType) for f in df.schema.fields] == [
            (f.name, f.dataType) for f in schema.fields
        ]
        assert df.count() > 0
