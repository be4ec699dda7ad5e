"""Table readers, the extract-line parser and output locations."""

from evlens.sources.sinks import (
    checkpoint_dir,
    output_root,
    table_location,
    write_table,
)
from evlens.sources.tables import (
    CSV_LINE_SCHEMA,
    REGISTRATION_COLUMNS,
    REGISTRATION_SCHEMA,
    UPDATE_SCHEMA,
    VEHICLE_ATTRIBUTES,
    read_csv_lines,
    read_registrations,
    read_table,
    read_updates,
    scan_table,
    table_path,
)

__all__ = [
    "CSV_LINE_SCHEMA",
    "REGISTRATION_COLUMNS",
    "REGISTRATION_SCHEMA",
    "UPDATE_SCHEMA",
    "VEHICLE_ATTRIBUTES",
    "checkpoint_dir",
    "output_root",
    "read_csv_lines",
    "read_registrations",
    "read_table",
    "read_updates",
    "scan_table",
    "table_location",
    "table_path",
    "write_table",
]
