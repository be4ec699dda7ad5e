"""Reference SQL kept beside the queries, as text for DuckDB.

Each `<query>.sql` file beside a query's module (here for the batch queries,
in `evlens/streaming` for the streams) states in plain SQL what the query of
the same name returns, over views named after the tables. Tests run it on
DuckDB and compare with the Spark result.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).resolve().parent
SQL_DIRS = (SQL_DIR, SQL_DIR.parent / "streaming")


def reference_sql_all() -> dict[str, str]:
    return {p.stem: p.read_text() for d in SQL_DIRS for p in sorted(d.glob("*.sql"))}


def reference_sql(name: str) -> str:
    return reference_sql_all()[name]
