"""Streaming jobs stopped and restarted over files that arrive one by one.

All rows here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from evlens.sources.tables import REGISTRATION_SCHEMA, UPDATE_SCHEMA
from evlens.streaming import extract as stream_extract
from evlens.streaming import registrations as stream_registrations
from evlens.streaming import updates as stream_updates

COLUMNS = [f.name for f in REGISTRATION_SCHEMA.fields]


def registration(vid, county, loaded, registered=None, rng=100, msrp=0, make="volt"):
    loaded_at = dt.datetime.fromisoformat(loaded)
    registered_at = dt.datetime.fromisoformat(registered) if registered else loaded_at
    row = dict.fromkeys(COLUMNS)
    row.update(
        dol_vehicle_id=vid, vin_prefix="VIN0000000", county=county, city="Town", state="WA",
        model_year=2020, make=make, model="m1", ev_type="Battery Electric Vehicle (BEV)",
        cafv_eligibility="Eligible", electric_range=rng, base_msrp=msrp,
        registered_at=registered_at, loaded_at=loaded_at,
    )
    return row


def arrow_schema(spark_schema):
    mapping = {"bigint": pa.int64(), "int": pa.int32(), "string": pa.string(), "timestamp_ntz": pa.timestamp("us")}
    return pa.schema([(f.name, mapping[f.dataType.simpleString()]) for f in spark_schema.fields])


def drop_file(folder, name, rows, spark_schema):
    table = pa.Table.from_pylist(rows, schema=arrow_schema(spark_schema))
    pq.write_table(table, os.path.join(folder, name))


def fresh():
    base = tempfile.mkdtemp(prefix="evlens-stream-test-")
    src = os.path.join(base, "src")
    os.makedirs(src)
    return base, src


FILE_1 = [
    registration(1, "Alder", "2024-01-05 10:00:00", rng=0, make="volt"),
    registration(2, "Birch", "2024-01-06 10:00:00"),
    registration(2, "Birch", "2024-01-06 10:00:00"),
]
FILE_2 = [
    registration(1, "Cedar", "2024-03-01 10:00:00", registered="2024-02-20 00:00:00"),
    registration(3, None, "2024-03-02 10:00:00"),
]
FILE_3 = [
    registration(1, "Dune", "2024-02-01 10:00:00"),  # older load time: not the current row
    registration(2, "Birch", "2024-01-06 10:00:00"),  # a late copy
    registration(4, "Alder", "2024-03-05 10:00:00", registered="2023-12-31 23:00:00"),
]


def test_registration_ingest_restart(spark):
    base, src = fresh()
    table, ck = base + "/table", base + "/ck"
    drop_file(src, "p1.parquet", FILE_1, REGISTRATION_SCHEMA)
    drop_file(src, "p2.parquet", FILE_2, REGISTRATION_SCHEMA)
    stream_registrations.ingest_registrations(spark, src, table, ck, max_files_per_trigger=1)
    drop_file(src, "p3.parquet", FILE_3, REGISTRATION_SCHEMA)
    stream_registrations.ingest_registrations(spark, src, table, ck, max_files_per_trigger=1)
    out = stream_registrations.ingest_registrations(spark, src, table, ck, max_files_per_trigger=1)
    keys = sorted((r.dol_vehicle_id, r.loaded_at) for r in out.collect())
    assert len(keys) == len(set(keys)) == 6
    first = out.filter("dol_vehicle_id = 1 AND electric_range IS NULL").first()
    assert first.make == "VOLT"


def test_monthly_counts_restart(spark):
    base, src = fresh()
    table, ck = base + "/table", base + "/ck"
    drop_file(src, "p1.parquet", FILE_1, REGISTRATION_SCHEMA)
    stream_registrations.monthly_counts(spark, src, table, ck, max_files_per_trigger=1)
    drop_file(src, "p2.parquet", FILE_2, REGISTRATION_SCHEMA)
    drop_file(src, "p3.parquet", FILE_3, REGISTRATION_SCHEMA)
    out = stream_registrations.monthly_counts(spark, src, table, ck, max_files_per_trigger=1)
    got = {r.month_end.isoformat(): r.n for r in out.collect()}
    assert got == {"2024-01-31": 2, "2024-02-29": 2, "2024-03-31": 1, "2023-12-31": 1}


def test_county_counts_follow_moves_across_restarts(spark):
    base, src = fresh()
    table, ck = base + "/table", base + "/ck"
    drop_file(src, "p1.parquet", FILE_1, REGISTRATION_SCHEMA)
    stream_registrations.county_vehicle_counts(spark, src, table, ck, max_files_per_trigger=1)
    drop_file(src, "p2.parquet", FILE_2, REGISTRATION_SCHEMA)
    drop_file(src, "p3.parquet", FILE_3, REGISTRATION_SCHEMA)
    stream_registrations.county_vehicle_counts(spark, src, table, ck, max_files_per_trigger=1)
    out = stream_registrations.county_vehicle_counts(spark, src, table, ck, max_files_per_trigger=1)
    got = {r.county: r.n_vehicles for r in out.collect()}
    assert got == {"Cedar": 1, "Birch": 1, None: 1, "Alder": 1}


def change(cid, vid, op, changed, county=None):
    row = dict.fromkeys(f.name for f in UPDATE_SCHEMA.fields)
    row.update(
        change_id=cid, dol_vehicle_id=vid, op=op, changed_at=dt.datetime.fromisoformat(changed),
        received_at=dt.datetime.fromisoformat(changed) + dt.timedelta(days=1), county=county,
    )
    return row


def test_update_stream_never_lets_late_changes_win(spark):
    base_dir, src = fresh()
    base = spark.createDataFrame(
        [(1, "Alder"), (2, "Birch"), (3, "Cedar")], "dol_vehicle_id long, county string"
    )
    for c in [f.name for f in UPDATE_SCHEMA.fields][5:]:
        if c != "county":
            base = base.withColumn(c, F.lit(None).cast(UPDATE_SCHEMA[c].dataType))
    paths = (base_dir + "/table", base_dir + "/log", base_dir + "/ck")
    drop_file(src, "c1.parquet", [change(10, 1, "upsert", "2024-02-01", "Moved"), change(11, 2, " DELETE", "2024-02-01")], UPDATE_SCHEMA)
    stream_updates.apply_update_stream(spark, base, src, *paths, max_files_per_trigger=1)
    drop_file(src, "c2.parquet", [change(9, 1, "UPSERT", "2024-01-01", "Stale"), change(10, 1, "upsert", "2024-02-01", "Moved"),
                                  change(12, 4, "Upsert", "2024-02-02", "New"), change(13, 3, "merge", "2024-03-01", "Bad")], UPDATE_SCHEMA)
    out = stream_updates.apply_update_stream(spark, base, src, *paths, max_files_per_trigger=1)
    got = sorted((r.dol_vehicle_id, r.county, r.last_change_id) for r in out.collect())
    assert got == [(1, "Moved", 10), (3, "Cedar", None), (4, "New", 12)]


def test_extract_stream_restart(spark):
    base, src = fresh()
    good = "V1,King,Seattle,WA,98101,2020,MAKE,M,BEV,Eligible,100,0,,{vid},\"Seattle, WA\",UTIL,53033000100"
    schema = pa.schema([("source_file", pa.string()), ("line_no", pa.int64()), ("line", pa.string())])
    rows1 = [("a.csv", 1, "VIN (1-10),County"), ("a.csv", 2, good.format(vid=1)), ("a.csv", 3, "bad,line")]
    rows2 = [("a.csv", 2, good.format(vid=1)), ("a.csv", 4, good.format(vid=2) + "\r"), ("b.csv", 1, "header")]
    for name, rows in (("l1.parquet", rows1), ("l2.parquet", rows2)):
        pq.write_table(pa.Table.from_pandas(pd.DataFrame(rows, columns=schema.names), schema=schema,
                                            preserve_index=False), os.path.join(src, name))
    args = (spark, src, base + "/t", base + "/q", base + "/ck")
    stream_extract.ingest_extract_stream(*args, max_files_per_trigger=1)
    typed, bad = stream_extract.ingest_extract_stream(*args, max_files_per_trigger=1)
    assert sorted((r.source_file, r.line_no, r.dol_vehicle_id) for r in typed.collect()) == [
        ("a.csv", 2, 1), ("a.csv", 4, 2)
    ]
    assert [(r.line_no, r.reason) for r in bad.collect()] == [(3, "field_count")]


def test_watermarked_counts_drop_rows_later_than_the_limit(spark):
    base, src = fresh()
    table, ck = base + "/table", base + "/ck"
    early = [
        registration(1, "A", "2024-01-10 00:00:00"),
        registration(2, "A", "2024-03-15 00:00:00"),
    ]
    late = [
        registration(3, "A", "2024-03-16 00:00:00", registered="2024-01-11 00:00:00"),  # beyond 30 days
        registration(4, "A", "2024-03-16 00:00:00", registered="2024-03-01 00:00:00"),  # within 30 days
        registration(5, "A", "2024-06-01 00:00:00"),
    ]
    drop_file(src, "p1.parquet", early, REGISTRATION_SCHEMA)
    stream_registrations.watermarked_monthly_counts(spark, src, table, ck, max_files_per_trigger=1)
    drop_file(src, "p2.parquet", late, REGISTRATION_SCHEMA)
    out = stream_registrations.watermarked_monthly_counts(spark, src, table, ck, max_files_per_trigger=1)
    got = {r.month_end.isoformat(): (r.n, r.is_final) for r in out.collect()}
    assert got["2024-01-31"] == (1, True)
    assert got["2024-03-31"] == (2, True)
    assert "2024-06-30" not in got
    again = stream_registrations.watermarked_monthly_counts(spark, src, table, ck, max_files_per_trigger=1)
    assert {r.month_end.isoformat(): (r.n, r.is_final) for r in again.collect()} == got


def test_ingest_with_a_repeat_horizon_keeps_each_row_once(spark):
    base, src = fresh()
    table, ck = base + "/table", base + "/ck"
    drop_file(src, "p1.parquet", FILE_1, REGISTRATION_SCHEMA)
    drop_file(src, "p2.parquet", FILE_2, REGISTRATION_SCHEMA)
    stream_registrations.ingest_registrations(
        spark, src, table, ck, max_files_per_trigger=1, repeat_horizon="400 days"
    )
    drop_file(src, "p3.parquet", FILE_3, REGISTRATION_SCHEMA)
    out = stream_registrations.ingest_registrations(
        spark, src, table, ck, max_files_per_trigger=1, repeat_horizon="400 days"
    )
    keys = [(r.dol_vehicle_id, r.loaded_at) for r in out.collect()]
    assert len(keys) == len(set(keys)) == 6
