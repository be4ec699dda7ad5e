"""Streams read a table stored as one file and as a folder of part files alike; times ignore the session's zone."""

import datetime as dt

from pyspark.sql import functions as F

from evlens.functions.numeric import microseconds_between
from evlens.sources.csv_extract import parse_lines
from evlens.streaming.registrations import streaming_monthly_counts, streaming_registration_ingest


def test_streams_read_part_files(spark, sf0001, tmp_path):
    spark.read.parquet(f"{sf0001}/ev_registrations.parquet").repartition(3).write.parquet(f"{tmp_path}/ev_registrations.parquet")
    for job in (streaming_registration_ingest, streaming_monthly_counts):
        one, parts = job(spark, sf0001), job(spark, str(tmp_path))
        assert one.count() == parts.count() > 0
        assert one.exceptAll(parts).count() == 0


def test_elapsed_time_over_a_clock_change(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        times = (dt.datetime(2024, 3, 10, 2, 30), dt.datetime(2024, 3, 10, 4, 30, 0, 5))
        df = spark.createDataFrame([times, times[::-1]], "a timestamp_ntz, b timestamp_ntz")
        gaps = [r[0] for r in df.select(microseconds_between(F.col("a"), F.col("b"))).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert gaps == [7_200_000_005, -7_200_000_005]


def test_long_quoted_line(spark):
    # Made up: one field of doubled quotes, far longer than real lines.
    line = "V," + '"' + '""' * 20_000 + ',"' + ",x" * 15
    lines = spark.createDataFrame([("f.csv", 2, line)], "source_file string, line_no long, line string")
    assert parse_lines(lines).count() == 1
