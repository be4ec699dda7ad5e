"""Column functions against plain Python on made-up values."""

from __future__ import annotations

import hashlib

from pyspark.sql import functions as F
from evlens.functions.text import point_latitude, point_longitude, split_list, zip5


def test_zip5_and_points(spark):
    rows = [("98101",), ("98101-1234",), (" 98101 ",), ("9810",), ("98101-12",), (None,)]
    got = [r.z for r in spark.createDataFrame(rows, "p string").select(zip5("p").alias("z")).collect()]
    assert got == ["98101", "98101", "98101", None, None, None]
    locs = [("POINT (-122.5 47.25)",), ("  POINT (-122 47)  ",), ("point (-1 2)",), ("POINT (-1  2)",), ("Seattle, WA",), (None,)]
    pts = spark.createDataFrame(locs, "l string").select(point_longitude("l").alias("x"), point_latitude("l").alias("y"))
    assert [tuple(r) for r in pts.collect()] == [(-122.5, 47.25), (-122.0, 47.0), (None, None), (None, None), (None, None), (None, None)]


def test_split_list_trims_and_deduplicates(spark):
    rows = [("A||B",), (" A || A ||",), ("",), (None,)]
    got = [r.u for r in spark.createDataFrame(rows, "s string").select(split_list("s", "||").alias("u")).collect()]
    assert got == [["A", "B"], ["A"], [], None]
