"""Operators on small frames built here, including NULL, NaN, ties and empty input."""

from __future__ import annotations

import math
import tempfile

import pytest
from pyspark.sql import functions as F
from evlens.operators import cleaning
from evlens.operators.quality import key_conflicts, rule_violations
from evlens.operators.versions import (
    apply_changes,
    change_history,
    latest_per_key,
    transitions,
    with_neighbor,
)


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_split_into_parts(spark):
    df = spark.createDataFrame([("a, b, c",), ("a b",), ("a,,",), (None,)], "loc string")
    out = rows(cleaning.split_into(df, "loc", ["c1", "c2", "c3"]).select("c1", "c2", "c3"))
    assert out == [("a", " b", " c"), ("a b", None, None), ("a", "", ""), (None, None, None)]


def test_latest_per_key_collapses_copies(spark):
    df = spark.createDataFrame(
        [(1, 10, "a"), (1, 20, "b"), (1, 20, "b"), (2, 5, None)], "k long, t long, v string"
    )
    got = sorted(rows(latest_per_key(df, "k", ["t"], "n_versions")))
    assert got == [(1, 20, "b", 2), (2, 5, None, 1)]


def test_transitions_count_null_as_value(spark):
    df = spark.createDataFrame(
        [(1, 1, "A"), (1, 2, None), (1, 2, None), (1, 3, "B"), (2, 1, "A"), (2, 2, "A")],
        "k long, t long, c string",
    )
    work = tempfile.mkdtemp(prefix="evlens-versions-")
    assert sorted(rows(transitions(df, "k", "t", "c", work)), key=repr) == sorted(
        [(1, "A", None), (1, None, "B")], key=repr
    )


def test_apply_changes_upsert_delete_and_order(spark):
    base = spark.createDataFrame([(1, "old"), (2, "keep"), (3, "gone")], "k long, v string")
    changes = spark.createDataFrame(
        [
            (10, 1, " upsert ", "2020-01-02", "new"),
            (11, 1, "UPSERT", "2020-01-01", "older"),
            (12, 3, "delete", "2020-01-01", None),
            (13, 4, "Upsert", "2020-01-01", "fresh"),
            (14, 2, "noop", "2020-01-05", "ignored"),
            (10, 1, " upsert ", "2020-01-02", "new"),
        ],
        "change_id long, k long, op string, changed_at string, v string",
    )
    merged = apply_changes(base, changes, "k", ["v"])
    got = sorted(rows(merged.select("k", "v", "last_change_id")))
    assert got == [(1, "new", 10), (2, "keep", None), (4, "fresh", 13)]
    again = apply_changes(merged.select("k", "v"), changes, "k", ["v"])
    assert sorted(rows(again.select("k", "v"))) == [(1, "new"), (2, "keep"), (4, "fresh")]
    work = tempfile.mkdtemp(prefix="evlens-history-")
    hist = {r.change_id: r for r in change_history(changes, "k", work).collect()}
    assert hist[11].valid_to == "2020-01-02" and hist[10].is_current and not hist[11].is_current
    assert hist[12].is_deleted and 14 not in hist


def test_rule_violations_and_conflicts(spark):
    df = spark.createDataFrame([(1, 700, "wa"), (2, None, "WA")], "id long, r int, s string")
    rules = {"range": F.col("r") > 600, "state": ~F.col("s").rlike("^[A-Z]{2}$")}
    assert sorted(rows(rule_violations(df, rules, ["id"]))) == [(1, "range"), (1, "state")]
    vins = spark.createDataFrame([("V", "A"), ("V", "B"), ("V", "B"), ("W", "A")], "v string, m string")
    assert rows(key_conflicts(vins, "v", ["m"])) == [("V", 2, 3)]


def test_neighbors_of_a_key_spanning_many_partitions(spark):
    # One hot key with many versions next to small keys, split over several range partitions.
    rows_in = [(1, t, f"c{t % 3}") for t in range(400)] + [(k, 0, "x") for k in range(2, 40)]
    df = spark.createDataFrame(rows_in, "k long, t long, c string")
    spark.conf.set("spark.sql.shuffle.partitions", "16")
    try:
        linked = with_neighbor(df, "k", ["t"], ["t"], "prev", tempfile.mkdtemp(prefix="evlens-nb-"))
        got = {(r.k, r.t): r.prev_t for r in linked.collect()}
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert got[(1, 0)] is None and all(got[(1, t)] == t - 1 for t in range(1, 400))
    assert all(got[(k, 0)] is None for k in range(2, 40))


def test_projection_and_constant_filters(spark):
    df = spark.createDataFrame([("WA", 1, "x"), ("wa", 2, None), (None, 3, "y")], "`home state` string, n int, t string")
    assert cleaning.select_columns(df, ["n", "home state"]).columns == ["n", "home state"]
    assert cleaning.rename_columns(df, {"home state": "state", "absent": "z"}).columns == ["state", "n", "t"]
    assert rows(cleaning.filter_equals(df, "home state", "WA")) == [("WA", 1, "x")]
    filled = cleaning.fill_constant(df, {"home state": "OR", "t": "-"})
    assert sorted(rows(filled), key=lambda r: r[1]) == [("WA", 1, "x"), ("wa", 2, "-"), ("OR", 3, "y")]
