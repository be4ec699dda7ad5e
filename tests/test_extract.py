"""Extract-line loading checked against Python's csv module, line by line."""

from __future__ import annotations

import csv
import os

import pyarrow.parquet as pq
import pytest

from evlens.plans.extract import load_extract
from evlens.sources.csv_extract import EXTRACT_COLUMNS, distinct_lines, parse_lines

INT_LIMITS = {"int": 2**31, "bigint": 2**63}


def expected_outcome(line_no: int, line: str):
    """Brute-force reading of one stored line: None (skipped), ('bad', reason) or ('ok', values)."""
    text = line[1:] if line.startswith("\ufeff") else line
    if text.endswith("\r"):
        text = text[:-1]
    if line_no == 1 or text == "":
        return None
    if text.count('"') % 2 == 1:
        return ("bad", "unbalanced_quote")
    fields = next(csv.reader([text], strict=True))
    if len(fields) != len(EXTRACT_COLUMNS):
        return ("bad", "field_count")
    values = []
    for (name, dtype), raw in zip(EXTRACT_COLUMNS, fields):
        value = raw if raw != "" else None
        if dtype != "string" and value is not None:
            digits = value[1:] if value.startswith("-") else value
            if not (digits.isascii() and digits.isdigit()):
                return ("bad", "bad_number")
            number = int(value)
            if not -INT_LIMITS[dtype] <= number < INT_LIMITS[dtype]:
                return ("bad", "bad_number")
            value = number
        values.append(value)
    return ("ok", tuple(values))


def test_extract_matches_csv_module(spark, sf001):
    table = pq.read_table(os.path.join(sf001, "registration_csv_lines.parquet")).to_pylist()
    expected_ok, expected_bad = {}, {}
    for row in table:
        outcome = expected_outcome(row["line_no"], row["line"])
        key = (row["source_file"], row["line_no"])
        if outcome is None:
            continue
        if outcome[0] == "ok":
            expected_ok[key] = outcome[1]
        else:
            expected_bad[key] = outcome[1]
    typed, bad = load_extract(spark, sf001)
    got_ok = {(r[0], r[1]): tuple(r[2:]) for r in typed.collect()}
    got_bad = {(r.source_file, r.line_no): r.reason for r in bad.collect()}
    assert got_bad == expected_bad
    assert got_ok == expected_ok
    assert not set(got_ok) & set(got_bad)


def test_edge_lines(spark):
    # Made-up extract lines covering each rule.
    good = "V1,King,Seattle,WA,98101,2020,MAKE,M,BEV,Eligible,100,0,,1234,\"Seattle, WA, US\",UTIL,53033000100"
    quoted = 'V2,"Co ""X""",City,WA,,,"A,B",M,T,E,,,,5,,,'
    rows = [
        ("f.csv", 1, "\ufeffVIN (1-10),County"),
        ("f.csv", 2, "\ufeff" + good + "\r"),
        ("f.csv", 3, ""),
        ("f.csv", 4, "\r"),
        ("f.csv", 5, quoted),
        ("f.csv", 6, good.replace("2020", "20l9")),
        ("f.csv", 7, good + ",extra"),
        ("f.csv", 8, good.replace('"Seattle', 'Seattle')),
        ("f.csv", 9, good.replace("1234", "99999999999999999999")),
        ("f.csv", 5, quoted),
    ]
    lines = spark.createDataFrame(rows, "source_file string, line_no bigint, line string")
    parsed = {(r.source_file, r.line_no): r for r in parse_lines(distinct_lines(lines)).collect()}
    assert set(parsed) == {("f.csv", n) for n in (2, 5, 6, 7, 8, 9)}
    assert parsed[("f.csv", 2)].reason is None
    assert parsed[("f.csv", 2)].vehicle_location == "Seattle, WA, US"
    assert parsed[("f.csv", 2)].base_msrp == 0 and parsed[("f.csv", 2)].legislative_district is None
    assert parsed[("f.csv", 5)].reason is None
    assert parsed[("f.csv", 5)].county == 'Co "X"' and parsed[("f.csv", 5)].make == "A,B"
    assert parsed[("f.csv", 5)].model_year is None and parsed[("f.csv", 5)].dol_vehicle_id == 5
    assert parsed[("f.csv", 6)].reason == "bad_number"
    assert parsed[("f.csv", 7)].reason == "field_count"
    assert parsed[("f.csv", 8)].reason == "unbalanced_quote"
    assert parsed[("f.csv", 9)].reason == "bad_number"


@pytest.mark.parametrize("line", ["a,b", '"a,b', 'x,"y""z",w'])
def test_expected_outcome_reader_agrees_on_simple_lines(line):
    assert expected_outcome(2, line) is not None


def test_rerun_replaces_the_written_tables(spark, sf0001):
    from evlens.plans.change_feed import merge_registration_updates
    from evlens.plans.cleaning import clean_registrations

    typed1, bad1 = load_extract(spark, sf0001)
    n_typed, n_bad = typed1.count(), bad1.count()
    typed2, bad2 = load_extract(spark, sf0001)
    assert (typed2.count(), bad2.count()) == (n_typed, n_bad)
    for query in (clean_registrations, merge_registration_updates):
        first = query(spark, sf0001)
        n = first.count()
        assert query(spark, sf0001).count() == n
        assert first.count() == n
    assert (typed1.count(), bad1.count()) == (n_typed, n_bad)


def test_unfinished_write_leaves_the_old_version_current(spark, tmp_path):
    from evlens.sources.sinks import publish_table, read_published

    path = str(tmp_path / "t")
    publish_table(spark.range(3), path)
    with pytest.raises(Exception):
        publish_table(spark.range(5).selectExpr("assert_true(id < 4) AS a", "id"), path)
    assert read_published(spark, path).count() == 3
    publish_table(spark.range(4), path)
    assert read_published(spark, path).count() == 4


def test_file_summary_matches_csv_module(spark, sf001):
    from evlens.plans.extract import extract_file_summary

    table = pq.read_table(os.path.join(sf001, "registration_csv_lines.parquet")).to_pylist()
    seen, expected = set(), {}
    for row in table:
        key = (row["source_file"], row["line_no"])
        if key in seen:
            continue
        seen.add(key)
        outcome = expected_outcome(row["line_no"], row["line"])
        if outcome is None:
            continue
        counts = expected.setdefault(row["source_file"], [0, 0, 0, 0, 0])
        counts[0] += 1
        if outcome[0] == "ok":
            counts[1] += 1
        else:
            counts[2 + ["unbalanced_quote", "field_count", "bad_number"].index(outcome[1])] += 1
    got = {r.source_file: list(r[1:]) for r in extract_file_summary(spark, sf001).collect()}
    assert got == expected
