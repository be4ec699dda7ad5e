"""Turns of made-up transcripts in several marker styles."""

import random

from pyspark.sql import functions as F

from evlens.llm.transcripts import fit_roles, render, turns

STYLES = [("User: ", "Assistant: "), ("[Q] ", "[A] "), ("### Instruction\n", "### Response\n"), ("**Human**: ", "**AI**: ")]


SAMPLE = "transcript string, roles array<struct<role:string,first:boolean>>"


def made_up(rng):
    told, lines, roles = [], [], []
    style = rng.choice(STYLES)
    for i in range(rng.randint(1, 9)):
        role = ("user", "assistant")[i % 2]
        said = "\n".join(
            rng.choice(["what is this?", "a longer line about nothing much", "Note: mind the gap", "ok", ""]) for _ in range(rng.randint(1, 4))
        )
        told.append((role, said))
        new = (style[i % 2] + said).split("\n")
        lines += new
        roles += [(role, i == 0) for i in range(len(new))]
    return "\n".join(lines), roles, told


def test_roles_are_recovered(spark):
    rng = random.Random(12)
    rows = [made_up(rng) for _ in range(600)]
    schema = f"{SAMPLE}, told array<struct<role:string,text:string>>"
    df = spark.createDataFrame(rows, schema)
    model = fit_roles(df.limit(300))
    got = df.select("told", turns(F.col("transcript"), model).alias("found")).collect()
    assert sum(r.told == r.found for r in got) >= 0.98 * len(got)


def test_odd_rows(spark):
    df = spark.createDataFrame([("User: a\nBot: b", [("user", True), ("assistant", True)]), (None, None), ("", []), ("x\n" * 20_000, None)], SAMPLE)
    for sample in (df, df.limit(0)):
        model = fit_roles(sample)
        rows = df.select(turns(F.col("transcript"), model).alias("t")).select("t", render(F.col("t")).alias("r")).collect()
        assert rows[1].t is None and rows[2].t == [] and rows[2].r == "" and rows[3].t


def test_any_role(spark):
    # Made-up chat turns.
    text = "Developer: be brief\nUser: hello?\nNARRATOR: it rains\nand rains"
    roles = [("Developer", True), ("user", True), ("NARRATOR", True), ("NARRATOR", False)]
    df = spark.createDataFrame([(text, roles)] * 20, SAMPLE)
    found = df.select(turns(F.col("transcript"), fit_roles(df)).alias("t")).first().t
    assert [tuple(t) for t in found] == [("Developer", "be brief"), ("user", "hello?"), ("NARRATOR", "it rains\nand rains")]
