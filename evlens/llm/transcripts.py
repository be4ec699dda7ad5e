"""Roles and turns of plain-text chat transcripts.

A hidden Markov model reads a transcript line by line. Its states are the first
and the further lines of each role's turns; what it sees of a line is the speaker
marker at its start, whether it is empty, whether it asks, and its length. The
most likely path gives the turns, so a marker-like word inside a turn does not split
it and an unnamed speaker gets a role from the order of turns.
"""

from __future__ import annotations

import re
from collections import Counter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

ROLES = ("system", "user", "assistant", "tool")
MARKER = re.compile(r"^[#*\[<|]*([A-Za-z]{1,15}(?: [0-9]{1,3})?)(?:[*]*:[*]*|\]:?|\|?>)(?: |$)")
HEADING = re.compile(r"^#+ ([A-Za-z]{1,15})$")
TURNS = T.ArrayType(T.StructType([T.StructField("role", T.StringType()), T.StructField("text", T.StringType())]))


class RoleModel(NamedTuple):
    roles: list[str]
    start: np.ndarray
    steps: np.ndarray
    seen: list[tuple[dict, np.ndarray]]  # per feature: log-probability by value, and of unknown values


def _marker(line: str) -> re.Match | None:
    return HEADING.match(line) or MARKER.match(line)


def _features(line: str) -> tuple:
    found = _marker(line)
    return (found[1].lower() if found else "", not line.strip(), line.rstrip().endswith("?"), min(len(line).bit_length(), 10))


def fit_roles(sample: DataFrame) -> RoleModel:
    """Count steps and features in a bounded sample of transcripts.

    `sample` holds (transcript, roles), where roles has a struct for every line: the
    role of its turn, and whether it is the turn's first line. The model knows the
    roles of the sample, whatever their names, besides the usual four.
    """
    rows = sample.select("transcript", "roles").collect()
    roles = [*ROLES, *sorted({role for row in rows for role, _ in row.roles or []} - set(ROLES))]
    states = {(role, first): 2 * i + (not first) for i, role in enumerate(roles) for first in (True, False)}
    n = len(states)
    start, steps = np.full(n, 0.01), np.full((n, n), 0.01)
    counts = [Counter() for _ in range(4)]
    for text, told in rows:
        before = None
        for line, (role, first) in zip((text or "").split("\n"), told or []):
            state = states[role, first]
            if before is None:
                start[state] += 1
            else:
                steps[before, state] += 1
            before = state
            for counter, value in zip(counts, _features(line)):
                counter[value, state] += 1
    seen = []
    for counter in counts:
        total = np.full(n, 0.5)
        for (_, state), c in counter.items():
            total[state] += c
        values = {v for v, _ in counter}
        table = {v: np.log([(counter[v, s] + 0.02) / total[s] for s in range(n)]) for v in values}
        seen.append((table, np.log(0.02 / total)))
    return RoleModel(roles, np.log(start / start.sum()), np.log(steps / steps.sum(1, keepdims=True)), seen)


def _path(lines: list[str], model: RoleModel) -> list[int]:
    """Most likely state of every line."""
    back, score = [], None
    for line in lines:
        here = sum(table.get(value, unknown) for (table, unknown), value in zip(model.seen, _features(line)))
        if score is None:
            score = model.start + here
            continue
        ways = score[:, None] + model.steps
        back.append(ways.argmax(0))
        score = ways.max(0) + here
    path = [int(score.argmax())]
    for best in reversed(back):
        path.append(int(best[path[-1]]))
    return path[::-1]


def turns(transcript: Column, model: RoleModel) -> Column:
    """The transcript's turns as array<struct<role, text>>, without speaker markers.

    A null transcript gives null, one without any character no turns.
    """

    @F.arrow_udf(TURNS)
    def parse(texts: pa.Array) -> pa.Array:
        out = []
        for text in texts.to_pylist():
            if not text:
                out.append(None if text is None else [])
                continue
            found, lines = [], text.split("\n")
            for line, state in zip(lines, _path(lines, model)):
                role, further = model.roles[state // 2], state % 2
                if further and found:
                    found[-1][1].append(line)
                    continue
                marker = _marker(line)
                rest = line[marker.end() :] if marker else line
                found.append((role, [] if marker and HEADING.match(line) else [rest]))
            out.append([{"role": role, "text": "\n".join(part)} for role, part in found])
        kind = pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())]))
        return pa.array(out, kind)

    return parse(transcript)


def render(turns: Column) -> Column:
    """Turns in one canonical form, with role and end marked."""
    return F.array_join(F.transform(turns, lambda t: F.concat(F.lit("<|"), t["role"], F.lit("|>\n"), t["text"], F.lit("<|end|>"))), "\n")
