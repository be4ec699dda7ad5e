"""Adoption, charging-site and refresh queries against plain Python on the same tables."""

from __future__ import annotations

import math
import os

import numpy as np
import pytest

from evlens.plans import current, refresh
from evlens.plans.cleaning import parse_location_point
from tests.conftest import data_root


def _km(lon_a, lat_a, lon_b, lat_b):
    a, b, c, d = map(math.radians, (lon_a, lat_a, lon_b, lat_b))
    h = math.sin((d - b) / 2) ** 2 + math.cos(b) * math.cos(d) * math.sin((c - a) / 2) ** 2
    return 2 * 6371 * math.asin(min(1, math.sqrt(h)))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_refresh_lets_changes_win_over_extract_over_registrations(spark, folder):
    from evlens.plans.change_feed import merge_registration_updates
    from evlens.plans.extract import ingest_registration_csv

    data_dir = os.path.join(data_root(), folder)
    got = {r.dol_vehicle_id: r for r in refresh.registration_refresh(spark, data_dir).collect()}
    merged = {r.dol_vehicle_id: r for r in merge_registration_updates(spark, data_dir).collect()}
    changed = {r.dol_vehicle_id for r in refresh.read_updates(spark, data_dir).collect() if r.op.strip().upper() in ("UPSERT", "DELETE")}
    extract = {}
    for r in sorted(ingest_registration_csv(spark, data_dir).collect(), key=lambda r: (r.source_file.encode(), r.line_no)):
        if r.dol_vehicle_id is not None:
            extract[r.dol_vehicle_id] = r
    assert set(got) == set(merged) | (set(extract) - changed)
    for key, row in got.items():
        origin = "change" if key in changed else "extract" if key in extract else "registration"
        source = extract[key] if origin == "extract" else merged[key]
        assert row.origin == origin
        assert [row[a] for a in refresh.VEHICLE_ATTRIBUTES] == [source[a] for a in refresh.VEHICLE_ATTRIBUTES]
