"""Forecasts against last year's counts, and survival worked out by hand."""

from __future__ import annotations

import calendar
import math
import os
from datetime import datetime, timedelta

import pytest

from evlens.plans import planning
from evlens.sources.tables import REGISTRATION_COLUMNS, REGISTRATION_SCHEMA, UPDATE_SCHEMA
from tests.conftest import data_root


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "odd"])
def test_forecast_beats_last_years_counts(spark, folder):
    data_dir = os.path.join(data_root(), folder)
    rows = planning.adoption_forecast(spark, data_dir).collect()
    given = {(r.dol_vehicle_id, r.registered_at, r.county) for r in spark.read.parquet(f"{data_dir}/ev_registrations.parquet").collect()}
    months = [(c, t.year, t.month) for _, t, c in given if c is not None]
    assert len(rows) == 24 * len({c for c, _, _ in months})
    assert all(math.isfinite(r.forecast) and r.forecast >= 0 for r in rows)
    for r in rows[:200]:
        assert r.month_end.day == calendar.monthrange(r.month_end.year, r.month_end.month)[1]
        assert r.n_year_ago == months.count((r.county, r.month_end.year - 1, r.month_end.month))
        assert r.n_actual == (months.count((r.county, r.month_end.year, r.month_end.month)) if r.phase == "test" else None)
    test = [r for r in rows if r.phase == "test"]
    assert sum((r.forecast - r.n_actual) ** 2 for r in test) < sum((r.n_year_ago - r.n_actual) ** 2 for r in test)


def test_month_weights():
    steady = dict.fromkeys(range(48), 10)
    assert planning._month_weights(steady, 47) == pytest.approx([1 / 12] * 12)
    doubled = {m: 10 * 2 ** (m // 12) for m in range(48)}
    assert sum(planning._month_weights(doubled, 47)) == pytest.approx(2)
    assert planning._month_weights({}, 0) == [0.0] * 12


def test_survival_by_hand(spark, tmp_path):
    # Made-up vehicles: two stay for three years, one leaves after 100 days, one after 400.
    def registration(vehicle, day):
        row = dict.fromkeys(REGISTRATION_COLUMNS) | {"dol_vehicle_id": vehicle, "ev_type": "t"}
        return row | {"registered_at": day, "loaded_at": day}

    start = datetime(2020, 1, 1)
    rows = [registration(v, start) for v in (1, 2, 3, 4)] + [registration(1, start + timedelta(days=1100))]
    spark.createDataFrame(rows, REGISTRATION_SCHEMA).write.parquet(str(tmp_path / "ev_registrations.parquet"))
    empty = dict.fromkeys(UPDATE_SCHEMA.names)
    gone = [empty | {"change_id": v, "dol_vehicle_id": v, "op": " delete", "changed_at": start + timedelta(days=d)} for v, d in ((3, 100), (4, 400), (9, 5))]
    spark.createDataFrame(gone, UPDATE_SCHEMA).write.parquet(str(tmp_path / "registration_updates.parquet"))
    got = sorted(tuple(r) for r in planning.vehicle_survival(spark, str(tmp_path)).collect())
    assert [r[:3] for r in got] == [("t", 1, 3), ("t", 2, 2), ("t", 3, 2)]
    assert [r[3] for r in got] == pytest.approx([0.75, 0.5, 0.5])
