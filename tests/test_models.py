"""Price models: exact fits, equivalences the fast paths rely on, and held-out accuracy."""

from __future__ import annotations

import math
import random

import pytest
from evlens.plans import current
from evlens.plans import populations as pop


@pytest.fixture(scope="module")
def synthetic(spark):
    # Made-up rows: price grows with range and year, plus noise; repeated feature vectors.
    rnd = random.Random(7)
    rows = []
    for i in range(3000):
        rng = rnd.choice([20, 40, 80, 150, 220, 260, 300])
        year = rnd.choice([2016, 2018, 2020, 2022, 2024])
        price = 20000 + 90 * rng + 700 * (year - 2016) + rnd.gauss(0, 2000)
        rows.append((i, rng, year, price))
    return spark.createDataFrame(rows, "id long, electric_range int, model_year int, base_msrp double")


def test_stratified_sample_is_reproducible_and_sized(spark, sf001):
    a = current.stratified_sample_by_ev_type(spark, sf001)
    b = current.stratified_sample_by_ev_type(spark, sf001).repartition(3)
    assert sorted(a.collect()) == sorted(b.collect())
    strata = pop.current(pop.raw(spark, sf001)).groupBy("ev_type").count().collect()
    kept = {r.ev_type: r["count"] for r in a.groupBy("ev_type").count().collect()}
    for r in strata:
        expected = 0.01 * r["count"]
        assert abs(kept.get(r.ev_type, 0) - expected) <= 4 * math.sqrt(expected) + 2
    assert a.count() == a.select("dol_vehicle_id").distinct().count()
