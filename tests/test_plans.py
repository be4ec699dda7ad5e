"""Physical plans keep the properties the design relies on at scale."""

from __future__ import annotations

import contextlib
import io
import re
import tempfile

from evlens.operators.versions import with_neighbor
from evlens.plans import change_feed, current, populations as pop


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def test_grouped_counts_combine_before_the_shuffle(spark, sf001):
    text = plan_text(current.county_adoption_summary(spark, sf001))
    assert "partial_count" in text and "partial_max" in text


def test_merge_join_needs_no_extra_shuffle(spark, sf001):
    text = plan_text(change_feed.merged_registrations(spark, sf001))
    assert "SortMergeJoin FullOuter" in text
    exchanges = re.findall(r"\(\d+\) Exchange\n", text)
    assert len(exchanges) == 2  # one per side, from the per-vehicle aggregations


def test_neighbors_use_no_window_over_the_key(spark, sf001):
    rows = pop.raw(spark, sf001).select("dol_vehicle_id", "loaded_at", "county")
    linked = with_neighbor(
        rows, "dol_vehicle_id", ["loaded_at", "county"], ["county"], "prev",
        tempfile.mkdtemp(prefix="evlens-plan-"), distinct=True,
    )
    text = plan_text(linked)
    window_specs = re.findall(r"windowspecdefinition\(([^)]*)", text)
    assert all("dol_vehicle_id" not in spec for spec in window_specs)
    assert "BroadcastHashJoin" in text or "BroadcastExchange" in text


def test_feature_queries_shuffle_only_the_columns_they_return(spark, sf0001):
    from evlens.plans.features import log_range_feature

    plan = log_range_feature(spark, sf0001)._jdf.queryExecution().optimizedPlan().toString()
    assert "Aggregate [dol_vehicle_id" in plan and "vehicle_location" not in plan.split("Relation")[0]
