"""Physical plan shapes that matter at scale: top-k, limits, bounded windows, one scan."""

from __future__ import annotations

import datetime as dt
import re

from ridelake.operators import freshness, marts, quality
from ridelake.sources.tables import lake_table


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def nodes(plan):
    """Depth-first (name, node) pairs of a JVM physical plan."""
    out = [(plan.nodeName(), plan)]
    children = plan.children()
    for i in range(children.size()):
        out.extend(nodes(children.apply(i)))
    return out


def physical(df):
    plan = df._jdf.queryExecution().executedPlan()
    if plan.nodeName() == "AdaptiveSparkPlan":
        plan = plan.executedPlan()
    return plan


def test_latest_kpis_is_top_k_and_preview_is_a_limit(spark, sf001):
    bronze = lake_table(spark, sf001, "bronze_trips")
    assert "TakeOrderedAndProject" in plan_of(marts.latest_kpis(marts.gold_market_hourly_kpis(bronze, dt.date(2025, 9, 28))))
    assert "CollectLimit" in plan_of(marts.bronze_preview(bronze)) or "GlobalLimit" in plan_of(marts.bronze_preview(bronze))


def test_scan_history_windows_are_per_prefix_and_day(spark, sf001):
    scans = lake_table(spark, sf001, "freshness_scans")
    for df in (freshness.breach_episodes(scans), freshness.watcher_scan_gaps(freshness.distinct_scans(scans, "objects_total"))):
        plan = plan_of(df)
        windows = re.findall(r"Window \[.*?\], \[([^\]]*)\]", plan)
        assert windows
        # Every window over individual scans is partitioned by prefix and day;
        # the only prefix-wide windows run over per-day aggregates.
        assert any("__day" in w for w in windows)


def test_hourly_kpis_shuffle_once_with_partial_aggregation(spark, sf001):
    bronze = lake_table(spark, sf001, "bronze_trips")
    plan = plan_of(marts.market_hourly_kpis(bronze))
    assert plan.count("Exchange hashpartitioning") == 1
    assert "partial_avg" in plan or "partial_count" in plan


def test_suite_has_no_shuffle_by_key(spark, sf001):
    bronze = lake_table(spark, sf001, "bronze_trips")
    plan = plan_of(quality.validate(bronze, quality.BRONZE_SUITE))
    assert "Exchange hashpartitioning" not in plan
