"""Physical plans: the feature query stays in the JVM, windows are partitioned, scans are pruned."""

from __future__ import annotations

import re

from millrace.plans import sensors


def _plan(spark, df) -> str:
    previous = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        return df._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", previous)


def _assert_common_properties(plan: str) -> None:
    assert "EvalPython" not in plan and "ArrowEval" not in plan
    windows = [line for line in plan.splitlines() if re.search(r"\bWindow \[", line)]
    assert windows and all(re.search(r"\], \[[^\]]+\]", w) for w in windows), "every window is partitioned"
    assert "PushedFilters: [In(activity" in plan
    assert "batch_ms" not in re.search(r"ReadSchema: (struct<[^>]*>)", plan).group(1)


def test_feature_plan(spark, sf001):
    """Rows are shuffled by (series, hour) and by window key once each; series are never gathered whole."""
    plan = _plan(spark, sensors.activity_features(spark, sf001))
    _assert_common_properties(plan)
    exchanges = re.findall(r"Exchange hashpartitioning\(([^)]*)\)", plan)
    assert sum("window_idx" in e for e in exchanges) == 1
    assert any("_bucket" in e for e in exchanges)
