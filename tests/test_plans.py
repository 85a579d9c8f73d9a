"""Physical plans: no Python rows in batch jobs, no cross products, filters at the scan."""

from __future__ import annotations

import os
import re

import pytest

from retentia.plans import jobs

BATCH = [
    "recent_events", "distinct_users", "first_last_event", "event_features", "search_events",
    "most_viewed_products", "sessionize", "cart_sessions", "cart_training_frame", "running_cart",
    "parse_topic_messages", "collect_requests", "collector_receipts", "profile_features",
    "users_by_last_login", "register_users", "import_users", "live_state_upsert", "live_score_lookup",
    "stored_score_lookup", "risk_dashboard", "score_churn", "score_cart_sessions", "live_churn_features",
    "latest_user_state", "typed_purchases", "purchase_lines", "typed_cart_events", "event_context",
    "validate_events", "validation_summary",
]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", BATCH)
def test_no_python_rows_and_no_cross_products(spark, data_dir, name, scratch):
    kwargs = {"store": scratch} if name in ("import_users", "live_state_upsert") else {}
    p = _plan(getattr(jobs, name)(spark, os.path.join(data_dir, "sf0.001"), **kwargs))
    for op in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "CartesianProduct",
               "BroadcastNestedLoopJoin"):
        assert op not in p, (name, op)


def test_time_bound_reaches_scan(spark, data_dir):
    p = _plan(jobs.recent_events(spark, os.path.join(data_dir, "sf0.001")))
    scan = [line for line in p.split("\n") if "FileScan parquet" in line][0]
    assert "GreaterThanOrEqual(timestamp" in scan
    assert "ReadSchema: struct<id:bigint,user_id:string,event_name:string,properties:string,timestamp:timestamp>" in scan


def test_projection_is_pruned_at_scan(spark, data_dir):
    p = _plan(jobs.distinct_users(spark, os.path.join(data_dir, "sf0.001")))
    scan = [line for line in p.split("\n") if "FileScan parquet" in line][0]
    assert "ReadSchema: struct<user_id:string>" in scan


def test_bucketed_scan_shuffles_rows_once(spark, data_dir):
    p = _plan(jobs.sessionize(spark, os.path.join(data_dir, "sf0.001")))
    # One exchange of the rows on (user, bucket); the other exchanges carry the
    # per-bucket summary, which is pre-aggregated before it moves.
    exchanges = re.findall(r"(?<!Broadcast)Exchange (hashpartitioning|rangepartitioning|RoundRobinPartitioning)\(([^)]*)", p)
    assert len(exchanges) <= 3
    assert "SinglePartition" not in p
    assert all("user_id" in keys for _, keys in exchanges)
    assert sum("partial_sum" in line for line in p.split("\n")) >= 1


def test_alert_outcomes_parse_the_topics_once(spark, data_dir):
    found = jobs.cart_alert_outcomes(spark, os.path.join(data_dir, "sf0.001"))
    assert found.count() > 0
    assert "FileScan" not in _plan(found)
