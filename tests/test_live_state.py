"""One live state from both topics, and the rollout of a new live model."""

from __future__ import annotations

import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from helpers import ts
from retentia.operators import ingest, live, models
from retentia.plans import jobs
from retentia.sources.tables import read_table



def _expected(spark, folder) -> dict:
    """The state by the batch forms of the live jobs."""
    state = {r.user_id: [r.event_count, r.last_event_time, r.churn_score, None, None, None, None] for r in jobs.latest_user_state(spark, folder).collect()}
    timeline = jobs._timeline(spark, folder, 6, live.EVERY)
    last = {}
    for r in timeline.where("kind = 'C'").collect():
        last[r.user_id] = max(last.get(r.user_id, ()), (r.time, r.topic, r.partition, r.offset, r["items"], r.cart_value, r.ts))
    for user, row in last.items():
        state.setdefault(user, [None] * 7)[3:6] = row[4:]
    for r in live.cart_timer_alerts(timeline).groupBy("user_id").agg(F.max("fired_at").alias("at")).collect():
        state[r.user_id][6] = r["at"]
    return state


def test_live_state_equals_batch_for_any_batches(spark, data_dir, scratch):
    folder = os.path.join(data_dir, "odd")
    want = _expected(spark, folder)
    emails = {str(r.id): r.email for r in read_table(spark, folder, "user_profiles").collect()}
    records = read_table(spark, folder, "topic_messages").checkpoint()
    read_table(spark, folder, "user_profiles").write.parquet(f"{scratch}/user_profiles.parquet")
    half = F.pmod(F.xxhash64("topic", "partition", "offset"), F.lit(2))
    for k in range(2):  # the second run brings late records, and all of the first once more
        records.where(half <= k).coalesce(1).write.mode("append").parquet(f"{scratch}/topic_messages.parquet")
        got = jobs.live_state_from_topics(spark, scratch, f"{scratch}/out", f"{scratch}/store").collect()
    assert {r.user_id: [r.event_count, r.last_event_time, pytest.approx(r.churn_score), r.cart_items, r.cart_value_sum and pytest.approx(r.cart_value_sum),
                        r.cart_last_update, r.cart_abandon_alerted_at] for r in got} == want
    for r in got:
        assert r.email == emails.get(r.user_id)
        assert r.risk_level == ("unknown" if r.churn_score is None else "high" if r.churn_score > 0.7 else "low")


def test_rollout_of_the_model_in_use_changes_no_score(spark, data_dir, scratch):
    # Made up for the test: the eight rows that the current coefficients come from.
    rows = [(2, 48, 1), (5, 12, 0), (8, 3, 0), (1, 72, 1), (15, 2, 0), (7, 10, 0), (3, 30, 1), (20, 1, 0)]
    frame = spark.createDataFrame([(k, a, float(b), c) for k, (a, b, c) in enumerate(rows)], "row_id long, event_count long, avg_time_diff_hours double, label int")
    frame.write.parquet(f"{scratch}/training_rows.parquet")
    read_table(spark, f"{data_dir}/odd", "topic_messages").write.parquet(f"{scratch}/topic_messages.parquet")
    got = jobs.live_model_rollout(spark, scratch, store=f"{scratch}/store").collect()
    assert got and all(abs(r.new_score - r.churn_score) < 0.001 for r in got)
    assert models.load_model(spark, f"{scratch}/store/models/activity") is not None


def test_collector_requests_reach_the_dashboard_once(spark, data_dir, scratch):
    folder = os.path.join(data_dir, "odd")
    first = {r.id: r for r in jobs.collector_to_dashboard(spark, folder, scratch).collect()}
    again = {r.id: r for r in jobs.collector_to_dashboard(spark, folder, scratch).collect()}
    assert again == first

    records = spark.read.parquet(f"{scratch}/topic_messages.parquet")
    collected = jobs.collect_requests(spark, folder)
    assert records.count() == collected.count()
    for topic, n, top in records.groupBy("topic").agg(F.count("*"), F.max("offset")).collect():
        assert n == top + 1 == records.where(F.col("topic") == topic).select("offset").distinct().count()
    failed = jobs.collector_receipts(spark, folder).where("status = 'error'")
    assert collected.join(failed, "request_id").isEmpty()

    stored = {r.id: r for r in read_table(spark, folder, "user_profiles").collect()}
    assert set(stored) < set(first)
    events = ingest.parse_topic_messages(records).collect()
    orders = Counter(int(r.user_id) for r in events if r.user_id.isdigit() and (r.topic, r.event_name) == ("user_events", "purchase"))
    seen = Counter(r.user_id for r in events if r.topic == "user_events")
    for k, r in first.items():
        assert r.total_orders == orders[k] + (stored[k].total_orders if k in stored else 0)
        assert (r.event_count or 0) == seen[str(k)] and (r.risk_level == "unknown") == (r.churn_score is None)
