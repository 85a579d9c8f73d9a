"""Model refreshes, rankings and typed tables on small logs made up for the tests."""

from __future__ import annotations

import math
from datetime import timedelta

import pytest

from helpers import naive
from retentia.operators import models, profiles, user_log
from retentia.plans import jobs

AS_OF = "2025-06-01T00:00:00+00:00"
LOG = "id long, user_id string, event_name string, properties string, timestamp timestamp"
NEW = naive("2025-05-31T00:00:00")


def _log(spark, users: int):
    """Half of the users were last seen months ago."""
    rows = []
    for u in range(users):
        for k in range(1 + u % 5):
            seen = NEW - timedelta(days=(u % 2) * 90 + k)
            rows.append((len(rows), str(u), "Add_to_cart", '{"quantity": 2, "price": 5.0}', seen))
    return spark.createDataFrame(rows, LOG)


def _profiles(spark, users: int):
    ids = spark.range(users).selectExpr("id", "timestamp'2025-01-01' as first_seen")
    return profiles.new_profiles(ids)


def test_boosted_rounds_keep_all_cores_busy(spark):
    cores = spark.sparkContext.defaultParallelism
    rows = spark.range(400).selectExpr("double(id % 7) as x", "int(id % 7 > 3) as y").repartition(cores + 1)
    spark.sparkContext.setJobGroup("boosted rounds", "two rounds")
    try:
        fitted = models.train_boosted_trees(rows, ["x"], "y", rounds=2)
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    seen = spark.sparkContext.statusTracker()
    last = seen.getJobInfo(max(seen.getJobIdsForGroup("boosted rounds")))
    assert seen.getStageInfo(max(last.stageIds)).numTasks == cores
    assert fitted.transform(rows).where("prediction = y").count() == 400


def test_ranking_when_most_users_share_one_day(spark):
    seen = [None if u % 50 == 0 else NEW + timedelta(seconds=u % 7) for u in range(500)]
    table = spark.createDataFrame([(u, f"{u}@example.com", t) for u, t in enumerate(seen)], "id long, email string, last_login timestamp")
    want = sorted(range(500), key=lambda u: (seen[u] is not None, -(u % 7) if seen[u] else 0, u))
    got = {r["rank"]: r.id for r in profiles.users_by_last_login(table).collect()}
    assert got == dict(enumerate(want, 1))


def test_most_viewed_products(spark):
    views = ['{"productId": "a"}', '{"product_id": 7}', '{"productId": "a"}', '{"productId": ""}', '{"productId": 0}', None, '{"productId": "b"}']
    rows = [(k, "u", "product_view" if k % 2 else "Product_view", v, NEW) for k, v in enumerate(views)]
    rows.append((99, "u", "purchase", '{"productId": "b"}', NEW))
    log = spark.createDataFrame(rows, LOG)
    want = [(1, "a", 2, 0), (2, "7", 1, 1), (3, "b", 1, 6)]
    assert sorted(map(tuple, user_log.most_viewed_products(log).collect())) == want
    assert sorted(map(tuple, user_log.most_viewed_products(log, 2).collect())) == want[:2]


def test_typed_tables_hold_the_events_of_their_type(spark, data_dir, scratch):
    folder = f"{data_dir}/odd"
    counts = {r.event_name: r["count"] for r in jobs.parse_topic_messages(spark, folder).groupBy("event_name").count().collect()}
    tables = jobs.typed_event_tables(spark, folder, store=scratch).collect()
    assert sum(t.rows for t in tables) > 0
    for t in tables:
        assert t.rows == counts.get(t.event_type, 0)
        if t.rows:
            assert spark.read.parquet(t.path).count() == t.rows


def test_outbox_rerun_appends_nothing(spark, data_dir, scratch):
    ids = [r.alert_id for r in jobs.alert_outbox(spark, f"{data_dir}/sf0.001", store=scratch).select("alert_id").collect()]
    assert ids and len(set(ids)) == len(ids)
    jobs.alert_outbox(spark, f"{data_dir}/sf0.001", store=scratch)
    assert spark.read.parquet(f"{scratch}/alert_outbox").count() == len(ids)
