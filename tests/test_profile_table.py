"""The profile table, its ledger of inputs, and the ranges of topic offsets."""

from __future__ import annotations

import random

import pytest

from helpers import duck, norm, ts
from pyspark.sql import functions as F
from retentia.operators import coverage, ingest
from retentia.plans import jobs
from retentia.sources.tables import SCHEMAS, read_table
from retentia.streaming import coverage as stream_coverage
from retentia.streaming import profiles as stream_profiles

COUNTERS = ["total_orders", "total_spent", "cart_events", "items_added", "cart_value_sum", "had_checkout"]


def _by_id(frame) -> dict:
    rows = {r.id: r for r in frame.collect()}
    assert len(rows) == frame.count()
    return rows


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_refresh_merges_every_source_once(spark, data_dir, scratch, scale):
    folder = f"{data_dir}/{scale}"
    first = _by_id(jobs.refresh_profiles(spark, folder, store=scratch))
    con, ok = duck(folder), ingest.parse_topic_messages_sql("ok")
    users, carts = (
        con.execute(stream_profiles.stream_profiles_sql(ok, topic)).df().set_index("id") for topic in ("user_events", "cart_events")
    )
    for frame, names in ((users, COUNTERS[:2]), (carts, COUNTERS[2:])):
        for row in frame.reset_index().itertuples():
            assert [norm(getattr(first[row.id], c)) for c in names] == pytest.approx([norm(getattr(row, c)) for c in names])
    stored = set(con.execute("SELECT id FROM user_profiles").df().id)
    imported = set(first) - set(users.index) - set(carts.index)
    emails = {r.email.lower() for r in first.values()}
    taken = con.execute("SELECT lower(trim(email)) AS e FROM user_imports WHERE regexp_matches(trim(email), '^[^@]+@[^@]+$')").df().e
    assert stored <= set(first) and imported and set(taken) <= emails
    used = {r.id for r in read_table(spark, folder, "user_event_log").selectExpr("try_cast(trim(user_id) AS long) AS id").collect()}
    assert not imported & used
    for r in first.values():
        assert r.churn_score is None or r.id not in used or r.is_active == (r.churn_score < 0.5)

    again = _by_id(jobs.refresh_profiles(spark, folder, store=scratch))
    assert {k: [r[c] for c in COUNTERS] for k, r in again.items()} == {k: [r[c] for c in COUNTERS] for k, r in first.items()}

    gone = sorted(imported)[:2] + sorted(stored)[:2]
    jobs.purge_users(spark, folder, ids=gone, store=scratch)
    jobs.import_users(spark, folder, store=scratch)
    jobs.apply_churn_scores(spark, folder, store=scratch)
    left = _by_id(jobs.refresh_profiles(spark, folder, store=scratch))
    assert set(left) == set(first) - set(gone)


def test_jobs_share_the_store_of_the_session(spark, data_dir, scratch):
    folder = f"{data_dir}/odd"
    spark.conf.set("spark.retentia.store", scratch)
    try:
        gone = read_table(spark, folder, "user_profiles").agg(F.min("id")).first()[0]
        jobs.purge_users(spark, folder, ids=[gone])
        jobs.import_users(spark, folder)
        assert jobs.apply_churn_scores(spark, folder).where(f"id = {gone}").isEmpty()
    finally:
        spark.conf.unset("spark.retentia.store")
    assert jobs.apply_churn_scores(spark, folder).where(f"id = {gone}").count() == 1


def _records(seed: int) -> list[tuple]:
    """Made-up topic records with gaps, repeats and a range across two blocks of offsets."""
    r = random.Random(seed)
    offsets = [r.randrange(60) for _ in range(60)] + [coverage.BLOCK + k for k in range(-3, 3) if k != 1]
    return [(r.choice(["user_events", "cart_events"]), r.randrange(2), k, ts(f"2025-03-01T00:{r.randrange(60):02}:00"), None) for k in offsets]


def _ranges(records: list[tuple]) -> list[tuple]:
    seen = {}
    for topic, partition, offset, at, _ in records:
        seen.setdefault((topic, partition, offset), []).append(at)
    out = []
    for topic, partition, offset in sorted(seen):
        times = seen[topic, partition, offset]
        last = out[-1] if out and out[-1][:2] == [topic, partition] else None
        if last and last[3] == offset - 1:
            last[3], last[5], last[6] = offset, last[5] + len(times) - 1, last[6] + times
        else:
            out.append([topic, partition, offset, offset, last and offset - last[3] - 1, len(times) - 1, times])
    return [(*row[:6], min(row[6]).replace(tzinfo=None), max(row[6]).replace(tzinfo=None)) for row in out]


def test_ranges_do_not_depend_on_batches(spark):
    records = _records(1)
    want = _ranges(records)
    for cuts in (1, 5):
        parts = coverage.no_parts(spark)
        for k in range(cuts):
            parts = parts.union(coverage.range_parts(spark.createDataFrame(records[k::cuts], SCHEMAS["topic_messages"])))
        assert sorted(map(tuple, coverage.offset_ranges(parts).collect())) == want
    some = spark.createDataFrame(records[:40], SCHEMAS["topic_messages"])
    left = coverage.not_covered(spark.createDataFrame(records, SCHEMAS["topic_messages"]), coverage.range_parts(some))
    assert {tuple(r)[:3] for r in left.collect()} == {r[:3] for r in records} - {r[:3] for r in records[:40]}


@pytest.mark.parametrize("start", ["earliest", "latest"])
def test_coverage_stream_goes_on_after_a_restart(spark, scratch, start):
    batches = [_records(k) for k in range(4)]
    for k, records in enumerate(batches):
        part = f"{scratch}/new{k}"
        spark.createDataFrame(records, SCHEMAS["topic_messages"]).coalesce(1).write.parquet(part)
        spark.read.parquet(part).write.mode("append").parquet(f"{scratch}/topic")
        if k:
            stream_coverage.start_coverage(spark, f"{scratch}/topic", f"{scratch}/out", start, max_files_per_trigger=1, combine_every=2).awaitTermination()
    counted = [r for records in batches for r in records]
    if start == "latest":
        top = {}
        for r in batches[0] + batches[1]:
            top[r[:2]] = max(top.get(r[:2], -1), r[2])
        counted = [r for r in counted if r[2] > top.get(r[:2], -1)]
    assert sorted(map(tuple, stream_coverage.current_ranges(spark, f"{scratch}/out").collect())) == _ranges(counted)
