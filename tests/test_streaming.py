"""Streams equal their batch forms, whatever the micro-batches, and survive restarts."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from retentia.operators import ingest, live, live_state, models
from retentia.session import prepare
from retentia.streaming import live as stream_live
from retentia.streaming import topics


def _split_source(spark, data_dir, scratch, parts=4):
    """The odd topic records cut into files by arrival time, read one file per micro-batch."""
    src = os.path.join(data_dir, "odd", "topic_messages.parquet")
    recs = spark.read.parquet(src)
    t = F.unix_micros("ingest_ts")
    bounds = recs.select(t.alias("t")).approxQuantile("t", [i / parts for i in range(1, parts)], 0.0)
    folder = os.path.join(scratch, "topics")
    cut = F.lit(0)
    for b in bounds:
        cut = cut + (t > F.lit(int(b))).cast("int")
    # Each part goes to its own file, in arrival order within the file.
    for i in range(parts):
        recs.filter(cut == i).coalesce(1).write.mode("append").parquet(folder)
    return src, folder


def test_log_stream_equals_batch_and_restart_adds_nothing(spark, data_dir, scratch):
    prepare(spark)
    src, folder = _split_source(spark, data_dir, scratch)
    out, ck = os.path.join(scratch, "log"), os.path.join(scratch, "ck")
    for _ in range(2):
        q = topics.start_log(topics.user_log_rows(topics.parsed_stream(spark, folder, 1)), out, ck)
        q.awaitTermination()
    got = spark.read.parquet(out)
    batch = topics.user_log_rows(ingest.parse_topic_messages(spark.read.parquet(src)))
    assert got.count() == batch.count()
    assert got.select("partition", "offset").subtract(batch.select("partition", "offset")).count() == 0


def _by_partition(records, folder):
    """Each topic partition's records in a file of their own, so that they are read one after another."""
    for part in range(3):
        records.where(f"partition = {part}").coalesce(1).write.mode("append").parquet(folder)


def _in_two_runs(records, folder, run):
    """Half of the records, then all of them, so that late and repeated ones follow a finished run."""
    half = F.pmod(F.xxhash64("topic", "partition", "offset"), F.lit(2))
    for k in range(2):
        records.where(half <= k).coalesce(1).write.mode("append").parquet(folder)
        run()


def _same(got, expected):
    assert got.count() == expected.count() > 0
    assert got.exceptAll(expected).isEmpty()


@pytest.mark.parametrize("reading", ["partitions in turn", "two runs"])
def test_live_churn_equals_batch(spark, data_dir, scratch, reading):
    """Late records, also those after a finished run, are counted where they belong."""
    prepare(spark)
    records = spark.read.parquet(f"{data_dir}/odd/topic_messages.parquet")
    folder, out, outbox = (os.path.join(scratch, name) for name in ("topics", "churn", "outbox"))
    writer = stream_live.ChurnBatchWriter(out, outbox, models.LIVE_CHURN_MODEL, 0.08)

    def run():
        stream_live.start_live_job(spark, folder, out, writer, max_files_per_trigger=1).awaitTermination()

    if reading == "two runs":
        _in_two_runs(records, folder, run)
    else:
        _by_partition(records, folder)
        run()
    exp = live.churn_scores(ingest.parse_topic_messages(records))
    _same(stream_live.churn_tables(spark, out).results().select(exp.columns), exp)
    state = live_state.live_state_upsert(spark.read.parquet(f"{out}/live_state_writes"))
    latest = live.latest_user_state(exp)
    _same(state.select(latest.columns), latest)
    # An alert keeps the score it was raised with, so only its event is compared.
    low = exp.where("churn_score < 0.08").select("user_id", "ingest_ts")
    assert low.exceptAll(spark.read.parquet(outbox).select("user_id", "alert_at")).isEmpty()


@pytest.mark.parametrize("reading", ["partitions in turn", "two runs"])
def test_live_carts_equal_batch(spark, data_dir, scratch, reading):
    """Carts, alerts and live state after late records and after a closed run."""
    prepare(spark)
    window = 3600
    records = spark.read.parquet(f"{data_dir}/odd/topic_messages.parquet")
    folder, out, outbox = (os.path.join(scratch, name) for name in ("topics", "carts", "outbox"))
    writer = stream_live.CartBatchWriter(out, outbox, models.DEFAULT_CART_MODEL, window)

    def run():
        stream_live.start_live_job(spark, folder, out, writer, max_files_per_trigger=1).awaitTermination()
        writer.close(spark)

    if reading == "two runs":
        _in_two_runs(records, folder, run)
    else:
        _by_partition(records, folder)
        run()
    exp = live.cart_timeline(ingest.parse_topic_messages(records), window).withColumn("cart_value", F.round("cart_value", 6))
    got = stream_live.cart_tables(spark, out).results().withColumn("cart_value", F.round("cart_value", 6))
    _same(got.select(exp.columns), exp)
    state = live_state.live_state_upsert(spark.read.parquet(f"{out}/live_state_writes"))
    last = exp.where("kind in ('C', 'T')").groupBy("user_id").agg(
        F.max_by(F.when(F.col("kind") == "T", 0).otherwise(F.col("items")), F.struct(*live.CART_ORDER)).cast("int").alias("cart_items")
    )
    _same(state.select("user_id", "cart_items"), last)
    stored = spark.read.parquet(outbox)
    fired = exp.where("kind = 'T'").select("user_id", F.col("time").alias("alert_at"))
    assert fired.exceptAll(stored.select("user_id", "alert_at")).isEmpty()
    n = stored.count()
    run()  # nothing new to read: no alert is raised twice
    assert spark.read.parquet(outbox).count() == n


def test_closing_a_cart_job_publishes_only_what_waited(spark, scratch):
    """Every cart event and alert is written once to the live state; a record without an arrival time has no result."""
    prepare(spark)
    # Made-up records. Only the timer of the first cart is due before the newest record, so the second one's waits.
    add = '{"user_id": "%s", "event_name": "add_to_cart", "properties": {"quantity": 1, "price": 2.0}}'
    rows = [("a", "2025-05-01 10:00:00"), ("b", "2025-05-01 12:00:00"), ("c", None)]
    values = ", ".join(
        f"('cart_events', 0, {i}L, timestamp '{at}', '{add % user}')" if at else f"('cart_events', 0, {i}L, cast(null as timestamp), '{add % user}')"
        for i, (user, at) in enumerate(rows)
    )
    folder, out = os.path.join(scratch, "topics"), os.path.join(scratch, "carts")
    records = spark.sql(f"SELECT * FROM VALUES {values} AS t(topic, partition, offset, ingest_ts, value)")
    records.coalesce(1).write.parquet(folder)
    writer = stream_live.CartBatchWriter(out, os.path.join(scratch, "outbox"), models.DEFAULT_CART_MODEL, 3600)
    stream_live.start_live_job(spark, folder, out, writer).awaitTermination()
    writer.close(spark)
    results = stream_live.cart_tables(spark, out).results().where("kind in ('C', 'T')")
    writes = spark.read.parquet(f"{out}/live_state_writes")
    assert {r.user_id for r in writes.collect()} == {"a", "b"}
    _same(writes.select("user_id", "written_at"), results.select("user_id", F.col("time").alias("written_at")))


def test_profile_stream_with_compaction_equals_batch(spark, data_dir, scratch):
    from retentia.sources.tables import read_table
    from retentia.streaming import profiles as stream_profiles

    prepare(spark)
    src, folder = _split_source(spark, data_dir, scratch)
    base = read_table(spark, os.path.join(data_dir, "odd"), "user_profiles")
    root, ck = os.path.join(scratch, "profiles"), os.path.join(scratch, "ck_profiles")
    parsed = topics.parsed_stream(spark, folder, 1).filter(F.col("topic") == "user_events")
    stream_profiles.start_profile_stream(spark, parsed, base, root, ck, compact_every=2).awaitTermination()
    got = stream_profiles.final_profiles(spark, root)
    events = ingest.parse_topic_messages(spark.read.parquet(src)).filter(F.col("topic") == "user_events")
    exp = stream_profiles.profiles_of(
        stream_profiles.apply_changes(base, stream_profiles.profile_changes(events))
    )
    cols = ["id", "total_orders", "last_login", "signup_date", "email"]
    assert got.count() == exp.count()
    assert got.select(*cols).subtract(exp.select(*cols)).count() == 0
    spent = got.alias("g").join(exp.alias("e"), "id").filter(F.abs(F.col("g.total_spent") - F.col("e.total_spent")) > 1e-6)
    assert spent.count() == 0


def test_publish_stream_equals_batch(spark, data_dir, scratch):
    prepare(spark)
    src = os.path.join(data_dir, "odd", "collector_requests.parquet")
    out, ck = os.path.join(scratch, "topics_out"), os.path.join(scratch, "ck_publish")
    topics.start_publish(spark, src, out, ck).awaitTermination()
    got = spark.read.parquet(out).select("request_id", "position", "topic", "key", "value")
    exp = ingest.publish_rows(ingest.collect_requests(spark.read.parquet(src)))
    assert got.count() == exp.count() > 0
    assert got.subtract(exp).count() == 0


def test_cart_log_registers_unseen_users(spark, data_dir, scratch):
    from retentia.operators import profiles as profile_ops
    from retentia.plans import jobs
    from retentia.sources.tables import read_table
    from retentia.streaming import profiles as stream_profiles

    folder = os.path.join(data_dir, "odd")
    log = jobs.log_cart_events(spark, folder, out=scratch)
    assert log.count() > 0
    got = stream_profiles.final_profiles(spark, os.path.join(scratch, "user_profiles"))
    stored = read_table(spark, folder, "user_profiles")
    events = ingest.parse_topic_messages(spark.read.parquet(os.path.join(folder, "topic_messages.parquet")))
    expected_new = profile_ops.register_users(events.filter(F.col("topic") == "cart_events"), stored)
    assert got.count() == stored.count() + expected_new.count()
    # Registration changes no counter of stored profiles.
    assert got.join(stored, "id", "left_semi").subtract(stored).count() == 0
    bad = spark.read.schema(
        "topic string, partition int, offset long, ingest_ts timestamp, user_id string, event_name string, "
        "reason string, event_date date"
    ).parquet(os.path.join(scratch, "cart_quarantine"))
    assert bad.filter("reason <> 'bad_user_id'").count() == 0
    cart = events.filter(F.col("topic") == "cart_events")
    assert log.count() + bad.count() == cart.count()


def test_log_keeps_records_of_a_lagging_partition(spark, data_dir, scratch):
    """Topic partitions that are read one after another all reach the log."""
    records = spark.read.parquet(f"{data_dir}/odd/topic_messages.parquet")
    folder = os.path.join(scratch, "topics")
    for part in range(3):
        records.where(f"partition = {part}").coalesce(1).write.mode("append").parquet(folder)
    out = os.path.join(scratch, "log")
    query = topics.start_log(topics.user_log_rows(topics.parsed_stream(spark, folder, 1)), out, os.path.join(scratch, "ck"))
    query.awaitTermination()
    assert spark.read.parquet(out).count() == topics.user_log_rows(ingest.parse_topic_messages(records)).count()
