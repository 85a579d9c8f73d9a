"""Parsing, quarantine, collector splitting and routing on dirty input."""

from __future__ import annotations

import json
import os

from helpers import naive, ts
from retentia.operators import ingest
from retentia.session import prepare

REC = "topic string, partition int, offset long, ingest_ts timestamp, value string"
T0 = ts("2024-01-10T12:00:00")


def _records(spark, values):
    return spark.createDataFrame([("user_events", 0, i, T0, v) for i, v in enumerate(values)], REC)


def test_dirty_records(spark):
    prepare(spark)
    # Made up for the test: well-formed, truncated and otherwise broken records.
    values = [
        '{"user_id": 1, "event_name": "signup", "timestamp": "2024-01-10T15:30:00+05:30"}',
        '{"user_id": "2", "event": "login", "timestamp": "2024-01-10T10:00:00"}',
        '{"user_id": " 3 ", "timestamp": "junk"}',
        '{"user_id": 4, "event_name": "x", "timestamp": "10:00:00"}',
        '{"user_id": 5, "event_name": "x", "timestamp": "20240110T101500"}',
        '{"user_id": 0, "event_name": "x"}',
        '{"user_id": "", "event_name": "x"}',
        '{"user_id": null}',
        '{"event_name": "x"}',
        '{"user_id": 1.5}',
        '{"user_id": 6, "event_name"',
        "42",
        "[]",
        None,
        '{"a": 1}{"b": 2}',
    ]
    ok, bad = ingest.split_parsed(_records(spark, values))
    got = {r.offset: (r.user_id, r.event_name, r.ts, r.properties) for r in ok.collect()}
    t0 = naive("2024-01-10T12:00:00")
    assert got[0] == ("1", "signup", naive("2024-01-10T10:00:00"), "{}")
    assert got[1] == ("2", "login", naive("2024-01-10T10:00:00"), "{}")
    assert got[2] == ("3", "unknown", t0, "{}")
    assert got[3][2] == t0
    assert got[4][2] == naive("2024-01-10T10:15:00")
    assert got[5][0] == "0"
    reasons = {r.offset: r.reason for r in bad.collect()}
    assert reasons == {6: "no_user", 7: "no_user", 8: "no_user", 9: "no_user", 10: "bad_json",
                       11: "bad_json", 12: "bad_json", 13: "bad_json", 14: "bad_json"}


def test_accepted_plus_quarantined_is_distinct_records(spark, data_dir):
    prepare(spark)
    recs = spark.read.parquet(os.path.join(data_dir, "odd", "topic_messages.parquet"))
    ok, bad = ingest.split_parsed(recs)
    distinct = recs.select("topic", "partition", "offset").distinct()
    both = ok.select("topic", "partition", "offset").unionByName(bad.select("topic", "partition", "offset"))
    assert both.count() == distinct.count()
    assert both.distinct().count() == distinct.count()


def test_collector_bodies_and_routing(spark):
    prepare(spark)
    # Made up for the test: request bodies, some of them deliberately broken.
    bodies = [
        json.dumps({"event_name": "checkout", "user_id": 1}),
        json.dumps([{"event_name": "checkout_started", "user_id": 1}, 7, {"event": "add_to_cart"}]),
        "[]",
        '{"broken": ',
        "3",
        "null",
    ]
    req = spark.createDataFrame([(i, T0, b) for i, b in enumerate(bodies)], "request_id long, received_at timestamp, body string")
    events = {(r.request_id, r.position): (r.event_name, r.topic) for r in ingest.collect_requests(req).collect()}
    assert events == {
        (0, 0): ("checkout", "cart_events"),
        (1, 0): ("checkout_started", "user_events"),
        (1, 2): (None, "user_events"),
    }
    receipts = {r["request_id"]: (r["status"], r["count"], r["skipped"]) for r in ingest.collector_receipts(req).collect()}
    assert receipts == {0: ("ok", 1, 0), 1: ("ok", 2, 1), 2: ("ok", 0, 0), 3: ("error", None, None),
                        4: ("error", None, None), 5: ("error", None, None)}
    keys = {(r.request_id, r.position): r.key for r in ingest.publish_rows(ingest.collect_requests(req)).collect()}
    assert keys == {(0, 0): "1", (1, 0): "1", (1, 2): None}


def test_cart_log_keeps_integer_ids_and_rejects_others(spark):
    from retentia.streaming import topics

    prepare(spark)
    # Made up for the test: cart events with integer, padded and non-numeric user ids.
    values = [
        '{"user_id": 7, "event_name": "add_to_cart"}',
        '{"user_id": "007", "event_name": "checkout"}',
        '{"user_id": "anon-3", "event_name": "view_cart"}',
        '{"user_id": "12.0", "event_name": "view_cart"}',
    ]
    recs = spark.createDataFrame([("cart_events", 0, i, T0, v) for i, v in enumerate(values)], REC)
    parsed = ingest.parse_topic_messages(recs)
    kept = {r.offset: r.user_id for r in topics.cart_log_rows(parsed).collect()}
    rejected = {r.offset: r.reason for r in topics.cart_log_rejects(parsed).collect()}
    assert kept == {0: 7, 1: 7}
    assert rejected == {2: "bad_user_id", 3: "bad_user_id"}


def test_text_behind_a_value_is_not_json(spark):
    prepare(spark)
    # Made up for the test: values that close a surrounding array, an id with a fraction.
    values = ['{"user_id":1}]', '{"user_id":"a"}],[1', '{"user_id":1},2', '{"user_id":1.0}', '{"user_id":1}']
    ok, bad = ingest.split_parsed(_records(spark, values))
    assert [r.offset for r in ok.collect()] == [4]
    assert {r.offset: r.reason for r in bad.collect()} == {0: "bad_json", 1: "bad_json", 2: "bad_json", 3: "no_user"}


def test_times_without_seconds_colon_or_minutes_of_the_offset(spark):
    prepare(spark)
    # Made up for the test.
    values = [f'{{"user_id":1,"timestamp":"{t}"}}' for t in (
        "2024-01-10T10:00", "2024-01-10T10:00:00+0530", "2024-01-10T10:00:00+05", "2024-01-10T10:00:00z")]
    ok, _ = ingest.split_parsed(_records(spark, values))
    got = {r.offset: r.ts.isoformat() for r in ok.selectExpr("offset", "cast(ts as timestamp_ntz) ts").collect()}
    assert got == {0: "2024-01-10T10:00:00", 1: "2024-01-10T04:30:00", 2: "2024-01-10T05:00:00", 3: "2024-01-10T10:00:00"}


def test_purchase_without_properties_is_valid(spark):
    from pyspark.sql import functions as F

    from retentia.functions import jsonvals
    from retentia.operators import contracts

    event = '{"event_name":"purchase","user_id":"1","timestamp":"2024-01-10T10:00:00Z"}'
    row = spark.range(1).select(contracts.broken_rules(jsonvals.parse(F.lit(event)), F.lit("purchase")).alias("b")).first()
    assert not [b for b in row.b if b.startswith("purchase:")]
