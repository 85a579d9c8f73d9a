"""Live churn scores and cart timers: fixed examples, brute force, negative quantities."""

from __future__ import annotations

import os
import random
from datetime import timedelta

import pandas as pd
from pyspark.sql import functions as F

import cart_machine
from helpers import ts
from retentia.operators import alerts, ingest, live
from retentia.session import prepare

PARSED = ("topic string, partition int, offset long, ingest_ts timestamp, user_id string, event_name string, "
          "ts timestamp, properties string, source string")
BASE = ts("2024-01-01T00:00:00")


def _events(spark, rows):
    """rows: (user, second, name, qty, topic[, event time]) with arrival = BASE + second."""
    out = []
    for i, r in enumerate(rows):
        user, sec, name, qty = r[:4]
        topic = r[4] if len(r) > 4 else "cart_events"
        when = BASE + timedelta(seconds=sec)
        event_time = r[5] if len(r) > 5 else when
        props = f'{{"qty": {qty}, "cart_value": 10}}' if qty is not None else "{}"
        out.append((topic, 0, i, when, user, name, event_time, props, None))
    return spark.createDataFrame(out, PARSED)


def test_live_churn_example(spark):
    # Made up for the test: one user's events arrive in this order; the third is late.
    days = ["2024-01-01", "2024-01-03", "2024-01-02", "2024-01-03"]
    rows = [("u", i * 60, "page_view", None, "user_events", ts(f"{d}T00:00:00")) for i, d in enumerate(days)]
    got = live.churn_scores(_events(spark, rows)).orderBy("offset").collect()
    assert [r.event_count for r in got] == [1, 2, 3, 4]
    assert [r.gap_hours for r in got] == [0.0, 48.0, -24.0, 24.0]
    assert [round(r.churn_score, 4) for r in got] == [0.2760, 0.7458, 0.0937, 0.4429]


def test_low_score_first_on_fourteenth_event(spark):
    rows = [("u", i, "page_view", None, "user_events", BASE) for i in range(16)]
    scored = live.churn_scores(_events(spark, rows))
    low = scored.filter(F.col("churn_score") < 0.08).agg(F.min("event_count")).first()[0]
    assert low == 14


def _copies_whole_sides(df) -> bool:
    return "BroadcastHashJoin" in df._jdf.queryExecution().executedPlan().toString()


def test_latest_state_copies_no_records_into_every_task(spark):
    rows = [("u", i * 3000, "page_view", None, "user_events") for i in range(5)]
    latest = live.latest_user_state(live.churn_scores(_events(spark, rows)))
    assert not _copies_whole_sides(latest)
    assert latest.first().event_count == 5


def test_low_scores_and_carts_copy_no_records_into_every_task(spark):
    rows = [("u", i, "page_view", None, "user_events", BASE) for i in range(16)] + [("c", 0, "add_to_cart", 1)]
    events = _events(spark, rows)
    low = alerts.low_score_alerts(live.churn_scores(events))
    carts = live.cart_timeline(events, 6, live.EVERY)
    assert not _copies_whole_sides(low) and not _copies_whole_sides(carts)
    assert low.count() == 3 and live.cart_timer_alerts(carts).count() == 1


def _alerts(spark, rows, mode):
    tl = live.cart_timeline(_events(spark, rows), 6, mode)
    out = {}
    for r in live.cart_timer_alerts(tl).collect():
        out.setdefault(r.user_id, []).append(((r.fired_at - BASE.replace(tzinfo=None)).seconds, r.items, r.cart_value))
    return {k: sorted(v) for k, v in out.items()}


# Made up for the test: four users' cart events by second, one scenario each.
SCENARIOS = [
    ("a", 0, "add_to_cart", 1), ("a", 4, "add_to_cart", 1),
    ("b", 0, "add_to_cart", 1), ("b", 4, "add_to_cart", 1), ("b", 8, "add_to_cart", 1),
    ("c", 0, "add_to_cart", 1), ("c", 3, "purchase", None, "user_events"),
    ("d", 0, "add_to_cart", 1), ("d", 3, "purchase", None, "user_events"), ("d", 5, "add_to_cart", 1),
]


def test_timer_every(spark):
    prepare(spark)
    assert _alerts(spark, SCENARIOS, cart_machine.EVERY) == {
        "a": [(6, 2, 20.0)], "b": [(6, 2, 20.0), (10, 1, 10.0)], "d": [(6, 1, 10.0)],
    }


def test_timer_latest(spark):
    prepare(spark)
    assert _alerts(spark, SCENARIOS, cart_machine.LATEST) == {
        "a": [(10, 2, 20.0)], "b": [(14, 3, 30.0)], "d": [(11, 1, 10.0)],
    }


def test_event_before_timer_at_same_instant(spark):
    prepare(spark)
    # The second cart event lands in the cart before the first timer fires;
    # the firing clears the cart, so the second timer finds it empty.
    rows = [("e", 0, "add_to_cart", 1), ("e", 6, "add_to_cart", 1)]
    assert _alerts(spark, rows, cart_machine.EVERY) == {"e": [(6, 2, 20.0)]}


def _machine(rows, window_s, mode):
    by_user = {}
    for i, r in enumerate(rows):
        user, sec, name, qty = r[:4]
        kind = "C" if name in ("add_to_cart", "cart_update", "checkout_started") else ("P" if name == "purchase" else "O")
        by_user.setdefault(user, []).append(cart_machine.Event(int(sec * 1e6), kind, int(qty or 0) if kind == "C" else 0, 10.0 if kind == "C" else 0.0, i))
    out = set()
    for u, evs in by_user.items():
        evs.sort(key=lambda e: (e.time, e.ref))
        for o in cart_machine.run(evs, int(window_s * 1e6), mode):
            if o[0] == "alert":
                out.add((u, o[1] // 1_000_000, o[2], round(o[3], 6)))
    return out


def test_timeline_equals_machine_with_zero_and_negative_quantities(spark):
    prepare(spark)
    rng = random.Random(11)
    rows = []
    for i in range(600):
        user = rng.choice(["hot", "hot", "x", "y", "z"])
        name = rng.choice(["add_to_cart", "add_to_cart", "cart_update", "purchase", "page_view"])
        qty = rng.choice([1, 1, 2, 0, -1]) if user == "z" else rng.choice([1, 2, 0])
        rows.append((user, rng.randrange(0, 400), name, qty))
    for mode in (cart_machine.EVERY, cart_machine.LATEST):
        tl = live.cart_timeline(_events(spark, rows), 6, mode)
        got = {(r.user_id, int((r.fired_at - BASE.replace(tzinfo=None)).total_seconds()), r.items, round(r.cart_value, 6))
               for r in live.cart_timer_alerts(tl).collect()}
        assert got == _machine(rows, 6, mode), mode


def test_timeline_equals_machine_on_tables(spark, data_dir):
    prepare(spark)
    parsed = ingest.parse_topic_messages(spark.read.parquet(os.path.join(data_dir, "odd", "topic_messages.parquet")))
    rec = live.cart_records(parsed).toPandas()
    epoch = pd.Timestamp(0, tz="UTC")
    rec["t"] = ((pd.to_datetime(rec["time"], utc=True) - epoch) // pd.Timedelta(microseconds=1)).astype("int64")
    window = 3600
    expected = set()
    for u, g in rec.groupby("user_id"):
        g = g.sort_values(["t", "topic", "partition", "offset"])
        evs = [cart_machine.Event(int(r.t), r.kind, int(r.qty), float(r.cart_value)) for r in g.itertuples()]
        for o in cart_machine.run(evs, window * 1_000_000, cart_machine.EVERY):
            if o[0] == "alert":
                expected.add((u, o[1], o[2], round(o[3], 6)))
    tl = live.cart_timeline(parsed, window, cart_machine.EVERY).filter("kind = 'T'").toPandas()
    tl["t"] = ((pd.to_datetime(tl["time"], utc=True) - epoch) // pd.Timedelta(microseconds=1)).astype("int64")
    got = {(r.user_id, int(r.t), int(r.items), round(r.cart_value, 6)) for r in tl.itertuples()}
    assert got == expected and len(got) > 0
