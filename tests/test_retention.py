"""Retention reports, outcomes and the backtest against plain readings of their rules."""

from __future__ import annotations

import json
import math
import os
import random
from bisect import bisect_right
from collections import defaultdict
from datetime import timedelta

import pytest

from helpers import assert_same, duck, naive, ts
from pyspark.sql import functions as F
from retentia import config as C
from retentia.operators import outcomes, retention
from retentia.operators.ordered import last_where
from retentia.plans import backtest, jobs
from retentia.sources.tables import SCHEMAS, read_table

DAY = timedelta(days=1)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("job, sql", [
    (jobs.churn_report, retention.CHURN_REPORT_SQL), (jobs.cohort_retention, retention.COHORT_RETENTION_SQL),
    (jobs.compact_event_log, retention.COMPACT_EVENTS_SQL),
])
def test_report_equals_sql(spark, data_dir, scale, job, sql):
    folder = os.path.join(data_dir, scale)
    assert_same(job(spark, folder), sql, duck(folder))


def test_churn_report_with_ties_and_without_numbers(spark):
    # Made up for the test: ten users of one month, most with equal scores.
    scores = [0.1, 0.1, 0.1, 0.2, 0.2, 0.7, 0.7, 0.7, math.nan, None]
    rows = [(k, f"u{k}@x.org", ts("2025-03-31T23:00:00"), None, 0, 0.0, True, s, 0, 0, 0.0, False) for k, s in enumerate(scores)]
    got = {r.risk_level: tuple(r)[2:] for r in retention.churn_report(spark.createDataFrame(rows, SCHEMAS["user_profiles"])).collect()}
    assert got == {"low": (8, 0.8, pytest.approx(0.35), 0.1, 0.2, 0.7), "unknown": (2, 0.2, None, None, None, None)}


def _log(spark, seed: int, n: int = 600):
    """A made-up user log: few users, one with most rows, many equal times, odd properties."""
    r, rows = random.Random(seed), []
    for k in range(n):
        name = r.choice(["page_view", "purchase", "purchase ", "login"])
        props = r.choice([None, "{}", "[1]", "x", json.dumps({"utm_campaign": r.choice(["a", "b", "", None, 7]), "utm_source": r.choice(["s", "", 1]),
                                                       "amount": r.choice([5, "2.5", "n/a", None]), "total_amount": 3})])
        at = ts("2025-03-01T00:00:00") + timedelta(hours=r.randrange(24 * 80) // 5 * 5)
        rows.append((k, r.choice(["hot"] * 5 + [" hot", "7", "007", "", " ", "z"]), name, props, at))
    return spark.createDataFrame(rows, SCHEMAS["user_event_log"]), [(k, u.strip(), e, p, t.replace(tzinfo=None)) for k, u, e, p, t in rows if u.strip()]


def _amount(text: str | None) -> float:
    try:
        p = json.loads(text or "{}")
        p = p if isinstance(p, dict) else {}
    except ValueError:
        p = {}
    value = p["amount"] if p.get("amount") is not None else p.get("total_amount", 0)
    return 0.0 if value == "n/a" else float(value)


def test_last_where_carries_over_buckets(spark):
    r = random.Random(3)
    rows = [(r.choice("aab"), k, r.random() < 0.1) for k in range(400)]
    frame = spark.createDataFrame(rows, "u string, k int, hit boolean")
    got = last_where(frame, ["u"], ["k"], F.floor(F.col("k") / 7), F.col("hit"), F.col("k"), "v").collect()
    last = {}
    want = {}
    for u, k, hit in rows:
        want[k] = last.get(u)
        if hit:
            last[u] = k
    assert {x.k: x.v for x in got} == want


@pytest.mark.parametrize("lookback", [30, 5 / 24])
def test_campaigns_get_the_purchases_after_their_visits(spark, lookback):
    log, rows = _log(spark, 4)
    visits, want = defaultdict(list), defaultdict(lambda: [0, set(), 0, set(), 0.0])
    for k, u, name, p, t in rows:
        props = json.loads(p) if p and p[0] == "{" else {}
        campaign, source = props.get("utm_campaign"), props.get("utm_source")
        if name == "page_view" and isinstance(campaign, str) and campaign:
            key = (campaign, source if isinstance(source, str) else "")
            visits[u].append((t, k, key))
            want[key][0] += 1
            want[key][1].add(u)
    for k, u, name, p, t in rows:
        if name == "purchase":
            before = [v for v in sorted(visits[u]) if v[0] <= t]
            key = before[-1][2] if before and t - before[-1][0] <= lookback * DAY else ("", "")
            want[key][2] += 1
            want[key][3].add(u)
            want[key][4] += _amount(p)
    got = {tuple(r)[:2]: tuple(r)[2:] for r in outcomes.campaign_attribution(log, lookback).collect()}
    assert got == {k: (n, len(v), m, len(b), pytest.approx(s)) for k, (n, v, m, b, s) in want.items()}


def test_rfm_scores(spark):
    log, rows = _log(spark, 5)
    as_of, users = naive("2025-05-01T00:00:00"), defaultdict(list)
    for _, u, name, p, t in rows:
        if name == "purchase" and t < as_of:
            users[u].append((t, _amount(p)))
    facts = {u: ((as_of - max(x)[0]).days, len(x), round(sum(a for _, a in x), 2)) for u, x in users.items()}
    score = lambda worse: 1 + 5 * worse // len(facts)
    want = {
        u: (*f, score(sum(o[0] > f[0] for o in facts.values())), score(sum(o[1] < f[1] for o in facts.values())), score(sum(o[2] < f[2] for o in facts.values())))
        for u, f in facts.items()
    }
    assert {r.user_id: tuple(r)[1:] for r in retention.rfm_scores(log, "2025-05-01T00:00:00Z").collect()} == want


def test_alerts_and_the_purchases_after_them(spark):
    r, start = random.Random(6), ts("2025-03-01T00:00:00")
    at = lambda: start + timedelta(hours=r.randrange(300))
    alerts = sorted({(r.choice("aaab"), at()) for _ in range(60)})
    bought = [(r.choice("aaab"), at(), r.choice("tu"), 0, k, r.choice([None, 1.5, 2.0])) for k in range(80)]
    frames = (
        spark.createDataFrame([(*a, 2, 3.0) for a in alerts], "user_id string, fired_at timestamp, items long, cart_value double"),
        spark.createDataFrame(bought, "user_id string, time timestamp, topic string, partition int, offset long, amount double"),
    )
    want = {}
    for u, t in alerts:
        following = [x for v, x in alerts if v == u and x > t]
        until = min([*following, t + 1000 * DAY])
        hits = sorted((b[1], *b[2:5], k) for k, b in enumerate(bought) if b[0] == u and t < b[1] < until and b[1] - t <= DAY)
        want[u, t.replace(tzinfo=None)] = (True, hits[0][0].replace(tzinfo=None), bought[hits[0][-1]][5]) if hits else (False, None, None)
    got = {(x.user_id, x.fired_at): tuple(x)[4:] for x in outcomes.cart_alert_outcomes(*frames).collect()}
    assert got == want and any(v[0] for v in want.values())


def test_alerts_without_user_or_time_have_no_outcome(spark):
    alerts = spark.sql("""SELECT * FROM VALUES ('a', timestamp '2025-05-01 10:00:00', 1L, 2.0), (null, timestamp '2025-05-01 10:00:00', 1L, 2.0),
        ('a', cast(null AS timestamp), 1L, 2.0) AS t(user_id, fired_at, items, cart_value)""")
    purchases = spark.sql("""SELECT 'user_events' AS topic, 0 AS partition, 1L AS offset, * FROM VALUES ('a', timestamp '2025-05-01 11:00:00', 5.0D),
        (null, timestamp '2025-05-01 10:30:00', 7.0D), ('a', cast(null AS timestamp), 9.0D) AS t(user_id, time, amount)""")
    rows = outcomes.cart_alert_outcomes(alerts, purchases).collect()
    assert [(r.user_id, r.recovered, r.amount) for r in rows] == [("a", True, 5.0)]


def test_backtest_knows_only_the_past(spark, data_dir, scratch):
    folder, last = f"{data_dir}/odd", ts(C.BACKTEST_CUTOFFS[-1][:19])
    log = read_table(spark, folder, "user_event_log")
    rows = {(r.cutoff, r.user_id): r for r in backtest.churn_backtest(log, C.BACKTEST_CUTOFFS, f"{scratch}/all").collect()}
    times = defaultdict(list)
    for r in log.collect():
        if r.user_id.strip():
            times[r.user_id.strip()].append(r.timestamp)
    want = {}
    for cutoff in (naive(c[:19]) for c in C.BACKTEST_CUTOFFS):
        for u, t in times.items():
            t = sorted(t)
            n = bisect_right(t, cutoff - timedelta(microseconds=1))
            if n:
                back = any(cutoff <= x < cutoff + 30 * DAY for x in t)
                want[cutoff, u] = ((cutoff - t[n - 1]).days, n / max(1, (cutoff - t[0]).days), int(not back))
    assert {k: tuple(r)[2:5] for k, r in rows.items()} == {k: (d, pytest.approx(f), x) for k, (d, f, x) in want.items()}
    assert all((r.churn_probability is None) == (cutoff < last.replace(tzinfo=None)) for (cutoff, _), r in rows.items())

    early = backtest.churn_backtest(log.where(F.col("timestamp") < F.lit(last)), C.BACKTEST_CUTOFFS, f"{scratch}/early").where("churn_probability is not null")
    early = {r.user_id: r.churn_probability for r in early.collect()}
    assert early == {u: pytest.approx(r.churn_probability, abs=1e-9) for (_, u), r in rows.items() if r.churn_probability is not None}
    reports = [spark.read.parquet(f"{scratch}/all/{name}").where("row_name = 'accuracy'").first() for name in ("model", "commoner_outcome")]
    assert reports[0].support == reports[1].support == len(early)
    one = backtest.churn_backtest(log, C.BACKTEST_CUTOFFS[:1], f"{scratch}/one")
    assert one.where("churn_probability is not null").isEmpty()


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_rebuilt_counters_and_drift(spark, data_dir, scratch, scale):
    folder = os.path.join(data_dir, scale)
    rebuilt = {r.id: r for r in jobs.rebuild_profiles(spark, folder, store=scratch).collect()}
    stored = {r.id: r for r in read_table(spark, folder, "user_profiles").collect()}
    want = {k: [0, 0.0, 0, 0, 0.0, False] for k in stored}
    for r in read_table(spark, folder, "user_event_log").where("event_name = 'purchase'").collect():
        u = r.user_id.strip()
        if u.isascii() and u.isdigit() and int(u) in want:
            want[int(u)][0] += 1
            want[int(u)][1] += _number(r.properties, "amount", "total_amount")
    for r in read_table(spark, folder, "cart_event_log").collect():
        w = want.get(r.user_id)
        if w and r.event_name in ("add_to_cart", "remove_from_cart", "update_quantity", "checkout"):
            w[2] += 1
            w[5] |= r.event_name == "checkout"
            if r.event_name == "add_to_cart":
                w[3] += 1
                w[4] += _number(r.properties, "price", "unit_price")
    names = ["total_orders", "total_spent", "cart_events", "items_added", "cart_value_sum", "had_checkout"]
    assert {k: [r[n] for n in names] for k, r in rebuilt.items()} == {k: [pytest.approx(x) for x in w] for k, w in want.items()}
    for k, r in rebuilt.items():
        assert r.drifted == any(abs(r[n] - stored[k][n]) > (0.01 if isinstance(r[n], float) else 0) for n in names)
    assert not any(r.drifted for r in jobs.rebuild_profiles(spark, folder, store=scratch).collect())


def _number(text: str | None, first: str, second: str) -> float:
    p = json.loads(text or "{}")
    value = p.get(first) if p.get(first) is not None else p.get(second)
    try:
        return float(value) if isinstance(value, (int, float, str)) and not isinstance(value, bool) else 0.0
    except ValueError:
        return 0.0
