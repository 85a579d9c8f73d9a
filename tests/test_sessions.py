"""Cart sessions, the running cart and the bucketed ordered scan."""

from __future__ import annotations

import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from helpers import ts
from retentia.operators import sessions
from retentia.operators.ordered import global_rank, ordered_scan

LOG = "id long, user_id string, event_name string, properties string, timestamp timestamp"


def _log(spark, rows):
    return spark.createDataFrame(rows, LOG)


def test_session_boundaries(spark):
    # Made-up users: closing purchase within the cutoff, a late purchase then
    # an unreadable cart value, a user with no cart event, two purchases.
    rows = [
        (1, "1", "add_to_cart", '{"qty": 2, "cart_value": 20}', ts("2024-01-10T10:00:00")),
        (2, "1", "checkout_started", '{"cart_value": 20}', ts("2024-01-10T10:10:00")),
        (3, "1", "purchase", "{}", ts("2024-01-10T11:10:00")),
        (4, "2", "add_to_cart", '{"qty": 1, "cart_value": 5}', ts("2024-01-10T10:00:00")),
        (5, "2", "purchase", None, ts("2024-01-10T11:00:01")),
        (6, "2", "cart_update", '{"cart_value": "n/a"}', ts("2024-01-10T12:00:00")),
        (7, "3", "page_view", "{}", ts("2024-01-10T10:00:00")),
        (8, "4", "purchase", "{}", ts("2024-01-10T10:00:00")),
        (9, "4", "purchase", "{}", ts("2024-01-10T10:05:00")),
        (10, "  ", "add_to_cart", "{}", ts("2024-01-10T10:00:00")),
    ]
    f = sessions.cart_training_frame(_log(spark, rows), "2024-01-11T00:00:00", 60)
    got = {
        (r.user_id, r.session_no): (r.cart_events, r.items_added, r.cart_value_sum, r.had_checkout, r.abandoned)
        for r in f.collect()
    }
    assert got == {
        ("1", 0): (2, 3, 40.0, 1, 0), ("1", 1): (0, 0, 0.0, 0, 0),
        ("2", 0): (1, 1, 5.0, 1, 1), ("2", 1): (1, 1, 0.0, 1, 1),
        ("3", 0): (0, 0, 0.0, 0, 0),
        ("4", 0): (0, 0, 0.0, 0, 0), ("4", 1): (0, 0, 0.0, 0, 0), ("4", 2): (0, 0, 0.0, 0, 0),
    }


def test_exact_cutoff_is_not_abandoned(spark):
    rows = [
        (1, "9", "add_to_cart", '{"qty": "2", "cart_value": "7.5"}', ts("2024-01-10T10:00:00")),
        (2, "9", "purchase", "{}", ts("2024-01-10T11:00:00")),
    ]
    r = sessions.cart_training_frame(_log(spark, rows), "2024-01-11T00:00:00", 60).filter("session_no = 0").first()
    assert (r.items_added, r.cart_value_sum, r.time_to_purchase_min, r.abandoned) == (2, 7.5, 60.0, 0)


def test_quantity_reading(spark):
    # qty: numbers truncate, integer text reads, anything else counts 1.
    cases = ['{"qty": 2.7}', '{"qty": "3"}', '{"qty": "2.7"}', '{"qty": true}', '{"qty": null}', "{}", "not json"]
    rows = [(i, "u", "add_to_cart", p, ts("2024-01-10T10:00:00")) for i, p in enumerate(cases)]
    m = sessions.cart_measures(_log(spark, rows)).orderBy("id").collect()
    assert [r.qty for r in m] == [2, 3, 1, 1, 1, 1, 1]


def test_sessions_are_purchases_plus_one(spark):
    rng = random.Random(7)
    rows = []
    for i in range(3000):
        user = "hot" if rng.random() < 0.4 else f"u{rng.randrange(40)}"
        name = rng.choice(["add_to_cart", "purchase", "page_view", "cart_update"])
        rows.append((i, user, name, '{"qty": 1}', ts(f"2024-01-{1 + rng.randrange(28):02d}T{rng.randrange(24):02d}:00:00")))
    log = _log(spark, rows)
    # Every row is within 30 days before as_of or after it, so all of them count.
    s = sessions.cart_sessions(log, "2024-01-25T00:00:00").groupBy("user_id").count()
    p = log.groupBy("user_id").agg(F.count_if(F.col("event_name") == "purchase").alias("p"))
    bad = s.join(p, "user_id").filter(F.col("count") != F.col("p") + 1).count()
    assert bad == 0


def test_ordered_scan_matches_window(spark):
    rng = random.Random(3)
    rows = [(i, "hot" if rng.random() < 0.5 else f"k{rng.randrange(20)}", rng.randrange(100), rng.random() < 0.2)
            for i in range(4000)]
    df = spark.createDataFrame(rows, "id long, k string, v long, r boolean")
    w = Window.partitionBy("k").orderBy("id")
    seg = F.sum(F.col("r").cast("int")).over(w.rowsBetween(Window.unboundedPreceding, 0))
    exp = df.withColumn("seg", seg).withColumn(
        "s", F.sum("v").over(Window.partitionBy("k", "seg").orderBy("id").rowsBetween(Window.unboundedPreceding, 0))
    ).withColumn("total", F.sum("v").over(w.rowsBetween(Window.unboundedPreceding, 0))).withColumn(
        "prev", F.lag("v").over(w)
    )
    for block in (7, 100, 100000):
        bucket = F.floor(F.col("id") / block).cast("long")
        got = ordered_scan(df, ["k"], ["id"], bucket, sums={"s": F.col("v")}, resets=F.col("r"))
        got2 = ordered_scan(df, ["k"], ["id"], bucket, sums={"total": F.col("v")}, lags={"prev": F.col("v")})
        j = exp.alias("e").join(got.alias("g"), "id").join(got2.alias("h"), "id")
        bad = j.filter(
            (F.col("e.s") != F.col("g.s")) | (F.col("e.total") != F.col("h.total"))
            | ~F.col("e.prev").eqNullSafe(F.col("h.prev"))
        ).count()
        assert bad == 0, block


def test_global_rank_matches_row_number(spark):
    rng = random.Random(5)
    rows = [(i, rng.randrange(50)) for i in range(2000)]
    df = spark.createDataFrame(rows, "id long, v long")
    ranked = global_rank(df.withColumn("nv", -F.col("v")), ["nv", "id"])
    exp = df.withColumn("r", F.row_number().over(Window.orderBy(F.desc("v"), "id")))
    assert ranked.join(exp, "id").filter(F.col("rank") != F.col("r")).count() == 0


def test_running_cart_resets_at_purchase(spark):
    rows = [
        (1, "a", "add_to_cart", '{"qty": 2, "cart_value": 4}', ts("2024-01-01T00:00:00")),
        (2, "a", "page_view", None, ts("2024-01-01T00:01:00")),
        (3, "a", "purchase", "{}", ts("2024-01-01T00:02:00")),
        (4, "a", "cart_update", '{"cart_value": 1.5}', ts("2023-12-31T00:00:00")),
    ]
    got = [(r.id, r.items, r.cart_value) for r in sessions.running_cart(_log(spark, rows)).orderBy("id").collect()]
    assert got == [(1, 2, 4.0), (2, 2, 4.0), (3, 0, 0.0), (4, 1, 1.5)]
