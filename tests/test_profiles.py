"""Profile counters, registration, import, purge and score write-back."""

from __future__ import annotations

from helpers import ts
from retentia.operators import profiles
from retentia.sources.tables import SCHEMAS
from retentia.streaming.profiles import apply_changes, profile_changes

PARSED = ("topic string, partition int, offset long, ingest_ts timestamp, user_id string, event_name string, "
          "ts timestamp, properties string, source string")
from retentia.sources.tables import read_table


def _profile(spark, pid, email="p@example.com"):
    row = [(pid, email, ts("2024-01-01T00:00:00"), None, 0, 0.0, True, None, 0, 0, 0.0, False)]
    return spark.createDataFrame(row, SCHEMAS["user_profiles"])


def test_counters(spark):
    t = ts("2024-01-02T00:00:00")
    # Made up for the test: one user's events on both topics.
    ev = [
        ("user_events", 0, 1, t, "7", "purchase", t, '{"amount": 10.5}', None),
        ("user_events", 0, 2, t, "7", "purchase", t, "{}", None),
        ("user_events", 0, 3, ts("2024-01-03T00:00:00"), "7", "login", t, "{}", None),
        ("cart_events", 0, 1, t, "7", "add_to_cart", t, '{"price": 4, "qty": 3}', None),
        ("cart_events", 0, 2, t, "7", "remove_from_cart", t, "{}", None),
        ("cart_events", 0, 3, t, "7", "update_quantity", t, "{}", None),
        ("cart_events", 0, 4, t, "7", "view_cart", t, "{}", None),
        ("cart_events", 0, 5, t, "7", "checkout", t, "{}", None),
        ("cart_events", 0, 6, t, "007", "checkout", t, "{}", None),
        ("cart_events", 0, 7, t, "anon-1", "checkout", t, "{}", None),
    ]
    events = spark.createDataFrame(ev, PARSED)
    out = {r.id: r for r in apply_changes(_profile(spark, 7), profile_changes(events)).collect()}
    p = out[7]
    assert (p.total_orders, p.total_spent, p.cart_events, p.items_added, p.cart_value_sum, p.had_checkout) == \
        (2, 10.5, 5, 1, 4.0, True)
    assert p.last_login is not None
    assert set(out) == {7}


def test_register_users(spark):
    t = ts("2024-01-02T00:00:00")
    ev = [("user_events", 0, i, t, u, "x", t, "{}", None) for i, u in enumerate(["7", "8", "0008", "anon-2", "9.0"])]
    new = profiles.register_users(spark.createDataFrame(ev, PARSED), _profile(spark, 7)).collect()
    assert [(r.id, r.email, r.is_active, r.total_orders) for r in new] == [(8, "user_8@example.com", True, 0)]


def test_import_users(spark):
    # Made up for the test: import rows with repeated, invalid and taken emails.
    rows = [
        (1, " New@Example.com ", ts("2024-01-01T00:00:00"), None, 1, 2.0),
        (2, "new@example.COM", ts("2024-01-01T00:00:00"), None, 1, 2.0),
        (3, "P@EXAMPLE.COM", ts("2024-01-01T00:00:00"), None, 1, 2.0),
        (4, "not-an-email", ts("2024-01-01T00:00:00"), None, 1, 2.0),
        (5, "   ", ts("2024-01-01T00:00:00"), None, 1, 2.0),
        (6, None, ts("2024-01-01T00:00:00"), None, 1, 2.0),
        (7, "a@b@c", ts("2024-01-01T00:00:00"), None, 1, 2.0),
    ]
    imports = spark.createDataFrame(rows, SCHEMAS["user_imports"])
    got = profiles.import_users(imports, _profile(spark, 1, "p@example.com")).collect()
    assert [(r.row_no, r.email) for r in got] == [(1, "New@Example.com")]
    fresh = profiles.imported_profiles(profiles.import_users(imports, _profile(spark, 1)), _profile(spark, 1)).first()
    assert fresh.id == 2 and fresh.churn_score is None


def test_purge_users(spark):
    cart = spark.createDataFrame([(1, 7, "add_to_cart", "{}", ts("2024-01-01T00:00:00")),
                                  (2, 8, "checkout", "{}", ts("2024-01-01T00:00:00"))], SCHEMAS["cart_event_log"])
    prof = _profile(spark, 7).unionByName(_profile(spark, 8, "q@example.com"))
    c, p = profiles.purge_users(cart, prof, spark.createDataFrame([(7,), (99,)], "user_id long"))
    assert [r.user_id for r in c.collect()] == [8] and [r.id for r in p.collect()] == [8]


def test_apply_scores_threshold(spark):
    prof = _profile(spark, 1).unionByName(_profile(spark, 2, "b@x.com")).unionByName(_profile(spark, 3, "c@x.com"))
    scores = spark.createDataFrame([("1", 0.5), ("2", 0.49), ("x", 0.9), ("4", 0.9)], "user_id string, churn_probability double")
    out = {r.id: (r.churn_score, r.is_active) for r in profiles.apply_churn_scores(prof, scores).collect()}
    assert out == {1: (0.5, False), 2: (0.49, True), 3: (None, True)}


def test_live_state_upsert_takes_latest_write_per_field(spark):
    from retentia.operators import live_state

    # Made up for the test: writes of two writers for one user; equal written_at times.
    t = ts("2024-01-01T00:00:00")
    rows = [
        (1, "u", "churn_stream", t, 3, t, 0.2, None, None, None, None, None),
        (2, "u", "cart_stream", t, None, None, None, 0.9, 2, 10.0, t, None),
        (3, "u", "churn_stream", t, 4, t, None, None, None, None, None, None),
        (4, "u", "cart_timer", t, None, None, None, 0.8, 0, 0.0, None, t),
    ]
    w = spark.createDataFrame(rows, SCHEMAS["live_state_writes"])
    r = live_state.live_state_upsert(w).first()
    assert (r.event_count, r.churn_score, r.cart_abandon_score, r.cart_items, r.cart_value_sum) == (4, 0.2, 0.8, 0, 0.0)
    assert r.cart_last_update is not None and r.cart_abandon_alerted_at is not None


def test_apply_scores_prefers_plain_decimal_text(spark):
    prof = _profile(spark, 7)
    scores = spark.createDataFrame([("007", 0.9), ("7", 0.1)], "user_id string, churn_probability double")
    r = profiles.apply_churn_scores(prof, scores).first()
    assert (r.churn_score, r.is_active) == (0.1, True)


def test_profile_writers_continue_one_store(spark, data_dir, scratch):
    """A purged user stays gone when later jobs write to the same store."""
    from retentia.plans import jobs

    folder = f"{data_dir}/odd"
    first = read_table(spark, folder, "user_profiles").agg({"id": "min"}).first()[0]
    jobs.purge_users(spark, folder, ids=[first], store=scratch)
    jobs.import_users(spark, folder, store=scratch)
    assert jobs.apply_churn_scores(spark, folder, store=scratch).where(f"id = {first}").isEmpty()
