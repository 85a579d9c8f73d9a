"""Cart sessions over the user event log, and the running cart per event.

A purchase closes the session it belongs to and opens the next; inactivity
never splits a session, so a user with n purchases has n + 1 sessions. Session
numbers are running purchase counts, computed by :func:`ordered_scan` so a
bulk account is spread over many tasks.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retentia.functions import jsonvals as J
from retentia.functions.timecols import fractional_minutes, hour_bucket
from retentia.operators.ordered import ordered_scan
from retentia.operators.user_log import identified, recent_events

# Event names that count as cart activity in sessions and the live cart.
CART_ACTIVITY = ("add_to_cart", "cart_update", "checkout_started")
PURCHASE = "purchase"
# Arrival ids per bucket when a scan runs in log-id order.
ID_BLOCK = 1 << 20


def cart_measures(df: DataFrame, cart_names: Sequence[str] = CART_ACTIVITY) -> DataFrame:
    """Add is_cart, is_purchase, qty and cart_value read from ``properties``.

    qty is an integer (a JSON number truncated, integer text read), 1 when
    absent or unreadable; cart_value a number or numeric text, else 0. Null
    properties count as an empty object. Only cart events carry measures.
    """
    cols = [c for c in df.columns if c != "properties"]
    is_cart = F.coalesce(F.col("event_name").isin(list(cart_names)), F.lit(False))
    # Only cart events are parsed, once each; jobs that need neither measure
    # prune the parse away.
    measures = F.when(is_cart, J.let(J.props(F.col("properties")), lambda p: F.struct(
        F.coalesce(J.as_long(J.field(p, "$.qty")), F.lit(1)).alias("qty"),
        F.coalesce(J.as_double(J.field(p, "$.cart_value")), F.lit(0.0)).alias("cart_value"),
    )))
    return df.select(*cols, measures.alias("__m")).select(
        *cols,
        is_cart.alias("is_cart"),
        F.coalesce(F.col("event_name") == PURCHASE, F.lit(False)).alias("is_purchase"),
        F.coalesce(F.col("__m.qty"), F.lit(0)).cast("long").alias("qty"),
        F.coalesce(F.col("__m.cart_value"), F.lit(0.0)).alias("cart_value"),
    )


def _session_rows(log: DataFrame, as_of: str | datetime, bucket_hours: int = 1) -> DataFrame:
    rows = cart_measures(identified(recent_events(log, as_of)))
    scanned = ordered_scan(
        rows,
        key=["user_id"],
        order=["timestamp", "id"],
        bucket=hour_bucket(F.col("timestamp"), bucket_hours),
        sums={"__purchases": F.col("is_purchase").cast("long")},
    )
    return scanned.withColumn(
        "session_no", (F.col("__purchases") - F.col("is_purchase").cast("long")).cast("int")
    ).drop("__purchases")


def sessionize(log: DataFrame, as_of: str | datetime) -> DataFrame:
    """Session number of each recent log row: purchases strictly before it."""
    return _session_rows(log, as_of).select("id", "user_id", "session_no")


def cart_sessions(log: DataFrame, as_of: str | datetime) -> DataFrame:
    """One row per session: cart count, items, value, last cart time, closing purchase.

    Each purchase also emits an empty marker into the next session, so the
    trailing session exists even when nothing follows the last purchase.
    """
    rows = _session_rows(log, as_of)
    marker = F.struct(
        (F.col("session_no") + 1).alias("session_no"), F.lit(True).alias("marker")
    )
    own = F.struct(F.col("session_no").alias("session_no"), F.lit(False).alias("marker"))
    exploded = rows.select(
        "user_id", "timestamp", "is_cart", "is_purchase", "qty", "cart_value",
        F.explode(F.when(F.col("is_purchase"), F.array(own, marker)).otherwise(F.array(own))).alias("s"),
    ).select("*", F.col("s.session_no").alias("session_no"), F.col("s.marker").alias("marker"))
    real = ~F.col("marker")
    cart = real & F.col("is_cart")
    return exploded.groupBy("user_id", "session_no").agg(
        F.count_if(cart).alias("cart_events"),
        F.coalesce(F.sum(F.when(cart, F.col("qty"))), F.lit(0)).cast("long").alias("items_added"),
        F.coalesce(F.sum(F.when(cart, F.col("cart_value"))), F.lit(0.0)).alias("cart_value_sum"),
        F.max(F.when(cart, F.col("timestamp"))).alias("last_cart_ts"),
        F.max(F.when(real & F.col("is_purchase"), F.col("timestamp"))).alias("purchase_ts"),
    )


def cart_training_frame(log: DataFrame, as_of: str | datetime, cutoff_minutes: float = 60) -> DataFrame:
    """Label sessions: abandoned when carted and not purchased within the cutoff.

    ``time_to_purchase_min`` is kept; exactly the cutoff is not abandoned and
    empty sessions are never abandoned.
    """
    s = cart_sessions(log, as_of)
    ttp = fractional_minutes(F.col("last_cart_ts"), F.col("purchase_ts"))
    has_cart = F.col("cart_events") > 0
    abandoned = has_cart & (F.col("purchase_ts").isNull() | (ttp > F.lit(float(cutoff_minutes))))
    return s.select(
        "user_id", "session_no", "cart_events", "items_added", "cart_value_sum",
        has_cart.cast("int").alias("had_checkout"),
        ttp.alias("time_to_purchase_min"),
        F.coalesce(abandoned, F.lit(False)).cast("int").alias("abandoned"),
    )


def running_cart(log: DataFrame) -> DataFrame:
    """Cart items and value after each row in arrival (id) order, reset by purchases."""
    rows = cart_measures(identified(log.select("id", "user_id", "event_name", "properties")))
    scanned = ordered_scan(
        rows,
        key=["user_id"],
        order=["id"],
        bucket=F.floor(F.col("id") / F.lit(ID_BLOCK)).cast("long"),
        sums={"items": F.col("qty"), "cart_value": F.col("cart_value")},
        resets=F.col("is_purchase"),
    )
    return scanned.select("id", "user_id", "event_name", "items", F.col("cart_value").cast("double"))


# SQL over a view named user_event_log: qty and cart_value of each row, read
# with the same typing rules as cart_measures.
CART_MEASURES_SQL = r"""
WITH base AS (
  SELECT id, regexp_replace(user_id, '^\s+|\s+$', '', 'g') AS user_id, event_name, "timestamp",
         CASE WHEN json_valid(properties) THEN properties::JSON END AS pj
  FROM user_event_log
), typed AS (
  SELECT *, json_type(pj, '$.qty') AS qt, json_extract_string(pj, '$.qty') AS qs,
         json_type(pj, '$.cart_value') AS vt, json_extract_string(pj, '$.cart_value') AS vs
  FROM base WHERE user_id <> ''
)
SELECT id, user_id, event_name, "timestamp",
  coalesce(event_name IN ('add_to_cart', 'cart_update', 'checkout_started'), FALSE) AS is_cart,
  coalesce(event_name = 'purchase', FALSE) AS is_purchase,
  CASE WHEN coalesce(event_name IN ('add_to_cart', 'cart_update', 'checkout_started'), FALSE) THEN
    coalesce(CASE WHEN qt IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT') THEN TRY_CAST(trunc(TRY_CAST(qs AS DOUBLE)) AS BIGINT)
                  WHEN qt = 'VARCHAR' AND regexp_matches(qs, '^\s*[+-]?[0-9]+\s*$') THEN TRY_CAST(trim(qs) AS BIGINT) END, 1)
  ELSE 0 END AS qty,
  CASE WHEN coalesce(event_name IN ('add_to_cart', 'cart_update', 'checkout_started'), FALSE) THEN
    coalesce(CASE WHEN vt IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT') THEN TRY_CAST(vs AS DOUBLE)
                  WHEN vt = 'VARCHAR' AND regexp_matches(vs, '^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$') THEN TRY_CAST(trim(vs) AS DOUBLE) END, 0.0)
  ELSE 0.0 END AS cart_value
FROM typed
"""

SESSIONIZE_SQL = (
    "WITH m AS (" + CART_MEASURES_SQL + """), r AS (
  SELECT * FROM m WHERE "timestamp" >= {as_of} - INTERVAL ({days} * 24) HOUR
)
SELECT id, user_id,
  CAST(coalesce(sum(CAST(is_purchase AS INTEGER)) OVER (PARTITION BY user_id ORDER BY "timestamp", id
       ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS INTEGER) AS session_no,
  "timestamp", is_cart, is_purchase, qty, cart_value
FROM r
""")

CART_SESSIONS_SQL = (
    "WITH s AS (" + SESSIONIZE_SQL + """), x AS (
  SELECT user_id, session_no, "timestamp", is_cart, is_purchase, qty, cart_value, FALSE AS marker FROM s
  UNION ALL
  SELECT user_id, session_no + 1, "timestamp", FALSE, FALSE, 0, 0.0, TRUE FROM s WHERE is_purchase
)
SELECT user_id, session_no,
  count(*) FILTER (WHERE is_cart AND NOT marker) AS cart_events,
  CAST(coalesce(sum(qty) FILTER (WHERE is_cart AND NOT marker), 0) AS BIGINT) AS items_added,
  coalesce(sum(cart_value) FILTER (WHERE is_cart AND NOT marker), 0.0) AS cart_value_sum,
  max("timestamp") FILTER (WHERE is_cart AND NOT marker) AS last_cart_ts,
  max("timestamp") FILTER (WHERE is_purchase AND NOT marker) AS purchase_ts
FROM x GROUP BY user_id, session_no
""")

CART_TRAINING_FRAME_SQL = (
    "WITH c AS (" + CART_SESSIONS_SQL + """)
SELECT user_id, session_no, cart_events, items_added, cart_value_sum,
  CAST(cart_events > 0 AS INTEGER) AS had_checkout,
  (epoch_us(purchase_ts) - epoch_us(last_cart_ts)) / 60000000.0 AS time_to_purchase_min,
  CAST(cart_events > 0 AND (purchase_ts IS NULL
       OR (epoch_us(purchase_ts) - epoch_us(last_cart_ts)) / 60000000.0 > {cutoff}) AS INTEGER) AS abandoned
FROM c
""")

RUNNING_CART_SQL = (
    "WITH m AS (" + CART_MEASURES_SQL + """), g AS (
  SELECT *, sum(CAST(is_purchase AS INTEGER)) OVER (PARTITION BY user_id ORDER BY id) AS seg FROM m
)
SELECT id, user_id, event_name,
  CAST(sum(qty) OVER (PARTITION BY user_id, seg ORDER BY id) AS BIGINT) AS items,
  CAST(sum(cart_value) OVER (PARTITION BY user_id, seg ORDER BY id) AS DOUBLE) AS cart_value
FROM g
""")
