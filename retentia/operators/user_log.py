"""Batch queries over the stored user event log.

The log's ``user_id`` is free text; every query trims surrounding white space
and ignores rows whose id is then empty. Anonymous ids (``anon-…``) are users.
All per-user work is an aggregation (partial on the map side, so one bulk
account does not land in one task) or an ordered scan split into buckets.
"""

from __future__ import annotations

from collections.abc import Iterable
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retentia.functions import jsonvals as J
from retentia.functions.ids import strip
from retentia.functions.timecols import instant, whole_days
from retentia.operators.ordered import global_rank, top_k

LOG_COLUMNS = ["id", "user_id", "event_name", "properties", "timestamp"]


def identified(log: DataFrame) -> DataFrame:
    """Log rows with a trimmed, non-empty user id."""
    return log.withColumn("user_id", strip(F.col("user_id"))).filter(F.col("user_id") != "")


def recent_events(log: DataFrame, as_of: str | datetime, days: int = 30) -> DataFrame:
    """Rows at or after ``as_of`` minus ``days`` x 24 h; later rows are kept.

    The bound is a literal, so it reaches the Parquet scan as a pushed filter.
    """
    horizon = instant(as_of) - F.make_dt_interval(F.lit(days))
    return log.select(*LOG_COLUMNS).filter(F.col("timestamp") >= horizon)


RECENT_EVENTS_SQL = """
SELECT id, user_id, event_name, properties, "timestamp"
FROM user_event_log
WHERE "timestamp" >= {as_of} - INTERVAL ({days} * 24) HOUR
"""


def distinct_users(log: DataFrame) -> DataFrame:
    """Each distinct trimmed user id with its number of log rows."""
    return identified(log.select("user_id")).groupBy("user_id").agg(F.count(F.lit(1)).alias("events"))


DISTINCT_USERS_SQL = r"""
SELECT regexp_replace(user_id, '^\s+|\s+$', '', 'g') AS user_id, count(*) AS events
FROM user_event_log
WHERE regexp_replace(user_id, '^\s+|\s+$', '', 'g') <> ''
GROUP BY 1
"""


def first_last_event(log: DataFrame) -> DataFrame:
    """Earliest and latest row of each user by (timestamp, id)."""
    rows = identified(log.select("id", "user_id", "event_name", "timestamp"))
    o = F.struct("timestamp", "id")
    v = F.struct("id", "timestamp", "event_name")
    agg = rows.groupBy("user_id").agg(F.min_by(v, o).alias("f"), F.max_by(v, o).alias("l"))
    return agg.select(
        "user_id",
        F.col("f.id").alias("first_id"),
        F.col("f.timestamp").alias("first_ts"),
        F.col("f.event_name").alias("first_event_name"),
        F.col("l.id").alias("last_id"),
        F.col("l.timestamp").alias("last_ts"),
        F.col("l.event_name").alias("last_event_name"),
    )


FIRST_LAST_EVENT_SQL = r"""
WITH r AS (
  SELECT id, regexp_replace(user_id, '^\s+|\s+$', '', 'g') AS user_id, event_name, "timestamp"
  FROM user_event_log
)
SELECT user_id,
  arg_min(id, ("timestamp", id)) AS first_id,
  min("timestamp") AS first_ts,
  arg_min(event_name, ("timestamp", id)) AS first_event_name,
  arg_max(id, ("timestamp", id)) AS last_id,
  max("timestamp") AS last_ts,
  arg_max(event_name, ("timestamp", id)) AS last_event_name
FROM r WHERE user_id <> ''
GROUP BY user_id
"""


def event_features(log: DataFrame, as_of: str | datetime) -> DataFrame:
    """Churn features from events of any name: days since the latest, frequency.

    ``avg_order_value`` is 0 by definition of these features; the order-based
    variant is :func:`retentia.operators.profiles.profile_features`.
    """
    t = instant(as_of)
    per_user = (
        identified(log.select("user_id", "timestamp"))
        .groupBy("user_id")
        .agg(F.count(F.lit(1)).alias("n"), F.min("timestamp").alias("t0"), F.max("timestamp").alias("t1"))
    )
    return per_user.select(
        "user_id",
        whole_days(F.col("t1"), t).alias("days_since_last_login"),
        F.lit(0.0).alias("avg_order_value"),
        (F.col("n") / F.greatest(F.lit(1), whole_days(F.col("t0"), t))).alias("purchase_frequency"),
    )


EVENT_FEATURES_SQL = r"""
WITH r AS (
  SELECT regexp_replace(user_id, '^\s+|\s+$', '', 'g') AS user_id, "timestamp" AS ts
  FROM user_event_log
), u AS (
  SELECT user_id, count(*) AS n, min(ts) AS t0, max(ts) AS t1 FROM r WHERE user_id <> '' GROUP BY user_id
)
SELECT user_id,
  CAST(floor((epoch_us({as_of}) - epoch_us(t1)) / 86400000000.0) AS BIGINT) AS days_since_last_login,
  0.0::DOUBLE AS avg_order_value,
  n / greatest(1, floor((epoch_us({as_of}) - epoch_us(t0)) / 86400000000.0)) AS purchase_frequency
FROM u
"""


def churn_training_frame(log: DataFrame, as_of: str | datetime, churn_days: int = 30) -> DataFrame:
    """Event features plus ``churn`` = 1 when more than ``churn_days`` whole days passed."""
    f = event_features(log, as_of)
    return f.withColumn("churn", (F.col("days_since_last_login") > churn_days).cast("int"))


CHURN_TRAINING_FRAME_SQL = (
    "SELECT *, CAST(days_since_last_login > {churn_days} AS INTEGER) AS churn FROM ("
    + EVENT_FEATURES_SQL
    + ")"
)


def search_events(
    log: DataFrame,
    names: Iterable[str] = (),
    from_date: str | None = None,
    to_date: str | None = None,
    query: str = "",
) -> DataFrame:
    """Log rows by exact name set, inclusive UTC date range and free-text terms.

    Every white-space separated term must occur, ignoring case, in the user id
    or the event name. Date bounds are written as timestamp ranges so they
    reach the scan.
    """
    out = log.select("id", "user_id", "event_name", "timestamp")
    names = list(names)
    if names:
        out = out.filter(F.col("event_name").isin(names))
    if from_date:
        out = out.filter(F.col("timestamp") >= instant(f"{from_date}T00:00:00+00:00"))
    if to_date:
        end = instant(f"{to_date}T00:00:00+00:00") + F.make_dt_interval(F.lit(1))
        out = out.filter(F.col("timestamp") < end)
    for term in query.split():
        t = F.lit(term.lower())
        out = out.filter(
            F.lower(F.coalesce(F.col("user_id"), F.lit(""))).contains(t)
            | F.lower(F.coalesce(F.col("event_name"), F.lit(""))).contains(t)
        )
    return out


def search_events_sql(names: Iterable[str], from_date: str | None, to_date: str | None, query: str) -> str:
    """The same search as SQL over a view named user_event_log."""
    cond = ["TRUE"]
    names = list(names)
    if names:
        cond.append("event_name IN (" + ", ".join("'" + n.replace("'", "''") + "'" for n in names) + ")")
    if from_date:
        cond.append(f"CAST(\"timestamp\" AT TIME ZONE 'UTC' AS DATE) >= DATE '{from_date}'")
    if to_date:
        cond.append(f"CAST(\"timestamp\" AT TIME ZONE 'UTC' AS DATE) <= DATE '{to_date}'")
    for term in query.split():
        t = term.lower().replace("'", "''")
        cond.append(
            f"(contains(lower(coalesce(user_id, '')), '{t}') OR contains(lower(coalesce(event_name, '')), '{t}'))"
        )
    return 'SELECT id, user_id, event_name, "timestamp" FROM user_event_log WHERE ' + " AND ".join(cond)


def most_viewed_products(log: DataFrame, k: int | None = None) -> DataFrame:
    """Products by view count, most viewed first; ties by the first view's log id.

    Views are rows named ``Product_view`` or ``product_view``; the product is
    ``productId``, else ``product_id``. Falsy ids (absent, null, "", 0, false)
    are skipped. ``k`` keeps ranks 1..k; the rank window runs over one row per
    product, not per event.
    """
    views = log.select("id", "event_name", "properties").filter(
        F.col("event_name").isin("Product_view", "product_view") & F.col("properties").isNotNull()
    )
    views = J.with_parsed(views, "properties", "__p")
    p = F.col("__p")
    raw = J.first_present(J.field(p, "$.productId"), J.field(p, "$.product_id"))
    product = J.as_id_text(raw)
    falsy = (
        (J.kind(raw) == "BOOLEAN") & ~F.coalesce(J.as_boolean(raw), F.lit(False))
        | (J.is_number(raw) & (J.as_double(raw) == 0))
        | (J.is_string(raw) & (product == ""))
    )
    # Non-string, non-number values (objects, arrays, true) have no id text.
    counted = (
        views.select("id", raw.alias("raw"), product.alias("product_id"), falsy.alias("falsy"))
        .filter(F.col("raw").isNotNull() & ~F.coalesce(F.col("falsy"), F.lit(False)))
        .filter(F.col("product_id").isNotNull())
        .groupBy("product_id")
        .agg(F.count(F.lit(1)).alias("views"), F.min("id").alias("first_view_id"))
    )
    order = [F.desc("views"), F.asc("first_view_id")]
    if k is not None:
        ranked = top_k(counted, order, k)
    else:
        ranked = global_rank(counted.withColumn("__nv", -F.col("views")), ["__nv", "first_view_id"])
    return ranked.select("rank", "product_id", "views", "first_view_id")
