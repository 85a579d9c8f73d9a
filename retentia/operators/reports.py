"""Summary reports for the retention team: the daily cart funnel, data quality, risk bands.

Each report is a grouped aggregation; distinct users are counted by first
reducing to one row per (group, user), so no exact distinct count has to
hold all of one group's users in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retentia.operators.sessions import CART_ACTIVITY
from retentia.operators.user_log import identified


def daily_cart_funnel(log: DataFrame) -> DataFrame:
    """Per UTC day: users with cart activity, with a started checkout, with a purchase."""
    rows = identified(log.select("user_id", "event_name", "timestamp")).select(
        F.to_date("timestamp").alias("day"), "user_id",
        F.col("event_name").isin(*CART_ACTIVITY).alias("carted"),
        (F.col("event_name") == "checkout_started").alias("checkout"),
        (F.col("event_name") == "purchase").alias("purchased"),
    )
    per_user = rows.groupBy("day", "user_id").agg(
        F.bool_or("carted").alias("carted"), F.bool_or("checkout").alias("checkout"),
        F.bool_or("purchased").alias("purchased"),
    )
    out = per_user.groupBy("day").agg(
        F.count(F.lit(1)).alias("active_users"),
        F.count_if("carted").alias("carting_users"),
        F.count_if("checkout").alias("checkout_users"),
        F.count_if("purchased").alias("purchasing_users"),
        F.count_if(F.col("carted") & F.col("purchased")).alias("carting_purchasers"),
    )
    return out.withColumn(
        "cart_to_purchase",
        F.when(F.col("carting_users") > 0, F.col("carting_purchasers") / F.col("carting_users")),
    )


DAILY_CART_FUNNEL_SQL = r"""
WITH r AS (
  SELECT CAST("timestamp" AS DATE) AS day, regexp_replace(user_id, '^\s+|\s+$', '', 'g') AS user_id,
         coalesce(event_name IN ('add_to_cart', 'cart_update', 'checkout_started'), FALSE) AS carted,
         coalesce(event_name = 'checkout_started', FALSE) AS checkout,
         coalesce(event_name = 'purchase', FALSE) AS purchased
  FROM user_event_log
), u AS (
  SELECT day, user_id, bool_or(carted) AS carted, bool_or(checkout) AS checkout, bool_or(purchased) AS purchased
  FROM r WHERE user_id <> '' GROUP BY day, user_id
)
SELECT day, count(*) AS active_users, count(*) FILTER (WHERE carted) AS carting_users,
  count(*) FILTER (WHERE checkout) AS checkout_users, count(*) FILTER (WHERE purchased) AS purchasing_users,
  count(*) FILTER (WHERE carted AND purchased) AS carting_purchasers,
  CASE WHEN count(*) FILTER (WHERE carted) > 0
       THEN (count(*) FILTER (WHERE carted AND purchased)) / (count(*) FILTER (WHERE carted)) END AS cart_to_purchase
FROM u GROUP BY day
"""


def quarantine_summary(quarantined: DataFrame) -> DataFrame:
    """Rejected topic records per topic, reason and UTC day of arrival."""
    return quarantined.groupBy(
        "topic", "reason", F.to_date("ingest_ts").alias("day")
    ).agg(F.count(F.lit(1)).alias("records"))


def quarantine_summary_sql(quarantine_sql: str) -> str:
    return f"""
SELECT topic, reason, CAST(ingest_ts AS DATE) AS day, count(*) AS records
FROM ({quarantine_sql}) GROUP BY ALL
"""


def risk_band_summary(profiles: DataFrame, state: DataFrame) -> DataFrame:
    """Profiles per live risk band with their mean and highest live churn score."""
    d = _bands(profiles, state)
    return d.groupBy("risk_level").agg(
        F.count(F.lit(1)).alias("users"),
        F.avg("churn_score").alias("mean_churn_score"),
        F.max("churn_score").alias("max_churn_score"),
    )


def _bands(profiles: DataFrame, state: DataFrame) -> DataFrame:
    s = state.select(F.col("user_id").alias("__uid"), F.col("churn_score").alias("__cs"), F.lit(True).alias("__has"))
    p = profiles.select("id", F.col("id").cast("string").alias("__uid"))
    j = p.join(s, "__uid", "left")
    has = F.coalesce(F.col("__has"), F.lit(False))
    score = F.when(has, F.coalesce(F.col("__cs"), F.lit(0.0)))
    band = F.when(~has, F.lit("unknown")).when(score > F.lit(0.7), F.lit("high")).otherwise(F.lit("low"))
    return j.select(score.alias("churn_score"), band.alias("risk_level"))


def risk_band_summary_sql(state_sql: str) -> str:
    return f"""
WITH s AS ({state_sql}), d AS (
  SELECT CASE WHEN s.user_id IS NOT NULL THEN coalesce(s.churn_score, 0.0) END AS churn_score,
         CASE WHEN s.user_id IS NULL THEN 'unknown' WHEN coalesce(s.churn_score, 0.0) > 0.7 THEN 'high' ELSE 'low' END
           AS risk_level
  FROM user_profiles p LEFT JOIN s ON CAST(p.id AS VARCHAR) = s.user_id
)
SELECT risk_level, count(*) AS users, avg(churn_score) AS mean_churn_score, max(churn_score) AS max_churn_score
FROM d GROUP BY risk_level
"""
