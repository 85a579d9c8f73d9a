"""Retention reports: weekly cohorts, churn scores by signup month, and RFM scores of buyers.

Quantiles and scores rank distinct values, with the number of users at each, by
running totals over buckets of values. No task sorts all users of a group.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from retentia import config as C
from retentia.functions import jsonvals as J
from retentia.functions.timecols import instant, whole_days
from retentia.operators.ordered import ordered_scan
from retentia.operators.user_log import identified

PERCENTS = (10, 50, 90)
SECONDS_PER_WEEK = 7 * 24 * 3600


def _week(ts: Column) -> Column:
    """Number of the week that begins on Monday 00:00 UTC."""
    return F.floor((F.unix_seconds(ts) + 3 * 24 * 3600) / SECONDS_PER_WEEK).cast("int")


def cohort_retention(log: DataFrame) -> DataFrame:
    """Users of each cohort that were active, and that bought, in every week since.

    A cohort holds the users first seen in a week. Each user's active weeks are
    gathered once; the grid of cohorts and weeks has a row for empty weeks too.
    """
    weeks = identified(log.select("user_id", "event_name", "timestamp")).groupBy("user_id", _week(F.col("timestamp")).alias("week")).agg(
        F.bool_or(F.col("event_name") == "purchase").alias("bought")
    )
    users = weeks.groupBy("user_id").agg(F.min("week").alias("cohort"), F.collect_list(F.struct("week", "bought")).alias("weeks"))
    seen = users.select("cohort", F.explode("weeks").alias("w")).groupBy("cohort", (F.col("w.week") - F.col("cohort")).alias("week_no")).agg(
        F.count("*").alias("active_users"), F.count_if("w.bought").alias("buyers")
    ).checkpoint()
    # One row for each cohort: a few hundred at most.
    last = seen.agg(F.max(F.col("cohort") + F.col("week_no")).alias("last"))
    grid = seen.where("week_no = 0").select("cohort", F.col("active_users").alias("cohort_users")).join(F.broadcast(last)).select(
        "cohort", "cohort_users", F.explode(F.sequence(F.lit(0), F.col("last") - F.col("cohort"))).alias("week_no")
    )
    zero = F.lit(0).cast("bigint")
    return grid.join(seen, ["cohort", "week_no"], "left").select(
        F.date_add(F.lit("1969-12-29").cast("date"), F.col("cohort") * 7).alias("cohort_week"), "week_no", "cohort_users",
        F.coalesce("active_users", zero).alias("active_users"), F.coalesce("buyers", zero).alias("buyers"),
        (F.coalesce("active_users", zero) / F.col("cohort_users")).alias("retention"),
    )


COHORT_RETENTION_SQL = r"""
WITH r AS (
  SELECT regexp_replace(user_id, '^\s+|\s+$', '', 'g') AS user_id, event_name, CAST(date_trunc('week', "timestamp") AS DATE) AS week
  FROM user_event_log
), s AS (SELECT * FROM r WHERE user_id <> ''
), u AS (SELECT user_id, min(week) AS cohort_week FROM s GROUP BY 1
), g AS (
  SELECT cohort_week, count(*) AS cohort_users, unnest(range(0, 1 + date_diff('day', cohort_week, (SELECT max(week) FROM s)) // 7)) AS week_no
  FROM u GROUP BY 1
), a AS (
  SELECT cohort_week, date_diff('day', cohort_week, week) // 7 AS week_no, count(DISTINCT user_id) AS active_users,
    count(DISTINCT user_id) FILTER (WHERE event_name = 'purchase') AS buyers
  FROM s JOIN u USING (user_id) GROUP BY 1, 2
)
SELECT cohort_week, CAST(week_no AS INTEGER) AS week_no, cohort_users, coalesce(active_users, 0) AS active_users,
  coalesce(buyers, 0) AS buyers, coalesce(active_users, 0) / cohort_users AS retention
FROM g LEFT JOIN a USING (cohort_week, week_no)
"""


def churn_report(profiles: DataFrame) -> DataFrame:
    """Stored churn scores by signup month and risk band: share of the month, mean and exact percentiles.

    A percentile is the least score that occurs and that so many percent of the
    users have or stay below. Profiles without a score are ``unknown``.
    """
    score = F.when(~F.isnan("churn_score"), F.col("churn_score"))
    level = F.when(score.isNull(), "unknown").when(score > C.HIGH_RISK_THRESHOLD, "high").otherwise("low")
    group = ["signup_month", "risk_level"]
    counts = profiles.select(F.trunc("signup_date", "month").alias("signup_month"), level.alias("risk_level"), score.alias("score")).groupBy(
        *group, "score"
    ).agg(F.count("*").alias("n")).checkpoint()
    bucket = F.floor(F.coalesce("score", F.lit(0.0)) * 1000)
    running = ordered_scan(counts, group, ["score"], bucket, sums={"upto": F.col("n")})
    totals = counts.groupBy(*group).agg(F.sum("n").alias("users"), F.sum(F.col("n") * F.col("score")).alias("total_score"))
    months = totals.groupBy("signup_month").agg(F.sum("users").alias("month_users"))
    at = running.join(totals.select(*group, "users"), group).groupBy(*group).agg(
        *(F.min(F.when(100 * F.col("upto") >= p * F.col("users"), F.col("score"))).alias(f"p{p}") for p in PERCENTS)
    )
    return totals.join(months, "signup_month").join(at, group).select(
        *group, "users", (F.col("users") / F.col("month_users")).alias("month_share"),
        (F.col("total_score") / F.col("users")).alias("mean_score"), *(f"p{p}" for p in PERCENTS),
    )


CHURN_REPORT_SQL = """
WITH p AS (
  SELECT CAST(date_trunc('month', signup_date) AS DATE) AS signup_month, CASE WHEN NOT isnan(churn_score) THEN churn_score END AS score
  FROM user_profiles
), l AS (SELECT *, CASE WHEN score IS NULL THEN 'unknown' WHEN score > 0.7 THEN 'high' ELSE 'low' END AS risk_level FROM p)
SELECT signup_month, risk_level, count(*) AS users, count(*) / sum(count(*)) OVER (PARTITION BY signup_month) AS month_share,
  avg(score) AS mean_score, quantile_disc(score, 0.1) AS p10, quantile_disc(score, 0.5) AS p50, quantile_disc(score, 0.9) AS p90
FROM l GROUP BY 1, 2
"""


def purchase_amount(properties: Column) -> Column:
    """Amount of a purchase from its parsed properties: amount or total_amount, 0 if neither is a number."""
    return F.coalesce(J.as_double(J.first_present(J.field(properties, "$.amount"), J.field(properties, "$.total_amount"))), F.lit(0.0))


def rfm_scores(log: DataFrame, as_of: str | datetime) -> DataFrame:
    """Buyers scored from 1 (worst) to 5 by days since the last purchase, number of purchases, and revenue.

    A score tells in which fifth of the buyers the share of strictly worse ones
    falls, so equal values have equal scores.
    """
    t = instant(as_of)
    bought = identified(log.select("user_id", "event_name", "properties", "timestamp")).where((F.col("event_name") == "purchase") & (F.col("timestamp") < t))
    bought = J.with_parsed(bought, "properties", "__p", empty_object=True)
    users = bought.groupBy("user_id").agg(
        whole_days(F.max("timestamp"), t).alias("recency_days"), F.count("*").alias("orders"),
        F.round(F.sum(purchase_amount(F.col("__p"))), 2).alias("revenue"),
    ).checkpoint()
    n = users.count()
    for name, worse_first, score in (("recency_days", -F.col("recency_days"), "r_score"), ("orders", F.col("orders"), "f_score"), ("revenue", F.col("revenue"), "m_score")):
        values = users.groupBy(name).agg(F.count("*").alias("__n")).withColumn("__v", worse_first)
        ranked = ordered_scan(values, [], ["__v"], F.floor(F.col("__v") / 100), sums={"__upto": F.col("__n")})
        scored = ranked.select(name, (1 + F.floor(5 * (F.col("__upto") - F.col("__n")) / F.lit(n))).cast("int").alias(score))
        # Stored, so that Spark can split the join at a value that very many users have.
        users = users.join(scored.checkpoint(), name)
    return users.select("user_id", "recency_days", "orders", "revenue", "r_score", "f_score", "m_score")


def compact_events(log: DataFrame) -> DataFrame:
    """Log rows without repeated events: of equal rows that with the smallest id, and how many there were."""
    same = log.groupBy("user_id", "event_name", "properties", "timestamp").agg(F.min("id").alias("id"), F.count("*").alias("copies"))
    return same.select("id", "user_id", "event_name", "properties", "timestamp", "copies")


COMPACT_EVENTS_SQL = """
SELECT min(id) AS id, user_id, event_name, properties, "timestamp", count(*) AS copies
FROM user_event_log GROUP BY user_id, event_name, properties, "timestamp"
"""
