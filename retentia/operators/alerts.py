"""Alerts of the batch and live jobs, and their rows in the append-only outbox.

Every alert becomes one outbox row with a kind, the user, a score, a time, a
readable subject and body, and an ``alert_id`` hashed from what identifies
the alert, so a rerun over the same input produces the same ids and appends
nothing twice.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from retentia.functions.timecols import instant
from retentia.operators.profiles import with_profile_email

OUTBOX_COLUMNS = ["alert_id", "kind", "user_id", "score", "alert_at", "subject", "body"]


def churn_alerts(scores: DataFrame, profiles: DataFrame, threshold: float = 0.8, below: bool = False) -> DataFrame:
    """Users at or above the churn threshold (below=True: under it) who have a profile."""
    p = F.col("churn_probability")
    hit = scores.filter(p < F.lit(threshold) if below else p >= F.lit(threshold))
    j = with_profile_email(hit, profiles)
    return j.select(F.col("user_id").cast("long").alias("user_id"), "email", "churn_probability")


def cart_alerts(session_scores: DataFrame, profiles: DataFrame, threshold: float = 0.75) -> DataFrame:
    """Sessions scored at or above the threshold whose user has a profile."""
    hit = session_scores.filter(F.col("abandon_prob") >= F.lit(threshold))
    j = with_profile_email(hit, profiles)
    return j.select("user_id", "session_no", "email", "abandon_prob")


def low_score_alerts(scored_events: DataFrame, threshold: float = 0.08) -> DataFrame:
    """Live-scored events with a churn score strictly below the threshold."""
    return scored_events.filter(F.col("churn_score") < F.lit(threshold)).select(
        "partition", "offset", "user_id", "event_count", "gap_hours", "churn_score"
    )


def _fmt(score: Column, places: int = 4) -> Column:
    # Rounded as a decimal, so half-way values round up everywhere.
    rounded = F.round(score.try_cast("decimal(38,12)"), places).cast(f"decimal(38,{places})").cast("string")
    return F.coalesce(rounded, score.cast("string"), F.lit("n/a"))


def outbox_rows(
    alerts: DataFrame, kind: str, user: Column, score: Column, at: Column, subject: Column, body: Column,
    identity: list[Column],
) -> DataFrame:
    """Outbox rows for one kind of alert; ``identity`` names one alert uniquely."""
    key = F.concat_ws("|", F.lit(kind), *[c.cast("string") for c in identity])
    return alerts.select(
        F.sha2(key, 256).alias("alert_id"),
        F.lit(kind).alias("kind"),
        user.cast("string").alias("user_id"),
        score.cast("double").alias("score"),
        at.alias("alert_at"),
        subject.alias("subject"),
        body.alias("body"),
    )


OUTBOX_PARTITION = "alert_date"


def append_to_outbox(rows: DataFrame, outbox: str) -> int:
    """Append alert rows not yet in the outbox, partitioned by alert date; a rerun adds nothing."""
    from retentia.sources import sinks

    dated = rows.withColumn(OUTBOX_PARTITION, F.to_date(F.col("alert_at")))
    return sinks.append_new(dated, outbox, "alert_id", OUTBOX_PARTITION)


def churn_outbox(alerts: DataFrame, as_of: str | datetime) -> DataFrame:
    at = instant(as_of)
    u = F.col("user_id").cast("string")
    return outbox_rows(
        alerts, "churn", u, F.col("churn_probability"), at,
        F.concat(F.lit("We miss you, user "), u),
        F.concat(F.lit("User "), u, F.lit(" <"), F.col("email"), F.lit("> has churn probability "),
                 _fmt(F.col("churn_probability")), F.lit("; send a re-engagement offer.")),
        [u, at],
    )


def cart_session_outbox(alerts: DataFrame, as_of: str | datetime) -> DataFrame:
    at = instant(as_of)
    u = F.col("user_id")
    return outbox_rows(
        alerts, "cart_session", u, F.col("abandon_prob"), at,
        F.concat(F.lit("Items left in the cart of user "), u),
        F.concat(F.lit("Session "), F.col("session_no").cast("string"), F.lit(" of user "), u, F.lit(" <"),
                 F.col("email"), F.lit("> has abandonment probability "), _fmt(F.col("abandon_prob")), F.lit(".")),
        [u, F.col("session_no"), at],
    )


def low_score_outbox(alerts: DataFrame) -> DataFrame:
    """Needs ingest_ts and topic on the alert rows."""
    u = F.col("user_id")
    return outbox_rows(
        alerts, "low_score", u, F.col("churn_score"), F.col("ingest_ts"),
        F.concat(F.lit("Low churn score for user "), u),
        F.concat(F.lit("User "), u, F.lit(" scored "), _fmt(F.col("churn_score")), F.lit(" after "),
                 F.col("event_count").cast("string"), F.lit(" events, "),
                 _fmt(F.col("gap_hours"), 2), F.lit(" h since the last.")),
        [F.col("topic"), F.col("partition"), F.col("offset")],
    )


def cart_timer_outbox(alerts: DataFrame) -> DataFrame:
    u = F.col("user_id")
    return outbox_rows(
        alerts, "cart_timer", u, F.col("abandon_prob"), F.col("fired_at"),
        F.concat(F.lit("Cart abandoned by user "), u),
        F.concat(F.lit("User "), u, F.lit(" left "), F.col("items").cast("string"), F.lit(" items worth "),
                 _fmt(F.col("cart_value"), 2),
                 F.lit(" in the cart; abandonment probability "), _fmt(F.col("abandon_prob")), F.lit(".")),
        [u, F.col("fired_at")],
    )


def churn_alerts_sql(scores_sql: str, threshold: float) -> str:
    """SQL for churn_alerts given SQL of the scores (user_id, churn_probability)."""
    return f"""
WITH s AS ({scores_sql})
SELECT p.id AS user_id, p.email, s.churn_probability
FROM s JOIN user_profiles p
  ON regexp_matches(s.user_id, '^-?[0-9]+$') AND TRY_CAST(s.user_id AS BIGINT) = p.id
WHERE s.churn_probability >= {threshold}
"""


def cart_alerts_sql(scores_sql: str, threshold: float) -> str:
    """SQL for cart_alerts given SQL of the session scores."""
    return f"""
WITH s AS ({scores_sql})
SELECT s.user_id, s.session_no, p.email, s.abandon_prob
FROM s JOIN user_profiles p
  ON regexp_matches(s.user_id, '^-?[0-9]+$') AND TRY_CAST(s.user_id AS BIGINT) = p.id
WHERE s.abandon_prob >= {threshold}
"""
