"""Live per-user state: field-level upserts, lookups and the risk dashboard.

The live jobs write partial rows (only the fields they own) to a change log.
The current state takes, per user and field, the value of the latest write
that set it, so writers never undo each other and nothing expires.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retentia.functions.ids import as_profile_id, strip, user_text
from retentia.operators.models import LinearModel
from retentia.operators.profiles import rank_by_login

STATE_FIELDS = [
    "event_count", "last_event_time", "churn_score", "cart_abandon_score", "cart_items",
    "cart_value_sum", "cart_last_update", "cart_abandon_alerted_at",
]


def live_state_upsert(writes: DataFrame, order: str = "write_id") -> DataFrame:
    """One current row per user: each field from its latest non-null write.

    Write order is ``order`` (the change log's sequence), not wall-clock time.
    A grouped aggregation with partial aggregation, so a busy user does not
    concentrate in one task.
    """
    aggs = [
        F.expr(f"max_by({f}, {order}) FILTER (WHERE {f} IS NOT NULL)").alias(f) for f in STATE_FIELDS
    ]
    return writes.groupBy("user_id").agg(*aggs)


LIVE_STATE_UPSERT_SQL = "SELECT user_id, " + ", ".join(
    f"arg_max({f}, write_id) FILTER (WHERE {f} IS NOT NULL) AS {f}" for f in STATE_FIELDS
) + " FROM live_state_writes GROUP BY user_id"


def risk_level(score, found=None):
    """high above 0.7, low otherwise, unknown without a score (null when not found)."""
    band = F.when(score.isNull(), F.lit("unknown")).when(score > F.lit(0.7), F.lit("high")).otherwise(
        F.lit("low")
    )
    return band if found is None else F.when(found, band)


def live_score_lookup(requests: DataFrame, state: DataFrame) -> DataFrame:
    """Answer each score request from live state, with a risk band or not found."""
    r = requests.select("request_id", strip(F.col("user_id")).alias("user_id"))
    s = state.select(
        "user_id", "event_count", "churn_score", "cart_abandon_score", "cart_items", "cart_value_sum",
        F.lit(True).alias("__found"),
    )
    j = r.join(s, "user_id", "left")
    found = F.coalesce(F.col("__found"), F.lit(False))
    return j.select(
        "request_id", "user_id", found.alias("found"), "event_count", "churn_score",
        "cart_abandon_score", "cart_items", "cart_value_sum",
        risk_level(F.col("churn_score"), found).alias("risk_level"),
    )


LIVE_SCORE_LOOKUP_SQL = r"""
WITH s AS (""" + LIVE_STATE_UPSERT_SQL + r"""),
r AS (SELECT request_id, regexp_replace(user_id, '^\s+|\s+$', '', 'g') AS user_id FROM score_requests)
SELECT r.request_id, r.user_id, s.user_id IS NOT NULL AS found, s.event_count, s.churn_score,
  s.cart_abandon_score, s.cart_items, s.cart_value_sum,
  CASE WHEN s.user_id IS NULL THEN NULL WHEN s.churn_score IS NULL THEN 'unknown'
       WHEN s.churn_score > 0.7 THEN 'high' ELSE 'low' END AS risk_level
FROM r LEFT JOIN s ON r.user_id = s.user_id
"""


def stored_score_lookup(requests: DataFrame, profiles: DataFrame) -> DataFrame:
    """Answer requests naming a profile id with its email and last batch score."""
    r = requests.select("request_id", as_profile_id(strip(F.col("user_id"))).alias("id")).filter(
        F.col("id").isNotNull()
    )
    j = r.join(profiles.select("id", "email", "churn_score"), "id", "inner")
    return j.select("request_id", F.col("id").alias("user_id"), "email", "churn_score")


STORED_SCORE_LOOKUP_SQL = r"""
WITH r AS (SELECT request_id, regexp_replace(user_id, '^\s+|\s+$', '', 'g') AS u FROM score_requests)
SELECT r.request_id, p.id AS user_id, p.email, p.churn_score
FROM r JOIN user_profiles p ON regexp_matches(r.u, '^-?[0-9]+$') AND TRY_CAST(r.u AS BIGINT) = p.id
"""


def risk_dashboard(profiles: DataFrame, state: DataFrame, k: int | None = None) -> DataFrame:
    """Every profile with email, last login, live churn score and band, latest login first.

    With live state and no churn score the score shows 0.0 and band low;
    without live state the score is null and the band unknown.
    """
    s = state.select(F.col("user_id").alias("__uid"), F.col("churn_score").alias("__cs"), F.lit(True).alias("__has"))
    p = profiles.select("id", "email", "last_login", user_text(F.col("id")).alias("__uid"))
    j = p.join(s, "__uid", "left")
    has = F.coalesce(F.col("__has"), F.lit(False))
    score = F.when(has, F.coalesce(F.col("__cs"), F.lit(0.0)))
    rows = j.select(
        "id", "email", "last_login", score.alias("churn_score"),
        F.when(has, risk_level(F.coalesce(F.col("__cs"), F.lit(0.0)))).otherwise(F.lit("unknown")).alias(
            "risk_level"
        ),
    )
    ranked = rank_by_login(rows, k)
    return ranked.select("rank", "id", "email", "last_login", "churn_score", "risk_level")


RISK_DASHBOARD_SQL = r"""
WITH s AS (""" + LIVE_STATE_UPSERT_SQL + r""")
SELECT CAST(row_number() OVER (ORDER BY p.last_login DESC NULLS FIRST, p.id) AS INTEGER) AS rank,
  p.id, p.email, p.last_login,
  CASE WHEN s.user_id IS NOT NULL THEN coalesce(s.churn_score, 0.0) END AS churn_score,
  CASE WHEN s.user_id IS NULL THEN 'unknown' WHEN coalesce(s.churn_score, 0.0) > 0.7 THEN 'high' ELSE 'low' END
    AS risk_level
FROM user_profiles p LEFT JOIN s ON CAST(p.id AS VARCHAR) = s.user_id
"""


def rollout(scores: DataFrame, model: LinearModel) -> DataFrame:
    """Each user's last live features with the current score and that of a new activity model, and both risk bands."""
    last = F.max_by(F.struct("event_count", "gap_hours", "churn_score"), F.struct("ingest_ts", "partition", "offset"))
    users = scores.groupBy("user_id").agg(last.alias("s")).select("user_id", "s.*")
    users = users.withColumn("new_score", model.probability({"avg_time_diff_hours": F.col("gap_hours")}))
    return users.withColumns({"risk_level": risk_level(F.col("churn_score")), "new_risk_level": risk_level(F.col("new_score"))})


def dashboard_rows(profiles: DataFrame, state: DataFrame) -> DataFrame:
    """Every profile with its live churn state, the time of its last cart alert and its risk band."""
    kept = ["id", "email", "signup_date", "last_login", "total_orders", "total_spent", "cart_events", "items_added", "cart_value_sum", "had_checkout"]
    live = state.select("user_id", "event_count", "churn_score", "cart_abandon_alerted_at")
    rows = profiles.select(*kept).join(live, user_text(F.col("id")) == F.col("user_id"), "left")
    return rows.select(*kept, "event_count", "churn_score", "cart_abandon_alerted_at", risk_level(F.col("churn_score")).alias("risk_level"))
