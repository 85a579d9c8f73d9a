"""Each query with reference SQL equals that SQL on the stored tables.

The SQL is written independently of the Spark code (DuckDB dialect) and
states what each query returns; both run over the same Parquet tables.
"""

from __future__ import annotations

import os

import pytest

from helpers import assert_same, duck
from retentia import config as C
from retentia.operators import ingest, live, live_state, models, profiles, reports, sessions, typed, user_log
from retentia.plans import jobs
from retentia.streaming import profiles as stream_profiles

AS_OF = f"TIMESTAMPTZ '{C.DEFAULT_AS_OF}'"
P = {"as_of": AS_OF, "days": C.RECENT_DAYS, "churn_days": C.CHURN_DAYS, "cutoff": float(C.CART_CUTOFF_MINUTES)}
OK = ingest.parse_topic_messages_sql("ok")


def _churn_scores():
    return ("SELECT user_id, " + models.linear_score_sql(models.DEFAULT_CHURN_MODEL, "churn_probability")
            + " FROM (" + user_log.EVENT_FEATURES_SQL.format(**P) + ")")


def _cart_scores():
    return ("SELECT user_id, session_no, " + models.linear_score_sql(models.DEFAULT_CART_MODEL, "abandon_prob")
            + " FROM (" + sessions.CART_TRAINING_FRAME_SQL.format(**P) + ")")


def _live(cols: str, cond: str = "TRUE") -> str:
    return (f"SELECT {cols} FROM (SELECT *, " + models.linear_score_sql(models.LIVE_CHURN_MODEL, "churn_score")
            + " FROM (" + live.LIVE_CHURN_FEATURES_SQL + f")) WHERE {cond}")


CASES = {
    "recent_events": (jobs.recent_events, user_log.RECENT_EVENTS_SQL.format(**P)),
    "distinct_users": (jobs.distinct_users, user_log.DISTINCT_USERS_SQL),
    "first_last_event": (jobs.first_last_event, user_log.FIRST_LAST_EVENT_SQL),
    "event_features": (jobs.event_features, user_log.EVENT_FEATURES_SQL.format(**P)),
    "churn_training_frame": (jobs.churn_training_frame, user_log.CHURN_TRAINING_FRAME_SQL.format(**P)),
    "search_events": (jobs.search_events, user_log.search_events_sql(
        jobs.SEARCH_NAMES, jobs.SEARCH_FROM, jobs.SEARCH_TO, jobs.SEARCH_QUERY)),
    "sessionize": (jobs.sessionize, "SELECT id, user_id, session_no FROM (" + sessions.SESSIONIZE_SQL.format(**P) + ")"),
    "cart_sessions": (jobs.cart_sessions, sessions.CART_SESSIONS_SQL.format(**P)),
    "cart_training_frame": (jobs.cart_training_frame, sessions.CART_TRAINING_FRAME_SQL.format(**P)),
    "running_cart": (jobs.running_cart, sessions.RUNNING_CART_SQL),
    "parse_topic_messages": (jobs.parse_topic_messages, OK),
    "quarantine_messages": (jobs.quarantine_messages, ingest.parse_topic_messages_sql("bad")),
    "collect_requests": (jobs.collect_requests, ingest.COLLECT_REQUESTS_SQL),
    "collector_receipts": (jobs.collector_receipts, ingest.COLLECTOR_RECEIPTS_SQL),
    "profile_features": (jobs.profile_features, profiles.PROFILE_FEATURES_SQL.format(**P)),
    "search_users": (jobs.search_users, profiles.search_users_sql(jobs.SEARCH_ACTIVE, jobs.SEARCH_EMAIL)),
    "users_by_last_login": (jobs.users_by_last_login, profiles.USERS_BY_LAST_LOGIN_SQL),
    "cart_history": (jobs.cart_history, profiles.CART_HISTORY_SQL.format(k=100)),
    "register_users": (jobs.register_users, profiles.register_users_sql(ingest.PARSE_TOPIC_MESSAGES_SQL_BASE)),
    "import_users": (jobs.import_users, profiles.IMPORT_USERS_SQL),
    "live_state_upsert": (jobs.live_state_upsert, live_state.LIVE_STATE_UPSERT_SQL),
    "live_score_lookup": (jobs.live_score_lookup, live_state.LIVE_SCORE_LOOKUP_SQL),
    "stored_score_lookup": (jobs.stored_score_lookup, live_state.STORED_SCORE_LOOKUP_SQL),
    "risk_dashboard": (jobs.risk_dashboard, live_state.RISK_DASHBOARD_SQL),
    "score_churn": (jobs.score_churn, _churn_scores()),
    "apply_churn_scores": (jobs.apply_churn_scores, profiles.apply_churn_scores_sql(_churn_scores(), C.INACTIVE_THRESHOLD)),
    "score_cart_sessions": (jobs.score_cart_sessions, _cart_scores()),
    "live_churn_features": (jobs.live_churn_features, _live('"partition", "offset", user_id, event_count, gap_hours')),
    "stream_churn_scores": (jobs.stream_churn_scores, _live(
        '"partition", "offset", user_id, event_name, event_count, gap_hours, churn_score, ts')),
    "low_score_alerts": (jobs.low_score_alerts, _live(
        '"partition", "offset", user_id, event_count, gap_hours, churn_score', f"churn_score < {C.LOW_SCORE_THRESHOLD}")),
    "typed_purchases": (jobs.typed_purchases, typed.typed_purchases_sql(OK)),
    "purchase_lines": (jobs.purchase_lines, typed.purchase_lines_sql(OK)),
    "typed_cart_events": (jobs.typed_cart_events, typed.typed_cart_events_sql(OK)),
    "event_context": (jobs.event_context, typed.event_context_sql(ingest.PARSE_TOPIC_MESSAGES_SQL_BASE)),
    "stream_user_profiles": (jobs.stream_user_profiles, stream_profiles.stream_profiles_sql(OK, "user_events")),
    "daily_cart_funnel": (jobs.daily_cart_funnel, reports.DAILY_CART_FUNNEL_SQL),
    "quarantine_summary": (jobs.quarantine_summary, reports.quarantine_summary_sql(ingest.parse_topic_messages_sql("bad"))),
    "risk_band_summary": (jobs.risk_band_summary, reports.risk_band_summary_sql(live_state.LIVE_STATE_UPSERT_SQL)),
}


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_query_equals_sql(spark, data_dir, name, scale, scratch):
    folder = os.path.join(data_dir, scale)
    job, sql = CASES[name]
    kwargs = {}
    if name in ("import_users", "live_state_upsert", "apply_churn_scores", "low_score_alerts"):
        kwargs["store"] = scratch
    if name == "stream_user_profiles":
        kwargs["out"] = scratch
    assert_same(job(spark, folder, **kwargs), sql, duck(folder))
