"""Gather the alerts of the batch and live jobs into the append-only outbox."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retentia import config as C
from retentia.operators import alerts, live, models, sessions, user_log


def all_alerts(log: DataFrame, stored_profiles: DataFrame, parsed: DataFrame, as_of: str | datetime,
               churn_model: models.LinearModel, cart_model: models.LinearModel,
               window_seconds: float = C.CART_TIMER_SECONDS) -> DataFrame:
    """Outbox rows of the churn, cart-session, low-score and cart-timer alerts."""
    feats = user_log.event_features(log, as_of)
    churn = alerts.churn_alerts(
        feats.select("user_id", churn_model.probability().alias("churn_probability")),
        stored_profiles, C.CHURN_ALERT_THRESHOLD,
    )
    frame = sessions.cart_training_frame(log, as_of, C.CART_CUTOFF_MINUTES)
    cart = alerts.cart_alerts(
        frame.select("user_id", "session_no", cart_model.probability().alias("abandon_prob")),
        stored_profiles, C.CART_ALERT_THRESHOLD,
    )
    scored = live.churn_scores(parsed)
    low = scored.filter(F.col("churn_score") < F.lit(C.LOW_SCORE_THRESHOLD))
    timeline = live.cart_timeline(parsed, window_seconds, live.EVERY)
    timers = live.cart_abandonment(timeline, cart_model)
    return (
        alerts.churn_outbox(churn, as_of)
        .unionByName(alerts.cart_session_outbox(cart, as_of))
        .unionByName(alerts.low_score_outbox(low))
        .unionByName(alerts.cart_timer_outbox(timers))
    )


def append_alerts(rows: DataFrame, outbox: str) -> int:
    """Append alerts not yet in the outbox; a rerun appends nothing."""
    return alerts.append_to_outbox(rows, outbox)
