"""Churn prediction tested on the past: features known at a cutoff against who stayed away afterwards."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timedelta, timezone

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retentia.functions.timecols import instant, whole_days
from retentia.operators import models
from retentia.operators.user_log import identified

FEATURES = ["days_since_last_login", "purchase_frequency"]
AWAY_DAYS = 30


def _utc(text: str) -> datetime:
    t = datetime.fromisoformat(text.replace("Z", "+00:00"))
    return t.replace(tzinfo=timezone.utc) if t.tzinfo is None else t


def features_at(log: DataFrame, cutoffs: Sequence[str], away_days: int = AWAY_DAYS) -> DataFrame:
    """Per cutoff and user seen before it: the features known then, and whether the user lapsed.

    The log is read and grouped once for all cutoffs.
    """
    ts, known, rows = F.col("timestamp"), [], []
    for k, cutoff in enumerate(cutoffs):
        t = instant(_utc(cutoff))
        until = instant(_utc(cutoff) + timedelta(days=away_days))
        known += [
            F.count_if(ts < t).alias(f"n{k}"), F.max(F.when(ts < t, ts)).alias(f"last{k}"),
            F.count_if((ts >= t) & (ts < until)).alias(f"back{k}"),
        ]
        rows.append(F.struct(
            t.alias("cutoff"), F.col(f"n{k}").alias("n"), whole_days(F.col(f"last{k}"), t).alias(FEATURES[0]),
            (F.col(f"n{k}") / F.greatest(F.lit(1), whole_days(F.col("first"), t))).alias(FEATURES[1]),
            (F.col(f"back{k}") == 0).cast("int").alias("lapsed"),
        ))
    users = identified(log.select("user_id", "timestamp")).groupBy("user_id").agg(F.min("timestamp").alias("first"), *known)
    return users.select("user_id", F.explode(F.array(*rows)).alias("r")).where("r.n > 0").select("r.cutoff", "user_id", f"r.{FEATURES[0]}", f"r.{FEATURES[1]}", "r.lapsed")


def churn_backtest(log: DataFrame, cutoffs: Sequence[str], reports: str, away_days: int = AWAY_DAYS) -> DataFrame:
    """Features, outcome and, for the last cutoff, the predicted probability that a user lapses.

    The model learns only from earlier cutoffs whose outcome was known by the
    last one; without both outcomes there, nothing is predicted. Its report on the last cutoff is
    written below ``reports``, beside that of always predicting the commoner outcome.
    """
    cutoffs = sorted(cutoffs, key=_utc)
    last = _utc(cutoffs[-1])
    rows = features_at(log, cutoffs, away_days).checkpoint()
    past = rows.where(F.col("cutoff") <= instant(last - timedelta(days=away_days))).where(F.col("cutoff") < instant(last))
    seen = {r[0]: r[1] for r in past.groupBy("lapsed").count().collect()}
    newest = F.col("cutoff") == instant(last)
    if len(seen) < 2:
        return rows.withColumn("churn_probability", F.lit(None).cast("double"))
    model = models.fit_logistic(past, FEATURES, "lapsed")
    rows = rows.withColumn("churn_probability", F.when(newest, model.probability()))
    guesses = {"model": (F.col("churn_probability") > 0.5).cast("int"), "commoner_outcome": F.lit(int(seen[1] > seen[0]))}
    for name, guess in guesses.items():
        judged = rows.where(newest).select("lapsed", guess.alias("prediction"))
        models.classification_report(judged, "lapsed", "prediction").coalesce(1).write.parquet(f"{reports}/{name}")
    return rows
