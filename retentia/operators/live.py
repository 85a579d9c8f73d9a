"""Batch forms of the live jobs over parsed topic records.

The live jobs process each user's records in arrival order: ``ingest_ts``,
then topic, partition and offset. Their results are computed here with
bucketed ordered scans, so a replay of the topics gives exactly what the
streaming jobs emit, without putting a busy user in one task.

Cart timers are rows too: each cart event adds a timer row at its arrival
plus the window, ordered after any record at the same instant.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from retentia.functions.timecols import fractional_hours, hour_bucket
from retentia.operators.ingest import USER_TOPIC
from retentia.operators.models import LIVE_CHURN_MODEL, LinearModel
from retentia.operators.ordered import ordered_scan
from retentia.operators.sessions import cart_measures

# When a cart's timers fire: each cart event's own, or only that of the newest cart event.
EVERY = "every"
LATEST = "latest"
ARRIVAL = ["ingest_ts", "partition", "offset"]


# ------------------------------------------------------------ churn


def live_churn_features(parsed: DataFrame) -> DataFrame:
    """Per user-topic record: running event count and hours since the previous arrival."""
    return running_counts(churn_records(parsed))


def churn_records(parsed: DataFrame) -> DataFrame:
    """The user-topic records that the churn features count."""
    return parsed.filter(F.col("topic") == USER_TOPIC).select(
        "topic", "partition", "offset", "ingest_ts", "user_id", "event_name", "ts"
    )


def running_counts(records: DataFrame, weight: Column | None = None, keep: Sequence[str] = ()) -> DataFrame:
    """Running event count and gap per record.

    ``weight`` is how many events a row stands for (one); ``keep`` names further columns to return.
    """
    s = ordered_scan(
        records,
        key=["user_id"],
        order=ARRIVAL,
        bucket=hour_bucket(F.col("ingest_ts")),
        sums={"event_count": F.lit(1).cast("long") if weight is None else weight},
        lags={"prev_ts": F.col("ts")},
        merge=True,
    )
    gap = F.coalesce(fractional_hours(F.col("prev_ts"), F.col("ts")), F.lit(0.0))
    return s.select(
        "topic", "partition", "offset", "ingest_ts", "user_id", "event_name", "ts",
        F.col("event_count").cast("long").alias("event_count"), gap.alias("gap_hours"), *keep,
    )


def churn_scores(parsed: DataFrame, model: LinearModel = LIVE_CHURN_MODEL) -> DataFrame:
    """Each user-topic record scored from its running count and last gap."""
    f = live_churn_features(parsed)
    return f.withColumn("churn_score", model.probability())


def latest_user_state(scores: DataFrame) -> DataFrame:
    """Per user, the count, event time and score left by the last-arrived record."""
    last = F.max_by(F.struct("event_count", "ts", "churn_score"), F.struct(*ARRIVAL))
    return scores.groupBy("user_id").agg(last.alias("s")).select(
        "user_id",
        F.col("s.event_count").alias("event_count"),
        F.col("s.ts").alias("last_event_time"),
        F.col("s.churn_score").alias("churn_score"),
    )


# ------------------------------------------------------------ cart

CART_ORDER = ["time", "k", "topic", "partition", "offset", "sub"]


def cart_records(parsed: DataFrame) -> DataFrame:
    m = cart_measures(
        parsed.select("topic", "partition", "offset", "ingest_ts", "user_id", "event_name", "ts", "properties")
    )
    kind = F.when(F.col("is_cart"), F.lit("C")).when(F.col("is_purchase"), F.lit("P")).otherwise(F.lit("O"))
    return m.select(
        "user_id", F.col("ingest_ts").alias("time"), F.lit(0).alias("k"), "topic", "partition", "offset",
        F.lit(0).alias("sub"), kind.alias("kind"), "qty", "cart_value", "event_name", "ts",
    )


def cart_timeline(parsed: DataFrame, window_seconds: float = 6, mode: str = EVERY) -> DataFrame:
    """Every record and every fired timer of each user's cart, with the cart after it.

    Rows: kind C/P/O for records (cart activity, purchase, other) and T for a
    fired timer; ``items``, ``cart_value`` and ``cart_events`` are the cart
    state right after the row (for T: just before it is cleared).
    ``mode`` is ``every`` (each cart event's timer fires) or ``latest`` (only
    the newest cart event's timer counts).
    """
    return replay_carts(cart_records(parsed), window_seconds, mode)


def replay_carts(records: DataFrame, window_seconds: float, mode: str, earlier: DataFrame | None = None) -> DataFrame:
    """The cart timeline of ``records``, whose users all start with an empty cart.

    ``earlier`` holds cart events from before that start whose timers may still be due.
    """
    from retentia.session import ship_worker_code

    ship_worker_code()
    window = F.make_dt_interval(secs=F.lit(float(window_seconds)))
    # The records feed several scans; materialise them once in the shared
    # checkpoint folder instead of parsing the topics again for each.
    if earlier is None:
        timers = rec = records.checkpoint(eager=True)
    else:
        both = records.withColumn("__earlier", F.lit(False)).unionByName(earlier.withColumn("__earlier", F.lit(True)))
        both = both.checkpoint(eager=True)
        rec, timers = both.where("not __earlier").drop("__earlier"), both.drop("__earlier")
    timers = _timer_rows(timers.filter(F.col("kind") == "C"), window)
    fired = _fired_latest(rec, window) if mode == LATEST else _fired_every(rec, timers, window)
    return _timeline(rec, fired.checkpoint(eager=True), mode)


def _timer_rows(cart: DataFrame, window) -> DataFrame:
    return cart.select(
        "user_id", (F.col("time") + window).alias("time"), F.lit(1).alias("k"), "topic", "partition", "offset",
        F.lit(0).alias("sub"), F.lit("T").alias("kind"), F.lit(0).cast("long").alias("qty"),
        F.lit(0.0).alias("cart_value"), F.lit(None).cast("string").alias("event_name"),
        F.lit(None).cast("timestamp").alias("ts"),
    )


def _bucket():
    return hour_bucket(F.col("time"))


def _fired_latest(rec: DataFrame, window: Column) -> DataFrame:
    """A cart event's timer fires when the next cart event or purchase arrives after it is due, or never."""
    cp = rec.filter(F.col("kind").isin("C", "P"))
    following = ordered_scan(
        cp, ["user_id"], CART_ORDER, -_bucket(), lags={"next_time": F.col("time")}, descending=True,
        merge=True,
    )
    due = F.col("time") + window
    last = following.filter((F.col("kind") == "C") & (F.col("next_time").isNull() | (F.col("next_time") > due)))
    return _timer_rows(last.drop("next_time"), window)


def _fired_every(rec: DataFrame, timers: DataFrame, window: Column) -> DataFrame:
    """Timers that find items in the cart, when each cart event has one.

    Without negative quantities these are the timers whose latest earlier row
    among cart events that add items, purchases and timers is a cart event.
    Users with a negative quantity have their carts counted burst by burst.
    """
    adds = rec.filter(((F.col("kind") == "C") & (F.col("qty") > 0)) | (F.col("kind") == "P"))
    marks = adds.unionByName(timers)
    # The records are materialised, so looking for such users is a short scan that mostly saves the second way.
    negative = rec.filter((F.col("kind") == "C") & (F.col("qty") < 0)).select("user_id")
    some = not negative.isEmpty()
    if some:
        # Adaptive execution broadcasts these users when they are few and splits skewed ones otherwise.
        negative = negative.distinct()
        marks = marks.join(negative, "user_id", "left_anti")
    before = ordered_scan(marks, ["user_id"], CART_ORDER, _bucket(), lags={"prev_kind": F.col("kind")}, merge=True)
    fired = before.filter((F.col("kind") == "T") & (F.col("prev_kind") == "C")).drop("prev_kind")
    if some:
        fired = fired.unionByName(_fired_in_bursts(
            rec.join(negative, "user_id", "left_semi"), timers.join(negative, "user_id", "left_semi"), window
        ))
    return fired


def _fired_in_bursts(rec: DataFrame, timers: DataFrame, window: Column) -> DataFrame:
    """Fired timers of carts with negative quantities, by counting the items of each burst in order.

    A cart holds no items after a purchase, nor once more than the window has
    passed without a cart event: the last timer has emptied it or found none.
    So a burst of cart events between such places is counted on its own, and
    no group holds more than one burst of one user.
    """
    carts = ordered_scan(
        rec.filter(F.col("kind") == "C"), ["user_id"], CART_ORDER, _bucket(), lags={"earlier": F.col("time")},
        merge=True,
    )
    pause = F.col("earlier").isNull() | (F.col("earlier") + window < F.col("time"))
    rows = (
        carts.withColumn("starts", pause.cast("long")).drop("earlier")
        .unionByName(rec.filter(F.col("kind") == "P").withColumn("starts", F.lit(1).cast("long")))
        .unionByName(timers.withColumn("starts", F.lit(0).cast("long")))
    )
    numbered = ordered_scan(rows, ["user_id"], CART_ORDER, _bucket(), sums={"burst": F.col("starts")}, merge=True)
    columns = timers.columns

    def count(pdf):
        pdf = pdf.sort_values(CART_ORDER, kind="stable")
        items, fired = 0, []
        for kind, qty in zip(pdf["kind"], pdf["qty"]):
            fired.append(kind == "T" and items != 0)
            items = items + qty if kind == "C" else 0 if fired[-1] else items
        return pdf.loc[fired, columns]

    return numbered.filter(F.col("kind") != "P").groupBy("user_id", "burst").applyInPandas(count, timers.schema)


def _timeline(rec: DataFrame, fired: DataFrame, mode: str) -> DataFrame:
    """The cart after each record and before each fired timer clears it."""
    resets = fired.withColumn("sub", F.lit(1)).withColumn("kind", F.lit("R"))
    rows = rec.unionByName(fired).unionByName(resets)
    is_c = F.col("kind") == "C"
    s2 = ordered_scan(
        rows, ["user_id"], CART_ORDER, _bucket(),
        sums={
            "items": F.when(is_c, F.col("qty")).otherwise(F.lit(0)).cast("long"),
            "cart_value": F.when(is_c, F.col("cart_value")).otherwise(F.lit(0.0)),
            "cart_events": F.when(is_c, F.lit(1)).otherwise(F.lit(0)).cast("long"),
        },
        resets=F.col("kind").isin("P", "R"),
        merge=True,
    )
    out = s2.filter(F.col("kind") != "R")
    if mode == LATEST:
        # A firing with an empty cart clears it but raises nothing.
        out = out.filter((F.col("kind") != "T") | (F.col("items") != 0))
    return out.select(*_TIMELINE_COLUMNS)


_TIMELINE_COLUMNS = [
    "user_id", "time", "k", "topic", "partition", "offset", "sub", "kind", "event_name", "ts",
    "items", "cart_value", "cart_events",
]


def cart_state(timeline: DataFrame) -> DataFrame:
    """The cart after each record (stream_cart_state)."""
    return timeline.filter(F.col("kind") != "T").select(
        "partition", "offset", "topic", "user_id", "event_name", "items", "cart_value", "ts"
    )


def cart_timer_alerts(timeline: DataFrame) -> DataFrame:
    """Fired timers with the cart they cleared."""
    return timeline.filter(F.col("kind") == "T").select(
        "user_id", F.col("time").alias("fired_at"), "items", "cart_value"
    )


def cart_features() -> dict:
    """Cart model features bound by name to the live cart state."""
    return {
        "cart_events": F.col("cart_events"),
        "items_added": F.col("items"),
        "cart_value_sum": F.col("cart_value"),
        "had_checkout": (F.col("cart_events") > 0).cast("int"),
    }


def cart_scores(timeline: DataFrame, model: LinearModel) -> DataFrame:
    """Abandonment probability after every cart event; purchases publish nothing."""
    return timeline.filter(F.col("kind") == "C").select(
        "topic", "partition", "offset", "user_id", "items", "cart_value",
        model.probability(cart_features()).alias("abandon_prob"),
        F.col("ts").alias("cart_last_update"),
    )


def cart_abandonment(timeline: DataFrame, model: LinearModel, min_score: float | None = None) -> DataFrame:
    """Alerts of fired timers with the cart's abandonment probability before clearing."""
    out = timeline.filter(F.col("kind") == "T").select(
        "user_id", F.col("time").alias("fired_at"), "items", "cart_value",
        model.probability(cart_features()).alias("abandon_prob"),
    )
    if min_score is not None:
        out = out.filter(F.col("abandon_prob") >= F.lit(min_score))
    return out


def _live_churn_features_sql() -> str:
    from retentia.operators.ingest import parse_topic_messages_sql

    return (
        "SELECT topic, \"partition\", \"offset\", ingest_ts, user_id, event_name, ts,"
        " row_number() OVER w AS event_count,"
        " coalesce((epoch_us(ts) - epoch_us(lag(ts) OVER w)) / 3600000000.0, 0.0) AS gap_hours"
        " FROM (" + parse_topic_messages_sql("ok") + ") WHERE topic = 'user_events'"
        " WINDOW w AS (PARTITION BY user_id ORDER BY ingest_ts, \"partition\", \"offset\")"
    )


# SQL over a view named topic_messages: running count and gap per user-topic record.
LIVE_CHURN_FEATURES_SQL = _live_churn_features_sql()
