"""One current live state per user, from what both live jobs made of the topics.

The live jobs keep results that equal those of a batch run over all records
read so far. Their writes to the live state are taken from these results, in
the layout of the stored ``live_state_writes``: a write's id is its position
among its user's results of that job, whatever micro-batch brought the record.
So the state is the same for one batch or many, after a restart or a replay.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retentia.functions.ids import user_text
from retentia.functions.timecols import hour_bucket
from retentia.operators import live, live_state
from retentia.operators.ordered import ordered_scan
from retentia.sources import sinks
from retentia.sources.tables import SCHEMAS
from retentia.streaming.live import cart_tables, churn_tables


def _writes(rows: DataFrame) -> DataFrame:
    """Rows in the stored layout, null in every field that the writer does not set."""
    layout = [c.split(" ") for c in SCHEMAS["live_state_writes"].split(", ")]
    return rows.select(*(
        (F.col(name) if name in rows.columns else F.lit(None)).cast(kind).alias(name) for name, kind in layout
    ))


def churn_writes(results: DataFrame) -> DataFrame:
    """A write for every scored record; its running count is its position."""
    return _writes(results.withColumns({
        "write_id": F.col("event_count"), "writer": F.lit("churn_stream"), "written_at": F.col("ingest_ts"), "last_event_time": F.col("ts"),
    }))


def cart_writes(results: DataFrame) -> DataFrame:
    """A write for every cart event (the cart and its score) and for every alert (its time and score)."""
    # Numbering reads the rows twice, so the current results are worked out once.
    rows = results.where(F.col("kind").isin("C", "T")).checkpoint(eager=True)
    rows = ordered_scan(rows, ["user_id"], live.CART_ORDER, hour_bucket(F.col("time")), sums={"write_id": F.lit(1).cast("bigint")})
    event = F.col("kind") == "C"
    return _writes(rows.select(
        "write_id", "user_id", F.when(event, "cart_stream").otherwise("cart_timer").alias("writer"), F.col("time").alias("written_at"),
        F.col("abandon_prob").alias("cart_abandon_score"), F.when(event, F.col("items")).alias("cart_items"),
        F.when(event, F.col("cart_value")).alias("cart_value_sum"), F.when(event, F.col("ts")).alias("cart_last_update"),
        F.when(~event, F.col("time")).alias("cart_abandon_alerted_at"),
    ))


def store_live_state(spark: SparkSession, churn_out: str, cart_out: str, store: str) -> DataFrame:
    """Stores the writes and the merged state of both jobs as new versions below ``store``; returns the state."""
    writes = churn_writes(churn_tables(spark, churn_out).results()).union(cart_writes(cart_tables(spark, cart_out).results()))
    version = sinks.write_version(writes, f"{store}/live_state_writes")
    state = live_state.live_state_upsert(sinks.read_version(spark, f"{store}/live_state_writes", version))
    version = sinks.write_version(state, f"{store}/live_state")
    return sinks.read_version(spark, f"{store}/live_state", version)


def state_with_email(state: DataFrame, profiles: DataFrame) -> DataFrame:
    """The state of each user with the email of the profile that has this id in plain decimal, and the risk band."""
    emails = profiles.select(user_text(F.col("id")).alias("user_id"), "email")
    return state.join(emails, "user_id", "left").select(
        "user_id", "email", "event_count", "last_event_time", "churn_score", "cart_abandon_score", F.col("cart_items").cast("bigint").alias("cart_items"),
        "cart_value_sum", "cart_last_update", "cart_abandon_alerted_at", live_state.risk_level(F.col("churn_score")).alias("risk_level"),
    )
