"""Retrain while streaming: refresh the models after every N-th event of a topic.

A foreachBatch sink counts the user-topic and cart-topic events seen so far
(the running totals are stored per batch, so a replayed batch reuses the
totals of the batch before it). When a batch carries the total past a
multiple of N, the refresh runs once after the batch. Batches run one after
another, so a refresh is never started while another is running.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retentia.operators import ingest
from retentia.session import stream_partitions
from retentia.sources import sinks

RUN_LOG_SCHEMA = "batch_id long, user_events long, cart_events long, churn_refresh boolean, cart_refresh boolean"


class RetrainTrigger:
    """foreachBatch function that decides and runs the refreshes."""

    def __init__(self, root: str, churn_every: int, cart_every: int,
                 refresh_churn: Callable[[SparkSession], None], refresh_cart: Callable[[SparkSession], None]):
        self.root = root
        self.churn_every, self.cart_every = churn_every, cart_every
        self.refresh_churn, self.refresh_cart = refresh_churn, refresh_cart

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        if batch_id + 1 in sinks.list_versions(spark, self.root):
            return  # replay of a committed batch
        prev = sinks.read_version(spark, self.root, batch_id)
        before_u, before_c = (0, 0)
        if prev is not None:
            r = prev.first()
            before_u, before_c = int(r["user_events"]), int(r["cart_events"])
        counts = batch.agg(
            F.count_if(F.col("topic") == ingest.USER_TOPIC).alias("u"),
            F.count_if(F.col("topic") == ingest.CART_TOPIC).alias("c"),
        ).first()
        after_u, after_c = before_u + int(counts["u"] or 0), before_c + int(counts["c"] or 0)
        churn = after_u // self.churn_every > before_u // self.churn_every
        cart = after_c // self.cart_every > before_c // self.cart_every
        if churn:
            self.refresh_churn(spark)
        if cart:
            self.refresh_cart(spark)
        row = [(batch_id, after_u, after_c, churn, cart)]
        sinks.write_version(spark.createDataFrame(row, RUN_LOG_SCHEMA), self.root, batch_id + 1)


def start_retrain_trigger(spark: SparkSession, parsed: DataFrame, root: str, checkpoint: str,
                          refresh_churn, refresh_cart, churn_every: int = 3, cart_every: int = 5,
                          available_now: bool = True):
    if 0 not in sinks.list_versions(spark, root):
        sinks.write_version(spark.createDataFrame([(-1, 0, 0, False, False)], RUN_LOG_SCHEMA), root, 0)
    w = parsed.writeStream.foreachBatch(
        RetrainTrigger(root, churn_every, cart_every, refresh_churn, refresh_cart)
    ).option("checkpointLocation", checkpoint)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="10 seconds")
    with stream_partitions(spark):
        return w.start()


def run_log(spark: SparkSession, root: str) -> DataFrame:
    """Every batch's decision, oldest first."""
    versions = [v for v in sinks.list_versions(spark, root) if v > 0]
    if not versions:
        return spark.createDataFrame([], RUN_LOG_SCHEMA)
    return spark.read.parquet(*[f"{root}/v={v}" for v in versions])
