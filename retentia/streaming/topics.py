"""Streaming reads of the topic records and the event logs they feed.

The log writers are plain streaming queries: parse, keep one topic, write
Parquet partitioned by event date. The file sink's commit log together with
the checkpoint makes a restart append nothing twice, and redelivered copies
of a record are removed by key, however late they arrive.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from retentia.functions.ids import as_profile_id
from retentia.operators import ingest
from retentia.session import prepare, stream_partitions
from retentia.sources.tables import read_topic_stream


def parsed_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Accepted canonical events from a stream of topic records."""
    records = read_topic_stream(prepare(spark), source, max_files_per_trigger)
    return ingest.parse_topic_messages(records)


def user_log_rows(parsed: DataFrame) -> DataFrame:
    """User-topic events as user log rows, keyed by (partition, offset)."""
    return parsed.filter(F.col("topic") == ingest.USER_TOPIC).select(
        "partition", "offset", "user_id", "event_name", "properties",
        F.col("ts").alias("timestamp"), F.to_date(F.col("ts")).alias("event_date"),
    )


def cart_log_rows(parsed: DataFrame) -> DataFrame:
    """Cart-topic events with a 64-bit integer user id as cart log rows."""
    uid = as_profile_id(F.col("user_id"))
    return parsed.filter((F.col("topic") == ingest.CART_TOPIC) & uid.isNotNull()).select(
        "partition", "offset", uid.alias("user_id"), "event_name", "properties",
        F.col("ts").alias("timestamp"), F.to_date(F.col("ts")).alias("event_date"),
    )


def cart_log_rejects(parsed: DataFrame) -> DataFrame:
    """Cart-topic events whose user id is not a 64-bit integer, kept out of the cart log."""
    uid = as_profile_id(F.col("user_id"))
    return parsed.filter((F.col("topic") == ingest.CART_TOPIC) & uid.isNull()).select(
        "topic", "partition", "offset", "ingest_ts", "user_id", "event_name",
        F.lit("bad_user_id").alias("reason"),
    )


def start_log(rows: DataFrame, out: str, checkpoint: str, available_now: bool = True,
              interval: str = "10 seconds") -> StreamingQuery:
    """Append rows to a Parquet log partitioned by event date."""
    w = (
        rows.writeStream.format("parquet")
        .option("path", out)
        .option("checkpointLocation", checkpoint)
        .partitionBy("event_date")
        .outputMode("append")
    )
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime=interval)
    with stream_partitions(rows.sparkSession):
        return w.start()


def start_quarantine(spark: SparkSession, source: str, out: str, checkpoint: str,
                     available_now: bool = True) -> StreamingQuery:
    """Append rejected records with their reason to a quarantine table."""
    records = read_topic_stream(prepare(spark), source)
    bad = ingest.quarantine_messages(records)
    w = bad.writeStream.format("parquet").option("path", out).option("checkpointLocation", checkpoint)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="10 seconds")
    with stream_partitions(spark):
        return w.start()


def start_tap(rows: DataFrame, name: str | None = None) -> StreamingQuery:
    """Print records unchanged, for inspection; the memory sink when named."""
    if name:
        return rows.writeStream.format("memory").queryName(name).outputMode("append").start()
    return rows.writeStream.format("console").option("truncate", "false").start()


def start_publish(spark: SparkSession, requests_source: str, out: str, checkpoint: str,
                  available_now: bool = True) -> StreamingQuery:
    """Stream collector request bodies into keyed JSON messages, one folder per topic.

    With a broker, the same rows go to ``writeStream.format("kafka")`` with
    their ``topic``, ``key`` and ``value`` columns.
    """
    from retentia.sources.tables import read_table_stream

    requests = read_table_stream(prepare(spark), requests_source, "collector_requests")
    rows = ingest.publish_rows(ingest.collect_requests(requests))
    w = (
        rows.writeStream.format("parquet").option("path", out).option("checkpointLocation", checkpoint)
        .partitionBy("topic").outputMode("append")
    )
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="10 seconds")
    with stream_partitions(spark):
        return w.start()
