"""Readers for the stored tables and the raw topic records.

Every table is one Parquet dataset named ``<folder>/<name>.parquet``. Readers
return lazy DataFrames; the jobs select only the columns they use, so column
pruning and filter pushdown reach the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Column layouts of the stored tables, as Spark DDL.
SCHEMAS = {
    "user_event_log": "id bigint, user_id string, event_name string, properties string, "
    "timestamp timestamp",
    "cart_event_log": "id bigint, user_id bigint, event_name string, properties string, "
    "timestamp timestamp",
    "topic_messages": "topic string, partition int, offset bigint, ingest_ts timestamp, value string",
    "collector_requests": "request_id bigint, received_at timestamp, body string",
    "user_profiles": "id bigint, email string, signup_date timestamp, last_login timestamp, "
    "total_orders int, total_spent double, is_active boolean, churn_score double, "
    "cart_events int, items_added int, cart_value_sum double, had_checkout boolean",
    "user_imports": "row_no bigint, email string, signup_date timestamp, last_login timestamp, "
    "total_orders int, total_spent double",
    "live_state_writes": "write_id bigint, user_id string, writer string, written_at timestamp, "
    "event_count bigint, last_event_time timestamp, churn_score double, "
    "cart_abandon_score double, cart_items int, cart_value_sum double, "
    "cart_last_update timestamp, cart_abandon_alerted_at timestamp",
    "training_rows": "row_id bigint, event_count bigint, avg_time_diff_hours double, label int",
    "score_requests": "request_id bigint, requested_at timestamp, user_id string",
}

PROFILE_COLUMNS = [
    "id", "email", "signup_date", "last_login", "total_orders", "total_spent", "is_active",
    "churn_score", "cart_events", "items_added", "cart_value_sum", "had_checkout",
]


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One stored table as a batch DataFrame."""
    return spark.read.parquet(table_path(folder, name))


def read_topic_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Raw topic records as a streaming DataFrame from a folder of Parquet files.

    The file source stands in for a broker subscription: the same columns
    (topic, partition, offset, ingest_ts, value) come from
    ``readStream.format("kafka")`` after casting the value to text.
    """
    reader = spark.readStream.schema(SCHEMAS["topic_messages"])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(_as_stream_path(spark, path))


def read_table_stream(spark: SparkSession, path: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Rows of a stored table's layout arriving as files, as a streaming DataFrame."""
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(_as_stream_path(spark, path))


def _as_stream_path(spark: SparkSession, path: str) -> str:
    """The file stream source watches folders; a single file is read through a glob naming only it."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(p) and fs.getFileStatus(p).isFile():
        return f"{path[:-1]}[{path[-1]}]"
    return path
