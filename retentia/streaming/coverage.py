"""Account for the offsets of the topics while they stream in.

Each micro-batch stores the parts of ranges that it read under its own number,
so a replayed batch counts nothing twice. Every few batches the parts are
combined into one snapshot, which grows with the gaps between ranges.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from retentia.operators import coverage
from retentia.session import prepare, stream_partitions
from retentia.sources import sinks
from retentia.sources.tables import read_topic_stream
from retentia.streaming.profiles import changes_since

EARLIEST, LATEST = "earliest", "latest"


def start_positions(spark: SparkSession, source: str, root: str, start: str) -> DataFrame:
    """Per topic partition the last offset to skip: none, or those there at the first start, kept for restarts."""
    if start not in (EARLIEST, LATEST):
        raise ValueError(f"start is {EARLIEST} or {LATEST}, not {start}")
    stored = sinks.read_version(spark, f"{root}/start", 0) if 0 in sinks.list_versions(spark, f"{root}/start") else None
    if stored is None:
        records = spark.read.parquet(source)
        skipped = records.where(F.lit(start == LATEST)).groupBy("topic", "partition").agg(F.max("offset").alias("skip_to"))
        sinks.write_version(skipped, f"{root}/start", 0)
        stored = sinks.read_version(spark, f"{root}/start", 0)
    return stored


def stored_parts(spark: SparkSession, root: str, upto: int | None = None) -> DataFrame:
    """Parts of all batches: the newest snapshot and what came after it."""
    versions = [v for v in sinks.list_versions(spark, f"{root}/snapshots") if upto is None or v <= upto + 1]
    first = versions[-1] if versions else 0
    snapshot = sinks.read_version(spark, f"{root}/snapshots", first) if versions else coverage.no_parts(spark)
    later = changes_since(spark, root, first, upto)
    return snapshot if later is None else snapshot.unionByName(later)


class CoverageWriter:
    """foreachBatch function: stores the parts of ranges that one micro-batch read."""

    def __init__(self, root: str, skipped: DataFrame, combine_every: int = 20):
        self.root, self.skipped, self.combine_every = root, skipped, combine_every

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        # One row for each topic partition.
        rows = batch.join(F.broadcast(self.skipped), ["topic", "partition"], "left")
        rows = rows.where("skip_to is null or offset > skip_to")
        coverage.range_parts(rows).write.mode("overwrite").parquet(f"{self.root}/changes/batch={batch_id}")
        if (batch_id + 1) % self.combine_every == 0:
            parts = coverage.combine_parts(stored_parts(batch.sparkSession, self.root, batch_id))
            sinks.write_version(parts, f"{self.root}/snapshots", batch_id + 1)


def start_coverage(
    spark: SparkSession, source: str, root: str, start: str = EARLIEST, available_now: bool = True,
    max_files_per_trigger: int | None = None, combine_every: int = 20,
) -> StreamingQuery:
    """Starts the job over raw topic records, rejected ones included; its tables and checkpoint stand below ``root``."""
    skipped = start_positions(prepare(spark), source, root, start)
    records = read_topic_stream(spark, source, max_files_per_trigger)
    writer = records.writeStream.foreachBatch(CoverageWriter(root, skipped, combine_every)).option("checkpointLocation", f"{root}/checkpoint")
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    with stream_partitions(spark):
        return writer.start()


def current_ranges(spark: SparkSession, root: str) -> DataFrame:
    """The ranges of offsets that arrived so far."""
    return coverage.offset_ranges(stored_parts(spark, root))
