"""Which topic records have been read: offsets as merged ranges, not as single keys.

Offsets that follow each other without a gap form one range, so what has to be
remembered grows with the gaps and not with the records. Ranges are first
built within blocks of offsets, by (topic, partition, block), so no task holds
all offsets of one topic partition. Parts of ranges from any number of
batches, overlapping or not, combine to the same ranges in any order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from retentia.operators.ordered import ordered_scan

BLOCK = 1 << 16  # offsets of one block
PARTS = (
    "topic string, partition int, block bigint, first_offset bigint, last_offset bigint, rows bigint, "
    "first_ingest_ts timestamp, last_ingest_ts timestamp"
)
_PART_KEY = ["topic", "partition", "block"]


def range_parts(records: DataFrame) -> DataFrame:
    """Parts of ranges (one or more a block) that raw topic records cover, with the number of rows read."""
    block = F.floor(F.col("offset") / BLOCK).cast("bigint")
    offsets = records.groupBy("topic", "partition", block.alias("block"), "offset").agg(
        F.count("*").alias("rows"), F.min("ingest_ts").alias("first_ingest_ts"), F.max("ingest_ts").alias("last_ingest_ts")
    )
    return combine_parts(offsets.withColumns({"first_offset": F.col("offset"), "last_offset": F.col("offset")}))


def combine_parts(parts: DataFrame) -> DataFrame:
    """Disjoint parts with a gap between them, from parts that may touch or overlap."""
    order = Window.partitionBy(*_PART_KEY).orderBy("first_offset", "last_offset")
    before = F.max("last_offset").over(order.rowsBetween(Window.unboundedPreceding, -1))
    begins = F.when(F.col("first_offset") <= before + 1, 0).otherwise(1)
    numbered = parts.withColumn("__begins", begins).withColumn("__n", F.sum("__begins").over(order.rowsBetween(Window.unboundedPreceding, 0)))
    return numbered.groupBy(*_PART_KEY, "__n").agg(*_combined()).drop("__n")


def _combined() -> list:
    return [
        F.min("first_offset").alias("first_offset"), F.max("last_offset").alias("last_offset"), F.sum("rows").alias("rows"),
        F.min("first_ingest_ts").alias("first_ingest_ts"), F.max("last_ingest_ts").alias("last_ingest_ts"),
    ]


def offset_ranges(parts: DataFrame) -> DataFrame:
    """One row per range of a topic partition, from the parts of all batches.

    ``missing_before`` counts the offsets between the previous range and this
    one (null for the lowest). ``redelivered`` counts the rows beyond the first
    of each offset: all rows less the length of the range.
    """
    key, far = ["topic", "partition"], F.floor(F.col("block") / 4096)
    parts = ordered_scan(combine_parts(parts), key, ["first_offset"], far, lags={"before": F.col("last_offset")})
    begins = F.when(F.col("first_offset") == F.col("before") + 1, 0).otherwise(1)
    parts = ordered_scan(parts.withColumn("begins", begins), key, ["first_offset"], far, sums={"n": F.col("begins")})
    missing = F.max(F.when(F.col("begins") == 1, F.col("first_offset") - F.col("before") - 1)).alias("missing_before")
    ranges = parts.groupBy(*key, "n").agg(*_combined(), missing)
    return ranges.select(
        *key, "first_offset", "last_offset", "missing_before",
        (F.col("rows") - (F.col("last_offset") - F.col("first_offset") + 1)).alias("redelivered"),
        "first_ingest_ts", "last_ingest_ts",
    )


def not_covered(records: DataFrame, parts: DataFrame) -> DataFrame:
    """Records whose offset lies in none of the ``parts``, found within its block."""
    p = parts.select(*(F.col(c).alias(f"__{c}") for c in (*_PART_KEY, "first_offset", "last_offset")))
    same = (
        (F.col("topic") == F.col("__topic")) & (F.col("partition") == F.col("__partition"))
        & (F.floor(F.col("offset") / BLOCK) == F.col("__block")) & F.col("offset").between(F.col("__first_offset"), F.col("__last_offset"))
    )
    return records.join(p, same, "left_anti")


def no_parts(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([], PARTS)
