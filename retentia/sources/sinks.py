"""Writers: topic folders, versioned snapshots and append-only keyed tables.

Without a transactional table format, a table that changes is written as a
new version folder (``v=<n>``) and a ``_SUCCESS`` marker; readers take the
newest complete version. Append-only tables skip rows whose key is already
stored, so a rerun appends nothing twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def write_topic_folders(messages: DataFrame, out: str) -> None:
    """Messages (topic, key, value, ...) as Parquet, one folder per topic name.

    With a broker available the same rows go to ``write.format("kafka")``
    with ``topic``, ``key`` and ``value`` columns.
    """
    messages.write.mode("append").partitionBy("topic").parquet(out)


def read_topic_folders(spark: SparkSession, out: str) -> DataFrame:
    return spark.read.parquet(out)


def _hadoop_fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p, jvm


def list_versions(spark: SparkSession, root: str) -> list[int]:
    """Complete versions below ``root``, oldest first."""
    fs, p, jvm = _hadoop_fs(spark, root)
    if not fs.exists(p):
        return []
    out = []
    for st in fs.listStatus(p):
        name = st.getPath().getName()
        if name.startswith("v=") and fs.exists(jvm.org.apache.hadoop.fs.Path(st.getPath(), "_SUCCESS")):
            try:
                out.append(int(name[2:]))
            except ValueError:
                continue
    return sorted(out)


def latest_version(spark: SparkSession, root: str) -> int | None:
    v = list_versions(spark, root)
    return v[-1] if v else None


def write_version(df: DataFrame, root: str, version: int | None = None) -> int:
    """Write ``df`` as version ``version`` (default: newest + 1); returns the version."""
    spark = df.sparkSession
    if version is None:
        last = latest_version(spark, root)
        version = 0 if last is None else last + 1
    df.write.mode("overwrite").parquet(f"{root}/v={version}")
    return version


def read_version(spark: SparkSession, root: str, version: int | None = None) -> DataFrame | None:
    """A stored version (default: the newest complete one), or None when there is none."""
    if version is None:
        version = latest_version(spark, root)
        if version is None:
            return None
    return spark.read.parquet(f"{root}/v={version}")


def append_new(df: DataFrame, path: str, key: str, partition_col: str | None = None) -> int:
    """Append the rows of ``df`` whose ``key`` is not stored yet; returns rows appended.

    The key column must be deterministic for the same input, so a rerun of the
    same job appends nothing. With ``partition_col`` (a column that is a
    function of the key, such as a date) the table is partitioned by it and
    only the stored partitions the new rows fall in are compared, so the
    check does not grow with the whole table.
    """
    spark = df.sparkSession
    fs, p, _ = _hadoop_fs(spark, path)
    fresh = df.dropDuplicates([key]).persist()
    try:
        if fs.exists(p):
            stored = spark.read.parquet(path)
            if partition_col:
                # The distinct partition values of one append are few (days of alerts).
                values = [r[0] for r in fresh.select(partition_col).distinct().collect()]
                stored = stored.filter(F.col(partition_col).isin(values))
            fresh_new = fresh.join(stored.select(key), key, "left_anti")
        else:
            fresh_new = fresh
        fresh_new = fresh_new.persist()
        n = fresh_new.count()
        if n:
            if partition_col:
                # Few files per partition value; adaptive execution splits the large ones.
                rows = fresh_new.hint("rebalance", partition_col)
                rows.write.mode("append").partitionBy(partition_col).parquet(path)
            else:
                fresh_new.write.mode("append").parquet(path)
        fresh_new.unpersist()
        return n
    finally:
        fresh.unpersist()


def mark_complete(spark: SparkSession, folder: str) -> None:
    """Mark a folder written by other means as a complete version."""
    fs, p, jvm = _hadoop_fs(spark, folder)
    fs.create(jvm.org.apache.hadoop.fs.Path(p, "_SUCCESS"), True).close()
