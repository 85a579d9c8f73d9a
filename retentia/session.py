"""Session settings every job relies on, and where jobs keep their own tables."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings the jobs' semantics depend on. Event times are UTC instants, and a
# JSON object with a repeated key keeps its last value, as JSON readers do.
REQUIRED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.variant.allowDuplicateKeys": "true",
}


def prepare(spark: SparkSession) -> SparkSession:
    """Apply the settings the jobs need; leaves every other setting alone.

    Checkpoints go to the shared folder named by ``spark.checkpoint.dir``; if
    that was set after the context started, the context is pointed at it too.
    """
    for key, value in REQUIRED_CONF.items():
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)
    root = spark.conf.get("spark.checkpoint.dir", None)
    if root and spark.sparkContext._jsc.sc().getCheckpointDir().isEmpty():
        spark.sparkContext.setCheckpointDir(root)
    return spark


def shared_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Jobs write their tables, checkpoints and models below it. It must be set on
    the cluster (a distributed file system path); there is no local fallback.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        raise RuntimeError("spark.checkpoint.dir is not set; point it at a shared folder")
    return root.rstrip("/")


def run_folder(spark: SparkSession, name: str) -> str:
    """A fresh folder below the shared root for one run of a job."""
    return f"{shared_root(spark)}/retentia/{name}/{uuid.uuid4().hex}"


def store_root(spark: SparkSession) -> str:
    """Where jobs keep the tables that outlive a run (profiles, models, alerts) unless told otherwise.

    That is the folder named by the setting ``spark.retentia.store``. Without the
    setting every run has a store of its own and starts from the input tables.
    """
    root = spark.conf.get("spark.retentia.store", None)
    return root.rstrip("/") if root else run_folder(spark, "tables")


def ship_worker_code() -> None:
    """Send the code that runs in Python workers along with the functions that use it.

    Grouped pandas functions run in Python workers, which may not have this
    package installed. Their module is pickled by value, so each task carries
    the code it needs.
    """
    from pyspark import cloudpickle

    from retentia.operators import live

    cloudpickle.register_pickle_by_value(live)


class stream_partitions:
    """Start streaming queries with a chosen number of state and shuffle partitions.

    A streaming query fixes its state partitions when it first starts and
    keeps them in its checkpoint, running on its own copy of the session
    settings. The default is the cluster's default parallelism (its total
    cores), not the batch shuffle setting; the session's own value is restored
    once the query has started.
    """

    KEY = "spark.sql.shuffle.partitions"

    def __init__(self, spark: SparkSession, partitions: int | None = None):
        self.spark = spark
        self.partitions = partitions or max(1, spark.sparkContext.defaultParallelism)

    def __enter__(self):
        self.old = self.spark.conf.get(self.KEY, None)
        self.spark.conf.set(self.KEY, str(self.partitions))
        return self

    def __exit__(self, *exc):
        if self.old is None:
            self.spark.conf.unset(self.KEY)
        else:
            self.spark.conf.set(self.KEY, self.old)
        return False
