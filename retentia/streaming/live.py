"""Live jobs: churn scores and cart abandonment per user, in order of arrival.

Both jobs need each user's records in arrival order, but topic partitions are
read at different speeds, so a micro-batch can bring records that belong
before some already handled. No record is dropped for that. The jobs keep
their records and results as tables, one folder per micro-batch, and for each
user that a batch touches they

1. find the last result before the batch's first record from which the user's
   state is known (any event of the churn job; an empty cart),
2. run the batch form of the job (:mod:`retentia.operators.live`) over the
   records after it, and
3. store these results as the replacement of all the user's later ones.

The current results therefore always equal those of a batch run over all the
records read so far. A micro-batch that runs again overwrites its own folders.

Cart timers that are due after records still to come could yet be voided.
Alerts and live state wait until the slowest topic partition has passed them,
or until the job is closed.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from retentia.functions.timecols import hour_bucket
from retentia.operators import alerts, ingest, live
from retentia.operators.live_state import STATE_FIELDS
from retentia.operators.ordered import ordered_scan
from retentia.session import stream_partitions
from retentia.sources.tables import read_topic_stream

CHURN_RECORD = (
    "topic string, partition int, offset long, ingest_ts timestamp, user_id string, event_name string, ts timestamp"
)
CHURN_ROW = CHURN_RECORD + ", event_count long, gap_hours double, churn_score double"
CART_RECORD = (
    "user_id string, time timestamp, k int, topic string, partition int, offset long, sub int, kind string, "
    "qty long, cart_value double, event_name string, ts timestamp"
)
CART_ROW = (
    "user_id string, time timestamp, k int, topic string, partition int, offset long, sub int, kind string, "
    "event_name string, ts timestamp, items long, cart_value double, cart_events long, abandon_prob double"
)
# A partition this far behind the newest record no longer holds back cart alerts.
PATIENCE_SECONDS = 600
# Write ids are the step (two per micro-batch) times this, plus the position within the step.
IDS_PER_STEP = 1 << 40


class ReplayTables:
    """Records and results of a live job below ``root``, by micro-batch, with the newest result of each row."""

    def __init__(self, spark: SparkSession, root: str, order: list[str], record: str, row: str):
        self.spark, self.root, self.order, self.record, self.row = spark, root, order, record, row
        types = dict(c.split(" ") for c in row.split(", "))
        self.position = "struct<" + ",".join(f"{c}:{types[c]}" for c in order) + ">"

    def at(self) -> Column:
        """A row's position in its user's order."""
        return F.struct(*self.order).cast(self.position)

    def read(self, table: str, schema: str) -> DataFrame:
        folder = f"{self.root}/{table}"
        _make_folder(self.spark, folder)
        return self.spark.read.schema(f"{schema}, batch int").parquet(folder)

    def write(self, rows: DataFrame, table: str, batch: int) -> None:
        rows.write.mode("overwrite").parquet(f"{self.root}/{table}/batch={batch}")

    def records(self, batch: int) -> DataFrame:
        """Every record up to a micro-batch."""
        return self.read("records", self.record).where(F.col("batch") <= batch)

    def results(self, before: int | None = None) -> DataFrame:
        """The current results (or those before a micro-batch), with the ``batch`` that wrote them.

        A row holds unless a later micro-batch replaced its user's results from an earlier position on.
        """
        rows = self.read("rows", self.row)
        starts = self.read("starts", f"user_id string, after {self.position}, known boolean")
        if before is not None:
            rows, starts = rows.where(F.col("batch") < before), starts.where(F.col("batch") < before)
        later = Window.partitionBy("user_id").orderBy(F.desc("batch")).rowsBetween(Window.unboundedPreceding, -1)
        bounds = starts.select(
            "user_id", "batch", F.min("after").over(later).alias("__bound"),
            F.coalesce(F.bool_and("known").over(later), F.lit(True)).alias("__holds"),
        )
        holds = F.col("__holds") & (F.col("__bound").isNull() | (self.at() <= F.col("__bound")))
        return rows.join(bounds, ["user_id", "batch"]).where(holds).drop("__bound", "__holds")

    def add(self, records: DataFrame, batch: int, known: Column, also: Column | None = None) -> tuple[DataFrame, DataFrame]:
        """Store a micro-batch's records; return the records to run again and the results they start from.

        ``known`` tells results after which a user's state is known. Records come with ``__new``: true after
        their user's start, false for those up to it, which are only returned where ``also`` holds
        (``after`` is the position of the start there).
        """
        self.write(records, "records", batch)
        # Every record has a user. Saying so, and using both columns twice, lets both joins below share one scan.
        new = self.records(batch).where((F.col("batch") == batch) & F.col("user_id").isNotNull())
        first = new.groupBy("user_id").agg(F.min(self.at()).alias("__first"))
        before = self.results(batch).join(first, "user_id").where(known & (self.at() < F.col("__first")))
        last = before.groupBy("user_id").agg(F.max(self.at()).alias("after"))
        is_known = F.coalesce(F.col("after") < F.col("__first"), F.lit(False))
        starts = first.join(last, "user_id", "left").select("user_id", "after", is_known.alias("known"))
        self.write(starts, "starts", batch)
        starts = self.read("starts", f"user_id string, after {self.position}, known boolean")
        starts = starts.where(F.col("batch") == batch).select("user_id", "after")
        # A record that was delivered twice counts once.
        is_new = F.col("after").isNull() | (self.at() > F.col("after"))
        again = self.records(batch).drop("batch").join(starts, "user_id").withColumn("__new", is_new)
        again = again.where(F.col("__new") if also is None else F.col("__new") | also)
        again = again.drop("after").dropDuplicates(ingest.RECORD_KEY)
        base = self.results(batch).join(starts, "user_id").where(self.at() == F.col("after")).drop("after", "batch")
        return again, base


def _make_folder(spark: SparkSession, folder: str) -> None:
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).mkdirs(path)


def _state_writes(rows: DataFrame, position: str, step: int) -> DataFrame:
    """Rows as writes to the live state, null in every field not given.

    A user's write ids increase with the step and, within it, with ``position``.
    """
    types = ("long", "timestamp", "double", "double", "int", "double", "timestamp", "timestamp")
    fields = [
        F.col(f) if f in rows.columns else F.lit(None).cast(t).alias(f) for f, t in zip(STATE_FIELDS, types)
    ]
    write_id = F.lit(step * IDS_PER_STEP).cast("long") + F.col(position)
    return rows.select(write_id.alias("write_id"), "user_id", "writer", "written_at", *fields)


# ------------------------------------------------------------ churn


def churn_tables(spark: SparkSession, out: str) -> ReplayTables:
    return ReplayTables(spark, out, live.ARRIVAL, CHURN_RECORD, CHURN_ROW)


class ChurnBatchWriter:
    """foreachBatch sink of the live churn job: scores, live state fields, low-score alerts."""

    def __init__(self, out: str, outbox: str, model, threshold: float):
        self.out, self.outbox, self.model, self.threshold = out, outbox, model, threshold

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        tables = churn_tables(batch.sparkSession, self.out)
        records = live.churn_records(ingest.parse_topic_messages(batch))
        again, base = tables.add(records, batch_id, F.lit(True))
        # The last known event stands for all events up to it.
        base = base.withColumn("__new", F.lit(False)).select(*again.columns, F.col("event_count").alias("__weight"))
        # The scan below reads its rows twice, so they are joined and freed of copies once.
        rows = again.withColumn("__weight", F.lit(1).cast("long")).unionByName(base).checkpoint(eager=True)
        scored = live.running_counts(rows, F.col("__weight"), keep=["__new"]).where("__new").drop("__new")
        tables.write(scored.withColumn("churn_score", self.model.probability()), "rows", batch_id)
        scored = tables.read("rows", CHURN_ROW).where(F.col("batch") == batch_id)
        state = scored.withColumns({
            "writer": F.lit("churn_stream"), "written_at": F.col("ingest_ts"), "last_event_time": F.col("ts"),
        })
        tables.write(_state_writes(state, "event_count", 2 * batch_id), "live_state_writes", 2 * batch_id)
        low = scored.where(F.col("churn_score") < F.lit(self.threshold))
        alerts.append_to_outbox(alerts.low_score_outbox(low), self.outbox)


# ------------------------------------------------------------ cart


def cart_tables(spark: SparkSession, out: str) -> ReplayTables:
    return ReplayTables(spark, out, live.CART_ORDER, CART_RECORD, CART_ROW)


class CartBatchWriter:
    """foreachBatch sink of the live cart job: cart states, scores, alerts and live state fields."""

    def __init__(self, out: str, outbox: str, model, window_seconds: float, mode: str = live.EVERY,
                 min_score: float | None = None, patience_seconds: float = PATIENCE_SECONDS):
        self.out, self.outbox, self.model, self.mode, self.min_score = out, outbox, model, mode, min_score
        self.window_seconds, self.patience_seconds = window_seconds, patience_seconds

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        tables = cart_tables(batch.sparkSession, self.out)
        progress = batch.groupBy("topic", "partition").agg(F.max("ingest_ts").alias("newest"))
        tables.write(progress, "progress", batch_id)
        records = live.cart_records(ingest.parse_topic_messages(batch))
        # After a fired timer, or any row that leaves no cart events, the cart is empty.
        empty = (F.col("kind") == "T") | (F.col("cart_events") == 0)
        window = F.make_dt_interval(secs=F.lit(float(self.window_seconds)))
        armed = (F.col("kind") == "C") & (F.col("time") + window >= F.col("after.time"))
        again, base = tables.add(records, batch_id, empty, armed)
        # The start itself counts as a purchase: the cart is empty and no timer before it fires.
        start = base.select(
            "user_id", "time", "k", "topic", "partition", "offset", F.lit(9).alias("sub"), F.lit("P").alias("kind"),
            F.lit(0).cast("long").alias("qty"), F.lit(0.0).alias("cart_value"), "event_name", "ts",
        )
        timeline = live.replay_carts(
            again.where("__new").drop("__new").unionByName(start), self.window_seconds, self.mode,
            again.where("not __new").drop("__new"),
        ).where(F.col("sub") != 9)
        tables.write(
            timeline.withColumn("abandon_prob", self.model.probability(live.cart_features())), "rows", batch_id
        )
        self.publish(tables, batch_id, self.passed(tables, batch_id))

    def passed(self, tables: ReplayTables, batch_id: int) -> Column:
        """The arrival time up to which all topic partitions have been read after a micro-batch."""
        progress = tables.read("progress", "topic string, partition int, newest timestamp")
        parts = progress.where(F.col("batch") <= batch_id).groupBy("topic", "partition").agg(F.max("newest").alias("newest"))
        # One row, whatever the number of records.
        row = parts.agg(F.unix_micros(F.min("newest")), F.unix_micros(F.max("newest"))).first()
        if row[0] is None:
            return F.timestamp_micros(F.lit(0).cast("long"))
        return F.timestamp_micros(F.lit(max(row[0], row[1] - int(self.patience_seconds * 1_000_000))).cast("long"))

    def publish(self, tables: ReplayTables, batch_id: int, until: Column | None) -> None:
        """Live state writes and alerts of the results before ``until`` (null: all) not yet published."""
        rows = tables.results()
        if until is None:
            # The micro-batch itself has published all rows before this time.
            rows = rows.where(F.col("time") >= self.passed(tables, batch_id))
        else:
            rows = rows.where((F.col("batch") == batch_id) | (F.col("time") >= self.passed(tables, batch_id - 1)))
            rows = rows.where(F.col("time") < until)
        fires = F.col("kind") == "T"
        if self.min_score is not None:
            fires = fires & (F.col("abandon_prob") >= F.lit(self.min_score))
        # Numbering the rows and raising alerts read them several times, so the current results are worked out once.
        rows = rows.where(F.col("kind").isin("C", "T")).withColumn("__alert", fires).checkpoint(eager=True)
        timer = F.col("kind") == "T"
        bucket = hour_bucket(F.col("time"))
        ranked = ordered_scan(rows, ["user_id"], live.CART_ORDER, bucket, sums={"__position": F.lit(1).cast("long")})
        state = ranked.select(
            "__position", "user_id", F.when(timer, "cart_timer").otherwise("cart_stream").alias("writer"),
            F.col("time").alias("written_at"), F.col("abandon_prob").alias("cart_abandon_score"),
            F.when(timer, 0).otherwise(F.col("items")).cast("int").alias("cart_items"),
            F.when(timer, 0.0).otherwise(F.col("cart_value")).alias("cart_value_sum"),
            F.when(~timer, F.col("ts")).alias("cart_last_update"),
            F.when(F.col("__alert"), F.col("time")).alias("cart_abandon_alerted_at"),
        )
        step = 2 * batch_id + (until is None)
        tables.write(_state_writes(state, "__position", step), "live_state_writes", step)
        fired = rows.where("__alert").withColumnRenamed("time", "fired_at")
        alerts.append_to_outbox(alerts.cart_timer_outbox(fired), self.outbox)

    def close(self, spark: SparkSession) -> None:
        """Publish what still waits for slower partitions; the job can go on afterwards."""
        tables = cart_tables(spark, self.out)
        last = tables.read("progress", "topic string, partition int, newest timestamp").agg(F.max("batch")).first()[0]
        if last is not None:
            with stream_partitions(spark):
                self.publish(tables, last, None)


# ------------------------------------------------------------ running


def start_live_job(spark: SparkSession, source: str, out: str, writer: Callable[[DataFrame, int], None],
                   available_now: bool = True, max_files_per_trigger: int | None = None):
    """Start a live job over a topic source; a run with the same ``out`` continues the one before."""
    w = read_topic_stream(spark, source, max_files_per_trigger).writeStream.foreachBatch(writer)
    w = w.option("checkpointLocation", f"{out}/checkpoints")
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="10 seconds")
    with stream_partitions(spark):
        return w.start()
