"""Keep user profiles current from the topics, one snapshot per micro-batch.

Each micro-batch is reduced to one row of changes per user id (a grouped
aggregation) and stored as that batch's change file, so a batch writes only
the users it touched and a replayed batch rewrites the same file. The
current profiles are the latest snapshot merged (one outer join) with the
changes stored after it, which :func:`final_profiles` reads at any time; every
few batches, and when a run ends, those changes are folded into a new
snapshot. Users seen for the first time are registered from their
earliest arrival.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retentia.functions import jsonvals as J
from retentia.functions.ids import as_profile_id
from retentia.operators import ingest
from retentia.operators.profiles import new_profiles
from retentia.sources import sinks
from retentia.session import stream_partitions
from retentia.sources.tables import PROFILE_COLUMNS

# Name of the snapshot column holding the arrival of the last login seen on the
# topics, so later batches replace a stored last login only with newer arrivals.
LOGIN_ARRIVAL = "login_arrival"
COUNTER_NAMES = ("add_to_cart", "remove_from_cart", "update_quantity", "checkout")


def profile_changes(events: DataFrame) -> DataFrame:
    """One row per integer user id: counter increments, latest login arrival, first arrival."""
    e = events.withColumn("id", as_profile_id(F.col("user_id"))).filter(F.col("id").isNotNull())
    e = J.with_parsed(e, "properties", "__p", empty_object=True)
    p = F.col("__p")
    name = F.col("event_name")
    user_topic = F.col("topic") == ingest.USER_TOPIC
    cart_topic = F.col("topic") == ingest.CART_TOPIC
    purchase = user_topic & (name == "purchase")
    login = user_topic & (name == "login")
    add = cart_topic & (name == "add_to_cart")
    amount = F.coalesce(J.as_double(J.first_present(J.field(p, "$.amount"), J.field(p, "$.total_amount"))), F.lit(0.0))
    price = F.coalesce(J.as_double(J.first_present(J.field(p, "$.price"), J.field(p, "$.unit_price"))), F.lit(0.0))
    arrival = F.struct("ingest_ts", "partition", "offset")
    return e.groupBy("id").agg(
        F.min("ingest_ts").alias("first_seen"),
        F.count_if(purchase).alias("d_orders"),
        F.coalesce(F.sum(F.when(purchase, amount)), F.lit(0.0)).alias("d_spent"),
        F.max(F.when(login, arrival)).alias("d_login"),
        F.count_if(cart_topic & name.isin(*COUNTER_NAMES)).alias("d_cart_events"),
        F.count_if(add).alias("d_items"),
        F.coalesce(F.sum(F.when(add, price)), F.lit(0.0)).alias("d_value"),
        F.coalesce(F.bool_or(cart_topic & (name == "checkout")), F.lit(False)).alias("d_checkout"),
    )


def apply_changes(base: DataFrame, changes: DataFrame) -> DataFrame:
    """The next snapshot: stored profiles updated, unseen ids registered."""
    if LOGIN_ARRIVAL not in base.columns:
        base = base.withColumn(LOGIN_ARRIVAL, F.lit(None).cast("struct<ingest_ts:timestamp,partition:int,offset:bigint>"))
    fresh = new_profiles(changes.join(base.select("id"), "id", "left_anti").select("id", "first_seen"))
    fresh = fresh.withColumn(LOGIN_ARRIVAL, F.lit(None).cast(base.schema[LOGIN_ARRIVAL].dataType))
    allp = base.select(*PROFILE_COLUMNS, LOGIN_ARRIVAL).unionByName(fresh)
    j = allp.join(changes.drop("first_seen"), "id", "left")

    def add(col: str, delta: str, cast: str) -> F.Column:
        return (F.col(col) + F.coalesce(F.col(delta), F.lit(0))).cast(cast).alias(col)

    newer = F.col("d_login").isNotNull() & (
        F.col(LOGIN_ARRIVAL).isNull() | (F.col("d_login") > F.col(LOGIN_ARRIVAL))
    )
    cols = {
        "total_orders": add("total_orders", "d_orders", "int"),
        "total_spent": (F.col("total_spent") + F.coalesce(F.col("d_spent"), F.lit(0.0))).alias("total_spent"),
        "last_login": F.when(newer, F.col("d_login.ingest_ts")).otherwise(F.col("last_login")).alias("last_login"),
        "cart_events": add("cart_events", "d_cart_events", "int"),
        "items_added": add("items_added", "d_items", "int"),
        "cart_value_sum": (F.col("cart_value_sum") + F.coalesce(F.col("d_value"), F.lit(0.0))).alias("cart_value_sum"),
        "had_checkout": (F.col("had_checkout") | F.coalesce(F.col("d_checkout"), F.lit(False))).alias("had_checkout"),
    }
    out = [cols.get(c, F.col(c)) for c in PROFILE_COLUMNS]
    out.append(F.when(newer, F.col("d_login")).otherwise(F.col(LOGIN_ARRIVAL)).alias(LOGIN_ARRIVAL))
    return j.select(*out)


def profiles_of(snapshot: DataFrame) -> DataFrame:
    """The profile columns of a stored snapshot."""
    return snapshot.select(*PROFILE_COLUMNS)


def registrations(changes: DataFrame) -> DataFrame:
    """Only the first arrival of each id: registers unseen users and changes no counter."""
    return changes.select(
        "id", "first_seen",
        F.lit(0).cast("long").alias("d_orders"), F.lit(0.0).alias("d_spent"),
        F.lit(None).cast("struct<ingest_ts:timestamp,partition:int,offset:bigint>").alias("d_login"),
        F.lit(0).cast("long").alias("d_cart_events"), F.lit(0).cast("long").alias("d_items"),
        F.lit(0.0).alias("d_value"), F.lit(False).alias("d_checkout"),
    )


def merge_changes(changes: DataFrame) -> DataFrame:
    """Combine change rows of several batches into one row per id.

    Every field combines associatively (sums, the latest login arrival, the
    earliest first arrival, any checkout), so batches can be merged in any
    grouping.
    """
    return changes.groupBy("id").agg(
        F.min("first_seen").alias("first_seen"),
        F.sum("d_orders").alias("d_orders"),
        F.sum("d_spent").alias("d_spent"),
        F.max("d_login").alias("d_login"),
        F.sum("d_cart_events").alias("d_cart_events"),
        F.sum("d_items").alias("d_items"),
        F.sum("d_value").alias("d_value"),
        F.bool_or("d_checkout").alias("d_checkout"),
    )


class ProfileBatchWriter:
    """foreachBatch function: store one micro-batch's profile changes.

    Each batch writes only its changed users (overwriting its own folder, so a
    replay writes the same rows). Every ``compact_every`` batches the changes
    since the last snapshot are folded into a new snapshot, numbered by the
    batches it covers.
    """

    def __init__(self, root: str, compact_every: int = 20, register_only: bool = False):
        self.root = root
        self.compact_every = compact_every
        self.register_only = register_only

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        changes = profile_changes(batch)
        if self.register_only:
            changes = registrations(changes)
        changes.write.mode("overwrite").parquet(f"{self.root}/changes/batch={batch_id}")
        if (batch_id + 1) % self.compact_every == 0 and batch_id + 1 not in sinks.list_versions(
            spark, f"{self.root}/snapshots"
        ):
            sinks.write_version(current_snapshot(spark, self.root, upto=batch_id), f"{self.root}/snapshots",
                                batch_id + 1)


def changes_since(spark: SparkSession, root: str, first: int, last: int | None) -> DataFrame | None:
    fs, p, jvm = sinks._hadoop_fs(spark, f"{root}/changes")
    if not fs.exists(p):
        return None
    paths = []
    for st in fs.listStatus(p):
        name = st.getPath().getName()
        if name.startswith("batch=") and fs.exists(jvm.org.apache.hadoop.fs.Path(st.getPath(), "_SUCCESS")):
            b = int(name[6:])
            if b >= first and (last is None or b <= last):
                paths.append(f"{root}/changes/{name}")
    if not paths:
        return None
    return spark.read.parquet(*sorted(paths))


def current_snapshot(spark: SparkSession, root: str, upto: int | None = None) -> DataFrame:
    """Profiles after every stored batch (or up to batch ``upto``), with the login arrival column."""
    versions = sinks.list_versions(spark, f"{root}/snapshots")
    if upto is not None:
        versions = [v for v in versions if v <= upto + 1]
    base_v = versions[-1]
    base = sinks.read_version(spark, f"{root}/snapshots", base_v)
    changes = changes_since(spark, root, base_v, upto)
    if changes is None:
        return base if LOGIN_ARRIVAL in base.columns else apply_changes(base, _no_changes(spark))
    return apply_changes(base, merge_changes(changes))


def fold_changes(spark: SparkSession, root: str) -> None:
    """Writes a snapshot with every stored batch, unless the newest one has them all."""
    fs, p, _ = sinks._hadoop_fs(spark, f"{root}/changes")
    batches = [int(st.getPath().getName()[6:]) for st in fs.listStatus(p)] if fs.exists(p) else []
    if batches and max(batches) + 1 > sinks.latest_version(spark, f"{root}/snapshots"):
        sinks.write_version(current_snapshot(spark, root), f"{root}/snapshots", max(batches) + 1)


def _no_changes(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame(
        [], "id long, first_seen timestamp, d_orders long, d_spent double, "
            "d_login struct<ingest_ts:timestamp,partition:int,offset:bigint>, d_cart_events long, d_items long, "
            "d_value double, d_checkout boolean",
    )


def start_profile_stream(spark: SparkSession, parsed: DataFrame, initial: DataFrame, root: str,
                         checkpoint: str, available_now: bool = True, compact_every: int = 20,
                         register_only: bool = False):
    """Start the profile job over parsed topic events; snapshot 0 is ``initial``.

    ``register_only`` only adds profiles for unseen ids (the cart log's job).
    """
    if 0 not in sinks.list_versions(spark, f"{root}/snapshots"):
        sinks.write_version(initial.select(*PROFILE_COLUMNS), f"{root}/snapshots", 0)
    w = parsed.writeStream.foreachBatch(ProfileBatchWriter(root, compact_every, register_only)).option(
        "checkpointLocation", checkpoint
    )
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="10 seconds")
    with stream_partitions(spark):
        return w.start()


def final_profiles(spark: SparkSession, root: str) -> DataFrame:
    """The current profiles: the latest snapshot with the changes stored after it."""
    return profiles_of(current_snapshot(spark, root))


def _num_sql(path: str) -> str:
    from retentia.operators.typed import _num_sql

    return _num_sql("pj", path)


def stream_profiles_sql(parsed_sql: str, topic: str) -> str:
    """The profiles after reading one whole topic, as SQL over the stored tables."""
    amount = (f"CASE WHEN json_type(pj, '$.amount') IS NOT NULL AND json_type(pj, '$.amount') <> 'NULL' "
              f"THEN {_num_sql('$.amount')} ELSE {_num_sql('$.total_amount')} END")
    price = (f"CASE WHEN json_type(pj, '$.price') IS NOT NULL AND json_type(pj, '$.price') <> 'NULL' "
             f"THEN {_num_sql('$.price')} ELSE {_num_sql('$.unit_price')} END")
    return f"""
WITH e AS ({parsed_sql}), u AS (
  SELECT *, TRY_CAST(user_id AS BIGINT) AS id,
         CASE WHEN json_valid(properties) THEN properties::JSON END AS pj
  FROM e WHERE topic = '{topic}' AND regexp_matches(user_id, '^-?[0-9]+$') AND TRY_CAST(user_id AS BIGINT) IS NOT NULL
), c AS (
  SELECT id, min(ingest_ts) AS first_seen,
    count(*) FILTER (WHERE topic = 'user_events' AND event_name = 'purchase') AS d_orders,
    coalesce(sum(coalesce({amount}, 0.0)) FILTER (WHERE topic = 'user_events' AND event_name = 'purchase'), 0.0) AS d_spent,
    arg_max(ingest_ts, (ingest_ts, "partition", "offset")) FILTER (WHERE topic = 'user_events' AND event_name = 'login') AS d_login,
    count(*) FILTER (WHERE topic = 'cart_events' AND event_name IN ('add_to_cart', 'remove_from_cart', 'update_quantity', 'checkout')) AS d_cart_events,
    count(*) FILTER (WHERE topic = 'cart_events' AND event_name = 'add_to_cart') AS d_items,
    coalesce(sum(coalesce({price}, 0.0)) FILTER (WHERE topic = 'cart_events' AND event_name = 'add_to_cart'), 0.0) AS d_value,
    coalesce(bool_or(topic = 'cart_events' AND event_name = 'checkout'), FALSE) AS d_checkout
  FROM u GROUP BY id
), b AS (
  SELECT id, email, signup_date, last_login, total_orders, total_spent, is_active, churn_score,
         cart_events, items_added, cart_value_sum, had_checkout FROM user_profiles
  UNION ALL
  SELECT id, 'user_' || CAST(id AS VARCHAR) || '@example.com', first_seen, first_seen, 0, 0.0, TRUE,
         CAST(NULL AS DOUBLE), 0, 0, 0.0, FALSE
  FROM c WHERE id NOT IN (SELECT id FROM user_profiles)
)
SELECT b.id, b.email, b.signup_date, coalesce(c.d_login, b.last_login) AS last_login,
  CAST(b.total_orders + coalesce(c.d_orders, 0) AS INTEGER) AS total_orders,
  b.total_spent + coalesce(c.d_spent, 0.0) AS total_spent,
  b.is_active, b.churn_score,
  CAST(b.cart_events + coalesce(c.d_cart_events, 0) AS INTEGER) AS cart_events,
  CAST(b.items_added + coalesce(c.d_items, 0) AS INTEGER) AS items_added,
  b.cart_value_sum + coalesce(c.d_value, 0.0) AS cart_value_sum,
  b.had_checkout OR coalesce(c.d_checkout, FALSE) AS had_checkout
FROM b LEFT JOIN c ON b.id = c.id
"""
