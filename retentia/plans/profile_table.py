"""The profile table: one current snapshot, and what has gone into it.

Every job that changes profiles starts from the newest snapshot and writes the
next one with :meth:`ProfileTable.commit`. Beside each snapshot stand the topic
offsets counted in it and the users purged so far. They are written first and
have the snapshot's number, and readers go by the newest complete snapshot. So a
job that stops half-way has changed nothing, and one that runs again counts no
record twice and brings no purged user back.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from retentia import config as C
from retentia.functions.ids import as_profile_id, strip
from retentia.operators import alerts, coverage, ingest, profiles
from retentia.plans import refresh
from retentia.sources import sinks
from retentia.sources.tables import PROFILE_COLUMNS
from retentia.streaming.profiles import apply_changes, profile_changes

PURGED = "id bigint, email_hash string"


def email_hash(email: Column) -> Column:
    """What is kept of a purged user's address, to know it again."""
    return F.sha2(profiles.email_match_form(email), 256)


class ProfileTable:
    """The profiles of a store; ``initial`` has them as long as the store holds no snapshot."""

    def __init__(self, spark: SparkSession, store: str, initial: DataFrame):
        self.spark, self.initial = spark, initial
        self.root, self.applied_root, self.purged_root = (
            f"{store}/{name}" for name in ("user_profiles", "profile_inputs", "purged_users")
        )

    def _beside(self, root: str) -> DataFrame | None:
        version = sinks.latest_version(self.spark, self.root)
        if version is None or version not in sinks.list_versions(self.spark, root):
            return None
        return sinks.read_version(self.spark, root, version)

    def current(self) -> DataFrame:
        stored = sinks.read_version(self.spark, self.root)
        return self.initial if stored is None else stored

    def applied(self) -> DataFrame:
        """Ranges of topic offsets that the current snapshot has counted."""
        stored = self._beside(self.applied_root)
        return coverage.no_parts(self.spark) if stored is None else stored

    def purged(self) -> DataFrame:
        """Users purged from the table, each by id and a hash of the email."""
        stored = self._beside(self.purged_root)
        return self.spark.createDataFrame([], PURGED) if stored is None else stored

    def commit(self, snapshot: DataFrame, applied: DataFrame | None = None, purged: DataFrame | None = None) -> DataFrame:
        """Writes the next snapshot with its offsets and purged users (by default those of the last one)."""
        version = (sinks.latest_version(self.spark, self.root) or 0) + 1
        sinks.write_version(self.applied() if applied is None else applied, self.applied_root, version)
        sinks.write_version(self.purged() if purged is None else purged, self.purged_root, version)
        sinks.write_version(snapshot, self.root, version)
        return sinks.read_version(self.spark, self.root, version)


def without_purged(imports: DataFrame, purged: DataFrame) -> DataFrame:
    """Import rows whose email is not that of a purged user."""
    gone = purged.select(F.col("email_hash").alias("__gone"))
    return imports.join(gone, email_hash(F.col("email")) == F.col("__gone"), "left_anti")


def import_into(table: ProfileTable, held: DataFrame, imports: DataFrame, used: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Import rows to insert, and the profiles ``held`` with them; ``used`` (id) names further ids in use."""
    inserted = profiles.import_users(without_purged(imports, table.purged()), held)
    new = profiles.imported_profiles(inserted, held, used.unionByName(table.purged().select("id")))
    return inserted, held.unionByName(new, allowMissingColumns=True)


def purge(table: ProfileTable, cart_log: DataFrame, ids: DataFrame) -> DataFrame:
    """Removes the users in ``ids`` (user_id) from the table for good; returns the cart log without them."""
    held = table.current()
    cart, left = profiles.purge_users(cart_log, held, ids)
    gone = ids.select(F.col("user_id").alias("id")).distinct().join(held.select("id", email_hash(F.col("email")).alias("email_hash")), "id", "left")
    table.commit(left, purged=table.purged().unionByName(gone).distinct())
    return cart


def log_ids(log: DataFrame) -> DataFrame:
    """Profile ids that stand in a user log."""
    return log.select(as_profile_id(strip(F.col("user_id"))).alias("id")).where("id is not null")


def counted_records(table: ProfileTable, records: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The profiles with all topic records counted that were not yet, and the offsets counted then.

    Unseen users are registered, purged ones are not.
    """
    fresh = coverage.not_covered(records, table.applied())
    changes = profile_changes(ingest.parse_topic_messages(fresh)).join(table.purged().select("id"), "id", "left_anti")
    held = apply_changes(table.current(), changes).checkpoint()
    return held, coverage.combine_parts(table.applied().unionByName(coverage.range_parts(fresh)))


COUNTERS = {
    "total_orders": "d_orders", "total_spent": "d_spent", "cart_events": "d_cart_events", "items_added": "d_items",
    "cart_value_sum": "d_value", "had_checkout": "d_checkout",
}
AMOUNT_TOLERANCE = 0.01


def logged_changes(user_log: DataFrame, cart_log: DataFrame) -> DataFrame:
    """The counters of every user over the whole logs, by the rules of the profile streams."""
    events = [
        log.select(
            F.lit(topic).alias("topic"), F.lit(0).alias("partition"), F.col("id").alias("offset"), F.col("timestamp").alias("ingest_ts"),
            strip(F.col("user_id").cast("string")).alias("user_id"), "event_name", "properties",
        )
        for log, topic in ((user_log, ingest.USER_TOPIC), (cart_log, ingest.CART_TOPIC))
    ]
    return profile_changes(events[0].union(events[1]))


def rebuild_profiles(table: ProfileTable, user_log: DataFrame, cart_log: DataFrame) -> DataFrame:
    """Recounts every profile's counters from the logs, writes them as the next snapshot and tells which had drifted."""
    held = table.current()
    types = dict(held.dtypes)
    none = {"boolean": F.lit(False)}
    counted = held.join(logged_changes(user_log, cart_log).select("id", *COUNTERS.values()), "id", "left").withColumns({
        delta: F.coalesce(F.col(delta), none.get(types[name], F.lit(0))).cast(types[name]) for name, delta in COUNTERS.items()
    }).checkpoint()
    table.commit(counted.select(*(F.col(COUNTERS.get(c, c)).alias(c) for c in held.columns)))
    drifted = F.lit(False)
    for name, delta in COUNTERS.items():
        amount = types[name] == "double"
        off = F.abs(F.col(name) - F.col(delta)) > AMOUNT_TOLERANCE if amount else ~F.col(name).eqNullSafe(F.col(delta))
        drifted = drifted | F.coalesce(off, F.lit(True))
    return counted.select("id", *(F.col(delta).alias(name) for name, delta in COUNTERS.items()), drifted.alias("drifted"))


def refresh_profiles(
    table: ProfileTable, records: DataFrame, imports: DataFrame, log: DataFrame, as_of: str | datetime, store: str
) -> DataFrame:
    """Brings the table up to date from the topics, the import file and the churn model, and returns it.

    Topic records that an earlier snapshot has counted are skipped. Purged users
    are neither registered nor imported again.
    """
    held, applied = counted_records(table, records)
    held = import_into(table, held, imports, log_ids(log))[1].checkpoint()
    scored = refresh.refreshed_churn_scores(log.sparkSession, log, as_of, store)
    if scored is not None:
        scores = scored.select("user_id", "churn_probability")
        hits = alerts.churn_alerts(scores, held, C.CHURN_ALERT_THRESHOLD)
        alerts.append_to_outbox(alerts.churn_outbox(hits, as_of), f"{store}/alert_outbox")
        held = profiles.apply_churn_scores(held, scores, C.INACTIVE_THRESHOLD)
    return table.commit(held, applied=applied).select(*PROFILE_COLUMNS)
