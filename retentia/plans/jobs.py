"""Jobs of (spark, folder): read the stored tables, run one query, return its rows.

``folder`` holds one Parquet dataset per table (``<folder>/<name>.parquet``).
Parameters default to :mod:`retentia.config`; pass others as keywords.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from retentia import config as C
from pyspark.sql import functions as F

from retentia.operators import (
    alerts, contracts, ingest, live, live_state, models, outcomes, profiles, reports, retention, sessions, typed,
    user_log,
)
from retentia.plans import backtest, outbox, profile_table, refresh
from retentia.plans.profile_table import ProfileTable
from retentia.sources import sinks
from retentia.streaming import coverage as stream_coverage
from retentia.streaming import current_state
from retentia.streaming import live as stream_live
from retentia.streaming import profiles as stream_profiles
from retentia.streaming import retrain, topics
from retentia.session import prepare, run_folder, store_root
from retentia.sources.tables import PROFILE_COLUMNS, read_table


def _log(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(prepare(spark), folder, "user_event_log")


def recent_events(spark: SparkSession, folder: str, as_of: str = C.DEFAULT_AS_OF, days: int = C.RECENT_DAYS) -> DataFrame:
    """User log rows from the last ``days`` before ``as_of``, later rows included."""
    return user_log.recent_events(_log(spark, folder), as_of, days)


def distinct_users(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct users of the user log with their row counts."""
    return user_log.distinct_users(_log(spark, folder))


def first_last_event(spark: SparkSession, folder: str) -> DataFrame:
    """Earliest and latest logged event of each user."""
    return user_log.first_last_event(_log(spark, folder))


def event_features(spark: SparkSession, folder: str, as_of: str = C.DEFAULT_AS_OF) -> DataFrame:
    """Per-user churn features from the user log."""
    return user_log.event_features(_log(spark, folder), as_of)


def churn_training_frame(spark: SparkSession, folder: str, as_of: str = C.DEFAULT_AS_OF) -> DataFrame:
    """Event features with the churn label."""
    return user_log.churn_training_frame(_log(spark, folder), as_of, C.CHURN_DAYS)


# Search parameters of the registered search job: purchases and logins in May
# whose user id or name contains "1000".
SEARCH_NAMES = ("purchase", "login")
SEARCH_FROM = "2025-05-01"
SEARCH_TO = "2025-05-31"
SEARCH_QUERY = "1000"


def search_events(spark: SparkSession, folder: str, names=SEARCH_NAMES, from_date=SEARCH_FROM,
                  to_date=SEARCH_TO, query=SEARCH_QUERY) -> DataFrame:
    """Logged user events by name, date range and free-text terms."""
    return user_log.search_events(_log(spark, folder), names, from_date, to_date, query)


def most_viewed_products(spark: SparkSession, folder: str, k: int | None = None) -> DataFrame:
    """Products ranked by views."""
    return user_log.most_viewed_products(_log(spark, folder), k)


def sessionize(spark: SparkSession, folder: str, as_of: str = C.DEFAULT_AS_OF) -> DataFrame:
    """Cart session number of each recent user-log row."""
    return sessions.sessionize(_log(spark, folder), as_of)


def cart_sessions(spark: SparkSession, folder: str, as_of: str = C.DEFAULT_AS_OF) -> DataFrame:
    """Aggregated recent cart sessions."""
    return sessions.cart_sessions(_log(spark, folder), as_of)


def cart_training_frame(spark: SparkSession, folder: str, as_of: str = C.DEFAULT_AS_OF,
                        cutoff: float = C.CART_CUTOFF_MINUTES) -> DataFrame:
    """Recent cart sessions labelled abandoned or not."""
    return sessions.cart_training_frame(_log(spark, folder), as_of, cutoff)


def running_cart(spark: SparkSession, folder: str) -> DataFrame:
    """Cart items and value after each user-log row in arrival order."""
    return sessions.running_cart(_log(spark, folder))


def _records(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(prepare(spark), folder, "topic_messages")


def parse_topic_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Canonical events from the raw topic records."""
    return ingest.parse_topic_messages(_records(spark, folder))


def quarantine_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Raw topic records the parser rejects, with the reason."""
    return ingest.quarantine_messages(_records(spark, folder))


def _requests(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(prepare(spark), folder, "collector_requests")


def collect_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Events split out of collector request bodies, routed to topics."""
    return ingest.collect_requests(_requests(spark, folder))


def collector_receipts(spark: SparkSession, folder: str) -> DataFrame:
    """One receipt per collector request."""
    return ingest.collector_receipts(_requests(spark, folder))


def publish_events(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Write collected events as keyed JSON messages, one folder per topic; return what was written."""
    out = out or run_folder(spark, "topics")
    rows = ingest.publish_rows(ingest.collect_requests(_requests(spark, folder)))
    sinks.write_topic_folders(rows, out)
    return sinks.read_topic_folders(spark, out).select("request_id", "position", "topic", "key", "value")


# ------------------------------------------------------------ profiles


def _profiles(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(prepare(spark), folder, "user_profiles")


def _profile_table(spark: SparkSession, folder: str, store: str) -> ProfileTable:
    """The profile table of a store, which begins with the folder's profiles."""
    return ProfileTable(spark, store, _profiles(spark, folder))


def _store(spark: SparkSession, store: str | None) -> str:
    return store or store_root(spark)


def profile_features(spark: SparkSession, folder: str, as_of: str = C.DEFAULT_AS_OF) -> DataFrame:
    """Churn features from the stored profile counters."""
    return profiles.profile_features(_profiles(spark, folder), as_of)


# Search parameters of the registered profile search: active users with an
# address at example.com.
SEARCH_ACTIVE = True
SEARCH_EMAIL = "example.com"


def search_users(spark: SparkSession, folder: str, active: bool | None = SEARCH_ACTIVE,
                 query: str = SEARCH_EMAIL) -> DataFrame:
    """Profiles by active flag and email terms."""
    return profiles.search_users(_profiles(spark, folder), active, query)


def users_by_last_login(spark: SparkSession, folder: str, k: int | None = None) -> DataFrame:
    """Profiles ranked by latest login, never-logged-in first."""
    return profiles.users_by_last_login(_profiles(spark, folder), k)


def cart_history(spark: SparkSession, folder: str, k: int = 100) -> DataFrame:
    """The newest cart log rows."""
    return profiles.cart_history(read_table(prepare(spark), folder, "cart_event_log"), k)


def register_users(spark: SparkSession, folder: str) -> DataFrame:
    """Profiles for integer user ids seen on either topic that have none yet."""
    events = ingest.parse_topic_messages(_records(spark, folder))
    return profiles.register_users(events, _profiles(spark, folder))


def import_users(spark: SparkSession, folder: str, store: str | None = None) -> DataFrame:
    """Insert import rows with new emails; writes the profile snapshot with them.

    Emails of purged users are not imported again.
    """
    table = _profile_table(spark, folder, _store(spark, store))
    imports = read_table(spark, folder, "user_imports")
    ids = profile_table.log_ids(_log(spark, folder)).union(profile_table.log_ids(_parsed(spark, folder)))
    inserted, snapshot = profile_table.import_into(table, table.current(), imports, ids)
    table.commit(snapshot)
    return inserted


def refresh_profiles(spark: SparkSession, folder: str, as_of: str = C.DEFAULT_AS_OF, store: str | None = None) -> DataFrame:
    """Bring the profile table up to date from topics, import file and churn model; return it.

    The new snapshot is where later profile jobs of the store start.
    """
    root = _store(spark, store)
    return profile_table.refresh_profiles(
        _profile_table(spark, folder, root), _records(spark, folder), read_table(spark, folder, "user_imports"),
        _log(spark, folder), as_of, root,
    )


def rebuild_profiles(spark: SparkSession, folder: str, store: str | None = None) -> DataFrame:
    """Recount order and cart counters from the stored logs and mark the profiles that had drifted.

    Writes the profile snapshot with the recounted counters.
    """
    table = _profile_table(spark, folder, _store(spark, store))
    return profile_table.rebuild_profiles(table, _log(spark, folder), read_table(spark, folder, "cart_event_log"))


def purge_users(spark: SparkSession, folder: str, ids=None, store: str | None = None) -> DataFrame:
    """Delete users: cart log rows go with them, user log rows stay.

    ``ids`` defaults to the ``purge_requests`` table (column ``user_id``) when
    the folder has one, else to no ids. Writes the profile snapshot and the
    cart log without the deleted users; returns the cart log written.
    """
    if ids is None:
        ids = _purge_requests(spark, folder)
    else:
        ids = spark.createDataFrame([(int(i),) for i in ids], "user_id bigint")
    root = _store(spark, store)
    cart = profile_table.purge(_profile_table(spark, folder, root), read_table(spark, folder, "cart_event_log"), ids)
    v = sinks.write_version(cart.select("id", "user_id", "event_name", "properties", "timestamp"),
                            f"{root}/cart_event_log")
    return sinks.read_version(spark, f"{root}/cart_event_log", v)


def _purge_requests(spark: SparkSession, folder: str) -> DataFrame:
    from retentia.sources.tables import table_path

    path = table_path(folder, "purge_requests")
    fs, p, _ = sinks._hadoop_fs(spark, path)
    return spark.read.parquet(path) if fs.exists(p) else spark.createDataFrame([], "user_id bigint")


# ------------------------------------------------------------ live state


def _writes(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(prepare(spark), folder, "live_state_writes")


def live_state_upsert(spark: SparkSession, folder: str, store: str | None = None) -> DataFrame:
    """Current live state per user from field-level writes; written as a new version."""
    state = live_state.live_state_upsert(_writes(spark, folder))
    root = f"{_store(spark, store)}/live_state"
    v = sinks.write_version(state, root)
    return sinks.read_version(spark, root, v)


def live_score_lookup(spark: SparkSession, folder: str) -> DataFrame:
    """Score requests answered from live state."""
    state = live_state.live_state_upsert(_writes(spark, folder))
    return live_state.live_score_lookup(read_table(spark, folder, "score_requests"), state)


def stored_score_lookup(spark: SparkSession, folder: str) -> DataFrame:
    """Score requests answered from stored profiles."""
    return live_state.stored_score_lookup(read_table(prepare(spark), folder, "score_requests"),
                                          _profiles(spark, folder))


def risk_dashboard(spark: SparkSession, folder: str, k: int | None = None) -> DataFrame:
    """Every profile with its live churn score and band, latest login first."""
    state = live_state.live_state_upsert(_writes(spark, folder))
    return live_state.risk_dashboard(_profiles(spark, folder), state, k)


# ------------------------------------------------------------ batch scoring and alerts


def score_churn(spark: SparkSession, folder: str, as_of: str = C.DEFAULT_AS_OF,
                model: models.LinearModel = models.DEFAULT_CHURN_MODEL) -> DataFrame:
    """Churn probability per user from event features and a linear model."""
    log = _log(spark, folder)
    feats = user_log.event_features(log, as_of)
    probe = user_log.identified(log.select("user_id"))
    return models.score(feats, model, ["user_id"], "churn_probability", probe)


def apply_churn_scores(spark: SparkSession, folder: str, as_of: str = C.DEFAULT_AS_OF,
                       model: models.LinearModel = models.DEFAULT_CHURN_MODEL,
                       store: str | None = None) -> DataFrame:
    """Write batch churn scores back to profiles as a new snapshot; return it."""
    scores = score_churn(spark, folder, as_of, model)
    table = _profile_table(spark, folder, _store(spark, store))
    return table.commit(profiles.apply_churn_scores(table.current(), scores, C.INACTIVE_THRESHOLD)).select(*PROFILE_COLUMNS)


def churn_alerts(spark: SparkSession, folder: str, as_of: str = C.DEFAULT_AS_OF,
                 model: models.LinearModel = models.DEFAULT_CHURN_MODEL,
                 threshold: float = C.CHURN_ALERT_THRESHOLD, below: bool = False,
                 store: str | None = None) -> DataFrame:
    """High churn-risk users with email; appended to the alert outbox."""
    scores = score_churn(spark, folder, as_of, model)
    out = alerts.churn_alerts(scores, _profiles(spark, folder), threshold, below)
    alerts.append_to_outbox(alerts.churn_outbox(out, as_of), f"{_store(spark, store)}/alert_outbox")
    return out


def score_cart_sessions(spark: SparkSession, folder: str, as_of: str = C.DEFAULT_AS_OF,
                        cutoff: float = C.CART_CUTOFF_MINUTES,
                        model: models.LinearModel = models.DEFAULT_CART_MODEL) -> DataFrame:
    """Abandonment probability per recent cart session."""
    log = _log(spark, folder)
    frame = sessions.cart_training_frame(log, as_of, cutoff)
    probe = user_log.identified(user_log.recent_events(log, as_of).select("user_id", "timestamp"))
    return models.score(frame, model, ["user_id", "session_no"], "abandon_prob", probe)


def cart_alerts(spark: SparkSession, folder: str, as_of: str = C.DEFAULT_AS_OF,
                cutoff: float = C.CART_CUTOFF_MINUTES,
                model: models.LinearModel = models.DEFAULT_CART_MODEL,
                threshold: float = C.CART_ALERT_THRESHOLD, store: str | None = None) -> DataFrame:
    """Likely abandoned sessions with the user's email; appended to the alert outbox."""
    scores = score_cart_sessions(spark, folder, as_of, cutoff, model)
    out = alerts.cart_alerts(scores, _profiles(spark, folder), threshold)
    alerts.append_to_outbox(alerts.cart_session_outbox(out, as_of), f"{_store(spark, store)}/alert_outbox")
    return out


# ------------------------------------------------------------ models


def _training(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(prepare(spark), folder, "training_rows")


def train_activity_model(spark: SparkSession, folder: str, store: str | None = None) -> DataFrame:
    """Fit the live churn model on the activity rows, save it, return its terms."""
    rows = _training(spark, folder).filter("avg_time_diff_hours IS NOT NULL")
    model = models.fit_logistic(rows, ["event_count", "avg_time_diff_hours"], "label")
    root = f"{_store(spark, store)}/models/activity"
    v = models.save_model(model, root, spark)
    stored = models.load_model(spark, root, v)
    return models.model_table(stored, spark)


def live_model_rollout(spark: SparkSession, folder: str, store: str | None = None) -> DataFrame:
    """Train and store the live churn model; show each user's score under it beside the current one."""
    store = _store(spark, store)
    train_activity_model(spark, folder, store)
    model = models.load_model(spark, f"{store}/models/activity")
    return live_state.rollout(live.churn_scores(_parsed(spark, folder)), model)


def activity_model_report(spark: SparkSession, folder: str) -> DataFrame:
    """Classification report of the live churn model on the activity rows."""
    rows = _training(spark, folder).filter("avg_time_diff_hours IS NOT NULL")
    p = models.LIVE_CHURN_MODEL.probability({"gap_hours": F.col("avg_time_diff_hours")})
    pred = rows.select("label", (p > F.lit(0.5)).cast("int").alias("prediction"))
    return models.classification_report(pred, "label", "prediction")


def cart_session_report(spark: SparkSession, folder: str, as_of: str = C.DEFAULT_AS_OF,
                        cutoff: float = C.CART_CUTOFF_MINUTES,
                        model: models.LinearModel = models.DEFAULT_CART_MODEL) -> DataFrame:
    """Classification report of a cart model against the abandoned label."""
    frame = sessions.cart_training_frame(_log(spark, folder), as_of, cutoff)
    pred = frame.select("abandoned", (model.probability() > F.lit(0.5)).cast("int").alias("prediction"))
    return models.classification_report(pred, "abandoned", "prediction")


def train_test_split(spark: SparkSession, folder: str, seed: int = 42, test_share: float = 0.2) -> DataFrame:
    """Seeded, unstratified split of the activity rows."""
    return models.train_test_split(_training(spark, folder).select("row_id"), "row_id", seed, test_share)


# ------------------------------------------------------------ live jobs, batch form


def _parsed(spark: SparkSession, folder: str) -> DataFrame:
    return ingest.parse_topic_messages(_records(spark, folder))


def live_churn_features(spark: SparkSession, folder: str) -> DataFrame:
    """Running event count and gap hours per user-topic record."""
    return live.live_churn_features(_parsed(spark, folder)).select(
        "partition", "offset", "user_id", "event_count", "gap_hours"
    )


def stream_churn_scores(spark: SparkSession, folder: str,
                        model: models.LinearModel = models.LIVE_CHURN_MODEL) -> DataFrame:
    """Live churn score of every user-topic record, as the live job emits it."""
    return live.churn_scores(_parsed(spark, folder), model).select(
        "partition", "offset", "user_id", "event_name", "event_count", "gap_hours", "churn_score", "ts"
    )


def low_score_alerts(spark: SparkSession, folder: str, threshold: float = C.LOW_SCORE_THRESHOLD,
                     store: str | None = None) -> DataFrame:
    """Live-scored records under the low-score threshold; appended to the alert outbox."""
    scored = live.churn_scores(_parsed(spark, folder))
    hits = scored.filter(F.col("churn_score") < F.lit(threshold))
    alerts.append_to_outbox(alerts.low_score_outbox(hits), f"{_store(spark, store)}/alert_outbox")
    return alerts.low_score_alerts(hits, threshold)


def latest_user_state(spark: SparkSession, folder: str) -> DataFrame:
    """Per user, the live churn state left by the last-arrived record."""
    return live.latest_user_state(live.churn_scores(_parsed(spark, folder)))


def _timeline(spark: SparkSession, folder: str, window: float, mode: str) -> DataFrame:
    return live.cart_timeline(_parsed(spark, folder), window, mode)


def cart_alert_outcomes(spark: SparkSession, folder: str, window: float = C.CART_TIMER_SECONDS,
                        horizon: float = C.OUTCOME_HOURS) -> DataFrame:
    """Every cart timer alert, and whether, when and for how much the user bought within ``horizon`` hours."""
    # Both the carts and the purchases come from these records, so the topics are parsed once.
    parsed = _parsed(spark, folder).drop("source").checkpoint(eager=True)
    fired = live.cart_timer_alerts(live.cart_timeline(parsed, window, live.EVERY))
    return outcomes.cart_alert_outcomes(fired, outcomes.arrived_purchases(parsed), horizon)


def stream_cart_state(spark: SparkSession, folder: str, window: float = C.CART_TIMER_SECONDS) -> DataFrame:
    """The cart after every record, timers included."""
    return live.cart_state(_timeline(spark, folder, window, live.EVERY))


def cart_timer_alerts(spark: SparkSession, folder: str, window: float = C.CART_TIMER_SECONDS) -> DataFrame:
    """Alerts of the live cart timers: each cart event arms one."""
    return live.cart_timer_alerts(_timeline(spark, folder, window, live.EVERY))


def cart_inactivity_alerts(spark: SparkSession, folder: str, window: float = C.CART_TIMER_SECONDS) -> DataFrame:
    """Alerts when a cart sees no cart event or purchase within the window after its latest cart event."""
    return live.cart_timer_alerts(_timeline(spark, folder, window, live.LATEST))


def stream_cart_scores(spark: SparkSession, folder: str, window: float = C.CART_TIMER_SECONDS,
                       model: models.LinearModel = models.DEFAULT_CART_MODEL) -> DataFrame:
    """Abandonment score after every cart event."""
    return live.cart_scores(_timeline(spark, folder, window, live.EVERY), model)


# ------------------------------------------------------------ typed events and contracts


def _with_payload(spark: SparkSession, folder: str) -> DataFrame:
    return ingest.accepted_with_payload(_records(spark, folder))


def typed_purchases(spark: SparkSession, folder: str) -> DataFrame:
    """One typed row per purchase event."""
    return typed.typed_purchases(_parsed(spark, folder))


def purchase_lines(spark: SparkSession, folder: str) -> DataFrame:
    """One row per purchase line item."""
    return typed.purchase_lines(_parsed(spark, folder))


def typed_cart_events(spark: SparkSession, folder: str) -> DataFrame:
    """One typed row per cart activity event."""
    return typed.typed_cart_events(_parsed(spark, folder))


def event_context(spark: SparkSession, folder: str) -> DataFrame:
    """Flattened client context of every accepted event."""
    return typed.event_context(_with_payload(spark, folder))


def validate_events(spark: SparkSession, folder: str) -> DataFrame:
    """Every accepted event with the contract rules it breaks."""
    return contracts.validate_events(_with_payload(spark, folder))


def validation_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Events and broken rules per event name and rule."""
    return contracts.validation_summary(contracts.validate_events(_with_payload(spark, folder)))


def typed_event_tables(spark: SparkSession, folder: str, store: str | None = None) -> DataFrame:
    """Write one typed table per declared event type; return rows written per table.

    The accepted events are materialised once, then each type is one
    filtered write partitioned by event date.
    """
    events = _with_payload(spark, folder).checkpoint(eager=True)
    root = f"{_store(spark, store)}/typed_events"
    names = list(contracts.PROPERTIES)
    # Rows and days per type (a few dozen numbers) size the files of each table.
    sizes = {
        r["event_name"]: (r["rows"], r["days"])
        for r in events.filter(F.col("event_name").isin(names)).groupBy("event_name").agg(
            F.count(F.lit(1)).alias("rows"), F.count_distinct(F.to_date("ts")).alias("days")
        ).collect()
    }
    for name in names:
        rows, days = sizes.get(name, (0, 1))
        per_day = max(1, -(-rows // (max(days, 1) * ROWS_PER_FILE)))
        table = typed.typed_event_table(events, name)
        spread = F.pmod(F.xxhash64("topic", "partition", "offset"), F.lit(per_day))
        table.repartition("event_date", spread).write.mode("overwrite").partitionBy("event_date").parquet(
            f"{root}/{name}"
        )
    return spark.createDataFrame(
        [(n, f"{root}/{n}", int(sizes.get(n, (0, 0))[0])) for n in names],
        "event_type string, path string, rows long",
    )


# Target rows per Parquet file of the typed event tables.
ROWS_PER_FILE = 1_000_000


# ------------------------------------------------------------ streaming jobs


def _topic_path(folder: str) -> str:
    from retentia.sources.tables import table_path

    return table_path(folder, "topic_messages")


def _run_log(spark: SparkSession, folder: str, rows_of, name: str, out: str | None) -> DataFrame:
    out = out or run_folder(spark, name)
    parsed = topics.parsed_stream(spark, _topic_path(folder))
    q = topics.start_log(rows_of(parsed), f"{out}/log", f"{out}/checkpoints/log")
    q.awaitTermination()
    qq = topics.start_quarantine(spark, _topic_path(folder), f"{out}/quarantine", f"{out}/checkpoints/quarantine")
    qq.awaitTermination()
    return spark.read.parquet(f"{out}/log")


def topic_coverage(spark: SparkSession, folder: str, start: str = "earliest", out: str | None = None) -> DataFrame:
    """Stream both topics and account for their offsets: ranges that arrived, gaps and repeated deliveries.

    With ``start="latest"`` only records beyond those there at the first start count.
    """
    out = out or run_folder(spark, "topic_coverage")
    stream_coverage.start_coverage(spark, _topic_path(folder), out, start).awaitTermination()
    return stream_coverage.current_ranges(spark, out)


def log_user_events(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Stream the user topic into the user event log (partitioned by event date); return the log."""
    return _run_log(spark, folder, topics.user_log_rows, "user_log", out).select(
        "partition", "offset", "user_id", "event_name", "properties", "timestamp", "event_date"
    )


def log_cart_events(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Stream the cart topic into the cart event log (partitioned by event date); return the log.

    Cart users without a profile are registered alongside (profiles below
    ``out``/user_profiles); cart records whose user id is not a 64-bit integer
    go to ``out``/cart_quarantine with reason ``bad_user_id``.
    """
    out = out or run_folder(spark, "cart_log")
    parsed = topics.parsed_stream(spark, _topic_path(folder)).filter(F.col("topic") == ingest.CART_TOPIC)
    reg = stream_profiles.start_profile_stream(
        spark, parsed, _profiles(spark, folder), f"{out}/user_profiles", f"{out}/checkpoints/register",
        register_only=True,
    )
    rejects = topics.cart_log_rejects(topics.parsed_stream(spark, _topic_path(folder)))
    rej = topics.start_log(rejects.withColumn("event_date", F.to_date("ingest_ts")),
                           f"{out}/cart_quarantine", f"{out}/checkpoints/cart_quarantine")
    log = _run_log(spark, folder, topics.cart_log_rows, "cart_log", out)
    reg.awaitTermination()
    rej.awaitTermination()
    return log.select("partition", "offset", "user_id", "event_name", "properties", "timestamp", "event_date")


def _run_profiles(spark: SparkSession, folder: str, topic: str, rows_of, name: str, out: str | None) -> DataFrame:
    out = out or run_folder(spark, name)
    parsed = topics.parsed_stream(spark, _topic_path(folder))
    log = topics.start_log(rows_of(parsed), f"{out}/log", f"{out}/checkpoints/log")
    parsed2 = topics.parsed_stream(spark, _topic_path(folder))
    mine = parsed2.filter(F.col("topic") == topic)
    q = stream_profiles.start_profile_stream(
        spark, mine, _profiles(spark, folder), f"{out}/user_profiles", f"{out}/checkpoints/profiles"
    )
    q.awaitTermination()
    stream_profiles.fold_changes(spark, f"{out}/user_profiles")
    log.awaitTermination()
    return stream_profiles.final_profiles(spark, f"{out}/user_profiles")


def stream_user_profiles(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Stream the user topic: log it, register users, add purchases, move last login; return profiles."""
    return _run_profiles(spark, folder, ingest.USER_TOPIC, topics.user_log_rows, "user_profiles_stream", out)


def stream_cart_profiles(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Stream the cart topic: log it, register users, keep cart counters; return profiles."""
    return _run_profiles(spark, folder, ingest.CART_TOPIC, topics.cart_log_rows, "cart_profiles_stream", out)


def stream_churn_scores_live(spark: SparkSession, folder: str, out: str | None = None,
                             model: models.LinearModel = models.LIVE_CHURN_MODEL,
                             threshold: float = C.LOW_SCORE_THRESHOLD, store: str | None = None) -> DataFrame:
    """Run the live churn job over the topic records; return every scored record."""
    out = out or run_folder(spark, "churn_stream")
    writer = stream_live.ChurnBatchWriter(out, f"{_store(spark, store)}/alert_outbox", model, threshold)
    stream_live.start_live_job(spark, _topic_path(folder), out, writer).awaitTermination()
    return stream_live.churn_tables(spark, out).results().select(
        "partition", "offset", "user_id", "event_name", "event_count", "gap_hours", "churn_score", "ts"
    )


def _run_carts(spark: SparkSession, folder: str, window: float, min_score: float | None, out: str | None,
               model: models.LinearModel, store: str | None) -> DataFrame:
    out = out or run_folder(spark, "cart_stream")
    writer = stream_live.CartBatchWriter(
        out, f"{_store(spark, store)}/alert_outbox", model, window, live.EVERY, min_score
    )
    stream_live.start_live_job(spark, _topic_path(folder), out, writer).awaitTermination()
    writer.close(spark)
    return stream_live.cart_tables(spark, out).results()


def live_state_from_topics(spark: SparkSession, folder: str, out: str | None = None, store: str | None = None) -> DataFrame:
    """Run both live jobs over the topics and keep one current state per user; return it with email and risk band."""
    out, store = out or run_folder(spark, "live_state"), _store(spark, store)
    stream_churn_scores_live(spark, folder, f"{out}/churn", store=store)
    _run_carts(spark, folder, C.CART_TIMER_SECONDS, None, f"{out}/cart", models.DEFAULT_CART_MODEL, store)
    state = current_state.store_live_state(spark, f"{out}/churn", f"{out}/cart", store)
    return current_state.state_with_email(state, _profiles(spark, folder))


def collector_to_dashboard(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """The whole live path for collector requests: topics, logs, profiles, live scores and each user's risk.

    Everything is written below ``out``: receipts, the topic records, both event
    logs with their quarantine, and a store of its own for profiles and live
    state. A run that stopped goes on with the same ``out`` and counts nothing twice.
    """
    out = out or run_folder(spark, "dashboard")
    requests, store = _requests(spark, folder), f"{out}/store"
    if sinks.latest_version(spark, f"{out}/receipts") is None:
        messages = ingest.publish_rows(ingest.collect_requests(requests))
        ingest.topic_records(messages, requests).write.mode("overwrite").parquet(_topic_path(out))
        sinks.write_version(ingest.collector_receipts(requests), f"{out}/receipts")  # last: marks the topics as complete
    log_user_events(spark, out, f"{out}/user_log")
    _run_log(spark, out, topics.cart_log_rows, "cart_log", f"{out}/cart_log")
    table = _profile_table(spark, folder, store)
    held, applied = profile_table.counted_records(table, _records(spark, out))
    held = table.commit(held, applied=applied)
    stream_churn_scores_live(spark, out, f"{out}/churn", store=store)
    _run_carts(spark, out, C.CART_TIMER_SECONDS, None, f"{out}/cart", models.DEFAULT_CART_MODEL, store)
    return live_state.dashboard_rows(held, current_state.store_live_state(spark, f"{out}/churn", f"{out}/cart", store))


def live_cart_abandonment(spark: SparkSession, folder: str, window: float = C.CART_TIMER_SECONDS,
                          min_score: float | None = None, out: str | None = None,
                          model: models.LinearModel = models.DEFAULT_CART_MODEL,
                          store: str | None = None) -> DataFrame:
    """Run the live cart job over the topic records; return its alerts."""
    rows = _run_carts(spark, folder, window, min_score, out, model, store)
    alerts_ = rows.filter(F.col("kind") == "T").select(
        "user_id", F.col("time").alias("fired_at"), "items", "cart_value", "abandon_prob"
    )
    if min_score is not None:
        alerts_ = alerts_.filter(F.col("abandon_prob") >= F.lit(min_score))
    return alerts_


# ------------------------------------------------------------ model refreshes and outbox


def update_churn_model(spark: SparkSession, folder: str, as_of: str = C.DEFAULT_AS_OF,
                       store: str | None = None) -> DataFrame:
    """Continue (or start) the stored churn model with one pass; return its terms."""
    return refresh.update_churn_model(spark, _log(spark, folder), as_of, f"{_store(spark, store)}/models/churn")


def update_cart_model(spark: SparkSession, folder: str, as_of: str = C.DEFAULT_AS_OF,
                      cutoff: float = C.CART_CUTOFF_MINUTES, store: str | None = None) -> DataFrame:
    """Continue (or start) the stored cart model with one pass; return its terms."""
    return refresh.update_cart_model(spark, _log(spark, folder), as_of, cutoff, f"{_store(spark, store)}/models/cart")


def train_boosted_churn_model(spark: SparkSession, folder: str, as_of: str = C.DEFAULT_AS_OF,
                              store: str | None = None) -> DataFrame:
    """Boosted trees on the churn training split; predictions on the test split."""
    return refresh.train_boosted_churn_model(spark, _log(spark, folder), as_of, _store(spark, store))


def boosted_churn_refresh(spark: SparkSession, folder: str, as_of: str = C.DEFAULT_AS_OF, store: str | None = None) -> DataFrame:
    """Train and store the boosted churn model; every user's probability from the stored version."""
    return refresh.boosted_churn_refresh(spark, _log(spark, folder), as_of, _store(spark, store))


def churn_backtest(spark: SparkSession, folder: str, cutoffs=C.BACKTEST_CUTOFFS, out: str | None = None) -> DataFrame:
    """Features at past cutoffs, who stayed away in the 30 days after, and what the model expected for the last one."""
    return backtest.churn_backtest(_log(spark, folder), cutoffs, f"{out or run_folder(spark, 'backtest')}/reports")


def churn_model_refresh(spark: SparkSession, folder: str, as_of: str = C.DEFAULT_AS_OF,
                        store: str | None = None) -> DataFrame:
    """The batch churn refresh end to end; returns every user's label and probability."""
    root = _store(spark, store)
    return refresh.churn_model_refresh(spark, _log(spark, folder), _profile_table(spark, folder, root).current(), as_of, root)


def cart_model_refresh(spark: SparkSession, folder: str, as_of: str = C.DEFAULT_AS_OF,
                       cutoff: float = C.CART_CUTOFF_MINUTES, store: str | None = None) -> DataFrame:
    """The batch cart refresh end to end; returns every session's label, probability and alert flag."""
    root = _store(spark, store)
    held = _profile_table(spark, folder, root).current()
    return refresh.cart_model_refresh(spark, _log(spark, folder), held, as_of, cutoff, root)


def retrain_trigger(spark: SparkSession, folder: str, as_of: str = C.DEFAULT_AS_OF, out: str | None = None,
                    store: str | None = None) -> DataFrame:
    """Stream the topics and rerun the refreshes every 3rd user and 5th cart event; return the run log."""
    out = out or run_folder(spark, "retrain")
    root = _store(spark, store)

    def churn(s: SparkSession) -> None:
        refresh.churn_model_refresh(s, _log(s, folder), _profile_table(s, folder, root).current(), as_of, root)

    def cart(s: SparkSession) -> None:
        refresh.cart_model_refresh(s, _log(s, folder), _profile_table(s, folder, root).current(), as_of, C.CART_CUTOFF_MINUTES, root)

    parsed = topics.parsed_stream(spark, _topic_path(folder))
    q = retrain.start_retrain_trigger(spark, parsed, f"{out}/runs", f"{out}/checkpoints/retrain", churn, cart)
    q.awaitTermination()
    return retrain.run_log(spark, f"{out}/runs")


def alert_outbox(spark: SparkSession, folder: str, as_of: str = C.DEFAULT_AS_OF,
                 store: str | None = None) -> DataFrame:
    """Every alert of the batch and live jobs, appended to the outbox; returns this run's alerts."""
    rows = outbox.all_alerts(
        _log(spark, folder), _profiles(spark, folder), _parsed(spark, folder), as_of,
        models.DEFAULT_CHURN_MODEL, models.DEFAULT_CART_MODEL,
    ).checkpoint(eager=True)
    outbox.append_alerts(rows, f"{_store(spark, store)}/alert_outbox")
    return rows


# ------------------------------------------------------------ reports


def daily_cart_funnel(spark: SparkSession, folder: str) -> DataFrame:
    """Per day: active, carting, checkout-starting and purchasing users from the user log."""
    return reports.daily_cart_funnel(_log(spark, folder))


def churn_report(spark: SparkSession, folder: str) -> DataFrame:
    """Churn scores by signup month and risk band."""
    return retention.churn_report(_profiles(spark, folder))


def cohort_retention(spark: SparkSession, folder: str) -> DataFrame:
    """Active users and buyers of each weekly cohort in every week since."""
    return retention.cohort_retention(_log(spark, folder))


def rfm_scores(spark: SparkSession, folder: str, as_of: str = C.DEFAULT_AS_OF) -> DataFrame:
    """Buyers scored by recency, frequency and revenue."""
    return retention.rfm_scores(_log(spark, folder), as_of)


def campaign_attribution(spark: SparkSession, folder: str, lookback: float = C.CAMPAIGN_DAYS) -> DataFrame:
    """Visits, buyers and revenue per campaign; a purchase counts for the last visit within ``lookback`` days."""
    return outcomes.campaign_attribution(_log(spark, folder), lookback)


def compact_event_log(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Write the user log without repeated events, partitioned by event date; return it with the number of copies."""
    out = f"{out or run_folder(spark, 'compact_log')}/user_event_log"
    rows = retention.compact_events(_log(spark, folder)).withColumn("event_date", F.to_date("timestamp"))
    # Few files per date; adaptive execution splits the large ones.
    rows.hint("rebalance", "event_date").write.partitionBy("event_date").parquet(out)
    return spark.read.parquet(out).drop("event_date")


def quarantine_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Rejected topic records per topic, reason and day."""
    return reports.quarantine_summary(ingest.quarantine_messages(_records(spark, folder)))


def risk_band_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Profiles per live risk band with mean and highest live churn score."""
    state = live_state.live_state_upsert(_writes(spark, folder))
    return reports.risk_band_summary(_profiles(spark, folder), state)


def stream_cart_scores_live(spark: SparkSession, folder: str, window: float = C.CART_TIMER_SECONDS,
                            out: str | None = None, model: models.LinearModel = models.DEFAULT_CART_MODEL,
                            store: str | None = None) -> DataFrame:
    """Run the live cart job; return the score it published after every cart event.

    The job also writes the cart fields of the live state per cart event
    (below ``out``/live_state_writes) and its alerts to the outbox.
    """
    rows = _run_carts(spark, folder, window, None, out, model, store)
    return rows.filter(F.col("kind") == "C").select(
        "topic", "partition", "offset", "user_id", "items", "cart_value", "abandon_prob",
        F.col("ts").alias("cart_last_update"),
    )
