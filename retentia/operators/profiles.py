"""User profiles: features, searches, ordering, registration, import and purge.

Profiles are keyed by a 64-bit id; the logs key users by text. Matching
text ids to profiles reads the text as a decimal integer.
"""

from __future__ import annotations

from collections.abc import Iterable
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from retentia.functions.ids import as_profile_id, strip
from retentia.functions.timecols import instant, whole_days
from retentia.operators.ordered import global_rank, top_k
from retentia.sources.tables import PROFILE_COLUMNS


def profile_features(profiles: DataFrame, as_of: str | datetime) -> DataFrame:
    """Churn features from stored counters: days since login, order value, frequency."""
    t = instant(as_of)
    seen = F.coalesce(F.col("last_login"), F.col("signup_date"))
    orders = F.col("total_orders")
    return profiles.select(
        F.col("id").alias("user_id"),
        whole_days(seen, t).alias("days_since_last_login"),
        F.when(orders > 0, F.col("total_spent") / orders).otherwise(F.lit(0.0)).alias("avg_order_value"),
        (orders / F.greatest(F.lit(1), whole_days(F.col("signup_date"), t))).alias("purchase_frequency"),
    )


PROFILE_FEATURES_SQL = """
SELECT id AS user_id,
  CAST(floor((epoch_us({as_of}) - epoch_us(coalesce(last_login, signup_date))) / 86400000000.0) AS BIGINT)
    AS days_since_last_login,
  CASE WHEN total_orders > 0 THEN total_spent / total_orders ELSE 0.0 END AS avg_order_value,
  total_orders / greatest(1, floor((epoch_us({as_of}) - epoch_us(signup_date)) / 86400000000.0))
    AS purchase_frequency
FROM user_profiles
"""


def search_users(profiles: DataFrame, active: bool | None = None, query: str = "") -> DataFrame:
    """Profiles by active flag (None: any) whose email holds every term, ignoring case."""
    out = profiles.select(
        "id", "email", "signup_date", "last_login", "total_orders", "total_spent", "is_active"
    )
    if active is not None:
        out = out.filter(F.col("is_active") == F.lit(active))
    for term in query.split():
        out = out.filter(F.lower(F.col("email")).contains(F.lit(term.lower())))
    return out


def search_users_sql(active: bool | None, query: str) -> str:
    cond = ["TRUE"]
    if active is not None:
        cond.append(f"is_active = {str(active).upper()}")
    for term in query.split():
        cond.append(f"contains(lower(email), '{term.lower()}')")
    return (
        "SELECT id, email, signup_date, last_login, total_orders, total_spent, is_active "
        "FROM user_profiles WHERE " + " AND ".join(cond)
    )


def login_order() -> list[Column]:
    return [F.col("last_login").desc_nulls_first(), F.col("id").asc()]


def rank_by_login(rows: DataFrame, k: int | None = None) -> DataFrame:
    """Rank rows never-logged-in first, then latest login first, then id.

    The full ranking is computed in ranges of equal size, so no single task
    sorts every profile or all those of one day.
    """
    if k is not None:
        return top_k(rows, login_order(), k)
    keyed = rows.withColumns({
        "__n": F.col("last_login").isNotNull().cast("int"),
        "__t": F.coalesce(-F.unix_micros(F.col("last_login")), F.lit(0)),
    })
    return global_rank(keyed, ["__n", "__t", "id"]).drop("__n", "__t")


def users_by_last_login(profiles: DataFrame, k: int | None = None) -> DataFrame:
    """Profiles ranked by most recent login, never-logged-in first."""
    ranked = rank_by_login(profiles.select("id", "email", "last_login"), k)
    return ranked.select("rank", "id", "email", "last_login")


USERS_BY_LAST_LOGIN_SQL = """
SELECT CAST(row_number() OVER (ORDER BY last_login DESC NULLS FIRST, id) AS INTEGER) AS rank, id, email, last_login
FROM user_profiles
"""


def cart_history(cart_log: DataFrame, k: int = 100) -> DataFrame:
    """The newest ``k`` cart log rows, ties by id, newest first."""
    rows = cart_log.select("id", "user_id", "event_name", "properties", "timestamp")
    ranked = top_k(rows, [F.col("timestamp").desc(), F.col("id").desc()], k)
    return ranked.select("rank", "id", "user_id", "event_name", "properties", "timestamp")


CART_HISTORY_SQL = """
SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY "timestamp" DESC, id DESC) AS INTEGER) AS rank,
         id, user_id, event_name, properties, "timestamp"
  FROM cart_event_log
) WHERE rank <= {k}
"""


def new_profiles(ids_first_seen: DataFrame) -> DataFrame:
    """Profiles for (id, first_seen) rows: generated email, zero counters, active."""
    return ids_first_seen.select(
        F.col("id").cast("long").alias("id"),
        F.concat(F.lit("user_"), F.col("id").cast("string"), F.lit("@example.com")).alias("email"),
        F.col("first_seen").alias("signup_date"),
        F.col("first_seen").alias("last_login"),
        F.lit(0).alias("total_orders"),
        F.lit(0.0).alias("total_spent"),
        F.lit(True).alias("is_active"),
        F.lit(None).cast("double").alias("churn_score"),
        F.lit(0).alias("cart_events"),
        F.lit(0).alias("items_added"),
        F.lit(0.0).alias("cart_value_sum"),
        F.lit(False).alias("had_checkout"),
    )


def register_users(events: DataFrame, profiles: DataFrame) -> DataFrame:
    """Profiles for integer user ids seen in parsed events that have none yet.

    ``events`` are canonical events (user_id text, ingest_ts). Non-numeric ids
    are not registered; "007" registers id 7. Signup and last login are the
    id's earliest arrival.
    """
    seen = (
        events.select(as_profile_id(F.col("user_id")).alias("id"), "ingest_ts")
        .filter(F.col("id").isNotNull())
        .groupBy("id")
        .agg(F.min("ingest_ts").alias("first_seen"))
    )
    unseen = seen.join(profiles.select("id"), "id", "left_anti")
    return new_profiles(unseen)


def email_match_form(email: Column) -> Column:
    return F.lower(strip(email))


VALID_EMAIL = r"^[^@]+@[^@]+$"


def import_users(imports: DataFrame, profiles: DataFrame) -> DataFrame:
    """Import rows to insert: valid email, first of its match form, form not taken.

    The match form is the trimmed, lower-cased email.
    """
    trimmed = strip(F.col("email"))
    valid = imports.select(
        "row_no", trimmed.alias("email"), "signup_date", "last_login", "total_orders", "total_spent",
        email_match_form(F.col("email")).alias("form"),
    ).filter(F.col("email").isNotNull() & (F.col("email") != "") & F.col("email").rlike(VALID_EMAIL))
    first = valid.groupBy("form").agg(
        F.min_by(F.struct(*[c for c in valid.columns if c != "form"]), F.col("row_no")).alias("r")
    )
    taken = profiles.select(email_match_form(F.col("email")).alias("form"))
    fresh = first.join(taken, "form", "left_anti")
    return fresh.select("r.*")


IMPORT_USERS_SQL = r"""
WITH v AS (
  SELECT row_no, regexp_replace(email, '^\s+|\s+$', '', 'g') AS email, signup_date, last_login,
         total_orders, total_spent, lower(regexp_replace(email, '^\s+|\s+$', '', 'g')) AS form
  FROM user_imports
  WHERE email IS NOT NULL AND regexp_matches(regexp_replace(email, '^\s+|\s+$', '', 'g'), '^[^@]+@[^@]+$')
), f AS (
  SELECT * FROM v QUALIFY row_number() OVER (PARTITION BY form ORDER BY row_no) = 1
)
SELECT row_no, email, signup_date, last_login, total_orders, total_spent FROM f
WHERE form NOT IN (SELECT lower(regexp_replace(email, '^\s+|\s+$', '', 'g')) FROM user_profiles)
"""


def imported_profiles(inserted: DataFrame, profiles: DataFrame, used: DataFrame | None = None) -> DataFrame:
    """Profile rows for inserted import rows, with fresh ids above every id in use.

    The id is the largest one of the profiles and of ``used`` (id) plus the
    import row number, so it is unique and the same on a rerun. Ids in the upper
    half of the 64-bit range don't count, as there would be none left above them.
    """
    ids = profiles.select("id") if used is None else profiles.select("id").union(used.select("id"))
    top = ids.where(F.col("id") < F.lit(1 << 62)).agg(F.greatest(F.max("id"), F.lit(0))).first()[0] or 0
    least = inserted.agg(F.min("row_no")).first()[0]
    above = int(top) + max(0, 1 - (1 if least is None else least))
    return inserted.select(
        (F.lit(above) + F.col("row_no")).alias("id"),
        "email", "signup_date", "last_login", "total_orders", "total_spent",
        F.lit(True).alias("is_active"),
        F.lit(None).cast("double").alias("churn_score"),
        F.lit(0).alias("cart_events"),
        F.lit(0).alias("items_added"),
        F.lit(0.0).alias("cart_value_sum"),
        F.lit(False).alias("had_checkout"),
    )


def purge_users(cart_log: DataFrame, profiles: DataFrame, ids: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Cart log and profiles without the users in ``ids`` (column user_id); the user log is left as is.

    Returns (cart log after deletion, profiles after deletion).
    """
    gone = ids.select(F.col("user_id").alias("__gone"))
    return (
        cart_log.join(gone, cart_log.user_id == F.col("__gone"), "left_anti"),
        profiles.join(gone, profiles.id == F.col("__gone"), "left_anti"),
    )


def apply_churn_scores(profiles: DataFrame, scores: DataFrame, inactive_at: float = 0.5) -> DataFrame:
    """Write batch scores back: matched profiles get the score and the active flag.

    ``scores`` has user_id text and churn_probability; ids that are not
    integers or have no profile are skipped.
    """
    s = (
        scores.select(as_profile_id(F.col("user_id")).alias("id"), "user_id", "churn_probability")
        .filter(F.col("id").isNotNull())
        # Texts such as "7" and "007" name one profile; the plain decimal text wins.
        .groupBy("id")
        .agg(
            F.max_by(
                "churn_probability",
                F.struct((F.col("user_id") == F.col("id").cast("string")).alias("plain"), "user_id"),
            ).alias("__p")
        )
    )
    j = profiles.join(s, "id", "left")
    matched = F.col("__p").isNotNull()
    cols = []
    for c in [*PROFILE_COLUMNS, *(c for c in profiles.columns if c not in PROFILE_COLUMNS)]:
        if c == "churn_score":
            cols.append(F.when(matched, F.col("__p")).otherwise(F.col(c)).alias(c))
        elif c == "is_active":
            cols.append(F.when(matched, F.col("__p") < F.lit(inactive_at)).otherwise(F.col(c)).alias(c))
        else:
            cols.append(F.col(c))
    return j.select(*cols)


def with_profile_email(rows: DataFrame, profiles: DataFrame) -> DataFrame:
    """Rows whose text user_id names a profile, with that profile's email."""
    p = profiles.select(F.col("id").alias("__pid"), "email")
    r = rows.withColumn("__pid", as_profile_id(F.col("user_id")))
    return r.join(p, "__pid", "inner").drop("__pid")


def register_users_sql(parsed_base: str) -> str:
    """SQL for register_users given the topic parser's SQL (ending in a CTE named e)."""
    return parsed_base + r"""
, ids AS (
  SELECT TRY_CAST(user_id AS BIGINT) AS id, min(ingest_ts) AS first_seen
  FROM e WHERE reason IS NULL AND regexp_matches(user_id, '^-?[0-9]+$') AND TRY_CAST(user_id AS BIGINT) IS NOT NULL
  GROUP BY 1
)
SELECT id, 'user_' || CAST(id AS VARCHAR) || '@example.com' AS email, first_seen AS signup_date,
  first_seen AS last_login, 0 AS total_orders, 0.0 AS total_spent, TRUE AS is_active,
  CAST(NULL AS DOUBLE) AS churn_score, 0 AS cart_events, 0 AS items_added, 0.0 AS cart_value_sum,
  FALSE AS had_checkout
FROM ids WHERE id NOT IN (SELECT id FROM user_profiles)
"""


def apply_churn_scores_sql(scores_sql: str, inactive_at: float) -> str:
    """SQL for apply_churn_scores given SQL of the scores (user_id, churn_probability)."""
    return f"""
WITH s AS ({scores_sql}),
m AS (
  SELECT TRY_CAST(user_id AS BIGINT) AS id,
         arg_max(churn_probability, (user_id = CAST(TRY_CAST(user_id AS BIGINT) AS VARCHAR), user_id)) AS p
  FROM s WHERE regexp_matches(user_id, '^-?[0-9]+$') AND TRY_CAST(user_id AS BIGINT) IS NOT NULL GROUP BY 1
)
SELECT u.id, u.email, u.signup_date, u.last_login, u.total_orders, u.total_spent,
  CASE WHEN m.p IS NOT NULL THEN m.p < {inactive_at} ELSE u.is_active END AS is_active,
  CASE WHEN m.p IS NOT NULL THEN m.p ELSE u.churn_score END AS churn_score,
  u.cart_events, u.items_added, u.cart_value_sum, u.had_checkout
FROM user_profiles u LEFT JOIN m ON u.id = m.id
"""
