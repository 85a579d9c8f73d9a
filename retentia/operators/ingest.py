"""From raw bytes to canonical events: collector bodies and topic records.

Collector bodies hold one event object or an array of them; each event is
routed to the user or the cart topic by its exact name. Topic records are
parsed once into a VARIANT and turned into the canonical event columns, or
quarantined with a reason. Every function works on batch and streaming
DataFrames alike (deduplication keeps bounded state in streams).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from retentia.functions import jsonvals as J
from retentia.functions.ids import strip
from retentia.functions.timecols import hour_bucket, parse_event_time
from retentia.operators.ordered import ordered_scan

USER_TOPIC = "user_events"
CART_TOPIC = "cart_events"
# Event names the collector routes to the cart topic (exact match).
CART_TOPIC_NAMES = ("add_to_cart", "remove_from_cart", "update_quantity", "checkout", "view_cart")
RECORD_KEY = ["topic", "partition", "offset"]
PARSED_COLUMNS = [
    "topic", "partition", "offset", "ingest_ts", "user_id", "event_name", "ts", "properties", "source",
]


def route(event_name: Column) -> Column:
    """Topic of an event by its exact name."""
    return F.when(event_name.isin(*CART_TOPIC_NAMES), F.lit(CART_TOPIC)).otherwise(F.lit(USER_TOPIC))


def distinct_records(records: DataFrame) -> DataFrame:
    """One row per (topic, partition, offset); redelivered copies are identical.

    Because copies are identical, a whole-row ``distinct`` (a hash aggregate
    with partial aggregation) removes them. A stream remembers every key it has
    seen: a watermark would also discard first deliveries from a topic partition
    that lags behind the others.
    """
    cols = ["topic", "partition", "offset", "ingest_ts", "value"]
    if records.isStreaming:
        return records.dropDuplicates(RECORD_KEY)
    return records.select(*cols).distinct()


def _user_text(v: Column) -> Column:
    """user_id: a JSON integer as decimal text, or a string trimmed; else null."""
    k = J.kind(v)
    # Whole numbers past 64 bits are decimals of 19 or more digits; 1.0 is a short decimal.
    integer = (k == "BIGINT") | k.rlike(r"^DECIMAL\((19|[23][0-9]),0\)$")
    text = strip(F.try_variant_get(v, "$", "string"))
    out = F.when(integer, F.try_variant_get(v, "$", "string")).when(J.is_string(v), text)
    return F.when(out != "", out)


def envelope(records: DataFrame) -> DataFrame:
    """Parse each record's value and add the canonical fields and a reject reason.

    ``reason`` is null for accepted records, ``bad_json`` when the value is not
    a JSON object, ``no_user`` when it has no usable user id.
    """
    # The parsed value is produced by a generator, which filters on the
    # reason are not pushed through, so each record is parsed exactly once.
    with_v = records.select(*records.columns, F.explode(F.array(J.parse(F.col("value")))).alias("__v"))
    v = F.col("__v")
    user = _user_text(J.field(v, "$.user_id"))
    name = F.coalesce(
        J.as_string(J.field(v, "$.event_name")), J.as_string(J.field(v, "$.event")), F.lit("unknown")
    )
    props = J.field(v, "$.properties")
    properties = F.when(J.is_present(props), F.to_json(props)).otherwise(F.lit("{}"))
    ts_text = J.as_string(J.field(v, "$.timestamp"))
    ts = F.coalesce(parse_event_time(ts_text), F.col("ingest_ts"))
    reason = F.when(~F.coalesce(J.is_object(v), F.lit(False)), F.lit("bad_json")).when(
        user.isNull(), F.lit("no_user")
    )
    return with_v.select(
        *records.columns,
        "__v",
        user.alias("user_id"),
        name.alias("event_name"),
        ts.alias("ts"),
        properties.alias("properties"),
        J.as_string(J.field(v, "$.source")).alias("source"),
        reason.alias("reason"),
    )


def accepted_with_payload(records: DataFrame) -> DataFrame:
    """Accepted canonical events plus ``payload``, the parsed event as a VARIANT."""
    e = envelope(distinct_records(records))
    return e.filter(F.col("reason").isNull()).select(*PARSED_COLUMNS, F.col("__v").alias("payload"))


def parse_topic_messages(records: DataFrame) -> DataFrame:
    """Canonical events from distinct topic records; unusable records are left out."""
    e = envelope(distinct_records(records))
    return e.filter(F.col("reason").isNull()).select(*PARSED_COLUMNS)


def quarantine_messages(records: DataFrame) -> DataFrame:
    """Distinct topic records the parser rejects, with the reason."""
    e = envelope(distinct_records(records))
    return e.filter(F.col("reason").isNotNull()).select(
        "topic", "partition", "offset", "ingest_ts", "value", "reason"
    )


def split_parsed(records: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Accepted events and quarantined records from one parse."""
    e = envelope(distinct_records(records))
    ok = e.filter(F.col("reason").isNull()).select(*PARSED_COLUMNS)
    bad = e.filter(F.col("reason").isNotNull()).select(
        "topic", "partition", "offset", "ingest_ts", "value", "reason"
    )
    return ok, bad


def _body(requests: DataFrame) -> DataFrame:
    v = J.parse(F.col("body"))
    return requests.withColumn("__v", v)


def collect_requests(requests: DataFrame) -> DataFrame:
    """Split each collector body into events and route each to its topic.

    An object is one event (position 0); an array yields its object elements
    with their array positions; anything else yields nothing.
    """
    b = _body(requests)
    v = F.col("__v")
    elements = F.when(J.is_object(v), F.array(v)).when(
        J.is_array(v), F.try_variant_get(v, "$", "array<variant>")
    )
    ex = b.select("request_id", F.posexplode(elements).alias("position", "elem"))
    ex = ex.filter(J.is_object(F.col("elem")))
    name = J.as_string(J.field(F.col("elem"), "$.event_name"))
    return ex.select(
        "request_id",
        F.col("position").cast("int").alias("position"),
        name.alias("event_name"),
        route(F.coalesce(name, F.lit(""))).alias("topic"),
        F.to_json(F.col("elem")).alias("value"),
    )


def collector_receipts(requests: DataFrame) -> DataFrame:
    """One receipt per request: ok with the number of events forwarded, or error."""
    b = _body(requests)
    v = F.col("__v")
    arr = F.try_variant_get(v, "$", "array<variant>")
    objects = F.size(F.filter(arr, lambda e: J.is_object(e)))
    is_obj = F.coalesce(J.is_object(v), F.lit(False))
    is_arr = F.coalesce(J.is_array(v), F.lit(False))
    count = F.when(is_obj, F.lit(1)).when(is_arr, objects)
    skipped = F.when(is_obj, F.lit(0)).when(is_arr, F.size(arr) - objects)
    return b.select(
        "request_id",
        F.when(is_obj | is_arr, F.lit("ok")).otherwise(F.lit("error")).alias("status"),
        count.cast("int").alias("count"),
        skipped.cast("int").alias("skipped"),
    )


def message_key(event_json: Column) -> Column:
    """Broker key of an event: its user_id as text, null when absent or JSON null."""
    u = J.field(J.parse(event_json), "$.user_id")
    k = J.kind(u)
    return F.when(J.is_present(u), F.when(k == "STRING", F.try_variant_get(u, "$", "string")).otherwise(
        F.to_json(u)
    ))


def publish_rows(collected: DataFrame) -> DataFrame:
    """Messages for the topics: request_id, position, topic, key, value."""
    return collected.select(
        "request_id", "position", "topic", message_key(F.col("value")).alias("key"), "value"
    )


def topic_records(messages: DataFrame, requests: DataFrame) -> DataFrame:
    """Published messages as raw topic records: one partition a topic, arrival as their request's.

    Offsets rise within the topic by arrival, request and position.
    """
    arrived = requests.select("request_id", F.col("received_at").alias("ingest_ts"))
    rows = messages.select("request_id", "position", "topic", "value").join(arrived, "request_id")
    order = ["ingest_ts", "request_id", "position"]
    rows = ordered_scan(rows, ["topic"], order, hour_bucket(F.col("ingest_ts")), sums={"n": F.lit(1).cast("bigint")})
    return rows.select("topic", F.lit(0).alias("partition"), (F.col("n") - 1).alias("offset"), "ingest_ts", "value")


def parse_topic_messages_sql(kind: str) -> str:
    """SQL over a view named topic_messages: accepted events (kind='ok') or rejects ('bad')."""
    return PARSE_TOPIC_MESSAGES_SQL_BASE + (
        """
SELECT topic, "partition", "offset", ingest_ts, user_id, event_name, ts, properties, source
FROM e WHERE reason IS NULL"""
        if kind == "ok"
        else """
SELECT topic, "partition", "offset", ingest_ts, value, reason FROM e WHERE reason IS NOT NULL"""
    )


PARSE_TOPIC_MESSAGES_SQL_BASE = r"""
WITH d AS (
  SELECT DISTINCT topic, "partition", "offset", ingest_ts, value FROM topic_messages
), j AS (
  SELECT *, CASE WHEN json_valid(value) THEN value::JSON END AS v FROM d
), f AS (
  SELECT *, json_type(v) AS vt,
    json_type(v, '$.user_id') AS ut, json_extract_string(v, '$.user_id') AS us,
    CASE WHEN json_type(v, '$.event_name') = 'VARCHAR' THEN json_extract_string(v, '$.event_name') END AS en,
    CASE WHEN json_type(v, '$.event') = 'VARCHAR' THEN json_extract_string(v, '$.event') END AS ev,
    CASE WHEN json_type(v, '$.timestamp') = 'VARCHAR' THEN json_extract_string(v, '$.timestamp') END AS tss,
    CASE WHEN json_type(v, '$.source') = 'VARCHAR' THEN json_extract_string(v, '$.source') END AS source,
    CASE WHEN json_type(v, '$.properties') IS NOT NULL AND json_type(v, '$.properties') <> 'NULL'
         THEN json_extract(v, '$.properties')::VARCHAR ELSE '{}' END AS properties
  FROM j
), e AS (
  SELECT *,
    CASE WHEN ut IN ('BIGINT', 'UBIGINT') THEN us
         WHEN ut = 'VARCHAR' AND regexp_replace(us, '^\s+|\s+$', '', 'g') <> '' THEN regexp_replace(us, '^\s+|\s+$', '', 'g')
    END AS user_id,
    coalesce(en, ev, 'unknown') AS event_name,
    coalesce(CASE
      WHEN regexp_matches(tss, '^[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,9})?(Z|[+-][0-9]{2}:[0-9]{2})?$')
        THEN TRY_CAST(tss AS TIMESTAMPTZ)
      WHEN regexp_matches(tss, '^[0-9]{8}T[0-9]{6}$')
        THEN CAST(TRY_STRPTIME(tss, '%Y%m%dT%H%M%S') AS TIMESTAMP) AT TIME ZONE 'UTC'
    END, ingest_ts) AS ts,
    CASE WHEN vt IS DISTINCT FROM 'OBJECT' THEN 'bad_json'
         WHEN NOT (ut IN ('BIGINT', 'UBIGINT') OR (ut = 'VARCHAR' AND regexp_replace(us, '^\s+|\s+$', '', 'g') <> ''))
              OR ut IS NULL THEN 'no_user'
    END AS reason
  FROM f
)"""

COLLECT_REQUESTS_SQL = r"""
WITH j AS (
  SELECT request_id, CASE WHEN json_valid(body) THEN body::JSON END AS v FROM collector_requests
), el AS (
  SELECT request_id, 0 AS position, v AS e FROM j WHERE json_type(v) = 'OBJECT'
  UNION ALL
  SELECT request_id, CAST(u.i - 1 AS INTEGER) AS position, u.e
  FROM (SELECT request_id, unnest(CAST(v AS JSON[])) AS e, generate_subscripts(CAST(v AS JSON[]), 1) AS i
        FROM j WHERE json_type(v) = 'ARRAY') u
)
SELECT request_id, CAST(position AS INTEGER) AS position,
  CASE WHEN json_type(e, '$.event_name') = 'VARCHAR' THEN json_extract_string(e, '$.event_name') END AS event_name,
  CASE WHEN json_type(e, '$.event_name') = 'VARCHAR'
        AND json_extract_string(e, '$.event_name') IN ('add_to_cart', 'remove_from_cart', 'update_quantity', 'checkout', 'view_cart')
       THEN 'cart_events' ELSE 'user_events' END AS topic,
  e::VARCHAR AS value
FROM el WHERE json_type(e) = 'OBJECT'
"""

COLLECTOR_RECEIPTS_SQL = r"""
WITH j AS (
  SELECT request_id, CASE WHEN json_valid(body) THEN body::JSON END AS v FROM collector_requests
)
SELECT request_id,
  CASE WHEN json_type(v) IN ('OBJECT', 'ARRAY') THEN 'ok' ELSE 'error' END AS status,
  CAST(CASE WHEN json_type(v) = 'OBJECT' THEN 1
       WHEN json_type(v) = 'ARRAY' THEN len(list_filter(CAST(v AS JSON[]), lambda x: json_type(x) = 'OBJECT')) END AS INTEGER) AS count,
  CAST(CASE WHEN json_type(v) = 'OBJECT' THEN 0
       WHEN json_type(v) = 'ARRAY' THEN json_array_length(v)
         - len(list_filter(CAST(v AS JSON[]), lambda x: json_type(x) = 'OBJECT')) END AS INTEGER) AS skipped
FROM j
"""
