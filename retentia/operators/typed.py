"""Typed views of accepted events: purchases, purchase lines, cart events, context.

Properties arrive as loosely typed JSON; each typed view reads its fields
with explicit type checks (a string as is, a number as decimal text, numeric
text as a number) and never guesses beyond that.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retentia.functions import jsonvals as J

KEY = ["topic", "partition", "offset"]
CART_EVENT_NAMES = ("add_to_cart", "cart_update", "checkout_started", "remove_from_cart", "update_quantity")


def _props(events: DataFrame) -> DataFrame:
    return J.with_parsed(events, "properties", "__p")


def typed_purchases(events: DataFrame) -> DataFrame:
    """One typed row per event named exactly ``purchase``."""
    e = _props(events.filter(F.col("event_name") == "purchase"))
    p = F.col("__p")
    amount = J.first_present(J.field(p, "$.amount"), J.field(p, "$.total_amount"))
    items = J.field(p, "$.items")
    return e.select(
        *KEY, "user_id", "ts",
        J.as_id_text(J.field(p, "$.order_id")).alias("order_id"),
        J.as_double(amount).alias("amount"),
        J.as_string(J.field(p, "$.currency")).alias("currency"),
        J.as_string(J.field(p, "$.payment_method")).alias("payment_method"),
        F.when(J.is_array(items), F.size(F.try_variant_get(items, "$", "array<variant>"))).cast("int").alias(
            "item_count"
        ),
    )


def purchase_lines(events: DataFrame) -> DataFrame:
    """One row per object element of each purchase's ``items`` array."""
    e = _props(events.filter(F.col("event_name") == "purchase"))
    items = J.field(F.col("__p"), "$.items")
    arr = F.when(J.is_array(items), F.try_variant_get(items, "$", "array<variant>"))
    ex = e.select(*KEY, "user_id", F.posexplode(arr).alias("line_no", "item"))
    ex = ex.filter(J.is_object(F.col("item")))
    it = F.col("item")
    return ex.select(
        *KEY, F.col("line_no").cast("int").alias("line_no"), "user_id",
        J.as_id_text(J.field(it, "$.product_id")).alias("product_id"),
        J.as_double(J.field(it, "$.qty")).alias("qty"),
        J.as_double(J.field(it, "$.unit_price")).alias("unit_price"),
        J.as_string(J.field(it, "$.category")).alias("category"),
    )


def typed_cart_events(events: DataFrame) -> DataFrame:
    """One typed row per cart activity event; no defaults are filled in."""
    e = _props(events.filter(F.col("event_name").isin(*CART_EVENT_NAMES)))
    p = F.col("__p")
    num = {n: J.as_double(J.field(p, f"$.{n}")).alias(n) for n in
           ("qty", "qty_change", "new_qty", "cart_value", "items_count")}
    price = J.first_present(J.field(p, "$.price"), J.field(p, "$.unit_price"))
    return e.select(
        *KEY, "user_id", "event_name", "ts",
        J.as_id_text(J.field(p, "$.product_id")).alias("product_id"),
        num["qty"], num["qty_change"], num["new_qty"],
        J.as_double(price).alias("unit_price"),
        num["cart_value"], num["items_count"],
        J.as_string(J.field(p, "$.currency")).alias("currency"),
    )


CONTEXT_FIELDS = {
    "device": ("user_agent", "os", "browser", "device_type"),
    "app": ("app_name", "app_version", "platform"),
    "location": ("ip", "country", "city"),
}


def event_context(with_payload: DataFrame) -> DataFrame:
    """Client context of each accepted event: session, page, device, app and location."""
    v = F.col("payload")
    cols = [J.as_string(J.field(v, f"$.{n}")).alias(n) for n in ("session_id", "anonymous_id", "page_url")]
    for obj, names in CONTEXT_FIELDS.items():
        o = J.field(v, f"$.{obj}")
        inside = F.when(J.is_object(o), o)
        cols += [J.as_string(J.field(inside, f"$.{n}")).alias(n) for n in names]
    loc = J.field(v, "$.location")
    inside = F.when(J.is_object(loc), loc)
    for n in ("lat", "lon"):
        x = J.field(inside, f"$.{n}")
        cols.append(F.when(J.is_number(x), F.try_variant_get(x, "$", "double")).alias(n))
    return with_payload.select(*KEY, *cols)


_NUM = "('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT')"
_NUMTEXT = r"'^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$'"


def _num_sql(j: str, path: str) -> str:
    return (f"CASE WHEN json_type({j}, '{path}') IN {_NUM} THEN TRY_CAST(json_extract_string({j}, '{path}') AS DOUBLE)"
            f" WHEN json_type({j}, '{path}') = 'VARCHAR' AND regexp_matches(json_extract_string({j}, '{path}'), {_NUMTEXT})"
            f" THEN TRY_CAST(trim(json_extract_string({j}, '{path}')) AS DOUBLE) END")


def _str_sql(j: str, path: str) -> str:
    return f"CASE WHEN json_type({j}, '{path}') = 'VARCHAR' THEN json_extract_string({j}, '{path}') END"


def _id_sql(j: str, path: str) -> str:
    return (f"CASE WHEN json_type({j}, '{path}') IN ('VARCHAR', 'BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT')"
            f" THEN json_extract_string({j}, '{path}') END")


def _first_present_sql(j: str, a: str, b: str) -> str:
    return (f"CASE WHEN json_type({j}, '{a}') IS NOT NULL AND json_type({j}, '{a}') <> 'NULL' THEN '{a}' ELSE '{b}' END")


def typed_purchases_sql(parsed_sql: str) -> str:
    """SQL for typed_purchases given SQL of the accepted events."""
    amt = _num_sql("pj", "$.amount")
    tot = _num_sql("pj", "$.total_amount")
    return f"""
WITH e AS ({parsed_sql}), p AS (
  SELECT *, CASE WHEN json_valid(properties) THEN properties::JSON END AS pj FROM e WHERE event_name = 'purchase'
)
SELECT topic, "partition", "offset", user_id, ts,
  {_id_sql('pj', '$.order_id')} AS order_id,
  CASE WHEN json_type(pj, '$.amount') IS NOT NULL AND json_type(pj, '$.amount') <> 'NULL' THEN {amt} ELSE {tot} END AS amount,
  {_str_sql('pj', '$.currency')} AS currency,
  {_str_sql('pj', '$.payment_method')} AS payment_method,
  CAST(CASE WHEN json_type(pj, '$.items') = 'ARRAY' THEN json_array_length(pj, '$.items') END AS INTEGER) AS item_count
FROM p
"""


def purchase_lines_sql(parsed_sql: str) -> str:
    """SQL for purchase_lines given SQL of the accepted events."""
    return f"""
WITH e AS ({parsed_sql}), p AS (
  SELECT *, CASE WHEN json_valid(properties) THEN properties::JSON END AS pj FROM e WHERE event_name = 'purchase'
), l AS (
  SELECT topic, "partition", "offset", user_id, CAST(u.i - 1 AS INTEGER) AS line_no, u.item
  FROM (SELECT topic, "partition", "offset", user_id,
               unnest(CAST(json_extract(pj, '$.items') AS JSON[])) AS item,
               generate_subscripts(CAST(json_extract(pj, '$.items') AS JSON[]), 1) AS i
        FROM p WHERE json_type(pj, '$.items') = 'ARRAY') u
)
SELECT topic, "partition", "offset", line_no, user_id,
  {_id_sql('item', '$.product_id')} AS product_id,
  {_num_sql('item', '$.qty')} AS qty,
  {_num_sql('item', '$.unit_price')} AS unit_price,
  {_str_sql('item', '$.category')} AS category
FROM l WHERE json_type(item) = 'OBJECT'
"""


def typed_cart_events_sql(parsed_sql: str) -> str:
    """SQL for typed_cart_events given SQL of the accepted events."""
    nums = ",\n  ".join(f"{_num_sql('pj', '$.' + n)} AS {n}" for n in ("qty", "qty_change", "new_qty"))
    return f"""
WITH e AS ({parsed_sql}), p AS (
  SELECT *, CASE WHEN json_valid(properties) THEN properties::JSON END AS pj FROM e
  WHERE event_name IN ('add_to_cart', 'cart_update', 'checkout_started', 'remove_from_cart', 'update_quantity')
)
SELECT topic, "partition", "offset", user_id, event_name, ts,
  {_id_sql('pj', '$.product_id')} AS product_id,
  {nums},
  CASE WHEN json_type(pj, '$.price') IS NOT NULL AND json_type(pj, '$.price') <> 'NULL'
       THEN {_num_sql('pj', '$.price')} ELSE {_num_sql('pj', '$.unit_price')} END AS unit_price,
  {_num_sql('pj', '$.cart_value')} AS cart_value,
  {_num_sql('pj', '$.items_count')} AS items_count,
  {_str_sql('pj', '$.currency')} AS currency
FROM p
"""


def event_context_sql(parsed_base_sql: str) -> str:
    """SQL for event_context given the topic parser's SQL (CTE e with v and reason)."""
    cols = [f"{_str_sql('v', '$.' + n)} AS {n}" for n in ("session_id", "anonymous_id", "page_url")]
    for obj, names in CONTEXT_FIELDS.items():
        for n in names:
            cols.append(f"CASE WHEN json_type(v, '$.{obj}') = 'OBJECT' THEN {_str_sql('v', f'$.{obj}.{n}')} END AS {n}")
    for n in ("lat", "lon"):
        cols.append(f"CASE WHEN json_type(v, '$.location') = 'OBJECT' AND json_type(v, '$.location.{n}') IN {_NUM}"
                    f" THEN TRY_CAST(json_extract_string(v, '$.location.{n}') AS DOUBLE) END AS {n}")
    return parsed_base_sql + "\nSELECT topic, \"partition\", \"offset\", " + ", ".join(cols) + " FROM e WHERE reason IS NULL"


def _typed_value(v, f):
    """A contract field read with its declared type."""
    if "object" in f.types and f.children:
        inner = F.when(J.is_object(v), v)
        return F.struct(*[_typed_value(J.field(inner, f"$.{c.name}"), c).alias(c.name) for c in f.children])
    if "array" in f.types and f.items:
        arr = F.when(J.is_array(v), F.try_variant_get(v, "$", "array<variant>"))
        return F.transform(
            F.filter(arr, lambda e: J.is_object(e)),
            lambda e: F.struct(*[_typed_value(J.field(e, f"$.{c.name}"), c).alias(c.name) for c in f.items]),
        )
    if "number" in f.types:
        return J.as_double(v)
    if "boolean" in f.types:
        return J.as_boolean(v)
    if "object" in f.types or "array" in f.types:
        return F.when(J.is_present(v), F.to_json(v))
    return J.as_string(v)


def typed_event_table(with_payload: DataFrame, event_name: str) -> DataFrame:
    """One declared event type as a typed table: base fields, context, typed properties."""
    from retentia.operators.contracts import BASE, PROPERTIES

    v = F.col("payload")
    rows = with_payload.filter(F.col("event_name") == event_name)
    base = [
        _typed_value(J.field(v, f"$.{f.name}"), f).alias(f.name)
        for f in BASE
        if f.name in ("session_id", "anonymous_id", "page_url", "referrer_url", "device", "app", "location")
    ]
    p = J.field(v, "$.properties")
    inner = F.when(J.is_object(p), p)
    props = F.struct(*[_typed_value(J.field(inner, f"$.{f.name}"), f).alias(f.name) for f in PROPERTIES[event_name]])
    return rows.select(
        *KEY, "ingest_ts", "user_id", "event_name", "ts", "source", *base, props.alias("properties"),
        F.to_date(F.col("ts")).alias("event_date"),
    )
