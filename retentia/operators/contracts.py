"""Event contracts as data, checked with Column predicates.

Each event type declares rules for the wire event: required fields, JSON
types, constants, minimums, date-time formats and rules for array items.
The base contract applies to every event; a type's contract adds rules for
its ``properties`` (which apply only when the object is present). Names
without a contract get the base rules. Validation annotates each event with
the list of broken rules and never drops an event.

A rule id reads ``<contract>:<path>:<check>``, for example
``purchase:properties.total_amount:required``.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from retentia.functions import jsonvals as J

# RFC 3339 date-time: date, T, time, optional fraction, Z or offset.
RFC3339 = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[Tt][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?([Zz]|[+-][0-9]{2}:[0-9]{2})$"


@dataclass(frozen=True)
class Field:
    """One field: JSON types allowed ("string", "number", "boolean", "object", "array", "null")."""

    name: str
    types: tuple[str, ...] = ("string",)
    required: bool = False
    const: str | None = None
    minimum: float | None = None
    date_time: bool = False
    children: tuple["Field", ...] = ()  # fields of an object
    items: tuple["Field", ...] = ()  # fields of each object in an array


def S(name, required=False, nullable=False, **kw):
    return Field(name, ("string", "null") if nullable else ("string",), required, **kw)


def N(name, required=False, nullable=False, **kw):
    return Field(name, ("number", "null") if nullable else ("number",), required, **kw)


# The base contract of every event.
BASE = (
    Field("user_id", ("string", "null"), required=True),
    S("event_name", required=True),
    S("timestamp", required=True, date_time=True),
    S("session_id", nullable=True),
    S("anonymous_id", nullable=True),
    S("page_url", nullable=True),
    S("referrer_url", nullable=True),
    Field("device", ("object",), children=(S("user_agent"), S("os"), S("browser"), S("device_type"))),
    Field("app", ("object",), children=(S("app_name"), S("app_version"), S("platform"))),
    Field("location", ("object",), children=(
        S("ip"), S("country"), S("city"), N("lat", nullable=True), N("lon", nullable=True),
    )),
    Field("properties", ("object",)),
    Field("context", ("object",)),
)

# Rules each event type adds for its properties object.
PROPERTIES = {
    "add_to_cart": (
        S("product_id", required=True), N("qty", required=True, minimum=1),
        N("unit_price", nullable=True), S("currency", nullable=True),
    ),
    "cart_update": (
        S("product_id"), N("qty_change"), N("new_qty"), N("cart_value"), S("currency", nullable=True),
    ),
    "checkout_started": (N("cart_value"), N("items_count"), S("payment_method_selected", nullable=True)),
    "login": (S("login_method"), Field("success", ("boolean",))),
    "logout": (S("reason", nullable=True),),
    "page_view": (
        S("page_title"), S("page_url"), S("referrer", nullable=True), S("utm_source", nullable=True),
        S("utm_medium", nullable=True), S("utm_campaign", nullable=True), S("utm_term", nullable=True),
        S("utm_content", nullable=True),
    ),
    "product_view": (
        S("product_id", required=True), S("product_name", nullable=True), S("category", nullable=True),
        N("price", nullable=True),
    ),
    "purchase": (
        S("order_id", required=True), N("total_amount", required=True), S("currency"),
        S("payment_method", nullable=True),
        Field("items", ("array",), items=(
            S("product_id", required=True), N("qty", required=True), N("unit_price", required=True),
            S("category", nullable=True),
        )),
    ),
    "recommendation_click": (
        S("product_id", required=True), S("source", required=True), N("position", nullable=True),
        S("algorithm", nullable=True), N("score", nullable=True),
    ),
    "screen_view": (S("screen_name"), S("screen_class", nullable=True), N("duration_ms", nullable=True)),
    "wishlist_add": (
        S("product_id", required=True), S("product_name", nullable=True), N("price", nullable=True),
        S("currency", nullable=True),
    ),
}


def _type_ok(v: Column, types: tuple[str, ...]) -> Column:
    ok = F.lit(False)
    scalar = [t for t in types if t in ("string", "number", "boolean")]
    if scalar:
        k = J.kind(v)
        for t in scalar:
            if t == "string":
                ok = ok | (k == "STRING")
            elif t == "number":
                ok = ok | k.rlike(J.NUMERIC_TYPE)
            else:
                ok = ok | (k == "BOOLEAN")
    if "object" in types:
        ok = ok | J.is_object(v)
    if "array" in types:
        ok = ok | J.is_array(v)
    if "null" in types:
        ok = ok | F.is_variant_null(v)
    return ok


def _field_checks(obj: Column, f: Field, contract: str, prefix: str) -> list[Column]:
    """Columns that are a rule id when broken and null otherwise."""
    path = f"{prefix}{f.name}"
    v = J.field(obj, f"$.{f.name}")

    def rule(check: str, broken: Column) -> Column:
        return F.when(broken, F.lit(f"{contract}:{path}:{check}"))

    out = []
    present = v.isNotNull()
    if f.required:
        out.append(rule("required", ~present))
    out.append(rule("type", present & ~_type_ok(v, f.types)))
    if f.const is not None:
        out.append(rule("const", present & (J.as_string(v) != F.lit(f.const))))
    if f.minimum is not None:
        out.append(rule("minimum", J.is_number(v) & (F.try_variant_get(v, "$", "double") < F.lit(f.minimum))))
    if f.date_time:
        s = J.as_string(v)
        bad = s.isNotNull() & (~s.rlike(RFC3339) | F.try_to_timestamp(s).isNull())
        out.append(rule("format", bad))
    inner = F.when(J.is_object(v), v)
    for c in f.children:
        out += _field_checks(inner, c, contract, f"{path}.")
    if f.items:
        arr = F.when(J.is_array(v), F.try_variant_get(v, "$", "array<variant>"))
        for c in f.items:
            for check in _item_checks(c, contract, f"{path}[]."):
                out.append(F.when(F.exists(arr, check[1]), F.lit(check[0])))
        out.append(F.when(
            F.exists(arr, lambda e: ~J.is_object(e)), F.lit(f"{contract}:{path}[]:type")
        ))
    return out


def _item_checks(f: Field, contract: str, prefix: str):
    """(rule id, predicate on one array element) pairs for an array-item field."""
    path = f"{prefix}{f.name}"

    def missing(e: Column) -> Column:
        return J.is_object(e) & J.field(e, f"$.{f.name}").isNull()

    def mistyped(e: Column) -> Column:
        x = J.field(e, f"$.{f.name}")
        return x.isNotNull() & ~_type_ok(x, f.types)

    checks = [(f"{contract}:{path}:type", mistyped)]
    if f.required:
        checks.insert(0, (f"{contract}:{path}:required", missing))
    return checks


def broken_rules(payload: Column, event_name: Column) -> Column:
    """Array of the rule ids an event breaks (empty when valid)."""
    checks = []
    for f in BASE:
        checks += _field_checks(payload, f, "base", "")
    props = J.field(payload, "$.properties")
    inner = F.when(J.is_object(props), props)
    for name, fields in PROPERTIES.items():
        own = []
        for f in fields:
            own += _field_checks(inner, f, name, "properties.")
        applies = event_name == F.lit(name)
        # An event without properties breaks none of their rules.
        checks += [F.when(applies & inner.isNotNull(), c) for c in own]
    return F.array_compact(F.array(*checks))


def validate_events(with_payload: DataFrame) -> DataFrame:
    """Every accepted event with the list of contract rules it breaks."""
    broken = broken_rules(F.col("payload"), F.col("event_name"))
    return with_payload.select(
        "topic", "partition", "offset", "user_id", "event_name",
        F.col("event_name").isin(*PROPERTIES.keys()).alias("has_contract"),
        broken.alias("broken_rules"),
    ).withColumn("valid", F.size("broken_rules") == 0)


def validation_summary(validated: DataFrame) -> DataFrame:
    """Per event name: events and valid events (rule ``*``), and per broken rule its count.

    One aggregation: each event contributes one ``*`` row and one row per
    broken rule, so the work stays a partial-plus-final hash aggregate.
    """
    rows = validated.select(
        "event_name",
        F.explode(F.array_union(F.array(F.lit("*")), F.col("broken_rules"))).alias("rule"),
        F.col("valid"),
    )
    return rows.groupBy("event_name", "rule").agg(
        F.count(F.lit(1)).alias("events"),
        F.count_if(F.col("valid")).alias("valid_events"),
    )
