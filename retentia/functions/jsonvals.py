"""Typed reads of JSON text held in string columns.

Event payloads arrive as JSON text whose values are loosely typed: a quantity
may be a number, numeric text, a boolean or junk. These helpers parse the text
once into a VARIANT and read fields with an explicit type check, so that, for
example, ``true`` is never read as the number 1 and ``"2.7"`` is not an
integer. Everything stays a JVM-side Column expression.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Variant type names that hold a JSON number.
NUMERIC_TYPE = r"^(BIGINT|INT|SMALLINT|TINYINT|DOUBLE|FLOAT|DECIMAL\(\d+,\d+\))$"
# Text that reads as a decimal number, optionally signed, with an exponent.
NUMERIC_TEXT = r"^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"
# Text that reads as a whole number.
INTEGER_TEXT = r"^\s*[+-]?[0-9]+\s*$"
# A decimal integer with an optional leading minus and nothing else.
DECIMAL_INTEGER = r"^-?[0-9]+$"


def parse(text: Column | str) -> Column:
    """JSON text to VARIANT; null for null or invalid text.

    The text is parsed as the first element of an array that ends with the text's
    own hash. Text that holds more than one value, or closes the array itself
    (``{"a": 1}{"b": 2}``, ``{"a": 1}]``), leaves no hash as the second element
    and is rejected as a JSON reader would.
    """
    t = F.col(text) if isinstance(text, str) else text
    end = F.xxhash64(t)
    closed = F.concat(F.lit("["), t, F.lit("\n,"), end.cast("string"), F.lit("]"))
    wrapped = F.try_variant_get(F.try_parse_json(closed), "$", "array<variant>")
    # The lambda binds the parsed array once; naming it twice would parse twice.
    return F.transform(F.array(wrapped), lambda a: F.when(_ends_with(a, end), a[0]))[0]


def _ends_with(array: Column, end: Column) -> Column:
    return (F.size(array) == 2) & (F.try_variant_get(F.get(array, F.lit(1)), "$", "bigint") == end)


def field(v: Column, path: str) -> Column:
    """The value at ``path`` as a VARIANT; SQL null when absent."""
    return F.try_variant_get(v, path, "variant")


def kind(v: Column) -> Column:
    """Type name of a VARIANT value: STRING, BIGINT, OBJECT<...>, VOID for JSON null.

    This walks the whole value, so it is used for scalars; objects and arrays
    are recognised by the cheaper casts below.
    """
    return F.schema_of_variant(v)


def is_number(v: Column) -> Column:
    return kind(v).rlike(NUMERIC_TYPE)


def is_string(v: Column) -> Column:
    return kind(v) == F.lit("STRING")


def is_object(v: Column) -> Column:
    """A JSON object: only objects cast to an empty struct."""
    return F.try_variant_get(v, "$", "struct<>").isNotNull()


def is_array(v: Column) -> Column:
    return F.try_variant_get(v, "$", "array<variant>").isNotNull()


def is_present(v: Column) -> Column:
    """Present and not JSON null."""
    return v.isNotNull() & ~F.is_variant_null(v)


def as_string(v: Column) -> Column:
    """String value, else null."""
    return F.when(is_string(v), F.try_variant_get(v, "$", "string"))


def as_id_text(v: Column) -> Column:
    """A string as is, a number as its decimal text, else null."""
    return F.when(is_string(v) | is_number(v), F.try_variant_get(v, "$", "string"))


def as_double(v: Column) -> Column:
    """A JSON number, or numeric text, as double; anything else null."""
    s = F.try_variant_get(v, "$", "string")
    return (
        F.when(is_number(v), F.try_variant_get(v, "$", "double"))
        .when(is_string(v) & s.rlike(NUMERIC_TEXT), F.trim(s).try_cast("double"))
    )


def as_long(v: Column) -> Column:
    """A JSON number truncated toward zero, or integer text, as long; else null."""
    s = F.try_variant_get(v, "$", "string")
    return (
        F.when(is_number(v), F.try_variant_get(v, "$", "long"))
        .when(is_string(v) & s.rlike(INTEGER_TEXT), F.trim(s).try_cast("long"))
    )


def as_boolean(v: Column) -> Column:
    return F.when(kind(v) == F.lit("BOOLEAN"), F.try_variant_get(v, "$", "boolean"))


def first_present(*vals: Column) -> Column:
    """The first of several VARIANT values that is present and not JSON null."""
    out = None
    for v in reversed(vals):
        out = v if out is None else F.when(is_present(v), v).otherwise(out)
    return F.when(is_present(out), out)


def props(text: Column | str) -> Column:
    """Parse a properties column; null or invalid text counts as an empty object."""
    return F.coalesce(parse(text), F.parse_json(F.lit("{}")))


def with_parsed(df, text: str, name: str, empty_object: bool = False):
    """Add ``name``: the JSON text column ``text`` parsed once per row.

    Field reads inside conditional expressions are not shared by common
    subexpression elimination, and filters would be pushed below a plain
    projection with the parse inlined. Producing the value with a one-row
    generator makes every later read use the same parsed value.
    """
    parsed = props(F.col(text)) if empty_object else parse(F.col(text))
    return df.select(*df.columns, F.explode(F.array(parsed)).alias(name))


def let(value: Column, body) -> Column:
    """``body(v)`` with ``value`` computed once and bound to ``v``.

    Common subexpression elimination does not reach into conditional
    branches; binding through a one-element array keeps an expensive value
    (a parse) from being computed once per use.
    """
    return F.transform(F.array(value), body)[0]
