"""Strictly typed access to JSON documents parsed as VARIANT.

``from_json`` coerces (the number 12 becomes the string '12') and one bad
element nulls a whole typed array, so documents are parsed to VARIANT and
every field is taken only when its JSON type is the required one. Type tests
use cheap casts: an object casts to a one-field struct, an array to
``array<variant>``; scalars are tested with ``schema_of_variant``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_INTEGER_TYPES = ("BIGINT", "INT", "SMALLINT", "TINYINT")
LONG_MAX = 2 ** 63 - 1


def parse_strict(text: Column) -> tuple[Column, Column]:
    """Parse a JSON document, refusing trailing text after the root value.

    The variant parser stops after the first complete value, so the text is
    wrapped as the value of one key followed by a sentinel key: trailing text
    either breaks the parse or swallows the sentinel. Text that continues the
    object with further keys is caught by wrapping it in an array as well, where
    keys can't stand. Returns ``(ok, root)``.
    """
    wrapped = F.try_parse_json(F.concat(F.lit('{"v":'), text, F.lit(',"end":0}')))
    listed = F.try_parse_json(F.concat(F.lit("["), text, F.lit(",0]")))
    ok = (F.try_variant_get(wrapped, "$.end", "int").isNotNull()
          & F.try_variant_get(listed, "$[1]", "int").isNotNull())
    root = F.when(ok, F.try_variant_get(wrapped, "$.v", "variant"))
    return ok, root


def get(v: Column, path: str) -> Column:
    """The variant at ``path`` ('$.a.b'), NULL when missing; JSON null stays a variant."""
    return F.try_variant_get(v, path, "variant")


def is_object(v: Column) -> Column:
    return F.coalesce(F.try_variant_get(v, "$", "struct<__probe:int>").isNotNull(), F.lit(False))


def as_array(v: Column, path: str = "$") -> Column:
    """The array at ``path`` as ``array<variant>``, NULL unless it is a JSON array."""
    return F.try_variant_get(v, path, "array<variant>")


def scalar_type(v: Column) -> Column:
    return F.schema_of_variant(v)


def as_string(v: Column) -> Column:
    return F.when(scalar_type(v) == "STRING", F.variant_get(v, "$", "string"))


def as_boolean(v: Column) -> Column:
    return F.when(scalar_type(v) == "BOOLEAN", F.variant_get(v, "$", "boolean"))


def is_number(v: Column) -> Column:
    t = scalar_type(v)
    return t.isin(*_INTEGER_TYPES, "DOUBLE", "FLOAT") | t.startswith("DECIMAL")


def as_number(v: Column) -> Column:
    """A JSON number (integer or decimal) as a double, else NULL."""
    return F.when(is_number(v), F.try_variant_get(v, "$", "double"))


def as_natural_long(v: Column) -> Column:
    """A JSON integer literal from 0 to 2^63-1, else NULL (7.0, "7", -1 give NULL)."""
    n = F.try_variant_get(v, "$", "bigint")
    return F.when(scalar_type(v).isin(*_INTEGER_TYPES) & (n >= 0), n)


def number_at_least(v: Column, bound: float) -> Column:
    """Whether a JSON number is >= ``bound``, compared on the value as sent.

    Decimal literals are compared exactly (0.9999999999999999999 < 1), only
    exponent forms go through a double.
    """
    t = scalar_type(v)
    # Exact below 10 (37 fractional digits); larger values are far from any
    # bound near 1 and compare correctly as doubles.
    exact = F.try_variant_get(v, "$", "decimal(38,37)")
    approx = F.try_variant_get(v, "$", "double")
    return F.when(t.isin("DOUBLE", "FLOAT"), approx >= bound).when(
        is_number(v), F.coalesce(exact >= F.lit(bound).cast("decimal(38,37)"), approx >= bound))


def json_type(v: Column) -> Column:
    """One of object, array, string, integer, decimal, boolean, null.

    A number without fraction or exponent is an integer; integers beyond the
    64-bit range are read as DECIMAL(p,0) and still count as integers.
    """
    t = scalar_type(v)
    return (F.when(F.try_variant_get(v, "$", "array<variant>").isNotNull(), "array")
            .when(is_object(v), "object")
            .when(t == "STRING", "string")
            .when(t == "BOOLEAN", "boolean")
            .when(t == "VOID", "null")
            .when(t.isin(*_INTEGER_TYPES), "integer")
            .when(t.startswith("DECIMAL") & t.endswith(",0)")
                  & F.try_variant_get(v, "$", "bigint").isNull(), "integer")
            .otherwise("decimal"))
