"""Typed values from parsed JSON records (Spark VARIANT).

A raw record is parsed once into a VARIANT.  ``field`` returns SQL NULL when a key
is absent and a variant null when the key is present with JSON null, which is the
difference the loaders need for their defaults.  All typing goes through the JSON
text of the value, so strings that hold numbers type the same way as numbers.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _path(key: str) -> str:
    escaped = key.replace("\\", "\\\\").replace("'", "\\'")
    return f"$['{escaped}']"


def field(record: Column, key: str) -> Column:
    """The value under a top-level key as VARIANT; SQL NULL when the key is absent."""
    return F.variant_get(record, _path(key), "variant")


def is_present(value: Column) -> Column:
    """True when the key exists, whatever its value (JSON null included)."""
    return value.isNotNull()


def is_json_null(value: Column) -> Column:
    """True when the key exists with the value JSON null."""
    return F.coalesce(F.is_variant_null(value), F.lit(False))


def json_type(value: Column) -> Column:
    """JSON type of a value: string, integer, float, boolean, null, object or array.

    ``integer`` is a number literal without fraction or exponent; any other number
    literal is ``float``.  Absent values give null.
    """
    s = F.schema_of_variant(value)
    return (F.when(value.isNull(), F.lit(None))
            .when(s == "VOID", "null")
            .when(s == "STRING", "string")
            .when(s == "BOOLEAN", "boolean")
            .when(s.isin("BIGINT", "INT", "SMALLINT", "TINYINT"), "integer")
            # Parsing strips trailing fraction zeros, so "5.0" arrives as a
            # DECIMAL(p,0).  Integer literals that fit a long are always BIGINT, so
            # a scale-0 decimal is a float literal unless it is too long for a long.
            .when(s.rlike(r"^DECIMAL\((19|[2-9][0-9]),0\)$"), "integer")
            .when(s.startswith("OBJECT"), "object")
            .when(s.startswith("ARRAY"), "array")
            .otherwise("float"))


def _text(value: Column) -> Column:
    return F.try_variant_get(value, "$", "string")


def _is_container(value: Column) -> Column:
    s = F.schema_of_variant(value)
    return s.startswith("OBJECT") | s.startswith("ARRAY")


def as_string(value: Column) -> Column:
    """Strings as they are, other scalars as their JSON text; objects, arrays, null give null.

    A float literal with a zero fraction (``5.0``) is parsed into a scale-0
    decimal and would print as ``5``; it gets its ``.0`` back.
    """
    zero_fraction = F.schema_of_variant(value).rlike(r"^DECIMAL\((1[0-8]|[1-9]),0\)$")
    return (F.when(_is_container(value), F.lit(None).cast("string"))
            .when(zero_fraction, F.concat(_text(value), F.lit(".0")))
            .otherwise(_text(value)))


def as_long(value: Column) -> Column:
    """Integers, numbers truncated toward zero, and strings holding such numbers; else null."""
    # A plain fraction is cut off as text, however long it is.  The wide decimal truncates numbers
    # with an exponent.  Booleans, objects and arrays have non-numeric text and so give null.
    text = _text(value)
    fraction = text.contains(".") & text.rlike(r"^\s*[+-]?\d+\.\d*\s*$")
    whole = F.when(fraction, F.substring_index(text, ".", 1)).otherwise(text)
    return whole.try_cast("decimal(38,19)").try_cast("long")


def as_double(value: Column) -> Column:
    """Numbers and strings holding decimal numbers as doubles; anything else null."""
    # A plain cast would also take Java literals such as "5d" and "NaN".
    text = _text(value)
    return F.when(text.rlike(r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$"), text.try_cast("double"))


def as_bool(value: Column) -> Column:
    """JSON true/false as a boolean; anything else null."""
    return F.when(F.schema_of_variant(value) == "BOOLEAN", F.try_variant_get(value, "$", "boolean"))


def as_flag_long(value: Column) -> Column:
    """true 1, false 0, otherwise typed as an integer."""
    return F.when(F.schema_of_variant(value) == "BOOLEAN",
                  F.try_variant_get(value, "$", "boolean").cast("long")).otherwise(as_long(value))


def as_json_text(value: Column) -> Column:
    """The value as compact JSON text with sorted object keys; JSON null gives null."""
    return F.when(~is_json_null(value), F.to_json(value))


def is_falsy(value: Column) -> Column:
    """Python-style falsiness of a JSON value: null, {}, [], '', 0 or false."""
    t = F.to_json(value)
    return (value.isNull() | is_json_null(value)
            | t.isin("{}", "[]", '""', "false")
            | (F.schema_of_variant(value).rlike("^(BIGINT|INT|SMALLINT|TINYINT|DOUBLE|FLOAT|DECIMAL)")
               & (F.try_variant_get(value, "$", "double") == 0)))
