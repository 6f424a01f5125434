"""Typed rows from parsed dump records: cleaning and loader normalisation.

Cleaning keeps every wanted field, typed, with null for absent, null or
mistyped values.  Loading distinguishes an absent key (which takes the table's
default) from a present JSON null (which stays null), then flattens flags and
``media`` the way the keyed tables store them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from threadlake.functions import json_values as J
from threadlake.schemas import (COMMENT_FIELDS, COMMENT_LOAD_DEFAULTS, COMMENT_TABLE_ORDER,
                                POST_FIELDS, POST_LOAD_DEFAULTS, POST_TABLE_ORDER)

_CLEAN = {
    "string": J.as_string, "long": J.as_long, "double": J.as_double,
    "bool": J.as_bool, "edited": J.as_flag_long, "json": J.as_json_text,
}


def typed_value(record: Column, name: str, kind: str) -> Column:
    """The cleaned value of one field of a parsed record."""
    return _CLEAN[kind](J.field(record, name))


def clean_columns(fields, record: Column | None = None) -> list[Column]:
    """Typed columns for ``fields`` of the parsed ``record`` column, in field order."""
    rec = F.col("record") if record is None else record
    return [typed_value(rec, f.name, f.kind).alias(f.name) for f in fields]


def clean(records: DataFrame, fields, key: str = "line_no") -> DataFrame:
    """``key`` plus the typed ``fields`` of each parsed record, in field order."""
    return records.select(key, *clean_columns(fields))


def clean_comments(records: DataFrame, key: str = "line_no") -> DataFrame:
    """The 15 comment fields, typed."""
    return clean(records, COMMENT_FIELDS, key)


def clean_posts(records: DataFrame, key: str = "line_no") -> DataFrame:
    """The 21 post fields, typed; ``media`` as compact JSON text with sorted keys."""
    return clean(records, POST_FIELDS, key)


def _default(value: Column, default, typed: Column) -> Column:
    return F.when(value.isNull(), F.lit(default)).otherwise(typed)


def _comment_edited(value: Column) -> Column:
    # A JSON integer is kept, booleans become 1/0, anything else (float, text,
    # null) and an absent key become -1.
    t = J.json_type(value)
    return (F.when(t == "integer", F.coalesce(J.as_long(value), F.lit(-1)))
            .when(t == "boolean", J.as_flag_long(value))
            .otherwise(F.lit(-1))).cast("long")


def normalize_comments(records: DataFrame, key: str = "line_no") -> DataFrame:
    """Comment records as the keyed table stores them: defaults for absent keys."""
    return records.select(key, *normalize_comment_columns())


def normalize_comment_columns() -> list[Column]:
    """Table columns of a parsed comment ``record``, defaults applied to absent keys."""
    kinds = {f.name: f.kind for f in COMMENT_FIELDS}
    rec = F.col("record")
    cols = []
    for name in COMMENT_TABLE_ORDER:
        value = J.field(rec, name)
        if name == "edited":
            col = _comment_edited(value)
        else:
            typed = _CLEAN[kinds[name]](value)
            col = _default(value, COMMENT_LOAD_DEFAULTS[name], typed).cast(typed_type(kinds[name]))
        cols.append(col.alias(name))
    return cols


def typed_type(kind: str) -> str:
    return {"string": "string", "long": "long", "double": "double", "edited": "long",
            "bool": "long", "json": "string"}[kind]


def _post_media(value: Column) -> Column:
    # Falsy values (absent, null, {}, [], "", 0, false) are stored as 'unknown'.
    return F.when(J.is_falsy(value), F.lit("unknown")).otherwise(F.to_json(value))


def normalize_posts(records: DataFrame, key: str = "line_no") -> DataFrame:
    """Post records as the keyed table stores them."""
    return records.select(key, *normalize_post_columns())


def normalize_post_columns() -> list[Column]:
    """Table columns of a parsed post ``record``.

    Flags become 1/0 (absent 0, null stays null); ``stickied`` is -1 when null or
    absent; ``media`` is compact JSON text or 'unknown'.
    """
    kinds = {f.name: f.kind for f in POST_FIELDS}
    rec = F.col("record")
    cols = []
    for name in POST_TABLE_ORDER:
        value = J.field(rec, name)
        kind = kinds[name]
        if name == "stickied":
            col = F.when(value.isNull() | J.is_json_null(value), F.lit(-1)).otherwise(
                J.as_flag_long(value))
        elif name == "media":
            col = _post_media(value)
        elif kind in ("bool", "edited"):
            col = _default(value, POST_LOAD_DEFAULTS[name], J.as_flag_long(value))
        else:
            col = _default(value, POST_LOAD_DEFAULTS[name], _CLEAN[kind](value))
        cols.append(col.cast(typed_type(kind)).alias(name))
    return cols


def seed_comments(rows: DataFrame) -> DataFrame:
    """Cleaned comment rows in table form: values as stored, a null ``edited`` becomes -1."""
    return rows.select("seq", *[(F.coalesce("edited", F.lit(-1)).cast("long") if n == "edited"
                                 else F.col(n)).alias(n) for n in COMMENT_TABLE_ORDER])


def seed_posts(rows: DataFrame) -> DataFrame:
    """Cleaned post rows in table form.

    ``is_self`` and ``over_18`` become 1/0 (null stays null); ``stickied`` 1/0 with
    null as -1; ``media`` null or '{}' becomes 'unknown'.
    """
    def convert(name):
        if name in ("is_self", "over_18"):
            return F.col(name).cast("long")
        if name == "stickied":
            return F.coalesce(F.col(name).cast("long"), F.lit(-1).cast("long"))
        if name == "media":
            return F.when(F.col(name).isNull() | (F.col(name) == "{}"), F.lit("unknown")) \
                .otherwise(F.col(name))
        return F.col(name)
    return rows.select("seq", *[convert(n).alias(n) for n in POST_TABLE_ORDER])
