"""Field specifications for comments and posts.

One specification per record kind drives cleaning, loading and exporting, so the
two kinds share a single code path.  ``kind`` is the typed form of a cleaned field:
``string``, ``long``, ``double``, ``bool``, ``edited`` or ``json``.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T


@dataclass(frozen=True)
class Field:
    name: str
    kind: str


# The 15 comment fields in cleaned-file order.
COMMENT_FIELDS = (
    Field("author", "string"), Field("subreddit", "string"), Field("link_id", "string"),
    Field("parent_id", "string"), Field("score", "long"), Field("ups", "double"),
    Field("downs", "double"), Field("created_utc", "long"), Field("body", "string"),
    Field("id", "string"), Field("author_flair_text", "string"),
    Field("controversiality", "long"), Field("subreddit_id", "string"),
    Field("retrieved_on", "double"), Field("edited", "edited"),
)

# The 21 post fields in cleaned-file order.
POST_FIELDS = (
    Field("id", "string"), Field("subreddit", "string"), Field("subreddit_id", "string"),
    Field("title", "string"), Field("selftext", "string"), Field("url", "string"),
    Field("permalink", "string"), Field("created_utc", "long"), Field("score", "long"),
    Field("num_comments", "long"), Field("ups", "double"), Field("downs", "double"),
    Field("author", "string"), Field("author_flair_text", "string"), Field("is_self", "bool"),
    Field("domain", "string"), Field("over_18", "bool"), Field("media", "json"),
    Field("edited", "edited"), Field("stickied", "bool"), Field("distinguished", "string"),
)

# Comment table column order: the key first, then the rest in cleaned order.
COMMENT_TABLE_ORDER = ("id", "author", "subreddit", "link_id", "parent_id", "score", "ups",
                       "downs", "created_utc", "body", "author_flair_text",
                       "controversiality", "subreddit_id", "retrieved_on", "edited")
POST_TABLE_ORDER = tuple(f.name for f in POST_FIELDS)

# Values the keyed comments table stores when a key is absent from a record.
COMMENT_LOAD_DEFAULTS = {
    "id": None, "author": "unknown", "subreddit": "unknown", "link_id": "unknown",
    "parent_id": "unknown", "score": -1, "ups": -1.0, "downs": -1.0, "created_utc": -1,
    "body": "", "author_flair_text": "", "controversiality": -1, "subreddit_id": "",
    "retrieved_on": -1.0, "edited": -1,
}

# Values the keyed posts table stores when a key is absent from a record.
POST_LOAD_DEFAULTS = {
    "id": "unknown", "subreddit": "unknown", "subreddit_id": "unknown", "title": "unknown",
    "selftext": "", "url": "unknown", "permalink": "unknown", "created_utc": -1, "score": -1,
    "num_comments": -1, "ups": -1.0, "downs": -1.0, "author": "unknown",
    "author_flair_text": "unknown", "is_self": 0, "domain": "unknown", "over_18": 0,
    "media": "unknown", "edited": -1, "stickied": -1, "distinguished": "unknown",
}

_CLEAN_TYPES = {"string": T.StringType(), "long": T.LongType(), "double": T.DoubleType(),
                "bool": T.BooleanType(), "edited": T.LongType(), "json": T.StringType()}
_TABLE_TYPES = dict(_CLEAN_TYPES, bool=T.LongType())


def cleaned_schema(fields, key: str | None = "line_no") -> T.StructType:
    """Schema of cleaned records, optionally led by a position column."""
    lead = [T.StructField(key, T.LongType(), True)] if key else []
    return T.StructType(lead + [T.StructField(f.name, _CLEAN_TYPES[f.kind], True) for f in fields])


def table_schema(fields, order, key: str | None = "line_no") -> T.StructType:
    """Schema of a keyed table (flags stored as 0/1 longs), led by a position column."""
    kinds = {f.name: f.kind for f in fields}
    lead = [T.StructField(key, T.LongType(), True)] if key else []
    return T.StructType(lead + [T.StructField(n, _TABLE_TYPES[kinds[n]], True) for n in order])


COMMENT_CLEAN_SCHEMA = cleaned_schema(COMMENT_FIELDS)
POST_CLEAN_SCHEMA = cleaned_schema(POST_FIELDS)
COMMENT_TABLE_SCHEMA = table_schema(COMMENT_FIELDS, COMMENT_TABLE_ORDER)
POST_TABLE_SCHEMA = table_schema(POST_FIELDS, POST_TABLE_ORDER)
