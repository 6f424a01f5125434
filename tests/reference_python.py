"""Brute-force, single-process versions of the dump jobs, for checking Spark output.

They read a dump with pandas and apply the rules line by line with the standard
``json`` module, which keeps the last of repeated keys.
"""

import json
import math
from decimal import Decimal, InvalidOperation

import pandas as pd

from threadlake.schemas import (COMMENT_FIELDS, COMMENT_LOAD_DEFAULTS, COMMENT_TABLE_ORDER,
                                POST_FIELDS, POST_LOAD_DEFAULTS, POST_TABLE_ORDER)

ABSENT = object()
LONG_MIN, LONG_MAX = -(1 << 63), (1 << 63) - 1


def parse(line):
    """('blank' | 'bad' | 'good', object or None)."""
    text = line.strip()
    if not text:
        return "blank", None
    try:
        obj = json.loads(text)
    except ValueError:
        return "bad", None
    if not isinstance(obj, dict):
        return "bad", None
    return "good", obj


def _number_text(v):
    return json.dumps(v)


def as_string(v):
    if v is ABSENT or v is None or isinstance(v, (dict, list)):
        return None
    if isinstance(v, str):
        return v
    if isinstance(v, bool):
        return "true" if v else "false"
    return _number_text(v)


def as_long(v):
    if v is ABSENT or v is None or isinstance(v, (bool, dict, list)):
        return None
    if isinstance(v, int):
        out = v
    elif isinstance(v, float):
        if math.isnan(v) or math.isinf(v):
            return None
        out = math.trunc(v)
    else:
        try:
            d = Decimal(v.strip())
        except (InvalidOperation, ValueError):
            return None
        if not d.is_finite():
            return None
        out = int(d)
    return out if LONG_MIN <= out <= LONG_MAX else None


def as_double(v):
    if v is ABSENT or v is None or isinstance(v, (bool, dict, list)):
        return None
    if isinstance(v, (int, float)):
        return float(v)
    try:
        return float(Decimal(v.strip()))
    except (InvalidOperation, ValueError):
        return None


def as_bool(v):
    return v if isinstance(v, bool) else None


def as_flag_long(v):
    return int(v) if isinstance(v, bool) else as_long(v)


def as_json(v):
    if v is ABSENT or v is None:
        return None
    return json.dumps(v, sort_keys=True, separators=(",", ":"), ensure_ascii=False)


CLEAN = {"string": as_string, "long": as_long, "double": as_double, "bool": as_bool,
         "edited": as_flag_long, "json": as_json}


def read_dump(path):
    return pd.read_parquet(path).sort_values("line_no")


def clean_rows(path, fields):
    out = []
    for line_no, line in zip(*[read_dump(path)[c] for c in ("line_no", "line")]):
        status, obj = parse(line)
        if status != "good":
            continue
        out.append((int(line_no), *[CLEAN[f.kind](obj.get(f.name, ABSENT)) for f in fields]))
    return out


def bad_rows(path):
    df = read_dump(path)
    return [(int(n), line) for n, line in zip(df["line_no"], df["line"]) if parse(line)[0] == "bad"]


def _comment_table_value(obj, name, kind):
    v = obj.get(name, ABSENT)
    if name == "edited":
        if isinstance(v, bool):
            return int(v)
        return v if isinstance(v, int) and LONG_MIN <= v <= LONG_MAX else -1
    if v is ABSENT:
        return COMMENT_LOAD_DEFAULTS[name]
    return CLEAN[kind](v)


def _falsy(v):
    return v is ABSENT or v is None or v in ({}, [], "", 0, False) and not (v is True)


def _post_table_value(obj, name, kind):
    v = obj.get(name, ABSENT)
    if name == "stickied":
        return -1 if v is ABSENT or v is None else as_flag_long(v)
    if name == "media":
        if v is ABSENT or v is None or (not isinstance(v, bool) and v in ({}, [], "", 0)) \
                or v is False:
            return "unknown"
        return as_json(v)
    if v is ABSENT:
        return POST_LOAD_DEFAULTS[name]
    if kind in ("bool", "edited"):
        return as_flag_long(v)
    return CLEAN[kind](v)


def load_rows(path, kind):
    fields = COMMENT_FIELDS if kind == "comments" else POST_FIELDS
    order = COMMENT_TABLE_ORDER if kind == "comments" else POST_TABLE_ORDER
    kinds = {f.name: f.kind for f in fields}
    value = _comment_table_value if kind == "comments" else _post_table_value
    seen, out = set(), []
    for line_no, line in zip(*[read_dump(path)[c] for c in ("line_no", "line")]):
        status, obj = parse(line)
        if status != "good":
            continue
        row = {n: value(obj, n, kinds[n]) for n in order}
        if row["id"] is not None:
            if row["id"] in seen:
                continue
            seen.add(row["id"])
        out.append((int(line_no), *[row[n] for n in order]))
    return out


def py_json_type(v):
    if v is None:
        return "null"
    if isinstance(v, bool):
        return "boolean"
    if isinstance(v, int):
        return "integer"
    if isinstance(v, float):
        return "float"
    if isinstance(v, str):
        return "string"
    if isinstance(v, dict):
        return "object"
    return "array"


def key_profiles(root):
    """(key_profile rows, key_type_profile rows) over both dumps."""
    import collections
    import os
    prof, types = collections.Counter(), collections.Counter()
    nulls = collections.Counter()
    for dump in ("comment_dump", "post_dump"):
        for line in read_dump(os.path.join(root, f"{dump}.parquet"))["line"]:
            status, obj = parse(line)
            if status != "good":
                continue
            for k, v in obj.items():
                prof[(dump, k)] += 1
                nulls[(dump, k)] += v is None
                types[(dump, k, py_json_type(v))] += 1
    return ([(d, k, n, nulls[(d, k)]) for (d, k), n in prof.items()],
            [(d, k, t, n) for (d, k, t), n in types.items()])


def late_lines(path, lag=86400):
    out, mark = [], None
    for line_no, line in zip(*[read_dump(path)[c] for c in ("line_no", "line")]):
        status, obj = parse(line)
        if status != "good":
            continue
        created = as_long(obj.get("created_utc", ABSENT))
        if created is None:
            continue
        if mark is not None and created < mark - lag:
            out.append((int(line_no), as_string(obj.get("id", ABSENT)), created, mark - created))
        mark = created if mark is None else max(mark, created)
    return out
