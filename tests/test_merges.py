import math
import os

import duckdb
import pandas as pd
import pytest

from tests import reference_python as ref
from tests.conftest import data_root
from tests.oracle import assert_same
from threadlake.operators import authors
from threadlake.plans import clean, load
from threadlake.schemas import COMMENT_FIELDS, COMMENT_TABLE_ORDER, POST_FIELDS, POST_TABLE_ORDER


def _fix(v):
    if isinstance(v, float):
        return "nan" if math.isnan(v) else round(v, 6)
    if v is pd.NA or (isinstance(v, float) and math.isnan(v)):
        return None
    return v


def _rows(rows):
    return sorted((tuple(_fix(v) for v in r) for r in rows), key=lambda r: tuple(map(str, r)))


def _records(path, fields):
    out = []
    for line_no, line in zip(*[ref.read_dump(path)[c] for c in ("line_no", "line")]):
        status, obj = ref.parse(line)
        if status == "good":
            out.append((int(line_no), obj))
    return out


def _pandas_rows(path):
    df = pd.read_parquet(path)
    return df.astype(object).where(df.notna(), None)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_incremental_load_comments(spark, scratch, scale):
    root = data_root(scale)
    export = _pandas_rows(os.path.join(root, "comment_rows.parquet")).sort_values("seq")
    table, stored = [], set()
    for r in export.to_dict("records"):
        if r["id"] is not None and r["id"] in stored:
            continue
        if r["id"] is not None:
            stored.add(r["id"])
        row = dict(r, edited=-1 if r["edited"] is None else r["edited"])
        table.append(("comment_rows", r["seq"], *[row[n] for n in COMMENT_TABLE_ORDER]))
    for row in ref.load_rows(os.path.join(root, "comment_dump.parquet"), "comments"):
        rid = row[1]
        if rid is not None and rid in stored:
            continue
        table.append(("comment_dump", *row))
    got = load.incremental_load_comments(spark, root, out=scratch).collect()
    assert _rows(got) == _rows(table)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_incremental_load_posts(spark, scratch, scale):
    root = data_root(scale)
    export = _pandas_rows(os.path.join(root, "post_rows.parquet")).sort_values("seq")
    table, stored = [], set()

    def flag(v):
        return None if v is None else int(v)
    for r in export.to_dict("records"):
        if r["id"] is not None and r["id"] in stored:
            continue
        if r["id"] is not None:
            stored.add(r["id"])
        row = dict(r, is_self=flag(r["is_self"]), over_18=flag(r["over_18"]),
                   stickied=-1 if r["stickied"] is None else int(r["stickied"]),
                   media="unknown" if r["media"] in (None, "{}") else r["media"])
        table.append(("post_rows", r["seq"], *[row[n] for n in POST_TABLE_ORDER]))
    for row in ref.load_rows(os.path.join(root, "post_dump.parquet"), "posts"):
        if row[1] is not None and row[1] in stored:
            continue
        table.append(("post_dump", *row))
    got = load.incremental_load_posts(spark, root, out=scratch).collect()
    assert _rows(got) == _rows(table)


@pytest.mark.parametrize("dump,fields,job", [
    ("comment_dump", COMMENT_FIELDS, clean.comments_to_tsv),
    ("post_dump", POST_FIELDS, clean.posts_to_tsv),
])
def test_tsv_round_trip(spark, scratch, dump, fields, job):
    root = data_root("sf0.001")
    got = _rows(job(spark, root, out=scratch).collect())
    exp = _rows([tuple(None if v == "" else v for v in row)
                 for row in ref.clean_rows(os.path.join(root, f"{dump}.parquet"), fields)])
    assert got == exp


def test_tsv_fails_when_a_field_is_in_no_record(spark, scratch):
    # Made-up dump without any 'ups' key.
    rows = [(0, "x_comments", '{"id":"a","author":"ann"}'), (1, "x_comments", "{bad")]
    folder = os.path.join(scratch, "root")
    os.makedirs(folder)
    spark.createDataFrame(rows, "line_no long, dump_file string, line string") \
        .coalesce(1).write.parquet(os.path.join(folder, "comment_dump.parquet"))
    with pytest.raises(clean.MissingFieldError):
        clean.comments_to_tsv(spark, folder, out=os.path.join(scratch, "out"))
    assert not os.path.exists(os.path.join(scratch, "out"))


@pytest.mark.parametrize("scale", ["sf0.01"])
def test_dedup_matches_sql(spark, scale):
    from threadlake.plans import summaries
    root = data_root(scale)
    assert_same(summaries.dedup_comments_first_wins(spark, root), root, authors.DEDUP_COMMENTS_FIRST_WINS_SQL)
