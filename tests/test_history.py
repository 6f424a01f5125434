import os

import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests import reference_python as ref
from tests.conftest import data_root
from threadlake.plans import load, summaries


def _table(root, name):
    df = pd.read_parquet(os.path.join(root, f"{name}.parquet"))
    return df.astype(object).where(df.notna(), None).to_dict("records")


def _dump(root, name, fields):
    names = ["line_no", *[f.name for f in fields]]
    return [dict(zip(names, r)) for r in ref.clean_rows(os.path.join(root, f"{name}.parquet"), fields)]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_ledger_follows_a_file_by_file_load(spark, scratch, scale):
    root = data_root(scale)
    expected = set()
    for table, rows, dump, kind in (("comments", "comment_rows", "comment_dump", "comments"),
                                    ("posts", "post_rows", "post_dump", "posts")):
        stored = {r["id"] for r in _table(root, rows)} - {None}
        raw = pd.read_parquet(os.path.join(root, f"{dump}.parquet")).sort_values("line_no")
        for run in (1, 2):
            for name, lines in raw.groupby("dump_file"):
                n = dict.fromkeys(("blank", "bad", "stored", "skipped"), 0)
                for line in lines["line"]:
                    status, obj = ref.parse(line)
                    if status != "good":
                        n[status] += 1
                        continue
                    key = ref.as_string(obj["id"]) if "id" in obj else (None if kind == "comments" else "unknown")
                    n["skipped" if key is not None and key in stored else "stored"] += 1
                    stored.add(key)
                expected.add((run, table, name, len(lines), *n.values()))
    got = load.archive_load_ledger(spark, root, out=scratch)
    assert {tuple(r) for r in got.collect()} == expected


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_summary_and_lookup_of_loaded_tables(spark, scratch, scale):
    root = data_root(scale)
    comments = load.load_comments(spark, root, f"{scratch}/c").toPandas()
    posts = load.load_posts(spark, root, f"{scratch}/p").toPandas()
    users = set(comments["author"].dropna()) | set(posts["author"].dropna())
    expected = {(u, int((comments["author"] == u).sum()), comments[comments["author"] == u]["link_id"].nunique(),
                 posts[posts["author"] == u]["id"].nunique()) for u in users}
    if comments["author"].isna().any() or posts["author"].isna().any():
        expected.add((None, 0, 0, 0))
    got = summaries.loaded_tables_user_summary(spark, root, out=f"{scratch}/s")
    assert {tuple(r) for r in got.collect()} == expected
    name = f"user_summary_{len(comments)}comments_{len(posts)}posts_{len(expected)}users.tsv"
    assert name in os.listdir(f"{scratch}/s")
    author = comments["author"].dropna().iloc[0]
    found = summaries.lookup_loaded_author(spark.read.parquet(f"{scratch}/s/comments/table"),
                                           spark.read.parquet(f"{scratch}/s/posts/table"), author)
    assert found.where(F.col("kind") == "comment").count() == (comments["author"] == author).sum()
