import random

import pytest
from pyspark.sql import functions as F

from tests.conftest import data_root
from threadlake.operators import authors, threads
from threadlake.operators.dedup import first_wins
from threadlake.operators.ranking import rank_rows
from threadlake.sources import tables


def test_rank_rows_is_a_total_order_over_many_partitions(spark):
    rng = random.Random(3)
    rows = [(f"a{i:05d}", rng.randint(0, 30)) for i in range(5000)]
    df = spark.createDataFrame(rows, "author string, u long").repartition(13)
    spark.conf.set("spark.sql.shuffle.partitions", "11")
    try:
        got = {r["author"]: r["rank"] for r in
               rank_rows(df, (F.col("u").desc(), F.col("author").asc())).collect()}
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    expected = sorted(rows, key=lambda r: (-r[1], r[0]))
    assert got == {a: i + 1 for i, (a, _) in enumerate(expected)}


def test_first_wins_with_one_key_holding_a_third_of_rows(spark):
    rows = []
    for seq in range(3000):
        key = "hot" if seq % 3 == 0 else (None if seq % 7 == 0 else f"k{seq % 400}")
        rows.append((seq, key))
    df = spark.createDataFrame(rows, "seq long, id string").repartition(9)
    got = sorted(tuple(r) for r in first_wins(df, "id", "seq").collect())
    seen, expected = set(), []
    for seq, key in rows:
        if key is None:
            expected.append((seq, key))
        elif key not in seen:
            seen.add(key)
            expected.append((seq, key))
    assert got == sorted(expected)


@pytest.mark.parametrize("partitions", ["1", "5"])
def test_summary_does_not_depend_on_partitioning(spark, partitions):
    root = data_root("odd")
    c = tables.comments(spark, root, ["author", "link_id"])
    p = tables.posts(spark, root, ["author"])
    base = sorted(tuple(r) for r in authors.activity_summary(c, p).collect())
    spark.conf.set("spark.sql.shuffle.partitions", partitions)
    try:
        other = sorted(tuple(r) for r in authors.activity_summary(
            c.repartition(int(partitions) * 3), p.repartition(2)).collect())
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert base == other


def test_distinct_posts_never_exceed_comments(spark):
    root = data_root("odd")
    counts = authors.comment_counts(tables.comments(spark, root, ["author", "link_id"]))
    assert counts.where(F.col("unique_posts") > F.col("comment_count")).count() == 0


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_scans_are_pruned_and_stay_in_the_jvm(spark):
    root = data_root("sf0.001")
    plan = _plan(authors.comment_counts(tables.comments(spark, root, ["author", "link_id"])))
    assert "ReadSchema: struct<author:string,link_id:string>" in plan
    assert "PushedFilters: [IsNotNull(link_id)" in plan
    for job in (threads.thread_participation(tables.comments(spark, root, ["link_id", "author"]),
                                             tables.posts(spark, root, ["seq", "id", "author"])),
                authors.user_summary(tables.comments(spark, root, ["author", "link_id"]),
                                     tables.posts(spark, root, ["author", "id"]))):
        text = _plan(job)
        assert "Python" not in text and "ArrowEval" not in text
