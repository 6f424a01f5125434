import pytest

from tests.conftest import data_root
from tests.oracle import assert_same
from threadlake.operators import authors
from threadlake.plans import summaries

CASES = [
    (summaries.comment_counts, authors.COMMENT_COUNTS_SQL),
    (summaries.post_counts, authors.POST_COUNTS_SQL),
    (summaries.activity_summary, authors.ACTIVITY_SUMMARY_SQL),
    (summaries.user_summary, authors.USER_SUMMARY_SQL),
    (summaries.user_summary_from_tables, authors.USER_SUMMARY_FROM_TABLES_SQL),
    (summaries.distinct_authors, authors.DISTINCT_AUTHORS_SQL),
    (summaries.dataset_totals, authors.DATASET_TOTALS_SQL),
    (summaries.lookup_author, authors.LOOKUP_AUTHOR_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, scale, job, sql):
    root = data_root(scale)
    assert_same(job(spark, root), root, sql)


def test_summary_tsv_is_sorted_by_rank(spark, scratch):
    import csv
    import glob
    import os
    root = data_root("odd")
    summary = summaries.activity_summary(spark, root, out=scratch)
    rows = []
    for part in sorted(glob.glob(os.path.join(scratch, "user_summary.tsv", "part-*"))):
        with open(part, encoding="utf-8", newline="") as fh:
            reader = csv.reader(fh, delimiter="\t", quotechar='"')
            header = next(reader)
            assert header == ["Author", "#comments", "#comments_on_unique_posts", "#posts"]
            rows += [(r[0], int(r[1]), int(r[2]), int(r[3])) for r in reader]
    ranked = sorted((r["rank"], r["author"]) for r in summary.collect())
    assert [r[0] for r in rows] == [a for _, a in ranked]
    keys = [(-r[2], r[0].encode("utf-8")) for r in rows]
    assert keys == sorted(keys)


def test_user_summary_files_carry_the_totals(spark, scratch):
    import os
    import pandas as pd
    root = data_root("odd")
    c = pd.read_parquet(os.path.join(root, "comment_rows.parquet"))
    p = pd.read_parquet(os.path.join(root, "post_rows.parquet"))
    users = len(set(c["author"].dropna()) | set(p["author"].dropna()))
    summaries.user_summary(spark, root, out=os.path.join(scratch, "a"))
    assert f"user_summary_{len(c)}comments_{len(p)}posts_{users}users.tsv" in os.listdir(
        os.path.join(scratch, "a"))
    lc = c.sort_values("seq")
    lc = pd.concat([lc[lc["id"].isna()], lc[lc["id"].notna()].drop_duplicates("id")])
    lp = p.sort_values("seq")
    lp = pd.concat([lp[lp["id"].isna()], lp[lp["id"].notna()].drop_duplicates("id")])
    authors = set(lc["author"].dropna()) | set(lp["author"].dropna())
    loaded_users = len(authors) + int(lc["author"].isna().any() or lp["author"].isna().any())
    summaries.user_summary_from_tables(spark, root, out=os.path.join(scratch, "b"))
    assert f"user_summary_{len(lc)}comments_{len(lp)}posts_{loaded_users}users.tsv" in os.listdir(
        os.path.join(scratch, "b"))
