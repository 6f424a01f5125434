import itertools

import numpy as np
import pandas as pd
import pytest

from tests.conftest import data_root
from tests.oracle import assert_same
from threadlake.operators import sketches, text
from threadlake.plans import estimates


def _comments(scale):
    return pd.read_parquet(f"{data_root(scale)}/comment_rows.parquet")


def _active(s):
    return s.notna() & ~s.isin(["", "[deleted]"])


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_distinct_authors_within_five_percent(spark, scale):
    c = _comments(scale)
    c = c[_active(c["author"]) & c["created_utc"].notna()]
    day = pd.to_datetime(c["created_utc"] // 86400, unit="D").dt.date
    exact = c.groupby(day)["author"].nunique().to_dict()
    got = {r["day"]: r["authors_est"] for r in
           estimates.approx_distinct_authors_by_day(spark, data_root(scale)).collect()}
    assert set(got) == set(exact)
    assert all(abs(got[d] - exact[d]) <= 0.05 * exact[d] for d in exact)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_score_quantiles_rank_error(spark, scale):
    c = _comments(scale)
    c = c[c["subreddit"].notna() & c["score"].notna()]
    got = {r["subreddit"]: r for r in estimates.approx_score_quantiles(spark, data_root(scale)).collect()}
    assert set(got) == set(c["subreddit"])
    for sub, scores in c.groupby("subreddit")["score"]:
        s = np.sort(scores.to_numpy())
        n = len(s)
        assert got[sub]["n"] == n
        for p, name in ((0.5, "q50"), (0.9, "q90"), (0.99, "q99")):
            v = got[sub][name]
            lo, hi = np.searchsorted(s, v, "left") + 1, np.searchsorted(s, v, "right")
            slack = max(0.01 * n, 1)
            assert lo <= hi and lo <= p * n + slack and hi >= p * n - slack, (sub, name, v)


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_heavy_authors(spark, scale):
    c = _comments(scale)
    counts = c[_active(c["author"])]["author"].value_counts()
    total = counts.sum()
    got = {r["author"]: r["comments_est"] for r in
           estimates.approx_heavy_authors(spark, data_root(scale)).collect()}
    assert set(counts[counts >= 0.005 * total].index) <= set(got)
    assert not set(counts[counts < 0.004 * total].index) & set(got)
    assert all(abs(got[a] - counts[a]) <= 0.01 * counts[a] for a in got)


def test_heavy_authors_of_no_comments(spark):
    empty = spark.createDataFrame([], "author string")
    assert sketches.approx_heavy_authors(empty).count() == 0


def _jaccard_pairs(root):
    p = pd.read_parquet(f"{root}/post_rows.parquet")
    p = p[p["id"].notna() & p["title"].notna()].sort_values("seq").drop_duplicates("id")
    sets = {}
    for pid, title in zip(p["id"], p["title"]):
        t = title.lower().split()
        if len(t) >= 3:
            sets[pid] = {" ".join(t[i:i + 3]) for i in range(len(t) - 2)}
    out = {}
    for a, b in itertools.combinations(sorted(sets), 2):
        j = len(sets[a] & sets[b]) / len(sets[a] | sets[b])
        if j >= 0.7:
            out[(a, b)] = j
    return out


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_near_duplicate_titles(spark, scale):
    exact = _jaccard_pairs(data_root(scale))
    got = {(r["id_a"], r["id_b"]): r["jaccard"] for r in
           estimates.near_duplicate_titles(spark, data_root(scale)).collect()}
    assert {k for k, j in exact.items() if j >= 0.9} <= set(got)
    assert all(k in exact and abs(exact[k] - j) < 1e-12 for k, j in got.items())


def test_thousands_of_equal_titles_are_compared_once(spark, scratch):
    # Made-up posts: 1,500 reposts of one title, and one that differs in its last word.
    title = " ".join(f"w{i}" for i in range(40))
    rows = [(i, f"p{i:04}", title) for i in range(1500)] + [(1500, "q", title[:-3] + "end")]
    posts = spark.createDataFrame(rows, "seq long, id string, title string")
    sets = text.title_sets(posts, scratch)
    assert text.similar_sets(sets).count() == 1
    assert text.near_duplicate_titles(sets).count() == 1501 * 1500 // 2


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_duplicate_body_spam(spark, scale):
    root = data_root(scale)
    assert_same(estimates.duplicate_body_spam(spark, root), root, text.DUPLICATE_BODY_SPAM_SQL)


def test_classifier_auc(spark):
    root = data_root("sf0.1")
    c = _comments("sf0.1")
    labels = c[c["controversiality"].isin([0, 1]) & (c["seq"] % 10 == 0)].set_index("seq")
    got = estimates.controversy_classifier(spark, root).toPandas().set_index("seq")
    assert set(got.index) == set(labels.index)
    assert got["p_controversial"].between(0, 1).all()
    joined = got.join(labels["controversiality"])
    r = joined["p_controversial"].rank()
    pos = joined["controversiality"] == 1
    auc = (r[pos].sum() - pos.sum() * (pos.sum() + 1) / 2) / (pos.sum() * (~pos).sum())
    assert auc >= 0.65, auc
