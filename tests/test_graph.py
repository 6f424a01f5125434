import collections

import numpy as np
import pandas as pd
import pytest

from tests.conftest import data_root
from tests.oracle import assert_same
from threadlake.operators import graph
from threadlake.plans import graphs


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", [
    (graphs.comment_depth, graph.COMMENT_DEPTH_SQL),
    (graphs.thread_tree_stats, graph.THREAD_TREE_STATS_SQL),
    (graphs.score_by_depth, graph.SCORE_BY_DEPTH_SQL),
], ids=["comment_depth", "thread_tree_stats", "score_by_depth"])
def test_depth_matches_sql(spark, scale, job, sql):
    root = data_root(scale)
    assert_same(job(spark, root), root, sql)


def test_depth_handles_cycles_and_breaks(spark):
    rows = [(1, "a", "t3_p"), (2, "b", "t1_a"), (3, "c", "t1_b"), (4, "d", "t1_zz"),
            (5, "e", "t1_f"), (6, "f", "t1_e"), (7, "g", "t1_g"), (8, "h", None),
            (9, "i", "t1_h"), (10, "b", "t1_x"), (11, None, "t3_q")]
    df = spark.createDataFrame(rows, "seq long, id string, parent_id string")
    got = {r["id"]: (r["depth"], r["root"]) for r in graph.comment_depth(df).collect()}
    assert got == {"a": (0, "t3_p"), "b": (1, "t3_p"), "c": (2, "t3_p"), "d": (None, None),
                   "e": (None, None), "f": (None, None), "g": (None, None), "h": (None, None),
                   "i": (None, None)}


def _edges_pandas(root):
    c = pd.read_parquet(f"{root}/comment_rows.parquet")
    c = c[c["id"].notna()].sort_values("seq").drop_duplicates("id")
    def active(s):
        return s.notna() & ~s.isin(["", "[deleted]"])
    by_id = c.set_index("id")["author"]
    rep = c[c["parent_id"].fillna("").str.startswith("t1_")].copy()
    rep["to"] = rep["parent_id"].str[3:].map(by_id)
    rep = rep[active(rep["author"]) & active(rep["to"]) & rep["to"].notna()]
    rep = rep[rep["author"] != rep["to"]]
    return rep.groupby(["author", "to"]).size().reset_index(name="w")


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_components_match_union_find(spark, scale):
    root = data_root(scale)
    edges = _edges_pandas(root)
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x
    for a, b in zip(edges["author"], edges["to"]):
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    members = collections.defaultdict(list)
    for node in list(parent):
        members[find(node)].append(node)
    expected = {n: min(group) for group in members.values() for n in group}
    got = {r["author"]: r["component"] for r in graphs.author_reply_components(spark, root).collect()}
    assert got == expected


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_rank_matches_power_iteration(spark, scale):
    root = data_root(scale)
    edges = _edges_pandas(root)
    nodes = sorted(set(edges["author"]) | set(edges["to"]))
    index = {n: i for i, n in enumerate(nodes)}
    n = len(nodes)
    m = np.zeros((n, n))
    for a, b, w in zip(edges["author"], edges["to"], edges["w"]):
        m[index[b], index[a]] += w
    out = m.sum(axis=0)
    dangling = out == 0
    m[:, ~dangling] /= out[~dangling]
    r = np.full(n, 1.0 / n)
    for _ in range(2000):
        r = 0.15 / n + 0.85 * (m @ r + r[dangling].sum() / n)
    got = {row["author"]: row["rank"] for row in graphs.author_rank(spark, root).collect()}
    assert set(got) == set(nodes)
    assert max(abs(got[k] - r[index[k]]) for k in nodes) < 1e-9
    assert abs(sum(got.values()) - 1.0) < 1e-9


def test_rank_leaves_edges_where_they_lie(spark):
    # Made-up authors: "a" hears from nobody, "d" replies to nobody.
    edges = spark.createDataFrame([("a", "b", 1), ("b", "c", 2), ("c", "b", 1), ("c", "d", 3)],
                                  "src string, dst string, weight long")
    before = [spark.conf.get(key) for key in ("spark.sql.adaptive.enabled", "spark.sql.shuffle.partitions")]
    with graph._lasting_partitions(spark, 3):
        kept = graph._freeze(edges, "src", 3)
        ranks = graph._freeze(edges.select("src").distinct(), "src", 3)
        plan = ranks.join(kept.hint("merge"), "src")._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Exchange" not in plan
    got = {r["author"]: r["rank"] for r in graph.author_rank(edges).collect()}
    r = dict.fromkeys("abcd", 0.25)
    for _ in range(300):
        base = 0.0375 + 0.85 * r["d"] / 4
        r = {"a": base, "b": base + 0.85 * (r["a"] + r["c"] / 4), "c": base + 0.85 * r["b"], "d": base + 0.85 * r["c"] * 3 / 4}
    assert got == pytest.approx(r, abs=1e-9)
    assert graph.author_rank(edges.limit(0)).count() == 0
    assert before == [spark.conf.get(key) for key in ("spark.sql.adaptive.enabled", "spark.sql.shuffle.partitions")]
