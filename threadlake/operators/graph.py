"""Reply trees and the author reply graph: depth, components and rank.

All three are iterative.  Each round is a join and an aggregate over the current
state; the state is checkpointed to the shared folder so lineage stays a few rounds
deep and a lost executor only recomputes those.
"""

from __future__ import annotations

from contextlib import contextmanager

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from threadlake.functions.common import is_active_author, t1_target
from threadlake.operators.dedup import first_wins_nonnull
from threadlake.session import new_output_dir, shared_dir
from threadlake.sources.sinks import materialize

OPEN, DONE, BROKEN = 0, 1, 2
# Edges of the reply graph in one task.
EDGES_PER_TASK = 25_000


def _partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def _freeze(df: DataFrame, key: str, parts: int) -> DataFrame:
    return df.repartition(parts, key).checkpoint(eager=True)


@contextmanager
def _lasting_partitions(spark, parts: int):
    """Shuffle into exactly ``parts`` partitions, which checkpoints then remember.

    Under adaptive execution a checkpoint forgets how its rows are partitioned, and every
    join with it shuffles both sides again.
    """
    wanted = {"spark.sql.adaptive.enabled": "false", "spark.sql.shuffle.partitions": str(parts)}
    before = {key: spark.conf.get(key) for key in wanted}
    try:
        for key, value in wanted.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)


def _union_all(parts):
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def comment_depth(comments: DataFrame) -> DataFrame:
    """id, depth, root of each comment (first row per id), following parent links.

    Pointer jumping: every unresolved comment points at an ancestor ``hops``
    levels up; each round it adopts its target's pointer (doubling the jump) or
    its target's answer.  A chain of length L resolves in about log2(L) rounds.
    A round that resolves nothing ends the loop: what is still open lies on or
    behind a cycle.
    Chains that reach a missing comment, or a parent that is neither a post nor
    a comment, resolve to null.

    Only the rows that changed are written each round: the still-open rows and
    the ones resolved in that round (kept as separate checkpointed pieces).  Open
    rows look up only comments that have replies, since pointers never lead to others.
    """
    shared_dir(comments.sparkSession)
    parts = _partitions(comments)
    first = first_wins_nonnull(comments.select("seq", "id", "parent_id"), "id", "seq")
    answered = (comments.select(t1_target("parent_id").alias("id")).where(F.col("id").isNotNull())
                .distinct().withColumn("has_replies", F.lit(True)))
    p = F.col("parent_id")
    start = _freeze(first.join(answered, "id", "left").select(
        "id", F.coalesce("has_replies", F.lit(False)).alias("has_replies"),
        F.when(p.startswith("t3_"), DONE).when(p.startswith("t1_"), OPEN)
        .otherwise(BROKEN).alias("status"),
        t1_target("parent_id").alias("nxt"),
        F.when(p.startswith("t1_"), 1).when(p.startswith("t3_"), 0).cast("long").alias("hops"),
        F.when(p.startswith("t3_"), p).alias("root")), "id", parts)
    resolved = [start.where(F.col("status") != OPEN)]
    opened = start.where(F.col("status") == OPEN)
    while opened.limit(1).count():
        targets = _union_all(resolved + [opened]).where("has_replies").alias("t")
        stepped = opened.alias("a").join(targets, F.col("a.nxt") == F.col("t.id"), "left").select(
            F.col("a.id").alias("id"), F.col("a.has_replies").alias("has_replies"),
            F.when(F.col("t.id").isNull(), BROKEN).otherwise(F.col("t.status")).alias("status"),
            F.when(F.col("t.status") == OPEN, F.col("t.nxt")).alias("nxt"),
            F.when(F.col("t.status").isin(OPEN, DONE), F.col("a.hops") + F.col("t.hops"))
            .alias("hops"),
            F.when(F.col("t.status") == DONE, F.col("t.root")).alias("root"))
        stepped = _freeze(stepped, "id", parts)
        newly = stepped.where(F.col("status") != OPEN)
        opened = stepped.where(F.col("status") == OPEN)
        # An unresolved acyclic chain resolves at least one comment every round,
        # so a round that resolves nothing leaves only comments on or behind cycles.
        if newly.limit(1).count() == 0:
            break
        resolved.append(newly)
    done = F.col("status") == DONE
    # Whatever is still open lies on or behind a cycle: no depth.
    return _union_all(resolved + [opened]).select(
        "id", F.when(done, F.col("hops")).alias("depth"), F.when(done, F.col("root")).alias("root"))


def thread_tree_stats(depths: DataFrame) -> DataFrame:
    """root, comments, max_depth, top_level over comments with a known depth."""
    return (depths.where(F.col("depth").isNotNull())
            .groupBy("root")
            .agg(F.count(F.lit(1)).alias("comments"), F.max("depth").alias("max_depth"),
                 F.count_if(F.col("depth") == 0).alias("top_level")))


def score_by_depth(depths: DataFrame, comments: DataFrame) -> DataFrame:
    """depth, comments, mean_score of comments at each known depth."""
    scores = first_wins_nonnull(comments.select("seq", "id", "score"), "id", "seq")
    return (depths.where(F.col("depth").isNotNull()).join(scores, "id")
            .groupBy("depth")
            .agg(F.count(F.lit(1)).alias("comments"), F.avg("score").alias("mean_score")))


def reply_latencies(depths: DataFrame, comments: DataFrame) -> DataFrame:
    """depth, latency, n: how many replies came ``latency`` seconds after their parent."""
    first = first_wins_nonnull(comments.select("seq", "id", "parent_id", "created_utc"), "id", "seq")
    timed = first.where(F.col("created_utc").isNotNull())
    replies = (depths.where(F.col("depth") > 0).select("id", "depth").join(timed, "id")
               .select("depth", t1_target("parent_id").alias("pid"), "created_utc"))
    parents = timed.select(F.col("id").alias("pid"), F.col("created_utc").alias("asked"))
    return (replies.join(parents, "pid")
            .groupBy("depth", (F.col("created_utc") - F.col("asked")).alias("latency"))
            .agg(F.count(F.lit(1)).alias("n")))


def latency_by_depth(latencies: DataFrame, block: int = 86_400) -> DataFrame:
    """depth, replies, mean_seconds, median_seconds (exact) of :func:`reply_latencies`.

    Latencies are counted in blocks first; only the blocks that hold the middle of a depth
    are ordered by the second, so no task sorts all replies of one depth.  ``latencies`` is
    read twice, so pass a stored table.
    """
    counts = latencies.withColumn("_block", F.floor(F.col("latency") / F.lit(block)))
    depth = Window.partitionBy("depth")
    up_to = depth.orderBy("_block").rowsBetween(Window.unboundedPreceding, 0)
    blocks = (counts.groupBy("depth", "_block")
              .agg(F.sum("n").alias("_n"), F.sum(F.col("n") * F.col("latency").cast("double")).alias("_sum"))
              .withColumn("replies", F.sum("_n").over(depth))
              .withColumn("mean_seconds", F.sum("_sum").over(depth) / F.col("replies"))
              .withColumn("_end", F.sum("_n").over(up_to))
              .withColumn("_low", F.floor((F.col("replies") + 1) / 2))
              .withColumn("_high", F.floor(F.col("replies") / 2) + 1)
              .where((F.col("_end") >= F.col("_low")) & (F.col("_end") - F.col("_n") < F.col("_high"))))
    inside = Window.partitionBy("depth", "_block").orderBy("latency").rowsBetween(Window.unboundedPreceding, 0)
    placed = (counts.join(blocks, ["depth", "_block"])
              .withColumn("_at", F.col("_end") - F.col("_n") + F.sum("n").over(inside)))

    def value_at(place):
        return F.min(F.when(F.col("_at") >= F.col(place), F.col("latency")))
    return (placed.groupBy("depth", "replies")
            .agg(F.max("mean_seconds").alias("mean_seconds"),
                 ((value_at("_low") + value_at("_high")) / 2).alias("median_seconds")))


def reply_graph_edges(comments: DataFrame) -> DataFrame:
    """src, dst, weight: replies from one active author to another (first row per id)."""
    first = first_wins_nonnull(comments.select("seq", "id", "author", "parent_id"), "id", "seq")
    replies = (first.where(is_active_author() & F.col("parent_id").startswith("t1_"))
               .groupBy(t1_target("parent_id").alias("pid"), "author")
               .agg(F.count(F.lit(1)).alias("n")))
    parents = first.where(is_active_author()).select(F.col("id").alias("pid"),
                                                     F.col("author").alias("dst"))
    return (replies.join(parents, "pid").where(F.col("author") != F.col("dst"))
            .groupBy(F.col("author").alias("src"), "dst")
            .agg(F.sum("n").cast("long").alias("weight")))


def connected_components(edges: DataFrame) -> DataFrame:
    """node, component (least node connected with it) of every node in ``src`` or ``dst``.

    Each round points every node at its least neighbour, if that is lower, and replaces
    nodes by what they point at, which leaves at most half of them.  The least node of a
    component is never replaced.  Counts and minima are taken in parts and AQE can split
    the joins, so a node with very many edges does not fill one task.
    """
    out = new_output_dir(edges.sparkSession, "components")
    pairs = (edges.where("src IS NOT NULL AND dst IS NOT NULL")
             .select(F.greatest("src", "dst").alias("high"), F.least("src", "dst").alias("low")))
    pairs = materialize(pairs.distinct(), f"{out}/edges")
    labels = (pairs.select(F.col("high").alias("node")).unionByName(pairs.select(F.col("low").alias("node")))
              .distinct().withColumn("component", F.col("node")))
    pairs, step = pairs.where("high != low"), 0
    while pairs.limit(1).count():
        step += 1
        down = materialize(pairs.groupBy("high").agg(F.min("low").alias("to")), f"{out}/down-{step}")
        for column in ("high", "low"):
            to = down.select(F.col("high").alias(column), "to")
            pairs = pairs.join(to, column, "left").withColumn(column, F.coalesce("to", column)).drop("to")
        pairs = materialize(pairs.where("high != low").select(
            F.greatest("high", "low").alias("high"), F.least("high", "low").alias("low")).distinct(),
            f"{out}/edges-{step}")
        labels = materialize(
            labels.join(down.withColumnRenamed("high", "component"), "component", "left")
            .select("node", F.coalesce("to", "component").alias("component")), f"{out}/labels-{step}")
    return labels


def author_components(edges: DataFrame) -> DataFrame:
    """author, component (least author name in its connected component)."""
    return connected_components(edges).withColumnRenamed("node", "author")


def author_rank(edges: DataFrame, damping: float = 0.85, tol: float = 1e-10,
                max_iter: int = 1000) -> DataFrame:
    """author, rank: PageRank of the weighted reply graph with dangling mass spread evenly.

    Authors who reply to nobody pass nothing on but that evenly spread mass, which is what
    the others leave of 1.  So the iterations rank only authors who reply, and one last
    pass over all edges ranks everybody.

    Each iteration is one co-partitioned join of the ranks with the edges (both
    hash-partitioned on the author, so neither moves) and one aggregate per target.  Plans
    are cut by a checkpoint every few iterations.  The sum of the ranks and their L1 change
    are two scalars read back per iteration; nothing per-author reaches the driver.
    """
    spark = edges.sparkSession
    shared_dir(spark)
    replying = edges.groupBy(F.col("src").alias("node")).agg(F.sum("weight").alias("_w"))
    shares = (edges.join(replying.withColumnRenamed("node", "src"), "src")
              .join(replying.select(F.col("node").alias("dst"), F.lit(True).alias("_replies")), "dst", "left")
              .select(F.col("src").alias("node"), "dst", (F.col("weight") / F.col("_w")).alias("p"),
                      F.coalesce("_replies", F.lit(False)).alias("dst_replies")))
    # A share of nothing keeps those to whom nobody replies.
    unanswered = (replying.join(edges.select(F.col("dst").alias("node")), "node", "left_anti")
                  .select("node", F.col("node").alias("dst"), F.lit(0.0).alias("p"), F.lit(True).alias("dst_replies")))
    with _lasting_partitions(spark, 1 + edges.count() // EDGES_PER_TASK):
        return _stable_ranks(shares.unionByName(unanswered), damping, tol, max_iter)


def _stable_ranks(shares, damping, tol, max_iter):
    parts = _partitions(shares)
    shares = shares.repartition(parts, "node").sortWithinPartitions("node").checkpoint(eager=True)
    onward = shares.where("dst_replies").drop("dst_replies")
    n = shares.select("dst").distinct().count()

    def passed_on(ranks, along, mass):
        base = (1.0 - damping * mass) / n
        # Both sides lie in place for a merge; a broadcast would send all ranks each time.
        return (ranks.join(along.hint("merge"), "node")
                .select(F.col("dst").alias("node"), (F.col("rank") * F.col("p")).alias("share"))
                .groupBy("node").agg((F.lit(base) + F.lit(damping) * F.sum("share")).alias("rank")))

    state = shares.select("node").distinct().withColumn("rank", F.lit(1.0 / max(n, 1))).checkpoint(eager=True)
    if n == 0:
        return state.withColumnRenamed("node", "author")
    mass, cached = state.count() / n, None
    for step in range(max_iter):
        new = passed_on(state, onward, mass)
        new = new.checkpoint(eager=True) if step % 3 == 2 else new.cache()
        old = state.withColumnRenamed("rank", "_old").hint("merge")
        mass, delta = new.join(old, "node").agg(F.sum("rank"), F.sum(F.abs(F.col("rank") - F.col("_old")))).first()
        if cached is not None:
            cached.unpersist()
        cached = state = new
        # What the other authors' ranks change by is at most as much again.
        if 2 * delta < tol:
            break
    else:
        raise RuntimeError(f"author ranks still change by {delta} after {max_iter} iterations")
    result = passed_on(state, shares, mass).withColumnRenamed("node", "author").checkpoint(eager=True)
    cached.unpersist()
    return result


COMMENT_DEPTH_SQL = """
WITH RECURSIVE fc AS (
  SELECT id, parent_id FROM comment_rows WHERE id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY seq) = 1),
walk AS (
  SELECT id, parent_id AS cur, 0 AS hops FROM fc
  UNION ALL
  SELECT w.id, p.parent_id, w.hops + 1 FROM walk w JOIN fc p ON w.cur = 't1_' || p.id
  WHERE w.hops < (SELECT count(*) FROM fc)),
r AS (SELECT id, hops, cur FROM walk WHERE starts_with(cur, 't3_'))
SELECT fc.id, CAST(r.hops AS BIGINT) AS depth, r.cur AS root
FROM fc LEFT JOIN r ON fc.id = r.id
"""

THREAD_TREE_STATS_SQL = f"""
WITH d AS ({COMMENT_DEPTH_SQL})
SELECT root, count(*) AS comments, max(depth) AS max_depth,
       count(*) FILTER (WHERE depth = 0) AS top_level
FROM d WHERE depth IS NOT NULL GROUP BY root
"""

SCORE_BY_DEPTH_SQL = f"""
WITH d AS ({COMMENT_DEPTH_SQL}),
s AS (SELECT id, score FROM comment_rows WHERE id IS NOT NULL
      QUALIFY row_number() OVER (PARTITION BY id ORDER BY seq) = 1)
SELECT d.depth, count(*) AS comments, avg(s.score) AS mean_score
FROM d JOIN s ON d.id = s.id WHERE d.depth IS NOT NULL GROUP BY d.depth
"""

REPLY_LATENCY_BY_DEPTH_SQL = f"""
WITH d AS ({COMMENT_DEPTH_SQL}),
s AS (SELECT id, parent_id, created_utc FROM comment_rows WHERE id IS NOT NULL
      QUALIFY row_number() OVER (PARTITION BY id ORDER BY seq) = 1),
l AS (SELECT d.depth, r.created_utc - p.created_utc AS latency
      FROM d JOIN s r ON d.id = r.id JOIN s p ON r.parent_id = 't1_' || p.id WHERE d.depth > 0)
SELECT depth, count(*) AS replies, avg(latency) AS mean_seconds, median(latency) AS median_seconds
FROM l WHERE latency IS NOT NULL GROUP BY depth
"""
