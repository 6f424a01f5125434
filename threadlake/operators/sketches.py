"""Bounded-memory estimates: distinct authors per day, score quantiles, heavy authors.

``approx_count_distinct`` (HyperLogLog++) and ``percentile_approx`` (a
Greenwald-Khanna style sketch) are Spark built-ins whose per-group state has a
fixed size.  Heavy authors come from the built-in frequent-items sketch, merged in two levels.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threadlake.functions.common import is_active_author, utc_date


def approx_distinct_authors_by_day(comments: DataFrame, rsd: float = 0.01) -> DataFrame:
    """day, authors_est: HyperLogLog estimate of distinct active authors per UTC day."""
    return (comments.where(is_active_author() & F.col("created_utc").isNotNull())
            .groupBy(utc_date().alias("day"))
            .agg(F.approx_count_distinct("author", rsd).cast("double").alias("authors_est")))


def approx_score_quantiles(comments: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """subreddit, n, q50, q90, q99: approximate score quantiles (rank error 1/accuracy)."""
    q = F.percentile_approx("score", [0.5, 0.9, 0.99], accuracy)
    return (comments.where(F.col("subreddit").isNotNull() & F.col("score").isNotNull())
            .groupBy("subreddit")
            .agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
            .select("subreddit", "n", *[F.col("_q")[i].cast("long").alias(name)
                                        for i, name in enumerate(("q50", "q90", "q99"))]))


def approx_heavy_authors(comments: DataFrame, share: float = 0.0045, counters: int = 50_000,
                         groups: int = 256) -> DataFrame:
    """author, comments_est for authors with at least about ``share`` of all comments.

    Sketches of at most ``counters`` authors are built in tasks, merged within ``groups`` and then
    into one.  A merged count is off by at most a few rows in ``counters``, far less than what lies
    between the shares 0.4%, never returned, and 0.5%, always returned.
    """
    active = comments.where(is_active_author()).select("author")
    merged = (active.groupBy(F.pmod(F.spark_partition_id(), F.lit(groups)).alias("part"))
              .agg(F.expr(f"approx_top_k_accumulate(author, {counters})").alias("sketch"),
                   F.count(F.lit(1)).alias("n"))
              # Grouped by a constant: no comments give no row.
              .groupBy(F.lit(1).alias("all"))
              .agg(F.expr(f"approx_top_k_combine(sketch, {counters})").alias("sketch"), F.sum("n").alias("n")))
    most = int(1 / share) + 1
    return (merged.select("n", F.expr(f"inline(approx_top_k_estimate(sketch, {most}))"))
            .where(F.col("count") >= F.col("n") * share)
            .select(F.col("item").alias("author"), F.col("count").cast("double").alias("comments_est")))
