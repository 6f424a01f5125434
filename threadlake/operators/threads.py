"""Thread-level measures: busiest threads, participation, replies, reply latency.

Comments are aggregated to one row per thread (or per thread and author) before
any join with posts, so a megathread with millions of comments is a handful of
rows at the join, and the post side is keyed by its unique id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threadlake.functions.common import is_active_author, t1_target, t3
from threadlake.operators.dedup import first_wins_nonnull
from threadlake.operators.ranking import top_n

ACTIVE_SQL = "author IS NOT NULL AND author NOT IN ('', '[deleted]')"

FIRST_POSTS_SQL = """
fp AS (SELECT * FROM post_rows WHERE id IS NOT NULL
       QUALIFY row_number() OVER (PARTITION BY id ORDER BY seq) = 1)
"""

FIRST_COMMENTS_SQL = """
fc AS (SELECT * FROM comment_rows WHERE id IS NOT NULL
       QUALIFY row_number() OVER (PARTITION BY id ORDER BY seq) = 1)
"""


def _threads(comments: DataFrame) -> DataFrame:
    return comments.where(F.col("link_id").isNotNull() & (F.col("link_id") != ""))


def top_threads(comments: DataFrame, posts: DataFrame, n: int = 100) -> DataFrame:
    """rank, link_id, comments, commenters, title of the ``n`` threads with most comments."""
    counts = (_threads(comments).groupBy("link_id")
              .agg(F.count(F.lit(1)).alias("comments"),
                   F.countDistinct(F.when(is_active_author(), F.col("author"))).alias("commenters")))
    top = top_n(counts, n, (F.col("comments").desc(), F.col("link_id").asc()))
    # At most n rows: a proven-small broadcast side.
    wanted = F.broadcast(top.select("link_id"))
    titles = first_wins_nonnull(
        posts.select("seq", "id", "title").withColumn("link_id", t3("id"))
        .join(wanted, "link_id", "left_semi"), "id", "seq")
    return (top.join(titles.select("link_id", "title"), "link_id", "left")
            .select("rank", "link_id", "comments", "commenters", "title"))


TOP_THREADS_SQL = f"""
WITH {FIRST_POSTS_SQL},
t AS (SELECT link_id, count(*) AS comments,
             count(DISTINCT CASE WHEN {ACTIVE_SQL} THEN author END) AS commenters
      FROM comment_rows WHERE link_id IS NOT NULL AND link_id <> '' GROUP BY link_id),
r AS (SELECT *, row_number() OVER (ORDER BY comments DESC, link_id) AS rank FROM t)
SELECT r.rank, r.link_id, r.comments, r.commenters, fp.title
FROM r LEFT JOIN fp ON 't3_' || fp.id = r.link_id WHERE r.rank <= 100
"""


def post_comment_reconciliation(posts: DataFrame, comments: DataFrame) -> DataFrame:
    """id, reported (num_comments), counted (distinct archived comment ids), difference."""
    first = first_wins_nonnull(posts.select("seq", "id", "num_comments"), "id", "seq")
    counted = (comments.where(F.col("id").isNotNull() & F.col("link_id").startswith("t3_"))
               .groupBy("link_id").agg(F.countDistinct("id").alias("counted")))
    return (first.withColumn("link_id", t3("id"))
            .join(counted, "link_id", "left")
            .select("id", F.col("num_comments").alias("reported"),
                    F.coalesce("counted", F.lit(0)).cast("long").alias("counted"))
            .withColumn("difference", F.col("reported") - F.col("counted")))


POST_COMMENT_RECONCILIATION_SQL = f"""
WITH {FIRST_POSTS_SQL},
c AS (SELECT link_id, count(DISTINCT id) AS n FROM comment_rows WHERE id IS NOT NULL GROUP BY link_id)
SELECT fp.id, fp.num_comments AS reported, coalesce(c.n, 0) AS counted,
       fp.num_comments - coalesce(c.n, 0) AS difference
FROM fp LEFT JOIN c ON c.link_id = 't3_' || fp.id
"""


def thread_participation(comments: DataFrame, posts: DataFrame) -> DataFrame:
    """link_id, comments, commenters, op_comments (comments by the post's author).

    Comments are first counted per (thread, author); the original poster is then
    matched with an equi-join on both thread and author, so the join key is unique
    on the post side and never concentrates a megathread in one task.
    """
    per_author = (_threads(comments).groupBy("link_id", "author")
                  .agg(F.count(F.lit(1)).alias("n")))
    op = (first_wins_nonnull(posts.select("seq", "id", "author"), "id", "seq")
          .where(is_active_author())
          .select(t3("id").alias("link_id"), "author", F.lit(1).alias("_op")))
    marked = per_author.join(op, ["link_id", "author"], "left")
    return (marked.groupBy("link_id")
            .agg(F.sum("n").cast("long").alias("comments"),
                 F.count_if(is_active_author()).alias("commenters"),
                 F.coalesce(F.sum(F.when(F.col("_op") == 1, F.col("n"))), F.lit(0))
                 .cast("long").alias("op_comments")))


THREAD_PARTICIPATION_SQL = f"""
WITH {FIRST_POSTS_SQL},
c AS (SELECT * FROM comment_rows WHERE link_id IS NOT NULL AND link_id <> '')
SELECT c.link_id, count(*) AS comments,
       count(DISTINCT CASE WHEN {ACTIVE_SQL.replace('author', 'c.author')} THEN c.author END) AS commenters,
       count(*) FILTER (WHERE {ACTIVE_SQL.replace('author', 'c.author')} AND c.author = fp.author)
         AS op_comments
FROM c LEFT JOIN fp ON c.link_id = 't3_' || fp.id
GROUP BY c.link_id
"""


def reply_edges(comments: DataFrame) -> DataFrame:
    """author, replied_to, replies: replies between distinct active authors.

    Comments are deduplicated by id (first row wins, null ids dropped).  Replies
    are pre-counted per (parent id, author) before the parent lookup, so a comment
    with a flood of replies is a few rows at the join.
    """
    first = first_wins_nonnull(comments.select("seq", "id", "author", "parent_id"), "id", "seq")
    replies = (first.where(is_active_author() & F.col("parent_id").startswith("t1_"))
               .groupBy(t1_target("parent_id").alias("pid"), "author")
               .agg(F.count(F.lit(1)).alias("n")))
    parents = first.where(is_active_author()).select(F.col("id").alias("pid"),
                                                     F.col("author").alias("replied_to"))
    return (replies.join(parents, "pid")
            .where(F.col("author") != F.col("replied_to"))
            .groupBy("author", "replied_to").agg(F.sum("n").cast("long").alias("replies")))


REPLY_PAIRS_SQL = f"""
WITH {FIRST_COMMENTS_SQL}
SELECT c.author, p.author AS replied_to, count(*) AS replies
FROM fc c JOIN fc p ON c.parent_id = 't1_' || p.id
WHERE {ACTIVE_SQL.replace('author', 'c.author')} AND {ACTIVE_SQL.replace('author', 'p.author')}
  AND c.author <> p.author
GROUP BY 1, 2
"""


def first_reply_latency(posts: DataFrame, comments: DataFrame) -> DataFrame:
    """id, subreddit, latency_seconds from posting to the first comment."""
    first = (first_wins_nonnull(posts.select("seq", "id", "subreddit", "created_utc"), "id", "seq")
             .where(F.col("created_utc").isNotNull()))
    earliest = (comments.where(F.col("created_utc").isNotNull() & F.col("link_id").startswith("t3_"))
                .groupBy("link_id").agg(F.min("created_utc").alias("_first")))
    return (first.withColumn("link_id", t3("id")).join(earliest, "link_id")
            .select("id", "subreddit",
                    (F.col("_first") - F.col("created_utc")).alias("latency_seconds")))


FIRST_REPLY_LATENCY_SQL = f"""
WITH {FIRST_POSTS_SQL},
c AS (SELECT link_id, min(created_utc) AS m FROM comment_rows
      WHERE created_utc IS NOT NULL GROUP BY link_id)
SELECT fp.id, fp.subreddit, c.m - fp.created_utc AS latency_seconds
FROM fp JOIN c ON c.link_id = 't3_' || fp.id WHERE fp.created_utc IS NOT NULL
"""


def controversial_threads(comments: DataFrame, min_comments: int = 20) -> DataFrame:
    """link_id, comments, controversial, share for threads with enough labelled comments."""
    labelled = _threads(comments).where(F.col("controversiality").isin(0, 1))
    return (labelled.groupBy("link_id")
            .agg(F.count(F.lit(1)).alias("comments"),
                 F.count_if(F.col("controversiality") == 1).alias("controversial"))
            .where(F.col("comments") >= min_comments)
            .withColumn("share", F.col("controversial") / F.col("comments")))


CONTROVERSIAL_THREADS_SQL = """
SELECT link_id, count(*) AS comments, count(*) FILTER (WHERE controversiality = 1) AS controversial,
       (count(*) FILTER (WHERE controversiality = 1)) / count(*) AS share
FROM comment_rows
WHERE controversiality IN (0, 1) AND link_id IS NOT NULL AND link_id <> ''
GROUP BY link_id HAVING count(*) >= 20
"""



def thread_lifetime(comments: DataFrame, posts: DataFrame) -> DataFrame:
    """link_id, comments, first_comment, last_comment, span_hours, post_created per thread.

    Comments are aggregated per thread first; the thread's post (first row per
    id) is then joined on its unique link key.
    """
    spans = (_threads(comments).groupBy("link_id")
             .agg(F.count(F.lit(1)).alias("comments"),
                  F.min("created_utc").alias("first_comment"),
                  F.max("created_utc").alias("last_comment")))
    first = first_wins_nonnull(posts.select("seq", "id", "created_utc"), "id", "seq")
    created = first.select(t3("id").alias("link_id"), F.col("created_utc").alias("post_created"))
    return (spans.join(created, "link_id", "left")
            .select("link_id", "comments", "first_comment", "last_comment",
                    ((F.col("last_comment") - F.col("first_comment")) / F.lit(3600.0))
                    .alias("span_hours"), "post_created"))


THREAD_LIFETIME_SQL = f"""
WITH {FIRST_POSTS_SQL},
t AS (SELECT link_id, count(*) AS comments, min(created_utc) AS first_comment,
             max(created_utc) AS last_comment
      FROM comment_rows WHERE link_id IS NOT NULL AND link_id <> '' GROUP BY link_id)
SELECT t.link_id, t.comments, t.first_comment, t.last_comment,
       (t.last_comment - t.first_comment) / 3600.0 AS span_hours, fp.created_utc AS post_created
FROM t LEFT JOIN fp ON t.link_id = 't3_' || fp.id
"""
