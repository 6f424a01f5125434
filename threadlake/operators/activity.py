"""Activity over time and per community: days, months, hours, sessions, cohorts.

Calendar values come from ``threadlake.functions.common`` and are UTC.  Every
per-author computation either aggregates (with a map-side partial step) or works
on rows already bounded per author (months, days, partial sessions), so a hot
author never lands whole in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from threadlake.functions.common import (DELETED, REMOVED, is_active_author, iso_weekday,
                                         month_index, utc_date, utc_hour, utc_month)
from threadlake.operators.words import words

ACTIVE_SQL = "author IS NOT NULL AND author NOT IN ('', '[deleted]')"
DAY_SQL = "(DATE '1970-01-01' + CAST(floor(created_utc / 86400) AS INTEGER))"
MONTH_SQL = f"strftime({DAY_SQL}, '%Y-%m')"


def daily_activity(comments: DataFrame, posts: DataFrame) -> DataFrame:
    """day, subreddit, comments, posts, active_authors (distinct over both tables)."""
    def side(df, is_comment):
        return (df.where(F.col("created_utc").isNotNull() & F.col("subreddit").isNotNull())
                .select(utc_date().alias("day"), "subreddit", "author",
                        F.lit(is_comment).alias("_c")))
    both = side(comments, 1).unionByName(side(posts, 0))
    return (both.groupBy("day", "subreddit")
            .agg(F.sum("_c").cast("long").alias("comments"),
                 F.sum(1 - F.col("_c")).cast("long").alias("posts"),
                 F.countDistinct(F.when(is_active_author(), F.col("author"))).alias("active_authors")))


DAILY_ACTIVITY_SQL = f"""
WITH u AS (
  SELECT {DAY_SQL} AS day, subreddit, author, 1 AS c FROM comment_rows
  WHERE created_utc IS NOT NULL AND subreddit IS NOT NULL
  UNION ALL
  SELECT {DAY_SQL} AS day, subreddit, author, 0 AS c FROM post_rows
  WHERE created_utc IS NOT NULL AND subreddit IS NOT NULL)
SELECT day, subreddit, CAST(sum(c) AS BIGINT) AS comments, CAST(sum(1 - c) AS BIGINT) AS posts,
       count(DISTINCT CASE WHEN {ACTIVE_SQL} THEN author END) AS active_authors
FROM u GROUP BY day, subreddit
"""


def _active_months(comments: DataFrame, posts: DataFrame) -> DataFrame:
    """Distinct (author, month) pairs of active authors over both tables."""
    def side(df):
        return (df.where(is_active_author() & F.col("created_utc").isNotNull())
                .select("author", utc_month().alias("month")))
    return side(comments).unionByName(side(posts)).distinct()


def monthly_active_authors(comments: DataFrame, posts: DataFrame) -> DataFrame:
    """month, active_authors, new_authors (whose first active month it is)."""
    pairs = _active_months(comments, posts)
    active = pairs.groupBy("month").agg(F.count(F.lit(1)).alias("active_authors"))
    new = (pairs.groupBy("author").agg(F.min("month").alias("month"))
           .groupBy("month").agg(F.count(F.lit(1)).alias("new_authors")))
    return (active.join(new, "month", "left")
            .select("month", "active_authors",
                    F.coalesce("new_authors", F.lit(0)).cast("long").alias("new_authors")))


ACTIVE_MONTHS_SQL = f"""
pairs AS (
  SELECT DISTINCT author, {MONTH_SQL} AS month FROM (
    SELECT author, created_utc FROM comment_rows UNION ALL SELECT author, created_utc FROM post_rows)
  WHERE {ACTIVE_SQL} AND created_utc IS NOT NULL)
"""

MONTHLY_ACTIVE_AUTHORS_SQL = f"""
WITH {ACTIVE_MONTHS_SQL},
firsts AS (SELECT author, min(month) AS month FROM pairs GROUP BY author)
SELECT a.month, a.n AS active_authors, coalesce(f.n, 0) AS new_authors
FROM (SELECT month, count(*) AS n FROM pairs GROUP BY month) a
LEFT JOIN (SELECT month, count(*) AS n FROM firsts GROUP BY month) f ON a.month = f.month
"""


def author_first_last_seen(comments: DataFrame, posts: DataFrame) -> DataFrame:
    """author, first_seen, last_seen, active_days, communities, comments, posts."""
    def side(df, is_comment):
        return (df.where(is_active_author())
                .select("author", "created_utc", "subreddit", F.lit(is_comment).alias("_c")))
    both = side(comments, 1).unionByName(side(posts, 0))
    # Pre-aggregate to (author, day, community) so the distinct counts run on few rows.
    pre = (both.groupBy("author", utc_date().alias("day"), "subreddit")
           .agg(F.min("created_utc").alias("lo"), F.max("created_utc").alias("hi"),
                F.sum("_c").alias("c"), F.sum(1 - F.col("_c")).alias("p")))
    return (pre.groupBy("author")
            .agg(F.min("lo").alias("first_seen"), F.max("hi").alias("last_seen"),
                 F.countDistinct("day").alias("active_days"),
                 F.countDistinct("subreddit").alias("communities"),
                 F.sum("c").cast("long").alias("comments"),
                 F.sum("p").cast("long").alias("posts")))


AUTHOR_FIRST_LAST_SEEN_SQL = f"""
WITH u AS (
  SELECT author, created_utc, subreddit, 1 AS c FROM comment_rows WHERE {ACTIVE_SQL}
  UNION ALL
  SELECT author, created_utc, subreddit, 0 AS c FROM post_rows WHERE {ACTIVE_SQL})
SELECT author, min(created_utc) AS first_seen, max(created_utc) AS last_seen,
       count(DISTINCT {DAY_SQL}) AS active_days, count(DISTINCT subreddit) AS communities,
       CAST(sum(c) AS BIGINT) AS comments, CAST(sum(1 - c) AS BIGINT) AS posts
FROM u GROUP BY author
"""


def top_authors_per_community(comments: DataFrame, n: int = 10) -> DataFrame:
    """subreddit, rank, author, comments: the ``n`` most active commenters per community.

    The ``row_number() <= n`` filter plans as a partial WindowGroupLimit, so each
    task forwards at most ``n`` authors per community to the shuffle.
    """
    counts = (comments.where(is_active_author() & F.col("subreddit").isNotNull())
              .groupBy("subreddit", "author").agg(F.count(F.lit(1)).alias("comments")))
    w = Window.partitionBy("subreddit").orderBy(F.col("comments").desc(), F.col("author").asc())
    return (counts.withColumn("rank", F.row_number().over(w).cast("long"))
            .where(F.col("rank") <= n)
            .select("subreddit", "rank", "author", "comments"))


TOP_AUTHORS_PER_COMMUNITY_SQL = f"""
SELECT subreddit, rank, author, comments FROM (
  SELECT subreddit, author, count(*) AS comments,
         row_number() OVER (PARTITION BY subreddit ORDER BY count(*) DESC, author) AS rank
  FROM comment_rows WHERE {ACTIVE_SQL} AND subreddit IS NOT NULL
  GROUP BY subreddit, author)
WHERE rank <= 10
"""


def activity_by_hour_of_week(comments: DataFrame) -> DataFrame:
    """weekday (1 Monday .. 7 Sunday), hour (0-23), comments."""
    return (comments.where(F.col("created_utc").isNotNull())
            .groupBy(iso_weekday().alias("weekday"), utc_hour().alias("hour"))
            .agg(F.count(F.lit(1)).alias("comments")))


ACTIVITY_BY_HOUR_OF_WEEK_SQL = f"""
SELECT CAST(isodow({DAY_SQL}) AS BIGINT) AS weekday,
       CAST(((created_utc % 86400 + 86400) % 86400) // 3600 AS BIGINT) AS hour,
       count(*) AS comments
FROM comment_rows WHERE created_utc IS NOT NULL GROUP BY 1, 2
"""


def deleted_content_rates(comments: DataFrame) -> DataFrame:
    """month, comments, deleted_author, body_deleted, body_removed."""
    return (comments.where(F.col("created_utc").isNotNull())
            .groupBy(utc_month().alias("month"))
            .agg(F.count(F.lit(1)).alias("comments"),
                 F.count_if(F.col("author") == DELETED).alias("deleted_author"),
                 F.count_if(F.col("body") == DELETED).alias("body_deleted"),
                 F.count_if(F.col("body") == REMOVED).alias("body_removed")))


DELETED_CONTENT_RATES_SQL = f"""
SELECT {MONTH_SQL} AS month, count(*) AS comments,
       count(*) FILTER (WHERE author = '[deleted]') AS deleted_author,
       count(*) FILTER (WHERE body = '[deleted]') AS body_deleted,
       count(*) FILTER (WHERE body = '[removed]') AS body_removed
FROM comment_rows WHERE created_utc IS NOT NULL GROUP BY 1
"""


def edited_share(comments: DataFrame) -> DataFrame:
    """subreddit, comments, edited, share of comments with edited not 0."""
    return (comments.where(F.col("subreddit").isNotNull() & F.col("edited").isNotNull())
            .groupBy("subreddit")
            .agg(F.count(F.lit(1)).alias("comments"),
                 F.count_if(F.col("edited") != 0).alias("edited"))
            .withColumn("share", F.col("edited") / F.col("comments")))


EDITED_SHARE_SQL = """
SELECT subreddit, count(*) AS comments, count(*) FILTER (WHERE edited <> 0) AS edited,
       (count(*) FILTER (WHERE edited <> 0)) / count(*) AS share
FROM comment_rows WHERE subreddit IS NOT NULL AND edited IS NOT NULL GROUP BY subreddit
"""


def body_length_by_community(comments: DataFrame) -> DataFrame:
    """subreddit, comments, mean_chars, max_chars (code points) of live comment bodies."""
    live = comments.where(F.col("subreddit").isNotNull() & F.col("body").isNotNull()
                          & ~F.col("body").isin(DELETED, REMOVED))
    return (live.groupBy("subreddit")
            .agg(F.count(F.lit(1)).alias("comments"),
                 F.avg(F.length("body")).alias("mean_chars"),
                 F.max(F.length("body")).cast("long").alias("max_chars")))


BODY_LENGTH_BY_COMMUNITY_SQL = """
SELECT subreddit, count(*) AS comments, avg(length(body)) AS mean_chars,
       CAST(max(length(body)) AS BIGINT) AS max_chars
FROM comment_rows
WHERE subreddit IS NOT NULL AND body IS NOT NULL AND body NOT IN ('[deleted]', '[removed]')
GROUP BY subreddit
"""


def keyword_mentions(comments: DataFrame, term: str = "Ωmega") -> DataFrame:
    """month, mentions: comments whose body has ``term`` as a word, case-insensitively."""
    hits = comments.where(F.col("created_utc").isNotNull()
                          & F.array_contains(words("body"), F.lower(F.lit(term))))
    return hits.groupBy(utc_month().alias("month")).agg(F.count(F.lit(1)).alias("mentions"))


KEYWORD_MENTIONS_SQL = f"""
SELECT {MONTH_SQL} AS month, count(*) AS mentions FROM comment_rows
WHERE created_utc IS NOT NULL
  AND list_contains([lower(w) FOR w IN regexp_extract_all(body, '[\\p{{L}}\\p{{N}}]+')], 'ωmega')
GROUP BY 1
"""


def sessionize_author_activity(comments: DataFrame, gap: int = 1800) -> DataFrame:
    """author, session_start, session_end, comments; sessions split by silences over ``gap``.

    Three bounded steps instead of one window over each author's whole history:
    1. count rows per (author, second), which collapses repeats;
    2. sessionize within each (author, UTC day) - at most 86,400 rows each;
    3. stitch day-level pieces per author: a piece joins the previous one when the
       silence between them is at most ``gap``.  An author has at most a few
       pieces per day, so step 3 is bounded by the time span, not by row count.
    """
    times = (comments.where(is_active_author() & F.col("created_utc").isNotNull())
             .groupBy("author", "created_utc").agg(F.count(F.lit(1)).alias("n"))
             .withColumn("_day", F.floor(F.col("created_utc") / F.lit(86400))))
    by_day = Window.partitionBy("author", "_day").orderBy("created_utc")
    pieces = (times
              .withColumn("_new", F.coalesce(
                  (F.col("created_utc") - F.lag("created_utc").over(by_day) > gap).cast("int"),
                  F.lit(1)))
              .withColumn("_piece", F.sum("_new").over(by_day))
              .groupBy("author", "_day", "_piece")
              .agg(F.min("created_utc").alias("lo"), F.max("created_utc").alias("hi"),
                   F.sum("n").alias("n")))
    by_author = Window.partitionBy("author").orderBy("lo")
    return (pieces
            .withColumn("_new", F.coalesce(
                (F.col("lo") - F.lag("hi").over(by_author) > gap).cast("int"), F.lit(1)))
            .withColumn("_session", F.sum("_new").over(by_author))
            .groupBy("author", "_session")
            .agg(F.min("lo").alias("session_start"), F.max("hi").alias("session_end"),
                 F.sum("n").cast("long").alias("comments"))
            .drop("_session"))


SESSIONIZE_AUTHOR_ACTIVITY_SQL = f"""
WITH t AS (SELECT author, created_utc,
                  CASE WHEN created_utc - lag(created_utc) OVER (PARTITION BY author ORDER BY created_utc)
                            <= 1800 THEN 0 ELSE 1 END AS brk
           FROM comment_rows WHERE {ACTIVE_SQL} AND created_utc IS NOT NULL),
s AS (SELECT author, created_utc,
             sum(brk) OVER (PARTITION BY author ORDER BY created_utc
                            ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sid FROM t)
SELECT author, min(created_utc) AS session_start, max(created_utc) AS session_end,
       count(*) AS comments
FROM s GROUP BY author, sid
"""


def author_cohort_retention(comments: DataFrame, posts: DataFrame) -> DataFrame:
    """cohort (first active month), months_since, authors active that month."""
    def side(df):
        return (df.where(is_active_author() & F.col("created_utc").isNotNull())
                .select("author", utc_month().alias("month"), month_index().alias("_m")))
    pairs = side(comments).unionByName(side(posts)).distinct()
    # At most one row per author and month, so this window is bounded per author.
    first = Window.partitionBy("author")
    return (pairs.withColumn("cohort", F.min("month").over(first))
            .withColumn("months_since", (F.col("_m") - F.min("_m").over(first)).cast("long"))
            .groupBy("cohort", "months_since").agg(F.count(F.lit(1)).alias("authors")))


AUTHOR_COHORT_RETENTION_SQL = f"""
WITH pairs AS (
  SELECT DISTINCT author, {MONTH_SQL} AS month,
         year({DAY_SQL}) * 12 + month({DAY_SQL}) - 1 AS m
  FROM (SELECT author, created_utc FROM comment_rows UNION ALL
        SELECT author, created_utc FROM post_rows)
  WHERE {ACTIVE_SQL} AND created_utc IS NOT NULL),
c AS (SELECT author, min(month) AS cohort, min(m) AS m0 FROM pairs GROUP BY author)
SELECT c.cohort, CAST(p.m - c.m0 AS BIGINT) AS months_since, count(*) AS authors
FROM pairs p JOIN c ON p.author = c.author GROUP BY 1, 2
"""


def _trim(col):
    return F.regexp_replace(col, r"(?U)^\s+|\s+$", "")


def author_flair_latest(comments: DataFrame) -> DataFrame:
    """author, flair (trimmed), as_of: each author's most recent non-blank flair.

    A max over (created_utc, seq, flair) per author is an aggregate with a
    map-side partial step, unlike a per-author window.
    """
    cand = (comments.where(is_active_author() & F.col("created_utc").isNotNull())
            .withColumn("_flair", _trim(F.col("author_flair_text")))
            .where(F.col("_flair") != ""))
    best = cand.groupBy("author").agg(F.max(F.struct("created_utc", "seq", "_flair")).alias("b"))
    return best.select("author", F.col("b._flair").alias("flair"), F.col("b.created_utc").alias("as_of"))


AUTHOR_FLAIR_LATEST_SQL = f"""
SELECT author, flair, as_of FROM (
  SELECT author, regexp_replace(author_flair_text, '^\\s+|\\s+$', '', 'g') AS flair,
         created_utc AS as_of,
         row_number() OVER (PARTITION BY author ORDER BY created_utc DESC, seq DESC) AS rn
  FROM comment_rows
  WHERE {ACTIVE_SQL} AND created_utc IS NOT NULL
    AND regexp_replace(author_flair_text, '^\\s+|\\s+$', '', 'g') <> '')
WHERE rn = 1
"""


def activity_summary_by_community(comments: DataFrame, posts: DataFrame) -> DataFrame:
    """subreddit, author, comments, comments_on_unique_posts, posts per community."""
    c = (comments.where(is_active_author() & F.col("subreddit").isNotNull()
                        & F.col("link_id").isNotNull() & (F.col("link_id") != ""))
         .groupBy("subreddit", "author")
         .agg(F.count(F.lit(1)).alias("comments"),
              F.countDistinct("link_id").alias("comments_on_unique_posts")))
    p = (posts.where(is_active_author() & F.col("subreddit").isNotNull())
         .groupBy("subreddit", "author").agg(F.count(F.lit(1)).alias("posts")))
    return (c.join(p, ["subreddit", "author"], "full_outer")
            .select("subreddit", "author",
                    F.coalesce("comments", F.lit(0)).cast("long").alias("comments"),
                    F.coalesce("comments_on_unique_posts", F.lit(0)).cast("long")
                    .alias("comments_on_unique_posts"),
                    F.coalesce("posts", F.lit(0)).cast("long").alias("posts")))


ACTIVITY_SUMMARY_BY_COMMUNITY_SQL = f"""
WITH c AS (SELECT subreddit, author, count(*) AS n, count(DISTINCT link_id) AS u
           FROM comment_rows WHERE {ACTIVE_SQL} AND subreddit IS NOT NULL
             AND link_id IS NOT NULL AND link_id <> '' GROUP BY 1, 2),
p AS (SELECT subreddit, author, count(*) AS n FROM post_rows
      WHERE {ACTIVE_SQL} AND subreddit IS NOT NULL GROUP BY 1, 2)
SELECT coalesce(c.subreddit, p.subreddit) AS subreddit, coalesce(c.author, p.author) AS author,
       coalesce(c.n, 0) AS comments, coalesce(c.u, 0) AS comments_on_unique_posts,
       coalesce(p.n, 0) AS posts
FROM c FULL OUTER JOIN p ON c.subreddit = p.subreddit AND c.author = p.author
"""


def comment_edit_latency(comments: DataFrame) -> DataFrame:
    """subreddit, edits, mean_seconds, max_seconds from creation to the recorded edit time.

    Only comments whose ``edited`` value is an edit time (greater than 1; 0 means
    not edited and 1 edited at an unknown time) and that have a creation time.
    """
    timed = comments.where(F.col("subreddit").isNotNull() & F.col("created_utc").isNotNull()
                           & (F.col("edited") > 1))
    latency = F.col("edited") - F.col("created_utc")
    return (timed.groupBy("subreddit")
            .agg(F.count(F.lit(1)).alias("edits"), F.avg(latency).alias("mean_seconds"),
                 F.max(latency).alias("max_seconds")))


COMMENT_EDIT_LATENCY_SQL = """
SELECT subreddit, count(*) AS edits, avg(edited - created_utc) AS mean_seconds,
       max(edited - created_utc) AS max_seconds
FROM comment_rows
WHERE subreddit IS NOT NULL AND created_utc IS NOT NULL AND edited > 1
GROUP BY subreddit
"""
