"""Per-author counts and the three activity summaries.

The summaries answer "who comments on the most distinct posts" with different
rules: the activity summary keeps only real authors and linked comments, the user
summary keeps every non-null author of the cleaned files, and the table summary
works on the keyed (deduplicated) tables where a null author is one more user.

Every aggregate is a hash aggregate with a map-side partial step, so a hot author
is pre-counted in each task before the shuffle.  Distinct counts plan in two
steps (author+value, then author), which also spreads a hot author's values.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threadlake.functions.common import is_active_author
from threadlake.operators.dedup import first_wins
from threadlake.operators.ranking import rank_rows


def linked_active_comments(comments: DataFrame) -> DataFrame:
    """Comments by a real author that point at a post (link_id not null or empty)."""
    return comments.where(is_active_author("author")
                          & F.col("link_id").isNotNull() & (F.col("link_id") != ""))


def comment_counts(comments: DataFrame) -> DataFrame:
    """author, comment_count, unique_posts (distinct link_id) per active author."""
    return (linked_active_comments(comments)
            .groupBy("author")
            .agg(F.count(F.lit(1)).alias("comment_count"),
                 F.countDistinct("link_id").alias("unique_posts")))


COMMENT_COUNTS_SQL = """
SELECT author, count(*) AS comment_count, count(DISTINCT link_id) AS unique_posts
FROM comment_rows
WHERE author IS NOT NULL AND author NOT IN ('', '[deleted]')
  AND link_id IS NOT NULL AND link_id <> ''
GROUP BY author
"""


def post_counts(posts: DataFrame) -> DataFrame:
    """author, post_count per active author (repeated rows count again)."""
    return (posts.where(is_active_author("author"))
            .groupBy("author")
            .agg(F.count(F.lit(1)).alias("post_count")))


POST_COUNTS_SQL = """
SELECT author, count(*) AS post_count
FROM post_rows
WHERE author IS NOT NULL AND author NOT IN ('', '[deleted]')
GROUP BY author
"""


def merge_counts(comment_counts_df: DataFrame, post_counts_df: DataFrame) -> DataFrame:
    """Full outer merge of the two count tables; a missing side counts 0."""
    return (comment_counts_df.join(post_counts_df, "author", "full_outer")
            .select("author",
                    F.coalesce("comment_count", F.lit(0)).cast("long").alias("comments"),
                    F.coalesce("unique_posts", F.lit(0)).cast("long").alias("comments_on_unique_posts"),
                    F.coalesce("post_count", F.lit(0)).cast("long").alias("posts")))


def summary_order():
    """Most distinct posts first; ties by author in code point order."""
    return (F.col("comments_on_unique_posts").desc(), F.col("author").asc())


def activity_summary(comments: DataFrame, posts: DataFrame) -> DataFrame:
    """author, comments, comments_on_unique_posts, posts, rank (1 = most distinct posts)."""
    merged = merge_counts(comment_counts(comments), post_counts(posts))
    return rank_rows(merged, summary_order(), "rank")


ACTIVITY_SUMMARY_SQL = f"""
WITH c AS ({COMMENT_COUNTS_SQL}), p AS ({POST_COUNTS_SQL}),
m AS (
  SELECT coalesce(c.author, p.author) AS author,
         coalesce(c.comment_count, 0) AS comments,
         coalesce(c.unique_posts, 0) AS comments_on_unique_posts,
         coalesce(p.post_count, 0) AS posts
  FROM c FULL OUTER JOIN p ON c.author = p.author)
SELECT author, comments, comments_on_unique_posts, posts,
       row_number() OVER (ORDER BY comments_on_unique_posts DESC, author ASC) AS rank
FROM m
"""


def user_summary_groups(comments: DataFrame, posts: DataFrame) -> DataFrame:
    """Per-author counts of the cleaned files, null author kept as its own group(s).

    The null-author groups carry the rows that belong to no user; they are kept so
    that dataset totals can be summed from this one small table.
    """
    c = (comments.groupBy("author")
         .agg(F.count(F.lit(1)).alias("num_comments"),
              F.countDistinct("link_id").alias("num_comments_unique_posts")))
    p = (posts.groupBy("author")
         .agg(F.count(F.lit(1)).alias("num_posts"),
              F.countDistinct("id").alias("num_posts_unique")))
    return (c.join(p, "author", "full_outer")
            .select(F.col("author").alias("user"),
                    F.coalesce("num_comments", F.lit(0)).cast("long").alias("num_comments"),
                    F.coalesce("num_comments_unique_posts", F.lit(0)).cast("long")
                    .alias("num_comments_unique_posts"),
                    F.coalesce("num_posts", F.lit(0)).cast("long").alias("num_posts"),
                    F.coalesce("num_posts_unique", F.lit(0)).cast("long").alias("num_posts_unique")))


def user_summary(comments: DataFrame, posts: DataFrame) -> DataFrame:
    """user, num_comments, num_comments_unique_posts, num_posts, num_posts_unique."""
    return user_summary_groups(comments, posts).where(F.col("user").isNotNull())


USER_SUMMARY_SQL = """
WITH c AS (SELECT author, count(*) AS n, count(DISTINCT link_id) AS u
           FROM comment_rows WHERE author IS NOT NULL GROUP BY author),
p AS (SELECT author, count(*) AS n, count(DISTINCT id) AS u
      FROM post_rows WHERE author IS NOT NULL GROUP BY author)
SELECT coalesce(c.author, p.author) AS "user",
       coalesce(c.n, 0) AS num_comments, coalesce(c.u, 0) AS num_comments_unique_posts,
       coalesce(p.n, 0) AS num_posts, coalesce(p.u, 0) AS num_posts_unique
FROM c FULL OUTER JOIN p ON c.author = p.author
"""


def loaded_comments(comments: DataFrame) -> DataFrame:
    """The keyed comments table: first row per non-null id, every null-id row."""
    return first_wins(comments, "id", "seq")


def loaded_posts(posts: DataFrame) -> DataFrame:
    """The keyed posts table: first row per non-null id, every null-id row."""
    return first_wins(posts, "id", "seq")


def table_summary_groups(comments: DataFrame, posts: DataFrame) -> DataFrame:
    """Per-author counts over the keyed tables, with row totals per author.

    A null author is a user whose counts are 0, because null equals no author.
    ``comment_rows_n`` and ``post_rows_n`` keep the raw row counts for totals.
    """
    return keyed_summary_groups(loaded_comments(comments.select("seq", "id", "author", "link_id")),
                                loaded_posts(posts.select("seq", "id", "author")))


def keyed_summary_groups(lc: DataFrame, lp: DataFrame) -> DataFrame:
    """As :func:`table_summary_groups`, for tables that hold every id once already."""
    c = (lc.groupBy("author")
         .agg(F.count(F.lit(1)).alias("comment_rows_n"),
              F.countDistinct("link_id").alias("num_comments_unique_posts")))
    p = (lp.groupBy("author")
         .agg(F.count(F.lit(1)).alias("post_rows_n"),
              F.countDistinct("id").alias("num_posts_unique")))
    joined = c.join(p, c["author"].eqNullSafe(p["author"]), "full_outer")
    user = F.coalesce(c["author"], p["author"])

    def zero_if_null(col):
        return F.when(user.isNull(), F.lit(0)).otherwise(F.coalesce(col, F.lit(0))).cast("long")

    return joined.select(
        user.alias("user"),
        zero_if_null(F.col("comment_rows_n")).alias("num_comments"),
        zero_if_null(F.col("num_comments_unique_posts")).alias("num_comments_unique_posts"),
        zero_if_null(F.col("num_posts_unique")).alias("num_posts_unique"),
        F.coalesce(F.col("comment_rows_n"), F.lit(0)).cast("long").alias("comment_rows_n"),
        F.coalesce(F.col("post_rows_n"), F.lit(0)).cast("long").alias("post_rows_n"))


def user_summary_from_tables(comments: DataFrame, posts: DataFrame) -> DataFrame:
    """user, num_comments, num_comments_unique_posts, num_posts_unique over keyed tables."""
    return table_summary_groups(comments, posts).drop("comment_rows_n", "post_rows_n")


LOADED_TABLES_SQL = """
lc AS (SELECT * FROM comment_rows
       QUALIFY id IS NULL OR row_number() OVER (PARTITION BY id ORDER BY seq) = 1),
lp AS (SELECT * FROM post_rows
       QUALIFY id IS NULL OR row_number() OVER (PARTITION BY id ORDER BY seq) = 1)
"""

USER_SUMMARY_FROM_TABLES_SQL = f"""
WITH {LOADED_TABLES_SQL},
users AS (SELECT author FROM lc UNION SELECT author FROM lp),
c AS (SELECT author, count(*) AS n, count(DISTINCT link_id) AS u FROM lc GROUP BY author),
p AS (SELECT author, count(DISTINCT id) AS u FROM lp GROUP BY author)
SELECT users.author AS "user",
       coalesce(c.n, 0) AS num_comments, coalesce(c.u, 0) AS num_comments_unique_posts,
       coalesce(p.u, 0) AS num_posts_unique
FROM users LEFT JOIN c ON users.author = c.author LEFT JOIN p ON users.author = p.author
"""


def distinct_authors(comments: DataFrame, posts: DataFrame) -> DataFrame:
    """table_name, author, rows: every distinct author value of each file, null included."""
    c = comments.groupBy("author").agg(F.count(F.lit(1)).alias("rows"))
    p = posts.groupBy("author").agg(F.count(F.lit(1)).alias("rows"))
    return (c.select(F.lit("comment_rows").alias("table_name"), "author", "rows")
            .unionByName(p.select(F.lit("post_rows").alias("table_name"), "author", "rows")))


DISTINCT_AUTHORS_SQL = """
SELECT 'comment_rows' AS table_name, author, count(*) AS rows FROM comment_rows GROUP BY author
UNION ALL
SELECT 'post_rows' AS table_name, author, count(*) AS rows FROM post_rows GROUP BY author
"""


def single_row(metrics: dict) -> DataFrame:
    """Combine one-row, one-value aggregates into a single row without a cross join.

    Each metric becomes a (name, value) row; a global aggregate pivots them into
    columns in the order given.
    """
    parts = [df.select(F.lit(name).alias("_metric"), F.col(df.columns[0]).cast("long").alias("_value"))
             for name, df in metrics.items()]
    stacked = parts[0]
    for part in parts[1:]:
        stacked = stacked.unionByName(part)
    return stacked.agg(*[F.max(F.when(F.col("_metric") == name, F.col("_value"))).alias(name)
                         for name in metrics])


def dataset_totals(comments: DataFrame, posts: DataFrame) -> DataFrame:
    """Row and user totals before and after key deduplication, as one row."""
    c = comments.select("seq", "id", "author")
    p = posts.select("seq", "id", "author")
    authors = c.select("author").unionByName(p.select("author"))
    loaded_authors = (loaded_comments(c).select("author")
                      .unionByName(loaded_posts(p).select("author")))

    def loaded_rows(df):
        # Per non-null id one row survives, and every null-id row does.
        return df.agg((F.countDistinct("id") + F.count_if(F.col("id").isNull())).alias("n"))

    return single_row({
        "comment_rows_total": c.agg(F.count(F.lit(1))),
        "post_rows_total": p.agg(F.count(F.lit(1))),
        "users": authors.agg(F.countDistinct("author")),
        "comments_loaded": loaded_rows(c),
        "posts_loaded": loaded_rows(p),
        # Distinct non-null authors, plus one when a null author survives loading.
        "users_loaded": loaded_authors.agg(
            (F.countDistinct("author")
             + F.coalesce(F.max(F.col("author").isNull().cast("int")), F.lit(0))).alias("n")),
    })


DATASET_TOTALS_SQL = f"""
WITH {LOADED_TABLES_SQL}
SELECT (SELECT count(*) FROM comment_rows) AS comment_rows_total,
       (SELECT count(*) FROM post_rows) AS post_rows_total,
       (SELECT count(DISTINCT author) FROM (SELECT author FROM comment_rows UNION ALL
                                            SELECT author FROM post_rows)) AS users,
       (SELECT count(*) FROM lc) AS comments_loaded,
       (SELECT count(*) FROM lp) AS posts_loaded,
       (SELECT count(*) FROM (SELECT author FROM lc UNION SELECT author FROM lp)) AS users_loaded
"""


def lookup_author(comments: DataFrame, posts: DataFrame, author: str = "NA") -> DataFrame:
    """Every comment and post whose author equals ``author`` exactly."""
    c = comments.where(F.col("author") == F.lit(author)).select(
        F.lit("comment").alias("kind"), "seq", "id", "link_id", "created_utc", "score")
    p = posts.where(F.col("author") == F.lit(author)).select(
        F.lit("post").alias("kind"), "seq", "id", F.lit(None).cast("string").alias("link_id"),
        "created_utc", "score")
    return c.unionByName(p)


LOOKUP_AUTHOR_SQL = """
SELECT 'comment' AS kind, seq, id, link_id, created_utc, score FROM comment_rows WHERE author = 'NA'
UNION ALL
SELECT 'post' AS kind, seq, id, CAST(NULL AS VARCHAR) AS link_id, created_utc, score
FROM post_rows WHERE author = 'NA'
"""


DEDUP_COMMENTS_FIRST_WINS_SQL = """
SELECT * FROM comment_rows
QUALIFY id IS NULL OR row_number() OVER (PARTITION BY id ORDER BY seq) = 1
"""
