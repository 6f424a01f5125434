"""Analysis jobs over the cleaned exports and the community catalogue.

Each job reads only the columns it needs from the dataset root and returns a
DataFrame; jobs with side outputs write them under ``out``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from threadlake.functions.common import utc_month
from threadlake.operators import activity, communities, quality, threads
from threadlake.session import new_output_dir
from threadlake.sources import tables
from threadlake.sources.sinks import TSV_OPTIONS, materialize, write_parquet


def daily_activity(spark: SparkSession, root: str) -> DataFrame:
    """Comments, posts and active authors per community and UTC day."""
    cols = ["created_utc", "subreddit", "author"]
    return activity.daily_activity(tables.comments(spark, root, cols), tables.posts(spark, root, cols))


def monthly_active_authors(spark: SparkSession, root: str) -> DataFrame:
    """Distinct active and first-time authors per UTC month."""
    cols = ["author", "created_utc"]
    return activity.monthly_active_authors(tables.comments(spark, root, cols),
                                           tables.posts(spark, root, cols))


def author_first_last_seen(spark: SparkSession, root: str) -> DataFrame:
    """First and last activity, active days, communities, comments and posts per author."""
    cols = ["author", "created_utc", "subreddit"]
    return activity.author_first_last_seen(tables.comments(spark, root, cols),
                                           tables.posts(spark, root, cols))


def top_authors_per_community(spark: SparkSession, root: str) -> DataFrame:
    """The ten most active commenters of every community."""
    return activity.top_authors_per_community(tables.comments(spark, root, ["subreddit", "author"]))


def activity_by_hour_of_week(spark: SparkSession, root: str) -> DataFrame:
    """Comments per UTC weekday and hour."""
    return activity.activity_by_hour_of_week(tables.comments(spark, root, ["created_utc"]))


def deleted_content_rates(spark: SparkSession, root: str) -> DataFrame:
    """Per month, comments whose author or body was deleted or removed."""
    return activity.deleted_content_rates(
        tables.comments(spark, root, ["created_utc", "author", "body"]))


def edited_share(spark: SparkSession, root: str) -> DataFrame:
    """Share of edited comments per community."""
    return activity.edited_share(tables.comments(spark, root, ["subreddit", "edited"]))


def body_length_by_community(spark: SparkSession, root: str) -> DataFrame:
    """Mean and longest comment body (code points) per community."""
    return activity.body_length_by_community(tables.comments(spark, root, ["subreddit", "body"]))


def keyword_mentions(spark: SparkSession, root: str, term: str = "Ωmega") -> DataFrame:
    """Comments per month mentioning ``term`` as a word, whatever its case."""
    return activity.keyword_mentions(tables.comments(spark, root, ["created_utc", "body"]), term)


def sessionize_author_activity(spark: SparkSession, root: str) -> DataFrame:
    """Author sessions separated by more than thirty minutes of silence."""
    return activity.sessionize_author_activity(
        tables.comments(spark, root, ["author", "created_utc"]))


def author_cohort_retention(spark: SparkSession, root: str) -> DataFrame:
    """Authors of each first-month cohort active in each later month."""
    cols = ["author", "created_utc"]
    return activity.author_cohort_retention(tables.comments(spark, root, cols),
                                            tables.posts(spark, root, cols))


def author_flair_latest(spark: SparkSession, root: str) -> DataFrame:
    """Each author's most recent non-blank flair."""
    return activity.author_flair_latest(
        tables.comments(spark, root, ["seq", "author", "created_utc", "author_flair_text"]))


def activity_summary_by_community(spark: SparkSession, root: str,
                                  out: str | None = None) -> DataFrame:
    """The activity summary per community, exported as one TSV folder per community."""
    out = out or new_output_dir(spark, "activity_summary_by_community")
    summary = materialize(activity.activity_summary_by_community(
        tables.comments(spark, root, ["subreddit", "author", "link_id"]),
        tables.posts(spark, root, ["subreddit", "author"])), f"{out}/table")
    (summary.select("subreddit", F.col("author").alias("Author"),
                    F.col("comments").alias("#comments"),
                    F.col("comments_on_unique_posts").alias("#comments_on_unique_posts"),
                    F.col("posts").alias("#posts"))
     # Range partitioning keeps each community's rows contiguous and in summary
     # order, and splits a very large community over several tasks and files.
     .repartitionByRange("subreddit", F.col("#comments_on_unique_posts").desc(), "Author")
     .sortWithinPartitions("subreddit", F.col("#comments_on_unique_posts").desc(), "Author")
     .write.mode("errorifexists").partitionBy("subreddit")
     .options(**TSV_OPTIONS).csv(f"{out}/by_community"))
    return summary


def top_threads(spark: SparkSession, root: str) -> DataFrame:
    """The 100 threads with most comments, with commenters and post title."""
    return threads.top_threads(tables.comments(spark, root, ["link_id", "author"]),
                               tables.posts(spark, root, ["seq", "id", "title"]))


def post_comment_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Reported versus archived comment counts per post."""
    return threads.post_comment_reconciliation(
        tables.posts(spark, root, ["seq", "id", "num_comments"]),
        tables.comments(spark, root, ["id", "link_id"]))


def thread_participation(spark: SparkSession, root: str) -> DataFrame:
    """Comments, commenters and original-poster replies per thread."""
    return threads.thread_participation(tables.comments(spark, root, ["link_id", "author"]),
                                        tables.posts(spark, root, ["seq", "id", "author"]))


def reply_pairs(spark: SparkSession, root: str) -> DataFrame:
    """Replies between pairs of distinct active authors."""
    return threads.reply_edges(tables.comments(spark, root, ["seq", "id", "author", "parent_id"]))


def first_reply_latency(spark: SparkSession, root: str) -> DataFrame:
    """Seconds from posting to the first comment, per post."""
    return threads.first_reply_latency(
        tables.posts(spark, root, ["seq", "id", "subreddit", "created_utc"]),
        tables.comments(spark, root, ["link_id", "created_utc"]))


def controversial_threads(spark: SparkSession, root: str) -> DataFrame:
    """Threads with at least 20 labelled comments and their controversial share."""
    return threads.controversial_threads(
        tables.comments(spark, root, ["link_id", "controversiality"]))


def community_activity_overview(spark: SparkSession, root: str) -> DataFrame:
    """Catalogue communities with comments, posts and active authors."""
    return communities.community_activity_overview(
        tables.communities(spark, root),
        tables.comments(spark, root, ["subreddit_id", "author"]),
        tables.posts(spark, root, ["subreddit_id", "author"]))


def community_reference_check(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Counts of rows whose community name and id agree with the catalogue, or not.

    Rows that are not ok are written to ``quarantine/<table>``.  The counts come
    from a second scan that reads only the two community columns, so no table is
    copied in full.
    """
    out = out or new_output_dir(spark, "community_reference_check")
    catalogue = tables.communities(spark, root, ["subreddit_id", "display_name"])
    narrow = []
    for name, reader in (("comment_rows", tables.comments), ("post_rows", tables.posts)):
        tagged = communities.reference_kinds(catalogue, reader(spark, root), name)
        write_parquet(tagged.where(F.col("kind") != "ok"), f"{out}/quarantine/{name}")
        narrow.append(communities.reference_kinds(
            catalogue, reader(spark, root, ["subreddit", "subreddit_id"]), name)
            .select("table_name", "kind"))
    return communities.reference_counts(narrow[0].unionByName(narrow[1]))


def community_author_churn(spark: SparkSession, root: str) -> DataFrame:
    """Authors active in a community one month and not the next."""
    cols = ["subreddit", "author", "created_utc"]
    return communities.community_author_churn(tables.comments(spark, root, cols),
                                              tables.posts(spark, root, cols))


def community_overlap(spark: SparkSession, root: str) -> DataFrame:
    """Shared commenters and Jaccard overlap of every two communities."""
    return communities.community_overlap(tables.comments(spark, root, ["author", "subreddit"]))


def domain_counts(spark: SparkSession, root: str) -> DataFrame:
    """Link posts, posters and total score per linked domain."""
    return communities.domain_counts(
        tables.posts(spark, root, ["is_self", "domain", "author", "score"]))


def media_providers(spark: SparkSession, root: str) -> DataFrame:
    """Posts with embedded media per media provider."""
    return communities.media_providers(tables.posts(spark, root, ["media", "domain"]))


def validate_cleaned_rows(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Rule violations of the cleaned exports; violating rows go to ``quarantine/<table>``."""
    out = out or new_output_dir(spark, "validate_cleaned_rows")
    broken, rule_names = [], {}
    posts = tables.posts(spark, root).join(tables.read_table(spark, root, "post_scrapes"), "seq", "left")
    for name, df, table_rules in (("comment_rows", tables.comments(spark, root), quality.comment_rules()),
                                  ("post_rows", posts, quality.post_rules())):
        rule_names[name] = list(table_rules)
        rows = materialize(quality.violations(df, name, table_rules), f"{out}/quarantine/{name}")
        broken.append(rows.select("table_name", "rule"))
    return quality.violation_counts(broken[0].unionByName(broken[1]), rule_names)


def write_partitioned_archive(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Cleaned comments as Parquet partitioned by community and UTC month; rows per partition.

    The archive folder ``<out>/archive`` is replaced when the job is rerun with
    the same ``out`` (overwrite, never append).  The files keep the ``subreddit`` column,
    because a folder name cannot tell an empty name from a missing one; the folders are
    named by ``community``, its copy.  Rows are range-partitioned on
    (subreddit, month, created_utc) before the write:
    each task covers a contiguous slice, so a partition gets few files, and a hot
    community-month is split across several tasks instead of one.
    """
    out = out or new_output_dir(spark, "write_partitioned_archive")
    path = f"{out}/archive"
    comments = tables.comments(spark, root)
    (comments.withColumn("month", utc_month()).withColumn("community", F.col("subreddit"))
     .repartitionByRange("subreddit", "month", "created_utc")
     .write.mode("overwrite").partitionBy("community", "month").parquet(path))
    schema = T.StructType(comments.schema.fields + [T.StructField("community", T.StringType()),
                                                    T.StructField("month", T.StringType())])
    archive = spark.read.schema(schema).parquet(path)
    return archive.groupBy("subreddit", "month").agg(F.count(F.lit(1)).alias("rows"))



WRITE_PARTITIONED_ARCHIVE_SQL = """
SELECT subreddit,
       strftime(DATE '1970-01-01' + CAST(floor(created_utc / 86400) AS INTEGER), '%Y-%m') AS month,
       count(*) AS rows
FROM comment_rows GROUP BY 1, 2
"""


def thread_lifetime(spark: SparkSession, root: str) -> DataFrame:
    """First and last comment time, span and post creation time per thread."""
    return threads.thread_lifetime(tables.comments(spark, root, ["link_id", "created_utc"]),
                                   tables.posts(spark, root, ["seq", "id", "created_utc"]))


def comment_edit_latency(spark: SparkSession, root: str) -> DataFrame:
    """Per community, how long after posting comments were edited."""
    return activity.comment_edit_latency(
        tables.comments(spark, root, ["subreddit", "created_utc", "edited"]))
