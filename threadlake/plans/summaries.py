"""Author summary jobs with their TSV exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threadlake.operators import authors
from threadlake.plans import load
from threadlake.session import new_output_dir
from threadlake.sources import tables
from threadlake.sources.sinks import materialize, write_tsv


def _out(spark, out, job):
    return out or new_output_dir(spark, job)


def comment_counts(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Comments and distinct posts per active author; exports ``user_comment_count.tsv``."""
    out = _out(spark, out, "comment_counts")
    counts = materialize(authors.comment_counts(
        tables.comments(spark, root, ["author", "link_id"])), f"{out}/table")
    write_tsv(counts.select(F.col("author").alias("Author"),
                            F.col("comment_count").alias("Comment Count"),
                            F.col("unique_posts").alias("Unique Posts")),
              f"{out}/user_comment_count.tsv")
    return counts


def post_counts(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Posts per active author; exports ``user_post_count.tsv``."""
    out = _out(spark, out, "post_counts")
    counts = materialize(authors.post_counts(tables.posts(spark, root, ["author"])),
                         f"{out}/table")
    write_tsv(counts.select(F.col("author").alias("Author"),
                            F.col("post_count").alias("Post Count")),
              f"{out}/user_post_count.tsv")
    return counts


def activity_summary_from(comments: DataFrame, posts: DataFrame, out: str) -> DataFrame:
    """Ranked activity summary of cleaned comments and posts, with its three exports.

    Writes ``user_comment_count.tsv`` and ``user_post_count.tsv`` (side outputs)
    and ``user_summary.tsv`` sorted by rank (part files in name order).
    """
    cc = materialize(authors.comment_counts(comments), f"{out}/comment_counts")
    pc = materialize(authors.post_counts(posts), f"{out}/post_counts")
    write_tsv(cc.select(F.col("author").alias("Author"),
                        F.col("comment_count").alias("Comment Count"),
                        F.col("unique_posts").alias("Unique Posts")),
              f"{out}/user_comment_count.tsv")
    write_tsv(pc.select(F.col("author").alias("Author"), F.col("post_count").alias("Post Count")),
              f"{out}/user_post_count.tsv")
    ranked = authors.rank_rows(authors.merge_counts(cc, pc), authors.summary_order(), "rank")
    summary = materialize(ranked, f"{out}/summary")
    write_tsv(summary.orderBy("rank").select(
        F.col("author").alias("Author"), F.col("comments").alias("#comments"),
        F.col("comments_on_unique_posts").alias("#comments_on_unique_posts"),
        F.col("posts").alias("#posts")), f"{out}/user_summary.tsv")
    return summary.select("author", "comments", "comments_on_unique_posts", "posts", "rank")


def activity_summary(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Who comments on the most distinct posts: the ranked activity summary."""
    out = _out(spark, out, "activity_summary")
    return activity_summary_from(tables.comments(spark, root, ["author", "link_id"]),
                                 tables.posts(spark, root, ["author"]), out)


def totals_name(comments_n: int, posts_n: int, users_n: int) -> str:
    return f"user_summary_{comments_n}comments_{posts_n}posts_{users_n}users.tsv"


def user_summary(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Four counts per non-null author, exported under a name holding the totals.

    The file name carries all comment rows, all post rows and the number of users;
    the totals are summed from the per-author table, not from a second scan.
    """
    out = _out(spark, out, "user_summary")
    groups = materialize(authors.user_summary_groups(
        tables.comments(spark, root, ["author", "link_id"]),
        tables.posts(spark, root, ["author", "id"])), f"{out}/groups")
    totals = groups.agg(F.sum("num_comments"), F.sum("num_posts"),
                        F.count_if(F.col("user").isNotNull())).first()
    summary = groups.where(F.col("user").isNotNull())
    write_tsv(summary, f"{out}/{totals_name(totals[0] or 0, totals[1] or 0, totals[2])}")
    return summary


def user_summary_from_tables(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Three counts per author of the keyed tables; a null author is one user."""
    out = _out(spark, out, "user_summary_from_tables")
    return _export_table_summary(authors.table_summary_groups(
        tables.comments(spark, root, ["seq", "id", "author", "link_id"]),
        tables.posts(spark, root, ["seq", "id", "author"])), out)


def _export_table_summary(groups: DataFrame, out: str) -> DataFrame:
    groups = materialize(groups, f"{out}/groups")
    totals = groups.agg(F.sum("comment_rows_n"), F.sum("post_rows_n"), F.count(F.lit(1))).first()
    summary = groups.drop("comment_rows_n", "post_rows_n")
    write_tsv(summary, f"{out}/{totals_name(totals[0] or 0, totals[1] or 0, totals[2])}")
    return summary


def user_summary_of_loaded(comments: DataFrame, posts: DataFrame, out: str) -> DataFrame:
    """Three counts per author of two tables written by the load jobs."""
    return _export_table_summary(authors.keyed_summary_groups(comments, posts), out)


def lookup_loaded_author(comments: DataFrame, posts: DataFrame, author: str) -> DataFrame:
    """Every comment and post of one author in two tables written by the load jobs."""
    return authors.lookup_author(comments.withColumnRenamed("line_no", "seq"),
                                 posts.withColumnRenamed("line_no", "seq"), author)


def loaded_tables_user_summary(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Load both raw dumps into keyed tables, then count every author's rows in them."""
    out = _out(spark, out, "loaded_tables_user_summary")
    return user_summary_of_loaded(load.load_comments(spark, root, f"{out}/comments"),
                                  load.load_posts(spark, root, f"{out}/posts"), out)


def distinct_authors(spark: SparkSession, root: str) -> DataFrame:
    """Distinct author values of each cleaned file with row counts."""
    return authors.distinct_authors(tables.comments(spark, root, ["author"]),
                                    tables.posts(spark, root, ["author"]))


def dataset_totals(spark: SparkSession, root: str) -> DataFrame:
    """Row and user totals before and after key deduplication."""
    return authors.dataset_totals(tables.comments(spark, root, ["seq", "id", "author"]),
                                  tables.posts(spark, root, ["seq", "id", "author"]))


def lookup_author(spark: SparkSession, root: str, author: str = "NA") -> DataFrame:
    """Every comment and post of one author (exact match; 'NA' is a name)."""
    cols = ["seq", "id", "author", "link_id", "created_utc", "score"]
    return authors.lookup_author(tables.comments(spark, root, cols),
                                 tables.posts(spark, root, [c for c in cols if c != "link_id"]),
                                 author)


def dedup_comments_first_wins(spark: SparkSession, root: str) -> DataFrame:
    """The cleaned comments without repeated ids: first row per id, every null-id row."""
    return authors.loaded_comments(tables.comments(spark, root))
