"""From the theme folders of an archive to a summary of every theme, in one run.

All themes are read, cleaned and counted together and their outputs written side by side,
so a run takes as many jobs for a thousand themes as for one.  Each theme then gets its own folder:

| path below ``<out>/<theme>/`` | content |
|---|---|
| ``<theme>_comments.jsonl``, ``<theme>_submissions.jsonl`` | cleaned records in line order |
| ``<theme>_user_comment_count.tsv``, ``<theme>_user_post_count.tsv`` | counts of active authors |
| ``<theme>_user_summary.tsv`` | the ranked activity summary |
| ``user_summary_<C>comments_<P>posts_<U>users.tsv`` | counts of all users, named by the totals |
| ``<theme>_bad_comments``, ``<theme>_bad_submissions`` | lines that are not one JSON object |
"""

from __future__ import annotations

from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from threadlake.functions.common import is_active_author
from threadlake.operators import authors
from threadlake.operators import records as R
from threadlake.operators.ranking import rank_rows
from threadlake.plans.clean import nested_media
from threadlake.plans.summaries import totals_name
from threadlake.schemas import COMMENT_FIELDS, POST_FIELDS, cleaned_schema
from threadlake.session import new_output_dir
from threadlake.sources.datasets import PLACE, read_themes
from threadlake.sources.dumps import BAD, GOOD, classify_lines
from threadlake.sources.sinks import TSV_OPTIONS, materialize

_KINDS = {"comments": COMMENT_FIELDS, "submissions": POST_FIELDS}


def _clean_themes(spark: SparkSession, root: str, suffix: str, parts: str) -> DataFrame:
    """Write every theme's cleaned records and bad lines; the records read back from there."""
    fields = _KINDS[suffix]
    lines = read_themes(spark, root, suffix, f"{parts}/lines_{suffix}")
    stage = materialize(classify_lines(lines).select(
        "theme", *PLACE, "status", F.when(F.col("status") == BAD, F.col("line")).alias("line"),
        *R.clean_columns(fields)), f"{parts}/stage_{suffix}")
    order = ["theme", *PLACE]
    rows = stage.where(F.col("status") == GOOD).repartitionByRange(*order).sortWithinPartitions(*order)
    (nested_media(rows).select("theme", *(f.name for f in fields))
     .write.partitionBy("theme").option("ignoreNullFields", "false").json(f"{parts}/{suffix}.jsonl"))
    stage.where(F.col("status") == BAD).select("theme", "line").write.partitionBy("theme").text(
        f"{parts}/bad_{suffix}")
    # Media is nested in the files; as text it is read back as written.
    schema = T.StructType([*cleaned_schema(fields, None).fields, T.StructField("theme", T.StringType())])
    return spark.read.schema(schema).option("mode", "FAILFAST").json(f"{parts}/{suffix}.jsonl")


def _write_tsv(rows: DataFrame, path: str) -> None:
    rows.write.partitionBy("theme").options(**TSV_OPTIONS).csv(path)


def _hand_out(spark: SparkSession, parts: str, out: str, names: dict) -> None:
    """Move each theme's share of the outputs into the theme's folder; ``names`` maps output to file name."""
    jvm = spark.sparkContext._jvm
    for output, name in names.items():
        source = jvm.org.apache.hadoop.fs.Path(f"{parts}/{output}")
        fs = source.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        for status in fs.listStatus(source):
            theme = unquote(status.getPath().getName().partition("theme=")[2])
            if theme:
                folder = jvm.org.apache.hadoop.fs.Path(out, theme)
                fs.mkdirs(folder)
                if not fs.rename(status.getPath(), jvm.org.apache.hadoop.fs.Path(folder, name(theme))):
                    raise OSError(f"could not move {status.getPath().toString()}")


def user_counts(comments: DataFrame, posts: DataFrame) -> DataFrame:
    """theme, user and its four counts; records without an author are rows with a null user."""
    c = comments.groupBy("theme", "author").agg(
        F.count(F.lit(1)).alias("num_comments"), F.countDistinct("link_id").alias("num_comments_unique_posts"))
    p = posts.groupBy("theme", "author").agg(
        F.count(F.lit(1)).alias("num_posts"), F.countDistinct("id").alias("num_posts_unique"))
    counts = ("num_comments", "num_comments_unique_posts", "num_posts", "num_posts_unique")
    return c.join(p, ["theme", "author"], "full_outer").select(
        "theme", F.col("author").alias("user"), *(F.coalesce(n, F.lit(0)).cast("long").alias(n) for n in counts))


def activity_summaries(comments: DataFrame, posts: DataFrame) -> DataFrame:
    """theme, author, comments, comments_on_unique_posts, posts and the author's rank in the theme."""
    c = authors.linked_active_comments(comments).groupBy("theme", "author").agg(
        F.count(F.lit(1)).alias("comments"), F.countDistinct("link_id").alias("comments_on_unique_posts"))
    p = posts.where(is_active_author("author")).groupBy("theme", "author").agg(F.count(F.lit(1)).alias("posts"))
    merged = c.join(p, ["theme", "author"], "full_outer").na.fill(0)
    ranked = rank_rows(merged, [F.asc("theme"), *authors.summary_order()], "_rank")
    first = ranked.groupBy("theme").agg(F.min("_rank").alias("_first"))
    return ranked.join(first, "theme").select(
        "theme", "author", "comments", "comments_on_unique_posts", "posts",
        (F.col("_rank") - F.col("_first") + 1).alias("rank"))


def theme_summaries(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Clean and summarise every theme folder below ``root``; one row for each theme and user.

    Only the raw files are read: ``<theme>/<theme>_comments`` and ``<theme>_submissions``, or the
    same with ``.zst``.  The module's table lists what is written below ``out``.
    """
    out = out or new_output_dir(spark, "theme-summaries")
    parts = f"{out}/_parts"
    comments = _clean_themes(spark, root, "comments", parts).select("theme", "author", "link_id")
    posts = _clean_themes(spark, root, "submissions", parts).select("theme", "author", "id")
    users = materialize(user_counts(comments, posts), f"{parts}/users")
    ranked = materialize(activity_summaries(comments, posts), f"{parts}/ranked")
    active = ranked.where("comments > 0")
    _write_tsv(active.select("theme", F.col("author").alias("Author"), F.col("comments").alias("Comment Count"),
                             F.col("comments_on_unique_posts").alias("Unique Posts")), f"{parts}/comment_count")
    _write_tsv(ranked.where("posts > 0").select("theme", F.col("author").alias("Author"),
                                                F.col("posts").alias("Post Count")), f"{parts}/post_count")
    _write_tsv(ranked.repartitionByRange("theme", "rank").sortWithinPartitions("theme", "rank").select(
        "theme", F.col("author").alias("Author"), F.col("comments").alias("#comments"),
        F.col("comments_on_unique_posts").alias("#comments_on_unique_posts"), F.col("posts").alias("#posts")),
        f"{parts}/activity")
    summary = users.where(F.col("user").isNotNull())
    _write_tsv(summary, f"{parts}/user_summary")
    # One row for each theme.
    totals = {r["theme"]: totals_name(r["c"], r["p"], r["u"]) for r in users.groupBy("theme").agg(
        F.sum("num_comments").alias("c"), F.sum("num_posts").alias("p"), F.count("user").alias("u")).collect()}
    _hand_out(spark, parts, out, {
        "comments.jsonl": lambda t: f"{t}_comments.jsonl", "submissions.jsonl": lambda t: f"{t}_submissions.jsonl",
        "bad_comments": lambda t: f"{t}_bad_comments", "bad_submissions": lambda t: f"{t}_bad_submissions",
        "comment_count": lambda t: f"{t}_user_comment_count.tsv", "post_count": lambda t: f"{t}_user_post_count.tsv",
        "activity": lambda t: f"{t}_user_summary.tsv", "user_summary": totals.get})
    return summary
