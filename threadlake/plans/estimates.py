"""Estimation, text-similarity and learning jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from threadlake.operators import learn, sketches, text
from threadlake.session import new_output_dir
from threadlake.sources import tables


def approx_distinct_authors_by_day(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct active commenters per UTC day (HyperLogLog, about 1% error)."""
    return sketches.approx_distinct_authors_by_day(
        tables.comments(spark, root, ["author", "created_utc"]))


def approx_score_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile comment score per community."""
    return sketches.approx_score_quantiles(tables.comments(spark, root, ["subreddit", "score"]))


def approx_heavy_authors(spark: SparkSession, root: str) -> DataFrame:
    """Authors writing a large share of comments, from one bounded-memory pass."""
    return sketches.approx_heavy_authors(tables.comments(spark, root, ["author"]))


def near_duplicate_titles(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Pairs of posts with near-duplicate titles, found by rare shared shingles."""
    out = out or new_output_dir(spark, "near_duplicate_titles")
    return text.near_duplicate_titles(text.title_sets(
        tables.posts(spark, root, ["seq", "id", "title"]), out))


def duplicate_body_spam(spark: SparkSession, root: str) -> DataFrame:
    """Authors who post the same normalised text under three or more ids."""
    return text.duplicate_body_spam(
        tables.comments(spark, root, ["author", "id", "body", "subreddit"]))


def controversy_classifier(spark: SparkSession, root: str) -> DataFrame:
    """Probability that each held-out comment is controversial."""
    cols = ["seq", "controversiality", "score", "body", "parent_id", "edited", "created_utc"]
    return learn.controversy_classifier(tables.comments(spark, root, cols))
