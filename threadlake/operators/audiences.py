"""Distinct authors over any span of months, from small stored summaries.

A theta sketch keeps the smallest hashes of a set, at most 2 ** SIZE of them, from which its size
can be estimated.  Sketches of months can be united and intersected, so the rows are read once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from threadlake.functions.common import is_active_author, utc_month

# 2 ** 13 hashes: a standard error of about 1.1 percent.
SIZE = 13


def monthly_authors(*activity: DataFrame) -> DataFrame:
    """subreddit, month and authors (a sketch) from tables of author, subreddit and created_utc."""
    rows = None
    for table in activity:
        some = table.where(is_active_author() & F.col("subreddit").isNotNull()).select(
            F.lower("subreddit").alias("subreddit"), utc_month().alias("month"), "author")
        rows = some if rows is None else rows.unionByName(some)
    return (rows.where(F.col("month").isNotNull()).groupBy("subreddit", "month")
            .agg(F.theta_sketch_agg("author", SIZE).alias("authors")))


def audience_over_spans(months: DataFrame) -> DataFrame:
    """subreddit, from_month, to_month, authors_est and returning_est from :func:`monthly_authors`.

    There is one row for every two months with activity, in order or equal.  ``authors_est`` counts the
    authors of all months from the first to the last, ``returning_est`` those of both the first and the last.
    """
    first = months.select("subreddit", F.col("month").alias("from_month"), F.col("authors").alias("_from"))
    spans = months.join(first, "subreddit").where(F.col("month") >= F.col("from_month"))
    # A growing frame adds one month's sketch for each row.
    so_far = (Window.partitionBy("subreddit", "from_month").orderBy("month")
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    together = F.theta_union_agg("authors", SIZE).over(so_far)
    return spans.select(
        "subreddit", "from_month", F.col("month").alias("to_month"),
        F.theta_sketch_estimate(together).cast("double").alias("authors_est"),
        F.theta_sketch_estimate(F.theta_intersection("_from", "authors")).cast("double").alias("returning_est"))
