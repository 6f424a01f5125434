"""What several scrapes of the same post or comment say together."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from threadlake.functions.common import DELETED, REMOVED

# A new value in one of these makes a new version of a post.
TRACKED = ("title", "selftext", "author", "score", "num_comments")


def honour_deletions(comments: DataFrame, scraped: DataFrame) -> DataFrame:
    """``comments`` with author and text withdrawn where any sighting of the id lacks them.

    ``scraped`` holds id, author and body of further sightings.  Only ids with a deletion are
    joined; a removed body gives way to a deleted one.  Rows without an id stay as they are.
    """
    columns = ["id", "author", "body"]
    sightings = comments.select(*columns).unionByName(scraped.select(*columns))
    marked = sightings.where(F.col("id").isNotNull() & ((F.col("author") == DELETED)
                                                        | F.col("body").isin(DELETED, REMOVED)))
    gone = marked.groupBy("id").agg(
        F.max(F.when(F.col("author") == DELETED, DELETED)).alias("_author"),
        # "[deleted]" sorts before "[removed]".
        F.min(F.when(F.col("body").isin(DELETED, REMOVED), F.col("body"))).alias("_body"))
    new = {"author": F.coalesce("_author", "author"), "body": F.coalesce("_body", "body"),
           "author_flair_text": F.when(F.col("_author").isNull(), F.col("author_flair_text"))}
    return comments.join(gone, "id", "left").select(*[new.get(c, F.col(c)).alias(c) for c in comments.columns])


def versions(sightings: DataFrame) -> DataFrame:
    """id, version, valid_from, valid_to, is_current, sightings and the TRACKED values.

    ``sightings`` has id, ``scraped`` (its time, unknown first), ``source`` and ``pos`` (order among
    equal times) and the values.  A version lasts while consecutive sightings agree.
    """
    seen = Window.partitionBy("id").orderBy(F.col("scraped").asc_nulls_first(), "source", "pos")
    values = F.struct(*TRACKED)
    changed = (F.row_number().over(seen) == 1) | ~values.eqNullSafe(F.lag(values).over(seen))
    runs = (sightings.where(F.col("id").isNotNull()).withColumn("_new", changed.cast("long"))
            .withColumn("version", F.sum("_new").over(seen.rowsBetween(Window.unboundedPreceding, 0)))
            .groupBy("id", "version")
            # Times ascend within a version and unknown ones come first.
            .agg(F.when(F.count("scraped") == F.count(F.lit(1)), F.min("scraped")).alias("valid_from"),
                 F.count(F.lit(1)).alias("sightings"), *[F.first(c).alias(c) for c in TRACKED]))
    order = Window.partitionBy("id").orderBy("version")
    return runs.select("id", "version", "valid_from", F.lead("valid_from").over(order).alias("valid_to"),
                       F.lead("version").over(order).isNull().alias("is_current"), "sightings", *TRACKED)
