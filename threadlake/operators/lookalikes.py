"""Author names that differ by one character or only by case.

Two names of one length that differ in one character are equal once it is deleted from both, at the
same place.  A name that lacks one character of another equals it with that character deleted.  So
names meet in equi-joins on their deletions, and no two others are ever compared.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threadlake.functions.common import is_active_author

# Letters of the names that one task of a join compares; bounds what it sorts.
TASK_LETTERS = 100_000


def first_seen(*activity: DataFrame) -> DataFrame:
    """author and first_seen (the least created_utc) of active authors in any of the tables."""
    rows = None
    for table in activity:
        some = table.where(is_active_author()).groupBy("author").agg(F.min("created_utc").alias("first_seen"))
        rows = some if rows is None else rows.unionByName(some)
    return rows.groupBy("author").agg(F.min("first_seen").alias("first_seen"))


def _spread(names: DataFrame) -> Callable[..., DataFrame]:
    """A function that spreads rows by columns over as many tasks as the letters of ``names`` need."""
    letters = names.agg(F.sum(F.length("name"))).first()[0] or 0
    # Alike names compress so well that tasks sized by stored bytes would get far too many.
    parts = -(-letters // TASK_LETTERS)
    return lambda rows, *columns: rows.repartition(parts, *columns) if parts > 1 else rows


def one_edit_apart(names: DataFrame) -> DataFrame:
    """a and b: every two of the distinct ``name`` values that one inserted, deleted or replaced character parts."""
    spread = _spread(names)
    place = F.explode(F.sequence(F.lit(1), F.length("name"))).alias("place")
    cut = names.where("name != ''").select("name", place).select(
        "name", "place", F.concat(F.expr("left(name, place - 1)"), F.expr("substring(name, place + 1)")).alias("rest"))
    placed = spread(cut, "place", "rest")
    replaced = placed.join(placed.withColumnRenamed("name", "other"), ["place", "rest"]).where("name < other").select(
        F.col("name").alias("a"), F.col("other").alias("b"))
    longer = spread(cut.select("name", "rest"), "rest").distinct().join(
        spread(names.withColumnRenamed("name", "rest"), "rest"), "rest").select(
        F.col("rest").alias("a"), F.col("name").alias("b"))
    return replaced.unionByName(longer)


def lookalike_authors(authors: DataFrame) -> DataFrame:
    """author, lookalike, edits, first_seen, lookalike_first_seen from :func:`first_seen`.

    ``author`` is the one seen first (null last, then by name), ``edits`` 0 where only the case differs.
    """
    spelled = authors.withColumn("name", F.lower("author"))
    pairs = one_edit_apart(spelled.select("name").distinct()).withColumn("edits", F.lit(1).cast("long"))

    def side(name, column):
        return spelled.select(F.col("name").alias(name), F.struct(
            F.col("first_seen").isNull().alias("unknown"), "first_seen", "author").alias(column))
    spread = _spread(spelled)
    near = spread(spread(side("a", "one"), "a").join(spread(pairs, "a"), "a"), "b").join(
        spread(side("b", "two"), "b"), "b").select("one", "two", "edits")
    same = side("a", "one").join(side("a", "two"), "a").where(F.col("one.author") < F.col("two.author")).select(
        "one", "two", F.lit(0).cast("long").alias("edits"))
    first, second = F.least("one", "two"), F.greatest("one", "two")
    return near.unionByName(same).select(first.alias("f"), second.alias("s"), "edits").select(
        F.col("f.author").alias("author"), F.col("s.author").alias("lookalike"), "edits",
        F.col("f.first_seen").alias("first_seen"), F.col("s.first_seen").alias("lookalike_first_seen"))
