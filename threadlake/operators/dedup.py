"""First-wins deduplication by key.

Keeps, per non-null key, the row with the smallest position and keeps every
null-key row.  Null-key rows get their own window partition (keyed by their
position), so they are spread across tasks instead of piling into one.  The
``row_number() == 1`` filter plans as a partial WindowGroupLimit before the
shuffle, so repeated keys are thinned map-side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def first_wins(df: DataFrame, key: str = "id", order: str = "seq") -> DataFrame:
    """Rows of ``df`` with the smallest ``order`` per non-null ``key``, plus all null-key rows."""
    spread = F.when(F.col(key).isNull(), F.col(order))
    w = Window.partitionBy(F.col(key), spread).orderBy(F.col(order).asc())
    return (df.withColumn("_first", F.row_number().over(w))
              .where(F.col("_first") == 1)
              .drop("_first"))


def first_wins_nonnull(df: DataFrame, key: str = "id", order: str = "seq") -> DataFrame:
    """As :func:`first_wins`, dropping null-key rows."""
    return first_wins(df.where(F.col(key).isNotNull()), key, order)
