"""Ordering helpers that never funnel all rows through one task.

``rank_rows`` gives each row its 1-based position in a total order.  A plain
``row_number()`` over an unpartitioned window would move every row into a single
task; instead rows are range-partitioned on the order, sorted within partitions,
numbered locally, and shifted by the row count of the partitions before them.
Only one row per partition travels to the driver-side plan (the offsets table).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from threadlake.session import shared_dir

# Broadcast a side only when it has at most this many rows.
BROADCAST_ROW_LIMIT = 1_000_000


def rank_rows(df: DataFrame, order, name: str = "rank") -> DataFrame:
    """Add ``name``: the 1-based position of each row when sorted by ``order``.

    ``order`` must be a total order (ties broken) for the ranks to be unique.
    """
    shared_dir(df.sparkSession)  # checkpoint() below needs the shared folder
    tagged = (df.repartitionByRange(*order)
                .sortWithinPartitions(*order)
                .withColumn("_part", F.spark_partition_id())
                .withColumn("_local", F.monotonically_increasing_id()
                            - F.shiftleft(F.spark_partition_id().cast("long"), 33)))
    # Freeze partition ids and local positions so both uses below see the same values.
    tagged = tagged.checkpoint(eager=True)
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_rows"))
               .withColumn("_offset", F.coalesce(F.sum("_rows").over(before), F.lit(0)))
               .select("_part", "_offset"))
    # One row per partition: a proven, small broadcast.
    return (tagged.join(F.broadcast(offsets), "_part")
                  .withColumn(name, (F.col("_offset") + F.col("_local") + 1).cast("long"))
                  .drop("_part", "_local", "_offset"))


def broadcast_if_small(df: DataFrame, limit: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Hint a broadcast for ``df`` only after checking its row count.

    Beyond the limit the frame is returned unchanged and the join shuffles.
    """
    if df.limit(limit + 1).count() <= limit:
        return F.broadcast(df)
    return df


def top_n(df: DataFrame, n: int, order, name: str = "rank") -> DataFrame:
    """The first ``n`` rows of a total order with their 1-based rank.

    ``orderBy().limit()`` plans as TakeOrderedAndProject: each task keeps its own
    top ``n`` and only those reach the final merge, so memory is bounded by ``n``.
    """
    head = df.orderBy(*order).limit(n)
    return head.withColumn(name, F.row_number().over(Window.orderBy(*order)).cast("long"))
