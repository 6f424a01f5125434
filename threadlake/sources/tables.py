"""Readers for the archive's Parquet tables.

A dataset root is a folder holding one ``<name>.parquet`` per table.  Readers
select only the columns a job needs so the scan's ReadSchema stays narrow.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from threadlake.session import configure

TABLES = ("communities", "comment_rows", "post_rows", "post_scrapes", "comment_dump", "post_dump")


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str, columns=None) -> DataFrame:
    """Read one table of a dataset root, optionally projected to ``columns``."""
    configure(spark)
    df = spark.read.parquet(table_path(root, name))
    return df.select(*columns) if columns else df


def comments(spark, root, columns=None):
    """Cleaned comment export (``seq`` plus the 15 comment fields)."""
    return read_table(spark, root, "comment_rows", columns)


def posts(spark, root, columns=None):
    """Cleaned post export (``seq`` plus the 21 post fields)."""
    return read_table(spark, root, "post_rows", columns)


def communities(spark, root, columns=None):
    """Community catalogue, one row per community."""
    return read_table(spark, root, "communities", columns)


def comment_dump(spark, root):
    """Raw comment dump: ``line_no``, ``dump_file``, ``line``."""
    return read_table(spark, root, "comment_dump")


def post_dump(spark, root):
    """Raw post dump: ``line_no``, ``dump_file``, ``line``."""
    return read_table(spark, root, "post_dump")
