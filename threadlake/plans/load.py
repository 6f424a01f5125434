"""Loading jobs: dumps and exports into keyed Parquet tables.

A keyed table is a Parquet folder with a fixed schema.  Loading keeps, per
non-null id, the row from the earliest position and appends only rows whose id
is not stored yet; stored rows are never rewritten, and every null-id row is
appended.  The append is one Spark write, so a load that stopped part-way can
simply be run again: ids that made it into the table are skipped, the rest are
added (null-id rows are added again, as with any rerun).
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from threadlake.operators import records as R
from threadlake.operators.dedup import first_wins
from threadlake.plans.clean import good, stage_dump, write_side_outputs
from threadlake.schemas import (COMMENT_FIELDS, COMMENT_TABLE_ORDER, POST_FIELDS,
                                POST_TABLE_ORDER, table_schema)
from threadlake.session import new_output_dir
from threadlake.sources import tables
from threadlake.sources.dumps import BAD, BLANK, GOOD
from threadlake.sources.sinks import materialize, path_exists, write_jsonl


def create_table(spark: SparkSession, path: str, schema) -> DataFrame:
    """Create an empty keyed table with ``schema`` at ``path`` unless one exists."""
    if not path_exists(spark, path):
        spark.createDataFrame([], schema).write.mode("errorifexists").parquet(path)
    return spark.read.schema(schema).parquet(path)


def append_new_rows(batch: DataFrame, path: str, schema, key: str = "id") -> None:
    """Append the rows of ``batch`` whose ``key`` is null or not yet stored at ``path``.

    ``batch`` must already hold one row per non-null key.  The anti join is a
    shuffle on the key with the stored ids (one narrow column) on one side.
    """
    spark = batch.sparkSession
    stored = create_table(spark, path, schema).select(key).where(F.col(key).isNotNull())
    fresh = batch.join(stored, key, "left_anti").select(*schema.fieldNames())
    fresh.write.mode("append").parquet(path)


def load_records(stage: DataFrame, order, schema, table: str) -> DataFrame:
    """First-wins deduplicate staged good rows by id and append the new ones."""
    rows = good(stage, list(order))
    append_new_rows(first_wins(rows, "id", "line_no"), table, schema)
    return rows.sparkSession.read.schema(schema).parquet(table)


def _load_job(spark, root, out, table, dump_name, fields, order, columns, job):
    out = out or new_output_dir(spark, job)
    table = table or f"{out}/table"
    schema = table_schema(fields, order)
    create_table(spark, table, schema)
    run = f"{out}/run-{uuid.uuid4().hex[:12]}"  # so that a rerun into the same table works
    stage = stage_dump(tables.read_table(spark, root, dump_name), columns, f"{run}/_stage")
    write_side_outputs(stage, dump_name, run)
    return load_records(stage, order, schema, table)


def load_comments(spark: SparkSession, root: str, out: str | None = None,
                  table: str | None = None) -> DataFrame:
    """Load the raw comment dump into the keyed comments table and return the table.

    Line counts (good, blank, bad: the number of lines read) go to ``line_counts/``
    and bad lines to ``quarantine/``.
    """
    return _load_job(spark, root, out, table, "comment_dump", COMMENT_FIELDS,
                     COMMENT_TABLE_ORDER, R.normalize_comment_columns(), "load_comments")


def load_posts(spark: SparkSession, root: str, out: str | None = None,
               table: str | None = None) -> DataFrame:
    """Load the raw post dump into the keyed posts table and return the table.

    Defaults apply before ids are compared, so id-less posts share the id 'unknown'.
    """
    return _load_job(spark, root, out, table, "post_dump", POST_FIELDS, POST_TABLE_ORDER,
                     R.normalize_post_columns(), "load_posts")


def _with_source(df: DataFrame, source: str, pos: str, order) -> DataFrame:
    return df.select(F.lit(source).alias("source"), F.col(pos).alias("pos"), *order)


@dataclass(frozen=True)
class Archive:
    """What the keyed table of one record kind is made from."""

    rows: str
    dump: str
    fields: tuple
    order: tuple
    seed: Callable
    columns: Callable

    @property
    def schema(self) -> T.StructType:
        return _sourced_schema(table_schema(self.fields, self.order, key=None))


COMMENTS = Archive("comment_rows", "comment_dump", COMMENT_FIELDS, COMMENT_TABLE_ORDER, R.seed_comments,
                   R.normalize_comment_columns)
POSTS = Archive("post_rows", "post_dump", POST_FIELDS, POST_TABLE_ORDER, R.seed_posts,
                R.normalize_post_columns)


def _seed(spark, root, kind: Archive, table: str) -> None:
    """Append the cleaned export, first row per id by seq."""
    export = first_wins(kind.seed(tables.read_table(spark, root, kind.rows)), "id", "seq")
    append_new_rows(_with_source(export, kind.rows, "seq", kind.order), table, kind.schema)


def _incremental_job(spark, root, out, table, kind: Archive, job):
    out = out or new_output_dir(spark, job)
    table = table or f"{out}/table"
    _seed(spark, root, kind, table)
    write_jsonl(spark.read.schema(kind.schema).parquet(table).groupBy("source").count(),
                f"{out}/after_seed-{uuid.uuid4().hex[:12]}")
    # Second load: the raw dump, first line per id, only ids not stored yet.
    run = f"{out}/run-{uuid.uuid4().hex[:12]}"  # so that a rerun into the same table works
    stage = stage_dump(tables.read_table(spark, root, kind.dump), kind.columns(), f"{run}/_stage")
    write_side_outputs(stage, kind.dump, run)
    dump_rows = first_wins(good(stage, list(kind.order)), "id", "line_no")
    append_new_rows(_with_source(dump_rows, kind.dump, "line_no", kind.order), table, kind.schema)
    return spark.read.schema(kind.schema).parquet(table)


def append_files(stage: DataFrame, kind: Archive, table: str, batch: str) -> DataFrame:
    """Append a dump's files to ``table`` as if one after another; what became of each file's lines.

    ``stage`` is a staged dump with ``dump_file``.  Loading the files in name order stores, of the
    ids not in the table, the first row by file and line, so all files are appended in one write.
    Returns dump_file, lines, blank, bad, stored, skipped.
    """
    spark = stage.sparkSession
    known = create_table(spark, table, kind.schema).select("id").where(F.col("id").isNotNull())
    rows = (stage.where(F.col("status") == GOOD).join(known, "id", "left_anti")
            .withColumn("_place", F.struct("dump_file", "line_no")))
    fresh = materialize(first_wins(rows, "id", "_place").select(
        "dump_file", F.lit(kind.dump).alias("source"), F.col("line_no").alias("pos"), *kind.order), batch)
    fresh.select(*kind.schema.fieldNames()).write.mode("append").parquet(table)
    seen = stage.select("dump_file", "status", F.lit(0).alias("_stored"))
    both = seen.unionByName(fresh.select("dump_file", F.lit(None).cast("string").alias("status"),
                                         F.lit(1).alias("_stored")))
    counts = both.groupBy("dump_file").agg(
        F.count("status").alias("lines"), F.count_if(F.col("status") == BLANK).alias("blank"),
        F.count_if(F.col("status") == BAD).alias("bad"), F.sum("_stored").alias("stored"))
    return counts.withColumn("skipped", F.expr("lines - blank - bad - stored"))


def archive_load_ledger(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Append every dump file to tables in use, twice, and tell what each load did.

    The tables ``comments`` and ``posts`` below ``out`` first hold the cleaned exports.  The
    second run finds all ids stored, so it adds only rows without an id.
    """
    out = out or new_output_dir(spark, "archive_load_ledger")
    parts = []
    for name, kind in (("comments", COMMENTS), ("posts", POSTS)):
        _seed(spark, root, kind, f"{out}/{name}")
        stage = stage_dump(tables.read_table(spark, root, kind.dump),
                           [F.col("dump_file"), *kind.columns()], f"{out}/_stage_{name}")
        write_side_outputs(stage, kind.dump, f"{out}/{name}_lines")
        for run in (1, 2):
            counts = append_files(stage, kind, f"{out}/{name}", f"{out}/run-{run}-{name}")
            parts.append(counts.select(F.lit(run).cast("long").alias("run"), F.lit(name).alias("table_name"),
                                       "dump_file", "lines", "blank", "bad", "stored", "skipped"))
    return reduce(DataFrame.unionByName, parts)


def _sourced_schema(schema):
    return T.StructType([T.StructField("source", T.StringType(), True),
                         T.StructField("pos", T.LongType(), True), *schema.fields])


def incremental_load_comments(spark: SparkSession, root: str, out: str | None = None,
                              table: str | None = None) -> DataFrame:
    """Seed the comments table from the cleaned export, then append the raw dump's new ids.

    ``table`` may be a table already in use; its rows stay as they are.
    """
    return _incremental_job(spark, root, out, table, COMMENTS, "incremental_load_comments")


def incremental_load_posts(spark: SparkSession, root: str, out: str | None = None,
                           table: str | None = None) -> DataFrame:
    """Seed the posts table from the cleaned export, then append the raw dump's new ids."""
    return _incremental_job(spark, root, out, table, POSTS, "incremental_load_posts")


__all__ = ["append_files", "append_new_rows", "archive_load_ledger", "create_table",
           "incremental_load_comments", "incremental_load_posts", "load_comments", "load_posts",
           "load_records"]
