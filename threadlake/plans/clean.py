"""Cleaning jobs: raw dumps to typed JSON lines and TSV exports.

The dump is parsed once into a staged Parquet table holding each line's status,
the stored text of bad lines and the typed fields of good ones.  The exports, the
quarantine folder and the line counts are all written from that stage, so the
JSON parse runs a single time per job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threadlake.functions import json_values as J
from threadlake.operators import records as R
from threadlake.schemas import COMMENT_FIELDS, POST_FIELDS, cleaned_schema
from threadlake.session import new_output_dir
from threadlake.sources import tables
from threadlake.sources.dumps import BAD, GOOD, classify_lines, good_records
from threadlake.sources.sinks import materialize, read_tsv, write_jsonl, write_parquet, write_tsv


def stage_dump(dump: DataFrame, columns, path: str) -> DataFrame:
    """Parse a dump once and stage it as Parquet.

    Columns: ``line_no``, ``status`` (good, blank, bad), ``line`` (bad lines
    only) and the typed ``columns`` (expressions over ``record`` and the dump's columns).
    """
    staged = classify_lines(dump).select(
        "line_no", "status", F.when(F.col("status") == BAD, F.col("line")).alias("line"), *columns)
    return materialize(staged, path)


def nested_media(rows: DataFrame) -> DataFrame:
    """``rows`` with the JSON text of ``media``, if there, as a nested value for JSON lines."""
    return rows.withColumn("media", F.try_parse_json("media")) if "media" in rows.columns else rows


def good(stage: DataFrame, names) -> DataFrame:
    """Good lines of a stage with ``line_no`` and the named typed columns."""
    return stage.where(F.col("status") == GOOD).select("line_no", *names)


def write_side_outputs(stage: DataFrame, dump_name: str, out: str) -> None:
    """Bad lines to ``quarantine/`` and good/blank/bad line counts to ``line_counts/``."""
    write_parquet(stage.where(F.col("status") == BAD)
                  .select(F.lit(dump_name).alias("dump"), "line_no", "line"),
                  f"{out}/quarantine")
    counts = stage.groupBy("status").agg(F.count(F.lit(1)).alias("lines"))
    write_jsonl(counts.select(F.lit(dump_name).alias("dump"), "status", "lines"),
                f"{out}/line_counts")


def _clean_job(spark, root, out, dump_name, fields, job):
    out = out or new_output_dir(spark, job)
    dump = tables.read_table(spark, root, dump_name)
    stage = stage_dump(dump, R.clean_columns(fields), f"{out}/_stage")
    names = [f.name for f in fields]
    rows = good(stage, names)
    # Range-partitioned sort: part files in name order hold the lines in line_no order.
    write_jsonl(nested_media(rows.orderBy("line_no")), f"{out}/cleaned.jsonl")
    write_side_outputs(stage, dump_name, out)
    return rows


def clean_comments(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Raw comment dump to the 15 typed comment fields, one row per good line."""
    return _clean_job(spark, root, out, "comment_dump", COMMENT_FIELDS, "clean_comments")


def clean_posts(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Raw post dump to the 21 typed post fields, one row per good line."""
    return _clean_job(spark, root, out, "post_dump", POST_FIELDS, "clean_posts")


class MissingFieldError(ValueError):
    """A wanted field occurs in no good record of the dump."""


def missing_fields(dump: DataFrame, names) -> list[str]:
    """The ``names`` that are a key of no good record.

    Most are found among the first lines read; the whole dump is parsed only for the others.
    """
    for lines in (dump.limit(1000), dump):
        if names:
            found = good_records(lines, keep=()).agg(*[
                F.max(J.is_present(J.field(F.col("record"), n)).cast("int")).alias(n) for n in names]).first()
            names = [n for n in names if not found[n]]
    return names


def _tsv_job(spark, root, out, dump_name, fields, job):
    out = out or new_output_dir(spark, job)
    dump = tables.read_table(spark, root, dump_name)
    names = [f.name for f in fields]
    missing = missing_fields(dump, names)
    if missing:
        raise MissingFieldError(f"fields in no record of {dump_name}: {', '.join(missing)}")
    stage = stage_dump(dump, R.clean_columns(fields), f"{out}/_stage")
    path = write_tsv(good(stage, names).orderBy("line_no"), f"{out}/{dump_name}.tsv")
    write_side_outputs(stage, dump_name, out)
    return read_tsv(spark, path, cleaned_schema(fields))


def comments_to_tsv(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Comment dump to a TSV of line_no and the 15 fields, read back with the typed schema.

    Fails, writing nothing, when one of the 15 keys is absent from every good line.
    """
    return _tsv_job(spark, root, out, "comment_dump", COMMENT_FIELDS, "comments_to_tsv")


def posts_to_tsv(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Post dump to a TSV of line_no and the 21 fields, read back with the typed schema."""
    return _tsv_job(spark, root, out, "post_dump", POST_FIELDS, "posts_to_tsv")


__all__ = ["MissingFieldError", "clean_comments", "clean_posts", "comments_to_tsv", "good",
           "posts_to_tsv", "stage_dump", "write_side_outputs"]
