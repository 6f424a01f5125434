import os

import pytest
import zstandard
from pyspark.sql import functions as F

from threadlake.plans import clean
from threadlake.sources import datasets


def _theme(folder, theme, comments, posts, compress=False):
    os.makedirs(os.path.join(folder, theme))
    for suffix, lines in (("comments", comments), ("submissions", posts)):
        data = ("\n".join(lines) + "\n").encode("utf-8")
        name = os.path.join(folder, theme, f"{theme}_{suffix}.jsonl")
        if compress:
            params = zstandard.ZstdCompressionParameters.from_level(3, window_log=31)
            data = zstandard.ZstdCompressor(compression_params=params).compress(data)
            name += ".zst"
        with open(name, "wb") as fh:
            fh.write(data)


# Made-up forum records for the test.
COMMENTS = [f'{{"id":"c{i}","author":"u{i % 7}","link_id":"t3_p{i % 5}"}}' for i in range(3000)]
POSTS = [f'{{"id":"p{i}","author":"u{i % 3}"}}' for i in range(40)] + ["{bad", ""]


def test_text_lines_keep_file_order_across_splits(spark, scratch):
    _theme(scratch, "demo", COMMENTS, POSTS)
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        lines = datasets.read_text_lines(
            spark, datasets.theme_paths(scratch, "demo")["comment_dump"] + "*", "demo_comments")
        got = [(r["line_no"], r["line"]) for r in lines.orderBy("line_no").collect()]
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert got == list(enumerate(COMMENTS))


def test_ingested_theme_feeds_the_jobs(spark, scratch):
    _theme(scratch, "demo", COMMENTS, POSTS, compress=True)
    root = datasets.ingest_theme(spark, scratch, "demo", os.path.join(scratch, "dataset"),
                                 ".jsonl.zst")
    dump = spark.read.parquet(os.path.join(root, "post_dump.parquet"))
    assert sorted((r["line_no"], r["line"]) for r in dump.collect()) == list(enumerate(POSTS))
    cleaned = clean.clean_comments(spark, root, out=os.path.join(scratch, "clean"))
    assert cleaned.count() == len(COMMENTS)


def test_only_the_raw_files_of_a_theme_are_read(spark, scratch):
    _theme(scratch, "demo", ["{}"], ["{}"])  # processed files
    folder = os.path.join(scratch, "demo")
    for name, lines in (("comments", COMMENTS[:2]), ("submissions", POSTS[:3]),
                        ("comments.10000.jsonl", COMMENTS[:1]), ("comments.db", ["x"])):
        with open(os.path.join(folder, f"demo_{name}"), "w") as fh:
            fh.write("\n".join(lines) + "\n")
    root = datasets.ingest_theme(spark, scratch, "demo", os.path.join(scratch, "dataset"))
    read = lambda t: [r["line"] for r in spark.read.parquet(f"{root}/{t}.parquet").orderBy("line_no").collect()]
    assert read("comment_dump") == COMMENTS[:2] and read("post_dump") == POSTS[:3]
    with open(os.path.join(folder, "demo_comments.zst"), "wb") as fh:
        fh.write(b"")
    with pytest.raises(ValueError):
        datasets.raw_file(spark, os.path.join(folder, "demo_comments"))


def test_odd_numbers_and_times(spark):
    from threadlake.functions.common import utc_date
    from threadlake.functions.json_values import as_double
    rows = spark.createDataFrame([(x,) for x in ('"5d"', '"NaN"', '"0x1p3"', '"5.5"', "7", "1e3")], "j string")
    got = [r[0] for r in rows.select(as_double(F.parse_json("j"))).collect()]
    assert got == [None, None, None, 5.5, 7.0, 1000.0]
    times = spark.createDataFrame([(1_600_000_000_000_000_000,), (86_400,)], "t long")
    assert [str(r[0]) for r in times.select(utc_date("t")).collect()] == ["None", "1970-01-02"]
