"""Datasets laid out as theme folders, and their ingestion into line tables.

A theme folder holds one community's files, each prefixed by the theme name:
``<root>/<theme>/<theme>_comments`` and ``<theme>_submissions`` (with ``.zst`` when
compressed).  Processed files, samples and databases beside them are left alone.  ``ingest_theme`` turns them into the dataset layout
the jobs read: ``comment_dump`` and ``post_dump`` tables of (line_no, dump_file,
line), numbered in file order.

Line order comes from the scan itself: each file split is read in order by one
task, so (file path, split start, position within the task) sorts lines in file
order; the global rank over that key is computed without a single-task window.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threadlake.operators.ranking import rank_rows
from threadlake.sources import compressed
from threadlake.sources.sinks import write_parquet

ARTIFACTS = {"comment_dump": "comments", "post_dump": "submissions"}


def theme_paths(root: str, theme: str) -> dict[str, str]:
    """Paths of a theme's raw dumps, keyed by the table they become."""
    base = f"{root.rstrip('/')}/{theme}"
    return {table: f"{base}/{theme}_{suffix}" for table, suffix in ARTIFACTS.items()}


def read_text_lines(spark: SparkSession, path: str, dump_file: str) -> DataFrame:
    """line_no, dump_file, line for a JSON-lines file (or folder, or glob) in file order."""
    raw = (spark.read.option("lineSep", "\n").text(path)
           .select(F.col("value").alias("line"),
                   F.col("_metadata.file_path").alias("_file"),
                   F.col("_metadata.file_block_start").alias("_block"),
                   F.monotonically_increasing_id().alias("_pos")))
    ranked = rank_rows(raw, (F.col("_file"), F.col("_block"), F.col("_pos")), "_rank")
    return ranked.select((F.col("_rank") - 1).alias("line_no"), F.lit(dump_file).alias("dump_file"),
                         "line")


def raw_file(spark: SparkSession, path: str, suffix: str | None = None) -> str:
    """The one raw dump at ``path``: the exact name, with ``suffix`` if given, else plain or ``.zst``.

    Raises when there is none, and when both forms exist and ``suffix`` does not choose.
    """
    names = [path + suffix] if suffix is not None else [path, path + ".zst"]
    found = [f for name in names for f in compressed.list_files(spark, name)]
    if len(found) != 1:
        raise ValueError(f"expected one of {', '.join(names)}; found {len(found)}")
    return found[0]


def read_dump(spark: SparkSession, path: str, dump_file: str, stage: str,
              suffix: str | None = None) -> DataFrame:
    """Dump lines of the raw file at ``path``: zstd (any window) via the stream decoder, else text."""
    file = raw_file(spark, path, suffix)
    if file.endswith(".zst"):
        lines = compressed.read_zstd_lines(spark, [file], stage)
        return lines.select("line_no", F.lit(dump_file).alias("dump_file"), "line")
    return read_text_lines(spark, file, dump_file)


def ingest_theme(spark: SparkSession, root: str, theme: str, out: str,
                 suffix: str | None = None) -> str:
    """Write a theme's raw dumps as the ``comment_dump`` and ``post_dump`` tables under ``out``.

    ``suffix`` names the raw files' ending where it is neither nothing nor ``.zst``, or where both
    forms exist.  Returns ``out``, which the jobs over raw dumps can read.
    """
    for table, path in theme_paths(root, theme).items():
        name = path.rsplit("/", 1)[-1]
        lines = read_dump(spark, path, name, f"{out}/_stage_{table}", suffix)
        write_parquet(lines, f"{out}/{table}.parquet")
    return out


def theme_files(spark: SparkSession, root: str, suffix: str) -> dict[str, list[str]]:
    """The raw ``<theme>_<suffix>`` files below every theme folder, plain ones and ``.zst`` ones.

    A plain dump may also be a folder of part files.  Raises when a theme has both forms.
    """
    jvm = spark.sparkContext._jvm
    found, themes = {"": [], ".zst": []}, set()
    for ending, files in found.items():
        pattern = jvm.org.apache.hadoop.fs.Path(f"{root.rstrip('/')}/*/*_{suffix}{ending}")
        fs = pattern.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        for path in (status.getPath() for status in fs.globStatus(pattern) or []):
            theme = path.getParent().getName()
            if path.getName() != f"{theme}_{suffix}{ending}":
                continue
            if theme in themes:
                raise ValueError(f"{theme} has its {suffix} both plain and compressed")
            themes.add(theme)
            files.append(path.toString())
    return found


# A line's place in its theme's dump.
PLACE = ("_file", "_block", "_pos")


def read_themes(spark: SparkSession, root: str, suffix: str, stage: str) -> DataFrame:
    """theme, line and PLACE of every raw line of this kind below all theme folders, in one scan."""
    files = theme_files(spark, root, suffix)
    lines = spark.createDataFrame([], "line string, _file string, _block long, _pos long")
    if files[""]:
        plain = spark.read.option("lineSep", "\n").option("recursiveFileLookup", "true").text(files[""])
        # File paths are encoded as in a url, but for the plus sign.
        path = F.url_decode(F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B")))
        lines = lines.unionByName(plain.select(
            F.col("value").alias("line"), path.alias("_file"), F.col("_metadata.file_block_start").alias("_block"),
            F.monotonically_increasing_id().alias("_pos")))
    if files[".zst"]:
        packed = compressed.read_zstd_lines(spark, files[".zst"], stage)
        lines = lines.unionByName(packed.select("line", F.col("file").alias("_file"),
                                                F.lit(0).cast("long").alias("_block"), F.col("line_no").alias("_pos")))
    return lines.withColumn("theme", F.regexp_extract("_file", rf"/([^/]+)/\1_{suffix}(\.zst|/[^/]+)?$", 1))
