"""Parsing raw dump lines into JSON records.

Each line is trimmed of outer white space.  Lines that become empty are blank and
skipped; a line whose trimmed text is not exactly one JSON object is bad; every
other line is a good record, parsed once into a VARIANT (a repeated key keeps its
last value).  Parsing is a JVM expression, so it runs inside whole-stage code
generation and scales with the number of file splits.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from threadlake.session import configure

GOOD, BLANK, BAD = "good", "blank", "bad"


def trimmed(line: Column) -> Column:
    """The line without outer (Unicode) white space."""
    return F.regexp_replace(line, r"(?U)^\s+|\s+$", "")


def spread(df: DataFrame) -> DataFrame:
    """Spread a scan that arrives in fewer splits than the cluster has cores.

    Parsing is CPU-bound.  A large dump already comes in many splits and is left
    alone (no shuffle); a small file, or one written as a single row group, would
    otherwise be parsed by one task.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df


def classify_lines(dump: DataFrame, line_col: str = "line") -> DataFrame:
    """Add ``record`` (VARIANT, null unless good) and ``status`` (good, blank, bad).

    The parse runs once per line.  ``record`` and ``status`` come out of a
    one-row generator (``inline``), which the optimizer cannot push later filters
    through; without it, a filter such as ``id IS NOT NULL`` on a typed field
    would be rewritten into the scan side and parse every line again.
    """
    configure(dump.sparkSession)
    if not dump.isStreaming:
        dump = spread(dump)
    cols = dump.columns
    # The parser stops after the first value and ignores what follows.  So the line is parsed as
    # the first of two items, and is one value only if the second is the number put behind it.
    text = dump.select(*cols, trimmed(F.col(line_col)).alias("_text")).withColumn("_end", F.xxhash64("_text"))
    pair = F.concat(F.lit("["), "_text", F.lit(","), F.col("_end").cast("string"), F.lit("]"))
    parsed = text.select(*cols, "_text", "_end", F.try_parse_json(pair).alias("_parsed"))
    t, v = F.col("_text"), F.col("_parsed")
    one_value = F.coalesce(F.try_variant_get(v, "$[1]", "long") == F.col("_end"), F.lit(False))
    is_object = t.startswith("{") & one_value
    outcome = F.struct(
        F.when(is_object, F.variant_get(v, "$[0]", "variant")).alias("record"),
        F.when(is_object, F.lit(GOOD)).when(t == "", F.lit(BLANK)).otherwise(F.lit(BAD))
        .alias("status"))
    return parsed.select(*cols, F.inline(F.array(outcome)))


def good_records(dump: DataFrame, keep=("line_no",)) -> DataFrame:
    """Good lines only: ``keep`` columns plus ``record``."""
    return (classify_lines(dump)
            .where(F.col("record").isNotNull())
            .select(*keep, "record"))


def bad_lines(dump: DataFrame) -> DataFrame:
    """Lines that are neither blank nor one JSON object, exactly as stored."""
    return (classify_lines(dump)
            .where(F.col("status") == BAD)
            .select("line_no", "line"))
