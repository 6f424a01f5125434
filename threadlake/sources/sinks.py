"""Writers for the export formats, and read-back helpers.

TSV files use RFC-4180 quoting: a value holding a tab, newline or quote is quoted
and quotes are doubled; outer spaces are kept; null and empty text are both
written as nothing (so both read back as null).  JSON lines keep explicit nulls
and write non-ASCII text unescaped.  Every writer produces a folder of part
files, one per task, so exports scale with the cluster.

Writers refuse to replace an existing path: every job writes into its own new
output folder, and nothing that a previous run or another job left is removed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

TSV_OPTIONS = {
    "sep": "\t", "header": "true", "quote": '"', "escape": '"', "escapeQuotes": "true",
    "nullValue": "", "emptyValue": "", "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false", "lineSep": "\n",
}

TSV_READ_OPTIONS = {
    "sep": "\t", "header": "true", "quote": '"', "escape": '"', "multiLine": "true",
    "nullValue": "", "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
    "mode": "FAILFAST",
}

# Else shuffle files stay until the driver happens to collect its garbage.
DROP_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def write_tsv(df: DataFrame, path: str) -> str:
    """Write ``df`` to the new folder ``path`` as tab-separated text with a header."""
    df.write.mode("errorifexists").options(**TSV_OPTIONS).csv(path)
    return path


def read_tsv(spark: SparkSession, path: str, schema) -> DataFrame:
    """Read a TSV folder written by :func:`write_tsv` with a fixed schema."""
    return spark.read.schema(schema).options(**TSV_READ_OPTIONS).csv(path)


def write_jsonl(df: DataFrame, path: str) -> str:
    """Write ``df`` to the new folder ``path`` as JSON lines, keeping null fields."""
    df.write.mode("errorifexists").option("ignoreNullFields", "false").json(path)
    return path


def read_jsonl(spark: SparkSession, path: str, schema) -> DataFrame:
    return spark.read.schema(schema).option("mode", "FAILFAST").json(path)


def write_parquet(df: DataFrame, path: str, mode: str = "errorifexists") -> str:
    df.write.mode(mode).parquet(path)
    return path


def materialize(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as a Parquet table under ``path`` and return the table.

    Used to cut lineage before a result feeds several outputs, so the upstream
    plan runs once; the table lives in the shared job folder.  What the write shuffled
    is dropped with it, so a job of several steps holds the shuffles of one at a time.
    """
    spark = df.sparkSession
    before = spark.conf.get(DROP_SHUFFLES, None)
    spark.conf.set(DROP_SHUFFLES, "true")
    try:
        write_parquet(df, path)
    finally:
        if before is None:
            spark.conf.unset(DROP_SHUFFLES)
        else:
            spark.conf.set(DROP_SHUFFLES, before)
    return spark.read.parquet(path)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on its (possibly remote) file system."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hadoop_path))
