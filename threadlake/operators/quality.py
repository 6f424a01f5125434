"""Rule checks on the cleaned exports.

Each rule is a boolean column; a row breaks a rule only when the rule is true
(null values break no rule except the ones about nulls).  Rules are evaluated in
one projection, exploded to (rule) rows only for violations, and counted.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ID_CHARS = r"^[0-9a-z]*\z"
TIME_LOW, TIME_HIGH = 1104537600, 1893456000


def _true(c: Column) -> Column:
    return F.coalesce(c, F.lit(False))


def with_first_seq(df: DataFrame) -> DataFrame:
    """Add ``_first_seq``: the smallest seq of an id that occurs more than once, else null.

    Only two columns are aggregated, and whole rows meet only the repeated ids.
    """
    repeated = (df.where(F.col("id").isNotNull()).groupBy("id")
                .agg(F.min("seq").alias("_first_seq"), F.count(F.lit(1)).alias("_n"))
                .where(F.col("_n") > 1).drop("_n"))
    return df.join(repeated, "id", "left").select(*df.columns, "_first_seq")


def common_rules() -> dict[str, Column]:
    return {
        "id_missing": F.col("id").isNull() | (F.col("id") == ""),
        "id_format": _true((F.col("id") != "") & ~F.col("id").rlike(ID_CHARS)),
        "id_repeated": _true(F.col("seq") > F.col("_first_seq")),
        "author_missing": F.col("author").isNull() | (F.col("author") == ""),
        "time_missing": F.col("created_utc").isNull(),
        "time_range": _true((F.col("created_utc") < TIME_LOW) | (F.col("created_utc") >= TIME_HIGH)),
        "scraped_before_created": _true(F.col("retrieved_on") < F.col("created_utc")),
    }


def comment_rules() -> dict[str, Column]:
    rules = common_rules()
    rules.update({
        "link_format": _true(~F.col("link_id").rlike(r"^t3_[0-9a-z]+\z")),
        "parent_format": _true(~F.col("parent_id").rlike(r"^t[13]_[0-9a-z]+\z")),
        "controversiality_value": _true(~F.col("controversiality").isin(0, 1)),
    })
    return rules


def post_rules() -> dict[str, Column]:
    rules = common_rules()
    rules.update({
        "self_domain": _true(F.col("is_self") & ~F.col("domain").startswith("self.")),
        "negative_num_comments": _true(F.col("num_comments") < 0),
    })
    return rules


def violations(df: DataFrame, table_name: str, rules: dict[str, Column]) -> DataFrame:
    """One row per (violating row, rule): table_name, rule, seq and the row's columns.

    ``df`` needs a ``retrieved_on`` column, the scrape time.
    """
    names = list(rules)
    flagged = with_first_seq(df).withColumn("_broken", F.array(*[F.when(rules[n], F.lit(n)) for n in names]))
    return (flagged.select(F.lit(table_name).alias("table_name"),
                           F.explode(F.array_compact("_broken")).alias("rule"),
                           *df.columns))


def violation_counts(broken: DataFrame, table_rules: dict[str, list[str]]) -> DataFrame:
    """table_name, rule, violations for every rule, zero counts included."""
    spark = broken.sparkSession
    grid = spark.createDataFrame([(t, r) for t, rs in table_rules.items() for r in rs],
                                 "table_name string, rule string")
    counts = broken.groupBy("table_name", "rule").agg(F.count(F.lit(1)).alias("violations"))
    return (grid.join(counts, ["table_name", "rule"], "left")
            .select("table_name", "rule",
                    F.coalesce("violations", F.lit(0)).cast("long").alias("violations")))


def _sql_rules(table, extra, source):
    common = [
        ("id_missing", "id IS NULL OR id = ''"),
        ("id_format", "id <> '' AND NOT regexp_full_match(id, '[0-9a-z]*')"),
        ("id_repeated", "id IS NOT NULL AND seq > min(seq) OVER (PARTITION BY id)"),
        ("author_missing", "author IS NULL OR author = ''"),
        ("time_missing", "created_utc IS NULL"),
        ("time_range", f"created_utc < {TIME_LOW} OR created_utc >= {TIME_HIGH}"),
        ("scraped_before_created", "retrieved_on < created_utc"),
    ]
    rules = common + extra
    cols = ", ".join(f"coalesce({expr}, false) AS {name}" for name, expr in rules)
    sums = " UNION ALL ".join(
        f"SELECT '{table}' AS table_name, '{name}' AS rule, count(*) FILTER (WHERE {name}) AS violations FROM f_{table}"
        for name, _ in rules)
    return f"f_{table} AS (SELECT {cols} FROM {source})", sums


_C_CTE, _C_SUM = _sql_rules("comment_rows", [
    ("link_format", "NOT regexp_full_match(link_id, 't3_[0-9a-z]+')"),
    ("parent_format", "NOT regexp_full_match(parent_id, 't[13]_[0-9a-z]+')"),
    ("controversiality_value", "controversiality NOT IN (0, 1)"),
], "comment_rows")
_P_CTE, _P_SUM = _sql_rules("post_rows", [
    ("self_domain", "is_self AND NOT starts_with(domain, 'self.')"),
    ("negative_num_comments", "num_comments < 0"),
], "post_rows LEFT JOIN post_scrapes USING (seq)")

VALIDATE_CLEANED_ROWS_SQL = f"WITH {_C_CTE}, {_P_CTE}\n{_C_SUM} UNION ALL {_P_SUM}"
