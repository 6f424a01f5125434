"""Allow and block rules for urls, looked up by hash as in safe-browsing lists.

A rule is a host and the start of a path.  Every url is expanded into the expressions a
rule could have: each suffix of its host at a label's edge, with each prefix of its path.
Only the label counts and path lengths that occur among the rules are made, so a url has
few expressions.  They meet the rules by the first PREFIX digits of their SHA-256 digest
alone; the full digests of the rules listed under that prefix then decide, and the longest
rule wins.

Urls are judged once for each distinct host and path, so a page that is linked
everywhere is one row at the join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PREFIX = 8


def split_url(url) -> tuple[F.Column, F.Column]:
    """Host (A-Z lower-cased) and path of a url; both empty without ``://``."""
    url = F.coalesce(F.col(url), F.lit(""))
    at = F.instr(url, "://")
    rest = F.when(at > 0, F.substr(url, at + 3)).otherwise("")
    host = F.regexp_extract(rest, r"^[^/?#]*", 0)
    path = F.regexp_extract(F.substr(rest, F.length(host) + 1), r"^[^?#]*", 0)
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.translate(host, upper, upper.lower()), path


def judge_urls(pages: DataFrame, rules: DataFrame, default: str = "allow") -> DataFrame:
    """``pages`` with host, path, rule and verdict.

    ``rules`` has host, path and verdict.  A rule fits its host and all hosts below it if the
    url's path starts with the rule's.  Of several the longest (host and path together) wins,
    then the one with the longer host, then ``block``.  Where none fits, ``rule`` is null and the
    verdict is ``default``.  Null urls and urls without a host fit no rule.
    """
    host, path = split_url("url")
    pages = pages.drop("host", "path", "rule", "verdict").withColumns({"host": host, "path": path})
    rules = rules.select(F.col("host").alias("_host"), F.col("path").alias("_path"), "verdict",
                         F.concat("host", "path").alias("rule"),
                         F.sha2(F.concat_ws("\n", "host", "path"), 256).alias("_rule"))
    # Distinct shapes only: at most label counts times path lengths.
    shapes = rules.select(F.size(F.split("_host", r"\.")).alias("labels"),
                          F.length("_path").alias("chars")).distinct().collect()
    lengths: dict[int, list[int]] = {}
    for shape in shapes:
        lengths.setdefault(shape["labels"], []).append(shape["chars"])
    urls = pages.select("host", "path").where("host != ''").distinct()
    made = [F.when((F.size(F.split("host", r"\.")) >= labels) & (F.length("path") >= chars),
                   F.concat_ws("\n", F.substring_index("host", ".", -labels),
                               F.substring("path", 1, chars)))
            for labels, sizes in sorted(lengths.items()) for chars in sorted(sizes)]
    digests = urls.select("host", "path", F.explode(F.array_compact(F.array(*made))).alias("_e")) \
        .select("host", "path", F.sha2("_e", 256).alias("_digest")) if made else \
        urls.select("host", "path", F.lit("").alias("_digest")).limit(0)
    # Equal rules are listed once, so a prefix lists more than one rule only where digests begin alike.
    listed = (rules.groupBy("_rule").agg(F.max(F.struct("verdict", "rule", F.length("_host").alias("host"))).alias("r"))
              .groupBy(F.substring("_rule", 1, PREFIX).alias("_prefix"))
              .agg(F.collect_list(F.struct(F.col("_rule").alias("digest"), "r.*")).alias("_listed")))
    best = F.max(F.struct(F.length("_r.rule"), "_r.host", "_r.verdict", "_r.rule"))
    judged = (digests.withColumn("_prefix", F.substring("_digest", 1, PREFIX)).join(listed, "_prefix")
              .select("host", "path", F.explode(F.filter("_listed", lambda r: r["digest"] == F.col("_digest"))).alias("_r"))
              .groupBy("host", "path").agg(best.alias("_best")))
    return (pages.join(judged, ["host", "path"], "left")
            .withColumns({"rule": F.col("_best.rule"),
                          "verdict": F.coalesce("_best.verdict", F.lit(default))})
            .drop("_best"))
