"""Text jobs: near-duplicate titles and repeated comment text.

Near-duplicate search compares distinct sets of word 3-shingles, and only those that share a rare
shingle, by a prefix filter that misses none.  Equal titles are one set until the result is written.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threadlake.functions.common import DELETED, REMOVED, is_active_author
from threadlake.operators.dedup import first_wins_nonnull
from threadlake.sources.sinks import materialize

# Unicode white space, as Python's str.split() and Java's (?U)\s understand it.
WHITE = r"(?U)\s+"


class TitleSets(NamedTuple):
    """Stored tables: ``posts`` (id, set_id) and ``sets`` (set_id, shingles, rarest first)."""

    posts: DataFrame
    sets: DataFrame


def title_shingles(posts: DataFrame) -> DataFrame:
    """id, shingles: distinct lower-cased word 3-grams of each first-seen post title."""
    first = first_wins_nonnull(posts.where(F.col("title").isNotNull())
                               .select("seq", "id", "title"), "id", "seq")
    tokens = F.filter(F.split(F.lower("title"), WHITE), lambda t: t != "")
    return (first.select("id", tokens.alias("t"))
            .where(F.size("t") >= 3)
            .select("id", F.array_distinct(F.transform(
                F.sequence(F.lit(0), F.size("t") - 3),
                lambda i: F.concat_ws(" ", F.col("t")[i], F.col("t")[i + 1], F.col("t")[i + 2])))
                .alias("shingles")))


def title_sets(posts: DataFrame, out: str) -> TitleSets:
    """The distinct shingle sets of all titles, stored below ``out``, and which posts have them."""
    titles = materialize(title_shingles(posts).withColumn("shingles", F.array_sort("shingles"))
                         .withColumn("set_id", F.sha2(F.concat_ws("\n", "shingles"), 256)), f"{out}/titles")
    sets = titles.groupBy("set_id").agg(F.any_value("shingles").alias("shingles"))
    shingles = sets.select("set_id", F.size("shingles").alias("n"), F.explode("shingles").alias("shingle"))
    counts = shingles.groupBy("shingle").agg(F.count(F.lit(1)).alias("df"))
    # Rarest first, in the same order for every set.
    ordered = shingles.join(counts, "shingle").groupBy("set_id").agg(
        F.array_sort(F.collect_list(F.struct("df", "shingle"))).alias("s")) \
        .select("set_id", F.col("s.shingle").alias("shingles"))
    return TitleSets(titles.select("id", "set_id"), materialize(ordered, f"{out}/sets"))


def similar_sets(titles: TitleSets, least: float = 0.9) -> DataFrame:
    """set_a, set_b, jaccard for every two distinct sets with Jaccard of ``least`` or more.

    Two such sets share one of the first n - ceil(least * n) + 1 of their n shingles when both list
    them in one order, rarest first.  So joining on those few shingles misses no pair.
    """
    n = F.size("shingles")
    # A little less than the exact bound, so that rounding never shortens a prefix.
    first = (n - F.ceil(n * F.lit(least - 1e-9)) + 1).cast("int")
    keys = titles.sets.select("set_id", n.alias("n"), F.explode(F.slice("shingles", F.lit(1), first)).alias("k"))
    a, b = keys.alias("a"), keys.alias("b")
    pairs = (a.join(b, (F.col("a.k") == F.col("b.k")) & (F.col("a.set_id") < F.col("b.set_id"))
                    & (F.least("a.n", "b.n") >= F.greatest("a.n", "b.n") * (least - 1e-9)))
             .select(F.col("a.set_id").alias("set_a"), F.col("b.set_id").alias("set_b")).distinct())
    sa, sb = (titles.sets.select(F.col("set_id").alias(f"set_{x}"), F.col("shingles").alias(f"s{x}")) for x in "ab")
    jaccard = F.size(F.array_intersect("sa", "sb")) / F.size(F.array_union("sa", "sb"))
    return (pairs.join(sa, "set_a").join(sb, "set_b").select("set_a", "set_b", jaccard.alias("jaccard"))
            .where(F.col("jaccard") >= least))


def near_duplicate_titles(titles: TitleSets, least: float = 0.9) -> DataFrame:
    """id_a, id_b, jaccard for every two posts whose titles have Jaccard of ``least`` or more."""
    same = titles.sets.select(F.col("set_id").alias("set_a"), F.col("set_id").alias("set_b"),
                              F.lit(1.0).alias("jaccard"))
    a = titles.posts.select(F.col("id").alias("a"), F.col("set_id").alias("set_a"))
    b = titles.posts.select(F.col("id").alias("b"), F.col("set_id").alias("set_b"))
    pairs = similar_sets(titles, least).unionByName(same).join(a, "set_a").join(b, "set_b")
    return (pairs.where((F.col("set_a") != F.col("set_b")) | (F.col("a") < F.col("b")))
            .select(F.least("a", "b").alias("id_a"), F.greatest("a", "b").alias("id_b"), "jaccard"))


def normal_body(body):
    """Lower-cased body with every run of white space made one space, trimmed."""
    return F.trim(F.regexp_replace(F.lower(body), WHITE, " "))


def duplicate_body_spam(comments: DataFrame, min_chars: int = 20, min_ids: int = 3) -> DataFrame:
    """author, body_norm, comments (distinct ids), communities for texts reused by an author.

    Texts are counted by their digest; only the reused ones are fetched afterwards.
    """
    texts = (comments.where(is_active_author() & F.col("id").isNotNull() & F.col("body").isNotNull()
                            & ~F.col("body").isin(DELETED, REMOVED))
             .select("author", normal_body(F.col("body")).alias("body_norm"), "id", "subreddit")
             .where(F.length("body_norm") >= min_chars)
             .withColumn("digest", F.sha2("body_norm", 256)))
    reused = (texts.groupBy("author", "digest")
              .agg(F.countDistinct("id").alias("comments"),
                   F.countDistinct("subreddit").alias("communities"))
              .where(F.col("comments") >= min_ids))
    return (texts.select("author", "digest", "body_norm").join(reused, ["author", "digest"])
            .groupBy("author", "digest", "comments", "communities")
            .agg(F.any_value("body_norm").alias("body_norm"))
            .select("author", "body_norm", "comments", "communities"))


_WS_SQL = ("[\\x{0009}-\\x{000d}\\x{0020}\\x{0085}\\x{00a0}\\x{1680}\\x{2000}-\\x{200a}"
           "\\x{2028}\\x{2029}\\x{202f}\\x{205f}\\x{3000}]+")

DUPLICATE_BODY_SPAM_SQL = f"""
WITH r AS (
  SELECT DISTINCT author, trim(regexp_replace(lower(body), '{_WS_SQL}', ' ', 'g')) AS body_norm,
         id, subreddit
  FROM comment_rows
  WHERE author IS NOT NULL AND author NOT IN ('', '[deleted]') AND id IS NOT NULL
    AND body IS NOT NULL AND body NOT IN ('[deleted]', '[removed]'))
SELECT author, body_norm, count(DISTINCT id) AS comments, count(DISTINCT subreddit) AS communities
FROM r WHERE length(body_norm) >= 20
GROUP BY author, body_norm HAVING count(DISTINCT id) >= 3
"""
