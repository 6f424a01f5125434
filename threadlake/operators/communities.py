"""Community-level measures: catalogue joins, reference checks, overlap, domains, media.

The community catalogue is small (one row per community); it is broadcast only
after its row count has been checked, and joined with a shuffle otherwise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from threadlake.functions.common import is_active_author, month_index, utc_month
from threadlake.operators.ranking import broadcast_if_small

ACTIVE_SQL = "author IS NOT NULL AND author NOT IN ('', '[deleted]')"


def community_activity_overview(communities: DataFrame, comments: DataFrame,
                                posts: DataFrame) -> DataFrame:
    """One row per catalogue community with comments, posts and active authors (0 if idle)."""
    def side(df, is_comment):
        return df.where(F.col("subreddit_id").isNotNull()).select(
            "subreddit_id", "author", F.lit(is_comment).alias("_c"))
    activity = (side(comments, 1).unionByName(side(posts, 0))
                .groupBy("subreddit_id")
                .agg(F.sum("_c").alias("comments"), F.sum(1 - F.col("_c")).alias("posts"),
                     F.countDistinct(F.when(is_active_author(), F.col("author")))
                     .alias("active_authors")))
    catalogue = communities.select("subreddit_id", "display_name", "subscribers", "over18")
    return (catalogue.join(activity, "subreddit_id", "left")
            .select("subreddit_id", "display_name", "subscribers", "over18",
                    *[F.coalesce(c, F.lit(0)).cast("long").alias(c)
                      for c in ("comments", "posts", "active_authors")]))


COMMUNITY_ACTIVITY_OVERVIEW_SQL = f"""
WITH u AS (SELECT subreddit_id, author, 1 AS c FROM comment_rows
           UNION ALL SELECT subreddit_id, author, 0 AS c FROM post_rows),
a AS (SELECT subreddit_id, sum(c) AS comments, sum(1 - c) AS posts,
             count(DISTINCT CASE WHEN {ACTIVE_SQL} THEN author END) AS active_authors
      FROM u WHERE subreddit_id IS NOT NULL GROUP BY subreddit_id)
SELECT m.subreddit_id, m.display_name, m.subscribers, m.over18,
       CAST(coalesce(a.comments, 0) AS BIGINT) AS comments,
       CAST(coalesce(a.posts, 0) AS BIGINT) AS posts,
       CAST(coalesce(a.active_authors, 0) AS BIGINT) AS active_authors
FROM communities m LEFT JOIN a ON a.subreddit_id = m.subreddit_id
"""

REFERENCE_KINDS = ("missing", "unknown_id", "name_mismatch", "ok")


def reference_kinds(communities: DataFrame, rows: DataFrame, table_name: str) -> DataFrame:
    """Rows of one table tagged with ``table_name`` and their reference ``kind``."""
    catalogue = broadcast_if_small(communities.select(
        "subreddit_id", F.col("display_name").alias("_name")))
    kind = (F.when(F.col("subreddit").isNull() | F.col("subreddit_id").isNull(), "missing")
            .when(F.col("_name").isNull(), "unknown_id")
            .when(F.col("subreddit") != F.col("_name"), "name_mismatch")
            .otherwise("ok"))
    return (rows.join(catalogue, "subreddit_id", "left")
            .withColumn("kind", kind).withColumn("table_name", F.lit(table_name))
            .drop("_name"))


def reference_counts(tagged: DataFrame) -> DataFrame:
    """table_name, kind, rows with every (table, kind) present, zero counts included."""
    spark = tagged.sparkSession
    grid = spark.createDataFrame([(t, k) for t in ("comment_rows", "post_rows")
                                  for k in REFERENCE_KINDS], "table_name string, kind string")
    counts = tagged.groupBy("table_name", "kind").agg(F.count(F.lit(1)).alias("rows"))
    return (grid.join(counts, ["table_name", "kind"], "left")
            .select("table_name", "kind", F.coalesce("rows", F.lit(0)).cast("long").alias("rows")))


COMMUNITY_REFERENCE_CHECK_SQL = """
WITH u AS (SELECT 'comment_rows' AS table_name, subreddit, subreddit_id FROM comment_rows
           UNION ALL SELECT 'post_rows', subreddit, subreddit_id FROM post_rows),
k AS (SELECT table_name,
             CASE WHEN u.subreddit IS NULL OR u.subreddit_id IS NULL THEN 'missing'
                  WHEN m.subreddit_id IS NULL THEN 'unknown_id'
                  WHEN u.subreddit <> m.display_name THEN 'name_mismatch'
                  ELSE 'ok' END AS kind
      FROM u LEFT JOIN communities m ON u.subreddit_id = m.subreddit_id),
g AS (SELECT t.table_name, x.kind FROM (VALUES ('comment_rows'), ('post_rows')) t(table_name),
             (VALUES ('missing'), ('unknown_id'), ('name_mismatch'), ('ok')) x(kind))
SELECT g.table_name, g.kind, count(k.kind) AS rows
FROM g LEFT JOIN k ON g.table_name = k.table_name AND g.kind = k.kind
GROUP BY g.table_name, g.kind
"""


def community_author_churn(comments: DataFrame, posts: DataFrame) -> DataFrame:
    """subreddit, month, active_authors, churned_authors (inactive there the month after).

    Names are lower-cased.  The latest month of all has no next month yet: null.
    """
    def side(df):
        return (df.where(is_active_author() & F.col("subreddit").isNotNull())
                .select(F.lower("subreddit").alias("subreddit"), "author",
                        month_index().alias("_index"), utc_month().alias("month"))
                .where(F.col("month").isNotNull()))
    activity = side(comments).unionByName(side(posts))
    latest = activity.agg(F.max("_index")).scalar()
    # An author has at most one row per community and month here.
    next_active = F.lead("_index").over(Window.partitionBy("subreddit", "author").orderBy("_index"))
    churned = F.coalesce(next_active > F.col("_index") + 1, F.lit(True))
    return (activity.distinct().withColumn("_churned", churned)
            .groupBy("subreddit", "month", "_index")
            .agg(F.count(F.lit(1)).alias("active_authors"), F.count_if("_churned").alias("_n"))
            .select("subreddit", "month", "active_authors",
                    F.when(F.col("_index") < latest, F.col("_n")).alias("churned_authors")))


COMMUNITY_AUTHOR_CHURN_SQL = f"""
WITH u AS (SELECT subreddit, author, created_utc FROM comment_rows
           UNION ALL SELECT subreddit, author, created_utc FROM post_rows),
m AS (SELECT DISTINCT lower(subreddit) AS subreddit, author,
             date_trunc('month', DATE '1970-01-01' + CAST(floor(created_utc / 86400) AS INTEGER)) AS m
      FROM u WHERE {ACTIVE_SQL} AND subreddit IS NOT NULL AND created_utc IS NOT NULL)
SELECT a.subreddit, strftime(a.m, '%Y-%m') AS month, count(*) AS active_authors,
       CASE WHEN a.m < (SELECT max(m) FROM m) THEN count(*) FILTER (WHERE b.author IS NULL) END
         AS churned_authors
FROM m a LEFT JOIN m b ON a.subreddit = b.subreddit AND a.author = b.author
                      AND b.m = a.m + INTERVAL 1 MONTH
GROUP BY a.subreddit, a.m
"""


def community_overlap(comments: DataFrame) -> DataFrame:
    """a, b, shared, jaccard for every two communities sharing a commenter.

    Each author's set of communities is reduced to its distinct combination;
    combinations are counted, and only then expanded into community pairs, so
    the pair expansion runs once per distinct combination (bounded by the number
    of communities an author uses), weighted by how many authors share it.
    """
    pairs = (comments.where(is_active_author() & F.col("subreddit").isNotNull())
             .select("author", "subreddit").distinct())
    sizes = pairs.groupBy("subreddit").agg(F.count(F.lit(1)).alias("n"))
    combos = (pairs.groupBy("author").agg(F.array_sort(F.collect_list("subreddit")).alias("set"))
              .groupBy("set").agg(F.count(F.lit(1)).alias("authors")))
    expanded = (combos.select("authors", F.posexplode("set").alias("i", "a"), "set")
                .select("authors", "a", F.explode(F.slice("set", F.col("i") + 2, F.size("set"))).alias("b")))
    shared = expanded.groupBy("a", "b").agg(F.sum("authors").cast("long").alias("shared"))
    sa, sb = sizes.alias("sa"), sizes.alias("sb")
    return (shared.join(sa, F.col("a") == F.col("sa.subreddit"))
            .join(sb, F.col("b") == F.col("sb.subreddit"))
            .select("a", "b", "shared",
                    (F.col("shared") / (F.col("sa.n") + F.col("sb.n") - F.col("shared")))
                    .alias("jaccard")))


COMMUNITY_OVERLAP_SQL = f"""
WITH p AS (SELECT DISTINCT subreddit, author FROM comment_rows
           WHERE {ACTIVE_SQL} AND subreddit IS NOT NULL),
s AS (SELECT subreddit, count(*) AS n FROM p GROUP BY subreddit),
x AS (SELECT p1.subreddit AS a, p2.subreddit AS b, count(*) AS shared
      FROM p p1 JOIN p p2 ON p1.author = p2.author AND p1.subreddit < p2.subreddit GROUP BY 1, 2)
SELECT x.a, x.b, x.shared, x.shared / (sa.n + sb.n - x.shared) AS jaccard
FROM x JOIN s sa ON sa.subreddit = x.a JOIN s sb ON sb.subreddit = x.b
"""


def domain_counts(posts: DataFrame) -> DataFrame:
    """domain (lower-cased, one leading 'www.' removed), posts, authors, total_score."""
    links = posts.where((F.col("is_self") == F.lit(False)) & F.col("domain").isNotNull())
    domain = F.regexp_replace(F.lower("domain"), r"^www\.", "")
    return (links.groupBy(domain.alias("domain"))
            .agg(F.count(F.lit(1)).alias("posts"),
                 F.countDistinct(F.when(is_active_author(), F.col("author"))).alias("authors"),
                 F.coalesce(F.sum("score"), F.lit(0)).cast("long").alias("total_score")))


DOMAIN_COUNTS_SQL = f"""
SELECT regexp_replace(lower(domain), '^www\\.', '') AS domain, count(*) AS posts,
       count(DISTINCT CASE WHEN {ACTIVE_SQL} THEN author END) AS authors,
       CAST(coalesce(sum(score), 0) AS BIGINT) AS total_score
FROM post_rows WHERE is_self = false AND domain IS NOT NULL GROUP BY 1
"""


def media_providers(posts: DataFrame) -> DataFrame:
    """provider, posts, domains for posts whose media is a non-empty JSON object."""
    media = F.try_parse_json(F.col("media"))
    typed = F.variant_get(media, "$.type", "variant")
    provider = (F.when(F.variant_get(media, "$.hosted_video", "variant").isNotNull(), "hosted_video")
                .when(F.schema_of_variant(typed) == "STRING", F.try_variant_get(typed, "$", "string"))
                .otherwise("other"))
    objects = (posts.where(F.col("media").isNotNull())
               .withColumn("_keys", F.size(F.json_object_keys("media")))
               .where((F.col("_keys") > 0) & media.isNotNull()))
    return (objects.groupBy(provider.alias("provider"))
            .agg(F.count(F.lit(1)).alias("posts"), F.countDistinct("domain").alias("domains")))


MEDIA_PROVIDERS_SQL = """
WITH m AS (SELECT domain, media FROM post_rows
           WHERE media IS NOT NULL AND json_valid(media) AND json_type(media) = 'OBJECT'
             AND json_keys(media) <> [])
SELECT CASE WHEN json_exists(media, '$.hosted_video') THEN 'hosted_video'
            WHEN json_type(media, '$.type') = 'VARCHAR' THEN media ->> '$.type'
            ELSE 'other' END AS provider,
       count(*) AS posts, count(DISTINCT domain) AS domains
FROM m GROUP BY 1
"""
