"""Reply-tree and reply-graph jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from threadlake.operators import graph, transcripts
from threadlake.session import new_output_dir
from threadlake.sources import tables
from threadlake.sources.sinks import materialize


def comment_depth(spark: SparkSession, root: str) -> DataFrame:
    """Depth and thread root of every comment, following parent links."""
    return graph.comment_depth(tables.comments(spark, root, ["seq", "id", "parent_id"]))


def thread_tree_stats(spark: SparkSession, root: str) -> DataFrame:
    """Size, depth and top-level comments of every reply tree."""
    return graph.thread_tree_stats(comment_depth(spark, root))


def score_by_depth(spark: SparkSession, root: str) -> DataFrame:
    """Number and mean score of comments at each reply depth."""
    return graph.score_by_depth(comment_depth(spark, root),
                                tables.comments(spark, root, ["seq", "id", "score"]))


def reply_latency_by_depth(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """How long after their parent replies arrive, at each reply depth."""
    out = out or new_output_dir(spark, "reply_latency_by_depth")
    latencies = graph.reply_latencies(comment_depth(spark, root), tables.comments(
        spark, root, ["seq", "id", "parent_id", "created_utc"]))
    return graph.latency_by_depth(materialize(latencies, f"{out}/latencies"))


def _edges(spark, root, out):
    return materialize(graph.reply_graph_edges(
        tables.comments(spark, root, ["seq", "id", "author", "parent_id"])), f"{out}/edges")


def author_reply_components(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Connected components of the undirected author reply graph."""
    out = out or new_output_dir(spark, "author_reply_components")
    return graph.author_components(_edges(spark, root, out))


def author_rank(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """PageRank of authors in the directed, weighted reply graph."""
    out = out or new_output_dir(spark, "author_rank")
    return graph.author_rank(_edges(spark, root, out))


def thread_transcripts(spark: SparkSession, root: str) -> DataFrame:
    """Every thread's comments in reading order, each reply below its parent."""
    return transcripts.thread_transcripts(tables.comments(
        spark, root, ["seq", "id", "parent_id", "author", "created_utc", "body"]))
