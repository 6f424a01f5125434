"""Reading order of whole threads, however deep or large they are.

A thread is walked by entering a comment, walking its replies in turn, and leaving it again.  These
events form one linked list for each thread: the event after entering a comment is entering its first
reply, or leaving it where there is none; the event after leaving it is entering the next comment with
the same parent, or leaving the parent.  How many comments are entered from an event on then follows by
pointer jumping, which doubles the distance in every round.  No task holds a thread, and a chain of
L replies takes about log2(2 L) rounds.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threadlake.operators.dedup import first_wins_nonnull
from threadlake.operators.graph import comment_depth
from threadlake.operators.ranking import rank_rows
from threadlake.session import new_output_dir
from threadlake.sources.sinks import materialize


def _events(comments: DataFrame) -> DataFrame:
    """event, next and entered (1 or 0) from comments with parent_id, id and number.

    Comments with one parent have consecutive numbers in reading order.  Entering the comment with number
    n is event 2 n, leaving it event 2 n + 1.
    """
    families = comments.groupBy("parent_id").agg(F.min("number").alias("first"), F.max("number").alias("last"))
    own = comments.select(F.concat(F.lit("t1_"), "id").alias("parent_id"), F.col("number").alias("parent"))
    families = families.join(own, "parent_id", "left")
    replies = families.where(F.col("parent").isNotNull()).select(F.col("parent").alias("number"),
                                                                 F.col("first").alias("reply"))
    linked = (comments.select("number", "parent_id").join(families.select("parent_id", "last", "parent"), "parent_id")
              .join(replies, "number", "left"))
    n = F.col("number")
    enter = F.struct((2 * n).alias("event"), F.coalesce(2 * F.col("reply"), 2 * n + 1).alias("next"),
                     F.lit(1).cast("long").alias("entered"))
    leave = F.struct((2 * n + 1).alias("event"),
                     F.when(n < F.col("last"), 2 * n + 2).otherwise(2 * F.col("parent") + 1).alias("next"),
                     F.lit(0).cast("long").alias("entered"))
    return linked.select(F.inline(F.array(enter, leave)))


def count_entered(events: DataFrame, out: str) -> DataFrame:
    """event and entered: the sum of ``entered`` from each event to the end of its list."""
    state = materialize(events, f"{out}/round-0")
    done, opened, rounds = [state.where("next IS NULL")], state.where("next IS NOT NULL"), 0
    while opened.limit(1).count():
        rounds += 1
        ahead = reduce(DataFrame.unionByName, done, opened).select(
            F.col("event").alias("next"), F.col("next").alias("_next"), F.col("entered").alias("_entered"))
        state = materialize(opened.join(ahead, "next").select(
            "event", F.col("_next").alias("next"), (F.col("entered") + F.col("_entered")).alias("entered")),
            f"{out}/round-{rounds}")
        done, opened = [*done, state.where("next IS NULL")], state.where("next IS NOT NULL")
    return reduce(DataFrame.unionByName, done).select("event", "entered")


def thread_transcripts(comments: DataFrame) -> DataFrame:
    """root, position, id, depth, replies_below, author, created_utc and body in reading order.

    Of repeated ids the first row counts; null ids, and comments whose parents lead to no post, are
    left out.  Comments with one parent are ordered by created_utc, null last, then by id.
    """
    out = new_output_dir(comments.sparkSession, "transcripts")
    first = first_wins_nonnull(comments, "id", "seq")
    known = materialize(comment_depth(comments).where("depth IS NOT NULL"), f"{out}/depths")
    rows = materialize(first.select("id", "parent_id", "created_utc").join(known, "id"), f"{out}/comments")
    order = [F.asc("parent_id"), F.asc_nulls_last("created_utc"), F.asc("id")]
    numbered = materialize(rank_rows(rows, order, "number"), f"{out}/numbered")
    entered = materialize(count_entered(_events(numbered), out), f"{out}/entered")
    number = F.shiftright("event", 1).alias("number")
    from_here = entered.where("event % 2 = 0").select(number, F.col("entered").alias("_from"))
    after = entered.where("event % 2 = 1").select(number, F.col("entered").alias("_after"))
    sizes = numbered.groupBy("root").agg(F.count(F.lit(1)).alias("_size"))
    placed = (numbered.select("number", "id", "depth", "root").join(from_here, "number").join(after, "number")
              .join(sizes, "root")
              .select("root", (F.col("_size") - F.col("_from") + 1).alias("position"), "id", "depth",
                      (F.col("_from") - F.col("_after") - 1).alias("replies_below")))
    return placed.join(first.select("id", "author", "created_utc", "body"), "id").select(
        "root", "position", "id", "depth", "replies_below", "author", "created_utc", "body")
