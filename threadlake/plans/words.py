"""Jobs over the words of comments."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from threadlake.operators import words
from threadlake.session import new_output_dir
from threadlake.sources import tables


def distinctive_words(spark: SparkSession, root: str) -> DataFrame:
    """The 20 words that set each community's comments apart from all others."""
    return words.distinctive_words(tables.comments(spark, root, ["subreddit", "body"]))


def search_comments(spark: SparkSession, root: str, query: str = "ωmega quoted 森林",
                    out: str | None = None) -> DataFrame:
    """All comments with a word of ``query`` and their relevance.

    Writes a word index to ``<out>/index``; ``operators.words.search_words`` searches it again
    without the comments.
    """
    out = out or new_output_dir(spark, "search_comments")
    index = words.write_word_index(tables.comments(spark, root, ["seq", "id", "body"]), f"{out}/index")
    return words.search_words(spark, index, query)
