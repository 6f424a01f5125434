"""From raw documents to packed training sequences, in five stages.

``run(spark, root)`` applies the stages to ``<root>/documents.parquet``.  Each stage gets what the
one before it kept, as a stored table, and all but the last return the same columns.

1. ``language_id`` learns languages from the labelled documents, drops documents that are in none
   (no letters at all) and fills in missing languages.
2. ``near_duplicates`` keeps one document of each group that shares most of its word 5-grams.
3. ``secrets`` masks credentials in the texts; no document is dropped.
4. ``mix_sources`` repeats or leaves out documents until the sources have their target sizes.
5. ``pack_sequences`` writes the documents' token ids as sequences of at most 2048.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threadlake.llm import jaccard_join, language_id, mixing, packing, secrets
from threadlake.llm.queries import word_vocabulary
from threadlake.session import configure, new_output_dir
from threadlake.sources.sinks import materialize
from threadlake.sources.tables import read_table


def set_aside(docs: DataFrame, *used: str) -> DataFrame:
    """The ``used`` columns, and all others in one, where no operator's column can meet them."""
    others = [F.col(f"`{c}`") for c in docs.columns if c not in used]
    return docs.select(*used, (F.struct(*others) if others else F.lit(0)).alias("other_columns"))


def put_back(rows: DataFrame, docs: DataFrame, *used: str) -> DataFrame:
    """Rows that came from :func:`set_aside` with the columns of ``docs`` again."""
    return rows.select(*(F.col(c) if c in used else F.col("other_columns").getField(c).alias(c)
                         for c in docs.columns))


def identify_languages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents in some language; a null ``lang`` becomes the predicted one.

    Without any labelled text there is nothing to predict from, and a null ``lang`` stays.
    """
    configure(spark)
    model = language_id.fit_languages(docs)
    if model is None:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    found = language_id.predict_languages(set_aside(docs, "text", "lang"), model)
    return put_back(found.where(F.col("lang_pred") != language_id.UNDETERMINED)
                    .withColumn("lang", F.coalesce("lang", "lang_pred")), docs, "text", "lang")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each group of near-duplicate texts."""
    configure(spark)
    return put_back(jaccard_join.near_texts(set_aside(docs, "text")).where("is_first"), docs, "text")


def hide_secrets(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """All documents, with ``<secret>`` in place of credentials and ``n_chars`` to match."""
    configure(spark)
    used = ("doc_id", "source", "text", "n_chars")
    hidden = secrets.mask_secrets(secrets.scan_secrets(set_aside(docs, *used)))
    return put_back(hidden.withColumn("n_chars", F.length("text").cast("long")), docs, *used)


def mix_sources(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Each document as often as the mix takes it."""
    configure(spark)
    used = ("doc_id", "source", "text")
    mixed = mixing.mix_sources(set_aside(docs, *used).withColumn("size", mixing.word_count("text")))
    return put_back(mixed.where("copies > 0").withColumn("copy", F.explode(F.sequence(F.lit(1), "copies"))),
                    docs, *used)


def pack_sequences(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Write training sequences of at most 2048 token ids; the place of every document's pieces there."""
    configure(spark)
    path = packing.write_sequences(docs, word_vocabulary(), new_output_dir(spark, "sequences"))
    return packing.read_pieces(spark, path)


STAGES = [
    ("language_id", identify_languages),
    ("near_duplicates", drop_near_duplicates),
    ("secrets", hide_secrets),
    ("mix_sources", mix_sources),
    ("pack_sequences", pack_sequences),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply every stage to the documents below ``root``; the result of the last one."""
    docs, out = read_table(spark, root, "documents"), new_output_dir(spark, "corpus-pipeline")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, root), f"{out}/{name}")
    return docs
