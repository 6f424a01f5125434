"""Jobs over a dataset folder: each reads whole tables and applies one operator to them."""

from __future__ import annotations

import os
import string

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threadlake.llm import (byte_bpe, jaccard_join, language_id, max_sketch, merkle, mixing, near_vectors, packing,
                            recurrent_lm, search, secrets, token_files, url_filter)
from threadlake.session import new_output_dir
from threadlake.sources.tables import read_table


def word_vocabulary() -> str:
    """The vocabulary file the jobs encode with, in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def token_id_files(spark: SparkSession, root: str) -> DataFrame:
    """Write all documents as token-id files and read back each document's place and checksum."""
    path = token_files.write_token_files(read_table(spark, root, "documents", ["doc_id", "text"]),
                                         word_vocabulary(), new_output_dir(spark, "token-files"))
    return token_files.read_token_files(spark, path).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """Write all documents as sequences of at most 2048 ids; one row for each piece, read back."""
    path = packing.write_sequences(read_table(spark, root, "documents", ["doc_id", "text"]),
                                   word_vocabulary(), new_output_dir(spark, "sequences"))
    return packing.read_pieces(spark, path)


def held_out(doc_id: str, parts: int, part: int = 2) -> F.Column:
    """Whether a document is kept from learning: its id's checksum leaves ``part``. False for null."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % parts == part, F.lit(False))


def predicted_languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of every document, learned from three quarters of the labelled ones."""
    docs = read_table(spark, root, "documents", ["doc_id", "text", "lang"])
    out = held_out("doc_id", 4)
    model = language_id.fit_languages(docs.where(~out))
    return language_id.predict_languages(docs.select("doc_id", out.alias("held_out"), "text"), model) \
        .drop("text")


URL_RULES = [("com", "/", "allow"), ("example.com", "/en/", "block"), ("www.example.com", "/en/", "allow"),
             ("net", "/es/", "block"), ("net", "/fr/", "block")]


def judged_urls(spark: SparkSession, root: str) -> DataFrame:
    """Whether the url rules let each page in, and the rule that decided."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    return url_filter.judge_urls(read_table(spark, root, "pages", ["page_id", "url"]), rules).drop("url") \
        .select("page_id", "host", "path", "rule", "verdict")


def mixed_documents(spark: SparkSession, root: str) -> DataFrame:
    """How many words of each document the mix of sources takes."""
    docs = read_table(spark, root, "documents").select("doc_id", "source",
                                                       mixing.word_count("text").alias("size"))
    return mixing.mix_sources(docs).select("doc_id", "size", "source_size", "target",
                                           (F.col("size") * F.col("copies")).alias("taken"))


def near_duplicate_texts(spark: SparkSession, root: str) -> DataFrame:
    """Each document's group of near-duplicate texts and its number of links."""
    docs = read_table(spark, root, "documents", ["doc_id", "text"])
    found = jaccard_join.near_texts(docs).drop("text")
    # The group is named by its least document id.
    names = found.groupBy("class_id").agg(F.min("doc_id").alias("group_id"))
    return found.join(names, "class_id").select("doc_id", "group_id", "n_links", "is_first")


def near_duplicate_vectors(spark: SparkSession, root: str) -> DataFrame:
    """Each embedding's near-duplicate links within its label."""
    return near_vectors.near_vectors(read_table(spark, root, "embeddings"))


def found_secrets(spark: SparkSession, root: str) -> DataFrame:
    """Secrets in each document: counts by kind, positions, and how many look live."""
    docs = read_table(spark, root, "documents", ["doc_id", "text", "source"])
    found = secrets.scan_secrets(docs)
    base = F.filter("secrets", lambda s: s["kind"] < 3)
    kinds = F.col("secrets.kind")
    return found.select(
        "doc_id", *((F.size(kinds) - F.size(F.array_remove(kinds, k))).cast("long").alias(f"n_{kind}")
                    for k, kind in enumerate(secrets.KINDS[:3])),
        F.sha2(secrets.span_list(base), 256).alias("base_sha256"),
        secrets.span_list("secrets").alias("spans"),
        F.size(F.filter("secrets", lambda s: s["live"])).cast("long").alias("n_live"))


def scored_documents(spark: SparkSession, root: str) -> DataFrame:
    """Log-likelihood of every document, learned from six sevenths of them."""
    docs = read_table(spark, root, "documents", ["doc_id", "text"])
    docs = docs.withColumn("held_out", held_out("doc_id", 7))
    return recurrent_lm.score_documents(docs, F.col("held_out")).select(
        "doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score")


def similar_documents(spark: SparkSession, root: str) -> DataFrame:
    """The ten best matches in all documents for every fiftieth one."""
    docs = read_table(spark, root, "documents", ["doc_id", "text"])
    return search.top_documents(docs, F.col("doc_id") % 50 == 0)


def ranked_documents(spark: SparkSession, root: str) -> DataFrame:
    """The fifty documents that answer each benchmark item best, by its words."""
    return max_sketch.rank_documents(read_table(spark, root, "documents", ["doc_id", "text"]),
                                     read_table(spark, root, "benchmark", ["item_id", "text"]))


def verified_manifest(spark: SparkSession, root: str) -> DataFrame:
    """Each document's place in the hash tree of the table, checked with its own proof.

    A third of the documents are checked with their text in lower case, which the root gives away.
    """
    docs = read_table(spark, root, "documents", ["doc_id", "source", "lang", "n_chars", "text"])
    tampered = F.crc32(F.col("doc_id").cast("string")) % 3 == 0
    lower = F.translate("text", string.ascii_uppercase, string.ascii_lowercase)
    row = ["doc_id", "source", "lang", "n_chars"]
    leaves = docs.select(F.col("doc_id").alias("id"), F.col("lang").alias("part"),
                         merkle.row_digest(*row, "text").alias("leaf"),
                         F.when(tampered, merkle.row_digest(*row, lower)).alias("changed"))
    return merkle.hash_rows(leaves).select(
        F.col("id").alias("doc_id"), "leaf", F.col("part_root").alias("subroot"), "root",
        F.col("proof").alias("proof_sha256"), F.col("new_root").alias("folded_root"),
        (F.col("new_root") == F.col("root")).alias("verified"))


def byte_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Checksums of every document's byte-level token ids, and of the text decoded from them."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    encoded = byte_bpe.encode_documents(read_table(spark, root, "documents", ["doc_id", "text"]), path)
    return encoded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                          F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
                          F.sha2(byte_bpe.decode_ids("ids", path), 256).alias("decoded_sha256"))
