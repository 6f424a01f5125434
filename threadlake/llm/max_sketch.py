"""Ranked lexical search with hashed max-sketches.

A term adds its impact, which depends on how often a document has it and on the document's
length, times a weight that only the query and the whole collection decide.  A document's sketch
has COORDINATES places; every term is hashed to one, and a place holds the largest impact of its
terms.  The weighted sum of the places of a query's terms is therefore never below the document's
score.  Documents are scored exactly by falling bound, until no bound reaches the k-th best score.

All arithmetic after the weights is in integers, so scores are the same in every run:

    weight = floor(1000 * ln((2 N + 2) / (2 df + 1)))
    m      = 50 + (50 n N) div L
    score  = sum of weight * ((10^9 tf) div (1000 tf + 20 m))

N counts the documents with a term, L their terms with repeats, n one document's terms, df the
documents with the term and tf its occurrences in one.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from threadlake.llm.tokens import text_slices
from threadlake.session import new_output_dir
from threadlake.sources.sinks import materialize

COORDINATES = 8192
# Documents whose sketches a task holds at once.
BLOCK_DOCS = 1024
# Terms of the queries that one pass over the index answers; more queries take more passes.
PASS_TERMS = 1_000_000
# Bytes of terms (digits, letters in lower case, everything beyond ASCII); all others part them.
_LETTERS = np.frombuffer(bytes(k if k >= 128 or chr(k).isalnum() else 32 for k in range(256)).lower(), np.uint8)
# Stands for a null doc_id, which comes before all others.
_NO_ID = np.iinfo(np.int64).min
_INDEX = "doc_id long, size long, terms array<long>, counts array<int>"


def split_terms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of the distinct terms, the number of each term in order, and the terms of every text."""
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    _, offsets, data = texts.buffers()
    data = _LETTERS[np.frombuffer(data or b"", np.uint8)]
    clean = pa.LargeStringArray.from_buffers(len(texts), offsets, pa.py_buffer(data), offset=texts.offset)
    lists = pc.ascii_split_whitespace(clean)
    numbered = lists.flatten().dictionary_encode()
    terms, codes = numbered.dictionary.to_numpy(zero_copy_only=False), numbered.indices.to_numpy()
    owner = np.repeat(np.arange(len(texts)), pc.list_value_length(lists).to_numpy())
    real = (terms != "")[codes] if len(terms) else np.zeros(0, bool)  # white space at an edge leaves an empty one
    hashes = pd.util.hash_array(terms, categorize=False).view(np.int64) if len(terms) else np.zeros(0, np.int64)
    return hashes, codes[real], np.bincount(owner[real], minlength=len(texts))


def _index(batches):
    for batch in batches:
        for part in text_slices(batch):
            hashes, codes, sizes = split_terms(part.column("text"))
            place = np.repeat(np.arange(len(sizes)), sizes) * max(len(hashes), 1) + codes
            found, counts = np.unique(place, return_counts=True)
            owner, code = np.divmod(found, max(len(hashes), 1))
            ends = pa.array(np.searchsorted(owner, np.arange(len(sizes) + 1)), pa.int32())
            yield pa.RecordBatch.from_pydict({
                "doc_id": part.column("doc_id"), "size": pa.array(sizes, pa.int64()),
                "terms": pa.ListArray.from_arrays(ends, pa.array(hashes[code], pa.int64())),
                "counts": pa.ListArray.from_arrays(ends, pa.array(counts, pa.int32()))})


def index_terms(texts: DataFrame) -> DataFrame:
    """doc_id, size (terms with repeats), and the distinct terms (hashes) and their counts, of whole texts."""
    return texts.select(F.col("doc_id").cast("long"), "text").mapInArrow(_index, _INDEX)


def _flat(batch: pa.RecordBatch, column: str) -> np.ndarray:
    return batch.column(column).flatten().to_numpy()


def _find(terms: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where ``terms`` stand in the sorted ``wanted``, and which are there at all."""
    at = np.minimum(np.searchsorted(wanted, terms), len(wanted) - 1)
    return at, wanted[at] == terms


def _document_counter(wanted: np.ndarray):
    def count(batches):
        total = np.zeros(len(wanted), np.int64)
        for batch in batches:
            at, there = _find(_flat(batch, "terms"), wanted)
            total += np.bincount(at[there], minlength=len(wanted))
        some = np.flatnonzero(total)
        yield pa.RecordBatch.from_pydict({"term": pa.array(some, pa.int64()), "n": pa.array(total[some])})
    return count


class Best:
    """The k best documents of one query so far."""

    def __init__(self, k: int):
        self.k, self.scores, self.ids = k, np.zeros(0, np.int64), np.zeros(0, np.int64)

    @property
    def least(self) -> int:
        """A document that scores less cannot enter."""
        return int(self.scores[-1]) if len(self.scores) == self.k else 1

    def add(self, scores: np.ndarray, ids: np.ndarray) -> None:
        good = scores >= self.least
        scores, ids = np.concatenate([self.scores, scores[good]]), np.concatenate([self.ids, ids[good]])
        order = np.lexsort((ids, -scores))[:self.k]
        self.scores, self.ids = scores[order], ids[order]


class Block:
    """Documents with their impacts, and their sketches."""

    def __init__(self, docs: pa.RecordBatch, wanted: np.ndarray, n: int, length: int):
        self.ids = docs.column("doc_id").fill_null(_NO_ID).to_numpy()
        sizes = pc.list_value_length(docs.column("terms")).to_numpy()
        owner, terms = np.repeat(np.arange(len(sizes)), sizes), _flat(docs, "terms")
        tf = _flat(docs, "counts").astype(np.int64)
        m = 50 + 50 * docs.column("size").to_numpy() * n // length
        impact = 1_000_000_000 * tf // (1000 * tf + 20 * m[owner])
        self.sketch = np.zeros((COORDINATES, len(sizes)), np.float32)  # impacts are at most a million
        np.maximum.at(self.sketch.reshape(-1), (terms % COORDINATES) * len(sizes) + owner, impact.astype(np.float32))
        # Exact scores need only the terms that some query has.
        at, there = _find(terms, wanted)
        self.term, self.impact, owner = at[there], impact[there], owner[there]
        self.start = np.searchsorted(owner, np.arange(len(sizes) + 1))

    def bounds(self, terms: np.ndarray, weights: np.ndarray) -> np.ndarray:
        return weights.astype(np.float64) @ self.sketch[terms % COORDINATES].astype(np.float64)

    def scores(self, docs: np.ndarray, weight_of: np.ndarray) -> np.ndarray:
        sizes = self.start[docs + 1] - self.start[docs]
        take = np.arange(sizes.sum()) + np.repeat(self.start[docs] - np.cumsum(sizes) + sizes, sizes)
        # Sums of whole numbers below 2 ** 53 are exact.
        return np.bincount(np.repeat(np.arange(len(docs)), sizes), weight_of[self.term[take]] * self.impact[take],
                           minlength=len(docs)).astype(np.int64)


def _searcher(queries: list[tuple[int, np.ndarray]], wanted: np.ndarray, weights: np.ndarray, n: int,
              length: int, k: int):
    """``queries`` has a number and the places of its terms in ``wanted`` for each query."""
    def search(batches):
        best, weight_of = [Best(k) for _ in queries], np.zeros(len(wanted), np.int64)
        for batch in batches:
            for first in range(0, len(batch), BLOCK_DOCS):
                block = Block(batch.slice(first, BLOCK_DOCS), wanted, n, length)
                for (_, terms), top in zip(queries, best):
                    bounds = block.bounds(wanted[terms], weights[terms])
                    left = np.flatnonzero(bounds >= top.least)
                    left = left[np.argsort(-bounds[left], kind="stable")]
                    weight_of[terms] = weights[terms]
                    at, step = 0, 2 * k
                    while at < len(left) and bounds[left[at]] >= top.least:
                        some = left[at:at + step]
                        top.add(block.scores(some, weight_of), block.ids[some])
                        at, step = at + step, 2 * step
                    weight_of[terms] = 0
        ids = np.concatenate([top.ids for top in best])
        yield pa.RecordBatch.from_pydict({
            "query": pa.array(np.repeat([number for number, _ in queries], [len(top.ids) for top in best]), pa.int64()),
            "doc_id": pa.array(ids, pa.int64(), mask=ids == _NO_ID),
            "score": pa.array(np.concatenate([top.scores for top in best]), pa.int64())})
    return search


def _passes(queries: DataFrame) -> Iterator[list[tuple[int, np.ndarray]]]:
    """The queries' numbers and terms, in lists of about PASS_TERMS terms."""
    held, size = [], 0
    for row in queries.toLocalIterator():
        held.append((row["query"], np.array(row["terms"], np.int64)))
        size += len(row["terms"])
        if size >= PASS_TERMS:
            yield held
            held, size = [], 0
    if held:
        yield held


def rank_documents(docs: DataFrame, queries: DataFrame, k: int = 50) -> DataFrame:
    """item_id, rank, doc_id and score: the ``k`` best rows of ``docs`` for every row of ``queries``.

    ``docs`` has doc_id (a whole number) and text, ``queries`` item_id and text; both texts are used
    whole, other columns are ignored.  Equal scores are ordered by doc_id, null first.  Only scores above
    0 count, so null and empty texts neither find nor are found.  Repeated rows are documents and queries
    of their own.
    """
    spark = docs.sparkSession
    out = new_output_dir(spark, "max-sketch")
    index = materialize(index_terms(docs).where("size > 0"), f"{out}/index")
    asked = queries.select("item_id", "text").withColumn("query", F.monotonically_increasing_id())
    asked = materialize(asked, f"{out}/queries")
    held = index.agg(F.count(F.lit(1)).alias("n"), F.sum("size").alias("length")).first()
    terms = index_terms(asked.select(F.col("query").alias("doc_id"), "text")).where("size > 0")
    hits = spark.createDataFrame([], "query long, doc_id long, score long")
    for number, some in enumerate(_passes(terms.select(F.col("doc_id").alias("query"), "terms"))):
        if not held["n"]:
            break
        wanted = np.unique(np.concatenate([t for _, t in some]))
        frequency = np.zeros(len(wanted), np.int64)
        for row in (index.select("terms").mapInArrow(_document_counter(wanted), "term long, n long")
                    .groupBy("term").agg(F.sum("n").alias("n")).collect()):
            frequency[row["term"]] = row["n"]
        weights = np.array([math.floor(1000 * math.log((2 * held["n"] + 2) / (2 * df + 1)))
                            for df in frequency.tolist()], np.int64)
        search = _searcher([(q, np.searchsorted(wanted, t)) for q, t in some], wanted, weights, held["n"],
                           held["length"], k)
        found = index.mapInArrow(search, "query long, doc_id long, score long")
        hits = hits.unionAll(materialize(found, f"{out}/hits-{number}"))
    best = Window.partitionBy("query").orderBy(F.desc("score"), F.asc_nulls_first("doc_id"))
    return (hits.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .join(asked.select("query", "item_id"), "query").select("item_id", "rank", "doc_id", "score"))
