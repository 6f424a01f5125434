"""Exact BM25 top-k search over an inverted index with block-max pruning.

The index is cut into shards of about SHARD_TERMS entries, one for each distinct word of a
document, so a shard fits into memory however long its texts are.  A shard groups alike documents into
blocks and knows, for every term, its largest weight in each block.  For a query these maxima
add up to a bound on any score in the block.  Blocks are visited by falling bound; for a query whose
k-th best score so far is above the bound, the block cannot hold a better document.

Shards are stored once and never shuffled.  A task reads a share of them one by one and keeps the best
documents of its queries on the way, so what is stored and sent grows with the documents alone.
Document frequencies, the number of documents and their mean length are those of the whole
collection, so results of different shards can be merged by score without loss.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from threadlake.llm.recurrent_lm import split_words
from threadlake.llm.tokens import text_slices
from threadlake.session import shared_dir

K1, B = 1.2, 0.75
SHARD_TERMS = 1_000_000
# Distinct words of the queries that meet a shard at a time, on average.  Each meeting sorts the whole shard.
QUERY_TERMS = 2_000_000
BLOCK_DOCS = 64
# Scores that differ by less are equal: sums depend on the order of their terms.
DIGITS = 9
_CELLS = 1 << 22
_SHARD = ("docs array<long>, asks array<long>, sizes array<long>, lengths array<int>, terms array<long>, "
          "found array<int>, entries array<int>, counts array<int>")


def _shard(parts: list[tuple]) -> pa.RecordBatch:
    """One row: its documents, its sorted terms and the documents that have each, and their entries."""
    docs, asks, sizes, lengths, terms, counts = zip(*parts)
    sizes, lengths, counts = np.concatenate(sizes), np.concatenate(lengths), np.concatenate(counts)
    terms, entries = np.unique(np.concatenate(terms), return_inverse=True)
    # Documents that share their most frequent word (mostly a language) stand together.
    owner = np.repeat(np.arange(len(lengths)), lengths)
    leading = entries[np.lexsort((-counts, owner))[np.cumsum(lengths) - lengths]]
    order = np.argsort(leading, kind="stable")
    place = np.empty(len(order), np.int64)
    place[order] = np.arange(len(order))
    moved = np.argsort(place[owner], kind="stable")
    columns = {"docs": pa.concat_arrays(docs).take(pa.array(order)), "asks": pa.concat_arrays(asks).take(pa.array(order)),
               "sizes": sizes[order], "lengths": lengths[order].astype(np.int32), "terms": terms,
               "found": np.bincount(entries, minlength=len(terms)).astype(np.int32),
               "entries": entries[moved].astype(np.int32), "counts": counts[moved].astype(np.int32)}
    return pa.RecordBatch.from_arrays([_list(pa.array(c)) for c in columns.values()], list(columns))


def _list(values: pa.Array) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array([0, len(values)], pa.int32()), values)


def _shards(limit: int):
    def build(batches):
        parts, held = [], 0
        for batch in batches:
            for part in text_slices(batch):
                hashes, _, codes, size = split_words(part.column("text"))
                some = np.flatnonzero(size)
                if not len(some):
                    continue
                pairs, counts = np.unique(np.repeat(np.arange(len(size)), size) * len(hashes) + codes, return_counts=True)
                lengths = np.bincount(pairs // len(hashes), minlength=len(size))[some]
                terms = hashes[pairs % len(hashes)]
                # A slice of short texts can hold several shards.
                ends = np.cumsum(lengths)
                cuts = [0, *(np.flatnonzero(np.diff((ends + held) // limit)) + 1).tolist(), len(some)]
                for a, b in zip(cuts, cuts[1:]):
                    lo, hi = ends[a] - lengths[a], ends[b - 1]
                    if parts and held + hi - lo > limit:
                        yield _shard(parts)
                        parts, held = [], 0
                    rows = pa.array(some[a:b])
                    parts.append((part.column("doc_id").take(rows), part.column("asks").take(rows), size[some[a:b]],
                                  lengths[a:b], terms[lo:hi], counts[lo:hi]))
                    held += int(hi - lo)
        if parts:
            yield _shard(parts)
    return build


def _numbers(batch: pa.RecordBatch, name: str, row: int) -> np.ndarray:
    return batch.column(name)[row].values.to_numpy(zero_copy_only=False)


def _queries(batches):
    """row, doc_id and terms of the documents that are queries."""
    for batch in batches:
        for row in range(batch.num_rows):
            asks, docs = batch.column("asks")[row].values, batch.column("docs")[row].values
            ends, terms = np.cumsum(_numbers(batch, "lengths", row)), _numbers(batch, "terms", row)
            entries = _numbers(batch, "entries", row)
            some = np.flatnonzero(asks.is_valid().to_numpy(zero_copy_only=False))
            if len(some):
                words = [terms[entries[ends[d - 1] if d else 0:ends[d]]] for d in some]
                yield pa.RecordBatch.from_arrays(
                    [asks.take(pa.array(some)), docs.take(pa.array(some)), pa.array(words, pa.list_(pa.int64()))],
                    ["row", "doc_id", "terms"])


class Queries:
    """Queries that are searched together, and the best documents of each so far."""

    def __init__(self, rows: pa.Array, ids: pa.Array, lengths: np.ndarray, words: np.ndarray, idf: np.ndarray, k: int):
        self.rows, self.ids, self.k, self.n = rows, ids, k, len(rows)
        self.terms, first, term = np.unique(words, return_index=True, return_inverse=True)
        self.idf = idf[first]
        # The queries that hold each term.
        order = np.argsort(term, kind="stable")
        self.query = np.repeat(np.arange(self.n), lengths)[order]
        self.start = np.searchsorted(term[order], np.arange(len(self.terms) + 1))
        self.best = np.full((self.n, k), -np.inf)
        self.hits, self.held = [(np.zeros(0, np.int64), np.zeros(0), np.zeros(0, np.int64), np.zeros(0, bool))], 0

    def scores(self, row: np.ndarray, term: np.ndarray, weight: np.ndarray, rows: int, wide: np.ndarray,
               table: np.ndarray) -> np.ndarray:
        """Sums of weights, query by row.  ``table`` has the queries of frequent terms, numbered by ``wide``."""
        often = wide[term] >= 0
        dense = np.zeros((table.shape[1], rows))
        dense[wide[term[often]], row[often]] = weight[often]
        out = table @ dense
        row, term, weight = row[~often], term[~often], weight[~often]
        length = self.start[term + 1] - self.start[term]
        ends = np.cumsum(length)
        at = 0
        while at < len(term):
            to = max(at + 1, int(np.searchsorted(ends, (ends[at - 1] if at else 0) + _CELLS, "right")))
            n = length[at:to]
            pairs = np.repeat(self.start[term[at:to]] - np.cumsum(n) + n, n) + np.arange(n.sum())
            out += np.bincount(self.query[pairs] * rows + np.repeat(row[at:to], n), np.repeat(weight[at:to], n),
                               minlength=out.size).reshape(out.shape)
            at = to
        return out

    def search(self, batch: pa.RecordBatch, at: int, mean: float) -> None:
        """Compare one shard's documents with the queries."""
        docs, length = batch.column("docs")[at].values, _numbers(batch, "lengths", at)
        known, ids = docs.is_valid().to_numpy(zero_copy_only=False), docs.fill_null(0).to_numpy()
        terms, entry, count = (_numbers(batch, c, at) for c in ("terms", "entries", "counts"))
        place = np.minimum(np.searchsorted(self.terms, terms), len(self.terms) - 1)
        place[self.terms[place] != terms] = -1
        term = place[entry]
        asked = term >= 0
        doc, term, count = np.repeat(np.arange(len(length)), length)[asked], term[asked], count[asked]
        size = _numbers(batch, "sizes", at)[doc]
        weight = self.idf[term] * count * (K1 + 1) / (count + K1 * (1 - B + B * size / max(mean, 1e-9)))
        # Terms of many documents are multiplied as a table, the others by their few entries.
        found = np.bincount(term, minlength=len(self.terms))
        many = np.argsort(-found, kind="stable")[:_CELLS // self.n]
        many = many[found[many] * 16 > len(length)]
        wide = np.full(len(self.terms), -1)
        wide[many] = np.arange(len(many))
        table = np.zeros((self.n, len(many)))
        for column, t in enumerate(many.tolist()):
            table[self.query[self.start[t]:self.start[t + 1]], column] = 1
        blocks = -(-len(length) // BLOCK_DOCS)
        edges = np.searchsorted(doc, np.arange(blocks + 1) * BLOCK_DOCS)
        # Blocks are bounded BLOCK_DOCS at a time, by the largest weight of each term.
        for low in range(0, blocks, BLOCK_DOCS):
            high = min(blocks, low + BLOCK_DOCS)
            a, b = edges[low], edges[high]
            key = term[a:b] * (high - low) + doc[a:b] // BLOCK_DOCS - low
            order = np.argsort(key, kind="stable")
            cell, first = np.unique(key[order], return_index=True)
            most = np.maximum.reduceat(weight[a:b][order], first) if len(first) else np.zeros(0)
            bound = self.scores(cell % (high - low), cell // (high - low), most, high - low, wide, table)
            for block in np.argsort(-bound.max(axis=0)).tolist():
                open_ = (bound[:, block] > 0) & (bound[:, block] * (1 + 1e-9) >= self.best[:, -1])
                if open_.any():
                    start, (a, b) = (low + block) * BLOCK_DOCS, edges[low + block:low + block + 2]
                    rows = min(BLOCK_DOCS, len(length) - start)
                    self.add(self.scores(doc[a:b] - start, term[a:b], weight[a:b], rows, wide, table), open_,
                             ids[start:start + rows], known[start:start + rows])

    def add(self, scores: np.ndarray, open_: np.ndarray, ids: np.ndarray, known: np.ndarray) -> None:
        least = self.best[:, -1] - 10.0 ** -DIGITS
        query, doc = np.nonzero((scores > 0) & (scores >= least[:, None]) & open_[:, None])
        if len(query):
            some = np.unique(query)
            both = np.hstack([self.best[some], np.where(scores[some] > 0, scores[some], -np.inf)])
            self.best[some] = -np.sort(-np.partition(both, -self.k, axis=1)[:, -self.k:], axis=1)
            self.hits.append((query, scores[query, doc], ids[doc], known[doc]))
            self.held += len(query)
            if self.held > max(_CELLS // 4, 4 * self.n * self.k):
                self.top()

    def top(self) -> tuple[np.ndarray, ...]:
        """query, score, document and whether its id is known, of the k best; equal scores by lower id."""
        query, score, doc, known = (np.concatenate(c) for c in zip(*self.hits))
        order = np.lexsort((doc, known, -np.round(score, DIGITS), query))
        ordered = query[order]
        order = order[np.arange(len(order)) - np.searchsorted(ordered, ordered) < self.k]
        self.hits, self.held = [(query[order], score[order], doc[order], known[order])], len(order)
        return self.hits[0]


def _search(k: int, mean: float):
    def search(batches):
        packs = {}
        for batch in batches:
            for at in range(batch.num_rows):
                pack = batch.column("pack")[at].as_py()
                if pack not in packs:
                    packs[pack] = Queries(batch.column("rows")[at].values, batch.column("ids")[at].values,
                                          *(_numbers(batch, c, at) for c in ("asked", "words", "idf")), k)
                packs[pack].search(batch, at, mean)
        for queries in packs.values():
            query, score, doc, known = queries.top()
            yield pa.RecordBatch.from_arrays(
                [queries.ids.take(pa.array(query)), queries.rows.take(pa.array(query)), pa.array(doc, mask=~known),
                 pa.array(score)], ["query_id", "query_row", "doc_id", "score"])
    return search


def _document_counts(batches):
    for batch in batches:
        yield pa.RecordBatch.from_arrays([batch.column("terms").flatten(), batch.column("found").flatten()], ["term", "n"])


def top_documents(docs: DataFrame, is_query, k: int = 10) -> DataFrame:
    """query_id, rank, doc_id and score: for each query row the ``k`` best documents of all.

    ``is_query`` marks the rows of ``docs`` whose whole text is a query; a query finds itself too.  Words
    are compared without regard to the case of A-Z, each once.  Documents that share no word with a
    query are not returned, so null and empty texts neither find nor are found.  Equal scores are
    ordered by doc_id.  Repeated rows are documents and queries of their own.
    """
    shared_dir(docs.sparkSession)  # checkpoint() below needs the shared folder
    numbered = docs.select("doc_id", "text", F.coalesce(is_query, F.lit(False)).alias("asks"),
                           F.monotonically_increasing_id().alias("row"))
    index = (numbered.select("doc_id", "text", F.when(F.col("asks"), F.col("row")).alias("asks"))
             .mapInArrow(_shards(SHARD_TERMS), _SHARD).checkpoint())
    total = lambda column: F.sum(F.aggregate(column, F.lit(0).cast("long"), lambda a, b: a + b))
    held = index.agg(F.sum(F.size("docs")).alias("n"), total("sizes").alias("words")).first()
    n, mean = held["n"] or 0, (held["words"] or 0) / max(held["n"] or 0, 1)
    frequency = (index.select("terms", "found").mapInArrow(_document_counts, "term long, n int")
                 .groupBy("term").agg(F.sum("n").alias("n")))
    idf = F.log(1 + (n - F.col("n") + 0.5) / (F.col("n") + 0.5))
    asked = (index.select("docs", "asks", "lengths", "terms", "entries")
             .mapInArrow(_queries, "row long, doc_id long, terms array<long>")
             .select("row", "doc_id", F.explode("terms").alias("term")).join(frequency, "term")
             .groupBy("row", "doc_id").agg(F.collect_list(F.struct("term", idf.alias("idf"))).alias("t"))
             .select("row", "doc_id", F.col("t.term").alias("terms"), F.col("t.idf").alias("idf")).checkpoint())
    size = asked.agg(F.sum(F.size("terms") + BLOCK_DOCS)).first()[0] or 0
    # Few large packs, however many partitions a shuffle has.
    count = max(1, -(-size // QUERY_TERMS))
    packs = (asked.groupBy(F.pmod(F.xxhash64("row"), F.lit(count)).alias("pack"))
             .agg(F.collect_list(F.struct("row", "doc_id", "terms", "idf")).alias("q"))
             .select("pack", F.col("q.row").alias("rows"), F.col("q.doc_id").alias("ids"),
                     F.transform("q", lambda q: F.size(q["terms"])).alias("asked"),
                     F.flatten("q.terms").alias("words"), F.flatten("q.idf").alias("idf")).checkpoint().coalesce(count))
    # Every share of the index meets every pack of queries where both are read; neither is shuffled.
    # Each share returns k rows for a query, so there are as many as keep the cores busy, however the input is split.
    shares = 2 * docs.sparkSession.sparkContext.defaultParallelism
    hits = (index.drop("asks", "found").coalesce(shares).crossJoin(packs.hint("shuffle_replicate_nl"))
            .mapInArrow(_search(k, mean), "query_id long, query_row long, doc_id long, score double"))
    best = Window.partitionBy("query_row").orderBy(F.desc(F.round("score", DIGITS)), "doc_id")
    return (hits.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("query_id", "rank", "doc_id", "score"))
