"""Texts that share most of their word n-grams, by a chosen-path similarity join.

A text is the set of its shingles (runs of WORDS words).  In each run a set chooses some of
its shingles by hash, 1 / LEAST of them on average, and joins the buckets they name, so two
sets at least LEAST similar expect to meet once.  Sets of a bucket with more than SPLIT sets
choose again, by a hash that also depends on the path so far.  Small buckets, and those
still large after the second choice, are compared exactly, set by set.  Runs repeat until
a pair at the threshold is found with the wanted probability.

Equal sets are joined as one.  Each text gets its group and its number of links.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threadlake.llm.links import label_rows, link_rows, shared_items
from threadlake.llm.tokens import text_slices
from threadlake.session import new_output_dir
from threadlake.sources.sinks import materialize

WORDS = 5
LEAST = 0.8
RECALL = 0.999
SPLIT = 2_000
_MIX = np.uint64(0x9E3779B97F4A7C15)


def shingles(text: str, words: int = WORDS) -> np.ndarray:
    """Distinct hashes of the runs of ``words`` words; a shorter text is one run, unless empty."""
    found = text.split()
    if not found:
        return np.zeros(0, np.uint64)
    hashes = pd.util.hash_array(np.array(found, dtype=object), categorize=False)
    size = min(words, len(found))
    runs = np.zeros(len(found) - size + 1, np.uint64)
    for k in range(size):
        runs = (runs ^ hashes[k:k + len(runs)]) * _MIX
        runs ^= runs >> np.uint64(29)
    return np.unique(runs)


def runs_needed(recall: float) -> int:
    """Runs after which a pair at the threshold has met with probability ``recall``."""
    # Common choices expected: |x & y| / (least * the larger set), which is 1 or more for any
    # similar pair, and exactly 1 where one set holds the other.
    once = 1 - math.exp(-1)
    twice = 1 - math.exp(-once)
    return math.ceil(math.log(1 - recall) / math.log(1 - twice))


def _choose(items: np.ndarray, path: int, least: float) -> np.ndarray:
    mixed = (items ^ np.uint64(path)) * _MIX
    mixed = (mixed ^ (mixed >> np.uint64(31))) * _MIX
    return items[mixed < np.uint64(min(2**64 - 1, int(2**64 / (least * len(items)))))]


def chosen_paths(items: np.ndarray, runs: int, least: float = LEAST) -> list[tuple[int, list[int]]]:
    """For each first choice of each run its bucket, and the buckets of the second choices."""
    out = []
    for run in range(runs):
        for first in _choose(items, run + 1, least).tolist():
            path = (first * 0x100000001B3 + run + 1) % 2**64
            deeper = [(x * 0x100000001B3 ^ path) % 2**64 for x in _choose(items, path, least).tolist()]
            out.append((path, deeper))
    return out


def _signed(value: int) -> int:
    return value - 2**64 if value >= 2**63 else value


def _jaccard(least: float):
    def similar(items) -> np.ndarray:
        size = np.array([len(x) for x in items], np.float32)
        common = shared_items(items)
        # common / union >= least, without the division
        return common * (1 + least) >= least * (size[:, None] + size[None, :]) - 1e-3
    return similar


_SET = pa.struct([("item", pa.list_(pa.int32())), ("kind", pa.string()), ("paths", pa.list_(
    pa.struct([("key", pa.int64()), ("deeper", pa.list_(pa.int64()))])))])


def _sets(texts: pa.Array, words: int, runs: int, least: float) -> pa.Array:
    """Shingles, a name for the set of them, and chosen paths of each text."""
    items, kinds, paths = [], [], []
    for text in texts:
        found = shingles(text.as_py() or "", words)
        # Half of each hash tells the shingles of two texts apart.
        items.append(np.unique(found.astype(np.uint32)).view(np.int32))
        kinds.append(_fingerprint(found) if len(found) else None)
        paths.append([{"key": _signed(a), "deeper": [_signed(x) for x in set(b)]}
                      for a, b in chosen_paths(found, runs, least)] if len(found) else [])
    return pa.StructArray.from_arrays([pa.array(values, field.type) for values, field in
                                       zip((items, kinds, paths), _SET)], fields=list(_SET))


def near_texts(docs: DataFrame, words: int = WORDS, least: float = LEAST,
               recall: float = RECALL) -> DataFrame:
    """``docs`` with ``class_id``, ``n_links`` and ``is_first``.

    ``class_id`` numbers the groups of texts connected by links, ``n_links`` counts the other
    texts whose shingle sets are at least ``least`` similar, and ``is_first`` marks one text of
    each group.  Null texts and texts without words are groups of their own.  Repeated rows are
    copies of each other.  All rows and columns are returned.
    """
    runs = runs_needed(recall)

    @F.arrow_udf("item array<int>, kind string, paths array<struct<key:long, deeper:array<long>>>")
    def prepare(texts: pa.Array) -> pa.Array:
        # A slice's sets are Arrow data before the next slice is read.
        parts = [_sets(part.column("text"), words, runs, least)
                 for part in text_slices(pa.RecordBatch.from_arrays([texts], ["text"]))]
        return pa.concat_arrays(parts or [pa.array([], _SET)])

    out = new_output_dir(docs.sparkSession, "near-texts")
    docs = docs.drop("class_id", "n_links", "is_first")
    numbered = docs.withColumn("_row", F.monotonically_increasing_id())
    sets = materialize(numbered.select(F.col("_row").alias("row"), prepare("text").alias("p"))
                       .select("row", "p.*"), f"{out}/sets")
    kinds = materialize(sets.where("kind IS NOT NULL").groupBy("kind")
                        .agg(F.min("row").alias("row"), F.count(F.lit(1)).alias("copies")), f"{out}/kinds")
    # Stored, so that the choices' shuffles are gone when the sets themselves are sent.
    buckets = materialize(_shared_buckets(sets, kinds), f"{out}/buckets")
    candidates = sets.select("row", "item").join(buckets, "row")
    links = materialize(link_rows(candidates, _jaccard(least)), f"{out}/links")
    found = kinds.join(label_rows(links), "row", "left").select(
        "kind", F.coalesce("component", "row").alias("class_id"),
        (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    rows = (sets.select("row", "kind").join(found, "kind", "left")
            .select(F.col("row").alias("_row"), F.coalesce("class_id", "row").alias("class_id"),
                    F.coalesce("n_links", F.lit(0)).alias("n_links"))
            .withColumn("is_first", F.col("_row") == F.col("class_id")))
    return numbered.join(rows, "_row").select(*docs.columns, "class_id", "n_links", "is_first")


def _fingerprint(items: np.ndarray) -> str:
    import xxhash
    return xxhash.xxh3_128_hexdigest(items.tobytes())


def _shared_buckets(sets: DataFrame, kinds: DataFrame) -> DataFrame:
    """row, copies and keys of the distinct sets that meet another one in a bucket."""
    paths = sets.select("row", "paths").join(kinds.select("row"), "row")
    first = paths.select("row", F.explode("paths").alias("p")).select("row", "p.*")
    crowd = first.groupBy("key").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    met = first.join(crowd, "key").select(
        "row", F.explode(F.when(F.col("n") > SPLIT, F.col("deeper")).otherwise(F.array("key"))).alias("key"))
    # Similar sets meet in most runs; of buckets with the same rows one is enough.
    mark = F.xxhash64("row")
    members = met.distinct().groupBy("key").agg(
        F.count(F.lit(1)).alias("n"), F.bit_xor(mark).alias("a"), F.bit_xor(F.xxhash64(mark)).alias("b"))
    shared = members.where("n > 1").groupBy("n", "a", "b").agg(F.min("key").alias("key")).select("key")
    keys = met.join(shared, "key").groupBy("row").agg(F.collect_set("key").alias("keys"))
    return keys.join(kinds.select("row", "copies"), "row")
