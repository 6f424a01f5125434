"""Near-duplicate vectors by cross-polytope hashing.

A vector is rotated at random (sign flips and fast Hadamard transforms) and hashed to the
nearest corner of the cross-polytope: its largest coordinate and that one's sign.  FUNCTIONS
hashes make a bucket of a table.  A vector also enters the buckets with each hash in turn
replaced by its second choice (multiprobe), so few tables find nearly all neighbours.  Every
candidate pair is then compared by cosine in double precision.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threadlake.llm.links import label_rows, link_rows
from threadlake.session import new_output_dir
from threadlake.sources.sinks import materialize

TABLES = 6
FUNCTIONS = 2


def hadamard(x: np.ndarray) -> np.ndarray:
    """The fast Hadamard transform of each row; rows have a power of two of columns."""
    step = 1
    while step < x.shape[1]:
        y = x.reshape(len(x), -1, 2, step)
        x = np.stack([y[:, :, 0] + y[:, :, 1], y[:, :, 0] - y[:, :, 1]], axis=2).reshape(len(x), -1)
        step *= 2
    return x


def bucket_keys(vectors: np.ndarray, tables: int = TABLES, functions: int = FUNCTIONS) -> np.ndarray:
    """For each vector its buckets: per table the nearest and one probe for each function."""
    width = 1 << max(1, vectors.shape[1] - 1).bit_length()
    start = np.zeros((len(vectors), width))
    start[:, :vectors.shape[1]] = vectors
    rng = np.random.default_rng(5)
    keys = np.empty((len(vectors), tables, functions + 1), np.int64)
    rows = np.arange(len(vectors))
    for table in range(tables):
        choice = np.empty((functions, 2, len(vectors)), np.int64)
        for function in range(functions):
            x = start
            for _ in range(3):
                x = hadamard(x * rng.choice((-1.0, 1.0), width))
            best = np.argpartition(-np.abs(x), 1, axis=1)[:, :2]
            size = np.abs(np.take_along_axis(x, best, axis=1))
            best = np.where((size[:, :1] >= size[:, 1:]), best, best[:, ::-1])
            for rank in range(2):
                at = best[:, rank]
                choice[function, rank] = 2 * at + (x[rows, at] > 0)
        for probe in range(functions + 1):
            key = np.full(len(vectors), table, np.int64)
            for function in range(functions):
                key = key * (2 * width) + choice[function, int(probe == function + 1)]
            keys[:, table, probe] = key
    return keys.reshape(len(vectors), -1)


# A label goes before its vector, in parts that a single-precision number holds exactly.
_LABEL_BITS = (48, 32, 16, 0)


def _with_label(label: str, vector: str) -> F.Column:
    parts = (F.shiftright(F.col(label).cast("long"), bits).bitwiseAND(0xFFFF) for bits in _LABEL_BITS)
    return F.concat(F.array(*(part.cast("float") for part in parts)), vector)


def _cosine(least: float):
    def similar(items) -> np.ndarray:
        linked = np.zeros((len(items), len(items)), bool)
        sizes = np.array([len(x) for x in items])
        for size in np.unique(sizes):
            rows = np.flatnonzero(sizes == size)
            x = np.stack([items[k] for k in rows]).astype(np.float64)
            labels, x = x[:, :len(_LABEL_BITS)], x[:, len(_LABEL_BITS):]
            x = x / np.sqrt((x * x).sum(axis=1))[:, None]
            same = (labels[:, None] == labels[None, :]).all(axis=2)
            linked[np.ix_(rows, rows)] = (x @ x.T >= least) & same
        return linked
    return similar


def near_vectors(vectors: DataFrame, least: float = 0.98, tables: int = TABLES,
                 functions: int = FUNCTIONS) -> DataFrame:
    """vec_id, n_links, component_id and kept of every row of vec_id, embedding, label.

    Two rows are linked when their labels are equal and not null and their cosine is ``least`` or
    more.  ``component_id`` is the least vec_id reachable by links and ``kept`` whether it is
    the row's own.  Vectors that are null, empty, zero or hold a null or non-finite component are
    linked with nothing, and so are vectors of unequal length.  Other columns are ignored.
    """
    size = F.aggregate("embedding", F.lit(0.0), lambda a, x: a + x.cast("double") * x)
    sound = (F.col("label").isNotNull() & F.forall("embedding", lambda x: x.isNotNull())
             & (size > 0) & (size < float("inf")))
    vectors = vectors.select("vec_id", "label", F.when(sound, F.col("embedding")).alias("item"))
    # Equal vectors are one row with copies until the end.
    kind = F.struct("label", F.sha2(F.to_json(F.struct("item")), 256)).alias("kind")
    usable = vectors.where("item IS NOT NULL").withColumn("kind", kind)
    distinct = (usable.groupBy("kind").agg(
        F.min("vec_id").alias("vec_id"), F.count(F.lit(1)).alias("copies"), F.first("item").alias("item"))
        .withColumn("row", F.monotonically_increasing_id()))

    @F.arrow_udf("array<long>")
    def keys(items: pa.Array, labels: pa.Array) -> pa.Array:
        out, items = [None] * len(items), items.to_pylist()
        labels = np.array(labels.to_pylist(), np.int64)
        lengths = np.array([len(x) for x in items])
        for n in np.unique(lengths):
            rows = np.flatnonzero(lengths == n)
            found = bucket_keys(np.array([items[k] for k in rows], np.float64), tables, functions)
            # Vectors with another label or length mostly get other buckets.
            found = (found * 1_000_003 + labels[rows][:, None]) * 10_007 + n
            for k, row in zip(rows, found):
                out[k] = np.unique(row)
        return pa.array(out, pa.list_(pa.int64()))

    out = new_output_dir(vectors.sparkSession, "near-vectors")
    distinct = materialize(distinct.withColumn("keys", keys("item", "kind.label")), f"{out}/distinct")
    labelled = distinct.select("row", "copies", "keys", _with_label("kind.label", "item").alias("item"))
    links = materialize(link_rows(labelled, _cosine(least)),
                        f"{out}/links")
    labelled = distinct.select("row", "kind", "vec_id", "copies").join(label_rows(links), "row", "left") \
        .withColumn("component", F.coalesce("component", "row"))
    least_id = labelled.groupBy("component").agg(F.min("vec_id").alias("component_id"))
    known = labelled.join(least_id, "component").select(
        "kind", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), "component_id")
    # Rows without a usable vector match no kind.
    return (vectors.withColumn("kind", F.when(F.col("item").isNotNull(), kind)).drop("item", "label")
            .join(known, "kind", "left")
            .select("vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"),
                    F.coalesce("component_id", "vec_id").alias("component_id"))
            .withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id"))))
