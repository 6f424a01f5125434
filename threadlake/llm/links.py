"""Links between similar rows that share a bucket, counted without listing pairs.

Candidate searches put each row into several buckets.  A bucket can hold a few rows or a
third of a table, so :func:`link_rows` cuts large ones into blocks and lets every two
blocks meet in a task of their own.  A task compares all rows of its group at once and
returns one line for each row: how many rows it is linked with, and one row of its group
that it is connected to.  Two rows that share several buckets are counted only in the
lowest of them.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threadlake.operators.graph import connected_components

# Rows of a bucket that one task compares with each other or with as many others.
BLOCK_ROWS = 512
_COLUMNS = 1 << 12


def shared_items(sets: list[np.ndarray]) -> np.ndarray:
    """How many items each two of the sets have in common (each set's items are distinct)."""
    n = len(sets)
    out = np.zeros((n, n), np.float32)
    row = np.repeat(np.arange(n), [len(s) for s in sets])
    _, item, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    # Items of a single set add nothing off the diagonal.
    often = count > 1
    row, item = row[often[item]], (np.cumsum(often) - 1)[item[often[item]]]
    if len(item):
        order = np.argsort(item, kind="stable")
        row, item = row[order], item[order]
        for at in range(0, int(item[-1]) + 1, _COLUMNS):
            lo, hi = np.searchsorted(item, (at, at + _COLUMNS))
            table = np.zeros((n, int(item[hi - 1]) - at + 1), np.float32)
            table[row[lo:hi], item[lo:hi] - at] = 1
            out += table @ table.T
    return out


def _group(rows: dict, similar: Callable, key: int) -> pa.RecordBatch | None:
    linked = similar(rows["item"])
    np.fill_diagonal(linked, False)
    block, (a, b) = rows["block"], rows["pair"]
    if a != b:
        linked &= block[:, None] != block[None, :]
    if not linked.any():
        return None
    earlier = [np.asarray(k)[np.asarray(k) < key] for k in rows["keys"]]
    if any(map(len, earlier)):
        first = linked & (shared_items(earlier) == 0)
    else:
        first = linked
    ids = rows["row"]
    label = np.arange(len(ids))
    while True:
        low = np.minimum(label, np.where(linked, label[None, :], len(ids)).min(axis=1))
        low = low[low]
        if (low == label).all():
            break
        label = low
    some = linked.any(axis=1)
    return pa.RecordBatch.from_pydict({
        "row": pa.array(ids[some]), "links": pa.array((first @ rows["copies"])[some]),
        "other": pa.array(ids[label[some]])})


def _linker(similar: Callable):
    def link(batches):
        held, at = [], None

        def close():
            if len(held) < 2:
                return None
            return _group({"row": np.array([r["row"] for r in held]),
                           "copies": np.array([r["copies"] for r in held], np.int64),
                           "block": np.array([r["_block"] for r in held]), "pair": at[1:],
                           "keys": [r["keys"] for r in held],
                           "item": [r["item"] for r in held]}, similar, at[0])

        for batch in batches:
            columns = {n: batch.column(n).to_numpy(zero_copy_only=False) for n in batch.schema.names}
            for values in zip(*columns.values()):
                row = dict(zip(columns, values))
                key = (row["key"], row["_a"], row["_b"])
                if key != at:
                    if (found := close()) is not None:
                        yield found
                    held, at = [], key
                held.append(row)
        if (found := close()) is not None:
            yield found
    return link


def link_rows(rows: DataFrame, similar: Callable, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """row, links, other: partial counts of links, and connections, of rows in shared buckets.

    ``rows`` has row (a number), copies (how many rows it stands for), keys (its buckets,
    distinct) and item (an array).  ``similar`` gets a list of items and returns a boolean matrix.
    """
    held = rows.select("row", F.explode("keys").alias("key"))
    parts = held.groupBy("key").agg(F.count(F.lit(1)).alias("n")).where("n > 1") \
        .select("key", F.ceil(F.col("n") / block_rows).cast("int").alias("parts"))
    placed = (held.join(parts, "key")
              .withColumn("_block", F.pmod(F.xxhash64("row", "key"), F.col("parts")).cast("int")))
    other = F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("_other")
    placed = placed.select("row", "key", "_block", other).select(
        "row", "key", "_block", F.least("_block", "_other").alias("_a"),
        F.greatest("_block", "_other").alias("_b"))
    groups = (placed.join(rows, "row").select("row", "copies", "keys", "item", "key", "_block", "_a", "_b")
              .repartition("key", "_a", "_b").sortWithinPartitions("key", "_a", "_b"))
    return groups.mapInArrow(_linker(similar), "row long, links long, other long")


def label_rows(links: DataFrame) -> DataFrame:
    """row, links and component (the least row connected with it) from :func:`link_rows`."""
    counts = links.groupBy("row").agg(F.sum("links").alias("links"))
    labels = connected_components(links.select(F.col("row").alias("src"), F.col("other").alias("dst")))
    return counts.join(labels.withColumnRenamed("node", "row"), "row")
