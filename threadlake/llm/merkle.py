"""A hash tree over a whole table, and the versions of it that single changed rows make.

The leaves of each part (a language, say) form a tree: every RUN consecutive nodes become the hash
of their digests until one is left, the part's root.  The parts' roots form a tree of the same
kind.  A tree is stored in aligned blocks of RUN ** LEVELS nodes.  One task hashes a block, and the
blocks' roots are the nodes of the next, much smaller round.

A changed leaf makes a version that shares every untouched node with the tree and copies only the
ancestors of the leaf: those in its own block first, then those in the blocks above, whose other
nodes come down to the block as one short path.  So every version is finished where its leaf lies,
and no task gets the versions of more than one block.
"""

from __future__ import annotations

from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from threadlake.operators.ranking import rank_rows
from threadlake.session import new_output_dir
from threadlake.sources.sinks import materialize

RUN = 8
LEVELS = 4
BLOCK = RUN ** LEVELS
# The tree of the parts' roots; parts count from 0.
TOP = -1
_PATH = "path array<struct<left: string, right: string>>"


def digest(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def row_digest(*columns: str | Column) -> Column:
    """Hash of a row: each value as its length in UTF-8 bytes, ``:`` and the value; ``-`` for null."""
    texts = [(F.col(c) if isinstance(c, str) else c).cast("string") for c in columns]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-"))
                             for t in texts)), 256)


def block_levels(leaves: list[str], size: int) -> list[list[str]]:
    """All levels of one block, its leaves first, in a tree that has ``size`` nodes beside them."""
    levels = [leaves]
    while size > 1 and len(levels) <= LEVELS:
        below, size = levels[-1], -(-size // RUN)
        levels.append([digest("".join(below[k:k + RUN])) for k in range(0, len(below), RUN)])
    return levels


def siblings(levels: list[list[str]], node: int) -> list[tuple[str, str]]:
    """What stands left and right of a leaf and of its ancestors in their runs, upwards."""
    path = []
    for level in levels[:-1]:
        first = node - node % RUN
        path.append(("".join(level[first:node]), "".join(level[node + 1:first + RUN])))
        node //= RUN
    return path


def copy_path(leaf: str, path: list[tuple[str, str]]) -> list[str]:
    """The ancestors that a version with this leaf has of its own, the root last."""
    copied = []
    for left, right in path:
        leaf = digest(left + leaf + right)
        copied.append(leaf)
    return copied


def _blocks(batches):
    """The rows of each block as one table; blocks arrive one after another."""
    held, at = [], None
    for batch in batches:
        tree, block = batch.column("tree").to_numpy(), batch.column("pos").to_numpy() // BLOCK
        edges = np.flatnonzero((np.diff(tree) != 0) | (np.diff(block) != 0)) + 1
        for a, b in zip([0, *edges], [*edges, len(tree)]):
            if a == b:
                continue
            if held and (tree[a], block[a]) != at:
                yield pa.Table.from_batches(held)
                held = []
            at = (tree[a], block[a])
            held.append(batch.slice(a, b - a))
    if held:
        yield pa.Table.from_batches(held)


def _hash_blocks(batches):
    for block in _blocks(batches):
        size = block["size"][0].as_py()
        yield pa.RecordBatch.from_pydict({
            "tree": block["tree"].slice(0, 1).combine_chunks(),
            "pos": pa.array([block["pos"][0].as_py() // BLOCK], pa.int64()),
            "node": [block_levels(block["node"].to_pylist(), size)[-1][0]],
            "size": pa.array([-(-size // BLOCK)], pa.int64())})


def _above(block: pa.Table) -> list[tuple[str, str]]:
    return [(step["left"], step["right"]) for step in block["path"][0].as_py() or []]


def _hand_down(batches):
    for block in _blocks(batches):
        levels, above = block_levels(block["node"].to_pylist(), block["size"][0].as_py()), _above(block)
        for k, (tree, pos) in enumerate(zip(block["tree"].to_pylist(), block["pos"].to_pylist())):
            path = [{"left": left, "right": right} for left, right in siblings(levels, k) + above]
            yield pa.RecordBatch.from_pylist([{"tree": tree, "pos": pos, "path": path}], pa.schema([
                ("tree", pa.int64()), ("pos", pa.int64()),
                ("path", pa.list_(pa.struct([("left", pa.string()), ("right", pa.string())])))]))


def _make_versions(batches):
    for block in _blocks(batches):
        leaves, changed = block["node"].to_pylist(), block["changed"].to_pylist()
        levels, above = block_levels(leaves, block["size"][0].as_py()), _above(block)
        upper = "".join(left + right for left, right in above)
        proofs, copies = [], []
        for k, leaf in enumerate(leaves):
            path = siblings(levels, k)
            proofs.append(digest("".join(left + right for left, right in path) + upper))
            copies.append(copy_path(changed[k] or leaf, path + above))
        kept = block.drop_columns(["pos", "size", "path"])
        for column, values, kind in (("proof", proofs, pa.string()), ("copied", copies, pa.list_(pa.string()))):
            kept = kept.append_column(column, pa.array(values, kind))
        yield from kept.combine_chunks().to_batches()


def _by_block(nodes: DataFrame) -> DataFrame:
    # A block is at most BLOCK short rows, and goes to one task.
    block = F.expr(f"pos div {BLOCK}")
    return nodes.repartition("tree", block).sortWithinPartitions("tree", "pos")


def _with_path(nodes: DataFrame, paths: DataFrame) -> DataFrame:
    """``nodes`` with the path above their block on the block's first row."""
    first = paths.select("tree", (F.col("pos") * BLOCK).alias("pos"), "path")
    return nodes.join(first, ["tree", "pos"], "left")


def hash_rows(rows: DataFrame) -> DataFrame:
    """The tree over all ``rows`` and the version that each row makes.

    ``rows`` has id, part, leaf (a hexadecimal digest, see :func:`row_digest`) and changed (the digest of
    the changed row, or null where it did not change).  Leaves are ordered by id, and parts by name, null
    first.  Returned for each row are id, part, leaf, changed and

    - part_root and root: roots of the part's tree and of the whole table,
    - proof: hash of all siblings on the way from the leaf to the root,
    - copied: the ancestors computed from the changed, else the original, leaf and those siblings
      (empty where the table has one row),
    - new_root: the last of them.

    Repeated and null ids keep all their rows, ordered by leaf.
    """
    spark = rows.sparkSession
    out = new_output_dir(spark, "merkle")
    rows = materialize(rows.select("id", "part", "leaf", "changed"), f"{out}/leaves")
    order = [F.asc_nulls_first("part"), F.asc_nulls_first("id"), F.asc("leaf"), F.asc_nulls_first("changed")]
    ranked = rank_rows(rows, order, "pos")
    parts = rank_rows(ranked.groupBy("part").agg(F.min("pos").alias("first"), F.count(F.lit(1)).alias("size")),
                      order[:1], "tree").withColumn("tree", F.col("tree") - 1)
    parts = materialize(parts, f"{out}/parts")
    most = parts.agg(F.max("size").alias("size"), F.count(F.lit(1)).alias("parts")).first()
    named = parts.withColumnRenamed("part", "_part")
    leaves = materialize(
        ranked.join(named, F.col("part").eqNullSafe(F.col("_part")))
        .select("tree", (F.col("pos") - F.col("first")).alias("pos"), "size", F.col("leaf").alias("node"),
                "changed", "id"), f"{out}/placed")

    def build(nodes: DataFrame, size: int, name: str) -> list[DataFrame]:
        """The nodes of every round, up to the roots."""
        rounds = [nodes]
        while size > 1:
            nodes = _by_block(rounds[-1].select("tree", "pos", "node", "size")).mapInArrow(
                _hash_blocks, "tree long, pos long, node string, size long")
            rounds.append(materialize(nodes, f"{out}/{name}-{len(rounds)}"))
            size = -(-size // BLOCK)
        return rounds

    def hand_down(rounds: list[DataFrame], paths: DataFrame, name: str) -> DataFrame:
        """The paths above the blocks of the first round, from those above the roots."""
        for k in range(len(rounds) - 2, 0, -1):
            paths = materialize(_by_block(_with_path(rounds[k], paths)).mapInArrow(
                _hand_down, f"tree long, pos long, {_PATH}"), f"{out}/{name}-{k}")
        return paths

    part_rounds = build(leaves, most["size"] or 0, "part")
    part_roots = part_rounds[-1].select("tree", F.col("node").alias("part_root"))
    tops = part_rounds[-1].select(F.lit(TOP).cast("long").alias("tree"), F.col("tree").alias("pos"), "node",
                                  F.lit(most["parts"]).cast("long").alias("size"))
    top_rounds = build(tops, most["parts"], "top")
    root = top_rounds[-1].select("node").first()
    nothing = spark.createDataFrame([], f"tree long, pos long, {_PATH}")
    above = _by_block(_with_path(tops, hand_down(top_rounds, nothing, "top-path"))).mapInArrow(
        _hand_down, f"tree long, pos long, {_PATH}")
    above = materialize(above.select(F.col("pos").alias("tree"), F.lit(0).cast("long").alias("pos"), "path"),
                        f"{out}/above-parts")
    kind = rows.schema["id"].dataType.simpleString()
    versions = _by_block(_with_path(leaves, hand_down(part_rounds, above, "part-path"))).mapInArrow(
        _make_versions, f"tree long, node string, changed string, id {kind}, proof string, copied array<string>")
    root = F.lit(root["node"] if root else None).cast("string")
    return (versions.join(part_roots.join(parts.select("tree", "part"), "tree"), "tree")
            .select("id", "part", F.col("node").alias("leaf"), "changed", "part_root", root.alias("root"), "proof",
                    "copied", F.coalesce(F.try_element_at("copied", F.lit(-1)), "changed", "node").alias("new_root")))
