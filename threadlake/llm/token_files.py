"""Token-id files: bit-plane shuffled, zstandard-compressed blocks of ids.

Documents are sorted by id, encoded, and written as a Parquet dataset with one row per
chunk.  A chunk holds whole documents, one after another.  Its ids are cut into blocks of
BLOCK_IDS (the last may be shorter); a block is transposed into planes, one for each byte
or bit of an id, and every plane is compressed on its own, so the high planes, which
hardly change, shrink to almost nothing.

| column | meaning |
|---|---|
| shard, start | the file part, and the ids before this chunk in it |
| n_ids | ids in the chunk |
| doc_ids, lengths | its documents in order, and the ids of each |
| plane_ends | chunk index: where each plane ends in ``data``, planes of block 0 first |
| data | the compressed planes |

Null and empty texts hold only the end id; null and repeated ids keep all their rows.
Columns other than ``doc_id`` and ``text`` are ignored.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from threadlake.llm.tokens import encoder, text_slices

BLOCK_IDS = 65_536
CHUNK_IDS = 1_000_000
_CHUNK = ("start long, n_ids long, doc_ids array<long>, lengths array<long>, "
          "plane_ends array<int>, data binary")


def to_planes(ids: np.ndarray, bits: bool = False) -> list[bytes]:
    """The planes of one block: 4 byte planes, or 32 bit planes, lowest first."""
    planes = ids.astype("<u4").view(np.uint8).reshape(-1, 4).T
    if bits:
        planes = np.unpackbits(planes[:, :, None], axis=2, bitorder="little")
        planes = np.packbits(planes.transpose(0, 2, 1).reshape(32, -1), axis=1, bitorder="little")
    return [np.ascontiguousarray(p).tobytes() for p in planes]


def from_planes(planes: list[bytes], n: int) -> np.ndarray:
    """The ``n`` ids of a block from its 4 byte planes or 32 bit planes."""
    table = np.stack([np.frombuffer(p, np.uint8) for p in planes])
    if len(planes) == 32:
        table = np.unpackbits(table, axis=1, count=n, bitorder="little").reshape(4, 8, n)
        table = np.packbits(table, axis=1, bitorder="little").reshape(4, n)
    return np.ascontiguousarray(table.T).view("<u4").ravel()


def _chunk(start: int, docs: list, lengths: list, parts: list, bits: bool) -> pa.RecordBatch:
    ids, squeeze = np.concatenate(parts), zstandard.ZstdCompressor(level=3)
    planes = [squeeze.compress(p) for at in range(0, len(ids), BLOCK_IDS)
              for p in to_planes(ids[at:at + BLOCK_IDS], bits)]
    row = {"start": pa.array([start], pa.int64()), "n_ids": pa.array([len(ids)], pa.int64()),
           "doc_ids": pa.array([docs], pa.list_(pa.int64())),
           "lengths": pa.array([lengths], pa.list_(pa.int64())),
           "plane_ends": pa.array([np.cumsum([len(p) for p in planes])], pa.list_(pa.int32())),
           "data": pa.array([b"".join(planes)], pa.binary())}
    return pa.RecordBatch.from_pydict(row)


def _writer(tokenizer: str, end_id: int, bits: bool):
    def write(batches):
        start, held, docs, lengths, parts = 0, 0, [], [], []
        for batch in batches:
            for part in text_slices(batch):
                ids, ends = encoder(tokenizer).encode(part.column("text"))
                sizes = np.diff(ends) + 1
                docs += part.column("doc_id").to_pylist()
                lengths += sizes.tolist()
                parts.append(np.insert(ids, ends[1:], end_id))
                held += int(sizes.sum())
                if held >= CHUNK_IDS:
                    yield _chunk(start, docs, lengths, parts, bits)
                    start, held, docs, lengths, parts = start + held, 0, [], [], []
        if docs:
            yield _chunk(start, docs, lengths, parts, bits)
    return write


def write_token_files(docs: DataFrame, tokenizer: str, path: str, end_id: int = 1,
                      bits: bool = False) -> str:
    """Write the ids of every text, each followed by ``end_id``, in ascending doc_id order."""
    # Equal ids are told apart by text and row, so a repeated id spreads over several parts.
    order = ["doc_id", "_text", "_row"]
    rows = docs.select("doc_id", "text", F.xxhash64("text").alias("_text"),
                       F.monotonically_increasing_id().alias("_row"))
    (rows.repartitionByRange(*order).sortWithinPartitions(*order).select("doc_id", "text")
         .mapInArrow(_writer(tokenizer, end_id, bits), _CHUNK)
         .withColumn("shard", F.spark_partition_id())
         .write.option("compression", "uncompressed").parquet(path))
    return path


def _read(batches):
    expand = zstandard.ZstdDecompressor()
    for batch in batches:
        for row in batch.to_pylist():
            ends, data, n = [0, *row["plane_ends"]], row["data"], row["n_ids"]
            planes = [expand.decompress(data[a:b]) for a, b in zip(ends, ends[1:])]
            per = len(planes) // -(-n // BLOCK_IDS)
            ids = np.concatenate([
                from_planes(planes[k * per:(k + 1) * per], min(BLOCK_IDS, n - k * BLOCK_IDS))
                for k in range(len(planes) // per)])
            sizes = np.array(row["lengths"])
            stops = np.cumsum(sizes)
            yield pa.RecordBatch.from_pydict({
                "doc_id": pa.array(row["doc_ids"], pa.int64()),
                "start": pa.array(row["start"] + row["before"] + stops - sizes, pa.int64()),
                "n_tokens": pa.array(sizes, pa.int64()),
                "ids": pa.array([ids[b - s:b].tobytes() for s, b in zip(sizes, stops)],
                                pa.binary())})


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """doc_id, start (ids of all documents before it), n_tokens and ids of every document.

    ``ids`` holds little-endian unsigned 32-bit integers.
    """
    chunks = spark.read.parquet(path)
    earlier = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    # One row for each file part.
    shards = (chunks.groupBy("shard").agg(F.sum("n_ids").alias("n"))
              .select("shard", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before")))
    return (chunks.join(shards, "shard")
            .select("before", "start", "n_ids", "doc_ids", "lengths", "plane_ends", "data")
            .mapInArrow(_read, "doc_id long, start long, n_tokens long, ids binary"))
