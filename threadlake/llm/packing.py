"""Best-fit packing of token sequences, online and in bounded space.

At most a fixed number of unfinished sequences are open.  A bitset has one bit for every amount of
free space that some open sequence has, so the tightest fit for a piece is the lowest set bit at or
above its length.  When too many are open the fullest one closes.

Documents are packed by the tasks that encode them, and a sequence is written when it closes.  Only the
pieces of the OPEN_SEQUENCES a task still has open at its end are shuffled and packed again, long
pieces first, which leaves the short ones to fill the gaps.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threadlake.llm.tokens import encoder, text_slices
from threadlake.session import new_output_dir
from threadlake.sources.sinks import materialize

OPEN_BINS = 32_768
# Sequences, with their ids, that stay open while documents are encoded.
OPEN_SEQUENCES = 512
# Pieces packed by one task.
TASK_PIECES = 50_000


def _cutter(tokenizer: str, length: int, end_id: int):
    def cut(batches):
        for batch in batches:
            for part in text_slices(batch):
                ids, ends = encoder(tokenizer).encode(part.column("text"))
                ids = np.insert(ids, ends[1:], end_id).astype("<u4")
                sizes = np.diff(ends) + 1
                first = np.cumsum(sizes) - sizes
                count = -(-sizes // length)
                doc = np.repeat(np.arange(len(sizes)), count)
                piece = np.arange(len(doc)) - np.repeat(np.cumsum(count) - count, count)
                start = piece * length
                size = np.minimum(length, sizes[doc] - start)
                at = first[doc] + start
                yield pa.RecordBatch.from_pydict({
                    "doc_id": part.column("doc_id").take(pa.array(doc)),
                    "piece": pa.array(piece, pa.int32()), "start": pa.array(start, pa.int64()),
                    "length": pa.array(size, pa.int64()),
                    "ids": pa.array([ids[a:a + n].tobytes() for a, n in zip(at, size)],
                                    pa.binary())})
    return cut


_PIECES = "doc_id long, piece int, start long, length long, ids binary"


def cut_documents(docs: DataFrame, tokenizer: str, length: int = 2048, end_id: int = 0) -> DataFrame:
    """doc_id, piece, start, length and ids of the pieces of every document.

    A document is its text's ids and then ``end_id``; one longer than ``length`` is cut into
    pieces of that length and a shorter last one.  A null or empty text is one piece of one
    id.  ``ids`` holds little-endian unsigned 32-bit integers.  Rows with equal or null
    doc_id are separate documents; other columns are ignored.
    """
    return docs.select("doc_id", "text").mapInArrow(_cutter(tokenizer, length, end_id), _PIECES)


class Bins:
    """Open sequences by free space; ``closed`` has the numbers of those that get no more pieces."""

    def __init__(self, capacity: int, most: int):
        self.free = [[] for _ in range(capacity + 1)]
        self.capacity, self.most = capacity, most
        self.bits = self.open = self.made = 0
        self.closed = []

    def _take(self, space: int) -> int:
        held = self.free[space]
        number = held.pop()
        if not held:
            self.bits ^= 1 << space
        self.open -= 1
        return number

    def place(self, length: int) -> tuple[int, int]:
        """The sequence for a piece and the piece's offset in it."""
        fits = self.bits >> length
        if fits:
            space = length + (fits & -fits).bit_length() - 1
            number = self._take(space)
        else:
            space, number = self.capacity, self.made
            self.made += 1
            if self.open >= self.most:
                self.closed.append(self._take((self.bits & -self.bits).bit_length() - 1))
        left = space - length
        if left:
            self.free[left].append(number)
            self.bits |= 1 << left
            self.open += 1
        else:
            self.closed.append(number)
        return number, self.capacity - space


def _packer(capacity: int, most: int):
    def pack(batches):
        bins = Bins(capacity, most)
        for batch in batches:
            placed = [bins.place(n) for n in batch.column("length").to_pylist()]
            bins.closed.clear()
            bin_, offset = zip(*placed) if placed else ((), ())
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(bin_, pa.int64()), pa.array(offset, pa.int64())],
                [*batch.schema.names, "_bin", "_offset"])
    return pack


def _pack_once(rows: DataFrame, count: int, capacity: int, most: int) -> DataFrame:
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema)
    packed = (rows.repartition(max(1, -(-count // TASK_PIECES)))
              .sortWithinPartitions(F.desc("length"))
              .mapInArrow(_packer(capacity, most), f"{schema}, _bin long, _offset long"))
    return packed.withColumn("_bin", F.shiftleft(F.spark_partition_id().cast("long"), 40)
                             + F.col("_bin"))


def pack_pieces(pieces: DataFrame, capacity: int = 2048, open_bins: int = OPEN_BINS) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``: its sequence and its place there.

    ``length`` must be from 1 to ``capacity``.  Sequences are filled without gaps from
    offset 0, hold at most ``capacity`` ids, and their numbers have no further meaning.
    """
    out = new_output_dir(pieces.sparkSession, "packing")
    # Lengths alone are packed; everything else waits in the stored pieces.
    pieces.withColumn("_piece", F.monotonically_increasing_id()) \
        .write.option("compression", "zstd").parquet(f"{out}/pieces")
    stored = pieces.sparkSession.read.parquet(f"{out}/pieces")
    packed = materialize(_pack_once(stored.select("_piece", "length"), stored.count(), capacity, open_bins),
                         f"{out}/packed")
    part = (packed.groupBy("_bin").agg(F.sum("length").alias("length"))
            .where(F.col("length") < capacity).withColumnRenamed("_bin", "_part"))
    part = materialize(part, f"{out}/part_filled")
    merged = _pack_once(part, -(-part.count() // 8), capacity, open_bins).select(
        "_part", F.col("_bin").alias("_merged"), F.col("_offset").alias("_shift"))
    merged = materialize(merged, f"{out}/merged")
    # Merged sequences get odd numbers, untouched ones even numbers.
    places = (packed.join(merged, F.col("_bin") == F.col("_part"), "left")
              .select("_piece", F.coalesce(F.col("_merged") * 2 + 1, F.col("_bin") * 2).alias("sequence_id"),
                      (F.col("_offset") + F.coalesce("_shift", F.lit(0))).alias("offset")))
    return stored.join(places, "_piece").select(*pieces.columns, "sequence_id", "offset")


def build_sequences(packed: DataFrame) -> DataFrame:
    """sequence_id, length, ids and pieces of each sequence, from packed pieces that carry ``ids``.

    ``pieces`` has the offset, doc_id, piece, start and length of what the sequence holds, in order.
    """
    parts = F.array_sort(F.collect_list(F.struct("offset", "doc_id", "piece", "start", "length", "ids")))
    place = lambda p: F.struct(*(p[k].alias(k) for k in ("offset", "doc_id", "piece", "start", "length")))
    return (packed.groupBy("sequence_id")
            .agg(F.sum("length").alias("length"), parts.alias("_parts"))
            .select("sequence_id", "length",
                    F.aggregate("_parts", F.lit(b""), lambda a, p: F.concat(a, p["ids"])).alias("ids"),
                    F.transform("_parts", place).alias("pieces")))


_PLACED = "offset long, doc_id long, piece int, start long, length long"
_SEQUENCES = f"length long, ids binary, pieces array<struct<{_PLACED.replace(' ', ':').replace(',:', ',')}>>"


def _filler(tokenizer: str, length: int, end_id: int, most: int):
    """Encode, cut and pack; rows are closed sequences and, at the end, the single pieces of open ones."""
    cut = _cutter(tokenizer, length, end_id)

    def rows(sequences: list[list[dict]], loose: bool) -> pa.RecordBatch:
        place = pa.struct([("offset", pa.int64()), ("doc_id", pa.int64()), ("piece", pa.int32()),
                           ("start", pa.int64()), ("length", pa.int64())])
        return pa.RecordBatch.from_pydict({
            "length": pa.array([sum(p["length"] for p in held) for held in sequences], pa.int64()),
            "ids": pa.array([b"".join(p["ids"] for p in held) for held in sequences], pa.binary()),
            "pieces": pa.array(sequences, pa.list_(place)),
            "loose": pa.array([loose] * len(sequences), pa.bool_())})

    def fill(batches):
        bins, held = Bins(length, most), {}
        for batch in cut(batches):
            for piece in batch.to_pylist():
                number, piece["offset"] = bins.place(piece["length"])
                held.setdefault(number, []).append(piece)
            yield rows([held.pop(number) for number in bins.closed], False)
            bins.closed.clear()
        left = [piece | {"offset": 0} for pieces in held.values() for piece in pieces]
        for at in range(0, len(left), 1000):
            yield rows([[piece] for piece in left[at:at + 1000]], True)
    return fill


def write_sequences(docs: DataFrame, tokenizer: str, path: str, length: int = 2048) -> str:
    """Pack all documents below the new folder ``path``; returns the folder of the finished sequences.

    A sequence has sequence_id, length, ids and pieces, as :func:`build_sequences` describes them.
    """
    spark = docs.sparkSession
    filled = docs.select("doc_id", "text").mapInArrow(_filler(tokenizer, length, 0, OPEN_SEQUENCES),
                                                      f"{_SEQUENCES}, loose boolean")
    (filled.select(F.monotonically_increasing_id().alias("sequence_id"), "*")
     .write.partitionBy("loose").option("compression", "zstd").parquet(path))
    loose = (spark.read.schema(f"sequence_id long, {_SEQUENCES}, loose boolean").parquet(path).where("loose")
             .select("ids", F.inline("pieces")).drop("offset"))
    # Sequences of the second packing get negative numbers.
    (build_sequences(pack_pieces(loose, length)).withColumn("sequence_id", -1 - F.col("sequence_id"))
     .write.mode("append").option("compression", "zstd").parquet(f"{path}/loose=false"))
    return f"{path}/loose=false"


def read_pieces(spark: SparkSession, path: str) -> DataFrame:
    """Each piece's place in the written sequences and the checksum of its ids there."""
    return (spark.read.parquet(path).select("sequence_id", "ids", F.explode("pieces").alias("p"))
            .select("p.doc_id", "p.piece", "p.start", "p.length",
                    F.crc32(F.substring("ids", (F.col("p.offset") * 4 + 1).cast("int"),
                                        (F.col("p.length") * 4).cast("int"))).alias("ids_crc32"),
                    "sequence_id", "p.offset"))
