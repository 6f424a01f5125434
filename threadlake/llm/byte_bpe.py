"""Byte-level byte-pair encoding of whole texts with a vocabulary of ranked byte strings.

A text is cut into words by PATTERN.  Each task numbers the distinct words it meets; Spark
expressions encode every distinct word once, and the documents' ids are gathered by number.  Words
common in a sample are encoded ahead for all tasks, which saves work and changes no result.  A
word starts as its bytes.  Each step of a fold finds the adjacent pair whose merge has the
lowest rank and merges it wherever it occurs, until no pair can be merged.  A literal table holds
the merges: exactly one pair of shorter pieces makes a piece, because all lower ranks are merged
before it.  Decoding joins the pieces of the ids.

In the fold a token is one character, 256 above its id, so that the order of characters is
that of ranks and the pieces of a word are one short string.
"""

from __future__ import annotations

import base64
import json
import zlib
from array import array
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from threadlake.llm.tokens import text_slices

# The vocabulary's split pattern.
PATTERN = (r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+""")
# A fold takes time by the square of a word's length, so longer words (in bytes) go to the library.
LONG_WORD = 256
# Distinct words a task numbers before it starts afresh.
REMEMBERED_WORDS = 600_000
BUCKETS = 1 << 16
# The share of the documents that tells which words are common, and the most words encoded ahead.
SAMPLE_SHARE = 0.05
COMMON_WORDS = 200_000


def read_ranks(path: str) -> dict[bytes, int]:
    """Piece to rank (its id) from a file with one base64 piece and its rank a line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(piece): int(rank) for piece, rank in map(bytes.split, lines)}


def last_merge(piece: bytes, ranks: dict[bytes, int]) -> tuple[bytes, bytes]:
    """The two pieces that make ``piece`` once all lower ranks are merged."""
    parts = [piece[k:k + 1] for k in range(len(piece))]
    while len(parts) > 2:
        rank, at = min((ranks.get(a + b, len(ranks)), k) for k, (a, b) in enumerate(zip(parts, parts[1:])))
        if rank >= ranks[piece]:
            raise ValueError(f"no merges of lower rank lead to {piece!r}")
        parts[at:at + 2] = [parts[at] + parts[at + 1]]
    return parts[0], parts[1]


def _bucket(pair: str) -> int:
    return zlib.crc32(pair.encode()) % BUCKETS


def _merge_table(ranks: dict[bytes, int]) -> Column:
    """Buckets of pair to the merged token and the pair, as a literal."""
    if len(ranks) > 0xD700 or max(ranks.values(), default=0) >= 0xD700:
        raise ValueError("a vocabulary may have at most 55,040 pieces")
    buckets = [{} for _ in range(BUCKETS)]
    for piece, rank in ranks.items():
        if len(piece) > 1:
            pair = "".join(chr(256 + ranks[half]) for half in last_merge(piece, ranks))
            buckets[_bucket(pair)][pair] = chr(256 + rank) + pair
    return F.from_json(F.lit(json.dumps(buckets)), "array<map<string,string>>")


def encode_word(word: Column, ranks: dict[bytes, int]) -> Column:
    """The tokens of a word as a string with one character, 256 above the id, for each."""
    single = "".join(chr(256 + ranks[bytes([k])]) for k in range(256))
    start = F.translate(F.decode(F.encode(word, "UTF-8"), "ISO-8859-1"), "".join(map(chr, range(256))), single)

    def fold(table: Column) -> Column:
        def merged(pair: Column) -> Column:
            return table[F.crc32(pair.cast("binary")) % BUCKETS][pair]

        def step(tokens: Column, _) -> Column:
            found = F.transform(F.sequence(F.lit(1), F.greatest(F.lit(1), F.length(tokens) - 1)),
                                lambda k: merged(F.substring(tokens, k, F.lit(2))))
            # The least starts with the token of the lowest rank.
            return F.transform(F.array(F.array_min(found)), lambda best: F.coalesce(
                F.replace(tokens, F.substring(best, 2, 2), F.substring(best, 1, 1)), tokens))[0]

        # One step less than bytes is enough.
        return F.aggregate(F.sequence(F.lit(1), F.greatest(F.lit(1), F.octet_length(word) - 1)), start, step)

    # The table is bound once, however often the fold uses it.
    return F.transform(F.array(_merge_table(ranks)), fold)[0]


class _Numbers(dict):
    def __missing__(self, word: str) -> int:
        self[word] = number = len(self)
        return number


def _numberer(common: list[str]):
    """Rows of new words, and after them rows of documents as word numbers; ``common`` have the first numbers."""
    def number(batches):
        start = _Numbers(zip(common, range(len(common))))
        words, find, round_ = _Numbers(start), regex.compile(PATTERN).findall, 0
        for batch in batches:
            for part in text_slices(batch):
                if len(words) - len(start) > REMEMBERED_WORDS:
                    words, round_ = _Numbers(start), round_ + 1
                old = len(words)
                numbers = [array("i", map(words.__getitem__, find(text or ""))).tobytes()
                           for text in part.column("text").to_pylist()]
                new = list(islice(words, old, None))
                docs = part.column("doc_id")
                yield pa.RecordBatch.from_pydict({
                    "doc_id": pa.concat_arrays([pa.nulls(len(new), docs.type), docs]),
                    "round": pa.array(np.full(len(new) + len(docs), round_, np.int32)),
                    "word": pa.concat_arrays([pa.array(new, pa.string()), pa.nulls(len(docs), pa.string())]),
                    "numbers": pa.concat_arrays([pa.nulls(len(new), pa.binary()), pa.array(numbers, pa.binary())])})
    return number


def _flat_ids(tokens: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """The ids of all words one after another, and where each word ends."""
    ids = np.frombuffer("".join(tokens).encode("utf-16-le"), "<u2").astype(np.int32) - 256
    return ids, np.cumsum(np.fromiter(map(len, tokens), np.int64, len(tokens)))


def _gatherer(ranks: dict[bytes, int], common: list[str]):
    """Documents' ids from the rows of :func:`_numberer`; ``common`` has the tokens of its common words."""
    def long_word(word: str) -> str:
        import tiktoken

        encoding = tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
        return "".join(chr(256 + k) for k in encoding.encode_ordinary(word))

    def gather(batches):
        ids, ends = _flat_ids(common)
        start, known = (ids, np.concatenate([np.zeros(1, np.int64), ends])), {}
        for batch in batches:
            is_word = pc.is_valid(batch.column("word"))
            new, docs = batch.filter(is_word), batch.filter(pc.invert(is_word))
            rounds = new.column("round").to_numpy()
            for round_ in np.unique(rounds):
                some = new.filter(pa.array(rounds == round_))
                tokens = [t if t is not None else long_word(w) for t, w in
                          zip(some.column("tokens").to_pylist(), some.column("word").to_pylist())]
                ids, ends = known.get(round_, start)
                more, stops = _flat_ids(tokens)
                known[int(round_)] = np.concatenate([ids, more]), np.concatenate([ends, ends[-1] + stops])
                known.pop(int(round_) - 2, None)
            rounds = docs.column("round").to_numpy()
            for round_ in np.unique(rounds):
                some = docs.filter(pa.array(rounds == round_))
                ids, ends = known.get(round_, start)
                raw = some.column("numbers").to_pylist()
                words = np.frombuffer(b"".join(raw), np.int32)
                size = np.diff(ends)[words]
                stops = np.concatenate(([0], np.cumsum(size)))
                take = np.arange(stops[-1]) + np.repeat(ends[words] - stops[:-1], size)
                owners = np.concatenate(([0], np.cumsum([len(r) // 4 for r in raw])))
                yield pa.RecordBatch.from_pydict({
                    "doc_id": some.column("doc_id"),
                    "ids": pa.ListArray.from_arrays(pa.array(stops[owners], pa.int32()), pa.array(ids[take]))})
    return gather


def common_words(docs: DataFrame, ranks: dict[bytes, int]) -> pa.Table:
    """word and tokens of the short words found most often, and at least twice, in a sample of ``docs``."""
    found = docs.sample(SAMPLE_SHARE, seed=7).select(
        F.explode(F.regexp_extract_all("text", F.lit(PATTERN), F.lit(0))).alias("word"))
    counts = found.where(F.octet_length("word") <= LONG_WORD).groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    most = counts.where("n > 1").orderBy(F.desc("n"), "word").limit(COMMON_WORDS).select("word")
    return most.repartition(16).select("word", encode_word(F.col("word"), ranks).alias("tokens")).toArrow()


def encode_documents(docs: DataFrame, path: str) -> DataFrame:
    """doc_id and ids (an array of int) of every whole text, under the vocabulary at ``path``.

    No special tokens are added, and their names in a text are ordinary text.  A null or empty text
    has no ids.  Repeated rows and null doc_ids are kept; columns other than doc_id and text are ignored.
    """
    ranks = read_ranks(path)
    kind = docs.schema["doc_id"].dataType.simpleString()
    common = common_words(docs, ranks)
    rows = docs.select("doc_id", "text").mapInArrow(
        _numberer(common["word"].to_pylist()), f"doc_id {kind}, round int, word string, numbers binary")
    # All in one stage: rows keep their order from the numbering to the gathering.
    short = F.when(F.octet_length("word") <= LONG_WORD, F.col("word"))
    return rows.withColumn("tokens", encode_word(short, ranks)).mapInArrow(
        _gatherer(ranks, common["tokens"].to_pylist()), f"doc_id {kind}, ids array<int>")


def decode_ids(ids: str | Column, path: str) -> Column:
    """The bytes of an array of ids under the vocabulary at ``path``; an unknown id raises an error."""
    pieces = [""] * (max(read_ranks(path).values()) + 1)
    for piece, rank in read_ranks(path).items():
        pieces[rank] = piece.hex()
    table = F.from_json(F.lit(json.dumps(pieces)), "array<string>")
    return F.unhex(F.array_join(F.transform(ids, lambda k: table[k]), ""))
