"""Lexical ranking, hash trees and byte-level encoding, against plain versions."""

import hashlib
import math
import os
import re
import string
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.conftest import data_root
from threadlake.llm import byte_bpe, max_sketch, merkle, queries
from threadlake.sources.tables import read_table

LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def ranked_plainly(docs, items, k):
    def terms(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", (text or "").translate(LOWER))

    held = [(doc, Counter(terms(text))) for doc, text in docs if terms(text)]
    n, length = len(held), sum(sum(c.values()) for _, c in held)
    df = Counter(term for _, counts in held for term in counts)
    out = []
    for item, text in items:
        weights = {t: math.floor(1000 * math.log((2 * n + 2) / (2 * df[t] + 1))) for t in set(terms(text))}
        scores = []
        for doc, counts in held:
            m = 50 + 50 * sum(counts.values()) * n // length
            score = sum(w * (10**9 * counts[t] // (1000 * counts[t] + 20 * m)) for t, w in weights.items())
            if score > 0:
                scores.append((-score, doc is not None, doc or 0, doc))
        out += [(item, rank, best[3], -best[0]) for rank, best in enumerate(sorted(scores)[:k], 1)]
    return sorted(out, key=str)


def ranked(spark, docs, items, k=50):
    docs = spark.createDataFrame([(*row, "x") for row in docs], "doc_id long, text string, terms string")
    items = spark.createDataFrame([(*row, 1) for row in items], "item_id long, text string, query int")
    return sorted(map(tuple, max_sketch.rank_documents(docs, items, k).collect()), key=str)


def test_ranking_equals_scoring_every_document(spark):
    docs = [(k, " ".join(f"w{(k * j) % 37}" for j in range(1, 2 + k % 29))) for k in range(600)]
    docs += [(5, "W1 w2-w3"), (None, "w1 w2"), (None, "w1 w2"), (601, None), (602, ""), (603, " .,;"),
             (604, "Één w1\x00W2 ÉÉN"), (605, "w1 " * 40_000)]
    items = [(1, "w1 w2 w3 W1"), (2, None), (3, ""), (4, "één"), (4, "w36 w7"), (None, "w9"), (6, "nowhere")]
    assert ranked(spark, docs, items, 7) == ranked_plainly(docs, items, 7)


@pytest.mark.parametrize("docs, items", [([], [(1, "a")]), ([(1, "a")], []), ([(1, None)], [(1, "a")])])
def test_ranking_of_nothing(spark, docs, items):
    assert ranked(spark, docs, items) == []


def test_queries_in_several_passes(spark, monkeypatch):
    docs = [(k, f"a{k % 7} b{k % 5} c{k % 3}") for k in range(100)]
    items = [(k, f"a{k} b{k} c{k}") for k in range(9)]
    monkeypatch.setattr(max_sketch, "PASS_TERMS", 7)
    assert ranked(spark, docs, items, 4) == ranked_plainly(docs, items, 4)


def test_ranked_benchmark_items(spark):
    root = data_root("odd")
    docs, items = (read_table(spark, root, name, [key, "text"]).collect()
                   for name, key in (("documents", "doc_id"), ("benchmark", "item_id")))
    assert sorted(map(tuple, queries.ranked_documents(spark, root).collect()), key=str) == \
        ranked_plainly(docs, items, 50)


def tree_plainly(rows):
    """(id, leaf, part root, root, proof, new root) of rows of id, part, leaf and changed."""
    def levels(nodes):
        out = [nodes]
        while len(out[-1]) > 1:
            out.append([sha256("".join(out[-1][k:k + 8])) for k in range(0, len(out[-1]), 8)])
        return out

    parts = {}
    for row in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[2], r[3] or "")):
        parts.setdefault(row[1], []).append(row)
    names = sorted(parts, key=lambda p: (p is not None, (p or "").encode()))
    trees = {name: levels([row[2] for row in parts[name]]) for name in names}
    top, out = levels([trees[name][-1][0] for name in names]), []
    for place, name in enumerate(names):
        for k, (key, _, leaf, changed) in enumerate(parts[name]):
            node, seen = changed or leaf, ""
            for tree, at in ((trees[name], k), (top, place)):
                for level in tree[:-1]:
                    first = at - at % 8
                    left, right = "".join(level[first:at]), "".join(level[at + 1:first + 8])
                    seen, node, at = seen + left + right, sha256(left + node + right), at // 8
            out.append((key, leaf, trees[name][-1][0], top[-1][0], sha256(seen), node))
    return sorted(out, key=str)


def hashed(spark, rows):
    rows = spark.createDataFrame([(*row, 0) for row in rows],
                                 "id long, part string, leaf string, changed string, pos int")
    return sorted([(r["id"], r["leaf"], r["part_root"], r["root"], r["proof"], r["new_root"])
                   for r in merkle.hash_rows(rows).collect()], key=str)


@pytest.mark.parametrize("count", [0, 1, 2, 8, 9, 65])
def test_small_trees(spark, count):
    rows = [(k, "p", sha256(str(k)), sha256(f"new {k}") if k % 2 else None) for k in range(count)]
    assert hashed(spark, rows) == tree_plainly(rows)


def test_tree_of_many_parts_and_blocks(spark):
    rows = [(k, "large" if k % 2 else f"part {k % 4999}", sha256(str(k)), sha256(f"new {k}") if k % 3 else None)
            for k in range(20_000)]
    rows += [(None, None, sha256("a"), None), (None, None, sha256("a"), None), (7, "large", sha256("b"), None)]
    assert hashed(spark, rows) == tree_plainly(rows)


def test_version_copies_only_the_ancestors(spark):
    rows = [(k, "p", sha256(str(k)), sha256("new") if k == 70 else None) for k in range(100)]
    frame = spark.createDataFrame(rows, "id long, part string, leaf string, changed string")
    found = {r["id"]: r for r in merkle.hash_rows(frame).collect()}
    assert len(found[70]["copied"]) == 3 and found[70]["new_root"] != found[70]["root"]
    assert all(r["new_root"] == r["root"] for k, r in found.items() if k != 70)


def test_manifest_of_documents(spark):
    root = data_root("odd")

    def leaf(row, text):
        values = (row["doc_id"], row["source"], row["lang"], row["n_chars"], text)
        return sha256("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))

    rows = [(r["doc_id"], r["lang"], leaf(r, r["text"]), leaf(r, r["text"] and r["text"].translate(LOWER))
             if r["changes"] else None)
            for r in read_table(spark, root, "documents").withColumn(
                "changes", F.crc32(F.col("doc_id").cast("string")) % 3 == 0).collect()]
    found = queries.verified_manifest(spark, root).collect()
    assert sorted([tuple(r)[:6] for r in found], key=str) == tree_plainly(rows)
    assert all(r["verified"] == (r["folded_root"] == r["root"]) for r in found)


VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
TEXTS = [None, "", "a", "  ", "\n\n a", "a" * 39, "haha" * 60, "x" * 2000, "it's we'll 'thing don't", "日本語のテキスト",
         "é  ü\x00\x1f", "<|endoftext|>", "  lead trail  \t\n ", "🙂🙂 mixed123 4567", "a\r\nb　c\x85d", "a"]


def library_encoding():
    import tiktoken

    return tiktoken.Encoding("own", pat_str=byte_bpe.PATTERN, mergeable_ranks=byte_bpe.read_ranks(VOCABULARY),
                             special_tokens={})


@pytest.mark.parametrize("remembered, sample", [(byte_bpe.REMEMBERED_WORDS, 0.05), (3, 0.0), (3, 1.0)])
def test_ids_equal_the_library_and_decode_to_the_text(spark, monkeypatch, remembered, sample):
    monkeypatch.setattr(byte_bpe, "REMEMBERED_WORDS", remembered)
    monkeypatch.setattr(byte_bpe, "SAMPLE_SHARE", sample)
    docs = spark.createDataFrame([(k, text, "x") for k, text in enumerate(TEXTS)],
                                 "doc_id long, text string, word string")
    found = byte_bpe.encode_documents(docs, VOCABULARY).withColumn("back", byte_bpe.decode_ids("ids", VOCABULARY))
    encoding = library_encoding()
    assert sorted((r["doc_id"], r["ids"], bytes(r["back"])) for r in found.collect()) == \
        [(k, encoding.encode_ordinary(text or ""), (text or "").encode()) for k, text in enumerate(TEXTS)]


def test_encoded_documents(spark):
    root, encoding = data_root("odd"), library_encoding()
    want = []
    for key, text in read_table(spark, root, "documents", ["doc_id", "text"]).collect():
        ids = encoding.encode_ordinary(text or "")
        want.append((key, len(ids), sha256(",".join(map(str, ids))), sha256(text or "")))
    assert sorted(map(tuple, queries.byte_tokens(spark, root).collect()), key=str) == sorted(want, key=str)
