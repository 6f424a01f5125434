"""Reading order of threads against a plain walk; the small comments are made up."""

import os

import pandas as pd
import pytest

from tests.conftest import data_root
from threadlake.operators.transcripts import thread_transcripts
from threadlake.plans import graphs

SCHEMA = "seq long, id string, parent_id string, author string, created_utc long, body string"


def walked(rows):
    first = {}
    for row in sorted(rows):
        if row[1] is not None:
            first.setdefault(row[1], row)
    below = {}
    for row in first.values():
        below.setdefault(row[2], []).append(row)
    out = []
    for root in (p for p in below if p and p.startswith("t3_")):
        position, stack, places = 0, [(root, None, -1)], {}
        while stack:
            parent, row, depth = stack.pop()
            if row is not None:
                if parent is None:  # everything below the comment is done
                    places[row[1]][4] = position - places[row[1]][1]
                    continue
                position += 1
                places[row[1]] = [root, position, row[1], depth, 0, *row[3:]]
                stack.append((None, row, depth))
            replies = sorted(below.get(parent, []), key=lambda r: (r[4] is None, r[4] or 0, r[1]))
            stack += [(f"t1_{r[1]}", r, depth + 1) for r in reversed(replies)]
        out += map(tuple, places.values())
    return sorted(out, key=lambda r: (r[0], r[1]))


def found(frame):
    return sorted(map(tuple, frame.collect()), key=lambda r: (r[0], r[1]))


def test_reading_order_of_odd_comments(spark):
    rows = [(0, "a", "t3_p", "x", 5, "1"), (1, "b", "t3_p", "x", None, "4"), (2, "c", "t1_a", None, 9, "3"),
            (3, "d", "t1_a", "x", 7, "2"), (4, "a", "t3_q", "x", 0, "repeated"), (5, None, "t3_p", "x", 0, ""),
            (6, "e", "t1_missing", "x", 0, ""), (7, "f", "t1_g", "x", 0, ""), (8, "g", "t1_f", "x", 0, ""),
            (9, "h", None, "x", 0, ""), (10, "B", "t3_p", "x", None, None), (11, "i", "t3_q", "x", 1, "")]
    got = found(thread_transcripts(spark.createDataFrame(rows, SCHEMA)))
    assert got == walked(rows) and [r[2] for r in got] == ["a", "d", "c", "B", "b", "i"]
    assert found(thread_transcripts(spark.createDataFrame([], SCHEMA))) == []


def test_chain_of_replies(spark):
    length = 100_000
    chain = pd.DataFrame({"seq": range(length), "id": [f"c{k}" for k in range(length)],
                          "parent_id": ["t3_p", *(f"t1_c{k}" for k in range(length - 1))],
                          "author": "a", "created_utc": 0, "body": ""})
    got = thread_transcripts(spark.createDataFrame(chain, SCHEMA))
    right = "id = concat('c', position - 1) AND depth = position - 1 AND replies_below = 100000 - position"
    assert got.where(right).count() == got.count() == length


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
def test_reading_order_of_an_archive(spark, scale):
    root = data_root(scale)
    table = spark.read.parquet(os.path.join(root, "comment_rows.parquet")).select(
        "seq", "id", "parent_id", "author", "created_utc", "body")
    assert found(graphs.thread_transcripts(spark, root)) == walked(list(map(tuple, table.collect())))
