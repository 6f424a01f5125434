"""Audiences, alike names and topics against exact versions; small rows are made up."""

import os
import random
from collections import defaultdict

import pandas as pd
import pytest

from tests.conftest import data_root
from threadlake.operators import lookalikes
from threadlake.operators.lookalikes import lookalike_authors


def activity(scale):
    columns = ["author", "subreddit", "created_utc"]
    tables = [pd.read_parquet(os.path.join(data_root(scale), f"{t}.parquet"), columns=columns)
              for t in ("comment_rows", "post_rows")]
    rows = pd.concat(tables)
    return rows[rows["author"].notna() & ~rows["author"].isin(["", "[deleted]"])]


def alike(a, b):
    """Edits between two names, if fewer than two."""
    a, b = sorted((a.lower(), b.lower()), key=len)
    if a == b:
        return 0
    if len(a) == len(b):
        return 1 if sum(x != y for x, y in zip(a, b)) == 1 else None
    return 1 if any(b[:k] + b[k + 1:] == a for k in range(len(b))) and len(b) == len(a) + 1 else None


def pairs_plainly(seen):
    names = sorted(seen, key=lambda n: (seen[n] is None, seen[n] or 0, n))
    return sorted((a, b, alike(a, b), seen[a], seen[b]) for k, a in enumerate(names) for b in names[k + 1:]
                  if alike(a, b) is not None)


def test_alike_names(spark):
    rng = random.Random(4)
    names = {"".join(rng.choices("abAB1_", k=rng.randint(1, 5))) for _ in range(400)} | {"a", "İx", "i̇x", "ÉÉ", "éé", "🙂b", "b"}
    seen = {name: rng.choice([None, 1, 2, 3]) for name in names}
    got = lookalike_authors(spark.createDataFrame(list(seen.items()), "author string, first_seen long"))
    assert sorted(map(tuple, got.collect()), key=str) == sorted(pairs_plainly(seen), key=str)


def test_many_names_are_spread_over_more_tasks(spark, monkeypatch):
    names = [f"name{k}" for k in range(100)]
    authors = spark.createDataFrame([(name, 1) for name in names], "author string, first_seen long")
    monkeypatch.setattr(lookalikes, "TASK_LETTERS", 30)
    got = lookalikes.lookalike_authors(authors)
    assert got.rdd.getNumPartitions() > 2 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    assert sorted(map(tuple, got.collect())) == sorted(pairs_plainly(dict.fromkeys(names, 1)))
