import json
import os
import random

import pandas as pd

from tests import reference_python as ref
from tests.test_dumps import _norm
from threadlake.plans import clean, load
from threadlake.schemas import COMMENT_FIELDS

# Values a scraped field can hold.  All records are made up for the test.
SCALARS = [0, 1, -1, 7, 1400000000, 2**62, -2**62, 5.0, 5.7, -3.9, 1e5, 1.5e-3, 1655475947.0,
           "5", "5.0", "-3.9", " 12 ", "1e3", "abc", "", "true", "NA", "None", True, False,
           None, {"a": 1}, [1, 2], "é 森林", "tab\there", 'quote"d', "back\\slash"]


def _record(rng):
    obj = {}
    for f in COMMENT_FIELDS:
        roll = rng.random()
        if roll < 0.2:
            continue
        obj[f.name] = rng.choice(SCALARS)
    text = json.dumps(obj, ensure_ascii=rng.random() < 0.5)
    if rng.random() < 0.1 and obj:
        key = rng.choice(list(obj))
        text = text[:-1] + f', "{key}": {json.dumps(rng.choice(SCALARS))}}}'
    if rng.random() < 0.1:
        text = "  " + text + "\r"
    return text


def _dump(folder, n=400, seed=11):
    rng = random.Random(seed)
    lines = [_record(rng) for _ in range(n)] + ["", "   ", "{bad", "[1,2]", "null", '"x"']
    rng.shuffle(lines)
    os.makedirs(folder)
    df = pd.DataFrame({"line_no": range(len(lines)), "dump_file": "gen_comments", "line": lines})
    df.to_parquet(os.path.join(folder, "comment_dump.parquet"), index=False)
    return os.path.join(folder, "comment_dump.parquet")


def test_generated_records_clean_like_python(spark, scratch):
    root = os.path.join(scratch, "root")
    path = _dump(root)
    got = _norm(clean.clean_comments(spark, root, out=os.path.join(scratch, "out")).collect())
    exp = _norm(ref.clean_rows(path, COMMENT_FIELDS))
    assert len(got) == len(exp)
    assert [g for g, e in zip(got, exp) if g != e] == []


def test_generated_records_load_like_python(spark, scratch):
    root = os.path.join(scratch, "root")
    path = _dump(root, seed=12)
    got = _norm(load.load_comments(spark, root, out=os.path.join(scratch, "out")).collect())
    exp = _norm(ref.load_rows(path, "comments"))
    assert len(got) == len(exp)
    assert [g for g, e in zip(got, exp) if g != e] == []
