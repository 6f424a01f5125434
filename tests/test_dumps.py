import math
import os

import pytest

from tests import reference_python as ref
from tests.conftest import data_root
from threadlake.plans import clean, load
from threadlake.schemas import COMMENT_FIELDS, POST_FIELDS


def _norm(rows):
    def fix(v):
        if isinstance(v, float):
            return "nan" if math.isnan(v) else round(v, 6)
        return v
    return sorted((tuple(fix(v) for v in r) for r in rows), key=lambda r: r[0])


def _diff(got, exp):
    assert len(got) == len(exp), (len(got), len(exp))
    bad = [(g, e) for g, e in zip(got, exp) if g != e]
    assert not bad, bad[:3]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("dump,fields,job", [
    ("comment_dump", COMMENT_FIELDS, clean.clean_comments),
    ("post_dump", POST_FIELDS, clean.clean_posts),
])
def test_clean_matches_python(spark, scratch, scale, dump, fields, job):
    root = data_root(scale)
    got = _norm(job(spark, root, out=f"{scratch}/out").collect())
    exp = _norm(ref.clean_rows(os.path.join(root, f"{dump}.parquet"), fields))
    _diff(got, exp)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("dump,kind,job", [
    ("comment_dump", "comments", load.load_comments),
    ("post_dump", "posts", load.load_posts),
])
def test_load_matches_python(spark, scratch, scale, dump, kind, job):
    root = data_root(scale)
    got = _norm(job(spark, root, out=f"{scratch}/out").collect())
    exp = _norm(ref.load_rows(os.path.join(root, f"{dump}.parquet"), kind))
    _diff(got, exp)
