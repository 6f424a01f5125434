"""Theme folders with made-up forum records, against a plain version."""

import glob
import json
import os

import pytest
import zstandard

from tests import reference_python as ref
from threadlake.plans.themes import theme_summaries

THEMES = {
    "cats": ([json.dumps({"id": f"c{k}", "author": [None, "", "[deleted]", "ann", "bob"][k % 5],
                          "link_id": [None, "", "t3_1", "t3_2"][k % 4], "body": "é\tx"}) for k in range(57)]
             + ["", "{broken", '{"id":"c1"} {"id":"c2"}'],
             [json.dumps({"id": f"p{k % 9}", "author": ["ann", "cleo", None][k % 3], "media": {"b": [k], "a": None}})
              for k in range(20)]),
    "dogs+ö 1": ([json.dumps({"id": "x", "author": "ann", "link_id": "t3_1"})] * 3, []),
    "birds": ([], [json.dumps({"id": "p1", "author": "NA"}), json.dumps({"author": "NA"}), "[1]"]),
}


def write_theme(root, theme, compress=False):
    folder = os.path.join(root, theme)
    os.makedirs(folder)
    for suffix, lines in zip(("comments", "submissions"), THEMES[theme]):
        data = "".join(line + "\n" for line in lines).encode()
        name = os.path.join(folder, f"{theme}_{suffix}")
        if compress:
            name, data = name + ".zst", zstandard.compress(data)
        with open(name, "wb") as out:
            out.write(data)
    for other in (f"{theme}_comments.jsonl", f"{theme}_comments.10000.jsonl", "other_comments", f"{theme}.db"):
        with open(os.path.join(folder, other), "w") as out:
            out.write('{"id":"not raw","author":"nobody"}\n')


def plainly(theme):
    parsed = [[obj for status, obj in map(ref.parse, lines) if status == "good"] for lines in THEMES[theme]]
    comments, posts = parsed
    users = {r.get("author") for r in comments + posts} - {None}
    out = []
    for user in users:
        mine, wrote = ([r for r in rows if r.get("author") == user] for rows in parsed)
        out.append((theme, user, len(mine), len({r.get("link_id") for r in mine} - {None}), len(wrote),
                    len({r.get("id") for r in wrote} - {None})))
    return sorted(out), f"user_summary_{len(comments)}comments_{len(posts)}posts_{len(users)}users.tsv"


def lines_of(path):
    return [line for part in sorted(glob.glob(f"{glob.escape(path)}/part-*")) for line in open(part, encoding="utf-8")]


def test_every_theme_is_summarised_on_its_own(spark, scratch):
    root, out = f"{scratch}/themes", f"{scratch}/out"
    for theme in THEMES:
        write_theme(root, theme, compress=theme == "birds")
    got = sorted(map(tuple, theme_summaries(spark, root, out).collect()))
    assert got == sorted(row for theme in THEMES for row in plainly(theme)[0])
    for theme in THEMES:
        names = os.listdir(f"{out}/{theme}")
        assert plainly(theme)[1] in names and f"{theme}_user_summary.tsv" in names
    alone = f"{scratch}/alone"
    write_theme(alone, "cats")
    assert sorted(map(tuple, theme_summaries(spark, alone).collect())) == plainly("cats")[0]


def test_files_of_a_theme(spark, scratch):
    root, out = f"{scratch}/themes", f"{scratch}/out"
    write_theme(root, "cats")
    theme_summaries(spark, root, out)
    comments = [json.loads(line) for line in lines_of(f"{out}/cats/cats_comments.jsonl")]
    assert [c["id"] for c in comments] == [f"c{k}" for k in range(57)]
    assert len(comments[0]) == 15 and comments[0]["author"] is None and comments[0]["body"] == "é\tx"
    posts = [json.loads(line) for line in lines_of(f"{out}/cats/cats_submissions.jsonl")]
    assert posts[3]["media"] == {"a": None, "b": [3]} and len(posts) == 20
    assert [line.strip() for line in lines_of(f"{out}/cats/cats_bad_comments")] == THEMES["cats"][0][-2:]
    ranked = lines_of(f"{out}/cats/cats_user_summary.tsv")
    assert ranked[0].rstrip("\n").split("\t") == ["Author", "#comments", "#comments_on_unique_posts", "#posts"]
    assert [line.split("\t")[0] for line in ranked[1:] if not line.startswith("Author")] == ["ann", "bob", "cleo"]


def test_two_forms_of_one_dump_are_refused(spark, scratch):
    write_theme(scratch, "cats")
    with open(f"{scratch}/cats/cats_comments.zst", "wb") as out:
        out.write(zstandard.compress(b"{}\n"))
    with pytest.raises(ValueError, match="both"):
        theme_summaries(spark, scratch)
