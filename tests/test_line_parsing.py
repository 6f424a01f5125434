"""Odd lines, numbers and words, made up for the tests."""

import json

from threadlake.functions import json_values as J
from threadlake.operators.activity import keyword_mentions
from threadlake.sources.dumps import classify_lines
from tests import reference_python as ref


def classified(spark, lines):
    rows = spark.createDataFrame(list(enumerate(lines)), "line_no long, line string")
    return classify_lines(rows)


def test_only_a_line_with_exactly_one_object_is_good(spark):
    lines = ['{"id":"a"}', ' {"id":"a"}\r', '{"id":"b"} {"id":"c"}', '{"id":"b"}}', '{"id":"b"},{"id":"c"}',
             '{"id":"b"}],[{"id":"c"}', '{"id":"b"},7],[{"id":"c"}', '{"id":"b"}]', '[{"id":"b"}]', '{"id":"b"', "", "  ",
             "null", "7", '"{}"', "{}", '{"id":"x","id":"y"}', '{"id":"b"} x', '{"a":{"b":[1,{"c":"}{"}]}}', "{'id':'b'}"]
    found = {r["line_no"]: r["status"] for r in classified(spark, lines).select("line_no", "status").collect()}
    assert [found[k] for k in range(len(lines))] == [ref.parse(line)[0] for line in lines]


def test_numbers_are_cut_not_rounded(spark):
    values = [4.99999999999, -4.99999999999, "4.999999999999999999999", "-0.5", ".5", "7.", "9223372036854775807",
              "9223372036854775807.9", "9223372036854775808", 1e3, "1.5e2", "x.5", "", True, None, 25.0]
    records = classified(spark, [json.dumps({"n": v}) for v in values])
    found = {r["line_no"]: r["n"] for r in
             records.select("line_no", J.as_long(J.field(records["record"], "n")).alias("n")).collect()}
    assert [found[k] for k in range(len(values))] == [
        4, -4, 4, 0, 0, 7, 2**63 - 1, 2**63 - 1, None, 1000, 150, None, None, None, None, 25]


def test_a_mention_is_a_whole_word_before_lower_casing(spark):
    bodies = ["ΩMEGA!", "an ωmega.", "Ωmegas", "İΩmega", "xΩmega", "Ωmega2", None, "Ωmega Ωmega"]
    rows = spark.createDataFrame([(body, 0) for body in bodies], "body string, created_utc long")
    for term in ("Ωmega", "ΩMEGA"):
        assert [tuple(r) for r in keyword_mentions(rows, term).collect()] == [("1970-01", 3)]
