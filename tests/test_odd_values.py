"""Made-up values that once broke a whole job or passed a check they should fail."""

import pytest

from linkstats.functions.json_docs import is_json_object
from linkstats.functions.lines import numeric_key
from linkstats.operators import graph as G
from linkstats.sources.text import read_lines


def column(spark, values, expression):
    return [r[0] for r in spark.createDataFrame([(v,) for v in values], "value string").select(expression).collect()]


def test_only_digits_are_a_numeric_key(spark):
    assert column(spark, ["1\r", "1\n", "007", "+5"], numeric_key("value")) == [None, None, 7, 5]


@pytest.mark.parametrize("tail", ["x", '{"id":2}', "] x", "} x", ", 1", "]", "}"])
def test_text_after_an_object_is_not_json(spark, tail):
    assert column(spark, ['{"id":1}' + tail, ' {"id":1} \n'], is_json_object("value")) == [False, True]


def test_lines_end_at_newlines_only(spark, scratch):
    with open(f"{scratch}/lines.txt", "w", newline="") as file:
        file.write("1 2\r3\n4\n")
    assert sorted(r["value"] for r in read_lines(spark, scratch).collect()) == ["1 2\r3", "4"]


def test_overlong_number_skips_its_line(spark):
    lines = spark.createDataFrame([("1 2",), ("1 " + "9" * 20,)], "value string")
    assert [tuple(r) for r in G.undirected_edges(lines).collect()] == [(1, 2)]


def test_linked_pair_shares_a_community(spark):
    edges = spark.createDataFrame([(1, 2), (2, 1), (5, 6), (6, 5), (6, 7), (7, 6), (5, 7), (7, 5)], "src long, dst long")
    nodes = spark.createDataFrame([(i,) for i in (1, 2, 5, 6, 7, 9)], "id long")
    found = {r["id"]: r["community"] for r in G.label_propagation(edges, nodes).collect()}
    assert found[1] == found[2] and found[5] == found[6] == found[7] and found[9] == 9
