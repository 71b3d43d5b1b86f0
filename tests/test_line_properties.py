"""Property tests: the line expressions against a plain Python statement of the rules."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from linkstats.functions.lines import edge_tokens, is_usable_edge_line, line_id, line_tokens, numeric_key
from linkstats.operators.graph import directed_edges

# Lines built from the characters that matter: digits, letters, ASCII space, tab,
# no-break space and a zero-width space.
LINE = st.text(alphabet=st.sampled_from(list("0123456789x. ") + ["\t", " ", "​"]), max_size=40)


def py_id(v):
    return v.split(" ", 1)[0]


def py_tokens(v):
    return v.strip(" ").count(" ") + 1


def py_edges(v):
    t = v.strip(" ")
    if not t or any(c not in "0123456789 " for c in t):
        return None
    return t.split() if all(int(n) < 2**63 for n in t.split()) else None


def py_key(s):
    body = s[1:] if s[:1] in "+-" else s
    if not body or not body.isascii() or not body.isdigit():
        return None
    n = int(s)
    return n if -(2**63) <= n < 2**63 else None


@settings(max_examples=5, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(LINE, min_size=50, max_size=200))
def test_line_rules(spark, lines):
    df = spark.createDataFrame([(v,) for v in lines], "value string")
    rows = df.select(
        "value", line_id("value").alias("id"), line_tokens("value").alias("tokens"),
        is_usable_edge_line("value").alias("usable"), edge_tokens("value").alias("arr"),
        numeric_key(line_id("value")).alias("key"),
    ).collect()
    for r in rows:
        assert r.id == py_id(r.value)
        assert r.tokens == py_tokens(r.value)
        assert r.usable == (py_edges(r.value) is not None)
        if r.usable:
            assert r.arr == py_edges(r.value)
        assert r.key == py_key(r.id)


def test_rules_on_fixed_edge_cases(spark):
    lines = ["1 2 3", "2 1 ", "3  1", " 4 1", "", "5", "6\t1\t2", "7 7 1 1", "07 1", "x 1", "8.5 1", "+9 1", "-0 1"]
    df = spark.createDataFrame([(v,) for v in lines], "value string")
    got = [(r.id, r.tokens, r.key) for r in df.select(
        line_id("value").alias("id"), line_tokens("value").alias("tokens"),
        numeric_key(line_id("value")).alias("key")).collect()]
    assert got == [(py_id(v), py_tokens(v), py_key(py_id(v))) for v in lines]


def test_every_number_of_64_bits_counts(spark):
    lines = ["0000000000000000005 7", "9223372036854775807 1", "1 9223372036854775808", "1234567890123456789 2 3", "1 99999999999999999999", "0" * 40 + " 1"]
    df = spark.createDataFrame([(v,) for v in lines], "value string")
    assert [r.usable for r in df.select(is_usable_edge_line("value").alias("usable")).collect()] == [True, True, False, True, False, True]
    assert [(r.src, r.dst) for r in directed_edges(df).orderBy("src", "dst").collect()] == [
        (0, 1), (5, 7), (1234567890123456789, 2), (1234567890123456789, 3), (9223372036854775807, 1)]
