import random

import pytest

from linkstats.operators.mutual_reach import mutual_groups
from linkstats.plans.graph_jobs import mutual_reach_groups


def groups_by_search(links, nodes):
    """Kosaraju's two depth-first searches."""
    after, before = {v: set() for v in nodes}, {v: set() for v in nodes}
    for a, b in links:
        after[a].add(b)
        before[b].add(a)
    seen, order = set(), []
    for start in nodes:
        stack = [(start, iter(after[start]))] if start not in seen else []
        seen.add(start)
        while stack:
            node, rest = stack[-1]
            following = next((v for v in rest if v not in seen), None)
            if following is None:
                order.append(stack.pop()[0])
            else:
                seen.add(following)
                stack.append((following, iter(after[following])))
    rows, placed = [], set()
    for start in reversed(order):
        if start in placed:
            continue
        placed.add(start)
        group, stack = [], [start]
        while stack:
            group.append(stack.pop())
            fresh = before[group[-1]] - placed
            placed |= fresh
            stack += fresh
        rows += [(v, min(group), len(group)) for v in group]
    return sorted(rows)


def test_random_links(spark):
    """Separate parts in one graph: sparse and dense random links, a ring, a chain, a lone node."""
    draw = random.Random(3)
    links = {(a, a % 20 + 1) for a in range(1, 21)} | {(i, i + 1) for i in range(100, 125)}
    for low, size, count in ((200, 40, 45), (300, 40, 60), (400, 30, 150)):
        links |= {(low + draw.randrange(size), low + draw.randrange(size)) for _ in range(count)}
    links = sorted((a, b) for a, b in links if a != b)
    nodes = sorted({v for pair in links for v in pair} | {999})
    found = mutual_groups(spark.createDataFrame(links, "src long, dst long"), spark.createDataFrame([(v,) for v in nodes], "id long"))
    assert sorted(map(tuple, found.collect())) == groups_by_search(links, nodes)


def test_given_lines(spark, odd_dir):
    links, nodes = set(), set()
    for (value,) in spark.read.parquet(f"{odd_dir}/graph_lines.parquet").select("value").collect():
        words = [w for w in (value or "").strip(" ").split(" ") if w]
        if words and all(w.isascii() and w.isdigit() and int(w) < 1 << 63 for w in words):
            first, *others = map(int, words)
            nodes |= {first, *others}
            links |= {(first, other) for other in others if other != first}
    assert sorted(map(tuple, mutual_reach_groups(spark, odd_dir).collect())) == groups_by_search(links, nodes)


@pytest.mark.parametrize("ids", [[], [(7,)]])
def test_no_links(spark, ids):
    found = mutual_groups(spark.createDataFrame([], "src long, dst long"), spark.createDataFrame(ids, "id long"))
    assert [tuple(r) for r in found.collect()] == [(v, v, 1) for (v,) in ids]
