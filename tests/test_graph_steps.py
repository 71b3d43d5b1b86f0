"""How the steps of the graph jobs move their rows."""

import numpy as np
import pytest

from linkstats.operators import graph as G


def ran(df):
    """The plan that ran, operator by operator."""
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[0].splitlines()


def dealt_whole(plan):
    """Whether the pairs are dealt to tasks before any are gathered."""
    dealt = [i for i, step in enumerate(plan) if "REPARTITION_BY_COL" in step]
    return bool(dealt) and not any("HashAggregate" in plan[i + 1] for i in dealt)


@pytest.fixture
def lines(spark):
    return spark.createDataFrame([("1 2 3 4",), ("2 1 3",), ("2 1 3",), ("7",), ("5 6 5",)], "value string")


def test_neighbours_are_dealt_by_pair(lines):
    degree = G.distinct_neighbor_degree(lines)
    assert dealt_whole(ran(degree))
    assert {tuple(r) for r in degree.collect()} == {(1, 3, 1), (2, 2, 2), (7, 0, 1), (5, 1, 1)}


def test_undirected_pairs_are_dealt_by_pair(lines):
    pairs = G.undirected_edges(lines)
    assert dealt_whole(ran(pairs))
    assert sorted(map(tuple, pairs.collect())) == [(1, 2), (1, 3), (1, 4), (2, 3), (5, 6)]


def test_hops_to_one_node_from_pairs_dealt_whole(lines):
    adjacency = G.both_directions(G.undirected_edges(lines))
    assert dealt_whole(ran(adjacency))
    assert {r.id: r.hops for r in G.bfs_hops(adjacency, 4, stop_at=3).collect()} == {4: 0, 1: 1, 2: 2, 3: 2}


def test_node_tables_of_triangles_are_not_broadcast(lines):
    found = G.clustering_coefficient(G.undirected_edges(lines), G.graph_nodes(lines))
    assert not [step for step in ran(found) if "Broadcast" in step]
    assert {r.id: r.triangles for r in found.collect()} == {1: 1, 2: 1, 3: 1, 4: 0, 5: 0, 6: 0, 7: 0}


@pytest.mark.parametrize("at_once", [3, 1000])
def test_contracted_links_join_the_same_nodes(spark, at_once):
    ring = [(i, (i + 1) % 50) for i in range(50)] * 4 + [(60, 61), (61, 61), (70, 70)]
    links = G.contracted(spark.createDataFrame(ring, "src long, dst long").coalesce(1), at_once)
    rows = [tuple(r) for r in links.collect()]
    assert {a for a, _ in rows} == {*range(50), 60, 61, 70}
    ids, least = G._joined(*map(np.array, zip(*rows, strict=True)))
    assert dict(zip(ids.tolist(), least.tolist(), strict=True)) == {**dict.fromkeys(range(50), 0), 60: 60, 61: 60, 70: 70}
    assert at_once == 3 or len(rows) == 53


def test_components_of_lines(spark, lines):
    assert {tuple(r) for r in G.components_of_lines(lines).collect()} == {(1, 1), (2, 1), (3, 1), (4, 1), (5, 5), (6, 5), (7, 7)}
