import os
from collections import defaultdict, deque

import duckdb
import numpy as np
import pytest

from linkstats.plans import graph_jobs as J
from tests.compare import assert_same, duck
from tests.conftest import data_root

SQL_JOBS = [
    (J.edge_list, J.EDGE_LIST_SQL),
    (J.distinct_neighbor_degree, J.DISTINCT_NEIGHBOR_DEGREE_SQL),
    (J.undirected_degree, J.UNDIRECTED_DEGREE_SQL),
    (J.top_pairs, J.TOP_PAIRS_SQL),
    (J.triangle_counts, J.TRIANGLE_COUNTS_SQL),
    (J.clustering_coefficient, J.CLUSTERING_COEFFICIENT_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", SQL_JOBS, ids=[j.__name__ for j, _ in SQL_JOBS])
def test_job_matches_expected_sql(spark, folder, job, sql):
    tables = os.path.join(data_root(), folder)
    assert_same(job(spark, tables), duck(tables), sql)


def _graph(tables):
    """Brute-force adjacency sets and node set from the usable lines."""
    adj, nodes = defaultdict(set), set()
    for (value,) in duckdb.sql(f"SELECT value FROM '{tables}/graph_lines.parquet'").fetchall():
        t = value.strip(" ")
        if not t or any(c not in "0123456789 " for c in t):
            continue
        nums = [int(x) for x in t.split()]
        nodes.update(nums)
        for d in nums[1:]:
            if d != nums[0]:
                adj[nums[0]].add(d)
                adj[d].add(nums[0])
    return adj, nodes


def _bfs(adj, start):
    dist = {start: 0}
    q = deque([start])
    while q:
        u = q.popleft()
        for v in adj[u]:
            if v not in dist:
                dist[v] = dist[u] + 1
                q.append(v)
    return dist


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def graph_case(request):
    tables = os.path.join(data_root(), request.param)
    return tables, _graph(tables)


def test_bfs_matches_brute_force(spark, graph_case):
    tables, (adj, nodes) = graph_case
    got = {r.id: r.hops for r in J.degrees_of_separation(spark, tables).collect()}
    assert got == _bfs(adj, J.START_HERO)
    sizes = {r.hops: r.heroes for r in J.separation_frontier_sizes(spark, tables).collect()}
    want = defaultdict(int)
    for h in got.values():
        want[h] += 1
    assert sizes == dict(want)


def test_shortest_hops(spark, graph_case):
    tables, (adj, nodes) = graph_case
    row = J.shortest_hops_between(spark, tables).collect()[0]
    assert row.hops == _bfs(adj, J.START_HERO).get(J.TARGET_HERO)
    back = J.shortest_hops_between(spark, tables, J.TARGET_HERO, J.START_HERO).collect()[0]
    assert back.hops == row.hops
    missing = J.shortest_hops_between(spark, tables, J.START_HERO, 1).collect()[0]
    assert missing.hops is None


def test_components_match_brute_force(spark, graph_case):
    tables, (adj, nodes) = graph_case
    want = {}
    for n in sorted(nodes):
        if n in want:
            continue
        comp = _bfs(adj, n)
        low = min(comp)
        for m in comp:
            want[m] = low
    got = {r.id: r.component for r in J.connected_components(spark, tables).collect()}
    assert got == want


def test_core_numbers_match_brute_force(spark, graph_case):
    tables, (adj, nodes) = graph_case
    deg = {n: len(adj[n]) for n in nodes}
    core, removed, k = {}, set(), 0
    remaining = set(nodes)
    while remaining:
        k = max(k, min(deg[n] for n in remaining))
        peel = [n for n in remaining if deg[n] <= k]
        while peel:
            n = peel.pop()
            if n in removed:
                continue
            removed.add(n)
            remaining.discard(n)
            core[n] = k
            for m in adj[n]:
                if m not in removed:
                    deg[m] -= 1
                    if deg[m] <= k:
                        peel.append(m)
    got = {r.id: r.core for r in J.k_core_numbers(spark, tables).collect()}
    assert got == core


def test_pagerank_matches_power_iteration(spark, graph_case):
    tables, _ = graph_case
    edges = set()
    nodes = set()
    for (value,) in duckdb.sql(f"SELECT value FROM '{tables}/graph_lines.parquet'").fetchall():
        t = value.strip(" ")
        if not t or any(c not in "0123456789 " for c in t):
            continue
        nums = [int(x) for x in t.split()]
        nodes.update(nums)
        edges.update((nums[0], d) for d in nums[1:] if d != nums[0])
    idx = {n: i for i, n in enumerate(sorted(nodes))}
    n = len(idx)
    out = np.zeros(n)
    for s, _ in edges:
        out[idx[s]] += 1
    r = np.full(n, 1.0 / n)
    src = np.array([idx[s] for s, _ in edges])
    dst = np.array([idx[d] for _, d in edges])
    for _ in range(1000):
        c = np.zeros(n)
        np.add.at(c, dst, r[src] / out[src])
        nr = 0.15 / n + 0.85 * (c + r[out == 0].sum() / n)
        if np.abs(nr - r).max() < 1e-15:
            r = nr
            break
        r = nr
    got = {row.id: row.rank for row in J.hero_pagerank(spark, tables).collect()}
    assert set(got) == set(idx)
    for node, i in idx.items():
        assert abs(got[node] - r[i]) <= 1e-4 * r[i]
    assert abs(sum(got.values()) - 1.0) < 1e-6


def test_communities_cover_every_node(spark, graph_case):
    tables, (adj, nodes) = graph_case
    rows = J.hero_communities(spark, tables).collect()
    assert {r.id for r in rows} == nodes
    comps = {}
    for n in sorted(nodes):
        if n not in comps:
            reach = _bfs(adj, n)
            for m in reach:
                comps[m] = n
    for r in rows:
        assert comps[r.community] == comps[r.id]


def test_approx_two_hop_reach(spark, graph_case):
    tables, (adj, nodes) = graph_case
    got = {r.id: (r.reach1, r.reach2) for r in J.approx_two_hop_reach(spark, tables).collect()}
    assert set(got) == nodes
    errors = []
    for n in nodes:
        two = set(adj[n])
        for m in adj[n]:
            two |= adj[m]
        two.discard(n)
        assert got[n][0] == len(adj[n])
        errors.append(abs(got[n][1] - len(two)) / max(1, len(two)))
    assert max(errors) <= 0.08
    assert sum(errors) / len(errors) <= 0.02


def test_hero_profile_agrees_with_its_parts(spark, small_dir):
    from linkstats.plans import connection_jobs

    rows = {r.id: r for r in J.hero_profile(spark, small_dir).collect()}
    _, nodes = _graph(small_dir)
    assert set(rows) == nodes
    comps = {r.id: r.component for r in J.connected_components(spark, small_dir).collect()}
    cores = {r.id: r.core for r in J.k_core_numbers(spark, small_dir).collect()}
    degs = {r.id: r.degree for r in J.undirected_degree(spark, small_dir).collect()}
    totals = {}
    for r in connection_jobs.node_connection_totals(spark, small_dir).collect():
        t = r.id
        body = t[1:] if t[:1] in "+-" else t
        if body.isdigit() and body.isascii():
            totals[int(t)] = totals.get(int(t), 0) + r.connections
    names = {}
    for r in connection_jobs.hero_name_parse(spark, small_dir).collect():
        if r.id is not None and r.name is not None:
            names[r.id] = min(names.get(r.id, r.name), r.name)
    for n, r in rows.items():
        assert (r.component, r.core, r.degree) == (comps[n], cores[n], degs.get(n, 0))
        assert r.connections == totals.get(n, 0)
        assert r.name == names.get(n)
