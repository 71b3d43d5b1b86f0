import math
import os
import random
from collections import Counter

import pytest

from linkstats.operators.sketches import heavy_hitters
from linkstats.plans import approx_jobs as J
from linkstats.plans import connection_jobs, graph_jobs
from tests.compare import duck
from tests.conftest import data_root
from linkstats.plans.sql_common import EDGES, with_ctes

FOLDERS = ["sf0.001", "odd", "sf0.01"]


@pytest.mark.parametrize("folder", FOLDERS)
def test_distinct_neighbors_within_bounds(spark, folder):
    tables = os.path.join(data_root(), folder)
    exact = {r.id: r.degree for r in graph_jobs.distinct_neighbor_degree(spark, tables).collect()}
    est = {r.id: r.estimate for r in J.approx_distinct_neighbors(spark, tables).collect()}
    assert set(est) == set(exact)
    close = sum(abs(est[k] - exact[k]) <= max(1, 0.05 * exact[k]) for k in exact)
    assert close >= 0.99 * len(exact)
    assert all(abs(est[k] - exact[k]) <= 0.15 * exact[k] + 1 for k in exact)


@pytest.mark.parametrize("folder", FOLDERS)
def test_percentiles_within_rank_error(spark, folder):
    tables = os.path.join(data_root(), folder)
    totals = sorted(r.connections for r in connection_jobs.node_connection_totals(spark, tables).collect())
    n = len(totals)
    for r in J.approx_connection_percentiles(spark, tables).collect():
        exact_rank = math.ceil(r.p * n / 100)
        lo = sum(t < r.value for t in totals) + 1
        hi = sum(t <= r.value for t in totals)
        assert lo - 0.01 * n <= exact_rank <= hi + 0.01 * n


@pytest.mark.parametrize("folder", FOLDERS)
def test_heavy_neighbors_bounds(spark, folder):
    tables = os.path.join(data_root(), folder)
    con = duck(tables)
    f = dict(con.execute(with_ctes(EDGES) + " SELECT dst, count(*) FROM dir_edges GROUP BY 1").fetchall())
    total = sum(f.values())
    got = {r.id: r.estimate for r in J.approx_heavy_neighbors(spark, tables).collect()}
    for k, v in f.items():
        if v >= 0.001 * total:
            assert k in got
        if v < 0.0005 * total:
            assert k not in got
    for k, est in got.items():
        assert f[k] <= est <= f[k] + 0.0001 * total


@pytest.mark.parametrize("folder", FOLDERS)
def test_distinct_heroes_within_two_percent(spark, folder):
    tables = os.path.join(data_root(), folder)
    exact = duck(tables).execute(with_ctes(EDGES) + " SELECT count(*) FROM nodes").fetchone()[0]
    est = J.approx_distinct_heroes(spark, tables).first().estimate
    assert abs(est - exact) <= 0.02 * exact


def test_heavy_items_among_many(spark):
    """Far more distinct items than the sketch has room for."""
    draw = random.Random(4)
    items = [draw.randrange(8) if draw.random() < 0.4 else draw.randrange(100, 40000) for _ in range(60000)]
    counts, error = Counter(items), 0.01
    df = spark.createDataFrame([(i,) for i in items], "id long").repartition(6)
    found = {r.id: r.estimate for r in heavy_hitters(df, "id", 0.03, error).collect()}
    assert set(found) == set(range(8))
    assert all(counts[i] <= n <= counts[i] + error * len(items) for i, n in found.items())
    assert heavy_hitters(df.limit(0), "id", 0.03).count() == 0
