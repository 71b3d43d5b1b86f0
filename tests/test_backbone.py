import os
import random

import pytest

from linkstats.operators.backbone import spanning_forest
from linkstats.operators.graph import pair_weights
from linkstats.plans.graph_jobs import strongest_backbone
from tests.conftest import data_root


def one_by_one(pairs):
    """The pairs in order, each kept unless those before it connect its ends."""
    group = {v: v for p in pairs for v in p[:2]}

    def root(v):
        while group[v] != v:
            group[v] = v = group[group[v]]
        return v

    kept = []
    for a, b, weight in sorted(pairs, key=lambda p: (-p[2], *p[:2])):
        if root(a) != root(b):
            group[root(a)] = root(b)
            kept.append((a, b, weight))
    return sorted(kept)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_given_graph(spark, folder):
    tables = os.path.join(data_root(), folder)
    pairs = [tuple(r) for r in pair_weights(spark.read.parquet(f"{tables}/graph_lines.parquet")).collect()]
    assert sorted(map(tuple, strongest_backbone(spark, tables).collect())) == one_by_one(pairs)


def test_chains_and_separate_parts(spark):
    draw = random.Random(5)
    pairs = {(i, i + 1): draw.randint(1, 3) for i in [*range(60), *range(100, 130)]}
    pairs |= {(a, b): draw.randint(1, 3) for a, b in (sorted(draw.sample(range(60), 2)) for _ in range(40))}
    rows = [(*p, w) for p, w in pairs.items()]
    kinds = "a long, b long, weight long"
    assert sorted(map(tuple, spanning_forest(spark.createDataFrame(rows, kinds)).collect())) == one_by_one(rows)
    assert spanning_forest(spark.createDataFrame([], kinds)).count() == 0
