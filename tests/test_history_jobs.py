import os
from itertools import combinations

import pytest

from linkstats.operators.graph import distance_distribution


def test_distances_on_a_path_and_a_triangle(spark):
    path = [(i, i + 1) for i in range(1, 7)]
    edges = spark.createDataFrame([*path, *combinations((11, 12, 13), 2)], "a bigint, b bigint")
    got = [tuple(r) for r in distance_distribution(edges).orderBy("hops").collect()]
    assert got == [(1, 9), (2, 14), (3, 18), (4, 21), (5, 23), (6, 24)]


def test_no_edges_give_no_distances(spark):
    assert distance_distribution(spark.createDataFrame([], "a bigint, b bigint")).isEmpty()
