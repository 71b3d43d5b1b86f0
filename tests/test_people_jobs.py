import os

import pytest

from linkstats.operators.pairs import left_pairs, project_pairs


def test_unmatched_pair_has_null_record(spark):
    # Made-up persons in cities 0, 1, 2, 0 with only city 0 known.
    persons = spark.createDataFrame([(0, "a", 0), (1, "b", 1), (2, "c", 2), (3, "d", 0)], "id bigint, name string, cityId bigint")
    cities = spark.createDataFrame([(0, "Warsaw")], "id bigint, name string")
    pairs = left_pairs(persons, cities, "cityId", "id")
    assert pairs.where("_2 IS NULL").count() == 2
    got = sorted(tuple(r) for r in project_pairs(pairs, "id", "name").collect())
    assert got == [(0, "Warsaw"), (1, None), (2, None), (3, "Warsaw")]
