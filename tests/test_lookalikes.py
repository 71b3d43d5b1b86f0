import os
import random
from collections import defaultdict
from itertools import combinations

from pyspark.sql import functions as F
from linkstats.plans.connection_jobs import hero_name_lookalikes, hero_name_parse
from tests.conftest import data_root


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def every_pair(carried):
    ids = defaultdict(set)
    for i, name in carried:
        if i is not None and name is not None:
            ids[name].add(i)
    found = {(n, n, 0, len(i), len(i)) for n, i in ids.items() if len(i) > 1}
    for a, b in combinations(sorted(ids), 2):
        longest = max(len(a), len(b))
        if 10 * abs(len(a) - len(b)) <= longest and len(ids[a] | ids[b]) > 1 and 10 * (d := edits(a, b)) <= longest:
            found.add((a, b, d, len(ids[a]), len(ids[b])))
    return found


def test_given_names_against_all_pairs(spark):
    tables = os.path.join(data_root(), "odd")
    near_c = F.col("name_a").between("B", "D") & F.col("name_b").between("B", "D")
    ids = hero_name_parse(spark, tables).where("name between 'B' and 'D'").dropna().groupBy("name").agg(F.collect_set("id").alias("ids")).collect()
    expected = {(a.name, b.name, d, len(a.ids), len(b.ids)) for a in ids for b in ids
                if a.name <= b.name and len({*a.ids, *b.ids}) > 1 and 10 * abs(len(a.name) - len(b.name)) <= max(len(a.name), len(b.name))
                and len(set(a.name) ^ set(b.name)) < 7 and 10 * (d := edits(a.name, b.name)) <= max(len(a.name), len(b.name))}
    assert expected and {tuple(r) for r in hero_name_lookalikes(spark, tables).where(near_c).collect()} == expected
