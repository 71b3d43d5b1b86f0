import numpy as np
import pytest

from linkstats.llm.hard_negatives import hard_negatives, hard_negatives_of, labelled_vectors

EMBEDDINGS = "vec_id long, embedding array<float>, label int, score string, rank string"


def brute_force(rows, anchors, positives=5, negatives=3):
    """By scoring every row for every anchor."""
    result = []
    score = lambda a, b: sum(int(x) * int(y) for x, y in zip(a, b))
    for anchor, label, vector in anchors:
        scored = [(-score(vector, v), i, own) for i, own, v in rows if i != anchor]
        for s, positive, _ in sorted(r for r in scored if r[2] == label)[:positives]:
            fits = sorted(r for r in scored if r[2] != label and 50 * -s <= 100 * -r[0] <= 95 * -s)
            result += [(anchor, positive, rank, i, -s, -n) for rank, (n, i, _) in enumerate(fits[:negatives], 1)]
    return sorted(result)


@pytest.mark.parametrize("spread, batch", [(2, 20_000), (300, 7)])
def test_equal_to_brute_force(spark, spread, batch):
    draw = np.random.default_rng(spread)
    centres = draw.integers(-spread, spread + 1, (6, 20))
    rows = [(i, int(draw.integers(6)), (centres[draw.integers(6)] + draw.integers(-spread, spread + 1, 20)).tolist()) for i in range(900)]
    rows += [(1000 + i, i % 2, rows[50][2]) for i in range(40)] + [(2000, 1, []), (2001, 0, [3] * 25)]
    table = spark.createDataFrame(rows, "vec_id long, label long, vector array<long>").repartition(3)
    found = hard_negatives(table, table.where("vec_id % 50 = 0"), batch=batch).collect()
    assert len(found) > 50 and sorted(map(tuple, found)) == brute_force(rows, [r for r in rows if r[0] % 50 == 0])


def test_scores_beyond_exact_floats(spark):
    big = 2**28
    rows = [(i, i % 2, [big - i // 2, big // (1 + i % 2) + i]) for i in range(12)]
    table = spark.createDataFrame(rows, "vec_id long, label long, vector array<long>")
    assert sorted(map(tuple, hard_negatives(table, table.where("vec_id < 3")).collect())) == brute_force(rows, rows[:3])


def test_odd_rows(spark):
    good = [1.0, 0.5]
    rows = [(0, good, 1), (1, good, 1), (2, [0.7, 0.4], 2), (3, None, 1), (4, good, None), (5, [1.0, None], 2), (6, [float("nan"), 1.0], 2), (None, good, 2), (2, [0.7, 0.4], 2)]
    table = spark.createDataFrame([(*r, "x", "y") for r in rows], EMBEDDINGS)
    assert sorted(r["vec_id"] for r in labelled_vectors(table).collect()) == [0, 1, 2, 2]
    assert [tuple(r)[:4] for r in hard_negatives_of(table).orderBy("rank").collect()] == [(0, 1, 1, 2), (0, 1, 2, 2)]
    assert hard_negatives_of(table.limit(0)).count() == 0
    repeated = table.unionByName(table.where("vec_id = 0"))
    assert hard_negatives_of(repeated).count() == 2
