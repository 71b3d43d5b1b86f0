import random

import numpy as np

from linkstats.llm import contamination, near_duplicates, vector_search
from linkstats.llm.shingles import shingle_keys, word_keys
from tests.llm.rows import DOCUMENTS, documents


def words(draw, size):
    return [f"w{draw.randrange(5000)}" for _ in range(size)]


def similarity(a, b):
    grams = lambda t: {tuple(t[i : i + 5]) for i in range(max(1, len(t) - 4))}
    return len(grams(a) & grams(b)) / len(grams(a) | grams(b))


def test_shingles_ignore_case_and_punctuation():
    keys, starts = shingle_keys(*word_keys(["One two, three four FIVE six", "one TWO three\nfour-five", None, "", "one two"]))
    assert starts.tolist() == [0, 2, 3, 3, 3, 4] and keys[0] == keys[2] and len(set(keys.tolist())) == 3


def test_classes_equal_brute_force(spark):
    draw = random.Random(5)
    texts = [words(draw, draw.choice([3, 20, 60, 200])) for _ in range(60)]
    for _ in range(240):
        copy = list(draw.choice(texts[:60]))
        for _ in range(draw.choice([0, 0, 1, 1, 2, 6])):
            copy[draw.randrange(len(copy))] = f"new{draw.random()}"
        texts.append(copy)
    owner = list(range(len(texts)))
    close_call = set()
    for i in range(len(texts)):
        for j in range(i):
            s = similarity(texts[i], texts[j])
            if 0.77 < s < 0.83:
                close_call |= {i, j}
            if s >= 0.8:
                old, new = max(owner[i], owner[j]), min(owner[i], owner[j])
                owner = [new if o == old else o for o in owner]
    unsure = {owner[i] for i in close_call}
    found = near_duplicates.near_duplicate_classes(documents(spark, [*map(" ".join, texts), None, "", ""])).orderBy("doc_id").collect()
    wrong = [i for i, o in enumerate(owner) if o not in unsure and found[i]["class_id"] != o]
    assert not wrong and [r["class_id"] for r in found[-3:]] == [300, 301, 302]
    assert near_duplicates.near_duplicate_classes(spark.createDataFrame([], DOCUMENTS)).count() == 0


def test_weights_follow_the_exact_document_frequency(spark):
    draw = random.Random(9)
    shared = [" ".join(words(draw, 5)) for _ in range(3)]  # each is one shingle: in 1, 2 and 4 of 400 documents
    texts = [shared[0], *[shared[1]] * 2, *[shared[2]] * 4, *(" ".join(words(draw, 40)) for _ in range(393))]
    found = near_duplicates.sketches(documents(spark, texts)).where("doc_id < 7").orderBy("doc_id").collect()
    weights = [near_duplicates.unpacked(row["items"])[1].tolist() for row in found]
    assert np.allclose(weights, [[2 - np.log(n) / np.log(400)] for n in (1, 2, 2, 4, 4, 4, 4)])


def test_document_counts_cover_all_portions(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "PORTION_CHARS", 500)
    texts = [f"a b c d e f{i % 7}" for i in range(300)] + [None, ""]
    found = near_duplicates.sketches(documents(spark, texts)).orderBy("doc_id").collect()
    counts = lambda i: sorted((300, len(range(i % 7, 300, 7))))
    assert all(np.allclose(sorted(near_duplicates.unpacked(found[i]["items"])[1]), sorted(2 - np.log(counts(i)) / np.log(302))) for i in range(300))
    assert len(found) == 302 and found[300]["items"] is found[301]["items"] is None


def test_block_similarities_equal_pairwise_ones():
    draw = np.random.default_rng(4)
    pack = lambda keys: keys.astype("<u4").tobytes() + (1 + keys % 3 / 2).astype("<f4").tobytes()
    sets = [pack(np.unique(draw.integers(0, 40, draw.integers(1, 40)))) for _ in range(20)]
    whole = near_duplicates.similarities(sets)
    assert np.allclose(whole, [[near_duplicates.weighted_jaccard(a, b) for b in sets] for a in sets], atol=1e-5)


def test_benchmark_items_in_texts(spark):
    draw = random.Random(6)
    items = [words(draw, n) for n in (14, 30, 59, 3, 30)]
    changed = [*items[2][:20], "other", *items[2][21:]]
    broken = [w if i % 6 else "other" for i, w in enumerate(items[1])]
    texts = [words(draw, 400) + items[0] + words(draw, 50), items[1][:27], changed + words(draw, 9), broken, items[3], items[3] + words(draw, 9), words(draw, 99)]
    bench = spark.createDataFrame([*((i, " ".join(t)) for i, t in enumerate(items)), (9, None), (10, "")], "item_id long, text string")
    found = contamination.find_benchmark_items(documents(spark, [*map(" ".join, texts), None, ""]), bench)
    assert {(r["doc_id"], r["item_id"]) for r in found.collect()} == {(0, 0), (1, 1), (2, 2), (4, 3)}
    assert contamination.find_benchmark_items(documents(spark, ["a b c d e f"]), bench.limit(0)).count() == 0


def test_items_far_apart_in_a_long_text(spark):
    draw = random.Random(8)
    items = [words(draw, 30), words(draw, 50)]
    text = words(draw, 16_370) + items[0] + words(draw, 40_000) + items[1] + words(draw, 9) + items[0]
    bench = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(items)], "item_id long, text string")
    rows = documents(spark, [" ".join(text)]).union(documents(spark, [" ".join(text)]))
    found = contamination.find_benchmark_items(rows, bench).collect()
    assert sorted((r["item_id"], r["first_word"]) for r in found) == [(0, 16_370)] * 2 + [(1, 56_400)] * 2
    assert contamination.without_benchmark_items(rows, bench).count() == 0 < contamination.without_benchmark_items(rows, bench.limit(0)).count()


def test_top_vectors_equal_brute_force(spark):
    draw = np.random.default_rng(7)
    rows = [(i, draw.integers(-3, 4, 6).astype(float).tolist()) for i in range(3000)]
    rows += [(3000, None), (3001, [1.0, None]), (3002, [float("nan")]), (3003, [float("inf")]), (3004, []), (3005, [0.99])]
    vectors = vector_search.quantised(spark.createDataFrame(rows, "vec_id long, embedding array<float>"), scale=1)
    found = vector_search.top_inner_products(vectors, vectors.where("vec_id % 500 = 0"), k=7, shard=700, batch=3).collect()
    data = np.array([r[1] for r in rows[:3000]] + [[0.0] * 6] * 2)
    ids, expected = np.array([*range(3000), 3004, 3005]), []
    for q in range(0, 3000, 500):
        score = data @ data[q]
        order = [i for i in np.lexsort((ids, -score)) if ids[i] != q][:7]
        expected += [(q, rank, int(ids[i]), int(score[i])) for rank, i in enumerate(order, 1)]
    assert sorted(tuple(r) for r in found) == sorted(expected)
    assert vector_search.top_inner_products(vectors.limit(0), vectors.limit(0)).count() == 0
