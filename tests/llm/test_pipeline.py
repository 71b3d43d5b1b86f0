import random

import corpus_pipeline
from tests.llm.test_classifiers import INSULTS, sentence

DOCS = "doc_id long, text string, source string"


def texts_of(frame):
    return sorted((r["doc_id"] is None, r["doc_id"] or 0, r["text"]) for r in frame.collect())


def saved(rows, spark, folder, name, kinds):
    spark.createDataFrame(rows, kinds).write.parquet(f"{folder}/{name}.parquet")


def test_one_of_each_class_stays_without_or_with_repeated_ids(spark, scratch):
    draw = random.Random(7)
    a, b, c, d = (sentence(draw) for _ in range(4))
    docs = spark.createDataFrame([(None, a, "x"), (None, a, "x"), (5, b, "x"), (5, b, "x"), (5, c, "x"), (9, d, "x"), (3, d, "x"), (None, d, "x")], DOCS)
    kept = corpus_pipeline.drop_near_duplicates(spark, docs, scratch)
    assert texts_of(kept) == sorted([(True, 0, a), (False, 5, b), (False, 5, c), (False, 3, d)])
    assert kept.columns == docs.columns


def test_rejection_is_by_row(spark, scratch):
    draw = random.Random(8)
    passage, clean = sentence(draw), sentence(draw)
    saved([(1, passage)], spark, scratch, "benchmark", "item_id long, text string")
    docs = spark.createDataFrame([(None, passage, "x"), (5, passage, "x"), (5, clean, "x"), (None, clean, "x")], DOCS)
    assert texts_of(corpus_pipeline.drop_benchmark_items(spark, docs, scratch)) == [(False, 5, clean), (True, 0, clean)]
    rows = [(i, f"{sentence(draw)} {INSULTS[i // 4 % 3] if i % 4 == 0 else ''} {sentence(draw)}", "x") for i in range(400)]
    saved([(i, int(i % 4 == 0)) for i, _, _ in rows], spark, scratch, "labels", "doc_id long, toxic int")
    toxic = f"{clean} {INSULTS[0]} {clean}"
    docs = spark.createDataFrame([*rows, (None, toxic, "x"), (900, toxic, "x"), (900, clean, "x"), (None, clean, "x")], DOCS)
    kept = corpus_pipeline.drop_toxic(spark, docs, scratch)
    assert texts_of(kept.where("doc_id is null or doc_id = 900")) == [(False, 900, clean), (True, 0, clean)]


def test_whole_run(spark, scratch):
    draw = random.Random(9)
    passage = sentence(draw, size=60)
    rows = [(i, f"{sentence(draw)} {INSULTS[i // 4 % 3] if i % 4 == 0 else ''} {sentence(draw)}", "x", 1) for i in range(300)]
    clean = [r[1] for r in rows if r[0] % 4]
    extra = [(None, None, None, 1), (1, clean[0], "x", 1), (700, passage, "x", 1), (701, "", "x", 1), (702, sentence(draw, size=9000) + " mail a.b@c.example", "x", 1)]
    kinds = "doc_id long, text string, source string, row_key int"
    saved([*rows, *extra], spark, scratch, "documents", kinds)
    saved([(i, int(i % 4 == 0)) for i, *_ in rows], spark, scratch, "labels", "doc_id long, toxic int")
    saved([(1, passage), (2, None)], spark, scratch, "benchmark", "item_id long, text string")
    corpus = corpus_pipeline.run(spark, scratch)
    assert corpus.columns == ["doc_id", "text", "source", "row_key", "ids"]
    kept = {r["doc_id"]: r for r in corpus.collect()}
    assert set(kept) == {None, 701, 702, *(i for i in range(300) if i % 4)} and corpus.count() == len(kept)
    assert kept[702]["text"].endswith("mail [email]") and len(kept[702]["ids"]) > 9000 and kept[None]["text"] is None


def test_empty_table(spark, scratch):
    saved([], spark, scratch, "documents", DOCS)
    saved([], spark, scratch, "labels", "doc_id long, toxic int")
    saved([], spark, scratch, "benchmark", "item_id long, text string")
    assert corpus_pipeline.run(spark, scratch).count() == 0
