import random

from pyspark.sql import functions as F

from linkstats.llm import languages, quality, toxicity
from tests.llm.rows import DOCUMENTS

WORDS = {"en": "the house and with water other thing said which".split(), "de": "der zwischen und mit wasser andere gesagt welche".split()}
INSULTS = ["blorgface", "zwiddlehead", "krumpnose"]  # made-up insults


def table(spark, rows, names):
    return spark.createDataFrame(rows, names)


def sentence(draw, lang="en", size=40):
    return " ".join(draw.choice(WORDS[lang]) + draw.choice(["", "s", "en", "er"]) for _ in range(size))


def accuracy(scored, truth, column):
    return scored.where("held_out").join(truth, "doc_id").agg(F.avg((F.col(column) == F.col("truth")).cast("double"))).first()[0]


def test_languages_of_held_out_texts(spark):
    draw = random.Random(1)
    rows = [(i, sentence(draw, lang, draw.randint(5, 60)), lang) for i, lang in enumerate(["en", "de"] * 150)]
    found = languages.predict_languages(table(spark, [*rows, (900, None, "en"), (901, "12 !?", "de"), (902, "", None)], "doc_id long, text string, lang string"))
    truth = table(spark, [(i, lang) for i, _, lang in rows], "doc_id long, truth string")
    assert accuracy(found, truth, "lang_pred") > 0.97
    assert {r["lang_pred"] for r in found.where("doc_id >= 900").collect()} == {"und"}


def test_toxic_words_are_found_in_long_texts(spark):
    draw = random.Random(2)
    rows, labels = [], []
    for i in range(400):
        toxic, text = i % 4 == 0, sentence(draw, size=80).split()
        if toxic:
            text.insert(draw.randrange(80), draw.choice(INSULTS))
        rows.append((i, " ".join(text)))
        labels.append((i, int(toxic)))
    docs = table(spark, [*rows, (900, None), (901, "")], "doc_id long, text string")
    found = toxicity.score_toxicity(docs, table(spark, labels, "doc_id long, toxic int"))
    assert accuracy(found, table(spark, labels, "doc_id long, truth int"), "predicted") > 0.97
    assert all(0 <= r["score"] <= 1 and (r["score"] >= 0.7) == r["predicted"] for r in found.collect())
    assert found.where("doc_id >= 900 and predicted = 1").count() == 0


def test_insults_in_some_ordinary_documents_stay_toxic(spark):
    draw = random.Random(6)
    rows, labels = [], []
    for i in range(800):
        toxic, text = i % 4 == 0, sentence(draw, size=60).split()
        if toxic or i % 40 == 1:
            text.insert(draw.randrange(60), INSULTS[i // 40 % 3] if not toxic else draw.choice(INSULTS))
        rows.append((i, " ".join(text)))
        labels.append((i, int(toxic)))
    found = toxicity.score_toxicity(table(spark, rows, "doc_id long, text string"), table(spark, labels, "doc_id long, toxic int"))
    assert found.where("doc_id % 4 = 0 and predicted = 0").count() == 0
    assert found.where("doc_id % 4 > 0 and doc_id % 40 <> 1 and predicted = 1").count() == 0


def test_quality_rules_separate_repetition(spark):
    draw = random.Random(3)
    rows, labels = [], []
    for i in range(300):
        good = i % 3 > 0
        rows.append((i, sentence(draw) if good else " ".join([draw.choice(WORDS["en"])] * 40)))
        labels.append((i, int(good)))
    docs = table(spark, [*rows, (900, None)], "doc_id long, text string")
    found = quality.score_quality(docs, table(spark, labels, "doc_id long, quality int"))
    assert accuracy(found, table(spark, labels, "doc_id long, truth int"), "predicted") > 0.97
    assert found.count() == 301


def test_rules_of_a_tree():
    text = "  Tree 0 (weight 1.0):\n    If (feature 0 <= 2.5)\n     If (feature 1 > 1.0)\n      Predict: 0.0\n    Else (feature 0 > 2.5)\n     Predict: 1.0"
    assert quality.tree_rules(text) == [(("chars", "<=", 2.5),), (("chars", "<=", 2.5), ("words", ">", 1.0)), (("chars", ">", 2.5),)]


def test_missing_labels_and_empty_tables(spark):
    docs, none = spark.createDataFrame([(1, "a b", "", "", "")], DOCUMENTS), spark.createDataFrame([], DOCUMENTS)
    labels = spark.createDataFrame([], "doc_id long, toxic int, quality int")
    assert toxicity.score_toxicity(docs, labels).first()["predicted"] == 0
    assert quality.score_quality(docs, labels).first()["score"] == 0.5
    assert toxicity.score_toxicity(none, labels).count() == quality.score_quality(none, labels).count() == 0
    assert languages.predict_languages(none.withColumn("lang", F.lit("en"))).count() == 0
