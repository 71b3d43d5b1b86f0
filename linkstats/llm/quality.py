"""Text quality by an ensemble of readable rules.

Every text gets a few statistics. Small decision trees learnt on labelled texts propose
rules: each path from a root to a node is a conjunction of bounds on statistics. A lasso
logistic regression keeps the few rules that matter, and those are compiled into a single
Spark column expression, which scores all texts without a model at hand."""

from __future__ import annotations

import operator
import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linkstats.llm.rows import held_out, only, sample_by_id, written
from linkstats.sources.tables import read_table

STATISTICS = (
    "chars", "words", "word_length", "distinct_words", "repeated_words", "upper", "digits", "sentence_marks",
    "exclamations", "symbols", "pipes", "spaces", "line_words", "distinct_lines",
)
BYTES = np.arange(256)
GROUPS = np.stack([
    np.isin(BYTES, np.frombuffer(chars, np.uint8))
    for chars in (b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b".,;:?", b"!", b"#$%&*+/<=>@\\^_`{}~", b"|", b" \t\n\r")
]).astype(float)


def text_statistics(text: str | None) -> tuple[float, ...]:
    """The statistics named in STATISTICS, from the whole text; shares are of its bytes,
    words or lines. All are 0 for a null or empty text."""
    if not text:
        return (0.0,) * len(STATISTICS)
    words, lines = text.split(), text.splitlines()
    counts = np.bincount(np.frombuffer(text.encode(errors="replace"), np.uint8), minlength=256)
    n = max(len(words), 1)
    return (
        float(len(text)), float(len(words)), sum(map(len, words)) / n, len(set(words)) / n,
        sum(map(operator.eq, words, words[1:])) / n, *(GROUPS @ counts / counts.sum()).tolist(),
        len(words) / max(len(lines), 1), len(set(lines)) / max(len(lines), 1),
    )


def with_statistics(documents: DataFrame) -> DataFrame:
    """doc_id and the statistics of every document."""

    def rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = pd.DataFrame([text_statistics(t) for t in batch["text"]], columns=STATISTICS, dtype=float)
            yield pd.concat([batch[["doc_id"]].reset_index(drop=True), found], axis=1)

    return only(documents, doc_id="long", text="string").mapInPandas(rows, "doc_id long, " + ", ".join(f"{s} double" for s in STATISTICS))


#: A rule: bounds on statistics that must all hold, as (statistic, "<=" or ">", bound).
Rule = tuple[tuple[str, str, float], ...]
BRANCH = re.compile(r"^( *)(?:If|Else) \(feature (\d+) (<=|>) (\S+)\)$")


def tree_rules(description: str) -> list[Rule]:
    """Every path of the trees in a model's debug string, from a root to any node."""
    rules, path = [], []
    for line in description.splitlines():
        if branch := BRANCH.match(line):
            indent, feature, sign, bound = branch.groups()
            path = [step for step in path if step[0] < len(indent)] + [(len(indent), (STATISTICS[int(feature)], sign, float(bound)))]
            rules.append(tuple(condition for _, condition in path))
    return list(dict.fromkeys(rules))


def rule_column(rule: Rule) -> Column:
    """1.0 where all bounds of the rule hold, else 0.0."""
    holds = F.lit(True)
    for statistic, sign, bound in rule:
        holds = holds & (F.col(statistic) <= bound if sign == "<=" else F.col(statistic) > bound)
    return holds.cast("double")


def fit_rules(labelled: DataFrame, trees: int = 12, depth: int = 3, penalty: float = 2e-3) -> tuple[float, dict[Rule, float]]:
    """Intercept and weights of the rules that a lasso logistic regression keeps.
    ``labelled`` holds the statistics and a 0/1 ``label``."""
    labels = [r["label"] for r in labelled.select("label").distinct().collect()]
    if len(labels) < 2:
        return (6.0 if labels == [1.0] else -6.0 if labels else 0.0), {}
    features = VectorAssembler(inputCols=list(STATISTICS), outputCol="statistics").transform(labelled)
    forest = RandomForestClassifier(featuresCol="statistics", numTrees=trees, maxDepth=depth, featureSubsetStrategy="0.5", seed=7).fit(features)
    rules = tree_rules(forest.toDebugString)
    if not rules:
        return 0.0, {}
    named = labelled.select("label", *[rule_column(rule).alias(f"rule_{i}") for i, rule in enumerate(rules)])
    table = VectorAssembler(inputCols=named.columns[1:], outputCol="features").transform(named)
    model = LogisticRegression(regParam=penalty, elasticNetParam=1.0, standardization=False, maxIter=60).fit(table)
    return model.intercept, {rule: w for rule, w in zip(rules, model.coefficients.toArray().tolist(), strict=True) if w}


def rules_score(intercept: float, weights: dict[Rule, float]) -> Column:
    """The ensemble as one column: the logistic function of the weights of all rules that hold."""
    total = sum((F.lit(w) * rule_column(rule) for rule, w in weights.items()), F.lit(intercept))
    return 1 / (1 + F.exp(-total))


def score_quality(documents: DataFrame, labels: DataFrame, labelled_rows: int = 20000, threshold: float = 0.5) -> DataFrame:
    """doc_id, held_out, score and predicted of every document.

    The rules are learnt from about ``labelled_rows`` of the labelled documents that are
    not held out. Null and empty texts are scored by their zero statistics. With labels of
    one class every score leans to it; without labels every score is 0.5. Further columns
    of either table are ignored."""
    statistics = written(with_statistics(documents), "text-statistics")
    known = only(labels, doc_id="long", quality="double").where("quality is not null").where(~held_out())
    known = sample_by_id(known.withColumnRenamed("quality", "label"), labelled_rows, "doc_id")
    intercept, weights = fit_rules(written(statistics.join(known, "doc_id").drop("doc_id"), "quality-labels"))
    score = rules_score(intercept, weights)
    return statistics.select("doc_id", held_out().alias("held_out"), score.alias("score")).withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def quality_of_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The quality score of every document."""
    return score_quality(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels"))
