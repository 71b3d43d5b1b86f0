"""A training corpus from raw documents, in five stages.

Each stage takes the documents that the one before it kept, as (spark, docs, tables_dir),
and returns the documents it keeps with their columns, written as Parquet in between. The
last one adds token ids.

Null and empty texts are kept and change nothing; rows that repeat are near duplicates, of
which one stays; an empty table gives an empty one; further columns, whatever their names,
are passed on, but for ``ids``, which the last stage sets."""

from __future__ import annotations

import os
from collections.abc import Callable
from itertools import count

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkstats.llm.byte_pairs import encode_texts, read_vocabulary
from linkstats.llm.contamination import without_benchmark_items
from linkstats.llm.near_duplicates import near_duplicate_classes
from linkstats.llm.personal_data import mask_personal_data
from linkstats.llm.rows import written
from linkstats.llm.toxicity import without_toxic
from linkstats.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Toxic documents go."""
    return without_toxic(docs, read_table(spark, tables_dir, "labels"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Of each class of near duplicates one document stays: the one with the smallest id, or
    any if none has an id. Ids can be missing or repeated, so rows get a number of their own,
    written so that it stays."""
    key = next(name for i in count() if (name := f"row_{i}") not in docs.columns)
    rows = written(docs.withColumn(key, F.monotonically_increasing_id()), "numbered-documents")
    classes = near_duplicate_classes(rows.select(F.col(key).alias("doc_id"), "text")).withColumnRenamed("doc_id", key)
    shared = written(classes.join(rows.select(key, "doc_id"), key), "document-classes")
    first = shared.groupBy("class_id").agg(F.min(F.struct(F.col("doc_id").isNull(), "doc_id", key))[key].alias(key))
    rejected = written(shared.select(key).join(first, key, "left_anti"), "near-duplicates")  # of known size, so that texts need not move
    return rows.join(rejected, key, "left_anti").select(*docs.columns)


def drop_benchmark_items(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that hold a benchmark item go."""
    return without_benchmark_items(docs, read_table(spark, tables_dir, "benchmark"))


def mask_persons(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Personal data in the texts gives way to marks such as ``[email]``."""
    masked = mask_personal_data(docs)
    return masked.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else masked


def add_token_ids(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Every document gets ``ids``, its text in tokens of the multilingual vocabulary in the
    folder that the environment variable TOKENIZER_DIR names."""
    return encode_texts(docs, read_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")))


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("benchmark_decontamination", drop_benchmark_items),
    ("personal_data", mask_persons),
    ("byte_pair_encoding", add_token_ids),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the table ``documents``, each result written and read again."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, tables_dir), name)
    return docs
