"""Exact top-k search by inner product over quantised vectors.

Vectors are kept in blocks of neighbouring ids, as small matrices, with the largest and
smallest value of every component. For a query those extremes bound the score of any vector
in a block, so blocks are visited from the highest bound down and a query stops as soon as
no bound reaches its k-th best score. Shards of blocks are searched side by side, each for
one batch of queries, and only each shard's best k per query are merged."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from linkstats.llm.rows import only, written
from linkstats.sources.tables import read_table

BLOCK = 512
EXACT = 2.0**53
#: Stands for no score; unlike the very lowest integer it can change its sign.
NONE = np.iinfo(np.int64).min + 1


def as_matrix(rows: list, width: int) -> np.ndarray:
    """Rows of whole numbers; shorter ones are filled with zeros."""
    matrix = np.zeros((len(rows), width), np.int64)
    for i, row in enumerate(rows):
        matrix[i, : len(row)] = row
    return matrix


def better(scores: np.ndarray, ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The first k columns of each row by falling score, then rising id."""
    order = np.lexsort((ids, -scores), axis=1)[:, :k]
    return np.take_along_axis(scores, order, 1), np.take_along_axis(ids, order, 1)


def search(queries: np.ndarray, query_ids: np.ndarray, vectors: np.ndarray, ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Scores and ids of each query's k best vectors other than itself; missing ones have
    the lowest possible score. ``vectors`` are in rising order of ``ids``."""
    none = NONE
    best, found = np.full((len(queries), k), none), np.full((len(queries), k), np.iinfo(np.int64).max)
    starts = range(0, len(vectors), BLOCK)
    high = np.array([vectors[s : s + BLOCK].max(0) for s in starts])
    low = np.array([vectors[s : s + BLOCK].min(0) for s in starts])
    largest = max(1.0, float(np.abs(queries.astype(float)).max(initial=0))) * max(1.0, float(np.abs(vectors.astype(float)).max(initial=0))) * max(1, vectors.shape[1])
    kind = np.float64 if largest < EXACT else np.int64  # products of matrices are far faster in floats, and exact below 2^53
    queries, vectors, high, low = (m.astype(kind) for m in (queries, vectors, high, low))
    bounds = np.maximum(queries, 0) @ high.T + np.minimum(queries, 0) @ low.T
    order = np.argsort(-bounds, axis=1, kind="stable")
    active = np.arange(len(queries))
    for turn in range(len(starts)):
        block = order[active, turn]
        hopeful = bounds[active, block] >= best[active, -1]
        active, block = active[hopeful], block[hopeful]
        for b in np.unique(block):
            own, part = active[block == b], slice(starts[b], starts[b] + BLOCK)
            scores = (queries[own] @ vectors[part].T).astype(np.int64)
            scores[query_ids[own, None] == ids[None, part]] = none
            if scores.shape[1] > 4 * k:  # ties at the k-th score stay in, for the smaller id to win
                worst = np.partition(scores, -k, axis=1)[:, -k, None]
                own_rows = (scores >= np.maximum(worst, best[own, -1:])).any(1)
            else:
                own_rows = np.ones(len(own), bool)
            own, scores = own[own_rows], scores[own_rows]
            if len(own):
                all_ids = np.broadcast_to(ids[part], scores.shape)
                best[own], found[own] = better(np.hstack([best[own], scores]), np.hstack([found[own], all_ids]), k)
    return best, found


def top_inner_products(vectors: DataFrame, queries: DataFrame, k: int = 20, shard: int = 8192, batch: int = 1024) -> DataFrame:
    """query_id, rank, vec_id and score of the ``k`` vectors with the highest inner product
    for every query, ties to the smaller vec_id; all vectors if there are fewer.

    Both tables hold ``vec_id`` and ``vector``, an array of whole numbers. A query's own id is no
    candidate. Rows that repeat an id are candidates each. A task holds one shard of about
    ``shard`` vectors and one batch of about ``batch`` queries; their numbers grow with the
    tables, so every vector meets every query and no task grows. Empty tables give no rows."""
    vectors = vectors.select("vec_id", "vector")
    shards = max(1, round(vectors.count() / shard))
    batches = max(1, round(queries.count() / batch))
    spread = lambda parts, salt: F.pmod(F.xxhash64("vec_id", F.lit(salt)), F.lit(parts)).cast("int")
    every = lambda parts: F.explode(F.sequence(F.lit(0), F.lit(parts - 1)))
    held = vectors.withColumn("shard", spread(shards, "shard")).withColumn("batch", every(batches))
    asked = queries.select("vec_id", "vector").withColumn("batch", spread(batches, "batch")).withColumn("shard", every(shards))

    def search_shard(asked: pd.DataFrame, held: pd.DataFrame) -> pd.DataFrame:
        columns = ["query_id", "vec_id", "score"]
        if asked.empty or held.empty:
            return pd.DataFrame(columns=columns)
        held = held.sort_values("vec_id")
        width = max(held["vector"].map(len).max(), asked["vector"].map(len).max())
        query_ids = asked["vec_id"].to_numpy(np.int64)
        best, found = search(as_matrix(asked["vector"].tolist(), width), query_ids, as_matrix(held["vector"].tolist(), width), held["vec_id"].to_numpy(np.int64), k)
        rows = pd.DataFrame({"query_id": np.repeat(query_ids, k), "vec_id": found.ravel(), "score": best.ravel()})
        return rows[rows["score"] > NONE]

    keys = ["shard", "batch"]
    found = asked.groupBy(*keys).cogroup(held.groupBy(*keys)).applyInPandas(search_shard, "query_id long, vec_id long, score long")
    by_score = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(by_score)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def quantised(embeddings: DataFrame, scale: int = 64) -> DataFrame:
    """vec_id and each component times ``scale``, rounded down. Vectors that are null or hold
    a null, infinite or undefined component are left out, as are rows without an id."""
    whole = only(embeddings, vec_id="long", embedding="array<double>").where("vec_id is not null and embedding is not null")
    finite = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    return whole.where(finite).select("vec_id", F.transform("embedding", lambda x: F.floor(x * scale)).alias("vector"))


def similar_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest vectors, by inner product, of every twentieth row of ``embeddings``."""
    vectors = written(quantised(read_table(spark, tables_dir, "embeddings")), "vectors")
    return top_inner_products(vectors, vectors.where("vec_id % 20 = 0"))
