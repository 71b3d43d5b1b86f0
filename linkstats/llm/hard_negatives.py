"""Hard negatives for contrastive training: vectors of another label that are almost as close
to an anchor as one of its own.

Vectors are scanned by component instead of by row. For each anchor the components are read
in falling order of the anchor's own values, so the score is nearly settled after a few. The
largest and smallest value of each remaining component bound what is still to come, and every
vector whose bounds rule it out is left before the next components are read."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from linkstats.llm.rows import only, written

#: Components read between two looks at the bounds.
STRIDE = 8
#: Whole numbers up to here are exact as floats, whose products are far faster.
EXACT = 2.0**53
Chosen = Callable[[np.ndarray, np.ndarray], np.ndarray]


class Columns:
    """Vectors of whole numbers, component by component, with each component's extremes."""

    def __init__(self, vectors: list, width: int) -> None:
        self.values = np.zeros((width, len(vectors)), np.int64)
        for i, vector in enumerate(vectors):
            self.values[: len(vector), i] = vector
        self.low, self.high = self.values.min(1), self.values.max(1)

    def scan(self, anchor: np.ndarray, rows: np.ndarray, chosen: Chosen) -> tuple[np.ndarray, np.ndarray]:
        """Those of ``rows`` that stay, with their scores. ``chosen`` says from the lowest and
        highest possible scores which rows can still matter."""
        largest = float(np.abs(anchor).max(initial=0)) * max(map(abs, (float(self.low.min(initial=0)), float(self.high.max(initial=0))))) * len(anchor)
        anchor = anchor.astype(np.float64 if largest < EXACT else np.int64)
        order = np.argsort(-np.abs(anchor), kind="stable")
        ends = np.sort([anchor * self.low, anchor * self.high], axis=0)[:, order]
        rest = np.hstack([np.cumsum(ends[:, ::-1], axis=1)[:, ::-1], np.zeros((2, 1), ends.dtype)])
        scores = np.zeros(len(rows), anchor.dtype)
        for start in range(0, len(order), STRIDE):
            read = order[start : start + STRIDE]
            scores = scores + anchor[read] @ self.values[read[:, None], rows]
            left = rest[:, min(start + STRIDE, len(order))]
            kept = chosen(scores + left[0], scores + left[1])
            rows, scores = rows[kept], scores[kept]
        return rows, scores.astype(np.int64)


def among_best(k: int) -> Chosen:
    """Rows that can be among the k highest scores; ties at the k-th stay."""
    return lambda low, high: high >= np.partition(low, -k)[-k] if len(low) > k else np.ones(len(low), bool)


def window(positive: int, share: tuple[int, int]) -> tuple[int, int]:
    """The lowest and highest score from ``share`` percent of a positive's score on."""
    return -(-share[0] * positive // 100), share[1] * positive // 100


def within(windows: list[tuple[int, int]], k: int) -> Chosen:
    """Rows that can be among the k highest scores of a window."""

    def chosen(low: np.ndarray, high: np.ndarray) -> np.ndarray:
        kept = np.zeros(len(low), bool)
        for first, last in windows:
            sure = low[(low >= first) & (high <= last)]
            least = np.partition(sure, -k)[-k] if len(sure) >= k else first
            kept |= (high >= least) & (low <= last)
        return kept

    return chosen


def best_first(ids: np.ndarray, scores: np.ndarray, k: int) -> np.ndarray:
    return np.lexsort((ids, -scores))[:k]


FOUND = "anchor_id long, positive_id long, positive_score long, place int, vec_id long, score long"


def matches(vectors: DataFrame, anchors: list[tuple], find: Callable[..., Iterator[tuple]]) -> DataFrame:
    """What ``find`` yields for each of ``anchors``, which go to all tasks, and each batch of vectors."""
    shared = vectors.sparkSession.sparkContext.broadcast(anchors)

    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            width = max([len(v) for v in batch["vector"]] + [len(a[2]) for a in shared.value], default=0)
            columns, ids, labels = Columns(batch["vector"].tolist(), width), batch["vec_id"].to_numpy(), batch["label"].to_numpy()
            rows = []
            for anchor_id, label, vector, *more in shared.value:
                padded = np.zeros(width, np.int64)
                padded[: len(vector)] = vector
                rows += ((anchor_id, *r) for r in find(columns, ids, padded, (labels == label), ids != anchor_id, *more))
            yield pd.DataFrame(rows, columns=["anchor_id", "positive_id", "positive_score", "place", "vec_id", "score"])

    return vectors.select("vec_id", "label", "vector").mapInPandas(scan, FOUND)


def best_rows(found: DataFrame, k: int, *keys: str) -> DataFrame:
    ranked = found.withColumn("rank", F.row_number().over(Window.partitionBy(*keys).orderBy(F.desc("score"), "vec_id")))
    return ranked.where(F.col("rank") <= k)


def hard_negatives(vectors: DataFrame, anchors: DataFrame, positives: int = 5, negatives: int = 3,
                   share: tuple[int, int] = (50, 95), batch: int = 20_000) -> DataFrame:
    """anchor_id, positive_id, rank, negative_id, positive_score and negative_score.

    Both tables have vec_id, label and vector, an array of whole numbers. An anchor's positives
    are the ``positives`` other rows of its label with the highest inner product; for each, the
    ``negatives`` best rows of other labels whose score is within ``share`` percent of the
    positive's. Ties go to the smaller vec_id. Fewer are returned where there are fewer, none for
    positives with a score below 0. Rows that repeat an id are candidates each; of anchors that
    repeat one, the row with the smallest label and vector asks. Scores must fit 64 bits. Empty
    tables give no rows.

    Vectors stay where they are: every ``batch`` anchors are sent to all of them, which bounds
    the memory needed, and only each batch of vectors' best rows are merged."""
    spark = vectors.sparkSession
    asking = anchors.groupBy("vec_id").agg(F.min(F.struct("label", "vector")).alias("row")).select("vec_id", "row.*")
    asking = written(asking, "anchors")
    turns = max(1, -(-asking.count() // batch))

    def find_positives(columns, ids, anchor, same, other):
        rows, scores = columns.scan(anchor, np.flatnonzero(same & other), among_best(positives))
        return ((None, None, None, ids[rows[i]], scores[i]) for i in best_first(ids[rows], scores, positives))

    def find_negatives(columns, ids, anchor, same, other, wanted):
        windows = [window(score, share) for _, _, score in wanted]
        rows, scores = columns.scan(anchor, np.flatnonzero(~same & other), within(windows, negatives))
        for (place, positive, positive_score), (first, last) in zip(wanted, windows, strict=True):
            inside = (scores >= first) & (scores <= last)
            for i in best_first(ids[rows[inside]], scores[inside], negatives):
                yield positive, positive_score, place, ids[rows[inside][i]], scores[inside][i]

    results = []
    for turn in range(turns):
        part = asking.where(F.pmod(F.xxhash64("vec_id"), F.lit(turns)) == turn)
        near = matches(vectors, [tuple(r) for r in part.collect()], find_positives)
        near = best_rows(near, positives, "anchor_id").groupBy(F.col("anchor_id").alias("vec_id")).agg(F.collect_list(F.struct("rank", F.col("vec_id").alias("id"), "score")).alias("near"))
        with_positives = part.join(near, "vec_id").select("vec_id", "label", "vector", "near")
        found = matches(vectors, [tuple(r) for r in with_positives.collect()], find_negatives)
        results.append(written(best_rows(found, negatives, "anchor_id", "place"), "hard-negatives"))
    whole = results[0]
    for result in results[1:]:
        whole = whole.unionByName(result)
    return whole.select("anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))


def labelled_vectors(embeddings: DataFrame, scale: int = 256) -> DataFrame:
    """vec_id, label and each component times ``scale``, rounded down. Rows without an id or a
    label are left out, as are vectors that are null or hold a null, infinite or undefined
    component."""
    whole = only(embeddings, vec_id="long", label="long", embedding="array<double>").dropna()
    finite = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    return whole.where(finite).select("vec_id", "label", F.transform("embedding", lambda x: F.floor(x * scale)).alias("vector"))


def hard_negatives_of(embeddings: DataFrame, every: int = 50) -> DataFrame:
    """Hard negatives for each row of ``embeddings`` whose id ``every`` divides."""
    vectors = written(labelled_vectors(embeddings), "labelled-vectors")
    return hard_negatives(vectors, vectors.where(F.col("vec_id") % every == 0))
