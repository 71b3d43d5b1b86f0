"""Approximate aggregates computed in one pass with Spark's mergeable sketches.

Distinct counts per key use ``hll_sketch_agg``, whose sketch holds only a list of hashes
while a key has few values, so a million small keys stay small; one overall count uses
``approx_count_distinct``, percentiles a Greenwald-Khanna summary. All are combined on the
map side, so a hot key sends one sketch per task, never its rows.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DISTINCT_RSD = 0.01
PERCENTILE_ACCURACY = 10_000


def approx_distinct_per_key(df: DataFrame, key: str, value: str, alias: str = "estimate",
                            lg_k: int = 13) -> DataFrame:
    """Estimated distinct non-null values of every key, with a relative standard error of
    about 1.04 / sqrt(2 ** lg_k)."""
    return df.groupBy(key).agg(F.hll_sketch_estimate(F.hll_sketch_agg(value, lg_k)).cast("bigint").alias(alias))


def approx_distinct(df: DataFrame, value: str, alias: str = "estimate", rsd: float = DISTINCT_RSD) -> DataFrame:
    return df.agg(F.approx_count_distinct(value, rsd).cast("bigint").alias(alias))


def approx_percentiles(df: DataFrame, value: str, percents: list[int],
                       accuracy: int = PERCENTILE_ACCURACY) -> DataFrame:
    """One row per p: a value whose rank is within n/accuracy of the exact rank."""
    fractions = [p / 100.0 for p in percents]
    summary = df.agg(F.percentile_approx(value, fractions, accuracy).alias("v"))
    pairs = F.arrays_zip(F.array(*[F.lit(int(p)) for p in percents]).alias("p"), F.col("v").alias("value"))
    return summary.select(F.inline(pairs)).select(F.col("p").cast("int"), F.col("value").cast("bigint"))


def heavy_hitters(items: DataFrame, item: str, support: float, error: float = 0.0001) -> DataFrame:
    """Items whose estimated frequency is at least ``support`` of all items, with the estimate,
    which is never below the true frequency and above it by at most ``error`` of all items.

    One pass fills a sketch of bounded size in every task, however many distinct items there
    are. A sketch with room for m items is off by at most 3.5 / m of them, and Spark fills
    three quarters of the room."""
    if not 0 < error < support:
        raise ValueError("the error must be smaller than the support")
    tracked, most = math.ceil(0.75 * 3.5 / error), math.ceil(1 / (support - error))
    top = F.expr(f"approx_top_k(`{item}`, {min(most, tracked)}, {tracked})")
    found = items.agg(top.alias("top"), F.count(item).alias("total")).select("total", F.inline("top").alias(item, "estimate"))
    return found.where(F.col("estimate") >= F.lit(support) * F.col("total")).select(item, "estimate")
