"""Longest runs of consecutive successes per group, without a window over a whole group.

A launch site may hold a large share of all rows, so the rows are cut into chunks of one
(site, day). The only row-level window runs inside a chunk and counts the failures seen
so far; one aggregation then reduces each chunk to its pieces, one per failure count:
the successes before the first failure (the chunk's prefix), after each failure, and
the piece size. That small table is materialised once and every later step reads it.
Runs that cross chunk borders are rebuilt from chunk summaries ordered by day, so the
per-site window sees at most one row per calendar day.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from linkstats.session import materialize


def longest_runs(df: DataFrame, group: str, day: str, order: list[Column], success: Column) -> DataFrame:
    """``group, longest_streak, streak_start``: the most consecutive successes of each
    group in ``day``-then-``order`` sequence, and the day its earliest longest run began
    (0 and null when there is no success)."""
    upto = Window.partitionBy(group, day).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    rows = df.withColumn("ok", success).withColumn("f", F.sum(F.when(F.col("ok"), 0).otherwise(1)).over(upto))
    pieces = materialize(
        rows.groupBy(group, day, "f").agg(F.count_if("ok").alias("succ"), F.count(F.lit(1)).alias("size"))
    )
    chunks = pieces.groupBy(group, day).agg(
        F.sum("size").alias("n"),
        F.max("f").alias("fails"),
        F.max(F.when(F.col("f") == 0, F.col("succ"))).alias("lead"),
    )
    tail = pieces.join(chunks.select(group, day, "fails"), [group, day]).where(
        (F.col("fails") > 0) & (F.col("f") == F.col("fails"))
    ).select(group, day, F.col("succ").alias("trail"))
    inner = pieces.join(chunks.select(group, day, "fails"), [group, day]).where(
        (F.col("f") > 0) & (F.col("f") < F.col("fails"))
    ).groupBy(group, day).agg(F.max("succ").alias("len"))

    summary = chunks.join(tail, [group, day], "left")
    broken = F.col("fails") > 0
    prefix = F.when(broken, F.coalesce(F.col("lead"), F.lit(0))).otherwise(F.col("n"))
    suffix = F.when(broken, F.coalesce(F.col("trail"), F.lit(0))).otherwise(F.col("n"))
    by_day = Window.partitionBy(group).orderBy(day).rowsBetween(Window.unboundedPreceding, 0)
    seg = materialize(
        summary.withColumn("g", F.sum(F.when(broken, 1).otherwise(0)).over(by_day)).select(
            group, day, "g", broken.alias("broken"), prefix.alias("prefix"), suffix.alias("suffix"), "n"
        )
    )
    # A broken chunk ends segment g-1 with its prefix and opens segment g with its suffix;
    # a chunk without failures lies wholly inside its segment.
    parts = (
        seg.where("broken").select(group, (F.col("g") - 1).alias("g"), F.col("prefix").alias("len"), day)
        .unionByName(seg.where("broken").select(group, "g", F.col("suffix").alias("len"), day))
        .unionByName(seg.where(~F.col("broken")).select(group, "g", F.col("n").alias("len"), day))
    )
    segments = parts.groupBy(group, "g").agg(
        F.sum("len").alias("len"), F.min(F.when(F.col("len") > 0, F.col(day))).alias("start")
    ).select(group, "len", "start")
    candidates = materialize(segments.unionByName(inner.select(group, "len", F.col(day).alias("start"))))
    best = candidates.groupBy(group).agg(F.max("len").alias("m"))
    starts = candidates.join(best, group).where((F.col("len") == F.col("m")) & (F.col("m") > 0)).groupBy(group).agg(
        F.min("start").alias("streak_start")
    )
    return best.join(starts, group, "left").select(
        group, F.coalesce("m", F.lit(0)).cast("int").alias("longest_streak"), "streak_start"
    )
