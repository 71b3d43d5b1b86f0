"""The strongest ties that still hold a graph together."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkstats.operators.graph import _cut, _Rounds


def _roots(pointers: DataFrame) -> DataFrame:
    """``group, root`` at the end of each group's chain of pointers ``group, next``. Two groups
    that point at each other meet at the smaller one."""
    rounds = _Rounds(pointers.sparkSession, "backbone-roots")
    back = pointers.select(F.col("group").alias("next"), F.col("next").alias("back"))
    first = F.when((F.col("back") == F.col("group")) & (F.col("group") < F.col("next")), F.col("group")).otherwise(F.col("next"))
    roots = rounds.keep(pointers.join(back, "next").select("group", first.alias("root")))
    while True:
        farther = roots.select(F.col("group").alias("root"), F.col("root").alias("farther"))
        moved = rounds.keep(roots.join(farther, "root").select("group", F.col("farther").alias("root"), (F.col("farther") != F.col("root")).alias("moved")))
        roots = moved.drop("moved")
        if moved.where("moved").isEmpty():
            return roots


def spanning_forest(pairs: DataFrame) -> DataFrame:
    """``a, b, weight``: the pairs of a spanning forest of the greatest total weight.

    ``pairs`` lists every pair ``a < b`` once. Of equal weights the smaller ``a``, then the smaller
    ``b``, comes first, which makes the forest unique. In each round every group of nodes
    picks its strongest way out, and the groups so joined become one; at least half of them
    disappear, so the rounds grow with the logarithm of the nodes. Between two groups only the
    strongest pair is kept, and so even a group of most nodes has few rows."""
    rounds = _Rounds(pairs.sparkSession, "backbone")
    place = F.struct((-F.col("weight")).alias("w"), "a", "b").alias("place")
    links = rounds.keep(pairs.select(F.col("a").alias("x"), F.col("b").alias("y"), place))
    chosen = []
    while not links.isEmpty():
        ways = links.select(F.col("x").alias("group"), "place", F.col("y").alias("next")).unionByName(
            links.select(F.col("y").alias("group"), "place", F.col("x").alias("next")))
        best = _cut(ways.groupBy("group").agg(F.min(F.struct("place", "next")).alias("way")).select("group", "way.*"))
        chosen.append(best.select("place").distinct())
        roots = _roots(best.select("group", "next"))
        end = lambda name: roots.select(F.col("group").alias(name), F.col("root").alias(f"{name}_root"))
        joined = links.join(end("x"), "x").join(end("y"), "y").where("x_root <> y_root")
        low, high = F.least("x_root", "y_root"), F.greatest("x_root", "y_root")
        links = rounds.keep(joined.groupBy(low.alias("x"), high.alias("y")).agg(F.min("place").alias("place")))
    negated: Column = -F.col("place.w")
    forest = pairs.limit(0).select("a", "b", "weight")
    for picked in chosen:
        forest = forest.unionByName(picked.select("place.a", "place.b", negated.alias("weight")))
    return forest
