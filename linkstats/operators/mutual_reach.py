"""Groups of nodes that lead to each other both ways."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkstats.operators.graph import _cut, connected_components


def _passed_through(links: DataFrame) -> DataFrame:
    """The links that can be part of a way back: something leads to their source, and their
    target leads on."""
    entered = links.select(F.col("dst").alias("src")).distinct()
    left = links.select(F.col("src").alias("dst")).distinct()
    return links.join(entered, "src", "left_semi").join(left, "dst", "left_semi").select("src", "dst")


def mutual_groups(links: DataFrame, nodes: DataFrame) -> DataFrame:
    """``id, group_id, size`` of every node: the smallest id of its group, and how many it has.

    Two nodes are in one group if each can be reached from the other along ``links``, the
    distinct pairs ``src, dst`` of different nodes. In each round every node learns the smallest
    id that leads to it and the smallest that it leads to. Where both are the same id, the
    node belongs to the group of that id. The members of any other group agree in both, so
    only links between nodes that do are followed further. The smallest id of each such part
    finds its group in the next round, which makes the rounds few."""
    found = None
    while True:
        links = _cut(_passed_through(links))
        if links.isEmpty():
            break
        back = links.select(F.col("dst").alias("src"), F.col("src").alias("dst"))
        open_nodes = links.select(F.col("src").alias("id")).union(links.select("dst")).distinct()
        first_before = connected_components(links, open_nodes).withColumnRenamed("component", "before")
        first_after = connected_components(back, open_nodes).withColumnRenamed("component", "after")
        labels = _cut(first_before.join(first_after, "id"))
        settled = labels.where("before = after").select("id", F.col("before").alias("group_id"))
        found = settled if found is None else found.unionByName(settled)
        rest = labels.where("before <> after")
        end = lambda name: rest.select(F.col("id").alias(name), "before", "after")
        links = links.join(end("src"), "src").join(end("dst"), ["dst", "before", "after"]).select("src", "dst")
    alone = F.col("id").alias("group_id")
    grouped = nodes.select("id", alone) if found is None else nodes.join(found, "id", "left").select("id", F.coalesce("group_id", "id").alias("group_id"))
    sizes = grouped.groupBy("group_id").agg(F.count("*").alias("size"))
    return grouped.join(sizes, "group_id").select("id", "group_id", "size")
