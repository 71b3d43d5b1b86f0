"""The edge table of a graph loop stays where it is, and hubs are spread over slices."""

import re

from pyspark.sql import functions as F

from linkstats.operators.graph import _Edges, both_directions, connected_components, core_numbers


def star(spark, leaves):
    """One hub linked to every leaf."""
    return spark.range(1, leaves + 1).select(F.lit(0).cast("bigint").alias("a"), F.col("id").alias("b"))


def test_rounds_shuffle_only_the_node_table(spark):
    edges = _Edges(both_directions(star(spark, 50)), slice_rows=20)
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        sent = edges.send(spark.range(51).select("id", F.col("id").alias("label")))
        plan = sent._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert len(re.findall(r"Exchange hashpartitioning", plan)) == 1, plan
    assert sent.count() == 100


def test_hub_edges_are_dealt_to_slices(spark):
    edges = _Edges(both_directions(star(spark, 1000)), slice_rows=100)
    sizes = [r["count"] for r in edges.table.where("src = 0").groupBy("slice").count().collect()]
    assert len(sizes) == 10 and max(sizes) < 200
    assert edges.table.where("src > 0 and slice > 0").isEmpty()


def test_star_is_one_component_of_core_one(spark):
    und, nodes = star(spark, 30), spark.range(32).select("id")
    parts = dict(map(tuple, connected_components(both_directions(und), nodes).collect()))
    assert parts == {i: 0 for i in range(31)} | {31: 31}
    assert dict(map(tuple, core_numbers(und, nodes).collect())) == {i: 1 for i in range(31)} | {31: 0}
