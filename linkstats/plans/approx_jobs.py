"""Approximate counts for dashboards: cheap single-pass sketches over the whole data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkstats.operators import connections as C
from linkstats.operators import documents as D
from linkstats.operators import graph as G
from linkstats.operators import sketches as S
from linkstats.sources.tables import read_table

APPROX_PERCENTS = [50, 90, 99]
# Report heroes listed at least this share of all neighbour tokens. Heroes at 0.1% or
# more must be reported and none under 0.05%; the midpoint keeps clear of both edges.
HEAVY_SUPPORT = 0.00075


def _lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "graph_lines").select("value")


def approx_distinct_neighbors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct co-stars (other than itself) of every source hero."""
    arr = G.usable_lines(_lines(spark, tables_dir))
    e = arr.select(
        F.get("arr", 0).cast("bigint").alias("src"),
        F.explode_outer(F.slice("arr", 2, F.size("arr"))).alias("d"),
    ).select("src", F.col("d").cast("bigint").alias("dst"))
    others = e.select("src", F.when(F.col("dst") != F.col("src"), F.col("dst")).alias("dst"))
    return S.approx_distinct_per_key(others, "src", "dst").withColumnRenamed("src", "id")


def approx_connection_percentiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate percentiles 50, 90, 99 of per-hero connection totals."""
    totals = C.node_totals(read_table(spark, tables_dir, "graph_lines"))
    return S.approx_percentiles(totals, "connections", APPROX_PERCENTS)


def approx_heavy_neighbors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Heroes listed as a co-star most often, with their listing counts."""
    e = G.directed_edges(_lines(spark, tables_dir))
    return S.heavy_hitters(e.select(F.col("dst").alias("id")), "id", HEAVY_SUPPORT)


def approx_distinct_heroes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated number of distinct heroes on usable lines, as source or neighbour."""
    arr = G.usable_lines(_lines(spark, tables_dir))
    ids = arr.select(F.explode("arr").alias("t")).select(F.col("t").cast("bigint").alias("id"))
    return S.approx_distinct(ids, "id", rsd=0.005)


def approx_users_per_city(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct users per address city key."""
    users = D.valid_users(read_table(spark, tables_dir, "user_docs"))
    keyed = D.user_addresses(users).select(D.city_key().alias("city"), "id").where(F.col("city").isNotNull())
    return S.approx_distinct_per_key(keyed, "city", "id")
