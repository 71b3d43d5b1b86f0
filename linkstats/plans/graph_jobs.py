"""Graph jobs over the co-appearance graph of ``graph_lines``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkstats.operators import graph as G
from linkstats.operators.backbone import spanning_forest
from linkstats.operators.betweenness import betweenness
from linkstats.operators.mutual_reach import mutual_groups
from linkstats.plans.sql_common import EDGES, with_ctes
from linkstats.sources.tables import read_table

START_HERO = 100000001
TARGET_HERO = 100000040
TOP_PAIRS = 100


def _lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "graph_lines").select("value")


def edge_list(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Directed (src, dst) pairs as listed, self-loops included, with multiplicity."""
    return G.weighted_edges(_lines(spark, tables_dir))


EDGE_LIST_SQL = with_ctes(EDGES) + "\nSELECT src, dst, count(*)::BIGINT AS weight FROM dir_edges GROUP BY 1, 2"


def distinct_neighbor_degree(spark: SparkSession, tables_dir: str) -> DataFrame:
    """True degree of each source: distinct other heroes listed with it, and its lines."""
    return G.distinct_neighbor_degree(_lines(spark, tables_dir))


DISTINCT_NEIGHBOR_DEGREE_SQL = with_ctes(EDGES) + """
SELECT s.src AS id, coalesce(d.degree, 0)::BIGINT AS degree, s.lines
FROM (SELECT src, count(*)::BIGINT AS lines FROM sources GROUP BY 1) s
LEFT JOIN (SELECT src, count(DISTINCT dst) AS degree FROM dir_edges WHERE src <> dst GROUP BY 1) d USING (src)"""


def undirected_degree(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Degree in the symmetric graph, heroes only listed as neighbours included."""
    return G.undirected_degree(G.undirected_edges(_lines(spark, tables_dir)))


UNDIRECTED_DEGREE_SQL = with_ctes(EDGES) + """
SELECT id, count(*)::BIGINT AS degree FROM (SELECT a AS id FROM und UNION ALL SELECT b FROM und) GROUP BY 1"""


def top_pairs(spark: SparkSession, tables_dir: str, k: int = TOP_PAIRS) -> DataFrame:
    """The k hero pairs listed together most often (both directions summed)."""
    return G.top_pairs(_lines(spark, tables_dir), k)


TOP_PAIRS_SQL = with_ctes(EDGES) + f"""
SELECT row_number() OVER (ORDER BY weight DESC, a, b)::INTEGER AS rank, a, b, weight FROM (
  SELECT least(src, dst) AS a, greatest(src, dst) AS b, count(*)::BIGINT AS weight
  FROM dir_edges WHERE src <> dst GROUP BY 1, 2)
ORDER BY weight DESC, a, b LIMIT {TOP_PAIRS}"""


def _adjacency(spark: SparkSession, tables_dir: str) -> DataFrame:
    return G.both_directions(G.undirected_edges(_lines(spark, tables_dir)))


def _graph(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    """(undirected pairs, nodes) from one parse of the usable lines."""
    tokens = G.parsed_tokens(_lines(spark, tables_dir))
    return G.undirected_of(tokens), G.nodes_of(tokens)


def degrees_of_separation(spark: SparkSession, tables_dir: str, start: int = START_HERO) -> DataFrame:
    """Hop distance from ``start`` to every reachable hero."""
    return G.bfs_hops(_adjacency(spark, tables_dir), start)


def separation_frontier_sizes(spark: SparkSession, tables_dir: str, start: int = START_HERO) -> DataFrame:
    """How many heroes lie at each hop distance from ``start``."""
    hops = G.bfs_hops(_adjacency(spark, tables_dir), start)
    return hops.groupBy("hops").agg(F.count(F.lit(1)).alias("heroes"))


def shortest_hops_between(spark: SparkSession, tables_dir: str, start: int = START_HERO,
                          target: int = TARGET_HERO) -> DataFrame:
    """Degrees of separation between two heroes (null when unconnected or unknown)."""
    if start == target:
        return spark.createDataFrame([(start, target, 0)], "start bigint, target bigint, hops int")
    adj = _adjacency(spark, tables_dir)
    hops = G.bfs_hops(adj, start, stop_at=target)
    found = hops.where(F.col("id") == F.lit(target)).select("hops")
    row = spark.createDataFrame([(start, target)], "start bigint, target bigint")
    return row.join(found, how="left").select("start", "target", F.col("hops").cast("int"))


def connected_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every hero labelled with the smallest id of its connected component."""
    return G.components_of_lines(_lines(spark, tables_dir))


def hero_pagerank(spark: SparkSession, tables_dir: str) -> DataFrame:
    """PageRank (damping 0.85) over distinct directed co-appearance edges."""
    tokens = G.parsed_tokens(_lines(spark, tables_dir))
    return G.pagerank(G.directed_of(tokens), G.nodes_of(tokens))


def triangle_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Triangles through each hero in the undirected graph."""
    und, nodes = _graph(spark, tables_dir)
    return G.triangle_counts(und, nodes)


TRIANGLE_COUNTS_SQL = with_ctes(EDGES) + """
, tri AS (SELECT e1.a AS x, e1.b AS y, e2.b AS z FROM und e1 JOIN und e2 ON e1.b = e2.a JOIN und e3 ON e3.a = e1.a AND e3.b = e2.b),
per AS (SELECT id, count(*) AS t FROM (SELECT x AS id FROM tri UNION ALL SELECT y FROM tri UNION ALL SELECT z FROM tri) GROUP BY 1)
SELECT nodes.id, coalesce(t, 0)::BIGINT AS triangles FROM nodes LEFT JOIN per USING (id)"""


def clustering_coefficient(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Local clustering coefficient of every hero."""
    und, nodes = _graph(spark, tables_dir)
    return G.clustering_coefficient(und, nodes)


CLUSTERING_COEFFICIENT_SQL = with_ctes(EDGES) + """
, tri AS (SELECT e1.a AS x, e1.b AS y, e2.b AS z FROM und e1 JOIN und e2 ON e1.b = e2.a JOIN und e3 ON e3.a = e1.a AND e3.b = e2.b),
per AS (SELECT id, count(*) AS t FROM (SELECT x AS id FROM tri UNION ALL SELECT y FROM tri UNION ALL SELECT z FROM tri) GROUP BY 1),
deg AS (SELECT id, count(*) AS d FROM (SELECT a AS id FROM und UNION ALL SELECT b FROM und) GROUP BY 1)
SELECT nodes.id, coalesce(d, 0)::BIGINT AS degree, coalesce(t, 0)::BIGINT AS triangles,
       CASE WHEN d >= 2 THEN 2.0 * coalesce(t, 0) / (d * (d - 1)) END AS coefficient
FROM nodes LEFT JOIN per USING (id) LEFT JOIN deg USING (id)"""


def k_core_numbers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Core number of every hero."""
    und, nodes = _graph(spark, tables_dir)
    return G.core_numbers(und, nodes)


def hero_communities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Communities of dense co-appearance by label propagation, with community sizes."""
    und, nodes = _graph(spark, tables_dir)
    labels = G.label_propagation(G.both_directions(und), nodes)
    sizes = labels.groupBy("community").agg(F.count(F.lit(1)).alias("size"))
    return labels.join(sizes, "community").select("id", "community", "size")


def approx_two_hop_reach(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact neighbours and estimated distinct heroes within two hops, for every hero."""
    und, nodes = _graph(spark, tables_dir)
    return G.approx_two_hop_reach(und, nodes)


def hero_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per hero of the graph: smallest name, lines it starts and their tokens
    (every line whose id is that number, '07' and '7' alike), true degree, component and
    core number; the dimension table that dashboards join to."""
    from linkstats.functions.lines import line_id, line_tokens, numeric_key
    from linkstats.operators.connections import parse_names, smallest_names

    und, nodes = _graph(spark, tables_dir)
    lines = read_table(spark, tables_dir, "graph_lines")
    per_key = lines.select(numeric_key(line_id("value")).alias("id"), line_tokens("value").alias("tokens")).where(
        F.col("id").isNotNull()
    ).groupBy("id").agg(F.count(F.lit(1)).alias("lines"), F.sum("tokens").alias("connections"))
    names = smallest_names(parse_names(read_table(spark, tables_dir, "name_lines"))).withColumnRenamed("nkey", "id")
    degree = G.undirected_degree(und)
    component = G.components_of_lines(lines)
    core = G.core_numbers(und, nodes)
    return (
        nodes.join(names, "id", "left").join(per_key, "id", "left").join(degree, "id", "left")
        .join(component, "id", "left").join(core, "id", "left")
        .select(
            "id", "name",
            F.coalesce("lines", F.lit(0)).cast("bigint").alias("lines"),
            F.coalesce("connections", F.lit(0)).cast("bigint").alias("connections"),
            F.coalesce("degree", F.lit(0)).cast("bigint").alias("degree"),
            "component", "core",
        )
    )


def graph_distance_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """About how many pairs of heroes are within each number of hops, over the whole graph."""
    return G.distance_distribution(G.undirected_edges(_lines(spark, tables_dir)))


def hero_betweenness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much every hero connects the rest: its share of the shortest ways between others."""
    return betweenness(G.undirected_edges(_lines(spark, tables_dir)))


def strongest_backbone(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The fewest, strongest pairs that still connect all heroes; a pair weighs as much as the
    times one of its heroes is listed under the other."""
    return spanning_forest(G.pair_weights(_lines(spark, tables_dir)))


def mutual_reach_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Heroes that lead to each other both ways when listings are followed from the first hero of
    a line to the others."""
    tokens = G.parsed_tokens(_lines(spark, tables_dir))
    return mutual_groups(G.directed_of(tokens), G.nodes_of(tokens))
