"""Graph algorithms over the edge reading of adjacency lines, as DataFrame iterations.

Only *usable* lines take part: after trimming edge spaces they are non-empty and hold
only digits and spaces; the first number links to every later one. Every algorithm is
a loop of joins and aggregations on the executors; the driver only decides when to stop,
from one small action per round. Iterations cut their lineage with ``checkpoint()`` into
the session's checkpoint folder, so a lost executor recomputes one round, not the loop.
The edge table of a loop is shuffled once, before the first round (see :class:`_Edges`);
each round moves only the small per-node table. Loops of many rounds over all nodes keep their
links as arrays instead (see :mod:`linkstats.operators.neighbourhoods`).

Hub heroes linked to most others are the main hazard. Aggregations keyed by node always
run a partial aggregation before the shuffle, a hub's edges are dealt to several slices,
and no step materialises the pairs of a node's neighbours.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from linkstats.functions.lines import edge_tokens, is_usable_edge_line
from linkstats.operators import balls
from linkstats.operators.neighbourhoods import Neighbourhoods, lowered_core, most_frequent_label, next_rank, totals
from linkstats.operators.triangles import triangles_of_links
from linkstats.session import checkpoint_root, fresh_dir
from linkstats.sources.sinks import delete_path


def _cut(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder and drop its lineage."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


class _Edges:
    """``src, dst`` rows that every round of a loop joins on ``src``, shuffled once.

    The table is hash-partitioned on its join key and checkpointed with adaptive execution
    off: only then does the checkpoint keep that partitioning, so that later joins move the
    other side alone. As adaptive execution cannot split a hub without a shuffle, the edges
    of a node with more than ``slice_rows`` of them are dealt to several slices, and what
    the node sends goes to each slice. There is at most one such node per ``slice_rows``
    edges, which bounds the table of hubs that is broadcast."""

    def __init__(self, edges: DataFrame, slice_rows: int = 1_000_000):
        conf = edges.sparkSession.conf
        edges = _cut(edges)
        self.degrees = edges.groupBy(F.col("src").alias("id")).agg(F.count(F.lit(1)).alias("degree"))
        slices = F.ceil(F.col("degree") / slice_rows).cast("int").alias("slices")
        self.hubs = _cut(self.degrees.where(F.col("degree") > slice_rows).select("id", slices))
        place = F.pmod(F.xxhash64("dst"), F.coalesce("slices", F.lit(1))).cast("int").alias("slice")
        sliced = edges.join(F.broadcast(self.hubs), edges["src"] == self.hubs["id"], "left").select("src", place, "dst")
        adaptive = conf.get("spark.sql.adaptive.enabled")
        conf.set("spark.sql.adaptive.enabled", "false")
        try:
            self.table = _cut(sliced.repartition(int(conf.get("spark.sql.shuffle.partitions")), "src", "slice"))
        finally:
            conf.set("spark.sql.adaptive.enabled", adaptive)

    def send(self, values: DataFrame) -> DataFrame:
        """For every edge whose source is an ``id`` of ``values``: ``dst`` as ``id``, with
        the further columns of ``values``."""
        every_slice = F.explode(F.sequence(F.lit(0), F.coalesce("slices", F.lit(1)) - 1)).alias("slice")
        carried = [c for c in values.columns if c != "id"]
        spread = values.join(F.broadcast(self.hubs), "id", "left").select(F.col("id").alias("src"), *carried, every_slice)
        return self.table.join(spread, ["src", "slice"]).select(F.col("dst").alias("id"), *carried)


class _Rounds:
    """Per-round node tables of an iterative algorithm, written as Parquet under the
    shared checkpoint folder. Parquet gives the planner exact sizes, and a round's table
    is deleted once the round after next has been written, so disk use stays at two
    rounds however long the loop runs."""

    def __init__(self, spark, purpose: str):
        self.spark = spark
        self.root = fresh_dir(spark, purpose)
        self.paths: list[str] = []

    def keep(self, df: DataFrame) -> DataFrame:
        path = f"{self.root}/round-{len(self.paths)}"
        df.write.parquet(path)
        self.paths.append(path)
        if len(self.paths) > 2:
            delete_path(self.spark, self.paths[-3])
        return self.spark.read.parquet(path)


def _once(pairs: DataFrame) -> DataFrame:
    """Each row of two ids once. Pairs seldom repeat within one file, so they are dealt by both
    ids first: a task then holds its share of the pairs, not all pairs of a large file."""
    return pairs.repartition(*pairs.columns).distinct()


def usable_lines(lines: DataFrame, value: str = "value") -> DataFrame:
    """``arr``: the numbers of every usable line, as strings, first one the source."""
    return lines.where(is_usable_edge_line(value)).select(edge_tokens(value).alias("arr"))


def line_sources(lines: DataFrame, value: str = "value") -> DataFrame:
    """``src`` of every usable line, repeated lines repeated."""
    return usable_lines(lines, value).select(F.get("arr", 0).cast("bigint").alias("src"))


def directed_edges(lines: DataFrame, value: str = "value") -> DataFrame:
    """``src, dst`` for every listed neighbour of every usable line, with multiplicity."""
    arr = usable_lines(lines, value)
    return arr.select(
        F.get("arr", 0).cast("bigint").alias("src"),
        F.explode(F.slice("arr", 2, F.size("arr"))).alias("d"),
    ).select("src", F.col("d").cast("bigint").alias("dst"))


def parsed_tokens(lines: DataFrame, value: str = "value") -> DataFrame:
    """``src, pos, dst``: every number of every usable line with its position, parsed once
    and materialised, so nodes and edges come from one pass over the text."""
    arr = usable_lines(lines, value)
    exploded = arr.select(F.get("arr", 0).cast("bigint").alias("src"), F.posexplode("arr").alias("pos", "t"))
    return _cut(exploded.select("src", "pos", F.col("t").cast("bigint").alias("dst")))


def nodes_of(tokens: DataFrame) -> DataFrame:
    """Every hero of the parsed lines, as source or neighbour."""
    return tokens.select(F.col("dst").alias("id")).distinct()


def undirected_of(tokens: DataFrame) -> DataFrame:
    """Each unordered pair of distinct linked heroes of the parsed lines once."""
    e = tokens.where((F.col("pos") > 0) & (F.col("src") != F.col("dst")))
    return _once(e.select(F.least("src", "dst").alias("a"), F.greatest("src", "dst").alias("b")))


def directed_of(tokens: DataFrame) -> DataFrame:
    """Distinct directed pairs (src, dst) without self-loops of the parsed lines."""
    return _once(tokens.where((F.col("pos") > 0) & (F.col("src") != F.col("dst"))).select("src", "dst"))


def weighted_edges(lines: DataFrame, value: str = "value") -> DataFrame:
    """``src, dst, weight``: distinct listed pairs (self-loops kept) and their count."""
    return directed_edges(lines, value).groupBy("src", "dst").agg(F.count(F.lit(1)).alias("weight"))


def undirected_edges(lines: DataFrame, value: str = "value") -> DataFrame:
    """``a < b``: each unordered pair of distinct linked heroes once."""
    e = directed_edges(lines, value).where(F.col("src") != F.col("dst"))
    return _once(e.select(F.least("src", "dst").alias("a"), F.greatest("src", "dst").alias("b")))


def both_directions(und: DataFrame) -> DataFrame:
    """``src, dst`` adjacency with each undirected pair in both directions."""
    return und.select(F.col("a").alias("src"), F.col("b").alias("dst")).unionByName(
        und.select(F.col("b").alias("src"), F.col("a").alias("dst"))
    )


def graph_nodes(lines: DataFrame, value: str = "value") -> DataFrame:
    """``id`` of every hero on a usable line, as source or neighbour."""
    arr = usable_lines(lines, value)
    return arr.select(F.explode("arr").alias("t")).select(F.col("t").cast("bigint").alias("id")).distinct()


def distinct_neighbor_degree(lines: DataFrame) -> DataFrame:
    """Per source: distinct neighbours other than itself, and its number of usable lines."""
    per_line = line_sources(lines).groupBy("src").agg(F.count(F.lit(1)).alias("lines"))
    e = directed_edges(lines).where(F.col("src") != F.col("dst"))
    deg = _once(e).groupBy("src").agg(F.count(F.lit(1)).alias("degree"))
    return per_line.join(deg, "src", "left").select(
        F.col("src").alias("id"), F.coalesce("degree", F.lit(0)).cast("bigint").alias("degree"), "lines"
    )


def undirected_degree(und: DataFrame) -> DataFrame:
    """Number of unordered pairs containing each hero."""
    ends = und.select(F.col("a").alias("id")).unionByName(und.select(F.col("b").alias("id")))
    return ends.groupBy("id").agg(F.count(F.lit(1)).alias("degree"))


def pair_weights(lines: DataFrame) -> DataFrame:
    """``a < b, weight``: every unordered pair and how often one is listed under the other."""
    e = directed_edges(lines).where(F.col("src") != F.col("dst"))
    return e.groupBy(F.least("src", "dst").alias("a"), F.greatest("src", "dst").alias("b")).agg(F.count(F.lit(1)).alias("weight"))


def top_pairs(lines: DataFrame, k: int = 100) -> DataFrame:
    """The k unordered pairs listed together most often, ranked by weight, a, b."""
    pairs = pair_weights(lines)
    order = [F.col("weight").desc(), F.col("a").asc(), F.col("b").asc()]
    top = pairs.orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), "a", "b", "weight")


# Traversals ---------------------------------------------------------------------------


def bfs_hops(adj: DataFrame, start: int, stop_at: int | None = None) -> DataFrame:
    """``id, hops``: breadth-first distance from ``start`` over the ``src, dst`` adjacency.

    The adjacency is materialised once; each round joins the newest frontier to it and
    removes visited nodes with an anti join, one checkpointed job per round. It stops
    when the frontier is empty, or once ``stop_at`` is reached.
    """
    spark = adj.sparkSession
    edges = _Edges(adj)
    frontier = _cut(spark.createDataFrame([(int(start), 0)], "id bigint, hops int"))
    levels = [frontier]
    hops = 0
    while True:
        hops += 1
        visited = levels[0].select("id")
        for level in levels[1:]:
            visited = visited.unionByName(level.select("id"))
        reached = edges.send(frontier.select("id")).distinct()
        fresh = _cut(reached.join(visited, "id", "left_anti").withColumn("hops", F.lit(hops)))
        if fresh.isEmpty():
            break
        levels.append(fresh)
        if stop_at is not None and not fresh.where(F.col("id") == F.lit(int(stop_at))).isEmpty():
            break
        frontier = fresh
    result = levels[0]
    for level in levels[1:]:
        result = result.unionByName(level)
    return result


def connected_components(adj: DataFrame, nodes: DataFrame) -> DataFrame:
    """``id, component``: the smallest id of each node's component.

    Min-label propagation with pointer jumping: every round each node takes the
    smallest label among itself and its neighbours, then the label of its label. The
    jump makes the number of rounds grow with the log of the diameter on paths. Only nodes
    whose label changed in the last round offer it to their neighbours.
    """
    edges = _Edges(adj)
    rounds = _Rounds(adj.sparkSession, "components")
    labels = senders = rounds.keep(nodes.select("id", F.col("id").alias("label")))
    while True:
        best = labels.unionByName(edges.send(senders)).groupBy("id").agg(F.min("label").alias("label"))
        hop = best.select(F.col("id").alias("lid"), F.col("label").alias("l2"))
        jumped = best.join(hop, best["label"] == hop["lid"], "left").select(
            "id", F.least("label", F.coalesce("l2", "label")).alias("label")
        )
        with_old = jumped.join(labels.withColumnRenamed("label", "old"), "id")
        new = rounds.keep(with_old)
        senders = new.where(F.col("label") < F.col("old")).select("id", "label")
        labels = new.drop("old")
        if senders.isEmpty():
            return labels.select("id", F.col("label").alias("component"))


def _joined(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Every id in ``a`` or ``b`` once, and the smallest id that the links ``a, b`` join it to."""
    ids, at = np.unique(np.concatenate((a, b)), return_inverse=True)
    x, y = at[: len(a)], at[len(a) :]
    root = np.arange(len(ids))
    while True:
        x, y = root[x], root[y]
        apart = x != y
        if not apart.any():
            return ids, ids[root]
        x, y = x[apart], y[apart]
        np.minimum.at(root, np.maximum(x, y), np.minimum(x, y))
        while (root[root] != root).any():
            root = root[root]


def contracted(links: DataFrame, at_once: int = 4_000_000) -> DataFrame:
    """``src, dst``: fewer links that join the same ids as ``links`` (``src, dst``, repeats and
    links of an id to itself allowed). Every id is a ``src``.

    Each task replaces the links it has read by one from each id to the smallest that it is
    joined to, and passes them on once they no longer shrink to half of ``at_once``."""

    def rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held, size = [], 0
        for batch in batches:
            held.append((batch["src"].to_numpy(), batch["dst"].to_numpy()))
            size += len(batch)
            if size >= at_once:
                held = [_joined(*map(np.concatenate, zip(*held, strict=True)))]
                size = len(held[0][0])
                if size > at_once // 2:
                    yield pd.DataFrame({"src": held[0][0], "dst": held[0][1]})
                    held, size = [], 0
        if held:
            ids, roots = _joined(*map(np.concatenate, zip(*held, strict=True)))
            yield pd.DataFrame({"src": ids, "dst": roots})

    return links.select("src", "dst").mapInPandas(rows, "src bigint, dst bigint").distinct()


def components_of_lines(lines: DataFrame) -> DataFrame:
    """``id, component`` of every hero on a usable line: the smallest id of its component."""
    arr = usable_lines(lines)
    first = F.get("arr", 0).cast("bigint").alias("src")
    links = _cut(contracted(arr.select(first, F.explode("arr").alias("t")).select("src", F.col("t").cast("bigint").alias("dst"))))
    apart = links.where("src <> dst")
    both = apart.unionByName(apart.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
    return connected_components(both, links.select(F.col("src").alias("id")).distinct())


def pagerank(edges: DataFrame, nodes: DataFrame, damping: float = 0.85, tol: float = 1e-6,
             max_rounds: int = 500) -> DataFrame:
    """``id, rank``: stationary PageRank with uniform teleport and dangling mass spread.

    ``edges`` are distinct directed ``src, dst`` pairs without self-loops. Rounds stop
    when the largest relative change of any rank falls below ``tol``; ranks that have not
    settled after ``max_rounds`` are an error.
    """
    n = nodes.count()
    edges = _cut(edges)
    heard_by = edges.groupBy(F.col("src").alias("id")).agg(F.count(F.lit(1)).alias("given"))
    parts = Neighbourhoods(edges, nodes.join(heard_by, "id", "left").select("id", F.coalesce("given", F.lit(0)).alias("given")), "f8")
    rounds = _Rounds(edges.sparkSession, "pagerank")
    even = lambda part: np.full(len(part.nodes), 1.0 / max(n, 1))
    ranks = rounds.keep(parts.start(lambda part: (even(part), even(part) / np.maximum(part.given, 1), 0, even(part)[part.given == 0].sum())))
    for _ in range(max_rounds):
        dangling = totals(ranks)[1] or 0.0
        ranks = rounds.keep(parts.after(ranks, next_rank((1.0 - damping + damping * dangling) / max(n, 1), damping, tol)))
        if not totals(ranks)[0]:
            return parts.of_nodes(ranks, "rank", "double")
    raise RuntimeError(f"PageRank has not settled to {tol} within {max_rounds} rounds")


def triangles_and_degree(und: DataFrame, nodes: DataFrame) -> DataFrame:
    """``id, degree, triangles``: distinct neighbours and triangles through each node.

    Edges are oriented from the endpoint of lower (degree, id) to the higher one, so that no
    node has more than sqrt(2m) out-neighbours, and every triangle is found once, from its
    lowest corner (see :mod:`linkstats.operators.triangles`).
    """
    und = _cut(und)
    deg = undirected_degree(und)
    da = deg.select(F.col("id").alias("a"), F.col("degree").alias("da"))
    db = deg.select(F.col("id").alias("b"), F.col("degree").alias("db"))
    e = und.join(da.hint("merge"), "a").join(db.hint("merge"), "b")
    a_first = F.struct("da", "a") < F.struct("db", "b")
    oriented = e.select(
        F.when(a_first, F.col("a")).otherwise(F.col("b")).alias("u"),
        F.when(a_first, F.col("b")).otherwise(F.col("a")).alias("v"),
    )
    oriented = _cut(oriented)
    per_node = triangles_of_links(oriented).groupBy("id").agg(F.sum("triangles").alias("triangles"))
    return nodes.join(per_node.hint("merge"), "id", "left").join(deg.hint("merge"), "id", "left").select(
        "id",
        F.coalesce("degree", F.lit(0)).cast("bigint").alias("degree"),
        F.coalesce("triangles", F.lit(0)).cast("bigint").alias("triangles"),
    )


def triangle_counts(und: DataFrame, nodes: DataFrame) -> DataFrame:
    """``id, triangles``: triangles through each node (see :func:`triangles_and_degree`)."""
    return triangles_and_degree(und, nodes).select("id", "triangles")


def clustering_coefficient(und: DataFrame, nodes: DataFrame) -> DataFrame:
    """``id, degree, triangles, coefficient`` (2t / (d(d-1)) when d >= 2, else null)."""
    j = triangles_and_degree(und, nodes)
    d = F.col("degree")
    coef = F.when(d >= 2, F.lit(2.0) * F.col("triangles") / (d * (d - 1)))
    return j.select("id", "degree", "triangles", coef.alias("coefficient"))


def core_numbers(und: DataFrame, nodes: DataFrame) -> DataFrame:
    """``id, core``: the largest k whose k-core holds the node.

    Starts from each node's degree and repeatedly lowers it to the h-index of its
    neighbours' values, which converges to the core number.
    """
    parts = Neighbourhoods(_cut(both_directions(und)), nodes.select("id", F.lit(0).alias("given")), "i4")
    rounds = _Rounds(und.sparkSession, "k-core")
    core = rounds.keep(parts.start(lambda part: (np.diff(part.starts), np.diff(part.starts), 0, 0)))
    while True:
        core = rounds.keep(parts.after(core, lowered_core))
        if not totals(core)[0]:
            return parts.of_nodes(core, "core", "int")


def label_propagation(adj: DataFrame, nodes: DataFrame) -> DataFrame:
    """``id, community``: label propagation until no node wants another label.

    A node wants the label most frequent among its neighbours, the smallest on ties, but
    keeps its own if that is as frequent. Each round only a changing half of the nodes may
    move, so that neighbours do not swap labels for ever.
    """
    parts = Neighbourhoods(_cut(adj), nodes.select("id", F.xxhash64("id").alias("given")), "i8")
    rounds = _Rounds(adj.sparkSession, "label-propagation")
    labels = rounds.keep(parts.start(lambda part: (part.nodes, part.nodes, 0, 0)))
    turn = 0
    while True:
        labels = rounds.keep(parts.after(labels, most_frequent_label(turn)))
        if not totals(labels)[0]:
            return parts.of_nodes(labels, "community", "bigint")
        turn += 1


def approx_two_hop_reach(und: DataFrame, nodes: DataFrame, lg_k: int = 12) -> DataFrame:
    """``id, reach1, reach2``: exact distinct neighbours and an estimate of the distinct
    other nodes within two hops.

    Every node gets a HyperLogLog sketch of its closed neighbourhood; a node's two-hop set
    is the union of the sketches of itself and its neighbours. Data moved is one sketch
    per edge, so the cost grows with the number of edges, not with the pairs of a hub's
    neighbours that an exact count would need. ``lg_k`` sets the sketch size (relative
    error about 1.04 / sqrt(2 ** lg_k)).
    """
    closed = _Edges(both_directions(und).unionByName(nodes.select(F.col("id").alias("src"), F.col("id").alias("dst"))))
    sketches = closed.table.groupBy(F.col("src").alias("id")).agg(F.hll_sketch_agg("dst", lg_k).alias("s"))
    unions = closed.send(sketches).groupBy("id").agg(F.hll_union_agg("s").alias("u"))
    deg = undirected_degree(und).withColumnRenamed("degree", "reach1")
    est = unions.select("id", (F.hll_sketch_estimate("u") - 1).alias("reach2"))
    return nodes.join(deg, "id", "left").join(est, "id", "left").select(
        "id", F.coalesce("reach1", F.lit(0)).cast("bigint").alias("reach1"),
        F.greatest(F.coalesce("reach2", F.lit(0)), F.coalesce("reach1", F.lit(0))).cast("bigint").alias("reach2"),
    )


def distance_distribution(und: DataFrame) -> DataFrame:
    """``hops, pairs_within``: about how many unordered pairs of different nodes are at most
    1, 2, 3, ... hops apart, until no further pair is reached.

    Every node has a sketch of the nodes within the current distance (see
    :mod:`linkstats.operators.balls`), and a round merges the sketches of its neighbours into it.
    Only one total per round reaches the driver. The first row is exact, and no row is below the
    one before."""
    und = _cut(und)
    links = both_directions(und)
    nodes = links.select(F.col("src").alias("id")).distinct()
    parts = balls.sketched(links, nodes)
    rounds = _Rounds(und.sparkSession, "distances")
    count, pairs = nodes.count(), und.count()
    within: list[tuple[int, int]] = []
    reached = rounds.keep(parts.start(balls.alone))
    while count and totals(reached := rounds.keep(parts.after(reached, balls.merged)))[0]:
        total = balls.sizes(parts, reached).agg(F.sum(F.round("size"))).first()[0]
        within.append((len(within) + 1, max(int(total - count) // 2, within[-1][1]) if within else pairs))
    return und.sparkSession.createDataFrame(within, "hops int, pairs_within bigint")
