"""Conversations as a tree of shared beginnings.

Every distinct sequence of first turns is a node below the sequence that is one turn
shorter; conversations that start alike share a path. Totals of whole subtrees are rolled up
by centroid decomposition: a component is split at its centroid, what lies at and below the
centroid is summed up once, and the sum is added to the nodes on the way from the centroid to
the component's top. Each split at least halves a component, so a chain of a million turns
takes twenty rounds, not a million.

Components too large for one task are split by joins over the whole table, all of them side
by side; the smaller ones are shared out among tasks and split there."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from linkstats.llm.rows import only, written
from linkstats.sources.tables import read_table

WORD = r"[^\x20\x09-\x0D]+"
#: Two independent hashes tell turns and sequences of turns apart.
SEEDS = (1, 2)


def numbered_turns(turns: DataFrame) -> DataFrame:
    """conv_id, part, place (from 1 in each conversation), words and the hashes ``t1`` and ``t2``
    of each turn, by turn, null first. Turns of equal number follow each other in the order
    of their hashes.

    Turns are sorted over all tasks, so a conversation of any length spreads over several
    parts; only the number of turns per conversation and part is summed up for the places."""
    spark = turns.sparkSession
    content = [F.coalesce(name, F.lit("")) for name in ("role", "text")]
    hashes = [F.xxhash64(F.lit(seed), *content).alias(f"t{seed}") for seed in SEEDS]
    rows = only(turns, conv_id="long", turn="long", role="string", text="string").where("conv_id is not null")
    rows = rows.select("conv_id", "turn", F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).alias("words"), *hashes)
    keys = ["conv_id", "turn", "t1", "t2"]
    ordered = rows.repartitionByRange(int(spark.conf.get("spark.sql.shuffle.partitions")), *keys).sortWithinPartitions(*keys)
    ordered = written(ordered.withColumns({"row": F.monotonically_increasing_id(), "part": F.spark_partition_id()}), "turns")
    runs = ordered.groupBy("conv_id", "part").agg(F.min("row").alias("first"), F.count("*").alias("n"))
    earlier = Window.partitionBy("conv_id").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    runs = runs.select("conv_id", "part", (F.col("first") - F.coalesce(F.sum("n").over(earlier), F.lit(0)) - 1).alias("before"))
    return ordered.join(runs, ["conv_id", "part"]).select("conv_id", "part", (F.col("row") - F.col("before")).alias("place"), "words", "t1", "t2")


def key(prefix: str, other: str | None = None) -> Column:
    """The key of a node, from one column for each hash."""
    column = lambda seed: F.col(f"{prefix}{seed}").bitwiseXOR(F.col(f"{other}{seed}")) if other else F.col(f"{prefix}{seed}")
    return F.struct(*(column(seed).alias(f"k{seed}") for seed in SEEDS))


def steps_of(turns: DataFrame, others: DataFrame) -> DataFrame:
    """Every node that a conversation passes, from the root down: conv_id, depth, words (of the
    last turn), node, parent and the conversation's length. ``others`` adds conversations that
    may have no turns.

    A node's key combines the hashes of its turns and their places by exclusive or, which is
    taken per part first and over a conversation's parts afterwards."""
    marks = [F.xxhash64("place", f"t{seed}").alias(f"m{seed}") for seed in SEEDS]
    marked = turns.select("conv_id", "part", F.col("place").alias("depth"), "words", *marks)
    whole = Window.partitionBy("conv_id")
    before = whole.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = marked.groupBy("conv_id", "part").agg(F.max("depth").alias("length"), *(F.bit_xor(f"m{s}").alias(f"x{s}") for s in SEEDS))
    earlier = [F.coalesce(F.bit_xor(f"x{s}").over(before), F.lit(0)).alias(f"b{s}") for s in SEEDS]
    parts = written(parts.select("conv_id", "part", F.max("length").over(whole).alias("length"), *earlier), "conversation-parts")
    so_far = Window.partitionBy("conv_id", "part").orderBy("depth").rowsBetween(Window.unboundedPreceding, 0)
    own = [F.bit_xor(f"m{s}").over(so_far).bitwiseXOR(F.col(f"b{s}")).alias(f"n{s}") for s in SEEDS]
    keyed = marked.join(parts, ["conv_id", "part"]).select("conv_id", "depth", "words", "length", *(f"m{s}" for s in SEEDS), *own)
    none = F.lit(0).cast("long")
    convs = parts.select("conv_id", "length").unionByName(others.select(F.col("conv_id").cast("long"), none.alias("length")).where("conv_id is not null"))
    root = convs.groupBy("conv_id").agg(F.max("length").alias("length")).select(
        "conv_id", none.alias("depth"), F.lit(0).alias("words"), F.struct(*(none.alias(f"k{s}") for s in SEEDS)).alias("node"),
        F.lit(None).cast("struct<k1:long,k2:long>").alias("parent"), "length")
    below = keyed.select("conv_id", "depth", "words", key("n").alias("node"), key("n", "m").alias("parent"), "length")
    return written(root.unionByName(below), "steps")


def digests(ends: DataFrame, span: int = 4096) -> DataFrame:
    """node and ends_sha256, the SHA-256 of the ids of the conversations that end there, in
    numerical order and joined by commas.

    Ids are joined in pieces of at most ``span`` neighbouring ones; a node's pieces then pass
    through the digest in order, one after the other, however many there are."""
    near = F.floor(F.col("conv_id") / span)
    pieces = ends.groupBy("node", near.alias("piece")).agg(F.array_join(F.array_sort(F.collect_list("conv_id")), ",").alias("ids"))

    def stream(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        node = digest = None
        for batch in batches:
            done = []
            for k1, k2, ids in zip(batch["k1"], batch["k2"], batch["ids"], strict=True):
                if (k1, k2) == node:
                    digest.update(b"," + ids.encode())
                    continue
                if node:
                    done.append((*node, digest.hexdigest()))
                node, digest = (k1, k2), hashlib.sha256(ids.encode())
            yield pd.DataFrame(done, columns=["k1", "k2", "ends_sha256"])
        if node:
            yield pd.DataFrame([(*node, digest.hexdigest())], columns=["k1", "k2", "ends_sha256"])

    pieces = pieces.select("node.*", "piece", "ids").repartition("k1", "k2").sortWithinPartitions("k1", "k2", "piece")
    return pieces.select("k1", "k2", "ids").mapInPandas(stream, "k1 long, k2 long, ends_sha256 string").select(F.struct("k1", "k2").alias("node"), "ends_sha256")


# Rollup -------------------------------------------------------------------------------


def split_in_memory(parents: np.ndarray, depths: np.ndarray, tops: np.ndarray, weights: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Sums of ``values`` over every node's subtree, for whole components.

    ``parents`` holds row numbers, or -1 above a top; ``tops`` a number for each component.
    ``weights`` are those of whole subtrees: positive, and falling from parent to child. All
    components are split at once, level by level."""
    children: list[list[int]] = [[] for _ in parents]
    open_nodes = []
    for i, p in enumerate(parents.tolist()):
        (children[p] if p >= 0 else open_nodes).append(i)
    order = []
    while open_nodes:  # from the top down, each subtree in one run
        order.append(open_nodes.pop())
        open_nodes += children[order[-1]]
    sums = np.zeros_like(values)
    weights = weights.copy()
    rows = np.array(order, np.int64)
    parts = tops[rows]
    rows = rows[np.argsort(parts, kind="stable")]
    parts = tops[rows]
    while len(rows):
        starts = np.flatnonzero(np.r_[True, parts[1:] != parts[:-1]])
        sizes = np.diff(np.r_[starts, len(rows)])
        of = np.repeat(np.arange(len(starts)), sizes)
        at = np.arange(len(rows))
        heavy = 2 * weights[rows] > weights[rows[starts]][of]  # the way from the top to the centroid
        centre = np.maximum.reduceat(np.where(heavy, at, -1), starts)
        outside = (at > centre[of]) & (depths[rows] <= depths[rows[centre]][of])
        end = np.minimum.reduceat(np.where(outside, at, len(rows)), starts)
        end = np.minimum(end, starts + sizes)
        below = (at >= centre[of]) & (at < end[of])
        sums[rows[heavy]] += np.add.reduceat(np.where(below[:, None], values[rows], 0), starts)[of[heavy]]
        weights[rows[heavy & (at != centre[of])]] -= weights[rows[centre]][of[heavy & (at != centre[of])]]
        # every child of the centroid starts a component; what is above stays together
        child = below & (parents[rows] == rows[centre][of])
        label = np.where(below, len(starts) + np.cumsum(child), of)
        kept = at != centre[of]
        order_now = np.argsort(label[kept], kind="stable")
        rows, parts = rows[kept][order_now], label[kept][order_now]
    return sums


def finish_in_memory(rows: DataFrame, names: list[str], most: int) -> DataFrame:
    """node and its sums, for a table of whole components of at most ``most`` nodes each. They
    are dealt to groups of about as many nodes, one group to a task."""
    groups = max(1, rows.count() // most)

    def finish(group: pd.DataFrame) -> pd.DataFrame:
        place = {node: i for i, node in enumerate(zip(group["k1"], group["k2"], strict=True))}
        parents = np.array([place.get(p, -1) for p in zip(group["p1"], group["p2"], strict=True)], np.int64)
        tops = group.groupby(["t1", "t2"]).ngroup().to_numpy()
        values, above = (group[[prefix + n for n in names]].to_numpy(np.int64) for prefix in ("", "sum_"))
        sums = above + split_in_memory(parents, group["depth"].to_numpy(), tops, group["weight"].to_numpy(), values)
        return pd.concat([group[["k1", "k2"]], pd.DataFrame(sums, columns=names, index=group.index)], axis=1)

    flat = rows.select("node.*", *(F.coalesce(f"parent.k{i}", F.lit(-1)).alias(f"p{i}") for i in SEEDS), F.col("top.k1").alias("t1"), F.col("top.k2").alias("t2"),
                       "depth", "weight", *names, *(f"sum_{n}" for n in names), F.pmod(F.xxhash64("top"), F.lit(groups)).alias("share"))
    kinds = ", ".join(["k1 long", "k2 long", *(f"{n} long" for n in names)])
    return flat.groupBy("share").applyInPandas(finish, kinds).select(F.struct("k1", "k2").alias("node"), *names)


def subtree_sums(nodes: DataFrame, steps: DataFrame, names: list[str], most: int = 20_000, reach: int = 100_000) -> DataFrame:
    """node and the sum of each column of ``names`` over the node's subtree, its top included.

    ``nodes`` has node, parent, depth, conv_id (any conversation that passes through it) and
    weight, which counts the conversations through every node of its subtree, and so falls from
    parent to child. ``steps`` lists the nodes that every conversation passes. Components of
    more than ``most`` nodes are split by joins; there is at most one centroid per ``most``
    nodes, which bounds what is broadcast. Rows of a long conversation are joined in stretches
    of ``reach`` depths."""
    stretch = F.floor(F.col("depth") / reach).alias("stretch")
    rows = nodes.select("node", "parent", "depth", "conv_id", stretch, "weight", *names, *(F.lit(0).cast("long").alias(f"sum_{n}") for n in names))
    columns = rows.columns
    rows = rows.withColumn("top", F.struct(F.lit(0).cast("long").alias("k1"), F.lit(0).cast("long").alias("k2")))
    done = []
    while True:
        rows = written(rows, "tree")
        large = rows.groupBy("top").agg(F.max("weight").alias("whole"), F.count("*").alias("nodes")).where(F.col("nodes") > most)
        large = written(large.select("top", "whole"), "large-components")
        if large.isEmpty():
            break
        done.append(finish_in_memory(rows.join(F.broadcast(large), "top", "left_anti"), names, most))
        split = rows.join(F.broadcast(large), "top").withColumn("heavy", 2 * F.col("weight") > F.col("whole"))
        centre = F.struct(F.col("node").alias("centre"), F.col("depth").alias("level"), F.col("weight").alias("cut"))
        centres = written(split.where("heavy").groupBy("top").agg(F.max_by(centre, "depth").alias("c")).select("top", "c.*"), "centroids")
        # the branch by which each conversation leaves a centroid
        leaving = steps.join(F.broadcast(centres.select(F.col("centre").alias("parent"), "top")), "parent")
        stretches = F.explode(F.sequence(F.floor(F.col("depth") / reach), F.floor(F.col("length") / reach))).alias("stretch")
        leaving = leaving.select("conv_id", "top", stretches, F.col("node").alias("branch"))
        at_centre = F.col("node") == F.col("centre")
        split = split.join(leaving, ["conv_id", "top", "stretch"], "left").join(F.broadcast(centres), "top")
        split = split.withColumn("below", at_centre | (F.col("depth") > F.col("level")) & F.col("branch").isNotNull())
        split = written(split, "split-components")
        totals = split.where("below").groupBy("top").agg(*(F.sum(n).alias(f"total_{n}") for n in names))
        split = split.join(F.broadcast(totals), "top")
        for n in names:
            split = split.withColumn(f"sum_{n}", F.col(f"sum_{n}") + F.when(F.col("heavy"), F.col(f"total_{n}")).otherwise(0))
        done.append(split.where(at_centre).select("node", *(F.col(f"sum_{n}").alias(n) for n in names)))
        split = split.where(~at_centre).withColumn("weight", F.col("weight") - F.when(F.col("heavy"), F.col("cut")).otherwise(0))
        rows = split.select(*columns, F.when(F.col("below"), F.col("branch")).otherwise(F.col("top")).alias("top"))
    result = finish_in_memory(rows, names, most)
    for part in done:
        result = result.unionByName(part)
    return result


def conversation_tree(turns: DataFrame, conversations: DataFrame | None = None, most: int = 20_000) -> DataFrame:
    """One row per distinct beginning of the conversations, the empty one included: conv_id (the
    smallest that starts so), depth, parent_conv_id, n_convs, n_children, n_leaves, saved_tokens
    (words that need not be read again when shared beginnings are kept, over the subtree) and
    ends_sha256 (the ids of the conversations that end there).

    ``turns`` has conv_id, turn, role and text; ``conversations`` adds ids that may have no turns.
    Turns are ordered by turn, null first, see :func:`numbered_turns`; null roles and texts count
    as empty, and rows that repeat are turns of their own. Rows without a conv_id are left out.
    Empty tables give no rows; further columns are ignored. ``most`` is the number of nodes
    that one task takes."""
    steps = steps_of(numbered_turns(turns), turns.limit(0) if conversations is None else conversations)
    nodes = steps.groupBy("node").agg(
        F.first("parent").alias("parent"), F.first("depth").alias("depth"), F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"),
        F.first("words").alias("words"), F.sum(F.col("length") - F.col("depth") + 1).alias("weight"))
    nodes = written(nodes, "nodes")
    children = nodes.where("parent is not null").groupBy(F.col("parent").alias("node")).agg(F.count("*").alias("n_children"))
    nodes = nodes.join(children, "node", "left").fillna(0, ["n_children"])
    nodes = written(nodes.withColumn("n_leaves", (F.col("n_children") == 0).cast("long")).withColumn(
        "saved_tokens", (F.col("n_convs") - 1) * F.col("words")), "nodes-with-children")
    sums = subtree_sums(nodes, steps, ["n_leaves", "saved_tokens"], most)
    ends = digests(steps.where("depth = length").select("node", "conv_id"))
    # a node with many children is sent to them, so that they need not gather in one place
    named = nodes.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"), (F.col("n_children") > most).alias("large"))
    hubs, others = (named.where(side).drop("large") for side in ("large", "not large"))
    below = nodes.where("parent is not null")
    parents = below.join(F.broadcast(hubs), "parent").unionByName(below.join(F.broadcast(hubs), "parent", "left_anti").join(others, "parent"))
    parents = parents.select("node", "parent_conv_id")
    whole = nodes.drop("n_leaves", "saved_tokens").join(sums, "node").join(parents, "node", "left").join(ends, "node", "left")
    return whole.select("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
                        F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"))


def tree_of_conversations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The tree of all conversations."""
    return conversation_tree(read_table(spark, tables_dir, "conversations"))
