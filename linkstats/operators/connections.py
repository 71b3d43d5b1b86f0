"""Connection counts of an adjacency-list graph and the hero-name lookups around them.

The totals are one ``groupBy`` whose partial aggregation runs before the shuffle, so a
hero that starts a large share of all lines costs one row per map task, not one per
line. Rankings use ``orderBy(...).limit(k)``, which Spark plans as a per-partition top-k
(``TakeOrderedAndProject``) instead of a global sort.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from linkstats.functions.lines import line_id, line_tokens, numeric_key
from linkstats.functions.records import is_blank, parse_name_line


def with_line_stats(lines: DataFrame, value: str = "value") -> DataFrame:
    """Add the string ``id`` (text before the first space) and ``tokens`` of each line."""
    return lines.withColumn("id", line_id(value)).withColumn("tokens", line_tokens(value))


def node_totals(lines: DataFrame, value: str = "value") -> DataFrame:
    """One row per line id: ``id STRING, connections BIGINT`` (sum of its line tokens).

    Heroes seen only as neighbours get no row, by definition of the token count.
    """
    return (
        lines.select(line_id(value).alias("id"), line_tokens(value).alias("tokens"))
        .groupBy("id")
        .agg(F.sum("tokens").alias("connections"))
    )


def top_connected(totals: DataFrame, k: int = 1) -> DataFrame:
    """The k largest totals, ties broken by the smaller id string."""
    return totals.orderBy(F.col("connections").desc(), F.col("id").asc()).limit(k)


def ranked_top(totals: DataFrame, k: int) -> DataFrame:
    """The k largest totals with ``rank`` 1..k (numbered over at most k rows)."""
    order = [F.col("connections").desc(), F.col("id").asc()]
    return top_connected(totals, k).withColumn("rank", F.row_number().over(Window.orderBy(*order)))


def parse_names(name_lines: DataFrame, value: str = "value") -> DataFrame:
    """Typed ``id INT, name STRING`` rows of every non-blank names line, repeats kept."""
    return (
        name_lines.where(~is_blank(value))
        .select(parse_name_line(value).alias("n"))
        .select("n.id", "n.name")
    )


def names_with_source(name_lines: DataFrame, value: str = "value") -> DataFrame:
    """Like :func:`parse_names` but keeping ``file_name`` and ``line_no`` of each line."""
    return (
        name_lines.where(~is_blank(value))
        .select("file_name", "line_no", parse_name_line(value).alias("n"))
        .select("n.id", "n.name", "file_name", "line_no")
    )


def with_name_key(totals: DataFrame) -> DataFrame:
    """Add ``key``: the BIGINT a string id stands for, when it is only sign and digits."""
    return totals.withColumn("key", numeric_key("id"))


def join_names(totals: DataFrame, names: DataFrame) -> DataFrame:
    """Inner join of totals to names on the numeric id; both ids are dropped.

    One row per (total, name row) pair, so an id with two name lines gives two rows and
    a null name still gives a row.
    """
    t = with_name_key(totals)
    n = names.where(F.col("id").isNotNull()).select(F.col("id").cast("bigint").alias("nkey"), "name")
    return t.join(n, t["key"] == n["nkey"], "inner").select("connections", "name")


def smallest_names(names: DataFrame) -> DataFrame:
    """``nkey BIGINT, name STRING``: the smallest name of every non-null name id."""
    return (
        names.where(F.col("id").isNotNull())
        .groupBy(F.col("id").cast("bigint").alias("nkey"))
        .agg(F.min("name").alias("name"))
    )


def attach_smallest_name(rows: DataFrame, names: DataFrame, small_rows: bool = False) -> DataFrame:
    """Left-join each row's string ``id`` to the smallest matching name (null if none).

    With ``small_rows`` the caller vouches that ``rows`` has a fixed, small bound (a top-k
    result). The names are then streamed past a broadcast of ``rows`` in an inner join,
    so only matching names move, and the tiny result is joined back to keep every row.
    Otherwise the smallest name per id is aggregated first and joined by key.
    """
    keyed = with_name_key(rows)
    if small_rows:
        n = names.where(F.col("id").isNotNull()).select(F.col("id").cast("bigint").alias("nkey"), "name")
        hits = n.join(F.broadcast(keyed.select("id", "key")), n["nkey"] == F.col("key"), "inner")
        best = hits.groupBy("id").agg(F.min("name").alias("name"))
        return keyed.join(best, "id", "left").drop("key")
    n = smallest_names(names)
    return keyed.join(n, keyed["key"] == n["nkey"], "left").drop("key", "nkey")


def unmatched_ids(totals: DataFrame, names: DataFrame) -> DataFrame:
    """Totals whose id matches no parsed name id (anti join)."""
    keyed = with_name_key(totals)
    ids = names.where(F.col("id").isNotNull()).select(F.col("id").cast("bigint").alias("nkey"))
    return keyed.join(ids, keyed["key"] == ids["nkey"], "left_anti").select("id", "connections")


def names_without_totals(names: DataFrame, totals: DataFrame) -> DataFrame:
    """Parsed name rows with a non-null id that no total id matches (anti join)."""
    keys = with_name_key(totals).where(F.col("key").isNotNull()).select("key")
    n = names.where(F.col("id").isNotNull())
    return n.join(keys, n["id"].cast("bigint") == keys["key"], "left_anti").select("id", "name")


def least_connected(totals: DataFrame) -> DataFrame:
    """All ids sharing the smallest total (a scalar subquery, no global sort)."""
    smallest = totals.select(F.min("connections")).scalar()
    return totals.where(F.col("connections") == smallest)


def connection_histogram(totals: DataFrame) -> DataFrame:
    """``connections, heroes``: how many ids have each total."""
    return totals.groupBy("connections").agg(F.count(F.lit(1)).alias("heroes"))


def nearest_rank_percentiles(totals: DataFrame, percents: list[int]) -> DataFrame:
    """Exact nearest-rank percentiles: the smallest v with at least p% of totals <= v.

    ``percentile_disc`` is one aggregation: each task keeps a map from distinct total to
    count, and only those maps are merged, so no sort or window runs over the totals.
    """
    entries = [
        F.struct(
            F.lit(int(p)).alias("p"),
            F.expr(f"percentile_disc({p / 100.0}) WITHIN GROUP (ORDER BY connections)").cast("bigint").alias("value"),
        )
        for p in percents
    ]
    return totals.agg(F.array(*entries).alias("ps")).select(F.inline("ps"))


def duplicate_name_ids(names: DataFrame) -> DataFrame:
    """Name ids with two or more lines, their line count and distinct names sorted."""
    return (
        names.where(F.col("id").isNotNull())
        .groupBy("id")
        .agg(F.count(F.lit(1)).alias("lines"), F.array_sort(F.collect_set("name")).alias("names"))
        .where(F.col("lines") >= 2)
    )
