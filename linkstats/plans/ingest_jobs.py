"""Ingestion jobs over graph deliveries: quarantine, the deduplicated line table,
dedup-aware totals and delivery audits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from linkstats.functions.lines import line_id, line_tokens, utc_day
from linkstats.operators.quality import graph_line_reason
from linkstats.plans.sql_common import LINE_STATS, with_ctes
from linkstats.session import fresh_dir
from linkstats.sources.sinks import path_exists
from linkstats.sources.tables import read_table

LINE_TABLE_COLUMNS = ["file_name", "line_no", "value", "landed_at", "day", "id", "tokens"]


def _graph(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "graph_lines")


def graph_line_quarantine(spark: SparkSession, tables_dir: str, quarantine_path: str | None = None) -> DataFrame:
    """Every graph line with the first reason it is not clean (null when clean).

    The failing lines are appended, unchanged and with their reason, to the quarantine
    table at ``quarantine_path`` (a new folder under the checkpoint folder by default).
    """
    from linkstats.operators.quality import write_quarantine

    classified = _graph(spark, tables_dir).select(
        "file_name", "line_no", "landed_at", "value", graph_line_reason("value").alias("reason")
    )
    write_quarantine(classified, quarantine_path or fresh_dir(spark, "graph-line-quarantine"))
    return classified


GRAPH_LINE_QUARANTINE_SQL = r"""
SELECT file_name, line_no, landed_at, value, CASE
  WHEN regexp_full_match(value, '[1-9][0-9]*( [1-9][0-9]*)* ?') THEN NULL
  WHEN value = '' THEN 'empty'
  WHEN starts_with(value, ' ') THEN 'leading_space'
  WHEN regexp_matches(value, '([\t\n\v\f\r]|\p{C}|[^\P{Z} ])') THEN 'bad_separator'
  WHEN NOT regexp_full_match(split_part(value, ' ', 1), '[1-9][0-9]*') THEN 'bad_id'
  WHEN list_bool_or(list_transform(list_filter(string_split_regex(substr(value, length(split_part(value, ' ', 1)) + 2), ' +'),
                                               lambda t: t <> ''),
                                   lambda t: NOT regexp_full_match(t, '[1-9][0-9]*'))) THEN 'bad_token'
  WHEN contains(value, '  ') THEN 'double_space'
  ELSE 'other' END AS reason
FROM graph_lines"""


def line_table_rows(batch: DataFrame) -> DataFrame:
    """One row per (file_name, line_no) of a batch of deliveries, earliest landing kept."""
    first = batch.groupBy("file_name", "line_no").agg(
        F.min_by(F.struct("value", "landed_at"), F.col("landed_at")).alias("f")
    )
    return first.select(
        "file_name", "line_no", "f.value", "f.landed_at", utc_day("f.landed_at").alias("day"),
        line_id("f.value").alias("id"), line_tokens("f.value").alias("tokens"),
    )


FILE_DAYS = "_file_days"


def load_line_table(batch: DataFrame, table_path: str) -> None:
    """Add a batch of graph deliveries to the line table, partitioned by landing day.

    Lines already in the table are skipped (anti join on file_name, line_no), so
    reloading the same or overlapping deliveries changes nothing and a redelivery never
    moves a line to a later day. A small index of (file_name, day) pairs is kept beside
    the table (a folder starting with '_' is invisible to table readers); a load reads
    only the day partitions that already hold one of its files, and only those files'
    rows, instead of the whole table.
    """
    spark = batch.sparkSession
    rows = line_table_rows(batch)
    file_days = rows.select("file_name", "day").distinct()
    index_path = table_path.rstrip("/") + "/" + FILE_DAYS
    if path_exists(spark, index_path):
        files = batch.select("file_name").distinct()
        known = spark.read.schema("file_name string, day date").parquet(index_path).join(files, "file_name", "left_semi")
        file_days = file_days.join(known, ["file_name", "day"], "left_anti")
        # One date per calendar day at most: the partition list for pruning.
        days = [r["day"] for r in known.select("day").distinct().collect()]
        if days:
            # With its schema given, a table that holds no row yet reads as empty.
            have = (spark.read.schema(rows.select(*LINE_TABLE_COLUMNS).schema).parquet(table_path)
                    .where(F.col("day").isin(days)).join(files, "file_name", "left_semi").select("file_name", "line_no"))
            rows = rows.join(have, ["file_name", "line_no"], "left_anti")
    # The index is written first: a stop between the two writes leaves index entries for
    # rows not yet written, which only makes the next load look in more days.
    file_days.write.mode("append").parquet(index_path)
    by_day = rows.select(*LINE_TABLE_COLUMNS).hint("rebalance", F.col("day"))
    by_day.write.mode("append").partitionBy("day").parquet(table_path)


def read_line_table(spark: SparkSession, table_path: str) -> DataFrame:
    return spark.read.parquet(table_path).select(*LINE_TABLE_COLUMNS).withColumn("day", F.col("day").cast("date"))


def graph_lines_to_table(spark: SparkSession, tables_dir: str, table_path: str | None = None) -> DataFrame:
    """Load all graph deliveries into the day-partitioned line table and return it."""
    path = table_path or fresh_dir(spark, "graph-line-table")
    load_line_table(_graph(spark, tables_dir), path)
    return read_line_table(spark, path)


GRAPH_LINES_TO_TABLE_SQL = """
SELECT file_name, line_no, arg_min(value, landed_at) AS value, min(landed_at) AS landed_at,
       CAST(timezone('UTC', min(landed_at)) AS DATE) AS day,
       split_part(arg_min(value, landed_at), ' ', 1) AS id,
       (length(trim(arg_min(value, landed_at), ' ')) - length(replace(trim(arg_min(value, landed_at), ' '), ' ', '')) + 1)::BIGINT AS tokens
FROM graph_lines GROUP BY file_name, line_no"""


def dedup_connection_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Totals that count each (file_name, line_no) once, however often it was delivered."""
    lines = _graph(spark, tables_dir).dropDuplicates(["file_name", "line_no"])
    return lines.select(line_id("value").alias("id"), line_tokens("value").alias("tokens")).groupBy("id").agg(
        F.sum("tokens").alias("connections"), F.count(F.lit(1)).alias("lines")
    )


DEDUP_CONNECTION_TOTALS_SQL = """
WITH one AS (SELECT file_name, line_no, any_value(value) AS value FROM graph_lines GROUP BY 1, 2)
SELECT split_part(value, ' ', 1) AS id,
       sum(length(trim(value, ' ')) - length(replace(trim(value, ' '), ' ', '')) + 1)::BIGINT AS connections,
       count(*)::BIGINT AS lines
FROM one GROUP BY 1"""


def landing_day_line_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines, deliveries and tokens landed per UTC day; late files count when they land."""
    g = _graph(spark, tables_dir)
    return g.groupBy(utc_day("landed_at").alias("day")).agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_distinct("file_name", "landed_at").alias("files"),
        F.sum(line_tokens("value")).alias("tokens"),
    )


LANDING_DAY_LINE_COUNTS_SQL = with_ctes(LINE_STATS) + """
SELECT CAST(timezone('UTC', landed_at) AS DATE) AS day, count(*)::BIGINT AS lines,
       count(DISTINCT (file_name, landed_at))::BIGINT AS files, sum(tokens)::BIGINT AS tokens
FROM lines GROUP BY 1"""


def file_prefix(name: str = "file_name"):
    """File name up to its last '-' (the whole name when it has none)."""
    c = F.col(name)
    return F.when(F.instr(c, "-") > 0, F.regexp_extract(c, r"^(.*)-", 1)).otherwise(c)


def late_file_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Graph files by delivery: first landing, deliveries, rows, and whether the file
    landed after a file with the same prefix and a larger name.

    Rows are reduced to one per file first; the ordered window then runs over files of
    one prefix, not over their lines.
    """
    files = _graph(spark, tables_dir).groupBy("file_name").agg(
        F.min("landed_at").alias("first_landed"),
        F.count_distinct("landed_at").alias("deliveries"),
        F.count(F.lit(1)).alias("rows"),
    )
    w = Window.partitionBy(file_prefix()).orderBy("file_name").rowsBetween(Window.unboundedPreceding, -1)
    late = F.coalesce(F.max("first_landed").over(w) > F.col("first_landed"), F.lit(False))
    return files.select("file_name", "first_landed", "deliveries", "rows", late.alias("late"))


LATE_FILE_AUDIT_SQL = """
WITH f AS (SELECT file_name, min(landed_at) AS first_landed, count(DISTINCT landed_at)::BIGINT AS deliveries,
                  count(*)::BIGINT AS rows,
                  CASE WHEN position('-' IN file_name) > 0 THEN regexp_extract(file_name, '^(.*)-', 1) ELSE file_name END AS prefix
           FROM graph_lines GROUP BY file_name)
SELECT file_name, first_landed, deliveries, rows,
       coalesce(max(first_landed) OVER (PARTITION BY prefix ORDER BY file_name ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) > first_landed, false) AS late
FROM f"""


def quarantine_reason_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Size of the review queue: quarantined graph lines and files per landing day and
    reason, so a bad delivery shows up on the day it landed."""
    g = _graph(spark, tables_dir)
    bad = g.select("file_name", utc_day("landed_at").alias("day"), graph_line_reason("value").alias("reason"))
    return bad.where(F.col("reason").isNotNull()).groupBy("day", "reason").agg(
        F.count(F.lit(1)).alias("lines"), F.count_distinct("file_name").alias("files")
    )


QUARANTINE_REASON_COUNTS_SQL = (
    "SELECT CAST(timezone('UTC', landed_at) AS DATE) AS day, reason, count(*)::BIGINT AS lines, "
    "count(DISTINCT file_name)::BIGINT AS files FROM ("
    + GRAPH_LINE_QUARANTINE_SQL
    + ") WHERE reason IS NOT NULL GROUP BY 1, 2"
)
