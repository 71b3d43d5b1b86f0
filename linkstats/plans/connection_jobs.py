"""Connection-count jobs over ``graph_lines`` and ``name_lines``.

Every ``graph_lines`` row counts, repeats too; the id stays a string, so '07' and '7'
are separate heroes, and it matches a name id only when it is sign and digits.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkstats.functions.lines import line_id, line_tokens, numeric_key
from linkstats.functions.records import parse_delimited
from linkstats.operators import connections as C
from linkstats.operators.lookalikes import lookalikes
from linkstats.plans.sql_common import LINE_STATS, NAMES, with_ctes
from linkstats.sources.tables import read_table

TOP_K = 100
PERCENTS = [50, 90, 99, 100]
NAME_SEARCH_TERM = "iron"


def _lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "graph_lines")


def _names(spark: SparkSession, tables_dir: str) -> DataFrame:
    return C.parse_names(read_table(spark, tables_dir, "name_lines"))


def _totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return C.node_totals(_lines(spark, tables_dir))


def line_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per graph line: where it came from, its leading id and its token count."""
    lines = _lines(spark, tables_dir)
    return lines.select(
        "file_name", "line_no", "landed_at", line_id("value").alias("id"), line_tokens("value").alias("tokens")
    )


LINE_TOKEN_COUNTS_SQL = with_ctes(LINE_STATS) + "\nSELECT file_name, line_no, landed_at, id, tokens FROM lines"


def node_connection_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Total connections of every hero that starts at least one line."""
    return _totals(spark, tables_dir)


NODE_CONNECTION_TOTALS_SQL = with_ctes(LINE_STATS) + "\nSELECT id, connections FROM totals"


def top_connected(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The most-connected id before any name lookup; ties go to the smaller id."""
    return C.top_connected(_totals(spark, tables_dir), 1)


TOP_CONNECTED_SQL = with_ctes(LINE_STATS) + "\nSELECT id, connections FROM totals ORDER BY connections DESC, id LIMIT 1"


def top_k_connected(spark: SparkSession, tables_dir: str, k: int = TOP_K) -> DataFrame:
    """The k most-connected ids with rank, total and smallest matching name."""
    top = C.ranked_top(_totals(spark, tables_dir), k)
    named = C.attach_smallest_name(top, _names(spark, tables_dir), small_rows=True)
    return named.select(F.col("rank").cast("int"), "id", "connections", "name")


TOP_K_CONNECTED_SQL = with_ctes(LINE_STATS, NAMES) + f"""
, top AS (SELECT row_number() OVER (ORDER BY connections DESC, id) AS rank, id, connections, key
          FROM keyed ORDER BY connections DESC, id LIMIT {TOP_K})
SELECT rank::INTEGER AS rank, top.id, connections, min(n.name) AS name
FROM top LEFT JOIN names n ON n.id = top.key
GROUP BY rank, top.id, connections"""


def named_connection_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every total joined to every matching name row; ids dropped on both sides."""
    return C.join_names(_totals(spark, tables_dir), _names(spark, tables_dir))


NAMED_CONNECTION_TOTALS_SQL = with_ctes(LINE_STATS, NAMES) + """
SELECT connections, n.name FROM keyed JOIN names n ON n.id = keyed.key"""


def hero_name_parse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed id and name of every non-blank names line."""
    return _names(spark, tables_dir)


HERO_NAME_PARSE_SQL = with_ctes(NAMES) + "\nSELECT id, name FROM names"


def least_connected_heroes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All ids sharing the smallest total, with their smallest matching name."""
    least = C.least_connected(_totals(spark, tables_dir))
    return C.attach_smallest_name(least, _names(spark, tables_dir)).select("id", "connections", "name")


LEAST_CONNECTED_HEROES_SQL = with_ctes(LINE_STATS, NAMES) + """
SELECT k.id, k.connections, min(n.name) AS name
FROM keyed k LEFT JOIN names n ON n.id = k.key
WHERE k.connections = (SELECT min(connections) FROM totals)
GROUP BY k.id, k.connections"""


def connection_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many heroes have each connection total."""
    return C.connection_histogram(_totals(spark, tables_dir))


CONNECTION_HISTOGRAM_SQL = with_ctes(LINE_STATS) + """
SELECT connections, count(*)::BIGINT AS heroes FROM totals GROUP BY connections"""


def connection_percentiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact nearest-rank percentiles 50, 90, 99 and 100 of the per-hero totals."""
    return C.nearest_rank_percentiles(_totals(spark, tables_dir), PERCENTS)


CONNECTION_PERCENTILES_SQL = with_ctes(LINE_STATS) + """
, ranked AS (SELECT connections, row_number() OVER (ORDER BY connections) AS pos, count(*) OVER () AS n FROM totals)
SELECT p::INTEGER AS p, min(connections)::BIGINT AS value
FROM ranked, (VALUES (50), (90), (99), (100)) ps(p)
WHERE pos >= ceil(p * n / 100.0)
GROUP BY p"""


def unnamed_heroes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Graph ids that no name line matches, so they would vanish from a named report."""
    return C.unmatched_ids(_totals(spark, tables_dir), _names(spark, tables_dir))


UNNAMED_HEROES_SQL = with_ctes(LINE_STATS, NAMES) + """
SELECT id, connections FROM keyed
WHERE key IS NULL OR key NOT IN (SELECT id FROM names WHERE id IS NOT NULL)"""


def names_without_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Named heroes that never start a graph line; repeated name lines stay repeated."""
    return C.names_without_totals(_names(spark, tables_dir), _totals(spark, tables_dir))


NAMES_WITHOUT_LINES_SQL = with_ctes(LINE_STATS, NAMES) + """
SELECT id, name FROM names
WHERE id IS NOT NULL AND id NOT IN (SELECT key FROM keyed WHERE key IS NOT NULL)"""


def duplicate_name_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Name ids carrying two or more name lines, which make the name join ambiguous."""
    return C.duplicate_name_ids(_names(spark, tables_dir))


DUPLICATE_NAME_IDS_SQL = with_ctes(NAMES) + """
SELECT id, count(*)::BIGINT AS lines, coalesce(list_sort(list_distinct(list(name) FILTER (WHERE name IS NOT NULL))), []::VARCHAR[]) AS names
FROM names WHERE id IS NOT NULL GROUP BY id HAVING count(*) >= 2"""


def name_prefix_lookup(spark: SparkSession, tables_dir: str, term: str = NAME_SEARCH_TERM) -> DataFrame:
    """Name rows whose lower-cased name starts with the lower-cased term, with totals."""
    names = _names(spark, tables_dir)
    hits = names.where(F.lower("name").startswith(F.lower(F.lit(term))))
    keys = C.with_name_key(_totals(spark, tables_dir)).select("key", "connections")
    return hits.join(keys, hits["id"].cast("bigint") == keys["key"], "left").select("id", "name", "connections")


NAME_PREFIX_LOOKUP_SQL = with_ctes(LINE_STATS, NAMES) + f"""
SELECT n.id, n.name, k.connections
FROM names n LEFT JOIN keyed k ON k.key = n.id
WHERE starts_with(lower(n.name), lower('{NAME_SEARCH_TERM}'))"""


REPORT_SETTINGS = ("none", "report", "run-1", "DEMO")


def report_envelope(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The best named total (connections desc, then name, nulls last) and job settings
    wrapped into one row holding a one-element ``outputdata`` array."""
    from linkstats.plans.report import ReportSettings, best_named, envelope

    named = C.join_names(_totals(spark, tables_dir), _names(spark, tables_dir))
    return envelope(best_named(named), ReportSettings(*REPORT_SETTINGS))


REPORT_ENVELOPE_SQL = with_ctes(LINE_STATS, NAMES) + f"""
, best AS (SELECT connections, n.name FROM keyed JOIN names n ON n.id = keyed.key
           ORDER BY connections DESC, n.name ASC NULLS LAST LIMIT 1)
SELECT [{{'connections': connections, 'name': name, 'drivername': '{REPORT_SETTINGS[0]}',
          'jobname': '{REPORT_SETTINGS[1]}', 'jobidentifier': '{REPORT_SETTINGS[2]}',
          'schemaname': '{REPORT_SETTINGS[3]}'}}] AS outputdata
FROM best"""


def hero_name_lookalikes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Heroes probably listed under two ids: equal names, and names that differ by a few characters."""
    record = parse_delimited("value", "id STRING, name STRING", " ")
    names = read_table(spark, tables_dir, "name_lines").select(record.alias("r"))
    return lookalikes(names.select(numeric_key("r.id").alias("id"), "r.name"))
