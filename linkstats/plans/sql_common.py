"""Common table expressions of the expected-result SQL, DuckDB dialect.

``LINE_STATS`` states the token reading of graph lines, ``NAMES`` the parsed names file
and ``EDGES`` the edge reading of usable lines.
"""

LINE_STATS = """
lines AS (
  SELECT file_name, line_no, landed_at, value,
         split_part(value, ' ', 1) AS id,
         (length(trim(value, ' ')) - length(replace(trim(value, ' '), ' ', '')) + 1)::BIGINT AS tokens
  FROM graph_lines),
totals AS (SELECT id, sum(tokens)::BIGINT AS connections FROM lines GROUP BY id),
keyed AS (
  SELECT id, connections,
         CASE WHEN regexp_full_match(id, '[+-]?[0-9]+') THEN TRY_CAST(id AS BIGINT) END AS key
  FROM totals)"""

NAMES = """
name_fields AS (
  SELECT file_name, line_no, split_part(value, ' ', 1) AS f1,
         CASE WHEN position(' ' IN value) > 0 THEN substr(value, position(' ' IN value) + 1) ELSE '' END AS rest
  FROM name_lines WHERE NOT regexp_full_match(value, '\\s*')),
names AS (
  SELECT file_name, line_no,
         CASE WHEN regexp_full_match(f1, '[+-]?[0-9]+') THEN TRY_CAST(f1 AS INTEGER) END AS id,
         NULLIF(CASE WHEN starts_with(rest, '"')
                     THEN replace(regexp_extract(rest, '^"((?:[^"]|"")*)"?', 1), '""', '"')
                     ELSE split_part(rest, ' ', 1) END, '') AS name
  FROM name_fields)"""

EDGES = """
usable AS (
  SELECT string_split_regex(trim(value, ' '), ' +') AS arr FROM graph_lines
  WHERE trim(value, ' ') <> '' AND NOT regexp_matches(trim(value, ' '), '[^0-9 ]')
    AND len(list_filter(string_split_regex(trim(value, ' '), ' +'), lambda x: TRY_CAST(x AS BIGINT) IS NULL)) = 0),
dir_edges AS (SELECT arr[1]::BIGINT AS src, unnest(arr[2:])::BIGINT AS dst FROM usable),
sources AS (SELECT arr[1]::BIGINT AS src FROM usable),
und AS (SELECT DISTINCT least(src, dst) AS a, greatest(src, dst) AS b FROM dir_edges WHERE src <> dst),
nodes AS (SELECT src AS id FROM sources UNION SELECT dst FROM dir_edges)"""


def with_ctes(*parts: str) -> str:
    return "WITH " + ",".join(p.strip("\n") for p in parts)
