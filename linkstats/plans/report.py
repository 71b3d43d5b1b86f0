"""The connections report: find the most-connected hero of a graph and append a report.

A manifest names the inputs (first the names file, then the adjacency-list graph) and
the output folder. The job optionally gates on a source that must return rows, reads
both files, totals each hero's tokens, keeps the single best total (ties to the smaller
id string, before any name lookup), takes its smallest matching name and appends one
nested JSON record. The graph is scanned once: the winner is found by one action that
returns one row, and the report is written from that row.

Run it from the command line::

    python -m linkstats.plans.report --manifest path/to/manifest.json \
        --jobname report --jobidentifier run-1 --schemaname DEMO --drivername none \
        [--gate-table path/to/launches.parquet | --gate-url jdbc:...] [--once]
"""

from __future__ import annotations

import argparse
import os
import sys
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType

from linkstats.operators import connections as C
from linkstats.operators.relational import NoRecordsFoundError, distinct_values, require_non_empty
from linkstats.sources.jdbc import Connection, read_query
from linkstats.sources.manifests import job_inputs
from linkstats.sources.sinks import append_table, path_exists, publish_once
from linkstats.sources.text import read_lines, read_names

REPORT_ENTRY = StructType([
    StructField("connections", LongType()),
    StructField("name", StringType()),
    StructField("drivername", StringType()),
    StructField("jobname", StringType()),
    StructField("jobidentifier", StringType()),
    StructField("schemaname", StringType()),
])
REPORT_SCHEMA = StructType([StructField("outputdata", ArrayType(REPORT_ENTRY))])

LAUNCH_SITES_QUERY = "SELECT DISTINCT launch_site FROM SCHEMA_NAME.LAUNCHES"


class ReportError(RuntimeError):
    """Raised when no report can be made (empty graph, or a winner without a name)."""


@dataclass(frozen=True)
class ReportSettings:
    """Job settings written into the report. No credential is ever part of it."""

    drivername: str
    jobname: str
    jobidentifier: str
    schemaname: str


def envelope(best: DataFrame, settings: ReportSettings) -> DataFrame:
    """Wrap the first row of ``best`` (``connections, name``) and the settings into one
    row holding a one-element ``outputdata`` array. Evaluated lazily: when ``best`` is
    empty the job fails with a clear error instead of writing an empty report."""
    entry = F.struct(
        F.col("connections").cast("bigint").alias("connections"),
        F.col("name").cast("string").alias("name"),
        F.lit(settings.drivername).alias("drivername"),
        F.lit(settings.jobname).alias("jobname"),
        F.lit(settings.jobidentifier).alias("jobidentifier"),
        F.lit(settings.schemaname).alias("schemaname"),
    )
    wrapped = best.limit(1).agg(F.collect_list(entry).alias("outputdata"))
    checked = F.when(F.size("outputdata") == 0, F.raise_error(F.lit("no rows to report"))).otherwise(
        F.col("outputdata")
    )
    return wrapped.select(checked.alias("outputdata"))


def best_named(named: DataFrame) -> DataFrame:
    """First row by connections descending, then name ascending with nulls last."""
    return named.orderBy(F.col("connections").desc(), F.col("name").asc_nulls_last()).limit(1)


def find_winner(lines: DataFrame, names: DataFrame) -> tuple[int, str]:
    """(connections, name) of the most-connected hero; raises ReportError when the graph
    is empty or the winner has no name (the runner-up is never promoted)."""
    top = C.top_connected(C.node_totals(lines), 1)
    rows = C.attach_smallest_name(top, names, small_rows=True).collect()
    if not rows:
        raise ReportError("the graph has no lines")
    row = rows[0]
    if row["name"] is None:
        raise ReportError(f"the most-connected hero {row['id']!r} has no name")
    return int(row["connections"]), row["name"]


def report_row(spark: SparkSession, connections: int, name: str, settings: ReportSettings) -> DataFrame:
    entry = (connections, name, settings.drivername, settings.jobname, settings.jobidentifier, settings.schemaname)
    return spark.createDataFrame([([entry],)], REPORT_SCHEMA)


def launch_site_gate(launches: DataFrame) -> Callable[[], DataFrame]:
    """The gate query: distinct launch sites of the launch table."""
    return lambda: distinct_values(launches, "launch_site")


def database_gate(spark: SparkSession, conn: Connection, schemaname: str, query: str = LAUNCH_SITES_QUERY) -> Callable[[], DataFrame]:
    """A gate that runs ``query`` inside a database, with the schema name put in."""
    return lambda: read_query(spark, conn, query, schemaname)


def run_report(spark: SparkSession, manifest_path: str, settings: ReportSettings,
               gate: Callable[[], DataFrame] | None = None, once: bool = False) -> DataFrame:
    """Run the whole job and return the report row it wrote (or found, with ``once``).

    With ``gate`` the job fails with NoRecordsFoundError before reading any file when the
    gate returns no row. With ``once`` the report is published as
    ``report-<jobidentifier>.json``; if any run has committed a report with the same
    identifier, that one is returned before the graph is read, and nothing is written.
    """
    if gate is not None:
        require_non_empty(gate(), "the launch gate query")
    inputs = job_inputs(spark, manifest_path)
    if once:
        committed = committed_report(spark, inputs.output_path, settings.jobidentifier)
        if committed is not None:
            return committed
    connections, name = find_winner(read_lines(spark, inputs.graph_path), read_names(spark, inputs.names_path))
    report = report_row(spark, connections, name, settings)
    if once:
        publish_once(report, inputs.output_path, f"report-{_safe_file_part(settings.jobidentifier)}.json")
    else:
        append_table(report, inputs.output_path, "json", files=1)
    return report


def read_reports(spark: SparkSession, folder: str) -> DataFrame:
    """Every committed report row under ``folder`` (staging folders are hidden)."""
    return spark.read.schema(REPORT_SCHEMA).json(folder)


def committed_report(spark: SparkSession, folder: str, jobidentifier: str) -> DataFrame | None:
    """A report of this job identifier already under ``folder``, however it was written."""
    if not path_exists(spark, folder):
        return None
    same = F.exists("outputdata", lambda entry: entry.getField("jobidentifier") == jobidentifier)
    found = read_reports(spark, folder).where(same).limit(1).collect()
    return spark.createDataFrame(found, REPORT_SCHEMA) if found else None


def _safe_file_part(text: str) -> str:
    return "".join(ch if ch.isalnum() or ch in "-_." else f"%{ord(ch):02X}" for ch in text)


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(description=__doc__.split("\n")[0])
    parser.add_argument("--manifest", required=True)
    parser.add_argument("--drivername", required=True)
    parser.add_argument("--jobname", required=True)
    parser.add_argument("--jobidentifier", required=True)
    parser.add_argument("--schemaname", required=True)
    parser.add_argument("--gate-table", help="Parquet launch table whose distinct sites gate the job")
    parser.add_argument("--gate-url", help="JDBC address of a database whose query gates the job, through --drivername")
    parser.add_argument("--gate-query", default=LAUNCH_SITES_QUERY, help="the query, with SCHEMA_NAME for --schemaname")
    parser.add_argument("--gate-user")
    parser.add_argument("--gate-password-variable", help="environment variable that holds the password")
    parser.add_argument("--once", action="store_true", help="skip when this job identifier was reported")
    args = parser.parse_args(argv)
    owned = SparkSession.getActiveSession() is None
    spark = SparkSession.builder.appName(f"connections-report-{args.jobidentifier}").getOrCreate()
    try:
        gate = launch_site_gate(spark.read.parquet(args.gate_table)) if args.gate_table else None
        if args.gate_url:
            password = os.environ[args.gate_password_variable] if args.gate_password_variable else None
            conn = Connection(args.gate_url, args.drivername, args.gate_user, password)
            gate = database_gate(spark, conn, args.schemaname, args.gate_query)
        settings = ReportSettings(args.drivername, args.jobname, args.jobidentifier, args.schemaname)
        run_report(spark, args.manifest, settings, gate, once=args.once)
    except (ReportError, NoRecordsFoundError) as err:
        print(f"report failed: {err}", file=sys.stderr)
        return 1
    finally:
        if owned:
            spark.stop()
    return 0


if __name__ == "__main__":
    sys.exit(main())
