"""Launch the connections report once for every runnable manifest of a folder.

Every manifest is checked first (valid JSON, a job name, at least two inputs with
paths, an output path); failing ones are reported with their reason and not run. The
winner is computed once per distinct (names, graph) input pair, however many manifests
share it, and each runnable manifest gets its report published under a file name fixed
by its manifest file, so running the launcher again adds nothing.

Command line::

    python -m linkstats.plans.batch_launch --manifests /data/manifests/ \
        --drivername none --schemaname DEMO [--gate-table /data/launches.parquet]
"""

from __future__ import annotations

import argparse
import sys
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkstats.functions.json_docs import MANIFEST_SCHEMA
from linkstats.operators.documents import manifest_reason
from linkstats.operators.relational import require_non_empty
from pyspark.sql.types import StringType, StructField, StructType

from linkstats.plans.report import REPORT_SCHEMA, ReportError, find_winner, launch_site_gate
from linkstats.session import fresh_dir
from linkstats.sources.sinks import publish_many
from linkstats.sources.text import read_lines, read_names

STATUS_SCHEMA = (
    "file_name string, jobname string, status string, connections bigint, name string, outputdatapath string"
)


def read_manifest_files(spark: SparkSession, folder: str) -> DataFrame:
    """``file_name, doc``: every file under ``folder`` as one document."""
    docs = spark.read.option("recursiveFileLookup", "true").text(folder, wholetext=True)
    return docs.select(F.regexp_extract(F.input_file_name(), r"([^/]+)$", 1).alias("file_name"), F.col("value").alias("doc"))


def launch_plan(manifests: DataFrame) -> DataFrame:
    """Each manifest with its check result and, when runnable, its bound inputs."""
    m = F.from_json("doc", MANIFEST_SCHEMA)
    return manifests.select(
        "file_name",
        manifest_reason("doc").alias("reason"),
        m.getField("jobname").alias("jobname"),
        F.get(m.getField("inputdatapath"), 0).getField("datasetpath").alias("names_path"),
        F.get(m.getField("inputdatapath"), 1).getField("datasetpath").alias("graph_path"),
        m.getField("outputdatapath").alias("outputdatapath"),
    )


def launch_all(spark: SparkSession, manifests: DataFrame, drivername: str, schemaname: str,
               gate: Callable[[], DataFrame] | None = None, staging_root: str | None = None) -> DataFrame:
    """Run every runnable manifest of ``manifests`` (``file_name, doc``) and return one
    status row per manifest: ``ok``, the failed check, ``missing_input`` where an input path does
    not exist, or why no report could be made.

    All reports are written by one Spark job into ``staging_root`` (a new folder under
    the checkpoint folder by default) and then renamed into each manifest's output
    folder; a report already published for a manifest is left alone."""
    staging_root = staging_root or fresh_dir(spark, "batch-launch-staging")
    if gate is not None:
        require_non_empty(gate(), "the launch gate query")
    # The plan is job metadata, one short row per manifest, read once on the driver to
    # start the jobs; the data of each job stays on the executors.
    plan = launch_plan(manifests).collect()
    winners: dict[tuple[str, str], tuple[int, str] | str] = {}
    status, reports, targets = [], [], {}
    for row in plan:
        if row["reason"] is not None:
            status.append((row["file_name"], row["jobname"], row["reason"], None, None, row["outputdatapath"]))
            continue
        key = (row["names_path"], row["graph_path"])
        if key not in winners:
            try:
                winners[key] = find_winner(read_lines(spark, key[1]), read_names(spark, key[0]))
            except ReportError as err:
                winners[key] = f"no_report: {err}"
            except AnalysisException as err:
                if err.getCondition() != "PATH_NOT_FOUND":
                    raise
                winners[key] = "missing_input"
        won = winners[key]
        if isinstance(won, str):
            status.append((row["file_name"], row["jobname"], won, None, None, row["outputdatapath"]))
            continue
        file_key = _safe(row["file_name"])
        if file_key not in targets:
            targets[file_key] = row["outputdatapath"].rstrip("/") + f"/report-{file_key}.json"
            entry = (won[0], won[1], drivername, row["jobname"], row["file_name"], schemaname)
            reports.append((file_key, [entry]))
        status.append((row["file_name"], row["jobname"], "ok", won[0], won[1], row["outputdatapath"]))
    if reports:
        rows = spark.createDataFrame(reports, StructType([StructField("file_key", StringType())] + REPORT_SCHEMA.fields))
        publish_many(rows, "file_key", targets, staging_root)
    return spark.createDataFrame(status, STATUS_SCHEMA)


def launch_folder(spark: SparkSession, folder: str, drivername: str, schemaname: str,
                  gate: Callable[[], DataFrame] | None = None) -> DataFrame:
    return launch_all(spark, read_manifest_files(spark, folder), drivername, schemaname, gate)


def _safe(text: str) -> str:
    return "".join(ch if ch.isalnum() or ch in "-_." else f"%{ord(ch):02X}" for ch in text)


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(description="Run the connections report for every runnable manifest.")
    parser.add_argument("--manifests", required=True)
    parser.add_argument("--drivername", required=True)
    parser.add_argument("--schemaname", required=True)
    parser.add_argument("--gate-table")
    args = parser.parse_args(argv)
    owned = SparkSession.getActiveSession() is None
    spark = SparkSession.builder.appName("connections-report-batch").getOrCreate()
    try:
        gate = launch_site_gate(spark.read.parquet(args.gate_table)) if args.gate_table else None
        result = launch_folder(spark, args.manifests, args.drivername, args.schemaname, gate)
        for row in result.collect():
            print(f"{row.file_name}\t{row.status}", file=sys.stderr)
    finally:
        if owned:
            spark.stop()
    return 0


if __name__ == "__main__":
    sys.exit(main())


