"""Job manifests: multi-line JSON objects naming a job's inputs and output."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from linkstats.functions.json_docs import MANIFEST_SCHEMA


class ManifestError(ValueError):
    """Raised when a manifest cannot drive a job."""


@dataclass(frozen=True)
class JobInputs:
    jobname: str | None
    names_path: str
    graph_path: str
    output_path: str


def read_manifests(spark: SparkSession, path: str) -> DataFrame:
    """Leniently read every manifest file under ``path`` (one JSON object per file)."""
    return spark.read.schema(MANIFEST_SCHEMA).option("multiLine", "true").json(path)


def job_inputs(spark: SparkSession, manifest_path: str) -> JobInputs:
    """Bind one manifest positionally: first input is the names file, second the graph.

    ``datasetid`` selects nothing. Fewer than two inputs or no output path is an error.
    The manifest is a few hundred bytes of job settings, read once on the driver.
    """
    rows = read_manifests(spark, manifest_path).collect()
    if len(rows) != 1:
        raise ManifestError(f"expected one manifest at {manifest_path}, found {len(rows)}")
    m = rows[0]
    inputs = m["inputdatapath"] or []
    if len(inputs) < 2:
        raise ManifestError(f"manifest {manifest_path} lists {len(inputs)} inputs; names and graph are needed")
    if not inputs[0]["datasetpath"] or not inputs[1]["datasetpath"]:
        raise ManifestError(f"manifest {manifest_path} has an input without a path")
    if not m["outputdatapath"]:
        raise ManifestError(f"manifest {manifest_path} names no output path")
    return JobInputs(m["jobname"], inputs[0]["datasetpath"], inputs[1]["datasetpath"], m["outputdatapath"])
