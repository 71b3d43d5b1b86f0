"""Line-oriented text sources: adjacency lists and the names file."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from linkstats.operators.connections import parse_names


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """One ``value`` row per line of every text file under ``path`` (recursively).

    Lines end at a newline, which is removed; carriage returns, spaces, tabs and other
    characters stay as written.
    """
    return spark.read.option("recursiveFileLookup", "true").option("lineSep", "\n").text(path).select("value")


def read_names(spark: SparkSession, path: str) -> DataFrame:
    """Typed ``id INT, name STRING`` rows of a names file (`id "NAME"` per line)."""
    return parse_names(read_lines(spark, path))
