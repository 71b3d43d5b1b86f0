"""Launch models: landing success and payload mass, each checked on held-out launches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from linkstats.operators.models import landing_success_scores, payload_mass_predictions
from linkstats.sources.tables import read_table


def landing_success_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Probability of a successful landing for each held-out attempted landing."""
    return landing_success_scores(read_table(spark, tables_dir, "launches"))


def payload_mass_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted payload mass for each held-out launch with a known mass."""
    return payload_mass_predictions(read_table(spark, tables_dir, "launches"))
