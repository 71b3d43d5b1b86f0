"""Launch models trained with Spark ML on the executors.

Features come only from launch attributes known before the flight: calendar year and
month, booster family, normalised site, orbit and customer (indexed categories, unseen
ones kept in their own slot), and the payload mass with a flag when it is missing.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import Imputer, OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkstats.functions.launches import booster_family

HELD_OUT_DAYS = 6


def is_held_out(date_col: str = "launch_date"):
    """Rows dated on days 1 to 6 of a month are kept out of training."""
    return F.dayofmonth(date_col) <= HELD_OUT_DAYS


def _norm(c: str):
    return F.coalesce(F.lower(F.trim(F.col(c))), F.lit("unknown"))


def launch_features(df: DataFrame, with_mass: bool) -> DataFrame:
    out = df.withColumns({
        "f_year": F.year("launch_date").cast("double"),
        "f_month": F.month("launch_date").cast("double"),
        "f_family": F.coalesce(booster_family(), F.lit("unknown")),
        "f_site": _norm("launch_site"),
        "f_orbit": _norm("orbit"),
        "f_customer": _norm("customer"),
    })
    if with_mass:
        out = out.withColumns({
            "f_mass": F.col("payload_mass__kg_").cast("double"),
            "f_mass_missing": F.col("payload_mass__kg_").isNull().cast("double"),
        })
    return out


CATEGORIES = ["f_family", "f_site", "f_orbit", "f_customer"]


def _feature_stages(with_mass: bool):
    index = [StringIndexer(inputCol=c, outputCol=f"{c}_i", handleInvalid="keep") for c in CATEGORIES]
    onehot = OneHotEncoder(inputCols=[f"{c}_i" for c in CATEGORIES], outputCols=[f"{c}_v" for c in CATEGORIES],
                           handleInvalid="keep")
    numeric = ["f_year", "f_month"]
    stages = index + [onehot]
    if with_mass:
        stages.append(Imputer(inputCols=["f_mass"], outputCols=["f_mass_i"], strategy="median"))
        numeric += ["f_mass_i", "f_mass_missing"]
    stages.append(VectorAssembler(inputCols=numeric + [f"{c}_v" for c in CATEGORIES], outputCol="features"))
    return stages


def landing_rows(launches: DataFrame) -> DataFrame:
    """Attempted landings with ``label`` 1 for a success, 0 otherwise."""
    o = F.lower(F.trim(F.col("landing__outcome")))
    return launches.where(F.col("landing__outcome").isNotNull() & (o != "no attempt")).withColumn(
        "label", o.startswith("success").cast("int")
    )


def landing_success_scores(launches: DataFrame, seed: int = 7) -> DataFrame:
    """Train on attempted landings outside the held-out days and score the held-out ones."""
    rows = launch_features(landing_rows(launches), with_mass=True)
    train, test = rows.where(~is_held_out()), rows.where(is_held_out())
    model = Pipeline(stages=_feature_stages(True) + [
        GBTClassifier(labelCol="label", featuresCol="features", maxIter=40, maxDepth=4, seed=seed)
    ]).fit(train)
    scored = model.transform(test)
    return scored.select(
        "launch_date", "booster_version", "launch_site", "payload", "label",
        vector_to_array("probability")[1].alias("probability"),
    )


def payload_mass_predictions(launches: DataFrame, seed: int = 7) -> DataFrame:
    """Train on known masses outside the held-out days and predict the held-out ones.

    Absolute loss makes the boosted trees fit medians, so a few extreme masses do not
    pull every prediction."""
    rows = launch_features(launches.where(F.col("payload_mass__kg_").isNotNull()), with_mass=False)
    rows = rows.withColumn("label", F.col("payload_mass__kg_").cast("double"))
    train, test = rows.where(~is_held_out()), rows.where(is_held_out())
    model = Pipeline(stages=_feature_stages(False) + [
        GBTRegressor(labelCol="label", featuresCol="features", maxIter=60, maxDepth=5, lossType="absolute", seed=seed)
    ]).fit(train)
    return model.transform(test).select(
        "launch_date", "booster_version", "orbit", F.col("payload_mass__kg_").alias("actual"),
        F.col("prediction").alias("predicted"),
    )
