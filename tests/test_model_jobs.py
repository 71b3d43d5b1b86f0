import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from linkstats.operators.models import is_held_out
from linkstats.plans import model_jobs as J
from linkstats.sources.tables import read_table
from tests.conftest import data_root


def _auc(labels, scores):
    """Rank-based ROC AUC with ties counted half."""
    pos = [s for l, s in zip(labels, scores) if l == 1]
    neg = [s for l, s in zip(labels, scores) if l == 0]
    wins = sum((p > n) + 0.5 * (p == n) for p in pos for n in neg)
    return wins / (len(pos) * len(neg))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_landing_model_auc(spark, folder):
    tables = os.path.join(data_root(), folder)
    rows = J.landing_success_model(spark, tables).collect()
    launches = read_table(spark, tables, "launches")
    o = F.lower(F.trim("landing__outcome"))
    expected = launches.where(F.col("landing__outcome").isNotNull() & (o != "no attempt") & is_held_out()).count()
    assert len(rows) == expected
    assert all(0.0 <= r.probability <= 1.0 for r in rows)
    assert _auc([r.label for r in rows], [r.probability for r in rows]) >= 0.75


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_payload_model_beats_median(spark, folder):
    tables = os.path.join(data_root(), folder)
    rows = J.payload_mass_model(spark, tables).collect()
    launches = read_table(spark, tables, "launches").where(F.col("payload_mass__kg_").isNotNull())
    train = [r[0] for r in launches.where(~is_held_out()).select("payload_mass__kg_").collect()]
    med = float(np.median(train))
    actual = np.array([r.actual for r in rows], dtype=float)
    pred = np.array([r.predicted for r in rows], dtype=float)
    assert len(rows) == launches.where(is_held_out()).count()
    assert np.abs(pred - actual).mean() <= 0.9 * np.abs(med - actual).mean()
