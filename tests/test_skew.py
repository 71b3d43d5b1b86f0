"""Hot keys: one id, city or site holding a large share of the rows."""

import re

from pyspark.sql import functions as F

from linkstats.operators.connections import node_totals
from linkstats.plans import launch_jobs


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_hot_id_is_combined_before_the_shuffle(spark):
    # Made-up lines: id 7 starts a third of them.
    n = 3000
    df = spark.range(n).select(
        F.when(F.col("id") % 3 == 0, F.lit("7 1 2")).otherwise(F.concat((F.col("id") + 10_000).cast("string"), F.lit(" 5")))
        .alias("value")
    ).repartition(8)
    totals = node_totals(df)
    plan = _plan(totals)
    assert plan.index("partial_sum") > plan.index("Exchange hashpartitioning")
    got = {r.id: r.connections for r in totals.collect()}
    assert got["7"] == 3 * (n // 3) and len(got) == 1 + n - n // 3


def test_streaks_window_rows_only_within_a_site_day(spark, small_dir):
    from linkstats.session import materialize

    seen = []
    import linkstats.operators.streaks as S

    original = S.materialize

    def record(df):
        seen.append(df._jdf.queryExecution().executedPlan().toString())
        return original(df)

    S.materialize = record
    try:
        launch_jobs.landing_streaks(spark, small_dir).collect()
    finally:
        S.materialize = original
    # The first table built reads the launch rows; its only windows are per (site, day).
    row_plan = seen[0]
    assert "FileScan parquet" in row_plan
    for spec in re.findall(r"windowspecdefinition\(([^)]*)\)", row_plan):
        assert "launch_site" in spec and "launch_date" in spec.split("ASC")[0]
    assert materialize is original
