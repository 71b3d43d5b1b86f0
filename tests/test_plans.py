"""Plan checks: jobs run as JVM-side expressions, push filters into the Parquet scans,
and read only the columns they use."""

import pytest

from linkstats.plans import connection_jobs, launch_jobs


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_prefix_filter_reaches_the_scan(spark, small_dir):
    plan = _plan(launch_jobs.launch_site_prefix_rows(spark, small_dir))
    assert "PushedFilters: [IsNotNull(launch_site), StringStartsWith(launch_site,CCA)]" in plan


def test_equality_filter_reaches_the_scan_and_columns_are_pruned(spark, small_dir):
    plan = _plan(launch_jobs.first_ground_pad_landing(spark, small_dir))
    assert "EqualTo(landing__outcome,Success (ground pad))" in plan
    assert "ReadSchema: struct<launch_date:date,landing__outcome:string>" in plan


def test_totals_read_only_the_line_text(spark, small_dir):
    plan = _plan(connection_jobs.node_connection_totals(spark, small_dir))
    assert "ReadSchema: struct<value:string>" in plan


def test_top_k_broadcasts_only_the_ranked_rows(spark, small_dir):
    plan = _plan(connection_jobs.top_k_connected(spark, small_dir))
    assert "BroadcastHashJoin" in plan
    assert "TakeOrderedAndProject(limit=100" in plan
