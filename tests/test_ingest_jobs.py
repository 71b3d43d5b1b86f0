import os

import pytest

from linkstats.plans import ingest_jobs as J
from tests.compare import assert_same, duck
from tests.conftest import data_root

JOBS = [
    (J.graph_line_quarantine, J.GRAPH_LINE_QUARANTINE_SQL),
    (J.graph_lines_to_table, J.GRAPH_LINES_TO_TABLE_SQL),
    (J.dedup_connection_totals, J.DEDUP_CONNECTION_TOTALS_SQL),
    (J.landing_day_line_counts, J.LANDING_DAY_LINE_COUNTS_SQL),
    (J.late_file_audit, J.LATE_FILE_AUDIT_SQL),
    (J.quarantine_reason_counts, J.QUARANTINE_REASON_COUNTS_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", JOBS, ids=[j.__name__ for j, _ in JOBS])
def test_job_matches_expected_sql(spark, folder, job, sql):
    tables = os.path.join(data_root(), folder)
    assert_same(job(spark, tables), duck(tables), sql)


def test_quarantine_table_is_written(spark, small_dir, scratch):
    out = os.path.join(scratch, "q")
    res = J.graph_line_quarantine(spark, small_dir, quarantine_path=out)
    assert spark.read.parquet(out).count() == res.where("reason IS NOT NULL").count()


def test_line_table_reload_is_idempotent(spark, small_dir, scratch):
    from pyspark.sql import functions as F

    from linkstats.sources.tables import read_table

    path = os.path.join(scratch, "t")
    g = read_table(spark, small_dir, "graph_lines")
    cut = g.select(F.percentile_approx(F.unix_micros("landed_at"), 0.5)).first()[0]
    early = g.where(F.unix_micros("landed_at") <= cut)
    J.load_line_table(early, path)
    J.load_line_table(g, path)
    J.load_line_table(early, path)
    once = J.graph_lines_to_table(spark, small_dir, os.path.join(scratch, "u"))
    assert sorted(map(tuple, J.read_line_table(spark, path).collect())) == sorted(map(tuple, once.collect()))
