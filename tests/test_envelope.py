import os

import pytest
from pyspark.sql import functions as F

from linkstats.plans import connection_jobs as J
from linkstats.plans.report import ReportSettings, best_named, envelope
from tests.compare import assert_same, duck
from tests.conftest import data_root

FLAT_SQL = J.REPORT_ENVELOPE_SQL.replace(" AS outputdata\nFROM best", " AS o\nFROM best")


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_envelope_matches_expected_sql(spark, folder):
    tables = os.path.join(data_root(), folder)
    got = J.report_envelope(spark, tables).select(F.inline("outputdata"))
    sql = f"SELECT unnest(o, recursive := true) FROM ({FLAT_SQL})"
    sql = f"SELECT o.connections, o.name, o.drivername, o.jobname, o.jobidentifier, o.schemaname FROM (SELECT unnest(o) AS o FROM ({FLAT_SQL}))"
    assert_same(got, duck(tables), sql)


def test_envelope_fails_on_empty_input(spark):
    empty = spark.createDataFrame([], "connections bigint, name string")
    with pytest.raises(Exception, match="no rows to report"):
        envelope(best_named(empty), ReportSettings("a", "b", "c", "d")).collect()


def test_envelope_prefers_named_rows_on_ties(spark):
    rows = spark.createDataFrame([(5, None), (5, "B"), (5, "A"), (4, "Z")], "connections bigint, name string")
    out = envelope(best_named(rows), ReportSettings("a", "b", "c", "d")).collect()
    assert len(out) == 1 and len(out[0].outputdata) == 1
    assert (out[0].outputdata[0].connections, out[0].outputdata[0].name) == (5, "A")
    assert (out[0].outputdata[0].jobname, out[0].outputdata[0].jobidentifier) == ("b", "c")
