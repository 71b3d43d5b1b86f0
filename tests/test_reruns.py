"""Jobs that were stopped, repeated or partly broken go on where they should."""

import os

import pytest
from pyspark.sql import functions as F

from linkstats.operators.relational import NoRecordsFoundError
from linkstats.plans import batch_launch, ingest_jobs, report
from linkstats.sources import jdbc

SETTINGS = report.ReportSettings("none", "report", "run-1", "DEMO")


def write(path, text):
    """Write a made-up input file."""
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as f:
        f.write(text)


def manifest(scratch, graph):
    return ('{"jobname": "J", "inputdatapath": [{"datasetid": "N", "datasetpath": "%s/names"}, '
            '{"datasetid": "G", "datasetpath": "%s/%s"}], "outputdatapath": "%s/out"}') % (scratch, scratch, graph, scratch)


def test_once_finds_a_report_of_an_ordinary_run_without_reading_the_graph(spark, scratch):
    write(f"{scratch}/m/m.json", manifest(scratch, "gone"))
    report.append_table(report.report_row(spark, 3, "ANN", SETTINGS), f"{scratch}/out")
    found = report.run_report(spark, f"{scratch}/m", SETTINGS, once=True).first()
    assert found.outputdata[0].name == "ANN"
    assert report.read_reports(spark, f"{scratch}/out").count() == 1


def test_missing_path_stops_only_its_own_manifest(spark, scratch):
    write(f"{scratch}/names/n.txt", '1 "ANN"\n')
    write(f"{scratch}/graph/g.txt", "1 2 3\n")
    write(f"{scratch}/m/a.json", manifest(scratch, "gone"))
    write(f"{scratch}/m/b.json", manifest(scratch, "graph"))
    status = batch_launch.launch_folder(spark, f"{scratch}/m", "none", "DEMO").collect()
    assert {r.file_name: r.status for r in status} == {"a.json": "missing_input", "b.json": "ok"}


def test_line_table_loads_after_a_stop_between_its_two_writes(spark, scratch):
    batch = spark.createDataFrame([("g-1.txt", 1, "1 2"), ("g-1.txt", 2, "2 1")], "file_name string, line_no long, value string")
    batch = batch.withColumn("landed_at", F.timestamp_seconds(F.lit(1700000000)))
    index = ingest_jobs.line_table_rows(batch).select("file_name", "day").distinct()
    index.write.parquet(f"{scratch}/table/{ingest_jobs.FILE_DAYS}")
    for _ in range(2):
        ingest_jobs.load_line_table(batch, f"{scratch}/table")
    assert ingest_jobs.read_line_table(spark, f"{scratch}/table").count() == 2


def test_database_gate_puts_in_the_schema_and_refuses_an_empty_result(spark, monkeypatch):
    asked = []

    class Reader:
        """Stands in for the database: takes the options and returns no row."""

        def format(self, _):
            return self

        def option(self, name, value):
            asked.append((name, value))
            return self

        def load(self):
            return empty

    empty = spark.createDataFrame([], "launch_site string")
    monkeypatch.setattr(type(spark), "read", property(lambda _: Reader()))
    gate = report.database_gate(spark, jdbc.Connection("jdbc:example://host/db", "org.example.Driver"), "DEMO")
    with pytest.raises(NoRecordsFoundError):
        gate()
    assert ("query", "SELECT DISTINCT launch_site FROM DEMO.LAUNCHES") in asked
