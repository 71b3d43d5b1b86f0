import json
import os

import pytest
from pyspark.sql import functions as F

from linkstats.operators import connections as C
from linkstats.operators.relational import NoRecordsFoundError
from linkstats.plans.report import ReportError, ReportSettings, read_reports, run_report
from linkstats.sources.manifests import ManifestError
from linkstats.sources.text import read_lines, read_names

SETTINGS = ReportSettings("none", "report", "run-1", "DEMO")

# A made-up graph: hero 71 wins with 143 tokens over two lines, one of which repeats
# neighbours and lists the hero itself; 64 has 20; 88 has no name; 90 only a name.
EXAMPLE_LINES = [
    "64 " + " ".join(["71", "88"] * 9 + ["64"]),
    "71 " + " ".join(str(n) for n in range(200, 300)),
    "88 64",
    "71 " + " ".join(["71"] * 11 + ["64"] * 30),
]
EXAMPLE_NAMES = ['90 "NO LINES"', '71 "QUILL, THE"', '64 "OSTRA/OS"']


def _write(folder, name, lines):
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, name), "w", encoding="utf-8") as f:
        f.write("".join(line + "\n" for line in lines))


def _example_graph(scratch):
    _write(os.path.join(scratch, "graph"), "graph.txt", EXAMPLE_LINES)
    _write(os.path.join(scratch, "names"), "names.txt", EXAMPLE_NAMES)


def _manifest(scratch, inputs=None, output="out"):
    paths = inputs if inputs is not None else [os.path.join(scratch, "names"), os.path.join(scratch, "graph")]
    doc = {"jobname": "A", "inputdatapath": [{"datasetid": f"D{i}", "datasetpath": p} for i, p in enumerate(paths)],
           "outputdatapath": os.path.join(scratch, output)}
    _write(os.path.join(scratch, "manifest"), "m.json", json.dumps(doc, indent=2).splitlines())
    return os.path.join(scratch, "manifest")


def test_example_graph_totals_and_winner(spark, scratch):
    _example_graph(scratch)
    totals = {r.id: r.connections for r in C.node_totals(read_lines(spark, os.path.join(scratch, "graph"))).collect()}
    assert totals == {"64": 20, "71": 143, "88": 2}
    row = run_report(spark, _manifest(scratch), SETTINGS).collect()[0]
    assert row.outputdata[0].asDict() == {
        "connections": 143, "name": "QUILL, THE", "drivername": "none", "jobname": "report",
        "jobidentifier": "run-1", "schemaname": "DEMO"}
    back = read_reports(spark, os.path.join(scratch, "out")).collect()
    assert [r.outputdata[0].name for r in back] == ["QUILL, THE"]


def test_each_run_appends_a_file(spark, scratch):
    _example_graph(scratch)
    m = _manifest(scratch)
    run_report(spark, m, SETTINGS)
    run_report(spark, m, SETTINGS)
    assert read_reports(spark, os.path.join(scratch, "out")).count() == 2


def test_once_writes_one_report_per_identifier(spark, scratch):
    _example_graph(scratch)
    m = _manifest(scratch)
    other = ReportSettings("none", "report", "run-0", "DEMO")
    run_report(spark, m, other, once=True)
    # A made-up half-written file left behind by an interrupted run.
    _write(os.path.join(scratch, "out", "_staging-crashed"), "part-0.json", ['{"outputdata": [{"conn'])
    for _ in range(3):
        run_report(spark, m, SETTINGS, once=True)
    ids = sorted(r.outputdata[0].jobidentifier for r in read_reports(spark, os.path.join(scratch, "out")).collect())
    assert ids == ["run-0", "run-1"]


def test_edge_case_lines(spark, scratch):
    # Made-up adjacency lines, each a rule of the token reading.
    lines = ["1 2 3", "1 4", "2 1 ", "3  1", " 4 1", "", "5", "6\t1\t2", "7 7 1 1", "07 1", "x 1", "8.5 1"]
    _write(scratch, "g.txt", lines)
    got = {r.id: r.connections for r in C.node_totals(read_lines(spark, scratch)).collect()}
    assert got == {"1": 5, "2": 2, "3": 3, "": 3, "5": 1, "6\t1\t2": 1, "7": 4, "07": 2, "x": 2, "8.5": 2}


def test_tie_goes_to_smaller_id_and_unnamed_winner_fails(spark, scratch):
    # Made-up graph with a tie for first place whose winner has no name.
    _write(os.path.join(scratch, "graph"), "g.txt", ["20 1 2", "10 1 2", "9 1"])
    _write(os.path.join(scratch, "names"), "n.txt", ['20 "TWENTY"', '9 "NINE"'])
    lines = read_lines(spark, os.path.join(scratch, "graph"))
    top = C.top_connected(C.node_totals(lines)).collect()
    assert [(r.id, r.connections) for r in top] == [("10", 3)]
    with pytest.raises(ReportError):
        run_report(spark, _manifest(scratch), SETTINGS)
    assert not os.path.exists(os.path.join(scratch, "out"))


def test_two_names_take_the_smallest(spark, scratch):
    _write(os.path.join(scratch, "graph"), "g.txt", ["0100 1 2 3"])
    _write(os.path.join(scratch, "names"), "n.txt", ['100 "ZED"', '100 "ABE"'])
    row = run_report(spark, _manifest(scratch), SETTINGS).collect()[0]
    assert (row.outputdata[0].connections, row.outputdata[0].name) == (4, "ABE")


def test_empty_graph_fails(spark, scratch):
    _write(os.path.join(scratch, "graph"), "g.txt", [])
    _write(os.path.join(scratch, "names"), "n.txt", ['1 "A"'])
    with pytest.raises(ReportError):
        run_report(spark, _manifest(scratch), SETTINGS)


def test_manifest_needs_two_inputs(spark, scratch):
    _example_graph(scratch)
    with pytest.raises(ManifestError):
        run_report(spark, _manifest(scratch, inputs=[os.path.join(scratch, "names")]), SETTINGS)


def test_empty_gate_fails_before_reading_files(spark, scratch):
    empty = spark.createDataFrame([], "launch_site string")
    missing = _manifest(scratch, inputs=["/nonexistent/names", "/nonexistent/graph"])
    with pytest.raises(NoRecordsFoundError):
        run_report(spark, missing, SETTINGS, gate=lambda: empty)


def test_names_file_parsing(spark, scratch):
    # Made-up name lines covering quoting, missing and bad fields.
    _write(scratch, "n.txt", ['1 "ANN LEE/A"', "2 BOB RAY", 'zz "BAD"', "3", '8 ""', "", '9 "A ""THE"" B"'])
    got = [tuple(r) for r in read_names(spark, scratch).collect()]
    assert got == [(1, "ANN LEE/A"), (2, "BOB"), (None, "BAD"), (3, None), (8, None), (9, 'A "THE" B')]


def test_totals_law_and_repartition(spark, small_dir):
    from linkstats.sources.tables import read_table

    lines = read_table(spark, small_dir, "graph_lines")
    totals = C.node_totals(lines)
    stats = C.with_line_stats(lines)
    assert totals.agg(F.sum("connections")).first()[0] == stats.agg(F.sum("tokens")).first()[0]
    again = C.node_totals(lines.repartition(7))
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, totals.collect()))


def test_totals_plan_has_one_shuffle_and_no_python(spark, small_dir):
    from linkstats.sources.tables import read_table

    plan = C.node_totals(read_table(spark, small_dir, "graph_lines"))._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1
    assert "Python" not in plan and "BatchEvalPython" not in plan
    top = C.top_connected(C.node_totals(read_table(spark, small_dir, "graph_lines")), 1)
    assert "TakeOrderedAndProject" in top._jdf.queryExecution().executedPlan().toString()


def test_batch_launch_runs_each_runnable_manifest_once(spark, scratch):
    from linkstats.plans.batch_launch import launch_folder

    _example_graph(scratch)
    folder = os.path.join(scratch, "manifests")
    good = {"jobname": "J", "inputdatapath": [{"datasetid": "N", "datasetpath": os.path.join(scratch, "names")},
                                              {"datasetid": "G", "datasetpath": os.path.join(scratch, "graph")}],
            "outputdatapath": os.path.join(scratch, "out")}
    _write(folder, "a.json", json.dumps(good, indent=2).splitlines())
    _write(folder, "b.json", json.dumps({**good, "jobname": "K"}).splitlines())
    _write(folder, "c.json", [json.dumps({**good, "inputdatapath": good["inputdatapath"][:1]})])
    _write(folder, "d.json", ['{"jobname": "broken'])
    for _ in range(2):
        status = {r.file_name: (r.status, r.connections, r.name)
                  for r in launch_folder(spark, folder, "none", "DEMO").collect()}
    assert status == {"a.json": ("ok", 143, "QUILL, THE"), "b.json": ("ok", 143, "QUILL, THE"),
                      "c.json": ("too_few_inputs", None, None), "d.json": ("invalid_json", None, None)}
    reports = read_reports(spark, os.path.join(scratch, "out")).collect()
    assert sorted(r.outputdata[0].jobidentifier for r in reports) == ["a.json", "b.json"]


def test_command_line_runs_the_report(spark, scratch):
    from linkstats.plans.report import main

    _example_graph(scratch)
    m = _manifest(scratch)
    assert main(["--manifest", m, "--drivername", "none", "--jobname", "report", "--jobidentifier", "cli-1",
                 "--schemaname", "DEMO", "--once"]) == 0
    assert spark.range(1).count() == 1
    rows = read_reports(spark, os.path.join(scratch, "out")).collect()
    assert [(r.outputdata[0].jobidentifier, r.outputdata[0].connections) for r in rows] == [("cli-1", 143)]
