import glob
import json
import os

import pytest
from pyspark.sql import functions as F
from linkstats.sources import sinks
from linkstats.sources.jdbc import Connection, SchemaNameError, render_query
from linkstats.sources.manifests import read_manifests
from linkstats.sources.sinks import append_table, publish_many, publish_once
from linkstats.sources.tables import read_table


def test_manifest_folder_scan(spark, scratch):
    # Made-up manifests: one with a single input and no output folder, one with reordered
    # and extra keys and a numeric id.
    docs = [
        {"jobname": "weekly", "inputdatapath": [{"datasetid": "names", "datasetpath": "/in/names"}]},
        {"outputdatapath": "/out", "extra": 1, "jobname": "daily",
         "inputdatapath": [{"datasetpath": "/in/n2", "datasetid": 5}, {"datasetid": "graph", "datasetpath": "/in/g2"}]},
    ]
    for i, d in enumerate(docs):
        with open(os.path.join(scratch, f"m{i}.json"), "w") as f:
            f.write(json.dumps(d, indent=2))
    m = read_manifests(spark, scratch)
    rows = m.select("jobname", F.posexplode("inputdatapath").alias("pos", "i"), "outputdatapath").select(
        "jobname", "pos", "i.datasetid", "i.datasetpath", "outputdatapath").collect()
    assert sorted(map(tuple, rows)) == [("daily", 0, "5", "/in/n2", "/out"), ("daily", 1, "graph", "/in/g2", "/out"),
                                        ("weekly", 0, "names", "/in/names", None)]


def test_append_adds_files_and_keeps_old_ones(spark, small_dir, scratch):
    launches = read_table(spark, small_dir, "launches")
    append_table(launches, scratch, "json", files=3)
    first = set(glob.glob(os.path.join(scratch, "part-*")))
    append_table(launches, scratch, "json", files=1)
    second = set(glob.glob(os.path.join(scratch, "part-*")))
    assert len(first) == 3 and first < second and len(second) == 4
    back = spark.read.schema(launches.schema).json(scratch)
    assert back.count() == 2 * launches.count()
    assert back.subtract(launches).count() == 0


def test_publish_once(spark, scratch):
    df = spark.createDataFrame([(1, "a")], "x int, y string")
    assert publish_once(df, scratch, "r.json") is True
    assert publish_once(df, scratch, "r.json") is False
    assert os.listdir(scratch) == ["r.json"] or sorted(os.listdir(scratch)) == [".r.json.crc", "r.json"]


def test_publish_many_looks_up_the_file_system_once(spark, scratch, monkeypatch):
    lookups, original = [], sinks._hadoop_fs
    monkeypatch.setattr(sinks, "_hadoop_fs", lambda *args: lookups.append(args) or original(*args))
    rows = spark.createDataFrame([(f"k {i}", i) for i in range(40)], "key string, v int")
    targets = {f"k {i}": f"{scratch}/out{i}/r.json" for i in range(1, 40)}
    assert sorted(publish_many(rows, "key", targets, scratch)) == sorted(targets)
    assert len(lookups) < 5
    assert all(json.load(open(targets[f"k {i}"])) == {"v": i} for i in range(1, 40)) and not os.path.exists(f"{scratch}/out0")
    assert publish_many(rows, "key", targets, scratch) == [] and not glob.glob(f"{scratch}/_staging*")


def test_schema_name_templating():
    q = "SELECT launch_date, COUNT(*) AS n FROM SCHEMA_NAME.LAUNCHES GROUP BY launch_date"
    assert render_query(q, "DEMO") == q.replace("SCHEMA_NAME", "DEMO")
    assert render_query("SELECT 1", "DEMO") == "SELECT 1"
    for bad in ["1DEMO", "DEMO;DROP", "de mo", "", "x.y"]:
        with pytest.raises(SchemaNameError):
            render_query(q, bad)


def test_connection_properties_hold_no_output_fields():
    # Placeholder connection values, made up for the test.
    c = Connection("jdbc:example://host/db", "org.example.Driver", "user", "secret")
    assert c.properties() == {"driver": "org.example.Driver", "user": "user", "password": "secret"}
