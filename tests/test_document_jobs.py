import json
import os

import pytest


def _strict(text, fields):
    """Brute-force strict decoder: exact keys in order, all values strings."""
    try:
        obj = json.loads(text, object_pairs_hook=list)
    except ValueError:
        return (False,) + (None,) * len(fields)
    if not isinstance(obj, list) or [k for k, _ in obj] != fields or not all(isinstance(v, str) for _, v in obj):
        return (False,) + (None,) * len(fields)
    return (True,) + tuple(v for _, v in obj)


def test_strict_decode_cases(spark):
    from pyspark.sql import functions as F

    from linkstats.functions.json_docs import ADDRESS_FIELDS, strict_decode

    # Made-up address objects: one exact, the rest reordered, extended, short, retyped or null.
    rows = [
        '{"street":"s","city":"c","state":"st","zip":"01"}',
        '{"city":"c","street":"s","state":"st","zip":"01"}',
        '{"street":"s","city":"c","state":"st","zip":"01","x":"y"}',
        '{"street":"s","city":"c","state":"st"}',
        '{"street":"s","city":"c","state":"st","zip":1234}',
        '{"street":"s","city":null,"state":"st","zip":"01"}',
    ]
    df = spark.createDataFrame([(r,) for r in rows], "t string")
    got = [tuple(r) for r in df.select(strict_decode(F.col("t"), ADDRESS_FIELDS).alias("d")).select("d.*").collect()]
    assert got[0] == (True, "s", "c", "st", "01")
    assert all(g == (False, None, None, None, None) for g in got[1:])


def test_strict_decode_can_fail_fast(spark):
    from pyspark.sql import functions as F

    from linkstats.functions.json_docs import strict_decode

    decoded = lambda *texts: spark.createDataFrame([(t,) for t in texts], "t string").select(strict_decode(F.col("t"), ["a"], fail_fast=True).alias("d"))
    assert decoded('{"a":"x"}').first().d.a == "x"
    with pytest.raises(Exception, match="not exactly a"):
        decoded('{"a":"x"}', '{"a":1}').collect()
