"""Expressions over JSON documents held in string columns.

Lenient reading uses ``from_json`` with a declared schema: keys in any order, extra keys
ignored, missing keys null, a JSON number in a string field read as its text, and a
field that cannot be read (an id that is a string or a fraction) null while the rest of
the record is kept. Strict checks look at a value's JSON type through ``try_parse_json``
and ``schema_of_variant``, and at key order through ``json_object_keys``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ADDRESS_FIELDS = ["street", "city", "state", "zip"]
ADDRESS_STRUCT = "STRUCT<street: STRING, city: STRING, state: STRING, zip: STRING>"
USER_SCHEMA = f"id BIGINT, name STRING, email STRING, address ARRAY<{ADDRESS_STRUCT}>"

INPUT_FIELDS = ["datasetid", "datasetpath"]
MANIFEST_SCHEMA = (
    "jobname STRING, inputdatapath ARRAY<STRUCT<datasetid: STRING, datasetpath: STRING>>, outputdatapath STRING"
)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_json_object(doc: Column | str) -> Column:
    """True when the text is one complete JSON object. Truncated text and arrays are not,
    nor is an object with anything but white space after it: Spark's parser stops at the
    end of the first value, so the text must also parse as the only element of an array
    and as the only field of an object, which no trailing text can satisfy together."""
    c = _col(doc)
    alone = F.json_array_length(F.concat(F.lit("["), c, F.lit("]"))) == 1
    field = F.json_object_keys(F.concat(F.lit('{"a":'), c, F.lit("}"))) == F.array(F.lit("a"))
    return F.coalesce(F.json_object_keys(c).isNotNull() & alone & field, F.lit(False))


def json_type(doc: Column | str, path: str) -> Column:
    """Type name of the JSON value at ``path`` ('STRING', 'BIGINT', 'OBJECT<...>', 'VOID'
    for JSON null), or null when the path is absent or the text is not valid JSON."""
    return F.schema_of_variant(F.try_variant_get(F.try_parse_json(_col(doc)), path, "variant"))


def read_lenient(doc: Column | str, schema: str) -> Column:
    """Struct of ``schema`` read leniently from a JSON object text."""
    return F.from_json(_col(doc), schema)


def element_texts(doc: Column | str, field: str) -> Column:
    """The elements of a JSON list field, each as its own JSON text in original key order."""
    return F.from_json(_col(doc), f"`{field}` ARRAY<STRING>").getField(field)


def strict_object_check(text: Column, fields: list[str]) -> Column:
    """True when ``text`` is an object with exactly ``fields`` as keys, in that order,
    and every value a JSON string (null, number, nested values fail)."""
    keys_match = F.json_object_keys(text) == F.array(*[F.lit(f) for f in fields])
    all_strings = F.lit(True)
    for f in fields:
        all_strings = all_strings & (F.coalesce(json_type(text, f"$.{f}"), F.lit("")) == "STRING")
    return F.coalesce(keys_match & all_strings, F.lit(False))


def strict_decode(text: Column, fields: list[str], fail_fast: bool = False) -> Column:
    """Struct of ``is_valid`` and the string fields; the fields are null unless valid.

    With ``fail_fast`` the first invalid object fails the job instead. The error names the
    fields, not the text, which may be personal."""
    ok = strict_object_check(text, fields)
    if fail_fast:
        ok = F.when(ok, True).otherwise(F.raise_error(f"a JSON object is not exactly {', '.join(fields)}, in that order and all strings").cast("boolean"))
    parsed = F.from_json(text, ", ".join(f"{f} STRING" for f in fields))
    return F.struct(
        ok.alias("is_valid"), *[F.when(ok, parsed.getField(f)).alias(f) for f in fields]
    )


def encode_compact(record: Column) -> Column:
    """JSON text of a struct: its field order, null fields omitted, no spaces, non-ASCII as is."""
    return F.to_json(record)
