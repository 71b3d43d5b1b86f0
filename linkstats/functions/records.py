"""Parsing of delimited text records held in a string column.

Both readers use Spark's own CSV parser (``from_csv``) in permissive mode, the same
parser ``spark.read.csv`` uses on files, so a column of lines and a folder of files give
the same records.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

NAME_SCHEMA = "id INT, name STRING"
PERSON_SCHEMA = "id BIGINT, name STRING, cityId BIGINT"
CITY_SCHEMA = "id BIGINT, name STRING"

# Fields are double-quoted, a doubled quote inside stands for one quote, nothing is
# trimmed and an empty field is null; bad numbers become null instead of failing.
QUOTED_FIELD_OPTIONS = {"quote": '"', "escape": '"', "mode": "PERMISSIVE"}


def is_blank(value: Column | str) -> Column:
    c = F.col(value) if isinstance(value, str) else value
    return F.trim(c) == ""


def parse_delimited(value: Column | str, schema: str, sep: str) -> Column:
    """Struct of the declared schema parsed from one headerless record."""
    c = F.col(value) if isinstance(value, str) else value
    return F.from_csv(c, schema, {**QUOTED_FIELD_OPTIONS, "sep": sep})


def parse_name_line(value: Column | str = "value") -> Column:
    """`id "NAME"`: space-separated, double-quoted fields read as (id INT, name STRING).

    An unquoted name keeps only its first word; an id that is not sign and digits within
    INT is null; an empty or missing name is null.
    """
    return parse_delimited(value, NAME_SCHEMA, " ")
