"""Expressions over launch rows."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def booster_family(col: str = "booster_version") -> Column:
    """Booster version up to its last space ('F9 v1.1 B1003' gives 'F9 v1.1'); the whole
    value when it has none."""
    c = F.col(col)
    return F.when(F.instr(c, " ") > 0, F.regexp_extract(c, r"^(.*) ", 1)).otherwise(c)
