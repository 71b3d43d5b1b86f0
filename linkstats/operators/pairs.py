"""Left outer join that keeps both records whole, and projections over the pairs.

Each side is wrapped in a struct *before* the join, so an unmatched left row gets a
null right record (``_2 IS NULL``), not a record of nulls. The join keys stay outside
the structs so Spark can plan an ordinary equi-join and prune unused fields.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def left_pairs(left: DataFrame, right: DataFrame, left_key: str, right_key: str) -> DataFrame:
    """``_1`` (left record) and ``_2`` (matching right record or null), one row per match."""
    lk, rk = "__pair_lk", "__pair_rk"
    l = left.select(F.col(left_key).alias(lk), F.struct(*[F.col(c) for c in left.columns]).alias("_1"))
    r = right.select(F.col(right_key).alias(rk), F.struct(*[F.col(c) for c in right.columns]).alias("_2"))
    return l.join(r, l[lk] == r[rk], "left").select("_1", "_2")


def project_pairs(pairs: DataFrame, left_field: str, right_field: str) -> DataFrame:
    """(left id, right name) of each pair; the name is null for an unmatched pair."""
    return pairs.select(F.col(f"_1.{left_field}").alias(left_field), F.col(f"_2.{right_field}").alias(right_field))
