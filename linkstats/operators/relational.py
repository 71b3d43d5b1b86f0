"""Filters, guards, schema binding and small aggregates over any DataFrame.

String tests are exact and case-sensitive: ``startswith`` takes its prefix literally, so
'%' and '_' are ordinary characters, and Spark pushes it into Parquet and JDBC scans.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


class NoRecordsFoundError(RuntimeError):
    """Raised when a query that must return rows returns none."""


class MissingColumnError(ValueError):
    """Raised when a record type names a column the table lacks."""


def filter_prefix(df: DataFrame, column: str, prefix: str) -> DataFrame:
    """Rows whose string column starts with ``prefix`` taken literally; nulls never match."""
    return df.where(F.col(column).startswith(F.lit(prefix)))


def filter_equals(df: DataFrame, column: str, value) -> DataFrame:
    """Rows whose column equals ``value``; nulls never match."""
    return df.where(F.col(column) == F.lit(value))


def require_non_empty(df: DataFrame, what: str) -> DataFrame:
    """Pass ``df`` on when it has a row, else raise :class:`NoRecordsFoundError`.

    The check asks for one row only (``isEmpty`` stops at the first row it finds). An
    aggregate over no matches is one row of nulls and passes.
    """
    if df.isEmpty():
        raise NoRecordsFoundError(f"no records found for {what}")
    return df


def conform_schema(df: DataFrame, record: StructType) -> DataFrame:
    """Bind columns by name, case-insensitively, to a record type, in its order and types.

    Other columns are dropped; a missing one raises before any data is read, since only
    the schema is inspected.
    """
    by_lower = {c.lower(): c for c in df.columns}
    missing = [f.name for f in record.fields if f.name.lower() not in by_lower]
    if missing:
        raise MissingColumnError(f"columns {missing} are missing from {df.columns}")
    return df.select(*[F.col(by_lower[f.name.lower()]).cast(f.dataType).alias(f.name) for f in record.fields])


def distinct_values(df: DataFrame, column: str) -> DataFrame:
    """The distinct values of one column, exactly as stored."""
    return df.select(column).distinct()


def sum_as_bigint(column: str, alias: str) -> Column:
    return F.sum(F.col(column).cast("bigint")).alias(alias)


def count_rows(df: DataFrame, alias: str = "n") -> DataFrame:
    """One row: the number of rows."""
    return df.agg(F.count(F.lit(1)).alias(alias))


def count_copies(df: DataFrame, alias: str = "copies") -> DataFrame:
    """One row per distinct row (nulls equal to nulls) with how often it occurs."""
    return df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias(alias))
