"""Queries run inside a JDBC database, with the schema name templated in."""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from linkstats.operators.relational import require_non_empty
from linkstats.session import materialize

PLACEHOLDER = "SCHEMA_NAME"
_IDENTIFIER = re.compile(r"[A-Za-z_][A-Za-z0-9_]*")


class SchemaNameError(ValueError):
    """Raised for a schema name that is not a plain identifier."""


@dataclass(frozen=True)
class Connection:
    """Where and how to reach the database; credentials stay out of every output."""

    url: str
    driver: str
    user: str | None = None
    password: str | None = None

    def properties(self) -> dict[str, str]:
        props = {"driver": self.driver}
        if self.user is not None:
            props["user"] = self.user
        if self.password is not None:
            props["password"] = self.password
        return props


def render_query(query: str, schema_name: str) -> str:
    """Put ``schema_name`` in place of every SCHEMA_NAME, after checking it is a plain
    identifier (letters, digits, underscores, not starting with a digit)."""
    if not _IDENTIFIER.fullmatch(schema_name or ""):
        raise SchemaNameError(f"schema name {schema_name!r} is not a plain identifier")
    return query.replace(PLACEHOLDER, schema_name)


def read_query(spark: SparkSession, conn: Connection, query: str, schema_name: str, *,
               partition_column: str | None = None, lower: int | None = None, upper: int | None = None,
               partitions: int | None = None, guard: bool = True) -> DataFrame:
    """Run a templated query inside the database and return its rows.

    The whole query is sent to the database, so its SQL rules apply there. With a
    numeric ``partition_column`` and bounds, Spark opens ``partitions`` connections that
    each read one range. With ``guard`` the rows are stored in the checkpoint folder, so that
    the database runs the query once, and an empty result raises NoRecordsFoundError.
    """
    sql = render_query(query, schema_name)
    reader = spark.read.format("jdbc").option("url", conn.url)
    for k, v in conn.properties().items():
        reader = reader.option(k, v)
    if partition_column:
        # A partitioned read needs the query as a derived table rather than "query".
        reader = (reader.option("dbtable", f"({sql}) q").option("partitionColumn", partition_column)
                  .option("lowerBound", lower).option("upperBound", upper).option("numPartitions", partitions or 1))
    else:
        reader = reader.option("query", sql)
    df = reader.load()
    return require_non_empty(materialize(df), f"query {sql!r}") if guard else df
