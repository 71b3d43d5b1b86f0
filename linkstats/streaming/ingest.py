"""Restartable loads: user documents into a users table with a quarantine, and hero
name lines merged into a names table keyed by id."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from linkstats.functions.json_docs import USER_SCHEMA, read_lenient
from linkstats.functions.records import is_blank, parse_name_line
from linkstats.operators.documents import latest_per_id
from linkstats.streaming.common import batch_path, current_rows, read_batches, upsert_batch

USERS_COLUMNS = ["file_name", "line_no", "id", "name", "email", "addresses"]


def split_user_docs(docs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(good users, bad documents with reason). A document is good when it is one JSON
    object whose id is a JSON integer."""
    from linkstats.functions.json_docs import is_json_object

    rec = read_lenient("doc", USER_SCHEMA)
    valid = is_json_object("doc")
    tagged = docs.select(
        "file_name", "line_no", "doc",
        F.when(~valid, F.lit("invalid_json")).when(rec.getField("id").isNull(), F.lit("bad_id")).alias("reason"),
        rec.alias("u"),
    )
    good = tagged.where(F.col("reason").isNull()).select(
        "file_name", "line_no", "u.id", "u.name", "u.email",
        F.coalesce(F.size("u.address"), F.lit(0)).alias("n"),
    ).select("file_name", "line_no", "id", "name", "email",
             F.when(F.col("n") < 0, 0).otherwise(F.col("n")).cast("int").alias("addresses"))
    bad = tagged.where(F.col("reason").isNotNull()).select("file_name", "line_no", "doc", "reason")
    return good, bad


def ingest_user_batch(docs: DataFrame, out: str, batch_id: int) -> None:
    """Write one batch: good rows to ``users``, bad rows unchanged to ``quarantine``."""
    good, bad = split_user_docs(docs)
    good.write.mode("overwrite").parquet(batch_path(os.path.join(out, "users"), batch_id))
    bad.write.mode("overwrite").parquet(batch_path(os.path.join(out, "quarantine"), batch_id))


def start_user_ingest(docs: DataFrame, out: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    writer = docs.writeStream.option("checkpointLocation", checkpoint).foreachBatch(
        lambda df, bid: ingest_user_batch(df, out, bid)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def users_table(spark: SparkSession, out: str) -> DataFrame:
    b = read_batches(spark, os.path.join(out, "users"))
    if b is None:
        return spark.createDataFrame([], "file_name string, line_no int, id bigint, name string, email string, addresses int")
    return b.select(*USERS_COLUMNS)


NAME_COLUMNS = ["name", "file_name", "line_no", "versions"]


def merge_name_batch(lines: DataFrame, state: str, batch_id: int) -> None:
    """Upsert one batch of name lines into the names table in the folder ``state``.

    A line counts once per (file_name, line_no): the batch's lines are compared with the
    log of earlier ones, of which only files in the batch's range of names are read, so
    replaying a batch or resending a file changes nothing. The ids of the new lines are then
    merged with their current rows, and only those rows are written. Lines without an id go
    to ``rejected``.
    """
    spark = lines.sparkSession
    parsed = lines.where(~is_blank("value")).select(
        "file_name", "line_no", "value", parse_name_line("value").alias("n")
    ).select("file_name", "line_no", "value", "n.id", "n.name")
    accepted = parsed.where(F.col("id").isNotNull()).dropDuplicates(["file_name", "line_no"])
    log_folder, table = os.path.join(state, "lines"), os.path.join(state, "names")
    log = read_batches(spark, log_folder)
    if log is not None:
        first, last = lines.agg(F.min("file_name"), F.max("file_name")).first()
        seen = log.where((F.col("batch_id") != batch_id) & F.col("file_name").between(first, last))
        accepted = accepted.join(seen.select("file_name", "line_no"), ["file_name", "line_no"], "left_anti")
    accepted.select("file_name", "line_no", "id", "name").write.mode("overwrite").parquet(batch_path(log_folder, batch_id))
    parsed.where(F.col("id").isNull()).select("file_name", "line_no", "value").write.mode("overwrite").parquet(
        batch_path(os.path.join(state, "rejected"), batch_id)
    )
    fresh = latest_per_id(spark.read.parquet(batch_path(log_folder, batch_id)), "id", ["file_name", "line_no"], NAME_COLUMNS[:3], "versions")
    current = current_rows(spark, table, ["id"], NAME_COLUMNS, before=batch_id)
    if current is not None:
        both = fresh.unionByName(current.join(fresh.select("id"), "id", "left_semi"))
        latest = F.max_by(F.struct("name", "file_name", "line_no"), F.struct("file_name", "line_no")).alias("v")
        fresh = both.groupBy("id").agg(latest, F.sum("versions").alias("versions")).select("id", "v.*", "versions")
    upsert_batch(table, ["id"], NAME_COLUMNS)(fresh, batch_id)


def names_table(spark: SparkSession, state: str) -> DataFrame:
    """One row per id: name, file_name and line_no of its last line, and its versions."""
    rows = current_rows(spark, os.path.join(state, "names"), ["id"], NAME_COLUMNS)
    return spark.createDataFrame([], "id int, name string, file_name string, line_no int, versions bigint") if rows is None else rows


def start_name_merge(lines: DataFrame, state: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    writer = lines.writeStream.option("checkpointLocation", checkpoint).foreachBatch(
        lambda df, bid: merge_name_batch(df, state, bid)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()
