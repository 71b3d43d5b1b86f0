"""Hourly token totals of landing graph files with an event-time watermark."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from pyspark.sql import SparkSession

from linkstats.functions.lines import line_tokens, utc_day
from linkstats.streaming.common import current_rows, overwrite_batch, upsert_batch

DELIVERY = ["day", "file_name", "landed_at"]


def hourly_tokens_stream(lines: DataFrame, lateness: str = "1 day") -> DataFrame:
    """Lines and tokens per landing hour. Rows landing more than ``lateness`` behind the
    latest landing seen are dropped, and an hour is final once the watermark passes it,
    so state holds only the open hours."""
    return (
        lines.withWatermark("landed_at", lateness)
        .groupBy(F.window("landed_at", "1 hour").alias("w"))
        .agg(F.count(F.lit(1)).alias("lines"), F.sum(line_tokens("value")).alias("tokens"))
        .select(F.col("w.start").alias("hour_start"), F.col("w.end").alias("hour_end"), "lines", "tokens")
    )


def start_hourly_tokens(lines: DataFrame, out: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    writer = (hourly_tokens_stream(lines).writeStream.outputMode("append")
              .option("checkpointLocation", checkpoint).foreachBatch(overwrite_batch(out)))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def start_landing_day_counts(lines: DataFrame, out: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Running lines and tokens per delivery (file_name, landed_at) and its UTC day.

    The state holds one small row per delivery; late files count on the day they land and
    nothing is dropped, so no watermark is set."""
    per_delivery = lines.groupBy(utc_day("landed_at").alias("day"), "file_name", "landed_at").agg(
        F.count(F.lit(1)).alias("lines"), F.sum(line_tokens("value")).alias("tokens")
    )
    writer = (per_delivery.writeStream.outputMode("update").option("checkpointLocation", checkpoint)
              .foreachBatch(upsert_batch(out, DELIVERY, ["lines", "tokens"])))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def landing_day_counts(spark: SparkSession, out: str) -> DataFrame:
    """Lines, deliveries and tokens per UTC landing day from the running delivery counts."""
    current = current_rows(spark, out, DELIVERY, ["lines", "tokens"])
    if current is None:
        return spark.createDataFrame([], "day date, lines bigint, files bigint, tokens bigint")
    return current.groupBy("day").agg(
        F.sum("lines").alias("lines"), F.count(F.lit(1)).alias("files"), F.sum("tokens").alias("tokens")
    )
