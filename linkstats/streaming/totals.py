"""Running connection totals and the running top hero as graph deliveries land.

The totals are a streaming aggregation in update mode: Spark keeps each hero's running
total in the state store of the checkpoint, and every micro-batch emits only the heroes
it changed. Those rows are written per batch and folded into a snapshot now and then; the
current total of a hero is its latest row. Token counts are positive, so totals only grow, and the running
top is the best of the previous top and the heroes changed in the batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from linkstats.functions.lines import line_id, line_tokens
from linkstats.streaming.common import batch_path, current_rows, read_batches, upsert_batch


def totals_stream(lines: DataFrame, dedup: bool = False) -> DataFrame:
    """Streaming totals per id; with ``dedup`` each (file_name, line_no) counts once and
    the number of distinct lines is kept too (the seen keys live in the state store)."""
    if dedup:
        lines = lines.dropDuplicates(["file_name", "line_no"])
    tokens = lines.select(line_id("value").alias("id"), line_tokens("value").alias("tokens"))
    aggs = [F.sum("tokens").alias("connections")]
    if dedup:
        aggs.append(F.count(F.lit(1)).alias("lines"))
    return tokens.groupBy("id").agg(*aggs)


def total_columns(dedup: bool) -> list[str]:
    return ["connections", "lines"] if dedup else ["connections"]


def start_totals(lines: DataFrame, out: str, checkpoint: str, dedup: bool = False,
                 available_now: bool = True, interval: str = "1 minute", snapshot_every: int = 20) -> StreamingQuery:
    """Start the totals query, which keeps the totals table under ``out``."""
    writer = (totals_stream(lines, dedup).writeStream.outputMode("update")
              .option("checkpointLocation", checkpoint).foreachBatch(upsert_batch(out, ["id"], total_columns(dedup), snapshot_every)))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)
    return writer.start()


def current_totals(spark: SparkSession, out: str, dedup: bool = False) -> DataFrame:
    """The totals table: every hero's latest running total."""
    cols = total_columns(dedup)
    rows = current_rows(spark, out, ["id"], cols)
    return spark.createDataFrame([], "id string, " + ", ".join(f"{c} bigint" for c in cols)) if rows is None else rows


def _top_writer(out: str):
    def write(changed: DataFrame, batch_id: int) -> None:
        spark = changed.sparkSession
        cand = changed.select("id", "connections")
        prior = read_batches(spark, out)
        if prior is not None:
            earlier = prior.where(F.col("batch_id") < batch_id)
            last = earlier.agg(F.max("batch_id")).first()[0]
            if last is not None:
                cand = cand.unionByName(earlier.where(F.col("batch_id") == last).select("id", "connections"))
        top = cand.orderBy(F.col("connections").desc(), F.col("id").asc()).limit(1)
        top.write.mode("overwrite").parquet(batch_path(out, batch_id))

    return write


def start_top(lines: DataFrame, out: str, checkpoint: str, available_now: bool = True,
              interval: str = "1 minute") -> StreamingQuery:
    """Start the running-top query; after each batch ``out`` holds the current top."""
    writer = (totals_stream(lines).writeStream.outputMode("update")
              .option("checkpointLocation", checkpoint).foreachBatch(_top_writer(out)))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)
    return writer.start()


def current_top(spark: SparkSession, out: str) -> DataFrame:
    """The one-row result of the latest batch (no row before the first batch)."""
    batches = read_batches(spark, out)
    if batches is None:
        return spark.createDataFrame([], "id string, connections bigint")
    last = batches.select(F.max("batch_id")).scalar()
    return batches.where(F.col("batch_id") == last).select("id", "connections")
