"""Requests per client in clock-aligned 15-minute windows, in batch and as a stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from haat.session import work_dir
from haat.sources.tables import read_table
from haat.streaming.source import LATENESS, arrival_stream, not_late, replay_arrivals

WINDOW = "15 minutes"
LIMIT = 100


def _shape(counts: DataFrame, limit: int) -> DataFrame:
    return counts.select("client", F.col("window.start").alias("window_start"),
                         F.col("count").cast("bigint").alias("requests"),
                         F.greatest(F.col("count") - F.lit(limit), F.lit(0)).cast("bigint").alias("rejected"))


def rate_limit_audit(log: DataFrame, window: str = WINDOW, limit: int = LIMIT) -> DataFrame:
    """Requests per client and window, and how many exceed ``limit``."""
    counts = log.dropDuplicates(["request_id"]).groupBy(F.window("ts", window), "client").count()
    return _shape(counts, limit)


def stream_rate_limit(spark: SparkSession, source: str, out: str, window: str = WINDOW,
                      limit: int = LIMIT) -> DataFrame:
    """The audit over a log stream; windows are written once, when final.

    Late rows are dropped by rule; a watermark of the same bound on event
    time then removes nothing else, because event time never runs ahead of
    arrival. When the bounded input is exhausted, windows still open in the
    checkpointed state are final as well and are read from the state store.
    """
    run_rate_limit(spark, source, out, window)
    return finish_rate_limit(spark, out, limit)


def run_rate_limit(spark: SparkSession, source: str, out: str, window: str = WINDOW) -> None:
    """Process whatever has landed in ``source``; resumes from the checkpoint under ``out``."""
    stream = not_late(arrival_stream(spark, source)).withWatermark("ts", LATENESS)
    counts = (stream.dropDuplicatesWithinWatermark(["request_id"])
              .groupBy(F.window("ts", window), "client").count())
    query = (counts.writeStream.outputMode("append").format("parquet").option("path", f"{out}/windows")
             .option("checkpointLocation", f"{out}/checkpoint").start())
    query.processAllAvailable()
    query.stop()


def finish_rate_limit(spark: SparkSession, out: str, limit: int = LIMIT) -> DataFrame:
    """Emitted windows plus the windows still open in the state store."""
    meta = spark.read.format("state-metadata").load(f"{out}/checkpoint")
    op = meta.filter(F.col("operatorName") == "stateStoreSave").select("operatorId").first().operatorId
    open_ = spark.read.format("statestore").option("operatorId", op).load(f"{out}/checkpoint").select(
        F.col("key.window").alias("window"), F.col("key.client").alias("client"), F.col("value.count").alias("count"))
    emitted = spark.read.schema("window struct<start:timestamp,end:timestamp>, client string, count bigint").parquet(
        f"{out}/windows")
    return _shape(emitted.unionByName(open_), limit)


def rate_limit_audit_job(spark: SparkSession, path: str) -> DataFrame:
    return rate_limit_audit(read_table(spark, path, "api_requests"))


def stream_rate_limit_job(spark: SparkSession, path: str) -> DataFrame:
    out = work_dir(spark, "rate-limit-stream")
    replay_arrivals(read_table(spark, path, "api_requests"), f"{out}/source",
                    lambda: run_rate_limit(spark, f"{out}/source", out))
    finish_rate_limit(spark, out).write.parquet(f"{out}/result")
    return spark.read.parquet(f"{out}/result")
