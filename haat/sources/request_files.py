"""The raw request log read from text files as they land: one JSON object a line.

A stream reads every file once, also after a restart, and stores each line as a typed
request or, where it is damaged, as it stands. The store's two partitions are the
loaded deliveries and the quarantine.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from haat.sources.tables import API_REQUESTS

# Columns without which a line is no request.
NEEDED = ("request_id", "received_at", "ts", "client", "method", "path")


def parse_lines(lines: DataFrame) -> DataFrame:
    """Typed requests from the column ``value``; ``damaged`` lines keep their text and have no other values.

    A line is whole if it is a JSON object in which the values that every request has
    can be read. What is left of a cut line is not trusted, even where it could be read.
    """
    whole = F.coalesce(F.schema_of_variant(F.try_parse_json("value")).startswith("OBJECT"), F.lit(False))
    read = lines.withColumn("r", F.when(whole, F.from_json("value", API_REQUESTS)))
    damaged = F.lit(False)
    for name in NEEDED:
        damaged = damaged | F.col(f"r.{name}").isNull()
    read = read.withColumn("damaged", damaged)
    return read.select(*(F.when(~F.col("damaged"), F.col(f"r.{name}")).alias(name) for name in API_REQUESTS.names),
                       F.when(F.col("damaged"), F.col("value")).alias("line"), "file", "damaged")


def take_in(spark: SparkSession, folder: str, out: str) -> None:
    """Store all lines of files below ``folder`` that no earlier call with the same ``out`` has stored."""
    lines = spark.readStream.schema("value string").option("recursiveFileLookup", True).text(folder).select(
        "value", F.col("_metadata.file_path").alias("file"))
    query = parse_lines(lines).writeStream.trigger(availableNow=True).option("checkpointLocation", f"{out}/progress").partitionBy(
        "damaged").format("parquet").start(f"{out}/lines")
    query.awaitTermination()


def loaded_requests(spark: SparkSession, out: str) -> DataFrame:
    """The raw request log taken in so far, repeated deliveries once."""
    return spark.read.parquet(f"{out}/lines").filter("NOT CAST(damaged AS boolean)").select(*API_REQUESTS.names).dropDuplicates(["request_id"])


def damaged_lines(spark: SparkSession, out: str) -> DataFrame:
    """Every damaged line in full, with its file."""
    return spark.read.parquet(f"{out}/lines").filter("CAST(damaged AS boolean)").select("file", "line")
