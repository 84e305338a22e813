"""The raw request log as a typed, de-duplicated request table.

Each logged call becomes one row with an action name (method plus the path's
non-id segments), the id it targets, its query string and a parsed JSON body.
Bodies stay JVM-side as VARIANT values; nothing is parsed in Python.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from haat.functions.columns import UUID_PATTERN
from haat.session import work_dir
from haat.sources.tables import read_table

LATE_AFTER = "1 hour"
PARSED_COLUMNS = ["request_id", "received_at", "ts", "client", "actor_id", "method", "action", "target_id",
                  "query", "body", "body_ok", "late"]


def body_variant(body: str | Column = "body") -> Column:
    """The body as a VARIANT, or null when it is not valid JSON."""
    return F.try_parse_json(F.col(body) if isinstance(body, str) else body)


def is_object(v: Column) -> Column:
    return F.coalesce(F.schema_of_variant(v).startswith("OBJECT"), F.lit(False))


def parse_requests(log: DataFrame) -> DataFrame:
    """Typed requests, one per ``request_id`` (repeated deliveries are identical).

    Duplicates are dropped on ``request_id`` together with the columns derived
    from the path. That changes nothing, since repeats are exact copies, but
    it lets a later filter on the route move below the de-duplication, so
    only the route's rows are shuffled.
    """
    path_only = F.split_part(F.col("path"), F.lit("?"), F.lit(1))
    segments = F.split(F.regexp_replace(path_only, r"^/api/v1/", ""), "/")
    named = F.filter(segments, lambda s: ~s.rlike(UUID_PATTERN) & (s != ""))
    action = F.concat_ws("_", F.lower(F.col("method")), F.replace(F.array_join(named, "_"), F.lit("-"), F.lit("_")))
    target = F.get(F.filter(F.split(path_only, "/"), lambda s: s.rlike(UUID_PATTERN)), 0)
    query = F.when(F.col("path").contains("?"), F.expr("substr(path, instr(path, '?') + 1)"))
    annotated = log.select("*", action.alias("action"), target.alias("target_id"))
    dedup = annotated.dropDuplicates(["request_id", "action", "target_id"])
    v = body_variant("body")
    return dedup.select(
        "request_id", "received_at", "ts", "client", "actor_id", "method", "action", "target_id",
        query.alias("query"),
        "body",
        (F.col("body").isNull() | is_object(v)).alias("body_ok"),
        F.coalesce(F.col("received_at") > F.col("ts") + F.expr(f"INTERVAL {LATE_AFTER}"), F.lit(False)).alias("late"),
    )


def query_param(name: str, query: str | Column = "query") -> Column:
    """URL-decoded value of one query-string parameter; null when absent or empty."""
    q = F.col(query) if isinstance(query, str) else query
    raw = F.regexp_extract(F.concat(F.lit("&"), F.coalesce(q, F.lit(""))), rf"&{name}=([^&]*)", 1)
    decoded = F.try_url_decode(raw)
    return F.when(raw != "", decoded)


def route(parsed: DataFrame, action: str, with_target: bool | None = None) -> DataFrame:
    """Requests of one action; ``with_target`` requires or forbids a path id."""
    out = parsed.filter(F.col("action") == action)
    if with_target is True:
        out = out.filter(F.col("target_id").isNotNull())
    elif with_target is False:
        out = out.filter(F.col("target_id").isNull())
    return out


def load_requests(spark: SparkSession, path: str) -> DataFrame:
    return parse_requests(read_table(spark, path, "api_requests"))


def parse_requests_job(spark: SparkSession, path: str) -> DataFrame:
    """Parse the log, quarantine malformed bodies and store requests by day of ``ts``."""
    out = work_dir(spark, "requests")
    # Rebalancing puts a day's rows together and splits large days into files of even size.
    load_requests(spark, path).withColumn("day", F.to_date("ts")).hint("rebalance", "day").write.partitionBy("day").parquet(
        f"{out}/requests")
    stored = spark.read.parquet(f"{out}/requests").select(*PARSED_COLUMNS)
    stored.filter(~F.col("body_ok")).write.parquet(f"{out}/rejects")
    return stored
