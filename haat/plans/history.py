"""An audit trail: every row that an accepted write request inserted, updated or deleted, with old and new values."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from haat.operators.batch import ORDER
from haat.operators.relational import running_last_within, running_sum_within
from haat.plans.replay import SCHEMAS, replay
from haat.session import work_dir
from haat.sources.requests import load_requests
from haat.sources.tables import ORDER_ITEMS, Market, load_market


def _as_text(names: list[str]) -> Column:
    """A row's columns by name, as text."""
    return F.map_from_arrays(F.array(*map(F.lit, names)), F.array(*(F.col(c).cast("string") for c in names)))


def _sales(m: Market, outcomes: DataFrame, effects: DataFrame) -> DataFrame:
    """The stock that each accepted order leaves, as an update of its product.

    It is what the last request that set the stock put there, less all sold since.
    """
    sold = outcomes.filter("kind = 'place_orders' AND code = 'OK'").select(F.col("product_id").alias("id"), "stocked", *ORDER, "q")
    put = effects.filter((F.col("tbl") == "products") & F.map_contains_key("sets", F.lit("stocked"))).select(
        "id", F.col("sets")["stocked"].alias("stocked"), F.col("sets")["available_quantity"].cast("decimal(10,2)").alias("stock"))
    stored = m.products.join(sold.select("id"), "id", "left_semi").select("id", F.lit("").alias("stocked"), F.col("available_quantity").alias("stock"))
    left = running_sum_within(sold, ["id", "stocked"], ORDER, "q", "taken").join(put.unionByName(stored), ["id", "stocked"])
    return left.select(*ORDER, F.lit("products").alias("tbl"), "id", F.lit(True).alias("alive"), F.lit(True).alias("alive_after"), F.create_map(
        F.lit("available_quantity"), (F.col("stock") - F.col("taken")).cast("decimal(10,2)").cast("string")).alias("sets"))


def _with_old_values(m: Market, writes: DataFrame) -> DataFrame:
    """Add ``old_values``: of an update the columns that it sets, of a deletion the whole row, as they were before."""
    row_columns = reduce(lambda out, tbl: out.when(F.col("tbl") == tbl, F.array(*map(F.lit, SCHEMAS[tbl].names))), SCHEMAS, F)
    columns = F.when(F.col("alive_after"), F.map_keys("sets")).otherwise(row_columns)
    made = writes.select(*ORDER, "tbl", "id", "alive", "alive_after", "sets", F.explode(columns).alias("column")).select(
        *ORDER, "tbl", "id", "alive", "column", F.when(F.col("alive_after"), F.struct(F.col("sets")[F.col("column")].alias("x"))).alias("value"))
    touched = writes.filter("alive").select("tbl", "id").distinct()
    stored = [m.table(tbl).join(touched.filter(F.col("tbl") == tbl), "id", "left_semi").select(
        F.lit(tbl).alias("tbl"), "id", F.explode(_as_text(SCHEMAS[tbl].names)).alias("column", "x")) for tbl in SCHEMAS]
    first = reduce(DataFrame.unionByName, stored).select("tbl", "id", "column", F.struct("x").alias("value"))
    seen = running_last_within(made.unionByName(first, allowMissingColumns=True), ["tbl", "id", "column"], ORDER, "value", "old", inclusive=False)
    old = seen.filter("alive").groupBy("request_id", "tbl", "id").agg(
        F.map_from_entries(F.collect_list(F.struct("column", "old.x"))).alias("old_values"))
    return writes.join(old, ["request_id", "tbl", "id"], "left")


def change_trail(m: Market, requests: DataFrame, outcomes: DataFrame, effects: DataFrame) -> DataFrame:
    """One row per row touched by an accepted write of ``requests``, given what their replay found.

    ``operation`` is insert, update or delete, cascades included. Values are maps from
    column to text; a deletion has no new ones and an insertion no old ones. Rows go by
    the id they are stored under. Repeated rows of an order item count as one.
    """
    columns = [*ORDER, "tbl", "id", "alive", "alive_after"]
    writes = effects.select(*columns, F.map_filter("sets", lambda c, _: c != "stocked").alias("sets")).unionByName(
        _sales(m, outcomes, effects)).checkpoint(eager=True)
    operation = F.when(~F.col("alive"), "insert").when(F.col("alive_after"), "update").otherwise("delete")
    trail = _with_old_values(m, writes).select(
        *ORDER, F.col("tbl").alias("table_name"), F.col("id").alias("row_id"), operation.alias("operation"), "old_values",
        F.when(F.col("alive_after"), F.col("sets")).alias("new_values"))
    lost = writes.filter("tbl = 'market_orders' AND NOT alive_after").select(*ORDER, F.col("id").alias("order_id"))
    items = m.items.join(lost, "order_id").dropDuplicates(["id"]).select(
        *ORDER, F.lit("order_items").alias("table_name"), F.col("id").alias("row_id"), F.lit("delete").alias("operation"),
        _as_text(ORDER_ITEMS.names).alias("old_values"), F.lit(None).cast("map<string,string>").alias("new_values"))
    actors = requests.select("request_id", "actor_id")
    return trail.unionByName(items).join(actors, "request_id")


def change_history_job(spark: SparkSession, path: str) -> DataFrame:
    """Store the audit trail of the whole request log, and count the rows touched by request, table and operation."""
    out = work_dir(spark, "history")
    load_requests(spark, path).write.parquet(f"{out}/requests")
    m, requests = load_market(spark, path), spark.read.parquet(f"{out}/requests")
    change_trail(m, requests, *replay(m, requests)).write.partitionBy("table_name").parquet(f"{out}/trail")
    return spark.read.parquet(f"{out}/trail").groupBy("request_id", "table_name", "operation").agg(F.count(F.lit(1)).alias("rows"))
