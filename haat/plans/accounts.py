"""Accounts of one role that share a phone are merged into one, which takes over all that they had."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from haat.functions.columns import is_phone, is_true, normalize_phone
from haat.session import work_dir
from haat.sources.tables import Market, load_market


def duplicate_accounts(users: DataFrame) -> DataFrame:
    """``user_id, kept_id`` of every account that another one of the same role and valid phone replaces.

    An active account is kept before others, then the oldest, then the smallest id.
    """
    valid = users.filter(is_phone("phone")).select(
        "id", "role", normalize_phone("phone").alias("phone"), (~is_true("is_active")).alias("idle"), "created_at")
    kept = valid.groupBy("role", "phone").agg(F.min(F.struct("idle", "created_at", "id")).alias("kept"), F.count(F.lit(1)).alias("n"))
    return valid.join(kept.filter("n > 1"), ["role", "phone"]).filter("id != kept.id").select(
        F.col("id").alias("user_id"), F.col("kept.id").alias("kept_id"))


def renamed(table: DataFrame, column: str, merged: DataFrame) -> DataFrame:
    """``table`` with merged accounts in ``column`` replaced by the kept ones."""
    new = merged.select(F.col("user_id").alias("merged_id"), "kept_id")
    return table.join(new, table[column] == F.col("merged_id"), "left").select(*(
        F.coalesce("kept_id", column).alias(column) if c == column else table[c] for c in table.columns))


def merge_duplicate_accounts(m: Market, merged: DataFrame) -> tuple[DataFrame, Market]:
    """Merge the accounts of ``duplicate_accounts``: what each one had, and the tables afterwards."""
    out = merged
    for name, table, column in (("products", m.products, "farmer_id"), ("orders", m.orders, "customer_id"),
                                ("deliveries", m.orders, "agent_id")):
        had = table.groupBy(F.col(column).alias("user_id")).agg(F.count(F.lit(1)).alias(name))
        out = out.join(had, "user_id", "left").withColumn(name, F.coalesce(name, F.lit(0)))
    users = m.users.join(merged.select(F.col("user_id").alias("id")), "id", "left_anti").select(m.users.columns)
    orders = renamed(renamed(m.orders, "customer_id", merged), "agent_id", merged)
    return out, m.replace(users=users, products=renamed(m.products, "farmer_id", merged), market_orders=orders)


def shared_phones(users: DataFrame) -> DataFrame:
    """Valid phones that accounts of different roles hold, with the number of accounts of each role."""
    held = users.filter(is_phone("phone")).groupBy(normalize_phone("phone").alias("phone"), "role").agg(
        F.count(F.lit(1)).alias("accounts"))
    return held.join(held.groupBy("phone").count().filter("count > 1").select("phone"), "phone", "left_semi")


def merge_duplicate_accounts_job(spark: SparkSession, path: str) -> DataFrame:
    """Merge duplicate accounts; store the new tables and the phones that roles still share."""
    m, out = load_market(spark, path), work_dir(spark, "merged-accounts")
    duplicate_accounts(m.users).write.parquet(f"{out}/merged")
    outcomes, after = merge_duplicate_accounts(m, spark.read.parquet(f"{out}/merged"))
    for name in ("users", "products", "market_orders"):
        after.table(name).write.parquet(f"{out}/{name}.parquet")
    shared_phones(spark.read.parquet(f"{out}/users.parquet")).write.parquet(f"{out}/shared_phones")
    return outcomes
