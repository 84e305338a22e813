"""Loading of the five tables into a clean market, with all other rows in quarantine.

Tables are judged in the order of their references, so a rejected row also rejects the
rows that depend on it. Each judged table is stored before the next one refers to it.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from haat.functions.columns import ROLES, STATUSES, key_or_own
from haat.plans.snapshot import save
from haat.session import work_dir
from haat.sources.tables import SNAPSHOT_TABLES, Market, load_market

# Columns that refer to other tables, and the column whose values may occur only once.
REFERENCES = {
    "districts": {},
    "users": {"district_id": "districts"},
    "products": {"farmer_id": "users", "district_id": "districts"},
    "market_orders": {"product_id": "products", "customer_id": "users", "agent_id": "users"},
    "order_items": {"order_id": "market_orders", "product_id": "products"},
}
UNIQUE = {"districts": "name", "users": "phone"}


def _fits(**limits: int) -> Column:
    """No column is longer than its limit; null fits."""
    return reduce(Column.__and__, (F.coalesce(F.char_length(c) <= n, F.lit(True)) for c, n in limits.items()))


def row_rules() -> dict[str, Column]:
    """What every row of a table must satisfy by itself."""
    return {
        "districts": _fits(name=100),
        "users": F.col("phone").isNotNull() & F.col("role").isin(*ROLES) & _fits(name=255, phone=20, language=10, nid=20),
        "products": F.col("district_id").isNotNull() & (F.col("price") > 0) & _fits(name=255, category=100, unit=50),
        "market_orders": (F.col("quantity") > 0) & F.coalesce(F.col("status").isin(*STATUSES), F.lit(True)),
        "order_items": F.col("quantity") > 0,
    }


def judge(table: DataFrame, rule: Column, references: dict[str, DataFrame], unique: str | None) -> DataFrame:
    """Add ``code``: the first reason to reject a row, or null.

    ``references`` gives the ids that each referring column may name. Of equal
    ``unique`` values the earliest acceptable row keeps it.
    """
    code = F.when(~F.coalesce(rule, F.lit(False)), "CONSTRAINT_VIOLATION")
    judged, dangling = table, F.lit(False)
    for column, ids in references.items():
        known = ids.select(F.col("id").alias(f"known_{column}"))
        judged = judged.join(known, key_or_own(column, "id") == F.col(f"known_{column}"), "left")
        dangling = dangling | (F.col(column).isNotNull() & F.col(f"known_{column}").isNull())
    judged = judged.select(*table.columns, code.when(dangling, "INVALID_REFERENCE").alias("code"))
    if unique is None:
        return judged
    rank = F.struct("created_at", "id")
    first = judged.filter(F.col("code").isNull() & F.col(unique).isNotNull()).groupBy(F.col(unique).alias("value")).agg(
        F.min(rank).alias("first"))
    later = F.coalesce(rank > F.col("first"), F.lit(False))
    return judged.join(first, F.col(unique) == F.col("value"), "left").select(
        *table.columns, F.coalesce("code", F.when(later, "DUPLICATE_ENTRY")).alias("code"))


def load_clean_market(m: Market, out: str) -> tuple[Market, DataFrame]:
    """Store admitted rows as a market and rejected ones, in full, in a quarantine.

    Returns the clean market and table_name, row_id and code of all rejected
    rows. Copies of an order item load once.
    """
    spark, admitted, rejected = m.spark, {}, []
    for name in SNAPSHOT_TABLES:
        table = m.table(name).distinct() if name == "order_items" else m.table(name)
        judge(table, row_rules()[name], {c: admitted[t] for c, t in REFERENCES[name].items()}, UNIQUE.get(name)).write.parquet(
            f"{out}/judged/{name}")
        judged = spark.read.parquet(f"{out}/judged/{name}")
        admitted[name] = judged.filter(F.col("code").isNull()).drop("code")
        judged.filter(F.col("code").isNotNull()).write.parquet(f"{out}/quarantine/{name}")
        rejected.append(spark.read.parquet(f"{out}/quarantine/{name}").select(
            F.lit(name).alias("table_name"), F.col("id").alias("row_id"), "code"))
    save(Market(spark, **admitted), f"{out}/market")
    return load_market(spark, f"{out}/market"), reduce(DataFrame.unionByName, rejected)


def load_clean_market_job(spark: SparkSession, path: str) -> DataFrame:
    return load_clean_market(load_market(spark, path), work_dir(spark, "clean"))[1]
