"""Weekly demand per district and product category, forecast from the weeks before."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from haat.session import work_dir
from haat.sources.tables import Market, load_market

GROUP = ["district_id", "category"]
WEEKS = 8
# Weeks whose mean gives a group's level, and weeks that give the trend of all orders.
LEVEL_WEEKS, TREND_WEEKS = 13, 26
TESTED_FROM, PLANNED_FROM = date(2025, 11, 3), date(2025, 12, 29)


def weekly_orders(m: Market) -> DataFrame:
    """Orders per week (its Monday, UTC), product district and category; orders without a category are Uncategorized."""
    # Counted per product first, so that a popular one meets its product row once a week.
    week = F.date_trunc("week", "created_at").cast("date").alias("week")
    counts = m.orders.groupBy("product_id", week).agg(F.count(F.lit(1)).alias("orders"))
    products = m.products.select(F.col("id").alias("product_id"), "district_id", "category")
    return counts.join(products, "product_id", "left").groupBy(
        "week", "district_id", F.coalesce("category", F.lit("Uncategorized")).alias("category")).agg(F.sum("orders").alias("orders"))


def growth(weekly: DataFrame, first: date, weeks: int) -> list[float]:
    """Expected orders of all groups in each week from ``first`` on, relative to the mean of the level weeks."""
    totals = weekly.filter((F.col("week") < F.lit(first)) & (F.col("week") >= F.lit(first - timedelta(weeks=TREND_WEEKS)))).groupBy(
        "week").agg(F.sum("orders").alias("total")).withColumn("at", F.datediff("week", F.lit(first)) / 7)
    line = totals.agg(F.regr_slope("total", "at").alias("slope"), F.regr_intercept("total", "at").alias("start")).first()
    if line.slope is None:
        return [1.0] * weeks
    level = line.start - line.slope * (LEVEL_WEEKS + 1) / 2
    return [max(0.0, line.start + line.slope * at) / level if level > 0 else 1.0 for at in range(weeks)]


def forecast_demand(weekly: DataFrame, first: date, weeks: int = WEEKS) -> DataFrame:
    """Orders and forecast of ``weeks`` weeks from the Monday ``first`` for every group with earlier orders.

    A group keeps the mean of its last weeks, which single weeks hardly move, and
    follows the trend of all orders, since most groups are too small for one of
    their own. Nothing from ``first`` on is used for the forecast.
    """
    recent = F.col("week").between(F.lit(first - timedelta(weeks=LEVEL_WEEKS)), F.lit(first - timedelta(days=1)))
    days = [first + timedelta(weeks=at) for at in range(weeks)]
    groups = weekly.groupBy(*GROUP).agg(
        F.min("week").alias("since"), (F.coalesce(F.sum(F.when(recent, F.col("orders"))), F.lit(0)) / LEVEL_WEEKS).alias("level"),
        *(F.coalesce(F.sum(F.when(F.col("week") == F.lit(day), F.col("orders"))), F.lit(0)).alias(f"orders_{at}")
          for at, day in enumerate(days)))
    rows = F.array(*(F.struct(F.lit(day).alias("week"), F.col(f"orders_{at}").alias("orders"), (F.col("level") * factor).alias("forecast"))
                     for at, (day, factor) in enumerate(zip(days, growth(weekly, first, weeks)))))
    return groups.filter(F.col("since") < F.lit(first)).select(*GROUP, F.inline(rows)).select("week", *GROUP, "orders", "forecast")


def forecast_demand_job(spark: SparkSession, path: str) -> DataFrame:
    """Store the forecast of the coming weeks and return the one of past weeks beside what was ordered."""
    out = work_dir(spark, "demand")
    weekly_orders(load_market(spark, path)).write.parquet(f"{out}/weekly")
    weekly = spark.read.parquet(f"{out}/weekly")
    forecast_demand(weekly, PLANNED_FROM).drop("orders").write.parquet(f"{out}/forecast")
    return forecast_demand(weekly, TESTED_FROM)
