"""Pages for many listing requests at once.

Requests are reduced to their distinct query specs. Candidate rows meet the
specs through equi-joins, each spec is ranked, and ranked rows reach their
requests through an equi-join on ``(spec, limit, page)``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from haat.operators.relational import rank_within

# Up to this bound Spark cuts groups before a shuffle (spark.sql.optimizer.windowGroupLimitThreshold).
NEAR_TOP = 1000


def dynamic_order(sort_by: str, ascending: str, columns: tuple[str, ...], tie: str = "id") -> list[Column]:
    """Ordering for rows whose sort column and direction come from data.

    Within one spec all rows share ``sort_by`` and ``ascending``, so exactly
    one of the expressions varies; the others are constant nulls.
    """
    out = []
    for c in columns:
        chosen = F.col(sort_by) == c
        out.append(F.when(chosen & F.col(ascending), F.col(c)).asc_nulls_last())
        out.append(F.when(chosen & ~F.col(ascending), F.col(c)).desc_nulls_first())
    out.append(F.col(tie).asc())
    return out


def rank_specs(candidates: DataFrame, order: list[Column], requests: DataFrame) -> DataFrame:
    """``rank`` of each candidate inside its ``spec``, at least as deep as ``requests`` ask for.

    Specs that are only asked for near their top are cut to ``NEAR_TOP`` rows in
    every partition before they are shuffled. The others are ranked in ranges of
    rows, so that no task holds a whole spec, however many rows it matches.
    """
    # A page too deep for a number lies past every end and needs no rows.
    depth = requests.groupBy("spec").agg(F.max(F.coalesce(F.try_multiply("page", "limit"), F.lit(0))).alias("depth"))
    deep = depth.filter(F.col("depth") > NEAR_TOP).select("spec")
    top = Window.partitionBy("spec").orderBy(*order)
    near = candidates.join(deep, "spec", "left_anti").withColumn("rank", F.row_number().over(top)).filter(
        F.col("rank") <= F.lit(NEAR_TOP))
    if deep.isEmpty():
        return near
    return near.unionByName(rank_within(candidates.join(deep, "spec", "left_semi"), ["spec"], order, "rank"))


def attach_pages(requests: DataFrame, ranked: DataFrame, row_cols: list[str]) -> DataFrame:
    """Rows of each request's page: ``(request_id, position, *row_cols)``."""
    limits = requests.select("spec", "limit").distinct()
    paged = ranked.join(limits, "spec").withColumn(
        "page", F.ceil(F.col("rank") / F.col("limit")).cast("bigint"))
    return requests.select("request_id", "spec", "limit", "page").join(
        paged, ["spec", "limit", "page"]).select(
        "request_id", F.col("rank").cast("int").alias("position"), *row_cols)


def positive_int(value: Column, default: int) -> tuple[Column, Column]:
    """A page or limit parameter: (value or default, ok flag)."""
    digits = F.coalesce(value.rlike(r"^[0-9]+\z"), F.lit(False))
    parsed = F.when(digits, value.try_cast("bigint"))
    ok = value.isNull() | (parsed.isNotNull() & (parsed >= 1))
    return F.coalesce(parsed, F.lit(default)), ok
