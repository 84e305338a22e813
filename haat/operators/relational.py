"""Relational building blocks: embeds, sorting, paging, ranking and top-k.

Paging and top-k plan as ``TakeOrderedAndProject``: every partition keeps its
own best rows and only those are merged, so a page never gathers a table.
Dimension lookups are plain left joins; adaptive execution broadcasts a side
only after measuring it at run time.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from haat.session import checkpoint_root, stored


def embed(df: DataFrame, dim: DataFrame, fk: str, prefix: str, cols: list[str], key: str = "id") -> DataFrame:
    """To-one lookup of ``dim`` by ``df[fk]``; columns arrive as ``prefix_col``.

    A null or dangling key gives nulls; inactive targets still match. The
    dimension must be unique on ``key`` so the fact side is never repeated.
    """
    right = dim.select(F.col(key).alias(f"__{prefix}_key"), *[F.col(c).alias(f"{prefix}_{c}") for c in cols])
    return df.join(right, df[fk] == right[f"__{prefix}_key"], "left").drop(f"__{prefix}_key")


def sort_columns(by: str, ascending: bool, tie: str = "id") -> list[Column]:
    """One sort column plus the tie-breaker.

    Ascending puts nulls last and descending puts them first, as the source
    database does; ties break by ``tie`` ascending so pages are stable.
    """
    main = F.col(by).asc_nulls_last() if ascending else F.col(by).desc_nulls_first()
    return [main, F.col(tie).asc()]


def resolve_sort(sort_by: str | None, sort_order: str | None, allowed: tuple[str, ...],
                 default: str = "created_at") -> tuple[str, bool]:
    """An unknown column falls back to ``default``; anything but ``asc`` is descending."""
    by = sort_by if sort_by in allowed else default
    return by, sort_order == "asc"


def page(df: DataFrame, order: list[Column], page_no: int = 1, limit: int = 20) -> DataFrame:
    """Rows ranked ``(page-1)*limit + 1`` to ``page*limit`` with a ``position`` column."""
    if page_no < 1 or limit < 1:
        raise ValueError("page and limit start at 1")
    start = (page_no - 1) * limit
    top = df.orderBy(*order).limit(start + limit)
    ranked = top.withColumn("position", F.row_number().over(Window.orderBy(*order)).cast("int"))
    return ranked.filter(F.col("position") > start)


def page_info(df: DataFrame, page_no: int = 1, limit: int = 20) -> DataFrame:
    """Exact row count of the filtered listing and ``pages = ceil(total / limit)``."""
    return df.agg(F.count(F.lit(1)).alias("total")).select(
        F.lit(page_no).cast("int").alias("page"),
        F.lit(limit).cast("int").alias("limit"),
        F.col("total").cast("bigint").alias("total"),
        F.ceil(F.col("total") / F.lit(limit)).cast("bigint").alias("pages"),
    )


def top_k(df: DataFrame, order: list[Column], k: int) -> DataFrame:
    """The first ``k`` rows by ``order``, numbered from 1 in ``position``."""
    return page(df, order, 1, k)




def global_rank(df: DataFrame, order: list[str], name: str = "position") -> DataFrame:
    """Rank every row of ``df`` by unique ``order`` columns without a single-task window."""
    return rank_within(df.withColumn("__all", F.lit(0)), ["__all"], order, name).drop("__all")


def lookup(keys: DataFrame, df: DataFrame, key: str, found: Column | None = None) -> DataFrame:
    """Left join of requested keys to ``df``, with ``__found`` marking a usable match."""
    right = df.withColumn("__found", F.lit(True) if found is None else found)
    return keys.join(right, key, "left").withColumn("__found", F.coalesce(F.col("__found"), F.lit(False)))


def rank_within(df: DataFrame, keys: list[str], order: list[str | Column], name: str = "position") -> DataFrame:
    """Rank rows from 1 inside each group of ``keys`` by ``order``, columns or sort expressions without ties.

    Unlike a window partitioned by ``keys``, a hot group is not sent to one
    task: rows are range-partitioned on ``keys + order`` so a large group
    spans several partitions, and each row's rank is its offset inside its
    partition plus the group's row counts in earlier partitions.
    """
    spark = df.sparkSession
    cols = keys + order
    # No fixed count: adaptive execution sizes the range partitions to the data.
    tagged = df.repartitionByRange(*cols).sortWithinPartitions(*cols).withColumn(
        "__pid", F.spark_partition_id()).withColumn("__mid", F.monotonically_increasing_id())
    # Physical ids: materialise once so both uses agree, also after a retry.
    checkpoint_root(spark)
    tagged = tagged.checkpoint(eager=True)
    local = Window.partitionBy("__pid", *keys).orderBy("__mid")
    tagged = tagged.withColumn("__local", F.row_number().over(local))
    counts = tagged.groupBy("__pid", *keys).agg(F.count(F.lit(1)).alias("__n"))
    earlier = Window.partitionBy(*keys).orderBy("__pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.withColumn("__offset", F.coalesce(F.sum("__n").over(earlier), F.lit(0))).drop("__n")
    out = tagged.join(offsets, ["__pid", *keys])
    return out.withColumn(name, (F.col("__offset") + F.col("__local")).cast("int")).drop(
        "__pid", "__mid", "__local", "__offset")


def running_sum_within(df: DataFrame, keys: list[str], order: list[str], value: str, name: str) -> DataFrame:
    """Inclusive running sum of ``value`` inside each group, ordered by unique ``order``.

    Same partition-offset scheme as ``rank_within``: a hot group is split over
    several range partitions and stitched together with per-partition totals.
    """
    spark = df.sparkSession
    cols = keys + order
    # No fixed count: adaptive execution sizes the range partitions to the data.
    tagged = df.repartitionByRange(*cols).sortWithinPartitions(*cols).withColumn(
        "__pid", F.spark_partition_id()).withColumn("__mid", F.monotonically_increasing_id())
    checkpoint_root(spark)
    tagged = tagged.checkpoint(eager=True)
    local = Window.partitionBy("__pid", *keys).orderBy("__mid").rowsBetween(Window.unboundedPreceding, 0)
    tagged = tagged.withColumn("__local", F.sum(value).over(local))
    totals = tagged.groupBy("__pid", *keys).agg(F.sum(value).alias("__t"))
    earlier = Window.partitionBy(*keys).orderBy("__pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.withColumn("__offset", F.sum("__t").over(earlier)).drop("__t")
    out = tagged.join(offsets, ["__pid", *keys])
    return out.withColumn(name, F.col("__local") + F.coalesce(F.col("__offset"), F.lit(0))).drop(
        "__pid", "__mid", "__local", "__offset")


def running_last_within(df: DataFrame, keys: list[str], order: list[str], value: str, name: str,
                        inclusive: bool = True) -> DataFrame:
    """Latest non-null ``value`` at or before each row (strictly before if not ``inclusive``).

    Linear in the rows and, like ``running_sum_within``, a hot group is split
    over several range partitions: each partition carries in the latest value
    of the group's earlier partitions.
    """
    spark = df.sparkSession
    cols = keys + order
    # No fixed count: adaptive execution sizes the range partitions to the data.
    tagged = df.repartitionByRange(*cols).sortWithinPartitions(*cols).withColumn(
        "__pid", F.spark_partition_id()).withColumn("__mid", F.monotonically_increasing_id())
    checkpoint_root(spark)
    tagged = tagged.checkpoint(eager=True)
    end = 0 if inclusive else -1
    local = Window.partitionBy("__pid", *keys).orderBy("__mid").rowsBetween(Window.unboundedPreceding, end)
    tagged = tagged.withColumn("__local", F.last(value, ignorenulls=True).over(local))
    summary = tagged.filter(F.col(value).isNotNull()).groupBy("__pid", *keys).agg(
        F.max_by(F.struct(F.col(value).alias("x")), F.col("__mid")).alias("__tail"))
    earlier = Window.partitionBy(*keys).orderBy("__pid").rowsBetween(Window.unboundedPreceding, -1)
    pids = tagged.select("__pid", *keys).distinct()
    all_carries = pids.join(summary.select("__pid", *keys, "__tail"), ["__pid", *keys], "left").withColumn(
        "__carry", F.last("__tail", ignorenulls=True).over(earlier)).select("__pid", *keys, "__carry")
    out = tagged.join(all_carries, ["__pid", *keys], "left")
    return out.withColumn(name, F.coalesce(F.col("__local"), F.col("__carry.x"))).drop(
        "__pid", "__mid", "__local", "__carry")


def state_before(df: DataFrame, keys: list[str], order: list[str], values: list[str], change: str, wanted: Column) -> DataFrame:
    """The ``wanted`` rows with the latest non-null of each of ``values`` and the sum of ``change`` up to them.

    Rows are events of one group in ``order``. As in ``running_last_within``, a hot
    group is split over range partitions, which carry in what earlier ones ended with.
    """
    cols = [*keys, *order]
    tagged = df.repartitionByRange(*cols).sortWithinPartitions(*cols).withColumn(
        "__pid", F.spark_partition_id()).withColumn("__mid", F.monotonically_increasing_id())
    tagged = stored(tagged, "events")
    here = ["__pid", *keys]
    local = Window.partitionBy(*here).orderBy("__mid").rowsBetween(Window.unboundedPreceding, 0)
    earlier = Window.partitionBy(*keys).orderBy("__pid").rowsBetween(Window.unboundedPreceding, -1)
    ends = tagged.groupBy(*here).agg(F.sum(change).alias(change), *(
        F.max_by(v, F.when(F.col(v).isNotNull(), F.col("__mid"))).alias(v) for v in values))
    carried = ends.select(*here, F.sum(change).over(earlier).alias(f"__{change}"), *(
        F.last(v, ignorenulls=True).over(earlier).alias(f"__{v}") for v in values))
    rest = [c for c in df.columns if c not in (*values, change)]
    found = tagged.select("__pid", *rest, F.sum(change).over(local).alias(change), *(
        F.last(v, ignorenulls=True).over(local).alias(v) for v in values)).filter(wanted)
    return found.join(carried, here, "left").select(
        *rest, (F.coalesce(change, F.lit(0)) + F.coalesce(f"__{change}", F.lit(0))).alias(change),
        *(F.coalesce(v, f"__{v}").alias(v) for v in values))


# Named column sets of the user table used across listings and exports.
VIEWS = {
    "profile": ["id", "name", "phone", "role", "language", "image_url", "nid", "district_id", "registration_date",
                "is_active"],
    "contact": ["id", "name", "phone"],
    "agent_card": ["id", "name", "phone", "district_id"],
}


def project(df: DataFrame, view: str) -> DataFrame:
    """One of the named column sets (``profile``, ``contact``, ``agent_card``)."""
    return df.select(*VIEWS[view])


def append(table: DataFrame, rows: DataFrame, defaults: dict[str, object] | None = None) -> DataFrame:
    """Insert ``rows`` into ``table``: missing columns get ``defaults`` or null, types follow the table."""
    defaults = defaults or {}
    filled = rows.select(*[
        (F.col(f.name) if f.name in rows.columns else F.lit(defaults.get(f.name))).cast(f.dataType).alias(f.name)
        for f in table.schema.fields])
    if defaults:
        filled = filled.select(*[
            F.coalesce(F.col(c), F.lit(defaults[c]).cast(table.schema[c].dataType)).alias(c) if c in defaults else F.col(c)
            for c in table.columns])
    return table.unionByName(filled)
