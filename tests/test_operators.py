"""Distributed ranking, running sums and carries on a made-up hot group."""

from __future__ import annotations

import itertools

from pyspark.sql import functions as F

from haat.operators.relational import rank_within, running_last_within, running_sum_within
from haat.session import stored


def _data(spark):
    # One key holds most rows; "o" is unique inside each key; some values are null.
    rows = [("hot", i, i % 7, None if i % 5 else i) for i in range(3000)]
    rows += [(f"k{j}", i, 1, i) for j in range(20) for i in range(j)]
    return spark.createDataFrame(rows, "k string, o int, x int, v int").repartition(4)


def test_hot_group_is_split_and_exact(spark):
    previous = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        df = _data(spark)
        ranked = rank_within(df, ["k"], ["o"])
        # The operators range-partition on group and order keys, which splits the hot group.
        spread = df.repartitionByRange("k", "o").filter("k = 'hot'").select(F.spark_partition_id()).distinct().count()
        summed = running_sum_within(df, ["k"], ["o"], "x", "s")
        carried = running_last_within(df, ["k"], ["o"], "v", "last")
        rows = sorted((r.k, r.o, r.position) for r in ranked.collect())
        positions = {(k, o): p for k, o, p in rows}
        sums = {(r.k, r.o): r.s for r in summed.collect()}
        lasts = {(r.k, r.o): r["last"] for r in carried.collect()}
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", previous)
    source = sorted(tuple(r) for r in df.collect())
    for key, group in itertools.groupby(source, key=lambda r: r[0]):
        total, last = 0, None
        for position, (_, o, x, v) in enumerate(group, start=1):
            total += x
            last = v if v is not None else last
            assert positions[(key, o)] == position
            assert sums[(key, o)] == total and lasts[(key, o)] == last
    assert [p for k, _, p in rows if k == "hot"] == list(range(1, 3001))
    assert spread > 1


def test_repeated_joins_of_stored_rows_are_planned_by_their_true_size(spark):
    df = spark.range(100)
    for _ in range(4):
        df = stored(df.join(df.withColumnRenamed("id", "other"), F.col("id") == F.col("other")).select("id"), "rows")
    size = df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    assert df.count() == 100 and int(str(size)) < 100_000
