"""Column helpers on small made-up values, odd ones included."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import functions as F

from haat.functions import columns as X


def test_formats_and_defaults(spark):
    rows = [("1cfe2d03-29ba-40fd-bfdd-4ee285a1c61f", "1234567890", None, "2.345"),
            ("1CFE2D03-29BA-40FD-BFDD-4EE285A1C61F\n", "123456789012", "x", "-2.345"),
            ("not-a-uuid", "12345678901234567", None, "0.005"),
            (None, None, None, None)]
    df = spark.createDataFrame(rows, "u string, n string, c string, d string")
    got = df.select(X.is_uuid("u").alias("u"), X.is_nid("n").alias("n"),
                    X.or_default("c", "Uncategorized").alias("c"),
                    X.half_up_cents(F.col("d").cast("decimal(10,3)")).alias("d")).collect()
    assert [tuple(r) for r in got] == [
        (True, True, "Uncategorized", Decimal("2.35")),
        (False, False, "x", Decimal("-2.35")),
        (False, True, "Uncategorized", Decimal("0.01")),
        (False, False, "Uncategorized", None)]


def test_ids_are_deterministic_and_uuid_shaped(spark):
    df = spark.range(5).select(X.uuid_from(F.lit("order"), F.col("id")).alias("a"),
                               X.uuid_from(F.lit("order"), F.col("id")).alias("b"),
                               X.uuid_from(F.lit("product"), F.col("id")).alias("c"))
    rows = df.collect()
    assert all(r.a == r.b and r.a != r.c for r in rows) and len({r.a for r in rows}) == 5
    assert all(x for (x,) in df.select(X.is_uuid("a")).collect())
