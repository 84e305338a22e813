"""Agent directory, monthly performance, clean loading, even assignment and profile photos."""

from __future__ import annotations

from collections import Counter
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from haat.functions import png
from haat.plans import cleaning, listings, media
from haat.session import work_dir
from haat.sources.tables import SNAPSHOT_TABLES, load_market
from tests.conftest import  scale_dir

WHERE = ["sf0.01", "odd"]


def rejected_by_hand(rows):
    """Codes of all rejected rows, judged one table after the other."""
    codes, admitted = {}, {}
    longest = {"districts": {"name": 100}, "users": {"name": 255, "phone": 20, "language": 10, "nid": 20},
               "products": {"name": 255, "category": 100, "unit": 50}}
    for table in SNAPSHOT_TABLES:
        held, admitted[table] = set(), set()
        for row in sorted(rows[table], key=lambda row: (row["created_at"], row["id"])):
            broken = any(row[c] is not None and len(row[c]) > n for c, n in longest.get(table, {}).items())
            if table == "users":
                broken |= row["phone"] is None or row["role"] not in ("farmer", "customer", "agent", "admin")
            if table == "products":
                broken |= row["district_id"] is None or row["price"] <= 0
            if table in ("market_orders", "order_items"):
                broken |= row["quantity"] <= 0
            if table == "market_orders":
                broken |= row["status"] not in (None, "booked", "confirmed", "picked", "delivered", "cancelled")
            value = row[cleaning.UNIQUE[table]] if table in cleaning.UNIQUE else None
            if broken:
                codes[table, row["id"]] = "CONSTRAINT_VIOLATION"
            elif any(row[c] is not None and row[c] not in admitted[t] for c, t in cleaning.REFERENCES[table].items()):
                codes[table, row["id"]] = "INVALID_REFERENCE"
            elif value is not None and value in held:
                codes[table, row["id"]] = "DUPLICATE_ENTRY"
            else:
                held.add(value)
                admitted[table].add(row["id"])
    return codes, admitted


@pytest.mark.parametrize("where", WHERE)
def test_profile_photos(spark, where):
    m = load_market(spark, scale_dir(where))
    outcomes, users, replaced = media.apply_profile_photos(m, work_dir(spark, "photos"))
    people = {row.id: row for row in m.users.collect()}
    codes, last, taken = {}, {}, Counter()
    for photo in m.uploads.filter(F.col("image_type") == "user").orderBy("received_at", "upload_id").collect():
        owner = people.get(photo.uploader_id)
        codes[photo.upload_id] = (
            "USER_NOT_FOUND" if owner is None else "ACCOUNT_INACTIVE" if not owner.is_active
            else "INVALID_FILE_TYPE" if not (photo.mimetype or "").startswith("image/")
            else "FILE_TOO_LARGE" if photo.length > 10_485_760
            else "UPLOAD_FAILED" if png.decode(photo.content) is None else "OK")
        if codes[photo.upload_id] == "OK":
            last[photo.uploader_id] = photo.upload_id
            taken[photo.uploader_id] += 1
    rows = outcomes.collect()
    assert {row.upload_id: row.code for row in rows} == codes and len(rows) == len(codes)
    assert {row.user_id: row.upload_id for row in rows if row.current} == last
    changed = {row.id for row in users.collect() if row.image_url != people[row.id].image_url}
    assert changed == set(last) and users.count() == len(people)
    removed = Counter(row.user_id for row in replaced.collect())
    assert removed == Counter({u: n - 1 + (people[u].image_url is not None) for u, n in taken.items()})


@pytest.fixture
def large_tables(spark):
    """Joins are planned as for tables too large to be broadcast."""
    settings = {"spark.sql.adaptive.enabled": "false", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    previous = {name: spark.conf.get(name) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    yield
    for name, value in previous.items():
        spark.conf.set(name, value)


def test_rows_without_a_reference_are_judged_by_many_tasks(spark, large_tables):
    rows = spark.range(200).select(F.col("id").cast("string").alias("id"), F.lit(None).cast("string").alias("agent_id"))
    judged = cleaning.judge(rows, F.lit(True), {"agent_id": rows.select("id")}, None)
    assert judged.filter("code IS NULL").count() == 200
    assert judged.select(F.spark_partition_id()).distinct().count() > 1


def test_exported_orders_are_never_sorted(spark, large_tables):
    plan = listings.order_details_export(load_market(spark, scale_dir("sf0.001")))._jdf.queryExecution().executedPlan().toString()
    # Only products are sorted, to meet their farmers and districts.
    assert plan.count("ShuffledHashJoin") == 3 and plan.count("SortMergeJoin") == 2
