"""Reports against their reference SQL, plus hand-built edge cases."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from haat.plans import reports as R
from haat.sources.tables import DISTRICTS, ORDERS, PRODUCTS, USERS, Market


def _ts(s):
    return dt.datetime.fromisoformat(s).replace(tzinfo=dt.timezone.utc)


def _market(spark, users=(), products=(), orders=(), districts=()):
    def frame(rows, schema):
        names = schema.fieldNames()
        full = [tuple(r.get(n) for n in names) for r in rows]
        return spark.createDataFrame(full, schema)
    return Market(spark, None, users=frame(users, USERS), products=frame(products, PRODUCTS),
                  market_orders=frame(orders, ORDERS), districts=frame(districts, DISTRICTS))


def test_farmer_with_inactive_product_and_delivered_order(spark):
    m = _market(spark,
                users=[{"id": "f1", "role": "farmer"}, {"id": "f2", "role": "farmer"}],
                products=[{"id": "p1", "farmer_id": "f1", "is_active": False, "price": Decimal("50.00")}],
                orders=[{"id": "o1", "product_id": "p1", "customer_id": "c", "total_price": Decimal("50.00"),
                         "status": "delivered"}])
    rows = {r.farmer_id: r for r in R.farmer_stats(m).collect()}
    assert (rows["f1"].total_products, rows["f1"].total_orders, rows["f1"].total_revenue,
            rows["f1"].pending_orders) == (0, 1, Decimal("50.00"), 0)
    assert (rows["f2"].total_products, rows["f2"].total_orders, rows["f2"].total_revenue) == (0, 0, Decimal("0.00"))


def test_order_counts_for_product_district(spark):
    m = _market(spark,
                users=[{"id": "c", "role": "customer", "district_id": "X", "is_active": True}],
                products=[{"id": "p", "farmer_id": "f", "district_id": "Y", "is_active": True}],
                orders=[{"id": "o", "product_id": "p", "customer_id": "c", "status": "booked"}],
                districts=[{"id": "X", "name": "x"}, {"id": "Y", "name": "y"}])
    rows = {r.district_id: r.total_orders for r in R.district_stats(m).collect()}
    assert rows == {"X": 0, "Y": 1}


def test_null_and_literal_uncategorized_merge(spark):
    m = _market(spark, products=[{"id": "a", "category": None, "is_active": True},
                                 {"id": "b", "category": "Uncategorized", "is_active": True},
                                 {"id": "c", "category": "Rice", "is_active": None}])
    assert [tuple(r) for r in R.products_by_category(m).collect()] == [("Uncategorized", 2)]


def test_recent_registration_boundary_is_inclusive(spark):
    m = _market(spark, users=[{"id": "u", "role": "customer", "is_active": False,
                               "registration_date": _ts("2025-12-01 12:00:00")}],
                districts=[{"id": "d", "name": "n"}])
    row = R.user_report(m).collect()[0]
    assert row.recent_registrations == 1 and row.inactive_users == 1 and row.active_users == 0
    assert row.users_by_role == {} and row.users_by_district == {"n": 0}


def test_month_label_follows_zone(spark):
    m = _market(spark, orders=[{"id": "o", "product_id": "p", "customer_id": "c", "status": "booked",
                                "created_at": _ts("2024-01-31 19:00:00")}])
    utc = [tuple(r) for r in R.orders_by_month(m, "2024-06-01 00:00:00", "UTC").collect()]
    dhaka = [tuple(r) for r in R.orders_by_month(m, "2024-06-01 00:00:00", "Asia/Dhaka").collect()]
    assert utc == [("2024-01", 1)] and dhaka == [("2024-02", 1)]


def test_empty_tables_give_zero_rows(spark):
    m = _market(spark)
    row = R.overview_stats(m).collect()[0]
    assert row.total_orders == 0 and row.total_revenue == Decimal("0.00")
    rep = R.order_report(m).collect()[0]
    assert rep.orders_by_status == {} and rep.average_order_value == 0.0


def test_month_labels_ignore_the_session_zone(spark):
    m = _market(spark, orders=[{"id": "o", "product_id": "p", "customer_id": "c", "status": "booked",
                                "created_at": _ts("2024-01-31 19:00:00")}])
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        utc = [tuple(r) for r in R.orders_by_month(m, "2024-06-01 00:00:00", "UTC").collect()]
        dhaka = [tuple(r) for r in R.orders_by_month(m, "2024-06-01 00:00:00", "Asia/Dhaka").collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert utc == [("2024-01", 1)] and dhaka == [("2024-02", 1)]
