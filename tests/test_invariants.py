"""Laws that hold across operators: no change creates a dangling reference or a
constraint violation, and report totals agree with each other."""

from __future__ import annotations
from haat.plans import reports as R
from haat.sources.tables import load_market
from tests.conftest import scale_dir


def _set(df):
    return {tuple(r) for r in df.collect()}


def test_report_totals_agree(spark):
    m = load_market(spark, scale_dir("sf0.01"))
    o = R.overview_stats(m).first()
    assert o.pending_orders + o.completed_orders + o.cancelled_orders <= o.total_orders
    by_status = {r.status: r.orders for r in R.orders_by_status(m).collect()}
    assert sum(by_status.values()) == o.total_orders
    assert by_status.get("delivered", 0) == o.completed_orders
    spent = sum(r.total_spent for r in R.customer_stats(m).collect())
    delivered_to_customers = m.orders.join(m.users.filter("role = 'customer'").select("id").withColumnRenamed(
        "id", "customer_id"), "customer_id", "left_semi").filter("status = 'delivered'").agg({"total_price": "sum"}).first()[0]
    assert spent == delivered_to_customers
    district_orders = sum(r.total_orders for r in R.district_stats(m).collect())
    attributed = m.orders.join(m.products.join(m.districts.select("id").withColumnRenamed("id", "district_id"),
                                               "district_id", "left_semi").select("id").withColumnRenamed(
        "id", "product_id"), "product_id", "left_semi").count()
    assert district_orders == attributed
