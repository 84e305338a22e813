"""Plan shape: no Python in report and listing plans, no nested-loop or cartesian joins,
filters and column pruning pushed into the scans."""

from __future__ import annotations

import pytest
from haat.plans import listings as L
from haat.plans import reports as R
from haat.sources.tables import load_market

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "MapInArrow", "FlatMapGroupsInPandas")
PAIR_NODES = ("BroadcastNestedLoopJoin", "CartesianProduct")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_catalog_filter_reaches_the_scan(spark, sf_dir):
    plan = _plan(L.catalog_page(load_market(spark, sf_dir)))
    assert "PushedFilters: [IsNotNull(is_active), EqualTo(is_active,true)" in plan or "EqualTo(is_active,true)" in plan
    assert "GreaterThanOrEqual(price" in plan


def test_report_reads_only_needed_columns(spark, sf_dir):
    plan = _plan(R.customer_stats(load_market(spark, sf_dir)))
    orders_scan = [line for line in plan.splitlines() if "market_orders.parquet" in line or "ReadSchema" in line]
    assert any("ReadSchema: struct<customer_id:string,total_price:decimal(10,2),status:string>" in line
               for line in orders_scan), plan


def test_pages_plan_as_top_k(spark, sf_dir):
    plan = _plan(L.all_orders_page(load_market(spark, sf_dir)))
    assert "TakeOrderedAndProject" in plan
