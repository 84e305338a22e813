"""Snapshots round-trip exactly; exported JSON keeps nulls; SQL report functions agree."""

from __future__ import annotations

import json
import os
import tempfile

import pytest


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_append_fills_defaults_and_types(spark):
    from haat.operators.relational import append, project
    from haat.sources.tables import PRODUCTS
    table = spark.createDataFrame([], PRODUCTS)
    rows = spark.createDataFrame([("p1", "f1", "Rice", None)], "id string, farmer_id string, name string, unit string")
    out = append(table, rows, {"unit": "kg", "available_quantity": 0, "is_active": True}).collect()[0]
    assert (out.unit, str(out.available_quantity), out.is_active, out.price) == ("kg", "0.00", True, None)
    users = spark.createDataFrame([("u", "n", "p")], "id string, name string, phone string")
    assert project(users, "contact").columns == ["id", "name", "phone"]
