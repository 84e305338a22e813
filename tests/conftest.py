"""Shared fixtures: one local Spark session and DuckDB views over the same tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os
import tempfile

import duckdb
import pytest

from haat.session import build_session
from haat.sources.tables import SCHEMAS

DATA_ROOT = os.environ["TEST_DATA_DIR"]


def scale_dir(name: str = "sf0.01") -> str:
    return os.path.join(DATA_ROOT, name)


@pytest.fixture(scope="session")
def spark():
    checkpoint = tempfile.mkdtemp(prefix="haat-test-checkpoint-")
    session = build_session("local[4]", 4, **{"spark.checkpoint.dir": checkpoint,
                                               "spark.driver.memory": "4g"})
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf_dir() -> str:
    return scale_dir("sf0.01")


@pytest.fixture(scope="session")
def duck(sf_dir):
    return duck_views(sf_dir)


def duck_views(path: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in SCHEMAS:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}/{name}.parquet')")
    return con


def normalize(value):
    """Make values from Spark and DuckDB comparable."""
    if isinstance(value, decimal.Decimal):
        return decimal.Decimal(value).quantize(decimal.Decimal("0.01")) if value == value else value
    if isinstance(value, float):
        return None if math.isnan(value) else round(value, 6)
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value
    if isinstance(value, dict):
        return tuple(sorted((k, normalize(v)) for k, v in value.items()))
    if isinstance(value, (list, tuple)):
        return tuple(normalize(v) for v in value)
    return value


def spark_rows(df) -> list[tuple]:
    return sorted((tuple(normalize(v) for v in r) for r in df.collect()), key=repr)


def duck_rows(con, sql: str) -> list[tuple]:
    rows = con.execute(sql).fetchall()
    return sorted((tuple(normalize(v) for v in r) for r in rows), key=repr)


def assert_same(df, con, sql: str):
    got, want = spark_rows(df), duck_rows(con, sql)
    assert len(got) == len(want), (len(got), len(want))
    for g, w in zip(got, want):
        assert g == w, (g, w)
