"""Typed scans of the marketplace tables.

Every table is read with an explicit schema, so no file is sampled to infer
types and Catalyst can push filters and column pruning into the Parquet scan.
"""

from __future__ import annotations

from datetime import datetime, timezone
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

S, B, TS, L = T.StringType(), T.BooleanType(), T.TimestampType(), T.LongType()
MONEY = T.DecimalType(10, 2)
RATE = T.DecimalType(5, 2)


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


DISTRICTS = _schema(("id", S), ("name", S), ("created_at", TS), ("updated_at", TS))
USERS = _schema(
    ("id", S), ("name", S), ("phone", S), ("role", S), ("language", S), ("image_url", S),
    ("nid", S), ("district_id", S), ("registration_date", TS), ("is_active", B),
    ("created_at", TS), ("updated_at", TS),
)
PRODUCTS = _schema(
    ("id", S), ("farmer_id", S), ("name", S), ("description", S), ("price", MONEY),
    ("image_url", S), ("district_id", S), ("category", S), ("unit", S),
    ("available_quantity", MONEY), ("is_active", B), ("created_at", TS), ("updated_at", TS),
)
ORDERS = _schema(
    ("id", S), ("product_id", S), ("customer_id", S), ("agent_id", S), ("quantity", MONEY),
    ("unit_price", MONEY), ("total_price", MONEY), ("commission", MONEY),
    ("commission_rate", RATE), ("status", S), ("delivery_address", S),
    ("customer_notes", S), ("agent_notes", S), ("created_at", TS), ("updated_at", TS),
)
ORDER_ITEMS = _schema(
    ("id", S), ("order_id", S), ("product_id", S), ("quantity", MONEY), ("unit_price", MONEY),
    ("subtotal", MONEY), ("created_at", TS),
)
API_REQUESTS = _schema(
    ("request_id", L), ("received_at", TS), ("ts", TS), ("client", S), ("actor_id", S),
    ("method", S), ("path", S), ("body", S),
)
UPLOADS = _schema(
    ("upload_id", L), ("received_at", TS), ("uploader_id", S), ("role", S), ("image_type", S),
    ("file_name", S), ("mimetype", S), ("length", L), ("content", T.BinaryType()),
)
STORED_OBJECTS = _schema(("path", S), ("size", L), ("last_modified", TS))

SCHEMAS = {
    "districts": DISTRICTS,
    "users": USERS,
    "products": PRODUCTS,
    "market_orders": ORDERS,
    "order_items": ORDER_ITEMS,
    "api_requests": API_REQUESTS,
    "uploads": UPLOADS,
    "stored_objects": STORED_OBJECTS,
}

# The five tables of the marketplace snapshot, in dependency order.
SNAPSHOT_TABLES = ("districts", "users", "products", "market_orders", "order_items")


def read_table(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Scan one table, stored as ``<path>/<name>.parquet``, with its fixed schema."""
    # A table stored in partitions also has their column, which is not part of the table.
    return _scan(spark, path, name).select(*SCHEMAS[name].names)


def _scan(spark: SparkSession, path: str, name: str) -> DataFrame:
    return spark.read.schema(SCHEMAS[name]).parquet(f"{path.rstrip('/')}/{name}.parquet")


class Market:
    """The marketplace tables of one snapshot folder, scanned on first use.

    Tables can also be supplied directly (for example new frames produced by a
    bulk change), which makes a Market a plain bundle of DataFrames.
    """

    def __init__(self, spark: SparkSession, path: str | None = None, **frames: DataFrame):
        self.spark = spark
        self.path = path
        self._frames = dict(frames)
        self._supplied = frozenset(frames)

    def table(self, name: str) -> DataFrame:
        if name not in self._frames:
            if self.path is None:
                raise KeyError(f"table {name} was not supplied")
            self._frames[name] = read_table(self.spark, self.path, name)
        return self._frames[name]

    def replace(self, **frames: DataFrame) -> "Market":
        kept = {name: self._frames[name] for name in self._supplied}
        return Market(self.spark, self.path, **(kept | frames))

    @cached_property
    def districts(self) -> DataFrame:
        return self.table("districts")

    @cached_property
    def users(self) -> DataFrame:
        return self.table("users")

    @cached_property
    def products(self) -> DataFrame:
        return self.table("products")

    @cached_property
    def orders(self) -> DataFrame:
        return self.table("market_orders")

    def orders_since(self, since: datetime) -> DataFrame:
        """Orders created at or after ``since``; of a table saved by month, earlier months are not read."""
        orders = self.orders
        if self.path is not None and "market_orders" not in self._supplied:
            stored = _scan(self.spark, self.path, "market_orders")
            if "month" in stored.columns:
                first = since.astimezone(timezone.utc).strftime("%Y-%m")
                orders = stored.filter(F.col("month").cast("string") >= first).select(*ORDERS.names)
        return orders.filter(F.col("created_at") >= F.lit(since))

    @cached_property
    def items(self) -> DataFrame:
        return self.table("order_items")

    @cached_property
    def requests(self) -> DataFrame:
        return self.table("api_requests")

    @cached_property
    def uploads(self) -> DataFrame:
        return self.table("uploads")

    @cached_property
    def stored_objects(self) -> DataFrame:
        return self.table("stored_objects")


def load_market(spark: SparkSession, path: str) -> Market:
    """Bundle the tables stored under ``path``; nothing is read until used."""
    return Market(spark, path)
