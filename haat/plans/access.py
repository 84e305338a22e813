"""Row-level visibility extracts and access audits of the request log.

These are audits, not a security boundary: they say what the visibility and
write rules allow. Relationships are exploded into (viewer, row) pairs only
along real keys, so no admin-times-table product is ever built.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from haat.functions.columns import is_true
from haat.operators.batch import requested, with_actor
from haat.plans.media import folder_for
from haat.plans.reports import one_row
from haat.sources.requests import load_requests
from haat.sources.tables import Market, load_market

ADMIN = "admin"

# Route gate: the roles allowed on each gated action (method plus path words).
ROLE_GATES = [
    ("post_products", False, ("farmer", "admin")),
    ("put_products", True, ("farmer", "admin")),
    ("delete_products", True, ("farmer", "admin")),
    ("get_products_farmer_my_products", False, ("farmer", "admin")),
    ("post_orders", False, ("customer", "admin")),
    ("put_orders_assign_agent", True, ("customer", "admin")),
    ("put_orders_status", True, ("agent", "farmer", "admin")),
]


def resolve_actors(m: Market, requests: DataFrame) -> DataFrame:
    """Each request's actor and whether the actor may act at all."""
    r = with_actor(m, requests.select("request_id", "actor_id"))
    code = (F.when(F.col("actor_id").isNull(), "ANONYMOUS").when(~F.col("actor_known"), "USER_NOT_FOUND")
            .when(~is_true("actor_active"), "ACCOUNT_INACTIVE").otherwise("OK"))
    return r.select("request_id", "actor_id", code.alias("code"), F.col("actor_role").alias("role"))


def effective_role_of(m: Market) -> DataFrame:
    """``(viewer_id, effective_role)`` for stored users: the role, else customer."""
    return m.users.select(F.col("id").alias("viewer_id"),
                          F.coalesce(F.col("role"), F.lit("customer")).alias("effective_role"))


def effective_roles(m: Market, requests: DataFrame) -> DataFrame:
    """The role every distinct requester acts with: claim, else stored role, else customer."""
    actors = requests.filter(F.col("actor_id").isNotNull()).select("actor_id").distinct()
    roles = effective_role_of(m).withColumnRenamed("viewer_id", "actor_id").withColumn("known", F.lit(True))
    return actors.join(roles, "actor_id", "left").select(
        "actor_id", F.coalesce("effective_role", F.lit("customer")).alias("effective_role"),
        F.coalesce("known", F.lit(False)).alias("known"))


def visible_rows_by_viewer(m: Market) -> DataFrame:
    """How many users, products and districts each user may see."""
    totals = one_row(m.users.agg(F.count(F.lit(1)).alias("n_users")),
                     m.products.agg(F.count(F.lit(1)).alias("n_products"),
                                    F.count(F.when(is_true("is_active"), 1)).alias("n_active")),
                     m.districts.agg(F.count(F.lit(1)).alias("n_districts")))
    own_hidden = m.products.filter(~is_true("is_active")).groupBy(F.col("farmer_id").alias("viewer_id")).agg(
        F.count(F.lit(1)).alias("own_hidden"))
    packed = totals.select(F.struct(*totals.columns).alias("t")).scalar()
    v = effective_role_of(m).join(own_hidden, "viewer_id", "left").select(
        "*", *[packed.getField(c).alias(c) for c in totals.columns])
    admin = F.col("effective_role") == ADMIN
    return v.select(
        "viewer_id",
        F.when(admin, F.col("n_users")).otherwise(F.lit(1)).cast("bigint").alias("visible_users"),
        F.when(admin, F.col("n_products")).otherwise(F.col("n_active") + F.coalesce("own_hidden", F.lit(0))).cast(
            "bigint").alias("visible_products"),
        F.col("n_districts").cast("bigint").alias("visible_districts"))


def order_relations(m: Market) -> DataFrame:
    """``(viewer_id, order_id)`` for each order's customer, agent and product farmer."""
    o = m.orders.select(F.col("id").alias("order_id"), "customer_id", "agent_id", "product_id").join(
        m.products.select(F.col("id").alias("product_id"), "farmer_id"), "product_id", "left")
    related = F.array_distinct(F.array_compact(F.array("customer_id", "agent_id", "farmer_id")))
    return o.select("order_id", F.explode(related).alias("viewer_id"))


def visible_orders(m: Market) -> DataFrame:
    """Orders each non-admin user may see as customer, agent or product farmer."""
    viewers = effective_role_of(m).filter(F.col("effective_role") != ADMIN).select("viewer_id")
    return order_relations(m).join(viewers, "viewer_id", "left_semi").select("viewer_id", "order_id")


def visible_order_items(m: Market) -> DataFrame:
    """Items whose parent order each non-admin user may see."""
    items = m.items.select(F.col("id").alias("item_id"), "order_id").distinct()
    return visible_orders(m).join(items, "order_id").select("viewer_id", "item_id")


def audit_roles(m: Market, requests: DataFrame) -> DataFrame:
    """The per-route role gate applied to every gated request."""
    spark = requests.sparkSession
    gates = spark.createDataFrame([(a, t, list(roles)) for a, t, roles in ROLE_GATES],
                                  "action string, with_target boolean, allowed array<string>")
    r = requests.select("request_id", "actor_id", "action", F.col("target_id").isNotNull().alias("with_target"))
    admin_route = F.col("action").rlike(r"^[a-z]+_admin(_|$)")
    gated = r.join(F.broadcast(gates), ["action", "with_target"], "left").withColumn(
        "allowed", F.when(admin_route, F.array(F.lit(ADMIN))).otherwise(F.col("allowed"))).filter(
        F.col("allowed").isNotNull())
    g = with_actor(m, gated)
    code = (F.when(F.col("actor_id").isNull() | ~F.col("actor_known"), "USER_NOT_FOUND")
            .when(~is_true("actor_active"), "ACCOUNT_INACTIVE")
            .when(~F.coalesce(F.array_contains("allowed", F.col("actor_role")), F.lit(False)), "INSUFFICIENT_PERMISSIONS")
            .otherwise("OK"))
    return g.select("request_id", "actor_id", code.alias("code"))


# action -> (table, operation, target: "actor" | "path" | None)
WRITE_ROUTES = {
    "post_auth_verify_otp": ("users", "insert", "actor"),
    "put_users_profile": ("users", "update", "actor"),
    "put_users_change_district": ("users", "update", "actor"),
    "delete_users_account": ("users", "update", "actor"),
    "put_admin_users": ("users", "update", "path"),
    "put_admin_users_activate": ("users", "update", "path"),
    "put_admin_users_deactivate": ("users", "update", "path"),
    "delete_admin_users": ("users", "delete", "path"),
    "post_products": ("products", "insert", None),
    "put_products": ("products", "update", "path"),
    "delete_products": ("products", "delete", "path"),
    "delete_admin_products": ("products", "delete", "path"),
    "post_orders": ("market_orders", "insert", None),
    "put_orders_status": ("market_orders", "update", "path"),
    "put_orders_assign_agent": ("market_orders", "update", "path"),
    "put_admin_orders": ("market_orders", "update", "path"),
    "delete_admin_orders": ("market_orders", "delete", "path"),
    "post_admin_districts": ("districts", "insert", None),
    "put_admin_districts": ("districts", "update", "path"),
    "delete_admin_districts": ("districts", "delete", "path"),
}


def audit_writes(m: Market, requests: DataFrame) -> DataFrame:
    """Whether the row-level write rules allow each logged write."""
    spark = requests.sparkSession
    routes = spark.createDataFrame([(a, t, o, k) for a, (t, o, k) in WRITE_ROUTES.items()],
                                   "action string, table_name string, operation string, target_kind string")
    r = with_actor(m, requests.filter(F.col("method") != "GET").join(F.broadcast(routes), "action"))
    r = r.filter(~((F.col("action") == "post_auth_verify_otp") & F.col("actor_known")))
    target = F.when(F.col("target_kind") == "actor", F.col("actor_id")).when(
        F.col("target_kind") == "path", F.col("target_id"))
    r = r.select("request_id", "actor_id", "actor_role", "table_name", "operation", target.alias("target"))
    admin = F.coalesce(F.col("actor_role"), F.lit("customer")) == ADMIN

    def targets(table: DataFrame, *columns: Column) -> DataFrame:
        """The rows that the log writes to, under the name ``target``."""
        return requested(table, "id", r, "target").select(F.col("id").alias("target"), *columns)

    users = targets(m.users, F.lit(True).alias("user_exists"))
    products = targets(m.products, F.col("farmer_id").alias("product_owner"))
    orders = targets(m.orders, "customer_id", "agent_id", "product_id", F.lit(True).alias("order_exists")).join(
        m.products.select(F.col("id").alias("product_id"), "farmer_id"), "product_id", "left").select(
        "target", "order_exists", F.array("customer_id", "agent_id", "farmer_id").alias("order_parties"))
    districts = targets(m.districts, F.lit(True).alias("district_exists"))
    r = (r.join(users, "target", "left").join(products, "target", "left").join(orders, "target", "left")
         .join(districts, "target", "left"))
    t, op, me = F.col("table_name"), F.col("operation"), F.col("actor_id")
    allowed = (
        F.when((t == "users") & (op == "insert"), F.coalesce(F.col("target") == me, F.lit(False)))
        .when((t == "users") & (op == "update"), F.col("user_exists").isNotNull() & ((F.col("target") == me) | admin))
        .when((t == "users") & (op == "delete"), F.lit(False))
        .when((t == "products") & (op == "insert"), F.lit(True))
        .when(t == "products", F.col("product_owner").isNotNull() & ((F.col("product_owner") == me) | admin))
        .when((t == "market_orders") & (op == "insert"), F.lit(True))
        .when((t == "market_orders") & (op == "update"),
              F.col("order_exists").isNotNull() & (admin | F.coalesce(F.array_contains("order_parties", me), F.lit(False))))
        .when((t == "market_orders") & (op == "delete"), F.lit(False))
        .when((t == "districts") & (op == "insert"), admin)
        .when(t == "districts", F.col("district_exists").isNotNull() & admin)
        .otherwise(F.lit(False)))
    return r.select("request_id", "table_name", "operation", F.coalesce(allowed, F.lit(False)).alias("allowed"))


def audit_uploads(m: Market) -> DataFrame:
    """Whether each uploader may write their upload to its routed folder."""
    u = m.uploads.select("upload_id", "uploader_id", "role", "image_type").withColumn(
        "folder", folder_for("image_type", "role"))
    users = m.users.select(F.col("id").alias("uploader_id"), F.col("role").alias("stored_role"))
    j = u.join(users, "uploader_id", "left")
    own_folder = folder_for(F.lit("user"), F.col("stored_role"))
    role_ok = F.col("stored_role").isin("farmer", "customer", "agent") & (F.col("folder") == own_folder)
    allowed = F.col("stored_role").isNotNull() & ((F.col("folder") == "products-image") | F.coalesce(role_ok, F.lit(False)))
    return j.select("upload_id", "folder", F.coalesce(allowed, F.lit(False)).alias("allowed"))


def resolve_actors_job(spark: SparkSession, path: str) -> DataFrame:
    return resolve_actors(load_market(spark, path), load_requests(spark, path))


def effective_roles_job(spark: SparkSession, path: str) -> DataFrame:
    return effective_roles(load_market(spark, path), load_requests(spark, path))


def visible_rows_by_viewer_job(spark: SparkSession, path: str) -> DataFrame:
    return visible_rows_by_viewer(load_market(spark, path))


def visible_orders_job(spark: SparkSession, path: str) -> DataFrame:
    return visible_orders(load_market(spark, path))


def visible_order_items_job(spark: SparkSession, path: str) -> DataFrame:
    return visible_order_items(load_market(spark, path))


def audit_roles_job(spark: SparkSession, path: str) -> DataFrame:
    return audit_roles(load_market(spark, path), load_requests(spark, path))


def audit_writes_job(spark: SparkSession, path: str) -> DataFrame:
    return audit_writes(load_market(spark, path), load_requests(spark, path))


def audit_uploads_job(spark: SparkSession, path: str) -> DataFrame:
    return audit_uploads(load_market(spark, path))
