"""Statistics reports over whole tables.

Each per-entity report is one grouped aggregate for every entity at once.
Facts are aggregated to their join key before they meet a dimension, so a hot
product or customer is combined map-side and never fans out a join.
"""

from __future__ import annotations

from datetime import datetime, timedelta, timezone
from zoneinfo import ZoneInfo

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from haat.functions.columns import (
    SUM_MONEY, count_if, delivered_only, holds, is_cancelled, is_delivered, is_false, is_pending, is_true,
    minus_months, month_key, parse_utc, sum_if,
)
from haat.operators.relational import global_rank, top_k
from haat.sources.tables import Market, load_market

# Clock of the admin reports: the reports never read the wall clock.
REPORT_AS_OF = "2025-12-31 12:00:00"
RECENT_DAYS = 30
MONTHS_BACK = 12
TOP_DISTRICTS = 10
UNCATEGORIZED = "Uncategorized"


def _orders_by_product(m: Market) -> DataFrame:
    """Order counts and delivered revenue per product, combined map-side."""
    return m.orders.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum(F.when(is_delivered(), F.col("total_price"))).alias("revenue"),
        count_if(is_pending()).alias("pending"),
    )


def farmer_stats(m: Market) -> DataFrame:
    """Active products, orders, delivered revenue and pending orders per farmer."""
    per_product = m.products.select(F.col("id").alias("product_id"), "farmer_id", "is_active").join(
        _orders_by_product(m), "product_id", "left")
    per_farmer = per_product.groupBy("farmer_id").agg(
        count_if(is_true("is_active")).alias("p"),
        F.sum("orders").alias("o"),
        F.sum("revenue").alias("r"),
        F.sum("pending").alias("q"),
    )
    farmers = m.users.filter(F.col("role") == "farmer").select(F.col("id").alias("farmer_id"))
    return farmers.join(per_farmer, "farmer_id", "left").select(
        "farmer_id",
        F.coalesce("p", F.lit(0)).cast("bigint").alias("total_products"),
        F.coalesce("o", F.lit(0)).cast("bigint").alias("total_orders"),
        F.coalesce("r", F.lit(0)).cast(SUM_MONEY).alias("total_revenue"),
        F.coalesce("q", F.lit(0)).cast("bigint").alias("pending_orders"),
    )


def _party_stats(m: Market, key: str, money: str) -> DataFrame:
    return m.orders.filter(F.col(key).isNotNull()).groupBy(key).agg(
        F.count(F.lit(1)).alias("o"),
        F.sum(F.when(is_delivered(), F.col(money))).alias("s"),
        count_if(is_pending()).alias("q"),
        count_if(is_delivered()).alias("c"),
    )


def _zero_filled(people: DataFrame, key: str, stats: DataFrame, money_name: str) -> DataFrame:
    return people.join(stats, key, "left").select(
        key,
        F.coalesce("o", F.lit(0)).cast("bigint").alias("total_orders"),
        F.coalesce("s", F.lit(0)).cast(SUM_MONEY).alias(money_name),
        F.coalesce("q", F.lit(0)).cast("bigint").alias("pending_orders"),
        F.coalesce("c", F.lit(0)).cast("bigint").alias("completed_orders"),
    )


def customer_stats(m: Market) -> DataFrame:
    """Orders, delivered spend, pending and completed orders per customer."""
    people = m.users.filter(F.col("role") == "customer").select(F.col("id").alias("customer_id"))
    return _zero_filled(people, "customer_id", _party_stats(m, "customer_id", "total_price"), "total_spent")


def agent_stats(m: Market) -> DataFrame:
    """Assigned orders, delivered commission, pending and completed orders per agent."""
    people = m.users.filter(F.col("role") == "agent").select(F.col("id").alias("agent_id"))
    return _zero_filled(people, "agent_id", _party_stats(m, "agent_id", "commission"), "total_commission")


def _district_counts(m: Market) -> DataFrame:
    users = m.users.filter(holds("is_active")).groupBy(F.col("district_id")).agg(
        F.count(F.lit(1)).alias("u"),
        count_if(F.col("role") == "farmer").alias("f"),
        count_if(F.col("role") == "customer").alias("c"),
        count_if(F.col("role") == "agent").alias("a"),
    )
    products = m.products.filter(holds("is_active")).groupBy("district_id").agg(F.count(F.lit(1)).alias("p"))
    per_product = m.orders.groupBy("product_id").agg(F.count(F.lit(1)).alias("n"))
    orders = per_product.join(m.products.select(F.col("id").alias("product_id"), "district_id"), "product_id").groupBy(
        "district_id").agg(F.sum("n").alias("o"))
    d = m.districts.select(F.col("id").alias("district_id"), "name")
    out = d.join(users, "district_id", "left").join(products, "district_id", "left").join(orders, "district_id", "left")
    return out.select(
        "district_id", "name",
        *[F.coalesce(c, F.lit(0)).cast("bigint").alias(n) for c, n in (
            ("u", "total_users"), ("f", "total_farmers"), ("c", "total_customers"), ("a", "total_agents"),
            ("p", "total_products"), ("o", "total_orders"))],
    )


def district_stats(m: Market) -> DataFrame:
    """Active users by role, active products and orders per district.

    Users, products and orders are aggregated separately and then joined to
    the districts, which avoids the fan-out of joining the facts together.
    """
    return _district_counts(m).drop("name")


def districts_with_stats(m: Market) -> DataFrame:
    """All districts by name (binary order, ties by id), each with its statistics."""
    ranked = global_rank(_district_counts(m), ["name", "district_id"])
    return ranked.select("position", "district_id", "name", "total_users", "total_farmers", "total_customers",
                         "total_agents", "total_products", "total_orders")


def one_row(*frames: DataFrame) -> DataFrame:
    """Place one-row aggregates side by side as scalar subqueries (no join)."""
    spark = frames[0].sparkSession
    cols = []
    for f in frames:
        packed = f.select(F.struct(*f.columns).alias("s")).scalar()
        cols += [packed.getField(c).alias(c) for c in f.columns]
    return spark.range(1).select(*cols)


def overview_stats(m: Market) -> DataFrame:
    """One row of platform totals; one conditional aggregate per table."""
    users = m.users.agg(
        count_if(is_true("is_active")).alias("total_users"),
        count_if(is_true("is_active") & (F.col("role") == "farmer")).alias("total_farmers"),
        count_if(is_true("is_active") & (F.col("role") == "customer")).alias("total_customers"),
        count_if(is_true("is_active") & (F.col("role") == "agent")).alias("total_agents"),
    )
    products = m.products.agg(count_if(is_true("is_active")).alias("total_products"))
    orders = m.orders.agg(
        F.count(F.lit(1)).alias("total_orders"),
        sum_if(is_delivered(), "total_price").alias("total_revenue"),
        count_if(is_pending()).alias("pending_orders"),
        count_if(is_delivered()).alias("completed_orders"),
        count_if(is_cancelled()).alias("cancelled_orders"),
    )
    districts = m.districts.agg(F.count(F.lit(1)).alias("total_districts"))
    out = one_row(users, products, orders, districts)
    return out.select(
        *[F.col(c).cast("bigint").alias(c) for c in ("total_users", "total_farmers", "total_customers",
                                                     "total_agents", "total_products", "total_orders")],
        F.col("total_revenue").cast(SUM_MONEY).alias("total_revenue"),
        *[F.col(c).cast("bigint").alias(c) for c in ("pending_orders", "completed_orders", "cancelled_orders",
                                                     "total_districts")],
    )


def to_map(df: DataFrame, key: str, value: str) -> DataFrame:
    """Fold a small breakdown into one key-to-value map; null keys are left out.

    The result is a one-row frame; an empty breakdown gives an empty map.
    """
    entries = df.filter(F.col(key).isNotNull()).agg(
        F.sort_array(F.collect_list(F.struct(F.col(key).alias("k"), F.col(value).alias("v")))).alias("e"))
    return entries.select(F.map_from_entries(F.coalesce("e", F.array())).alias(value))


def users_by_role(m: Market) -> DataFrame:
    """Active users per role text as stored; roles with none are absent."""
    return m.users.filter(holds("is_active")).groupBy("role").agg(F.count(F.lit(1)).cast("bigint").alias("users"))


def _district_ranking(m: Market, facts: DataFrame, measure: str, k: int) -> DataFrame:
    counts = facts.groupBy(F.col("district_id")).agg(F.count(F.lit(1)).alias("n"))
    d = m.districts.select(F.col("id").alias("district_id"), "name").join(counts, "district_id", "left")
    d = d.withColumn(measure, F.coalesce("n", F.lit(0)).cast("bigint"))
    ranked = top_k(d, [F.col(measure).desc(), F.col("name").asc(), F.col("district_id").asc()], k)
    return ranked.select("position", "district_id", "name", measure)


def top_districts_by_users(m: Market, k: int = TOP_DISTRICTS) -> DataFrame:
    """The ``k`` districts with most active users; zero counts can qualify."""
    return _district_ranking(m, m.users.filter(holds("is_active")), "active_users", k)


def top_districts_by_products(m: Market, k: int = TOP_DISTRICTS) -> DataFrame:
    """The ``k`` districts with most active products; zero counts can qualify."""
    return _district_ranking(m, m.products.filter(holds("is_active")), "active_products", k)


def user_report(m: Market, as_of: str = REPORT_AS_OF) -> DataFrame:
    """Admin user statistics as one row with breakdown maps."""
    since = parse_utc(as_of) - timedelta(days=RECENT_DAYS)
    by_role = to_map(users_by_role(m), "role", "users").withColumnRenamed("users", "users_by_role")
    by_district = to_map(top_districts_by_users(m), "name", "active_users").withColumnRenamed(
        "active_users", "users_by_district")
    counts = m.users.agg(
        count_if(F.col("registration_date") >= F.lit(since)).cast("bigint").alias("recent_registrations"),
        count_if(is_true("is_active")).cast("bigint").alias("active_users"),
        count_if(is_false("is_active")).cast("bigint").alias("inactive_users"),
    )
    return one_row(by_role, by_district, counts)


def mean_if(condition: Column, value: str) -> Column:
    """Mean of an amount over the rows that meet ``condition``, from its exact sum; 0 if there are none."""
    chosen = F.when(condition, F.col(value))
    return F.coalesce(F.try_divide(F.sum(chosen).cast("double"), F.count(chosen)), F.lit(0.0))


def products_by_category(m: Market) -> DataFrame:
    """Active products per category; null and ``Uncategorized`` are one group."""
    return m.products.filter(holds("is_active")).groupBy(
        F.coalesce(F.col("category"), F.lit(UNCATEGORIZED)).alias("category")).agg(
        F.count(F.lit(1)).cast("bigint").alias("products"))


def product_report(m: Market, as_of: str = REPORT_AS_OF) -> DataFrame:
    """Admin product statistics as one row with breakdown maps."""
    since = parse_utc(as_of) - timedelta(days=RECENT_DAYS)
    by_cat = to_map(products_by_category(m), "category", "products").withColumnRenamed("products", "products_by_category")
    by_district = to_map(top_districts_by_products(m), "name", "active_products").withColumnRenamed(
        "active_products", "products_by_district")
    active = is_true("is_active")
    counts = m.products.agg(
        count_if(active & (F.col("created_at") >= F.lit(since))).cast("bigint").alias("recent_products"),
        count_if(active).cast("bigint").alias("total_active_products"),
        count_if(is_false("is_active")).cast("bigint").alias("total_inactive_products"),
        mean_if(active, "price").alias("average_product_price"),
    )
    return one_row(by_cat, by_district, counts)


def orders_by_status(m: Market) -> DataFrame:
    """Order count per stored status, null included, all time."""
    return m.orders.groupBy("status").agg(F.count(F.lit(1)).cast("bigint").alias("orders"))


def _trailing(m: Market, as_of: str) -> DataFrame:
    return m.orders_since(minus_months(as_of, MONTHS_BACK))


def orders_by_month(m: Market, as_of: str = REPORT_AS_OF, tz: str = "UTC") -> DataFrame:
    """Orders per ``YYYY-MM`` over the trailing twelve months (up to 13 labels)."""
    return _trailing(m, as_of).groupBy(month_key("created_at", tz).alias("month")).agg(
        F.count(F.lit(1)).cast("bigint").alias("orders"))


def revenue_by_month(m: Market, as_of: str = REPORT_AS_OF, tz: str = "UTC") -> DataFrame:
    """Delivered revenue per creation month over the trailing twelve months."""
    return _trailing(m, as_of).filter(delivered_only()).groupBy(month_key("created_at", tz).alias("month")).agg(
        F.sum("total_price").cast(SUM_MONEY).alias("revenue"))


def _calendar_bounds(as_of: str, tz: str) -> tuple[datetime, datetime, datetime, datetime]:
    """UTC instants bounding the calendar day and month of ``as_of`` in zone ``tz``."""
    zone = ZoneInfo(tz)
    local = parse_utc(as_of).astimezone(zone)
    day = local.date()
    month = day.replace(day=1)
    next_month = (month + timedelta(days=32)).replace(day=1)

    def start(d):
        return datetime(d.year, d.month, d.day, tzinfo=zone).astimezone(timezone.utc)

    return start(day), start(day + timedelta(days=1)), start(month), start(next_month)


def order_report(m: Market, as_of: str = REPORT_AS_OF, tz: str = "UTC") -> DataFrame:
    """Admin order statistics as one row with status and monthly maps."""
    day_start, day_end, month_start, month_end = _calendar_bounds(as_of, tz)
    by_status = to_map(orders_by_status(m), "status", "orders").withColumnRenamed("orders", "orders_by_status")
    by_month = to_map(orders_by_month(m, as_of, tz), "month", "orders").withColumnRenamed("orders", "orders_by_month")
    rev = to_map(revenue_by_month(m, as_of, tz), "month", "revenue").withColumnRenamed("revenue", "revenue_by_month")
    ts = F.col("created_at")
    counts = m.orders.agg(
        count_if((ts >= F.lit(day_start)) & (ts < F.lit(day_end))).cast("bigint").alias("total_orders_today"),
        count_if((ts >= F.lit(month_start)) & (ts < F.lit(month_end))).cast("bigint").alias("total_orders_this_month"),
        mean_if(is_delivered(), "total_price").alias("average_order_value"),
        sum_if(is_delivered(), "commission").alias("total_commission_paid"),
    )
    return one_row(by_status, by_month, rev, counts)


def profiles_with_stats(m: Market) -> DataFrame:
    """Every user with district name and the statistics of their current role."""
    f = farmer_stats(m).withColumnRenamed("farmer_id", "user_id")
    c = customer_stats(m).withColumnRenamed("customer_id", "user_id")
    a = agent_stats(m).withColumnRenamed("agent_id", "user_id")
    base = m.users.select(F.col("id").alias("user_id"), "name", "role", "is_active", "district_id")
    base = base.join(m.districts.select(F.col("id").alias("district_id"), F.col("name").alias("district_name")),
                     "district_id", "left")
    stats = f.select("user_id", F.col("total_products").alias("f_p"), F.col("total_orders").alias("f_o"),
                     F.col("total_revenue").alias("f_r"), F.col("pending_orders").alias("f_q")).unionByName(
        c.select("user_id", F.col("total_orders").alias("c_o"), F.col("total_spent").alias("c_s"),
                 F.col("pending_orders").alias("c_q"), F.col("completed_orders").alias("c_c")),
        allowMissingColumns=True).unionByName(
        a.select("user_id", F.col("total_orders").alias("a_o"), F.col("total_commission").alias("a_s"),
                 F.col("pending_orders").alias("a_q"), F.col("completed_orders").alias("a_c")),
        allowMissingColumns=True)
    out = base.join(stats, "user_id", "left")
    return out.select(
        "user_id", "name", "role", "is_active", "district_name",
        F.col("f_p").cast("bigint").alias("total_products"),
        F.coalesce("f_o", "c_o", "a_o").cast("bigint").alias("total_orders"),
        F.col("f_r").cast(SUM_MONEY).alias("total_revenue"),
        F.col("c_s").cast(SUM_MONEY).alias("total_spent"),
        F.col("a_s").cast(SUM_MONEY).alias("total_commission"),
        F.coalesce("f_q", "c_q", "a_q").cast("bigint").alias("pending_orders"),
        F.coalesce("c_c", "a_c").cast("bigint").alias("completed_orders"),
    )


def order_items_by_product(m: Market) -> DataFrame:
    """Item sales per product: items, quantity and revenue, with where the items sit.

    Repeated identical item rows count once. ``same_product_items`` are items on
    an order for the same product, ``other_product_items`` items on an order for
    another product, ``orphan_items`` items whose order is missing. Every product
    gets a row, zeros included; items are aggregated before meeting products.
    """
    items = m.items.distinct().select(F.col("id"), "order_id", "product_id", "quantity", "subtotal")
    orders = m.orders.select(F.col("id").alias("order_id"), F.col("product_id").alias("order_product"))
    j = items.join(orders, "order_id", "left")
    per_product = j.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("n"), F.sum("quantity").alias("q"), F.sum("subtotal").alias("r"),
        count_if(F.col("order_product") == F.col("product_id")).alias("same"),
        count_if(F.col("order_product") != F.col("product_id")).alias("other"),
        count_if(F.col("order_product").isNull()).alias("orphan"))
    p = m.products.select(F.col("id").alias("product_id"))
    return p.join(per_product, "product_id", "left").select(
        "product_id",
        F.coalesce("n", F.lit(0)).cast("bigint").alias("items"),
        F.coalesce("q", F.lit(0)).cast(SUM_MONEY).alias("quantity"),
        F.coalesce("r", F.lit(0)).cast(SUM_MONEY).alias("revenue"),
        *[F.coalesce(c, F.lit(0)).cast("bigint").alias(n) for c, n in (
            ("same", "same_product_items"), ("other", "other_product_items"), ("orphan", "orphan_items"))])


# Jobs over a snapshot folder.

def monthly_performance(m: Market) -> DataFrame:
    """Orders, people, delivered revenue and commission per month, by district and category with subtotals.

    District and category are the product's. One pass over the orders gives all levels.
    """
    products = m.products.select(F.col("id").alias("product_id"), "farmer_id", "district_id", "category")
    facts = m.orders.select(
        month_key("created_at").alias("month"), "product_id", "customer_id", "status", "total_price", "commission",
    ).join(products, "product_id", "left").withColumn("category", F.coalesce("category", F.lit(UNCATEGORIZED)))
    month, district, category = F.col("month"), F.col("district_id"), F.col("category")
    level = (F.when(F.grouping("district_id") + F.grouping("category") == 2, "month")
             .when(F.grouping("category") == 1, "district").when(F.grouping("district_id") == 1, "category")
             .otherwise("district_category"))
    return facts.groupingSets(
        [[month], [month, district], [month, category], [month, district, category]], month, district, category,
    ).agg(
        level.alias("level"), F.count(F.lit(1)).alias("orders"), F.count_distinct("customer_id").alias("customers"),
        F.count_distinct("farmer_id").alias("farmers"), count_if(is_delivered()).alias("delivered"),
        sum_if(is_delivered(), "total_price").alias("revenue"), sum_if(is_delivered(), "commission").alias("commission"),
    ).select("month", "level", "district_id", "category", "orders", "customers", "farmers", "delivered", "revenue",
             "commission")


def farmer_stats_job(spark: SparkSession, path: str) -> DataFrame:
    return farmer_stats(load_market(spark, path))


def customer_stats_job(spark: SparkSession, path: str) -> DataFrame:
    return customer_stats(load_market(spark, path))


def agent_stats_job(spark: SparkSession, path: str) -> DataFrame:
    return agent_stats(load_market(spark, path))


def district_stats_job(spark: SparkSession, path: str) -> DataFrame:
    return district_stats(load_market(spark, path))


def overview_stats_job(spark: SparkSession, path: str) -> DataFrame:
    return overview_stats(load_market(spark, path))


def user_report_job(spark: SparkSession, path: str) -> DataFrame:
    return user_report(load_market(spark, path))


def users_by_role_job(spark: SparkSession, path: str) -> DataFrame:
    return users_by_role(load_market(spark, path))


def top_districts_by_users_job(spark: SparkSession, path: str) -> DataFrame:
    return top_districts_by_users(load_market(spark, path))


def product_report_job(spark: SparkSession, path: str) -> DataFrame:
    return product_report(load_market(spark, path))


def products_by_category_job(spark: SparkSession, path: str) -> DataFrame:
    return products_by_category(load_market(spark, path))


def top_districts_by_products_job(spark: SparkSession, path: str) -> DataFrame:
    return top_districts_by_products(load_market(spark, path))


def order_report_job(spark: SparkSession, path: str) -> DataFrame:
    return order_report(load_market(spark, path))


def orders_by_status_job(spark: SparkSession, path: str) -> DataFrame:
    return orders_by_status(load_market(spark, path))


def orders_by_month_job(spark: SparkSession, path: str) -> DataFrame:
    return orders_by_month(load_market(spark, path))


def revenue_by_month_job(spark: SparkSession, path: str) -> DataFrame:
    return revenue_by_month(load_market(spark, path))


def profiles_with_stats_job(spark: SparkSession, path: str) -> DataFrame:
    return profiles_with_stats(load_market(spark, path))


def districts_with_stats_job(spark: SparkSession, path: str) -> DataFrame:
    return districts_with_stats(load_market(spark, path))


def order_items_by_product_job(spark: SparkSession, path: str) -> DataFrame:
    return order_items_by_product(load_market(spark, path))


def monthly_performance_job(spark: SparkSession, path: str) -> DataFrame:
    return monthly_performance(load_market(spark, path))
