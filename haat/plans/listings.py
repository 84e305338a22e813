"""Filtered, sorted and paged listings, for one parameter set or for a log.

A single page is planned as a top-k: the filter reaches the Parquet scan,
every partition keeps only its best ``page * limit`` rows, and the farmer and
district embeds are joined onto the page rows only.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from haat.functions.columns import holds, is_true, key_or_own, search_match
from haat.operators.batch import requested, route_subset
from haat.operators.pages import attach_pages, dynamic_order, positive_int, rank_specs
from haat.operators.relational import (
    embed, lookup, page, page_info, project, rank_within, resolve_sort, sort_columns, top_k,
)
from haat.sources.requests import load_requests, query_param, route
from haat.sources.tables import Market, load_market

PRODUCT_SORTS = ("created_at", "updated_at", "price", "name")
CATALOG_COLUMNS = ["position", "product_id", "name", "price", "category", "unit", "available_quantity",
                   "farmer_id", "farmer_name", "farmer_phone", "farmer_image_url", "district_id", "district_name"]


def where_equal(df: DataFrame, **filters) -> DataFrame:
    """AND of equality filters; absent or empty values are skipped."""
    for c, value in filters.items():
        if value is not None and value != "":
            df = df.filter(F.col(c) == F.lit(value))
    return df


def where_active(df: DataFrame, flag: str | None) -> DataFrame:
    """Unset keeps all rows; the text ``true`` keeps active rows, anything else inactive."""
    if flag is None or flag == "":
        return df
    return df.filter(F.col("is_active") == F.lit(flag == "true"))


def where_price(df: DataFrame, lo: str | None, hi: str | None) -> DataFrame:
    """Inclusive optional price bounds; zero is a real bound."""
    if lo is not None and lo != "":
        df = df.filter(F.col("price") >= F.lit(lo).cast("decimal(20,2)"))
    if hi is not None and hi != "":
        df = df.filter(F.col("price") <= F.lit(hi).cast("decimal(20,2)"))
    return df


def where_search(df: DataFrame, term: str | None, cols: list[str]) -> DataFrame:
    if term is None or term == "":
        return df
    return df.filter(search_match(cols, term))


def with_farmer_and_district(m: Market, rows: DataFrame) -> DataFrame:
    rows = embed(rows, m.users, "farmer_id", "farmer", ["name", "phone", "image_url"])
    return embed(rows, m.districts, "district_id", "district", ["name"])


def _catalog_rows(m: Market, rows: DataFrame) -> DataFrame:
    out = with_farmer_and_district(m, rows.withColumnRenamed("id", "product_id"))
    return out.select(*CATALOG_COLUMNS)


def catalog(m: Market, district_id=None, farmer_id=None, category=None, search=None, min_price=None,
            max_price=None, sort_by=None, sort_order=None, page_no: int = 1, limit: int = 20) -> DataFrame:
    """One page of active products with farmer and district."""
    df = catalog_filter(m, district_id, farmer_id, category, search, min_price, max_price)
    by, ascending = resolve_sort(sort_by, sort_order, PRODUCT_SORTS)
    rows = page(df, sort_columns(by, ascending), page_no, limit)
    return _catalog_rows(m, rows)


def catalog_filter(m: Market, district_id=None, farmer_id=None, category=None, search=None,
                   min_price=None, max_price=None) -> DataFrame:
    df = m.products.filter(holds("is_active"))
    df = where_equal(df, district_id=district_id, farmer_id=farmer_id, category=category)
    df = where_price(df, min_price, max_price)
    return where_search(df, search, ["name", "description"])


def catalog_page(m: Market) -> DataFrame:
    """Catalogue search for 'rice' priced 50.00 to 500.00, by price, page 2 of 20."""
    return catalog(m, search="rice", min_price="50.00", max_price="500.00", sort_by="price", sort_order="asc",
                   page_no=2, limit=20)


def catalog_page_count(m: Market) -> DataFrame:
    """Exact match count and page count of the catalogue search."""
    return page_info(catalog_filter(m, search="rice", min_price="50.00", max_price="500.00"), 2, 20)


def product_details(m: Market, requests: DataFrame) -> DataFrame:
    """Every product looked up in the log: the active product, or not found."""
    ids = route(requests, "get_products", True).select(F.col("target_id").alias("product_id")).distinct()
    active = m.products.filter(holds("is_active")).withColumnRenamed("id", "product_id")
    found = with_farmer_and_district(m, lookup(ids, active, "product_id"))
    hit = F.col("__found")
    return found.select(
        "product_id",
        F.when(hit, "OK").otherwise("PRODUCT_NOT_FOUND").alias("code"),
        *[F.when(hit, F.col(c)).alias(c) for c in ("name", "price", "category", "unit", "available_quantity",
                                                    "farmer_name", "farmer_phone", "district_name")],
    )


def farmer_products(m: Market, farmer_id: Column | str, category=None, search=None, is_active=None,
                    sort_by=None, sort_order=None, page_no=1, limit=20) -> DataFrame:
    df = m.products.filter(F.col("farmer_id") == (F.lit(farmer_id) if isinstance(farmer_id, str) else farmer_id))
    df = where_equal(df, category=category)
    df = where_active(df, is_active)
    df = where_search(df, search, ["name", "description"])
    by, ascending = resolve_sort(sort_by, sort_order, PRODUCT_SORTS)
    return page(df, sort_columns(by, ascending), page_no, limit)


def farmer_products_page(m: Market) -> DataFrame:
    """First page of the product list of the farmer owning most products, newest first."""
    owned = m.products.groupBy("farmer_id").agg(F.count(F.lit(1)).alias("n"))
    farmers = m.users.filter(F.col("role") == "farmer").select(F.col("id").alias("farmer_id")).join(owned, "farmer_id")
    top = top_k(farmers, [F.col("n").desc(), F.col("farmer_id").asc()], 1).select("farmer_id")
    products = m.products.join(top, "farmer_id", "left_semi")
    rows = page(products, sort_columns("created_at", False), 1, 20)
    rows = embed(rows, m.districts, "district_id", "district", ["name"])
    return rows.select("position", F.col("id").alias("product_id"), "name", "price", "is_active", "created_at",
                       "district_name")


def district_products_page(m: Market) -> DataFrame:
    """First page, by name, of the active products of the district with most of them."""
    active = m.products.filter(holds("is_active"))
    counts = active.groupBy("district_id").agg(F.count(F.lit(1)).alias("n"))
    d = m.districts.select(F.col("id").alias("district_id"), "name").join(counts, "district_id")
    top = top_k(d, [F.col("n").desc(), F.col("name").asc(), F.col("district_id").asc()], 1).select("district_id")
    rows = page(active.join(top, "district_id", "left_semi"), sort_columns("name", True), 1, 20)
    return _catalog_rows(m, rows)


def all_products(m: Market, farmer_id=None, district_id=None, category=None, is_active=None, search=None,
                 sort_by=None, sort_order=None, page_no=1, limit=20) -> DataFrame:
    """Admin list of every product with farmer contact and district."""
    df = where_equal(m.products, farmer_id=farmer_id, district_id=district_id, category=category)
    df = where_active(df, is_active)
    df = where_search(df, search, ["name", "description"])
    by, ascending = resolve_sort(sort_by, sort_order, PRODUCT_SORTS)
    return _catalog_rows(m, page(df, sort_columns(by, ascending), page_no, limit))


def all_products_page(m: Market) -> DataFrame:
    return all_products(m, search="mango", sort_by="name", sort_order="asc", page_no=1, limit=50)


def all_users(m: Market, role=None, district_id=None, is_active=None, search=None, sort_by=None,
              sort_order=None, page_no=1, limit=20) -> DataFrame:
    """Admin list of users with district; searches name and phone."""
    df = where_equal(m.users, role=role, district_id=district_id)
    df = where_active(df, is_active)
    df = where_search(df, search, ["name", "phone"])
    by, ascending = resolve_sort(sort_by, sort_order, ("created_at", "updated_at", "name", "registration_date"))
    rows = page(df, sort_columns(by, ascending), page_no, limit)
    rows = embed(rows, m.districts, "district_id", "district", ["name"])
    return rows.select("position", F.col("id").alias("user_id"), "name", "phone", "registration_date", "district_name")


def all_users_page(m: Market) -> DataFrame:
    return all_users(m, role="agent", is_active="true", search="017", sort_by="registration_date",
                     sort_order="desc")


def order_details(m: Market, orders: DataFrame | None = None) -> DataFrame:
    """Orders with product (farmer, district), customer and agent, one row per order."""
    o = (orders if orders is not None else m.orders).withColumnRenamed("id", "order_id")
    o = embed(o, m.products, "product_id", "product", ["name", "price", "farmer_id", "district_id"])
    o = embed(o, m.users, "product_farmer_id", "farmer", ["name", "phone"])
    o = embed(o, m.districts, "product_district_id", "district", ["name"])
    o = embed(o, m.users, "customer_id", "customer", ["name", "phone"])
    return embed(o, m.users, "agent_id", "agent", ["name", "phone"])


def order_details_export(m: Market) -> DataFrame:
    """Every order with its details.

    Products are far fewer than orders and meet their farmers and districts first. Orders are
    then sent to three joins only, the widest last, and never sorted.
    """
    p = embed(m.products, m.users, "farmer_id", "farmer", ["name", "phone"])
    p = embed(p, m.districts, "district_id", "district", ["name"]).select(
        F.col("id").alias("of_product"), F.col("name").alias("product_name"), F.col("price").alias("product_price"),
        "farmer_id", "farmer_name", "farmer_phone", "district_name")
    people = m.users.hint("shuffle_hash")
    o = embed(m.orders.withColumnRenamed("id", "order_id"), people, "customer_id", "customer", ["name", "phone"])
    agents = people.select(F.col("id").alias("agent"), F.col("name").alias("agent_name"), F.col("phone").alias("agent_phone"))
    o = o.join(agents, key_or_own("agent_id", "order_id") == F.col("agent"), "left")
    return o.join(p.hint("shuffle_hash"), F.col("product_id") == F.col("of_product"), "left").select(
        "order_id", "status", "quantity", "total_price", "commission", "created_at", "product_id", "product_name",
        "product_price", "farmer_id", "farmer_name", "farmer_phone",
        "district_name", "customer_id", "customer_name", "customer_phone", "agent_id", "agent_name", "agent_phone")


def all_orders(m: Market, customer_id=None, agent_id=None, status=None, farmer_id=None, district_id=None,
               sort_by=None, sort_order=None, page_no=1, limit=20) -> DataFrame:
    """Admin order list; farmer and district filters go through the product."""
    o = where_equal(m.orders, customer_id=customer_id, agent_id=agent_id, status=status)
    if farmer_id or district_id:
        p = where_equal(m.products, farmer_id=farmer_id, district_id=district_id).select(F.col("id").alias("product_id"))
        o = o.join(p, "product_id", "left_semi")
    by, ascending = resolve_sort(sort_by, sort_order, ("created_at", "updated_at", "total_price", "status"))
    rows = page(o, sort_columns(by, ascending), page_no, limit)
    return order_details(m, rows)


def all_orders_page(m: Market) -> DataFrame:
    return all_orders(m, status="delivered", sort_by="total_price", sort_order="desc").select(
        "position", "order_id", "total_price", "created_at", "product_name", "farmer_name", "district_name",
        "customer_name", "agent_name")


def district_list(m: Market) -> DataFrame:
    """All districts ranked by name in binary order, ties by id."""
    d = m.districts.select(F.col("id").alias("district_id"), "name")
    return rank_within(d.withColumn("__all", F.lit(0)), ["__all"], ["name", "district_id"]).select(
        "position", "district_id", "name")


def district_agents(m: Market) -> DataFrame:
    """Active agents of every district, ranked by name within their district."""
    agents = m.users.filter((F.col("role") == "agent") & holds("is_active")).join(
        m.districts.select(F.col("id").alias("district_id")), "district_id", "left_semi")
    agents = agents.select("district_id", F.col("id").alias("agent_id"), "name", "phone")
    return rank_within(agents, ["district_id"], ["name", "agent_id"]).select(
        "district_id", "position", "agent_id", "name", "phone")


def _actors(m: Market, requests: DataFrame) -> DataFrame:
    users = m.users.select(F.col("id").alias("actor_id"), F.col("role").alias("actor_role"),
                           F.col("is_active").alias("actor_active"), F.lit(True).alias("actor_known"))
    return requests.join(users, "actor_id", "left")


def order_lookup(m: Market, requests: DataFrame) -> DataFrame:
    """Order lookups by key, answered only for admins and the order's parties."""
    asks = route(requests, "put_orders_status", True).filter(F.col("actor_id").isNotNull()).select(
        "actor_id", F.col("target_id").alias("order_id")).distinct()
    asks = _actors(m, asks)
    o = requested(m.orders, "id", asks, "order_id").select(
        F.col("id").alias("order_id"), "customer_id", "agent_id", "product_id", "status", "total_price",
        F.lit(True).alias("order_known"))
    o = o.join(m.products.select(F.col("id").alias("product_id"), "farmer_id"), "product_id", "left")
    j = asks.join(o, "order_id", "left")
    related = (F.col("actor_role") == "admin") | (F.col("actor_id") == F.col("customer_id")) | (
        F.col("actor_id") == F.col("agent_id")) | (F.col("actor_id") == F.col("farmer_id"))
    code = (F.when(F.col("actor_known").isNull(), "USER_NOT_FOUND")
            .when(F.col("order_known").isNull(), "ORDER_NOT_FOUND")
            .when(F.coalesce(related, F.lit(False)), "OK").otherwise("ACCESS_DENIED"))
    j = j.withColumn("code", code)
    ok = F.col("code") == "OK"
    return j.select("actor_id", "order_id", "code", F.when(ok, F.col("status")).alias("status"),
                    F.when(ok, F.col("total_price")).alias("total_price"))


def _spec_requests(requests: DataFrame, spec_cols: list[str]) -> DataFrame:
    return requests.withColumn("spec", F.to_json(F.struct(*[F.col(c) for c in spec_cols])))


def _asked_products(r: DataFrame, **fixed: Column) -> DataFrame:
    """The filters, sorting and page of product-list requests, and whether they are ``ok``; ``fixed`` ones are not in the query."""
    params = {n: query_param(n) for n in ("district_id", "farmer_id", "category", "search", "min_price",
                                           "max_price", "page", "limit", "sort_by", "sort_order")} | fixed
    page_no, page_ok = positive_int(params["page"], 1)
    limit, limit_ok = positive_int(params["limit"], 20)
    lo = params["min_price"].try_cast("decimal(38,10)")
    hi = params["max_price"].try_cast("decimal(38,10)")
    prices_ok = (params["min_price"].isNull() | lo.isNotNull()) & (params["max_price"].isNull() | hi.isNotNull())
    sort_by = F.when(params["sort_by"].isin(*PRODUCT_SORTS), params["sort_by"]).otherwise(F.lit("created_at"))
    return r.select(
        "request_id",
        params["district_id"].alias("f_district"), params["farmer_id"].alias("f_farmer"),
        params["category"].alias("f_category"), params["search"].alias("f_search"),
        lo.alias("f_lo"), hi.alias("f_hi"), sort_by.alias("f_sort"),
        F.coalesce(params["sort_order"] == "asc", F.lit(False)).alias("f_asc"),
        page_no.alias("page"), limit.alias("limit"), (page_ok & limit_ok & prices_ok).alias("ok"))


def _refused(r: DataFrame, code: Column, item: str) -> DataFrame:
    """One row without position and item for each request that gets no page."""
    return r.select("request_id", code.alias("code"), F.lit(None).cast("int").alias("position"), F.lit(None).cast("string").alias(item))


def catalog_requests(m: Market, requests: DataFrame) -> DataFrame:
    """Every logged catalogue request answered with its own page."""
    r = _asked_products(route_subset(requests, ("get_products", False)))
    return _product_pages(m, r.filter("ok")).unionByName(_refused(r.filter("NOT ok"), F.lit("INVALID_PARAMETER"), "product_id"))


def _product_pages(m: Market, asked: DataFrame) -> DataFrame:
    """The page of active products of every request."""
    spec_cols = ["f_district", "f_farmer", "f_category", "f_search", "f_lo", "f_hi", "f_sort", "f_asc"]
    valid = _spec_requests(asked, spec_cols).checkpoint(eager=True)
    specs = valid.select("spec", *spec_cols).distinct().withColumn("tri", search_gram("f_search")).checkpoint(eager=True)
    p = m.products.filter(holds("is_active")).select("id", "name", "description", "price", "district_id",
                                                     "farmer_id", "category", "created_at", "updated_at")
    cand = _specs_by_keys(p, specs.filter(F.col("tri").isNull())).unionByName(
        _specs_by_gram(p, specs.filter(F.col("tri").isNotNull())))
    search = F.col("f_search").isNull() | F.coalesce(
        F.expr(r"lower(name) like concat('%', replace(lower(f_search), '\\', '\\\\'), '%')"), F.lit(False)) | F.coalesce(
        F.expr(r"lower(description) like concat('%', replace(lower(f_search), '\\', '\\\\'), '%')"), F.lit(False))
    equal = ((F.col("f_district").isNull() | (F.col("district_id") == F.col("f_district")))
             & (F.col("f_farmer").isNull() | (F.col("farmer_id") == F.col("f_farmer")))
             & (F.col("f_category").isNull() | (F.col("category") == F.col("f_category"))))
    cand = cand.filter(equal & search & (F.col("f_lo").isNull() | (F.col("price") >= F.col("f_lo"))) & (
        F.col("f_hi").isNull() | (F.col("price") <= F.col("f_hi"))))
    ranked = rank_specs(cand, dynamic_order("f_sort", "f_asc", PRODUCT_SORTS), valid)
    rows = attach_pages(valid, ranked.select("spec", "rank", F.col("id").alias("product_id")), ["product_id"])
    return rows.select("request_id", F.lit("OK").alias("code"), "position", "product_id")


ANY_KEY = "\u0000"


def search_gram(term: str) -> Column:
    """A piece of up to three characters every match of the search term must contain.

    Taken from the start of the term's longest literal run (between ``%`` and
    ``_`` wildcards), lower-cased like the match itself; null for a term that is
    all wildcards, which every product matches anyway.
    """
    runs = F.split(F.lower(F.col(term)), "[%_]")
    longest = F.get(F.array_sort(runs, lambda a, b: F.char_length(b) - F.char_length(a)), 0)
    return F.when(F.char_length(longest) >= 1, F.substring(longest, 1, 3))


def _grams(text: Column, n: int) -> Column:
    """Every run of ``n`` consecutive characters (overlapping matches of a look-ahead)."""
    return F.regexp_extract_all(text, F.lit("(?s)(?=(.{%d}))" % n), 1)


# Price buckets double per step; -1 holds zero, negative and missing prices.
TOP_PRICE_BUCKET = 40


def _price_bucket(price: Column) -> Column:
    return F.when(price > 0, F.greatest(F.floor(F.log2(price)) + 8, F.lit(0))).otherwise(F.lit(-1)).cast("int")


def _bucket_range(lo: Column, hi: Column) -> Column:
    """Every bucket a price in ``[lo, hi]`` can fall into (a few dozen at most)."""
    first = F.when(lo.isNull() | (lo <= 0), F.lit(-1)).otherwise(_price_bucket(lo))
    last = F.when(hi.isNull(), F.lit(TOP_PRICE_BUCKET)).otherwise(_price_bucket(hi))
    return F.when(first <= last, F.sequence(first, last)).otherwise(F.array().cast("array<int>"))


def _specs_by_keys(products: DataFrame, specs: DataFrame) -> DataFrame:
    """Products meet specs on the equality keys they filter on (any subset of three)
    and on the price buckets the spec's range covers."""
    any_key = F.lit(ANY_KEY)
    p = products.withColumn("k", F.explode(F.array(*[
        F.struct(d.alias("kd"), f.alias("kf"), c.alias("kc"))
        for d in (F.col("district_id"), any_key) for f in (F.col("farmer_id"), any_key)
        for c in (F.col("category"), any_key)]))).select("*", "k.*").drop("k").withColumn(
        "kb", _price_bucket(F.col("price")))
    s = specs.select("*", F.coalesce("f_district", any_key).alias("kd"), F.coalesce("f_farmer", any_key).alias("kf"),
                     F.coalesce("f_category", any_key).alias("kc"),
                     F.explode(_bucket_range(F.col("f_lo"), F.col("f_hi"))).alias("kb"))
    return p.join(s, ["kd", "kf", "kc", "kb"]).drop("kd", "kf", "kc", "kb", "tri")


def _specs_by_gram(products: DataFrame, specs: DataFrame) -> DataFrame:
    """Products meet search specs on a piece of the term, emitted only when some spec needs it."""
    needed = specs.select("tri").distinct()
    # Gram lengths in use: one to three, so at most three numbers reach the driver.
    lengths = sorted(r.n for r in needed.select(F.char_length("tri").alias("n")).distinct().collect())
    if not lengths:
        return _specs_by_keys(products, specs.limit(0))
    texts = [F.lower(F.coalesce("name", F.lit(""))), F.lower(F.coalesce("description", F.lit("")))]
    pieces = F.array_distinct(F.concat(*[_grams(t, n) for n in lengths for t in texts]))
    grams = products.select("id", F.explode(pieces).alias("tri"))
    # The needed set has at most one entry per distinct search term; pieces are
    # already distinct per product, so the hits need no further de-duplication.
    hits = grams.join(needed, "tri", "left_semi")
    return hits.join(specs, "tri").drop("tri").join(products, "id")


def district_products_requests(m: Market, requests: DataFrame) -> DataFrame:
    """Every logged district product-list request: the district must exist, then its page, filtered like the catalogue."""
    r = _asked_products(route_subset(requests, ("get_districts_products", True)), district_id=F.col("target_id"),
                        farmer_id=F.lit(None).cast("string"))
    r = r.join(m.districts.select(F.col("id").alias("f_district"), F.lit(True).alias("known")), "f_district", "left")
    code = F.when(F.col("known").isNull(), "DISTRICT_NOT_FOUND").when(~F.col("ok"), "INVALID_PARAMETER")
    return _product_pages(m, r.filter(code.isNull())).unionByName(_refused(r.filter(code.isNotNull()), code, "product_id"))


ORDER_SORTS = ("created_at", "updated_at", "total_price", "status")


def my_orders_page(m: Market, requests: DataFrame) -> DataFrame:
    """Every logged order-list request answered with the orders its actor may see."""
    r = _actors(m, route_subset(requests, ("get_orders", False)))
    (page_no, page_ok), (limit, limit_ok) = positive_int(query_param("page"), 1), positive_int(query_param("limit"), 20)
    sort_by = F.when(query_param("sort_by").isin(*ORDER_SORTS), query_param("sort_by")).otherwise("created_at")
    r = r.select("request_id", "actor_id", "actor_role", "actor_active", "actor_known", query_param("status").alias("f_status"),
                 sort_by.alias("f_sort"), F.coalesce(query_param("sort_order") == "asc", F.lit(False)).alias("f_asc"),
                 page_no.alias("page"), limit.alias("limit"), (page_ok & limit_ok).alias("ok"))
    role = F.col("actor_role")
    code = (F.when(F.col("actor_known").isNull(), "USER_NOT_FOUND")
            .when(~is_true("actor_active"), "ACCOUNT_INACTIVE")
            .when(~F.coalesce(role.isin("customer", "agent", "farmer", "admin"), F.lit(False)), "INVALID_ROLE")
            .when(~F.col("ok"), "INVALID_PARAMETER").otherwise("OK"))
    r = r.withColumn("code", code)
    scope = F.when(role == "admin", F.lit("*")).otherwise(F.col("actor_id"))
    valid = r.filter(F.col("code") == "OK").withColumn("scope_kind", role).withColumn("scope_id", scope)
    spec_cols = ["scope_kind", "scope_id", "f_status", "f_sort", "f_asc"]
    valid = _spec_requests(valid, spec_cols)
    specs = valid.select("spec", *spec_cols).distinct()
    o = m.orders.select("id", "customer_id", "agent_id", "product_id", *ORDER_SORTS)
    farmers = m.products.select(F.col("id").alias("product_id"), "farmer_id")
    by_kind = [
        o.join(specs.filter(F.col("scope_kind") == "customer"), F.col("customer_id") == F.col("scope_id")),
        o.join(specs.filter(F.col("scope_kind") == "agent"), F.col("agent_id") == F.col("scope_id")),
        o.join(farmers, "product_id").join(specs.filter(F.col("scope_kind") == "farmer"),
                                           F.col("farmer_id") == F.col("scope_id")).drop("farmer_id"),
        # Admins see every order: each order answers its own status and the no-filter key.
        o.withColumn("__skey", F.explode(F.array(F.coalesce("status", F.lit(ANY_KEY + "null")), F.lit(ANY_KEY))))
        .join(specs.filter(F.col("scope_kind") == "admin").withColumn("__skey", F.coalesce("f_status", F.lit(ANY_KEY))),
              "__skey").drop("__skey"),
    ]
    cand = by_kind[0]
    for part in by_kind[1:]:
        cand = cand.unionByName(part)
    cand = cand.filter(F.col("f_status").isNull() | (F.col("status") == F.col("f_status")))
    ranked = rank_specs(cand, dynamic_order("f_sort", "f_asc", ORDER_SORTS), valid)
    rows = attach_pages(valid, ranked.select("spec", "rank", F.col("id").alias("order_id")), ["order_id"])
    return rows.select("request_id", F.lit("OK").alias("code"), "position", "order_id").unionByName(
        _refused(r.filter(F.col("code") != "OK"), F.col("code"), "order_id"))


# Jobs over a snapshot folder.

def profile_extract(m: Market) -> DataFrame:
    """Every user's profile as the profile view shows it, without internal timestamps."""
    return project(m.users, "profile")


def agent_directory(m: Market, limit: int = 20) -> DataFrame:
    """All pages of every district's active agents, by name, with registration dates and totals.

    A district that only users or products name has code DISTRICT_NOT_FOUND; one
    without agents has a row without an agent.
    """
    agents = m.users.filter((F.col("role") == "agent") & holds("is_active") & F.col("district_id").isNotNull()).select(
        "district_id", F.col("id").alias("agent_id"), "name", "phone", "image_url", "registration_date")
    totals = agents.groupBy("district_id").agg(F.count(F.lit(1)).alias("agents"))
    ranked = rank_within(agents, ["district_id"], ["name", "agent_id"])
    known = m.districts.select(F.col("id").alias("district_id"), F.col("name").alias("district_name"))
    total = F.coalesce("agents", F.lit(0))
    listed = known.join(totals, "district_id", "left").join(ranked, "district_id", "left").select(
        "district_id", F.lit("OK").alias("code"), "district_name", total.cast("bigint").alias("total"),
        F.ceil(total / limit).cast("bigint").alias("pages"), F.ceil(F.col("position") / limit).cast("int").alias("page"),
        "position", "agent_id", "name", "phone", "image_url", "registration_date")
    named = m.users.select("district_id").unionByName(m.products.select("district_id")).filter(
        F.col("district_id").isNotNull()).distinct()
    missing = named.join(known, "district_id", "left_anti").withColumn("code", F.lit("DISTRICT_NOT_FOUND"))
    return listed.unionByName(missing, allowMissingColumns=True)


def catalog_page_job(spark: SparkSession, path: str) -> DataFrame:
    return catalog_page(load_market(spark, path))


def catalog_page_count_job(spark: SparkSession, path: str) -> DataFrame:
    return catalog_page_count(load_market(spark, path))


def product_details_job(spark: SparkSession, path: str) -> DataFrame:
    return product_details(load_market(spark, path), load_requests(spark, path))


def farmer_products_page_job(spark: SparkSession, path: str) -> DataFrame:
    return farmer_products_page(load_market(spark, path))


def district_products_page_job(spark: SparkSession, path: str) -> DataFrame:
    return district_products_page(load_market(spark, path))


def all_products_page_job(spark: SparkSession, path: str) -> DataFrame:
    return all_products_page(load_market(spark, path))


def all_users_page_job(spark: SparkSession, path: str) -> DataFrame:
    return all_users_page(load_market(spark, path))


def all_orders_page_job(spark: SparkSession, path: str) -> DataFrame:
    return all_orders_page(load_market(spark, path))


def order_details_export_job(spark: SparkSession, path: str) -> DataFrame:
    return order_details_export(load_market(spark, path))


def district_list_job(spark: SparkSession, path: str) -> DataFrame:
    return district_list(load_market(spark, path))


def district_agents_job(spark: SparkSession, path: str) -> DataFrame:
    return district_agents(load_market(spark, path))


def order_lookup_job(spark: SparkSession, path: str) -> DataFrame:
    return order_lookup(load_market(spark, path), load_requests(spark, path))


def catalog_requests_job(spark: SparkSession, path: str) -> DataFrame:
    return catalog_requests(load_market(spark, path), load_requests(spark, path))


def district_products_requests_job(spark: SparkSession, path: str) -> DataFrame:
    return district_products_requests(load_market(spark, path), load_requests(spark, path))


def my_orders_page_job(spark: SparkSession, path: str) -> DataFrame:
    return my_orders_page(load_market(spark, path), load_requests(spark, path))


def profile_extract_job(spark: SparkSession, path: str) -> DataFrame:
    return profile_extract(load_market(spark, path))


def agent_directory_job(spark: SparkSession, path: str) -> DataFrame:
    return agent_directory(load_market(spark, path))
