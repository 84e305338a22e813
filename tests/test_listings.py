"""Listings against reference SQL, per-request pages against a request-by-request loop."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from haat.operators import pages
from haat.plans import listings as L
from haat.plans import listings_sql as Q
from haat.sources.requests import load_requests, parse_requests
from haat.sources.tables import API_REQUESTS, load_market
from tests.conftest import assert_same, scale_dir

CASES = [
    (L.catalog_page, Q.CATALOG_PAGE_SQL),
    (L.catalog_page_count, Q.CATALOG_PAGE_COUNT_SQL),
    (L.all_products_page, Q.ALL_PRODUCTS_PAGE_SQL),
    (L.district_products_page, Q.DISTRICT_PRODUCTS_PAGE_SQL),
    (L.farmer_products_page, Q.FARMER_PRODUCTS_PAGE_SQL),
    (L.all_users_page, Q.ALL_USERS_PAGE_SQL),
    (L.all_orders_page, Q.ALL_ORDERS_PAGE_SQL),
    (L.order_details_export, Q.ORDER_DETAILS_EXPORT_SQL),
    (L.district_list, Q.DISTRICT_LIST_SQL),
    (L.district_agents, Q.DISTRICT_AGENTS_SQL),
]


@pytest.mark.parametrize("fn,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_listing_matches_sql(spark, sf_dir, duck, fn, sql):
    assert_same(fn(load_market(spark, sf_dir)), duck, sql)


@pytest.mark.parametrize("fn,sql", [(L.product_details, Q.PRODUCT_DETAILS_SQL), (L.order_lookup, Q.ORDER_LOOKUP_SQL)],
                         ids=["product_details", "order_lookup"])
def test_lookup_matches_sql(spark, sf_dir, duck, fn, sql):
    assert_same(fn(load_market(spark, sf_dir), load_requests(spark, sf_dir)), duck, sql)


def test_pages_are_disjoint_and_complete(spark, sf_dir):
    m = load_market(spark, sf_dir)
    total = L.catalog_filter(m, search="rice").count()
    seen = []
    for page_no in range(1, total // 20 + 3):
        seen += [r.product_id for r in L.catalog(m, search="rice", page_no=page_no, limit=20).collect()]
    assert len(seen) == total and len(set(seen)) == total


def _catalog_by_loop(duck, query: str) -> list[str]:
    """One request answered directly in SQL: the brute-force version."""
    from urllib.parse import parse_qs
    params = {k: v[0] for k, v in parse_qs(query or "", keep_blank_values=True).items() if v and v[0] != ""}
    where = ["is_active"]
    args = []
    for key in ("district_id", "farmer_id", "category"):
        if key in params:
            where.append(f"{key} = ?")
            args.append(params[key])
    if "search" in params:
        where.append("(contains(lower(name), lower(?)) OR contains(lower(description), lower(?)))")
        args += [params["search"], params["search"]]
    for key, op in (("min_price", ">="), ("max_price", "<=")):
        if key in params:
            where.append(f"price {op} CAST(? AS DECIMAL(38,10))")
            args.append(params[key])
    by = params.get("sort_by") if params.get("sort_by") in L.PRODUCT_SORTS else "created_at"
    direction = "ASC NULLS LAST" if params.get("sort_order") == "asc" else "DESC NULLS FIRST"
    page_no, limit = int(params.get("page", 1)), int(params.get("limit", 20))
    sql = (f"SELECT id FROM products WHERE {' AND '.join(where)} ORDER BY {by} {direction}, id "
           f"LIMIT {limit} OFFSET {(page_no - 1) * limit}")
    return [r[0] for r in duck.execute(sql, args).fetchall()]


def test_catalog_requests_match_request_by_request(spark, sf_dir, duck):
    m, req = load_market(spark, sf_dir), load_requests(spark, sf_dir)
    got = {}
    for r in L.catalog_requests(m, req).collect():
        got.setdefault(r.request_id, []).append((r.position, r.product_id, r.code))
    asks = req.filter("action = 'get_products' AND target_id IS NULL").select("request_id", "query").collect()
    for a in asks:
        want = _catalog_by_loop(duck, a.query)
        rows = sorted(got.get(a.request_id, []))
        if rows and rows[0][2] == "INVALID_PARAMETER":
            continue
        assert [p for _, p, _ in rows] == want, a.query


def test_catalog_requests_with_wildcards_and_short_terms(spark):
    """Made-up catalogue requests: wildcard, short, mixed-case and backslash terms."""
    from urllib.parse import quote

    path = scale_dir("sf0.01")
    m = load_market(spark, path)
    terms = ["RICE", "ri_e", "%an%o", "a", "oni", "x\\y", "tea", "e e"]
    at = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)
    log = spark.createDataFrame(
        [(i, at, at, "c", None, "GET", f"/api/v1/products?search={quote(t)}&sort_by=name&sort_order=asc&limit=7&page=2",
          None) for i, t in enumerate(terms)], API_REQUESTS)
    got = {}
    for r in L.catalog_requests(m, parse_requests(log)).collect():
        got.setdefault(r.request_id, []).append((r.position, r.product_id))
    for i, t in enumerate(terms):
        want = [x.product_id for x in L.catalog(m, search=t, sort_by="name", sort_order="asc", page_no=2,
                                                limit=7).orderBy("position").collect()]
        assert [p for _, p in sorted(got.get(i, []))] == want, t


def _bad_page(params):
    return any(not (params.get(name, "1").isdigit() and int(params.get(name, "1"))) for name in ("page", "limit"))


def test_order_and_district_lists_heed_their_query(spark):
    """Made-up requests: bad pages and prices are refused, filters and sorting apply."""
    m = load_market(spark, scale_dir("sf0.01"))
    admin = m.users.filter("role = 'admin' AND is_active").first()["id"]
    place = m.products.filter("is_active AND district_id IS NOT NULL").groupBy("district_id").count().orderBy(F.desc("count")).first()[0]
    at = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)
    orders, goods = "/api/v1/orders?", f"/api/v1/districts/{place}/products?"
    paths = [orders + "page=0", orders + "limit=x", orders + "sort_by=total_price&sort_order=asc&limit=3&page=2",
             goods + "min_price=cheap", goods + "page=-1", goods + "max_price=200&sort_by=price&limit=5"]
    requests = parse_requests(spark.createDataFrame([(i, at, at, "c", admin, "GET", path, None) for i, path in enumerate(paths)], API_REQUESTS))
    got = {}
    for r in [*L.my_orders_page(m, requests).collect(), *L.district_products_requests(m, requests).collect()]:
        got.setdefault(r["request_id"], []).append(tuple(r)[1:])
    cheapest = m.orders.orderBy(F.col("total_price").asc_nulls_last(), "id").limit(6).collect()[3:]
    dearest = m.products.filter(F.col("is_active") & (F.col("district_id") == place) & (F.col("price") <= 200)).orderBy(
        F.col("price").desc_nulls_first(), "id").limit(5).collect()
    bad = [("INVALID_PARAMETER", None, None)]
    assert {i: sorted(rows, key=str) for i, rows in got.items()} == {
        0: bad, 1: bad, 2: [("OK", i, r["id"]) for i, r in enumerate(cheapest, start=4)],
        3: bad, 4: bad, 5: [("OK", i, r["id"]) for i, r in enumerate(dearest, start=1)]}


def test_my_orders_pages_match_request_by_request(spark, sf_dir, duck):
    from urllib.parse import parse_qs
    got = {}
    for r in L.my_orders_page(load_market(spark, sf_dir), load_requests(spark, sf_dir)).collect():
        got.setdefault(r.request_id, []).append((r.position, r.order_id, r.code))
    asks = duck.execute("""
        SELECT DISTINCT r.request_id, r.actor_id, r.path, u.id AS uid, u.role, u.is_active
        FROM api_requests r LEFT JOIN users u ON u.id = r.actor_id
        WHERE r.method = 'GET' AND split_part(r.path, '?', 1) = '/api/v1/orders'""").fetchall()
    assert set(got) <= {a[0] for a in asks}
    for request_id, actor, path, uid, role, active, in asks:
        rows = sorted(got.get(request_id, []), key=lambda x: (x[0] is None, x[0] or 0))
        if uid is None or active is not True or role not in ("customer", "agent", "farmer", "admin"):
            want_code = "USER_NOT_FOUND" if uid is None else ("ACCOUNT_INACTIVE" if active is not True else "INVALID_ROLE")
            assert rows == [(None, None, want_code)]
            continue
        q = {k: v[0] for k, v in parse_qs(path.split("?", 1)[1] if "?" in path else "").items()}
        if _bad_page(q):
            assert rows == [(None, None, "INVALID_PARAMETER")]
            continue
        page_no, limit = int(q.get("page", 1)), int(q.get("limit", 20))
        by = q.get("sort_by") if q.get("sort_by") in L.ORDER_SORTS else "created_at"
        direction = "ASC NULLS LAST" if q.get("sort_order") == "asc" else "DESC NULLS FIRST"
        scope = {"customer": "o.customer_id = ?", "agent": "o.agent_id = ?",
                 "farmer": "o.product_id IN (SELECT id FROM products WHERE farmer_id = ?)", "admin": "? IS NOT NULL"}[role]
        where, args = [scope], [actor]
        if q.get("status"):
            where.append("o.status = ?")
            args.append(q["status"])
        want = [x[0] for x in duck.execute(
            f"SELECT id FROM market_orders o WHERE {' AND '.join(where)} ORDER BY {by} {direction}, id "
            f"LIMIT {limit} OFFSET {(page_no - 1) * limit}", args).fetchall()]
        assert [o for _, o, _ in rows if o is not None] == want, (path, role)
        assert [p for p, _, _ in rows if p is not None] == list(range((page_no - 1) * limit + 1, (page_no - 1) * limit + 1 + len(want)))


def test_district_product_pages_match_request_by_request(spark, sf_dir, duck):
    from urllib.parse import parse_qs
    got = {}
    for r in L.district_products_requests(load_market(spark, sf_dir), load_requests(spark, sf_dir)).collect():
        got.setdefault(r.request_id, []).append((r.position, r.product_id, r.code))
    known = {d[0] for d in duck.execute("SELECT id FROM districts").fetchall()}
    asks = duck.execute("""SELECT DISTINCT request_id, path FROM api_requests WHERE method = 'GET'
        AND regexp_full_match(split_part(path, '?', 1), '/api/v1/districts/[0-9a-fA-F-]{36}/products')""").fetchall()
    for request_id, path in asks:
        district = path.split("/")[4]
        rows = sorted(got.get(request_id, []), key=lambda x: (x[0] is None, x[0] or 0))
        if district not in known:
            assert rows == [(None, None, "DISTRICT_NOT_FOUND")]
            continue
        q = {k: v[0] for k, v in parse_qs(path.split("?", 1)[1] if "?" in path else "").items()}
        if _bad_page(q):
            assert rows == [(None, None, "INVALID_PARAMETER")]
            continue
        # The catalogue with this district answers alike.
        want = _catalog_by_loop(duck, "&".join([*filter(None, path.partition("?")[2].split("&")), f"district_id={district}"]))
        assert [p for _, p, _ in rows] == want, path


def test_catalog_requests_with_price_ranges(spark):
    """Made-up price-range requests, edges and empty ranges included."""
    m = load_market(spark, scale_dir("sf0.01"))
    ranges = [("0", "10"), ("50.00", "500.00"), ("", "1"), ("1000", ""), ("300", "100"), ("-5", "0.5"),
              ("127.99", "128.01"), ("0.01", "99999999.99")]
    at = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)
    log = spark.createDataFrame(
        [(i, at, at, "c", None, "GET", f"/api/v1/products?min_price={lo}&max_price={hi}&sort_by=price&limit=100",
          None) for i, (lo, hi) in enumerate(ranges)], API_REQUESTS)
    got = {}
    for r in L.catalog_requests(m, parse_requests(log)).collect():
        got.setdefault(r.request_id, []).append((r.position, r.product_id))
    for i, (lo, hi) in enumerate(ranges):
        want = [x.product_id for x in L.catalog(m, min_price=lo or None, max_price=hi or None, sort_by="price",
                                                limit=100).orderBy("position").collect()]
        assert [p for _, p in sorted(got.get(i, []))] == want, (lo, hi)


@pytest.mark.parametrize("pages_of", [L.catalog_requests, L.district_products_requests, L.my_orders_page])
def test_deep_pages_rank_like_those_near_the_top(spark, sf_dir, monkeypatch, pages_of):
    m, requests = load_market(spark, sf_dir), load_requests(spark, sf_dir)
    near = sorted(map(tuple, pages_of(m, requests).collect()), key=repr)
    monkeypatch.setattr(pages, "NEAR_TOP", 30)
    assert sorted(map(tuple, pages_of(m, requests).collect()), key=repr) == near
