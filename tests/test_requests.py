"""Parsing, validation, access audit and stored effect of made-up log requests, worked out by hand."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from haat.plans import access as A
from haat.plans import changes as C
from haat.sources.requests import parse_requests
from haat.sources.tables import API_REQUESTS, SCHEMAS, Market

ID, OTHER, GONE = (f"{digit * 8}-1111-1111-1111-111111111111" for digit in "abc")


def at(minute: int) -> dt.datetime:
    return dt.datetime(2026, 1, 1, 0, minute, tzinfo=dt.timezone.utc)


def log_of(spark, *calls):
    """Requests given as (actor, method, path after the version, body), one a minute."""
    return parse_requests(spark.createDataFrame([
        (n, at(n), at(n), "x", actor, method, f"/api/v1/{path}", body)
        for n, (actor, method, path, body) in enumerate(calls, start=1)], API_REQUESTS))


def market(spark, **tables):
    """Tables whose rows name only the columns that matter; all others are null."""
    return Market(spark, **{name: spark.createDataFrame(
        [tuple((dict.fromkeys(SCHEMAS[name].names) | row).values()) for row in tables.get(name, [])], SCHEMAS[name])
        for name in ("districts", "users", "products", "market_orders", "order_items")})


BODIES = [
    ("orders", "POST", "orders", f'{{"product_id": "{ID}", "quantity": "2.5", "agent_id": null}}', []),
    ("orders", "POST", "orders", '{"product_id": "x", "quantity": 0.004, "customer_notes": ""}',
     ["customer_notes", "product_id", "quantity"]),
    ("orders", "POST", "orders", '{"product_id"', ["body"]),
    ("registrations", "POST", "auth/verify-otp", '{"phone": "01711111111", "token": "123456"}', []),
    ("registrations", "POST", "auth/verify-otp",
     f'{{"phone": "017", "token": "123456", "user_data": {{"name": "A", "role": "admin", "district_id": "{ID}"}}}}',
     ["phone", "user_data.name", "user_data.role"]),
    ("profile_patches", "PUT", "users/profile", '{"nid": null, "role": "admin"}', []),
    ("profile_patches", "PUT", "users/profile", '{"nid": "12345678901", "language": "BN", "name": null}',
     ["language", "name", "nid"]),
    ("product_creates", "POST", "products", f'{{"name": "Rice", "price": 5, "district_id": "{ID}", "available_quantity": 0}}', []),
    ("product_creates", "POST", "products", '{"name": "R", "price": "-5", "unit": "KG"}', ["district_id", "name", "price", "unit"]),
    ("product_patches", "PUT", f"products/{ID}", '{"is_active": "false"}', []),
    ("product_patches", "PUT", f"products/{ID}", '{"is_active": "no", "price": 0, "available_quantity": -1}',
     ["available_quantity", "is_active", "price"]),
    ("status_updates", "PUT", f"orders/{ID}/status", '{"status": "picked"}', []),
    ("status_updates", "PUT", f"orders/{ID}/status", '{"status": "Confirmed"}', ["status"]),
    ("district_names", "PUT", f"admin/districts/{ID}", '{"name": "Dhaka"}', []),
    ("district_names", "POST", "admin/districts", '{"name": "D"}', ["name"]),
    ("phone_checks", "POST", "auth/send-otp", '{"phone": "+8801711111111"}', []),
    ("phone_checks", "POST", "auth/send-otp", None, ["body"]),
]


def test_paths_and_bodies_are_taken_apart(spark):
    rows = log_of(spark, ("u", "PUT", f"admin/users/{ID}/activate?x=1", None), ("u", "POST", "orders", '{"a": 1}'),
                  ("u", "POST", "orders", "a=1")).orderBy("request_id").collect()
    assert [(r.action, r.target_id, r.query, r.body_ok, r.late) for r in rows] == [
        ("put_admin_users_activate", ID, "x=1", True, False), ("post_orders", None, None, True, False),
        ("post_orders", None, None, False, False)]


def test_writes_are_allowed_to_owners_parties_and_admins(spark):
    people = [{"id": name, "role": role, "is_active": True} for name, role in (
        ("boss", "admin"), ("farmer", "farmer"), ("buyer", "customer"), ("agent", "agent"), ("guest", "customer"))]
    m = market(spark, users=people, products=[{"id": ID, "farmer_id": "farmer"}], districts=[{"id": OTHER}],
               market_orders=[{"id": OTHER, "product_id": ID, "customer_id": "buyer", "agent_id": "agent"}])
    calls = [("farmer", "PUT", f"products/{ID}", True), ("guest", "PUT", f"products/{ID}", False),
             ("boss", "PUT", f"products/{GONE}", False), ("boss", "DELETE", f"admin/products/{ID}", True),
             *((who, "PUT", f"orders/{OTHER}/status", who != "guest") for who in ("boss", "farmer", "buyer", "agent", "guest")),
             ("boss", "PUT", f"orders/{GONE}/status", False), ("boss", "DELETE", f"admin/orders/{OTHER}", False),
             ("guest", "PUT", "users/profile", True), (None, "PUT", "users/profile", False),
             ("boss", "PUT", f"admin/districts/{OTHER}", True), ("agent", "PUT", f"admin/districts/{OTHER}", False)]
    got = A.audit_writes(m, log_of(spark, *((who, method, path, None) for who, method, path, _ in calls)))
    assert {r.request_id: r.allowed for r in got.collect()} == {n: call[3] for n, call in enumerate(calls, start=1)}


@pytest.fixture
def shop(spark):
    return market(
        spark, districts=[{"id": "d"}],
        users=[{"id": "boss", "role": "admin", "is_active": True, "name": "Boss", "language": "bn"},
               {"id": OTHER, "role": "agent", "is_active": True, "district_id": "d"}],
        products=[{"id": ID, "farmer_id": "boss", "name": "Rice", "price": Decimal(5), "unit": "kg", "district_id": "d"}],
        market_orders=[{"id": ID, "product_id": ID, "customer_id": "boss", "status": "booked", "total_price": Decimal("10.10")}])


def test_the_last_value_of_each_field_is_stored(spark, shop):
    _, products = C.update_products(shop, log_of(
        spark, ("boss", "PUT", f"products/{ID}", '{"price": "7.005", "name": "Red rice"}'),
        ("boss", "PUT", f"products/{ID}", '{"price": 8}'), ("boss", "PUT", f"products/{ID}", '{"price": -1, "unit": "liter"}')))
    assert [(r.name, r.price, r.unit, r.district_id) for r in products.collect()] == [("Red rice", Decimal("8.00"), "kg", "d")]
    _, users = C.update_profiles(shop, log_of(spark, ("boss", "PUT", "users/profile", '{"language": "en", "role": "farmer"}')))
    assert {(r.name, r.language, r.role) for r in users.collect()} == {("Boss", "en", "admin"), (None, None, "agent")}
