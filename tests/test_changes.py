"""Product, user and district changes against the request-by-request model."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from haat.functions import body as B
from haat.functions.columns import ROLES
from haat.plans import changes as C
from haat.plans import changes as C_
from haat.sources.requests import load_requests, parse_requests
from haat.sources.tables import API_REQUESTS, DISTRICTS, ORDER_ITEMS, ORDERS, PRODUCTS, USERS, Market, load_market
from tests import serial_model as S
from tests.conftest import duck_views, scale_dir

ID = S.UUID.pattern


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def where(request):
    return scale_dir(request.param)


@pytest.fixture(scope="module")
def duck(where):
    return duck_views(where)


@pytest.fixture(scope="module")
def sf_dir(where):
    return where


@pytest.fixture(scope="module")
def snap(duck):
    return {
        "users": {u["id"]: u for u in S.rows(duck, "SELECT * FROM users")},
        "products": {p["id"]: p for p in S.rows(duck, "SELECT * FROM products")},
        "districts": {d["id"]: d for d in S.rows(duck, "SELECT * FROM districts")},
        "ordered": {r["product_id"] for r in S.rows(duck, "SELECT DISTINCT product_id FROM market_orders")},
        "itemed": {r["product_id"] for r in S.rows(duck, "SELECT DISTINCT product_id FROM order_items")},
    }


@pytest.fixture(scope="module")
def inputs(spark, sf_dir):
    return load_market(spark, sf_dir), load_requests(spark, sf_dir)


def outcomes(df, *cols):
    return {r.request_id: tuple(r[c] for c in cols) for r in df.collect()}


def test_create_products(snap, duck, inputs):
    want = {}
    for r in S.requests_of(duck, "POST", r"/api/v1/products"):
        body = S.parse_body(r["body"])
        code = S.actor_code(snap["users"], r["actor_id"], ("farmer", "admin"))
        if code is None and S.failed(body, B.PRODUCT_CREATE):
            code = "VALIDATION_ERROR"
        if code is None and body["district_id"] not in snap["districts"]:
            code = "CREATE_FAILED"
        want[r["request_id"]] = code or "OK"
    got = outcomes(C.create_products(*inputs)[0], "code")
    assert {k: v[0] for k, v in got.items()} == want


def _product_gate(snap, r, body=None, rules=None):
    code = S.actor_code(snap["users"], r["actor_id"], ("farmer", "admin"))
    if code is None and rules is not None and S.failed(body, rules):
        code = "VALIDATION_ERROR"
    p = snap["products"].get(r["target"])
    if code is None and p is None:
        code = "PRODUCT_NOT_FOUND"
    if code is None and snap["users"][r["actor_id"]]["role"] != "admin" and p["farmer_id"] != r["actor_id"]:
        code = "INSUFFICIENT_PERMISSIONS"
    return code or "OK"


def test_update_products(snap, duck, inputs):
    want = {r["request_id"]: (r["target"], _product_gate(snap, r, S.parse_body(r["body"]), B.PRODUCT_UPDATE))
            for r in S.requests_of(duck, "PUT", rf"/api/v1/products/({ID})")}
    assert outcomes(C.update_products(*inputs)[0], "product_id", "code") == want


def test_retire_products(snap, duck, inputs):
    want = {r["request_id"]: (r["target"], _product_gate(snap, r))
            for r in S.requests_of(duck, "DELETE", rf"/api/v1/products/({ID})")}
    got, products, _ = C.retire_products(*inputs)
    assert outcomes(got, "product_id", "code") == want
    retired = {t for t, c in want.values() if c == "OK"}
    assert all(r.is_active is False for r in products.collect() if r.id in retired)


def test_delete_products(snap, duck, inputs):
    live = set(snap["products"])
    want = {}
    for r in S.requests_of(duck, "DELETE", rf"/api/v1/admin/products/({ID})"):
        code = S.actor_code(snap["users"], r["actor_id"], ("admin",))
        pid = r["target"]
        if code is None:
            if pid not in live:
                code = "PRODUCT_NOT_FOUND"
            elif pid in snap["ordered"]:
                code = "HAS_RELATED_ORDERS"
            elif pid in snap["itemed"]:
                code = "DELETE_FAILED"
            else:
                code = "OK"
                live.discard(pid)
        want[r["request_id"]] = (pid, code)
    got, products = C.delete_products(*inputs)
    assert outcomes(got, "product_id", "code") == want
    assert {r.id for r in products.collect()} == live


def test_register_users(snap, duck, inputs):
    users = {k: dict(v) for k, v in snap["users"].items()}
    phones = {u["phone"] for u in users.values() if u["phone"] is not None}
    want = {}
    for r in S.requests_of(duck, "POST", r"/api/v1/auth/verify-otp"):
        body = S.parse_body(r["body"])
        uid = r["actor_id"]
        if S.failed(body, B.PHONE_AND_CODE):
            code = "VALIDATION_ERROR"
        elif uid is None:
            code = "INVALID_OTP"
        elif uid in users:
            code = "OK" if users[uid]["is_active"] is True else "ACCOUNT_INACTIVE"
        else:
            ud = body.get("user_data")
            if not isinstance(ud, dict) or any(ud.get(k) in (None, "") for k in ("name", "role", "district_id")):
                code = "REGISTRATION_DATA_REQUIRED"
            elif S.failed(ud, B.USER_REGISTRATION):
                code = "VALIDATION_ERROR"
            else:
                phone = body["phone"] if body["phone"].startswith("+88") else "+88" + body["phone"]
                if ud["district_id"] not in snap["districts"] or phone in phones:
                    code = "USER_CREATE_FAILED"
                else:
                    code = "OK"
                    users[uid] = {"is_active": True}
                    phones.add(phone)
        want[r["request_id"]] = (uid, code)
    got, after = C.register_users(*inputs)
    assert outcomes(got, "user_id", "code") == want
    assert after.count() == len(users)


def test_update_profiles(snap, duck, inputs):
    want = {}
    for r in S.requests_of(duck, "PUT", r"/api/v1/users/profile"):
        body = S.parse_body(r["body"])
        code = S.actor_code(snap["users"], r["actor_id"])
        if code is None and S.failed(body, B.USER_UPDATE):
            code = "VALIDATION_ERROR"
        if code is None and "district_id" in body and body["district_id"] not in snap["districts"]:
            code = "UPDATE_FAILED"
        want[r["request_id"]] = (r["actor_id"], code or "OK")
    assert outcomes(C.update_profiles(*inputs)[0], "user_id", "code") == want


def test_admin_update_users(snap, duck, inputs):
    columns = set(snap["users"][next(iter(snap["users"]))].keys())
    users = {k: dict(v) for k, v in snap["users"].items()}
    want = {}
    for r in S.requests_of(duck, "PUT", rf"/api/v1/admin/users/({ID})"):
        body = S.parse_body(r["body"])
        code = S.actor_code(users, r["actor_id"], ("admin",))
        uid = r["target"]
        if code is None:
            ok = body is not None and uid in users and set(body) <= columns
            if ok:
                new = dict(users[uid])
                new.update(body)
                holders = {u["phone"] for k, u in users.items() if k != uid}
                ok = (all(new[c] is not None for c in ("name", "phone", "role")) and new["role"] in ROLES
                      and (new["district_id"] is None or new["district_id"] in snap["districts"])
                      and new["phone"] not in holders)
            code = "OK" if ok else "UPDATE_FAILED"
            if ok:
                users[uid] = new
        want[r["request_id"]] = (uid, code)
    assert outcomes(C.admin_update_users(*inputs)[0], "user_id", "code") == want


def test_admin_edits_take_effect_one_by_one(spark):
    """Made-up edits by admins a and b and customer c of made-up users with short phones."""
    ids = {name: f"{i}" * 8 + "-1111-1111-1111-111111111111" for i, name in enumerate("abcdef", start=1)}
    roles = {"a": "admin", "b": "admin"}
    phones = {"a": "1", "b": "2", "c": "3", "d": "4", "e": "5", "f": "5"}
    users = spark.createDataFrame([
        (i, name, phones[name], roles.get(name, "customer"), None, None, None, None, None, True, None, None)
        for name, i in ids.items()], USERS)
    edits = [
        ("c", "d", '{"phone": "9"}', "INSUFFICIENT_PERMISSIONS"),
        ("a", "d", '{"phone": "9"}', "OK"),  # the refused edit before did not take the phone
        ("a", "c", '{"phone": "4"}', "OK"),  # given up by d just before
        ("a", "d", '{"phone": "4"}', "UPDATE_FAILED"),
        ("a", "e", '{"name": "x"}', "UPDATE_FAILED"),  # its stored phone is also that of f
        ("a", "f", '{"phone": "6"}', "OK"),
        ("a", "e", '{"name": "x"}', "OK"),
        ("a", "b", '{"role": "customer"}', "OK"),
        ("b", "a", '{"role": "customer"}', "INSUFFICIENT_PERMISSIONS"),
        ("a", "c", '{"role": "admin"}', "OK"),
        ("c", "a", '{"is_active": false}', "OK"),
        ("a", "c", '{"is_active": false}', "ACCOUNT_INACTIVE"),
        ("c", "c", '{"role": "guest"}', "UPDATE_FAILED"),
    ]
    log = spark.createDataFrame([
        (n, at, at, "x", ids[who], "PUT", f"/api/v1/admin/users/{ids[whom]}", body)
        for n, (who, whom, body, _) in enumerate(edits, start=1)
        for at in [dt.datetime(2026, 1, 1, 0, n, tzinfo=dt.timezone.utc)]], API_REQUESTS)
    m = Market(spark, users=users, districts=spark.createDataFrame([], DISTRICTS))
    got, after = C.admin_update_users(m, parse_requests(log))
    assert [r.code for r in got.orderBy("request_id").collect()] == [code for *_, code in edits]
    assert {r.id: (r.phone, r.role, r.is_active) for r in after.collect()} == {
        ids["a"]: ("1", "admin", False), ids["b"]: ("2", "customer", True), ids["c"]: ("4", "admin", True),
        ids["d"]: ("9", "customer", True), ids["e"]: ("5", "customer", True), ids["f"]: ("6", "customer", True)}


def test_change_districts(snap, duck, inputs):
    district = {k: u["district_id"] for k, u in snap["users"].items()}
    want = {}
    for r in S.requests_of(duck, "PUT", r"/api/v1/users/change-district"):
        body = S.parse_body(r["body"]) or {}
        code = S.actor_code(snap["users"], r["actor_id"])
        d = body.get("district_id")
        if code is None and d in (None, ""):
            code = "DISTRICT_REQUIRED"
        if code is None and d not in snap["districts"]:
            code = "INVALID_DISTRICT"
        if code is None:
            code = "OK"
            district[r["actor_id"]] = d
        want[r["request_id"]] = (r["actor_id"], code, district.get(r["actor_id"]))
    assert outcomes(C.change_districts(*inputs)[0], "user_id", "code", "district_after") == want


def test_set_users_active(snap, duck, inputs):
    users = {k: dict(v) for k, v in snap["users"].items()}
    reqs = S.requests_of(duck, "DELETE", r"/api/v1/users/account") + S.requests_of(
        duck, "PUT", rf"/api/v1/admin/users/({ID})/(?:activate|deactivate)")
    reqs.sort(key=lambda r: (r["ts"], r["request_id"]))
    want = {}
    for r in reqs:
        self_route = r["path"].split("?")[0].endswith("/users/account")
        target = r["actor_id"] if self_route else r["target"]
        code = S.actor_code(users, r["actor_id"])
        if code is None:
            role = users[r["actor_id"]]["role"]
            if self_route:
                code = "ADMIN_DEACTIVATION_DENIED" if role == "admin" else "OK"
                value = False
            elif role != "admin":
                code = "INSUFFICIENT_PERMISSIONS"
            else:
                value = r["path"].split("?")[0].endswith("/activate")
                code = "OK" if target in users else ("ACTIVATION_FAILED" if value else "DEACTIVATION_FAILED")
            if code == "OK":
                users[target]["is_active"] = value
        want[r["request_id"]] = (target, code, users.get(target, {}).get("is_active"))
    assert outcomes(C.set_users_active(*inputs)[0], "user_id", "code", "active_after") == want


def test_delete_users(snap, duck, inputs):
    live = set(snap["users"])
    owners = {}
    for p in snap["products"].values():
        owners.setdefault(p["farmer_id"], []).append(p["id"])
    want = {}
    for r in S.requests_of(duck, "DELETE", rf"/api/v1/admin/users/({ID})"):
        code = S.actor_code(snap["users"], r["actor_id"], ("admin",))
        if r["actor_id"] in snap["users"] and r["actor_id"] not in live:
            code = "USER_NOT_FOUND"
        uid = r["target"]
        if code is None:
            own = owners.get(uid, [])
            if uid not in live:
                code = "USER_NOT_FOUND"
            elif snap["users"][uid]["role"] == "farmer" and own:
                code = "HAS_RELATED_DATA"
            elif any(p in snap["ordered"] or p in snap["itemed"] for p in own):
                code = "DELETE_FAILED"
            else:
                code = "OK"
                live.discard(uid)
        want[r["request_id"]] = (uid, code)
    got, tables, _ = C.delete_users(*inputs)
    assert outcomes(got, "user_id", "code") == want
    assert {r.id for r in tables["users"].collect()} == live


def test_upsert_and_delete_districts(snap, duck, inputs):
    names = {d["name"] for d in snap["districts"].values()}
    claimed = set()
    want = {}
    reqs = S.requests_of(duck, "POST", r"/api/v1/admin/districts") + S.requests_of(
        duck, "PUT", rf"/api/v1/admin/districts/({ID})")
    for r in sorted(reqs, key=lambda r: (r["ts"], r["request_id"])):
        body = S.parse_body(r["body"])
        code = S.actor_code(snap["users"], r["actor_id"], ("admin",))
        target = r["target"]
        if code is None and S.failed(body, B.DISTRICT):
            code = "VALIDATION_ERROR"
        if code is None:
            others = {d["name"] for k, d in snap["districts"].items() if k != target}
            if body["name"] in others or body["name"] in claimed or (target is None and body["name"] in names):
                code = "DISTRICT_EXISTS"
            elif target is not None and target not in snap["districts"]:
                code = "UPDATE_FAILED"
            else:
                code = "OK"
                claimed.add(body["name"])
        want[r["request_id"]] = code
    got = outcomes(C.upsert_districts(*inputs)[0], "code")
    assert {k: v[0] for k, v in got.items()} == want
    used = {u["district_id"] for u in snap["users"].values()}
    used_p = {p["district_id"] for p in snap["products"].values()}
    want_del = {}
    for r in S.requests_of(duck, "DELETE", rf"/api/v1/admin/districts/({ID})"):
        code = S.actor_code(snap["users"], r["actor_id"], ("admin",))
        if code is None:
            code = "HAS_RELATED_USERS" if r["target"] in used else ("HAS_RELATED_PRODUCTS" if r["target"] in used_p else "OK")
        want_del[r["request_id"]] = code
    got_del = outcomes(C.delete_districts(*inputs)[0], "code")
    assert {k: v[0] for k, v in got_del.items()} == want_del


def test_seed_districts_ids_are_a_function_of_the_name(spark):
    names = spark.createDataFrame([("Dhaka",), ("dhaka",), ("Dhaka",), ("Dhaka ",)], "name string")
    rows = C.seed_districts(names).collect()
    assert len(rows) == 3 and len({r.id for r in rows}) == 3
    again = {r.name: r.id for r in C.seed_districts(names).collect()}
    assert all(again[r.name] == r.id and S.UUID.fullmatch(r.id) for r in rows)


def test_a_deleted_admin_deletes_nobody(spark):
    ids = {name: f"{i}" * 8 + "-1111-1111-1111-111111111111" for i, name in enumerate("abcd", start=1)}
    users = spark.createDataFrame([
        (i, name, None, "admin", None, None, None, None, None, True, None, None) for name, i in ids.items()], USERS)
    log = spark.createDataFrame([
        (n, at, at, "x", ids[who], "DELETE", f"/api/v1/admin/users/{ids[whom]}", None)
        for n, (who, whom) in enumerate(["ab", "bc", "cd", "dd"], start=1)
        for at in [dt.datetime(2026, 1, 1, 0, n, tzinfo=dt.timezone.utc)]], API_REQUESTS)
    empty = {"products": PRODUCTS, "market_orders": ORDERS, "order_items": ORDER_ITEMS}
    m = Market(spark, users=users, **{name: spark.createDataFrame([], schema) for name, schema in empty.items()})
    got, tables, _ = C.delete_users(m, parse_requests(log))
    assert [r.code for r in got.orderBy("request_id").collect()] == ["OK", "USER_NOT_FOUND", "OK", "USER_NOT_FOUND"]
    assert {r.name for r in tables["users"].collect()} == {"a", "c"}


def test_deactivation_chain_locks_out_later_requests(spark):
    """Made-up users and requests: each code depends on the fate of an earlier one."""
    import datetime as dt

    from haat.sources.requests import parse_requests
    from haat.sources.tables import API_REQUESTS, USERS, Market

    A, B, C = ("aaaaaaaa-0000-0000-0000-00000000000a", "bbbbbbbb-0000-0000-0000-00000000000b",
               "cccccccc-0000-0000-0000-00000000000c")
    users = spark.createDataFrame([(u, u, None, role, None, None, None, None, None, True, None, None)
                                   for u, role in ((A, "admin"), (B, "admin"), (C, "customer"))], USERS)

    def at(minute):
        return dt.datetime(2026, 1, 1, 0, minute, tzinfo=dt.timezone.utc)

    log = spark.createDataFrame([
        (1, at(1), at(1), "x", B, "PUT", f"/api/v1/admin/users/{A}/deactivate", None),
        (2, at(2), at(2), "x", A, "PUT", f"/api/v1/admin/users/{B}/deactivate", None),
        (3, at(3), at(3), "x", B, "PUT", f"/api/v1/admin/users/{C}/deactivate", None),
        (4, at(4), at(4), "x", C, "DELETE", "/api/v1/users/account", None),
        (5, at(5), at(5), "x", B, "PUT", f"/api/v1/admin/users/{A}/activate", None),
        (6, at(6), at(6), "x", A, "PUT", f"/api/v1/admin/users/{C}/activate", None),
    ], API_REQUESTS)
    outcomes, after = C_.set_users_active(Market(spark, users=users), parse_requests(log))
    got = [(r.code, r.active_after) for r in outcomes.orderBy("request_id").collect()]
    assert got == [("OK", False), ("ACCOUNT_INACTIVE", True), ("OK", False), ("ACCOUNT_INACTIVE", False),
                   ("OK", True), ("OK", True)]
    assert {r.id: r.is_active for r in after.collect()} == {A: True, B: True, C: True}


def test_entangled_activations_match_a_loop(spark):
    """Made-up requests of a few admins who lock each other out and let each other in again."""
    draw, start = random.Random(1), dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)
    roles = {f"{i:08d}-0000-0000-0000-000000000000": "customer" if i > 9 else "admin" for i in range(12)}
    users = spark.createDataFrame([(u, u, None, role, None, None, None, None, None, draw.choice([True, True, None]), None, None)
                                   for u, role in roles.items()], USERS)
    active, log, want = {r.id: r.is_active for r in users.collect()}, [], {}
    for n in range(150):
        actor, target = draw.choice([*roles, None, "99999999-0000-0000-0000-000000000000"]), draw.choice(list(roles))
        kind = draw.choice(["activate", "deactivate", "deactivate", "self"])
        at = start + dt.timedelta(minutes=n // 2)
        log.append((n, at, at, "x", actor, *(("DELETE", "/api/v1/users/account") if kind == "self" else (
            "PUT", f"/api/v1/admin/users/{target}/{kind}")), None))
        code = ("USER_NOT_FOUND" if actor not in roles else "ACCOUNT_INACTIVE" if not active[actor] else
                "ADMIN_DEACTIVATION_DENIED" if kind == "self" and roles[actor] == "admin" else
                "INSUFFICIENT_PERMISSIONS" if kind != "self" and roles[actor] != "admin" else "OK")
        if code == "OK":
            active[actor if kind == "self" else target] = kind == "activate"
        want[n] = code, active.get(actor if kind == "self" else target)
    outcomes, after = C_.set_users_active(Market(spark, users=users), parse_requests(spark.createDataFrame(log, API_REQUESTS)))
    assert {r.request_id: (r.code, r.active_after) for r in outcomes.collect()} == want
    assert {r.id: r.is_active for r in after.collect()} == active


def test_registrations_claim_ids_and_phones_in_order(spark):
    """Made-up sign-ups: a phone taken earlier fails a later one; a registered id then logs in."""
    import datetime as dt
    import json

    from haat.sources.requests import parse_requests
    from haat.sources.tables import API_REQUESTS, DISTRICTS, USERS, Market

    D = "dddddddd-0000-0000-0000-00000000000d"
    FIRST_USER, SECOND_USER = "11111111-0000-0000-0000-000000000001", "22222222-0000-0000-0000-000000000002"

    def body(phone):
        return json.dumps({"phone": phone, "token": "123456",
                           "user_data": {"name": "Test Person", "role": "farmer", "district_id": D}})

    def at(minute):
        return dt.datetime(2026, 1, 1, 0, minute, tzinfo=dt.timezone.utc)

    log = spark.createDataFrame([
        (1, at(1), at(1), "x", FIRST_USER, "POST", "/api/v1/auth/verify-otp", body("01711111111")),
        (2, at(2), at(2), "x", SECOND_USER, "POST", "/api/v1/auth/verify-otp", body("+8801711111111")),
        (3, at(3), at(3), "x", SECOND_USER, "POST", "/api/v1/auth/verify-otp", body("01722222222")),
        (4, at(4), at(4), "x", FIRST_USER, "POST", "/api/v1/auth/verify-otp", body("01733333333")),
        (5, at(5), at(5), "x", None, "POST", "/api/v1/auth/verify-otp", body("01744444444")),
    ], API_REQUESTS)
    m = Market(spark, users=spark.createDataFrame([], USERS),
               districts=spark.createDataFrame([(D, "Somewhere", None, None)], DISTRICTS))
    outcomes, users = C_.register_users(m, parse_requests(log))
    assert [r.code for r in outcomes.orderBy("request_id").collect()] == [
        "OK", "USER_CREATE_FAILED", "OK", "OK", "INVALID_OTP"]
    assert sorted((r.id, r.phone, r.language) for r in users.collect()) == [
        (FIRST_USER, "+8801711111111", "bn"), (SECOND_USER, "+8801722222222", "bn")]
