"""Bulk changes to products, users and districts from the request log.

Each operator returns new tables plus one outcome per request, equal to
applying its requests one by one in ``(ts, request_id)`` order. Where a
request's fate depends on earlier accepted requests (a name or phone claimed
earlier, a user deleted or deactivated earlier), the dependency is resolved
exactly with aggregates, rounds or a fixpoint, never with a per-row loop.
"""

from __future__ import annotations

from datetime import datetime, timezone
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from haat.functions import body as B
from haat.functions.columns import ROLES, is_true, normalize_phone, uuid_from
from haat.operators.batch import (
    ORDER, actor_code, first_per, patch, requested, requests_of, value_as_of, with_actor,
)
from haat.operators.relational import append, running_last_within, running_sum_within
from haat.plans.media import object_path
from haat.session import checkpoint_root, work_dir
from haat.sources.requests import is_object, load_requests
from haat.sources.tables import DISTRICTS, USERS, Market, load_market, read_table

# Largest value a decimal(10,2) column holds.
MONEY_MAX = "99999999.99"
# Column defaults of a new product.
PRODUCT_DEFAULTS = {"unit": "kg", "available_quantity": 0, "is_active": True}
SEED_TIME = datetime(2026, 1, 1, tzinfo=timezone.utc)


def _exists(df: DataFrame, key: str, name: str) -> DataFrame:
    return df.select(F.col("id").alias(key), F.lit(True).alias(name))


# Products.

def create_products(m: Market, requests: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Insert validated product listings owned by the requesting farmer or admin."""
    r = with_actor(m, requests_of(requests, ("post_products", False)))
    v = F.col("v")
    r = r.withColumn("failed", B.failed_fields(v, B.PRODUCT_CREATE)).withColumn(
        "district_id", B.string_value(v, "district_id"))
    r = r.join(_exists(m.districts, "district_id", "district_known"), "district_id", "left")
    too_big = (F.coalesce(B.number(v, "price") > F.lit(MONEY_MAX), F.lit(False))
               | F.coalesce(B.number(v, "available_quantity") > F.lit(MONEY_MAX), F.lit(False)))
    code = (actor_code(("farmer", "admin")).when(F.size("failed") > 0, "VALIDATION_ERROR")
            .when(F.col("district_known").isNull() | too_big, "CREATE_FAILED").otherwise("OK"))
    r = r.withColumn("code", code).withColumn(
        "product_id", F.when(F.col("code") == "OK", uuid_from(F.lit("product"), F.col("request_id"))))
    ok = r.filter(F.col("code") == "OK")
    new = ok.select(
        F.col("product_id").alias("id"), F.col("actor_id").alias("farmer_id"), B.string_value(v, "name").alias("name"),
        B.string_value(v, "description").alias("description"), B.number(v, "price").alias("price"), "district_id",
        B.string_value(v, "category").alias("category"), B.string_value(v, "unit").alias("unit"),
        B.number(v, "available_quantity").alias("available_quantity"), F.col("ts").alias("created_at"),
        F.col("ts").alias("updated_at"))
    products = append(m.products, new, PRODUCT_DEFAULTS)
    return r.select("request_id", "product_id", "code"), products


def _product_targets(m: Market, r: DataFrame) -> DataFrame:
    p = requested(m.products, "id", r, "target_id").select(
        F.col("id").alias("product_id"), F.col("farmer_id").alias("owner"), F.lit(True).alias("product_found"))
    return r.withColumn("product_id", F.col("target_id")).join(p, "product_id", "left")


def _owner_or_admin() -> Column:
    return (F.col("actor_role") == "admin") | (F.col("actor_id") == F.col("owner"))


PRODUCT_FIELDS = ("name", "description", "price", "category", "unit", "available_quantity", "is_active")


def _product_value(v: Column, f: str) -> Column:
    if f in ("price", "available_quantity"):
        return B.number(v, f)
    if f == "is_active":
        return B.boolean(v, f)
    return B.string_value(v, f)


def update_products(m: Market, requests: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Owner or admin edits, also of inactive products (which can reactivate them)."""
    r = _product_targets(m, with_actor(m, requests_of(requests, ("put_products", True))))
    v = F.col("v")
    too_big = (F.coalesce(B.number(v, "price") > F.lit(MONEY_MAX), F.lit(False))
               | F.coalesce(B.number(v, "available_quantity") > F.lit(MONEY_MAX), F.lit(False)))
    r = r.withColumn("failed", B.failed_fields(v, B.PRODUCT_UPDATE))
    code = (actor_code(("farmer", "admin")).when((F.size("failed") > 0) | too_big, "VALIDATION_ERROR")
            .when(F.col("product_found").isNull(), "PRODUCT_NOT_FOUND")
            .when(~F.coalesce(_owner_or_admin(), F.lit(False)), "INSUFFICIENT_PERMISSIONS").otherwise("OK"))
    r = r.withColumn("code", code)
    ok = r.filter(F.col("code") == "OK").select(
        F.col("product_id").alias("target"), "ts", "request_id", "v",
        *[B.present(F.col("v"), f).alias(f"set_{f}") for f in PRODUCT_FIELDS])
    after = patch(m.products, ok, "id", {f: _product_value(F.col("v"), f) for f in PRODUCT_FIELDS})
    return r.select("request_id", "product_id", "code"), after


def retire_products(m: Market, requests: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Soft deletes by owner or admin; returns (outcomes, products, released image paths)."""
    r = _product_targets(m, with_actor(m, requests_of(requests, ("delete_products", True))))
    code = (actor_code(("farmer", "admin")).when(F.col("product_found").isNull(), "PRODUCT_NOT_FOUND")
            .when(~F.coalesce(_owner_or_admin(), F.lit(False)), "INSUFFICIENT_PERMISSIONS").otherwise("OK"))
    r = r.withColumn("code", code)
    ok = r.filter(F.col("code") == "OK").select(F.col("product_id").alias("target"), "ts", "request_id",
                                                 F.lit(None).alias("v"), F.lit(True).alias("set_is_active"))
    after = patch(m.products, ok, "id", {"is_active": F.lit(False)})
    retired = ok.select(F.col("target").alias("id")).distinct()
    released = m.products.join(retired, "id", "left_semi").filter(F.col("image_url").isNotNull()).select(
        F.col("id").alias("product_id"), object_path("image_url").alias("path"))
    return r.select("request_id", "product_id", "code"), after, released


def delete_products(m: Market, requests: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Admin hard deletes of products that no order or order item references."""
    r = _product_targets(m, with_actor(m, requests_of(requests, ("delete_admin_products", True))))
    ordered = requested(m.orders, "product_id", r, "product_id").select("product_id").distinct().withColumn(
        "has_orders", F.lit(True))
    itemed = requested(m.items, "product_id", r, "product_id").select("product_id").distinct().withColumn(
        "has_items", F.lit(True))
    r = r.join(ordered, "product_id", "left").join(itemed, "product_id", "left")
    r = r.withColumn("gate", actor_code(("admin",)))
    passed = first_per(r.filter(F.col("gate").isNull()), "product_id").select("request_id", "is_first")
    r = r.join(passed, "request_id", "left")
    code = (F.when(F.col("gate").isNotNull(), F.col("gate")).when(F.col("product_found").isNull(), "PRODUCT_NOT_FOUND")
            .when(F.col("has_orders").isNotNull(), "HAS_RELATED_ORDERS").when(F.col("has_items").isNotNull(), "DELETE_FAILED")
            .when(F.col("is_first"), "OK").otherwise("PRODUCT_NOT_FOUND"))
    r = r.withColumn("code", code)
    gone = r.filter(F.col("code") == "OK").select(F.col("product_id").alias("id"))
    return r.select("request_id", "product_id", "code"), m.products.join(gone, "id", "left_anti")


# Users.

def _registration_rounds(cands: DataFrame) -> DataFrame:
    """Greedy in request order: a registration is accepted unless an earlier accepted
    one already holds its user id or phone. Each round accepts every candidate that
    is the earliest remaining one for both its id and its phone."""
    accepted = []
    open_ = cands.select("request_id", "ts", "user_id", "phone_n")
    while True:
        open_ = open_.checkpoint(eager=True)
        if open_.isEmpty():
            break
        by_user = open_.groupBy("user_id").agg(F.min(F.struct(*ORDER)).alias("__fu"))
        by_phone = open_.groupBy("phone_n").agg(F.min(F.struct(*ORDER)).alias("__fp"))
        j = open_.join(by_user, "user_id").join(by_phone, "phone_n")
        now = j.filter((F.struct(*ORDER) == F.col("__fu")) & (F.struct(*ORDER) == F.col("__fp"))).select(
            "request_id", "ts", "user_id", "phone_n").checkpoint(eager=True)
        accepted.append(now)
        taken_u = now.select("user_id", F.lit(True).alias("__tu"))
        taken_p = now.select("phone_n", F.lit(True).alias("__tp"))
        open_ = open_.join(now.select("request_id"), "request_id", "left_anti").join(taken_u, "user_id", "left").join(
            taken_p, "phone_n", "left").filter(F.col("__tu").isNull() & F.col("__tp").isNull()).drop("__tu", "__tp")
    out = accepted[0] if accepted else cands.limit(0).select("request_id", "ts", "user_id", "phone_n")
    for a in accepted[1:]:
        out = out.unionByName(a)
    return out


def register_users(m: Market, requests: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Sign-in and registration: logins are checked, new accounts validated and inserted."""
    checkpoint_root(requests.sparkSession)
    r = requests_of(requests, ("post_auth_verify_otp", False)).withColumn("user_id", F.col("actor_id"))
    v = F.col("v")
    ud_object = F.coalesce(B.json_type(v, "user_data").startswith("OBJECT"), F.lit(False))

    def empty(name: str) -> Column:
        t = B.text(v, f"user_data.{name}")
        return t.isNull() | (t == "")

    phone_n = normalize_phone(B.string_value(v, "phone"))
    r = r.select("request_id", "ts", "user_id", "v", phone_n.alias("phone_n"),
                 (F.size(B.failed_fields(v, B.PHONE_AND_CODE)) > 0).alias("bad_login"),
                 (~ud_object | empty("name") | empty("role") | empty("district_id")).alias("missing_data"),
                 (F.size(B.failed_fields(F.variant_get(v, "$.user_data", "variant"), B.USER_REGISTRATION)) > 0).alias(
                     "bad_data"),
                 B.string_value(v, "user_data.district_id").alias("district_id"))
    users = requested(m.users, "id", r, "user_id").select(
        F.col("id").alias("user_id"), F.col("is_active").alias("known_active"), F.lit(True).alias("known"))
    held = requested(m.users, "phone", r, "phone_n").select(F.col("phone").alias("phone_n")).distinct().withColumn(
        "phone_held", F.lit(True))
    r = (r.join(users, "user_id", "left").join(held, "phone_n", "left")
         .join(_exists(m.districts, "district_id", "district_known"), "district_id", "left"))
    static = (F.when(F.col("bad_login"), "VALIDATION_ERROR").when(F.col("user_id").isNull(), "INVALID_OTP")
              .when(F.col("known").isNotNull(), F.when(is_true("known_active"), "OK").otherwise("ACCOUNT_INACTIVE"))
              .when(F.col("missing_data"), "REGISTRATION_DATA_REQUIRED").when(F.col("bad_data"), "VALIDATION_ERROR")
              .when(F.col("district_known").isNull() | F.col("phone_held").isNotNull(), "USER_CREATE_FAILED"))
    r = r.withColumn("static", static).checkpoint(eager=True)
    accepted = _registration_rounds(r.filter(F.col("static").isNull()))
    accepted = accepted.checkpoint(eager=True)
    first_accept = accepted.groupBy(F.col("user_id").alias("__u")).agg(F.min(F.struct(*ORDER)).alias("__acc"))
    r = r.join(first_accept, F.col("user_id") == F.col("__u"), "left").join(
        accepted.select("request_id", F.lit(True).alias("won")), "request_id", "left")
    registered_before = F.col("__acc").isNotNull() & (F.col("__acc") < F.struct(*ORDER))
    gated = F.col("user_id").isNull() | F.col("bad_login") | F.col("known").isNotNull()
    code = (F.when(gated, F.col("static")).when(registered_before, "OK").when(F.col("static").isNotNull(), F.col("static"))
            .when(F.col("won").isNotNull(), "OK").otherwise("USER_CREATE_FAILED"))
    r = r.withColumn("code", code)
    new = r.filter(F.col("won").isNotNull()).select(
        F.col("user_id").alias("id"), B.string_value(v, "user_data.name").alias("name"), F.col("phone_n").alias("phone"),
        B.string_value(v, "user_data.role").alias("role"),
        F.coalesce(B.string_value(v, "user_data.language"), F.lit("bn")).alias("language"),
        F.lit(None).cast("string").alias("image_url"), B.string_value(v, "user_data.nid").alias("nid"), "district_id",
        F.col("ts").alias("registration_date"), F.lit(True).alias("is_active"), F.col("ts").alias("created_at"),
        F.col("ts").alias("updated_at"))
    return r.select("request_id", "user_id", "code"), m.users.unionByName(new)


PROFILE_FIELDS = ("name", "language", "nid", "district_id", "image_url")


def update_profiles(m: Market, requests: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Users edit their own profile; unknown fields such as ``role`` are dropped."""
    r = with_actor(m, requests_of(requests, ("put_users_profile", False))).withColumn("user_id", F.col("actor_id"))
    v = F.col("v")
    r = r.withColumn("failed", B.failed_fields(v, B.USER_UPDATE)).withColumn(
        "district_id", B.string_value(v, "district_id"))
    r = r.join(_exists(m.districts, "district_id", "district_known"), "district_id", "left")
    code = (actor_code(None).when(F.size("failed") > 0, "VALIDATION_ERROR")
            .when(F.col("district_id").isNotNull() & F.col("district_known").isNull(), "UPDATE_FAILED").otherwise("OK"))
    r = r.withColumn("code", code)
    ok = r.filter(F.col("code") == "OK").select(F.col("user_id").alias("target"), "ts", "request_id", "v",
                                                 *[B.present(v, f).alias(f"set_{f}") for f in PROFILE_FIELDS])
    fields = {f: (B.text(v, f) if f == "image_url" else B.string_value(v, f)) for f in PROFILE_FIELDS}
    return r.select("request_id", "user_id", "code"), patch(m.users, ok, "id", fields)


USER_REQUIRED = ("id", "name", "role")


def _edited_before(edits: DataFrame) -> DataFrame:
    """Role and activity of each edit's actor and phone of its target, as accepted edits before it left them."""
    watched = F.array(*(F.struct(F.lit(field).alias("field"), F.col(of).alias("of")) for field, of in (
        ("role", "actor_id"), ("is_active", "actor_id"), ("phone", "user_id"))))
    made = F.array(*(F.struct(F.lit(field).alias("field"), F.col("user_id").alias("of"), F.when(
        F.col(f"set_{field}"), F.struct(F.col(f"new_{field}").cast("string").alias("x"))).alias("value"))
        for field in ("role", "is_active", "phone")))
    # An edit looks at what was there before its own change, so its probes sort first.
    stream = edits.select(*ORDER, F.lit(0).alias("own"), F.inline(watched)).unionByName(
        edits.filter("accepted").select(*ORDER, F.lit(1).alias("own"), F.inline(made)), allowMissingColumns=True)
    last = running_last_within(stream.filter("of IS NOT NULL"), ["field", "of"], [*ORDER, "own"], "value", "last")
    found = last.filter("own = 0").groupBy("request_id").agg(*(
        F.max(F.when(F.col("field") == field, F.col("last"))).alias(f"last_{field}") for field in ("role", "is_active", "phone")))

    def now(field: str, stored: str) -> Column:
        return F.when(F.col(f"last_{field}").isNotNull(), F.col(f"last_{field}.x")).otherwise(F.col(stored))

    return edits.join(found, "request_id", "left").withColumns({
        "actor_role": now("role", "actor_role"), "actor_active": now("is_active", "actor_active").cast("boolean"),
        "phone_before": now("phone", "stored_phone")}).drop("last_role", "last_is_active", "last_phone")


def _judge_edits(edits: DataFrame, holders: DataFrame) -> DataFrame:
    """Add ``code``, taking the edits marked ``accepted`` as the ones that took effect."""
    r = _edited_before(edits).withColumn("phone", F.when(F.col("set_phone"), F.col("new_phone")).otherwise(F.col("phone_before")))
    # How many users hold a phone at any time: a running sum over phones taken and given up.
    moves = r.filter("accepted AND set_phone")
    stream = r.select("phone", *ORDER, F.lit(0).alias("own"), F.lit(0).alias("change")).unionByName(
        moves.select("phone", *ORDER, F.lit(1).alias("own"), F.lit(1).alias("change"))).unionByName(
        moves.select(F.col("phone_before").alias("phone"), *ORDER, F.lit(1).alias("own"), F.lit(-1).alias("change")))
    held = running_sum_within(stream.filter("phone IS NOT NULL"), ["phone"], [*ORDER, "own"], "change", "moved").filter(
        "own = 0").join(holders, "phone", "left").select(
        "request_id", (F.col("moved") + F.coalesce("holders", F.lit(0))).alias("held"))
    repaired = r.filter("accepted").groupBy("user_id").agg(F.min(F.struct(*ORDER)).alias("repaired"))
    r = r.join(held, "request_id", "left").join(repaired, "user_id", "left")
    others = F.col("held") - F.when(F.col("phone") == F.col("phone_before"), 1).otherwise(0)
    # An accepted edit leaves a row that keeps every constraint, so later ones need not repair it.
    sound = F.col("covers") | F.coalesce(F.col("repaired") < F.struct(*ORDER), F.lit(False))
    fine = F.col("possible") & sound & F.coalesce(others == 0, F.lit(False))
    return r.withColumn("code", actor_code(("admin",)).when(~fine, "UPDATE_FAILED").otherwise("OK")).select(
        *edits.columns, "code")


def admin_update_users(m: Market, requests: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Admin edits of any column of any user, refused when the result breaks a constraint.

    Edits can demote or deactivate an admin, and take or free a phone, which
    decides later edits. Codes are therefore judged again with the edits that
    they accept until none changes; an edit is right once those before it are.
    Ids in later paths refer to users as stored, also where an edit changes an id.
    """
    r = with_actor(m, requests_of(requests, ("put_admin_users", True))).withColumn("user_id", F.col("target_id"))
    v = F.col("v")
    cols = [f.name for f in USERS.fields]
    r = r.withColumn("keys", F.json_object_keys("body")).select(
        "*", *[F.coalesce(F.array_contains("keys", c), F.lit(False)).alias(f"set_{c}") for c in cols],
        *[F.try_variant_get(v, f"$.{c}", USERS[c].dataType.simpleString()).alias(f"new_{c}") for c in cols])
    impossible = F.coalesce(F.exists(F.coalesce("keys", F.array()), lambda k: ~k.isin(*cols)), F.lit(False))
    for c in cols:
        impossible = impossible | (F.col(f"set_{c}") & F.col(f"new_{c}").isNull() & ~B.is_null(v, c))

    def bad(c: str, value: Column, district_known: Column) -> Column:
        out = value.isNull() if c in USER_REQUIRED else value.isNotNull() & district_known.isNull()
        return out | F.coalesce(~value.isin(*ROLES), F.lit(False)) if c == "role" else out

    districts = m.districts.select(F.col("id").alias("__d"), F.lit(True).alias("__dk"))
    u = requested(m.users, "id", r, "user_id").join(districts, F.col("district_id") == F.col("__d"), "left").select(
        F.col("id").alias("user_id"), F.lit(True).alias("user_found"), F.col("phone").alias("stored_phone"),
        *[bad(c, F.col(c), F.col("__dk")).alias(f"stored_bad_{c}") for c in (*USER_REQUIRED, "district_id")])
    r = r.join(u, "user_id", "left").join(districts, F.col("new_district_id") == F.col("__d"), "left")
    covers = F.lit(True)
    for c in (*USER_REQUIRED, "district_id"):
        impossible = impossible | (F.col(f"set_{c}") & bad(c, F.col(f"new_{c}"), F.col("__dk")))
        covers = covers & (~F.coalesce(F.col(f"stored_bad_{c}"), F.lit(False)) | F.col(f"set_{c}"))
    possible = F.coalesce(is_object(v) & F.col("user_found") & ~impossible, F.lit(False))
    r = r.select(*ORDER, "actor_id", "actor_known", "actor_role", "actor_active", "user_id", "stored_phone",
                 possible.alias("possible"), covers.alias("covers"),
                 *[f"set_{c}" for c in cols], *[f"new_{c}" for c in cols]).checkpoint(eager=True)

    phones = r.select(F.explode(F.array("stored_phone", "new_phone")).alias("phone"))
    holders = requested(m.users.select("id", "phone"), "phone", phones, "phone").distinct().groupBy("phone").agg(
        F.count(F.lit(1)).alias("holders")).checkpoint(eager=True)
    accepted = r.limit(0).select("request_id")
    while True:
        marked = r.join(accepted.withColumn("accepted", F.lit(True)), "request_id", "left").withColumn(
            "accepted", F.coalesce("accepted", F.lit(False)))
        coded = _judge_edits(marked, holders).checkpoint(eager=True)
        if coded.filter(F.col("accepted") != (F.col("code") == "OK")).isEmpty():
            break
        accepted = coded.filter(F.col("code") == "OK").select("request_id")
    ok = coded.filter("accepted").select(
        F.col("user_id").alias("target"), *ORDER, F.struct(*[F.col(f"new_{c}").alias(c) for c in cols]).alias("v"),
        *[F.col(f"set_{c}") for c in cols if c != "updated_at"])
    after = patch(m.users, ok, "id", {c: F.col(f"v.{c}") for c in cols if c != "updated_at"})
    return coded.select("request_id", "user_id", "code"), after


def change_districts(m: Market, requests: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Move users to another existing district; products and orders stay put."""
    r = with_actor(m, requests_of(requests, ("put_users_change_district", False))).withColumn("user_id", F.col("actor_id"))
    r = r.withColumn("district_id", B.text(F.col("v"), "district_id"))
    r = r.join(_exists(m.districts, "district_id", "district_known"), "district_id", "left")
    code = (actor_code(None).when(F.col("district_id").isNull() | (F.col("district_id") == ""), "DISTRICT_REQUIRED")
            .when(F.col("district_known").isNull(), "INVALID_DISTRICT").otherwise("OK"))
    r = r.withColumn("code", code)
    ok = r.filter(F.col("code") == "OK")
    out = value_as_of(r, ok.select("user_id", "ts", "request_id", "district_id"), "user_id", "district_id",
                      m.users.select(F.col("id").alias("user_id"), "district_id"), "district_after")
    patches = ok.select(F.col("user_id").alias("target"), "ts", "request_id", F.col("district_id").alias("v"),
                        F.lit(True).alias("set_district_id"))
    after = patch(m.users, patches, "id", {"district_id": F.col("v")})
    return out.select("request_id", "user_id", "code", "district_after"), after


def set_users_active(m: Market, requests: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Self deactivations and admin (de)activations; a deactivated actor is locked out.

    Whether an actor is active at a request depends on earlier accepted changes to
    that actor. A request is settled once the last of these is, and then leaves the
    loop, so each round reads only what still waits.
    """
    spark = requests.sparkSession
    checkpoint_root(spark)
    r = requests_of(requests, ("delete_users_account", False), ("put_admin_users_activate", True),
                    ("put_admin_users_deactivate", True))
    kind = F.when(F.col("action") == "delete_users_account", "self").when(
        F.col("action") == "put_admin_users_activate", "activate").otherwise("deactivate")
    r = r.withColumn("kind", kind).withColumn(
        "user_id", F.when(F.col("kind") == "self", F.col("actor_id")).otherwise(F.col("target_id")))
    r = r.withColumn("new_active", F.col("kind") == "activate")
    users = requested(m.users, "id", r, "actor_id").select(
        F.col("id").alias("actor_id"), F.col("role").alias("actor_role"), F.col("is_active").alias("actor_active0"),
        F.lit(True).alias("actor_known"))
    targets = _exists(requested(m.users, "id", r, "user_id"), "user_id", "target_known")
    r = r.join(users, "actor_id", "left").join(targets, "user_id", "left")
    r = r.select("request_id", "ts", "actor_id", "user_id", "kind", "new_active", "actor_role", "actor_active0",
                 F.coalesce("actor_known", F.lit(False)).alias("actor_known"), "target_known").checkpoint(eager=True)
    initial = m.users.select(F.col("id").alias("user_id"), F.col("is_active"))
    rest = (F.when((F.col("kind") == "self") & (F.col("actor_role") == "admin"), "ADMIN_DEACTIVATION_DENIED")
            .when((F.col("kind") != "self") & ~F.coalesce(F.col("actor_role") == "admin", F.lit(False)), "INSUFFICIENT_PERMISSIONS")
            .when((F.col("kind") == "activate") & F.col("target_known").isNull(), "ACTIVATION_FAILED")
            .when((F.col("kind") == "deactivate") & F.col("target_known").isNull(), "DEACTIVATION_FAILED").otherwise("OK"))
    waiting = r.select("request_id", "ts", "actor_id", "user_id", "new_active", "actor_known", rest.alias("rest"))
    stored = initial.select(F.col("user_id").alias("actor_id"), F.col("is_active").cast("string").alias("state"))
    changes, settled = r.limit(0).select("user_id", *ORDER, F.col("new_active").alias("is_active")), []
    while True:
        # The last change to the actor before the request, refused ones left out: made, or itself still waiting.
        made = changes.select(F.col("user_id").alias("actor_id"), *ORDER, F.col("is_active").cast("string").alias("state"))
        possible = waiting.filter("actor_known AND rest = 'OK'").select(
            F.col("user_id").alias("actor_id"), *ORDER, F.lit("waiting").alias("state"))
        marks = requested(made.unionByName(possible), "actor_id", waiting, "actor_id")
        seen = value_as_of(waiting, marks, "actor_id", "state", stored, "state", inclusive=False).checkpoint(eager=True)
        known = F.coalesce(F.col("state") != "waiting", F.lit(True))
        code = F.when(~F.col("actor_known"), "USER_NOT_FOUND").when(
            ~F.coalesce(F.col("state") == "true", F.lit(False)), "ACCOUNT_INACTIVE").otherwise(F.col("rest"))
        settled.append(seen.filter(known).select("request_id", "ts", "user_id", "new_active", code.alias("code")))
        changes = changes.unionByName(settled[-1].filter("code = 'OK'").select(
            "user_id", *ORDER, F.col("new_active").alias("is_active"))).checkpoint(eager=True)
        waiting = seen.filter(~known).select(waiting.columns)
        if waiting.isEmpty():
            break
    coded = reduce(DataFrame.unionByName, settled)
    out = value_as_of(coded, changes, "user_id", "is_active", initial, "active_after")
    patches = changes.select(F.col("user_id").alias("target"), "ts", "request_id", F.col("is_active").alias("v"),
                             F.lit(True).alias("set_is_active"))
    after = patch(m.users, patches, "id", {"is_active": F.col("v")})
    return out.select("request_id", "user_id", "code", "active_after"), after


def delete_users(m: Market, requests: DataFrame) -> tuple[DataFrame, dict[str, DataFrame], DataFrame]:
    """Admin hard deletes with referential cascades; returns (outcomes, tables, released images)."""
    r = with_actor(m, requests_of(requests, ("delete_admin_users", True))).withColumn("user_id", F.col("target_id"))
    target = requested(m.users, "id", r, "user_id").select(
        F.col("id").alias("user_id"), F.col("role").alias("target_role"), F.lit(True).alias("target_found"))
    listed = requested(m.products, "farmer_id", r, "user_id").select("id", "farmer_id")
    owned = listed.groupBy(F.col("farmer_id").alias("user_id")).agg(F.count(F.lit(1)).alias("n_products"))
    referenced = m.orders.select("product_id").unionByName(m.items.select("product_id"))
    blocked = listed.join(requested(referenced, "product_id", listed, "id").withColumnRenamed("product_id", "id"), "id", "left_semi").select(
        F.col("farmer_id").alias("user_id")).distinct().withColumn("blocked", F.lit(True))
    r = r.join(target, "user_id", "left").join(owned, "user_id", "left").join(blocked, "user_id", "left")
    asked = r.withColumn("own_gate", actor_code(("admin",))).checkpoint(eager=True)
    code = (F.when(F.col("gate").isNotNull(), F.col("gate")).when(F.col("target_found").isNull(), "USER_NOT_FOUND")
            .when((F.col("target_role") == "farmer") & (F.col("n_products") > 0), "HAS_RELATED_DATA")
            .when(F.col("blocked").isNotNull(), "DELETE_FAILED").when(F.col("is_first"), "OK").otherwise("USER_NOT_FOUND"))
    # An admin deleted earlier can no longer delete; what that undoes is judged again until nothing changes.
    late = asked.limit(0).select("request_id")
    while True:
        r = asked.join(late.withColumn("actor_gone", F.lit(True)), "request_id", "left").withColumn(
            "gate", F.when(F.col("actor_gone"), "USER_NOT_FOUND").otherwise(F.col("own_gate")))
        passed = first_per(r.filter(F.col("gate").isNull()), "user_id").select("request_id", "is_first")
        r = r.join(passed, "request_id", "left").withColumn("code", code).checkpoint(eager=True)
        gone_at = r.filter(F.col("code") == "OK").select(F.col("user_id").alias("actor_id"), F.struct(*ORDER).alias("gone_at"))
        found = r.join(gone_at, "actor_id").filter(F.struct(*ORDER) > F.col("gone_at")).select("request_id").checkpoint(
            eager=True)
        if found.exceptAll(late).isEmpty() and late.exceptAll(found).isEmpty():
            break
        late = found
    gone = r.filter(F.col("code") == "OK").select(F.col("user_id").alias("id")).distinct()
    users = m.users.join(gone, "id", "left_anti")
    gone_products = m.products.join(gone.withColumnRenamed("id", "farmer_id"), "farmer_id", "left_semi")
    products = m.products.join(gone.withColumnRenamed("id", "farmer_id"), "farmer_id", "left_anti")
    gone_orders = m.orders.join(gone.withColumnRenamed("id", "customer_id"), "customer_id", "left_semi").select("id")
    orders = m.orders.join(gone_orders, "id", "left_anti").join(
        gone.select(F.col("id").alias("__gone_agent"), F.lit(True).alias("__ga")), F.col("agent_id") == F.col("__gone_agent"),
        "left").withColumn("agent_id", F.when(F.col("__ga").isNull(), F.col("agent_id"))).drop("__gone_agent", "__ga")
    items = m.items.join(gone_orders.withColumnRenamed("id", "order_id"), "order_id", "left_anti")
    released = m.users.join(gone, "id", "left_semi").filter(F.col("image_url").isNotNull()).select(
        object_path("image_url").alias("path")).unionByName(
        gone_products.filter(F.col("image_url").isNotNull()).select(object_path("image_url").alias("path"))).distinct()
    tables = {"users": users, "products": products, "market_orders": orders.select(m.orders.columns), "order_items": items}
    return r.select("request_id", "user_id", "code"), tables, released


# Districts.

def upsert_districts(m: Market, requests: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Admin creations and renames keeping names unique (byte-for-byte)."""
    r = with_actor(m, requests_of(requests, ("post_admin_districts", False), ("put_admin_districts", True)))
    r = r.withColumn("rename", F.col("action") == "put_admin_districts").withColumn(
        "name", B.string_value(F.col("v"), "name")).withColumn("failed", B.failed_fields(F.col("v"), B.DISTRICT))
    r = r.join(_exists(m.districts, "target_id", "target_known"), "target_id", "left")
    holders = m.districts.select(F.col("name").alias("__n"), F.col("id").alias("__holder"))
    taken = r.join(holders, F.col("name") == F.col("__n")).filter(
        ~F.col("rename") | (F.col("__holder") != F.col("target_id"))).select("request_id").distinct().withColumn(
        "taken", F.lit(True))
    r = r.join(taken, "request_id", "left").withColumn("gate", actor_code(("admin",)).when(
        F.size("failed") > 0, "VALIDATION_ERROR").when(F.col("taken").isNotNull(), "DISTRICT_EXISTS"))
    claimants = r.filter(F.col("gate").isNull() & (~F.col("rename") | F.col("target_known").isNotNull()))
    first_claim = claimants.groupBy(F.col("name").alias("__cn")).agg(F.min(F.struct(*ORDER)).alias("__first"))
    r = r.join(first_claim, F.col("name") == F.col("__cn"), "left")
    code = (F.when(F.col("gate").isNotNull(), F.col("gate"))
            .when(F.col("__first").isNotNull() & (F.col("__first") < F.struct(*ORDER)), "DISTRICT_EXISTS")
            .when(F.col("rename") & F.col("target_known").isNull(), "UPDATE_FAILED").otherwise("OK"))
    r = r.withColumn("code", code).withColumn(
        "district_id", F.when(F.col("rename"), F.col("target_id")).when(
            F.col("code") == "OK", uuid_from(F.lit("district"), F.col("request_id"))))
    ok = r.filter(F.col("code") == "OK")
    created = ok.filter(~F.col("rename")).select(F.col("district_id").alias("id"), "name", F.col("ts").alias("created_at"),
                                                 F.col("ts").alias("updated_at"))
    renames = ok.filter(F.col("rename")).select(F.col("district_id").alias("target"), "ts", "request_id",
                                                F.col("name").alias("v"), F.lit(True).alias("set_name"))
    after = patch(m.districts, renames, "id", {"name": F.col("v")}).unionByName(created)
    return r.select("request_id", "district_id", "code"), after


def delete_districts(m: Market, requests: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Admin deletions, refused while any user or product refers to the district."""
    r = with_actor(m, requests_of(requests, ("delete_admin_districts", True))).withColumn("district_id", F.col("target_id"))
    used_u = m.users.select("district_id").distinct().withColumn("has_users", F.lit(True))
    used_p = m.products.select("district_id").distinct().withColumn("has_products", F.lit(True))
    r = r.join(used_u, "district_id", "left").join(used_p, "district_id", "left")
    code = (actor_code(("admin",)).when(F.col("has_users").isNotNull(), "HAS_RELATED_USERS")
            .when(F.col("has_products").isNotNull(), "HAS_RELATED_PRODUCTS").otherwise("OK"))
    r = r.withColumn("code", code)
    gone = r.filter(F.col("code") == "OK").select(F.col("district_id").alias("id"))
    return r.select("request_id", "district_id", "code"), m.districts.join(gone, "id", "left_anti")


def seed_districts(names: DataFrame, at: datetime = SEED_TIME) -> DataFrame:
    """The district dimension from a name list: ids are a pure function of the name."""
    return names.select("name").filter(F.col("name").isNotNull()).distinct().select(
        uuid_from(F.lit("district"), F.col("name")).alias("id"), "name",
        F.lit(at).alias("created_at"), F.lit(at).alias("updated_at")).select(DISTRICTS.fieldNames())


# Jobs over a snapshot folder.

def _store(spark: SparkSession, name: str, outcomes: DataFrame, **tables: DataFrame) -> DataFrame:
    out = work_dir(spark, name)
    for table, df in tables.items():
        df.write.parquet(f"{out}/{table}")
    outcomes.write.parquet(f"{out}/outcomes")
    return spark.read.parquet(f"{out}/outcomes")


def create_products_job(spark: SparkSession, path: str) -> DataFrame:
    outcomes, products = create_products(load_market(spark, path), load_requests(spark, path))
    return _store(spark, "create-products", outcomes, products=products)


def update_products_job(spark: SparkSession, path: str) -> DataFrame:
    outcomes, products = update_products(load_market(spark, path), load_requests(spark, path))
    return _store(spark, "update-products", outcomes, products=products)


def retire_products_job(spark: SparkSession, path: str) -> DataFrame:
    outcomes, products, released = retire_products(load_market(spark, path), load_requests(spark, path))
    return _store(spark, "retire-products", outcomes, products=products, released_images=released)


def delete_products_job(spark: SparkSession, path: str) -> DataFrame:
    outcomes, products = delete_products(load_market(spark, path), load_requests(spark, path))
    return _store(spark, "delete-products", outcomes, products=products)


def register_users_job(spark: SparkSession, path: str) -> DataFrame:
    outcomes, users = register_users(load_market(spark, path), load_requests(spark, path))
    return _store(spark, "register-users", outcomes, users=users)


def update_profiles_job(spark: SparkSession, path: str) -> DataFrame:
    outcomes, users = update_profiles(load_market(spark, path), load_requests(spark, path))
    return _store(spark, "update-profiles", outcomes, users=users)


def admin_update_users_job(spark: SparkSession, path: str) -> DataFrame:
    outcomes, users = admin_update_users(load_market(spark, path), load_requests(spark, path))
    return _store(spark, "admin-update-users", outcomes, users=users)


def change_districts_job(spark: SparkSession, path: str) -> DataFrame:
    outcomes, users = change_districts(load_market(spark, path), load_requests(spark, path))
    return _store(spark, "change-districts", outcomes, users=users)


def set_users_active_job(spark: SparkSession, path: str) -> DataFrame:
    outcomes, users = set_users_active(load_market(spark, path), load_requests(spark, path))
    return _store(spark, "set-users-active", outcomes, users=users)


def delete_users_job(spark: SparkSession, path: str) -> DataFrame:
    outcomes, tables, released = delete_users(load_market(spark, path), load_requests(spark, path))
    return _store(spark, "delete-users", outcomes, released_images=released, **tables)


def upsert_districts_job(spark: SparkSession, path: str) -> DataFrame:
    outcomes, districts = upsert_districts(load_market(spark, path), load_requests(spark, path))
    return _store(spark, "upsert-districts", outcomes, districts=districts)


def delete_districts_job(spark: SparkSession, path: str) -> DataFrame:
    outcomes, districts = delete_districts(load_market(spark, path), load_requests(spark, path))
    return _store(spark, "delete-districts", outcomes, districts=districts)


def seed_districts_job(spark: SparkSession, path: str) -> DataFrame:
    return seed_districts(read_table(spark, path, "districts"))
