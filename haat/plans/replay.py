"""All writes of a request log, whatever their kind, one by one in ``(ts, request_id)`` order.

Any request can depend on any earlier one: an order on a product retired an hour
before, a deletion on a phone that an edit freed. Each request is therefore judged on
the rows it touches as they were at its time, and that again depends on which earlier
requests were accepted. The replay starts from the stored tables, judges all requests
at once, and then again those that looked at rows which the last judging found to be
written otherwise, until there are none. The earliest requests are right at once and
everything after them once they are, so the fixed point is the result of applying
requests one by one. The number of rounds is the longest chain of requests that change
each other's outcome, not their number, and most rounds judge few requests.

A *touch* is a request looking at a row, or at how many rows hold a value (the tables
named ``users.phone`` and alike). An *effect* is an accepted request writing a row.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from haat.functions import body as B
from haat.functions.columns import COMMISSION_RATE, ROLES, STATUSES, normalize_phone, uuid_from
from haat.operators.relational import state_before
from haat.plans.orders import MONEY_MAX, MOST_IN_TURN, price, stock_codes, transition_allowed
from haat.session import stored
from haat.sources.requests import body_variant, is_object
from haat.sources.tables import DISTRICTS, ORDERS, PRODUCTS, USERS, Market

# What each route does: (action, whether its path names a row) and the kind of change.
KINDS = {
    ("post_auth_verify_otp", False): "register_users", ("put_users_profile", False): "update_profiles",
    ("put_admin_users", True): "admin_update_users", ("put_users_change_district", False): "change_districts",
    ("delete_users_account", False): "set_users_active", ("put_admin_users_activate", True): "set_users_active",
    ("put_admin_users_deactivate", True): "set_users_active", ("delete_admin_users", True): "delete_users",
    ("post_products", False): "create_products", ("put_products", True): "update_products",
    ("delete_products", True): "retire_products", ("delete_admin_products", True): "delete_products",
    ("post_orders", False): "place_orders", ("put_orders_status", True): "apply_status_changes",
    ("put_orders_assign_agent", True): "assign_agents", ("put_admin_orders", True): "override_orders",
    ("delete_admin_orders", True): "delete_orders", ("post_admin_districts", False): "upsert_districts",
    ("put_admin_districts", True): "upsert_districts", ("delete_admin_districts", True): "delete_districts",
}
SCHEMAS = {"users": USERS, "products": PRODUCTS, "market_orders": ORDERS, "districts": DISTRICTS}
# The table whose rows each kind of change writes.
WRITES = {
    "users": ("register_users", "update_profiles", "admin_update_users", "change_districts", "set_users_active", "delete_users"),
    "products": ("create_products", "update_products", "retire_products", "delete_products"),
    "market_orders": ("place_orders", "apply_status_changes", "assign_agents", "override_orders", "delete_orders"),
    "districts": ("upsert_districts", "delete_districts"),
}
# Columns that decide later requests. ``stocked`` is the request that last set a product's stock.
WATCHED = {
    "users": ["role", "is_active", "district_id", "phone", "name"],
    "products": ["farmer_id", "is_active", "district_id", "price", "available_quantity", "stocked"],
    "market_orders": ["customer_id", "agent_id", "product_id", "total_price", "status", "quantity"],
    "districts": ["name"],
}
SLOTS = [f"s{i}" for i in range(max(map(len, WATCHED.values())))]
# Values whose holders are counted.
COUNTED = [("users", "phone"), ("users", "district_id"), ("products", "district_id"), ("products", "farmer_id"),
           ("market_orders", "product_id"), ("districts", "name")]
ITEMS = "order_items.product_id"


def _kind(*names: str) -> Column:
    return F.col("kind").isin(*names)


def _map(values: dict[str, Column], given: dict[str, Column] | None = None) -> Column:
    """Column names and new values as text; with ``given``, only the columns whose flag there is true."""
    entries = [F.struct(F.lit(c).alias("key"), value.cast("string").alias("value")) for c, value in values.items()]
    if given is not None:
        entries = [F.when(given[c], entry) for c, entry in zip(values, entries)]
    return F.map_from_entries(F.array_compact(F.array(*entries).cast("array<struct<key:string,value:string>>")))


def _new_row(schema: StructType, values: dict[str, Column]) -> Column:
    """All columns of an inserted row, null where not given; ``updated_at`` is set with every write."""
    values = {c: values.get(c, F.lit(None)) for c in schema.names if c != "updated_at"} | {
        c: value for c, value in values.items() if c not in schema.names}
    return _map(values)


def _any_column(v: Column, schema: StructType, required: tuple[str, ...]) -> tuple[Column, Column]:
    """The columns that an admin's body sets, and whether one is unknown, of a wrong type or null where required."""
    keys = F.coalesce(F.json_object_keys("body"), F.array().cast("array<string>"))
    wrong = F.exists(keys, lambda key: ~key.isin(*schema.names)) | ~is_object(v)
    values = {c: F.try_variant_get(v, f"$.{c}", schema[c].dataType.simpleString()) for c in schema.names}
    for c, value in values.items():
        wrong = wrong | (B.present(v, c) & value.isNull() & (F.lit(c in required) | ~B.is_null(v, c)))
    del values["updated_at"]
    return _map(values, {c: B.present(v, c) for c in values}), wrong


def read_writes(requests: DataFrame) -> DataFrame:
    """Every write request with its kind, the row it writes, what its body says and whether that is well-formed."""
    v = F.col("v")
    # One lookup, since the filter moves to the log's rows, where every mention of the action takes its path apart again.
    kind = F.create_map(*(F.lit(x) for (action, named), kind in KINDS.items() for x in (f"{action} {named}".lower(), kind)))[
        F.concat_ws(" ", "action", F.col("target_id").isNotNull().cast("string"))]
    r = requests.withColumn("kind", kind).filter("kind IS NOT NULL").withColumn("v", body_variant("body"))

    def failing(rules: dict[str, B.Rule], of: Column = v) -> Column:
        return F.size(B.failed_fields(of, rules)) > 0

    def above(name: str) -> Column:
        return F.coalesce(B.number(v, name) > F.lit(MONEY_MAX), F.lit(False))

    def empty(name: str) -> Column:
        return F.coalesce(B.text(v, f"user_data.{name}"), F.lit("")) == ""

    user, has_user = F.variant_get(v, "$.user_data", "variant"), F.coalesce(
        B.json_type(v, "user_data").startswith("OBJECT"), F.lit(False))
    too_big = above("price") | above("available_quantity")
    user_sets, user_wrong = _any_column(v, USERS, ("id", "name", "phone", "role"))
    order_sets, order_wrong = _any_column(v, ORDERS, ("id", "product_id", "customer_id", "quantity", "unit_price", "total_price"))
    invalid = (F.when(_kind("register_users"), failing(B.PHONE_AND_CODE)).when(_kind("update_profiles"), failing(B.USER_UPDATE))
               .when(_kind("create_products"), failing(B.PRODUCT_CREATE)).when(_kind("update_products"), failing(B.PRODUCT_UPDATE) | too_big)
               .when(_kind("place_orders"), failing(B.ORDER_CREATE)).when(_kind("apply_status_changes"), failing(B.ORDER_UPDATE))
               .when(_kind("upsert_districts"), failing(B.DISTRICT)).when(_kind("admin_update_users"), user_wrong)
               .when(_kind("override_orders"), order_wrong).otherwise(F.lit(False)))
    # A second kind of fault, which counts after the first and has its own code.
    flaw = (F.when(_kind("register_users"), F.when(~has_user | empty("name") | empty("role") | empty("district_id"), "missing").when(
        failing(B.USER_REGISTRATION, user), "bad")).when(_kind("create_products") & too_big, "big"))

    product = {f: B.number(v, f) if f in ("price", "available_quantity") else B.boolean(v, f) if f == "is_active"
               else B.string_value(v, f) for f in ("name", "description", "price", "category", "unit", "available_quantity", "is_active")}
    profile = {f: B.text(v, f) if f == "image_url" else B.string_value(v, f) for f in (
        "name", "language", "nid", "district_id", "image_url")}
    rid, ts = F.col("request_id"), F.col("ts")
    new_id = uuid_from(F.when(_kind("create_products"), "product").when(_kind("place_orders"), "order").otherwise("district"), rid)
    inserts, actor = F.col("action").isin("post_products", "post_orders", "post_admin_districts"), F.col("actor_id")
    phone = normalize_phone(B.string_value(v, "phone"))
    notes = B.string_value(v, "agent_notes")
    sets = (F.when(_kind("register_users"), _new_row(USERS, {
        "id": actor, "phone": phone, **{c: B.string_value(v, f"user_data.{c}") for c in ("name", "role", "nid", "district_id")},
        "language": F.coalesce(B.string_value(v, "user_data.language"), F.lit("bn")), "registration_date": ts,
        "is_active": F.lit(True), "created_at": ts}))
        .when(_kind("update_profiles"), _map(profile, {f: B.present(v, f) for f in profile}))
        .when(_kind("admin_update_users"), user_sets).when(_kind("override_orders"), order_sets)
        .when(_kind("change_districts"), _map({"district_id": B.text(v, "district_id")}))
        .when(_kind("set_users_active"), _map({"is_active": F.col("action") == "put_admin_users_activate"}))
        .when(_kind("create_products"), _new_row(PRODUCTS, {
            **{f: value for f, value in product.items() if f != "is_active"}, "id": new_id, "farmer_id": actor,
            "district_id": B.string_value(v, "district_id"), "unit": F.coalesce(product["unit"], F.lit("kg")),
            "available_quantity": F.coalesce(product["available_quantity"], F.lit(0)), "is_active": F.lit(True),
            "created_at": ts, "stocked": rid}))
        .when(_kind("update_products"), _map(product | {"stocked": rid}, {
            f: B.present(v, f) for f in product} | {"stocked": B.present(v, "available_quantity")}))
        .when(_kind("retire_products"), _map({"is_active": F.lit(False)}))
        .when(_kind("place_orders"), _map({
            "id": new_id, "product_id": B.string_value(v, "product_id"), "customer_id": actor, "agent_id": B.string_value(v, "agent_id"),
            "quantity": B.number(v, "quantity"), "commission_rate": F.lit(COMMISSION_RATE), "status": F.lit("booked"),
            "delivery_address": B.string_value(v, "delivery_address"), "customer_notes": B.string_value(v, "customer_notes"),
            "agent_notes": F.lit(None), "created_at": ts}))
        .when(_kind("apply_status_changes"), _map({"status": B.string_value(v, "status"), "agent_notes": notes}, {
            "status": F.lit(True), "agent_notes": F.coalesce(notes != "", F.lit(False))}))
        .when(_kind("assign_agents"), _map({"agent_id": B.string_value(v, "agent_id")}))
        .when(_kind("upsert_districts") & inserts, _new_row(DISTRICTS, {"id": new_id, "name": B.string_value(v, "name"), "created_at": ts}))
        .when(_kind("upsert_districts"), _map({"name": B.string_value(v, "name")}))
        .otherwise(_map({})))
    table = reduce(lambda out, name: out.when(_kind(*WRITES[name]), name), WRITES, F)
    return r.select("request_id", "ts", "kind", "action", "actor_id", F.coalesce(invalid, F.lit(True)).alias("invalid"),
                    flaw.alias("flaw"), table.alias("tbl"), F.when(inserts, new_id).otherwise(
                        F.coalesce("target_id", "actor_id")).alias("target_id"), sets.alias("sets"))


def _stored(df: DataFrame) -> DataFrame:
    return stored(df, "replay")


def _looked_at(asked: DataFrame) -> DataFrame:
    """The touches that follow from the requests alone."""
    sets = F.col("sets")

    def touch(name: str, tbl: str | Column, key: Column, *kinds: str) -> Column:
        key = F.when(_kind(*kinds), key) if kinds else key
        return F.struct(F.lit(name).alias("name"), (F.lit(tbl) if isinstance(tbl, str) else tbl).alias("tbl"), key.alias("id"))

    target = F.col("target_id")
    return asked.select("request_id", "ts", F.inline(F.array(
        touch("actor", "users", F.col("actor_id")), touch("target", F.col("tbl"), target),
        touch("district", "districts", sets["district_id"]), touch("agent", "users", sets["agent_id"]),
        touch("product", "products", sets["product_id"]),
        touch("held", "users.phone", sets["phone"]), touch("held", "districts.name", sets["name"], "upsert_districts"),
        touch("held", "users.district_id", target, "delete_districts"),
        touch("more", "products.district_id", target, "delete_districts"),
        touch("held", "products.farmer_id", target, "delete_users"),
        touch("held", "market_orders.product_id", target, "delete_products"),
        touch("more", ITEMS, target, "delete_products")))).filter("id IS NOT NULL")


def _owned(m: Market, asked: DataFrame) -> DataFrame:
    """Rows that a user's deletion may take along or change, and who refers to the user's products."""
    gone = asked.filter(_kind("delete_users")).select("request_id", "ts", F.col("target_id").alias("user"))
    made = asked.filter(_kind("create_products", "place_orders", "assign_agents", "override_orders"))

    def rows(tbl: str, df: DataFrame, key: str, by: Column) -> DataFrame:
        return df.select(F.lit(tbl).alias("tbl"), F.col(key).alias("id"), by.alias("user"))

    orders = made.filter("tbl = 'market_orders'")
    owned = reduce(DataFrame.unionByName, [
        rows("products", m.products, "id", F.col("farmer_id")), rows("market_orders", m.orders, "id", F.col("customer_id")),
        rows("market_orders", m.orders, "id", F.col("agent_id")),
        rows("products", made.filter("tbl = 'products'"), "target_id", F.col("actor_id")),
        rows("market_orders", orders, "target_id", F.col("sets")["customer_id"]),
        rows("market_orders", orders, "target_id", F.col("sets")["agent_id"])]).join(gone, "user").distinct()
    used = owned.filter("tbl = 'products'").select("request_id", "ts", F.lit("used").alias("name"), F.explode(
        F.array(F.lit("market_orders.product_id"), F.lit(ITEMS))).alias("tbl"), "id")
    return owned.select("request_id", "ts", F.lit("own").alias("name"), "tbl", "id").unionByName(used)


def _linked(judged: DataFrame) -> DataFrame:
    """Touches by way of a row's own values: the product of an order; the district and phone an edited user keeps."""
    def kept(name: str, tbl: str, column: str, kinds: tuple[str, ...], of: str) -> Column:
        value = F.when(_kind(*kinds) & ~F.map_contains_key("sets", F.lit(column)), _was("target", of, column))
        return F.struct(F.lit(name).alias("name"), F.lit(tbl).alias("tbl"), value.alias("id"))

    return judged.select("request_id", "ts", F.inline(F.array(
        kept("product", "products", "product_id", ("apply_status_changes", "assign_agents"), "market_orders"),
        kept("district", "districts", "district_id", ("admin_update_users",), "users"),
        kept("held", "users.phone", "phone", ("admin_update_users",), "users")))).filter("id IS NOT NULL")


def _slots(tbl: str, value) -> list[Column]:
    """A table's watched columns in the shared slots; ``value`` gives each as a struct or null where not written."""
    columns = WATCHED[tbl]
    empty = F.lit(None).cast("struct<x:string>")
    return [(value(columns[i]) if i < len(columns) else empty).alias(slot) for i, slot in enumerate(SLOTS)]


def _value(tbl: str, column: str, row: str = "") -> Column:
    """A watched value of a touched row, as text."""
    return F.col(f"{row}{SLOTS[WATCHED[tbl].index(column)]}.x")


def _was(name: str, tbl: str, column: str) -> Column:
    """A watched value of the request's touched row ``name``, as text, just before the request."""
    return _value(tbl, column, f"{name}.")


def _first_rows(m: Market, keys: DataFrame) -> DataFrame:
    """The touched rows and counts as they are stored."""
    keys = keys.select("tbl", "id").distinct()
    parts = []
    for tbl in WATCHED:
        table = m.table(tbl)
        ids = keys.filter(F.col("tbl") == tbl).select("id")
        parts.append(table.join(ids, "id", "left_semi").select(
            F.lit(tbl).alias("tbl"), "id", F.struct(F.lit(True).alias("x")).alias("alive"), *_slots(
                tbl, lambda c: F.struct((F.col(c).cast("string") if c in table.columns else F.lit("")).alias("x"))), F.lit(0).alias("change")))
    for tbl, column in [*COUNTED, ("order_items", "product_id")]:
        index = f"{tbl}.{column}"
        values = keys.filter(F.col("tbl") == index).select(F.col("id").alias(column))
        parts.append(m.table(tbl).select(column).join(values, column, "left_semi").groupBy(column).agg(
            F.count(F.lit(1)).alias("change")).select(F.lit(index).alias("tbl"), F.col(column).alias("id"), "change"))
    return _stored(reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts))


def _look(first: DataFrame, writes: DataFrame | None, touches: DataFrame) -> DataFrame:
    """Every touch with its row's values, or the count, just before the request."""
    if writes is None:
        seen = touches.join(first, ["tbl", "id"], "left")
    else:
        start = first.withColumns({"ts": F.lit(None).cast("timestamp"), "request_id": F.lit(None).cast("long"), "own": F.lit(0)})
        known = start.unionByName(writes, allowMissingColumns=True).join(touches.select("tbl", "id").distinct(), ["tbl", "id"], "left_semi")
        stream = known.drop("name").unionByName(touches.withColumn("own", F.lit(1)), allowMissingColumns=True)
        seen = state_before(stream, ["tbl", "id"], ["ts", "request_id", "own"], ["alive", *SLOTS], "change", F.col("own") == 1)
    return seen.select("request_id", "ts", "name", "tbl", "id", F.coalesce("alive.x", F.lit(False)).alias("alive"),
                       *SLOTS, F.coalesce("change", F.lit(0)).alias("n"))


def _names_in_turn(first: DataFrame, claims: DataFrame) -> DataFrame:
    """The code of every district's creation or renaming, found by going through them and the deletions in order.

    A renamed district frees a name for the next, so each claim can hang on all earlier ones.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names: dict[str, str | None] = {}
        held: Counter[str | None] = Counter()
        for batch in batches:
            found = []
            for row in batch.to_pylist():
                target, name = row["id"], row["name"]
                if row["kind"] == "districts":
                    names[target] = name
                elif row["kind"] == "districts.name":
                    held[target] = row["n"]
                elif row["kind"] == "delete_districts":
                    if target in names:
                        held[names.pop(target)] -= 1
                else:
                    known = target in names
                    code = "DISTRICT_EXISTS" if held[name] > (known and names[target] == name) else (
                        "UPDATE_FAILED" if row["renames"] and not known else "OK")
                    if code == "OK":
                        held[names.get(target)] -= known
                        held[name] += 1
                        names[target] = name
                    found.append((row["request_id"], code))
            yield pa.RecordBatch.from_arrays([pa.array([f[i] for f in found], kind) for i, kind in enumerate((pa.int64(), pa.string()))],
                                             ["request_id", "stock_code"])

    stored_names = first.filter("tbl IN ('districts', 'districts.name')").select(
        F.col("tbl").alias("kind"), "id", _value("districts", "name").alias("name"), F.col("change").alias("n"))
    events = claims.select("kind", F.col("target_id").alias("id"), F.col("sets")["name"].alias("name"), "ts", "request_id",
                           (F.col("action") == "put_admin_districts").alias("renames")).unionByName(stored_names, allowMissingColumns=True)
    return events.repartition(1).sortWithinPartitions("ts", "request_id").mapInArrow(run, "request_id long, stock_code string")


def _judge(asked: DataFrame, seen: DataFrame, first: DataFrame, most_in_turn: int = MOST_IN_TURN) -> DataFrame:
    """Every request with what it saw, its code and the values that it writes if accepted.

    More than ``most_in_turn`` changes of districts are judged by the names that they saw, like other requests.
    """
    names = ["actor", "target", "district", "agent", "product", "held", "more"]
    wide = seen.groupBy("request_id").agg(*(
        F.max(F.when(F.col("name") == name, F.struct("alive", "n", *SLOTS))).alias(name) for name in names),
        F.max(F.when(F.col("name") == "used", F.col("n"))).alias("used"))
    r = asked.join(wide, "request_id", "left")

    def alive(name: str) -> Column:
        return F.coalesce(F.col(f"{name}.alive"), F.lit(False))

    def after(tbl: str, column: str) -> Column:
        return F.when(F.map_contains_key("sets", F.lit(column)), F.col("sets")[column]).otherwise(_was("target", tbl, column))

    def n(name: str) -> Column:
        return F.coalesce(F.col(f"{name}.n"), F.lit(0))

    def yes(condition: Column) -> Column:
        return F.coalesce(condition, F.lit(False))

    sets, role, actor = F.col("sets"), _was("actor", "users", "role"), F.col("actor_id")
    active = yes(_was("actor", "users", "is_active") == "true")

    def gate(*roles: str) -> Column:
        code = F.when(~alive("actor"), "USER_NOT_FOUND").when(~active, "ACCOUNT_INACTIVE")
        return code.when(~yes(role.isin(*roles)), "INSUFFICIENT_PERMISSIONS") if roles else code

    owner = yes((role == "admin") | (_was("target", "products", "farmer_id") == actor))
    handles = yes((role == "admin") | ((role == "agent") & (_was("target", "market_orders", "agent_id") == actor))
                  | ((role == "farmer") & (_was("product", "products", "farmer_id") == actor)))
    agent_code = F.when(~yes(alive("agent") & (_was("agent", "users", "role") == "agent") & (
        _was("agent", "users", "is_active") == "true")), "AGENT_NOT_FOUND").when(
        ~yes(_was("agent", "users", "district_id") == _was("product", "products", "district_id")), "AGENT_DISTRICT_MISMATCH")
    phone, phone_was = after("users", "phone"), _was("target", "users", "phone")
    sound_user = yes(after("users", "name").isNotNull() & phone.isNotNull() & after("users", "role").isin(*ROLES)
                     & (after("users", "district_id").isNull() | alive("district"))
                     & (n("held") == F.when(phone == phone_was, 1).otherwise(0)))
    sound_order = yes(F.coalesce(after("market_orders", "status").isin(*STATUSES), F.lit(True))
                      & (after("market_orders", "quantity").cast("decimal(10,2)") > 0))
    others = n("held") - F.when(alive("target") & yes(_was("target", "districts", "name") == sets["name"]), 1).otherwise(0)
    by_admin, switch = F.col("action") != "delete_users_account", F.col("action") == "put_admin_users_activate"
    invalid = F.col("invalid")
    codes = {
        "register_users": F.when(invalid, "VALIDATION_ERROR").when(actor.isNull(), "INVALID_OTP")
        .when(alive("actor"), F.when(active, "OK").otherwise("ACCOUNT_INACTIVE"))
        .when(F.col("flaw") == "missing", "REGISTRATION_DATA_REQUIRED").when(F.col("flaw") == "bad", "VALIDATION_ERROR")
        .when(~alive("district") | (n("held") > 0), "USER_CREATE_FAILED"),
        "update_profiles": gate().when(invalid, "VALIDATION_ERROR").when(
            sets["district_id"].isNotNull() & ~alive("district"), "UPDATE_FAILED"),
        "admin_update_users": gate("admin").when(invalid | ~alive("target") | ~sound_user, "UPDATE_FAILED"),
        "change_districts": gate().when(F.coalesce(sets["district_id"], F.lit("")) == "", "DISTRICT_REQUIRED").when(
            ~alive("district"), "INVALID_DISTRICT"),
        "set_users_active": gate().when(~by_admin & yes(role == "admin"), "ADMIN_DEACTIVATION_DENIED").when(
            by_admin & ~yes(role == "admin"), "INSUFFICIENT_PERMISSIONS").when(
            ~alive("target"), F.when(switch, "ACTIVATION_FAILED").otherwise("DEACTIVATION_FAILED")),
        "delete_users": gate("admin").when(~alive("target"), "USER_NOT_FOUND").when(
            yes(_was("target", "users", "role") == "farmer") & (n("held") > 0), "HAS_RELATED_DATA").when(
            yes(F.col("used") > 0), "DELETE_FAILED"),
        "create_products": gate("farmer", "admin").when(invalid, "VALIDATION_ERROR").when(
            ~alive("district") | yes(F.col("flaw") == "big"), "CREATE_FAILED"),
        "update_products": gate("farmer", "admin").when(invalid, "VALIDATION_ERROR").when(
            ~alive("target"), "PRODUCT_NOT_FOUND").when(~owner, "INSUFFICIENT_PERMISSIONS"),
        "retire_products": gate("farmer", "admin").when(~alive("target"), "PRODUCT_NOT_FOUND").when(
            ~owner, "INSUFFICIENT_PERMISSIONS"),
        "delete_products": gate("admin").when(~alive("target"), "PRODUCT_NOT_FOUND").when(
            n("held") > 0, "HAS_RELATED_ORDERS").when(n("more") > 0, "DELETE_FAILED"),
        "place_orders": gate("customer", "admin").when(invalid, "VALIDATION_ERROR").when(
            ~(alive("product") & yes(_was("product", "products", "is_active") == "true")), "PRODUCT_NOT_FOUND"),
        "apply_status_changes": gate("agent", "farmer", "admin").when(invalid, "VALIDATION_ERROR").when(
            ~alive("target"), "ORDER_NOT_FOUND").when(~handles, "INSUFFICIENT_PERMISSIONS").when(
            ~transition_allowed(_was("target", "market_orders", "status"), sets["status"]), "INVALID_STATUS_TRANSITION"),
        "assign_agents": gate("customer", "admin").when(~alive("target"), "ORDER_NOT_FOUND").when(
            (role == "customer") & ~yes(_was("target", "market_orders", "customer_id") == actor), "ACCESS_DENIED").when(
            agent_code.isNotNull(), agent_code),
        "override_orders": gate("admin").when(invalid | ~alive("target") | ~sound_order, "UPDATE_FAILED"),
        "delete_orders": gate("admin"),
        "upsert_districts": gate("admin").when(invalid, "VALIDATION_ERROR"),
        "delete_districts": gate("admin").when(n("held") > 0, "HAS_RELATED_USERS").when(n("more") > 0, "HAS_RELATED_PRODUCTS"),
    }
    code = reduce(lambda out, kind: out.when(_kind(kind), codes[kind]), codes, F)

    unit_price, q = _was("product", "products", "price").cast("decimal(10,2)"), sets["quantity"].cast("decimal(31,2)")
    total, commission = price(unit_price, q, sets["agent_id"].isNotNull())
    name_code = F.when(others > 0, "DISTRICT_EXISTS").when(
        (F.col("action") == "put_admin_districts") & ~alive("target"), "UPDATE_FAILED").otherwise("OK")
    later = F.coalesce(F.when(sets["agent_id"].isNotNull(), agent_code),
                       F.when(~yes(F.round(unit_price * q, 2) <= F.lit(MONEY_MAX)), "ORDER_CREATE_FAILED"))
    r = _stored(r.withColumn("code", code).withColumns({
        "later_code": F.when(_kind("upsert_districts"), name_code).otherwise(later), "q": q, "stock": F.coalesce(_was("product", "products", "available_quantity").cast("decimal(10,2)"), F.lit(0)),
        "stocked": F.coalesce(_was("product", "products", "stocked"), F.lit(""))}))
    waiting = r.filter(_kind("place_orders") & F.col("code").isNull()).select(
        F.struct(sets["product_id"].alias("id"), "stocked").alias("lot"), "ts", "request_id", "q", "stock", "later_code")
    claims = r.filter(_kind("upsert_districts", "delete_districts") & F.col("code").isNull())
    if claims.count() <= most_in_turn:
        names = _names_in_turn(first, claims)
    else:
        names = claims.filter(_kind("upsert_districts")).select("request_id", F.col("later_code").alias("stock_code"))
    r = r.join(stock_codes(waiting).unionByName(names), "request_id", "left")
    share = F.round(_was("target", "market_orders", "total_price").cast("decimal(10,2)") * F.lit("0.05").cast("decimal(3,2)"), 2)
    worked_out = F.when(_kind("place_orders"), _map({"unit_price": unit_price, "total_price": total, "commission": commission})).when(
        _kind("assign_agents"), _map({"commission": share})).otherwise(_map({}))
    return r.withColumn("code", F.coalesce("code", "stock_code", F.lit("OK"))).withColumn(
        "sets", F.when(F.col("code") == "OK", F.map_concat("sets", worked_out, _map({"updated_at": F.col("ts")}))).otherwise(F.col("sets")))


def _effects(judged: DataFrame, seen: DataFrame) -> DataFrame:
    """What accepted requests write: rows with their old values, whether they exist afterwards and what is set."""
    columns = ["request_id", "ts", "tbl", "id", "alive", *SLOTS, "alive_after", "sets"]
    ok = judged.filter("code = 'OK'").withColumnRenamed("target_id", "id")
    removes = F.col("kind").startswith("delete_")
    login = _kind("register_users") & F.coalesce(F.col("target.alive"), F.lit(False))
    main = ok.filter(~login & (~removes | F.coalesce(F.col("target.alive"), F.lit(False)))).withColumn("alive_after", ~removes).select(
        *(F.col(f"target.{c}").alias(c) if c in ("alive", *SLOTS) else F.col(c) for c in columns))
    gone = ok.filter(_kind("delete_users")).select("request_id", F.col("id").alias("user"))

    def names_user(tbl: str, column: str) -> Column:
        return F.coalesce((F.col("tbl") == tbl) & (_value(tbl, column) == F.col("user")), F.lit(False))

    owned, agent = names_user("products", "farmer_id") | names_user("market_orders", "customer_id"), names_user("market_orders", "agent_id")
    along = seen.filter("name = 'own' AND alive").join(gone, "request_id").withColumn(
        "alive_after", ~owned).filter(owned | agent).withColumn(
        "sets", F.when(F.col("alive_after"), _map({"agent_id": F.lit(None)})).otherwise(_map({}))).select(columns)
    return _stored(main.unionByName(along))


def _count_changes(m: Market, effects: DataFrame, counted: DataFrame) -> DataFrame:
    """By how much effects change the counts that some request looks at."""
    moves = []
    for tbl, column in COUNTED:
        slot = _value(tbl, column)
        old = F.when(F.col("alive"), slot)
        new = F.when(F.col("alive_after"), F.when(F.map_contains_key("sets", F.lit(column)), F.col("sets")[column]).otherwise(slot))
        here = (F.col("tbl") == tbl) & ~old.eqNullSafe(new)
        moves += [F.when(here, F.struct(F.lit(f"{tbl}.{column}").alias("tbl"), value.alias("id"), F.lit(by).alias("change")))
                  for value, by in ((old, -1), (new, 1))]
    changes = effects.select("request_id", "ts", F.inline(F.array_compact(F.array(*moves))))
    lost = effects.filter("tbl = 'market_orders' AND alive AND NOT alive_after").select("request_id", "ts", F.col("id").alias("order_id"))
    items = m.items.join(lost, "order_id").select("request_id", "ts", F.lit(ITEMS).alias("tbl"), F.col("product_id").alias("id"),
                                                  F.lit(-1).alias("change"))
    return changes.unionByName(items).join(counted, ["tbl", "id"], "left_semi").groupBy("request_id", "ts", "tbl", "id").agg(
        F.sum("change").alias("change"))


def _news(m: Market, judged: DataFrame, effects: DataFrame, counted: DataFrame) -> DataFrame:
    """What a judging tells the next one: touches by way of other rows (``own`` 1) and writes to rows and counts (``own`` 2)."""
    written = [effects.filter(F.col("tbl") == tbl).select(
        "tbl", "id", "ts", "request_id", F.struct(F.col("alive_after").alias("x")).alias("alive"),
        *_slots(tbl, lambda c: F.when(F.map_contains_key("sets", F.lit(c)), F.struct(F.col("sets")[c].alias("x"))))) for tbl in WATCHED]
    writes = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), [*written, _count_changes(m, effects, counted)])
    return writes.withColumn("own", F.lit(2)).unionByName(_linked(judged).withColumn("own", F.lit(1)), allowMissingColumns=True)


def _unsettled(before: DataFrame, after: DataFrame, fixed: DataFrame) -> DataFrame:
    """Requests that can come out otherwise, given the news of the last judging and of the one before it."""
    columns = [c for c in after.columns if c != "by"]
    changed = before.withColumn("by", F.lit(-1)).unionByName(after.withColumn("by", F.lit(1)), allowMissingColumns=True).groupBy(
        columns).agg(F.sum("by").alias("by")).filter("by != 0")
    at = F.struct("ts", "request_id")
    since = changed.filter("own = 2").groupBy("tbl", "id").agg(F.min(at).alias("since"))
    return fixed.join(since, ["tbl", "id"]).filter(at > F.col("since")).select("request_id").unionByName(
        changed.filter("own = 1").select("request_id")).distinct()


def replay(m: Market, requests: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Judge every write in ``requests`` in turn; returns outcomes and effects, from which ``tables_after`` makes tables.

    Outcomes have request_id, ts, kind and code, and for orders the product, the
    quantity and the request that last set its stock. An edit that sets a row's ``id``
    changes the column; later requests still find the row under its stored id.
    """
    asked = _stored(read_writes(requests))
    fixed = _stored(_looked_at(asked).unionByName(_owned(m, asked)))
    # Rows that requests reach through the stored values of others.
    orders = m.orders.select("id", "product_id").join(fixed.filter("tbl = 'market_orders'").select("id"), "id", "left_semi")
    users = m.users.select("id", "district_id", "phone").join(fixed.filter("name = 'target' AND tbl = 'users'").select("id"), "id", "left_semi")
    keys = fixed.select("tbl", "id").unionByName(orders.select(F.lit("products").alias("tbl"), F.col("product_id").alias("id"))).unionByName(
        users.select(F.inline(F.array(F.struct(F.lit("districts").alias("tbl"), F.col("district_id").alias("id")),
                                      F.struct(F.lit("users.phone").alias("tbl"), F.col("phone").alias("id"))))))
    first = _first_rows(m, keys)
    counted = _stored(keys.filter(F.col("tbl").contains(".")).distinct())

    targets = first.select("tbl", F.col("id").alias("target_id"), F.struct("alive", *SLOTS).alias("target"))
    news = _stored(_linked(asked.join(targets, ["tbl", "target_id"], "left")).withColumn("own", F.lit(1)))
    # Orders compete for a product's stock and districts for names, so those after the same are judged together.
    wanted = asked.filter(_kind("place_orders", "upsert_districts", "delete_districts")).select(
        "request_id", F.when(_kind("place_orders"), F.col("sets")["product_id"]).otherwise("districts.name").alias("lot"))
    touch = ["request_id", "ts", "name", "tbl", "id"]
    touches, todo, writes, rounds = fixed.unionByName(news.select(touch)), asked.select("request_id"), None, []
    while True:
        seen = _stored(_look(first, writes, touches.join(todo, "request_id", "left_semi") if rounds else touches))
        judged = _stored(_judge(asked.join(todo, "request_id", "left_semi") if rounds else asked, seen, first))
        effects = _effects(judged, seen)
        rounds.append((judged.select("request_id", "ts", "kind", "code", F.col("sets")["product_id"].alias("product_id"), "q", "stocked"), effects))
        before, news = news, _stored(_news(m, judged, effects, counted).unionByName(
            news.join(todo, "request_id", "left_anti"), allowMissingColumns=True))
        touches, writes = fixed.unionByName(news.filter("own = 1").select(touch)), news.filter("own = 2")
        again = _stored(_unsettled(*(df.join(todo, "request_id", "left_semi") for df in (before, news)), touches))
        if again.isEmpty():
            break
        rivals = wanted.join(wanted.join(again, "request_id").select("lot"), "lot", "left_semi").select("request_id")
        todo = _stored(again.unionByName(rivals).distinct())
    outcomes, effects = (reduce(DataFrame.unionByName, (df.withColumn("round", F.lit(i)) for i, df in enumerate(part))) for part in zip(*rounds))
    last = outcomes.groupBy("request_id").agg(F.max("round").alias("round"))
    return tuple(_stored(df.join(last, ["request_id", "round"]).drop("round")) for df in (outcomes, effects))


def tables_after(m: Market, effects: DataFrame, outcomes: DataFrame) -> Market:
    """The five tables with effects applied: for every column, the last request that set it wins.

    ``effects`` and ``outcomes`` can be any stretch of a replay whose earlier part is
    already in the tables of ``m``.
    """
    order, out = F.struct("ts", "request_id"), {}
    for tbl, schema in SCHEMAS.items():
        columns = [*schema.names, *(["stocked"] if tbl == "products" else [])]
        last = stored(effects.filter(F.col("tbl") == tbl).groupBy(F.col("id").alias("key")).agg(
            F.min_by("alive", order).alias("known"), F.max_by("alive_after", order).alias("stays"), *(
                F.max_by(F.struct(F.col("sets")[c].alias("x")), F.when(F.map_contains_key("sets", F.lit(c)), order)).alias(f"new_{c}")
                for c in columns)), "last")
        values = {c: F.when(F.col(f"new_{c}").isNotNull(), F.col(f"new_{c}.x").cast(schema[c].dataType)).otherwise(F.col(c))
                  for c in schema.names}
        # Written rows are few beside the table, which need not be shuffled to meet them.
        rows = m.table(tbl).join(last, F.col("id") == F.col("key"), "left").filter(F.coalesce("stays", F.lit(True))).unionByName(
            last.filter("NOT known AND stays"), allowMissingColumns=True).withColumn("key", F.coalesce("key", "id"))
        if tbl == "products":
            # Only what was sold since the stock was last set is missing from it.
            sold = outcomes.filter(_kind("place_orders") & (F.col("code") == "OK")).withColumnRenamed("product_id", "key").join(
                last.select("key", "new_stocked"), "key", "left").filter(
                F.col("new_stocked").isNull() | (F.col("new_stocked.x") == F.col("stocked")))
            rows = rows.join(sold.groupBy("key").agg(F.sum("q").alias("sold")), "key", "left")
            values["available_quantity"] = (values["available_quantity"] - F.coalesce("sold", F.lit(0))).cast("decimal(10,2)")
        out[tbl] = rows.select(*(value.alias(c) for c, value in values.items()))
    lost = effects.filter("tbl = 'market_orders' AND NOT alive_after").select(F.col("id").alias("order_id"))
    return m.replace(**out, order_items=m.items.join(lost, "order_id", "left_anti").select(m.items.columns))
