"""Validation of JSON request bodies by declarative rule sets.

A rule set maps each body field to its rule. ``failed_fields`` lists every
failing field once, sorted; a body that is missing or not a JSON object
fails as ``body``. Fields outside the rule set are ignored.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from haat.functions.columns import (
    LANGUAGES, NID_PATTERN, PHONE_PATTERN, STATUSES, TOKEN_PATTERN, UNITS, UUID_PATTERN,
)
from haat.sources.requests import is_object

NUMBER = "decimal(38,10)"


@dataclass(frozen=True)
class Rule:
    kind: str  # "string", "number" or "boolean"
    required: bool = False
    nullable: bool = False
    min_len: int | None = None
    max_len: int | None = None
    pattern: str | None = None
    allowed: tuple[str, ...] | None = None
    gt: float | None = None
    ge: float | None = None


def field(v: Column, name: str) -> Column:
    """The field at a dotted path as a VARIANT; SQL null when absent."""
    return F.variant_get(v, f"$.{name}", "variant")


def json_type(v: Column, name: str) -> Column:
    return F.schema_of_variant(field(v, name))


def text(v: Column, name: str) -> Column:
    """A field's value as text (JSON strings unquoted); null when absent or JSON null."""
    f = field(v, name)
    return F.when(~F.is_variant_null(f), F.variant_get(f, "$", "string"))


def string_value(v: Column, name: str) -> Column:
    """The field when it is a JSON string, else null."""
    return F.when(json_type(v, name) == "STRING", F.variant_get(field(v, name), "$", "string"))


def number(v: Column, name: str) -> Column:
    """A JSON number or numeric string, rounded half-up to cents; else null."""
    t = json_type(v, name)
    numeric = t.isin("STRING", "TINYINT", "SMALLINT", "INT", "BIGINT", "FLOAT", "DOUBLE") | t.startswith("DECIMAL")
    raw = F.when(numeric, F.variant_get(field(v, name), "$", "string"))
    return F.round(raw.try_cast(NUMBER), 2)


def boolean(v: Column, name: str) -> Column:
    """A JSON boolean or the text ``true``/``false``; else null."""
    t = json_type(v, name)
    s = F.variant_get(field(v, name), "$", "string")
    return F.when((t == "BOOLEAN") | ((t == "STRING") & s.isin("true", "false")), s == "true")


def present(v: Column, name: str) -> Column:
    return field(v, name).isNotNull()


def is_null(v: Column, name: str) -> Column:
    return F.coalesce(F.is_variant_null(field(v, name)), F.lit(False))


def fails(v: Column, name: str, rule: Rule) -> Column:
    """True when the field breaks its rule."""
    absent = ~present(v, name)
    jnull = is_null(v, name)
    if rule.kind == "string":
        s = string_value(v, name)
        bad_value = s.isNull() | (s == "")
        n = F.char_length(s)
        if rule.min_len is not None:
            bad_value = bad_value | (n < rule.min_len)
        if rule.max_len is not None:
            bad_value = bad_value | (n > rule.max_len)
        if rule.pattern is not None:
            bad_value = bad_value | ~F.coalesce(s.rlike(rule.pattern), F.lit(False))
        if rule.allowed is not None:
            bad_value = bad_value | ~F.coalesce(s.isin(*rule.allowed), F.lit(False))
    elif rule.kind == "number":
        x = number(v, name)
        bad_value = x.isNull()
        if rule.gt is not None:
            bad_value = bad_value | (x <= F.lit(rule.gt))
        if rule.ge is not None:
            bad_value = bad_value | (x < F.lit(rule.ge))
    else:
        bad_value = boolean(v, name).isNull()
    bad_value = F.coalesce(bad_value, F.lit(True))
    return (
        F.when(absent, F.lit(rule.required))
        .when(jnull, F.lit(not rule.nullable))
        .otherwise(bad_value)
    )


def failed_fields(v: Column, rules: dict[str, Rule], nested: dict[str, dict[str, Rule]] | None = None) -> Column:
    """Sorted distinct names of failing fields; ``['body']`` for a non-object body."""
    checks = [F.when(fails(v, name, rule), F.lit(name)) for name, rule in rules.items()]
    for parent, sub in (nested or {}).items():
        parent_is_object = F.coalesce(json_type(v, parent).startswith("OBJECT"), F.lit(False))
        for name, rule in sub.items():
            checks.append(F.when(parent_is_object & fails(v, f"{parent}.{name}", rule), F.lit(f"{parent}.{name}")))
    listed = F.array_sort(F.array_compact(F.array(*checks)))
    return F.when(~is_object(v), F.array(F.lit("body"))).otherwise(listed)


def _s(**kw) -> Rule:
    return Rule("string", **kw)


def _n(**kw) -> Rule:
    return Rule("number", **kw)


UUID_RULE = dict(pattern=UUID_PATTERN)

# Request body rules, one set per kind of write.
ORDER_CREATE = {
    "product_id": _s(required=True, **UUID_RULE),
    "quantity": _n(required=True, gt=0),
    "agent_id": _s(nullable=True, **UUID_RULE),
    "delivery_address": _s(max_len=500),
    "customer_notes": _s(max_len=500),
}
ORDER_UPDATE = {
    "status": _s(allowed=STATUSES),
    "agent_notes": _s(max_len=500),
}
PRODUCT_CREATE = {
    "name": _s(required=True, min_len=2, max_len=255),
    "description": _s(max_len=1000),
    "price": _n(required=True, gt=0),
    "category": _s(max_len=100),
    "unit": _s(allowed=UNITS),
    "available_quantity": _n(ge=0),
    "district_id": _s(required=True, **UUID_RULE),
}
PRODUCT_UPDATE = {
    "name": _s(min_len=2, max_len=255),
    "description": _s(max_len=1000),
    "price": _n(gt=0),
    "category": _s(max_len=100),
    "unit": _s(allowed=UNITS),
    "available_quantity": _n(ge=0),
    "is_active": Rule("boolean"),
}
USER_UPDATE = {
    "name": _s(min_len=2, max_len=255),
    "language": _s(allowed=LANGUAGES),
    "nid": _s(nullable=True, pattern=NID_PATTERN),
    "district_id": _s(**UUID_RULE),
}
USER_REGISTRATION = {
    "name": _s(required=True, min_len=2, max_len=255),
    "role": _s(required=True, allowed=("farmer", "agent", "customer")),
    "language": _s(allowed=LANGUAGES),
    "nid": _s(pattern=NID_PATTERN),
    "district_id": _s(required=True, **UUID_RULE),
}
PHONE = {"phone": _s(required=True, pattern=PHONE_PATTERN)}
PHONE_AND_CODE = {
    "phone": _s(required=True, pattern=PHONE_PATTERN),
    "token": _s(required=True, pattern=TOKEN_PATTERN),
}
DISTRICT = {"name": _s(required=True, min_len=2, max_len=100)}
