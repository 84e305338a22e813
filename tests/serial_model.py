"""A request-by-request model of the bulk changes, used only as a test oracle.

It reads the stored tables into Python, applies requests one at a time in
(ts, request_id) order and records one outcome each: the slow, obvious
version the Spark operators must agree with.
"""

from __future__ import annotations

import json
import re
from decimal import ROUND_HALF_UP, Decimal, InvalidOperation

UUID = re.compile(r"[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}")
CENT = Decimal("0.01")
MISSING = object()


def rows(con, sql):
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return [dict(zip(names, r)) for r in cur.fetchall()]


def parse_body(text):
    if text is None:
        return None
    try:
        value = json.loads(text, parse_float=Decimal, parse_int=Decimal)
    except ValueError:
        return None
    return value if isinstance(value, dict) else None


def as_number(value):
    if isinstance(value, bool) or value is None:
        return None
    if isinstance(value, Decimal):
        x = value
    elif isinstance(value, str):
        try:
            x = Decimal(value.strip())
        except InvalidOperation:
            return None
    else:
        return None
    if not x.is_finite():
        return None
    return x.quantize(CENT, rounding=ROUND_HALF_UP)


def field_fails(body, name, rule) -> bool:
    value = body
    for part in name.split("."):
        value = value.get(part, MISSING) if isinstance(value, dict) else MISSING
    if value is MISSING:
        return rule.required
    if value is None:
        return not rule.nullable
    if rule.kind == "string":
        if not isinstance(value, str) or value == "":
            return True
        if rule.min_len is not None and len(value) < rule.min_len:
            return True
        if rule.max_len is not None and len(value) > rule.max_len:
            return True
        if rule.pattern is not None and not re.fullmatch(rule.pattern.replace(r"\z", "").lstrip("^"), value):
            return True
        if rule.allowed is not None and value not in rule.allowed:
            return True
        return False
    if rule.kind == "number":
        x = as_number(value)
        if x is None:
            return True
        if rule.gt is not None and not x > Decimal(str(rule.gt)):
            return True
        if rule.ge is not None and not x >= Decimal(str(rule.ge)):
            return True
        return False
    return not (isinstance(value, bool) or value in ("true", "false"))


def failed(body, rules, nested=None):
    if body is None:
        return ["body"]
    out = [n for n, r in rules.items() if field_fails(body, n, r)]
    for parent, sub in (nested or {}).items():
        if isinstance(body.get(parent), dict):
            out += [f"{parent}.{n}" for n, r in sub.items() if field_fails(body, f"{parent}.{n}", r)]
    return sorted(set(out))


def requests_of(con, method, pattern):
    """Distinct requests whose path (before '?') fully matches ``pattern``, in order."""
    out, seen = [], set()
    for r in rows(con, f"SELECT * FROM api_requests WHERE method = '{method}' ORDER BY ts, request_id"):
        if r["request_id"] in seen:
            continue
        path = r["path"].split("?", 1)[0]
        m = re.fullmatch(pattern, path)
        if m:
            seen.add(r["request_id"])
            r["target"] = m.group(1) if m.groups() else None
            out.append(r)
    return out


def actor_code(users, actor_id, roles=None):
    u = users.get(actor_id) if actor_id is not None else None
    if u is None:
        return "USER_NOT_FOUND"
    if u["is_active"] is not True:
        return "ACCOUNT_INACTIVE"
    if roles is not None and u["role"] not in roles:
        return "INSUFFICIENT_PERMISSIONS"
    return None
