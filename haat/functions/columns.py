"""Column expressions shared by the reports, listings, checks and changes.

All are native Spark expressions, so they stay inside whole-stage codegen.
"""

from __future__ import annotations

import calendar
from datetime import datetime, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Order lifecycle values, in lifecycle order.
STATUSES = ("booked", "confirmed", "picked", "delivered", "cancelled")
PENDING = ("booked", "confirmed", "picked")
ROLES = ("farmer", "agent", "customer", "admin")
UNITS = ("kg", "piece", "liter", "dozen", "quintal")
LANGUAGES = ("bn", "en")

# Anchored with \z: Java's $ would also accept a trailing newline.
UUID_PATTERN = r"^[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}\z"
PHONE_PATTERN = r"^(\+88)?01[3-9][0-9]{8}\z"
NID_PATTERN = r"^([0-9]{10}|[0-9]{13}|[0-9]{17})\z"
TOKEN_PATTERN = r"^[0-9]{6}\z"
UUID_SEGMENT = r"[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}"

SUM_MONEY = T.DecimalType(20, 2)
ORDER_MONEY = T.DecimalType(12, 2)
COMMISSION_RATE = "5.00"


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def count_if(cond: Column) -> Column:
    """Exact count of rows where ``cond`` is true (null counts as false)."""
    return F.count(F.when(cond, F.lit(1)))


def sum_if(cond: Column, value: str | Column, dtype: T.DataType = SUM_MONEY) -> Column:
    """Sum of ``value`` over rows where ``cond`` holds; 0 over no rows."""
    return F.coalesce(F.sum(F.when(cond, col(value))), F.lit(0)).cast(dtype)


def is_true(c: str | Column) -> Column:
    """True only for a true value; null is neither active nor inactive."""
    return F.coalesce(col(c), F.lit(False))


def holds(c: str | Column) -> Column:
    """``c = true`` for filter position: the same rows as ``is_true``, but Parquet can
    evaluate it in the scan."""
    return col(c) == F.lit(True)


def is_false(c: str | Column) -> Column:
    return F.coalesce(~col(c), F.lit(False))


def is_pending(status: str | Column = "status") -> Column:
    return F.coalesce(col(status).isin(*PENDING), F.lit(False))


def is_delivered(status: str | Column = "status") -> Column:
    return F.coalesce(col(status) == "delivered", F.lit(False))


def delivered_only(status: str | Column = "status") -> Column:
    """Filter-position form of ``is_delivered``, pushed into the scan."""
    return col(status) == F.lit("delivered")


def is_cancelled(status: str | Column = "status") -> Column:
    return F.coalesce(col(status) == "cancelled", F.lit(False))


def matches(c: str | Column, pattern: str) -> Column:
    """Whole-value regular-expression match; null is not a match."""
    return F.coalesce(col(c).rlike(pattern), F.lit(False))


def is_uuid(c: str | Column) -> Column:
    return matches(c, UUID_PATTERN)


def is_phone(c: str | Column) -> Column:
    return matches(c, PHONE_PATTERN)


def is_nid(c: str | Column) -> Column:
    return matches(c, NID_PATTERN)


def normalize_phone(c: str | Column) -> Column:
    """Prefix ``+88`` unless the number already starts with it."""
    c = col(c)
    return F.when(c.isNull(), F.lit(None).cast("string")).when(
        c.startswith("+88"), c).otherwise(F.concat(F.lit("+88"), c))


def or_default(c: str | Column, value) -> Column:
    return F.coalesce(col(c), F.lit(value))






def parse_utc(value: str | datetime) -> datetime:
    if isinstance(value, datetime):
        return value if value.tzinfo else value.replace(tzinfo=timezone.utc)
    return datetime.fromisoformat(value).replace(tzinfo=timezone.utc)


def minus_months(value: str | datetime, months: int) -> datetime:
    """Calendar subtraction that keeps the time of day (day clamped to month end)."""
    ts = parse_utc(value)
    total = ts.year * 12 + (ts.month - 1) - months
    year, month = divmod(total, 12)
    month += 1
    day = min(ts.day, calendar.monthrange(year, month)[1])
    return ts.replace(year=year, month=month, day=day)


def local_time(ts: str | Column, tz: str) -> Column:
    """Wall-clock time in zone ``tz`` of an instant, whatever the session's zone."""
    wall = col(ts).cast("timestamp_ntz")
    return F.convert_timezone(F.current_timezone(), F.lit(tz), wall)


def month_key(ts: str | Column, tz: str = "UTC") -> Column:
    """``YYYY-MM`` calendar month label in zone ``tz``."""
    return F.date_format(local_time(ts, tz), "yyyy-MM")


def like_pattern(term: str | Column) -> Column:
    """Substring LIKE pattern for a search term.

    ``%`` and ``_`` keep their wildcard meaning; a backslash is taken
    literally, since LIKE would otherwise read it as an escape.
    """
    term = F.lit(term) if isinstance(term, str) else term
    escaped = F.replace(F.lower(term), F.lit("\\"), F.lit("\\\\"))
    return F.concat(F.lit("%"), escaped, F.lit("%"))


def search_match(cols: list[str], term: str | Column) -> Column:
    """True when any of ``cols`` contains ``term`` case-insensitively."""
    pattern = like_pattern(term)
    conds = [F.coalesce(F.like(F.lower(col(c)), pattern), F.lit(False)) for c in cols]
    out = conds[0]
    for c in conds[1:]:
        out = out | c
    return out


def half_up_cents(c: Column) -> Column:
    """Round an exact decimal to cents, halves away from zero."""
    return F.round(c, 2)


def uuid_from(*parts: str | Column) -> Column:
    """A UUID-shaped id that is a pure function of its inputs (retry-safe)."""
    h = F.sha2(F.concat_ws("\u0001", *[col(p).cast("string") if isinstance(p, str) else p.cast("string") for p in parts]), 256)
    return F.concat_ws(
        "-", F.substring(h, 1, 8), F.substring(h, 9, 4), F.substring(h, 13, 4),
        F.substring(h, 17, 4), F.substring(h, 21, 12))


def key_or_own(key: str, own: str) -> Column:
    """A reference to join by: ``key``, or where it is null a text of the row's own that is no id.

    Rows without a reference match nothing either way, but by null they would all go to one task.
    """
    return F.coalesce(key, F.concat(F.lit("none of "), F.col(own)))
