"""Shared pieces of bulk changes: request envelopes, actor gates and patches.

A bulk change takes the requests of one route and returns new tables plus one
outcome per request, equal to applying the requests one by one in
``(ts, request_id)`` order. Checks are static joins where the state they read
cannot change within the batch; where it can, the operators compute exactly
which earlier requests were accepted.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from haat.functions.columns import is_true
from haat.operators.relational import running_last_within
from haat.session import work_dir
from haat.sources.requests import body_variant, route
from haat.sources.tables import Market

ORDER = ["ts", "request_id"]


def requests_of(requests: DataFrame, *routes: tuple[str, bool | None]) -> DataFrame:
    """Requests of the given ``(action, with_target)`` routes with their parsed body."""
    out = route_subset(requests, *routes)
    return out.withColumn("v", body_variant("body"))


def route_subset(requests: DataFrame, *routes: tuple[str, bool | None]) -> DataFrame:
    """Requests of the given ``(action, with_target)`` routes, stored once.

    An operator reads them several times and the log itself is far larger. Being
    files, they also have a known size, by which joins with them are planned.
    """
    out = None
    for action, with_target in routes:
        part = route(requests, action, with_target)
        out = part if out is None else out.unionByName(part)
    spark = out.sparkSession
    folder = work_dir(spark, "requests")
    out.write.parquet(folder)
    return spark.read.schema(out.schema).parquet(folder)


def requested(table: DataFrame, key: str, req: DataFrame, by: str) -> DataFrame:
    """The rows of a table that some request refers to: ``table[key]`` occurs in ``req[by]``.

    Cutting a large table before anything else is joined to it means that only
    these rows are ever shuffled.
    """
    return table.join(req.select(F.col(by).alias(key)), key, "left_semi")


def with_actor(m: Market, req: DataFrame) -> DataFrame:
    """Requests with the stored role and activity of their actor."""
    users = requested(m.users, "id", req, "actor_id").select(F.col("id").alias("actor_id"), F.col("role").alias("actor_role"),
                           F.col("is_active").alias("actor_active"), F.lit(True).alias("actor_known"))
    return req.join(users, "actor_id", "left").withColumn("actor_known", F.coalesce("actor_known", F.lit(False)))


def actor_code(roles: tuple[str, ...] | None = None) -> Column:
    """USER_NOT_FOUND, ACCOUNT_INACTIVE, then INSUFFICIENT_PERMISSIONS outside ``roles``."""
    code = F.when(~F.col("actor_known"), "USER_NOT_FOUND").when(~is_true("actor_active"), "ACCOUNT_INACTIVE")
    if roles is not None:
        code = code.when(~F.coalesce(F.col("actor_role").isin(*roles), F.lit(False)), "INSUFFICIENT_PERMISSIONS")
    return code


def before(a_ts: str, a_id: str, b_ts: str = "ts", b_id: str = "request_id") -> Column:
    """``(a_ts, a_id) < (b_ts, b_id)`` in request order."""
    return (F.col(a_ts) < F.col(b_ts)) | ((F.col(a_ts) == F.col(b_ts)) & (F.col(a_id) < F.col(b_id)))


def patch(table: DataFrame, accepted: DataFrame, key: str, fields: dict[str, Column],
          touched: str = "updated_at") -> DataFrame:
    """Apply accepted patches field by field: the last request that set a field wins.

    ``accepted`` holds ``target``, ``ts``, ``request_id``, ``v`` (the body) and
    one ``set_<field>`` flag per field; ``fields`` gives each field's new
    value as an expression over ``v``. Absent fields keep their value and
    ``touched`` becomes the time of the last accepted request.
    """
    order = F.struct("ts", "request_id")
    aggs = [F.max_by(F.struct(F.col("ts").alias("t"), F.col("ts").alias("at")), order).alias("__last")]
    for f, expr in fields.items():
        aggs.append(F.max_by(F.struct(expr.alias("x")), F.when(F.col(f"set_{f}"), order)).alias(f"__new_{f}"))
    changes = accepted.groupBy(F.col("target").alias("__target")).agg(*aggs)
    j = table.join(changes, table[key] == F.col("__target"), "left")
    out = []
    for c in table.columns:
        if c in fields:
            out.append(F.when(F.col(f"__new_{c}").isNotNull(), F.col(f"__new_{c}.x")).otherwise(F.col(c))
                       .cast(table.schema[c].dataType).alias(c))
        elif c == touched:
            out.append(F.coalesce(F.col("__last.at"), F.col(c)).alias(c))
        else:
            out.append(F.col(c))
    return j.select(*out)


def value_as_of(req: DataFrame, changes: DataFrame, key: str, value: str, initial: DataFrame,
                name: str, inclusive: bool = True) -> DataFrame:
    """For each request, ``value`` after the last change at or before it, else the initial value.

    ``changes`` holds ``key, ts, request_id, value`` of accepted changes (a
    request can be its own change); ``initial`` holds ``key, value`` before
    the batch. With ``inclusive=False`` only strictly earlier changes count.
    Requests and changes are merged into one ordered stream per key and the
    latest change is carried forward, which is linear even for a hot key.
    """
    # At equal (ts, request_id) a request's own change sorts before its probe when
    # it counts ("at or before") and after it when only earlier changes count.
    change_rank, probe_rank = (0, 1) if inclusive else (1, 0)
    marks = changes.select(F.col(key).alias("__k"), "ts", "request_id", F.lit(change_rank).alias("__rank"),
                           F.lit(False).alias("__probe"), F.struct(F.col(value).alias("x")).alias("__v"))
    probes = req.select(F.col(key).alias("__k"), "ts", "request_id", F.lit(probe_rank).alias("__rank"),
                        F.lit(True).alias("__probe"), F.lit(None).cast(marks.schema["__v"].dataType).alias("__v"))
    stream = marks.unionByName(probes).filter(F.col("__k").isNotNull())
    carried = running_last_within(stream, ["__k"], ["ts", "request_id", "__rank"], "__v", "__last")
    found = carried.filter(F.col("__probe")).select("request_id", "__last")
    out = req.join(found, "request_id", "left").join(
        requested(initial, key, req, key).select(F.col(key).alias("__ik"), F.col(value).alias("__iv")), F.col(key) == F.col("__ik"), "left")
    return out.withColumn(name, F.when(F.col("__last").isNotNull(), F.col("__last.x")).otherwise(F.col("__iv"))).drop(
        "__last", "__ik", "__iv")


def first_per(df: DataFrame, key: str, name: str = "is_first") -> DataFrame:
    """Flag the earliest request per ``key`` (an aggregate, not a window)."""
    firsts = df.groupBy(F.col(key).alias("__fk")).agg(F.min(F.struct(*ORDER)).alias("__first"))
    j = df.join(firsts, F.col(key) == F.col("__fk"), "left")
    return j.withColumn(name, F.coalesce(F.struct(*ORDER) == F.col("__first"), F.lit(False))).drop("__fk", "__first")
