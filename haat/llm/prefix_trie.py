"""The trie of shared conversation beginnings, with totals of every subtree by tree contraction.

Conversations that begin alike share the nodes of their common turns, and a cache of
prefixes computes each node once. A node is named by its depth and its smallest
conversation, which no other node of that depth holds. Totals over subtrees come from
contracting the tree: compress replaces every chain of nodes with one child by its end,
found by pointer doubling; rake adds all leaves to their parents; both alternate until
nothing is left. Expanding the chains in reverse order then gives their nodes' totals.
Rounds grow with the logarithm of the tree's size, however deep conversations are.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from haat.llm.text import written

LANES = 4
NOTHING = hashlib.sha256(b"").hexdigest()


def _lanes(text: Column) -> list[Column]:
    """128 bits of a text's digest as numbers below 2**32, which a column of longs can sum exactly."""
    digest = F.sha2(text, 256)
    return [F.conv(F.substring(digest, 8 * i + 1, 8), 16, 10).cast("long").alias(f"lane{i}") for i in range(LANES)]


def prefixes(turns: DataFrame) -> DataFrame:
    """Every conversation's beginnings: conv_id, depth, ``own`` digest of the last turn, ``path`` digest of all.

    ``path`` sums digests of turn and position. Rows are spread in ranges of conversation
    and turn, so that one very long conversation is summed by many tasks.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    rows = turns.select("conv_id", "turn", F.char_length(text).cast("long").alias("chars"), F.sha2(
        F.concat(F.char_length(role).cast("string"), F.lit(":"), role, text), 256).alias("said"))
    order = [F.col("conv_id").asc(), F.col("turn").asc_nulls_first(), F.col("said").asc()]
    rows = written(rows.repartitionByRange(*order).sortWithinPartitions(*order).select(
        "*", F.spark_partition_id().alias("part"), F.monotonically_increasing_id().alias("at")), "turns")
    here, upto = ["part", "conv_id"], Window.partitionBy("part", "conv_id").orderBy("at")
    earlier = Window.partitionBy("conv_id").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)

    def carried(df: DataFrame, names: list[str]) -> DataFrame:
        """Running sums over a whole conversation, from those within a part and the earlier parts' totals."""
        totals = df.groupBy(*here).agg(*(F.sum(name).alias(name) for name in names)).select(
            *here, *(F.coalesce(F.sum(name).over(earlier), F.lit(0)).alias(f"{name}_before") for name in names))
        return df.select("*", *(F.sum(name).over(upto).alias(f"{name}_sum") for name in names)).join(totals, here).select(
            *df.columns, *((F.col(f"{name}_sum") + F.col(f"{name}_before")).alias(f"{name}_upto") for name in names))

    placed = carried(rows.withColumn("one", F.lit(1).cast("long")), ["one"]).withColumnRenamed("one_upto", "depth")
    lanes = [f"lane{i}" for i in range(LANES)]
    summed = carried(placed.select("*", *_lanes(F.concat_ws(":", "depth", "said"))), lanes)
    return summed.select("conv_id", "depth", "chars", F.struct(*lanes).alias("own"),
                         F.struct(*(F.col(f"{lane}_upto").alias(lane) for lane in lanes)).alias("path"))


def trie_nodes(turns: DataFrame, conversations: DataFrame) -> tuple[DataFrame, DataFrame]:
    """All nodes, and the node at which every conversation ends.

    Nodes have ``id`` and ``up`` (their parent's id, null for the root), both structs of
    depth and conv_id, with n_convs, n_children and the ``chars`` of their last text.
    """
    found = written(prefixes(turns), "prefixes")
    lanes = found.schema["path"].dataType.names
    start = F.struct(*(F.lit(0).cast("long").alias(lane) for lane in lanes))
    before = F.struct(*((F.col(f"path.{lane}") - F.col(f"own.{lane}")).alias(lane) for lane in lanes))
    roots = conversations.select("conv_id").distinct().select("conv_id", F.lit(0).cast("long").alias("depth"), start.alias("path"))
    named = written(found.groupBy("depth", "path").agg(
        F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("n_convs"), F.max("chars").alias("chars"),
        F.first(before).alias("before")).unionByName(roots.groupBy("depth", "path").agg(
            F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("n_convs")), allowMissingColumns=True), "nodes")
    names = named.select("depth", "path", F.struct("depth", "conv_id").alias("id"))
    above = names.select((F.col("depth") + 1).alias("depth"), F.col("path").alias("before"), F.col("id").alias("up"))
    nodes = named.join(above, ["depth", "before"], "left").select(
        F.struct("depth", "conv_id").alias("id"), "up", "n_convs", F.coalesce("chars", F.lit(0)).alias("chars"))
    nodes = written(nodes, "linked")
    children = nodes.filter("up IS NOT NULL").groupBy(F.col("up").alias("id")).agg(F.count(F.lit(1)).alias("n_children"))
    last = found.select("conv_id", "depth", "path").unionByName(roots).groupBy("conv_id").agg(
        F.max(F.struct("depth", "path")).alias("last")).select("conv_id", "last.*")
    ends = last.join(names, ["depth", "path"]).select("conv_id", "id")
    return nodes.join(children, "id", "left").withColumn("n_children", F.coalesce("n_children", F.lit(0))), ends


def _compress(live: DataFrame, values: list[str]) -> tuple[DataFrame, DataFrame]:
    """Take out all nodes with one child; returns the rest and each taken node's ``end`` and sums up to it."""
    below = live.select(F.col("up").alias("id"), F.col("id").alias("end"), *(F.col(f"{v}_link").alias(f"{v}_more") for v in values))
    chain = written(live.filter("n = 1").join(below, "id").select(
        "id", "up", "end", *((F.col(v) + F.col(f"{v}_more")).alias(v) for v in values), *(f"{v}_link" for v in values)), "chain")
    while True:
        ahead = chain.select(F.col("id").alias("end"), F.col("end").alias("next"), *(F.col(v).alias(f"{v}_more") for v in values))
        chain = written(chain.join(ahead, "end", "left").select(
            "id", "up", F.coalesce("next", "end").alias("end"), F.col("next").isNotNull().alias("moved"),
            *((F.col(v) + F.coalesce(f"{v}_more", F.lit(0))).alias(v) for v in values), *(f"{v}_link" for v in values)), "chain")
        if chain.filter("moved").isEmpty():
            break
    tops = chain.join(chain.select(F.col("id").alias("up")), "up", "left_anti").select(
        F.col("end").alias("id"), F.struct("up", *((F.col(v) + F.col(f"{v}_link")).alias(f"{v}_link") for v in values)).alias("top"))
    links = ["up", *(f"{v}_link" for v in values)]
    rest = live.filter("n <> 1").join(tops, "id", "left").withColumns(
        {c: F.when(F.col("top").isNotNull(), F.col(f"top.{c}")).otherwise(F.col(c)) for c in links}).drop("top")
    return rest, chain.select("id", "end", *values)


def subtree_totals(nodes: DataFrame, values: list[str]) -> DataFrame:
    """Sums of ``values`` over the subtree of every node, itself included.

    ``nodes`` has ``id``, ``up`` (null at a root), ``n`` (number of children) and the
    values. Any forest will do; an empty one gives an empty result. While the tree
    shrinks, a node's ``_link`` columns hold the sums of the chain between it and ``up``.
    """
    live = written(nodes.select("id", "up", "n", *values, *(F.lit(0).cast("long").alias(f"{v}_link") for v in values)), "live")
    chains, done = [], []
    while not live.isEmpty():
        if not live.filter("n = 1").isEmpty():
            live, chain = _compress(live, values)
            chains.append((len(done), chain))
        leaves = live.filter("n = 0")
        done.append(leaves.select("id", *values))
        raked = leaves.filter("up IS NOT NULL").groupBy(F.col("up").alias("id")).agg(
            F.count(F.lit(1)).alias("lost"), *(F.sum(F.col(v) + F.col(f"{v}_link")).alias(f"{v}_more") for v in values))
        live = written(live.filter("n > 0").join(raked, "id", "left").select(
            "id", "up", (F.col("n") - F.coalesce("lost", F.lit(0))).alias("n"),
            *((F.col(v) + F.coalesce(f"{v}_more", F.lit(0))).alias(v) for v in values), *(f"{v}_link" for v in values)), "live")
    totals = nodes.select("id", *values).limit(0)
    while done:
        totals = totals.unionByName(done.pop())
        if chains and chains[-1][0] == len(done):
            _, chain = chains.pop()
            totals = written(totals, "totals")
            ends = totals.select(F.col("id").alias("end"), *(F.col(v).alias(f"{v}_end") for v in values))
            totals = totals.unionByName(chain.join(ends, "end").select(
                "id", *((F.col(v) + F.col(f"{v}_end")).alias(v) for v in values)))
    return totals


def _joined_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The ids of each node in a batch of sorted rows as one text, with the first of them."""
    for batch in batches:
        rows = zip(*(column.to_pylist() for column in batch.columns))
        found = [(*node, [row[2] for row in members]) for node, members in groupby(rows, key=lambda row: row[:2])]
        yield pa.RecordBatch.from_pylist([
            {"depth": depth, "first": first, "start": ids[0], "ids": ",".join(map(str, ids))} for depth, first, ids in found],
            pa.schema([("depth", pa.int64()), ("first", pa.int64()), ("start", pa.int64()), ("ids", pa.string())]))


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each node's digest, from its sorted texts of ids, which are not kept."""
    texts = (row for batch in batches for row in zip(*(column.to_pylist() for column in batch.columns)))
    for (depth, first), parts in groupby(texts, key=lambda row: row[:2]):
        digest = hashlib.sha256(next(parts)[3].encode())
        for part in parts:
            digest.update(f",{part[3]}".encode())
        yield pa.RecordBatch.from_arrays([pa.array([depth]), pa.array([first]), pa.array([digest.hexdigest()])],
                                         ["depth", "conv_id", "ends_sha256"])


def end_digests(ends: DataFrame) -> DataFrame:
    """For every node where conversations end, the SHA-256 of their ids in order, joined by commas.

    A digest runs over its ids in order, so one task must see all of a node. Ranges of
    ids are first joined to texts by many tasks, which leaves it little to read where
    very many conversations are equal.
    """
    order = ["depth", "first", "conv_id"]
    texts = ends.select(F.col("id.depth").alias("depth"), F.col("id.conv_id").alias("first"), "conv_id").repartitionByRange(
        *order).sortWithinPartitions(*order).mapInArrow(_joined_ids, "depth long, first long, start long, ids string")
    return texts.repartition("depth", "first").sortWithinPartitions("depth", "first", "start").mapInArrow(
        _digests, "depth long, conv_id long, ends_sha256 string").select(F.struct("depth", "conv_id").alias("id"), "ends_sha256")


def conversation_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per distinct beginning of the conversations in ``turns`` (conv_id, turn, role, text).

    Turns are ordered by ``turn``, null first, equal numbers by a digest of what is said;
    null roles and texts are empty. ``conversations`` names all members, also those without
    turns, which end at the root; left out, it is those in ``turns``. Rows without a conv_id
    belong to no conversation. No conversation gives no row. ``saved_chars`` is what
    computing each node's last text once saves, summed over the node's subtree.
    """
    turns = turns.filter("conv_id IS NOT NULL")
    members = turns if conversations is None else conversations.filter("conv_id IS NOT NULL")
    nodes, ends = trie_nodes(turns, members)
    nodes = written(nodes, "trie")
    totals = subtree_totals(nodes.select("id", "up", F.col("n_children").alias("n"),
                                         F.when(F.col("n_children") == 0, 1).otherwise(0).cast("long").alias("n_leaves"),
                                         ((F.col("n_convs") - 1) * F.col("chars")).alias("saved_chars")),
                            ["n_leaves", "saved_chars"])
    return nodes.join(totals, "id").join(end_digests(ends), "id", "left").select(
        "id.conv_id", "id.depth", F.col("up.conv_id").alias("parent_conv_id"), "n_convs", "n_children", "n_leaves",
        "saved_chars", F.coalesce("ends_sha256", F.lit(NOTHING)).alias("ends_sha256"))
