"""Near duplicates by SimHash fingerprints, found with an index of byte positions.

Two 64-bit fingerprints that differ in at most ``d`` bits agree in at least ``8 - d``
of their eight bytes. Lists of single bytes would each hold a 256th of the corpus, so
the index keeps the bytes at several positions together as one key, with just enough
sets of positions that any pair with the guaranteed matches meets under one. Pairs
that meet have their shared bytes counted, and the bits of those with enough are
compared.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from haat.llm.text import map_rows, map_texts, read_table, take_rows, with_row_ids, written

SHINGLE, MOST_BITS, SEED = 4, 4, 42
KEY_BYTES = 3
UNIT = 4096
HASHES_AT_ONCE = 65_536


def fingerprint(text: str, shingle: int = SHINGLE) -> int:
    """The SimHash of a text's word shingles as a signed 64-bit integer.

    A bit is set if it is set in over half of the shingles' hashes. A text with
    fewer words than a shingle is one shingle; one without words gives zero.
    """
    # On bytes, lower() and split() know ASCII letters and white space only.
    words = text.encode().lower().split()
    if not words:
        return 0
    total, ones = max(1, len(words) - shingle + 1), np.zeros(64, np.int64)
    for at in range(0, total, HASHES_AT_ONCE):
        hashes = [xxhash.xxh64_intdigest(b" ".join(words[i:i + shingle]), SEED)
                  for i in range(at, min(at + HASHES_AT_ONCE, total))]
        ones += np.unpackbits(np.array(hashes, ">u8").view(np.uint8).reshape(-1, 8), axis=1).sum(0, dtype=np.int64)
    return int.from_bytes(np.packbits(ones * 2 > total).tobytes(), "big", signed=True)


def position_sets(shared: int, width: int) -> list[tuple[int, ...]]:
    """Sets of ``width`` byte positions, at least one of them inside any ``shared`` positions."""
    left, chosen = set(combinations(range(8), shared)), []
    while left:
        best = max(combinations(range(8), width), key=lambda c: sum(set(c) <= set(x) for x in left))
        chosen.append(best)
        left = {x for x in left if not set(best) <= set(x)}
    return chosen


def near_links(values: list[int], most_bits: int = MOST_BITS) -> Iterator[tuple[int, int]]:
    """Links that join all fingerprints of a list that are connected by steps of ``most_bits`` bits.

    At most one link per fingerprint: what is already connected is not linked again.
    """
    left, todo = np.array(values, np.int64), []
    while len(left):
        if todo:
            here = todo.pop()
        else:
            here, left = left[0], left[1:]
        differ = left ^ here
        near = (differ.view(np.uint8).reshape(-1, 8) == 0).sum(1) >= 8 - most_bits
        near[near] = np.bitwise_count(differ[near].view(np.uint64)) <= most_bits
        for other in left[near]:
            yield int(here), int(other)
        todo.extend(left[near])
        left = left[~near]


def link_fingerprints(prints: DataFrame, most_bits: int = MOST_BITS) -> DataFrame:
    """Links ``a``, ``b`` between different values of ``fingerprint`` that connect all near ones.

    A key with many fingerprints is dealt into parts, and every two parts are
    searched together in a unit of their own, so that no task holds a whole key.
    """
    masks = [sum(255 << 8 * i for i in c) for c in position_sets(8 - most_bits, min(KEY_BYTES, 8 - most_bits))]
    masks = [m - (1 << 64) if m >> 63 else m for m in masks]
    postings = prints.select("fingerprint", F.posexplode(F.array(*(
        F.col("fingerprint").bitwiseAND(F.lit(m).cast("long")) for m in masks))).alias("set", "bytes"))
    keys = written(postings.groupBy("set", "bytes").agg(F.count(F.lit(1)).alias("n")).filter("n > 1").select(
        "set", "bytes", F.ceil(F.col("n") / UNIT).cast("int").alias("parts")), "keys")
    own = F.pmod(F.xxhash64("fingerprint"), F.col("parts")).cast("int")
    pairs = F.transform(F.sequence(F.lit(0), F.col("parts") - 1), lambda other: F.struct(
        F.least(own, other).alias("i"), F.greatest(own, other).alias("j")))
    units = postings.join(keys, ["set", "bytes"]).select("set", "bytes", "fingerprint", F.explode(pairs).alias("unit"))
    gathered = units.groupBy("set", "bytes", "unit").agg(F.collect_list("fingerprint").alias("values"))

    def start():
        return lambda rows: (link for row in rows for link in near_links(row["values"], most_bits))

    return map_rows(gathered.select("values"), "a long, b long", start).distinct()


def connect(links: DataFrame) -> DataFrame:
    """The smallest value connected to each linked value: ``node``, ``root``.

    Larger neighbours, then smaller ones, are moved to the smallest neighbour of
    each node until every node hangs on its root.
    """
    edges = written(links.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root")), "links")
    before = None
    while True:
        state = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("node", "root").cast("decimal(38,0)"))).first()
        if state == before:
            return edges
        before = state
        both = edges.unionByName(edges.select(F.col("root").alias("node"), F.col("node").alias("root")))
        lowest = written(both.groupBy("node").agg(F.least("node", F.min("root")).alias("low")), "lowest")
        large = written(both.join(lowest, "node").filter("root > node").select(
            F.col("root").alias("node"), F.col("low").alias("root")).distinct(), "large")
        lowest = large.groupBy("node").agg(F.min("root").alias("low"))
        small = large.join(lowest, "node").filter("root > low").select(F.col("root").alias("node"), F.col("low").alias("root"))
        edges = written(small.unionByName(lowest.withColumnRenamed("low", "root")).distinct(), "small")


def group_near_copies(docs: DataFrame, shingle: int = SHINGLE, most_bits: int = MOST_BITS) -> DataFrame:
    """Fingerprint of every document and the smallest doc_id that it is linked to, itself included.

    Result: doc_id, fingerprint (long), component_id. Null texts count as empty,
    and all texts without words have fingerprint zero. Null ids are never the
    smallest unless a group has no other. Repeated rows are kept row for row;
    other columns are ignored.
    """
    marked = written(map_texts(
        docs.select("doc_id", "text"), "fingerprint long",
        lambda: lambda texts: ((fingerprint(text, shingle),) for text in texts)), "fingerprints")
    prints = written(marked.groupBy("fingerprint").agg(F.min("doc_id").alias("first")), "distinct")
    roots = connect(link_fingerprints(prints, most_bits)).withColumnRenamed("node", "fingerprint")
    rooted = written(prints.join(roots, "fingerprint", "left").withColumn("root", F.coalesce("root", "fingerprint")), "roots")
    lowest = written(rooted.groupBy("root").agg(F.min("first").alias("component_id")), "components")
    groups = written(rooted.join(lowest, "root").select("fingerprint", "component_id"), "groups")
    return marked.join(groups, "fingerprint").select("doc_id", "fingerprint", "component_id")


def drop_near_copies(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` with one document of each group of near copies, all columns kept."""
    groups = group_near_copies(with_row_ids(docs))
    return take_rows(docs, groups.filter("doc_id = component_id").select("doc_id.row").distinct()).select("whole.*")


def document_near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of near copies among all documents."""
    return group_near_copies(read_table(spark, folder, "documents")).withColumn(
        "fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0"))
