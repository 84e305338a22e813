"""Exact duplicates of whole texts by deterministic block naming.

Texts are cut into blocks of a fixed size. Sorting the different blocks gives each
an integer name; then adjacent names are paired and the different pairs are named the
same way, until one name stands for each whole text. Names are equal only if the
texts are. No text is compared with another, and after the first naming only integers
move between machines.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from haat.llm.text import plain_text, read_table, take_rows, with_row_ids, written

BLOCK = 16_384
BLANKS = r"[\x20\x09-\x0D]+"


def normalized_text() -> Column:
    """The text with every run of white space replaced by one space; null counts as empty."""
    return F.regexp_replace(plain_text(), BLANKS, " ")


def route(block: Column) -> Column:
    """The hash that brings equal blocks together. Different blocks may share it."""
    return F.xxhash64(block)


def _blocks(text: Column) -> Column:
    last = F.floor(F.greatest(F.length(text) - 1, F.lit(0)) / BLOCK).cast("int")
    return F.transform(F.sequence(F.lit(0), last), lambda i: F.substring(text, i * BLOCK + 1, F.lit(BLOCK)))


def name_blocks(texts: DataFrame) -> DataFrame:
    """Integer names of all different blocks of ``normal``, in the order of hash and block.

    ``block`` is null where the hash alone tells the block from all others.
    """
    blocks = texts.select(F.explode(_blocks(F.col("normal"))).alias("block"))
    found = blocks.groupBy(route(F.col("block")).alias("hash")).agg(F.array_sort(F.collect_set("block")).alias("same"))
    return written(
        found.sortWithinPartitions("hash")
        .select("hash", F.explode("same").alias("block"), (F.size("same") > 1).alias("clash"))
        .select("hash", F.monotonically_increasing_id().alias("name"), F.when(F.col("clash"), F.col("block"))
                .alias("block")), "block-names")


def _name_pairs(pairs: DataFrame) -> DataFrame:
    """Integer names of all different pairs ``left``, ``right``, in their order."""
    return written(pairs.select("left", "right").distinct().sortWithinPartitions("left", "right").withColumn(
        "name", F.monotonically_increasing_id()), "pair-names")


def identify_texts(docs: DataFrame) -> DataFrame:
    """One row per document with ``row``, doc_id, text_sha256, and ``blocks`` and ``name``, equal for equal texts only."""
    texts = docs.select("doc_id", normalized_text().alias("normal"))
    names = name_blocks(texts)
    clashes = written(names.filter(F.col("block").isNotNull()), "clashes").withColumnRenamed("name", "own")
    placed = (
        texts.select(F.monotonically_increasing_id().alias("row"), "doc_id",
                     F.sha2("normal", 256).alias("text_sha256"), _blocks(F.col("normal")).alias("all"))
        .select("row", "doc_id", "text_sha256", F.size("all").alias("blocks"), F.posexplode("all").alias("at", "block"))
        .withColumn("hash", route(F.col("block"))))
    # Blocks that share a hash are told apart by their text; there are next to none, so this join moves nothing.
    placed = written(placed.join(clashes, ["hash", "block"], "left").drop("block"), "blocks")
    named = placed.join(names.filter(F.col("block").isNull()).drop("block"), "hash", "left").withColumn(
        "name", F.coalesce("own", "name")).drop("hash", "own")

    most = placed.agg(F.max("blocks")).first()[0] or 1
    parts, width = named.filter("blocks > 1").select("row", "at", "name"), 1
    while width < most:
        half = lambda odd: F.max(F.when(F.col("at") % 2 == odd, F.col("name")))
        pairs = parts.groupBy("row", F.floor(F.col("at") / 2).alias("pair")).agg(
            half(0).alias("left"), F.coalesce(half(1), F.lit(-1)).alias("right"))
        parts = pairs.join(_name_pairs(pairs), ["left", "right"]).select("row", F.col("pair").alias("at"), "name")
        width *= 2
    first = named.filter("at = 0").drop("at")
    long = first.filter("blocks > 1").drop("name").join(parts.select("row", "name"), "row")
    return first.filter("blocks = 1").unionByName(long)


def group_copies(docs: DataFrame) -> DataFrame:
    """For every document the copy that stays, and how many copies there are.

    Result: doc_id, keep_id, group_size, kept, text_sha256. Of equal texts the one
    with the smallest doc_id stays, null ids last; of rows repeated with that id,
    one stays. Null and empty texts are equal. Other columns are ignored.
    """
    known = written(identify_texts(docs), "identities")
    groups = written(known.groupBy("blocks", "name").agg(
        F.min(F.struct(F.col("doc_id").isNull(), F.col("doc_id").alias("keep_id"), F.col("row").alias("keep_row")))
        .alias("first"), F.count(F.lit(1)).alias("group_size")).filter("group_size > 1"), "copies")
    joined = known.join(groups, ["blocks", "name"], "left")
    alone = F.col("group_size").isNull()
    return joined.select(
        "doc_id", F.when(alone, F.col("doc_id")).otherwise(F.col("first.keep_id")).alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
        (alone | (F.col("row") == F.col("first.keep_row"))).alias("kept"), "text_sha256")


def drop_copies(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` without exact copies, all columns kept."""
    kept = group_copies(with_row_ids(docs)).filter("kept")
    return take_rows(docs, kept.select("doc_id.row")).select("whole.*")


def document_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Exact copies among all documents, white space aside."""
    return group_copies(read_table(spark, folder, "documents"))
