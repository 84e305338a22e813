"""Importance resampling of documents towards the distribution of a target corpus.

Runs of one to three words are hashed into a fixed number of buckets. A bucket's gain
is how much likelier it is in the target than in the documents, and a document's weight
is the sum over its runs. With Gumbel noise added, the highest scores are a draw without
replacement in proportion to the weights. The lowest score drawn is found by bisecting
the range of scores with exact counts over the stored scores, so nothing is sorted but
the drawn rows, which are ranked in ranges of scores.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterable, Iterator
from itertools import chain
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from haat.llm.text import map_rows, read_table, written

BUCKETS = 10_000
LEAST_WORDS = 20
PERCENT = 5
SEED = 42
# Thresholds counted by one job: four halvings of the range at once.
CUTS = 15
# Bytes of words in lower case; all others separate words.
WORD_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32 for b in range(256))


def run_hashes(text: bytes | None) -> tuple[int, list[list[int]]]:
    """The number of words, and the CRC-32 of all runs of one, two and three words, joined by spaces."""
    words = (text or b"").translate(WORD_BYTES).split()
    spaced = [b" " + word for word in words[1:]]
    one = list(map(crc32, words))
    two = list(map(crc32, spaced, one))
    return len(words), [one, two, list(map(crc32, spaced[1:], two))]


def buckets_of(hashes: Iterable[list[int]]) -> np.ndarray:
    return np.fromiter(chain.from_iterable(hashes), np.uint32) % BUCKETS


def bucket_counts(df: DataFrame) -> np.ndarray:
    """How many runs of all texts fall into each bucket. Tasks send sums, so the driver gets one row per bucket."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(BUCKETS, np.int64)
        for batch in batches:
            for text in batch.column(0):
                counts += np.bincount(buckets_of(run_hashes(text.as_py())[1]), minlength=BUCKETS)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(BUCKETS)), pa.array(counts)], ["bucket", "n"])

    sums = df.select(F.col("text").cast("binary")).mapInArrow(run, "bucket long, n long").groupBy("bucket").agg(F.sum("n"))
    out = np.zeros(BUCKETS, np.int64)
    for bucket, n in sums.collect():
        out[bucket] = n
    return out


def bucket_gains(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio of each bucket's smoothed shares, rounded down."""
    all_source, all_target = int(source.sum()), int(target.sum())
    return np.array([math.floor(1000 * math.log((t + 1) * (all_source + BUCKETS) / ((s + 1) * (all_target + BUCKETS))))
                     for s, t in zip(source.tolist(), target.tolist())], np.int64)


def noise(doc_id: int | None, seed: int = SEED) -> int:
    """Thousandths of Gumbel noise drawn from the document's id, the same in every run."""
    drawn = int(hashlib.sha256(f"{seed}:{doc_id}".encode()).hexdigest()[:8], 16)
    return math.floor(-1000 * math.log(-math.log((drawn + 0.5) / 4294967296)))


def score_documents(docs: DataFrame, gains: np.ndarray) -> DataFrame:
    """doc_id, n_words, n_features, weight and score of every document."""
    def start():
        def work(rows):
            for row in rows:
                n_words, hashes = run_hashes(row["text"])
                weight = int(gains[buckets_of(hashes)].sum())
                yield row["doc_id"], n_words, sum(map(len, hashes)), weight, weight + noise(row["doc_id"])

        return work

    return map_rows(docs.select("doc_id", F.col("text").cast("binary")),
                    "doc_id long, n_words long, n_features long, weight long, score long", start)


def last_drawn(df: DataFrame, value: str, n: int, low: int, high: int) -> int:
    """The least number in ``low`` to ``high`` that at least ``n`` rows' values do not exceed, by exact counts.

    Every job counts the rows below several cuts through the range that is left, so the
    stored values are read once for each four halvings.
    """
    while low < high:
        cuts = sorted({low + (high - low) * i // (CUTS + 1) for i in range(1, CUTS + 1)})
        counts = df.agg(*(F.count(F.when(F.col(value) <= cut, 1)) for cut in cuts)).first()
        enough = [cut for cut, count in zip(cuts, counts) if count >= n]
        short = [cut for cut, count in zip(cuts, counts) if count < n]
        low, high = max([low, *(cut + 1 for cut in short)]), min([high, *enough])
    return low


def draw_highest(scores: DataFrame, n: int) -> DataFrame:
    """The ``n`` rows of stored ``scores`` with the highest score, ties to the smaller doc_id, ranked from 1."""
    fallen = scores.withColumn("fallen", -F.col("score"))
    low, high = fallen.agg(F.min("fallen"), F.max("fallen")).first()
    cut = last_drawn(fallen, "fallen", n, low, high)
    tied = fallen.filter(F.col("fallen") == cut)
    above, (named, first, last) = fallen.filter(F.col("fallen") < cut).count(), tied.agg(
        F.count("doc_id"), F.min("doc_id"), F.max("doc_id")).first()
    rest = n - above
    drawn = F.col("fallen") < cut
    if named >= rest:
        drawn = drawn | ((F.col("fallen") == cut) & (F.col("doc_id") <= last_drawn(tied, "doc_id", rest, first, last)))
    else:
        drawn = drawn | (F.col("fallen") == cut)
    # Equal rows at the cutoff can be a few too many; their ranks tell which to leave out.
    return ranked(fallen.filter(drawn), [F.col("fallen").asc(), F.col("doc_id").asc_nulls_last()]).filter(
        F.col("rank") <= n).drop("fallen")


def ranked(df: DataFrame, order: list[Column]) -> DataFrame:
    """Add ``rank``: places within ranges of the order, after the rows of all earlier ranges."""
    rows = written(df.repartitionByRange(*order).sortWithinPartitions(*order).select(
        "*", F.spark_partition_id().alias("part"), F.monotonically_increasing_id().alias("at")), "drawn")
    starts = rows.groupBy("part").agg(F.min("at").alias("start"), F.count(F.lit(1)).alias("n")).select(
        "part", "start", F.coalesce(F.sum("n").over(
            Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("before"))
    return rows.join(starts, "part").withColumn("rank", F.col("before") + F.col("at") - F.col("start") + 1).drop(
        "part", "at", "start", "before")


def resample(docs: DataFrame, target: DataFrame, percent: int = PERCENT) -> DataFrame:
    """Score all of ``docs`` (doc_id, text) by likeness to ``target`` (text) and draw ``percent`` of the longer ones.

    Returns doc_id, n_features, weight, score and rank, one row per document; rank is
    null where a document isn't drawn. Only documents of at least 20 words can be.
    Null texts have no words; a null doc_id has the noise of the text "None" and comes
    last among ties; repeated rows are scored alike and drawn one by one.
    """
    gains = bucket_gains(bucket_counts(docs), bucket_counts(target))
    scores = written(score_documents(docs, gains).withColumn("row", F.monotonically_increasing_id()), "scores")
    fit = scores.filter(F.col("n_words") >= LEAST_WORDS)
    n = fit.count() * percent // 100
    drawn = draw_highest(fit, n) if n else fit.limit(0).withColumn("rank", F.lit(None).cast("long"))
    return scores.join(drawn.select("row", "rank"), "row", "left").select("doc_id", "n_features", "weight", "score", "rank")


def document_draw(spark: SparkSession, folder: str) -> DataFrame:
    """Draw the documents most like the benchmark texts."""
    return resample(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
