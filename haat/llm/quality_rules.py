"""Quality rules on text statistics, with robust multivariate outliers.

A text fails the plain rules if it is very short or largely repeats itself. The others are
compared with texts of their own language and source: the minimum covariance
determinant estimates what is usual there from the half of the texts that lie closest
together, and texts far from it in Mahalanobis distance are rejected. All estimates are
made by grouped sums over all texts; no group is gathered in one place.
"""

from __future__ import annotations

from collections.abc import Iterable
from statistics import NormalDist

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from haat.llm.text import map_rows, map_texts, read_table, written

SYMBOLS = "#*$%&|<>"
BLANKS = " \t\n\x0b\x0c\r"
WINDOW = 8
LEAST_WORDS, MOST_REPEATED = 20, 30

# Transformed statistics and the spread below which differences in them mean nothing. Nearly
# all good texts stay below 0.49 in repeated words, so the cutoff of five spreads lies just beyond them.
FLOORS = {"word_length": 0.15, "symbols": 0.05, "capitals": 0.05, "repeated_lines": 0.1, "repeated_words": 0.1,
          "variety": 0.02}
# The closest half of the smallest group then has five texts for each of the six statistics.
SUBSET, STEPS, LEAST_GROUP = 0.5, 8, 60
MOST_DISTANCE = 5.0


def repeated_words(words: list[bytes], window: int = WINDOW) -> int:
    """Words inside runs of ``window`` words that occur more than once in the text."""
    if len(words) <= window:
        return 0
    numbers: dict[bytes, int] = {}
    names = np.fromiter((numbers.setdefault(word, len(numbers)) for word in words), np.int64, len(words))
    # Names of runs of 1, 2, 4 and 8 words: equal only where the words are.
    width = 1
    while width < window:
        step = min(width, window - width)
        names = np.unique(names[:-step] * len(words) + names[step:], return_inverse=True)[1]
        width += step
    again = np.bincount(names)[names] > 1
    if not again.any():
        return 0
    edges = np.zeros(len(words) + 1, np.int64)
    edges[:-window] += again
    edges[window:] -= again
    return int((np.cumsum(edges) > 0).sum())


def text_statistics(text: str) -> tuple[int, int, int, int, int, int, int]:
    """Words, their characters, symbols, repeated lines, repeated words, capitals and different words of a text."""
    words = text.encode().split()
    lines = [line for line in text.split("\n") if line.strip(BLANKS)]
    capitals = sum(map(text.count, "ABCDEFGHIJKLMNOPQRSTUVWXYZ"))
    return (len(words), len(text) - sum(map(text.count, BLANKS)), sum(map(text.count, SYMBOLS)),
            len(lines) - len(set(lines)), repeated_words(words), capitals, len(set(words)))


def _vector() -> list[Column]:
    """The transformed statistics: shares drawn towards a usual value where a text is too short to tell."""
    share = lambda part, whole, usual, weight: (F.col(part) + usual * weight) / (F.col(whole) + weight)
    return [
        F.log(share("word_chars", "n_words", 5.0, 20.0)).alias("word_length"),
        F.sqrt(share("n_symbols", "word_chars", 0.0, 50.0)).alias("symbols"),
        F.sqrt(share("n_capitals", "word_chars", 0.03, 50.0)).alias("capitals"),
        F.sqrt(share("n_dup_lines", "n_words", 0.0, 20.0)).alias("repeated_lines"),
        F.sqrt(share("n_repeat_words", "n_words", 0.0, 20.0)).alias("repeated_words"),
        (F.log(share("n_different", "n_words", 1.0, 20.0)) / F.log(F.col("n_words") + 20)).alias("variety"),
    ]


def _distance(size: int) -> Column:
    """Squared Mahalanobis distance of the vector ``x`` from ``center`` under ``inverse``."""
    gap = [F.col("x")[i] - F.col("center")[i] for i in range(size)]
    return sum(((1 if i == j else 2) * gap[i] * gap[j] * F.col("inverse")[i * size + j]
                for i in range(size) for j in range(i, size)), F.lit(0.0))


def _shapes(rows: Iterable[dict], floors: np.ndarray, share: float) -> Iterable[tuple]:
    """Center and inverse covariance of each group from its sums over the closest texts."""
    size = len(floors)
    # Cutting at a share of the distances makes the spread look smaller; Wilson and
    # Hilferty's approximation of chi-squared quantiles gives the factor that undoes it.
    normal, grid = NormalDist(), (np.arange(2000) + 0.5) / 2000
    squares = size * (1 - 2 / (9 * size) + np.array([normal.inv_cdf(p) for p in grid]) * (2 / (9 * size)) ** 0.5) ** 3
    factor = size / squares[grid <= share].mean()
    for row in rows:
        center = np.array(row["sums"]) / row["n"]
        products = np.zeros((size, size))
        products[np.triu_indices(size)] = np.array(row["products"]) / row["n"]
        spread = products + np.triu(products, 1).T - np.outer(center, center)
        inverse = np.linalg.inv(factor * spread + np.diag(floors ** 2))
        yield row["group"], center.tolist(), inverse.ravel().tolist()


def robust_distances(vectors: DataFrame, floors: list[float], share: float = SUBSET, steps: int = STEPS) -> DataFrame:
    """Add ``distance`` of the vector ``x`` from what is usual in its ``group``.

    Minimum covariance determinant by concentration steps: starting from the
    medians, each step takes the ``share`` of a group's vectors that are closest and
    estimates center and covariance from them, which never raises the determinant.
    ``floors`` are added to the covariance, so constant statistics do no harm.
    """
    size = len(floors)
    start = [1.0 / floors[i] ** 2 if i == j else 0.0 for i in range(size) for j in range(size)]
    shapes = vectors.groupBy("group").agg(F.array(*(F.percentile_approx(F.col("x")[i], 0.5, 1000) for i in range(size)))
                                          .alias("center")).withColumn("inverse", F.array(*map(F.lit, start)))
    for _ in range(steps):
        judged = vectors.join(written(shapes, "shapes"), "group").select("group", "x", _distance(size).alias("distance"))
        limits = judged.groupBy("group").agg(F.percentile_approx("distance", share, 1000).alias("limit"))
        sums = judged.join(written(limits, "limits"), "group").filter("distance <= limit").groupBy("group").agg(
            F.count(F.lit(1)).alias("n"), F.array(*(F.sum(F.col("x")[i]) for i in range(size))).alias("sums"),
            F.array(*(F.sum(F.col("x")[i] * F.col("x")[j]) for i in range(size) for j in range(i, size)))
            .alias("products"))
        spread = np.array(floors)
        shapes = map_rows(sums, "group string, center array<double>, inverse array<double>",
                          lambda spread=spread: lambda rows: _shapes(rows, spread, share))
    return vectors.join(written(shapes, "shapes"), "group").withColumn("distance", F.sqrt(_distance(size))).drop(
        "center", "inverse")


def judge_quality(docs: DataFrame, most_distance: float = MOST_DISTANCE) -> DataFrame:
    """Statistics of every text, whether the plain rules reject it, and whether it is kept.

    ``docs`` has doc_id, text, lang and source; other columns are ignored. Groups of fewer
    than ``LEAST_GROUP`` texts, too few to estimate six statistics from, are judged together
    with the other small ones of their language, and if those are few, with all other
    small ones. Null languages and sources form groups of their own. Null texts count as empty, and repeated rows are kept.
    """
    counted = written(map_texts(
        docs.select("doc_id", "lang", "source", "text"),
        "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, n_capitals long, "
        "n_different long", lambda: lambda texts: map(text_statistics, texts)), "statistics")
    failed = (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED * F.col("n_words"))
    counted = counted.withColumn("base_failed", failed)


    # Small groups are pooled by language, and what is small even then in one last pool.
    groups = counted.groupBy("lang", "source").agg(F.count(F.lit(1)).alias("n"))
    pool = lambda column, *names: F.sum(column).over(Window.partitionBy(*names))
    small = F.when(F.col("n") < LEAST_GROUP, F.col("n")).otherwise(0)
    groups = groups.withColumn("pooled", pool(small, "lang")).select(
        F.col("lang").alias("of_lang"), F.col("source").alias("of_source"),
        F.when(F.col("n") >= LEAST_GROUP, F.to_json(F.struct("lang", "source")))
        .when(F.col("pooled") >= LEAST_GROUP, F.to_json(F.struct("lang"))).otherwise("rest").alias("group"))
    vectors = counted.join(written(groups, "groups"), F.col("lang").eqNullSafe(F.col("of_lang"))
                           & F.col("source").eqNullSafe(F.col("of_source"))).withColumn("x", F.array(*_vector()))
    return robust_distances(written(vectors, "vectors"), list(FLOORS.values())).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
        (~F.col("base_failed") & (F.col("distance") <= most_distance)).alias("kept"), "distance")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Plain rules and robust outliers applied to all documents."""
    return judge_quality(read_table(spark, folder, "documents"))
