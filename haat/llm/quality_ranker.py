"""A quality score learned from preferences between documents.

Labels say which documents are good. Each pair of a good and a bad one is a preference,
and the Bradley-Terry model gives every document a strength such that the probability
of a preference is the logistic function of the difference in strength. Strengths are a
weighted sum of text statistics, so learning is logistic regression on differences.
Every pair counts: documents of nearly equal strength are summed up first, and their
sums are compared. A quantile of the learned strengths separates what to keep.
"""

from __future__ import annotations

import math
from functools import reduce
from operator import add, eq

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from haat.llm.text import map_texts, read_table, written
from haat.operators.relational import global_rank

PENALTY = 1e-3
STEPS = 20  # a unit of strength is told apart in so many steps
WIDEST = 50  # strengths this far from the mean are certain to win or lose
ACCEPT = 0.3

_BYTES = np.arange(256)
_CHARACTER = np.isin(_BYTES, np.arange(0x80, 0xC0), invert=True)  # all but continuation bytes
_BLANK = np.isin(_BYTES, list(b" \t\n\x0b\x0c\r"))
_CAPITAL = np.isin(_BYTES, np.arange(ord("A"), ord("Z") + 1))
_DIGIT = np.isin(_BYTES, np.arange(ord("0"), ord("9") + 1))
_POINT = np.isin(_BYTES, list(b".,;:'\"()-?"))
_ODD = (_BYTES < 128) & ~_BLANK & ~_CAPITAL & ~_DIGIT & ~_POINT & ~np.isin(_BYTES, np.arange(ord("a"), ord("z") + 1))
_CLASSES = np.stack([_CHARACTER & ~_BLANK, _CAPITAL, _DIGIT, _POINT, _ODD], axis=1).astype(np.int64)


def features(text: str) -> list[float]:
    """Statistics of a text that do not depend on its length, drawn to usual values where it is short."""
    data = text.encode()
    words = data.split()
    n, counts = len(words), np.bincount(np.frombuffer(data, np.uint8), minlength=256) @ _CLASSES
    letters, capitals, digits, points, odd = counts.tolist()
    share = lambda part, whole, usual, weight: (part + usual * weight) / (whole + weight)
    return [
        math.log(share(letters, n, 5.2, 20)),
        math.sqrt(share(capitals, letters, 0.03, 50)),
        math.sqrt(share(digits, letters, 0.0, 50)),
        math.sqrt(share(points, letters, 0.03, 50)),
        math.sqrt(share(odd, letters, 0.0, 50)),
        share(sum(map(eq, words, words[1:])), n, 0.0, 20),
        math.log(share(len(set(words)), n, 1.0, 20)) / math.log(n + 20),
    ]


def measure(docs: DataFrame, keep_text: bool = False) -> DataFrame:
    """Add the statistics of each text as the array ``x``."""
    return map_texts(docs, "x array<double>", lambda: lambda texts: ((features(text),) for text in texts), keep_text)


def strength(weights: np.ndarray) -> Column:
    """The weighted sum of a document's statistics."""
    return reduce(add, (F.lit(float(weight)) * F.col("x")[i] for i, weight in enumerate(weights)))


def _sums(known: DataFrame, weights: np.ndarray, middle: float) -> dict[bool, np.ndarray]:
    """For good and bad documents, one matrix per step of strength: all products of two statistics, or of one and 1, summed."""
    size = len(weights) + 1
    values = [*(F.col("x")[i] for i in range(size - 1)), F.lit(1.0)]
    pairs = [(i, j) for i in range(size) for j in range(i, size)]
    place = F.round(F.greatest(F.least(strength(weights) - middle, F.lit(WIDEST)), F.lit(-WIDEST)) * STEPS)
    rows = known.groupBy("good", place.alias("place")).agg(*(
        F.sum(values[i] * values[j]).alias(f"p{i}_{j}") for i, j in pairs)).orderBy("good", "place").collect()
    out = {}
    for good in (True, False):
        chosen = [row[2:] for row in rows if row["good"] == good]
        out[good] = np.zeros((len(chosen), size, size))
        for (i, j), column in zip(pairs, zip(*chosen)):
            out[good][:, i, j] = out[good][:, j, i] = column
    return out


def learn_strengths(known: DataFrame) -> tuple[np.ndarray, float]:
    """Weights of the statistics and the strength that separates good from bad.

    ``known`` has the columns ``x`` and ``good``. Every good document is compared with
    every bad one. The threshold lies halfway between the quantiles of all strengths
    just below and just above the share of bad documents. Without documents of both
    kinds nothing can be learned: all strengths are then equal and above the threshold.
    """
    weights = np.zeros(len(features("")))
    sums = _sums(known, weights, 0.0)
    if not len(sums[True]) or not len(sums[False]):
        return weights, -1.0
    total = (sums[True] + sums[False])[0]
    n = total[-1, -1]
    mean = total[:-1, -1] / n
    scale = np.sqrt(np.maximum(np.diag(total)[:-1] / n - mean ** 2, 0)) + 1e-3
    # Takes a document's statistics and 1 to its standardized statistics and 1.
    standard = np.diag([*(1 / scale), 1.0])
    standard[:-1, -1] = -mean / scale
    for _ in range(30):  # Newton's method on the penalized logistic loss
        good, bad = (standard @ sums[kind] @ standard.T for kind in (True, False))
        (n_good, x_good), (n_bad, x_bad) = ((part[:, -1, -1], part[:, :-1, -1]) for part in (good, bad))
        pairs = n_good.sum() * n_bad.sum()
        gaps = (x_good @ weights / n_good)[:, None] - x_bad @ weights / n_bad
        chance = 1 / (1 + np.exp(-np.clip(gaps, -30, 30)))
        slope = (x_good.T @ ((chance - 1) @ n_bad) - x_bad.T @ ((chance - 1).T @ n_good)) / pairs + PENALTY * weights
        doubt = chance * (1 - chance)
        both = x_good.T @ doubt @ x_bad
        curve = (np.tensordot(doubt @ n_bad, good[:, :-1, :-1], 1) + np.tensordot(doubt.T @ n_good, bad[:, :-1, :-1], 1)
                 - both - both.T) / pairs + PENALTY * np.eye(len(weights))
        step = np.linalg.solve(curve, slope)
        weights = weights - step
        if np.abs(step).max() < 1e-3:
            break
        sums = _sums(known, weights / scale, float(mean @ (weights / scale)))
    # Sums differ in their last digits with the order of rows; rounded weights do not.
    weights = np.round(weights / scale, 6)
    share = sums[False][:, -1, -1].sum() / n
    places = [(n - 1) * q for q in (share * 0.95, share + (1 - share) * 0.05)]
    wanted = [1 + int(at) + more for at in places for more in (0, 1)]
    ranked = global_rank(known.select(strength(weights).alias("strength")), ["strength"])
    found = {row["position"]: row["strength"] for row in ranked.filter(F.col("position").isin(wanted)).collect()}
    low = [found[1 + int(at)] for at in places]
    high = [found.get(2 + int(at), value) for at, value in zip(places, low)]
    below, above = (a + (b - a) * (at % 1) for a, b, at in zip(low, high, places))
    return weights, float((below + above) / 2)


def train_ranker(measured: DataFrame, labels: DataFrame) -> tuple[np.ndarray, float]:
    """Learn from all labelled documents that are not held out; ``measured`` has their doc_id and ``x``.

    Rows with a null id or quality teach nothing; of a repeated id one label and one text count.
    """
    given = labels.filter(~held_out() & F.col("quality").isNotNull()).groupBy("doc_id").agg(F.min("quality").alias("quality"))
    known = measured.select("doc_id", "x").join(given, "doc_id").groupBy("doc_id").agg(
        F.min("x").alias("x"), (F.min("quality") == 1).alias("good"))
    return learn_strengths(written(known.select("x", "good"), "labelled"))


def held_out():
    """Whether a document is kept from learning, by a checksum of its id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5, F.lit(0)) == 0


def score_quality(measured: DataFrame, weights: np.ndarray, threshold: float) -> DataFrame:
    """Turn ``x`` into ``score`` from 0 to 1, which is ``ACCEPT`` at the threshold and rises with strength."""
    shifted = strength(weights) + (math.log(ACCEPT / (1 - ACCEPT)) - threshold)
    return measured.withColumn("score", 1 / (1 + F.exp(-F.greatest(F.least(shifted, F.lit(30.0)), F.lit(-30.0))))).drop("x")


def drop_poor(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose score is accepted, all columns kept."""
    model = train_ranker(measure(docs.select("doc_id", "text")), labels)
    # Under a prefix, no column of the documents can clash with the score.
    own = docs.toDF(*(name if name == "text" else f"own_{name}" for name in docs.columns))
    kept = score_quality(measure(own, keep_text=True), *model).filter(F.col("score") >= ACCEPT)
    return kept.select(*own.columns).toDF(*docs.columns)


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score and verdict of every document, learned from the labels that are not held out.

    Null texts count as empty; repeated rows are kept row for row.
    """
    docs = read_table(spark, folder, "documents").select("doc_id", held_out().alias("held_out"), "text")
    measured = written(measure(docs), "measured")
    model = train_ranker(measured, read_table(spark, folder, "labels"))
    return score_quality(measured, *model).withColumn("predicted", (F.col("score") >= ACCEPT).cast("int"))
