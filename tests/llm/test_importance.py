"""Importance resampling against a plain version that sorts all documents."""

from __future__ import annotations

import hashlib
import math
import random
import re
from collections import Counter
from zlib import crc32

import pytest

from haat.llm import importance


def features(text):
    lower = re.sub("[A-Z]", lambda m: m.group().lower(), text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)
    runs = [" ".join(words[i:i + n]) for n in (1, 2, 3) for i in range(len(words) - n + 1)]
    return len(words), [crc32(run.encode()) % 10_000 for run in runs]


def brute(docs, target, percent):
    """Every row's (doc_id, n_features, weight, score, rank) by definition."""
    source, wanted = (Counter(b for text in texts for b in features(text)[1]) for texts in ([t for _, t in docs], target))
    every, all_wanted = sum(source.values()), sum(wanted.values())
    rows = []
    for doc_id, text in docs:
        n_words, buckets = features(text)
        weight = sum(math.floor(1000 * math.log((wanted[b] + 1) * (every + 10_000) / ((source[b] + 1) * (all_wanted + 10_000))))
                     for b in buckets)
        h = int(hashlib.sha256(f"42:{doc_id}".encode()).hexdigest()[:8], 16)
        rows.append([doc_id, len(buckets), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296))), n_words])
    fit = sorted((row for row in rows if row[4] >= 20), key=lambda row: (-row[3], math.inf if row[0] is None else row[0]))
    ranks = {id(row): rank for rank, row in enumerate(fit[:percent * len(fit) // 100], start=1)}
    return Counter((*row[:4], ranks.get(id(row))) for row in rows)


@pytest.mark.parametrize("percent", [5, 50, 100])
def test_draw_is_that_of_a_full_sort(spark, percent):
    """Made-up texts with repeated rows, null ids and texts, capitals, accents and digits."""
    draw = random.Random(percent)
    words = ["River", "stone-wall", "é", "Ünder", "x1", "the", "of", " ", "..."]
    docs = [(draw.choice([i, i, i, None]), " ".join(draw.choices(words, k=draw.choice([0, 5, 19, 20, 25, 300])))) for i in range(300)]
    docs += docs[:40] + [(1000, None), (1001, "word " * 30_000)]
    target = ["the river", None, "of the Stone wall " * 5]
    found = importance.resample(spark.createDataFrame([(*doc, 1) for doc in docs], "doc_id long, text string, score int"),
                                spark.createDataFrame([(t,) for t in target], "text string"), percent)
    assert found.columns == ["doc_id", "n_features", "weight", "score", "rank"]
    assert Counter(map(tuple, found.collect())) == brute(docs, target, percent)


def test_empty_tables(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    one = spark.createDataFrame([(1, "word " * 20)], "doc_id long, text string")
    assert importance.resample(none, one).count() == 0
    assert [row["rank"] for row in importance.resample(one, none, 100).collect()] == [1]


def test_last_drawn_by_counts(spark):
    draw = random.Random(2)
    values = [draw.randint(-10**9, 10**9) for _ in range(200)] + [5] * 20
    df = spark.createDataFrame([(v,) for v in values], "value long")
    for n in (1, 100, 115, 220):
        assert importance.last_drawn(df, "value", n, min(values), max(values)) == sorted(values)[n - 1]
