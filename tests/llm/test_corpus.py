"""Operators on whole corpora against brute-force versions: copies, mixing, packing, ranking."""

from __future__ import annotations

import os
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from haat.llm import exact_dedup, mixing, packing, quality_ranker, simhash_dedup

WORD_FILE = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="module")
def docs(spark):
    """Texts with copies, near copies, nulls, repeated rows and ids, and one long text."""
    draw = random.Random(19)
    words = ["river", "stone", "Light", "under", "quiet", "harbour", "the", "of", "é"]
    texts = [" ".join(draw.choices(words, k=draw.choice([0, 1, 3, 30, 200]))) for _ in range(150)]
    texts += [draw.choice(texts).replace(" ", draw.choice(["  ", "\n", " "])) for _ in range(150)]
    texts += [text + " end" for text in texts[:60]] + [None, "", " ", "\t", "long word " * 9_000, "long  word " * 9_000]
    rows = [(draw.choice([i, i, i, 7, None]), text, "en", draw.choice(["a", "a", "a", "b", "Z", None]), 1)
            for i, text in enumerate(texts)]
    return spark.createDataFrame(rows + rows[:20], SCHEMA).cache()


def squeezed(text):
    return re.sub(r"[\x20\x09-\x0D]+", " ", text or "")


@pytest.mark.parametrize("clashing", [False, True])
def test_exact_copies(docs, monkeypatch, clashing):
    monkeypatch.setattr(exact_dedup, "BLOCK", 64)
    if clashing:  # blocks of equal length then share their hash, and only their texts tell them apart
        monkeypatch.setattr(exact_dedup, "route", lambda block: F.length(block).cast("long"))
    groups = defaultdict(list)
    for row in docs.collect():
        groups[squeezed(row["text"])].append(row["doc_id"])
    want = Counter()
    for ids in groups.values():
        keep = min((i for i in ids if i is not None), default=None)
        want.update((i, keep, len(ids)) for i in ids)
    got = exact_dedup.group_copies(docs).collect()
    assert Counter((r["doc_id"], r["keep_id"], r["group_size"]) for r in got) == want
    assert sum(r["kept"] for r in got) == len(groups) and all(r["doc_id"] == r["keep_id"] for r in got if r["kept"])
    left = exact_dedup.drop_copies(docs)
    assert left.columns == docs.columns
    assert Counter(squeezed(r["text"]) for r in left.collect()) == Counter(list(groups))


def simhash_by_definition(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i:i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def smallest_reachable(ids, prints):
    """Component ids by repeated passes over all pairs."""
    values = sorted(set(prints))
    root = {v: v for v in values}
    near = {v: [w for w in values if (v ^ w).bit_count() <= 4] for v in values}
    changed = True
    while changed:
        changed = False
        for v in values:
            low = min(root[w] for w in near[v])
            changed |= low != root[v]
            root[v] = low
    best = defaultdict(lambda: None)
    for i, p in zip(ids, prints):
        if i is not None and (best[root[p]] is None or i < best[root[p]]):
            best[root[p]] = i
    return [best[root[p]] for p in prints]


def test_near_copies(docs):
    rows = docs.collect()
    prints = [simhash_by_definition(r["text"]) for r in rows]
    components = smallest_reachable([r["doc_id"] for r in rows], prints)
    got = simhash_dedup.group_near_copies(docs).collect()
    assert Counter((r["doc_id"], r["fingerprint"] & (1 << 64) - 1, r["component_id"]) for r in got) == Counter(
        zip((r["doc_id"] for r in rows), prints, components))
    left = simhash_dedup.drop_near_copies(docs)
    assert left.columns == docs.columns and simhash_dedup.group_near_copies(docs.limit(0)).count() == 0


@pytest.mark.parametrize("unit", [4096, 8])
def test_linked_fingerprints_in_chains_and_crowds(spark, monkeypatch, unit):
    monkeypatch.setattr(simhash_dedup, "UNIT", unit)
    draw, values = random.Random(23), set()
    for _ in range(12):
        value = draw.getrandbits(64)
        for _ in range(40):
            values.add(value)
            for bit in draw.sample(range(64), draw.choice([1, 3, 4, 4, 5])):
                value ^= 1 << bit
    values = sorted(values)
    signed = [v - (1 << 64) if v >> 63 else v for v in values]
    frame = spark.createDataFrame([(v,) for v in signed], "fingerprint long")
    roots = {r["node"]: r["root"] for r in simhash_dedup.connect(simhash_dedup.link_fingerprints(frame)).collect()}
    got = [roots.get(v, v) for v in signed]
    assert got == smallest_reachable(signed, values)


def test_any_four_shared_bytes_meet_under_a_key():
    from itertools import combinations
    sets = simhash_dedup.position_sets(4, 3)
    assert all(any(set(s) <= set(c) for s in sets) for c in combinations(range(8), 4)) and len(sets) < 30


def test_packing_round_trip(docs):
    tokenizer, size = Tokenizer.from_file(WORD_FILE), 4096
    want = Counter()
    for row in docs.collect():
        ids = [*tokenizer.encode(row["text"] or "", add_special_tokens=False).ids, 1]
        for at in range(0, len(ids), size):
            part = ids[at:at + size]
            want[row["doc_id"], at // size, at, len(part), zlib.crc32(np.array(part, "<u4").tobytes())] += 1
    got = packing.pack_documents(docs).collect()
    assert Counter((r["doc_id"], r["piece"], r["start"], r["length"], r["ids_crc32"]) for r in got) == want
    sequences = defaultdict(list)
    for r in got:
        sequences[r["sequence_id"]].append((r["offset"], r["length"]))
    for places in sequences.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= size
    assert len(sequences) == -(-sum(r["length"] for r in got) // size)
    assert packing.pack_documents(docs.limit(0)).count() == 0


def test_word_memo_equals_whole_texts():
    tokenizer, draw = Tokenizer.from_file(WORD_FILE), random.Random(29)
    memo = packing.word_ids(tokenizer.to_str())
    parts = ["don't", " ", "\n", "\u0301", "e", "É", "12", "<|endoftext|>", "\u3000", "\x1c", "\t", "Σ", "ﬁ", "!?", "ß", "\x85", "İ", "Dog", "...", ",", "'s"]
    for _ in range(2_000):
        text = "".join(draw.choices(parts, k=draw.randint(1, 15)))
        words = text.replace("\n", " ").split(" ")
        apart = np.frombuffer(b"".join(map(memo.__getitem__, words)), "<u4").tolist()
        assert apart == tokenizer.encode(text, add_special_tokens=False).ids, repr(text)
    for letter in filter(str.isalpha, packing.LATIN):
        assert np.frombuffer(memo[f"a{letter}b."], "<u4").tolist() == tokenizer.encode(
            f"a{letter}b.", add_special_tokens=False).ids


def test_fullest_combination_is_found():
    draw = random.Random(31)
    for _ in range(300):
        counts, room = {draw.randint(1, 30): draw.randint(1, 4) for _ in range(draw.randint(0, 5))}, draw.randint(0, 60)
        sums = {0}
        for length, n in counts.items():
            sums = {s + k * length for s in sums for k in range(n + 1) if s + k * length <= room}
        chosen = packing.fullest(counts, room)
        assert sum(chosen.elements()) == max(sums) and all(chosen[x] <= counts[x] for x in chosen)


def shared_targets(sizes, weights):
    targets, left = {}, dict(weights)
    rest = sum(sizes.values())
    while left:
        level = rest / sum(left.values())
        over = [s for s in left if level * left[s] > 3 * sizes[s]]
        if not over:
            return targets | {s: level * w for s, w in left.items()}
        for s in over:
            targets[s] = 3 * sizes[s]
            rest -= targets[s]
            del left[s]
    return targets


def test_mixing_meets_targets(docs):
    rows = mixing.plan_mix(docs).collect()
    assert len(rows) == docs.count()
    sizes, taken, target = Counter(), Counter(), {}
    for r in rows:
        sizes[r["source"]] += r["size"]
        taken[r["source"]] += r["size"] * len(r["times"])
        target[r["source"]] = r["target"]
        assert len(r["times"]) <= 3 and all(0 <= t <= 1 for t in r["times"]) and r["times"] == sorted(r["times"])
    order = sorted(sizes, key=lambda s: (s is None, (s or "").encode()))
    want = shared_targets(sizes, {s: i % 3 + 1 for i, s in enumerate(order)})
    assert order == ["Z", "a", "b", None] and target == pytest.approx(want)
    for source in sizes:
        assert abs(taken[source] - target[source]) <= max(r["size"] for r in rows if r["source"] == source) / 2 + 1
    again = mixing.plan_mix(docs.repartition(5)).collect()
    assert Counter((r["draw"], tuple(r["times"])) for r in again) == Counter((r["draw"], tuple(r["times"])) for r in rows)
    mixed = mixing.mix_documents(docs)
    assert mixed.columns == docs.columns and mixed.count() == sum(len(r["times"]) for r in rows)
    assert mixing.plan_mix(docs.limit(0)).count() == 0


def test_due_times_follow_the_schedule(spark):
    knots = "transform(array(array(0, 1), array(0.5, 3), array(0.5, 0), array(1, 4)), " \
            "x -> struct(double(x[0]) as time, double(x[1]) as weight))"
    frame = spark.range(1, 20).select((F.col("id") / 10.0).cast("double").alias("demand"), F.expr(knots).alias("schedule"))
    segments = mixing._segments(F.col("schedule"))
    for row in frame.select("demand", mixing.due_time(segments, F.col("demand")).alias("time")).collect():
        t = row["time"]
        area = t + 2 * t * t if t <= 0.5 else 1.0 + 4 * (t - 0.5) ** 2
        assert area == pytest.approx(row["demand"])


def test_ranker_on_held_out_documents(spark, sf_dir):
    from haat.llm.text import read_table
    docs, labels = read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "labels")
    scores = {r["doc_id"]: r for r in quality_ranker.document_scores(spark, sf_dir).collect()}
    judged = [(r["quality"], scores[r["doc_id"]]) for r in labels.collect() if r["quality"] is not None]
    held = [(quality, row) for quality, row in judged if row["held_out"]]
    assert len(held) > 50 and sum(quality == row["predicted"] for quality, row in held) >= 0.97 * len(held)
    assert all(row["held_out"] == (zlib.crc32(str(i).encode()) % 5 == 0) for i, row in scores.items())
    kept = quality_ranker.drop_poor(docs.withColumn("score", F.lit("clash")), labels)
    assert kept.columns == [*docs.columns, "score"]
    assert kept.count() == sum(row["predicted"] for row in scores.values())


def test_ranker_learns_from_every_preference(spark):
    draw = np.random.default_rng(3)
    good = draw.random(400) < 0.7
    x = draw.normal(size=(400, 7)) + good[:, None] * np.linspace(0, 1.2, 7)
    frame = spark.createDataFrame([(row.tolist(), bool(g)) for row, g in zip(x, good)], "x array<double>, good boolean")
    weights, threshold = quality_ranker.learn_strengths(frame)
    scale = x.std(0) + 1e-3
    gaps = ((x[good][:, None] - x[~good]) / scale).reshape(-1, 7)
    want = np.zeros(7)
    for _ in range(20):
        chance = 1 / (1 + np.exp(-gaps @ want))
        curve = (gaps * (chance * (1 - chance))[:, None]).T @ gaps / len(gaps) + 1e-3 * np.eye(7)
        want -= np.linalg.solve(curve, gaps.T @ (chance - 1) / len(gaps) + 1e-3 * want)
    assert weights * scale == pytest.approx(want, abs=2e-3)
    bad = (~good).mean()
    assert threshold == pytest.approx(np.quantile(x @ weights, [bad * 0.95, bad + (1 - bad) * 0.05]).mean())


def test_ranker_without_labels_keeps_everything(docs, spark):
    labels = spark.createDataFrame([(1, None, 0)], "doc_id long, quality int, toxic int")
    assert quality_ranker.drop_poor(docs, labels).count() == docs.count()


def test_filters_keep_columns_of_any_name(docs, spark):
    labels = spark.createDataFrame([], "doc_id long, quality int")
    names = ["row", "row_key", "whole", "due", "times", "all_times", "score", "own_score", "own_doc_id", "size", "unknown"]
    wide = docs.select("*", *(F.lit(name).alias(name) for name in names))
    for keep in (lambda rows: quality_ranker.drop_poor(rows, labels), exact_dedup.drop_copies,
                 simhash_dedup.drop_near_copies, mixing.mix_documents):
        kept, plain = keep(wide), keep(docs)
        assert kept.columns == wide.columns
        assert all(tuple(row[name] for name in names) == tuple(names) for row in kept.collect())
        # Mixing orders documents by a hash of the whole row, and so do ties of one doc_id.
        if keep is not mixing.mix_documents:
            assert Counter(kept.select("doc_id").collect()) == Counter(plain.select("doc_id").collect())


def test_remembered_short_words_take_bounded_memory():
    memo = packing.WordIds(lambda word: word.encode(), limit=10_000)
    for i in range(1000):
        assert memo[str(i)] == str(i).encode() and len(memo) <= 50
