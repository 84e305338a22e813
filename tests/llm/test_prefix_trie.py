"""The conversation trie against one built node by node in Python."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import pytest

from haat.llm.prefix_trie import conversation_trie, subtree_totals

SCHEMA = "conv_id long, turn long, role string, text string, part string"


def brute_trie(talks: dict[int, list[tuple[str, str]]]) -> set[tuple]:
    """One tuple per distinct beginning, in the operator's column order."""
    members, ends = defaultdict(set), defaultdict(list)
    for conv, turns in talks.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].add(conv)
        ends[tuple(turns)].append(conv)
    children = defaultdict(int)
    for path in members:
        if path:
            children[path[:-1]] += 1
    out = set()
    for path, convs in members.items():
        below = [other for other in members if other[:len(path)] == path]
        digest = hashlib.sha256(",".join(map(str, sorted(ends.get(path, [])))).encode()).hexdigest()
        out.add((min(convs), len(path), min(members[path[:-1]]) if path else None, len(convs), children[path],
                 sum(not children[other] for other in below),
                 sum((len(members[other]) - 1) * len(other[-1][1]) for other in below if other), digest))
    return out


@pytest.mark.parametrize("seed", range(2))
def test_trie_of_made_up_talks(spark, seed):
    """Made-up talks: shared beginnings, equal talks, one very long talk, null roles, texts and turns."""
    draw = random.Random(seed)
    talks = {conv: [(draw.choice("ab"), draw.choice(["", "x", "éé"])) for _ in range(draw.choice([0, 1, 2, 5, 6]))]
             for conv in range(60)}
    talks[5] = [("a", "x")] * 70
    talks |= {conv: talks[7] for conv in range(100, 130)}
    rows = [(conv, None if at == 0 else at, None if role == "b" else role, text or None, "p")
            for conv, turns in talks.items() for at, (role, text) in enumerate(turns)] + [(None, 1, "a", "x", "p")]
    draw.shuffle(rows)
    want = brute_trie({conv: [("" if role == "b" else role, text) for role, text in turns] for conv, turns in talks.items()})
    members = spark.createDataFrame([(conv,) for conv in talks], "conv_id long")
    got = conversation_trie(spark.createDataFrame(rows, SCHEMA), members).collect()
    assert sorted(map(tuple, got), key=str) == sorted(want, key=str)


def test_no_talks_and_a_talk_without_turns(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert conversation_trie(none).count() == 0
    (root,) = conversation_trie(none, spark.createDataFrame([(3,), (3,)], "conv_id long")).collect()
    assert tuple(root) == (3, 0, None, 1, 0, 1, 0, hashlib.sha256(b"3").hexdigest())


def test_totals_of_any_forest(spark):
    draw = random.Random(4)
    up = {node: None if node % 40 == 0 else draw.choice([node - 1, node - 1, node - 1, node // 40 * 40]) for node in range(160)}
    totals = {node: node for node in up}
    for node in reversed(range(160)):
        if up[node] is not None:
            totals[up[node]] += totals[node]
    rows = [(node, above, sum(other == node for other in up.values()), node) for node, above in up.items()]
    found = subtree_totals(spark.createDataFrame(rows, "id long, up long, n long, value long"), ["value"]).collect()
    assert {row["id"]: row["value"] for row in found} == totals and len(found) == len(totals)
