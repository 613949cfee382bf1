"""The conversation prefix trie against a dictionary of all prefixes. All conversations are made up for the tests."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import pytest

from tarmac.llm.prefix_trie import TernaryTrie, middle_first, prefix_trie

SCHEMA = "conv_id long, turn long, role string, text string, n_convs string"


def expected(conversations: dict[int, list[tuple[str, str]]]) -> list[tuple]:
    members, children, leaves, savings = defaultdict(list), defaultdict(list), {}, {}
    for conv_id, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv_id)
    for node in members:
        if node:
            children[node[:-1]].append(node)
    for node in sorted(members, key=len, reverse=True):
        leaves[node] = sum(leaves[c] for c in children[node]) or 1
        savings[node] = sum(savings[c] for c in children[node]) + ((len(members[node]) - 1) * len(node[-1][1]) if node else 0)
    rows = []
    for node, ids in members.items():
        ends = ",".join(str(i) for i in sorted(ids) if len(conversations[i]) == len(node))
        rows.append((min(ids), len(node), min(members[node[:-1]]) if node else -1, len(ids), len(children[node]), leaves[node], savings[node],
                     hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(rows)


def found(nodes) -> list[tuple]:
    return sorted(tuple(-1 if value is None else value for value in row) for row in nodes.collect())


@pytest.mark.parametrize("shard_turns", [1, 7, 10_000])
def test_trie_matches_all_prefixes_whatever_the_shards(spark, shard_turns):
    draw = random.Random(3)
    conversations = {}
    for i in range(150):
        if conversations and draw.random() < 0.7:  # go on from a part of an earlier one
            earlier = draw.choice(list(conversations.values()))
            turns = earlier[:draw.randint(0, len(earlier))]
        else:
            turns = []
        conversations[i * 977] = turns + [(draw.choice(["user", ""]), draw.choice(["", "hi", "été", "more " * 9])) for _ in range(draw.randint(0, 3))]
    rows = [(i, k, role or None, text or None, "x") for i, turns in conversations.items() for k, (role, text) in enumerate(turns)]
    rows.append((None, 0, "user", "no id", "x"))
    turns = spark.createDataFrame(rows, SCHEMA).repartition(5)
    ids = spark.createDataFrame([(i,) for i in conversations], "conv_id long")
    assert found(prefix_trie(turns, ids, shard_turns)) == expected(conversations)


def test_null_and_repeated_turns_and_empty_tables(spark):
    rows = [(1, None, "user", "first", None), (1, 0, "user", "then", None), (1, 0, "user", "then", None), (2, 5, "user", "first", None)]
    turns = spark.createDataFrame(rows, SCHEMA)
    first, then = ("user", "first"), ("user", "then")
    assert found(prefix_trie(turns)) == expected({1: [first, then, then], 2: [first]})
    assert prefix_trie(turns.limit(0)).count() == 0


def test_tree_is_balanced_by_middle_first():
    assert sorted(middle_first(1000)) == list(range(1000))
    trie = TernaryTrie()
    for i in middle_first(1000):
        trie.insert([i + 1])
    steps = {trie.child[0]: 1}
    for node in range(1, 1001):
        steps.update({below: steps[node] + 1 for below in (trie.less[node], trie.more[node]) if below})
    assert len(steps) == 1000 and max(steps.values()) <= 10
