"""The trie of conversations against one built from Python dictionaries. All turns are made up for the tests."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import pytest

from pluvia.llm import conversation_trie as trie

SCHEMA = "conv_id long, turn long, role string, text string, depth string"


def brute_force(talks):
    """{(smallest member, depth): the other columns} of {conv_id: [(role, text)]}."""
    members = defaultdict(list)
    for conv, said in sorted(talks.items()):
        for d in range(len(said) + 1):
            members[tuple(said[:d])].append(conv)
    out = {}
    for node, convs in members.items():
        below = [n for n in members if n[:len(node)] == node]
        childless = [n for n in below if not any(m[:-1] == n and m for m in members)]
        ends = ",".join(str(c) for c in convs if len(talks[c]) == len(node))
        out[min(convs), len(node)] = (
            min(members[node[:-1]]) if node else None, len(convs), sum(1 for m in members if m and m[:-1] == node), len(childless),
            sum((len(members[n]) - 1) * len(n[-1][1].encode()) for n in below if n), hashlib.sha256(ends.encode()).hexdigest())
    return out


def nodes(frame):
    return {(r.conv_id, r.depth): (r.parent_conv_id, r.n_convs, r.n_children, r.n_leaves, r.saved_tokens, r.ends_sha256) for r in frame.collect()}


@pytest.mark.parametrize("shard", [7, 8192])
def test_trie_equals_brute_force(spark, monkeypatch, shard):
    monkeypatch.setattr(trie, "SHARD_ROWS", shard)
    chance = random.Random(shard)
    talks = {c: [("user", chance.choice("aé"))] * chance.randint(0, 2) + [(chance.choice(["user", ""]), chance.choice(["", "b", "cc"])) for _ in range(chance.randint(0, 3))]
             for c in chance.sample(range(-50, 400), 120)}
    talks |= {c: [("user", "hot"), ("assistant", "x" * 50_000)] for c in range(1000, 1060)}
    talks[2000] = [("user", str(i)) for i in range(300)]
    rows = [(c, i or None, r or None, t or None, "x") for c, said in talks.items() for i, (r, t) in enumerate(said)]
    ids = spark.createDataFrame([(c,) for c in talks], "conv_id long")
    frame = trie.conversation_trie(spark.createDataFrame(rows, SCHEMA), ids)
    assert frame.count() == len(nodes(frame)) and nodes(frame) == brute_force(talks)


def test_repeated_turns_and_empty_tables(spark):
    rows = [(1, 1, "user", "a", ""), (1, 1, "user", "a", ""), (None, 1, "user", "a", ""), (2, 1, "user", "a", "")]
    turns = spark.createDataFrame(rows, SCHEMA)
    assert nodes(trie.conversation_trie(turns)) == brute_force({1: [("user", "a")] * 2, 2: [("user", "a")]})
    assert trie.conversation_trie(turns.limit(0)).count() == 0
