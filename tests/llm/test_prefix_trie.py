"""The trie of conversations against a plain version; all turns are made up for the test."""

from __future__ import annotations

import hashlib
import random

import pytest

from ngramstats.llm import prefix_trie


def _plain_nodes(conversations):
    members = {}
    for conv, turns in conversations:
        for depth in range(len(turns) + 1):
            members.setdefault(turns[:depth], []).append(conv)
    found = {}
    for path, own in members.items():
        below = [p for p in members if p[:len(path)] == path]
        children = {p[:len(path) + 1] for p in below if len(p) > len(path)}
        leaves = [p for p in below if not any(q[:len(p)] == p and len(q) > len(p) for q in below)]
        saved = sum((len(members[p]) - 1) * len(p[-1][1]) for p in below if p)
        ends = ",".join(str(c) for c in sorted(c for c, t in conversations if t == path))
        found[min(own), len(path)] = (min(members[path[:-1]]) if path else None, len(own), len(children), len(leaves), saved,
                                      hashlib.sha256(ends.encode()).hexdigest())
    return found


@pytest.mark.parametrize("shard_turns", [40, 500_000])
def test_nodes_equal_a_plain_version(spark, monkeypatch, shard_turns):
    monkeypatch.setattr(prefix_trie, "SHARD_TURNS", shard_turns)
    pick = random.Random(5)
    turns = [("user", "hi"), ("user", "héllo 🎉"), ("bot", "hi"), ("", ""), ("user:", "hi")]
    conversations = [(i, tuple(pick.choice(turns[:2 + j % 4]) for j in range(pick.choice([0, 1, 2, 3, 4, 12])))) for i in range(150)]
    conversations += [(i, (turns[0], turns[1], turns[2])) for i in range(150, 260)] + [(300, (turns[0],) * 40), (301, (turns[0],) * 41)]
    table = spark.createDataFrame([(c, [*t], "x") for c, t in conversations], "conv_id long, turns array<struct<role:string,text:string>>, depth string")
    found = {(r.conv_id, r.depth): (r.parent_conv_id, r.n_convs, r.n_children, r.n_leaves, r.saved_tokens, r.ends_sha256)
             for r in prefix_trie.prefix_trie(table).collect()}
    assert found == _plain_nodes(conversations)


def test_turns_are_ordered_and_odd_rows_are_defined(spark):
    rows = [(1, 2, "b", None), (1, None, "a", "first"), (1, 1, None, "x"), (1, 1, None, "x"), (None, 1, "a", "lost"), (2, 5, "a", "first")]
    turns = prefix_trie.ordered_turns(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"))
    assert {r.conv_id: [tuple(t) for t in r.turns] for r in turns.collect()} == {1: [("a", "first"), ("", "x"), ("", "x"), ("b", "")], 2: [("a", "first")]}
    nodes = {(r.conv_id, r.depth): r.n_convs for r in prefix_trie.prefix_trie(turns).collect()}
    assert nodes == {(1, 0): 2, (1, 1): 2, (1, 2): 1, (1, 3): 1, (1, 4): 1}
    assert prefix_trie.prefix_trie(turns.limit(0)).count() == 0
