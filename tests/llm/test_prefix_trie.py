"""The prefix trie of conversations against one built in a dictionary.

All turns here are made up for the tests.
"""

from __future__ import annotations

import hashlib
import random

import pytest

from cosecha.llm import prefix_trie

CONVERSATIONS = "conv_id long, turns array<struct<role:string,text:string>>"


def plain_trie(conversations):
    nodes, children = {}, {}
    for conv_id, turns in conversations:
        turns = tuple((role or "", text or "") for role, text in turns or [])
        for depth in range(len(turns) + 1):
            nodes.setdefault(turns[:depth], []).append((conv_id, len(turns)))
    for node in nodes:
        if node:
            children.setdefault(node[:-1], []).append(node)
    leaves, saved, rows = {}, {}, []
    for node in sorted(nodes, key=len, reverse=True):
        below, members = children.get(node, []), nodes[node]
        leaves[node] = sum(leaves[c] for c in below) or 1
        saved[node] = (len(members) - 1) * (len(node[-1][1]) if node else 0) + sum(saved[c] for c in below)
        ends = ",".join(str(i) for i in sorted(i for i, length in members if length == len(node)))
        rows.append((min(members)[0], len(node), min(nodes[node[:-1]])[0] if node else None, len(members), len(below),
                     leaves[node], saved[node], hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(rows, key=str)


def made_up(n: int) -> list:
    draw = random.Random(5)
    words = ["", "yes", "no", "ñandú 🙂", "a longer answer " * 40, None]
    return [(i, [(draw.choice(["user", "assistant", None]), draw.choice(words)) for _ in range(draw.choice([0, 1, 2, 3, 6]))]) for i in range(n)]


@pytest.mark.parametrize("shards", [1, 3, 40])
def test_trie_equals_a_dictionary(spark, shards):
    rows = made_up(500)
    rows += [(1000 + i, [("user", "same"), ("assistant", "same")] * 3) for i in range(300)]  # copies over many shards
    rows += [(2000, None), (2001, [("user", "x")] * 200), (-5, [("user", "x")] * 150), (7, rows[7][1])]
    got = prefix_trie.prefix_trie(spark.createDataFrame(rows, CONVERSATIONS), shards)
    assert sorted(map(tuple, got.collect()), key=str) == plain_trie(rows)


def test_no_conversations(spark):
    assert prefix_trie.prefix_trie(spark.createDataFrame([(None, [("a", "b")])], CONVERSATIONS)).count() == 0


def test_turns_are_gathered_in_order(spark):
    rows = [(1, 2, "b", "second"), (1, None, None, "first"), (1, 10, "a", None), (1, 2, "a", "second"), (2, 0, "a", "")]
    got = prefix_trie.gather_turns(spark.createDataFrame(rows, "conv_id long, turn int, role string, text string"))
    assert {r["conv_id"]: [tuple(t) for t in r["turns"]] for r in got.collect()} == {
        1: [("", "first"), ("a", "second"), ("b", "second"), ("a", "")], 2: [("a", "")]}
