"""The prefix trie against a plain dictionary of beginnings. All conversations are made up."""

from __future__ import annotations

import hashlib
import random

from kassa.llm.prefix_trie import SpillingQueue, prefix_trie

SCHEMA = "conv_id long, turn long, role string, text string, depth string"


def _brute(conversations: dict[int, list[tuple[str, str]]]) -> set[tuple]:
    members: dict[tuple, list[int]] = {}
    for conversation, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members.setdefault(tuple(turns[:depth]), []).append(conversation)
    rows = set()
    for node, inside in members.items():
        below = [n for n in members if n[:len(node)] == node]
        leaves = [n for n in below if not any(m[:-1] == n for m in members if m)]
        saved = sum((len(members[n]) - 1) * len(n[-1][1].encode()) for n in below if n)
        ends = ",".join(str(c) for c in sorted(inside) if len(conversations[c]) == len(node))
        rows.add((min(inside), len(node), min(members[node[:-1]]) if node else None, len(inside),
                  sum(len(n) == len(node) + 1 for n in below), len(leaves), saved, hashlib.sha256(ends.encode()).hexdigest()))
    return rows


def _rows(conversations: dict[int, list[tuple[str, str]]]) -> list[tuple]:
    return [(c, k, role, text, "mine") for c, turns in conversations.items() for k, (role, text) in enumerate(turns)]


def test_trie_matches_brute_force(spark):
    draw = random.Random(5)
    # Few different turns, so that beginnings are shared; half of all conversations are equal.
    talk = lambda: [(draw.choice(["user", "assistant"]), draw.choice(["", "é", "abc"])) for _ in range(draw.randint(1, 6))]
    conversations = {c: talk() if c % 2 else [("user", "hi"), ("assistant", "hello"), ("user", "x" * 5000)] for c in range(120)}
    conversations[500] = []
    ids = spark.createDataFrame([(c,) for c in conversations] * 2, "conv_id long")
    got = [tuple(r) for r in prefix_trie(spark.createDataFrame(_rows(conversations), SCHEMA), ids).collect()]
    assert len(got) == len(set(got)) and set(got) == _brute(conversations)


def test_nulls_repeats_and_empty_tables(spark):
    rows = [(1, None, None, None, ""), (1, 3, "user", "b", ""), (2, 0, "", "", ""), (2, 1, "user", "b", ""),
            (2, 1, "user", "b", ""), (None, 0, "user", "left out", "")]
    turns = spark.createDataFrame(rows, SCHEMA)
    assert {tuple(r) for r in prefix_trie(turns).collect()} == _brute(
        {1: [("", ""), ("user", "b")], 2: [("", ""), ("user", "b"), ("user", "b")]})
    assert prefix_trie(turns.limit(0)).count() == 0


def test_queue_gives_items_in_order_after_spilling():
    draw = random.Random(3)
    items = [(draw.randint(0, 50), draw.randint(0, 9), k) for k in range(5000)]
    queue = SpillingQueue(limit=64)
    for item in items:
        queue.push(item)
    got = [item for address in sorted({i[:2] for i in items}) for item in queue.pop_for(address)]
    assert sorted(got) == sorted(items) and [i[:2] for i in got] == sorted(i[:2] for i in items)


def test_spilling_changes_nothing(spark):
    conversations = {c: [("user", str(c % 3)), ("assistant", str(c % 7)), ("user", str(c))] for c in range(60)}
    got = prefix_trie(spark.createDataFrame(_rows(conversations), SCHEMA), queue_messages=3).collect()
    assert {tuple(r) for r in got} == _brute(conversations)
