"""The trie of conversations against a trie built in plain Python, on made-up conversations."""

from __future__ import annotations

import hashlib
import random

from pyspark.sql import functions as F

from issuelake.llm import conversation_trie, queries

SCHEMA = "conv_id long, turn long, role string, text string"
COLUMNS = ("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256")


def plain_trie(conversations: dict[int, list[tuple[str, str]]]) -> set[tuple]:
    members: dict[tuple, list[int]] = {}
    for conv, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members.setdefault(tuple(turns[:depth]), []).append(conv)
    found = set()
    for node, convs in members.items():
        below = [n for n in members if n[: len(node)] == node]
        leaves = sum(not any(len(m) == len(n) + 1 and m[:-1] == n for m in members) for n in below)
        children = sum(len(n) == len(node) + 1 for n in below)
        saved = sum((len(members[n]) - 1) * len(n[-1][1]) for n in below if n)
        ends = ",".join(str(c) for c in sorted(convs) if len(conversations[c]) == len(node))
        parent = min(members[node[:-1]]) if node else None
        found.add((min(convs), len(node), parent, len(convs), children, leaves, saved, hashlib.sha256(ends.encode()).hexdigest()))
    return found


def test_equals_a_plain_trie(spark, monkeypatch):
    monkeypatch.setattr(conversation_trie.list_ranks, "__defaults__", (8,))
    monkeypatch.setattr(conversation_trie, "SIBLINGS_AT_ONCE", 3)
    random.seed(5)
    conversations = {c: [(random.choice(["user", "assistant"]), random.choice(["", "a", "bé", "🙂"])) for _ in range(random.randrange(6))] for c in range(60)}
    conversations |= {c: [("user", "hi"), ("assistant", "ho")] for c in range(100, 140)}
    conversations |= {-3: [], 12: [("", "")], 13: [("", ""), ("user", "x" * 20_000)]}
    rows = [(c, i, role or None, text or None) for c, turns in conversations.items() for i, (role, text) in enumerate(turns)]
    random.shuffle(rows)
    turns = spark.createDataFrame([*rows, (None, 0, "user", "of no conversation")], SCHEMA).withColumn("node", F.lit("a column that clashes"))
    ids = spark.createDataFrame([(c,) for c in conversations], "conv_id long")
    found = queries.shared_openings(turns, ids).select(*COLUMNS).collect()
    assert len(found) == len(set(found))
    assert set(map(tuple, found)) == plain_trie(conversations)


def test_turns_stand_in_order_with_unnumbered_ones_first(spark):
    rows = [(1, 1, "user", "b"), (1, None, "user", "a"), (2, 0, "user", "a"), (2, 7, "user", "b"), (2, 7, "user", "b")]
    nodes = conversation_trie.build_trie(spark.createDataFrame(rows, SCHEMA)).nodes
    assert sorted(map(tuple, nodes.select("conv_id", "depth", "n_convs", "saved_chars").collect())) == [(1, 0, 2, 2), (1, 1, 2, 2), (1, 2, 2, 1), (2, 3, 1, 0)]


def test_no_conversations_give_no_nodes(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert queries.shared_openings(none, none.select("conv_id")).collect() == []


def test_list_ranks_of_a_shuffled_list(spark):
    order = list(range(500))
    random.seed(1)
    random.shuffle(order)
    links = spark.createDataFrame(list(zip(order, [*order[1:], None], strict=True)), "arc long, next long")
    ranks = dict(map(tuple, conversation_trie.list_ranks(links, 500, walked=20).collect()))
    assert ranks == {arc: at for at, arc in enumerate(order)}
