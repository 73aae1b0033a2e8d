"""The tree of shared beginnings against one built in plain dictionaries."""

from __future__ import annotations

import hashlib
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from skylag.llm import positions, prefix_trie

COLUMNS = "conv_id long, turn long, role string, text string"


def plainly(turns, conversations):
    sequences = {c: [] for c in conversations if c is not None}
    # Turns in these tables have different numbers or equal contents.
    for c, turn, role, text in sorted(turns, key=lambda t: (t[1] is not None, t[1] or 0)):
        if c is not None:
            sequences[c].append((role or "", text or ""))
    members = defaultdict(list)
    for c, sequence in sequences.items():
        for depth in range(len(sequence) + 1):
            members[tuple(sequence[:depth])].append(c)
    children = Counter(node[:-1] for node in members if node)
    leaves, saved = Counter(), Counter()
    for node, convs in members.items():
        for depth in range(len(node) + 1):
            leaves[node[:depth]] += children[node] == 0
            saved[node[:depth]] += (len(convs) - 1) * len(node[-1][1]) if node else 0
    rows = []
    for node, convs in members.items():
        ends = ",".join(str(c) for c in sorted(convs) if len(sequences[c]) == len(node))
        parent = min(members[node[:-1]]) if node else None
        digest = hashlib.sha256(ends.encode()).hexdigest() if ends else None
        rows.append((min(convs), len(node), parent, len(convs), children[node], leaves[node], saved[node], digest))
    return sorted(rows, key=repr)


def found(spark, turns, conversations):
    table = spark.createDataFrame(turns, COLUMNS).repartition(3)
    steps = prefix_trie.turn_steps(table).unionByName(prefix_trie.first_steps(spark.createDataFrame([(c,) for c in conversations], "conv_id long")))
    nodes, ends = prefix_trie.prefix_nodes(steps)
    return sorted(map(tuple, nodes.join(prefix_trie.end_digests(ends), "node", "left").drop("node").collect()), key=repr)


@pytest.fixture(scope="module")
def turns():
    """Chat turns made up for the test: shared beginnings, copies, nulls, repeated turns and one long chat."""
    draw = random.Random(3)
    texts = ["hello", "Ünd so", "", None, "more"]
    rows = [(c, t, draw.choice(["user", "bot", None]), draw.choice(texts[: 2 + t % 4])) for c in range(40) for t in range(draw.randrange(1, 6))]
    rows += [(50 + c, t, "user", f"copy {t}") for c in range(30) for t in range(4 if c else 6)]
    rows += [(90, None, "user", "first"), (90, 0, "bot", "second"), (91, 3, "bot", "x"), (91, 3, "bot", "x"), (None, 0, "user", "lost")]
    return rows + [(-7, t, "user", f"long {t % 9}") for t in range(300)]


def test_nodes_equal_the_plain_tree(spark, turns, monkeypatch):
    conversations = {t[0] for t in turns} | {1000, 1001}
    expected = plainly(turns, conversations)
    assert found(spark, turns, conversations) == expected
    # Sums over chunks of seven rows take the way of very long conversations.
    sums = positions.with_running_sums
    monkeypatch.setattr(prefix_trie, "with_running_sums", lambda *a: sums(*a, chunk=7))
    assert found(spark, turns, conversations) == expected


def test_no_conversations(spark):
    assert found(spark, [], []) == []


def test_running_sums_over_many_chunks(spark):
    rows = spark.range(100).select((F.col("id") % 2).alias("g"), F.floor(F.col("id") / 2).alias("at"), F.col("id").alias("n"), "id")
    summed = positions.with_running_sums(rows, "g", "at", ["n"], chunk=8).collect()
    assert len(summed) == 100 and all(r["n"] == sum(range(r["id"] % 2, r["id"] + 1, 2)) for r in summed)
