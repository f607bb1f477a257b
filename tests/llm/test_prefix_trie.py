"""The prefix trie against one built in memory."""

import random
from collections import defaultdict

import pytest

from lociform.llm import prefix_trie

SCHEMA = "conv_id long, turn int, role string, text string, depth string"


def trie(conversations):
    """Every node as {turns: (conv_id, depth, parent_conv_id, n_convs, n_children, n_leaves, saved_tokens)}."""
    members, below = defaultdict(set), defaultdict(set)
    for conv_id, turns in conversations.items():
        for d in range(len(turns) + 1):
            members[turns[:d]].add(conv_id)
            if d:
                below[turns[:d - 1]].add(turns[:d])

    def totals(node):
        leaves, tokens = 0, (len(members[node]) - 1) * len(node[-1][1].encode()) if node else 0
        for child in below[node]:
            more = totals(child)
            leaves, tokens = leaves + more[0], tokens + more[1]
        return leaves or 1, tokens
    return {node: (min(ids), len(node), min(members[node[:-1]]) if node else None, len(ids), len(below[node]),
                   *totals(node)) for node, ids in members.items()}


@pytest.mark.parametrize("few", [1, 5, 1000])
def test_nodes_equal_a_trie_in_memory(spark, monkeypatch, few):
    monkeypatch.setattr(prefix_trie, "SMALL_SHARD", few)
    monkeypatch.setattr(prefix_trie, "isqrt", lambda n: few)
    rng = random.Random(few)
    # Invented turns: few words, so that many conversations start alike; one conversation is very long.
    rows = [(c, t, rng.choice(["user", None]), rng.choice(["hi", "é世", "", None, "x" * 5000]), "x")
            for c in range(150) for t in range(rng.randrange(6))]
    rows += [(500, t, "user", "hi", "x") for t in range(900)]
    rows += [(c, None, "user", "same", "x") for c in range(600, 700)]
    rows += [rows[0], rows[0]]
    ids = spark.createDataFrame([(c,) for c in [*range(150), 500, *range(600, 700), 800]], "conv_id long")
    conversations = {r["conv_id"]: () for r in ids.collect()}
    for c, _, role, text, _ in sorted(rows, key=lambda r: (r[0], r[1] or 0)):
        conversations[c] += ((role or "", text or ""),)
    nodes, ends = prefix_trie.prefix_trie(spark.createDataFrame(rows, SCHEMA).repartition(5), ids)
    found = nodes.collect()
    assert sorted((r[2:] for r in found), key=str) == sorted(trie(conversations).values(), key=str)
    place = {r[:2]: (r["conv_id"], r["depth"]) for r in found}
    want = trie(conversations)
    assert {r["conv_id"]: place[r[1:]] for r in ends.collect()} == {
        c: want[turns][:2] for c, turns in conversations.items()}


def test_no_conversations(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert prefix_trie.prefix_trie(none)[0].collect() == []
    nodes, ends = prefix_trie.prefix_trie(none, spark.createDataFrame([(7,), (3,)], "conv_id long"))
    assert [tuple(r) for r in nodes.collect()] == [(0, 0, 3, 0, None, 2, 0, 1, 0)] and ends.count() == 2


def test_the_queue_returns_items_in_order_from_memory_and_files():
    rng = random.Random(3)
    queue, kept, out = prefix_trie.SpillingQueue(10), [], []
    for _ in range(3000):
        if kept and rng.random() < 0.4:
            assert queue.first() == min(kept)
            out.append(queue.pop())
            kept.remove(out[-1])
        else:
            kept.append((rng.randrange(500), "x"))
            queue.push(kept[-1])
    assert [queue.pop() for _ in range(len(kept))] == sorted(kept) and queue.first() is None
