"""The conversation trie against one built from all prefixes at once, on chat turns made up for the tests."""

import random
from collections import defaultdict
from hashlib import sha256

from shelfline.llm.conversation_trie import prefix_trie

TURNS = "conv_id long, turn long, role string, text string, path string, words int"


def expected(conversations):
    """``conversations``: id -> turns in order."""
    members = defaultdict(list)
    for conv_id, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv_id)
    below = defaultdict(list)
    for node in members:
        for depth in range(len(node) + 1):
            below[node[:depth]].append(node)
    children = {node: [b for b in below[node] if len(b) == len(node) + 1] for node in members}
    def saved(node):
        return (len(members[node]) - 1) * len(node[-1][1].split()) if node else 0
    return sorted((min(ids), len(node), min(members[node[:-1]]) if node else -1, len(ids), len(children[node]),
                   sum(not children[b] for b in below[node]), sum(map(saved, below[node])),
                   sha256(",".join(str(c) for c in sorted(ids) if len(conversations[c]) == len(node)).encode()).hexdigest())
                  for node, ids in members.items())


def found(frame):
    return sorted(tuple(-1 if v is None else v for v in r) for r in frame.collect())


def made_up(count, seed):
    """Chats that draw their turns from few texts, a third of them the same chat."""
    draw = random.Random(seed)
    chats = {}
    for conv_id in range(count):
        turns = [("user", f"ask {draw.randint(0, 2)}"), ("bot", "a b  c"), ("user", "")][:draw.randint(0, 3)]
        chats[conv_id * 7 % 1009] = [("user", "hello"), ("bot", "hi there")] if draw.random() < 0.33 else turns + [
            ("user", f"go on {draw.randint(0, 3)}") for _ in range(draw.randint(0, 3))]
    return chats


def rows_of(chats):
    return [(c, n, role, text, "x", 1) for c, turns in chats.items() for n, (role, text) in enumerate(turns)]


def test_trie_matches_brute_force_over_many_shards(spark):
    chats = made_up(400, 1)
    turns = spark.createDataFrame(rows_of(chats), TURNS)
    ids = spark.createDataFrame([(c,) for c in chats], "conv_id long")
    before = {k: spark.conf.get(k) for k in ("spark.sql.shuffle.partitions", "spark.sql.adaptive.coalescePartitions.enabled")}
    try:
        assert found(prefix_trie(turns, ids)) == expected(chats)
        spark.conf.set("spark.sql.shuffle.partitions", "23")
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
        assert found(prefix_trie(turns, ids)) == expected(chats)
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)


def test_odd_turns(spark):
    rows = [(1, None, "user", "first", "", 0), (1, 1, "bot", None, "", 0), (2, 1, None, "x", "", 0), (2, 1, None, "x", "", 0),
            (3, 5, "", "x", "", 0), (None, 1, "user", "nobody's", "", 0), (4, 2, "user", "w " * 30_000, "", 0)]
    chats = {1: [("user", "first"), ("bot", "")], 2: [("", "x"), ("", "x")], 3: [("", "x")], 4: [("user", "w " * 30_000)]}
    turns = spark.createDataFrame(rows, TURNS)
    assert found(prefix_trie(turns)) == expected(chats)
    assert prefix_trie(turns.limit(0)).count() == 0
