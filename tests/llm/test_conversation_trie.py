"""The trie of conversation prefixes against brute force over invented turns."""

import hashlib
import random
import re

from loadcast.llm import conversation_trie


def brute_force(conversations):
    """A tuple per different start of ``conversations`` (conv_id to a list of (role, text))."""
    members = {}
    for conv, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members.setdefault(tuple(turns[:depth]), []).append(conv)
    words = lambda text: len(re.findall(rb"[^\x20\x09-\x0D]+", text.encode()))
    rows = set()
    for path, convs in members.items():
        under = [p for p in members if p[:len(path)] == path]
        childless = lambda p: not any(q[:-1] == p for q in members if q)
        ends = ",".join(str(c) for c in sorted(convs) if len(conversations[c]) == len(path))
        rows.add((min(convs), len(path), min(members[path[:-1]]) if path else None, len(convs),
                  sum(q[:-1] == path for q in members if q), sum(childless(p) for p in under),
                  sum((len(members[p]) - 1) * words(p[-1][1]) for p in under if p), hashlib.sha256(ends.encode()).hexdigest()))
    return rows


def found(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def test_equals_brute_force(spark):
    # Chat turns made up for the test; small shards make prefixes meet across shards.
    rnd = random.Random(3)
    conversations = {c: [(rnd.choice(["user", "assistant", ""]), rnd.choice(["hello", "how are  you\n", "", "fine thanks"])) for _ in range(rnd.choice([0, 1, 2, 3, 9]))]
                     for c in range(0, 300, 2)}
    for copy in range(301, 340, 2):
        conversations[copy] = conversations[4]
    rows = [(c, k if k else None, role or None, text or None, "x") for c, turns in conversations.items() for k, (role, text) in enumerate(turns)]
    rnd.shuffle(rows)
    turns = spark.createDataFrame(rows + [(None, 1, "user", "lost", "x")], "conv_id long, turn int, role string, text string, words string")
    members = spark.createDataFrame([(c,) for c in conversations], "conv_id long")
    assert found(conversation_trie.prefix_trie(turns, members, shard=7)) == sorted(brute_force(conversations), key=str)


def test_repeated_rows_and_no_rows(spark):
    turns = spark.createDataFrame([(5, 0, "user", "a b")] * 2 + [(6, 0, "user", "a b")], "conv_id long, turn int, role string, text string")
    assert found(conversation_trie.prefix_trie(turns)) == sorted(brute_force({5: [("user", "a b")] * 2, 6: [("user", "a b")]}), key=str)
    assert found(conversation_trie.prefix_trie(turns.limit(0))) == []
