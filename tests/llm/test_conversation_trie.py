"""The conversation trie against a plain dictionary of prefixes."""

import hashlib
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from tradeweave.llm.conversation_trie import prefix_trie, turn_key

SCHEMA = "conv long, turn long, role string, text string, depth int, node string"


def chats(seed, n=40):
    """Made-up chats that share beginnings; one is long and many are copies of one."""
    rng = random.Random(seed)
    talks = {c: [(rng.choice(["user", "bot"]), rng.choice("ab") * rng.randint(1, 2)) for _ in range(rng.randint(1, 5))] for c in range(n)}
    talks |= {c: talks[0] for c in range(n, n + 15)}
    talks[n + 15] = talks[1] + [("user", "é" * (i % 3)) for i in range(80)]
    return talks


def plain_trie(talks):
    members = defaultdict(list)
    for c, turns in talks.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(c)
    children = Counter(k[:-1] for k in members if k)
    leaves, saved = Counter(), Counter()
    for k, held in members.items():
        for depth in range(len(k) + 1):
            saved[k[:depth]] += (len(held) - 1) * len(k[-1][1].encode()) if k else 0
            leaves[k[:depth]] += not children[k]
    rows = []
    for k, held in members.items():
        ends = ",".join(str(c) for c in sorted(held) if len(talks[c]) == len(k))
        above = min(members[k[:-1]]) if k else None
        rows.append((min(held), len(k), above, len(held), children[k], leaves[k], saved[k], hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(rows, key=repr)


def trie(spark, rows, **options):
    turns = spark.createDataFrame(rows, SCHEMA).repartition(3)
    key = F.when(F.col("turn").isNull() | (F.col("turn") >= 0), turn_key(F.col("role"), F.col("text")))
    found = prefix_trie(turns.withColumn("key", key), "conv", "turn", "key", **options)
    return sorted((tuple(r) for r in found.collect()), key=repr)


@pytest.mark.parametrize("block_paths", [1, 2, 7, 50_000])
def test_trie_equals_plain_prefixes_however_it_is_cut_into_blocks(spark, block_paths):
    talks = chats(block_paths)
    rows = [(c, i, role, text, 1, "x") for c, turns in talks.items() for i, (role, text) in enumerate(turns)]
    assert trie(spark, rows, block_paths=block_paths) == plain_trie(talks)


def test_nulls_ties_repeats_and_conversations_without_turns(spark):
    rows = [
        (1, 0, "user", None, 1, None), (1, 1, None, "hi", 1, None),
        (2, None, "user", "", 1, None), (2, 1, "", "hi", 1, None),  # Null sorts first, null text is empty.
        (3, 5, "bot", "x", 1, None), (3, 5, "bot", "x", 1, None),  # A repeated row is a turn of its own.
        (4, -1, "never", "read", 1, None),  # Its key is null: the conversation has no turn.
        (None, 0, "user", "lost", 1, None),
    ]
    want = {1: [("user", ""), ("", "hi")], 2: [("user", ""), ("", "hi")], 3: [("bot", "x")] * 2, 4: []}
    assert trie(spark, rows) == plain_trie(want)


def test_tied_turns_are_ordered_alike_in_every_conversation(spark):
    rows = [(c, 0, "user", t, 1, None) for c, texts in ((1, "abc"), (2, "cab")) for t in texts]
    found = trie(spark, rows)
    assert [(r[1], r[3]) for r in sorted(found, key=lambda r: r[1])] == [(d, 2) for d in range(4)]


def test_no_conversations_have_no_trie(spark):
    assert trie(spark, []) == []
