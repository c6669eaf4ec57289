"""The prefix trie of conversations against one built from plain dictionaries, on made-up chat turns."""

import hashlib
import random
import zlib
from collections import defaultdict

import numpy as np
import pytest

from loadlens.llm import conversation_trie
from loadlens.llm.conversation_trie import Parentheses, range_min


def rebuilt(rows):
    turns = defaultdict(list)
    for conv, turn, role, text in rows:
        if conv is not None:
            turns[conv].append((turn is not None, turn or 0, role or "", text or ""))
    own = {c: [t[2:] for t in sorted(ts)] for c, ts in turns.items()}
    out = {}
    for c, ts in own.items():
        h = zlib.crc32(str(c).encode()) % 9
        out[c] = own.get(c - c % 5, [])[:h] + ts[h:]
    return out


def trie(conversations):
    """Every node by the definition."""
    members, children = defaultdict(list), defaultdict(set)
    for c, turns in conversations.items():
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].append(c)
            if d:
                children[tuple(turns[: d - 1])].add(tuple(turns[:d]))
    leaves, saved = {}, {}
    for node in sorted(members, key=len, reverse=True):
        leaves[node] = sum(leaves[c] for c in children[node]) or 1
        own = (len(members[node]) - 1) * len(node[-1][1].encode()) if node else 0
        saved[node] = own + sum(saved[c] for c in children[node])
    rows = []
    for node, convs in members.items():
        ends = ",".join(str(c) for c in sorted(convs) if len(conversations[c]) == len(node))
        rows.append((min(convs), len(node), min(members[node[:-1]]) if node else None, len(convs), len(children[node]), leaves[node],
                     saved[node], hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(rows, key=repr)


def made_up_turns():
    """Invented chats: copies, common openings, repeated and missing turn numbers, null roles and texts."""
    rng = random.Random(2)
    says = [f"made-up words {i} é" * rng.randint(1, 4) for i in range(12)]
    rows = []
    for c in range(300):
        turns = [(t, ["user", "assistant"][t % 2], rng.choice(says[:4])) for t in range(rng.randint(1, 12))]
        if c % 3 == 0:
            turns = [(0, "user", "hello"), (1, "assistant", "hello, how can I help?"), (2, "user", "no")]
        rows += [(c, *t) for t in turns]
    rows += [(7, 0, None, None), (7, None, "user", "first"), (8, 1, "user", ""), (8, 1, "user", ""), (None, 0, "user", "nobody's"), (1001, 0, "a", "b"),
             (1002, 3, "a", "b")]
    rows += [(2000, t, "user", f"turn {t} of a long one") for t in range(3000)]
    rng.shuffle(rows)
    return rows


@pytest.mark.parametrize("task_turns,shard_rows", [(1 << 20, 1 << 18), (700, 50), (100, 1)])
def test_trie_matches_a_direct_one_for_any_cut(spark, task_turns, shard_rows):
    rows = made_up_turns()
    table = spark.createDataFrame([(*r, "clash") for r in rows], "conv_id long, turn long, role string, text string, path string").repartition(3)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 20)
    try:
        got = conversation_trie.prefix_trie(conversation_trie.rebuilt_conversations(table), task_turns, shard_rows).collect()
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert sorted((tuple(r) for r in got), key=repr) == trie(rebuilt(rows))


def test_sample_conversations_match_a_direct_trie(spark, small_dir):
    rows = [tuple(r) for r in spark.read.parquet(f"{small_dir}/conversations.parquet").select("conv_id", "turn", "role", "text").collect()]
    got = conversation_trie.shared_prefixes(spark, small_dir).collect()
    assert sorted((tuple(r) for r in got), key=repr) == trie(rebuilt(rows))


def test_no_conversations_give_no_nodes(spark):
    empty = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert conversation_trie.prefix_trie(conversation_trie.rebuilt_conversations(empty)).count() == 0


def test_closing_parentheses_and_range_minima_match_a_plain_scan():
    rng = np.random.default_rng(6)
    depth = [0]
    for _ in range(3000):
        depth.append(int(rng.integers(max(1, depth[-1] - 5), depth[-1] + 2)))
    pairs, stack, closes = Parentheses(np.array(depth)), [], {}
    at = 0
    for i, d in enumerate([*depth, 0]):
        while stack and depth[stack[-1]] >= d:
            closes[stack.pop()] = at
            at += 1
        stack.append(i)
        at += 1
    assert pairs.find_close().tolist() == [closes[i] for i in range(len(depth))]
    values, start = rng.integers(0, 1000, 500), rng.integers(0, 499, 200)
    end = start + 1 + rng.integers(0, 500 - start)
    assert range_min(values, start, end).tolist() == [values[a:b].min() for a, b in zip(start, end)]
