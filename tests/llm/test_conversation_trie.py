"""The trie equals one built from whole rebuilt conversations in plain Python."""

import hashlib
import random
import zlib

import pytest
from pyspark.sql import functions as F

from reelcart.llm import conversation_trie
from reelcart.llm.conversation_trie import joined, prefix_trie, shared_beginnings_job, sorted_turns
from reelcart.llm.tables import read_texts

SCHEMA = "conv_id long, turn long, role string, text string, n_chars string"


def by_hand(rows, head=lambda c: zlib.crc32(str(c).encode()) % 6, every=100):
    turns = {}
    for conv_id, turn, role, text, *_ in rows:
        turns.setdefault(conv_id, []).append((turn is not None, turn or 0, role or "", text or ""))
    turns = {c: [t[2:] for t in sorted(own)] for c, own in turns.items()}
    members, ends = {}, {}
    for c in sorted(turns):
        path = turns.get(c - c % every, [])[:head(c)] + turns[c][head(c):]
        for depth in range(len(path) + 1):
            members.setdefault(tuple(path[:depth]), []).append(c)
        ends.setdefault(tuple(path), []).append(c)
    children, leaves, saved = {}, dict.fromkeys(members, 0), dict.fromkeys(members, 0)
    for node in members:
        if node:
            children[node[:-1]] = children.get(node[:-1], 0) + 1
    for node, convs in members.items():
        for depth in range(len(node) + 1):
            leaves[node[:depth]] += node not in children
            saved[node[:depth]] += (len(convs) - 1) * len(node[-1][1]) if node else 0
    return sorted((convs[0], len(node), members[node[:-1]][0] if node else -1, len(convs), children.get(node, 0), leaves[node],
                   saved[node], hashlib.sha256(",".join(map(str, ends.get(node, []))).encode()).hexdigest())
                  for node, convs in members.items())


def found(trie):
    return sorted((r.conv_id, r.depth, -1 if r.parent_conv_id is None else r.parent_conv_id, *r[3:]) for r in trie.collect())


def branched(spark, rows):
    conv_id = F.col("conv_id")
    return prefix_trie(spark.createDataFrame(rows, SCHEMA), conv_id - conv_id % 100, F.crc32(conv_id.cast("string")) % 6, 5)


@pytest.fixture
def small_blocks(monkeypatch):
    monkeypatch.setattr(conversation_trie, "BLOCK", 3)


def test_table(spark, tables):
    rows = [tuple(r) for r in read_texts(spark, tables, "conversations").collect()]
    assert found(shared_beginnings_job(spark, tables)) == by_hand(rows)


def test_random_turns(spark, tables, small_blocks):
    """Few different turns, so that many conversations meet; one holds a third of the rows and spans tasks."""
    read_texts(spark, tables, "conversations")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    draw = random.Random(6)
    some = lambda n: [draw.choice([None, *range(9)]) for _ in range(n)]
    rows = [(c, t, draw.choice(["user", None]), draw.choice(["a", "é", "", None]), "x")
            for c in draw.sample(range(400), 150) for t in some(draw.randint(1, 8))]
    rows += [(200, i, "user", "ab"[i % 2], "x") for i in range(300)] + [(300, 1, "user", "a", "x")] * 40
    try:
        assert found(branched(spark, draw.sample(rows, len(rows)))) == by_hand(rows)
        tasks = sorted_turns(spark.createDataFrame(rows, SCHEMA), 13).where("conv_id = 200").select("task").distinct()
        assert tasks.count() > 1
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def test_empty_and_turnless(spark, tables):
    read_texts(spark, tables, "conversations")
    assert found(branched(spark, [])) == []
    rows = [(c, 1, "user", "a", None) for c in range(101, 140)]  # the one they branch off is missing
    assert found(branched(spark, rows + [(None, 1, "user", "a", None)])) == by_hand(rows)


def test_runs_join_in_any_grouping():
    a, b, c = (2, 11), (3, 5), (1, 7)
    assert joined(joined(a, b, 13), c, 13) == joined(a, joined(b, c, 13), 13)
