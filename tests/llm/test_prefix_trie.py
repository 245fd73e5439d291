"""The trie of conversation beginnings against a plain computation. All turns are made up for the test."""

import hashlib
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from adfunnel.llm.prefix_trie import prefix_trie, turn_lists

TURNS = "conv_id long, turn long, role string, text string, id string"


def plain_trie(conversations):
    members = defaultdict(list)
    for conv, turns in conversations:
        for depth in range(len(turns) + 1):
            members[turns[:depth]].append((conv, len(turns)))
    children, leaves, saved = defaultdict(int), defaultdict(int), defaultdict(int)
    for node, found in members.items():
        if node:
            children[node[:-1]] += 1
        for depth in range(len(node) + 1):
            leaves[node[:depth]] += all(n == len(node) for _, n in found)
            saved[node[:depth]] += (len(found) - 1) * (len(node[-1][1].split()) if node else 0)
    rows = []
    for node, found in members.items():
        ends = ",".join(str(c) for c, n in sorted(found) if n == len(node))
        rows.append((min(found)[0], len(node), min(members[node[:-1]])[0] if node else None, len(found), children[node],
                     leaves[node], saved[node], hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(rows, key=repr)


def made_up_turns():
    same = [("user", "how do I sort a list"), ("assistant", "call sorted on it")]
    conversations = {c: same for c in range(100, 700)}  # many copies of one conversation
    conversations |= {c: same[:1] + [("assistant", f"answer {c % 7}")] + [("user", "thanks")] * (c % 3) for c in range(60)}
    conversations |= {c: [("user", "count on")] + [("assistant", f"number {i}") for i in range(c - 800)] for c in (870, 900, 864)}
    conversations[990] = [("", ""), ("user", "")]
    return conversations


@pytest.mark.parametrize("shards", [1, 7, 200])
def test_trie_equals_plain_one_however_it_is_cut(spark, shards):
    conversations = made_up_turns()
    rows = [(c, i if i else None, *(x or None for x in turn), "own") for c, turns in conversations.items() for i, turn in enumerate(turns)]
    lists = turn_lists(spark.createDataFrame(rows, TURNS).repartition(5))
    got = sorted((tuple(r) for r in prefix_trie(lists, shards).collect()), key=repr)
    assert got == plain_trie([(c, tuple(turns)) for c, turns in conversations.items()])


def test_conversations_without_turns_repeated_rows_and_empty_tables(spark):
    rows = spark.createDataFrame([(5, 1, "user", "a b", ""), (5, 1, "user", "a b", ""), (None, 1, "user", "x", "")], TURNS)
    lists = turn_lists(rows)
    silent = lists.select(F.lit(3).cast("long").alias("conv_id"), F.slice("turns", 1, 0).alias("turns"))
    turn = ("user", "a b")
    got = sorted((tuple(r) for r in prefix_trie(lists.union(silent), 3).collect()), key=repr)
    assert got == plain_trie([(5, (turn, turn)), (3, ())])
    assert prefix_trie(turn_lists(spark.createDataFrame([], TURNS))).count() == 0
