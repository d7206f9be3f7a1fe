"""The conversation trie against one built with dictionaries."""

import random
from collections import Counter, defaultdict

import pytest

from clickpulse.llm import conversation_trie as T

SCHEMA = "conv_id long, turn long, role string, text string, node string, depth string"


def _brute(rows, others=()):
    found = {c: [] for c in others}
    for conv, turn, role, text, *_ in rows:
        if conv is not None:
            found.setdefault(conv, []).append((turn is not None, turn or 0, role or "", text or ""))
    members, ends = defaultdict(list), {}
    for conv, turns in found.items():
        path = tuple(x[2:] for x in sorted(turns))
        ends[conv] = len(path)
        for depth in range(len(path) + 1):
            members[path[:depth]].append(conv)
    children, leaves, saved = Counter(x[:-1] for x in members if x), Counter(), Counter()
    for path, convs in members.items():
        for depth in range(len(path) + 1):
            leaves[path[:depth]] += not children[path]
            saved[path[:depth]] += (len(convs) - 1) * (len(path[-1][1].encode()) if path else 0)
    nodes = [(len(p), min(m), min(members[p[:-1]]) if p else None, len(m), children[p], leaves[p], saved[p]) for p, m in members.items()]
    return Counter(nodes), ends


def _compare(spark, rows, band, others=()):
    turns = spark.createDataFrame(rows, SCHEMA)
    trie = T.conversation_trie(turns, spark.createDataFrame([(c,) for c in others], "conv_id int") if others else None, band)
    nodes = trie.nodes.select("depth", "conv_id", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_bytes")
    depths = {r.node: r.depth for r in trie.nodes.collect()}
    want, ends = _brute(rows, others)
    assert Counter(map(tuple, nodes.collect())) == want
    assert {r.conv_id: depths[r.node] for r in trie.ends.collect()} == ends


@pytest.mark.parametrize("band", [2, 3, 32])
def test_trie_equals_brute_force(spark, band, monkeypatch):
    # Made-up chats that begin alike, with null, empty and repeated turns and clashing columns.
    monkeypatch.setattr(T, "STRETCH", 4)
    choose = random.Random(band)
    rows = [
        (conv, turn if choose.random() < 0.9 else None, choose.choice(["user", None]), choose.choice(["é", "b", "", None]), "x", "y")
        for conv in range(-5, 40)
        for turn in range(-1, choose.choice([1, 3, 9, 14]))
    ]
    _compare(spark, [*rows, *rows[:7], (None, 1, "user", "lost", "x", "y")], band, others=(3, 100, 101))


def test_long_conversation_and_no_conversation(spark):
    # One made-up chat much longer than the bands are high, and one that leaves it half way.
    rows = [(conv, turn, "user", str(turn), "", "") for conv, length in ((1, 70), (2, 35)) for turn in range(length)]
    _compare(spark, [*rows, (2, 40, "user", "other", "", "")], 4)
    none = T.conversation_trie(spark.createDataFrame([], SCHEMA))
    assert none.nodes.collect() == none.ends.collect() == []
