"""The tree of conversation openings against a plain count of all openings."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import pytest

from rareclass.llm import prefixes

COLUMNS = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]


def counted_openings(conversations: dict[int, list[tuple[str, str]]]) -> list[tuple]:
    """Every opening of every conversation, held in plain dictionaries."""
    members, ends = defaultdict(set), defaultdict(list)
    for c, turns in conversations.items():
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].add(c)
        ends[tuple(turns)].append(c)
    rows = []
    for node, own in members.items():
        below = [other for other in members if other[:len(node)] == node]
        saved = sum((len(members[o]) - 1) * len(o[-1][1].encode()) for o in below if o)
        leaves = sum(not any(len(x) > len(o) and x[:len(o)] == o for x in members) for o in below)
        parent = min(members[node[:-1]]) if node else None
        listed = ",".join(map(str, sorted(ends[node])))
        rows.append((min(own), len(node), parent, len(own), sum(len(o) == len(node) + 1 for o in below), leaves, saved,
                     hashlib.sha256(listed.encode()).hexdigest()))
    return sorted(rows, key=str)


def made_up_conversations() -> dict[int, list[tuple[str, str]]]:
    """Invented chats: common openings, a large group of equal ones, long ones, and some without turns."""
    draw = random.Random(5)
    turns = [("user", "hi"), ("assistant", "hi"), ("user", ""), ("", "héllo"), ("user", "a" * 40)]
    chats = {c * 7: draw.choices(turns[:3], k=draw.randint(0, 6)) for c in range(150)}
    chats |= {5000 + c: [turns[0], turns[1], turns[4]] for c in range(60)}
    chats |= {9000 + c: [turns[0]] * (30 + c) + [turns[3]] * (c % 3) for c in range(8)}
    return chats


@pytest.mark.parametrize(("turns_per_block", "blocks_joined"), [(10_000, 64), (40, 3)])
def test_tree_equals_counted_openings(spark, turns_per_block, blocks_joined):
    chats = made_up_conversations()
    rows = [(c, i, r or None, t or None, 1) for c, turns in chats.items() for i, (r, t) in enumerate(turns)]
    random.Random(1).shuffle(rows)
    table = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string, path int")
    ids = spark.createDataFrame([(c,) for c in chats], "conv_id long")
    got = prefixes.conversation_tree(table, ids, turns_per_block, blocks_joined).select(COLUMNS).collect()
    assert sorted(map(tuple, got), key=str) == counted_openings(chats)


def test_odd_rows(spark):
    schema = "conv_id long, turn int, role string, text string"
    assert prefixes.conversation_tree(spark.createDataFrame([], schema)).count() == 0
    rows = [(1, None, "user", "b"), (1, 0, "user", "a"), (1, 0, "user", "a"), (2, 5, None, None), (None, 1, "user", "x")]
    got = prefixes.conversation_tree(spark.createDataFrame(rows, schema)).select(COLUMNS).collect()
    wanted = counted_openings({1: [("user", "b"), ("user", "a"), ("user", "a")], 2: [("", "")]})
    assert sorted(map(tuple, got), key=str) == wanted


def test_two_fattest_number_ends_in_most_zeros():
    for low in range(40):
        for high in range(low + 1, 41):
            best = max(range(low + 1, high + 1), key=lambda n: n & -n)
            assert prefixes.two_fattest(low, high) == best
