import hashlib
import random
import re

import pytest

from cyclescope.llm import trie
from cyclescope.llm.trie import prefix_trie

COLUMNS = "conv_id bigint, turn int, role string, text string, path string, depth int"


def expected(conversations):
    """The same, node by node, from a dictionary of ids and turns."""
    members, ends = {}, {}
    for conv, turns in conversations.items():
        ends.setdefault(tuple(turns), []).append(conv)
        for depth in range(len(turns) + 1):
            members.setdefault(tuple(turns[:depth]), []).append(conv)
    children = {}
    for node in members:
        if node:
            children.setdefault(node[:-1], []).append(node)

    def subtree(node):
        below = [subtree(child) for child in children.get(node, [])]
        words = len(re.findall(r"[^\x20\x09-\x0D]+", node[-1][1])) if node else 0
        leaves, saved = sum(b[0] for b in below) or 1, sum(b[1] for b in below) + (len(members[node]) - 1) * words
        totals[node] = leaves, saved
        return leaves, saved

    totals = {}
    if members:
        subtree(())
    return sorted((min(convs), len(node), min(members[node[:-1]]) if node else -1, len(convs), len(children.get(node, [])),
                   *totals[node], hashlib.sha256(",".join(map(str, sorted(ends.get(node, [])))).encode()).hexdigest())
                  for node, convs in members.items())


def check(spark, conversations):
    rows = [(conv, None, None, None, "x", 1) for conv in conversations]
    rows += [(conv, i, role or None, text or None, "x", 1) for conv, turns in conversations.items()
             for i, (role, text) in enumerate(turns)]
    random.Random(1).shuffle(rows)
    got = prefix_trie(spark.createDataFrame(rows, COLUMNS)).collect()
    assert sorted(tuple(-1 if v is None else v for v in row) for row in got) == expected(conversations)


@pytest.mark.parametrize("cells", [1 << 20, 12])
def test_equals_a_trie_built_by_hand(spark, monkeypatch, cells):
    # Made-up turns. With few cells, most nodes lie in several blocks.
    monkeypatch.setattr(trie, "CELLS", cells)
    draw = random.Random(7)
    said = [("user", "hi"), ("user", "hi there"), ("assistant", "hi"), ("", ""), ("user", " a\tb \x0b c "), ("us", "erhi")]
    talks = {conv: [draw.choice(said[:draw.choice((1, 2, 6))]) for _ in range(draw.randrange(6))]
             for conv in draw.sample(range(-50, 10**12), 300)}
    talks |= {10**13 + i: [said[0], said[1]] for i in range(200)}
    talks[5] = [draw.choice(said) for _ in range(700)]
    check(spark, talks)


def test_one_conversation_and_none(spark):
    check(spark, {3: []})
    check(spark, {3: [("user", "word")], 4: [("user", "word")]})
    check(spark, {})


def test_short_conversations_after_a_long_one(spark, monkeypatch):
    # Made-up turns.
    monkeypatch.setattr(trie, "CELLS", 1)
    check(spark, {i: [("user", str(i))] * (9 if i % 3 else i % 2) for i in range(40)})


def test_rows_without_conversation_and_repeated_turns(spark):
    # Made-up turns.
    rows = [(None, 1, "user", "lost", "x", 1), (1, 1, "user", "a", "x", 1), (1, 1, "user", "a", "x", 1),
            (2, 1, "user", "b", "x", 1), (2, 1, "user", "a", "x", 1), (3, 1, "user", "a", "x", 1), (3, 1, "user", "b", "x", 1)]
    got = {(r.conv_id, r.depth): r.n_convs for r in prefix_trie(spark.createDataFrame(rows, COLUMNS)).collect()}
    assert got[1, 0] == 3 and got[1, 2] == 1 and got[2, 2] == 2
