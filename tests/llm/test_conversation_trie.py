"""Prefix tries compared with a plain recursive version."""

import hashlib
import random

import pytest

from lendlens.llm.conversation_trie import conversation_trie

SCHEMA = "conv_id long, turn long, role string, text string, depth long, path string"


def brute_force(rows, more=()):
    turns = {conv: [] for conv in more}
    for conv, turn, role, text, *_ in rows:
        if conv is not None:
            turns.setdefault(conv, []).append((turn is not None, turn or 0, role or "", text or ""))
    turns = {conv: tuple(x[2:] for x in sorted(own)) for conv, own in turns.items()}
    members = {}
    for conv, own in turns.items():
        for depth in range(len(own) + 1):
            members.setdefault(own[:depth], []).append(conv)
    children = {path: [] for path in members}
    for path in members:
        if path:
            children[path[:-1]].append(path)

    def totals(path):
        leaves, saved = 0, (len(members[path]) - 1) * len(path[-1][1]) if path else 0
        for child in children[path]:
            leaves, saved = (x + y for x, y in zip((leaves, saved), totals(child)))
        return leaves or 1, saved

    def ends(path):
        ids = ",".join(str(conv) for conv in sorted(members[path]) if len(turns[conv]) == len(path))
        return hashlib.sha256(ids.encode()).hexdigest() if ids else None

    return {
        (min(own), len(path), min(members[path[:-1]]) if path else None, len(own), len(children[path]), *totals(path), ends(path))
        for path, own in members.items()
    }


def found(spark, rows, more=()):
    rows = [(*row, 0, "p") for row in rows]  # columns that clash with names used inside
    more = spark.createDataFrame([(conv,) for conv in more], "conv_id long")
    nodes = [tuple(row) for row in conversation_trie(spark.createDataFrame(rows, SCHEMA), more).collect()]
    assert len(nodes) == len(set(nodes))
    return set(nodes)


@pytest.mark.parametrize("in_one_task", [True, False])
def test_equals_a_plain_trie(spark, monkeypatch, in_one_task):
    if not in_one_task:
        monkeypatch.setattr("lendlens.llm.conversation_trie.LEAST_TURNS", 40)
        monkeypatch.setattr("lendlens.llm.conversation_trie.LAST_ROWS", 12)
    r, rows = random.Random(5), []
    for conv in range(200):  # made-up turns, so few different ones that conversations share long beginnings
        text = "ab" if conv % 3 else "a"
        rows += [(conv, turn, r.choice(("user", None)), r.choice(text) * (turn + 1)) for turn in range(r.choice((1, 2, 3, 6, 12)))]
    rows += [(conv, turn, "user", "same") for conv in range(300, 330) for turn in range(25)]
    assert found(spark, rows) == brute_force(rows)


def test_odd_turns(spark):
    rows = [(1, None, None, None), (1, 0, "user", "\U0001f600é"), (1, 0, "user", "\U0001f600é"), (2, 5, "", ""), (None, 0, "user", "a")]
    rows += [(3, 0, "a:b", "c"), (4, 0, "a", "b:c"), (-5, 0, "user", "x" * 100000)]
    assert found(spark, rows, (7, 1, None)) == brute_force(rows, (7, 1))


def test_conversations_without_turns_and_none_at_all(spark):
    assert found(spark, [], (3, 4)) == brute_force([], (3, 4))
    assert found(spark, []) == set()
