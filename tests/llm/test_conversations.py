"""The prefix trie against one that is built from whole conversations in plain Python."""

from __future__ import annotations

import random
from hashlib import sha256

import pytest

from clickpulse.llm.conversations import numbered_turns, prefix_trie

SCHEMA = "conv_id long, turn long, role string, text string, depth string, node string"


def plain_trie(conversations):
    """``conversations`` maps ids to lists of (role, text)."""
    members = {}
    for i, turns in conversations.items():
        for d in range(len(turns) + 1):
            members.setdefault(tuple(turns[:d]), []).append(i)
    out = []
    for prefix, ids in members.items():
        under = [p for p in members if p[:len(prefix)] == prefix]
        ends = sorted(i for i in ids if len(conversations[i]) == len(prefix))
        out.append((min(ids), len(prefix), min(members[prefix[:-1]]) if prefix else None, len(ids),
                    sum(len(p) == len(prefix) + 1 for p in under),
                    sum(not any(q[:-1] == p for q in members if q) for p in under),
                    sum((len(members[p]) - 1) * len(p[-1][1].encode()) for p in under if p),
                    sha256(",".join(map(str, ends)).encode()).hexdigest()))
    return sorted(out)


def table(spark, conversations):
    """Rows in the form that the trie takes; an empty conversation is a row of depth 0."""
    rows = [(i, d, *turn) for i, turns in conversations.items() for d, turn in enumerate(turns, 1)]
    rows += [(i, 0, "", "") for i, turns in conversations.items() if not turns]
    return spark.createDataFrame(rows, "conv_id long, depth long, role string, text string")


def made_conversations(seed):
    rng = random.Random(seed)
    made = {i: [(rng.choice("ua"), rng.choice(["", "é", "hello"])) for _ in range(rng.randint(0, 4))] for i in range(40)}
    long = [("u", f"turn {i}") for i in range(60)]  # one line of many turns, with branches and copies
    made |= {(1 << 60) + i: long[:k] + [("a", str(i % 3))] * (i % 2) for i, k in enumerate([60, 60, 45, 30, 30, 31, 7, 60])}
    made |= {1000 + i: [("s", "you help")] + [("u", str(j)) for j in range(i % 4)] for i in range(30)}
    return made


@pytest.mark.parametrize("block", [1 << 14, 20])
def test_trie_equals_plain_trie(spark, block):
    made = made_conversations(block)
    assert sorted(map(tuple, prefix_trie(table(spark, made), block).collect())) == sorted(plain_trie(made), key=lambda r: r[:2])


def test_turns_are_numbered_with_nulls_ties_and_repeats(spark):
    rows = [(7, 5, "u", "b", "", ""), (7, None, None, "first", "", ""), (7, 5, "u", "a", None, None), (7, 5, "u", "a", "", ""),
            (None, 1, "u", "no conversation", "", ""), (8, None, None, None, "", "")]
    got = sorted(tuple(r) for r in numbered_turns(spark.createDataFrame(rows, SCHEMA)).select("conv_id", "depth", "role", "text").collect())
    assert got == [(7, 1, "", "first"), (7, 2, "u", "a"), (7, 3, "u", "a"), (7, 4, "u", "b"), (8, 1, "", "")]


def test_no_conversations(spark):
    assert prefix_trie(table(spark, {})).collect() == []
    assert [r["n_convs"] for r in prefix_trie(table(spark, {5: []})).collect()] == [1]
