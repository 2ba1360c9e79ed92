"""The tree of conversation beginnings against a plain computation, on small invented turns."""

import hashlib
import random
from collections import defaultdict

import pytest

from hrforge.llm import prefix_tree


def expected(conversations):
    members = defaultdict(list)
    for c in sorted(conversations):
        for d in range(len(conversations[c]) + 1):
            members[conversations[c][:d]].append(c)
    out = {}
    for prefix, ids in members.items():
        below = [p for p in members if p[: len(prefix)] == prefix]
        childless = [p for p in below if not any(q[:-1] == p for q in members if q)]
        saved = sum((len(members[p]) - 1) * len(p[-1][1].split()) for p in below if p)
        ends = ",".join(str(c) for c in ids if conversations[c] == prefix)
        parent = members[prefix[:-1]][0] if prefix else None
        out[ids[0], len(prefix)] = (parent, len(ids), sum(p[:-1] == prefix for p in below if p), len(childless), saved, hashlib.sha256(ends.encode()).hexdigest())
    return out


@pytest.mark.parametrize("small", [1 << 16, 7])
def test_tree_equals_brute_force(spark, monkeypatch, small):
    monkeypatch.setattr(prefix_tree, "SMALL", small)
    rng = random.Random(3)
    conversations = {}
    for c in range(0, 900, 3):
        base = conversations[rng.choice(list(conversations))] if c and rng.random() < 0.7 else ()
        base = base[: rng.randrange(5)]
        conversations[c] = base + tuple((rng.choice(["user", ""]), rng.choice(["a b", "c", "", "a  b\tc d"])) for _ in range(rng.randrange(4)))
    for c in range(1000, 1600):
        conversations[c] = conversations[3]  # many copies of one conversation
    rows = [(c, t if t else None, r or None, x or None, "x") for c, turns in conversations.items() for t, (r, x) in enumerate(turns)]
    rng.shuffle(rows)
    turns = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string, depth string")
    ids = spark.createDataFrame([(c,) for c in conversations], "conv_id long")
    out = prefix_tree.build(spark, prefix_tree.turn_keys(turns), ids).collect()
    assert {(r[0], r[1]): tuple(r)[2:] for r in out} == expected(conversations)
    assert len(out) == len({(r[0], r[1]) for r in out})


def test_repeated_turns_and_empty_tables(spark):
    turns = spark.createDataFrame([(1, 0, "u", "a"), (1, 0, "u", "a"), (2, None, "u", "a")], "conv_id long, turn int, role string, text string")
    out = prefix_tree.build(spark, prefix_tree.turn_keys(turns))
    assert sorted((r["conv_id"], r["depth"], r["n_convs"]) for r in out.collect()) == [(1, 0, 2), (1, 1, 2), (1, 2, 1)]
    assert prefix_tree.build(spark, prefix_tree.turn_keys(turns.where("false"))).count() == 0
