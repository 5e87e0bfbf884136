"""The tree of conversation beginnings, held against a plain restatement."""

import random

import numpy as np
import pytest

from logsift.llm.prefix_trie import SlotTable, prefix_trie
from tests.llm.trie_brute import prefix_tree

TURNS = "conv_id long, turn int, role string, text string, node int, depth string"


def table(spark, rows):
    """Turns with further columns whose names the operation uses itself."""
    return spark.createDataFrame([(*r, 1, "x") for r in rows], TURNS)


@pytest.mark.parametrize("limits", [{}, {"subtree_convs": 3, "chunk_nodes": 5}, {"subtree_convs": 1, "top_nodes": 10_000, "chunk_nodes": 1}])
def test_tree_equals_a_plain_one(spark, limits):
    draw = random.Random(8)
    talks = {}
    for conv in range(400):
        donor = talks.get(draw.randrange(conv // 3 + 1), [])
        talks[conv] = donor[:draw.randrange(8)] + [(draw.choice(["user", "assistant"]), draw.choice(["a", "bb", "é" * 9])) for _ in range(draw.randrange(5))]
    for conv in range(400, 600):  # made up: a third of all conversations are one
        talks[conv] = [("user", "hello"), ("assistant", "hello")]
    rows = [(conv, k, role, text) for conv, turns in talks.items() for k, (role, text) in enumerate(turns)]
    draw.shuffle(rows)
    found = prefix_trie(table(spark, rows), spark.createDataFrame([(c,) for c in talks], "conv_id long"), **limits).collect()
    assert len(found) == len({tuple(r) for r in found})
    assert {tuple(r) for r in found} == prefix_tree(talks)


def test_odd_turns(spark):
    rows = [(1, 1, None, "b"), (1, None, "user", None), (2, 0, "user", ""), (2, 1, "", "b"), (None, 0, "user", "x"), (3, 0, "user", "x" * 200_000), (3, 0, "user", "x" * 200_000)]
    wanted = prefix_tree({1: [("user", ""), ("", "b")], 2: [("user", ""), ("", "b")], 3: [("user", "x" * 200_000)] * 2})
    assert {tuple(r) for r in prefix_trie(table(spark, rows)).collect()} == wanted
    assert prefix_trie(table(spark, [])).count() == 0
    alone = prefix_trie(table(spark, []), spark.createDataFrame([(5,), (5,), (None,)], "conv_id long")).collect()
    assert {tuple(r) for r in alone} == prefix_tree({5: []})


def test_a_very_long_conversation(spark):
    rows = spark.range(30_000).selectExpr("7L AS conv_id", "id AS turn", "'user' AS role", "cast(id AS string) AS text")
    row = prefix_trie(rows).groupBy().agg({"depth": "max", "n_leaves": "max", "n_children": "max", "n_convs": "max"}).first()
    assert sorted(row) == [1, 1, 1, 30_000]


def test_slots_have_neither_gaps_nor_collisions():
    digests = np.random.default_rng(9).integers(0, 2**64, (5000, 2), dtype=np.uint64)
    slots = SlotTable(digests[:4000])
    assert sorted(slots.slots(digests[:4000])) == list(range(4000))
    assert (slots.slots(digests[4000:]) == -1).all()
    assert len(SlotTable(digests[:0]).slots(digests[:5])) == 5
