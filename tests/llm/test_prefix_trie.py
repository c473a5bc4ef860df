"""The tree of shared first turns against a dictionary of all prefixes; the chat turns are made up."""

import hashlib
import random
from collections import defaultdict

import pytest

from airgrid.llm.prefix_trie import prefix_trie

SCHEMA = "conv_id long, turn int, role string, text string, prior string, depth string"


def tree_by_definition(conversations):
    members, children = defaultdict(list), defaultdict(set)
    for conv_id, turns in sorted(conversations.items()):
        for depth in range(len(turns) + 1):
            members[turns[:depth]].append(conv_id)
            if depth:
                children[turns[:depth - 1]].add(turns[:depth])
    leaves, saved, rows = {}, {}, set()
    for node in sorted(members, key=len, reverse=True):
        leaves[node] = sum(leaves[c] for c in children[node]) or 1
        own = (len(members[node]) - 1) * len(node[-1][1].split()) if node else 0
        saved[node] = own + sum(saved[c] for c in children[node])
        ends = ",".join(str(c) for c in members[node] if len(conversations[c]) == len(node))
        rows.add((members[node][0], len(node), members[node[:-1]][0] if node else None, len(members[node]),
                  len(children[node]), leaves[node], saved[node], hashlib.sha256(ends.encode()).hexdigest()))
    return rows


@pytest.fixture(scope="module")
def conversations():
    rng = random.Random(11)
    made = {}
    for conv_id in range(150):
        start = made[rng.randrange(conv_id)] if conv_id and rng.random() < 0.7 else ()
        more = [(rng.choice(["user", "assistant", ""]), " ".join(rng.choices("abc", k=rng.randint(0, 3))))
                for _ in range(rng.randint(0, 4))]
        made[conv_id] = (*start[:rng.randint(0, 9)], *more)
    return made


@pytest.mark.parametrize("block", [3, 8])
def test_nodes_match_all_prefixes(spark, conversations, block):
    rows = [(c, turn if turn else None, role or None, text or None, "x", "y")
            for c, turns in conversations.items() for turn, (role, text) in enumerate(turns)]
    random.Random(1).shuffle(rows)
    every = spark.createDataFrame([(c,) for c in conversations], "conv_id long")
    found = prefix_trie(spark.createDataFrame(rows, SCHEMA), every, block).collect()
    assert len(found) == len({(r["conv_id"], r["depth"]) for r in found})
    assert set(map(tuple, found)) == tree_by_definition(conversations)


def test_empty_tables(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert prefix_trie(none).count() == 0
    alone = prefix_trie(none, spark.createDataFrame([(7,)], "conv_id long")).first()
    assert tuple(alone)[:7] == (7, 0, None, 1, 0, 1, 0)
