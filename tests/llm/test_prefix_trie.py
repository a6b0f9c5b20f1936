"""The conversation trie compared with one built turn by turn."""

from __future__ import annotations

import hashlib
import random

from loanlab.llm.prefix_trie import conversation_paths, ending_digests, prefix_nodes

SCHEMA = "conv_id long, turn int, role string, text string, depth int, key string"


def _expected(conversations):
    nodes = {}
    for conv_id, turns in conversations.items():
        for depth in range(len(turns) + 1):
            nodes.setdefault(turns[:depth], []).append(conv_id)
    children = {}
    for path in nodes:
        if path:
            children.setdefault(path[:-1], []).append(path)
    below = {}
    for path in sorted(nodes, key=len, reverse=True):
        own = children.get(path, [])
        saved = (len(nodes[path]) - 1) * len(path[-1][1]) if path else 0
        below[path] = sum(below[c][0] for c in own) or 1, saved + sum(below[c][1] for c in own)
    for path, members in nodes.items():
        ends = ",".join(str(c) for c in sorted(members) if conversations[c] == path)
        yield (min(members), len(path), min(nodes[path[:-1]]) if path else None, len(members), len(children.get(path, [])),
               *below[path], hashlib.sha256(ends.encode()).hexdigest() if ends else None)


def _found(turns, named, ranges):
    paths = conversation_paths(turns, named)
    return sorted(map(tuple, prefix_nodes(paths, ranges).join(ending_digests(paths), "key", "left").drop("key").collect()), key=str)


def test_trie(spark):
    rng = random.Random(4)
    # Made-up turns: few different ones, so conversations share beginnings, whole paths and long tails.
    said = [("user", "a"), ("user", "bb"), ("assistant", "ccc"), ("", ""), ("a", "ssé"), ("as", "sé")]
    preamble = tuple(rng.choices(said, k=70))
    conversations = {}
    for conv_id in rng.sample(range(-50, 2000), 300):
        start = rng.choice([(), preamble[:rng.choice([1, 31, 32, 33, 64, 70])]])
        conversations[conv_id] = start + tuple(rng.choices(said, k=rng.randint(0, 4)))
    conversations[3000] = preamble + tuple(rng.choices(said, k=500))
    rows = [(c, t, *turn, 0, "") for c, turns in conversations.items() for t, turn in enumerate(turns)]
    rng.shuffle(rows)
    turns = spark.createDataFrame(rows + [(None, 0, "user", "nobody's", 0, "")], SCHEMA)
    named = spark.createDataFrame([(c,) for c in conversations], "conv_id int")
    expected = sorted(_expected(conversations), key=str)
    for ranges in (1, 5, 40):
        assert _found(turns, named, ranges) == expected


def test_nulls_repeated_turns_and_no_turns(spark):
    turns = [(1, 1, "user", "x"), (1, None, None, None), (1, 1, "user", "x"), (2, 0, "", ""), (2, 5, "user", "x")]
    found = _found(spark.createDataFrame([(*t, 0, "") for t in turns], SCHEMA), None, 3)
    assert found == sorted(_expected({1: (("", ""), ("user", "x"), ("user", "x")), 2: (("", ""), ("user", "x"))}), key=str)
    assert _found(spark.createDataFrame([], SCHEMA), None, 3) == []
    only = spark.createDataFrame([(7,), (7,), (8,)], "conv_id long")
    assert _found(spark.createDataFrame([], SCHEMA), only, 3) == list(_expected({7: (), 8: ()}))
