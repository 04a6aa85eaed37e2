"""The prefix tree of conversations against one built in plain dictionaries, on made-up turns."""

import collections
import random

import pytest

from hearth.llm.prefix_trie import prefix_trie

SCHEMA = "conv_id long, depth int, turns array<struct<role: string, text: string>>"


def plain_trie(turns_by_id):
    """{(conv_id, depth): (parent, conversations, children, leaves, saved, ends)}"""
    members, ends, children = (collections.defaultdict(list) for _ in range(3))
    for conv_id, turns in sorted(turns_by_id.items()):
        for depth in range(len(turns) + 1):
            if turns[:depth] not in members and depth:
                children[turns[: depth - 1]].append(turns[:depth])
            members[turns[:depth]].append(conv_id)
        ends[turns].append(conv_id)
    leaves, saved, out = {}, {}, {}
    for node in sorted(members, key=len, reverse=True):
        own = len(node[-1][1].encode()) if node else 0
        leaves[node] = sum(leaves[c] for c in children[node]) or 1
        saved[node] = (len(members[node]) - 1) * own + sum(saved[c] for c in children[node])
        parent = members[node[:-1]][0] if node else None
        out[members[node][0], len(node)] = (parent, len(members[node]), len(children[node]), leaves[node], saved[node], ends[node])
    return out


def found_trie(conversations):
    nodes, ends = prefix_trie(conversations)
    at = collections.defaultdict(list)
    for r in sorted(ends.collect()):
        at[r["conv_id"], r["depth"]] += r["ends"]
    rows = nodes.collect()
    out = {
        (r["conv_id"], r["depth"]): (
            r["parent_conv_id"], r["n_convs"], r["n_children"], r["n_leaves"], r["saved_tokens"], at[r["conv_id"], r["depth"]]
        )
        for r in rows
    }
    assert len(out) == len(rows)
    return out


@pytest.mark.parametrize("blocks", [1, 8, 60])
def test_same_tree_as_plain_version(spark, blocks):
    draw = random.Random(blocks)
    turn = [("user", "hé"), ("user", ""), ("assistant", "a"), ("", "a"), ("assistant", "a long answer")]
    made_up = {i * 7 - 50: tuple(draw.choices(turn, k=draw.choice([0, 1, 2, 3, 9]))) for i in range(300)}
    made_up |= {i: (turn[0], turn[2], turn[0]) for i in range(5_000, 5_150)}
    made_up[9_000] = tuple(draw.choices(turn, k=2_000))
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", blocks)
    try:
        found = found_trie(spark.createDataFrame([(i, 1, [*t]) for i, t in made_up.items()], SCHEMA))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert found == plain_trie(made_up)


def test_nulls_and_repeated_rows(spark):
    rows = [(1, 0, None), (2, 0, []), (None, 0, [("user", "a")]), (3, 0, [(None, None)]), (4, 0, [("", "")]), (5, 0, [("b", "a")]), (5, 0, [("b", "a")])]
    assert found_trie(spark.createDataFrame(rows, SCHEMA)) == plain_trie({1: (), 2: (), 3: (("", ""),), 4: (("", ""),), 5: (("b", "a"),)})


def test_empty_table(spark):
    assert found_trie(spark.createDataFrame([], SCHEMA)) == {}
