import random
from collections import defaultdict

import pytest

from roadflow.llm.prefix_trie import build

COLUMNS = "conv_id long, place int, role string, text string, depth int, a string"


def plain_nodes(conversations):
    """(conv_id, depth, parent_conv_id, n_convs, n_children, n_leaves, saved_bytes, conversations that end there) of each node."""
    members, children, leaves, saved = defaultdict(list), defaultdict(set), {}, {}
    for conv, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv)
    for start in members:
        if start:
            children[start[:-1]].add(start)
    for start in sorted(members, key=len, reverse=True):
        leaves[start] = sum(leaves[c] for c in children[start]) or 1
        own = (len(members[start]) - 1) * len(start[-1][1].encode()) if start else 0
        saved[start] = own + sum(saved[c] for c in children[start])
    return sorted(
        (min(convs), len(start), min(members[start[:-1]]) if start else -1, len(convs), len(children[start]), leaves[start], saved[start],
         tuple(sorted(c for c in convs if len(conversations[c]) == len(start))))
        for start, convs in members.items()
    )


def found_nodes(spark, conversations, container):
    rows = [(c, None, None, None, 1, "x") for c in conversations]
    rows += [(c, i, role, text, 1, "x") for c, turns in conversations.items() for i, (role, text) in enumerate(turns)]
    rows += [(None, 0, "user", "belongs to nobody", 1, "x")]
    trie = build(spark.createDataFrame(rows, COLUMNS).repartition(3), container)
    ends = defaultdict(list)
    for r in trie.ends.collect():
        ends[r.a, r.b].append(r.conv_id)
    return sorted(
        (r.conv_id, r.depth, -1 if r.parent_conv_id is None else r.parent_conv_id, r.n_convs, r.n_children, r.n_leaves, r.saved_bytes, tuple(sorted(ends[r.a, r.b])))
        for r in trie.nodes.collect()
    )


@pytest.mark.parametrize("container", [1, 4, 1000])
def test_trie_equals_plain_prefix_groups(spark, container):
    """The turns are made up: few different ones, so that many conversations share a beginning."""
    draw = random.Random(container)
    turns = [("user", "é"), ("user", ""), ("assistant", "é"), ("", "long text " * 9)]
    conversations = {c * 7: draw.choices(turns, (9, 2, 2, 1), k=draw.randint(0, 6)) for c in range(80)}
    shared = [("user", f"turn {i}") for i in range(30)]
    conversations |= {1000 + c: shared[: 20 + c % 11] + turns[: c % 3] for c in range(40)}
    assert found_nodes(spark, conversations, container) == plain_nodes(conversations)


def test_conversations_without_turns_and_none_at_all(spark):
    assert found_nodes(spark, {5: [], 3: []}, 1) == [(3, 0, -1, 2, 0, 1, 0, (3, 5))]
    assert found_nodes(spark, {}, 1) == []
