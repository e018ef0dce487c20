"""Repair and prefix trie of conversations against plain versions; all chat turns are made up for these tests."""

import hashlib
import re
from collections import defaultdict
from heapq import heappop, heappush

import numpy as np

from arlake.llm import conversation_repair as mend
from arlake.llm.prefix_trie import prefix_trie

RANDOM = np.random.default_rng(3)
SCHEMA = "conv_id long, turn long, role string, text string, cost string"


def plain_repair(turns):
    """Least (cost, edits) by one search that carries whole edit strings."""
    heap, done = [(0, "", 0, "")], set()
    while heap:
        cost, edits, at, roles = heappop(heap)
        state = (at, roles[-1:])
        if at == len(turns) and re.fullmatch("(s?(ua)+)?", roles):
            return cost, edits
        if state in done:
            continue
        done.add(state)
        options = [("I", 2, at, "u"), ("I", 2, at, "a")]
        if at < len(turns):
            turn = turns[at]
            options.append(("D", 3, at + 1, ""))
            if not turn.worthless and turn.initial:
                options += [("K", turn.truncated, at + 1, turn.initial), ("R", 2 + turn.truncated, at + 1, "u"), ("R", 2 + turn.truncated, at + 1, "a")]
        for edit, more, then, role in options:
            if re.fullmatch("(s?(ua)*u?)", roles + role):
                heappush(heap, (cost + more, edits + edit, then, roles + role))


def test_cheapest_edits_equal_a_plain_search():
    for size in [*range(9)] * 100:
        turns = [mend.Turn(str(RANDOM.choice(list("suuaaat"))), RANDOM.random() < 0.2, RANDOM.random() < 0.3) for _ in range(size)]
        assert mend.cheapest_edits(turns) == plain_repair(turns), turns


def test_a_long_conversation_is_repaired():
    turns = [("user" if i % 2 == 0 else "assistant", f"Turn {i}.") for i in range(3001)]
    found = mend.repair(turns)
    assert (found["cost"], found["audit"], len(found["turns"])) == (2, "K" * 3001 + "I", 3002)


def test_odd_conversations_are_counted_and_repaired(spark):
    rows = [(1, None, None, None, "x"), (1, 0, "user", "Hi", "x"), (1, 3, "user", "Hi", "x"), (1, 4, "assistant", "Yes. \n", "x"),
            (2, 5, "tool", "Done.", "x"), (None, 1, "user", "Lost.", "x"), (3, None, "system", "\t", "x")]
    found = {row.conv_id: row for row in mend.repair_conversations(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert set(found) == {1, 2, 3}
    one = found[1]
    assert (one.gaps, one.blank, one.duplicate, one.truncated, one.illegal, one.cost, one.audit) == (2, 1, 1, 1, 2, 7, "DKDK")
    assert [tuple(turn) for turn in one.turns] == [("user", "Hi"), ("assistant", "Yes. \n")]
    assert (found[2].cost, found[2].audit, found[3].audit, found[3].turns) == (3, "D", "D", [])
    assert mend.repair_conversations(spark.createDataFrame([], SCHEMA)).count() == 0


def plain_trie(conversations):
    members, children = defaultdict(list), defaultdict(set)
    for conv_id, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[turns[:depth]].append(conv_id)
            if depth:
                children[turns[:depth - 1]].add(turns[:depth])
    leaves, saved = defaultdict(int), defaultdict(int)
    for node in members:
        for depth in range(len(node) + 1):
            leaves[node[:depth]] += not children[node]
            saved[node[:depth]] += (len(members[node]) - 1) * len(re.findall(r"[^\x20\x09-\x0D]+", node[-1][1] if node else ""))
    ends = {node: ",".join(str(i) for i in sorted(ids) if conversations[i] == node) for node, ids in members.items()}
    return sorted((min(ids), len(node), min(members[node[:-1]]) if node else -1, len(ids), len(children[node]), leaves[node], saved[node],
                   hashlib.sha256(ends[node].encode()).hexdigest()) for node, ids in members.items())


def test_trie_equals_a_plain_one(spark):
    """Shared openings, one conversation of more turns than two levels of bands hold, copies, and one without turns."""
    say = [("user", "Why is that?"), ("assistant", "So  it\tis."), ("user", ""), ("assistant", "é x")]
    conversations = {i: tuple(say[k] for k in RANDOM.integers(0, 4, RANDOM.integers(0, 12))) for i in range(60)}
    long = tuple(("user", f"n {i % 7}") for i in range(150))
    conversations |= {2000: long, 70: long[:90] + (("user", "other"),), 71: long, 5000: (), 1023: long, 1024: long}
    rows = [(i, k, role or None, text or None, "x") for i, turns in conversations.items() for k, (role, text) in enumerate(turns)]
    ids = spark.createDataFrame([(i,) for i in conversations] + [(None,), (70,)], "conv_id long")
    found = prefix_trie(spark.createDataFrame([*rows, (None, 1, "user", "Lost.", "x")], SCHEMA), ids).collect()
    assert sorted(tuple(-1 if value is None else value for value in row) for row in found) == plain_trie(conversations)
    empty = spark.createDataFrame([], SCHEMA)
    assert prefix_trie(empty, empty).count() == 0
