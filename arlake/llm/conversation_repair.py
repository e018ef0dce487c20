"""Repair of conversations whose turns do not follow one another as they should.

A sound conversation is empty, or it has an optional system turn and then user
and assistant turns in alternation, the assistant's last. Repairs are edits of
the turns in their order: keep one, change its role, delete it, or insert an
empty one. Each has a cost, and the cheapest sequence of edits is the repair.

Sequences of edits are paths through a lattice whose nodes are the number of
turns read and what the last written turn was. Two searches run over it at
once, one from the start and one from the end, each always from its cheapest
node. They go on past their first meeting until no path of equal cost can be
missing; among all cheapest paths the repair is the one whose edits, written
as initials, come first in ASCII order.
"""

from __future__ import annotations

from collections.abc import Iterator
from heapq import heappop, heappush
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from arlake.llm.groups import whole_groups

DELETE, INSERT, KEEP, REROLE = "DIKR"
REROLE_COST, DELETE_COST, INSERT_COST, TRUNCATED_COST = 2, 3, 2, 1
BLANKS = " \t\n\v\f\r"
ROLES = {"u": "user", "a": "assistant"}

# What the last written turn was, and what may follow it.
_NOTHING, _SYSTEM, _USER, _ASSISTANT = range(4)
_AFTER = ({"s": _SYSTEM, "u": _USER}, {"u": _USER}, {"a": _ASSISTANT}, {"u": _USER})
_BEFORE = tuple([(state, role) for state in range(4) for role, new in _AFTER[state].items() if new == after] for after in range(4))
_COMPLETE = (_NOTHING, _ASSISTANT)
_ROWS_AT_ONCE = 4096

Node = tuple[int, int]


class Turn(NamedTuple):
    """What a repair needs to know of a turn: the role's initial, and whether it must go or lacks its end."""

    initial: str
    worthless: bool
    truncated: bool


def _steps(turns: list[Turn], node: Node) -> Iterator[tuple[str, int, Node]]:
    """Edits possible at a node in the order of their initials, with cost and next node."""
    at, state = node
    follows = _AFTER[state]
    new = next(follows[role] for role in ROLES if role in follows)
    turn = turns[at] if at < len(turns) else None
    if turn:
        yield DELETE, DELETE_COST, (at + 1, state)
    yield INSERT, INSERT_COST, (at, new)
    if turn and not turn.worthless:
        extra = TRUNCATED_COST * turn.truncated
        if turn.initial in follows:
            yield KEEP, extra, (at + 1, follows[turn.initial])
        yield REROLE, REROLE_COST + extra, (at + 1, new)


def _steps_back(turns: list[Turn], node: Node) -> Iterator[tuple[int, Node]]:
    """Costs and nodes of the edits that lead to a node."""
    at, state = node
    turn = turns[at - 1] if at else None
    if turn:
        yield DELETE_COST, (at - 1, state)
    for before, role in _BEFORE[state]:
        if role in ROLES:
            yield INSERT_COST, (at, before)
        if turn and not turn.worthless:
            extra = TRUNCATED_COST * turn.truncated
            if turn.initial == role:
                yield extra, (at - 1, before)
            if role in ROLES:
                yield REROLE_COST + extra, (at - 1, before)


def _search(turns: list[Turn]) -> tuple[int, dict[Node, int], dict[Node, int]]:
    """The least cost, and the nodes settled from the start and from the end with their distances."""
    known: tuple[dict[Node, int], ...] = ({(0, _NOTHING): 0}, {(len(turns), state): 0 for state in _COMPLETE})
    heaps = tuple([(cost, node) for node, cost in side.items()] for side in known)
    settled: tuple[dict[Node, int], ...] = ({}, {})
    best = DELETE_COST * len(turns)
    while heaps[0] and heaps[1] and heaps[0][0][0] + heaps[1][0][0] <= best:
        side = int(heaps[1][0][0] < heaps[0][0][0])
        cost, node = heappop(heaps[side])
        if node in settled[side]:
            continue
        settled[side][node] = cost
        if node in known[1 - side]:
            best = min(best, cost + known[1 - side][node])
        for more, other in _steps_back(turns, node) if side else ((c, n) for _, c, n in _steps(turns, node)):
            if cost + more < known[side].get(other, cost + more + 1):
                known[side][other] = cost + more
                heappush(heaps[side], (cost + more, other))
    return best, settled[0], settled[1] | {(len(turns), state): 0 for state in _COMPLETE}


def cheapest_edits(turns: list[Turn]) -> tuple[int, str]:
    """The least cost of a repair and the initials of its edits, first in ASCII order among equals."""
    best, ahead, behind = _search(turns)
    # Nodes found only from the start, from which a cheapest path leads on to those found from the end.
    leads_on: set[Node] = set()

    def open_path(spent: int, node: Node) -> bool:
        return spent + behind[node] == best if node in behind else node in leads_on and ahead[node] == spent

    for cost, node in sorted(((cost, node) for node, cost in ahead.items() if node not in behind), reverse=True):
        if any(open_path(cost + more, other) for _, more, other in _steps(turns, node)):
            leads_on.add(node)
    node, spent, edits = (0, _NOTHING), 0, []
    while node[0] < len(turns) or node[1] not in _COMPLETE:
        edit, more, node = next(step for step in _steps(turns, node) if open_path(spent + step[1], step[2]))
        spent += more
        edits.append(edit)
    return best, "".join(edits)


def apply_edits(turns: list[tuple[str, str]], edits: str) -> list[tuple[str, str]]:
    """The repaired (role, text) turns."""
    left, state, repaired = iter(turns), _NOTHING, []
    for edit in edits:
        role, text = ("", "") if edit == INSERT else next(left)
        if edit == DELETE:
            continue
        if edit != KEEP:
            role = next(ROLES[initial] for initial in ROLES if initial in _AFTER[state])
        state = _AFTER[state][role[0]]
        repaired.append((role, text))
    return repaired


def repair(turns: list[tuple[str, str]]) -> dict:
    """Faults and repair of one conversation, given as (role, text) in order."""
    seen: set[tuple[str, str]] = set()
    faults, known = {"blank": 0, "duplicate": 0, "truncated": 0}, []
    for role, text in turns:
        end = text.rstrip(BLANKS)[-1:]
        fault = "blank" if not end else "duplicate" if (role, text) in seen else "truncated" if end not in ".!?" else None
        seen.add((role, text))
        if fault:
            faults[fault] += 1
        known.append(Turn(role[:1], fault in ("blank", "duplicate"), fault == "truncated"))
    illegal = sum(a.initial + b.initial not in ("su", "ua", "au") for a, b in zip(known, known[1:]))
    cost, edits = cheapest_edits(known)
    return faults | {"illegal": illegal, "cost": cost, "audit": edits,
                     "turns": [{"role": role, "text": text} for role, text in apply_edits(turns, edits)]}


def _gaps(numbers: list[int | None]) -> int:
    there = {number for number in numbers if number is not None}
    return max(there) - min(there) + 1 - len(there) if there else 0


def repair_conversations(conversations: DataFrame) -> DataFrame:
    """One row per conversation with its faults and its repaired turns.

    Reads conv_id, turn, role and text; turns are taken by number, those
    without one first, and equal numbers by role and text. Returned are
    conv_id; ``gaps``, the numbers missing between the first and the last
    turn; how many turns are ``blank``, ``duplicate`` (role and text came
    before) or ``truncated`` (no final punctuation), each turn counted for its
    first fault only; ``illegal``, the neighbours whose roles may not follow one
    another; ``cost`` and ``audit`` of the repair; and ``turns``, the repaired
    turns. Blank and duplicate turns are always deleted.

    A NULL role or text counts as empty, and a turn without role is never kept
    as it is. Rows without conv_id belong to no conversation and are left out.
    An empty table gives an empty result. A conversation is repaired as a
    whole, so the memory of one task must hold the longest one.
    """
    id_type = conversations.schema["conv_id"].dataType.simpleString()
    counts = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]
    schema = (f"conv_id {id_type}, {', '.join(f'{name} long' for name in counts)}, audit string, "
              "turns array<struct<role: string, text: string>>")
    turn_type = pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, "conv_id", _ROWS_AT_ONCE):
            ids, numbers, roles, texts = (table[name].to_pylist() for name in ("conv_id", "turn", "role", "text"))
            edges = [0, *(i for i in range(1, len(ids)) if ids[i] != ids[i - 1]), len(ids)]
            found = [repair(list(zip(roles[a:b], texts[a:b]))) | {"gaps": _gaps(numbers[a:b])} for a, b in zip(edges, edges[1:])]
            yield pa.RecordBatch.from_arrays([
                pa.array([ids[a] for a in edges[:-1]], table["conv_id"].type), *(pa.array([row[name] for row in found], pa.int64()) for name in counts),
                pa.array([row["audit"] for row in found], pa.string()), pa.array([row["turns"] for row in found], turn_type),
            ], ["conv_id", *counts, "audit", "turns"])

    rows = conversations.where("conv_id is not null").select(
        "conv_id", "turn", *(F.coalesce(name, F.lit("")).alias(name) for name in ("role", "text")))
    return rows.repartition("conv_id").sortWithinPartitions(
        "conv_id", F.col("turn").asc_nulls_first(), "role", "text").mapInArrow(run, schema)
