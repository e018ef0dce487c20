"""Near-duplicate texts by SimHash fingerprints, linked by a self-join of binary tries.

A fingerprint holds, for each of 64 bits, the majority among the hashes of the
text's three-word shingles. Two texts are linked if their fingerprints differ
in at most three bits.

All fingerprints form a binary trie, one bit a level. The join walks pairs of
nodes from the root down, adds up the bits in which the two sides differ, and
leaves a pair as soon as that exceeds three. To share the work, the trie is
built four times, each time with another quarter of the bits on top. Of two
linked fingerprints at least one quarter is equal, so in one of the tries they
lie below the same node of level 16, and each such node is a task of its own.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from arlake.llm.groups import join_hot, whole_groups
from arlake.llm.words import NOT_SPACE, Bytes, slices
from arlake.operators.graph import connected_components
from arlake.session import stored

BITS = 64
SHINGLE_WORDS = 3
HASH_SEED = 42
MAX_DIFFERENT = 3
QUARTER = BITS // 4
#: Fingerprints below one node that go into one task; more are dealt to several tasks, two parts at a time.
PART_ROWS = 1 << 17

_COUNT_AT_ONCE = 1 << 18
_PAIRS_AT_ONCE = 1 << 20
_LEAF_PAIRS = 16


def _shingle_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Text number and hash of every shingle, words joined by one space; one shingle for one or two words."""
    raw = Bytes.of(texts, fold_case=True)
    words = raw.spans(NOT_SPACE)
    data, keep = raw.data.copy(), NOT_SPACE[raw.data]
    inner = np.delete(words.start, np.unique(words.first[:-1][np.diff(words.first) > 0])) - 1
    data[inner], keep[inner] = 0x20, True
    place = np.cumsum(keep)
    start, end = place[words.start] - 1, place[words.end - 1]
    joined = data[keep].tobytes()

    text = words.text
    n_words = np.diff(words.first)
    whole = np.flatnonzero(text[:len(text) - SHINGLE_WORDS + 1] == text[SHINGLE_WORDS - 1:]) if len(text) >= SHINGLE_WORDS else np.zeros(0, np.int64)
    short = np.flatnonzero((n_words > 0) & (n_words < SHINGLE_WORDS))
    begin = np.concatenate([start[whole], start[words.first[short]]])
    until = np.concatenate([end[whole + SHINGLE_WORDS - 1], end[words.first[short + 1] - 1]])
    hashes = np.fromiter((xxh64_intdigest(joined[a:b], HASH_SEED) for a, b in zip(begin.tolist(), until.tolist(), strict=True)), np.uint64, len(begin))
    return np.concatenate([text[whole], short]), hashes


def fingerprints(texts: pa.Array) -> np.ndarray:
    """The fingerprint of each text; zero for a text without words."""
    text, hashes = _shingle_hashes(texts)
    ones = np.zeros((len(texts), BITS), np.int64)
    for i in range(0, len(hashes), _COUNT_AT_ONCE):
        owner = text[i:i + _COUNT_AT_ONCE]
        bits = np.unpackbits(hashes[i:i + _COUNT_AT_ONCE].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        first = np.flatnonzero(np.concatenate([[True], owner[1:] != owner[:-1]]))
        ones[owner[first]] += np.add.reduceat(bits, first, axis=0, dtype=np.int64)
    majority = 2 * ones > np.bincount(text, minlength=len(texts))[:, None]
    return np.packbits(majority, axis=1, bitorder="little").view(np.uint64).ravel()


def _sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = [fingerprints(part) for part in slices(batch["text"])]
        column = np.concatenate(found) if found else np.zeros(0, np.uint64)
        yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(column.view(np.int64))], ["doc_id", "fingerprint"])


def _merge(group: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Join the groups of a[i] and b[i] for all i; a group is named by its smallest member."""
    while True:
        low, high = np.minimum(group[a], group[b]), np.maximum(group[a], group[b])
        apart = low != high
        if not apart.any():
            return
        a, b = a[apart], b[apart]
        np.minimum.at(group, high[apart], low[apart])
        while (group[group] != group).any():
            group[:] = group[group]


def _compare(value: np.ndarray, a0: np.ndarray, a1: np.ndarray, b0: np.ndarray, b1: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All pairs between small ranges whose values differ in few enough bits."""
    wide = b1 - b0
    size = (a1 - a0) * wide
    pair = np.repeat(np.arange(len(size)), size)
    nth = np.arange(len(pair)) - np.repeat(np.cumsum(size) - size, size)
    a, b = a0[pair] + nth // wide[pair], b0[pair] + nth % wide[pair]
    near = (a != b) & (np.bitwise_count(value[a] ^ value[b]) <= MAX_DIFFERENT)
    return a[near], b[near]


def join_tries(value: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Group sorted distinct values that are linked; ``start`` and ``end`` bound the nodes of level 16.

    A node is a range of values with equal upper bits. Returns for each value
    the position of the first value of its group.
    """
    group = np.arange(len(value))
    ones: dict[int, np.ndarray] = {}
    walk = [(QUARTER, start, end, start, end, np.full(len(start), MAX_DIFFERENT))]
    while walk:
        level, a0, a1, b0, b1, left = walk.pop()
        if len(a0) > _PAIRS_AT_ONCE:
            half = len(a0) // 2
            walk += [(level, *(x[part] for x in (a0, a1, b0, b1, left))) for part in (slice(half), slice(half, None))]
            continue
        small = (a1 - a0) * (b1 - b0) <= _LEAF_PAIRS
        _merge(group, *_compare(value, a0[small], a1[small], b0[small], b1[small]))
        a0, a1, b0, b1, left = (x[~small] for x in (a0, a1, b0, b1, left))
        if not len(a0):
            continue
        if level not in ones:
            ones[level] = np.concatenate([[0], np.cumsum((value >> np.uint64(BITS - 1 - level)) & np.uint64(1), dtype=np.int32)])
        a, b = a1 - ones[level][a1] + ones[level][a0], b1 - ones[level][b1] + ones[level][b0]
        two = a0 != b0  # a node paired with itself has one mixed pair of children, not two
        below = [np.concatenate(x) for x in zip(
            (a0, a, b0, b, left), (a, a1, b, b1, left), (a0, a, b, b1, left - 1),
            (a[two], a1[two], b0[two], b[two], left[two] - 1), strict=True)]
        open_pairs = (below[1] > below[0]) & (below[3] > below[2]) & (below[4] >= 0)
        walk.append((level + 1, *(x[open_pairs] for x in below)))
    return group


def _link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for table in whole_groups(batches, "task", PART_ROWS):
        task, value, own = (table[name].to_numpy() for name in ("task", "value", "fingerprint"))
        edge = np.flatnonzero(np.concatenate([[True], task[1:] != task[:-1], [True]]))
        group = join_tries(value.view(np.uint64), edge[:-1], edge[1:])
        linked = np.flatnonzero(group != np.arange(len(group)))
        yield pa.RecordBatch.from_arrays([pa.array(own[linked]), pa.array(own[group[linked]])], ["a", "b"])


def fingerprint_links(distinct: DataFrame) -> DataFrame:
    """Pairs (a, b) that connect all fingerprints linked directly or through others; fewer than all linked pairs."""
    own = F.col("fingerprint")
    tries = distinct.select("fingerprint", F.explode(F.array(*(F.struct(
        F.lit(i).alias("trie"),
        F.shiftleft(own, QUARTER * i).bitwiseOR(F.shiftrightunsigned(own, (BITS - QUARTER * i) % BITS)).alias("value")) for i in range(4)))).alias("at")
    ).select("fingerprint", "at.value", (F.col("at.trie") * (1 << QUARTER) + F.shiftrightunsigned("at.value", BITS - QUARTER)).alias("node"))
    crowded = stored(tries.groupBy("node").agg(F.ceil(F.count("*") / PART_ROWS).alias("parts")).where("parts > 1"), "crowded-nodes")
    # Every two parts of a crowded node meet in a task of their own.
    part, parts = F.pmod(F.xxhash64("fingerprint"), F.col("parts")), F.col("parts")
    others = F.filter(F.sequence(F.lit(0).cast("long"), parts - 1), lambda other: other != part)
    dealt = tries.join(crowded, "node", "left").withColumn("meeting", F.explode(
        F.when(parts.isNull(), F.array(F.lit(0).cast("long"))).otherwise(F.transform(others, lambda other: F.least(part, other) * parts + F.greatest(part, other)))))
    tasks = dealt.select("fingerprint", "value", (F.shiftleft(F.col("node").cast("long"), 44) + F.col("meeting")).alias("task"))
    return tasks.repartition("task").sortWithinPartitions("task", "value").mapInArrow(_link, "a long, b long")


def fingerprint_classes(docs: DataFrame) -> DataFrame:
    """One row per document: doc_id, fingerprint (16 hex digits) and component_id.

    ``component_id`` is the smallest doc_id that links lead to, however many
    steps away. NULL, empty and blank texts have fingerprint zero and are
    linked like any other. Rows without doc_id take part; a component of only
    such rows has a NULL component_id. Repeated rows are all returned. Long
    texts are read whole, and only ``doc_id`` and ``text`` are read. An empty
    table gives an empty result.
    """
    id_type = docs.schema["doc_id"].dataType.simpleString()
    signed = stored(docs.select("doc_id", "text").mapInArrow(_sign, f"doc_id {id_type}, fingerprint long"), "fingerprints")
    distinct = stored(signed.groupBy("fingerprint").agg(F.min("doc_id").alias("first")), "distinct-fingerprints")
    links = stored(fingerprint_links(distinct.select("fingerprint")), "fingerprint-links")
    placed = stored(distinct.join(connected_components(links).withColumnRenamed("node", "fingerprint"), "fingerprint", "left")
                    .select("fingerprint", "first", F.coalesce("component", "fingerprint").alias("component")), "placed-fingerprints")
    heads = placed.groupBy("component").agg(F.min("first").alias("component_id"))
    classes = stored(join_hot(placed, heads, "component").select("fingerprint", "component_id"), "fingerprint-classes")
    return join_hot(signed, classes, "fingerprint").select(
        "doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")
