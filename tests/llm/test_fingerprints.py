"""Fingerprints and their links against plain versions; all texts are made up for these tests."""

import re

import numpy as np
import pyarrow as pa
from xxhash import xxh64_intdigest

from arlake.llm import fingerprints as marks
from arlake.llm.groups import whole_groups

RANDOM = np.random.default_rng(5)
WORDS = ["".join(RANDOM.choice(list("abdegilmnorstu"), RANDOM.integers(1, 40))) for _ in range(300)]


def plain_fingerprint(text):
    folded = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", folded)
    shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def near(values, most=3):
    """Component of each value by comparing all pairs."""
    group = list(range(len(values)))
    for i, a in enumerate(values):
        for j, b in enumerate(values[:i]):
            if (a ^ b).bit_count() <= most and group[i] != group[j]:
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    return group


def texts():
    some = [None, "", " \n", "One", "ONE two", "É é\x0b three  Four", "\x00 a \x1f b", "漢字　かな x y"]
    for i in range(60):
        words = list(RANDOM.choice(WORDS, 150))
        some.append(" ".join(words))
        for k in range(3):
            words[20 * k] = f"new{i}"
            some.append("\t".join(words).upper())
    return some


def test_fingerprints_equal_a_plain_count():
    every = texts()
    assert marks.fingerprints(pa.array(every)).tolist() == [plain_fingerprint(text) for text in every]


def test_tries_link_what_all_pairs_link(spark):
    """Random values with copies some bits apart, most of them below one node of the upper levels."""
    values = set()
    for start in RANDOM.integers(0, 1 << 63, 40):
        value = int(start)
        for _ in range(15):
            for bit in RANDOM.integers(0, 64, RANDOM.integers(1, 5)):
                value ^= 1 << int(bit)
            values.add(value)
    close = int(RANDOM.integers(0, 1 << 62))
    values |= {close ^ (1 << int(a)) ^ (1 << int(b)) for a, b in RANDOM.integers(0, 44, (300, 2))}
    values = sorted(values)
    expected = near(values)
    rows = [(i, v - (1 << 64) if v >> 63 else v) for i, v in enumerate(values)]
    distinct = spark.createDataFrame(rows, "i long, fingerprint long").select("fingerprint")
    for part_rows in (marks.PART_ROWS, 20):  # the second deals crowded nodes to several tasks
        usual, marks.PART_ROWS = marks.PART_ROWS, part_rows
        try:
            links = marks.fingerprint_links(distinct).collect()
        finally:
            marks.PART_ROWS = usual
        place = {signed: i for i, signed in rows}
        group = list(range(len(values)))
        for a, b in links:
            assert expected[place[a]] == expected[place[b]]
            low, high = sorted((group[place[a]], group[place[b]]))
            group = [low if g == high else g for g in group]
        assert group == expected


def test_classes_of_odd_and_repeated_rows(spark):
    every = texts()
    rows = [*((i + 5, text, "x") for i, text in enumerate(every)), (5, every[0], "x"), (None, every[10], "x"), (900, every[10], "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, fingerprint string")
    found = marks.fingerprint_classes(docs).collect()
    plain = [plain_fingerprint(text) for _, text, _ in rows]
    first = {g: min(rows[i][0] for i, h in enumerate(near(plain)) if h == g and rows[i][0] is not None) for g in set(near(plain))}
    expected = [(row[0] or -1, f"{mark:016x}", first[group]) for row, mark, group in zip(rows, plain, near(plain))]
    assert sorted((row.doc_id or -1, row.fingerprint, row.component_id) for row in found) == sorted(expected)
    assert marks.fingerprint_classes(docs.limit(0)).count() == 0


def test_groups_are_never_split():
    keys = np.repeat(np.arange(40), RANDOM.integers(1, 30, 40))
    batches = [pa.RecordBatch.from_arrays([pa.array(keys[i:i + 7])], ["key"]) for i in range(0, len(keys), 7)]
    tables = [table["key"].to_numpy() for table in whole_groups(iter(batches), "key", 20)]
    assert np.concatenate(tables).tolist() == keys.tolist() and len(tables) > 5
    assert all(a[-1] != b[0] for a, b in zip(tables, tables[1:]))
