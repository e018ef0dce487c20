"""Corpus operators on small rows that each test builds; all texts, keys and chat turns here are made up."""

import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from arlake.llm import (decontamination, language, near_duplicates, packing, preferences, repetition,
                        secret_scan, sharding, token_files, tokens, weak_labels)
from arlake.llm.tokens import TextEncoder, tokenizer_file

SCHEMA = "doc_id bigint, text string, lang string, source string, n_words string, kept string"
RANDOM = np.random.default_rng(7)
WORDS = ["".join(RANDOM.choice(list("abdegilmnorstu"), RANDOM.integers(3, 9))) for _ in range(900)]


def prose(n, seed):
    return " ".join(np.random.default_rng(seed).choice(WORDS, n))


ODD = [None, "", " \n ", "a", "...", "é", "x" * 50_000, "word " * 30_000, prose(60, 1), prose(60, 1), "漢字　かな  \t\r\n"]


@pytest.fixture(scope="module")
def odd(spark):
    """Odd texts under usual, repeated and NULL ids, with columns named like results."""
    rows = [(i, text, "en", "s", "clash", "clash") for i, text in enumerate(ODD)]
    return spark.createDataFrame([*rows, rows[8], (None, ODD[8], None, None, None, None), (None, None, None, None, None, None)], SCHEMA)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


@pytest.fixture(scope="module")
def benchmark(spark):
    return spark.createDataFrame([(1, prose(25, 2)), (2, "Three Short words"), (3, None), (4, "!"), (5, prose(25, 2))], "item_id bigint, text string")


@pytest.fixture(scope="module")
def labels(spark):
    return spark.createDataFrame([(i, 1, i % 2) for i in range(8)] + [(None, 1, None)], "doc_id bigint, quality int, toxic int")


def test_every_report_keeps_each_row_of_odd_and_empty_tables(spark, odd, empty, benchmark, labels):
    reports = {
        "repetition": repetition.repetition_report, "near": near_duplicates.near_duplicate_classes,
        "benchmark": lambda d: decontamination.decontamination_report(d, benchmark), "secrets": secret_scan.secret_report,
        "language": language.language_report, "shards": sharding.shard_report,
        "quality": lambda d: weak_labels.quality_report(d, labels),
    }
    for name, report in reports.items():
        assert report(odd).count() == odd.count(), name
        assert report(empty).count() == 0, name


def test_filters_return_the_columns_they_were_given(odd, empty, benchmark):
    for step in (repetition.drop_repetitive, near_duplicates.drop_near_duplicates, secret_scan.mask_live_secrets,
                 lambda d: decontamination.drop_contaminated(d, benchmark), lambda d: decontamination.remove_passages(d, benchmark)):
        for docs in (odd, empty):
            out = step(docs)
            assert out.columns == docs.columns
            assert out.count() <= docs.count()


def test_repetition_counts_match_a_plain_count(spark):
    texts = [None, "a b c d e f g h " * 3, prose(300, 3), "one line\nother\none line\n \none line", "été " * 9]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {row.doc_id: row for row in repetition.repetition_report(docs).collect()}
    for i, text in enumerate(texts):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        windows = Counter(tuple(words[k:k + 8]) for k in range(len(words) - 7))
        hit = {k + j for k in range(len(words) - 7) if windows[tuple(words[k:k + 8])] > 1 for j in range(8)}
        assert (found[i].n_words, found[i].word_chars, found[i].n_repeat_words) == (len(words), sum(map(len, words)), len(hit))
    assert found[3].n_dup_lines == 2 and found[2].kept and not found[1].kept


def test_signatures_estimate_multiset_overlap_without_bias():
    left, right = [], []
    for seed in range(60):
        common, rest = prose(150, seed), prose(40, seed + 1000)
        left.append(" ".join([common, common[:300], common[:300]]))
        right.append(" ".join([common, rest, common[:300]]))
    a, b = pa.array(left), pa.array(right)
    signs = [near_duplicates._signatures(*near_duplicates._weighted_shingles(x), len(x)) for x in (a, b)]
    assert abs((signs[0] == signs[1]).mean() - near_duplicates._overlaps(a, b).mean()) < 0.015


def test_near_duplicates_match_all_pairs(spark):
    """A large group of edited copies, chains of edits, copies and unrelated texts."""
    base = prose(120, 5).split()
    texts = [prose(80, 100 + i) for i in range(60)]
    for i in range(150):  # two words changed each: like the base, less like each other
        words = list(base)
        words[10 + i % 50], words[65 + i % 50] = f"new{i}", f"other{i}"
        texts.append(" ".join(words))
    chain = prose(100, 6).split()
    for i in range(6):
        chain = [*chain[:i * 15], f"link{i}", *chain[i * 15 + 1:]]
        texts.append(" ".join(chain))
    texts += [" ".join(base), " ".join(base).upper(), texts[0], "three little words", "Three little, words!"]
    shingles = []
    for text in texts:
        w = re.findall(r"[a-z0-9]+", text.lower())
        shingles.append(Counter(tuple(w[k:k + 5]) for k in range(max(1, len(w) - 4))))
    group = list(range(len(texts)))
    for i in range(len(texts)):
        for j in range(i):
            shared = (shingles[i] & shingles[j]).total()
            if shared >= 0.8 * (shingles[i].total() + shingles[j].total() - shared):
                a, b = group[i], group[j]
                group = [min(a, b) if g in (a, b) else g for g in group]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {row.doc_id: row.class_id for row in near_duplicates.near_duplicate_classes(docs).collect()}
    assert [found[i] for i in range(len(texts))] == group
    assert near_duplicates.drop_near_duplicates(docs).count() == len(set(group))


def test_edited_copies_of_edited_copies_join_the_class_of_their_originals(spark):
    """Each second copy is similar to the one first copy it was made from, and to no other text."""
    base = prose(200, 11).split()
    texts = []
    for i in range(300):
        first = list(base)
        first[5 + i % 20] = f"first{i}"
        second = list(first)
        for k in range(4):
            second[40 + 35 * k + i % 20] = f"second{i}x{k}"
        texts += [" ".join(first), " ".join(second)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert {row.class_id for row in near_duplicates.near_duplicate_classes(docs).collect()} == {0}


def test_filled_in_forms_stay_apart_but_for_those_that_are_similar(spark):
    """Forms of 40 entries, each one of a few choices: most pairs are a little too different, some are similar."""
    random = np.random.default_rng(13)
    choices = [[prose(7, 1000 + 10 * i + k) for k in range(3)] for i in range(40)]
    texts = [" ".join(choices[i][k] for i, k in enumerate(random.choice(3, 40, p=[0.86, 0.07, 0.07]))) for _ in range(260)]
    shingles = []
    for text in texts:
        words = text.split()
        shingles.append(Counter(tuple(words[k:k + 5]) for k in range(len(words) - 4)))
    group, similar = list(range(len(texts))), 0
    for i in range(len(texts)):
        for j in range(i):
            shared = (shingles[i] & shingles[j]).total()
            if shared >= 0.8 * (shingles[i].total() + shingles[j].total() - shared):
                similar += 1
                a, b = sorted((group[i], group[j]))
                group = [a if g == b else g for g in group]
    assert 10 < len(set(group)) and similar > 10
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {row.doc_id: row.class_id for row in near_duplicates.near_duplicate_classes(docs).collect()}
    assert [found[i] for i in range(len(texts))] == group


def test_columns_named_like_working_columns_keep_their_values(spark, benchmark):
    names = ["live_spans", "live", "name", "row", "hit_words", "slot", "shard_slot", "measures", "rank", "kind", "deal", "local", "before", "piece"]
    schema = "doc_id long, start long, length long, text string, source string, " + ", ".join(f"{n} string" for n in names)
    docs = spark.createDataFrame([(1, 0, 9, prose(40, 1), "s", *names)], schema)
    for step in (repetition.drop_repetitive, near_duplicates.drop_near_duplicates, secret_scan.mask_live_secrets, packing.pack,
                 lambda d: decontamination.drop_contaminated(d, benchmark), lambda d: decontamination.remove_passages(d, benchmark),
                 lambda d: sharding.assign_shards(d, F.col("doc_id"), ["x", "y"])):
        row = step(docs).first()
        assert [row[n] for n in names] == names


def test_a_long_text_full_of_keys_is_scanned_in_one_pass():
    """The keys are made up for this test."""
    text = " ".join(f"{'0123456789abcdef' * 2} Key{i:08d}aBcDeFgHiJkLm" for i in range(40_000))
    found = Counter(span["kind"] for span in secret_scan.find_candidates(text))
    assert found == {"hex": 40_000, "other": 40_000}


def test_more_languages_than_a_byte_counts(spark):
    """Made-up languages, each with one word of its own."""
    words = [chr(0x4E00 + 7 * i) + chr(0x4E00 + 11 * i + 3) for i in range(200)]
    docs = spark.createDataFrame([(i, f"{w} " * 30, f"l{i:03d}") for i, w in enumerate(words)], "doc_id long, text string, lang string")
    model = language.learn(docs)
    found = docs.select("lang", language.identify(F.col("text"), model).alias("found")).collect()
    assert all(row.lang == row.found.lang for row in found)


def test_benchmark_words_are_found_and_removed(spark, benchmark):
    item = prose(25, 2)
    texts = ["Start. " + item.upper() + " end.", "with THREE, short\nwords inside", "three short", " ".join(item.split()[:9]), None]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = {r.doc_id: r for r in decontamination.decontamination_report(docs, benchmark).collect()}
    assert [(rows[i].n_hit, rows[i].n_items) for i in range(5)] == [(25, 2), (3, 1), (0, 0), (0, 0), (0, 0)]
    left = {r.doc_id: r.text for r in decontamination.remove_passages(docs, benchmark).collect()}
    assert left[0] == "Start. end." and left[1] == "with inside" and left[2] == texts[2] and left[4] is None
    assert {r.doc_id for r in decontamination.drop_contaminated(docs, benchmark).collect()} == {2, 3, 4}


def test_secrets_of_one_owner_are_live_and_widely_copied_ones_are_not(spark):
    own, shared = "password = 'q8Zt61xKp0Lw2'", "AKIA" + "Q7RB2XN9TK4WZP1M"
    rows = [(0, own, "a"), (1, f"é {shared} token=short", "a"), (2, shared, "b"), (3, shared, "c"), (4, None, "d")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    found = {r.doc_id: r for r in secret_scan.secret_report(docs).collect()}
    assert (found[0].spans, found[0].live_spans) == ("assign:0:25",) * 2
    assert (found[1].spans, found[1].live_spans, found[1].n_assign) == ("access:2:22", "", 0)
    masked = {r.doc_id: r.text for r in secret_scan.mask_live_secrets(docs).collect()}
    assert "q8Zt" not in masked[0] and masked[2] == shared and masked[4] is None


def test_a_key_in_many_repositories_is_an_example(spark):
    """The key is made up for this test."""
    docs = spark.createDataFrame([(i, "password: letmeinletmein", "a", f"r{i % n}") for n in (9, 10) for i in range(20)], "doc_id long, text string, source string, repo string")
    few, many = docs.where("repo <> 'r9'"), docs
    assert few.select("repo").distinct().count() == 9
    for rows, live in ((few, True), (many, False)):
        assert {span.live for row in secret_scan.scan_secrets(rows, repository="repo").collect() for span in row.spans} == {live}


def test_plain_passwords_and_short_random_keys_of_one_owner_are_masked(spark):
    """The passwords and keys are made up for this test."""
    values = ["password: letmeinletmein", "token=correcthorse", "AKIA" + "A1" * 8, "key 0a0a1b1b2c2c0a1b", "zeros 0000000000000000"]
    docs = spark.createDataFrame([(i, v, "a") for i, v in enumerate(values)], "doc_id long, text string, source string")
    masked = {r.doc_id: r.text for r in secret_scan.mask_live_secrets(docs).collect()}
    assert [masked[i] for i in range(5)] == ["[removed]", "[removed]", "[removed]", "key [removed]", values[4]]
    keys = ["".join(RANDOM.choice(list("0123456789abcdef"), 16)) for _ in range(2000)]
    assert all(secret_scan.find_candidates(key)[0]["strong"] for key in keys)


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_ids_equal_those_of_the_tokenizer(name):
    pieces = ["a", "B", " ", "  ", "\n", "\t", "é", "'s", "12", ".", "　", "\x00", "̈", "漢", "😀", "<|endoftext|>", "Σ", "word"]
    texts = ["".join(RANDOM.choice(pieces, RANDOM.integers(0, 30))) for _ in range(800)] + [prose(500, 8)]
    plain = Tokenizer.from_file(tokenizer_file(name))
    ids, first = TextEncoder(tokenizer_file(name)).encode(pa.array(texts))
    for i, expected in enumerate(plain.encode_batch(texts, add_special_tokens=False)):
        assert ids[first[i]:first[i + 1]].tolist() == [*expected.ids, 1]


@pytest.mark.parametrize("kept", [1, 60, 400])
def test_ids_stay_right_when_the_table_of_words_is_full(kept, monkeypatch):
    monkeypatch.setattr(tokens, "_KEPT_WORDS", kept)
    name = tokenizer_file("byte_bpe_50k.json")
    plain, encoder = Tokenizer.from_file(name), TextEncoder(name)
    for seed in range(12):
        texts = [prose(25, 7 * seed), None, prose(3, 1), " ".join(WORDS[:20]), ""]
        ids, first = encoder.encode(pa.array(texts))
        for i, text in enumerate(texts):
            assert ids[first[i]:first[i + 1]].tolist() == [*plain.encode(text or "", add_special_tokens=False).ids, 1]


def test_token_files_give_back_every_id(spark, odd, tmp_path):
    ids = RANDOM.integers(0, 1 << 20, 3000).astype(np.uint32)
    codes = token_files.encode_ids(ids)
    assert (token_files.decode_ids(codes) == ids).all() and all(token_files.id_at(codes, i) == ids[i] for i in range(0, 3000, 11))
    path = str(tmp_path / "tokens")
    token_files.write_token_files(odd, path, tokenizer_file("word_bpe_49k.json"))
    rows = token_files.read_documents(spark, path).orderBy("start").collect()
    assert len(rows) == odd.count() and [r.start for r in rows] == [0, *np.cumsum([r.n_tokens for r in rows])[:-1]]
    every = np.concatenate([np.frombuffer(r.input_ids, "<u4") for r in rows])
    wanted = [0, 5, len(every) - 1]
    found = token_files.tokens_at(spark.createDataFrame([(p,) for p in wanted], "position long"), path).collect()
    assert {r.position: r.id for r in found} == {p: every[p] for p in wanted}


def test_packing_places_every_token_once_with_little_padding(spark, odd):
    docs = spark.createDataFrame([(i, prose(20 + 7 * i, i)) for i in range(150)], "doc_id long, text string").unionByName(odd.select("doc_id", "text"))
    pieces = packing.stored(packing.cut_documents(docs, tokenizer_file("byte_bpe_50k.json")), "test-pieces")
    packed = packing.pack(pieces)
    table = packed.drop("input_ids").toPandas()
    assert len(table) == pieces.count() and table.length.sum() == table[table.start == 0].doc_tokens.sum()
    for row in packing.sequences(packed).collect():
        own = table[table.sequence_id == row.sequence_id].sort_values("offset")
        assert own.offset.tolist() == row.starts == [0, *own.length.cumsum()[:-1]] and len(row.input_ids) == 4 * own.length.sum() <= 8192
    assert table.length.sum() > 0.97 * 2048 * (table.sequence_id.nunique() - 1)


def test_patterns_cover_the_demand_exactly():
    demand = RANDOM.integers(0, 60_000 // np.arange(1, packing.KINDS + 1) ** 1.5 + 1)  # mostly short pieces, so sequences can be full
    plan = packing.plan_patterns(demand)
    assert (sum(pattern * times for pattern, times in plan) == demand).all()
    size = np.arange(1, packing.KINDS + 1)
    assert all(pattern @ size <= packing.KINDS for pattern, _ in plan)
    assert sum(times for _, times in plan) <= 1.01 * (demand @ size) / packing.KINDS + 2


def test_language_spans_of_mixed_text(spark):
    one = [" ".join(RANDOM.choice(["the", "thing", "with", "other", "that"], 40)) for _ in range(60)]
    two = [" ".join(RANDOM.choice(["über", "nicht", "schon", "zwölf", "auch"], 40)) for _ in range(60)]
    docs = spark.createDataFrame([(i, t, "en" if i < 60 else "de") for i, t in enumerate(one + two)], "doc_id long, text string, lang string")
    model = language.learn(docs)
    mixed = spark.createDataFrame([(f"{one[0]} {two[0]}",), ("12 !",), ("the 漢字 thing",)], "text string")
    found = [r.found for r in mixed.select(language.identify(F.col("text"), model).alias("found")).collect()]
    assert [s.lang for s in found[0].spans] == ["en", "de"] and found[0].spans[1].start == len(one[0]) + 1
    assert (found[1].lang, found[2].lang) == ("und", "en")


def test_labeller_accuracies_are_estimated_without_truth():
    truth = RANDOM.random(4000) < 0.2
    votes = np.column_stack([np.where(RANDOM.random(4000) < p, truth, ~truth) for p in (0.95, 0.9, 0.85)]).astype(np.int8)
    votes[::5, 0] = -1
    posterior, rates = weak_labels.estimate_accuracies(votes)
    assert ((posterior > 0.5) == truth).mean() > 0.94 and np.allclose(rates[1], [0.95, 0.9, 0.85], atol=0.05)


def test_shards_are_even_and_stable():
    names = [f"s{i}" for i in range(20)]
    before, after = sharding.fill_table(names, 4999), sharding.fill_table(names[:-1], 4999)
    shares = Counter(before)
    assert max(shares.values()) - min(shares.values()) <= 1
    assert sum(a != b for a, b in zip(before, after)) < 0.15 * 4999


def test_preference_pairs_share_one_prompt(spark):
    turn = lambda role, text: {"role": role, "text": text}
    ask, good, bad = turn("user", "Why?"), turn("assistant", "So."), turn("assistant", None)
    pairs = spark.createDataFrame([(1, [ask, good], [ask, bad]), (2, [ask, good], [ask, good]), (3, None, [ask])],
                                  "pair_id long, chosen array<struct<role:string,text:string>>, rejected array<struct<role:string,text:string>>")
    rows = {r.pair_id: r for r in preferences.format_preferences(pairs).collect()}
    assert rows[1].prompt == "<|user|>\nWhy?<|end|>\n" and rows[1].chosen_completion == "<|assistant|>\nSo.<|end|>\n"
    span = rows[1].chosen_trained[0]
    assert rows[1].chosen_completion[span.start:span.end] == "So.<|end|>\n"
    assert (rows[2].prompt_turns, rows[2].chosen_completion, rows[3].prompt, rows[3].rejected_trained) == (2, "", "", [])


def test_checksum_of_ids_matches(spark):
    docs = spark.createDataFrame([(1, "Hello there")], "doc_id long, text string")
    row = packing.packing_report(docs, tokenizer_file("byte_bpe_50k.json")).first()
    assert row.ids_crc32 == zlib.crc32(np.array([15496, 612, 1], "<u4").tobytes())


def test_one_row_stays_of_repeated_rows_and_of_each_class(spark):
    """Texts are made up; a column named like a helper column keeps its values."""
    text = prose(60, 8)
    rows = [(4, text, "a"), (4, text, "a"), (2, text.upper(), "b"), (7, prose(60, 9), "c"), (7, prose(60, 9), "c"),
            (8, prose(60, 10), "d"), (None, None, "e"), (None, None, "e"), (9, None, "f")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, name string")
    left = near_duplicates.drop_near_duplicates(docs).collect()
    assert sorted((row.doc_id or 0, row.name) for row in left) == [(0, "e"), (2, "b"), (7, "c"), (8, "d"), (9, "f")]
