"""Language of texts and of the spans inside them.

A model holds the log-probability of every three bytes in a row for each
language. The script of a word narrows its languages; a Viterbi pass over the
words then finds the labels that fit best when each switch of language costs a
fixed penalty, so a stray word does not break a span.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, IntegerType, StringType, StructField, StructType

from arlake.llm.words import Bytes, Spans, slices

#: Documents of each language that a model is learned from, about; chosen by a hash of their ids.
SAMPLE_DOCS = 3000
#: What a change of language inside a text costs, as a difference of log-probabilities.
SWITCH_PENALTY = 25.0
#: Share of a language's words that a script needs to be one of its scripts.
SCRIPT_SHARE = 0.01

_BUCKETS = 1 << 16
_BYTE = np.arange(256)
_ASCII_LETTER = (_BYTE >= 0x41) & (_BYTE <= 0x5A) | (_BYTE >= 0x61) & (_BYTE <= 0x7A)
_LETTER = _ASCII_LETTER | (_BYTE >= 0x80)
#: Script by the first UTF-8 byte: Latin, Greek, Cyrillic, Armenian and Hebrew, Arabic and
#: Syriac, the scripts of South and South-East Asia, Georgian to Ethiopic, symbols, kana, Han, Hangul, others.
_SCRIPT_STARTS = [0x00, 0xCD, 0xD0, 0xD5, 0xD8, 0xE0, 0xE1, 0xE2, 0xE3, 0xE4, 0xEA, 0xEE]
_SCRIPT = np.searchsorted(_SCRIPT_STARTS, _BYTE, "right") - 1
_SCRIPT[0x80:0xC0] = 0  # continuation bytes say nothing


def _grams(raw: Bytes) -> np.ndarray:
    """The bucket of each byte with its neighbours; all that is no letter looks alike."""
    code = np.where(_LETTER[raw.data], raw.data, 0x20).astype(np.uint32)
    code = np.concatenate([[0x20], code, [0x20]]).astype(np.uint32)
    mixed = (code[:-2] << 16 | code[1:-1] << 8 | code[2:]) * np.uint32(2654435761)
    return mixed >> np.uint32(16)


def _scripts(raw: Bytes, words: Spans) -> np.ndarray:
    """The highest script of each word's characters."""
    if not len(words.start):
        return np.zeros(0, np.int64)
    edges = np.column_stack([words.start, words.end]).ravel()
    return np.maximum.reduceat(np.append(_SCRIPT[raw.data], 0), edges)[::2]


@dataclass
class LanguageModel:
    """Languages in order, a row of log-probabilities for each, and the scripts each is written in."""

    languages: list[str]
    log_prob: np.ndarray
    written_in: np.ndarray


def learn(docs: DataFrame, sample_docs: int = SAMPLE_DOCS) -> LanguageModel:
    """Learn from documents with text and lang; about ``sample_docs`` of each language are read.

    The counts reach the driver: one row for each language and used bucket.
    """
    labelled = docs.select("doc_id", "text", "lang").where("text is not null and lang is not null")
    sizes = {row["lang"]: row["count"] for row in labelled.groupBy("lang").count().collect()}
    languages = sorted(sizes)
    if not languages:
        return LanguageModel([], np.zeros((0, _BUCKETS), np.float32), np.zeros((0, len(_SCRIPT_STARTS)), bool))
    share = F.element_at(F.create_map(*(F.lit(x) for lang in languages for x in (lang, min(1.0, sample_docs / sizes[lang])))), F.col("lang"))
    sample = labelled.where(F.pmod(F.xxhash64("doc_id", F.lit(17)), F.lit(1_000_000)) < share * 1_000_000)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros((len(languages), _BUCKETS + len(_SCRIPT_STARTS)), np.int64)
        for batch in batches:
            label = np.array([languages.index(x) for x in batch["lang"].to_pylist()], np.int64)
            done = 0
            for part in slices(batch["text"]):
                raw, owner = Bytes.of(part), label[done:done + len(part)]
                words = raw.spans(_LETTER)
                inside = _LETTER[raw.data]
                where = np.repeat(owner, np.diff(raw.first))[inside] * totals.shape[1] + _grams(raw)[inside]
                scripts = owner[words.text] * totals.shape[1] + _BUCKETS + _scripts(raw, words)
                totals += np.bincount(np.concatenate([where, scripts]), minlength=totals.size).reshape(totals.shape)
                done += len(part)
        language, item = np.nonzero(totals)
        yield pa.RecordBatch.from_arrays([pa.array(language), pa.array(item), pa.array(totals[language, item])], ["language", "item", "n"])

    counts = sample.mapInArrow(count, "language bigint, item bigint, n bigint").groupBy("language", "item").agg(F.sum("n").alias("n")).toPandas()
    table = np.zeros((len(languages), _BUCKETS + len(_SCRIPT_STARTS)))
    table[counts.language, counts.item] = counts.n
    grams, scripts = table[:, :_BUCKETS] + 0.5, table[:, _BUCKETS:]
    return LanguageModel(languages, np.log(grams / grams.sum(axis=1, keepdims=True)).astype(np.float32),
                         scripts > SCRIPT_SHARE * np.maximum(scripts.sum(axis=1, keepdims=True), 1))


def _word_scores(model: LanguageModel, raw: Bytes, words: Spans) -> np.ndarray:
    """Log-probability of every word in every language; languages of other scripts are far off."""
    grams = _grams(raw)
    scores = np.empty((len(words.start), len(model.languages)))
    for i, row in enumerate(model.log_prob):
        total = np.concatenate([[0.0], np.cumsum(row[grams], dtype=np.float64)])
        scores[:, i] = total[words.end] - total[words.start]
    allowed = model.written_in[:, _scripts(raw, words)].T
    known = allowed.any(axis=1, keepdims=True)
    return np.where(known, np.where(allowed, scores, scores.min(axis=1, keepdims=True) - 100.0), 0.0)


def _best_labels(scores: np.ndarray, first: np.ndarray) -> np.ndarray:
    """The most likely label of each word; all texts advance together, one word at a step."""
    labels = np.zeros(len(scores), np.int16)
    if not len(scores):
        return labels
    by_length = np.argsort(-np.diff(first), kind="stable")
    begin, size = first[:-1][by_length], np.diff(first)[by_length]
    active = np.searchsorted(-size, -np.arange(size[0]), "left")  # texts that have a word at each step
    came_from = np.zeros(scores.shape, np.int16)
    best = np.zeros((len(size), scores.shape[1]))
    for step, n in enumerate(active.tolist()):
        here, before = begin[:n] + step, best[:n]
        top = before.argmax(axis=1)
        switched = before[np.arange(n), top][:, None] - SWITCH_PENALTY
        stay = before >= switched
        came_from[here] = np.where(stay, np.arange(scores.shape[1]), top[:, None])
        best[:n] = np.where(stay, before, switched) + scores[here]
    label = best.argmax(axis=1).astype(np.int16)
    for step in range(len(active) - 1, -1, -1):
        n = active[step]
        here = begin[:n] + step
        labels[here] = label[:n]
        label[:n] = came_from[here, label[:n]]
    return labels


def _identify(model: LanguageModel, texts: pa.Array) -> Iterator[dict]:
    raw = Bytes.of(texts)
    words = raw.spans(_LETTER)
    labels = _best_labels(_word_scores(model, raw, words), words.first)
    characters = np.concatenate([[0], np.cumsum(raw.data & 0xC0 != 0x80)])
    start, end = characters[words.start], characters[words.end]
    sizes = np.zeros((len(texts), len(model.languages)))
    np.add.at(sizes, (words.text, labels), end - start)
    ascii_letters = raw.count(_ASCII_LETTER, raw.first[:-1], raw.first[1:])
    changes = np.flatnonzero(np.concatenate([[True], (labels[1:] != labels[:-1]) | (words.text[1:] != words.text[:-1])])[:len(labels)])
    span_first = np.searchsorted(changes, words.first)
    last = np.append(changes[1:], len(labels)) - 1
    for i in range(len(texts)):
        if not ascii_letters[i] and not any(c.isalpha() for c in texts[i].as_py() or ""):
            yield {"lang": "und", "score": 0.0, "spans": []}
            continue
        top, base = int(sizes[i].argmax()), int(characters[raw.first[i]])
        yield {"lang": model.languages[top], "score": float(sizes[i, top] / sizes[i].sum()), "spans": [
            {"start": int(start[changes[k]]) - base, "end": int(end[last[k]]) - base, "lang": model.languages[labels[changes[k]]]}
            for k in range(span_first[i], span_first[i + 1])]}


_SPAN = [("start", pa.int32()), ("end", pa.int32()), ("lang", pa.string())]
_RESULT = pa.struct([("lang", pa.string()), ("score", pa.float64()), ("spans", pa.list_(pa.struct(_SPAN)))])


def identify(text: Column, model: LanguageModel) -> Column:
    """A struct of lang, score and spans for each text.

    ``lang`` is the language of most letters, ``score`` its share of them, and
    ``spans`` hold start, end (code points) and lang of each stretch. A NULL
    text, one without a letter, and any text under an empty model is ``und``.
    """
    span = StructType([StructField("start", IntegerType()), StructField("end", IntegerType()), StructField("lang", StringType())])

    @F.arrow_udf(StructType([StructField("lang", StringType()), StructField("score", DoubleType()), StructField("spans", ArrayType(span))]))
    def identified(texts: pa.Array) -> pa.Array:
        if not model.languages:
            return pa.array([{"lang": "und", "score": 0.0, "spans": []}] * len(texts), _RESULT)
        return pa.array([row for part in slices(texts) for row in _identify(model, part)], _RESULT)

    return identified.asNondeterministic()(text)


def language_report(docs: DataFrame) -> DataFrame:
    """Predicted language of every document by a model that saw two thirds of them.

    ``held_out`` marks the third that was not learned from, by a checksum of doc_id.
    """
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1, F.lit(False))
    model = learn(docs.where(~held_out))
    return docs.select("doc_id", held_out.alias("held_out"), identify(F.col("text"), model).alias("found")).select(
        "doc_id", "held_out", F.col("found.lang").alias("lang_pred"), F.col("found.score").alias("score"),
        F.size("found.spans").alias("n_spans"))
