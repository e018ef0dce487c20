"""Quality rules on repetition: how much of a text lies in repeated word windows and lines."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from arlake.llm.words import NOT_NEWLINE, NOT_SPACE, Bytes, Rolling, hash_spans, mix, slices

#: Largest share of a text's word characters that may lie in repeated windows of so many words.
WINDOW_LIMITS = {3: 0.50, 5: 0.40, 8: 0.30, 12: 0.30}
#: Largest share of a text's word characters that may lie in lines equal to an earlier line.
LINE_LIMIT = 0.30
#: Largest number of symbols for each word.
SYMBOL_LIMIT = 0.10

BASE_WINDOW = 8
_SYMBOLS = np.isin(np.arange(256), np.frombuffer(b"#*$%&|<>", np.uint8))
_STARTS_CHARACTER = np.arange(256) & 0xC0 != 0x80

_FIELDS = {
    "n_words": pa.int64(), "word_chars": pa.int64(), "n_symbols": pa.int64(), "n_dup_lines": pa.int64(),
    "n_repeat_words": pa.int64(), "dup_line_chars": pa.int64(),
    **{f"repeat_chars_{n}": pa.int64() for n in WINDOW_LIMITS},
}
_ARROW_TYPE = pa.struct(list(_FIELDS.items()))
MEASURES = StructType([StructField(name, LongType()) for name in _FIELDS])


def _measure(texts: pa.Array) -> pa.StructArray:
    raw = Bytes.of(texts)
    words = raw.spans(NOT_SPACE)
    chars = raw.count(_STARTS_CHARACTER, words.start, words.end)
    rolling = Rolling(hash_spans(raw.data, words.start, words.end), words)

    lines = raw.spans(NOT_NEWLINE)
    with_word = raw.count(NOT_SPACE, lines.start, lines.end) > 0
    start, end, text = lines.start[with_word], lines.end[with_word], lines.text[with_word]
    key = mix(hash_spans(raw.data, start, end) + text.astype(np.uint64))
    order = np.argsort(key, kind="stable")
    later = order[1:][key[order[1:]] == key[order[:-1]]]
    word_chars_before = np.concatenate([[0], np.cumsum(chars)])
    in_line = (word_chars_before[np.searchsorted(words.start, end[later])]
               - word_chars_before[np.searchsorted(words.start, start[later])])

    values = [
        np.diff(words.first), words.total(chars), raw.count(_SYMBOLS, raw.first[:-1], raw.first[1:]),
        np.bincount(text[later], minlength=len(texts)), words.total(rolling.repeated(BASE_WINDOW)),
        np.bincount(text[later], in_line, len(texts)),
        *(words.total(rolling.repeated(n) * chars) for n in WINDOW_LIMITS),
    ]
    return pa.StructArray.from_arrays([pa.array(v.astype(np.int64)) for v in values], list(_FIELDS))


@F.arrow_udf(MEASURES)
def _measures(texts: pa.Array) -> pa.Array:
    return pa.concat_arrays([pa.array([], _ARROW_TYPE), *map(_measure, slices(texts))])


def repetition_measures(text: Column) -> Column:
    """Counts of words, symbols, repeated lines and repeated windows of a text, as a struct.

    Words are runs of characters other than white space; a window or line counts
    only where its own text repeats it. ``repeat_chars_N`` holds the word
    characters inside windows of N words that occur twice or more, the first
    occurrence included; ``dup_line_chars`` those in lines equal to an earlier
    line. A NULL or empty text has zero in every field. Memory is bounded by a
    few megabytes of text, or by one text if it is longer.
    """
    return _measures.asNondeterministic()(text)  # keeps a filter on the result from measuring twice


def fails_base_rules(m: Column) -> Column:
    """Fewer than 20 words, or over 30 % of the words in repeated windows of eight words."""
    return (m.n_words < 20) | (100 * m.n_repeat_words > 30 * m.n_words)


def passes_rules(m: Column) -> Column:
    """Whether the measures of a text stay within every limit of this module."""
    kept = ~fails_base_rules(m) & (m.dup_line_chars <= LINE_LIMIT * m.word_chars) & (m.n_symbols <= SYMBOL_LIMIT * m.n_words)
    for n, limit in WINDOW_LIMITS.items():
        kept &= m[f"repeat_chars_{n}"] <= limit * m.word_chars
    return kept


def drop_repetitive(docs: DataFrame) -> DataFrame:
    """The documents that pass every rule, with their columns as they came."""
    measured = docs.select(F.struct("*").alias("row"), repetition_measures(F.col("text")).alias("measures"))
    return measured.where(passes_rules(F.col("measures"))).select("row.*")


def repetition_report(docs: DataFrame) -> DataFrame:
    """Per document the measures, whether a base rule rejects it and whether it is kept.

    Only ``doc_id`` and ``text`` are read, so other columns cannot clash with
    the result's; repeated rows each get their own row.
    """
    m = F.col("m")
    return docs.select("doc_id", repetition_measures(F.col("text")).alias("m")).select(
        "doc_id", "m.*", fails_base_rules(m).alias("base_failed"), passes_rules(m).alias("kept"))
