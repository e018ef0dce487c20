"""Removal of benchmark passages from training texts, with built-in functions only.

Benchmark items are cut into windows of consecutive words. The windows of every
training text are hashed and looked up in the broadcast windows; a match is
verified word by word.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from arlake.llm.near_duplicates import likely_in, row_name
from arlake.session import stored

#: Consecutive words that make a passage; an item of fewer words is one window.
WINDOW_WORDS = 10
#: Benchmarks beyond so many windows are joined by a shuffle instead of a broadcast.
BROADCAST_WINDOWS = 1_000_000

_SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def words(text: Column) -> Column:
    """Runs of digits, ASCII letters and characters beyond ASCII, A-Z lower-cased; NULL has none."""
    lowered = F.translate(F.coalesce(text, F.lit("")), string.ascii_uppercase, string.ascii_lowercase)
    return F.array_remove(F.split(lowered, _SEPARATORS), "")


def _window(length: int) -> Column:
    return F.slice("words", F.col("at") + 1, length)


def _equal_windows(entries: Column, window: Column) -> Column:
    return F.filter(entries, lambda entry: entry["window"] == window)


def benchmark_windows(benchmark: DataFrame, window_words: int = WINDOW_WORDS) -> DataFrame:
    """Windows of all items by length and hash; entries hold each window's words and the ids of its items."""
    items = benchmark.select("item_id", words(F.col("text")).alias("words")).where(F.size("words") > 0)
    placed = items.withColumn("length", F.least(F.size("words"), F.lit(window_words))).withColumn(
        "at", F.explode(F.sequence(F.lit(0), F.size("words") - F.col("length"))))
    return (placed.groupBy("length", F.slice("words", F.col("at") + 1, F.col("length")).alias("window"))
            .agg(F.collect_set("item_id").alias("items"))
            .groupBy("length", F.xxhash64("window").alias("hash")).agg(F.collect_list(F.struct("window", "items")).alias("entries")))


def benchmark_hits(docs: DataFrame, benchmark: DataFrame, window_words: int = WINDOW_WORDS) -> DataFrame:
    """Per document: doc_id, text_key, n_words, hit_words (word positions from 0) and item_ids.

    A word is hit if it lies in any occurrence of a benchmark window. NULL and
    empty texts have no words; items without words match nothing. Rows that
    repeat doc_id and text each get a row. Other columns are not read.
    """
    windows = benchmark_windows(benchmark, window_words)
    sizes = {row["length"]: row["count"] for row in windows.groupBy("length").count().collect()}
    rows = docs.select("doc_id", F.xxhash64("text").alias("text_key"), words(F.col("text")).alias("words"))
    rows = rows.select("*", F.size("words").alias("n_words"), F.posexplode_outer("words").alias("at", "word"))
    spans, items = [F.array().cast("array<int>")], [F.array().cast(f"array<{benchmark.schema['item_id'].dataType.simpleString()}>")]
    hit = F.lit(False)
    for length, count in sizes.items():
        entries = F.col(f"entries_{length}")
        part = windows.where(F.col("length") == length).select(F.col("hash").alias("window_hash"), F.col("entries").alias(f"entries_{length}"))
        rows = rows.join(F.broadcast(part) if count <= BROADCAST_WINDOWS else part,
                         F.xxhash64(_window(length)) == F.col("window_hash"), "left").drop("window_hash")
        equal = _equal_windows(entries, _window(length))
        spans.append(F.when(F.size(equal) > 0, F.sequence(F.col("at"), F.col("at") + (length - 1))).otherwise(spans[0]))
        items.append(F.when(F.size(equal) > 0, F.flatten(F.transform(equal, lambda entry: entry["items"]))).otherwise(items[0]))
        hit |= entries.isNotNull()

    starts = F.coalesce("at", F.lit(0)) == 0
    hits = rows.where(starts | hit).select(
        "doc_id", "text_key", "n_words", starts.alias("starts"),
        F.concat(*spans).alias("hit_words"), F.concat(*items).alias("item_ids"))
    return (hits.groupBy("doc_id", "text_key").agg(
        F.max("n_words").alias("n_words"), F.count_if("starts").alias("copies"),
        F.array_distinct(F.flatten(F.collect_set("hit_words"))).alias("hit_words"),
        F.array_distinct(F.flatten(F.collect_set("item_ids"))).alias("item_ids"))
        .withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copies")))).drop("copies", "copy"))


def decontamination_report(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Per document the number of words and hit words, and which items it holds passages of."""
    items = F.array_sort(F.transform("item_ids", lambda item: item.cast("string")))
    return benchmark_hits(docs, benchmark).select(
        "doc_id", F.col("n_words").cast("long").alias("n_words"), F.size("hit_words").cast("long").alias("n_hit"),
        F.size("item_ids").cast("long").alias("n_items"), F.sha2(F.array_join(items, ","), 256).alias("items_sha256"),
        (F.size("hit_words") > 0).alias("contaminated"))


def _contaminated(docs: DataFrame, benchmark: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The documents, each as one value with a name, and the hit words of those that hold a passage, by name."""
    id_type = docs.schema["doc_id"].dataType.simpleString()
    hit = stored(benchmark_hits(docs, benchmark).where(F.size("hit_words") > 0).select(
        row_name(F.col("text_key"), id_type).alias("name"), "hit_words").dropDuplicates(["name"]), "benchmark-hits")
    return docs.select(F.struct("*").alias("row"), row_name(F.xxhash64("text"), id_type).alias("name")), hit


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that hold no benchmark passage, with their columns as they came.

    Only documents that hold one, and a few others, are shuffled.
    """
    rows, hit = _contaminated(docs, benchmark)
    clean = likely_in(rows, hit, "name").join(hit, "name", "left_anti")
    return likely_in(rows, hit, "name", "left_anti").select("row").union(clean.select("row")).select("row.*")


def remove_passages(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """All documents, without the words of benchmark passages and what separates them from the next word."""
    rows, hit = _contaminated(docs, benchmark)
    text = F.col("row.text")
    pieces = F.regexp_extract_all(text, F.lit(r"([^\x00-\x2F\x3A-\x60\x7B-\x7F]|[A-Z])+[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]*"), F.lit(0))
    lead = F.regexp_extract(text, r"^[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]*", 0)
    clean = F.concat(lead, F.array_join(F.filter(pieces, lambda piece, at: ~F.array_contains("hit_words", at)), ""))
    changed = likely_in(rows, hit, "name").join(hit, "name", "left").select(
        F.col("row").withField("text", F.when(F.col("hit_words").isNull(), text).otherwise(clean)).alias("row"))
    return likely_in(rows, hit, "name", "left_anti").select("row").union(changed).select("row.*")
