"""Packing of token pieces into training sequences as a cutting-stock problem.

Sequences are the stock and pieces the orders. Lengths are counted in steps of
eight tokens, so there are at most 256 kinds of piece however many documents
there are. A linear program over patterns (which kinds share a sequence) is
solved by column generation: a knapsack over the program's prices finds the
next pattern that saves sequences. The patterns are rounded down, what is left
is packed largest first, and the pieces of each kind take their places by rank.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from arlake.llm.tokens import encoder
from arlake.llm.words import slices
from arlake.session import stored

SEQUENCE_TOKENS = 2048
STEP = 8
KINDS = SEQUENCE_TOKENS // STEP
#: Column generation ends when no pattern can save more than this share of the sequences.
TOLERANCE = 1e-3
_RANK_ROWS = 50_000


def cut_documents(docs: DataFrame, tokenizer: str) -> DataFrame:
    """Pieces of at most 2048 tokens: doc_id, start, length, doc_tokens and input_ids (little-endian, 32 bits each).

    Every document ends with the end id; NULL and empty texts have it alone.
    Only documents longer than a sequence are cut.
    """
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            done = 0
            for part in slices(batch["text"]):
                ids, first = encoder(tokenizer).encode(part)
                sizes = np.diff(first)
                pieces = -(-sizes // SEQUENCE_TOKENS)
                owner = np.repeat(np.arange(len(part)), pieces)
                start = (np.arange(len(owner)) - np.repeat(np.cumsum(pieces) - pieces, pieces)) * SEQUENCE_TOKENS
                length = np.minimum(sizes[owner] - start, SEQUENCE_TOKENS)
                raw, begin = ids.astype("<u4").tobytes(), first[owner] + start
                yield pa.RecordBatch.from_arrays([
                    batch["doc_id"].slice(done, len(part)).take(pa.array(owner)), pa.array(start), pa.array(length), pa.array(sizes[owner]),
                    pa.array([raw[4 * b:4 * (b + n)] for b, n in zip(begin.tolist(), length.tolist(), strict=True)], pa.binary()),
                ], ["doc_id", "start", "length", "doc_tokens", "input_ids"])
                done += len(part)

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(cut, f"doc_id {id_type}, start bigint, length bigint, doc_tokens bigint, input_ids binary")


def _best_pattern(prices: np.ndarray) -> tuple[float, np.ndarray]:
    """The kinds that fill one sequence at the highest total price; ``prices[k]`` is that of k + 1 steps."""
    value, choice = np.zeros(KINDS + 1), np.zeros(KINDS + 1, np.int64)
    for room in range(1, KINDS + 1):
        totals = prices[:room] + value[room - 1::-1]
        choice[room] = totals.argmax()
        value[room] = totals[choice[room]]
    pattern, room = np.zeros(KINDS), KINDS
    while room and value[room] > 0:
        pattern[choice[room]] += prices[choice[room]] > 0
        room -= choice[room] + 1
    return value[KINDS], pattern


def plan_patterns(demand: np.ndarray) -> list[tuple[np.ndarray, int]]:
    """Patterns (pieces of each kind in a sequence) and how often each is used, covering ``demand`` exactly."""
    kinds = np.flatnonzero(demand)
    if not len(kinds):
        return []
    need = demand[kinds].astype(float)
    copies = KINDS // (kinds + 1)
    patterns, inverse = np.diag(copies).astype(float), np.diag(1 / copies)
    for _ in range(40 * KINDS):
        prices = np.zeros(KINDS)
        prices[kinds] = inverse.sum(axis=0)
        value, pattern = _best_pattern(np.maximum(prices, 0))
        if value <= 1 + TOLERANCE:
            break
        entering = pattern[kinds]
        change, used = inverse @ entering, inverse @ need
        ratio = np.where(change > 1e-9, np.maximum(used, 0) / np.where(change > 1e-9, change, 1), np.inf)
        leaving = int(ratio.argmin())
        patterns[:, leaving] = entering
        inverse[leaving] /= change[leaving]
        others = np.arange(len(kinds)) != leaving
        inverse[others] -= np.outer(change[others], inverse[leaving])
    uses = np.floor(np.maximum(inverse @ need, 0) + 1e-6)
    while (patterns @ uses > need).any():  # rounding errors may use a pattern once too often
        uses[np.argmax(patterns[np.argmax(patterns @ uses - need)] * (uses > 0))] -= 1
    plan = Counter({tuple(patterns[:, i].astype(int)): int(n) for i, n in enumerate(uses) if n})
    left = (need - patterns @ uses).astype(int)
    while left.any():
        room, row = KINDS, np.zeros(len(kinds), int)
        for i in range(len(kinds) - 1, -1, -1):
            row[i] = min(left[i], room // (kinds[i] + 1))
            room -= row[i] * (kinds[i] + 1)
        times = int((left[row > 0] // row[row > 0]).min())
        plan[tuple(row)] += times
        left -= times * row
    out = []
    for row, times in plan.items():
        full = np.zeros(KINDS, np.int64)
        full[kinds] = row
        out.append((full, times))
    return out


def pack(pieces: DataFrame) -> DataFrame:
    """Give every piece a sequence_id and its offset there; other columns pass through.

    ``pieces`` has doc_id, start and length (1 to 2048) and must be a stored
    table, since it is read three times. Only the count of each kind of piece
    reaches the driver. Pieces of one kind are ranked in many groups, so a
    length that a third of all documents share is no bottleneck.
    """
    spark = pieces.sparkSession
    kind = F.ceil(F.col("length") / STEP).cast("int")
    demand = np.zeros(KINDS, np.int64)
    for row in pieces.groupBy(kind.alias("kind")).count().collect():
        demand[row["kind"] - 1] = row["count"]
    places, taken, sequence = [], np.zeros(KINDS, np.int64), 0
    for pattern, times in plan_patterns(demand):
        for k in np.flatnonzero(pattern):
            end = taken[k] + pattern[k] * times
            places.append((int(k) + 1, int(taken[k]), int(end), int(pattern[k]), sequence))
            taken[k] = end
        sequence += times
    places = spark.createDataFrame(places, "kind int, from_rank bigint, to_rank bigint, each bigint, first_sequence bigint")

    groups = max(int(spark.conf.get("spark.sql.shuffle.partitions")), int(demand.sum()) // _RANK_ROWS)
    dealt = pieces.select(F.struct("*").alias("piece"), kind.alias("kind"), F.pmod(F.xxhash64("doc_id", "start"), F.lit(groups)).alias("deal"))
    before = dealt.groupBy("kind", "deal").count().select(
        "kind", "deal", (F.sum("count").over(Window.partitionBy("kind").orderBy("deal")) - F.col("count")).alias("before"))
    local = F.row_number().over(Window.partitionBy("kind", "deal").orderBy("piece.doc_id", "piece.start", "piece.length"))
    ranked = dealt.withColumn("local", local).join(before, ["kind", "deal"]).withColumn("rank", F.col("before") + F.col("local") - 1)
    placed = ranked.join(F.broadcast(places), "kind").where("rank >= from_rank and rank < to_rank").withColumn(
        "sequence_id", F.col("first_sequence") + F.floor((F.col("rank") - F.col("from_rank")) / F.col("each")))
    order = Window.partitionBy("sequence_id").orderBy(F.desc("kind"), "rank")
    return placed.select("piece", "sequence_id", (F.sum("piece.length").over(order) - F.col("piece.length")).alias("offset")).select(
        "piece.*", "sequence_id", "offset")


def sequences(packed: DataFrame) -> DataFrame:
    """Whole sequences: sequence_id, input_ids and the start of each piece in it."""
    parts = F.array_sort(F.collect_list(F.struct("offset", "input_ids")))
    return packed.groupBy("sequence_id").agg(parts.alias("parts")).select(
        "sequence_id", F.aggregate("parts", F.lit(b""), lambda ids, part: F.concat(ids, part.input_ids)).alias("input_ids"),
        F.col("parts.offset").alias("starts"))


def packing_report(docs: DataFrame, tokenizer: str) -> DataFrame:
    """Where every piece of every document lies, with a checksum of its ids."""
    pieces = cut_documents(docs, tokenizer).select(
        "doc_id", "start", "length", F.crc32("input_ids").alias("ids_crc32"), "doc_tokens")
    return pack(stored(pieces, "pieces"))
