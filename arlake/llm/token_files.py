"""Token files with direct access to any token.

Ids are stored as directly addressable codes. The low byte of every id forms
the first level; ids with more bits continue in the next level, which holds
only those. A bitmap tells which ids continue, and a directory counts the
continued ones before every 512 ids, so the place of an id in the next level
takes one directory entry and at most 512 bits, whatever the size of the file.

A file set is a Parquet folder of segments. Spark commits it as a whole, so a
lost task leaves no half-written file.
"""

from __future__ import annotations

import struct
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from arlake.llm.near_duplicates import text_key
from arlake.llm.tokens import encoder
from arlake.llm.words import slices

_BLOCK = 512
_ONES = np.array([bin(i).count("1") for i in range(256)], np.uint32)


def encode_ids(ids: np.ndarray) -> bytes:
    """The levels of unsigned ids: for each its length, bytes, continuation bitmap and directory."""
    out = []
    while True:
        more = ids > 0xFF
        bitmap = np.packbits(more, bitorder="little")
        ones = np.add.reduceat(_ONES[bitmap], np.arange(0, len(bitmap), _BLOCK // 8)) if len(bitmap) else np.zeros(0, np.uint32)
        directory = (np.cumsum(ones) - ones).astype("<u4")
        out += [struct.pack("<Q", len(ids)), (ids & 0xFF).astype(np.uint8).tobytes(), bitmap.tobytes(), directory.tobytes()]
        if not more.any():
            return b"".join(out)
        ids = ids[more] >> 8


def _levels(codes: bytes) -> list[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    levels, at = [], 0
    while at < len(codes):
        size, = struct.unpack_from("<Q", codes, at)
        parts = []
        at += 8
        for dtype, count in (("u1", size), ("u1", -(-size // 8)), ("<u4", -(-size // _BLOCK))):
            parts.append(np.frombuffer(codes, dtype, count, at))
            at += parts[-1].nbytes
        levels.append(tuple(parts))
    return levels


def decode_ids(codes: bytes) -> np.ndarray:
    """All ids of a segment."""
    ids = np.zeros(0, np.uint32)
    for low, bitmap, _ in reversed(_levels(codes)):
        more = np.unpackbits(bitmap, count=len(low), bitorder="little").astype(bool)
        level = low.astype(np.uint32)
        level[more] |= ids << 8
        ids = level
    return ids


def id_at(codes: bytes, position: int) -> int:
    """One id, read without decoding any other."""
    value = 0
    for depth, (low, bitmap, directory) in enumerate(_levels(codes)):
        value |= int(low[position]) << 8 * depth
        byte, bit = divmod(position, 8)
        if not bitmap[byte] >> bit & 1:
            break
        block = position // _BLOCK
        position = int(directory[block]) + int(_ONES[bitmap[block * _BLOCK // 8:byte]].sum()) + int(_ONES[bitmap[byte] & (1 << bit) - 1])
    return value


def write_token_files(docs: DataFrame, path: str, tokenizer: str) -> None:
    """Encode every text and write all ids in ascending order of doc_id, NULL first.

    Documents of one doc_id follow each other by a hash of their texts. NULL
    and empty texts have the end id alone. Each segment holds whole documents.
    """
    def segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        start = number = 0
        for batch in batches:
            done = 0
            for part in slices(batch["text"]):
                ids, first = encoder(tokenizer).encode(part)
                yield pa.RecordBatch.from_arrays([
                    pa.array([TaskContext.get().partitionId()], pa.int32()), pa.array([number], pa.int32()), pa.array([start], pa.int64()),
                    pa.ListArray.from_arrays(pa.array([0, len(part)], pa.int32()), batch["doc_id"].slice(done, len(part))),
                    pa.array([np.diff(first)], pa.list_(pa.int64())), pa.array([encode_ids(ids)], pa.binary()),
                ], ["part", "segment", "start", "doc_ids", "lengths", "codes"])
                start, number, done = start + len(ids), number + 1, done + len(part)

    id_type = docs.schema["doc_id"].dataType.simpleString()
    key = text_key(F.col("text"))
    (docs.select("doc_id", "text").repartitionByRange("doc_id", key).sortWithinPartitions("doc_id", key)
     .mapInArrow(segments, f"part int, segment int, start bigint, doc_ids array<{id_type}>, lengths array<bigint>, codes binary")
     .write.parquet(path))


def read_segments(spark: SparkSession, path: str) -> DataFrame:
    """The segments of a file set, ``start`` counting the ids of all segments before."""
    files = spark.read.parquet(path)
    # One row for each task that wrote; their number is that of the write's partitions.
    sizes = files.groupBy("part").agg(F.sum(F.aggregate("lengths", F.lit(0).cast("long"), lambda a, b: a + b)).alias("size"))
    before = sizes.select("part", (F.sum("size").over(Window.orderBy("part")) - F.col("size")).alias("before"))
    return files.join(before, "part").withColumn("start", F.col("start") + F.col("before")).drop("before")


def read_documents(spark: SparkSession, path: str) -> DataFrame:
    """Every document of a file set: doc_id, start, n_tokens and input_ids (little-endian, 32 bits each)."""
    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                lengths = batch["lengths"][i].values.to_numpy()
                ends = np.cumsum(lengths)
                raw = decode_ids(batch["codes"][i].as_py()).astype("<u4").tobytes()
                yield pa.RecordBatch.from_arrays([
                    batch["doc_ids"][i].values, pa.array(batch["start"][i].as_py() + ends - lengths), pa.array(lengths),
                    pa.array([raw[4 * (end - n):4 * end] for end, n in zip(ends.tolist(), lengths.tolist(), strict=True)], pa.binary()),
                ], ["doc_id", "start", "n_tokens", "input_ids"])

    segments = read_segments(spark, path)
    id_type = segments.schema["doc_ids"].dataType.elementType.simpleString()
    return segments.select("start", "doc_ids", "lengths", "codes").mapInArrow(
        documents, f"doc_id {id_type}, start bigint, n_tokens bigint, input_ids binary")


def tokens_at(positions: DataFrame, path: str) -> DataFrame:
    """The id at each ``position`` of a file set; positions beyond its end are left out."""
    @F.arrow_udf(LongType())
    def looked_up(codes: pa.Array, offset: pa.Array) -> pa.Array:
        return pa.array([id_at(c.as_py(), o.as_py()) for c, o in zip(codes, offset, strict=True)], pa.int64())

    segments = read_segments(positions.sparkSession, path).withColumn(
        "end", F.col("start") + F.aggregate("lengths", F.lit(0).cast("long"), lambda a, b: a + b))
    inside = (F.col("position") >= F.col("start")) & (F.col("position") < F.col("end"))
    return positions.join(segments, inside).select("position", looked_up("codes", F.col("position") - F.col("start")).alias("id"))
