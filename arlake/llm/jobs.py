"""Jobs over a folder of corpus tables: each takes (spark, folder) and returns its full result."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from arlake.llm import decontamination, fingerprints, language, repetition, secret_scan, sharding, token_files, weak_labels
from arlake.llm import near_duplicates as near_duplicate
from arlake.llm import packing as pack
from arlake.llm.tokens import tokenizer_file
from arlake.session import work_dir


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Repetition measures and verdict of every document."""
    return repetition.repetition_report(_table(spark, folder, "documents"))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate class of every document."""
    return near_duplicate.near_duplicate_classes(_table(spark, folder, "documents")).drop("text_key")


def benchmark_decontamination(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark passages found in every document."""
    return decontamination.decontamination_report(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in every document."""
    return secret_scan.secret_report(_table(spark, folder, "documents"))


def packing(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's tokens packed into training sequences."""
    return pack.packing_report(_table(spark, folder, "documents"), tokenizer_file("byte_bpe_50k.json"))


def token_output(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's place in a set of token files, read back from them."""
    path = f"{work_dir(spark)}/tokens-{uuid.uuid4().hex}"
    token_files.write_token_files(_table(spark, folder, "documents"), path, tokenizer_file("word_bpe_49k.json"))
    return token_files.read_documents(spark, path).select("doc_id", "start", "n_tokens", F.crc32("input_ids").alias("ids_crc32"))


def languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document."""
    return language.language_report(_table(spark, folder, "documents"))


def quality_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Quality and toxicity of every document."""
    return weak_labels.quality_report(_table(spark, folder, "documents"), _table(spark, folder, "labels"))


def shards(spark: SparkSession, folder: str) -> DataFrame:
    """The shard of every document."""
    return sharding.shard_report(_table(spark, folder, "documents"))


def simhash_classes(spark: SparkSession, folder: str) -> DataFrame:
    """The fingerprint of every document, and the class that close fingerprints form."""
    return fingerprints.fingerprint_classes(_table(spark, folder, "documents"))
