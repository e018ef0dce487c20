"""From raw documents to packed training sequences, one stage after the other.

Each stage works on all that the one before it kept. Its result is written and
read again, so a lost executor or a failed stage costs no more than that stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from arlake.llm.decontamination import drop_contaminated
from arlake.llm.near_duplicates import drop_near_duplicates
from arlake.llm.packing import packing_report
from arlake.llm.repetition import drop_repetitive
from arlake.llm.secret_scan import mask_live_secrets
from arlake.llm.tokens import tokenizer_file
from arlake.session import stored


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that are neither too short nor repetitive nor full of symbols."""
    return drop_repetitive(docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each class of near-duplicates."""
    return drop_near_duplicates(docs)


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without benchmark passages."""
    return drop_contaminated(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, live secrets masked."""
    return mask_live_secrets(docs)


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Where every piece of every document lies in the training sequences."""
    return packing_report(docs, tokenizer_file("byte_bpe_50k.json"))


STAGES = [
    ("quality rules", quality_rules),
    ("near-duplicates", near_duplicates),
    ("decontamination", decontamination),
    ("secrets", secrets),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of a folder."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
