"""From raw documents to packed training sequences.

Each stage takes ``(spark, docs, data_dir)`` and returns what the next one works on. What a
stage returns is written below the shared folder and read again, so a lost executor never
repeats earlier stages.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopscope.llm import exact_dedup, jobs, mixing, simhash_dedup
from shopscope.llm.staging import staged
from shopscope.sources.tables import read_table


def keep_good(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents of low quality."""
    return jobs.keep_good_documents(spark, docs, data_dir)


def drop_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of equal texts."""
    return exact_dedup.drop_exact_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of nearly equal texts."""
    return simhash_dedup.drop_near_duplicates(docs, shingle=3, max_distance=2)


def mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat or thin out sources to their share of the mix."""
    mixed = mixing.mix_documents(docs, weights=(5, 2, 1), max_epochs=3)
    return mixed.withColumn("n_chars", F.coalesce(F.length("text").cast("long"), "n_chars"))


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut the documents into pieces and lay them into sequences, token ids included."""
    return jobs.pack(docs, with_ids=True)


STAGES = [
    ("quality", keep_good),
    ("exact_dedup", drop_copies),
    ("near_dedup", drop_near_copies),
    ("mixing", mix),
    ("packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages, starting from ``documents``; returns the packed sequences."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, data_dir), f"corpus-{name}")
    return docs
