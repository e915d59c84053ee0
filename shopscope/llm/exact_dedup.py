"""Exact deduplication by content hash, with the bytes compared inside each hash group.

Texts are equal when they are identical after lower-casing the letters A to Z. Documents are
grouped by the 128-bit hash of that form *and* by the form itself, so the aggregation's own
key comparison checks the bytes and two texts with one hash stay two groups. Copies are
combined before the shuffle, so a text with millions of copies sends one row per task.

Defined results: a null text counts as an empty one; the largest id of a group stays; rows
that repeat an id with an equal text share one decision, and :func:`drop_exact_copies` keeps
one of them; groups whose ids are all null keep one row. Other columns are passed through.
"""

from __future__ import annotations

import string
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopscope.llm.staging import only_chosen


def ascii_lower(text: Column) -> Column:
    """``text`` with A to Z in lower case and every other character as it is; null is empty."""
    text = F.coalesce(text, F.lit(""))
    only_ascii = F.octet_length(text) == F.length(text)
    return F.when(only_ascii, F.lower(text)).otherwise(
        F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    )


def exact_groups(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    content_hash: Callable[[Column], Column] = F.md5,
) -> DataFrame:
    """One row per document: ``id, keep_id, group_size, kept, text_sha256``."""
    normal = docs.select(F.col(id_col).alias("id"), ascii_lower(F.col(text_col)).alias("form"))
    groups = (
        normal.groupBy(content_hash(F.col("form")).alias("hash"), "form")
        .agg(F.count("*").alias("group_size"), F.max("id").alias("keep_id"))
        .select("hash", F.sha2("form", 256).alias("text_sha256"), "group_size", "keep_id")
    )
    members = normal.select(
        "id", content_hash(F.col("form")).alias("hash"), F.sha2("form", 256).alias("text_sha256")
    )
    return members.join(groups, ["hash", "text_sha256"]).select(
        F.col("id").alias(id_col),
        "keep_id",
        "group_size",
        F.col("id").eqNullSafe(F.col("keep_id")).alias("kept"),
        "text_sha256",
    )


def drop_exact_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents that stay, with all their columns."""
    groups = exact_groups(docs, id_col, text_col)
    kept = groups.where("kept").select(F.col(id_col).alias("id"), F.col("text_sha256").alias("content"), F.lit(1).alias("rows"))
    return only_chosen(docs, kept, id_col, F.sha2(ascii_lower(F.col(text_col)), 256))
