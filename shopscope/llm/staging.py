"""Helpers shared by the corpus operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopscope.session import new_work_dir
from shopscope.sources.tables import write_table


def staged(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` below the shared folder and continue from the written table.

    A lost executor then re-reads files instead of repeating the work, and the optimizer
    sees the true size of small tables, which decides whether a join may broadcast them.
    """
    return write_table(df, new_work_dir(df.sparkSession, label))


def fresh_name(df: DataFrame, wanted: str) -> str:
    """A column name starting with ``wanted`` that ``df`` does not have in any letter case."""
    taken = {c.lower() for c in df.columns}
    while wanted.lower() in taken:
        wanted += "_"
    return wanted


def only_chosen(docs: DataFrame, chosen: DataFrame, id_col: str, content: Column) -> DataFrame:
    """The rows of ``docs`` whose id and content are in ``chosen(id, content, rows)``.

    An id alone would not do where it repeats with different texts. Of rows that repeat both,
    one stays; ``rows`` tells whether there may be any.
    """
    key = fresh_name(docs, "content_key")
    chosen = chosen.groupBy(F.col("id").alias("chosen_id"), F.col("content").alias("chosen_content"))
    chosen = staged(chosen.agg(F.sum("rows").alias("rows")), "chosen")
    marked = docs.withColumn(key, content)
    same = marked[id_col].eqNullSafe(chosen["chosen_id"]) & (marked[key] == chosen["chosen_content"])
    stay = marked.join(chosen, same, "left_semi")
    if not chosen.where("rows > 1").isEmpty():
        stay = stay.dropDuplicates([id_col, key])
    return stay.drop(key)
