"""Telling day-first from month-first dates, delivery file by delivery file.

``03/04/2023`` alone may be in March or in April, but a file is written in one layout, and some of
its dates are valid in that layout only. So each file is read the way that makes more of its dates
valid. A file whose dates fit both ways equally is ambiguous: its dates are not guessed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopscope.functions.dates import is_slashed_time, parse_slashed_time

DAY_FIRST, MONTH_FIRST, AMBIGUOUS = "day first", "month first", "ambiguous"


def detect_layouts(raw: DataFrame) -> DataFrame:
    """``source_file, slashed, valid_day_first, valid_month_first, layout`` for every file.

    All rows count, also those that cleaning drops. ``layout`` is null for files without a date
    written with slashes.
    """
    date = F.col("InvoiceDate").cast("string")
    day, month = F.col("valid_day_first"), F.col("valid_month_first")
    layout = F.when(day > month, DAY_FIRST).when(day < month, MONTH_FIRST).when(F.col("slashed") > 0, AMBIGUOUS)
    counts = raw.groupBy(F.col("SourceFile").alias("source_file")).agg(
        F.count_if(is_slashed_time(date)).alias("slashed"),
        F.count_if(parse_slashed_time(date, day_first=True).isNotNull()).alias("valid_day_first"),
        F.count_if(parse_slashed_time(date).isNotNull()).alias("valid_month_first"),
    )
    return counts.withColumn("layout", layout)


def read_by_layout(raw: DataFrame, layouts: DataFrame) -> DataFrame:
    """Raw lines with the dates with slashes read in their file's layout.

    They move to ``InvoiceTime``, which cleaning takes before the text, and are null in ambiguous
    files. ``layouts`` holds ``source_file`` and ``layout``; ``raw`` gains ``layout``.
    """
    date = F.col("InvoiceDate").cast("string")
    slashed = F.coalesce(is_slashed_time(date), F.lit(False))
    known = layouts.select(F.col("source_file").alias("_file"), "layout")
    time = F.when(F.col("layout") == DAY_FIRST, parse_slashed_time(date, day_first=True)).when(
        F.col("layout") == MONTH_FIRST, parse_slashed_time(date)
    )
    joined = raw.join(known, F.col("SourceFile").eqNullSafe(F.col("_file")), "left").drop("_file")
    return joined.withColumns({"InvoiceTime": time, "InvoiceDate": F.when(~slashed, date)})
