"""Product search: a case-insensitive, unanchored Java regular expression.

The search text is trimmed; blank text means no search. Matching folds case with Unicode
rules, so ``crème`` finds ``CRÈME``. A pattern that does not compile is an error for a
single search, and is reported as invalid when many saved searches run in one job.
"""

from __future__ import annotations

from collections.abc import Iterable
from concurrent.futures import ThreadPoolExecutor

from pyspark.errors import PySparkException
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

CASE_INSENSITIVE = "(?iu)"


def normalize_search(search: str | None) -> str | None:
    """Trimmed search text, or None when there is nothing to search for."""
    if search is None:
        return None
    text = search.strip()
    return text or None


def case_insensitive_match(text: Column, pattern: str) -> Column:
    """True where ``pattern`` matches somewhere in ``text``; null text gives null."""
    return text.rlike(CASE_INSENSITIVE + pattern)


def invalid_patterns(spark: SparkSession, patterns: Iterable[str]) -> set[str]:
    """The patterns that Spark's regex engine refuses to compile.

    Each distinct pattern is tried once on a one-row frame, so validation costs a few
    tiny jobs regardless of data size; the jobs run concurrently.
    """
    probe = spark.range(1).select(F.lit("").alias("probe"))

    def compiles(pattern: str) -> bool:
        try:
            probe.select(case_insensitive_match(F.col("probe"), pattern)).collect()
            return True
        except PySparkException as error:
            if not (error.getCondition() or "").startswith("INVALID_PARAMETER_VALUE.PATTERN"):
                raise
            return False

    distinct = sorted(set(patterns))
    if not distinct:
        return set()
    with ThreadPoolExecutor(max_workers=min(16, len(distinct))) as pool:
        verdicts = list(pool.map(compiles, distinct))
    return {p for p, ok in zip(distinct, verdicts, strict=True) if not ok}
