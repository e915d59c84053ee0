"""Reading raw tables and writing result tables.

A source is named by a list of candidate locations; the first one that exists is read,
which lets the same job run against a landing folder, a single export file or a table
path. Results are written as Parquet, the written table is read back, and the read-back
frame is what callers continue with: it cuts the lineage, so a lost executor re-reads a
committed file instead of recomputing the whole job.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession


def table_path(data_dir: str, name: str) -> str:
    """Location of a named Parquet table inside a data folder."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one named Parquet table of a data folder."""
    return spark.read.parquet(table_path(data_dir, name))


def _read(spark: SparkSession, path: str, fmt: str | None, options: dict[str, str]) -> DataFrame:
    name = path.rstrip("/").lower()
    if (fmt or name).endswith("xlsx"):
        from shopscope.sources.workbooks import read_workbooks  # it imports this package

        return read_workbooks(spark, path)
    if fmt is None and name.endswith((".csv", ".csv.gz")):
        return spark.read.options(**{"header": "true", "escape": '"', **options}).csv(path)
    return spark.read.format(fmt or "parquet").options(**options).load(path)


def read_transactions(
    spark: SparkSession,
    candidates: Sequence[str],
    fmt: str | None = None,
    options: dict[str, str] | None = None,
) -> DataFrame:
    """Read the first candidate location that exists; fail if none does.

    Without ``fmt`` a location's ending tells its format: ``.csv`` (with a header), ``.xlsx``, or
    else Parquet. ``fmt="xlsx"`` reads a folder of workbooks.
    """
    if isinstance(candidates, str):
        candidates = [candidates]
    tried = []
    for path in candidates:
        try:
            return _read(spark, path, fmt, options or {})
        except AnalysisException as exc:
            if "PATH_NOT_FOUND" not in str(exc) and "does not exist" not in str(exc):
                raise
            tried.append(path)
    raise FileNotFoundError(f"none of the candidate locations exists: {tried}")


def write_table(
    df: DataFrame,
    path: str,
    partition_by: Sequence[str] = (),
    mode: str = "errorifexists",
) -> DataFrame:
    """Write ``df`` as a Parquet table at ``path`` and return the table read back."""
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    back = df.sparkSession.read.parquet(path)
    return back.select(*df.columns)
