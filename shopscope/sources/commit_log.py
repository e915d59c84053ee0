"""Idempotent, resumable writes: data folders made visible by a commit log.

A table is a root folder with ``data/`` (one fresh folder per step, never overwritten)
and ``_commits/`` (one small entry per committed step). A step first writes its data to
a new folder, then writes its log entry; Spark's output committer makes each write
visible all at once. A step interrupted before its log entry leaves an orphan folder
that readers ignore, so a rerun redoes the step without duplicating anything. Log
entries record which input batches (or streaming epochs) a step consumed, so nothing
is ever committed twice. This assumes one writer per table at a time.
"""

from __future__ import annotations

import json
import uuid
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

ENTRY_SCHEMA = "step bigint, batch string, folder string, meta string"


@dataclass
class CommitLog:
    """The commit log of one table root."""

    spark: SparkSession
    root: str

    @property
    def log_dir(self) -> str:
        return f"{self.root.rstrip('/')}/_commits"

    def entries(self) -> DataFrame:
        """All committed (step, batch, folder, meta) rows."""
        try:
            return self.spark.read.schema(ENTRY_SCHEMA).json(f"{self.log_dir}/*")
        except AnalysisException as exc:
            if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
                return self.spark.createDataFrame([], ENTRY_SCHEMA)
            raise

    def _entry(self, step: int) -> DataFrame:
        return self.spark.read.schema(ENTRY_SCHEMA).json(f"{self.log_dir}/{step:08d}")

    def _has(self, step: int) -> bool:
        try:
            return bool(self._entry(step).inputFiles())
        except AnalysisException as exc:
            if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
                return False
            raise

    def last_step(self) -> int:
        """The latest committed step, or -1.

        Steps have no gaps, so looking for a few of them finds the last, however long the log is.
        """
        if not self._has(0):
            return -1
        last, stride = 0, 1
        while self._has(last + stride):
            last, stride = last + stride, stride * 2
        while stride > 1:
            stride //= 2
            if self._has(last + stride):
                last += stride
        return last

    def folders(self) -> list[str]:
        """Committed data folders in step order (one per step and kind)."""
        rows = self.entries().select("step", "folder").distinct().orderBy("step", "folder").collect()
        return [r["folder"] for r in rows]

    def new_folder(self, step: int, kind: str = "data") -> str:
        return f"{self.root.rstrip('/')}/{kind}/step={step:08d}-{uuid.uuid4().hex[:8]}"

    def commit(self, step: int, batches: list[str], folder: str, meta: dict | None = None) -> None:
        """Record that ``step`` consumed ``batches`` and produced ``folder``."""
        names = self.spark.createDataFrame([(b,) for b in batches or [""]], "batch string")
        self.commit_batches(step, names, folder, meta)

    def commit_batches(self, step: int, batches: DataFrame, folder: str, meta: dict | None = None) -> None:
        """The same for any number of batches, given as a table with a column ``batch``.

        Only the first of a step's rows has its ``meta``.
        """
        first = F.monotonically_increasing_id() == 0
        entry = batches.coalesce(1).select(
            F.lit(step).cast("bigint").alias("step"),
            "batch",
            F.lit(folder).alias("folder"),
            F.when(first, F.lit(json.dumps(meta or {}))).alias("meta"),
        )
        entry.write.mode("errorifexists").json(f"{self.log_dir}/{step:08d}")

    def committed_batches(self) -> DataFrame:
        return self.entries().select(F.col("batch")).filter(F.col("batch") != "").distinct()

    def is_committed(self, batch: str, in_order: bool = False) -> bool:
        """Whether a step consumed ``batch``.

        Where batches come ``in_order``, only the latest can come again, and only its step is read.
        """
        last = self.last_step()
        if last < 0:
            return False
        entries = self._entry(last) if in_order else self.entries()
        return not entries.where(F.col("batch") == batch).isEmpty()

    def latest(self) -> tuple[int, str | None, dict]:
        """(step, folder, meta) of the most recent step, or (-1, None, {})."""
        last = self.last_step()
        if last < 0:
            return -1, None, {}
        row = self._entry(last).where("meta IS NOT NULL").first()
        return last, row["folder"], json.loads(row["meta"])
