"""Session settings and the shared folder that jobs write their tables into.

Jobs that must persist results (clean tables, reports, commit logs, streaming checkpoints)
write below ``spark.checkpoint.dir``, the folder a cluster shares between driver and
executors. On a local master with no such setting a scratch folder is created once and
registered, which keeps tests and laptop runs self-contained; on a cluster the setting is
required, because a machine-local folder would not be visible to the executors.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(
    app_name: str = "shopscope",
    master: str | None = None,
    shuffle_partitions: int | None = None,
    extra: dict[str, str] | None = None,
) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs rely on.

    ANSI mode stays on; the session time zone is pinned to UTC so that any conversion
    between zoned and zone-free timestamps is the identity.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(_DEFAULTS)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def work_root(spark: SparkSession) -> str:
    """The shared folder for written tables: the session's checkpoint directory."""
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at a folder every executor can "
                "reach (HDFS, S3, ABFS, ...) before running jobs that write tables"
            )
        root = tempfile.mkdtemp(prefix="shopscope-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def checkpointed(df: DataFrame) -> DataFrame:
    """``df`` written to the shared folder and read from there, free of its lineage."""
    work_root(df.sparkSession)
    return df.checkpoint()


def new_work_dir(spark: SparkSession, label: str) -> str:
    """A fresh, never-used folder below the shared root, one per job run."""
    return f"{work_root(spark)}/shopscope/{label}-{uuid.uuid4().hex[:12]}"
