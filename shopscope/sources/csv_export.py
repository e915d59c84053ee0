"""Customer segments as a CSV download that any standard reader gets back unchanged.

Spark's CSV writer escapes quotes with a backslash and trims white space by default;
here quotes are doubled (RFC 4180 style) and white space is kept, so labels with commas,
quotes, line breaks, tabs, backslashes or leading spaces survive a round trip. Rows are
sorted by customer id with a range-partitioned sort, so the part files, read in name
order, are in customer order; ``single_file`` writes one part instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

EXPORT_HEADER = ("CustomerID", "Recency", "Frequency", "Monetary", "Cluster", "Segment")
EXPORT_SCHEMA = (
    "CustomerID bigint, Recency bigint, Frequency bigint, Monetary decimal(38,4), "
    "Cluster int, Segment string"
)
CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "encoding": "UTF-8",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "multiLine": "true",
    "lineSep": "\n",
}


def export_segments(segments: DataFrame, path: str, single_file: bool = False) -> str:
    """Write (customer_id, recency, frequency, monetary, cluster, segment) as CSV."""
    out = segments.select(
        F.col("customer_id").alias("CustomerID"),
        F.col("recency").alias("Recency"),
        F.col("frequency").alias("Frequency"),
        F.col("monetary").alias("Monetary"),
        F.col("cluster").alias("Cluster"),
        F.col("segment").alias("Segment"),
    ).orderBy("CustomerID")
    if single_file:
        out = out.coalesce(1)
    writer = out.write.mode("errorifexists")
    for k, v in CSV_OPTIONS.items():
        if k != "multiLine":
            writer = writer.option(k, v)
    writer.csv(path)
    return path


def read_segments_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read an exported segments CSV back with the export's types."""
    reader = spark.read.schema(EXPORT_SCHEMA)
    for k, v in CSV_OPTIONS.items():
        reader = reader.option(k, v)
    return reader.csv(path)
