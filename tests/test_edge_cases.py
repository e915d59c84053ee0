"""Inputs at the edge: constant columns over partitions, odd quantities and times, settings."""

from __future__ import annotations

import os
import subprocess
import sys
import tempfile

import pytest
from pyspark.sql import functions as F

from shopscope.functions.dates import parse_invoice_time
from shopscope.functions.search import invalid_patterns
from shopscope.operators import cleaning, rfm
from shopscope.operators.kmeans import refine_to_fixed_point
from shopscope.sources import workbooks

RAW = (
    "InvoiceNo string, StockCode string, Description string, Quantity string, InvoiceDate string, "
    "UnitPrice double, CustomerID double, Country string, Year int"
)


def test_a_constant_feature_is_zero_over_many_partitions(spark):
    same = spark.range(1001).repartition(7).select(
        F.col("id").alias("customer_id"),
        F.col("id").cast("double").alias("f_recency"),
        (F.col("id") % 5).cast("double").alias("f_frequency"),
        F.lit(12.90).alias("f_monetary"),
    )
    z = rfm.standardize(same)
    assert z.select("z_monetary").distinct().collect() == [(0.0,)]
    assert z.agg(F.max("z_recency")).first()[0] == pytest.approx(1.7303, abs=1e-3)


def test_only_real_times_are_accepted(spark):
    times = ["2022-01-01 10:00:59", "2022-01-01 10:00:60", "2022-01-01 10:00:00\n", "01/02/2022 10:00\n"]
    df = spark.createDataFrame([(t,) for t in times], "t string")
    assert [r[0] is not None for r in df.select(parse_invoice_time(F.col("t"))).collect()] == [True, False, False, False]


def test_text_quantities_are_whole_or_rejected(spark):
    rows = [("1", "a", "b", q, "2022-01-01 10:00:00", 2.0, 5.0, "France", 1999) for q in ("10.0", "3", "2.5", "0.5", "x")]
    raw = spark.createDataFrame(rows, RAW)
    kept = cleaning.clean_transactions(raw).collect()
    assert sorted((r.quantity, float(r.line_total), r.year) for r in kept) == [(3, 6.0, 2022), (10, 20.0, 2022)]
    assert cleaning.cleaning_rejects(raw).count() == 3


def test_only_invalid_patterns_are_reported(spark):
    assert invalid_patterns(spark, ["(", "a+", "["]) == {"(", "["}


def test_clusters_that_do_not_settle_raise(spark):
    points = spark.range(40).select("id", *[(F.col("id") * (i + 1) % 11).cast("double").alias(f"p{i}") for i in range(3)])
    start = [(0.0, 0.0, 0.0), (0.1, 0.0, 0.0), (0.2, 0.1, 0.0)]
    with pytest.raises(RuntimeError, match="still change"):
        refine_to_fixed_point(points, start, max_steps=0)
    settled = refine_to_fixed_point(points, start)
    means = settled.groupBy("cluster").agg(*[F.avg(f"p{i}").alias(f"c{i}") for i in range(3)]).collect()
    for r in settled.collect():
        distance = {m.cluster: sum((r[f"p{i}"] - m[f"c{i}"]) ** 2 for i in range(3)) for m in means}
        assert distance[r.cluster] == pytest.approx(min(distance.values()))


def test_cells_without_reference_errors_and_dates():
    row = workbooks.ET.fromstring(
        '<row><c><v>7</v></c><c t="e"><v>#N/A</v></c><c t="d"><v>2022-03-04T05:06:00</v></c><c r="F1" t="str"><v>x</v></c></row>'
    )
    cells = workbooks._cells(row, [])
    assert cells == {1: ("number", "7"), 3: ("date", "2022-03-04T05:06:00"), 6: ("text", "x")}
    assert str(workbooks._time(cells[3], False)) == "2022-03-04 05:06:00"


def test_jobs_run_without_any_session_settings(small_dir):
    code = (
        "from shopscope import build_session\nfrom shopscope.plans import segmentation\n"
        f"print('ROWS', segmentation.rfm_table(build_session(master='local[2]'), {small_dir!r}).count())"
    )
    env = os.environ | {"SPARK_CONF_DIR": tempfile.mkdtemp(prefix="shopscope-conf-")}
    done = subprocess.run([sys.executable, "-c", code], env=env, capture_output=True, text=True, timeout=180)
    assert "ROWS" in done.stdout, done.stderr[-2000:]
