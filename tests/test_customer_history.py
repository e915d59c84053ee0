"""Segments month by month, and predicted purchases."""

from __future__ import annotations

import datetime as dt
import random
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from shopscope.operators import next_purchase, rfm, segment_history, segments
from shopscope.plans import incremental, segmentation
from shopscope.plans.reports import clean_lines


def test_each_month_is_segmented_like_its_own_lines(spark, small_dir, scratch_dir):
    moves = segmentation.segment_moves_by_month(spark, small_dir, scratch_dir).collect()
    history = spark.read.parquet(f"{scratch_dir}/customers")
    lines = clean_lines(spark, small_dir)
    months = [row[0] for row in lines.select("invoice_month").distinct().orderBy("invoice_month").collect()]
    left_out = {row["invoice_month"] for row in spark.read.parquet(f"{scratch_dir}/months_left_out").collect()}
    assert {row["invoice_month"] for row in moves} == set(months) - left_out
    for month in (months[len(months) // 2], months[-1]):
        part = lines.where(F.col("invoice_month") <= F.lit(month))
        alone = segments.label_segments(segmentation.exactly_clustered(rfm.rfm_table(part)))
        columns = ("customer_id", "recency", "frequency", "monetary", "segment")
        expected = {tuple(row) for row in alone.select(*columns).collect()}
        assert {tuple(row) for row in history.where(F.col("invoice_month") == F.lit(month)).select(*columns).collect()} == expected
        assert sum(row["customers"] for row in moves if row["invoice_month"] == month) == len(expected)
    latest = [row for row in moves if row["invoice_month"] == months[-1] and row["from_segment"]]
    changed = sum(row["customers"] for row in latest if row["from_segment"] != row["to_segment"])
    assert changed == incremental.segment_changes(spark, small_dir).count()


def test_moves_skip_months_without_segments(spark):
    january, march, april = dt.date(2024, 1, 1), dt.date(2024, 3, 1), dt.date(2024, 4, 1)
    rows = [(january, 1, "a"), (march, 1, "b"), (april, 1, "b"), (january, 2, "a"), (april, 2, "a")]
    history = spark.createDataFrame(rows, "invoice_month date, customer_id bigint, segment string")
    found = {tuple(row) for row in segment_history.segment_moves(history).collect()}
    assert found == {
        (january, None, "a", 2),
        (march, "a", "b", 1),
        (april, "b", "b", 1),
        (april, None, "a", 1),
    }
    assert segment_history.segment_moves(history.limit(0)).count() == 0


LINES = "customer_id bigint, invoice_no string, invoice_ts timestamp_ntz, line_total decimal(29,4)"


def test_months_back_are_counted_from_the_day(spark):
    days = [dt.datetime(2024, 3, 9), dt.datetime(2024, 2, 10), dt.datetime(2024, 2, 9), dt.datetime(2023, 3, 10)]
    df = spark.createDataFrame([(day,) for day in days], "ts timestamp_ntz")
    assert [row[0] for row in df.select(next_purchase.months_back(F.col("ts"), dt.date(2024, 3, 10))).collect()] == [0, 0, 1, 11]


def test_regular_customers_are_told_from_those_who_left(spark):
    """Half of these made-up customers buy in most months, the others stopped a while ago."""
    r = random.Random(2)
    rows = []
    for customer in range(200):
        last = 24 if customer % 2 else r.randint(4, 16)
        months = [m for m in range(last) if r.random() < 0.7] or [0]
        rows += [(customer, f"{customer}-{m}", dt.datetime(2022 + m // 12, m % 12 + 1, r.randint(1, 28)), Decimal(10)) for m in months]
    lines, as_of = spark.createDataFrame(rows, LINES), dt.date(2023, 10, 1)
    examples = next_purchase.purchase_examples(lines, as_of)
    chances = next_purchase.purchase_chances(examples, next_purchase.learn_purchases(examples))
    quality = next_purchase.prediction_quality(chances, lines, as_of).first()
    assert quality["customers"] == 200 and quality["auc"] > 0.95 and quality["squared_error"] < 0.1


def test_predictions_know_nothing_of_later_lines(spark, small_dir, scratch_dir):
    as_of = dt.date(2023, 6, 15)
    found = {row[0]: row[1] for row in segmentation.predict_next_purchase(spark, small_dir, as_of, scratch_dir).collect()}
    before = clean_lines(spark, small_dir).where(F.col("invoice_ts") < F.lit(str(as_of)).cast("timestamp_ntz"))
    assert set(found) == {row[0] for row in before.select("customer_id").distinct().collect()}
    assert all(0 <= chance <= 1 for chance in found.values())
    examples = next_purchase.purchase_examples(before, as_of)
    again = next_purchase.purchase_chances(examples, next_purchase.LogisticRegressionModel.load(f"{scratch_dir}/model"))
    assert {row[0]: row[1] for row in again.collect()} == pytest.approx(found)
    relearned = next_purchase.purchase_chances(examples, next_purchase.learn_purchases(examples))
    assert {row[0]: row[1] for row in relearned.collect()} == pytest.approx(found, abs=1e-6)


def test_a_first_month_gives_cautious_predictions(spark):
    lines = spark.createDataFrame([(1, "a", dt.datetime(2024, 1, 5), Decimal(3)), (2, None, dt.datetime(2024, 1, 6), Decimal(3))], LINES)
    examples = next_purchase.purchase_examples(lines, dt.date(2024, 2, 1))
    found = next_purchase.purchase_chances(examples, next_purchase.learn_purchases(examples)).collect()
    assert {row["customer_id"] for row in found} == {1, 2} and all(0.2 < row["probability"] < 0.8 for row in found)
