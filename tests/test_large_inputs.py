"""Steps that have to stay cheap per line: what they read, move and compare."""

from __future__ import annotations

import datetime as dt
import re
from collections import Counter
from decimal import Decimal
from itertools import permutations

from pyspark.sql import functions as F

from shopscope.functions.dates import parse_invoice_time
from shopscope.operators import baskets, incremental
from shopscope.operators.filters import apply_filters
from shopscope.plans.reports import clean_lines, raw_lines
from shopscope.sources.commit_log import CommitLog


def plan_of(df) -> str:
    return df._jdf.queryExecution().optimizedPlan().toString()


def test_invoice_times_are_parsed_without_regular_expressions(spark):
    good = ["2021-12-01 14:23:00", "12/31/2021 14:23", "2024-02-29 23:59:59"]
    bad = [
        "2021-12-01T14:23:00", "2021-1-011 14:23:00", " 2021-1-01 14:23:00", "2021-12-01 14:23:5Z", "2021-12-01 14:23:5.",
        "2021-12-01 1:1:1.12", "+2021-1-01 14:23:00", "2023-02-29 00:00:00", "2021-12-01 24:00:00", "12/31/2021 1:023",
        "31/12/2021 14:23", "12/31/2021 14:2 ", "2021-12-01 14:23:60", "2021-12-01 14:23:00\n", "", None,
    ]
    times = spark.createDataFrame([(t,) for t in good + bad], "t string").select("t", parse_invoice_time(F.col("t")).alias("ts"))
    assert {r["t"] for r in times.collect() if r["ts"]} == set(good)
    assert "RLIKE" not in plan_of(times)


def test_merging_customer_totals_cleans_lines_once(spark, small_dir, scratch_dir):
    raw = raw_lines(spark, small_dir)
    read = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            read.add(batch.num_rows)
            yield batch

    incremental.merge_customer_totals(raw.mapInArrow(counted, raw.schema), CommitLog(spark, f"{scratch_dir}/totals"))
    assert read.value == 2 * raw.count()  # once for the order of the files


def test_a_step_skips_the_lines_of_other_steps_in_the_scan(spark, small_dir, scratch_dir):
    plans = []

    def step(lines, number):
        plans.append(plan_of(lines))
        return f"{scratch_dir}/none", {}

    log = CommitLog(spark, f"{scratch_dir}/steps")
    assert incremental.run_batches(raw_lines(spark, small_dir), log, step, batches_per_commit=20, max_steps=2) == 2
    names = [sorted(r["batch"] for r in log.entries().where(F.col("step") == i).collect()) for i in (0, 1)]
    for plan, batches in zip(plans, names, strict=True):
        assert f">= {batches[0]})" in plan and f"<= {batches[-1]})" in plan


def test_pairs_of_products_are_counted_by_number(spark, small_dir):
    plan = plan_of(baskets.shared_invoices(clean_lines(spark, small_dir)))
    assert "Aggregate [product" in plan and "Aggregate [description" not in plan


def test_pairs_of_products_are_made_inside_baskets_dealt_by_product(spark):
    # Made-up invoices: a long one, ordinary ones, repeated lines, and lines without a number or a product.
    sold = {"long": range(120), "a": (1, 2, 3), "b": (2, 3), "alone": (5,), "none": ()}
    rows = [(invoice, f"P{p}") for invoice, products in sold.items() for p in products]
    rows += [("a", "P1"), ("b", "P3"), ("b", None), ("none", None), (None, "P1"), (None, "P2")]
    found = baskets.shared_invoices(spark.createDataFrame(rows, "invoice_no string, description string"))
    pairs = Counter((f"P{p}", f"P{q}") for products in sold.values() for p, q in permutations(products, 2))
    assert sorted(map(tuple, found.collect())) == sorted((p, q, n) for (p, q), n in pairs.items())
    plan = plan_of(found)
    assert "RepartitionByExpression [group" in plan and "(invoice_no" not in plan  # lines are not joined with each other
