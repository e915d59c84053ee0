"""Leading products of a stream against the exact list, for skewed and for even sales."""

from __future__ import annotations

import random
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from shopscope.operators import sales
from shopscope.sources.commit_log import CommitLog
from shopscope.streaming import leaders
from tests.compare import assert_same_rows, spark_rows


def _batches(spark, skewed: bool):
    # Made-up sales of 200 products in six batches; a few products lead only when skewed.
    rnd = random.Random(3)
    for _ in range(6):
        rows = []
        for i in range(200):
            price = 20_000 // (i + 1) if skewed else 100
            rows += [(f"product {i}", Decimal(price + rnd.randint(0, 9))) for _ in range(rnd.randint(1, 3))]
        rows += [(None, Decimal(10**6)), rows[0]]
        yield spark.createDataFrame(rows, "description string, line_total decimal(38,4)")


@pytest.mark.parametrize("skewed", [True, False])
def test_list_is_exact_and_summary_bounded(spark, scratch_dir, skewed):
    merge, seen = leaders.LeaderMerge(scratch_dir, capacity=40), None
    for epoch, batch in enumerate(_batches(spark, skewed)):
        merge(batch, epoch)
        merge(batch, epoch)  # a batch that comes again after a failure counts once
        seen = batch if seen is None else seen.unionByName(batch)
    exact = spark_rows(sales.top_products(seen, 5))
    assert_same_rows(spark_rows(leaders.leading_products_now(spark, scratch_dir, 5)), exact, ordered=True)
    meta = CommitLog(spark, scratch_dir).latest()[2]
    kept = {r["description"]: r["revenue"] for r in leaders.read_leaders(spark, meta).collect()}
    cuts, totals = Decimal(meta["cuts"]), dict(spark_rows(sales.product_revenue(seen)))
    assert len(kept) <= 40 and 0 < cuts <= sum(totals.values()) / 41
    assert all(kept.get(name, 0) <= total <= kept.get(name, 0) + cuts for name, total in totals.items())
    assert (exact[-1][1] > cuts) == skewed


def test_before_any_batch_and_of_an_empty_one(spark, scratch_dir):
    assert leaders.leading_products_now(spark, scratch_dir).isEmpty()
    empty = spark.createDataFrame([], "description string, line_total decimal(38,4)")
    leaders.LeaderMerge(scratch_dir, 5)(empty, 0)
    assert leaders.leading_products_now(spark, scratch_dir).isEmpty()
    few = empty.unionByName(spark.createDataFrame([("mug", Decimal(0)), ("lamp", Decimal(2))], empty.schema))
    leaders.LeaderMerge(scratch_dir, 5)(few, 1)
    assert [r["description"] for r in leaders.leading_products_now(spark, scratch_dir).orderBy(F.desc("revenue")).collect()] == ["lamp", "mug"]
