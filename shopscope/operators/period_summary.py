"""Headline figures of any span of months from a small summary instead of the lines.

The summary has one row per country and month: exact revenue, and sketches of the distinct orders,
the distinct customers and the line values. Sketches of several months merge into that of the whole
span, which sums of distinct counts or quartiles of quartiles would not give. Its size depends on
the number of countries and months, not on that of the lines.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopscope.schema import MONEY

#: Two to this power are the registers of a distinct count: a standard error of 0.8 %.
REGISTERS = 14
#: Accuracy of the quantile sketches: ranks are off by about 0.2 % of the lines.
QUANTILE_K = 1600


def summarize_months(tx: DataFrame) -> DataFrame:
    """``country, invoice_month, revenue, orders, customers, line_values`` with sketches."""
    return tx.groupBy("country", "invoice_month").agg(
        F.sum("line_total").cast(MONEY).alias("revenue"),
        F.hll_sketch_agg("invoice_no", REGISTERS).alias("orders"),
        F.hll_sketch_agg("customer_id", REGISTERS).alias("customers"),
        F.kll_sketch_agg_double(F.col("line_total").cast("double"), QUANTILE_K).alias("line_values"),
    )


def _figures(months: DataFrame, keys: Sequence[str | Column]) -> DataFrame:
    merged = months.groupBy(*keys).agg(
        F.sum("revenue").cast(MONEY).alias("revenue"),
        F.hll_sketch_estimate(F.hll_union_agg("orders")).alias("orders_approx"),
        F.hll_sketch_estimate(F.hll_union_agg("customers")).alias("customers_approx"),
        F.kll_merge_agg_double("line_values", QUANTILE_K).alias("line_values"),
    )
    quartiles = {f"p{p}": F.kll_sketch_get_quantile_double("line_values", F.lit(p / 100)) for p in (25, 50, 75)}
    return merged.withColumns(quartiles).drop("line_values")


def period_kpis(summary: DataFrame, first_month, last_month) -> DataFrame:
    """One span of months: a row per country, and one with country null for all lines."""
    inside = summary.where(F.col("invoice_month").between(F.lit(first_month), F.lit(last_month)))
    span = inside.withColumns({"first_month": F.lit(first_month), "last_month": F.lit(last_month)})
    return _by_country_and_all(span)


def every_period_kpis(summary: DataFrame) -> DataFrame:
    """The figures of every span between two months of the summary.

    Each month goes to the spans that hold it; the months' number is bounded by the calendar.
    """
    months = F.array(*[F.lit(r[0]) for r in summary.select("invoice_month").distinct().orderBy("invoice_month").collect()])
    spans = summary.withColumn("first_month", F.explode(F.filter(months, lambda m: m <= F.col("invoice_month"))))
    spans = spans.withColumn("last_month", F.explode(F.filter(months, lambda m: m >= F.col("invoice_month"))))
    return _by_country_and_all(spans)


def _by_country_and_all(spans: DataFrame) -> DataFrame:
    named = _figures(spans.where("country IS NOT NULL"), ["country", "first_month", "last_month"])
    total = _figures(spans, [F.lit(None).cast("string").alias("country"), "first_month", "last_month"])
    return named.union(total)
