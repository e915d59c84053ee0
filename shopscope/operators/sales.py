"""Sales reports over filtered lines: headline figures and revenue breakdowns.

Revenue is always the exact decimal sum of ``line_total``. Each report is a single
aggregation with map-side partial aggregation, so only one small row per group and
partition crosses the network; top-k reports end in a bounded ``TakeOrderedAndProject``
or a per-group row limit that Spark pushes below the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopscope.functions.dates import WEEKDAY_NAMES, day_no
from shopscope.schema import MONEY

def zero() -> Column:
    """A decimal zero of the revenue type."""
    return F.lit(0).cast(MONEY)


def revenue(col: str = "line_total") -> Column:
    return F.sum(col).cast(MONEY).alias("revenue")


def _avg_order_value(revenue_col: Column, orders_col: Column) -> Column:
    return F.coalesce(F.try_divide(revenue_col.cast("double"), orders_col), F.lit(0.0))


def sales_kpis(tx: DataFrame) -> DataFrame:
    """One row: revenue (0 with no lines), distinct orders, distinct customers, AOV."""
    totals = tx.agg(
        F.coalesce(F.sum("line_total").cast(MONEY), zero()).alias("revenue"),
        F.count_distinct("invoice_no").alias("orders"),
        F.count_distinct("customer_id").alias("customers"),
    )
    return totals.withColumn(
        "avg_order_value", _avg_order_value(F.col("revenue"), F.col("orders"))
    )


def approx_sales_kpis(tx: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Exact revenue with HyperLogLog++ distinct counts of orders and customers."""
    totals = tx.agg(
        F.coalesce(F.sum("line_total").cast(MONEY), zero()).alias("revenue"),
        F.approx_count_distinct("invoice_no", rsd).alias("orders_approx"),
        F.approx_count_distinct("customer_id", rsd).alias("customers_approx"),
    )
    return totals.withColumn(
        "avg_order_value", _avg_order_value(F.col("revenue"), F.col("orders_approx"))
    )


def country_kpis(tx: DataFrame) -> DataFrame:
    """The headline figures for every non-null country at once."""
    return kpis_by(tx, "country")


def kpis_by(tx: DataFrame, key: str) -> DataFrame:
    """The headline figures for every non-null value of a column."""
    return (
        tx.filter(F.col(key).isNotNull())
        .groupBy(key)
        .agg(
            revenue(),
            F.count_distinct("invoice_no").alias("orders"),
            F.count_distinct("customer_id").alias("customers"),
        )
        .withColumn("avg_order_value", _avg_order_value(F.col("revenue"), F.col("orders")))
    )


def approx_country_customers(tx: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per country: exact revenue, approximate distinct customers and orders."""
    return (
        tx.filter(F.col("country").isNotNull())
        .groupBy("country")
        .agg(
            revenue(),
            F.approx_count_distinct("customer_id", rsd).alias("customers_approx"),
            F.approx_count_distinct("invoice_no", rsd).alias("orders_approx"),
        )
    )


def monthly_revenue(tx: DataFrame) -> DataFrame:
    """Revenue per invoice month, ascending; months without lines are absent."""
    return tx.groupBy("invoice_month").agg(revenue()).orderBy("invoice_month")


def monthly_kpis(tx: DataFrame) -> DataFrame:
    """Revenue, orders, active customers and average order value per month."""
    return (
        tx.groupBy("invoice_month")
        .agg(
            revenue(),
            F.count_distinct("invoice_no").alias("orders"),
            F.count_distinct("customer_id").alias("customers"),
        )
        .withColumn("avg_order_value", _avg_order_value(F.col("revenue"), F.col("orders")))
        .orderBy("invoice_month")
    )


def monthly_revenue_by_country(tx: DataFrame) -> DataFrame:
    """Revenue per (country, month) for every non-null country."""
    return (
        tx.filter(F.col("country").isNotNull())
        .groupBy("country", "invoice_month")
        .agg(revenue())
        .orderBy("country", "invoice_month")
    )


def _top(grouped: DataFrame, key: str, n: int) -> DataFrame:
    return grouped.orderBy(F.col("revenue").desc(), F.col(key).asc()).limit(n)


def top_countries(tx: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` non-null countries with the most revenue; ties by country ascending."""
    return _top(country_revenue(tx), "country", n)


def top_products(tx: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` non-null descriptions with the most revenue; ties by description."""
    return _top(product_revenue(tx), "description", n)


def ranked_within(grouped: DataFrame, part: Sequence[str], key: str, n) -> DataFrame:
    """Rank rows by revenue (ties by ``key``) within each ``part`` group, keep ``n``.

    ``n`` is a number or a column. With a literal limit Spark inserts a partial
    per-group limit before the shuffle, so a group never sends more than ``n`` rows per
    partition to the ranking task.
    """
    w = Window.partitionBy(*part).orderBy(F.col("revenue").desc(), F.col(key).asc())
    limit = n if isinstance(n, Column) else F.lit(n)
    return (
        grouped.withColumn("rank", F.row_number().over(w).cast("int"))
        .filter(F.col("rank") <= limit)
    )


def top_products_by_country(tx: DataFrame, n: int = 10) -> DataFrame:
    """Each country's ``n`` best-selling descriptions, ranked 1 to ``n``."""
    grouped = (
        tx.filter(F.col("country").isNotNull() & F.col("description").isNotNull())
        .groupBy("country", "description")
        .agg(revenue())
    )
    ranked = ranked_within(grouped, ["country"], "description", n)
    return ranked.select("country", "rank", "description", "revenue")


def revenue_breakdowns(tx: DataFrame, by: str, n: int = 10) -> DataFrame:
    """All revenue reports for every value of ``by``, as ``(by, report, item, revenue)`` rows.

    Countries and products are the ``n`` with the most revenue; null ones are left out.
    """
    return top_items(item_revenue(tx, by), by, {"country": F.lit(n), "product": F.lit(n)})


def item_revenue(tx: DataFrame, by: str) -> DataFrame:
    """Revenue per value of ``by``, report and item, with all countries and products."""
    hour = F.lpad(F.col("hour").cast("string"), 2, "0")
    items = {
        "month": F.col("invoice_month").cast("string"),
        "weekday": F.col("day_name"),
        "hour": hour,
        "weekday_hour": F.concat_ws(" ", "day_name", hour),
        "country": F.col("country"),
        "product": F.col("description"),
    }
    pairs = F.array(*[F.struct(F.lit(name).alias("report"), item.alias("item")) for name, item in items.items()])
    lines = tx.select(by, "line_total", F.inline(pairs)).filter("item IS NOT NULL")
    return lines.groupBy(by, "report", "item").agg(revenue())


def top_items(sums: DataFrame, by: str, longest: dict[str, Column]) -> DataFrame:
    """``sums`` of :func:`item_revenue` with only the best items of the reports in ``longest``."""
    limit = F.col("rank")
    for report, n in longest.items():
        limit = F.when(F.col("report") == report, n).otherwise(limit)
    return ranked_within(sums, [by, "report"], "item", limit).drop("rank")


def revenue_by_time_and_country(tx: DataFrame) -> DataFrame:
    """Lines summed by country, month, weekday and hour, to be reported on like lines.

    One pass over the lines feeds the reports by month, weekday, hour and country. The result has a
    few thousand rows per country and year at most, however many lines there are.
    """
    keys = ("country", "invoice_month", "day_name", "hour")
    return tx.groupBy(*keys).agg(F.min("invoice_ts").alias("invoice_ts"), F.sum("line_total").cast(MONEY).alias("line_total"))


def customer_retention(tx: DataFrame) -> DataFrame:
    """Per month of first purchase and later month: returning customers, their spend and share.

    Lines are summed per customer and month first, so everything after that works on a few
    rows per customer.
    """
    months = tx.groupBy("customer_id", "invoice_month").agg(revenue())
    cohort = F.min("invoice_month").over(Window.partitionBy("customer_id"))
    since = (F.year("invoice_month") - F.year("cohort")) * 12 + F.month("invoice_month") - F.month("cohort")
    counted = (
        months.withColumn("cohort", cohort)
        .groupBy("cohort", since.cast("int").alias("months_since"))
        .agg(F.count(F.lit(1)).alias("customers"), revenue("revenue"))
    )
    started = F.max(F.when(F.col("months_since") == 0, F.col("customers"))).over(Window.partitionBy("cohort"))
    return counted.withColumn("share", F.col("customers") / started)


def product_monthly_revenue(tx: DataFrame) -> DataFrame:
    """Revenue, units and line count per (description, month)."""
    return (
        tx.filter(F.col("description").isNotNull())
        .groupBy("description", "invoice_month")
        .agg(
            revenue(),
            F.sum("quantity").cast("bigint").alias("units"),
            F.count(F.lit(1)).alias("lines"),
        )
    )


def hourly_revenue(tx: DataFrame) -> DataFrame:
    """Revenue per hour of day with at least one line, ascending."""
    return tx.groupBy("hour").agg(revenue()).orderBy("hour")


def weekdays(spark: SparkSession) -> DataFrame:
    """The seven weekdays, Monday first: (day_no, day_name)."""
    return spark.createDataFrame(
        [(i + 1, name) for i, name in enumerate(WEEKDAY_NAMES)], "day_no int, day_name string"
    )


def weekday_revenue(tx: DataFrame) -> DataFrame:
    """Seven rows, Monday first; a weekday without lines has null revenue, not 0."""
    by_day = tx.groupBy(day_no(F.col("invoice_ts")).alias("day_no")).agg(revenue())
    days = weekdays(tx.sparkSession)
    return (
        days.join(F.broadcast(by_day), "day_no", "left")
        .select("day_no", "day_name", "revenue")
        .orderBy("day_no")
    )


def weekday_hour_revenue(tx: DataFrame, hours: Sequence[int] | None = None) -> DataFrame:
    """Heatmap table: one row per weekday, one ``hNN`` column per hour.

    Cells of a weekday with sales are 0 where that hour had none; a weekday without any
    sales is a row of nulls. The pivot values are given up front, so no extra job is run
    to discover them.
    """
    hours = list(range(24)) if hours is None else sorted(set(hours))
    cells = tx.groupBy(day_no(F.col("invoice_ts")).alias("day_no"), "hour").agg(revenue())
    wide = cells.groupBy("day_no").pivot("hour", hours).agg(F.first("revenue"))
    names = {h: f"h{h:02d}" for h in hours}
    wide = wide.select(
        "day_no", *[F.coalesce(F.col(str(h)), zero()).alias(names[h]) for h in hours]
    )
    days = weekdays(tx.sparkSession)
    return (
        days.join(F.broadcast(wide), "day_no", "left")
        .select("day_no", "day_name", *[names[h] for h in hours])
        .orderBy("day_no")
    )


def country_revenue(tx: DataFrame) -> DataFrame:
    """Revenue of every non-null country, uncut."""
    return tx.filter(F.col("country").isNotNull()).groupBy("country").agg(revenue())


def product_revenue(tx: DataFrame) -> DataFrame:
    """Revenue of every non-null description, uncut."""
    return tx.filter(F.col("description").isNotNull()).groupBy("description").agg(revenue())


def revenue_reconciliation(tx: DataFrame) -> DataFrame:
    """Check that every revenue breakdown adds up to the headline revenue.

    Each report is computed as the dashboard computes it and summed over all of its
    groups, without any top-n cut. Country and product leave out null keys as their
    reports do, so they match only when no line has a null key there.
    """
    heat = weekday_hour_revenue(tx)
    cells = [c for c in heat.columns if c.startswith("h")]
    heat_sum = heat.select(
        F.aggregate(
            F.filter(F.array(*[F.col(c) for c in cells]), lambda v: v.isNotNull()),
            zero(),
            lambda acc, v: (acc + v).cast(MONEY),
        ).alias("revenue")
    )
    parts = {
        "total": sales_kpis(tx).select("revenue"),
        "month": monthly_revenue(tx).select("revenue"),
        "weekday": weekday_revenue(tx).select("revenue"),
        "hour": hourly_revenue(tx).select("revenue"),
        "weekday_hour": heat_sum,
        "country": country_revenue(tx).select("revenue"),
        "product": product_revenue(tx).select("revenue"),
    }
    sums = None
    for name, part in parts.items():
        one = part.agg(F.coalesce(F.sum("revenue"), zero()).cast(MONEY).alias("revenue"))
        one = one.select(F.lit(name).alias("breakdown"), "revenue")
        sums = one if sums is None else sums.unionByName(one)
    total = F.max(F.when(F.col("breakdown") == "total", F.col("revenue"))).over(Window.partitionBy())
    return sums.select(
        "breakdown", "revenue", (F.col("revenue") == total).alias("matches")
    )


def assert_reconciled(report: DataFrame) -> DataFrame:
    """Fail when a breakdown that must always add up does not."""
    must = ["total", "month", "weekday", "hour", "weekday_hour"]
    broken = [r.breakdown for r in report.filter(~F.col("matches")).collect()]
    bad = [b for b in broken if b in must]
    if bad:
        raise AssertionError(f"revenue breakdowns do not add up: {bad}")
    return report
