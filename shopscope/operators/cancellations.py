"""Cancelled lines: what customers sent back, and what sales were worth in the end.

A cancelled line is an invoice line with a negative quantity that is valid otherwise. With its sign
turned it passes the same cleaning as a sale.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from shopscope.operators.cleaning import clean_transactions
from shopscope.schema import MONEY

#: Lines that agree in all of these were delivered more than once.
SAME_LINE = (
    "invoice_no",
    "stock_code",
    "description",
    "quantity",
    "invoice_ts",
    "unit_price",
    "customer_id",
    "country",
)


def cancelled_lines(raw: DataFrame) -> DataFrame:
    """The cancelled lines as clean lines with positive quantities and totals."""
    number = F.col("Quantity").try_cast("decimal(38,10)")
    return clean_transactions(raw.withColumn("Quantity", -number))


def cancelled_purchases(cancelled: DataFrame, clean: DataFrame) -> DataFrame:
    """Each cancelled line with the customer's latest purchase of the product up to then.

    Sales are first reduced to one row per customer, product and time. Both kinds then pass in the
    order of time, so no line is compared with all others of its product.
    """
    key = ["customer_id", "stock_code"]
    sold = clean.where("stock_code IS NOT NULL").groupBy(*key, F.col("invoice_ts").alias("at"))
    sold = sold.agg(F.min("invoice_no").alias("purchase_invoice_no")).withColumn("purchase_ts", F.col("at"))
    back = cancelled.select(*key, F.col("invoice_ts").alias("at"), "invoice_no", "unit_price", "quantity", "line_total")
    # At the same time purchases come first: their quantity is null.
    before = Window.partitionBy(*key).orderBy("at", F.col("quantity").asc_nulls_first())
    last = F.last(F.when(F.col("purchase_ts").isNotNull(), F.struct("purchase_ts", "purchase_invoice_no")), ignorenulls=True)
    found = sold.unionByName(back, allowMissingColumns=True).withColumn("purchase", last.over(before))
    return found.where("quantity IS NOT NULL").select(
        "invoice_no",
        "stock_code",
        "customer_id",
        "unit_price",
        F.col("at").alias("cancelled_ts"),
        F.col("quantity").cast("bigint").alias("units"),
        F.col("line_total").cast(MONEY).alias("value"),
        "purchase.purchase_ts",
        "purchase.purchase_invoice_no",
    )


def monthly_net_revenue(clean: DataFrame, cancelled: DataFrame) -> DataFrame:
    """Per month: revenue as reported, what repeats and cancellations take from it, and the rest."""
    lines = clean.withColumn("sale", F.lit(True)).union(cancelled.withColumn("sale", F.lit(False)))
    lines = lines.where("invoice_no IS NOT NULL").groupBy("sale", "invoice_month", "line_total", *SAME_LINE)
    once, times = F.col("line_total").cast(MONEY), F.col("times").cast("decimal(18,0)")
    value = {"reported": once * times, "repeated": once * (times - 1)}
    sums = {name: F.sum(F.when(F.col("sale"), amount.cast(MONEY))) for name, amount in value.items()}
    sums["cancelled"] = F.sum(F.when(~F.col("sale"), once))
    months = lines.agg(F.count("*").alias("times")).groupBy("invoice_month")
    months = months.agg(*[F.coalesce(total, F.lit(0)).cast(MONEY).alias(name) for name, total in sums.items()])
    return months.withColumn("net", (F.col("reported") - F.col("repeated") - F.col("cancelled")).cast(MONEY))
