"""Cleaning raw invoice lines into typed, validated clean lines.

A raw line survives when its invoice time parses, it names a customer, and both quantity
and unit price are positive numbers. Survivors gain a line total and calendar fields.
Nothing is deduplicated, trimmed or case-folded: repeated lines are real sales as far as
the reports are concerned. Everything here is a per-row projection and filter, so cleaning
fuses into the scan stage and never shuffles.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shopscope.functions.dates import day_name, month_start, parse_invoice_time
from shopscope.schema import LINE_TOTAL, PRICE, REQUIRED_COLUMNS

# Cleaning rules in the order they are checked; a dropped line is charged to the first.
REJECT_REASONS = ("bad_date", "no_customer", "not_positive")


class MissingColumnsError(ValueError):
    """The raw input lacks one or more required columns."""

    def __init__(self, missing: list[str]):
        self.missing = missing
        super().__init__(f"missing required columns: {', '.join(missing)}")


def require_columns(raw: DataFrame) -> DataFrame:
    """Fail, naming every missing required column; extra columns pass through."""
    present = set(raw.columns)
    missing = [c for c in REQUIRED_COLUMNS if c not in present]
    if missing:
        raise MissingColumnsError(missing)
    return raw


def _invoice_time(raw: DataFrame, day_first: bool = False) -> Column:
    kind = raw.schema["InvoiceDate"].dataType
    if isinstance(kind, (T.TimestampNTZType, T.TimestampType)):
        return F.col("InvoiceDate").cast("timestamp_ntz")
    parsed = parse_invoice_time(F.col("InvoiceDate").cast("string"), day_first)
    if "InvoiceTime" in raw.columns:
        # Spreadsheet sources carry date cells already decoded from serial numbers.
        return F.coalesce(F.col("InvoiceTime").cast("timestamp_ntz"), parsed)
    return parsed


def _positive(raw: DataFrame, name: str) -> Column:
    c = F.col(name)
    kind = raw.schema[name].dataType
    if isinstance(kind, (T.DoubleType, T.FloatType)):
        # NaN > 0 is true in Spark, so NaN is excluded explicitly.
        return F.coalesce((c > 0) & ~F.isnan(c), F.lit(False))
    if isinstance(kind, T.NumericType):
        return F.coalesce(c > 0, F.lit(False))
    # Text or other input: through decimal, where NaN and junk become null.
    return F.coalesce(c.try_cast(T.DecimalType(38, 10)) > 0, F.lit(False))


def _quantity(raw: DataFrame) -> Column:
    """The quantity as a whole number; null for a fraction or anything that is not a number."""
    c = F.col("Quantity")
    if isinstance(raw.schema["Quantity"].dataType, T.IntegralType):
        return c.try_cast("int")
    number = c.try_cast(T.DecimalType(38, 10))
    return F.when(number == F.floor(number), number.try_cast("int"))


def _sold(raw: DataFrame) -> Column:
    """Whether quantity and unit price are both positive."""
    return F.coalesce(_quantity(raw) > 0, F.lit(False)) & _positive(raw, "UnitPrice")


def _customer(raw: DataFrame) -> Column:
    c = F.col("CustomerID")
    kind = raw.schema["CustomerID"].dataType
    if isinstance(kind, (T.DoubleType, T.FloatType)):
        # Truncates toward zero; NaN and values beyond bigint become null.
        return F.when(~F.isnan(c), c.try_cast("bigint"))
    if isinstance(kind, T.IntegralType):
        return c.cast("bigint")
    return c.try_cast("decimal(38,6)").try_cast("bigint")


def _optional(raw: DataFrame, name: str, kind: str) -> Column:
    if name in raw.columns:
        return F.col(name).cast(kind)
    return F.lit(None).cast(kind)


def with_rule_checks(raw: DataFrame) -> DataFrame:
    """Add the parsed time, truncated customer id and ``reason`` (null for kept lines)."""
    require_columns(raw)
    ts = _invoice_time(raw)
    customer = _customer(raw)
    return (
        raw.withColumn("_ts", ts)
        .withColumn("_customer", customer)
        .withColumn(
            "reason",
            F.when(F.col("_ts").isNull(), F.lit("bad_date"))
            .when(F.col("_customer").isNull(), F.lit("no_customer"))
            .when(
                ~_sold(raw),
                F.lit("not_positive"),
            ),
        )
    )


def parse_invoice_dates(raw: DataFrame, day_first: bool = False) -> DataFrame:
    """Add ``invoice_ts`` (zone-free) and drop lines whose invoice time is missing or invalid.

    ``day_first`` reads dates with slashes as day, month, year.
    """
    return raw.withColumn("invoice_ts", _invoice_time(raw, day_first)).filter(F.col("invoice_ts").isNotNull())


def require_customer(tx: DataFrame) -> DataFrame:
    """Add ``customer_id`` (truncated toward zero) and drop lines without a customer."""
    return tx.withColumn("customer_id", _customer(tx)).filter(F.col("customer_id").isNotNull())


def keep_positive_lines(tx: DataFrame) -> DataFrame:
    """Keep lines whose quantity and unit price are both positive.

    Null and NaN fail, and so does a fractional quantity: units are sold whole.
    """
    return tx.filter(_sold(tx))


def with_line_total(tx: DataFrame) -> DataFrame:
    """Typed ``quantity``, ``unit_price`` (half-up to four places) and exact ``line_total``."""
    quantity = _quantity(tx)
    price = F.col("UnitPrice").try_cast(PRICE)
    # Column names resolve case-insensitively, so the typed quantity replaces the raw one.
    return tx.withColumns(
        {
            "line_total": (quantity * price).cast(LINE_TOTAL),
            "unit_price": price,
            "quantity": quantity,
        }
    )


def with_calendar(tx: DataFrame) -> DataFrame:
    """Month start, year, month, English weekday name and hour of ``invoice_ts``."""
    ts = F.col("invoice_ts")
    return tx.select(
        "*",
        month_start(ts).alias("invoice_month"),
        F.year(ts).alias("year"),
        F.month(ts).alias("month"),
        day_name(ts).alias("day_name"),
        F.hour(ts).alias("hour"),
    )


def clean_transactions(raw: DataFrame) -> DataFrame:
    """Raw invoice lines to clean lines (one output row per valid raw row).

    The steps are plain transforms that Spark runs in the stage of the scan, the dearest last.
    Columns that cleaning does not read are left out first, so they cannot clash with the ones it
    adds.
    """
    read = [c for c in raw.columns if c in (*REQUIRED_COLUMNS, "InvoiceTime", "SourceFile", "ReceivedAt")]
    tx = (
        require_columns(raw)
        .select(*read)
        .transform(require_customer)
        .transform(keep_positive_lines)
        .transform(parse_invoice_dates)
        .transform(with_line_total)
        .transform(with_calendar)
    )
    return tx.select(
        F.col("InvoiceNo").cast("string").alias("invoice_no"),
        F.col("StockCode").cast("string").alias("stock_code"),
        F.col("Description").cast("string").alias("description"),
        "quantity",
        "invoice_ts",
        "unit_price",
        "customer_id",
        F.col("Country").cast("string").alias("country"),
        "line_total",
        "invoice_month",
        "year",
        "month",
        "day_name",
        "hour",
        _optional(tx, "SourceFile", "string").alias("source_file"),
        _optional(tx, "ReceivedAt", "timestamp_ntz").alias("received_at"),
    )


def cleaning_rejects(raw: DataFrame) -> DataFrame:
    """Every raw line that cleaning drops, with raw values and the first rule it breaks."""
    checked = with_rule_checks(raw).filter(F.col("reason").isNotNull())
    return checked.select(
        F.col("InvoiceNo").cast("string").alias("invoice_no"),
        F.col("StockCode").cast("string").alias("stock_code"),
        F.col("Description").cast("string").alias("description"),
        F.col("Quantity").try_cast("int").alias("quantity"),
        F.col("InvoiceDate").cast("string").alias("invoice_date"),
        F.col("UnitPrice").try_cast("double").alias("unit_price"),
        F.col("CustomerID").try_cast("double").alias("customer_id"),
        F.col("Country").cast("string").alias("country"),
        _optional(checked, "SourceFile", "string").alias("source_file"),
        _optional(checked, "ReceivedAt", "timestamp_ntz").alias("received_at"),
        "reason",
    )


def rejected_line_counts(raw: DataFrame) -> DataFrame:
    """Per delivery file: raw lines, kept lines and lines dropped under each rule."""
    checked = with_rule_checks(raw)
    reason = F.col("reason")
    counts = [F.count(F.lit(1)).alias("raw_lines"), F.count_if(reason.isNull()).alias("kept_lines")]
    counts += [F.count_if(reason == r).alias(r) for r in REJECT_REASONS]
    return checked.groupBy(F.col("SourceFile").alias("source_file")).agg(*counts)
