"""Column names and types shared by the jobs."""

from __future__ import annotations

from pyspark.sql import types as T

# The eight header names an invoice-line source must carry, case-sensitive.
REQUIRED_COLUMNS = (
    "InvoiceNo",
    "StockCode",
    "Description",
    "Quantity",
    "InvoiceDate",
    "UnitPrice",
    "CustomerID",
    "Country",
)

PRICE = T.DecimalType(18, 4)
LINE_TOTAL = T.DecimalType(29, 4)
MONEY = T.DecimalType(38, 4)

# Clean lines, in output order.
CLEAN_COLUMNS = (
    "invoice_no",
    "stock_code",
    "description",
    "quantity",
    "invoice_ts",
    "unit_price",
    "customer_id",
    "country",
    "line_total",
    "invoice_month",
    "year",
    "month",
    "day_name",
    "hour",
    "source_file",
    "received_at",
)

CLEAN_SCHEMA = T.StructType(
    [
        T.StructField("invoice_no", T.StringType()),
        T.StructField("stock_code", T.StringType()),
        T.StructField("description", T.StringType()),
        T.StructField("quantity", T.IntegerType()),
        T.StructField("invoice_ts", T.TimestampNTZType()),
        T.StructField("unit_price", PRICE),
        T.StructField("customer_id", T.LongType()),
        T.StructField("country", T.StringType()),
        T.StructField("line_total", LINE_TOTAL),
        T.StructField("invoice_month", T.DateType()),
        T.StructField("year", T.IntegerType()),
        T.StructField("month", T.IntegerType()),
        T.StructField("day_name", T.StringType()),
        T.StructField("hour", T.IntegerType()),
        T.StructField("source_file", T.StringType()),
        T.StructField("received_at", T.TimestampNTZType()),
    ]
)

# The raw invoice-line layout, for sources that need a schema up front (streams, CSV).
RAW_SCHEMA = T.StructType(
    [
        T.StructField("InvoiceNo", T.StringType()),
        T.StructField("StockCode", T.StringType()),
        T.StructField("Description", T.StringType()),
        T.StructField("Quantity", T.IntegerType()),
        T.StructField("InvoiceDate", T.StringType()),
        T.StructField("UnitPrice", T.DoubleType()),
        T.StructField("CustomerID", T.DoubleType()),
        T.StructField("Country", T.StringType()),
        T.StructField("SourceFile", T.StringType()),
        T.StructField("ReceivedAt", T.TimestampNTZType()),
    ]
)
