"""A 16-line hand-built input covering each cleaning rule and report edge case.

The rows are made up for the tests: a two-line invoice, exact-threshold totals, the last
and first second of a month, a null description, a fractional customer id, a duplicate
line, a line without invoice number, a return, zero quantity, zero and NaN prices, a
missing customer and an unparseable date.
"""

from __future__ import annotations

RAW_SCHEMA = (
    "InvoiceNo string, StockCode string, Description string, Quantity int, InvoiceDate string, "
    "UnitPrice double, CustomerID double, Country string"
)

ROWS = [
    ("1001", "A1", "RED MUG", 10, "2011-01-03 09:15:00", 2.5, 1.0, "United Kingdom"),
    ("1001", "B2", "BLUE LAMP", 4, "2011-01-03 09:15:00", 20.0, 1.0, "United Kingdom"),
    ("1002", "A1", "RED MUG", 40, "2011-01-04 14:00:00", 2.5, 2.0, "France"),
    ("1003", "C3", "CAFÉ SIGN", 1, "2011-01-31 23:59:59", 7.25, 3.0, "France"),
    ("1004", "B2", "BLUE LAMP", 15, "2011-02-01 00:00:00", 20.0, 1.0, "United Kingdom"),
    ("1005", "D4", None, 2, "2011-02-06 12:00:00", 5.0, 4.0, "Germany"),
    ("1006", "E5", "FELT PAD", 1000, "2011-03-09 23:00:00", 0.001, 5.9, "Germany"),
    ("1007", "A1", "RED MUG", 2, "2011-03-10 01:00:00", 2.5, 6.0, "United Kingdom"),
    ("1007", "A1", "RED MUG", 2, "2011-03-10 01:00:00", 2.5, 6.0, "United Kingdom"),
    (None, "F6", "GREEN BAG", 3, "2011-02-06 12:30:00", 4.0, 4.0, "Germany"),
    ("C1008", "A1", "RED MUG", -5, "2011-01-05 10:00:00", 2.5, 1.0, "United Kingdom"),
    ("1009", "A1", "RED MUG", 0, "2011-01-05 10:00:00", 2.5, 2.0, "France"),
    ("1010", "B2", "BLUE LAMP", 1, "2011-01-05 10:00:00", 0.0, 2.0, "France"),
    ("1011", "B2", "BLUE LAMP", 1, "2011-01-05 10:00:00", float("nan"), 2.0, "France"),
    ("1012", "B2", "BLUE LAMP", 1, "2011-01-05 10:00:00", 20.0, None, "United Kingdom"),
    ("1013", "B2", "BLUE LAMP", 1, "not a date", 20.0, 3.0, "France"),
]


def raw(spark):
    return spark.createDataFrame(ROWS, RAW_SCHEMA)
