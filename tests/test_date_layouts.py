"""Day-first and month-first delivery files. All lines are made up."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from shopscope.functions.dates import is_slashed_time
from shopscope.plans.reports import load_by_date_layout

HEADER = (
    "InvoiceNo string, StockCode string, Description string, Quantity int, InvoiceDate string, "
    "UnitPrice double, CustomerID double, Country string, SourceFile string"
)
DATES = {
    "day": ["25/12/2022 10:00", "03/04/2022 10:00", "2022-01-02 03:04:05"],
    "month": ["12/25/2022 10:00", "03/04/2022 10:00", "99/99/2022 10:00"],
    "unclear": ["03/04/2022 10:00", "25/12/2022 10:00", "12/25/2022 10:00", "2022-01-02 03:04:05"],
    "plain": ["2022-01-02 03:04:05", None, "soon"],
}


def lines(spark):
    """Only the first line of each file names a customer, but all dates tell the layout."""
    rows = [(f, "A", "MUG", 1, d, 1.0, 7.0, "France", f) for f, dates in DATES.items() for d in dates]
    return spark.createDataFrame(rows, HEADER).repartition(3)


def times(df) -> dict[str, list[dt.datetime]]:
    found: dict[str, list] = {}
    for row in df.collect():
        found.setdefault(row["source_file"], []).append(row["invoice_ts"])
    return {name: sorted(ts) for name, ts in found.items()}


def test_each_file_is_read_in_its_own_layout(spark, scratch_dir):
    april, march, christmas = dt.datetime(2022, 4, 3, 10), dt.datetime(2022, 3, 4, 10), dt.datetime(2022, 12, 25, 10)
    plain = dt.datetime(2022, 1, 2, 3, 4, 5)
    assert times(load_by_date_layout(lines(spark), target=scratch_dir)) == {
        "day": [plain, april, christmas],
        "month": [march, christmas],
        "unclear": [plain],
        "plain": [plain],
    }
    layouts = {r["source_file"]: r["layout"] for r in spark.read.parquet(f"{scratch_dir}/layouts").collect()}
    assert layouts == {"day": "day first", "month": "month first", "unclear": "ambiguous", "plain": None}
    held = spark.read.parquet(f"{scratch_dir}/ambiguous").collect()
    assert sorted(r["InvoiceDate"] for r in held) == sorted(DATES["unclear"][:3])


def test_layout_set_by_the_caller(spark, scratch_dir):
    found = times(load_by_date_layout(lines(spark), day_first=True, target=scratch_dir))
    assert found["unclear"] == [dt.datetime(2022, 1, 2, 3, 4, 5), dt.datetime(2022, 4, 3, 10), dt.datetime(2022, 12, 25, 10)]
    assert found["month"] == [dt.datetime(2022, 4, 3, 10)]
    assert spark.read.parquet(f"{scratch_dir}/ambiguous").count() == 0


def test_only_text_of_the_whole_layout_counts_as_slashed(spark):
    texts = ["01/02/2023 10:00", "99/99/2023 10:00", "01/02/2023 1x:00", "01/02/2023 10:00 ", "2023-01-02 10:00:00", None]
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select(is_slashed_time(F.col("t"))).collect()
    assert [r[0] for r in rows] == [True, True, False, False, False, None]
