"""Round trips for the CSV export and the workbook decoder, on inputs built here."""

from __future__ import annotations

import csv
import datetime as dt
import decimal
import glob
import io
import zipfile

from pyspark.sql import functions as F

from shopscope.operators.cleaning import clean_transactions
from shopscope.plans import files
from shopscope.sources.csv_export import EXPORT_HEADER, export_segments, read_segments_csv
from shopscope.sources.workbooks import decode_workbook, decode_workbooks, workbook_raw_lines

# Segment labels made up for the test: every character class a CSV writer can mangle.
ODD_LABELS = ['Big, "whale" buyers', " Leading space", "Line\nbreak", "Tab\there", "Back\\slash", "Ünïcödé 🎁", "plain"]


def _segments(spark):
    rows = [
        (i + 1, i * 3, i + 2, decimal.Decimal(f"{100 + i}.5000"), i % 7, ODD_LABELS[i % 7])
        for i in range(14)
    ]
    return spark.createDataFrame(
        rows,
        "customer_id bigint, recency bigint, frequency bigint, monetary decimal(38,4), cluster int, segment string",
    )


def test_csv_export_round_trips_with_standard_reader(spark, scratch_dir):
    segs = _segments(spark)
    path = export_segments(segs, f"{scratch_dir}/out.csv")
    rows = []
    for part in sorted(glob.glob(f"{path}/part-*.csv")):
        with open(part, newline="", encoding="utf-8") as fh:
            reader = csv.reader(fh)
            assert tuple(next(reader)) == EXPORT_HEADER
            rows.extend(reader)
    assert [int(r[0]) for r in rows] == sorted(int(r[0]) for r in rows)
    expected = {r["customer_id"]: r for r in segs.collect()}
    assert len(rows) == len(expected)
    for r in rows:
        e = expected[int(r[0])]
        assert (int(r[1]), int(r[2]), decimal.Decimal(r[3]), int(r[4]), r[5]) == (
            e["recency"], e["frequency"], e["monetary"], e["cluster"], e["segment"]
        )
    back = {r["CustomerID"]: r["Segment"] for r in read_segments_csv(spark, path).collect()}
    assert back == {k: v["segment"] for k, v in expected.items()}


def _xlsx(rows, date1904=False, notes_first_in_archive=True, header=None):
    """Build a minimal two-sheet workbook; the data sheet is first in workbook order."""
    header = header or ["Country", "InvoiceNo", "StockCode", "Description", "Quantity", "InvoiceDate", "UnitPrice", "CustomerID", "Remarks"]
    strings = []

    def sidx(text):
        if text not in strings:
            strings.append(text)
        return strings.index(text)

    def cell(ref, value):
        if value is None:
            return ""
        if isinstance(value, tuple) and value[0] == "inline":
            return f'<c r="{ref}" t="inlineStr"><is><t>{value[1]}</t></is></c>'
        if isinstance(value, str):
            return f'<c r="{ref}" t="s"><v>{sidx(value)}</v></c>'
        return f'<c r="{ref}"><v>{value}</v></c>'

    letters = "ABCDEFGHI"
    xml_rows = []
    for n, row in enumerate([header, *rows], start=1):
        cells = "".join(cell(f"{letters[i]}{n}", v) for i, v in enumerate(row))
        xml_rows.append(f'<row r="{n}">{cells}</row>')
    ns = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
    data = f'<?xml version="1.0"?><worksheet {ns}><sheetData>{"".join(xml_rows)}</sheetData></worksheet>'
    notes = f'<?xml version="1.0"?><worksheet {ns}><sheetData><row r="1"><c r="A1" t="inlineStr"><is><t>free text</t></is></c></row></sheetData></worksheet>'
    sst = "".join(f"<si><t>{s}</t></si>" for s in strings)
    pr = '<workbookPr date1904="1"/>' if date1904 else "<workbookPr/>"
    book = (
        f'<?xml version="1.0"?><workbook {ns} xmlns:r="http://schemas.openxmlformats.org/officeDocument/2006/relationships">'
        f'{pr}<sheets><sheet name="Lines" sheetId="2" r:id="rId3"/><sheet name="Notes" sheetId="1" r:id="rId1"/></sheets></workbook>'
    )
    rels = (
        '<?xml version="1.0"?><Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
        '<Relationship Id="rId1" Target="worksheets/sheet1.xml"/><Relationship Id="rId3" Target="worksheets/sheet2.xml"/>'
        "</Relationships>"
    )
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z:
        z.writestr("xl/workbook.xml", book)
        z.writestr("xl/_rels/workbook.xml.rels", rels)
        z.writestr("xl/worksheets/sheet1.xml", notes if notes_first_in_archive else data)
        z.writestr("xl/worksheets/sheet2.xml", data if notes_first_in_archive else notes)
        z.writestr("xl/sharedStrings.xml", f'<?xml version="1.0"?><sst {ns}>{sst}</sst>')
    return buf.getvalue()


ROWS = [
    ["United Kingdom", 1001, 85123, "RED MUG", 10, 40546.38541667, 2.5, 17850, "x"],
    ["France", ("inline", "C1002"), "POST", "BLUE LAMP", -1, 40546.5, 20.0, 12345.0, None],
    [None, 1003, "84029E", None, 4, "unknown", 3.0, 17850, None],
    ["Germany", 1004, 22423, "CAFÉ SIGN", 2, "2011-01-05 10:00:00", 7.25, None, None],
]


def test_decoder_reads_first_sheet_by_relationships_and_serial_dates():
    sheet, missing, lines = decode_workbook(_xlsx(ROWS))
    assert sheet == "Lines" and missing == []
    assert [r["InvoiceNo"] for r in lines] == ["1001", "C1002", "1003", "1004"]
    assert lines[0]["StockCode"] == "85123" and lines[2]["StockCode"] == "84029E"
    assert lines[0]["InvoiceTime"] == dt.datetime(2011, 1, 3, 9, 15)
    assert lines[2]["InvoiceDate"] == "unknown" and lines[2]["InvoiceTime"] is None
    assert lines[2]["Country"] is None and lines[2]["Description"] is None


def test_decoder_1904_system_and_missing_headers():
    _, _, lines = decode_workbook(_xlsx(ROWS, date1904=True))
    assert lines[0]["InvoiceTime"] == dt.datetime(2015, 1, 4, 9, 15)
    _, missing, _ = decode_workbook(_xlsx([], header=["InvoiceNo", "Quantity"]))
    assert missing == ["Country", "CustomerID", "Description", "InvoiceDate", "StockCode", "UnitPrice"]


def test_workbooks_clean_like_main_load_and_skip_unreadable(spark):
    good = _xlsx(ROWS)
    files = spark.createDataFrame(
        [("a.xlsx", dt.datetime(2024, 1, 2, 3, 4, 5), len(good), bytearray(good)),
         ("broken.xlsx", dt.datetime(2024, 1, 2), 10, bytearray(good[: len(good) // 2]))],
        "path string, modificationTime timestamp, length bigint, content binary",
    )
    decoded = decode_workbooks(files)
    marks = {r["path"]: r["error"] for r in decoded.filter(F.col("kind") == "file").collect()}
    assert marks["a.xlsx"] is None and marks["broken.xlsx"]
    clean = clean_transactions(workbook_raw_lines(decoded, files)).collect()
    assert [(r["invoice_no"], r["quantity"], str(r["line_total"])) for r in clean] == [("1001", 10, "25.0000")]
    assert clean[0]["source_file"] == "a.xlsx"
    assert clean[0]["invoice_ts"] == dt.datetime(2011, 1, 3, 9, 15)


def test_workbook_folder_source(spark, scratch_dir):
    import os

    folder = f"{scratch_dir}/uploads"
    os.makedirs(f"{folder}/day1")
    with open(f"{folder}/day1/a.xlsx", "wb") as fh:
        fh.write(_xlsx(ROWS))
    with open(f"{folder}/notes.txt", "w") as fh:
        fh.write("not a workbook")
    from shopscope.sources.workbooks import read_workbooks

    lines = read_workbooks(spark, folder).collect()
    assert sorted(r["InvoiceNo"] for r in lines) == ["1001", "1003", "1004", "C1002"]
    assert all(r["SourceFile"].endswith("a.xlsx") for r in lines)


def test_first_existing_candidate_is_read(spark, scratch_dir):
    import pytest

    from shopscope.sources.tables import read_transactions

    path = f"{scratch_dir}/lines"
    spark.createDataFrame([(1, "a")], "x int, y string").write.parquet(path)
    df = read_transactions(spark, [f"{scratch_dir}/missing", path])
    assert df.collect()[0]["y"] == "a"
    with pytest.raises(FileNotFoundError):
        read_transactions(spark, [f"{scratch_dir}/missing", f"{scratch_dir}/also-missing"])


def test_dashboard_per_workbook_sets_faulty_files_aside(spark, scratch_dir):
    lines = [
        ("France", "1", "A", "MUG", 2, 44600.5, 2.5, 7.0, None),
        ("France", "1", "B", "LAMP", 1, 44600.5, 20.0, 7.0, None),
        ("Spain", "2", "A", "MUG", 4, 5_000_000.0, 2.5, 8.0, None),  # no time of the calendar
        ("Spain", "3", "A", "MUG", 4, 44601.0, 2.5, 8.0, None),
    ]
    lacking = ["Country", "InvoiceNo", "StockCode", "Description", "Quantity", "InvoiceDate", "UnitPrice", "Customer ID", "Remarks"]
    contents = {"good": _xlsx(lines), "none": _xlsx([]), "lacking": _xlsx(lines, header=lacking), "page": b"<html>", "empty": b""}
    rows = [(name, dt.datetime(2022, 3, 1), len(content), bytearray(content)) for name, content in contents.items()]
    uploads = spark.createDataFrame(rows, "path string, modificationTime timestamp, length bigint, content binary")
    uploads.write.parquet(f"{scratch_dir}/workbook_uploads.parquet")
    got = {row["path"]: tuple(row)[1:] for row in files.dashboard_per_workbook(spark, scratch_dir).collect()}
    assert got == {
        "good": ("loaded", None, decimal.Decimal("35.0000"), 2, 2, 17.5),
        "none": ("loaded", None, decimal.Decimal(0), 0, 0, 0.0),
        "lacking": ("missing columns", "CustomerID", None, None, None, None),
        "page": ("unreadable", None, None, None, None, None),
        "empty": ("unreadable", None, None, None, None, None),
    }


def test_sources_of_every_format_load_into_one_table(spark, scratch_dir):
    from shopscope.plans.files import load_sources

    header = "InvoiceNo string, StockCode string, Description string, Quantity int, InvoiceDate string, UnitPrice double"
    raw = spark.createDataFrame(
        [("1", "A", 'a "red", MUG', 2, "2023-01-02 03:04:00", 1.5, 7.0, "France")], f"{header}, CustomerID double, Country string"
    )
    raw.write.parquet(f"{scratch_dir}/lines")
    raw.write.options(header="true", escape='"').csv(f"{scratch_dir}/lines.csv")
    with open(f"{scratch_dir}/a.xlsx", "wb") as fh:
        fh.write(_xlsx(ROWS))
    uploads = [("u/b.xlsx", dt.datetime(2023, 1, 1), _xlsx(ROWS)), ("u/cut.xlsx", dt.datetime(2023, 1, 1), _xlsx(ROWS)[:99])]
    uploads = spark.createDataFrame(uploads, "path string, modificationTime timestamp, content binary")
    uploads.write.parquet(f"{scratch_dir}/uploads")
    names = ["lines", "lines.csv", "a.xlsx", "uploads"]
    for order in (names, names[::-1]):
        work = f"{scratch_dir}/{order[0]}-first"
        loaded = load_sources(spark, [f"{scratch_dir}/{name}" for name in order], work).collect()
        assert sorted(r["invoice_no"] for r in loaded) == ["1", "1", "1001", "1001"]
        assert {r["description"] for r in loaded} == {'a "red", MUG', "RED MUG"}
        faults = spark.read.parquet(f"{work}/workbooks-{order.index('uploads')}/quarantine").collect()
        assert [(r["path"], r["fault"]) for r in faults] == [("u/cut.xlsx", "unreadable")]


def test_candidates_of_any_format(spark, scratch_dir):
    from shopscope.sources.tables import read_transactions

    with open(f"{scratch_dir}/a.xlsx", "wb") as fh:
        fh.write(_xlsx(ROWS))
    spark.createDataFrame([("9", "x")], "InvoiceNo string, Country string").write.option("header", True).csv(f"{scratch_dir}/b.csv")
    missing = f"{scratch_dir}/none"
    assert read_transactions(spark, [missing, f"{scratch_dir}/a.xlsx", f"{scratch_dir}/b.csv"]).count() == 4
    assert read_transactions(spark, [f"{missing}.xlsx", f"{scratch_dir}/b.csv"]).first()["InvoiceNo"] == "9"
