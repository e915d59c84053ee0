"""Uploaded spreadsheet workbooks (.xlsx) as invoice lines.

Spark has no Excel source, so each workbook is decoded inside ``mapInPandas`` on the
executors: a workbook is a zip archive of XML parts, read with ``zipfile`` and
``xml.etree``. The first sheet in workbook order is located through the workbook's
relationships (its part name says nothing about its position). Cells are shared
strings, inline strings or numbers; the invoice date is a serial day number in the
workbook's date system (1900 or 1904). A file that is not a readable workbook yields a
single marker row carrying the reason, so one bad upload never stops the job.

The decoder emits one ``file`` row per workbook (sheet name, missing headers, error)
and one ``line`` row per data row, so both the lines and a per-file manifest come out of
the same pass. Workbooks cannot be split, so parallelism is one file per task slot;
the listing is spread over tasks by a hash of the path before decoding.
"""

from __future__ import annotations

import datetime as dt
import io
import posixpath
import re
import zipfile
import zlib
from collections.abc import Iterator
from xml.etree import ElementTree as ET

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopscope.schema import REQUIRED_COLUMNS

DECODED_SCHEMA = (
    "path string, kind string, sheet string, missing string, error string, row_no bigint, "
    "InvoiceNo string, StockCode string, Description string, Quantity double, "
    "InvoiceDate string, InvoiceTime timestamp_ntz, UnitPrice double, CustomerID double, "
    "Country string"
)

_STRING_COLUMNS = [
    c.split(" ")[0] for c in DECODED_SCHEMA.split(", ") if c.split(" ")[1] == "string"
]
_EPOCH_1900 = dt.datetime(1899, 12, 30)
_EPOCH_1904 = dt.datetime(1904, 1, 1)
_CELL_REF = re.compile(r"([A-Z]+)")


class UnreadableWorkbook(Exception):
    """The bytes are not a workbook this decoder can read."""


def _local(tag: str) -> str:
    return tag.rsplit("}", 1)[-1]


def _attr(el: ET.Element, name: str) -> str | None:
    for k, v in el.attrib.items():
        if _local(k) == name:
            return v
    return None


def _first_sheet(z: zipfile.ZipFile) -> tuple[str, str, bool]:
    """(sheet name, part path, uses 1904 dates) of the first sheet in workbook order."""
    book = ET.fromstring(z.read("xl/workbook.xml"))
    date1904 = False
    first = None
    for el in book.iter():
        name = _local(el.tag)
        if name == "workbookPr":
            date1904 = _attr(el, "date1904") in ("1", "true")
        elif name == "sheet" and first is None:
            first = el
    if first is None:
        raise UnreadableWorkbook("workbook has no sheets")
    rid = _attr(first, "id")
    rels = ET.fromstring(z.read("xl/_rels/workbook.xml.rels"))
    target = None
    for el in rels.iter():
        if _local(el.tag) == "Relationship" and el.attrib.get("Id") == rid:
            target = el.attrib.get("Target")
    if not target:
        raise UnreadableWorkbook(f"no relationship for sheet {first.attrib.get('name')!r}")
    part = target.lstrip("/") if target.startswith("/") else posixpath.normpath(f"xl/{target}")
    return first.attrib.get("name", ""), part, date1904


def _shared_strings(z: zipfile.ZipFile) -> list[str]:
    if "xl/sharedStrings.xml" not in z.namelist():
        return []
    out = []
    for el in ET.fromstring(z.read("xl/sharedStrings.xml")):
        if _local(el.tag) == "si":
            out.append("".join(t.text or "" for t in el.iter() if _local(t.tag) == "t"))
    return out


def _column_number(letters: str) -> int:
    number = 0
    for letter in letters:
        number = 26 * number + ord(letter) - 64
    return number


def _cells(row: ET.Element, strings: list[str]) -> dict[int, tuple[str, str]]:
    """Column number -> (kind, text) with kind 'text', 'number' or 'date'.

    A cell without a reference lies right of the one before it. Error cells count as empty.
    """
    out = {}
    at = 0
    for c in row:
        if _local(c.tag) != "c":
            continue
        ref = _CELL_REF.match(c.attrib.get("r", ""))
        at = _column_number(ref.group(1)) if ref else at + 1
        kind = c.attrib.get("t", "n")
        if kind == "e":
            continue
        value = None
        for child in c:
            tag = _local(child.tag)
            if tag == "v":
                value = child.text
            elif tag == "is":
                value = "".join(t.text or "" for t in child.iter() if _local(t.tag) == "t")
        if value is None:
            continue
        if kind == "s":
            out[at] = ("text", strings[int(value)])
        elif kind in ("inlineStr", "str"):
            out[at] = ("text", value)
        else:
            out[at] = ("date" if kind == "d" else "number", value)
    return out


def _code(cell):
    if cell is None:
        return None
    kind, text = cell
    if kind == "number":
        x = float(text)
        return str(int(x)) if x.is_integer() else text
    return text


def _number(cell):
    if cell is None:
        return None
    try:
        return float(cell[1])
    except ValueError:
        return None


def _serial_time(serial: float, date1904: bool) -> dt.datetime:
    millis = round(serial * 86_400_000)
    return (_EPOCH_1904 if date1904 else _EPOCH_1900) + dt.timedelta(milliseconds=millis)


def _time(cell, date1904: bool) -> dt.datetime | None:
    """The time of a date cell: a serial number or an ISO date."""
    if cell is None or cell[0] == "text":
        return None
    try:
        if cell[0] == "date":
            return dt.datetime.fromisoformat(cell[1]).replace(tzinfo=None)
        return _serial_time(float(cell[1]), date1904)
    except (ValueError, OverflowError):  # no time of the calendar: that line is invalid, not the file
        return None


#: What a damaged, encrypted or foreign file raises while it is read.
_DAMAGE = (
    zipfile.BadZipFile,
    zlib.error,
    ET.ParseError,
    KeyError,
    ValueError,
    IndexError,
    EOFError,
    OverflowError,
    NotImplementedError,
    RuntimeError,
)


def decode_workbook(content: bytes) -> tuple[str, list[str], list[dict]]:
    """(sheet name, missing required headers, raw line dicts) of one workbook."""
    try:
        return _decode(content)
    except _DAMAGE as exc:
        raise UnreadableWorkbook(f"{type(exc).__name__}: {exc}") from exc


def _decode(content: bytes) -> tuple[str, list[str], list[dict]]:
    z = zipfile.ZipFile(io.BytesIO(content))
    sheet, part, date1904 = _first_sheet(z)
    strings = _shared_strings(z)
    root = ET.fromstring(z.read(part))
    rows = [r for r in root.iter() if _local(r.tag) == "row"]
    if not rows:
        return sheet, sorted(REQUIRED_COLUMNS), []
    header = {col: text for col, (_, text) in _cells(rows[0], strings).items()}
    by_name = {name: col for col, name in header.items()}
    missing = sorted(c for c in REQUIRED_COLUMNS if c not in by_name)
    lines = []
    for n, row in enumerate(rows[1:], start=2):
        cells = _cells(row, strings)
        if not cells:
            continue

        def get(name, cells=cells):
            col = by_name.get(name)
            return cells.get(col) if col else None

        date = get("InvoiceDate")
        line = {
            "row_no": n,
            "InvoiceNo": _code(get("InvoiceNo")),
            "StockCode": _code(get("StockCode")),
            "Description": get("Description")[1] if get("Description") else None,
            "Quantity": _number(get("Quantity")),
            "UnitPrice": _number(get("UnitPrice")),
            "CustomerID": _number(get("CustomerID")),
            "Country": get("Country")[1] if get("Country") else None,
            "InvoiceDate": date[1] if date and date[0] == "text" else None,
            "InvoiceTime": _time(date, date1904),
        }
        lines.append(line)
    return sheet, missing, lines


def _decode_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    columns = [c.split(" ")[0] for c in DECODED_SCHEMA.split(", ")]
    files = ((path, content) for batch in batches for path, content in zip(batch["path"], batch["content"], strict=True))
    for path, content in files:
        try:
            sheet, missing, lines = decode_workbook(bytes(content))
            out = [{"path": path, "kind": "file", "sheet": sheet, "missing": ",".join(missing)}]
            out += [{"path": path, "kind": "line", "sheet": sheet, **line} for line in lines]
        except UnreadableWorkbook as exc:
            out = [{"path": path, "kind": "file", "error": str(exc)}]
        frame = pd.DataFrame(out, columns=columns)
        frame["row_no"] = pd.Series(
            [None if pd.isna(v) else int(v) for v in frame["row_no"]], dtype=object
        )
        frame["InvoiceTime"] = frame["InvoiceTime"].astype("datetime64[us]")
        for c in _STRING_COLUMNS:
            frame[c] = frame[c].astype(object).where(frame[c].notna(), None)
        for c in ("Quantity", "UnitPrice", "CustomerID"):
            frame[c] = frame[c].astype("float64")
        yield frame


def decode_workbooks(files: DataFrame) -> DataFrame:
    """Decode a listing with ``path`` and binary ``content`` into file and line rows."""
    spread = files.select("path", "content").repartition("path")
    return spread.mapInPandas(_decode_batches, DECODED_SCHEMA)


def workbook_raw_lines(decoded: DataFrame, files: DataFrame) -> DataFrame:
    """The line rows as raw invoice lines, with the upload path and time as delivery."""
    lines = decoded.filter(F.col("kind") == "line")
    times = files.select("path", F.col("modificationTime").cast("timestamp_ntz").alias("ReceivedAt"))
    return lines.join(times, "path").select(
        "InvoiceNo",
        "StockCode",
        "Description",
        "Quantity",
        "InvoiceDate",
        "InvoiceTime",
        "UnitPrice",
        "CustomerID",
        "Country",
        F.col("path").alias("SourceFile"),
        "ReceivedAt",
    )


def list_workbooks(spark: SparkSession, folder: str, pattern: str = "*.xlsx") -> DataFrame:
    """A folder of uploaded workbooks as (path, modificationTime, length, content)."""
    return (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", pattern)
        .option("recursiveFileLookup", "true")
        .load(folder)
    )


def read_workbooks(spark: SparkSession, folder: str, pattern: str = "*.xlsx") -> DataFrame:
    """Raw invoice lines from every readable workbook in ``folder``."""
    files = list_workbooks(spark, folder, pattern)
    return workbook_raw_lines(decode_workbooks(files), files)
