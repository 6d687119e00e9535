"""Workbook (XLSX) feeds: the first sheet of each file, first row as header, columns by name.

Spark has no XLSX reader, so the ``binaryFile`` source brings the packed workbooks to
the executors, where :func:`first_sheet_rows` unpacks one at a time and passes its
rows on in small batches: a task's memory does not grow with the rows it reads.  A
workbook is a zip archive and cannot be split, so a single file is the unit of work.
Cells come back as text; date-formatted cells come back as ISO dates.
"""

from __future__ import annotations

import datetime as dt
import re
import sys
import zipfile
from collections.abc import Iterator, Sequence
from itertools import islice
from typing import BinaryIO
from xml.etree import ElementTree

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardwatch.functions import feed_date_of

# The decoder runs on executors; ship this module's functions by value so
# workers need nothing installed beyond pyarrow.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_NS = {
    "m": "http://schemas.openxmlformats.org/spreadsheetml/2006/main",
    "r": "http://schemas.openxmlformats.org/officeDocument/2006/relationships",
    "rel": "http://schemas.openxmlformats.org/package/2006/relationships",
}

# Built-in number formats that display dates (ECMA-376 part 1, 18.8.30).
_DATE_FORMAT_IDS = {14, 15, 16, 17, 18, 19, 20, 21, 22, 45, 46, 47}
# Rows that are passed on together.
ROWS_AT_ONCE = 2_000
_EXCEL_EPOCH = dt.date(1899, 12, 30)
_CELL_REF = re.compile(r"^([A-Z]+)([0-9]+)$")


def _column_index(letters: str) -> int:
    n = 0
    for ch in letters:
        n = n * 26 + (ord(ch) - ord("A") + 1)
    return n - 1


def _text(node) -> str:
    return "".join(t.text or "" for t in node.iter(f"{{{_NS['m']}}}t"))


def _first_sheet_path(z: zipfile.ZipFile) -> str:
    workbook = ElementTree.fromstring(z.read("xl/workbook.xml"))
    sheet = workbook.find("m:sheets/m:sheet", _NS)
    rel_id = sheet.get(f"{{{_NS['r']}}}id")
    rels = ElementTree.fromstring(z.read("xl/_rels/workbook.xml.rels"))
    for rel in rels.findall("rel:Relationship", _NS):
        if rel.get("Id") == rel_id:
            target = rel.get("Target").lstrip("/")
            return target if target.startswith("xl/") else f"xl/{target}"
    raise ValueError("workbook has no first sheet")


def _date_styles(z: zipfile.ZipFile) -> set[int]:
    if "xl/styles.xml" not in z.namelist():
        return set()
    styles = ElementTree.fromstring(z.read("xl/styles.xml"))
    custom = {
        int(f.get("numFmtId"))
        for f in styles.findall("m:numFmts/m:numFmt", _NS)
        if re.search(r"[dmy]", re.sub(r'"[^"]*"|\[[^\]]*\]', "", f.get("formatCode", "").lower()))
    }
    xfs = styles.findall("m:cellXfs/m:xf", _NS)
    return {i for i, xf in enumerate(xfs) if int(xf.get("numFmtId", "0")) in _DATE_FORMAT_IDS | custom}


def _elements(stream, tag: str) -> Iterator[ElementTree.Element]:
    """The elements of this name, one by one as they are read; each is let go before the next."""
    above: list[ElementTree.Element] = []
    for event, node in ElementTree.iterparse(stream, events=("start", "end")):
        if event == "start":
            above.append(node)
            continue
        above.pop()
        if node.tag == f"{{{_NS['m']}}}{tag}":
            yield node
            above[-1].clear()


def _cells(row: ElementTree.Element, shared: Sequence[str], dates: set[int]) -> list[str | None]:
    cells: dict[int, str | None] = {}
    for pos, c in enumerate(row.findall("m:c", _NS)):
        ref = _CELL_REF.match(c.get("r", ""))
        col = _column_index(ref.group(1)) if ref else pos
        kind = c.get("t", "n")
        v = c.find("m:v", _NS)
        if kind == "inlineStr":
            node = c.find("m:is", _NS)
            value = _text(node) if node is not None else None
        elif v is None or v.text is None:
            value = None
        elif kind == "s":
            value = shared[int(v.text)]
        elif kind == "n" and int(c.get("s", "0")) in dates:
            value = (_EXCEL_EPOCH + dt.timedelta(days=int(float(v.text)))).isoformat()
        else:
            value = v.text
        cells[col] = value
    return [cells.get(i) for i in range(max(cells) + 1 if cells else 0)]


def first_sheet_rows(workbook: BinaryIO) -> Iterator[list[str | None]]:
    """The rows of the first sheet, read one at a time, as lists of cell texts (None for empty or missing cells).

    Only the workbook's table of shared texts is held as a whole, as cells refer to it in any order.
    """
    with zipfile.ZipFile(workbook) as z:
        shared = []
        if "xl/sharedStrings.xml" in z.namelist():
            with z.open("xl/sharedStrings.xml") as texts:
                shared = [_text(si) for si in _elements(texts, "si")]
        dates = _date_styles(z)
        with z.open(_first_sheet_path(z)) as sheet:
            for row in _elements(sheet, "row"):
                yield _cells(row, shared, dates)


def _records(path: str, rows: Iterator[list[str | None]], wanted: Sequence[str]) -> Iterator[tuple]:
    """(path, position, wanted cells...) of each row after the header."""
    index = {h: i for i, h in enumerate(next(rows, [])) if h is not None}
    places = [index.get(name) for name in wanted]
    for pos, row in enumerate(rows, start=1):
        yield path, pos, *[row[i] if i is not None and i < len(row) else None for i in places]


def _decoder(columns: Sequence[str]):
    wanted = list(columns)
    types = [pa.string(), pa.int64(), *[pa.string()] * len(wanted)]

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, content in zip(batch.column("path"), batch.column("content"), strict=True):
                records = _records(path.as_py(), first_sheet_rows(pa.BufferReader(content.as_buffer())), wanted)
                while part := list(islice(records, ROWS_AT_ONCE)):
                    arrays = [pa.array(values, type=t) for values, t in zip(zip(*part, strict=True), types, strict=True)]
                    yield pa.RecordBatch.from_arrays(arrays, names=["path", "row_pos", *wanted])

    return decode


def read_workbooks(spark: SparkSession, folder: str, pattern: str, columns: Sequence[str]) -> DataFrame:
    """Rows of the first sheet of every workbook in ``folder`` whose name matches ``pattern``.

    Columns are picked by header name (others ignored, missing ones NULL), all
    as text.  Adds ``source_file`` (the file name), ``row_pos`` (1-based
    position among the data rows) and ``feed_date`` from the name.
    """
    files = spark.read.format("binaryFile").option("pathGlobFilter", pattern).load(folder).select("path", "content")
    schema = "path string, row_pos bigint, " + ", ".join(f"`{c}` string" for c in columns)
    rows = files.mapInArrow(_decoder(columns), schema)
    name = F.regexp_extract("path", r"([^/]+)$", 1)
    return rows.select(name.alias("source_file"), "row_pos", *columns, feed_date_of(name).alias("feed_date"))


def read_terminal_workbooks(spark: SparkSession, folder: str) -> DataFrame:
    """Terminal snapshot workbooks ``terminals_DDMMYYYY.xlsx``: four texts per row."""
    cols = ["terminal_id", "terminal_type", "terminal_city", "terminal_address"]
    return read_workbooks(spark, folder, "terminals_*.xlsx", cols).select("source_file", *cols, "feed_date")


def read_blacklist_workbooks(spark: SparkSession, folder: str) -> DataFrame:
    """Passport blacklist workbooks ``passport_blacklist_DDMMYYYY.xlsx``: passport text and listing date."""
    rows = read_workbooks(spark, folder, "passport_blacklist_*.xlsx", ["passport", "date"])
    return rows.select("source_file", "row_pos", "passport", F.to_date("date").alias("date"), "feed_date")
