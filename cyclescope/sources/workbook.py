"""Excel workbooks (.xlsx) read as cell grids on the executors.

A folder of workbooks becomes one table ``(file_name, sheet, row_idx, cells)``:
one row per physical sheet row, blank rows included, with each cell's text by
column (null for empty cells). Files are read with Spark's ``binaryFile``
source and decoded inside ``mapInPandas`` with the standard library (an xlsx
file is a zip of XML parts), so work spreads by file across the cluster.
"""

from __future__ import annotations

import datetime as dt
import io
import os
import re
import zipfile
from collections.abc import Iterator
from xml.etree import ElementTree

import pandas as pd
from pyspark.sql import DataFrame, SparkSession

GRID_SCHEMA = "file_name string, sheet string, row_idx int, cells array<string>"

_NS = {
    "m": "http://schemas.openxmlformats.org/spreadsheetml/2006/main",
    "r": "http://schemas.openxmlformats.org/officeDocument/2006/relationships",
    "rel": "http://schemas.openxmlformats.org/package/2006/relationships",
}
# Built-in number formats that show dates or times.
_DATE_FORMAT_IDS = set(range(14, 23)) | {45, 46, 47}
_EXCEL_EPOCH = dt.datetime(1899, 12, 30)
_CELL_REF = re.compile(r"([A-Z]+)([0-9]+)")


def _column_index(letters: str) -> int:
    n = 0
    for ch in letters:
        n = n * 26 + (ord(ch) - 64)
    return n - 1


def _shared_strings(z: zipfile.ZipFile) -> list[str]:
    if "xl/sharedStrings.xml" not in z.namelist():
        return []
    root = ElementTree.fromstring(z.read("xl/sharedStrings.xml"))
    return ["".join(t.text or "" for t in si.iter(f"{{{_NS['m']}}}t"))
            for si in root.findall("m:si", _NS)]


def _date_styles(z: zipfile.ZipFile) -> set[int]:
    """Indexes of cell styles whose number format shows a date."""
    if "xl/styles.xml" not in z.namelist():
        return set()
    root = ElementTree.fromstring(z.read("xl/styles.xml"))
    custom = {
        int(f.get("numFmtId")): f.get("formatCode", "")
        for f in root.findall("m:numFmts/m:numFmt", _NS)
    }
    out = set()
    xfs = root.find("m:cellXfs", _NS)
    for i, xf in enumerate(xfs.findall("m:xf", _NS) if xfs is not None else []):
        fid = int(xf.get("numFmtId", "0"))
        code = custom.get(fid, "")
        if fid in _DATE_FORMAT_IDS or (code and re.search(r"[dy]", code.split(";")[0].lower())):
            out.add(i)
    return out


def _sheet_parts(z: zipfile.ZipFile) -> list[tuple[str, str]]:
    """(sheet name, part path) in workbook order."""
    wb = ElementTree.fromstring(z.read("xl/workbook.xml"))
    rels = ElementTree.fromstring(z.read("xl/_rels/workbook.xml.rels"))
    targets = {r.get("Id"): r.get("Target") for r in rels.findall("rel:Relationship", _NS)}
    out = []
    for sheet in wb.findall("m:sheets/m:sheet", _NS):
        target = targets[sheet.get(f"{{{_NS['r']}}}id")].lstrip("/")
        out.append((sheet.get("name"), target if target.startswith("xl/") else f"xl/{target}"))
    return out


def _cell_text(c, strings: list[str], date_styles: set[int]) -> str | None:
    kind = c.get("t", "n")
    if kind == "inlineStr":
        return "".join(t.text or "" for t in c.iter(f"{{{_NS['m']}}}t"))
    v = c.find("m:v", _NS)
    if v is None or v.text is None:
        return None
    if kind == "s":
        return strings[int(v.text)]
    if kind == "b":
        return "True" if v.text == "1" else "False"
    if kind in ("str", "e"):
        return v.text
    if int(c.get("s", "0")) in date_styles:
        when = _EXCEL_EPOCH + dt.timedelta(days=float(v.text))
        return when.strftime("%Y-%m-%d %H:%M:%S")
    number = float(v.text)
    return str(int(number)) if number.is_integer() else v.text


def workbook_grid(name: str, content: bytes, sheet: str | None = None) -> list[tuple]:
    """Rows ``(file_name, sheet, row_idx, cells)`` of one workbook, blank rows included."""
    out = []
    with zipfile.ZipFile(io.BytesIO(content)) as z:
        strings, date_styles = _shared_strings(z), _date_styles(z)
        for sheet_name, part in _sheet_parts(z):
            if sheet is not None and sheet_name != sheet:
                continue
            root = ElementTree.fromstring(z.read(part))
            rows: dict[int, dict[int, str | None]] = {}
            width = 0
            for r in root.findall("m:sheetData/m:row", _NS):
                idx = int(r.get("r")) - 1
                cells = rows.setdefault(idx, {})
                for c in r.findall("m:c", _NS):
                    col = _column_index(_CELL_REF.match(c.get("r")).group(1))
                    cells[col] = _cell_text(c, strings, date_styles)
                    width = max(width, col + 1)
            last = max(rows) if rows else -1
            for idx in range(last + 1):
                cells = rows.get(idx, {})
                out.append((name, sheet_name, idx, [cells.get(i) for i in range(width)]))
    return out


def _decode(sheet: str | None):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            rows = []
            for path, content in zip(pdf["path"], pdf["content"]):
                rows.extend(workbook_grid(os.path.basename(path), bytes(content), sheet))
            yield pd.DataFrame(rows, columns=["file_name", "sheet", "row_idx", "cells"])

    return run


def workbook_rows(spark: SparkSession, path_glob: str, sheet: str | None = None) -> DataFrame:
    """Every workbook matching ``path_glob`` as one grid table (optionally one sheet)."""
    files = spark.read.format("binaryFile").load(path_glob).select("path", "content")
    return files.mapInPandas(_decode(sheet), GRID_SCHEMA)
