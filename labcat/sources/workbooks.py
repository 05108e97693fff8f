"""Cells of workbooks stored as ``.xlsx`` files.

A workbook is a zip archive of XML parts: the list of sheets, their cells, a
table of shared texts and a table of cell formats, which tells dates from
other numbers. Each file is decoded on its own by the task that reads it.
"""

from __future__ import annotations

import datetime as dt
import io
import posixpath
import re
import zipfile
import zlib
from collections.abc import Iterator
from xml.etree import ElementTree

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_MAIN = "{http://schemas.openxmlformats.org/spreadsheetml/2006/main}"
_STRICT = "{http://purl.oclc.org/ooxml/spreadsheetml/main}"  # the same elements in strict files
# Numbers of the built-in formats that show a date or a time of day.
DATE_FORMATS = {*range(14, 23), *range(27, 37), *range(45, 48), *range(50, 59)}
CELL = "path string, file string, sheet string, row_pos int, col_pos int, value string"
UNREADABLE = (zipfile.BadZipFile, zlib.error, ElementTree.ParseError, KeyError, IndexError, ValueError, EOFError,
              OverflowError, NotImplementedError, RuntimeError)


def is_date_format(code: str) -> bool:
    """Whether a number format shows a date or time; quoted, escaped and bracketed parts are plain text."""
    shown = re.sub(r'"[^"]*"|\\.|_.|\*.|\[(?![hms]+\])[^\]]*\]', "", code.lower())
    return shown != "general" and any(letter in shown for letter in "dmyhs")


def serial_time(number: float, since_1904: bool = False) -> str:
    """The time that a day number stands for, to the second. The 1900 calendar counts a 29 February 1900."""
    start = dt.datetime(1904, 1, 1) if since_1904 else dt.datetime(1899, 12, 31 if number < 60 else 30)
    return (start + dt.timedelta(seconds=int(number * 86400 + 0.5))).isoformat(" ")


def _position(reference: str) -> tuple[int, int]:
    letters, row = re.fullmatch(r"\$?([A-Z]+)\$?([0-9]+)", reference).groups()
    column = 0
    for letter in letters:
        column = 26 * column + ord(letter) - 64
    return int(row), column


class Workbook:
    """One workbook's sheets; raises one of UNREADABLE when the content is no workbook."""

    def __init__(self, content: bytes):
        self._parts = zipfile.ZipFile(io.BytesIO(content))
        names = set(self._parts.namelist())
        book = self._part("xl/workbook.xml")
        settings = book.find("workbookPr")
        self._since_1904 = settings is not None and settings.get("date1904") in ("1", "true")
        links = {link.get("Id"): link.get("Target") for link in self._part("xl/_rels/workbook.xml.rels")}
        self.sheets = []
        for sheet in book.iter("sheet"):
            link = next(value for key, value in sheet.attrib.items() if key.endswith("}id"))
            self.sheets.append((sheet.get("name"), posixpath.normpath(posixpath.join("/xl", links[link])).lstrip("/")))
        shared, styles = "xl/sharedStrings.xml", "xl/styles.xml"
        self._texts = [self._text(item) for item in self._part(shared).iter("si")] if shared in names else []
        self._dates = self._date_styles(self._part(styles)) if styles in names else []

    def _part(self, name: str) -> ElementTree.Element:
        """A part's root element, with names of the spreadsheet vocabulary made plain."""
        root = ElementTree.fromstring(self._parts.read(name))
        for element in root.iter():
            element.tag = element.tag.removeprefix(_MAIN).removeprefix(_STRICT)
        return root

    @staticmethod
    def _text(item: ElementTree.Element) -> str:
        """An item's text, of all its formatted runs but not of its reading aids."""
        return "".join(t.text or "" for part in item if part.tag in ("t", "r") for t in part.iter("t"))

    @staticmethod
    def _date_styles(styles: ElementTree.Element) -> list[bool]:
        own = {int(f.get("numFmtId")): is_date_format(f.get("formatCode", "")) for f in styles.iter("numFmt")}
        numbers = [int(style.get("numFmtId", 0)) for group in styles.iter("cellXfs") for style in group]
        return [own.get(number, number in DATE_FORMATS) for number in numbers]

    def cells(self, part: str) -> Iterator[tuple[int, int, str | None]]:
        """Row, column and value of every cell of a sheet; without a reference a cell follows the one before."""
        row = 0
        for line in self._part(part).iter("row"):
            row, column = int(line.get("r", row + 1)), 0
            for cell in line.iter("c"):
                row, column = _position(cell.get("r")) if cell.get("r") else (row, column + 1)
                yield row, column, self._value(cell)

    def _value(self, cell: ElementTree.Element) -> str | None:
        kind, inline, stored = cell.get("t", "n"), cell.find("is"), cell.find("v")
        if kind == "inlineStr":
            return None if inline is None else self._text(inline)
        if stored is None or (stored.text is None and kind != "str"):
            return None
        text = stored.text or ""
        if kind == "s":
            return self._texts[int(text)]
        if kind == "b":
            return "TRUE" if text.strip() in ("1", "true") else "FALSE"
        style = int(cell.get("s", 0))
        if kind == "n" and style < len(self._dates) and self._dates[style]:
            try:
                return serial_time(float(text), self._since_1904)
            except (ValueError, OverflowError):  # no number, or none of the calendar
                return text
        return text


def decode_workbooks(files: DataFrame) -> DataFrame:
    """Every cell of stored workbooks (``path``, ``file``, ``content``).

    Returns path, file, sheet (as named), row_pos and col_pos (from 1) and
    value: texts as stored, booleans as TRUE or FALSE, dates as
    ``yyyy-MM-dd HH:mm:ss``, other numbers as written, null for a cell without
    a value. Content that is null or no readable workbook gives one row with
    null sheet and positions, and never fails the job.
    """
    def decoded(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for path, file, content in zip(batch["path"], batch["file"], batch["content"]):
                try:
                    book = Workbook(bytes(content or b""))
                    rows = [(path, file, name, *cell) for name, part in book.sheets for cell in book.cells(part)]
                except (*UNREADABLE, AttributeError, TypeError, StopIteration):
                    rows = [(path, file, None, None, None, None)]
                for k in range(0, len(rows), 50_000):
                    yield pd.DataFrame(rows[k:k + 50_000], columns=["path", "file", "sheet", "row_pos", "col_pos", "value"]).astype(
                        {"row_pos": "Int32", "col_pos": "Int32"})

    return files.select("path", "file", "content").mapInPandas(decoded, CELL)


def compare_with_cells(decoded: DataFrame, snapshot: DataFrame) -> DataFrame:
    """Decoded cells beside those of an earlier cell table of the same workbooks.

    ``status`` is same, changed or new, missing for cells that only the
    snapshot has, and unreadable for files that could not be decoded.
    """
    place = ["file", "sheet", "row_pos", "col_pos"]
    before = snapshot.where(F.col("file").endswith(".xlsx")).dropDuplicates(place).select(
        *place, F.col("value").alias("snapshot_value"), F.lit(True).alias("listed"))
    cells = decoded.where("sheet is not null").withColumn("found", F.lit(True))
    status = (F.when(F.col("found").isNull(), "missing").when(F.col("listed").isNull(), "new")
              .when(F.col("value").eqNullSafe(F.col("snapshot_value")), "same").otherwise("changed"))
    columns = ["path", *place, "value", "snapshot_value"]
    unreadable = decoded.where("sheet is null").select(
        "path", *place, "value", F.lit(None).cast("string").alias("snapshot_value"), F.lit("unreadable").alias("status"))
    return cells.join(before, place, "full").select(*columns, status.alias("status")).unionByName(unreadable)


def current_cells(decoded: DataFrame) -> DataFrame:
    """One value for each cell of a workbook: where several stored files hold the cell, the greatest path counts."""
    place = ["file", "sheet", "row_pos", "col_pos"]
    latest = decoded.where("sheet is not null").groupBy(*place).agg(F.max(F.struct("path", "value")).alias("cell"))
    return latest.select(*place, "cell.value")
