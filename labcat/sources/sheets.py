"""Spreadsheet cells turned into normalized sheet tables.

Input is one row per cell ``(file, sheet, row_pos, col_pos, value)``, as a
workbook decoder emits it. Row 1 holds the headers. Column names are slugged
so that sheets typed by hand in different ways line up.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from labcat.functions.times import trim_ws


CELLS_PER_TASK = 100_000
ROWS_PER_FILE = 10_000


def task_count(cells: DataFrame) -> int:
    """Tasks that a stored table of cells is dealt to, so that one task's share stays the same as the table grows."""
    return cells.count() // CELLS_PER_TASK + 1


def slug(text: Column) -> Column:
    """Trimmed, lower-cased, ``d'`` as ``dprime``, other punctuation dropped, space/dash runs as ``_``."""
    t = F.lower(trim_ws(text))
    t = F.replace(t, F.lit("d'"), F.lit("dprime"))
    t = F.regexp_replace(t, r"[^\p{L}\p{N}_ -]+", "")
    return F.regexp_replace(t, r"[- ]+", "_")


def distinct_cells(cells: DataFrame) -> DataFrame:
    return cells.dropDuplicates(["file", "sheet", "row_pos", "col_pos"])


def _workbook_cells(cells: DataFrame, file_suffix: str, dedupe: bool = False) -> DataFrame:
    """Workbook cells with normalized sheet names.

    Repeated cells are identical copies; only jobs that emit one row per cell
    need ``dedupe`` (min/max pivots are unaffected by copies, so they skip the
    shuffle it costs).
    """
    c = distinct_cells(cells) if dedupe else cells
    return c.where(F.col("file").endswith(file_suffix)).withColumn("sheet", F.lower(trim_ws(F.col("sheet"))))


def sheet_headers(cells: DataFrame, file_suffix: str = ".xlsx") -> DataFrame:
    """The winning column of every slugged header name: ``file, sheet, column, col_pos``."""
    return (_workbook_cells(cells, file_suffix).where(F.col("row_pos") == 1)
            .withColumn("column", slug(F.col("value")))
            .where(F.col("column").isNotNull() & (F.col("column") != ""))
            .groupBy("file", "sheet", "column")
            .agg(F.min("col_pos").alias("col_pos")))


def present_cells(cells: DataFrame, headers: DataFrame, file_suffix: str = ".xlsx") -> DataFrame:
    """The cells that exist under a winning column, normalized like :func:`normalize_sheets`.

    Jobs that pivot a few named columns and drop rows lacking them need no
    rows-by-columns grid: absent cells are filled in by the pivot. The headers,
    a small part of the cells, are hashed, so that the cells need no sorting.
    """
    c = _workbook_cells(cells, file_suffix).where(F.col("row_pos") > 1)
    v = trim_ws(F.col("value"))
    return (c.join(headers.hint("shuffle_hash"), ["file", "sheet", "col_pos"], "inner")
            .select("file", "sheet", (F.col("row_pos") - 1).cast("int").alias("row_id"), "column", "col_pos",
                    F.when(F.col("value").isNull() | (v == "None"), F.lit("")).otherwise(v).alias("value")))


def normalize_sheets(cells: DataFrame, file_suffix: str = ".xlsx") -> DataFrame:
    """One row per file, sheet, data row and winning column, with ``col_pos`` of that column kept.

    Sheets are named trimmed and lower-cased. Among headers that slug alike
    the leftmost wins; cells under losing or empty headers are dropped.
    Values are trimmed, and null, absent or ``None`` cells become ''.
    """
    n = task_count(cells)
    c = _workbook_cells(cells.repartition(n, "file", "sheet", "row_pos", "col_pos"), file_suffix, dedupe=True)
    headers = sheet_headers(cells, file_suffix)
    rows = c.where(F.col("row_pos") > 1).select("file", "sheet", "row_pos").distinct()
    grid = rows.join(headers.hint("shuffle_hash"), ["file", "sheet"], "inner")
    vals = (c.where(F.col("row_pos") > 1).select("file", "sheet", "row_pos", "col_pos", "value")
            .repartition(n, "file", "sheet", "row_pos", "col_pos"))
    out = grid.join(vals, ["file", "sheet", "row_pos", "col_pos"], "left")
    v = trim_ws(F.col("value"))
    return out.select(
        "file", "sheet", (F.col("row_pos") - 1).cast("int").alias("row_id"), "column", "col_pos",
        F.when(F.col("value").isNull() | (v == "None"), F.lit("")).otherwise(v).alias("value"),
    )


def pivot_columns(normalized: DataFrame, keys: list[str], columns: list[str]) -> DataFrame:
    """One row per sheet row with the named columns as fields ('' when a sheet lacks the column)."""
    aggs = [F.coalesce(F.max(F.when(F.col("column") == c, F.col("value"))), F.lit("")).alias(c) for c in columns]
    return normalized.groupBy(*keys).agg(*aggs)


def write_sheet_tables(normalized: DataFrame, path: str) -> None:
    """Writes stored normalized cells partitioned by file and sheet, one table per workbook sheet.

    A sheet of very many rows is written by several tasks, as several files.
    """
    (normalized.repartition(task_count(normalized), "file", "sheet", F.floor(F.col("row_id") / ROWS_PER_FILE))
     .write.mode("overwrite").partitionBy("file", "sheet").parquet(path))
