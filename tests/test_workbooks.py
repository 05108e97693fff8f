"""Workbooks written by hand, part by part, and decoded."""

import io
import zipfile

import pytest

from labcat.operators.training import compare_training_sessions
from labcat.sources.workbooks import compare_with_cells, current_cells, decode_workbooks, is_date_format, serial_time

MAIN = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
STRICT = 'xmlns="http://purl.oclc.org/ooxml/spreadsheetml/main"'
LINKS = 'xmlns:r="http://schemas.openxmlformats.org/officeDocument/2006/relationships"'


def workbook(cells, vocabulary=MAIN, target="worksheets/one.xml", settings="", leave_out=()):
    parts = {
        "xl/workbook.xml": f'<workbook {vocabulary} {LINKS}>{settings}<sheets><sheet name=" Mice " sheetId="7" r:id="a"/></sheets></workbook>',
        "xl/_rels/workbook.xml.rels": f'<Relationships><Relationship Id="a" Target="{target}"/></Relationships>',
        "xl/sharedStrings.xml": f"<sst {vocabulary}><si><t> kept  </t></si><si><r><t>two </t></r><r><t>runs</t></r><rPh><t>aid</t></rPh></si>"
                                "<si><t/></si></sst>",
        "xl/styles.xml": f'<styleSheet {vocabulary}><numFmts><numFmt numFmtId="170" formatCode="yyyy\\-mm"/></numFmts><cellStyleXfs>'
                         '<xf numFmtId="14"/></cellStyleXfs><cellXfs><xf numFmtId="0"/><xf numFmtId="170"/><xf numFmtId="22"/></cellXfs></styleSheet>',
        "xl/worksheets/one.xml": f"<worksheet {vocabulary}><sheetData>{cells}</sheetData></worksheet>"}
    out = io.BytesIO()
    with zipfile.ZipFile(out, "w", zipfile.ZIP_DEFLATED) as archive:
        for name, text in parts.items():
            if name not in leave_out:
                archive.writestr(name, text)
    return out.getvalue()


CELLS = ('<row r="2"><c r="B2" t="s"><v>0</v></c><c r="AA2" t="s"><v>1</v></c><c t="s"><v>2</v></c></row>'
         '<row><c t="inlineStr"><is><t>in</t></is></c><c t="b"><v>1</v></c><c t="b"><v>0</v></c><c><v>1.50</v></c><c s="1"/>'
         '<c s="1"><v>44786.4929976852</v></c><c s="2"><v>1</v></c><c t="str"><f>A1</f><v/></c><c t="e"><v>#N/A</v></c><c s="1"><v>9e99</v></c></row>')
VALUES = {(2, 2): " kept  ", (2, 27): "two runs", (2, 28): "", (3, 1): "in", (3, 2): "TRUE", (3, 3): "FALSE", (3, 4): "1.50", (3, 5): None,
          (3, 6): "2022-08-13 11:49:55", (3, 7): "1900-01-01 00:00:00", (3, 8): "", (3, 9): "#N/A", (3, 10): "9e99"}


def decoded(spark, *contents):
    files = spark.createDataFrame([(f"w/{k}.xlsx", "w.xlsx", content) for k, content in enumerate(contents)],
                                  "path string, file string, content binary")
    return decode_workbooks(files)


@pytest.mark.parametrize("options", [{}, {"vocabulary": STRICT}, {"target": "/xl/worksheets/one.xml"}])
def test_cells_of_every_kind(spark, options):
    rows = decoded(spark, workbook(CELLS, **options)).collect()
    assert {row.sheet for row in rows} == {" Mice "}
    assert {(row.row_pos, row.col_pos): row.value for row in rows} == VALUES


def test_unreadable_files_give_one_row_each(spark):
    good = workbook("<row><c><v>1</v></c></row>")
    bad = [None, b"", b"open by someone", good[:200], workbook("<row>"), workbook('<row><c t="s"><v>99</v></c></row>'),
           workbook("", leave_out=["xl/workbook.xml"]), workbook("", target="worksheets/none.xml")]
    rows = decoded(spark, good, *bad).collect()
    assert sorted(tuple(row) for row in rows if row.sheet) == [("w/0.xlsx", "w.xlsx", " Mice ", 1, 1, "1")]
    assert sorted(row.path for row in rows if row.sheet is None) == [f"w/{k}.xlsx" for k in range(1, len(bad) + 1)]


def test_dates():
    assert [is_date_format(code) for code in ("General", "0.00", "[Red]0", '"day" 0', "h:mm", "[h]:mm", "d\\-m", "0\\d")] == [
        False, False, False, False, True, True, True, False]
    assert (serial_time(61), serial_time(0.5), serial_time(1, True)) == ("1900-03-01 00:00:00", "1899-12-31 12:00:00", "1904-01-02 00:00:00")
    assert serial_time(1 + 0.9999999) == "1900-01-02 00:00:00"


def test_comparison_with_a_snapshot(spark):
    cells = decoded(spark, workbook("<row><c><v>1</v></c><c><v>2</v></c><c><v>3</v></c><c/></row>"), b"no workbook")
    snapshot = spark.createDataFrame(
        [("w.xlsx", " Mice ", 1, 1, "1"), ("w.xlsx", " Mice ", 1, 1, "1"), ("w.xlsx", " Mice ", 1, 2, None), ("w.xlsx", " Mice ", 1, 4, None),
         ("w.xlsx", "mice", 1, 1, "x"), ("w.csv", " Mice ", 9, 9, "x")], "file string, sheet string, row_pos int, col_pos int, value string")
    found = compare_with_cells(cells, snapshot).collect()
    assert sorted((row.status, row.path or "", row.col_pos or 0) for row in found) == [
        ("changed", "w/0.xlsx", 2), ("missing", "", 1), ("new", "w/0.xlsx", 3), ("same", "w/0.xlsx", 1), ("same", "w/0.xlsx", 4),
        ("unreadable", "w/1.xlsx", 0)]


def test_the_greatest_path_counts(spark):
    one, two = (workbook(f"<row><c><v>{k}</v></c>{more}</row>") for k, more in ((1, "<c><v>5</v></c>"), (2, "")))
    assert {(row.col_pos, row.value) for row in current_cells(decoded(spark, one, two)).collect()} == {(1, "2"), (2, "5")}


def test_changes_between_training_lists(spark):
    at = lambda row, rig: f"select 1 subject, false nsb, 'f' file, {row} row_id, timestamp_ntz'2024-01-0{row} 10:00:00' start_time, date'2024-01-0{row}' session_date, '{rig}' rig_name, '' task_version"
    new, old = (spark.sql(" union all ".join(at(*row) for row in rows)) for rows in ([(1, "a"), (2, "b"), (3, "c")], [(1, "a"), (2, "x"), (4, "d")]))
    found = {row.row_id: (row.status, row.rig_name) for row in compare_training_sessions(new, old).collect()}
    assert found == {1: ("same", "a"), 2: ("changed", "b"), 3: ("added", "c"), 4: ("removed", "d")}
