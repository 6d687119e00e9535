"""Workbook feeds: shared and inline texts, dates, gaps between cells, and rows passed on in small batches."""

import zipfile

from cardwatch.sources import workbook

MAIN = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
REL = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"


def write_workbook(path, rows: str, shared: str = ""):
    """A workbook whose first sheet, by its relationship, is not the first file of the archive."""
    with zipfile.ZipFile(path, "w", zipfile.ZIP_DEFLATED) as z:
        z.writestr("xl/workbook.xml", f'<workbook {MAIN} xmlns:r="{REL}"><sheets><sheet name="A" sheetId="1" r:id="r2"/><sheet name="B" sheetId="2" r:id="r1"/></sheets></workbook>')
        z.writestr("xl/_rels/workbook.xml.rels", '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
                   '<Relationship Id="r1" Target="worksheets/sheet1.xml"/><Relationship Id="r2" Target="/xl/worksheets/sheet2.xml"/></Relationships>')
        z.writestr("xl/styles.xml", f'<styleSheet {MAIN}><numFmts><numFmt numFmtId="170" formatCode="dd.mm.yyyy"/></numFmts>'
                   '<cellXfs><xf numFmtId="0"/><xf numFmtId="170"/></cellXfs></styleSheet>')
        if shared:
            z.writestr("xl/sharedStrings.xml", f"<sst {MAIN}>{shared}</sst>")
        z.writestr("xl/worksheets/sheet1.xml", f"<worksheet {MAIN}><sheetData/></worksheet>")
        z.writestr("xl/worksheets/sheet2.xml", f"<worksheet {MAIN}><sheetData>{rows}</sheetData></worksheet>")


def test_cells_of_every_kind(spark, tmp_path):
    # Made-up passports; the header names the columns in another order and with a gap.
    shared = "<si><t>date</t></si><si><r><t>pass</t></r><r><t>port</t></r></si><si><t> 12 34 </t></si>"
    rows = ('<row><c r="A1" t="s"><v>0</v></c><c r="C1" t="s"><v>1</v></c></row>'
            '<row><c r="A2" s="1"><v>45717</v></c><c r="C2" t="s"><v>2</v></c></row>'
            '<row><c r="C3" t="inlineStr"><is><t>5678</t></is></c></row>'
            '<row/>')
    write_workbook(tmp_path / "passport_blacklist_01032025.xlsx", rows, shared)
    write_workbook(tmp_path / "passport_blacklist_02032025.xlsx", "")
    got = workbook.read_blacklist_workbooks(spark, str(tmp_path)).orderBy("row_pos").collect()
    assert [(r.row_pos, r.passport, str(r.date)) for r in got] == [(1, " 12 34 ", "2025-03-01"), (2, "5678", "None"), (3, None, "None")]
    assert {str(r.feed_date) for r in got} == {"2025-03-01"}


def test_many_rows_come_in_order_and_in_several_batches(spark, tmp_path):
    n = 2 * workbook.ROWS_AT_ONCE + 5
    cell = '<c t="inlineStr"><is><t>{}</t></is></c>'
    rows = "".join(f"<row>{cell.format(x)}</row>" for x in ["terminal_id", *range(n)])
    for day in (1, 2):
        write_workbook(tmp_path / f"terminals_0{day}032025.xlsx", rows)
    got = workbook.read_workbooks(spark, str(tmp_path), "terminals_*.xlsx", ["terminal_id", "absent"])
    assert got.count() == 2 * n
    assert got.where("terminal_id = cast(row_pos - 1 as string) and absent is null").count() == 2 * n


def test_rows_are_read_one_at_a_time(tmp_path):
    path = tmp_path / "terminals_01032025.xlsx"
    write_workbook(path, "<row><c><v>1</v></c></row>" * 50_000 + "<row><c t='s'><v>7</v></c></row>")
    with open(path, "rb") as f:
        rows = workbook.first_sheet_rows(f)
        # The last row refers to a text that is not there; the rows before it come first.
        assert [next(rows) for _ in range(40_000)] == [["1"]] * 40_000
