"""Workbook source: grids written to .xlsx files read back exactly."""

from __future__ import annotations

import zipfile
from xml.sax.saxutils import escape

import pytest
from pyspark.sql import functions as F

from holdwise.plans import ingest
from holdwise.sources import sheets
from holdwise.sources.sheet_store import SheetStore
from holdwise.sources.tables import read_sheet_rows
from holdwise.sources.workbooks import read_workbooks, unmatched_workbooks, workbook_rows, workbook_sheet_rows


def _col(i: int) -> str:
    name = ""
    i += 1
    while i:
        i, r = divmod(i - 1, 26)
        name = chr(ord("A") + r) + name
    return name


def write_xlsx(path, rows: dict[int, list]) -> None:
    """A minimal .xlsx: shared strings for even columns, inline strings for odd ones."""
    shared: list[str] = []
    body = []
    for row_ord in sorted(rows):
        cells = []
        for i, v in enumerate(rows[row_ord]):
            if v is None:
                continue
            ref = f"{_col(i)}{row_ord + 1}"
            if i % 2 == 0:
                shared.append(v)
                cells.append(f'<c r="{ref}" t="s"><v>{len(shared) - 1}</v></c>')
            else:
                cells.append(f'<c r="{ref}" t="inlineStr"><is><t xml:space="preserve">{escape(v)}</t></is></c>')
        body.append(f'<row r="{row_ord + 1}">{"".join(cells)}</row>')
    ns = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
    rel = 'xmlns:r="http://schemas.openxmlformats.org/officeDocument/2006/relationships"'
    strings = "".join(
        # Split each shared string into two rich-text runs.
        f'<si><r><t xml:space="preserve">{escape(s[:1])}</t></r><r><t xml:space="preserve">{escape(s[1:])}</t></r></si>'
        for s in shared
    )
    with zipfile.ZipFile(path, "w") as z:
        z.writestr("[Content_Types].xml", "<Types/>")
        z.writestr("xl/workbook.xml", f'<workbook {ns} {rel}><sheets><sheet name="Holdings" sheetId="1" r:id="rId7"/></sheets></workbook>')
        z.writestr(
            "xl/_rels/workbook.xml.rels",
            '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
            '<Relationship Id="rId7" Target="worksheets/sheet1.xml"/></Relationships>',
        )
        z.writestr("xl/sharedStrings.xml", f"<sst {ns}>{strings}</sst>")
        z.writestr("xl/worksheets/sheet1.xml", f"<worksheet {ns}><sheetData>{''.join(body)}</sheetData></worksheet>")


def _as_xlsx(name: str) -> str:
    return name[:-4] + ".xlsx" if name.endswith(".xls") else name


def _trim(cells):
    cells = [None if c == "" else c for c in cells]
    while cells and cells[-1] is None:
        cells.pop()
    return cells


def test_workbooks_round_trip_sheet_grids(spark, small, tmp_path):
    grid = read_sheet_rows(spark, small)
    ids = [r.export_id for r in grid.select("export_id").distinct().orderBy("export_id").limit(4).collect()]
    expected = {}
    for export_id in ids:
        rows = {r.row_ord: list(r.cells) for r in grid.where(F.col("export_id") == export_id).collect()}
        name = f"holdings_{export_id}.xlsx"
        write_xlsx(tmp_path / name, rows)
        expected.update({(name, k): _trim(v) for k, v in rows.items()})
    # Made-up rows: a gap in the rows, skipped cells, Unicode and spaces.
    odd = {0: ["Export"], 1: [" Symbol ", "Description", "Account"], 3: ["ÉTF", None, " *1 ", "12.5"]}
    write_xlsx(tmp_path / "odd.xlsx", odd)
    expected.update({("odd.xlsx", k): _trim(v) for k, v in odd.items()})

    got = {(r.file_name, r.row_ord): list(r.cells) for r in read_workbooks(spark, str(tmp_path)).collect()}
    assert got == expected


def test_workbook_rows_feed_sheet_jobs(spark, small, tmp_path):
    grid = read_sheet_rows(spark, small)
    exports = spark.read.parquet(f"{small}/exports.parquet")
    files = exports.where("layout = 'sheet'").select("export_id", "file_name").distinct().collect()
    for f in files:
        rows = {r.row_ord: list(r.cells) for r in grid.where(F.col("export_id") == f.export_id).collect()}
        if rows:
            # Delivered names may end in .xls; the copies written here are .xlsx.
            write_xlsx(tmp_path / _as_xlsx(f.file_name), rows)
    renamed = exports.withColumn("file_name", F.regexp_replace("file_name", r"\.xls$", ".xlsx"))
    rows = workbook_sheet_rows(read_workbooks(spark, str(tmp_path)), renamed)
    from_files = sheets.sheet_lines(rows).collect()
    from_table = sheets.sheet_lines(grid.join(rows.select("export_id").distinct(), "export_id")).collect()
    assert len(from_files) > 0
    assert sorted(map(tuple, from_files), key=repr) == sorted(map(tuple, from_table), key=repr)


def test_binary_xls_fails_clearly(spark, tmp_path):
    # Made-up bytes standing in for a legacy binary workbook.
    (tmp_path / "old.xls").write_bytes(b"\xd0\xcf\x11\xe0 not a zip archive")
    with pytest.raises(Exception, match="old.xls: not an .xlsx workbook"):
        read_workbooks(spark, str(tmp_path)).collect()


def test_files_of_one_name_stay_apart_and_unmatched_ones_are_listed(spark, tmp_path):
    # Made-up deliveries: two households use one file name, one file is unlisted, one name has two exports.
    for name in ("a/Holdings.xlsx", "b/Holdings.xlsx", "stray.xlsx", "twice.xlsx"):
        (tmp_path / name).parent.mkdir(exist_ok=True)
        write_xlsx(tmp_path / name, {0: [name]})
    log = [(1, "a/Holdings.xlsx"), (1, "a/Holdings.xlsx"), (2, "b/Holdings.xlsx"), (3, "twice.xlsx"), (4, "twice.xlsx")]
    exports = spark.createDataFrame(log, "export_id long, file_name string")
    books = read_workbooks(spark, str(tmp_path))
    rows = workbook_sheet_rows(books, exports).collect()
    assert sorted((r.export_id, r.cells[0]) for r in rows) == [(1, "a/Holdings.xlsx"), (2, "b/Holdings.xlsx")]
    assert {tuple(r) for r in unmatched_workbooks(books, exports).collect()} == {("stray.xlsx", "unlisted"), ("twice.xlsx", "ambiguous")}


def test_rows_without_a_number_follow_the_one_before(tmp_path):
    write_xlsx(tmp_path / "plain.xlsx", {0: ["first"], 1: ["second"], 4: ["third"], 5: ["fourth"]})
    with zipfile.ZipFile(tmp_path / "plain.xlsx") as z:
        parts = {n: z.read(n) for n in z.namelist()}
    sheet = "xl/worksheets/sheet1.xml"
    for number in (b"1", b"2", b"6"):
        parts[sheet] = parts[sheet].replace(b'<row r="' + number + b'">', b"<row>")
    with zipfile.ZipFile(tmp_path / "bare.xlsx", "w") as z:
        for n, content in parts.items():
            z.writestr(n, content)
    rows = list(workbook_rows("bare.xlsx", (tmp_path / "bare.xlsx").read_bytes()))
    assert rows == [(0, ["first"]), (1, ["second"]), (4, ["third"]), (5, ["fourth"])]


def test_a_folder_loads_around_its_bad_files_and_only_once(spark, tmp_path):
    # Made-up deliveries; export 3 is unreadable, 4 isn't in the log, 5 has two files and 6 a bad header.
    good = {0: ["Report"], 1: ["Symbol", "Description", "Account", "Bonds"], 2: ["A", "a", "1", "2.5"], 3: ["B", "é\r_x000D_", "1", "x"]}
    books = {"1/h.xlsx": good, "deep/2/h.xlsx": {**good, 2: ["A", "a", "1", "4"]}, "4/h.xlsx": good, "5/h.xlsx": good, "5/i.xlsx": good, "6/h.xlsx": {0: ["x"]}, "plain/h.xlsx": good}
    for name, rows in books.items():
        (tmp_path / "in" / name).parent.mkdir(parents=True, exist_ok=True)
        write_xlsx(tmp_path / "in" / name, rows)
    (tmp_path / "in/3").mkdir()
    (tmp_path / "in/3/h.xlsx").write_bytes((tmp_path / "in/1/h.xlsx").read_bytes()[:300])
    exports = spark.createDataFrame([(i, "sheet") for i in (1, 1, 2, 3, 5, 6)] + [(4, "table")], "export_id long, layout string")
    out = str(tmp_path / "out")
    expected = {("1/h.xlsx", "ok", 2, 2.5), ("deep/2/h.xlsx", "ok", 2, 4.0), ("3/h.xlsx", "unreadable", 0, 0), ("4/h.xlsx", "unlisted", 0, 0), ("plain/h.xlsx", "unlisted", 0, 0),
                ("5/h.xlsx", "ambiguous", 0, 0), ("5/i.xlsx", "ambiguous", 0, 0), ("6/h.xlsx", "no_header", 0, 0)}
    for _ in range(2):
        found = ingest.load_workbook_folder(spark, str(tmp_path / "in"), exports, out).collect()
        assert {(r.file_name, r.status, r.lines, float(r.dollars)) for r in found} == expected
        assert SheetStore(out).lines(spark).count() == 4
    reasons = {r.file_name: r.reason for r in ingest.workbook_quarantine(spark, out).collect()}
    assert reasons.keys() == {name for name, status, *_ in expected if status != "ok"}
    assert reasons["3/h.xlsx"].startswith("unreadable: 3/h.xlsx: not an .xlsx workbook")
    write_xlsx(tmp_path / "in/3/h.xlsx", good)
    ingest.load_workbook_folder(spark, str(tmp_path / "in"), exports, out)
    assert SheetStore(out).lines(spark).count() == 6 and "3/h.xlsx" not in {r.file_name for r in ingest.workbook_quarantine(spark, out).collect()}
