"""File decoders: workbooks written here are read back as the same cells and rows."""

from __future__ import annotations

import json
import os
import tempfile
import zipfile
from xml.sax.saxutils import escape

from fixtures import PROGRAM_HEADER, PROGRAM_ROWS
from tallyspark.plans.programs.jobs import clean_program_rows
from tallyspark.sources.reports import json_pages, read_reports
from tallyspark.sources.workbooks import read_workbooks

MAIN = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
RELS = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"


def _col(i: int) -> str:
    s = ""
    i += 1
    while i:
        i, r = divmod(i - 1, 26)
        s = chr(65 + r) + s
    return s


def write_xlsx(path: str, sheets: dict[str, dict[tuple[int, int], object]]) -> None:
    """A minimal workbook: strings go to the shared table except in column B, written inline."""
    shared: list[str] = []
    parts = {}
    for n, (name, cells) in enumerate(sheets.items(), start=1):
        rows: dict[int, list[str]] = {}
        for (r, c), v in sorted(cells.items()):
            ref = f"{_col(c)}{r + 1}"
            if v is None:
                xml = f'<c r="{ref}"/>'
            elif isinstance(v, str) and c == 1:
                xml = f'<c r="{ref}" t="inlineStr"><is><t>{escape(v)}</t></is></c>'
            elif isinstance(v, str):
                shared.append(v)
                xml = f'<c r="{ref}" t="s"><v>{len(shared) - 1}</v></c>'
            else:
                xml = f'<c r="{ref}"><v>{v}</v></c>'
            rows.setdefault(r, []).append(xml)
        body = "".join(f'<row r="{r + 1}">{"".join(x)}</row>' for r, x in sorted(rows.items()))
        parts[f"xl/worksheets/sheet{n}.xml"] = f'<worksheet xmlns="{MAIN}"><sheetData>{body}</sheetData></worksheet>'
    names = list(sheets)
    book = "".join(f'<sheet name="{escape(s)}" sheetId="{i}" r:id="rId{i}"/>' for i, s in enumerate(names, 1))
    rels = "".join(
        f'<Relationship Id="rId{i}" Type="{RELS}/worksheet" Target="worksheets/sheet{i}.xml"/>' for i in range(1, len(names) + 1)
    )
    sst = "".join(f"<si><t>{escape(s)}</t></si>" for s in shared)
    with zipfile.ZipFile(path, "w") as z:
        z.writestr("xl/workbook.xml", f'<workbook xmlns="{MAIN}" xmlns:r="{RELS}"><sheets>{book}</sheets></workbook>')
        z.writestr("xl/_rels/workbook.xml.rels", f'<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">{rels}</Relationships>')
        z.writestr("xl/sharedStrings.xml", f'<sst xmlns="{MAIN}">{sst}</sst>')
        for p, x in parts.items():
            z.writestr(p, x)


def _program_sheet() -> dict[tuple[int, int], object]:
    cells: dict[tuple[int, int], object] = {(0, 0): "Made-up headcount table", (2, 0): None}
    cells.update({(11, c): h for c, h in enumerate(PROGRAM_HEADER)})
    for i, row in enumerate(PROGRAM_ROWS):
        for c, v in enumerate(row):
            if v is not None:
                cells[(12 + i, c)] = float(v) if c == 3 else v
    return cells


def test_workbooks_decode_to_cells(spark):
    root = tempfile.mkdtemp(prefix="run-books-")
    os.makedirs(f"{root}/inst-1/2024")
    write_xlsx(f"{root}/inst-1/2024/programs.xlsx", {"Notes": {(0, 0): "note"}, "pivot table by gender": _program_sheet()})
    cells = read_workbooks(spark, root)
    got = {(r.src, r.sheet, r.row_idx, r.col_idx): (r.value, r.kind) for r in cells.collect()}
    key = ("inst-1/2024/programs.xlsx", "pivot table by gender")
    assert got[(*key, 11, 4)] == ("Not reported", "text")
    assert got[(*key, 12, 1)] == ("History", "text")
    assert got[(*key, 12, 2)] == ("10", "int")
    assert got[(*key, 12, 3)] == ("30.0", "float")
    assert got[(*key, 2, 0)] == (None, None)
    assert got[("inst-1/2024/programs.xlsx", "Notes", 0, 0)] == ("note", "text")
    totals = sorted((r.program, r.total) for r in clean_program_rows(cells).collect())
    assert totals == [("Closed", 0), ("Economics", 8), ("Economics", 42), ("History", 40), ("Physics", 32)]
    only = read_workbooks(spark, root, sheets=["Notes"])
    assert only.select("sheet").distinct().collect()[0].sheet == "Notes"


def test_reports_decode_to_pages(spark):
    root = tempfile.mkdtemp(prefix="run-reports-")
    os.makedirs(f"{root}/outcomes/2024")
    # A made-up report already decoded to JSON pages.
    pages = [{"text": "Title\nSome Place\nSubject", "tables": [[["a", "1"], ["b", None]]]}, {"text": None, "tables": None}]
    with open(f"{root}/outcomes/2024/r1.json", "w", encoding="utf-8") as fh:
        json.dump(pages, fh)
    got = read_reports(spark, root, decoder=json_pages, glob="*.json").orderBy("page_idx").collect()
    assert [(r.src, r.page_idx, r.text) for r in got] == [
        ("outcomes/2024/r1.json", 0, "Title\nSome Place\nSubject"),
        ("outcomes/2024/r1.json", 1, None),
    ]
    assert got[0].tables == [[["a", "1"], ["b", None]]]
    assert got[0].ingested_at is not None
