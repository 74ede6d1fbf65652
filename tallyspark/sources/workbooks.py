"""Decode .xlsx workbook files into sheet cells.

Workbooks are read as binary files and decoded on the executors, one file
per task, with the standard zip and XML readers: cell positions come from the
cell references, so skipped cells cost nothing, and shared and inline strings
are resolved.  Whole numbers are tagged 'int', other numbers 'float' (written
as Python writes a float, so '12.0' stays '12.0'), everything else 'text';
an empty cell element gives a NULL value and kind.
"""

from __future__ import annotations

import io
import posixpath
import re
import zipfile
from collections.abc import Iterator
from xml.etree import ElementTree

import pandas as pd
from pyspark.sql import DataFrame, SparkSession

CELL_SCHEMA = "src string, sheet string, row_idx long, col_idx int, value string, kind string, modified_at timestamp"
_NS = {"m": "http://schemas.openxmlformats.org/spreadsheetml/2006/main"}
_REL = "{http://schemas.openxmlformats.org/officeDocument/2006/relationships}id"
_REF = re.compile(r"([A-Z]+)(\d+)")


def _col_index(letters: str) -> int:
    n = 0
    for ch in letters:
        n = n * 26 + (ord(ch) - ord("A") + 1)
    return n - 1


def _text(node: ElementTree.Element) -> str:
    return "".join(t.text or "" for t in node.iter(f"{{{_NS['m']}}}t"))


def _shared_strings(z: zipfile.ZipFile) -> list[str]:
    if "xl/sharedStrings.xml" not in z.namelist():
        return []
    root = ElementTree.fromstring(z.read("xl/sharedStrings.xml"))
    return [_text(si) for si in root.findall("m:si", _NS)]


def _sheet_targets(z: zipfile.ZipFile) -> list[tuple[str, str]]:
    rels = ElementTree.fromstring(z.read("xl/_rels/workbook.xml.rels"))
    target = {r.get("Id"): r.get("Target") for r in rels}
    book = ElementTree.fromstring(z.read("xl/workbook.xml"))
    out = []
    for s in book.find("m:sheets", _NS):
        t = target[s.get(_REL)]
        path = t.lstrip("/") if t.startswith("/") else posixpath.normpath(posixpath.join("xl", t))
        out.append((s.get("name"), path))
    return out


def _typed(raw: str | None, t: str | None, shared: list[str], cell: ElementTree.Element) -> tuple[str | None, str | None]:
    if t == "inlineStr":
        node = cell.find("m:is", _NS)
        return (_text(node), "text") if node is not None else (None, None)
    if raw is None:
        return None, None
    if t == "s":
        return shared[int(raw)], "text"
    if t in ("str", "b", "e"):
        return raw, "text"
    if any(ch in raw for ch in ".eE"):
        return repr(float(raw)), "float"
    return str(int(raw)), "int"


def decode_xlsx(data: bytes, sheets: set[str] | None = None) -> Iterator[tuple[str, int, int, str | None, str | None]]:
    """(sheet, row_idx, col_idx, value, kind) for every cell element of the workbook."""
    with zipfile.ZipFile(io.BytesIO(data)) as z:
        shared = _shared_strings(z)
        for name, path in _sheet_targets(z):
            if sheets is not None and name not in sheets:
                continue
            with z.open(path) as fh:
                for _, el in ElementTree.iterparse(fh):
                    if el.tag != f"{{{_NS['m']}}}c":
                        continue
                    m = _REF.fullmatch(el.get("r", ""))
                    if m:
                        v = el.find("m:v", _NS)
                        value, kind = _typed(v.text if v is not None else None, el.get("t"), shared, el)
                        yield name, int(m.group(2)) - 1, _col_index(m.group(1)), value, kind
                    el.clear()


def read_workbooks(spark: SparkSession, root: str, sheets: list[str] | None = None) -> DataFrame:
    """Cells of every .xlsx file under ``root``; ``src`` is the path below ``root``.

    With ``sheets``, only sheets of those names are decoded.
    """
    prefix = root.rstrip("/") + "/"
    wanted = set(sheets) if sheets else None

    def decode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for path, modified, content in zip(batch["path"], batch["modificationTime"], batch["content"], strict=True):
                src = path.split(prefix, 1)[1] if prefix in path else path
                cells = list(decode_xlsx(bytes(content), wanted))
                if cells:
                    frame = pd.DataFrame(cells, columns=["sheet", "row_idx", "col_idx", "value", "kind"])
                    frame.insert(0, "src", src)
                    frame["modified_at"] = modified
                    yield frame

    files = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", "*.xlsx")
        .option("recursiveFileLookup", "true")
        .load(root)
    )
    return files.mapInPandas(decode, CELL_SCHEMA)
