"""Small hand-built inputs with known answers, including odd rows.

All labels and numbers here are made up for the tests.
"""

from __future__ import annotations

import datetime
import random

from pyspark.sql import DataFrame, SparkSession

CELL_SCHEMA = "src string, sheet string, row_idx long, col_idx int, value string, kind string, modified_at timestamp"
PAGE_SCHEMA = "src string, page_idx int, text string, tables array<array<array<string>>>, ingested_at timestamp"
WHEN = datetime.datetime(2024, 1, 1)


def _kind(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return "text"
    if isinstance(v, int):
        return "int"
    if isinstance(v, float):
        return "float"
    return "text"


def sheet_cells(spark: SparkSession, src: str, sheet: str, header_row: int, header: list[str], rows: list[list],
                start_row: int | None = None, gap: int = 1, seed: int = 7) -> DataFrame:
    """Cells of one pivot sheet: a title cell, the header row and body rows.

    Body rows start after the header and are spaced ``gap`` positions apart;
    every cell is repeated once (an exact copy) and the cells are shuffled.
    """
    out = [(src, sheet, 0, 0, "Made-up title", "text", WHEN)]
    out += [(src, sheet, header_row, i, h, "text", WHEN) for i, h in enumerate(header)]
    r = start_row if start_row is not None else header_row + 1
    for row in rows:
        for c, v in enumerate(row):
            if v is None:
                continue
            out.append((src, sheet, r, c, str(v), _kind(v), WHEN))
        r += gap
    out = out + out[::3]
    random.Random(seed).shuffle(out)
    return spark.createDataFrame(out, CELL_SCHEMA)


# The program sheet of the worked example: Faculty, Program, Men, Women, Not reported.
PROGRAM_HEADER = ["Faculty", "Program", "Men", "Women", "Not reported"]
PROGRAM_ROWS = [
    ["Arts", "History", 10, 30, None],
    [None, "Economics", 20, 20, 2],
    [None, "Dormant", None, None, None],
    ["Arts Total", None, 30, 50, 2],
    [None, "Stray", 1, 1, 1],
    ["Science", "Physics", 1, 31, None],
    [None, "Economics", 8, None, None],
    [None, "Closed", 0, 0, 0],
    ["Grand Total", None, 39, 81, 2],
]

INTAKE_HEADER = ["Fiscal Year", "Faculty", " Grand Total"]
INTAKE_ROWS = [
    ["2024/25", "Arts", 60],
    [None, "Science", 40],
    [None, "Unspecified", 5],
    ["2024/25 Total", None, 105],
    ["2023/24", "Arts", 10],
    ["2023/24 Total", None, 10],
    ["2022/23", "Arts", 20],
    [None, "Science", None],
    [None, "Unspecified", 1],
    ["2021/22", "Arts", 9],
]
