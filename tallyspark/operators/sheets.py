"""Turn decoded workbook cells into named-column sheet rows.

A pivot sheet has a preamble, a header row and body rows below it.  The
header row names the columns; a body cell belongs to the column whose header
cell has the same ``col_idx``.  Rows keep their ``row_idx`` because row order
carries meaning (labels are filled down, blocks end at sentinel rows).
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyspark.operators.ordered import CHUNK, CHUNK_ROWS, add_chunk
from tallyspark.operators.tasks import deal

SHEET_KEY = ["src", "sheet"]
#: Body cells that one task takes at a time, on average, in tables that have more.
TASK_CELLS = 1 << 18


def sheet_header(
    cells: DataFrame,
    sheet: str,
    header_row: int,
    columns: dict[str, str],
    require: tuple[str, ...] = (),
    at_first_col: str | None = None,
) -> DataFrame:
    """One row per (src, sheet) with the ``col_idx`` of every named column.

    ``columns`` maps an output name to the exact header text.  A sheet is
    kept only when every name in ``require`` has a header cell, and, with
    ``at_first_col``, when that column is column 0.  Repeated copies of a
    cell do not matter: the lowest matching ``col_idx`` is taken.
    """
    head = cells.filter((F.col("sheet") == F.lit(sheet)) & (F.col("row_idx") == F.lit(header_row)))
    aggs = [
        F.min(F.when(F.col("value") == F.lit(text), F.col("col_idx"))).alias(f"_c_{name}")
        for name, text in columns.items()
    ]
    header = head.groupBy(*SHEET_KEY).agg(*aggs)
    cond: Column = F.lit(True)
    for name in require:
        cond = cond & F.col(f"_c_{name}").isNotNull()
    if at_first_col is not None:
        cond = cond & (F.col(f"_c_{at_first_col}") == F.lit(0))
    return header.filter(cond)


class SheetReader:
    """Reads the body of every sheet with one name and one header layout.

    ``columns`` maps output names to exact header texts, all different.  Without
    ``require`` every sheet of that name is read; otherwise only sheets
    whose header row has the required names (and, with ``at_first_col``,
    that name in column 0).

    One sheet can hold a large share of all cells, so cells meet the header of
    their sheet by chunk: the header table has one row per chunk of rows, and the
    join's shuffle spreads the chunks of a large sheet over many tasks.  The
    steps after the join work within chunks and need no further shuffle.

    The number of tasks grows with the number of cells, about ``task_cells`` each, so
    the memory of a task does not.
    """

    def __init__(
        self,
        cells: DataFrame,
        sheet: str,
        header_row: int,
        columns: dict[str, str],
        require: tuple[str, ...] = (),
        at_first_col: str | None = None,
        chunk_rows: int = CHUNK_ROWS,
        task_cells: int = TASK_CELLS,
    ) -> None:
        self.columns = columns
        self.chunk_rows = chunk_rows
        self.task_cells = task_cells
        self.qualified = bool(require or at_first_col)
        self.base = cells.select("src", "sheet", "row_idx", "col_idx", "value", "kind").filter(
            (F.col("sheet") == F.lit(sheet)) & (F.col("row_idx") >= F.lit(header_row))
        )
        self.header_row = header_row
        self._header_args = (sheet, header_row, columns, require, at_first_col)

    @cached_property
    def header(self) -> DataFrame:
        return sheet_header(self.base, *self._header_args)

    @cached_property
    def _body(self) -> DataFrame:
        return add_chunk(self.base.filter(F.col("row_idx") > F.lit(self.header_row)), "row_idx", self.chunk_rows)

    @cached_property
    def _dealt_body(self) -> DataFrame:
        """The body cells, each chunk in one task."""
        return deal(self._body, self._body.count(), self.task_cells, *SHEET_KEY, CHUNK)

    @cached_property
    def _chunk_headers(self) -> DataFrame:
        """The sheet's header for every chunk that has a body cell."""
        return self._body.select(*SHEET_KEY, CHUNK).distinct().join(self.header, SHEET_KEY, "inner" if self.qualified else "left")

    def _named_cells(self) -> DataFrame:
        """Every body cell with ``_name``, the position of its column's name in ``columns``.

        Cells of other columns show that their row exists, but their text is left behind here.
        The headers of a task's chunks are few, so they are hashed and the cells need not be sorted.
        """
        cells = self._dealt_body.join(self._chunk_headers.hint("shuffle_hash"), [*SHEET_KEY, CHUNK], "inner" if self.qualified else "left")
        name = F.coalesce(*(F.when(F.col("col_idx") == F.col(f"_c_{name}"), F.lit(i)) for i, name in enumerate(self.columns)))
        text = [F.when(name.isNotNull(), F.col(c)).alias(c) for c in ("value", "kind")]
        return cells.select(*SHEET_KEY, CHUNK, "row_idx", name.alias("_name"), *text)

    def rows(self, kinds: tuple[str, ...] = ()) -> DataFrame:
        """One row per body row with at least one cell (any column).

        Output: ``src, sheet, _chunk, row_idx``, one text column per name
        (NULL when the row has no such cell) and ``<name>_kind`` for the
        names in ``kinds``.  Exact repeated cells count once.  Rows come
        hash-partitioned by (src, sheet, chunk), ready for ``ordered_scan``.
        """
        named = self._named_cells()
        aggs: list[Column] = []
        for i, name in enumerate(self.columns):
            hit = F.col("_name") == F.lit(i)
            aggs.append(F.max(F.when(hit, F.col("value"))).alias(name))
            if name in kinds:
                aggs.append(F.max(F.when(hit, F.col("kind"))).alias(f"{name}_kind"))
        return named.groupBy(*SHEET_KEY, CHUNK, "row_idx").agg(*aggs)

    def column_cells(self, name: str) -> DataFrame:
        """Every body cell as ``src, sheet, _chunk, row_idx, <name>``, where
        ``<name>`` holds the cell's text for cells of that column and NULL
        for all others.

        Used to summarise a column per chunk straight from the cells, with a
        map-side partial aggregate, instead of re-shuffling whole rows.
        Every chunk that has a row has a cell here, so it gets a summary.
        """
        hit = F.col("_name") == F.lit(list(self.columns).index(name))
        return self._named_cells().select(*SHEET_KEY, CHUNK, "row_idx", F.when(hit, F.col("value")).alias(name))
