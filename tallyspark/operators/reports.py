"""Operators over decoded report pages.

A page carries its text and its tables (each a list of rows, each a list of
cell strings).  Work on one table -- strides, base rows, anchors -- is done
with array functions on the table itself, so it needs no shuffle; only
de-duplication and "first page per report" aggregate across rows.  Pages are
large, and such aggregates sort them, so they are shuffled first: a task that reads
a file would otherwise sort all pages of its part of the file at once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PAGE_KEY = ["src", "page_idx"]


def distinct_pages(pages: DataFrame, columns: tuple[str, ...] = ("text", "tables")) -> DataFrame:
    """One row per (src, page_idx); repeated copies of a page count once."""
    return pages.select(*PAGE_KEY, *columns).repartition(*PAGE_KEY).dropDuplicates(PAGE_KEY)


def page_tables(pages: DataFrame) -> DataFrame:
    """One row per table of a page: ``src, page_idx, table_idx, table`` (0-based)."""
    return pages.select(*PAGE_KEY, F.posexplode("tables").alias("table_idx", "table"))


def table_rows(pages: DataFrame) -> DataFrame:
    """One row per table row: ``src, page_idx, table_idx, row_idx, cells, n_cells``.

    Tables and rows are numbered from 0 within their page and table; null
    or empty tables give nothing.
    """
    tables = page_tables(pages)
    rows = tables.select(
        *PAGE_KEY, "table_idx", "table", F.posexplode("table").alias("row_idx", "cells")
    )
    return rows.select(*PAGE_KEY, "table_idx", "row_idx", "cells", F.size("cells").alias("n_cells"))


def cell(cells: Column, idx: int | Column) -> Column:
    """The 0-based ``idx``-th cell, NULL when the row is too short."""
    return F.get(cells, idx if isinstance(idx, Column) else F.lit(idx))


def src_suffix(pages: DataFrame, suffix: str) -> DataFrame:
    return pages.filter(F.col("src").endswith(suffix))


def src_prefix(pages: DataFrame, prefix: str) -> DataFrame:
    return pages.filter(F.col("src").startswith(prefix))


def first_trigger_pages(pages: DataFrame, triggers: DataFrame, extra: dict[str, Column] | None = None) -> DataFrame:
    """Per report and trigger, the lowest page whose text contains the trigger.

    ``triggers`` holds one ``trigger`` column of a small configuration
    table; the containment test is a non-equi join, which Spark runs as a
    broadcast nested-loop join against that small table.  Pages with NULL text fire
    nothing.  ``extra`` adds values taken from the fired page (for example
    its tables), computed with ``min_by`` so duplicates of a page agree.
    Output: ``src, trigger, page_idx`` and the ``extra`` columns.
    """
    trig = triggers.select("trigger").distinct()
    hits = pages.join(trig, F.col("text").contains(F.col("trigger")), "inner")
    extra = extra or {}
    return hits.repartition("src", "trigger").groupBy("src", "trigger").agg(
        F.min("page_idx").alias("page_idx"),
        *[F.min_by(expr, F.col("page_idx")).alias(name) for name, expr in extra.items()],
    )


def _first_true(flags: Column) -> Column:
    """1-based position of the first true flag, 0 when there is none."""
    return F.array_position(flags, F.lit(True))


def has_cell(tables: Column, text: Column) -> Column:
    """Whether any table of a page has a cell equal to ``text``; false for missing tables."""
    return F.coalesce(
        F.exists(tables, lambda t: F.coalesce(F.exists(t, lambda r: F.coalesce(F.array_contains(r, text), F.lit(False))), F.lit(False))),
        F.lit(False),
    )


def anchored_rows(tables: Column, anchor: Column, skip: Column, n_rows: Column) -> Column:
    """Rows taken after an anchor cell, or NULL.

    In the first table having a row with a cell equal to ``anchor``, skip
    ``skip`` rows after that row and take the next ``n_rows`` rows of the
    same table.  When the table has fewer rows the result is NULL.
    """
    has_anchor = F.transform(
        tables, lambda t: F.coalesce(F.exists(t, lambda r: F.coalesce(F.array_contains(r, anchor), F.lit(False))), F.lit(False))
    )
    t_pos = _first_true(has_anchor)
    table = F.when(t_pos > 0, F.try_element_at(tables, t_pos.cast("int")))
    r_pos = _first_true(F.transform(table, lambda r: F.coalesce(F.array_contains(r, anchor), F.lit(False))))
    start = r_pos + skip + F.lit(1)
    taken = F.slice(table, start.cast("int"), n_rows.cast("int"))
    return F.when((r_pos > 0) & (F.size(taken) == n_rows), taken)
