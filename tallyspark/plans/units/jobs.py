"""Units-enrolled jobs: students by units taken per season.

Each units report holds a table of percentages by units taken for three
seasons, with a base headcount row at the bottom.  Counts are percentages
times the base of the same table and season.  All of it is array work on a
single table, so apart from dropping repeated pages nothing is shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark.functions import parse_number
from tallyspark.operators.reports import PAGE_KEY, cell, distinct_pages, page_tables, src_suffix, table_rows
from tallyspark.plans.layouts import (
    SEASON_CELLS,
    SEASON_START,
    SEASON_STEP,
    UNITS_BASE_ROW,
    UNITS_LAST_LABELLED,
    UNITS_SKIPPED_ROW,
    UNITS_SUFFIX,
    UNITS_TABLE_ROWS,
)
from tallyspark.sources.tables import report_pages


def units_tables(pages: DataFrame) -> DataFrame:
    """Tables of distinct units-report pages: ``src, page_idx, table_idx, table``."""
    return page_tables(distinct_pages(src_suffix(pages, UNITS_SUFFIX), ("tables",)))


def _seasons() -> Column:
    return F.explode(
        F.array(*[F.struct(F.lit(n).alias("season"), F.lit(i).alias("cell_idx")) for n, i in SEASON_CELLS.items()])
    ).alias("_s")


def stride_cells_rows(pages: DataFrame, start: int = SEASON_START, step: int = SEASON_STEP, names: tuple[str, ...] = tuple(SEASON_CELLS)) -> DataFrame:
    """The season cells of every units-table row, taken at ``start + i * step``."""
    rows = table_rows(distinct_pages(src_suffix(pages, UNITS_SUFFIX), ("tables",)))
    return rows.select(
        *PAGE_KEY,
        "table_idx",
        F.col("row_idx").alias("row"),
        *[cell(F.col("cells"), start + i * step).alias(n) for i, n in enumerate(names)],
    )


def stride_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summer, fall and spring cells of every units-table row."""
    return stride_cells_rows(report_pages(spark, data_dir))


def position_label(row: Column) -> Column:
    """Label of a units-table row by position: '0'..'19', '20+', 'base' for row 22."""
    return (
        F.when(row < F.lit(UNITS_LAST_LABELLED), row.cast("string"))
        .when(row == F.lit(UNITS_LAST_LABELLED), F.lit(f"{UNITS_LAST_LABELLED}+"))
        .when(row == F.lit(UNITS_BASE_ROW), F.lit("base"))
    )


def label_by_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """Units-table rows labelled by position; row 21 and rows after 22 give nothing."""
    rows = table_rows(distinct_pages(src_suffix(report_pages(spark, data_dir), UNITS_SUFFIX), ("tables",)))
    rows = rows.filter((F.col("row_idx") <= F.lit(UNITS_BASE_ROW)) & (F.col("row_idx") != F.lit(UNITS_SKIPPED_ROW)))
    return rows.select(*PAGE_KEY, "table_idx", F.col("row_idx").alias("row"), position_label(F.col("row_idx")).alias("label"))


def _season_counts(tables: DataFrame, base_row: Column, keep_row) -> DataFrame:
    """Rows x seasons of each table with ``count = value * (0.01 * base)``."""
    t = tables.select(*PAGE_KEY, "table_idx", "table", _seasons())
    t = t.withColumn("_base", parse_number(cell(F.try_element_at(F.col("table"), base_row), F.col("_s.cell_idx"))))
    rows = t.select(
        *PAGE_KEY, "table_idx", "_s", "_base", F.posexplode("table").alias("row", "cells")
    ).filter(keep_row(F.col("row"), F.size("table")))
    value = parse_number(cell(F.col("cells"), F.col("_s.cell_idx")))
    return rows.select(
        *PAGE_KEY,
        "table_idx",
        F.col("row").cast("int").alias("row"),
        F.col("_s.season").alias("season"),
        (value * (F.lit(0.01) * F.col("_base"))).alias("count"),
    )


def percent_to_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Season percentages of every units table as counts, using the table's last row as the base."""
    tables = units_tables(report_pages(spark, data_dir))
    return _season_counts(tables, F.lit(-1), lambda row, size: row < size - F.lit(1))


def units_distribution_rows(pages: DataFrame) -> DataFrame:
    """Students by units taken per season for every full units table (23 rows or more)."""
    tables = units_tables(pages).filter(F.size("table") >= F.lit(UNITS_TABLE_ROWS))
    counts = _season_counts(tables, F.lit(UNITS_BASE_ROW + 1), lambda row, size: row <= F.lit(UNITS_LAST_LABELLED))
    return counts.select(
        *PAGE_KEY, "table_idx", "row", "season", position_label(F.col("row")).alias("units"), "count"
    )


def units_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Students by units enrolled per season from every units report."""
    return units_distribution_rows(report_pages(spark, data_dir))
