"""Workbook-level jobs: named-column sheet tables and header checks.

Layouts are matched by sheet name: program sheets ('pivot table by gender')
have their header in row 11 and use columns 0-4; 'pivot table' sheets have
their header in row 8 and are age or intake sheets depending on the label
in column 0.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark.plans.layouts import (
    AGE_HEADER_ROW,
    AGE_LABEL,
    AGE_SHEET,
    CENSUS_YEAR,
    INTAKE_COLUMNS,
    PROGRAM_COLUMNS,
    PROGRAM_HEADER_ROW,
    PROGRAM_SHEET,
)
from tallyspark.sources.tables import sheet_cells

CELL_KEY = ["src", "sheet", "row_idx", "col_idx"]
# Program sheets are read from columns A:E only.
PROGRAM_LAST_COL = 4


def _header_row(sheet: Column) -> Column:
    return F.when(sheet == F.lit(PROGRAM_SHEET), F.lit(PROGRAM_HEADER_ROW)).when(
        sheet == F.lit(AGE_SHEET), F.lit(AGE_HEADER_ROW)
    )


def _in_layout(cells: DataFrame) -> DataFrame:
    """Cells of the known layouts, tagged with their sheet's header row."""
    c = cells.select("src", "sheet", "row_idx", "col_idx", "value", "kind").filter(
        F.col("sheet").isin(PROGRAM_SHEET, AGE_SHEET)
    )
    c = c.withColumn("_hrow", _header_row(F.col("sheet")))
    keep = (F.col("sheet") != F.lit(PROGRAM_SHEET)) | (F.col("col_idx") <= F.lit(PROGRAM_LAST_COL))
    return c.filter(keep & (F.col("row_idx") >= F.col("_hrow")))


def named_sheet_cells(cells: DataFrame) -> DataFrame:
    """One row per body cell whose column has a header cell, named by that header's text."""
    c = _in_layout(cells)
    header = (
        c.filter((F.col("row_idx") == F.col("_hrow")) & F.col("value").isNotNull())
        .groupBy("src", "sheet", "col_idx")
        .agg(F.min("value").alias("column"))
    )
    body = c.filter(F.col("row_idx") > F.col("_hrow")).dropDuplicates(CELL_KEY)
    named = body.join(header, ["src", "sheet", "col_idx"], "inner")
    return named.select("src", "sheet", "row_idx", "column", "value", "kind")


def ingest_workbook_sheets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decoded workbook cells as named-column sheet tables, positions kept."""
    return named_sheet_cells(sheet_cells(spark, data_dir))


def header_report(cells: DataFrame) -> DataFrame:
    """Layout of every pivot sheet and the needed header names it lacks."""
    c = cells.select("src", "sheet", "row_idx", "col_idx", "value").filter(
        F.col("sheet").isin(PROGRAM_SHEET, AGE_SHEET)
    )
    is_header = F.col("row_idx") == _header_row(F.col("sheet"))
    program_cols = (F.col("sheet") != F.lit(PROGRAM_SHEET)) | (F.col("col_idx") <= F.lit(PROGRAM_LAST_COL))
    sheets = c.groupBy("src", "sheet").agg(
        F.collect_set(F.when(is_header & program_cols, F.col("value"))).alias("_present"),
        F.min(F.when(is_header & (F.col("col_idx") == 0), F.col("value"))).alias("_first"),
    )
    layout = (
        F.when(F.col("sheet") == F.lit(PROGRAM_SHEET), F.lit("programs"))
        .when(F.col("_first") == F.lit(AGE_LABEL), F.lit("age"))
        .when(F.col("_first") == F.lit(INTAKE_COLUMNS["fiscal_year"]), F.lit("intake"))
        .otherwise(F.lit("unknown"))
    )
    needed = (
        F.when(F.col("layout") == F.lit("programs"), F.array(*[F.lit(v) for v in PROGRAM_COLUMNS.values()]))
        .when(F.col("layout") == F.lit("age"), F.array(F.lit(CENSUS_YEAR)))
        .when(F.col("layout") == F.lit("intake"), F.array(F.lit(INTAKE_COLUMNS["faculty"]), F.lit(INTAKE_COLUMNS["count"])))
        .otherwise(F.array().cast("array<string>"))
    )
    out = sheets.withColumn("layout", layout)
    out = out.withColumn("missing", F.sort_array(F.array_except(needed, F.col("_present"))))
    return out.select(
        "src", "sheet", "layout", "missing",
        ((F.size("missing") == 0) & (F.col("layout") != F.lit("unknown"))).alias("ok"),
    )


def validate_sheet_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every pivot sheet's layout, missing header names and whether it can be cleaned."""
    return header_report(sheet_cells(spark, data_dir))
