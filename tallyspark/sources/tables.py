"""Readers for the stored input tables.

Each table is a Parquet dataset named after the table inside a data folder.
Reading is lazy; Catalyst prunes columns and pushes filters into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# The input tables this library works on.
SHEET_CELLS = "sheet_cells"
REPORT_PAGES = "report_pages"
EXTRACT_SPECS = "extract_specs"
VIEW_ROWS = "view_rows"
VIEW_CATALOG = "view_catalog"
VIEW_REQUESTS = "view_requests"


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One stored table as a DataFrame."""
    return spark.read.parquet(table_path(data_dir, name))


def sheet_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decoded workbook cells: src, sheet, row_idx, col_idx, value, kind, modified_at."""
    return read_table(spark, data_dir, SHEET_CELLS)


def report_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decoded report pages: src, page_idx, text, tables, ingested_at."""
    return read_table(spark, data_dir, REPORT_PAGES)


def extract_specs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extraction rules for outcome reports, one row per metric view."""
    return read_table(spark, data_dir, EXTRACT_SPECS)


def view_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored view rows of every snapshot."""
    return read_table(spark, data_dir, VIEW_ROWS)


def view_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored view metadata of every snapshot."""
    return read_table(spark, data_dir, VIEW_CATALOG)


def view_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log of requests to show a view."""
    return read_table(spark, data_dir, VIEW_REQUESTS)
