"""Rebuild and upsert only the views of source files that changed.

Every built view row comes from exactly one workbook or report (its
``src``), so views can be refreshed file by file.  The stored table keeps
each file's version (workbook modification time or latest page arrival).  A
run rebuilds the views of new or newer files only and replaces their rows
(``operators.upsert``); the views of other files keep theirs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark.operators.materialize import materialize
from tallyspark.operators.upsert import read_keys, read_rows, replace_keys
from tallyspark.plans.views.build import BUILT_COLUMNS, built_view_rows
from tallyspark.session import new_work_dir
from tallyspark.sources.tables import extract_specs, report_pages, sheet_cells

STORED_COLUMNS = [*BUILT_COLUMNS, "source_version"]


def source_versions(cells: DataFrame, pages: DataFrame) -> DataFrame:
    """One row per source file with its version."""
    books = cells.groupBy("src").agg(F.max("modified_at").alias("source_version"))
    reports = pages.groupBy("src").agg(F.max("ingested_at").alias("source_version"))
    return books.unionByName(reports).groupBy("src").agg(F.max("source_version").alias("source_version"))


def refresh_views(spark: SparkSession, cells: DataFrame, pages: DataFrame, specs: DataFrame, target: str) -> int:
    """Bring the stored views at ``target`` up to date; returns the number of files rebuilt."""
    versions = source_versions(cells, pages)
    stored = read_keys(spark, target, "src")
    if stored is not None:
        stored = stored.select("src", F.col("source_version").alias("_stored"))
        versions = versions.join(stored, "src", "left").filter(
            F.col("_stored").isNull() | (F.col("source_version") > F.col("_stored"))
        ).drop("_stored")
    changed = materialize(versions)
    n_changed = changed.count()
    if n_changed == 0:
        return 0
    keys = changed.select("src")
    rows = built_view_rows(cells.join(keys, "src", "left_semi"), pages.join(keys, "src", "left_semi"), specs)
    replace_keys(spark, target, "src", changed, rows.join(changed, "src").select(*STORED_COLUMNS))
    return n_changed


def incremental_view_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh a fresh view store from all sources, refresh again (a no-op), and read it."""
    target = new_work_dir(spark, "views")
    cells, pages, specs = sheet_cells(spark, data_dir), report_pages(spark, data_dir), extract_specs(spark, data_dir)
    refresh_views(spark, cells, pages, specs, target)
    refresh_views(spark, cells, pages, specs, target)
    return read_rows(spark, target, "src").select(*STORED_COLUMNS)
