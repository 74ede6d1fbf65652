"""Keep a cleaned-programs table current, one workbook at a time.

A run compares each program workbook's modification time with the one
stored in the target and replaces the rows of workbooks that are new or
newer (``operators.upsert``); the files of other workbooks stay as they are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark.operators.upsert import read_keys, read_rows, replace_keys
from tallyspark.plans.layouts import PROGRAM_SHEET
from tallyspark.plans.programs.jobs import clean_program_rows
from tallyspark.session import checkpoint_root, new_work_dir
from tallyspark.sources.tables import sheet_cells

TARGET_COLUMNS = ["src", "row_idx", "faculty", "program", "men", "women", "not_reported", "total", "modified_at"]


def refresh_programs(spark: SparkSession, cells: DataFrame, target: str) -> int:
    """Bring ``target`` up to date with ``cells``; returns the number of workbooks rewritten."""
    checkpoint_root(spark)
    versions = (
        cells.filter(F.col("sheet") == F.lit(PROGRAM_SHEET))
        .groupBy("src")
        .agg(F.max("modified_at").alias("modified_at"))
    )
    stored = read_keys(spark, target, "src")
    if stored is not None:
        stored = stored.select("src", F.col("modified_at").alias("_stored_at"))
        versions = versions.join(stored, "src", "left").filter(
            F.col("_stored_at").isNull() | (F.col("modified_at") > F.col("_stored_at"))
        ).drop("_stored_at")
    changed = versions.checkpoint(eager=True)
    n_changed = changed.count()
    if n_changed == 0:
        return 0
    rows = clean_program_rows(cells.join(changed.select("src"), "src", "left_semi")).join(changed, "src")
    replace_keys(spark, target, "src", changed, rows.select(*TARGET_COLUMNS))
    return n_changed


def read_programs(spark: SparkSession, target: str) -> DataFrame:
    return read_rows(spark, target, "src").select(*TARGET_COLUMNS)


def incremental_program_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh a fresh target from all workbooks, refresh again (a no-op), and read it."""
    target = new_work_dir(spark, "programs")
    cells = sheet_cells(spark, data_dir)
    refresh_programs(spark, cells, target)
    refresh_programs(spark, cells, target)
    return read_programs(spark, target)
