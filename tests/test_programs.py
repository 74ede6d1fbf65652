"""Program-sheet jobs checked against their reference SQL on stored tables."""

from __future__ import annotations

import pytest
from compare import assert_same_rows
from fixtures import PROGRAM_HEADER, sheet_cells
from pyspark.sql import functions as F

from tallyspark.operators.sheets import SheetReader
from tallyspark.plans.layouts import PROGRAM_COLUMNS, PROGRAM_HEADER_ROW, PROGRAM_SHEET
from tallyspark.plans.programs import jobs
from tallyspark.plans.programs.jobs import program_reader
from tallyspark.plans.reference_sql import reference_sql

PKG = "tallyspark.plans.programs"

CASES = [
    (jobs.clean_programs, "clean_programs"),
    (jobs.fill_down, "fill_down"),
    (jobs.drop_empty_program_rows, "drop_empty_rows"),
    (jobs.fill_missing_measures, "fill_missing"),
    (jobs.program_row_totals, "row_total"),
    (jobs.program_component_percents, "component_percents"),
    (jobs.faculty_headcounts, "faculty_headcounts"),
    (jobs.program_headcounts, "program_headcounts"),
    (jobs.group_sum, "group_sum"),
    (jobs.share_within_faculty, "share_within_group"),
    (jobs.split_program_measures, "split_measures"),
    (jobs.program_summary_by_faculty, "program_summary_by_faculty"),
]


@pytest.mark.parametrize(("job", "sql"), CASES, ids=[c[1] for c in CASES])
def test_program_job_matches_sql(spark, medium_dir, job, sql):
    n = assert_same_rows(job(spark, medium_dir), reference_sql(PKG, sql), medium_dir)
    assert n > 0


def test_cells_of_one_large_sheet_meet_its_header_in_many_tasks(spark):
    cells = sheet_cells(spark, "a.xlsx", PROGRAM_SHEET, PROGRAM_HEADER_ROW, PROGRAM_HEADER, [["Arts", f"P{i}", 1, 2, 3] for i in range(400)])
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    before = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        named = program_reader(cells, chunk_rows=10).column_cells("program").filter("program IS NOT NULL")
        found = named.select("program", F.spark_partition_id().alias("task")).collect()
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    assert {r.program for r in found} == {f"P{i}" for i in range(400)}
    assert len({r.task for r in found}) > 4


def test_tasks_grow_in_number_with_the_cells(spark):
    cells = sheet_cells(spark, "a.xlsx", PROGRAM_SHEET, PROGRAM_HEADER_ROW, PROGRAM_HEADER, [["Arts", f"P{i}", 1, 2, 3] for i in range(800)])
    reader = SheetReader(cells, PROGRAM_SHEET, PROGRAM_HEADER_ROW, PROGRAM_COLUMNS, chunk_rows=4, task_cells=100)
    found = reader.rows().select("program", F.spark_partition_id().alias("task")).collect()
    assert sorted(r.program for r in found) == sorted(f"P{i}" for i in range(800))
    assert len({r.task for r in found}) > 30
