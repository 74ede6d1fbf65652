"""Incremental refresh of cleaned programs: only new or newer workbooks are rewritten."""

from __future__ import annotations

import datetime
import tempfile
from pathlib import Path

from fixtures import PROGRAM_HEADER, PROGRAM_ROWS, sheet_cells
from pyspark.sql import functions as F

from tallyspark.operators.upsert import compact, read_rows, replace_keys
from tallyspark.plans.layouts import PROGRAM_SHEET
from tallyspark.plans.programs.jobs import clean_program_rows
from tallyspark.plans.programs.refresh import read_programs, refresh_programs
from tallyspark.plans.views.refresh import refresh_views
from tallyspark.sources.tables import extract_specs, report_pages


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_refresh_by_workbook(spark):
    target = tempfile.mkdtemp(prefix="run-refresh-") + "/programs"
    a = sheet_cells(spark, "a.xlsx", PROGRAM_SHEET, 11, PROGRAM_HEADER, PROGRAM_ROWS)
    b = sheet_cells(spark, "b.xlsx", PROGRAM_SHEET, 11, PROGRAM_HEADER, PROGRAM_ROWS[:3])
    assert refresh_programs(spark, a, target) == 1
    assert refresh_programs(spark, a.unionByName(b), target) == 1
    assert refresh_programs(spark, a.unionByName(b), target) == 0
    # A newer version of a.xlsx with one more program replaces a.xlsx only.
    newer = datetime.datetime(2025, 1, 1)
    a2 = sheet_cells(spark, "a.xlsx", PROGRAM_SHEET, 11, PROGRAM_HEADER, PROGRAM_ROWS + [[None, "Added", 1, 1, 1]])
    a2 = a2.withColumn("modified_at", F.lit(newer))
    assert refresh_programs(spark, a2.unionByName(b), target) == 1
    want = clean_program_rows(a2.unionByName(b)).join(
        a2.unionByName(b).groupBy("src").agg(F.max("modified_at").alias("modified_at")), "src"
    )
    got = read_programs(spark, target)
    assert _rows(got) == _rows(want.select(*got.columns))


def test_workbook_without_rows_is_not_rebuilt(spark):
    target = tempfile.mkdtemp(prefix="run-refresh-") + "/programs"
    empty = sheet_cells(spark, "empty.xlsx", PROGRAM_SHEET, 11, PROGRAM_HEADER, [[None, "Dormant", None, None, None]])
    assert refresh_programs(spark, empty, target) == 1
    assert refresh_programs(spark, empty, target) == 0
    assert read_programs(spark, target).count() == 0


def test_replace_keys_removes_and_keeps(spark):
    path = tempfile.mkdtemp(prefix="run-upsert-") + "/table"
    schema = "src string, v long"

    def keys(*names):
        return spark.createDataFrame([(n,) for n in names], "src string")

    assert read_rows(spark, path, "src") is None
    replace_keys(spark, path, "src", keys("a", "b", "c"),
                 spark.createDataFrame([("a", 1), ("a", 2), ("b", 3), ("c", 4)], schema))
    before = {f: f.stat().st_mtime_ns for f in Path(path).rglob("*.parquet")}
    # b is replaced, c loses all its rows, a is not mentioned and stays.
    replace_keys(spark, path, "src", keys("b", "c"), spark.createDataFrame([("b", 30)], schema))
    assert {f: f.stat().st_mtime_ns for f in before} == before
    assert sorted(_rows(read_rows(spark, path, "src"))) == [("a", 1), ("a", 2), ("b", 30)]
    assert _rows(read_rows(spark, path, "src", only=keys("b", "x"))) == [("b", 30)]
    # A batch whose keys were never written does not count.
    spark.createDataFrame([("a", 9)], schema).write.parquet(f"{path}/rows/batch=99999999999999999999-x")
    assert sorted(_rows(read_rows(spark, path, "src"))) == [("a", 1), ("a", 2), ("b", 30)]
    compact(spark, path, "src", f"{path}-compact")
    assert sorted(_rows(read_rows(spark, f"{path}-compact", "src"))) == [("a", 1), ("a", 2), ("b", 30)]


def test_view_refresh_rebuilds_what_changed(spark, small_dir):
    """A later workbook and a later report bring their new rows; all other views stay as they were."""
    target = tempfile.mkdtemp(prefix="run-refresh-") + "/views"
    specs = extract_specs(spark, small_dir)
    cells = sheet_cells(spark, "a.xlsx", PROGRAM_SHEET, 11, PROGRAM_HEADER, PROGRAM_ROWS).unionByName(
        sheet_cells(spark, "b.xlsx", PROGRAM_SHEET, 11, PROGRAM_HEADER, PROGRAM_ROWS[:1]))
    pages = report_pages(spark, small_dir).filter("src like 'outcomes/%'")
    report = pages.select("src").orderBy("src").first().src
    assert refresh_views(spark, cells, pages, specs, target) == 2 + pages.select("src").distinct().count()
    assert refresh_views(spark, cells, pages, specs, target) == 0
    before = {tuple(map(str, r)) for r in read_rows(spark, target, "src").select("src", "category", "view", "x", "y").collect()}
    later = F.lit(datetime.datetime(2030, 1, 1))
    cells = cells.filter("src = 'b.xlsx'").withColumns({"modified_at": later, "value": F.when(F.col("value") == "History", "Latin").otherwise(F.col("value"))}).unionByName(cells.filter("src = 'a.xlsx'"))
    # The report now has no readable page, so its views go.
    gone = pages.filter(F.col("src") == report).withColumns({"ingested_at": later, "text": F.lit(None).cast("string")})
    pages = gone.unionByName(pages.filter(F.col("src") != report))
    assert refresh_views(spark, cells, pages, specs, target) == 2
    after = {tuple(map(str, r)) for r in read_rows(spark, target, "src").select("src", "category", "view", "x", "y").collect()}
    assert {r for r in before if r[0] not in ("b.xlsx", report)} == {r for r in after if r[0] != "b.xlsx"}
    assert {r[3] for r in after if r[0] == "b.xlsx"} == {"Arts", "Latin"}
