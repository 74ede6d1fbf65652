"""Built views: every category and view is present, and unions keep every row."""

from __future__ import annotations

import tempfile

import pytest
from fixtures import PROGRAM_HEADER, PROGRAM_ROWS, sheet_cells
from pyspark.sql import functions as F

from tallyspark.plans.ages.jobs import age_distribution
from tallyspark.plans.intake.jobs import intake_distribution
from tallyspark.plans.views.build import union_views
from tallyspark.plans.views.catalog import OUTCOME_VIEWS, VIEWS
from tallyspark.plans.views.store import materialize_views, read_snapshot, search_views, store_views, stored_views, write_snapshot
from tallyspark.sources.tables import extract_specs, report_pages


def test_union_keeps_every_row(spark, small_dir):
    u = union_views(spark, small_dir)
    assert u.count() == age_distribution(spark, small_dir).count() + intake_distribution(spark, small_dir).count()
    assert {r.category for r in u.select("category").distinct().collect()} == {"age", "new"}


def test_build_has_all_views_in_catalog_order(spark, medium_dir):
    rows, catalog = stored_views(spark, medium_dir, tempfile.mkdtemp(prefix="run-views-"))
    present = {(r.category, r.view) for r in rows.select("category", "view").distinct().collect()}
    want = {(c, v) for c, v, *_ in VIEWS} | {("outcomes", v) for v in OUTCOME_VIEWS}
    assert present == want
    cat = catalog.orderBy("category_pos", "view_pos").collect()
    assert [(r.category, r.view) for r in cat][:3] == [("faculty", "total-count"), ("faculty", "men-count"), ("faculty", "women-count")]
    assert {(r.category, r.view) for r in cat} == want
    # Row positions are unique within each view of each file.
    dup = rows.groupBy("category", "view", "src", "row_idx").count().filter(F.col("count") > 1)
    assert dup.count() == 0


def test_materialize_builds_once_per_folder(spark, small_dir, data_root):
    first = materialize_views(spark, small_dir).count()
    again = materialize_views(spark, small_dir).count()
    other = materialize_views(spark, f"{data_root}/odd").count()
    assert first == again and first > 0 and other != first


def test_search_of_stored_views(spark, small_dir):
    """Programs of one sheet: History 40, Economics 42 and 8, Physics 32, Closed 0."""
    cells = sheet_cells(spark, "a.xlsx", "pivot table by gender", 11, PROGRAM_HEADER, PROGRAM_ROWS)
    no_pages = report_pages(spark, small_dir).limit(0)
    rows, catalog = store_views(cells, no_pages, extract_specs(spark, small_dir), tempfile.mkdtemp(prefix="run-views-"))
    got = search_views(rows, catalog, ["ECON", "closed"]).filter("view = 'total-count'")
    assert sorted((r.keyword, r.src, r.x, r.y, r.percentage) for r in got.collect()) == [
        ("ECON", "a.xlsx", "Economics", 8.0, 16.0), ("ECON", "a.xlsx", "Economics", 42.0, 84.0), ("closed", "a.xlsx", "Closed", 0.0, None)]
    sizes = {(r.category, r.view): (r.label, r.n_rows, r.n_sources) for r in catalog.collect()}
    assert len(sizes) == 6 and sizes["programs", "men-count"] == ("Men Count", 5, 1)


def test_failed_rewrite_leaves_the_stored_pair(spark):
    path = tempfile.mkdtemp(prefix="run-views-")
    rows = spark.createDataFrame([("c", "v", 1)], "category string, view string, y int")
    write_snapshot(rows, lambda stored: stored.selectExpr("count(*) AS n"), path)

    def fail(stored):
        raise ValueError("no catalog")

    with pytest.raises(ValueError, match="no catalog"):
        write_snapshot(rows.union(rows), fail, path)
    kept, catalog = read_snapshot(spark, path)
    assert (kept.count(), catalog.first().n) == (1, 1)
    write_snapshot(rows.withColumn("view", F.lit("w")), lambda stored: stored.selectExpr("count(*) AS n"), path)
    assert [r.view for r in read_snapshot(spark, path)[0].collect()] == ["w"]
