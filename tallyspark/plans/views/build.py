"""Build all views from the workbook cells and report pages.

Every view is laid out with named roles: ``x`` label, ``y`` value, optional
``series``, ``unit`` and ``details``; ``row_idx`` is the row's position in
its view for its source file (sorted views use their rank, others keep the
source order).  Rows keep their ``src`` so views of many files can be
stored together.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyspark.functions import slug_label
from tallyspark.operators.materialize import materialize
from tallyspark.operators.tidy import union_by_name
from tallyspark.plans.ages.jobs import age_distribution_rows
from tallyspark.plans.intake.jobs import (
    distribution_from_blocks,
    growth_from_blocks,
    intake_blocks,
    intake_distribution_rows,
)
from tallyspark.plans.outcomes.jobs import outcome_metric_rows
from tallyspark.plans.programs.jobs import (
    clean_program_rows,
    faculty_headcount_rows,
    program_headcount_rows,
)
from tallyspark.plans.units.jobs import units_distribution_rows
from tallyspark.plans.views.catalog import (
    CATEGORIES,
    CATALOG_SCHEMA,
    OUTCOME_TITLE_SUFFIX,
    OUTCOME_VIEWS,
    OUTCOME_X_NAME,
    PCT_DETAILS,
    sheet_view_catalog,
)
from tallyspark.sources.tables import extract_specs, report_pages, sheet_cells

BUILT_COLUMNS = ["category", "view", "src", "row_idx", "x", "y", "series", "unit", "details"]


def _no_details() -> Column:
    return F.lit(None).cast("map<string,double>")


def _layout(df: DataFrame, category: str, view: str, x: Column, y: Column, row_idx: Column,
            series: Column | None = None, unit: Column | None = None, details: Column | None = None) -> DataFrame:
    return df.select(
        F.lit(category).alias("category"),
        F.lit(view).alias("view"),
        "src",
        row_idx.cast("long").alias("row_idx"),
        x.cast("string").alias("x"),
        y.cast("double").alias("y"),
        (series if series is not None else F.lit(None)).cast("string").alias("series"),
        (unit if unit is not None else F.lit(None)).cast("string").alias("unit"),
        (details if details is not None else _no_details()).alias("details"),
    )


def _pct_details() -> Column:
    cols = ["men_pct", "women_pct", "not_reported_pct"]
    return F.create_map(*[e for name, c in zip(PCT_DETAILS, cols, strict=True) for e in (F.lit(name), F.col(c))])


def headcount_views(counts: DataFrame, category: str, label: str) -> DataFrame:
    """Total, men and women views, each in its own ascending order, from one pass."""
    views = F.explode(
        F.array(
            *[
                F.struct(
                    F.lit(f"{m}-count").alias("view"),
                    F.col(m).cast("double").alias("y"),
                    (F.col(f"{m}_pos") - 1).cast("long").alias("row_idx"),
                    (_pct_details() if m == "total" else _no_details()).alias("details"),
                )
                for m in ("total", "men", "women")
            ]
        )
    ).alias("_v")
    long = counts.select("src", F.col(label).alias("x"), views)
    return long.select(
        F.lit(category).alias("category"), "_v.view", "src", "_v.row_idx", F.col("x").cast("string").alias("x"),
        "_v.y", F.lit(None).cast("string").alias("series"), F.lit(None).cast("string").alias("unit"), "_v.details",
    )


def built_view_rows(cells: DataFrame, pages: DataFrame, specs: DataFrame) -> DataFrame:
    """Rows of every view built from workbook cells and report pages."""
    # Shared by the faculty and program views: computed once.
    programs = materialize(clean_program_rows(cells))
    parts = [
        headcount_views(faculty_headcount_rows(programs), "faculty", "faculty"),
        headcount_views(program_headcount_rows(programs), "programs", "program"),
    ]
    ages = age_distribution_rows(cells)
    parts.append(_layout(ages, "age", "age-count", F.col("age"), F.col("count"), F.col("row_idx")))
    # Both intake views come from one block scan.
    blocks = materialize(intake_blocks(cells))
    new = distribution_from_blocks(blocks)
    parts.append(_layout(new, "new", "new-count", F.col("faculty"), F.col("count"), F.col("pos") - 1))
    growth = growth_from_blocks(blocks)
    parts.append(
        _layout(growth, "new", "new-growth", F.col("fiscal_year"), F.col("count"), F.col("row_idx"),
                series=F.col("faculty"), details=F.create_map(F.lit("percent"), F.col("percent")))
    )
    units = units_distribution_rows(pages)
    # A report may hold several tables; rows follow page, table and row order.
    order = Window.partitionBy("src", "season").orderBy("page_idx", "table_idx", "row")
    units = units.withColumn("_pos", F.row_number().over(order) - 1)
    units = units.withColumn("_view", F.concat(F.col("season"), F.lit("-units")))
    parts.append(
        units.select(
            F.lit("units").alias("category"), F.col("_view").alias("view"), "src",
            F.col("_pos").cast("long").alias("row_idx"), F.col("units").alias("x"), F.col("count").alias("y"),
            F.lit(None).cast("string").alias("series"), F.lit(None).cast("string").alias("unit"), _no_details().alias("details"),
        )
    )
    outcomes = outcome_metric_rows(pages, specs)
    parts.append(
        outcomes.select(
            F.lit("outcomes").alias("category"), "view", "src", F.col("pos").cast("long").alias("row_idx"),
            F.col("subject").alias("x"), F.col("value").alias("y"), F.col("label").alias("series"), "unit",
            _no_details().alias("details"),
        )
    )
    return union_by_name(parts).select(*BUILT_COLUMNS)


def view_metadata(specs: DataFrame) -> DataFrame:
    """Titles, axis names and page order of every view that a build can yield."""
    spark = specs.sparkSession
    title, pos = next((t, p) for c, t, p in CATEGORIES if c == "outcomes")
    order = spark.createDataFrame(list(enumerate(OUTCOME_VIEWS)), "view_pos int, view string")
    label = slug_label(F.col("view"))
    outcomes = specs.join(order, "view", "left").select(
        F.lit("outcomes").alias("category"), F.lit(title).alias("category_title"), F.lit(pos).alias("category_pos"),
        "view", F.coalesce(F.col("view_pos"), F.lit(len(OUTCOME_VIEWS))).alias("view_pos"),
        label.alias("label"), F.concat(label, F.lit(OUTCOME_TITLE_SUFFIX)).alias("title"),
        F.lit("grouped_bar").alias("kind"), F.lit(OUTCOME_X_NAME).alias("x_name"), "y_name", "series_name",
        F.array().cast("array<string>").alias("detail_columns"),
    )
    return union_by_name([sheet_view_catalog(spark), outcomes]).select(*CATALOG_SCHEMA.fieldNames())


def built_catalog(specs: DataFrame, rows: DataFrame) -> DataFrame:
    """Metadata of the views in ``rows``, how many rows and source files each has, and the build time."""
    sizes = rows.groupBy("category", "view").agg(F.count(F.lit(1)).alias("n_rows"), F.count_distinct("src").alias("n_sources"))
    return view_metadata(specs).join(sizes, ["category", "view"]).withColumn("built_at", F.lit(datetime.now(timezone.utc)))


def build_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of all views in six categories with the metadata that each is shown with."""
    specs = extract_specs(spark, data_dir)
    rows = built_view_rows(sheet_cells(spark, data_dir), report_pages(spark, data_dir), specs)
    # One row a view: sent to the rows, as a shuffle by view would bring most of them to a few tasks.
    return rows.join(F.broadcast(view_metadata(specs)), ["category", "view"])


def union_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Age and new-intake view rows of all workbooks appended into one long table."""
    cells = sheet_cells(spark, data_dir)
    ages = age_distribution_rows(cells).select(
        F.lit("age").alias("category"), "src", "row_idx", F.col("age").cast("string").alias("x"),
        F.col("count").cast("double").alias("y"),
    )
    new = intake_distribution_rows(cells).select(
        F.lit("new").alias("category"), "src", "row_idx", F.col("faculty").alias("x"),
        F.col("count").cast("double").alias("y"),
    )
    return union_by_name([ages, new])
