"""Graduate-outcome report jobs.

Each report is a set of pages.  An extraction spec names a page trigger, an
anchor cell and which rows and cells to take after the anchor.  For every
report and spec the first page containing the trigger fires -- even when the
anchor is not on it -- and the rows after the anchor in its first anchored
table are extracted.  Every row is stamped with the report's subject, read
from the title page.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyspark.functions import (
    clean_subject,
    line_after,
    parse_number,
    parse_percent,
    round2,
    slug,
    slug_label,
    trim_label,
)
from tallyspark.operators.materialize import materialize
from tallyspark.operators.ranking import rank_within
from tallyspark.operators.reports import (
    PAGE_KEY,
    anchored_rows,
    cell,
    distinct_pages,
    first_trigger_pages,
    has_cell,
    page_tables,
    src_prefix,
    table_rows,
)
from tallyspark.operators.stats import summarize
from tallyspark.plans.layouts import INSTITUTION_MARKER, OUTCOME_PREFIX, PERCENT_Y_NAME, TITLE_MARKER
from tallyspark.sources.tables import extract_specs, report_pages

SPEC_COLUMNS = ["view", "trigger", "anchor", "skip", "n_rows", "label_idx", "value_idx", "y_name", "series_name"]


def subject_of(text: Column, marker: str = INSTITUTION_MARKER) -> Column:
    """Clean subject name from a title page's text: the line after the institution line."""
    return clean_subject(line_after(text, F.lit(marker)))


def fired_specs(pages: DataFrame, specs: DataFrame) -> DataFrame:
    """Per report and spec: the fired page and its tables, with the spec's settings."""
    fired = first_trigger_pages(pages, specs, extra={"tables": F.col("tables")})
    return fired.join(specs.select(*SPEC_COLUMNS), "trigger")


def extracted_rows(pages: DataFrame, specs: DataFrame) -> DataFrame:
    """Raw rows taken after each spec's anchor: ``src, view, page_idx, pos, cells`` plus spec settings."""
    fired = fired_specs(pages, specs)
    taken = fired.withColumn(
        "_taken", anchored_rows(F.col("tables"), F.col("anchor"), F.col("skip"), F.col("n_rows"))
    ).filter(F.col("_taken").isNotNull())
    return taken.select(
        "src", "view", "page_idx", "label_idx", "value_idx", "y_name",
        F.posexplode("_taken").alias("pos", "cells"),
    )


def title_pages(pages: DataFrame, title: str = TITLE_MARKER, marker: str = INSTITUTION_MARKER) -> DataFrame:
    """Per report: the first page containing the title line and the subject read from it."""
    hits = pages.filter(F.col("text").contains(title))
    return hits.repartition("src").groupBy("src").agg(
        F.min("page_idx").alias("title_page"),
        F.min_by(subject_of(F.col("text"), marker), F.col("page_idx")).alias("subject"),
    )


def with_subject(rows: DataFrame, titles: DataFrame) -> DataFrame:
    """Stamp rows with the report subject; '' when the title page fires later or never."""
    joined = rows.join(titles, "src", "left")
    on_time = F.col("title_page").isNotNull() & (F.col("title_page") <= F.col("page_idx"))
    return joined.withColumn("subject", F.when(on_time, F.col("subject")).otherwise(F.lit(""))).drop("title_page")


def outcome_metric_rows(
    pages: DataFrame, specs: DataFrame, title: str = TITLE_MARKER, marker: str = INSTITUTION_MARKER
) -> DataFrame:
    """The survey metrics of every report with cleaned labels, parsed values and subject.

    ``title`` is the line that marks a report's title page and ``marker``
    the institution line that precedes the subject line on it.
    """
    rows = extracted_rows(pages, specs)
    is_pct = F.col("y_name") == F.lit(PERCENT_Y_NAME)
    raw_value = F.replace(cell(F.col("cells"), F.col("value_idx")), F.lit(","), F.lit(""))
    rows = rows.select(
        "src",
        "view",
        F.col("pos").cast("int").alias("pos"),
        "page_idx",
        trim_label(cell(F.col("cells"), F.col("label_idx"))).alias("label"),
        parse_percent(raw_value, is_pct).alias("value"),
        F.when(is_pct, F.lit("%")).alias("unit"),
    )
    stamped = with_subject(rows, title_pages(pages, title, marker))
    return stamped.select("src", "view", "pos", "subject", "label", "value", "unit")


def outcome_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """The seven survey metrics of every outcome report."""
    return outcome_metric_rows(report_pages(spark, data_dir), extract_specs(spark, data_dir))


def first_trigger_page(spark: SparkSession, data_dir: str) -> DataFrame:
    """First page of every report containing each spec trigger."""
    return first_trigger_pages(report_pages(spark, data_dir), extract_specs(spark, data_dir))


def extract_after_anchor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw label and value cells taken after each spec's anchor in every report."""
    rows = extracted_rows(report_pages(spark, data_dir), extract_specs(spark, data_dir))
    return rows.select(
        "src",
        "view",
        F.col("pos").cast("int").alias("pos"),
        cell(F.col("cells"), F.col("label_idx")).alias("label"),
        cell(F.col("cells"), F.col("value_idx")).alias("value"),
    )


def attach_subject(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fired page and subject of every report and spec."""
    pages = report_pages(spark, data_dir)
    fired = fired_specs(pages, extract_specs(spark, data_dir)).select("src", "view", "page_idx")
    return with_subject(fired, title_pages(pages)).select("src", "view", "page_idx", "subject")


def combine_extracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per metric view with extracted rows: its label, reports and rows."""
    rows = extract_after_anchor(spark, data_dir)
    return rows.groupBy("view").agg(
        F.count_distinct("src").alias("n_reports"),
        F.count(F.lit(1)).alias("n_rows"),
    ).select("view", slug_label(F.col("view")).alias("label"), "n_reports", "n_rows")


def slug_and_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """URL slug and display label of every extraction spec."""
    specs = extract_specs(spark, data_dir)
    return specs.select("view", slug(F.col("view")).alias("slug")).withColumn("label", slug_label(F.col("slug")))


def outcome_metric_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per metric and label across reports: reports, values, mean and median."""
    metrics = materialize(outcome_metrics(spark, data_dir))
    counts = metrics.groupBy("view", "label").agg(
        F.count_distinct("src").alias("n_reports"), F.count("value").alias("n_values")
    )
    stats = summarize(metrics, ["view", "label"], "value").select(
        F.col("view").alias("_v"), F.col("label").alias("_l"), "mean", "median"
    )
    cond = [counts["view"] == stats["_v"], counts["label"].eqNullSafe(stats["_l"])]
    return counts.join(stats, cond, "left").select("view", "label", "n_reports", "n_values", "mean", "median")


def outcome_table_rows(pages: DataFrame) -> DataFrame:
    """Table rows of distinct outcome-report pages."""
    return table_rows(distinct_pages(src_prefix(pages, OUTCOME_PREFIX), ("tables",)))


def parse_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cell 1 of every outcome table row read as a formatted number."""
    rows = outcome_table_rows(report_pages(spark, data_dir))
    return rows.select(*PAGE_KEY, "table_idx", "row_idx", parse_number(cell(F.col("cells"), 1)).alias("number"))


def parse_percents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cell 2 of every outcome table row as a number, with unit '%' for percentage tables."""
    pages = distinct_pages(src_prefix(report_pages(spark, data_dir), OUTCOME_PREFIX), ("tables",))
    tables = page_tables(pages).withColumn(
        "_has_pct",
        F.coalesce(F.exists("table", lambda r: F.coalesce(F.get(r, 2).contains("%"), F.lit(False))), F.lit(False)),
    )
    rows = tables.select(*PAGE_KEY, "table_idx", "_has_pct", F.posexplode("table").alias("row_idx", "cells"))
    return rows.select(
        *PAGE_KEY,
        "table_idx",
        "row_idx",
        parse_percent(cell(F.col("cells"), 2), F.col("_has_pct")).alias("value"),
        F.when(F.col("_has_pct"), F.lit("%")).alias("unit"),
    )


def trim_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shortened label of every outcome table row with a label cell."""
    rows = outcome_table_rows(report_pages(spark, data_dir)).withColumn("_l", cell(F.col("cells"), 0))
    return rows.filter(F.col("_l").isNotNull()).select(
        *PAGE_KEY, "table_idx", "row_idx", trim_label(F.col("_l")).alias("label")
    )


def line_after_marker(spark: SparkSession, data_dir: str, marker: str = INSTITUTION_MARKER) -> DataFrame:
    """For every page with text, the line after the first line equal to ``marker``."""
    pages = distinct_pages(report_pages(spark, data_dir), ("text",)).filter(F.col("text").isNotNull())
    return pages.select(*PAGE_KEY, line_after(F.col("text"), F.lit(marker)).alias("line"))


def clean_subjects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean subject name of every title page."""
    pages = distinct_pages(report_pages(spark, data_dir), ("text",)).filter(F.col("text").contains(TITLE_MARKER))
    return pages.select(*PAGE_KEY, subject_of(F.col("text")).alias("subject"))


def report_table_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every table row of every distinct report page, numbered within page and table."""
    return table_rows(distinct_pages(report_pages(spark, data_dir), ("tables",)))


def subject_outcomes(metrics: DataFrame) -> DataFrame:
    """Per named subject, mean graduate income, unemployment, satisfaction and regret over all reports."""
    view, label = F.col("view"), F.col("label")
    measures = {
        "median_income": (view == "income") & label.startswith("Median"),
        "unemployed_pct": (view == "employment-rate") & (label == "Unemployed"),
        "very_satisfied_pct": (view == "satisfaction") & (label == "Very Satisfied"),
        "same_again_pct": (view == "regret") & (label == "Yes"),
    }
    return metrics.filter(F.col("subject") != "").groupBy("subject").agg(
        F.count_distinct("src").alias("n_reports"),
        *[round2(F.avg(F.when(rows, F.col("value")))).alias(name) for name, rows in measures.items()],
    )


def compare_subjects(spark: SparkSession, data_dir: str) -> DataFrame:
    """The outcomes of every subject, best paid first."""
    return rank_within(subject_outcomes(outcome_metrics(spark, data_dir)), [], {"income_pos": ["-median_income", "subject"]})


def audit_outcome_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every report and metric: the page that fired, whether its rows could be read, and where else the anchor stands.

    ``status`` is 'no page', 'no anchor', 'short' (too few rows after the anchor), 'bad
    value' (a value is no number) or 'ok'.
    """
    pages = distinct_pages(src_prefix(report_pages(spark, data_dir), OUTCOME_PREFIX))
    specs = extract_specs(spark, data_dir)
    # Every page meets the few specs once; both facts are then reduced per report and spec.
    checks = pages.join(specs.select(*SPEC_COLUMNS)).select(
        "src",
        "view",
        "page_idx",
        F.coalesce(F.col("text").contains(F.col("trigger")), F.lit(False)).alias("fires"),
        has_cell(F.col("tables"), F.col("anchor")).alias("anchored"),
        anchored_rows(F.col("tables"), F.col("anchor"), F.col("skip"), F.col("n_rows")).isNotNull().alias("complete"),
    )
    fired = F.when(F.col("fires"), F.col("page_idx"))
    found = checks.groupBy("src", "view").agg(
        F.min(fired).alias("page_idx"),
        F.min_by(F.struct("anchored", "complete"), fired).alias("_page"),
        F.sort_array(F.collect_set(F.when(F.col("anchored"), F.col("page_idx")))).alias("_anchored"),
    )
    bad = outcome_metrics(spark, data_dir).groupBy("src", "view").agg(F.bool_or(F.col("value").isNull()).alias("_bad"))
    status = (
        F.when(F.col("page_idx").isNull(), "no page")
        .when(~F.col("_page.anchored"), "no anchor")
        .when(~F.col("_page.complete"), "short")
        .when(F.col("_bad"), "bad value")
        .otherwise("ok")
    )
    other = F.get(F.filter("_anchored", lambda p: ~p.eqNullSafe(F.col("page_idx"))), F.lit(0))
    return found.join(bad, ["src", "view"], "left").select("src", "view", "page_idx", status.alias("status"), other.alias("other_page"))


def outcome_yearly_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each subject's mean value of every metric and answer by survey year, beside that of the year before.

    The year is the folder of a report; a missing year is not bridged.
    """
    year = F.regexp_extract("src", rf"^{OUTCOME_PREFIX}([0-9]{{4}})/", 1)
    rows = outcome_metrics(spark, data_dir).withColumn("year", F.when(year != "", year).cast("int"))
    key = ["subject", "view", "label"]
    values = rows.filter((F.col("subject") != "") & F.col("year").isNotNull()).groupBy(*key, "year").agg(
        F.count_distinct("src").alias("n_reports"), round2(F.avg("value")).alias("value")
    )
    # One row a year, so a group is no longer than the years surveyed.
    before = Window.partitionBy(*key).orderBy("year").rangeBetween(-1, -1)
    changed = values.withColumn("previous", F.first("value").over(before))
    return changed.withColumn("change", round2(F.col("value") - F.col("previous")))
