"""Extract outcome metrics continuously as report pages arrive.

Every micro-batch merges its pages into a pages table and re-extracts the
metrics of the reports it touches, replacing their earlier rows, so a page
that lands late (and may change which page fires a trigger, or the
subject) revises its report.  Both tables are updated with
``operators.upsert``, where a batch that is tried again replaces its first attempt.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tallyspark.operators.upsert import read_rows, replace_keys
from tallyspark.plans.outcomes.jobs import outcome_metric_rows
from tallyspark.session import checkpoint_root

PAGE_KEY = ["src", "page_idx"]
PAGE_COLUMNS = ["src", "page_idx", "text", "tables", "ingested_at"]
METRIC_COLUMNS = ["src", "view", "pos", "subject", "label", "value", "unit"]


def process_pages(batch: DataFrame, specs: DataFrame, pages_path: str, results_path: str) -> None:
    """Merge one batch of pages and re-extract the metrics of the reports it touches."""
    spark = batch.sparkSession
    checkpoint_root(spark)
    new = batch.select(*PAGE_COLUMNS)
    reports = new.select("src").distinct()
    earlier = read_rows(spark, pages_path, "src", only=reports)
    if earlier is not None:
        new = earlier.select(*PAGE_COLUMNS).unionByName(new)
    # Both tables below come from these pages: computed once.
    pages = new.dropDuplicates(PAGE_KEY).checkpoint(eager=True)
    replace_keys(spark, pages_path, "src", reports, pages)
    metrics = outcome_metric_rows(pages, specs).select(*METRIC_COLUMNS)
    replace_keys(spark, results_path, "src", reports, metrics)


def stream_outcome_metrics(
    stream: DataFrame, specs: DataFrame, pages_path: str, results_path: str, checkpoint_path: str
) -> StreamingQuery:
    """Start extracting metrics from ``stream``; runs until the present files are processed."""
    return (
        stream.writeStream.foreachBatch(lambda df, _: process_pages(df, specs, pages_path, results_path))
        .option("checkpointLocation", checkpoint_path)
        .trigger(availableNow=True)
        .start()
    )


def read_metrics(spark: SparkSession, results_path: str) -> DataFrame:
    return read_rows(spark, results_path, "src").select(*METRIC_COLUMNS)
