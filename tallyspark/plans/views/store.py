"""Snapshot storage of built views: their rows and their catalog, always as a pair.

Each build goes to a new version folder.  Its rows are written first, as Parquet
partitioned by (category, view) so that serving one view reads only its folder, and its
catalog last; a version counts once its catalog is complete.  Readers take the newest such
version, so a build that fails leaves the one before in use.  Parquet keeps NULLs, NaN
values inside detail maps and text byte for byte.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark.functions import keyword_match
from tallyspark.operators.materialize import materialize
from tallyspark.operators.stats import summarize
from tallyspark.operators.tidy import group_totals, percent_of
from tallyspark.operators.upsert import new_version
from tallyspark.plans.views.build import BUILT_COLUMNS, built_catalog, built_view_rows
from tallyspark.session import new_work_dir, work_root
from tallyspark.sources.tables import extract_specs, report_pages, sheet_cells, view_catalog, view_rows

ROWS = "rows"
CATALOG = "catalog"
PARTITION_COLUMNS = ["category", "view"]
#: Example page requests: id, category, view and keyword.
PAGE_REQUESTS = (
    (1, "faculty", None, "law"),
    (2, "programs", "total-count", "SCIENCE"),
    (3, "age", "age-count", "2"),
    (4, "units", "fall-units", "20+"),
    (5, "new", "new-growth", "2024"),
    (6, "outcomes", "income", "eng"),
    (7, "age", "men-count", None),
)


def write_snapshot(rows: DataFrame, catalog: Callable[[DataFrame], DataFrame], path: str) -> None:
    """Store ``rows`` and the catalog that ``catalog`` makes of the stored rows as the newest version at ``path``."""
    version = f"{path}/{new_version()}"
    # Group rows by view so each view folder gets few files; skewed views are split.
    rows.hint("rebalance", *PARTITION_COLUMNS).write.partitionBy(*PARTITION_COLUMNS).parquet(f"{version}/{ROWS}")
    stored = rows.sparkSession.read.schema(rows.schema).parquet(f"{version}/{ROWS}")
    catalog(stored).write.parquet(f"{version}/{CATALOG}")


def newest_version(spark: SparkSession, path: str) -> str | None:
    """Folder of the newest complete version at ``path``, or None."""
    pattern = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{path}/*/{CATALOG}/_SUCCESS")
    found = pattern.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(pattern)
    return max((str(f.getPath().getParent().getParent().toString()) for f in found or []), default=None)


def read_snapshot(spark: SparkSession, path: str, columns: list[str] | None = None) -> tuple[DataFrame, DataFrame]:
    """Rows and catalog of the newest version at ``path``; rows in ``columns`` order when given."""
    version = newest_version(spark, path)
    if version is None:
        raise FileNotFoundError(f"no complete snapshot at {path}")
    rows = spark.read.parquet(f"{version}/{ROWS}")
    return rows.select(*columns) if columns else rows, spark.read.parquet(f"{version}/{CATALOG}")


def snapshot_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the stored view rows and catalog as a fresh snapshot and read the rows back."""
    rows = view_rows(spark, data_dir)
    path = new_work_dir(spark, "snapshot")
    write_snapshot(rows, lambda _: view_catalog(spark, data_dir), path)
    return read_snapshot(spark, path, rows.columns)[0]


def store_views(cells: DataFrame, pages: DataFrame, specs: DataFrame, path: str) -> tuple[DataFrame, DataFrame]:
    """Build every view, store the views with their catalog at ``path`` and read both back."""
    write_snapshot(built_view_rows(cells, pages, specs), lambda stored: built_catalog(specs, stored), path)
    return read_snapshot(specs.sparkSession, path, BUILT_COLUMNS)


def stored_views(spark: SparkSession, data_dir: str, path: str) -> tuple[DataFrame, DataFrame]:
    """``store_views`` of the workbook cells and report pages in ``data_dir``."""
    return store_views(sheet_cells(spark, data_dir), report_pages(spark, data_dir), extract_specs(spark, data_dir), path)


def materialize_views(spark: SparkSession, data_dir: str, refresh: bool = False) -> DataFrame:
    """Serve built views from a stored snapshot, building it first when forced or missing.

    Later sessions find the snapshot too.  There is one for each input folder.
    """
    key = hashlib.sha1(data_dir.rstrip("/").encode("utf-8")).hexdigest()[:16]
    path = f"{work_root(spark)}/views-snapshot-{key}"
    if refresh or newest_version(spark, path) is None:
        return stored_views(spark, data_dir, path)[0]
    return read_snapshot(spark, path, BUILT_COLUMNS)[0]


def search_views(rows: DataFrame, catalog: DataFrame, keywords: Iterable[str]) -> DataFrame:
    """For every keyword, the built view rows whose label contains it.

    Rows of bar views get their percentage of the matched total of their view and source file.
    """
    asked = rows.withColumn("keyword", F.explode(F.array(*map(F.lit, keywords))))
    hits = asked.filter(keyword_match(F.col("x"), F.col("keyword"))).join(catalog.select("category", "view", "kind"), ["category", "view"])
    hits = group_totals(hits, ["keyword", "category", "view", "src"], "y", "_matched")
    share = F.when(F.col("kind") == "bar", percent_of(F.col("y"), F.col("_matched")))
    return hits.select("keyword", "category", "view", "src", "x", "y", "series", share.alias("percentage"))


def query_built_views(spark: SparkSession, data_dir: str, keywords: Iterable[str] = ("SCIENCE", "2")) -> DataFrame:
    """Build all views, store them and answer keyword searches from the stored views."""
    return search_views(*stored_views(spark, data_dir, new_work_dir(spark, "views")), keywords)


def answer_from_views(requests: DataFrame, rows: DataFrame, catalog: DataFrame) -> DataFrame:
    """The view rows that each request (request_id, category, view, keyword) shows, with shares and a summary.

    A null view means the category's first view, and then the keyword is dropped.  Shares and
    summaries are taken over the matching rows of one request and source file, and only in bar views.
    """
    first = catalog.groupBy("category").agg(F.min_by("view", "view_pos").alias("_first"))
    asked = requests.join(first, "category").select(
        "request_id", "category", F.coalesce("view", "_first").alias("view"), F.when(F.col("view").isNotNull(), F.col("keyword")).alias("keyword")
    )
    wanted = asked.join(catalog.select("category", "view", "kind"), ["category", "view"])
    hits = materialize(rows.join(wanted, ["category", "view"]).filter(keyword_match(F.col("x"), F.col("keyword"))).drop("keyword", "details"))
    bar, group = F.col("kind") == "bar", ["request_id", "src"]
    stats = summarize(hits.filter(bar), group, "y").select(*group, "total", "mean", "median", "modes")
    shared = group_totals(hits, group, "y", "_matched").join(stats, group, "left")
    share = F.when(bar, percent_of(F.col("y"), F.col("_matched"))).alias("percentage")
    return shared.select("request_id", "category", "view", "src", "x", "y", "series", share, "total", "mean", "median", "modes")


def answer_built_views(spark: SparkSession, data_dir: str, requests: Iterable[tuple[int, str, str | None, str | None]] = PAGE_REQUESTS) -> DataFrame:
    """Build all views, store them and answer page requests from the stored views."""
    asked = spark.createDataFrame(list(requests), "request_id int, category string, view string, keyword string")
    return answer_from_views(asked, *stored_views(spark, data_dir, new_work_dir(spark, "views")))


def catalog_built_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalog of the views that a build yields, with the rows and source files of each."""
    return stored_views(spark, data_dir, new_work_dir(spark, "views"))[1].drop("built_at")
