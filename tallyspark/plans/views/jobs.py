"""Jobs over stored views: keyword search, summaries, shares, serving requests.

Stored views hold one row per data point: ``snapshot_id, category, view,
row_idx, x, y, series, unit, details``.  Exact repeats of a row (same view
key and ``row_idx``) count once everywhere.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark.functions import keyword_match, round2
from tallyspark.operators.grams import gram_index, labels_with
from tallyspark.operators.materialize import materialize
from tallyspark.operators.ranking import rank_within
from tallyspark.operators.stats import modes_within, summarize, summarize_histogram, value_histogram
from tallyspark.operators.tidy import group_totals, percent_of
from tallyspark.sources.tables import view_catalog, view_requests, view_rows

VIEW_KEY = ["snapshot_id", "category", "view"]
ROW_KEY = [*VIEW_KEY, "row_idx"]
ROW_COLUMNS = [*ROW_KEY, "x", "y", "series", "unit", "details"]
SUMMARY_COLUMNS = ["n_rows", "total", "mean", "median", "modes"]

# Parameters of the example searches.
DEFAULT_SNAPSHOT = 1099511627776
SEARCH_KEYWORD = "ECON"
SUMMARY_KEYWORD = "a"
BAR_KEYWORD = "econ"
BAR_KIND = "bar"


def distinct_rows(rows: DataFrame) -> DataFrame:
    """One row per (view key, row_idx); exact repeats count once."""
    return rows.select(*ROW_COLUMNS).dropDuplicates(ROW_KEY)


def distinct_catalog(catalog: DataFrame) -> DataFrame:
    """One catalog row per view key; repeated copies count once."""
    return catalog.dropDuplicates(VIEW_KEY)


def search(rows: DataFrame, keyword: str | Column | None) -> DataFrame:
    """Rows whose x label contains ``keyword`` ignoring case (all rows for NULL or '')."""
    return rows.filter(keyword_match(F.col("x"), keyword))


def view_stats(rows: DataFrame) -> DataFrame:
    """Total, mean, median and modes of y for every view."""
    return summarize(rows, VIEW_KEY, "y")


def keyword_search(spark: SparkSession, data_dir: str, keyword: str | None = SEARCH_KEYWORD) -> DataFrame:
    """Every stored row, in every snapshot and view, whose label contains ``keyword``."""
    rows = distinct_rows(search(view_rows(spark, data_dir), keyword))
    return rows.select(*ROW_KEY, "x")


def stat_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total of y per stored view at two decimals."""
    rows = distinct_rows(view_rows(spark, data_dir))
    return rows.groupBy(*VIEW_KEY).agg(round2(F.coalesce(F.sum("y"), F.lit(0.0))).alias("total"))


def stat_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean of non-null y per stored view at two decimals."""
    return distinct_rows(view_rows(spark, data_dir)).groupBy(*VIEW_KEY).agg(round2(F.avg("y")).alias("mean"))


def stat_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact median of non-null y per stored view at two decimals."""
    return view_stats(distinct_rows(view_rows(spark, data_dir))).select(*VIEW_KEY, "median")


def stat_modes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Most frequent y values per stored view as two-decimal text, or 'None'."""
    return modes_within(distinct_rows(view_rows(spark, data_dir)), VIEW_KEY, "y")


def bar_views(catalog: DataFrame) -> DataFrame:
    return catalog.filter(F.col("kind") == F.lit(BAR_KIND)).select(*VIEW_KEY)


def summarize_views(spark: SparkSession, data_dir: str, keyword: str | None = SUMMARY_KEYWORD) -> DataFrame:
    """Summary of the keyword-matched rows of every stored bar view."""
    rows = distinct_rows(search(view_rows(spark, data_dir), keyword))
    bars = rows.join(bar_views(view_catalog(spark, data_dir)), VIEW_KEY, "left_semi")
    return view_stats(bars).select(*VIEW_KEY, *SUMMARY_COLUMNS)


def share_of_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each stored row's percentage of its view's total y."""
    rows = group_totals(distinct_rows(view_rows(spark, data_dir)), VIEW_KEY, "y", "_view_total")
    return rows.select(*ROW_KEY, percent_of(F.col("y"), F.col("_view_total")).alias("percentage"))


def sort_by_measure(spark: SparkSession, data_dir: str) -> DataFrame:
    """1-based position of every stored row in its view sorted by y (nulls last), x, row_idx."""
    rows = distinct_rows(view_rows(spark, data_dir)).select(*ROW_KEY, "x", "y")
    order = ["y", "x", "row_idx"]
    return rank_within(rows, VIEW_KEY, {"pos": order}).select(*ROW_KEY, "pos")


def round_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every stored value rounded half to even at two decimals."""
    rows = distinct_rows(view_rows(spark, data_dir))
    return rows.select(*ROW_KEY, round2(F.col("y")).alias("y2"))


def approx_view_median(spark: SparkSession, data_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate median of y per stored view from a mergeable quantile sketch.

    The rank error is at most ``n / accuracy``; the sketch is merged across
    tasks, so a very large view is never sorted in one place.
    """
    rows = distinct_rows(view_rows(spark, data_dir))
    return rows.groupBy(*VIEW_KEY).agg(
        F.count("y").alias("n"),
        F.percentile_approx("y", 0.5, accuracy).alias("approx_median"),
    )


def resolve_view(catalog: DataFrame, snapshot_id: int, category: str, view: str | None) -> DataFrame:
    """The one view key a request names, or the category's first view when ``view`` is None."""
    cat = catalog.filter((F.col("snapshot_id") == F.lit(snapshot_id)) & (F.col("category") == F.lit(category)))
    if view is not None:
        return cat.filter(F.col("view") == F.lit(view)).select(*VIEW_KEY).distinct()
    return cat.groupBy("snapshot_id", "category").agg(F.min_by("view", F.col("view_pos")).alias("view"))


def select_view(
    spark: SparkSession,
    data_dir: str,
    snapshot_id: int = DEFAULT_SNAPSHOT,
    category: str = "programs",
    view: str | None = None,
) -> DataFrame:
    """Rows of one stored view; the category's first view when none is named."""
    chosen = resolve_view(view_catalog(spark, data_dir), snapshot_id, category, view)
    rows = distinct_rows(view_rows(spark, data_dir)).filter(
        (F.col("snapshot_id") == F.lit(snapshot_id)) & (F.col("category") == F.lit(category))
    )
    return rows.join(chosen, VIEW_KEY, "inner").select("view", "row_idx", "x", "y", "series", "unit", "details")


def _one_view(spark: SparkSession, data_dir: str, snapshot_id: int, category: str, view: str) -> DataFrame:
    rows = distinct_rows(view_rows(spark, data_dir))
    return rows.filter(
        (F.col("snapshot_id") == F.lit(snapshot_id))
        & (F.col("category") == F.lit(category))
        & (F.col("view") == F.lit(view))
    )


def query_bar_view(
    spark: SparkSession,
    data_dir: str,
    snapshot_id: int = DEFAULT_SNAPSHOT,
    category: str = "programs",
    view: str = "total-count",
    keyword: str | None = BAR_KEYWORD,
) -> DataFrame:
    """Keyword-matched rows of one bar view with their percentage of the matched total."""
    rows = search(_one_view(spark, data_dir, snapshot_id, category, view), keyword)
    rows = group_totals(rows, VIEW_KEY, "y", "_matched_total")
    return rows.select(
        "row_idx", "x", "y", "details", percent_of(F.col("y"), F.col("_matched_total")).alias("percentage")
    )


def query_series_view(
    spark: SparkSession,
    data_dir: str,
    snapshot_id: int = DEFAULT_SNAPSHOT,
    category: str = "outcomes",
    view: str = "satisfaction",
    keyword: str | None = BAR_KEYWORD,
) -> DataFrame:
    """Keyword-matched points of one grouped view, as stored (x is searched, never series)."""
    rows = search(_one_view(spark, data_dir, snapshot_id, category, view), keyword)
    return rows.select("row_idx", "x", "y", "series", "unit", "details")


def view_availability(spark: SparkSession, data_dir: str, keyword: str | None = BAR_KEYWORD) -> DataFrame:
    """Every catalogued view in page order: has data, matched rows, and whether it can be summarised."""
    rows = distinct_rows(view_rows(spark, data_dir))
    counts = rows.groupBy(*VIEW_KEY).agg(
        F.count(F.lit(1)).alias("_n"),
        F.count_if(keyword_match(F.col("x"), keyword)).alias("_matched"),
    )
    catalog = view_catalog(spark, data_dir).select(*VIEW_KEY, "category_pos", "view_pos", "kind")
    joined = catalog.join(counts, VIEW_KEY, "left")
    n_matched = F.coalesce(F.col("_matched"), F.lit(0)).cast("long")
    return joined.select(
        *VIEW_KEY,
        "category_pos",
        "view_pos",
        "kind",
        F.coalesce(F.col("_n") > 0, F.lit(False)).alias("has_data"),
        n_matched.alias("n_matched"),
        ((n_matched > 0) & (F.col("kind") == F.lit(BAR_KIND))).alias("can_summarize"),
    )


def read_views_snapshot_rows(rows: DataFrame, catalog: DataFrame) -> DataFrame:
    """Stored rows with their catalog metadata; rows without a catalog entry are dropped."""
    meta = distinct_catalog(catalog).select(
        *VIEW_KEY,
        "kind",
        "x_name",
        "y_name",
        "series_name",
        "category_pos",
        "view_pos",
        F.coalesce(F.col("detail_columns"), F.array().cast("array<string>")).alias("detail_columns"),
    )
    return distinct_rows(rows).join(meta, VIEW_KEY, "inner")


def read_views_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored views restored with their catalog metadata."""
    return read_views_snapshot_rows(view_rows(spark, data_dir), view_catalog(spark, data_dir))


def answer_requests(requests: DataFrame, rows: DataFrame, catalog: DataFrame) -> DataFrame:
    """Answer view requests: resolve the view, apply the keyword, summarise bar views.

    A NULL or unknown category, or an unknown view, gives no view.  A NULL
    view means the category's first view, and then the keyword is dropped.
    Summaries are computed once per distinct (view, keyword) pair, not per
    request, and joined back, so a popular view is summarised once.
    """
    cat = distinct_catalog(catalog).select(*VIEW_KEY, "view_pos", "kind")
    first = cat.groupBy("snapshot_id", "category").agg(F.min_by("view", F.col("view_pos")).alias("_first"))
    req = requests.select("request_id", "snapshot_id", "category", F.col("view").alias("_asked"), "keyword")
    req = req.dropDuplicates(["request_id"])
    req = req.join(first, ["snapshot_id", "category"], "left")
    req = req.withColumns(
        {
            "_name": F.coalesce(F.col("_asked"), F.col("_first")),
            # A NULL and an empty keyword both match every row, and matching
            # ignores case: one normal form per keyword means fewer pairs to summarise.
            "_kw": F.when(F.col("_asked").isNull() | (F.col("keyword") == F.lit("")), F.lit(None)).otherwise(
                F.lower(F.col("keyword"))
            ),
        }
    )
    req = req.join(
        cat.select("snapshot_id", "category", F.col("view").alias("_name"), "kind", F.col("view").alias("_resolved")),
        ["snapshot_id", "category", "_name"],
        "left",
    )
    # Read twice below (distinct view/keyword pairs, and the answers): once from disk.
    req = materialize(req)
    wanted = req.filter(F.col("_resolved").isNotNull()).select(
        "snapshot_id", "category", F.col("_resolved").alias("view"), "kind", "_kw"
    ).distinct()
    # Keywords find their labels in an index, and only those labels meet the views' values.
    values = distinct_rows(rows).groupBy(*VIEW_KEY, "x", "y").agg(F.count(F.lit(1)).alias("_n"))
    values = materialize(values.join(wanted.select(*VIEW_KEY).distinct(), VIEW_KEY, "left_semi"))
    values = values.withColumn("label", F.lower("x"))
    index = materialize(gram_index(values))
    named = wanted.filter(F.col("_kw").isNotNull()).withColumnRenamed("_kw", "keyword")
    hits = named.join(labels_with(named, index), "keyword").withColumnRenamed("keyword", "_kw")
    matched = values.join(hits, [*VIEW_KEY, "label"]).unionByName(values.join(wanted.filter(F.col("_kw").isNull()), VIEW_KEY))
    is_bar = F.col("kind") == F.lit(BAR_KIND)
    pair = [*VIEW_KEY, "_kw"]
    bars = summarize_histogram(value_histogram(matched.filter(is_bar), pair, "y", F.col("_n")), pair, "y")
    series = matched.filter(~is_bar).groupBy(*pair).agg(F.sum("_n").alias("n_rows"))
    # Fresh names for the keys: the summary shares column lineage with the requests.
    stats = bars.unionByName(series, allowMissingColumns=True).select(
        F.col("snapshot_id").alias("_s_snapshot"),
        F.col("category").alias("_s_category"),
        F.col("view").alias("_s_view"),
        F.col("_kw").alias("_s_kw"),
        *SUMMARY_COLUMNS,
    )
    cond = [
        F.col("snapshot_id") == F.col("_s_snapshot"),
        F.col("category") == F.col("_s_category"),
        F.col("_resolved") == F.col("_s_view"),
        F.col("_kw").eqNullSafe(F.col("_s_kw")),
    ]
    answered = req.join(stats, cond, "left")
    return answered.select(
        "request_id",
        F.col("_resolved").alias("view"),
        "kind",
        F.coalesce(F.col("n_rows"), F.lit(0)).cast("long").alias("n_rows"),
        "total",
        "mean",
        "median",
        "modes",
    )


def serve_view_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Answers to every logged view request."""
    return answer_requests(view_requests(spark, data_dir), view_rows(spark, data_dir), view_catalog(spark, data_dir))


def missed_requests(requests: DataFrame, rows: DataFrame, catalog: DataFrame) -> DataFrame:
    """Per view and keyword as asked for, how many requests found no data, most frequent first.

    Requests without a category only open the start page and are left out.  Keywords are compared in lower case.
    """
    answers = answer_requests(requests, rows, catalog).select("request_id", F.col("view").alias("_found"), "n_rows")
    asked = requests.filter(F.col("category").isNotNull()).dropDuplicates(["request_id"])
    keyword = F.when(F.col("keyword") != "", F.lower("keyword")).alias("keyword")
    missed = F.col("n_rows") == 0
    found = asked.join(answers, "request_id").groupBy("category", "view", keyword).agg(
        F.count(F.lit(1)).alias("n_requests"),
        F.count_if(missed).alias("n_misses"),
        F.count_if(missed & F.col("_found").isNull()).alias("n_no_view"),
        F.max(F.when(missed, F.col("requested_at"))).alias("last_missed"),
    )
    return rank_within(found.filter("n_misses > 0"), [], {"pos": ["-n_misses", "category", "view", "keyword"]})


def missed_searches(spark: SparkSession, data_dir: str) -> DataFrame:
    """What visitors ask for in vain, over all logged requests."""
    return missed_requests(view_requests(spark, data_dir), view_rows(spark, data_dir), view_catalog(spark, data_dir))
