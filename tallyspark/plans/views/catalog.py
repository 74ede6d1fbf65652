"""Catalog of the published views: categories, titles, kinds and page order.

These labels are what the published dashboard shows, so they are kept
exactly.  Outcome views take their axis and series names from the
extraction specs; the order of the seven outcome metrics is fixed here.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

PCT_DETAILS = ["Men percentage", "Women percentage", "Not reported percentage"]

# (category, category title, category position)
CATEGORIES = [
    ("faculty", "Headcounts by Faculty", 0),
    ("programs", "Headcounts by Programs", 1),
    ("age", "Headcounts by Age", 2),
    ("new", "New Headcounts by Faculty", 3),
    ("units", "Units Enrolled by Season", 4),
    ("outcomes", "Outcomes by Concentration", 5),
]

# (category, view, view position, label, title, kind, x name, y name, series name, detail columns)
VIEWS = [
    ("faculty", "total-count", 0, "Total Count", "Total Count by Faculty", "bar", "Faculty", "Total", None, PCT_DETAILS),
    ("faculty", "men-count", 1, "Men Count", "Men Count by Faculty", "bar", "Faculty", "Men", None, []),
    ("faculty", "women-count", 2, "Women Count", "Women Count by Faculty", "bar", "Faculty", "Women", None, []),
    ("programs", "total-count", 0, "Total Count", "Total Count by Program", "bar", "Program", "Total", None, PCT_DETAILS),
    ("programs", "men-count", 1, "Men Count", "Men Count by Program", "bar", "Program", "Men", None, []),
    ("programs", "women-count", 2, "Women Count", "Women Count by Program", "bar", "Program", "Women", None, []),
    ("age", "age-count", 0, "Age Distribution", "Total Count by Age", "bar", "Age", "Count", None, []),
    ("new", "new-count", 0, "New Distribution", "New Undergraduates by Faculty", "bar", "Faculty", "New Undergraduates Count", None, []),
    ("new", "new-growth", 1, "New Growth", "Growth of New Undergraduates by Faculty", "grouped_bar", "Fiscal Year", "New Undergraduates Count", "Faculty", ["percent"]),
    ("units", "summer-units", 0, "Summer Units", "Units Taken Distribution", "bar", "Units", "Count", None, []),
    ("units", "fall-units", 1, "Fall Units", "Units Taken Distribution", "bar", "Units", "Count", None, []),
    ("units", "spring-units", 2, "Spring Units", "Units Taken Distribution", "bar", "Units", "Count", None, []),
]

# The outcome metrics in page order; their labels come from the metric name
# and their titles read '<label> Across Concentrations'.
OUTCOME_VIEWS = ["response-count", "satisfaction", "usefulness", "regret", "employment-rate", "job-relation", "income"]
OUTCOME_X_NAME = "Concentration"
OUTCOME_TITLE_SUFFIX = " Across Concentrations"

CATALOG_SCHEMA = T.StructType(
    [
        T.StructField("category", T.StringType(), False),
        T.StructField("category_title", T.StringType(), False),
        T.StructField("category_pos", T.IntegerType(), False),
        T.StructField("view", T.StringType(), False),
        T.StructField("view_pos", T.IntegerType(), False),
        T.StructField("label", T.StringType(), False),
        T.StructField("title", T.StringType(), False),
        T.StructField("kind", T.StringType(), False),
        T.StructField("x_name", T.StringType(), False),
        T.StructField("y_name", T.StringType(), False),
        T.StructField("series_name", T.StringType(), True),
        T.StructField("detail_columns", T.ArrayType(T.StringType()), True),
    ]
)


def sheet_view_catalog(spark: SparkSession) -> DataFrame:
    """Catalog rows of the 12 views built from workbooks and units reports."""
    titles = {c: (t, p) for c, t, p in CATEGORIES}
    rows = [
        (cat, titles[cat][0], titles[cat][1], view, pos, label, title, kind, x, y, series, details)
        for cat, view, pos, label, title, kind, x, y, series, details in VIEWS
    ]
    return spark.createDataFrame(rows, CATALOG_SCHEMA)
