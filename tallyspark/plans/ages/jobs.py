"""Age-distribution jobs: headcount by single year of age for one census year."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyspark.functions import round2, whole_number
from tallyspark.operators.ordered import CHUNK_ROWS
from tallyspark.operators.sheets import SheetReader
from tallyspark.operators.stats import summarize
from tallyspark.plans.layouts import AGE_HEADER_ROW, AGE_LABEL, AGE_SHEET, CENSUS_YEAR, MAX_AGE
from tallyspark.sources.tables import sheet_cells


def age_reader(cells: DataFrame, year: str = CENSUS_YEAR, chunk_rows: int = CHUNK_ROWS) -> SheetReader:
    """Reader of every age sheet (``Age`` in column 0 of the header row)."""
    return SheetReader(
        cells,
        AGE_SHEET,
        AGE_HEADER_ROW,
        {"age": AGE_LABEL, "count": year},
        require=("age",),
        at_first_col="age",
        chunk_rows=chunk_rows,
    )


def age_sheet_rows(cells: DataFrame, year: str = CENSUS_YEAR, chunk_rows: int = CHUNK_ROWS) -> DataFrame:
    """Body rows of every age sheet: the age cell's text and kind and the count cell under ``year``."""
    return age_reader(cells, year, chunk_rows).rows(kinds=("age",))


def keep_integer_ages(rows: DataFrame, max_value: int = MAX_AGE) -> DataFrame:
    """Rows whose age cell is a whole number of kind 'int' no greater than ``max_value``.

    Each cell is judged by its own kind, so text '20', float '20.5',
    'Unknown' and 'Grand Total' rows go.  There is no lower bound.
    """
    age = whole_number(F.col("age"))
    return rows.filter((F.col("age_kind") == F.lit("int")) & (age <= F.lit(max_value))).withColumn("age", age)


def age_distribution_rows(cells: DataFrame, year: str = CENSUS_YEAR, max_age: int = MAX_AGE) -> DataFrame:
    """One row per kept age: ``src, row_idx, age, count`` (missing counts are 0)."""
    rows = keep_integer_ages(age_sheet_rows(cells, year), max_age)
    return rows.select(
        "src", "row_idx", "age", F.coalesce(whole_number(F.col("count")), F.lit(0)).alias("count")
    )


def keep_integer_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Age-sheet rows with a whole-number age of kind int up to 90."""
    return keep_integer_ages(age_sheet_rows(sheet_cells(spark, data_dir))).select("src", "row_idx", "age")


def age_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Headcount by single year of age for the census year, from every age sheet."""
    return age_distribution_rows(sheet_cells(spark, data_dir))


def age_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per age workbook: total, mean, median and modes of the per-age headcounts."""
    cells = sheet_cells(spark, data_dir)
    ages = age_distribution_rows(cells).withColumn("y", F.col("count").cast("double"))
    return summarize(ages, ["src"], "y").select("src", "n_rows", "total", "mean", "median", "modes")


def age_year_rows(cells: DataFrame, max_age: int = MAX_AGE) -> DataFrame:
    """Students by src, census year and age; a year without a kept age row has one row with a null age."""
    ages = keep_integer_ages(age_sheet_rows(cells), max_age).select("src", "sheet", "row_idx", "age")
    sheets = age_reader(cells, CENSUS_YEAR, CHUNK_ROWS).header.select("src", "sheet")
    own = cells.filter((F.col("sheet") == AGE_SHEET) & (F.col("row_idx") >= AGE_HEADER_ROW)).select("src", "sheet", "row_idx", "col_idx", "value")
    header = own.filter((F.col("row_idx") == AGE_HEADER_ROW) & F.col("value").rlike(r"^[0-9]{4}\z"))
    years = header.join(sheets, ["src", "sheet"]).select("src", "sheet", "col_idx", F.col("value").cast("int").alias("year")).distinct()
    counts = own.filter(F.col("row_idx") > AGE_HEADER_ROW).distinct().join(ages, ["src", "sheet", "row_idx"])
    counts = counts.select("src", "sheet", "col_idx", "age", whole_number(F.col("value")).alias("n"))
    # Ages of a sheet stand in every year's column, also where the cell is missing.
    every = years.join(ages.select("src", "sheet", "age").distinct(), ["src", "sheet"], "left").withColumn("n", F.lit(0).cast("long"))
    counted = years.join(counts, ["src", "sheet", "col_idx"])
    both = every.select("src", "year", "age", "n").unionAll(counted.select("src", "year", "age", "n"))
    return both.groupBy("src", "year", "age").agg(F.coalesce(F.sum("n"), F.lit(0)).alias("n"))


def age_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of students, their mean age and median age in every age workbook and census year.

    The median is the lowest age such that at least half of the students are of that age or younger.
    """
    rows = age_year_rows(sheet_cells(spark, data_dir))
    year = Window.partitionBy("src", "year")  # one row for each age
    ranked = rows.withColumns({"upto": F.sum("n").over(year.orderBy("age")), "students": F.sum("n").over(year)})
    some = F.col("students") > 0
    return ranked.groupBy("src", "year", "students").agg(
        F.when(some, round2(F.sum(F.col("age") * F.col("n")) / F.col("students"))).alias("mean_age"),
        F.when(some, F.min(F.when(F.col("upto") * 2 >= F.col("students"), F.col("age")))).alias("median_age"),
    )
