"""Program-by-gender headcount jobs.

``clean_programs`` is the base: every program pivot sheet becomes one row per
program with zero-filled gender counts and a total.  The faculty and program
views, shares and summaries are built on it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark.functions import same_name, title_case, whole_number
from tallyspark.operators.materialize import materialize
from tallyspark.operators.ordered import CHUNK_ROWS, CountBefore, LastSeen, ordered_scan
from tallyspark.operators.ranking import rank_within
from tallyspark.operators.sheets import SHEET_KEY, SheetReader
from tallyspark.operators.stats import summarize
from tallyspark.operators.tidy import (
    component_percents,
    drop_empty_rows,
    drop_subtotals,
    fill_missing,
    percent_of,
    row_total,
    share_within_group,
    split_measures,
)
from tallyspark.plans.layouts import (
    GENDER_MEASURES,
    GRAND_TOTAL,
    PROGRAM_COLUMNS,
    PROGRAM_HEADER_ROW,
    PROGRAM_SHEET,
    SUBTOTAL_MARKER,
)
from tallyspark.sources.tables import sheet_cells

PCT_COLUMNS = ["men_pct", "women_pct", "not_reported_pct"]


def program_reader(cells: DataFrame, chunk_rows: int = CHUNK_ROWS) -> SheetReader:
    """Reader of every program-by-gender sheet."""
    return SheetReader(cells, PROGRAM_SHEET, PROGRAM_HEADER_ROW, PROGRAM_COLUMNS, chunk_rows=chunk_rows)


def program_sheet_rows(cells: DataFrame, chunk_rows: int = CHUNK_ROWS) -> DataFrame:
    """Body rows of every program sheet with raw labels and whole-number measures."""
    rows = program_reader(cells, chunk_rows).rows()
    return rows.withColumns({m: whole_number(F.col(m)) for m in GENDER_MEASURES})


def faculty_filled_rows(cells: DataFrame, chunk_rows: int = CHUNK_ROWS) -> DataFrame:
    """Program rows plus ``faculty_filled``: the last non-null faculty label at
    or above each row of its sheet (labels never cross sheets)."""
    reader = program_reader(cells, chunk_rows)
    rows = reader.rows().withColumns({m: whole_number(F.col(m)) for m in GENDER_MEASURES})
    return ordered_scan(
        rows,
        SHEET_KEY,
        "row_idx",
        [LastSeen("faculty", "faculty_filled")],
        summary_source=reader.column_cells("faculty"),
    )


def clean_program_rows(cells: DataFrame, chunk_rows: int = CHUNK_ROWS) -> DataFrame:
    """Clean program sheets: fill down, drop empty rows, drop subtotals, zero-fill, total.

    The order matters: labels are filled down before subtotals are dropped,
    so an unlabelled row right under a subtotal row goes with it.
    """
    rows = faculty_filled_rows(cells, chunk_rows)
    rows = drop_empty_rows(rows, GENDER_MEASURES)
    rows = drop_subtotals(rows, "faculty_filled", SUBTOTAL_MARKER)
    rows = fill_missing(rows, GENDER_MEASURES)
    rows = row_total(rows, GENDER_MEASURES)
    return rows.select(
        "src",
        "row_idx",
        F.col("faculty_filled").alias("faculty"),
        "program",
        *GENDER_MEASURES,
        "total",
    )


def clean_programs(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per program of every program sheet, with zero-filled counts and a total."""
    return clean_program_rows(sheet_cells(spark, data_dir))


def fill_down(spark: SparkSession, data_dir: str) -> DataFrame:
    """Faculty label carried down through each program sheet's body rows."""
    rows = faculty_filled_rows(sheet_cells(spark, data_dir))
    return rows.select("src", "row_idx", F.col("faculty_filled").alias("faculty"))


def drop_empty_program_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Program body rows with at least one gender measure; zeros stay."""
    rows = drop_empty_rows(program_sheet_rows(sheet_cells(spark, data_dir)), GENDER_MEASURES)
    return rows.select("src", "row_idx", *GENDER_MEASURES)


def fill_missing_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Program body rows with missing gender measures replaced by 0; labels untouched."""
    rows = fill_missing(program_sheet_rows(sheet_cells(spark, data_dir)), GENDER_MEASURES)
    return rows.select("src", "row_idx", "faculty", "program", *GENDER_MEASURES)


def program_row_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each program body row's total of the gender measures, missing counted as 0."""
    rows = row_total(program_sheet_rows(sheet_cells(spark, data_dir)), GENDER_MEASURES)
    return rows.select("src", "row_idx", "total")


def program_component_percents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each program body row's gender percentages of its total."""
    rows = fill_missing(program_sheet_rows(sheet_cells(spark, data_dir)), GENDER_MEASURES)
    rows = component_percents(row_total(rows, GENDER_MEASURES), GENDER_MEASURES)
    return rows.select("src", "row_idx", "total", *PCT_COLUMNS)


def _ranked(df: DataFrame, label: str) -> DataFrame:
    """Ascending ranks of total, men and women within each workbook."""
    ties = [label]
    if "row_idx" in df.columns:
        ties.append("row_idx")
    return rank_within(df, ["src"], {f"{m}_pos": [m, *ties] for m in ("total", "men", "women")})


def faculty_headcount_rows(programs: DataFrame) -> DataFrame:
    """Per workbook and faculty: summed counts, gender percentages and ranks."""
    sums = programs.groupBy("src", "faculty").agg(
        *[F.sum(c).alias(c) for c in ("total", *GENDER_MEASURES)]
    )
    sums = component_percents(sums, GENDER_MEASURES)
    ranked = _ranked(sums, "faculty")
    return ranked.select(
        "src", "faculty", "total", *GENDER_MEASURES, *PCT_COLUMNS, "total_pos", "men_pos", "women_pos"
    )


def faculty_headcounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Faculty headcounts of every workbook with percentages and ranks."""
    return faculty_headcount_rows(clean_programs(spark, data_dir))


def program_headcount_rows(programs: DataFrame) -> DataFrame:
    """Per program row: counts, gender percentages and ranks; names are not merged."""
    rows = component_percents(programs, GENDER_MEASURES)
    ranked = _ranked(rows, "program")
    return ranked.select(
        "src", "row_idx", "program", "total", *GENDER_MEASURES, *PCT_COLUMNS, "total_pos", "men_pos", "women_pos"
    )


def program_headcounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Program headcounts of every workbook with percentages and ranks."""
    return program_headcount_rows(clean_programs(spark, data_dir))


def group_sum(spark: SparkSession, data_dir: str) -> DataFrame:
    """System-wide headcounts per faculty label over all workbooks."""
    programs = clean_programs(spark, data_dir)
    return programs.groupBy("faculty").agg(
        *[F.sum(c).alias(c) for c in ("total", *GENDER_MEASURES)],
        F.count(F.lit(1)).alias("n_programs"),
    )


def share_within_faculty(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each program row's percentage of its faculty's total in the same workbook."""
    programs = materialize(clean_programs(spark, data_dir))
    shared = share_within_group(programs, "total", ["src", "faculty"], "share")
    return shared.select("src", "row_idx", "faculty", "total", "share")


def split_program_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Program rows in long form: one (x, y) row per program and count view."""
    programs = clean_programs(spark, data_dir)
    views = {"total-count": "total", "men-count": "men", "women-count": "women"}
    return split_measures(programs, ["src", "row_idx"], views, x="program")


def title_case_programs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct program label with its Python-style title case."""
    cells = program_reader(sheet_cells(spark, data_dir)).column_cells("program")
    labels = cells.select(F.col("program").alias("label")).filter(F.col("label").isNotNull()).distinct()
    return labels.withColumn("titled", title_case(F.col("label")))


def program_summary_by_faculty(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total, mean, median and modes of program totals per workbook and faculty."""
    programs = clean_programs(spark, data_dir).withColumn("y", F.col("total").cast("double"))
    return summarize(programs, ["src", "faculty"], "y").select(
        "src", "faculty", "n_rows", "total", "mean", "median", "modes"
    )


def program_sums(programs: DataFrame) -> DataFrame:
    """Headcounts of every program over all workbooks.

    Labels that differ only in case or outer spaces name one program.
    """
    sums = programs.withColumn("program", same_name(F.col("program"))).groupBy("program").agg(
        *[F.sum(c).alias(c) for c in ("total", *GENDER_MEASURES)], F.count_distinct("src").alias("n_workbooks")
    )
    return sums.withColumn("women_pct", percent_of(F.col("women"), F.col("total")))


def rank_programs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Programs by headcount over all workbooks, most popular first."""
    ranked = rank_within(program_sums(clean_programs(spark, data_dir)), [], {"pos": ["-total", "program"]})
    return ranked.select("program", "total", *GENDER_MEASURES, "women_pct", "n_workbooks", "pos")


def check_sheet_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every printed subtotal and grand total beside the sum of the program rows it covers.

    A subtotal covers the rows since the total row before it, a grand total the whole sheet.
    """
    rows = faculty_filled_rows(sheet_cells(spark, data_dir))
    is_total = F.coalesce(F.col("faculty").contains(SUBTOTAL_MARKER), F.lit(False))
    counted = F.col("faculty_filled").isNull() | ~F.col("faculty_filled").contains(SUBTOTAL_MARKER)
    rows = materialize(rows.withColumns({"is_total": is_total, "counted": counted}))
    rows = materialize(ordered_scan(rows, SHEET_KEY, "row_idx", [CountBefore("is_total", "section")]))

    def sums(by: list[str], prefix: str) -> DataFrame:
        return rows.filter("counted").groupBy(*by).agg(*[F.sum(m).alias(f"{prefix}_{m}") for m in GENDER_MEASURES])

    totals = rows.filter("is_total").join(sums(["src", "section"], "part"), ["src", "section"], "left").join(sums(["src"], "all"), "src", "left")
    grand = F.col("faculty") == F.lit(GRAND_TOTAL)
    measures = [
        F.struct(
            F.lit(PROGRAM_COLUMNS[m]).alias("measure"),
            F.col(m).alias("printed"),
            F.coalesce(F.when(grand, F.col(f"all_{m}")).otherwise(F.col(f"part_{m}")), F.lit(0)).alias("counted"),
        )
        for m in GENDER_MEASURES
    ]
    long = totals.select("src", "row_idx", F.col("faculty").alias("label"), F.explode(F.array(*measures)).alias("_m"))
    return long.select(
        "src", "row_idx", "_m.measure", "label", "_m.printed", "_m.counted", (F.col("_m.printed") - F.col("_m.counted")).alias("diff")
    )
