"""New-undergraduate intake jobs.

Intake sheets list faculties under fiscal-year labels that appear only on a
block's first row.  A row whose faculty is the sentinel ('Unspecified') ends
a block; the block belongs to the year current at that row.  Subtotal rows
are skipped before anything else, and only the first blocks of a sheet count.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark.functions import whole_number
from tallyspark.operators.materialize import materialize
from tallyspark.operators.ordered import CHUNK_ROWS, CountBefore, LastSeen, NextSeen, ordered_scan
from tallyspark.operators.ranking import rank_within
from tallyspark.operators.sheets import SHEET_KEY, SheetReader
from tallyspark.operators.tidy import drop_subtotals, group_totals, percent_of
from tallyspark.plans.layouts import (
    BLOCK_SENTINEL,
    INTAKE_BLOCKS,
    INTAKE_COLUMNS,
    INTAKE_HEADER_ROW,
    INTAKE_PERIOD,
    INTAKE_SHEET,
    SUBTOTAL_MARKER,
)
from tallyspark.sources.tables import sheet_cells


def intake_reader(cells: DataFrame, chunk_rows: int = CHUNK_ROWS) -> SheetReader:
    """Reader of every intake sheet (header row holds all three intake columns)."""
    return SheetReader(
        cells,
        INTAKE_SHEET,
        INTAKE_HEADER_ROW,
        INTAKE_COLUMNS,
        require=tuple(INTAKE_COLUMNS),
        chunk_rows=chunk_rows,
    )


def intake_sheet_rows(cells: DataFrame, chunk_rows: int = CHUNK_ROWS) -> DataFrame:
    """Body rows with raw fiscal-year and faculty labels and a whole-number count."""
    rows = intake_reader(cells, chunk_rows).rows()
    return rows.withColumn("count", whole_number(F.col("count")))


def dated_rows(cells: DataFrame, marker: str = SUBTOTAL_MARKER, chunk_rows: int = CHUNK_ROWS) -> DataFrame:
    """Body rows without subtotals, with ``year``: the last fiscal-year label at or above each row."""
    reader = intake_reader(cells, chunk_rows)
    rows = drop_subtotals(reader.rows(), "fiscal_year", marker).withColumn("count", whole_number(F.col("count")))
    # A subtotal row is skipped, so its label never becomes the carried year.
    label = F.col("fiscal_year")
    labels = reader.column_cells("fiscal_year").withColumn("fiscal_year", F.when(~label.contains(marker), label))
    return ordered_scan(rows, SHEET_KEY, "row_idx", [LastSeen("fiscal_year", "year")], summary_source=labels)


def intake_blocks(
    cells: DataFrame,
    sentinel: str = BLOCK_SENTINEL,
    marker: str = SUBTOTAL_MARKER,
    chunk_rows: int = CHUNK_ROWS,
) -> DataFrame:
    """Every non-subtotal body row with its block number and block year.

    Columns added: ``year`` (carried fiscal year, '' before any label),
    ``is_end`` (the row is a sentinel), ``block`` (0-based: sentinels before
    the row) and ``block_year`` (the year at the sentinel that ends the
    row's block; NULL for rows after the last sentinel).
    """
    rows = dated_rows(cells, marker, chunk_rows)
    rows = rows.withColumns(
        {
            "year": F.coalesce(F.col("year"), F.lit("")),
            "is_end": F.coalesce(F.col("faculty") == F.lit(sentinel), F.lit(False)),
        }
    )
    # The second scan summarises these rows and joins back to them: read them once.
    rows = materialize(rows.withColumn("end_year", F.when(F.col("is_end"), F.col("year"))))
    rows = ordered_scan(
        rows,
        SHEET_KEY,
        "row_idx",
        [CountBefore("is_end", "block"), NextSeen("end_year", "block_year")],
    )
    return rows.withColumn("block", F.col("block").cast("int"))


def block_rows(blocks: DataFrame) -> DataFrame:
    """Rows inside ended blocks: sentinels and the unended tail are dropped."""
    return blocks.filter(~F.col("is_end") & F.col("block_year").isNotNull())


def first_block_rows(blocks: DataFrame, n: int = INTAKE_BLOCKS) -> DataFrame:
    """Rows of each sheet's first ``n`` ended blocks."""
    return block_rows(blocks).filter(F.col("block") < F.lit(n))


def drop_intake_subtotals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Intake body rows whose own fiscal-year label is not a subtotal."""
    rows = drop_subtotals(intake_sheet_rows(sheet_cells(spark, data_dir)), "fiscal_year", SUBTOTAL_MARKER)
    return rows.select("src", "row_idx", "fiscal_year", "faculty", "count")


def _year_before(year: Column) -> Column:
    """'2023/24' for '2024/25'; NULL for any other text."""
    start = F.regexp_extract(year, r"^(\d{4})/\d{2}$", 1).try_cast("int")
    before = F.format_string("%04d/%02d", start - 1, F.pmod(start, F.lit(100)))
    after = F.format_string("%04d/%02d", start, F.pmod(start + 1, F.lit(100)))
    return F.when(year == after, before)


def yearly_intake(cells: DataFrame) -> DataFrame:
    """New undergraduates per workbook, faculty and fiscal year."""
    rows = dated_rows(cells)
    rows = rows.filter(F.col("year").isNotNull() & (F.col("faculty") != F.lit(BLOCK_SENTINEL)))
    return rows.groupBy("src", "faculty", F.col("year").alias("fiscal_year")).agg(F.sum("count").alias("count"))


def intake_yearly_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each faculty's new undergraduates per fiscal year beside those of the year before."""
    counts = materialize(yearly_intake(sheet_cells(spark, data_dir)))
    earlier = counts.select("src", "faculty", F.col("fiscal_year").alias("_before"), F.col("count").alias("previous"))
    both = counts.withColumn("_before", _year_before(F.col("fiscal_year"))).join(earlier, ["src", "faculty", "_before"], "left")
    both = both.withColumn("change", F.col("count") - F.col("previous"))
    return both.select(
        "src", "faculty", "fiscal_year", "count", "previous", "change", percent_of(F.col("change"), F.col("previous")).alias("change_pct")
    )


def select_period(spark: SparkSession, data_dir: str, period: str = INTAKE_PERIOD) -> DataFrame:
    """Intake rows whose carried-down fiscal year contains ``period`` (subtotals kept)."""
    reader = intake_reader(sheet_cells(spark, data_dir))
    rows = reader.rows().withColumn("count", whole_number(F.col("count")))
    rows = ordered_scan(
        rows, SHEET_KEY, "row_idx", [LastSeen("fiscal_year", "year")], summary_source=reader.column_cells("fiscal_year")
    )
    rows = rows.withColumn("year", F.coalesce(F.col("year"), F.lit("")))
    return rows.filter(F.col("year").contains(period)).select(
        "src", "row_idx", F.col("year").alias("fiscal_year"), "faculty", "count"
    )


def sentinel_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every intake row inside an ended block, with its block number and year."""
    rows = block_rows(intake_blocks(sheet_cells(spark, data_dir)))
    return rows.select("src", "row_idx", "block", F.col("block_year").alias("fiscal_year"), "faculty", "count")


def first_blocks(spark: SparkSession, data_dir: str, n: int = INTAKE_BLOCKS) -> DataFrame:
    """Each intake sheet's first ``n`` ended blocks with their year and row count."""
    blocks = materialize(intake_blocks(sheet_cells(spark, data_dir)))
    ends = blocks.filter(F.col("is_end") & (F.col("block") < F.lit(n))).select(
        "src", "block", F.col("year").alias("fiscal_year")
    )
    sizes = first_block_rows(blocks, n).groupBy("src", "block").agg(F.count(F.lit(1)).alias("n_rows"))
    return ends.join(sizes, ["src", "block"], "left").select(
        "src", "block", "fiscal_year", F.coalesce(F.col("n_rows"), F.lit(0)).cast("long").alias("n_rows")
    )


def intake_distribution_rows(cells: DataFrame, period: str = INTAKE_PERIOD, n_blocks: int = INTAKE_BLOCKS) -> DataFrame:
    """New undergraduates by faculty for one fiscal year, ranked by count within each workbook."""
    return distribution_from_blocks(intake_blocks(cells), period, n_blocks)


def distribution_from_blocks(blocks: DataFrame, period: str = INTAKE_PERIOD, n_blocks: int = INTAKE_BLOCKS) -> DataFrame:
    """``intake_distribution_rows`` from already computed ``intake_blocks``."""
    rows = first_block_rows(blocks, n_blocks).filter(F.col("block_year").contains(period))
    order = ["count", "faculty", "row_idx"]
    ranked = rank_within(rows, ["src"], {"pos": order})
    return ranked.select("src", "row_idx", "faculty", "count", "pos")


def intake_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """New undergraduates by faculty for the selected fiscal year, from every intake sheet."""
    return intake_distribution_rows(sheet_cells(spark, data_dir))


def intake_growth_rows(cells: DataFrame, n_blocks: int = INTAKE_BLOCKS) -> DataFrame:
    """Rows of the first blocks with each faculty's percent of its year's total."""
    return growth_from_blocks(intake_blocks(cells), n_blocks)


def growth_from_blocks(blocks: DataFrame, n_blocks: int = INTAKE_BLOCKS) -> DataFrame:
    """``intake_growth_rows`` from already computed ``intake_blocks``."""
    rows = first_block_rows(blocks, n_blocks)
    rows = materialize(rows.drop("fiscal_year").withColumnRenamed("block_year", "fiscal_year"))
    rows = group_totals(rows, ["src", "fiscal_year"], "count", "_year_total")
    return rows.select(
        "src",
        "row_idx",
        "fiscal_year",
        "faculty",
        "count",
        percent_of(F.col("count"), F.col("_year_total")).alias("percent"),
    )


def intake_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """New undergraduates by fiscal year and faculty across the first ten year blocks."""
    return intake_growth_rows(sheet_cells(spark, data_dir))


def project_roles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Intake growth rows laid out as view rows: x = year, y = count, series = faculty."""
    growth = intake_growth(spark, data_dir)
    return growth.select(
        "src",
        "row_idx",
        F.col("fiscal_year").alias("x"),
        F.col("count").cast("double").alias("y"),
        F.col("faculty").alias("series"),
        F.create_map(F.lit("percent"), F.col("percent")).alias("details"),
    )
