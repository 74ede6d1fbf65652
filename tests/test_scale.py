"""A large generated sheet spans several chunks at the default chunk size and
still gives the single-window answer."""

from __future__ import annotations

import datetime
import tempfile

from compare import assert_same_rows
from pyspark.sql import functions as F

from tallyspark.operators.ordered import CHUNK_ROWS
from tallyspark.plans.programs.jobs import clean_program_rows
from tallyspark.plans.reference_sql import reference_sql

ROWS = 2 * CHUNK_ROWS + 7_000


def _big_sheet(spark):
    """Made-up cells of one system-wide program sheet with ROWS body rows.

    Faculty labels start a block every 40 rows, a subtotal row closes every
    seventh block, some measures are missing or stored as floats.
    """
    src, sheet, when = "sys/all.xlsx", "pivot table by gender", datetime.datetime(2024, 1, 1)
    header = spark.createDataFrame(
        [(src, sheet, 11, i, h, "text", when) for i, h in enumerate(["Faculty", "Program", "Men", "Women", "Not reported"])],
        "src string, sheet string, row_idx long, col_idx int, value string, kind string, modified_at timestamp",
    )
    r = spark.range(12, 12 + ROWS).withColumnRenamed("id", "row_idx")
    block = F.floor(F.col("row_idx") / 40)
    faculty = (
        F.when((F.col("row_idx") % 40 == 39) & (block % 7 == 6), F.concat(F.lit("F"), block.cast("string"), F.lit(" Total")))
        .when(F.col("row_idx") % 40 == 0, F.concat(F.lit("F"), block.cast("string")))
    )
    cells = r.select(
        "row_idx",
        F.array(
            F.struct(F.lit(0).alias("c"), faculty.alias("v"), F.lit("text").alias("k")),
            F.struct(F.lit(1).alias("c"), F.concat(F.lit("P"), (F.col("row_idx") % 997).cast("string")).alias("v"), F.lit("text").alias("k")),
            F.struct(F.lit(2).alias("c"), F.when(F.col("row_idx") % 13 != 0, (F.col("row_idx") % 7).cast("string")).alias("v"), F.lit("int").alias("k")),
            F.struct(F.lit(3).alias("c"), F.concat((F.col("row_idx") % 11).cast("string"), F.lit(".0")).alias("v"), F.lit("float").alias("k")),
            F.struct(F.lit(4).alias("c"), F.when(F.col("row_idx") % 5 == 0, (F.col("row_idx") % 3).cast("string")).alias("v"), F.lit("int").alias("k")),
        ).alias("cs"),
    ).select("row_idx", F.explode("cs").alias("cell")).filter(F.col("cell.v").isNotNull())
    body = cells.select(
        F.lit(src).alias("src"), F.lit(sheet).alias("sheet"), "row_idx", F.col("cell.c").alias("col_idx"),
        F.col("cell.v").alias("value"), F.col("cell.k").alias("kind"), F.lit(when).alias("modified_at"),
    )
    return header.unionByName(body)


def test_large_sheet_matches_single_window(spark):
    folder = tempfile.mkdtemp(prefix="run-bigsheet-")
    _big_sheet(spark).repartition(16).write.parquet(f"{folder}/sheet_cells.parquet")
    cells = spark.read.parquet(f"{folder}/sheet_cells.parquet")
    n = assert_same_rows(
        clean_program_rows(cells), reference_sql("tallyspark.plans.programs", "clean_programs"), folder
    )
    assert n > 200_000


def test_view_with_millions_of_values(spark):
    from compare import duckdb_rows

    from tallyspark.operators.stats import summarize

    n = 2_100_000
    # Made-up values: one hot view with n distinct values plus a few repeats, and a small view.
    hot = spark.range(n).select(F.lit("hot").alias("view"), (F.col("id") * 0.5).alias("y"))
    extra = spark.createDataFrame([("hot", 7.0), ("hot", 7.0), ("hot", None), ("small", 1.0), ("small", 1.0)], "view string, y double")
    folder = tempfile.mkdtemp(prefix="run-bigview-")
    hot.unionByName(extra).repartition(8).write.parquet(f"{folder}/view_rows.parquet")
    rows = spark.read.parquet(f"{folder}/view_rows.parquet")
    got = {r.view: (r.n_rows, r.total, r.mean, r.median, r.modes) for r in summarize(rows, ["view"], "y").collect()}
    _, want = duckdb_rows(
        "SELECT view, count(*), round_even(sum(y) * 100, 0) / 100, round_even(avg(y) * 100, 0) / 100, "
        "round_even(median(y) * 100, 0) / 100 FROM view_rows GROUP BY view",
        folder,
    )
    for view, count, total, mean, median in want:
        assert got[view][:4] == (count, total, mean, median)
    assert got["hot"][4] == "7.00"
    assert got["small"][4] == "1.00"


def test_rank_of_a_hot_group(spark):
    from compare import duckdb_rows

    from tallyspark.operators.ranking import rank_within

    n = 2_100_000
    # Made-up rows: one hot group with many ties on y, and a small group.
    hot = spark.range(n).select(F.lit("hot").alias("g"), F.col("id").alias("row_idx"), (F.col("id") % 1000).cast("double").alias("y"))
    small = spark.createDataFrame([("small", 1, 2.0), ("small", 2, None)], "g string, row_idx long, y double")
    folder = tempfile.mkdtemp(prefix="run-bigrank-")
    hot.unionByName(small).repartition(8).write.parquet(f"{folder}/view_rows.parquet")
    rows = spark.read.parquet(f"{folder}/view_rows.parquet")
    order = ["y", "row_idx"]
    ranked = rank_within(rows, ["g"], {"pos": order})
    got = {
        r.g: (r.n, r.lo, r.hi, r.check)
        for r in ranked.groupBy("g").agg(
            F.count("*").alias("n"), F.min("pos").alias("lo"), F.max("pos").alias("hi"),
            F.sum(F.col("pos").cast("long") * (F.col("row_idx") % 9973)).alias("check"),
        ).collect()
    }
    _, want = duckdb_rows(
        "SELECT g, count(*), min(pos), max(pos), sum(pos * (row_idx % 9973)) FROM ("
        "SELECT g, row_idx, row_number() OVER (PARTITION BY g ORDER BY y NULLS LAST, row_idx) AS pos FROM view_rows"
        ") GROUP BY g",
        folder,
    )
    assert got == {g: (c, lo, hi, int(s)) for g, c, lo, hi, s in want}


def test_large_intake_sheet_blocks_match_single_window(spark):
    from tallyspark.plans.intake.jobs import block_rows, intake_blocks

    src, sheet, when = "sys/intake.xlsx", "pivot table", datetime.datetime(2024, 1, 1)
    header = spark.createDataFrame(
        [(src, sheet, 8, i, h, "text", when) for i, h in enumerate(["Fiscal Year", "Faculty", " Grand Total"])],
        "src string, sheet string, row_idx long, col_idx int, value string, kind string, modified_at timestamp",
    )
    r = spark.range(9, 9 + ROWS).withColumnRenamed("id", "row_idx")
    # Made-up layout: a year label every 500 rows, a sentinel every 61 rows,
    # a subtotal row every 1000 rows; blocks cross chunk borders.
    year = F.when(F.col("row_idx") % 500 == 9, F.concat(F.lit("Y"), (F.col("row_idx") / 500).cast("long").cast("string")))
    year = F.when(F.col("row_idx") % 1000 == 999, F.lit("Y Total")).otherwise(year)
    faculty = F.when(F.col("row_idx") % 61 == 60, F.lit("Unspecified")).otherwise(F.concat(F.lit("F"), (F.col("row_idx") % 7).cast("string")))
    cells = r.select(
        "row_idx",
        F.array(
            F.struct(F.lit(0).alias("c"), year.alias("v")),
            F.struct(F.lit(1).alias("c"), faculty.alias("v")),
            F.struct(F.lit(2).alias("c"), (F.col("row_idx") % 97).cast("string").alias("v")),
        ).alias("cs"),
    ).select("row_idx", F.explode("cs").alias("cell")).filter(F.col("cell.v").isNotNull())
    body = cells.select(
        F.lit(src).alias("src"), F.lit(sheet).alias("sheet"), "row_idx", F.col("cell.c").alias("col_idx"),
        F.col("cell.v").alias("value"), F.lit("text").alias("kind"), F.lit(when).alias("modified_at"),
    )
    folder = tempfile.mkdtemp(prefix="run-bigintake-")
    header.unionByName(body).repartition(16).write.parquet(f"{folder}/sheet_cells.parquet")
    cells = spark.read.parquet(f"{folder}/sheet_cells.parquet")
    rows = block_rows(intake_blocks(cells)).select(
        "src", "row_idx", "block", F.col("block_year").alias("fiscal_year"), "faculty", "count"
    )
    n = assert_same_rows(rows, reference_sql("tallyspark.plans.intake", "sentinel_blocks"), folder)
    assert n > 200_000
