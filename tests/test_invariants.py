"""Laws that hold whatever the data: input order, grouping sums, rounding."""

from __future__ import annotations

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tallyspark.functions import round2, two_decimals
from tallyspark.plans.intake.jobs import intake_growth_rows
from tallyspark.plans.programs.jobs import clean_program_rows, faculty_headcount_rows
from tallyspark.sources.tables import sheet_cells


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_input_order_and_partitioning_do_not_matter(spark, small_dir):
    cells = sheet_cells(spark, small_dir)
    shuffled = cells.orderBy(F.rand(5)).repartition(13)
    assert _rows(clean_program_rows(cells)) == _rows(clean_program_rows(shuffled))
    assert _rows(intake_growth_rows(cells)) == _rows(intake_growth_rows(shuffled))


def test_faculty_sums_equal_program_sums(spark, medium_dir):
    programs = clean_program_rows(sheet_cells(spark, medium_dir))
    fac = faculty_headcount_rows(programs).groupBy("src").agg(*[F.sum(c).alias(c) for c in ("total", "men", "women", "not_reported")])
    prog = programs.groupBy("src").agg(*[F.sum(c).alias(c) for c in ("total", "men", "women", "not_reported")])
    assert _rows(fac) == _rows(prog)


@settings(max_examples=40, deadline=None)
@given(st.lists(st.floats(min_value=-1e6, max_value=1e6, allow_nan=False), min_size=1, max_size=30))
def test_round2_and_text_match_numpy_and_printf(spark, xs):
    df = spark.createDataFrame([(x,) for x in xs], "v double")
    got = df.select(round2(F.col("v")).alias("r"), two_decimals(F.col("v")).alias("t")).collect()
    for x, r in zip(xs, got, strict=True):
        assert r.r == float(np.round(x, 2))
        assert r.t == "%.2f" % x
