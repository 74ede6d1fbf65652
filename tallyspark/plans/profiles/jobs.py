"""Profiles of faculties and programs, joined from several kinds of sheets and reports.

Each source is summed per name first, so that only one row a name is joined, however many
rows the largest faculty or program has.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark.functions import same_name
from tallyspark.operators.ranking import rank_within
from tallyspark.operators.tidy import percent_of
from tallyspark.plans.intake.jobs import yearly_intake
from tallyspark.plans.layouts import INTAKE_PERIOD
from tallyspark.plans.outcomes.jobs import outcome_metrics, subject_outcomes
from tallyspark.plans.programs.jobs import clean_programs, program_sums
from tallyspark.sources.tables import sheet_cells


def faculty_profiles(programs: DataFrame, intake: DataFrame, period: str = INTAKE_PERIOD) -> DataFrame:
    """Headcounts, gender skew and new students of every faculty, most skewed first.

    ``programs`` are cleaned program rows, ``intake`` new students by workbook, faculty and
    fiscal year.  ``skew`` is positive where men prevail.  A faculty found in one source only
    has nulls for the other.
    """
    sizes = programs.select(same_name(F.col("faculty")).alias("faculty"), "total", "men", "women")
    new = intake.filter(F.col("fiscal_year") == F.lit(period)).select(same_name(F.col("faculty")).alias("faculty"), F.col("count").alias("new_students"))
    both = sizes.unionByName(new, allowMissingColumns=True).groupBy("faculty")
    sums = both.agg(*(F.sum(c).alias(c) for c in ("total", "men", "women", "new_students")))
    shares = sums.withColumns(
        {"women_pct": percent_of(F.col("women"), F.col("total")), "skew": percent_of(F.col("men") - F.col("women"), F.col("total"))}
    )
    ranked = rank_within(shares, [], {"skew_pos": ["-abs(skew)", "faculty"]})
    return ranked.select("faculty", "total", "men", "women", "women_pct", "skew", "new_students", "skew_pos")


def profile_faculties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profiles of all faculties over all workbooks."""
    return faculty_profiles(clean_programs(spark, data_dir), yearly_intake(sheet_cells(spark, data_dir)))


def programs_with_outcomes(programs: DataFrame, metrics: DataFrame) -> DataFrame:
    """Size and gender split of every program beside the outcomes of the subject with its name.

    Programs without outcomes and subjects without a program stay, with nulls for what is missing.
    """
    outcomes = subject_outcomes(metrics.withColumn("subject", same_name(F.col("subject")))).withColumnRenamed("subject", "program")
    sizes = program_sums(programs).select("program", "total", "women_pct", "n_workbooks")
    return sizes.join(outcomes, "program", "full")


def match_programs_to_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """All programs and what became of their graduates."""
    return programs_with_outcomes(clean_programs(spark, data_dir), outcome_metrics(spark, data_dir))
