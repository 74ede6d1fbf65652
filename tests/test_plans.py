"""Physical plans: no Python evaluation, no funnel into one partition, pushed-down scans."""

from __future__ import annotations

import pytest

from tallyspark.plans.ages import jobs as ages
from tallyspark.plans.intake import jobs as intake
from tallyspark.plans.outcomes import jobs as outcomes
from tallyspark.plans.programs import jobs as programs
from tallyspark.plans.units import jobs as units
from tallyspark.plans.views import build
from tallyspark.plans.views import jobs as views
from tallyspark.plans.workbooks import jobs as workbooks

JOBS = [
    programs.clean_programs, programs.faculty_headcounts, programs.program_headcounts, programs.group_sum,
    programs.share_within_faculty, programs.program_summary_by_faculty, ages.age_distribution, ages.age_summary,
    intake.sentinel_blocks, intake.first_blocks, intake.intake_distribution, intake.intake_growth,
    units.units_distribution, units.percent_to_count, outcomes.outcome_metrics, outcomes.outcome_metric_summary,
    outcomes.parse_percents, views.keyword_search, views.summarize_views, views.sort_by_measure,
    views.serve_view_requests, views.approx_view_median, workbooks.ingest_workbook_sheets,
    workbooks.validate_sheet_headers,
]
PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", JOBS, ids=[j.__name__ for j in JOBS])
def test_plan_stays_distributed_and_in_jvm(spark, small_dir, job):
    plan = _plan(job(spark, small_dir))
    assert "SinglePartition" not in plan
    assert "CartesianProduct" not in plan
    assert not any(node in plan for node in PYTHON_NODES)
    if "BroadcastNestedLoopJoin" in plan:
        # Only the containment test of page text against the small trigger table.
        assert job.__module__.endswith("outcomes.jobs")


def test_scan_is_pruned_and_filtered(spark, small_dir):
    plan = _plan(programs.clean_programs(spark, small_dir))
    assert "PushedFilters: [IsNotNull(sheet), IsNotNull(row_idx), EqualTo(sheet,pivot table by gender)" in plan
    assert "modified_at" not in plan.split("ReadSchema:")[1].split("\n")[0]


def test_built_rows_are_not_shuffled_or_sorted_for_their_metadata(spark, small_dir):
    assert "SortMergeJoin [category#" not in _plan(build.build_views(spark, small_dir))


def test_pages_are_shuffled_before_they_are_sorted(spark, small_dir):
    """Else a task sorts all pages of the part of a file that it reads."""
    for job in (outcomes.outcome_metrics, outcomes.extract_after_anchor, outcomes.parse_numbers, units.units_distribution):
        for step in _plan(job(spark, small_dir)).split("FileScan")[:-1]:
            below = step.rpartition("Exchange hashpartitioning")[2]
            assert "SortAggregate" not in below, job.__name__
