"""Workbook, label, snapshot and refresh jobs checked against reference SQL."""

from __future__ import annotations

import pytest
from compare import assert_same_rows

from tallyspark.plans.outcomes import jobs as outcomes
from tallyspark.plans.programs import jobs as programs
from tallyspark.plans.programs import refresh
from tallyspark.plans.reference_sql import reference_sql
from tallyspark.plans.views import store
from tallyspark.plans.workbooks import jobs as workbooks

CASES = [
    (workbooks.ingest_workbook_sheets, "tallyspark.plans.workbooks", "ingest_workbook_sheets"),
    (workbooks.validate_sheet_headers, "tallyspark.plans.workbooks", "validate_sheet_headers"),
    (outcomes.outcome_metric_summary, "tallyspark.plans.outcomes", "outcome_metric_summary"),
    (outcomes.clean_subjects, "tallyspark.plans.outcomes", "clean_subject"),
    (outcomes.slug_and_label, "tallyspark.plans.outcomes", "slug_and_label"),
    (outcomes.report_table_rows, "tallyspark.plans.outcomes", "table_rows"),
    (programs.title_case_programs, "tallyspark.plans.programs", "title_case"),
    (refresh.incremental_program_refresh, "tallyspark.plans.programs", "incremental_program_refresh"),
    (store.snapshot_round_trip, "tallyspark.plans.views", "snapshot_round_trip"),
]


@pytest.mark.parametrize(("job", "pkg", "sql"), CASES, ids=[c[2] for c in CASES])
def test_job_matches_sql(spark, medium_dir, job, pkg, sql):
    n = assert_same_rows(job(spark, medium_dir), reference_sql(pkg, sql), medium_dir)
    assert n > 0
