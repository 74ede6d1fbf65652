"""Units and outcome report jobs checked against their reference SQL."""

from __future__ import annotations

import pytest
from compare import assert_same_rows

from tallyspark.plans.outcomes import jobs as outcomes
from tallyspark.plans.reference_sql import reference_sql
from tallyspark.plans.units import jobs as units

U = "tallyspark.plans.units"
O = "tallyspark.plans.outcomes"

CASES = [
    (units.stride_cells, U, "stride_cells"),
    (units.label_by_position, U, "label_by_position"),
    (units.percent_to_count, U, "percent_to_count"),
    (units.units_distribution, U, "units_distribution"),
    (outcomes.first_trigger_page, O, "first_trigger_page"),
    (outcomes.extract_after_anchor, O, "extract_after_anchor"),
    (outcomes.attach_subject, O, "attach_subject"),
    (outcomes.outcome_metrics, O, "outcome_metrics"),
    (outcomes.combine_extracts, O, "combine_extracts"),
    (outcomes.parse_numbers, O, "parse_number"),
    (outcomes.parse_percents, O, "parse_percent"),
    (outcomes.trim_labels, O, "trim_label"),
    (outcomes.line_after_marker, O, "line_after"),
]


@pytest.mark.parametrize(("job", "pkg", "sql"), CASES, ids=[c[2] for c in CASES])
def test_report_job_matches_sql(spark, medium_dir, job, pkg, sql):
    n = assert_same_rows(job(spark, medium_dir), reference_sql(pkg, sql), medium_dir)
    assert n > 0
