"""Stored-view jobs checked against their reference SQL on stored tables."""

from __future__ import annotations

import pytest
from compare import assert_same_rows, duckdb_rows

from tallyspark.plans.reference_sql import reference_sql
from tallyspark.plans.views import jobs as views

V = "tallyspark.plans.views"

CASES = [
    (views.keyword_search, "keyword_search"),
    (views.stat_total, "stat_total"),
    (views.stat_mean, "stat_mean"),
    (views.stat_median, "stat_median"),
    (views.stat_modes, "stat_modes"),
    (views.summarize_views, "summarize_views"),
    (views.share_of_total, "share_of_total"),
    (views.sort_by_measure, "sort_by_measure"),
    (views.round_values, "round2"),
    (views.select_view, "select_view"),
    (views.query_bar_view, "query_bar_view"),
    (views.query_series_view, "query_series_view"),
    (views.view_availability, "view_availability"),
    (views.read_views_snapshot, "read_views_snapshot"),
    (views.serve_view_requests, "serve_view_requests"),
]


@pytest.mark.parametrize(("job", "sql"), CASES, ids=[c[1] for c in CASES])
def test_view_job_matches_sql(spark, medium_dir, job, sql):
    assert_same_rows(job(spark, medium_dir), reference_sql(V, sql), medium_dir)


def test_approx_median_within_rank_error(spark, medium_dir):
    got = {tuple(r[:3]): (r["n"], r["approx_median"]) for r in views.approx_view_median(spark, medium_dir).collect()}
    _, rows = duckdb_rows(
        "SELECT snapshot_id, category, view, list_sort(list(y) FILTER (WHERE y IS NOT NULL)) "
        "FROM (SELECT DISTINCT ON (snapshot_id, category, view, row_idx) * FROM view_rows) GROUP BY ALL",
        medium_dir,
    )
    assert len(got) == len(rows)
    for snap, cat, view, ys in rows:
        n, med = got[(snap, cat, view)]
        assert n == len(ys)
        if not ys:
            assert med is None
            continue
        middle = (n + 1) / 2
        # Some rank holding the returned value lies within 1% of n (at least one rank) of the middle.
        ranks = [i + 1 for i, v in enumerate(ys) if v == med]
        assert ranks and min(abs(r - middle) for r in ranks) <= max(0.01 * n, 1.0)
