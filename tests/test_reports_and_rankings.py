"""Worked examples of jobs that compare, rank and check; all labels and numbers are made up for the tests."""

from __future__ import annotations

import tempfile

import pytest
from fixtures import INTAKE_HEADER, INTAKE_ROWS, PAGE_SCHEMA, PROGRAM_HEADER, PROGRAM_ROWS, WHEN, sheet_cells

from tallyspark.plans.intake.jobs import intake_yearly_change
from tallyspark.plans.outcomes.jobs import audit_outcome_reports, compare_subjects
from tallyspark.plans.programs.jobs import check_sheet_totals, rank_programs


def _stored(**tables) -> str:
    folder = tempfile.mkdtemp(prefix="run-examples-")
    for name, table in tables.items():
        table.write.parquet(f"{folder}/{name}.parquet")
    return folder


def _program_sheet(spark, src, rows):
    return sheet_cells(spark, src, "pivot table by gender", 11, PROGRAM_HEADER, rows)


def test_rank_programs_unites_labels(spark):
    cells = _program_sheet(spark, "a.xlsx", PROGRAM_ROWS).unionByName(_program_sheet(spark, "b.xlsx", [["Arts", " HISTORY", 1, 1, 0]]))
    got = rank_programs(spark, _stored(sheet_cells=cells))
    assert [tuple(r) for r in got.orderBy("pos").collect()] == [
        ("economics", 50, 28, 20, 2, 40.0, 1, 1),
        ("history", 42, 11, 31, 0, 73.81, 2, 2),
        ("physics", 32, 1, 31, 0, 96.88, 1, 3),
        ("closed", 0, 0, 0, 0, None, 1, 4),
    ]


def test_printed_totals_are_checked(spark):
    rows = [*PROGRAM_ROWS[:-1], ["Science Total", None, 9, None, 5], ["Grand Total", None, 39, 80, 2]]
    got = check_sheet_totals(spark, _stored(sheet_cells=_program_sheet(spark, "a.xlsx", rows)))
    assert [tuple(r)[1:] for r in got.orderBy("row_idx", "measure").collect()] == [
        (15, "Men", "Arts Total", 30, 30, 0), (15, "Not reported", "Arts Total", 2, 2, 0), (15, "Women", "Arts Total", 50, 50, 0),
        (20, "Men", "Science Total", 9, 9, 0), (20, "Not reported", "Science Total", 5, 0, 5), (20, "Women", "Science Total", None, 31, None),
        (21, "Men", "Grand Total", 39, 39, 0), (21, "Not reported", "Grand Total", 2, 2, 0), (21, "Women", "Grand Total", 80, 81, -1),
    ]


def test_intake_change_does_not_bridge_years(spark):
    rows = [*INTAKE_ROWS, ["2000/01", "Arts", 4], ["1999/00", "Arts", 0], ["2000/01", "Arts", 2], [None, None, 7]]
    got = intake_yearly_change(spark, _stored(sheet_cells=sheet_cells(spark, "a.xlsx", "pivot table", 8, INTAKE_HEADER, rows)))
    assert sorted((tuple(r)[1:] for r in got.collect()), key=str) == sorted([
        ("Arts", "2024/25", 60, 10, 50, 500.0), ("Science", "2024/25", 40, None, None, None),
        ("Arts", "2023/24", 10, 20, -10, -50.0), ("Arts", "2022/23", 20, 9, 11, 122.22), ("Science", "2022/23", None, None, None, None),
        ("Arts", "2021/22", 9, None, None, None), ("Arts", "2000/01", 6, 0, 6, None), ("Arts", "1999/00", 0, None, None, None),
    ], key=str)


@pytest.fixture(scope="module")
def reports(spark) -> str:
    title = "B.C. Baccalaureate Outcomes\nAldermoor University\n14.0101: Engineering, general"
    income, again = [["Income"], ["Median", "50,000"]], [["Again"], ["Yes", "80%"], ["No", "20%"]]
    pages = {
        "outcomes/1.pdf": [(title, None), ("Employment", [income])],
        "outcomes/2.pdf": [("Employment", [[[None, "x"]]]), ("Notes", [income]), ("Satisfaction", [again[:2]])],
        "outcomes/3.pdf": [(title, None), ("Employment", [[["Income"], ["Median", "-"]]]), ("Satisfaction", [again]), (None, [again])],
        "other/4.pdf": [("Employment", [income])],
    }
    rows = [(src, i, *page, WHEN) for src, found in pages.items() for i, page in enumerate(found)]
    specs = [("income", "Employment", "Income", 0, 1, 0, 1, "Dollars", "Income"), ("regret", "Satisfaction", "Again", 0, 2, 0, 1, "Percentage", "Answer")]
    return _stored(
        report_pages=spark.createDataFrame(rows + rows[:2], PAGE_SCHEMA),
        extract_specs=spark.createDataFrame(specs, "view string, trigger string, anchor string, skip int, n_rows int, label_idx int, value_idx int, y_name string, series_name string"),
    )


def test_audit_names_what_stops_an_extraction(spark, reports):
    assert sorted(map(tuple, audit_outcome_reports(spark, reports).collect())) == [
        ("outcomes/1.pdf", "income", 1, "ok", None), ("outcomes/1.pdf", "regret", None, "no page", None),
        ("outcomes/2.pdf", "income", 0, "no anchor", 1), ("outcomes/2.pdf", "regret", 2, "short", None),
        ("outcomes/3.pdf", "income", 1, "bad value", None), ("outcomes/3.pdf", "regret", 2, "ok", 3),
    ]


def test_subjects_are_compared_over_reports(spark, reports):
    assert [tuple(r) for r in compare_subjects(spark, reports).collect()] == [("Engineering", 2, 50000.0, None, None, 80.0, 1)]
