"""Worked examples of answers from views, searches in vain, age profiles and yearly outcomes; all rows are made up."""

from __future__ import annotations

import datetime
import tempfile

from fixtures import sheet_cells

from tallyspark.plans.ages.jobs import age_profile
from tallyspark.plans.outcomes import jobs as outcomes
from tallyspark.plans.views.jobs import missed_requests
from tallyspark.plans.views.store import answer_from_views

VIEW_ROWS = "snapshot_id long, category string, view string, row_idx long, x string, y double, series string, unit string, details map<string,double>"


def test_requests_are_answered_with_shares_and_summary(spark):
    rows = spark.createDataFrame(
        [
            ("a", "one", "s1", "Law", 1.0, None), ("a", "one", "s1", "law school", 3.0, None), ("a", "one", "s1", None, 9.0, None),
            ("a", "one", "s2", "LAW", None, None), ("a", "one", "s2", "Arts", 4.0, None), ("a", "two", "s1", "Law", 5.0, None),
            ("b", "many", "s1", "Law", 5.0, "u"),
        ],
        "category string, view string, src string, x string, y double, series string",
    ).selectExpr("*", "CAST(NULL AS map<string,double>) AS details")
    catalog = spark.createDataFrame([("a", "two", 1, "bar"), ("a", "one", 0, "bar"), ("b", "many", 0, "grouped_bar")], "category string, view string, view_pos int, kind string")
    asked = [(1, "a", "one", "law"), (2, "a", None, "law"), (3, "b", "many", ""), (4, "a", "none", None), (5, "z", None, None), (6, "a", "two", "%")]
    requests = spark.createDataFrame(asked, "request_id int, category string, view string, keyword string")
    got = {}
    for r in answer_from_views(requests, rows, catalog).collect():
        got.setdefault(r.request_id, set()).add((r.src, r.x, r.percentage, r.total, r.mean, r.median, r.modes))
    assert got == {
        1: {("s1", "Law", 25.0, 4.0, 2.0, 2.0, "None"), ("s1", "law school", 75.0, 4.0, 2.0, 2.0, "None"), ("s2", "LAW", None, 0.0, None, None, "None")},
        2: {
            ("s1", "Law", 7.69, 13.0, 4.33, 3.0, "None"), ("s1", "law school", 23.08, 13.0, 4.33, 3.0, "None"), ("s1", None, 69.23, 13.0, 4.33, 3.0, "None"),
            ("s2", "LAW", None, 4.0, 4.0, 4.0, "4.00"), ("s2", "Arts", 100.0, 4.0, 4.0, 4.0, "4.00"),
        },
        3: {("s1", "Law", None, None, None, None, None)},
    }


def test_searches_in_vain_are_counted(spark):
    at = [datetime.datetime(2024, 1, day) for day in range(1, 10)]
    log = [
        (1, 7, "a", "one", "LAW", at[0]), (2, 7, "a", "one", "art", at[1]), (3, 7, "a", "one", "ART", at[2]), (3, 7, "a", "one", "ART", at[2]),
        (4, 7, "a", "gone", "", at[3]), (5, 7, "a", "gone", None, at[4]), (6, 7, None, None, None, at[5]), (7, 8, "a", "one", "law", at[6]), (8, 7, "b", None, "q", at[7]),
    ]
    requests = spark.createDataFrame(log, "request_id long, snapshot_id long, category string, view string, keyword string, requested_at timestamp")
    rows = spark.createDataFrame([(7, "a", "one", 0, "Law", 1.0, None, None, None)], VIEW_ROWS)
    catalog = spark.createDataFrame([(7, "a", "one", 0, "bar")], "snapshot_id long, category string, view string, view_pos int, kind string")
    got = [tuple(r) for r in missed_requests(requests, rows, catalog).orderBy("pos").collect()]
    assert got == [
        ("a", "gone", None, 2, 2, 2, at[4], 1),
        ("a", "one", "art", 2, 2, 0, at[2], 2),
        ("a", "one", "law", 2, 1, 1, at[6], 3),
        ("b", None, "q", 1, 1, 1, at[7], 4),
    ]


def test_age_profile_of_every_census_year(spark):
    rows = [[18, 1, 2, None], [19, 3, "x", 5], [19, None, 1, 5], ["20", 9, 9, 9], [20, "4.0", 1, None], [95, 7, 7, 7], ["Grand Total", 99, 99, 99]]
    cells = sheet_cells(spark, "a.xlsx", "pivot table", 8, ["Age", "2022", "2023", "2022"], rows)
    cells = cells.unionByName(sheet_cells(spark, "b.xlsx", "pivot table", 8, ["Age", "2021"], [["Unknown", 5]]))
    cells.write.parquet(f"{(folder := tempfile.mkdtemp(prefix='run-ages-'))}/sheet_cells.parquet")
    got = sorted(map(tuple, age_profile(spark, folder).select("src", "year", "students", "mean_age", "median_age").collect()))
    assert got == [("a.xlsx", 2022, 18, 19.17, 19), ("a.xlsx", 2023, 4, 18.75, 18), ("b.xlsx", 2021, 0, None, None)]


def test_outcomes_beside_the_year_before(spark, monkeypatch):
    rows = [
        ("outcomes/2020/a.pdf", "income", "Law", "Median", 10.0), ("outcomes/2020/b.pdf", "income", "Law", "Median", 11.0),
        ("outcomes/2021/a.pdf", "income", "Law", "Median", 9.25), ("outcomes/2023/a.pdf", "income", "Law", "Median", 8.0),
        ("outcomes/2024/a.pdf", "income", "Law", "Median", None), ("outcomes/2021/a.pdf", "income", "", "Median", 7.0),
        ("outcomes/x/a.pdf", "income", "Law", "Median", 7.0), ("outcomes/2021/a.pdf", "income", "Law", None, 1.0),
    ]
    table = spark.createDataFrame(rows, "src string, view string, subject string, label string, value double")
    monkeypatch.setattr(outcomes, "outcome_metrics", lambda *_: table)
    columns = ["label", "year", "n_reports", "value", "previous", "change"]
    got = sorted((tuple(r) for r in outcomes.outcome_yearly_change(spark, "").select(columns).collect()), key=str)
    assert got == [
        ("Median", 2020, 2, 10.5, None, None), ("Median", 2021, 1, 9.25, 10.5, -1.25), ("Median", 2023, 1, 8.0, None, None), ("Median", 2024, 1, None, 8.0, None),
        (None, 2021, 1, 1.0, None, None),
    ]
