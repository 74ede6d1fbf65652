"""Worked examples of profiles and of changes between builds; all names and numbers are made up."""

from __future__ import annotations

import datetime
import math

from tallyspark.plans.profiles.jobs import faculty_profiles, programs_with_outcomes
from tallyspark.plans.views.changes import changed_points

PROGRAMS = "src string, row_idx long, faculty string, program string, men long, women long, not_reported long, total long"


def test_faculties_are_united_by_name(spark):
    programs = spark.createDataFrame(
        [
            ("a", 1, "Arts", "History", 10, 30, 0, 40), ("b", 1, " ARTS ", "Music", 5, 5, 0, 10), ("a", 2, None, "Stray", 3, 1, 0, 4),
            ("a", 3, "Science", "Physics", 9, 1, 0, 10), ("a", 4, "Law", "Law", 0, 0, 0, 0), ("a", 5, "Health", "Nursing", 1, 9, 0, 10),
        ],
        PROGRAMS,
    )
    intake = spark.createDataFrame(
        [("c", "arts", "2024/25", 7), ("d", "Arts", "2024/25", 1), ("c", "Arts", "2023/24", 90), ("c", "New", "2024/25", None), ("c", "Old", "2023/24", 5)],
        "src string, faculty string, fiscal_year string, count long",
    )
    got = [tuple(r) for r in faculty_profiles(programs, intake).orderBy("skew_pos").collect()]
    assert got == [
        ("health", 10, 1, 9, 90.0, -80.0, None, 1), ("science", 10, 9, 1, 10.0, 80.0, None, 2), (None, 4, 3, 1, 25.0, 50.0, None, 3),
        ("arts", 50, 15, 35, 70.0, -40.0, 8, 4), ("law", 0, 0, 0, None, None, None, 5), ("new", None, None, None, None, None, None, 6),
    ]


def test_programs_meet_subjects_of_their_name(spark):
    programs = spark.createDataFrame(
        [("a", 1, "f", "History", 1, 3, 0, 4), ("b", 1, "f", "history ", 2, 2, 0, 4), ("a", 2, "f", None, 1, 0, 0, 1), ("a", 3, "f", " ", 1, 1, 0, 2)], PROGRAMS
    )
    metrics = spark.createDataFrame(
        [
            ("r1", "income", "HISTORY", "Median", 10.0), ("r2", "income", " History", "Median", 20.0), ("r2", "regret", "History", "Yes", 80.0),
            ("r3", "income", "Law", "Median", None), ("r3", "income", None, "Median", 1.0), ("r3", "income", "  ", "Median", 1.0),
        ],
        "src string, view string, subject string, label string, value double",
    )
    got = {tuple(r) for r in programs_with_outcomes(programs, metrics).collect()}
    assert got == {
        ("history", 8, 62.5, 2, 2, 15.0, None, None, 80.0), ("law", None, None, None, 1, None, None, None, None),
        (None, 1, 0.0, 1, None, None, None, None, None), ("", 2, 50.0, 1, None, None, None, None, None),
    }


def test_builds_are_compared_with_the_one_before(spark):
    at = [datetime.datetime(2024, 1, day) for day in (1, 2, 3)]
    catalog = spark.createDataFrame(
        [(9, "v", at[0]), (5, "v", at[1]), (5, "w", at[0]), (7, "v", at[1]), (8, "v", at[2])], "snapshot_id long, view string, built_at timestamp"
    )  # order: 9, 5, 7, 8
    nan = math.nan
    values = {
        9: [("same", None, 1.0), ("split", None, 3.0), ("gone", "s", 2.0), ("null", None, None), ("nan", None, nan), (None, None, 1.0)],
        5: [("split", None, 1.0), ("same", None, 1.001), ("split", None, 2.0), ("null", None, 0.0), ("nan", None, nan), (None, None, 2.0), ("gone", None, 2.0)],
        7: [("same", None, 1.0)],
        6: [("same", None, 50.0)],
    }
    rows = [(build, "c", "v", i, x, y, series, None, None) for build, found in values.items() for i, (x, series, y) in enumerate(found)]
    schema = "snapshot_id long, category string, view string, row_idx long, x string, y double, series string, unit string, details map<string,double>"
    got = {(r.snapshot_id, r.previous_id, r.x, r.series, r.status, r.old_y, r.new_y) for r in changed_points(spark.createDataFrame(rows + rows[:3], schema), catalog).collect() if r.x != "nan"}
    assert got == {
        (5, 9, "gone", "s", "removed", 2.0, None), (5, 9, "gone", None, "added", None, 2.0), (5, 9, "null", None, "changed", None, 0.0), (5, 9, None, None, "changed", 1.0, 2.0),
        (7, 5, "split", None, "removed", 3.0, None), (7, 5, "null", None, "removed", 0.0, None), (7, 5, None, None, "removed", 2.0, None), (7, 5, "gone", None, "removed", 2.0, None),
        (8, 7, "same", None, "removed", 1.0, None),
    }
