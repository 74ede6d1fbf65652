"""Operators and jobs on small hand-built inputs with worked answers."""

from __future__ import annotations

import random
import statistics

import pytest
from fixtures import INTAKE_HEADER, INTAKE_ROWS, PROGRAM_HEADER, PROGRAM_ROWS, sheet_cells
from pyspark.sql import Window
from pyspark.sql import functions as F

from tallyspark.operators.ordered import CountBefore, LastSeen, NextSeen, add_chunk, cluster_by_chunk, ordered_scan
from tallyspark.operators.ranking import rank_within
from tallyspark.operators.stats import summarize
from tallyspark.plans.intake.jobs import first_block_rows, intake_blocks
from tallyspark.plans.layouts import INTAKE_SHEET, PROGRAM_SHEET
from tallyspark.plans.programs.jobs import clean_program_rows, faculty_headcount_rows, program_headcount_rows

CHUNKS = [1, 2, 3, 1 << 17]


def _programs(spark):
    a = sheet_cells(spark, "a.xlsx", PROGRAM_SHEET, 11, PROGRAM_HEADER, PROGRAM_ROWS, gap=3)
    # A second workbook whose first rows carry no faculty label: labels never leak across files.
    b = sheet_cells(spark, "b.xlsx", PROGRAM_SHEET, 11, PROGRAM_HEADER, [[None, "Orphan", 1, 2, 3]] + PROGRAM_ROWS)
    return a.unionByName(b)


@pytest.mark.parametrize("chunk_rows", CHUNKS)
def test_clean_programs_fixture(spark, chunk_rows):
    got = {
        (r.src, r.program, r.faculty, r.men, r.women, r.not_reported, r.total)
        for r in clean_program_rows(_programs(spark), chunk_rows).collect()
    }
    body = {
        ("History", "Arts", 10, 30, 0, 40),
        ("Economics", "Arts", 20, 20, 2, 42),
        ("Physics", "Science", 1, 31, 0, 32),
        ("Economics", "Science", 8, 0, 0, 8),
        ("Closed", "Science", 0, 0, 0, 0),
    }
    want = {("a.xlsx", *b) for b in body} | {("b.xlsx", *b) for b in body} | {("b.xlsx", "Orphan", None, 1, 2, 3, 6)}
    assert got == want


def test_faculty_and_program_percents(spark):
    programs = clean_program_rows(_programs(spark)).filter(F.col("src") == "a.xlsx")
    fac = {r.faculty: r for r in faculty_headcount_rows(programs).collect()}
    assert (fac["Science"].total, fac["Science"].men_pct, fac["Science"].women_pct, fac["Science"].not_reported_pct) == (40, 22.5, 77.5, 0.0)
    assert (fac["Arts"].total, fac["Arts"].men_pct, fac["Arts"].women_pct, fac["Arts"].not_reported_pct) == (82, 36.59, 60.98, 2.44)
    assert (fac["Science"].total_pos, fac["Arts"].total_pos) == (1, 2)
    prog = {(r.program, r.total): r for r in program_headcount_rows(programs).collect()}
    assert (prog[("Physics", 32)].men_pct, prog[("Physics", 32)].women_pct) == (3.12, 96.88)
    assert prog[("Closed", 0)].men_pct is None
    assert [prog[k].total_pos for k in [("Closed", 0), ("Economics", 8), ("Physics", 32), ("History", 40), ("Economics", 42)]] == [1, 2, 3, 4, 5]


@pytest.mark.parametrize("chunk_rows", CHUNKS)
def test_intake_blocks_fixture(spark, chunk_rows):
    cells = sheet_cells(spark, "n.xlsx", INTAKE_SHEET, 8, INTAKE_HEADER, INTAKE_ROWS, gap=2)
    rows = first_block_rows(intake_blocks(cells, chunk_rows=chunk_rows)).collect()
    got = sorted((r.row_idx, r.block, r.block_year, r.faculty, r["count"]) for r in rows)
    assert got == [
        (9, 0, "2024/25", "Arts", 60),
        (11, 0, "2024/25", "Science", 40),
        (17, 1, "2022/23", "Arts", 10),
        (21, 1, "2022/23", "Arts", 20),
        (23, 1, "2022/23", "Science", None),
    ]
    one = first_block_rows(intake_blocks(cells, chunk_rows=chunk_rows), n=1).collect()
    assert sorted(r.row_idx for r in one) == [9, 11]


@pytest.mark.parametrize("chunk_rows", [1, 2, 5, 64])
def test_ordered_scan_matches_brute_force(spark, chunk_rows):
    rnd = random.Random(chunk_rows)
    data = []
    for sheet in ("s1", "s2", "s3"):
        pos = 0
        for _ in range(rnd.randint(0, 40)):
            pos += rnd.randint(1, 4)
            label = rnd.choice([None, None, "a", "b", "c"])
            data.append(("w", sheet, pos, label, rnd.random() < 0.2))
    df = spark.createDataFrame(data, "src string, sheet string, row_idx long, label string, flag boolean")
    df = cluster_by_chunk(add_chunk(df, "row_idx", chunk_rows), ["src", "sheet"])
    out = ordered_scan(
        df, ["src", "sheet"], "row_idx",
        [LastSeen("label", "last"), NextSeen("label", "next"), CountBefore("flag", "before")],
    )
    got = {(r.sheet, r.row_idx): (r["last"], r["next"], r["before"]) for r in out.collect()}
    want = {}
    for sheet in ("s1", "s2", "s3"):
        rows = sorted((d for d in data if d[1] == sheet), key=lambda d: d[2])
        for i, d in enumerate(rows):
            last = next((x[3] for x in reversed(rows[: i + 1]) if x[3] is not None), None)
            nxt = next((x[3] for x in rows[i:] if x[3] is not None), None)
            before = sum(1 for x in rows[:i] if x[4])
            want[(sheet, d[2])] = (last, nxt, before)
    assert got == want


@pytest.mark.parametrize("range_rows", [1, 7, 1 << 17])
def test_rank_by_ranges_matches_window(spark, range_rows):
    rnd = random.Random(3)
    # One hot group holds most rows; ties on y are broken by x then row_idx.
    data = [("hot" if rnd.random() < 0.7 else f"g{rnd.randint(0, 5)}", i, rnd.choice([None, 1.0, 2.0, 3.0]),
             rnd.choice([None, "a", "b"])) for i in range(400)]
    df = spark.createDataFrame(data, "g string, row_idx long, y double, x string")
    order = [F.col("y").asc_nulls_last(), F.col("x").asc_nulls_last(), F.col("row_idx").asc()]
    plain = {"pos": ["y", "x", "row_idx"]}
    ranged = rank_within(df.repartition(7), ["g"], plain, range_rows=range_rows)
    windowed = df.withColumn("pos", F.row_number().over(Window.partitionBy("g").orderBy(*order)))
    assert sorted(map(tuple, ranged.select("g", "row_idx", "pos").collect())) == sorted(
        map(tuple, windowed.select("g", "row_idx", "pos").collect())
    )


@pytest.mark.parametrize(
    ("values", "modes", "median", "total", "mean"),
    [
        ([1, 1, 4, 4], "1.00, 4.00", 2.5, 10.0, 2.5),
        ([2, 2, 10, 10, 7], "2.00, 10.00", 7.0, 31.0, 6.2),
        ([1, 2, None], "1.00, 2.00", 1.5, 3.0, 1.5),
        ([5], "None", 5.0, 5.0, 5.0),
        ([1, 2, 3], "None", 2.0, 6.0, 2.0),
        ([None], "None", None, 0.0, None),
        ([0.125, 0.125, 3.125], "0.12", 0.12, 3.38, 1.12),
    ],
)
def test_summary_examples(spark, values, modes, median, total, mean):
    df = spark.createDataFrame([("v", float(v) if v is not None else None) for v in values], "g string, y double")
    r = summarize(df, ["g"], "y").collect()[0]
    assert (r.modes, r.median, r.total, r.mean, r.n_rows) == (modes, median, total, mean, len(values))


@pytest.mark.parametrize("range_rows", [1, 3, 1 << 17])
def test_summary_does_not_depend_on_partitions(spark, range_rows):
    rnd = random.Random(11)
    # NULL group keys, a hot group and repeated values.
    data = [(rnd.choice([None, "hot", "hot", "hot", "a", "b"]), rnd.choice([None, 1.0, 2.0, 2.5, 7.0, float(i)]))
            for i in range(300)]
    df = spark.createDataFrame(data, "g string, y double")
    got = {r.g: r for r in summarize(df.repartition(5), ["g"], "y", range_rows).collect()}
    assert len(got) == 4
    for group, r in got.items():
        values = [y for g, y in data if g == group and y is not None]
        assert (r.n_rows, r.n_values) == (sum(g == group for g, _ in data), len(values))
        assert r.median == round(statistics.median(values) * 100) / 100
        assert r.modes == ", ".join(f"{v:.2f}" for v in sorted(statistics.multimode(values)))


def test_rank_over_all_rows(spark):
    df = spark.createDataFrame([(i, (i * 37) % 101) for i in range(100)], "k long, y long").repartition(6)
    got = {r.k: r.pos for r in rank_within(df, [], {"pos": ["-y"]}, range_rows=9).collect()}
    order = sorted(range(100), key=lambda i: -((i * 37) % 101))
    assert got == {k: i + 1 for i, k in enumerate(order)}


def test_tasks_grow_in_number_with_the_ranked_rows(spark):
    df = spark.range(2000).selectExpr("id AS k", "(id * 37) % 2003 AS y").repartition(6)
    found = rank_within(df, [], {"up": ["y"], "down": ["-y"]}, range_rows=20).select("y", "up", "down", F.spark_partition_id().alias("task")).collect()
    order = {y: i for i, y in enumerate(sorted(r.y for r in found), 1)}
    assert all(r.up == order[r.y] and r.down == 2001 - order[r.y] for r in found)
    assert len({r.task for r in found}) > 30
