"""Column functions and report extraction on small hand-built inputs."""

from __future__ import annotations

import datetime

from fixtures import PAGE_SCHEMA
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tallyspark.functions import clean_subject, keyword_match, line_after, parse_number, parse_percent, round2, title_case, trim_label, two_decimals, whole_number
from tallyspark.plans.outcomes.jobs import outcome_metric_rows
from tallyspark.plans.units.jobs import units_distribution_rows

WHEN = datetime.datetime(2024, 1, 1)


def _one(spark, expr, values, schema="v string"):
    df = spark.createDataFrame([(v,) for v in values], schema)
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_round2_and_two_decimals(spark):
    assert _one(spark, round2, [0.125, 3.125, 96.875, None], "v double") == [0.12, 3.12, 96.88, None]
    assert _one(spark, two_decimals, [1.0, 0.125, 1234.5], "v double") == ["1.00", "0.12", "1234.50"]


def test_number_parsing(spark):
    assert _one(spark, whole_number, ["12", "12.0", " 7 ", "12.5", "x", None]) == [12, 12, 7, None, None, None]
    assert _one(spark, parse_number, ["65,000", "120", "-", "40%", None]) == [65000.0, 120.0, None, None, None]
    assert _one(spark, lambda c: parse_percent(c, True), ["85%", "94 %", "-", "7"]) == [85.0, 94.0, None, 7.0]


def test_labels(spark):
    labels = ["Median (full−time) ($)", "Median (full-time) ($)", "Respondents and Response Rate"]
    assert _one(spark, trim_label, labels) == ["Median", "Median (full-time) ($)", "Respondents"]
    assert _one(spark, title_case, ["french/english studies", "women's studies", "3d ART", ""]) == [
        "French/English Studies", "Women'S Studies", "3D Art", ""]
    assert _one(spark, clean_subject, ["14.0101: Engineering, general", "Dance, other", None]) == [
        "Engineering", "Dance", None]


def test_line_after(spark):
    texts = ["T\nInst\nS", "T\nS", "T\nInst", None]
    assert _one(spark, lambda c: line_after(c, "Inst"), texts) == ["S", "T", None, None]


def test_keyword_match(spark):
    xs = ["Economics", "ECONOMY", None, "100%", "x"]
    df = spark.createDataFrame([(x,) for x in xs], "x string")

    def hits(k):
        return [r.x for r in df.filter(keyword_match(F.col("x"), k)).collect()]

    assert hits("econ") == ["Economics", "ECONOMY"]
    assert hits("ECON") == hits("econ")
    assert hits(None) == xs and hits("") == xs
    assert hits("%") == ["100%"]


@settings(max_examples=60, deadline=None)
@given(st.lists(st.text(alphabet="abcXYZ éÉß'/-3 _ǆ", max_size=12), min_size=1, max_size=20))
def test_title_case_like_python(spark, words):
    got = _one(spark, title_case, words)
    # Upper-casing one letter can differ from Python's title case for a few
    # letters (such as 'ß' or 'ǆ'); compare where Python keeps one character.
    want = [w.title() for w in words]
    for g, w, src in zip(got, want, words, strict=True):
        if len(w) == len(src) and "ǆ" not in src:
            assert g == w


def _report(spark):
    # A made-up outcome report with a contents-free title page and an income
    # page that comes before the employment page.
    pages = [
        (0, "B.C. Baccalaureate Outcomes\nExample University\n14.0101: Engineering, general",
         [[["Survey Response Rate:", None, None], ["Cohort", "120", None],
           ["Respondents and Response Rate", "48", "40%"], ["end", None, None]]]),
        (1, "Program Satisfaction",
         [[["Program Satisfaction:", None, None], ["Very Satisfied", "12", "25%"], ["Satisfied", "24", "50%"],
           ["Dissatisfied", "9", "19%"], ["Very Dissatisfied", "3", "6%"],
           ["Would select the same program again:", None, None], ["Yes", "36", "75%"]]]),
        (2, "Employment",
         [[["$100,000 and Above", "3", None], ["Total", "20", None], ["Median (full−time) ($)", "65,000", None],
           ["Average (full−time) ($)", "70,250", None], ["end", None, None]]]),
        (3, "Employment",
         [[["Employment:", None, None], ["Employed", "45", "94%"], ["Unemployed", "3", "6%"], ["end", None, None]]]),
    ]
    rows = [("r1.pdf", i, t, tb, WHEN) for i, t, tb in pages]
    return spark.createDataFrame(rows + rows[:2], PAGE_SCHEMA)


def test_outcome_extraction_fixture(spark, medium_dir):
    specs = spark.read.parquet(f"{medium_dir}/extract_specs.parquet")
    got = outcome_metric_rows(_report(spark), specs, marker="Example University").collect()
    by_view = {}
    for r in got:
        assert r.subject == "Engineering"
        by_view.setdefault(r.view, []).append((r.pos, r.label, r.value, r.unit))
    assert sorted(by_view) == ["income", "response-count", "satisfaction"]
    assert sorted(by_view["response-count"]) == [(0, "Cohort", 120.0, None), (1, "Respondents", 48.0, None)]
    assert [v for _, _, v, u in sorted(by_view["satisfaction"]) if u == "%"] == [25.0, 50.0, 19.0, 6.0]
    assert sorted(by_view["income"]) == [(0, "Median", 65000.0, None), (1, "Average", 70250.0, None)]


def test_units_fixture(spark):
    table = []
    for r in range(23):
        row = ["x"] * 18
        for c in (5, 11, 17):
            row[c] = "0"
        table.append(row)
    table[3][5], table[3][11], table[3][17] = "12.5", "50", "25"
    table[9][5], table[9][11], table[9][17] = "80.5", "40", "75"
    table[20][5], table[20][11], table[20][17] = "7", "10", "0"
    table[21] = ["n/a"] * 18
    table[22][5], table[22][11], table[22][17] = "1,200", "2,000", "800"
    pages = spark.createDataFrame([("i/2024/units/units_enrolled.pdf", 0, "Units", [table], WHEN)], PAGE_SCHEMA)
    got = {(r.units, r.season): r["count"] for r in units_distribution_rows(pages).collect()}
    assert len(got) == 63
    assert (got[("3", "summer")], got[("3", "fall")], got[("3", "spring")]) == (150.0, 1000.0, 200.0)
    assert (got[("9", "summer")], got[("9", "fall")], got[("9", "spring")]) == (966.0, 800.0, 600.0)
    assert (got[("20+", "summer")], got[("20+", "fall")], got[("20+", "spring")]) == (84.0, 200.0, 0.0)


def test_header_validation_on_odd_sheets(spark):
    from fixtures import sheet_cells

    from tallyspark.plans.workbooks.jobs import header_report

    # Made-up sheets: a program sheet whose 'Women' column sits outside A:E,
    # an intake sheet with every name, and a pivot sheet of an unknown layout.
    programs = sheet_cells(spark, "p.xlsx", "pivot table by gender", 11,
                           ["Faculty", "Program", "Men", "Notes", "Not reported", "Women"], [["A", "B", 1, None, 2, 3]])
    intake = sheet_cells(spark, "n.xlsx", "pivot table", 8, ["Fiscal Year", "Faculty", " Grand Total"], [["2024/25", "A", 1]])
    other = sheet_cells(spark, "o.xlsx", "pivot table", 8, ["Year", "Count"], [[2020, 1]])
    notes = sheet_cells(spark, "o.xlsx", "Notes", 0, ["note"], [])
    got = {(r.src, r.sheet): (r.layout, r.missing, r.ok)
           for r in header_report(programs.unionByName(intake).unionByName(other).unionByName(notes)).collect()}
    assert got == {
        ("p.xlsx", "pivot table by gender"): ("programs", ["Women"], False),
        ("n.xlsx", "pivot table"): ("intake", [], True),
        ("o.xlsx", "pivot table"): ("unknown", [], False),
    }


def test_ingest_names_cells_by_header(spark):
    import datetime as dt

    from tallyspark.plans.workbooks.jobs import named_sheet_cells

    when = dt.datetime(2024, 1, 1)
    # Made-up cells: a blank header cell, a header beyond column 4, a blank
    # body cell and an exact copy of one cell.
    rows = [
        ("p.xlsx", "pivot table by gender", 11, 0, "Faculty", "text", when),
        ("p.xlsx", "pivot table by gender", 11, 1, None, None, when),
        ("p.xlsx", "pivot table by gender", 11, 5, "Notes", "text", when),
        ("p.xlsx", "pivot table by gender", 12, 0, "Arts", "text", when),
        ("p.xlsx", "pivot table by gender", 12, 0, "Arts", "text", when),
        ("p.xlsx", "pivot table by gender", 12, 1, "History", "text", when),
        ("p.xlsx", "pivot table by gender", 12, 5, "note", "text", when),
        ("p.xlsx", "pivot table by gender", 13, 0, None, None, when),
        ("a.xlsx", "pivot table", 8, 0, "Age", "text", when),
        ("a.xlsx", "pivot table", 8, 1, "2023", "int", when),
        ("a.xlsx", "pivot table", 9, 1, "12.0", "float", when),
        ("a.xlsx", "Notes", 9, 1, "x", "text", when),
    ]
    cells = spark.createDataFrame(rows, "src string, sheet string, row_idx long, col_idx int, value string, kind string, modified_at timestamp")
    got = sorted(tuple(r) for r in named_sheet_cells(cells).collect())
    assert got == [
        ("a.xlsx", "pivot table", 9, "2023", "12.0", "float"),
        ("p.xlsx", "pivot table by gender", 12, "Faculty", "Arts", "text"),
        ("p.xlsx", "pivot table by gender", 13, "Faculty", None, None),
    ]


def test_bar_view_search_shares_and_summary(spark):
    import os
    import tempfile

    from tallyspark.operators.stats import summarize
    from tallyspark.plans.views.jobs import query_bar_view

    # Made-up stored program view; one row is stored twice.
    rows = [(1, "programs", "total-count", i, x, y, None, None, None) for i, (x, y) in enumerate(
        [("Closed", 0.0), ("Economics", 8.0), ("Physics", 32.0), ("History", 40.0), ("Economics", 42.0)])]
    rows.append(rows[1])
    schema = ("snapshot_id long, category string, view string, row_idx long, x string, y double, "
              "series string, unit string, details map<string,double>")
    folder = tempfile.mkdtemp(prefix="run-views-")
    spark.createDataFrame(rows, schema).write.parquet(os.path.join(folder, "view_rows.parquet"))
    got = sorted((r.row_idx, r.percentage) for r in query_bar_view(spark, folder, 1, keyword="ECON").collect())
    assert got == [(1, 16.0), (4, 84.0)]
    assert query_bar_view(spark, folder, 1, keyword="%").count() == 0
    matched = spark.read.parquet(os.path.join(folder, "view_rows.parquet")).dropDuplicates(["row_idx"]).filter("lower(x) like '%econ%'")
    s = summarize(matched, ["view"], "y").collect()[0]
    assert (s.total, s.mean, s.median, s.modes) == (50.0, 25.0, 25.0, "None")


def test_age_fixture(spark):
    from fixtures import sheet_cells

    from tallyspark.operators.stats import summarize
    from tallyspark.plans.ages.jobs import age_distribution_rows

    # Made-up age sheet: a text age, a fractional age, an age above 90 and a total row.
    body = [[17, 5], [18, 40], [19, None], ["20", 7], [20.5, 3], [90, 5], [91, 2], ["Grand Total", 62]]
    cells = sheet_cells(spark, "a.xlsx", "pivot table", 8, ["Age", "2023"], body)
    ages = age_distribution_rows(cells)
    assert sorted((r.age, r["count"]) for r in ages.collect()) == [(17, 5), (18, 40), (19, 0), (90, 5)]
    s = summarize(ages.withColumn("y", ages["count"].cast("double")), ["src"], "y").collect()[0]
    assert (s.total, s.mean, s.median, s.modes) == (50.0, 12.5, 5.0, "5.00")


def test_intake_distribution_fixture(spark):
    from fixtures import INTAKE_HEADER, INTAKE_ROWS, sheet_cells

    from tallyspark.plans.intake.jobs import intake_distribution_rows

    cells = sheet_cells(spark, "n.xlsx", "pivot table", 8, INTAKE_HEADER, INTAKE_ROWS)
    got = sorted((r.pos, r.faculty, r["count"]) for r in intake_distribution_rows(cells).collect())
    assert got == [(1, "Science", 40), (2, "Arts", 60)]


def test_select_view_defaults_to_first(spark):
    import datetime as dt
    import os
    import tempfile

    from tallyspark.plans.views.jobs import select_view

    folder = tempfile.mkdtemp(prefix="run-select-")
    rows = [(1, "programs", v, i, f"x{i}", float(i), None, None, None) for v, i in [("men-count", 0), ("total-count", 1), ("total-count", 2)]]
    spark.createDataFrame(rows, "snapshot_id long, category string, view string, row_idx long, x string, y double, "
                          "series string, unit string, details map<string,double>").write.parquet(os.path.join(folder, "view_rows.parquet"))
    # Made-up catalog: total-count comes first on the page.
    cat = [(1, "programs", "Headcounts", 1, v, p, v, v, "bar", "Program", "Total", None, [], dt.datetime(2024, 1, 1))
           for v, p in [("total-count", 0), ("men-count", 1)]]
    spark.createDataFrame(cat, "snapshot_id long, category string, category_title string, category_pos int, view string, "
                          "view_pos int, label string, title string, kind string, x_name string, y_name string, "
                          "series_name string, detail_columns array<string>, built_at timestamp").write.parquet(
        os.path.join(folder, "view_catalog.parquet"))
    assert sorted((r.view, r.row_idx) for r in select_view(spark, folder, 1, "programs").collect()) == [
        ("total-count", 1), ("total-count", 2)]
    assert [r.row_idx for r in select_view(spark, folder, 1, "programs", "men-count").collect()] == [0]
    assert select_view(spark, folder, 1, "nope").count() == 0


def test_percent_to_count_uses_each_tables_last_row(spark, tmp_path):
    from tallyspark.plans.units.jobs import percent_to_count

    # Made-up units report with two tables: a full base row, and a short base row.
    row = ["x"] * 18
    t1 = [list(row), list(row)]
    t1[0][5], t1[0][11], t1[0][17] = "7", "50", "n/a"
    t1[1][5], t1[1][11], t1[1][17] = "1,200", "2,000", "800"
    t2 = [list(row), ["base"]]
    t2[0][5] = "10"
    pages = spark.createDataFrame([("i/units/units_enrolled.pdf", 0, "Units", [t1, t2], WHEN)], PAGE_SCHEMA)
    pages.write.parquet(str(tmp_path / "report_pages.parquet"))
    got = {(r.table_idx, r.row, r.season): r["count"] for r in percent_to_count(spark, str(tmp_path)).collect()}
    assert got == {
        (0, 0, "summer"): 84.0, (0, 0, "fall"): 1000.0, (0, 0, "spring"): None,
        (1, 0, "summer"): None, (1, 0, "fall"): None, (1, 0, "spring"): None,
    }


def test_only_decimal_numbers_are_numbers(spark):
    texts = ["12d", "12f", "NaN", "inf", "Infinity", "0x1", "", "12", " 12.5 ", "1e3", "-.5"]
    rows = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    got = rows.select("i", parse_number("t").alias("n"), whole_number("t").alias("w")).orderBy("i").collect()
    assert [r.n for r in got] == [None] * 7 + [12.0, 12.5, 1000.0, -0.5]
    assert [r.w for r in got] == [None] * 7 + [12, None, 1000, None]


def test_title_case_of_special_letters(spark):
    texts = ["ßeta", "ǆabc", "aªb", "o'NEIL ärzte"]
    rows = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    assert [r.t for r in rows.select("i", title_case("t").alias("t")).orderBy("i").collect()] == [t.title() for t in texts]
