"""Sheet layouts and fixed labels of the published enrolment workbooks.

These values must match the workbooks exactly (header texts keep their
spaces and case).  Jobs take them as defaults, so a different publisher's
layout is a parameter change, not a code change.
"""

# Program-by-gender pivot sheets: header in row 11, one row per program.
PROGRAM_SHEET = "pivot table by gender"
PROGRAM_HEADER_ROW = 11
PROGRAM_COLUMNS = {
    "faculty": "Faculty",
    "program": "Program",
    "men": "Men",
    "women": "Women",
    "not_reported": "Not reported",
}
GENDER_MEASURES = ("men", "women", "not_reported")

# Age pivot sheets: header in row 8, 'Age' in column 0, one column per year.
AGE_SHEET = "pivot table"
AGE_HEADER_ROW = 8
AGE_LABEL = "Age"
CENSUS_YEAR = "2023"
MAX_AGE = 90

# New-undergraduate intake pivot sheets: header in row 8.  The count header
# carries a leading space in the source workbooks.
INTAKE_SHEET = "pivot table"
INTAKE_HEADER_ROW = 8
INTAKE_COLUMNS = {
    "fiscal_year": "Fiscal Year",
    "faculty": "Faculty",
    "count": " Grand Total",
}
# Faculty label of the row that ends each fiscal-year block.
BLOCK_SENTINEL = "Unspecified"
INTAKE_PERIOD = "2024/25"
INTAKE_BLOCKS = 10

# Label text that marks subtotal and grand-total rows.
SUBTOTAL_MARKER = "Total"
GRAND_TOTAL = "Grand Total"

# Units-enrolled reports: a 23-row table; cells 5, 11 and 17 hold the three
# seasons; rows 0-20 are percentages by units taken, row 21 is not used and
# row 22 holds the base headcounts.
UNITS_SUFFIX = "units_enrolled.pdf"
SEASON_CELLS = {"summer": 5, "fall": 11, "spring": 17}
SEASON_START = 5
SEASON_STEP = 6
UNITS_TABLE_ROWS = 23
UNITS_LAST_LABELLED = 20
UNITS_SKIPPED_ROW = 21
UNITS_BASE_ROW = 22

# Graduate-outcome reports.
OUTCOME_PREFIX = "outcomes/"
TITLE_MARKER = "B.C. Baccalaureate Outcomes"
INSTITUTION_MARKER = "Aldermoor University"
PERCENT_Y_NAME = "Percentage"
