"""Text column expressions: labels, subjects, keyword search.

Everything here is built from Catalyst string, regex and higher-order array
functions, so no Python runs per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyspark.functions._cols import as_col, as_value

# A cased letter: upper, lower or title case.  Title casing follows these,
# so digits, apostrophes and uncased scripts start a new word.
_CASED = r"\p{IsLowercase}\p{IsUppercase}\p{Lt}"
_RUNS = rf"([{_CASED}]+|[^{_CASED}]+)"

# Suffix of the income labels in outcome reports; the dash is U+2212.
INCOME_SUFFIX = " (full−time) ($)"
# Wording removed from the response-rate label.
RESPONSE_WORDING = " and Response Rate"
# Qualifiers removed from program subjects, in this order.
SUBJECT_QUALIFIERS = (", general", ", other")


def title_case(col: Column | str) -> Column:
    """Title case as Python's ``str.title`` does it.

    A cased letter becomes upper case when the character before it is not a
    cased letter and lower case otherwise: 'french/english studies' ->
    'French/English Studies', "women's" -> "Women'S", '3d ART' -> '3D Art'.
    Spark's ``initcap`` only capitalises after spaces, so the text is cut
    into runs of cased and other characters and each cased run is fixed.
    """
    runs = F.regexp_extract_all(as_col(col), F.lit(_RUNS), 1)
    fixed = F.transform(
        runs,
        lambda r: F.when(
            r.rlike(f"^[{_CASED}]"),
            F.initcap(r),
        ).otherwise(r),
    )
    return F.array_join(fixed, "")


def keyword_match(x: Column | str, keyword: Column | str | None) -> Column:
    """Case-insensitive literal substring search on a label.

    A NULL or empty keyword matches every row, including NULL labels.
    Otherwise a NULL label never matches, nothing is trimmed and '%' or '_'
    are ordinary characters.
    """
    k = as_value(keyword)
    label = as_col(x)
    hit = label.isNotNull() & (F.instr(F.lower(label), F.lower(k)) > 0)
    return F.coalesce(k.isNull() | (k == F.lit("")) | hit, F.lit(False))


def line_after(text: Column | str, marker: Column | str) -> Column:
    """The line after the first line equal to ``marker``.

    Line 0 when no line equals the marker, NULL when the marker is the last
    line or the text is NULL.  ``array_position`` is 1-based and 0 on a
    miss, which is exactly the 0-based index of the wanted line.
    """
    lines = F.split(as_col(text), "\n", -1)
    pos = F.array_position(lines, as_value(marker))
    return F.get(lines, pos.cast("int"))


def clean_subject(line: Column | str) -> Column:
    """'14.0101: Engineering, general' -> 'Engineering'.

    Drop everything through the first ': ' when there is one, remove the
    generic qualifiers, then title-case.  NULL stays NULL.
    """
    c = as_col(line)
    at = F.instr(c, ": ")
    s = F.when(at > 0, c.substr(at + 2, F.length(c) + 1)).otherwise(c)
    for q in SUBJECT_QUALIFIERS:
        s = F.replace(s, F.lit(q), F.lit(""))
    return title_case(s)


def trim_label(col: Column | str) -> Column:
    """Shorten an outcome row label.

    Cut before the first income suffix (U+2212 dash, so an ASCII '-' does
    not match) and remove the response-rate wording everywhere.
    """
    c = F.substring_index(as_col(col), INCOME_SUFFIX, 1)
    return F.replace(c, F.lit(RESPONSE_WORDING), F.lit(""))


def slug(col: Column | str) -> Column:
    """Metric name to URL slug: 'JOB_RELATION' -> 'job-relation'."""
    return F.translate(F.lower(as_col(col)), "_", "-")


def slug_label(slug_col: Column | str) -> Column:
    """Slug to display label: 'job-relation' -> 'Job Relation'."""
    return title_case(F.translate(as_col(slug_col), "-", " "))


def same_name(label: Column) -> Column:
    """The label in lower case without outer spaces: equal for labels that name the same thing."""
    return F.trim(F.lower(label))
