"""Numeric column expressions: rounding, two-decimal text and number parsing.

All of them are plain Catalyst expressions, so they stay inside whole-stage
code generation.  Bad input never raises: it becomes NULL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyspark.functions._cols import as_col


def round2(col: Column | str) -> Column:
    """Round to two decimals the way the published tables do.

    Scale by 100, round half to even in doubles, unscale: 0.125 -> 0.12,
    3.125 -> 3.12, 96.875 -> 96.88.  ``round`` (half up) and ``bround``
    (decimal half even) both disagree with this on some inputs.
    """
    return F.rint(as_col(col) * F.lit(100.0)) / F.lit(100.0)


def two_decimals(col: Column | str) -> Column:
    """A double as text with exactly two, correctly rounded, decimals.

    ``format_number`` rounds the exact binary value half to even and adds
    thousands separators, which are removed again.
    """
    return F.replace(F.format_number(as_col(col), 2), F.lit(","), F.lit(""))


def _trimmed(col: Column) -> Column:
    # Strip surrounding white space of any kind, not only blanks.
    return F.regexp_replace(col, r"^\s+|\s+$", "")


def _decimal(text: Column) -> Column:
    """A decimal number's text as a double; casts alone would also take '12d', 'NaN' and 'inf'."""
    return F.when(text.rlike(r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$"), text.try_cast("double"))


def whole_number(col: Column | str) -> Column:
    """A cell's text read as a whole number: '12' and '12.0' give 12.

    Anything that is not a finite whole number (text, '12.5', NULL) is NULL.
    """
    d = _decimal(_trimmed(as_col(col)))
    return F.when((d % F.lit(1.0)) == F.lit(0.0), d.try_cast("bigint"))


def parse_number(col: Column | str) -> Column:
    """Formatted number to double: '65,000' -> 65000.0; '-' or '40%' -> NULL."""
    return _decimal(_trimmed(F.replace(as_col(col), F.lit(","), F.lit(""))))


def parse_percent(col: Column | str, has_pct: Column | bool = True) -> Column:
    """Percentage text to double: '85%' and '94 %' -> 85.0 and 94.0.

    Trailing percent signs are stripped only when ``has_pct`` holds (the
    table is a percentage table); otherwise the text is read as it is.
    """
    c = as_col(col)
    flag = has_pct if isinstance(has_pct, Column) else F.lit(bool(has_pct))
    stripped = F.when(flag, F.regexp_replace(c, "%+$", "")).otherwise(c)
    return _decimal(_trimmed(stripped))
