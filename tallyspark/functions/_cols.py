"""Small helpers shared by the column functions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def as_col(col: Column | str) -> Column:
    """Accept a column name or a Column."""
    return col if isinstance(col, Column) else F.col(col)


def as_value(value: Column | object) -> Column:
    """Accept a Python literal (including None) or a Column."""
    return value if isinstance(value, Column) else F.lit(value)
