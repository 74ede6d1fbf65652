"""Array expressions the DataFrame-only operators share."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, however often it is used within."""
    return F.transform(F.array(value), use)[0]


def numbered(n: Column, each: Callable[[Column], Column], kind: str) -> Column:
    """``each(0)`` to ``each(n - 1)`` as an array of ``kind``; empty if n is not positive."""
    return F.when(n > 0, F.transform(F.sequence(F.lit(0), n - 1), each)).otherwise(F.array().cast(f"array<{kind}>"))


def total(values: Column, kind: str = "long") -> Column:
    return F.aggregate(values, F.lit(0).cast(kind), lambda a, b: a + b)
