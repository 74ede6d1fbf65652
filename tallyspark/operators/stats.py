"""Summary statistics of a measure per group: total, mean, median and modes.

All are computed from a value histogram, one row per (group, value) with its count, built by a
partial-then-final aggregate.  It is at most as large as the input and usually far smaller
(headcounts and percentages repeat).

The median is *selected*, not sorted for: values that a hash picks cut each group into ranges, as in
``ranking``, the counts of the ranges tell which of them holds the middle, and only the values in that
one are put in order.  The modes are the values whose count is the group's highest.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyspark.functions import round2, two_decimals
from tallyspark.operators.materialize import materialize
from tallyspark.operators.ranking import PLACE, RANGE_ROWS

NO_MODE = "None"
_CNT = "_cnt"

# Per group: how many rows and values, their sum, the highest count, and the marks between ranges.
_GROUPS = """groups AS (
    SELECT {by} sum(_cnt) AS n_rows, sum(if(isnull({y}), 0, _cnt)) AS n_values, sum({y} * _cnt) AS total,
        max(if(isnull({y}), 0, _cnt)) AS top, sort_array(collect_set(if(pmod(xxhash64({y}), {range_rows}) = 0, {y}, NULL))) AS marks
    FROM {{hist}} {group})"""

# With a top count of 2 or more there are fewer modes than rows; with a top count of 1 every value is a mode,
# which is an answer only when there are NULL rows besides.  The list is the answer, so it is as long as that.
_MODES = """modes AS (
    SELECT {k_by} sort_array(collect_list(k.{y})) AS modes FROM {{hist}} k JOIN groups m ON {same}
    WHERE isnotnull(k.{y}) AND k._cnt = m.top AND (m.top >= 2 OR m.n_values < m.n_rows) {k_group})"""

# The middle pair stands at positions (n + 1) div 2 and n div 2 + 1.
_MEDIANS = """placed AS (
    SELECT k.*, m.n_values AS n, {place} AS part FROM {{hist}} k JOIN groups m ON {same} WHERE isnotnull(k.{y})),
parts AS (
    SELECT {by} part, n, sum(_cnt) AS inside, sum(sum(_cnt)) OVER (PARTITION BY {by} n ORDER BY part) - sum(_cnt) AS before
    FROM placed GROUP BY {by} part, n),
near AS (
    SELECT k.*, m.before + sum(k._cnt) OVER (PARTITION BY {k_by} k.part ORDER BY k.{y}) AS upto FROM placed k
    JOIN parts m ON {same} AND k.part = m.part AND m.before <= m.n div 2 AND m.before + m.inside >= (m.n + 1) div 2),
medians AS (
    SELECT {by} (max(if(upto - _cnt < (n + 1) div 2 AND upto >= (n + 1) div 2, {y}, NULL))
        + max(if(upto - _cnt <= n div 2 AND upto > n div 2, {y}, NULL))) / 2 AS median FROM near {group})"""


def value_histogram(df: DataFrame, by: list[str], y: str, weight: Column | None = None) -> DataFrame:
    """Count rows per (group, value), NULL values included; ``weight`` is the rows that one row stands for."""
    counter = F.count(F.lit(1)) if weight is None else F.sum(weight)
    return df.groupBy(*by, y).agg(counter.cast("long").alias(_CNT))


def _query(hist: DataFrame, by: list[str], y: str, parts: list[str], extra: str, range_rows: int) -> DataFrame:
    """The groups of ``hist`` with the columns ``extra`` of the named ``parts``."""

    def keys(prefix: str = "") -> str:
        return "".join(f"{prefix}`{c}`, " for c in by)

    def same(right: str) -> str:
        return " AND ".join(f"k.`{c}` <=> {right}.`{c}`" for c in by) or "true"

    steps = [{"modes": _MODES, "medians": _MEDIANS}[part] for part in parts]
    text = ",\n".join([_GROUPS, *steps]).format(
        by=keys(), k_by=keys("k."), y=f"`{y}`", same=same("m"), range_rows=range_rows,
        group=f"GROUP BY {keys()[:-2]}" if by else "",
        k_group=f"GROUP BY {keys('k.')[:-2]}" if by else "",
        place=PLACE.format(marks="m.marks", key=f"k.`{y}`"),
    )
    joins = " ".join(f"LEFT JOIN {part} ON {same(part)}" for part in parts)
    return hist.sparkSession.sql(f"WITH {text}\nSELECT {keys('k.')} {extra} FROM groups k {joins}", hist=hist)


def _mode_text() -> Column:
    texts = F.array_join(F.transform("modes", lambda v: two_decimals(v)), ", ")
    return F.coalesce(texts, F.lit(NO_MODE)).alias("modes")


def modes_within(df: DataFrame, by: list[str], y: str) -> DataFrame:
    """The modes of ``y`` per group as text, see ``summarize``."""
    return _query(value_histogram(df, by, y), by, y, ["modes"], "modes.modes", RANGE_ROWS).select(*by, _mode_text())


def summarize_histogram(hist: DataFrame, by: list[str], y: str, range_rows: int = RANGE_ROWS) -> DataFrame:
    """n_rows, total, mean, median, modes (and n_values) per group from a value histogram."""
    columns = "k.n_rows, k.total, k.n_values, medians.median, modes.modes"
    found = _query(materialize(hist), by, y, ["medians", "modes"], columns, range_rows)
    return found.select(
        *by,
        "n_rows",
        round2(F.coalesce("total", F.lit(0.0))).alias("total"),
        round2(F.try_divide("total", F.col("n_values").cast("double"))).alias("mean"),
        round2("median").alias("median"),
        _mode_text(),
        "n_values",
    )


def summarize(df: DataFrame, by: list[str], y: str, range_rows: int = RANGE_ROWS) -> DataFrame:
    """Total, mean, median and modes of ``y`` per group.

    total = sum of non-null y at two decimals (0 when there is none); mean
    and median (middle pair averaged) are NULL when there is no value;
    modes are the most frequent non-null values, ascending, as two-decimal
    text joined by ', ', or 'None' when there is no value or as many modes
    as rows (NULL rows counted).
    """
    return summarize_histogram(value_histogram(df, by, y), by, y, range_rows)
