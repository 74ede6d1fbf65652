"""Row-wise cleaning and reshaping operators for pivot-sheet tables."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyspark.functions import round2


def drop_empty_rows(df: DataFrame, measures: Iterable[str]) -> DataFrame:
    """Drop rows whose measures are all missing; zeros stay."""
    return df.dropna(how="all", subset=list(measures))


def drop_subtotals(df: DataFrame, label: str, marker: str = "Total") -> DataFrame:
    """Drop rows whose label contains ``marker`` (case-sensitive); NULL labels stay."""
    c = F.col(label)
    return df.filter(c.isNull() | ~c.contains(marker))


def fill_missing(df: DataFrame, measures: Iterable[str], value: int = 0) -> DataFrame:
    """Replace missing measures with ``value``; labels are left alone."""
    return df.fillna(value, subset=list(measures))


def row_total(df: DataFrame, parts: Iterable[str], out: str = "total") -> DataFrame:
    """Add the sum of ``parts``, counting missing parts as 0."""
    total: Column = F.lit(0).cast("long")
    for p in parts:
        total = total + F.coalesce(F.col(p), F.lit(0))
    return df.withColumn(out, total)


def percent_of(part: Column, whole: Column) -> Column:
    """``part / whole * 100`` at two decimals; NULL when ``whole`` is 0 or NULL."""
    return round2(F.try_divide(part.cast("double"), whole.cast("double")) * F.lit(100.0))


def component_percents(df: DataFrame, parts: Iterable[str], total: str = "total", suffix: str = "_pct") -> DataFrame:
    """Add ``<part><suffix>``: each part's percentage of the row total."""
    return df.withColumns({f"{p}{suffix}": percent_of(F.col(p), F.col(total)) for p in parts})


def group_totals(df: DataFrame, by: list[str], col: str, out: str) -> DataFrame:
    """Attach the per-group sum of ``col`` to every row, NULL group keys included.

    The sums are a partial-then-final aggregate joined back on the group
    key, rather than a window over the group, so one very large group is
    never buffered by one task; adaptive execution splits it in the join.
    """
    keyed = [f"_g_{c}" for c in by]
    sums = df.groupBy(*by).agg(F.sum(col).alias(out)).select(
        *[F.col(c).alias(k) for c, k in zip(by, keyed, strict=True)], out
    )
    cond = [df[c].eqNullSafe(sums[k]) for c, k in zip(by, keyed, strict=True)]
    return df.join(sums, cond, "left").drop(*keyed)


def share_within_group(df: DataFrame, y: str, by: list[str], out: str = "share") -> DataFrame:
    """Each row's percentage of its group's sum of ``y``, at two decimals."""
    with_sum = group_totals(df, by, y, "_group_sum")
    return with_sum.withColumn(out, percent_of(F.col(y), F.col("_group_sum"))).drop("_group_sum")


def split_measures(df: DataFrame, ids: list[str], measures: dict[str, str], x: str, name: str = "view", value: str = "y") -> DataFrame:
    """Wide to long: one row per input row and measure, named by ``measures`` keys.

    ``measures`` maps the output name (for example 'total-count') to a
    column; values become doubles.
    """
    stacked = df.select(
        *ids,
        F.col(x).alias("x"),
        F.explode(
            F.array(*[F.struct(F.lit(n).alias(name), F.col(c).cast("double").alias(value)) for n, c in measures.items()])
        ).alias("_m"),
    )
    return stacked.select(*ids, f"_m.{name}", "x", f"_m.{value}")


def union_by_name(frames: list[DataFrame]) -> DataFrame:
    """Append tables by column name, keeping duplicates; missing columns become NULL."""
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f, allowMissingColumns=True)
    return out
