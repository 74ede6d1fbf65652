"""Order-dependent scans over rows of a sheet, safe for very large sheets.

Fill-down, running counts and "value of the next marker row" all depend on
row order inside one sheet.  A plain window partitioned by the sheet would
put a whole sheet in one task, and one system-wide workbook can hold a large
share of all cells.  These scans therefore run in two levels:

1. rows are cut into chunks of at most ``chunk_rows`` consecutive positions
   and every scan runs inside its chunk (bounded windows, no skew);
2. each chunk is summarised to one row, the summaries are scanned per sheet
   (a table of ``rows / chunk_rows`` entries per sheet), and the carry-in of
   every chunk is joined back on the chunk key.

The result is exactly the single-window result, for any chunk size.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Positions per chunk.  Ordinary sheets fit in one chunk; only very large
# sheets are split.
CHUNK_ROWS = 1 << 17
CHUNK = "_chunk"


@dataclass(frozen=True)
class LastSeen:
    """Last non-null value of ``col`` at or before each row (fill-down)."""

    col: str
    out: str


@dataclass(frozen=True)
class NextSeen:
    """First non-null value of ``col`` at or after each row (fill-up)."""

    col: str
    out: str


@dataclass(frozen=True)
class CountBefore:
    """Number of earlier rows for which ``flag`` is true."""

    flag: str
    out: str


Scan = LastSeen | NextSeen | CountBefore


def add_chunk(df: DataFrame, order: str, chunk_rows: int = CHUNK_ROWS) -> DataFrame:
    """Tag each row with its chunk: consecutive positions ``order // chunk_rows``."""
    return df.withColumn(CHUNK, F.expr(f"CAST(`{order}` AS BIGINT) div {int(chunk_rows)}"))


def cluster_by_chunk(df: DataFrame, by: list[str]) -> DataFrame:
    """Hash-partition on (by, chunk) once, so that the per-chunk windows,
    aggregates and the carry join below reuse this one exchange."""
    return df.repartition(*by, CHUNK)


def ordered_scan(
    df: DataFrame,
    by: list[str],
    order: str,
    scans: list[Scan],
    summary_source: DataFrame | None = None,
) -> DataFrame:
    """Add the columns of ``scans`` to ``df``, ordered by ``order`` within ``by``.

    ``df`` must carry the chunk column (``add_chunk``) and ``order`` must be
    unique within ``by``.

    The per-chunk summaries are taken from ``df`` unless ``summary_source``
    is given: any DataFrame with the same keys, chunk, order and scanned
    columns whose non-null values at each position agree with ``df`` and
    which has at least one row in every chunk of ``df`` (for example all
    cells of a sheet with the scanned column masked, which can be
    summarised with a map-side partial aggregate).  Only ``LastSeen`` and ``NextSeen`` may use
    a separate source, since repeats would change counts.
    """
    if summary_source is not None and any(isinstance(s, CountBefore) for s in scans):
        raise ValueError("CountBefore scans must be summarised from the rows themselves")
    part = [*by, CHUNK]
    asc = Window.partitionBy(*part).orderBy(F.col(order).asc())
    desc = Window.partitionBy(*part).orderBy(F.col(order).desc())
    upto = asc.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    before = asc.rowsBetween(Window.unboundedPreceding, -1)
    from_here = desc.rowsBetween(Window.unboundedPreceding, Window.currentRow)

    local: dict[str, Column] = {}
    summary: list[Column] = []
    for s in scans:
        tmp = f"_loc_{s.out}"
        if isinstance(s, LastSeen):
            local[tmp] = F.last(s.col, ignorenulls=True).over(upto)
            summary.append(F.max_by(s.col, F.when(F.col(s.col).isNotNull(), F.col(order))).alias(f"_sum_{s.out}"))
        elif isinstance(s, NextSeen):
            local[tmp] = F.last(s.col, ignorenulls=True).over(from_here)
            summary.append(F.min_by(s.col, F.when(F.col(s.col).isNotNull(), F.col(order))).alias(f"_sum_{s.out}"))
        else:
            local[tmp] = F.coalesce(F.count_if(F.col(s.flag)).over(before), F.lit(0)).cast("long")
            summary.append(F.count_if(F.col(s.flag)).cast("long").alias(f"_sum_{s.out}"))
    out = df.withColumns(local)

    chunk_asc = Window.partitionBy(*by).orderBy(F.col(CHUNK).asc())
    chunk_desc = Window.partitionBy(*by).orderBy(F.col(CHUNK).desc())
    prev_chunks = chunk_asc.rowsBetween(Window.unboundedPreceding, -1)
    next_chunks = chunk_desc.rowsBetween(Window.unboundedPreceding, -1)
    carry: dict[str, Column] = {}
    for s in scans:
        col = F.col(f"_sum_{s.out}")
        if isinstance(s, LastSeen):
            carry[f"_in_{s.out}"] = F.last(col, ignorenulls=True).over(prev_chunks)
        elif isinstance(s, NextSeen):
            carry[f"_in_{s.out}"] = F.last(col, ignorenulls=True).over(next_chunks)
        else:
            carry[f"_in_{s.out}"] = F.coalesce(F.sum(col).over(prev_chunks), F.lit(0)).cast("long")
    source = out if summary_source is None else summary_source
    carry_in = (
        source.groupBy(*part)
        .agg(*summary)
        .select(*part, *[c.alias(name) for name, c in carry.items()])
    )

    joined = out.join(carry_in, part, "left")
    final: dict[str, Column] = {}
    for s in scans:
        loc, inc = F.col(f"_loc_{s.out}"), F.col(f"_in_{s.out}")
        if isinstance(s, CountBefore):
            final[s.out] = loc + F.coalesce(inc, F.lit(0))
        else:
            final[s.out] = F.coalesce(loc, inc)
    drop = [c for s in scans for c in (f"_loc_{s.out}", f"_in_{s.out}")]
    return joined.withColumns(final).drop(*drop)
