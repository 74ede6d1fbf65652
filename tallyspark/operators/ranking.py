"""Positions of rows within a group under a total order, for groups of any size.

A window over the group would put a whole group in one task.  Instead each group is cut
into ranges at *marks*: the sort keys of rows that a hash of the key picks, one in
``RANGE_ROWS``.  The position of a row is then

    rows of the group in earlier ranges + position inside this range.

Marks depend on the rows alone and not on where tasks run, so every reader of a range, also after a
lost executor, sees the same rows in it, and the rows are never sorted as a whole.  A group
of fewer rows has few marks or none, and is then one range.

The number of tasks grows with the number of rows, so the memory of a task does not.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyspark.operators.materialize import materialize
from tallyspark.operators.tasks import deal

#: Rows per range, on average.
RANGE_ROWS = 1 << 17

# How many sorted marks are at or below a key, found by halving.
PLACE = """if(size({marks}) = 0, 0, aggregate(sequence(1, length(bin(size({marks})))), named_struct('low', 0, 'high', size({marks})), (s, i) ->
    if(s.low >= s.high, s, if({marks}[(s.low + s.high) div 2] <= {key},
        named_struct('low', int((s.low + s.high) div 2) + 1, 'high', s.high),
        named_struct('low', s.low, 'high', int((s.low + s.high) div 2)))), s -> s.low))"""

# Every mark starts a range, so each range but the first has rows.
_RANKS = """
WITH keyed AS (SELECT *, {keys} FROM {{rows}}),
marks AS (SELECT {by} {marks} FROM keyed {group}),
placed AS (SELECT k.*, {places} FROM keyed k JOIN marks m ON {same}),
counts AS (
    SELECT {by} at.o, at.r, sum(count(*)) OVER (PARTITION BY {by} at.o ORDER BY at.r) - count(*) AS before
    FROM (SELECT {by} explode(array({ranges})) AS at FROM placed) GROUP BY {by} at.o, at.r),
earlier AS (SELECT {by} {earlier} FROM counts {group})
SELECT {columns}, {found} FROM placed k JOIN earlier m ON {same}"""


def rank_within(df: DataFrame, by: list[str], orders: dict[str, list[str]], range_rows: int = RANGE_ROWS) -> DataFrame:
    """Add one column per ``orders`` entry: the 1-based position of each row within ``by`` in that order.

    An order lists SQL expressions, compared in ascending order with nulls last; negate a number for descending
    order.  It must be total inside each group (end it with a unique column).  A NULL group key is a group of
    its own; with an empty ``by`` all rows are one group.
    """

    def each(text: str) -> str:
        return ", ".join(text.format(i=i, name=name) for i, name in enumerate(orders))

    keys = [", ".join(f"isnull({c}), {c}" for c in order) for order in orders.values()]
    query = _RANKS.format(
        keys=", ".join(f"struct({key}) AS _key{i}" for i, key in enumerate(keys)),
        by="".join(f"`{c}`, " for c in by),
        group="GROUP BY " + ", ".join(f"`{c}`" for c in by) if by else "",
        same=" AND ".join(f"k.`{c}` <=> m.`{c}`" for c in by) or "true",
        marks=each(f"sort_array(collect_set(if(pmod(xxhash64(_key{{i}}), {range_rows}) = 0, _key{{i}}, NULL))) AS _marks{{i}}"),
        places=", ".join(PLACE.format(marks=f"m._marks{i}", key=f"k._key{i}") + f" AS _range{i}" for i in range(len(orders))),
        ranges=each("struct({i} AS o, _range{i} AS r)"),
        earlier=each("map_from_entries(collect_list(if(o = {i}, struct(r, before), NULL))) AS _before{i}"),
        columns=", ".join(f"k.`{c}`" for c in df.columns),
        found=each("k._key{i}, k._range{i}, m._before{i}[k._range{i}] AS _before{i}"),
    )
    rows = materialize(df)
    ranked, n_rows = df.sparkSession.sql(query, rows=rows), rows.count()
    for i, name in enumerate(orders):
        part = [*(f"`{c}`" for c in by), f"_range{i}"]
        inside = F.row_number().over(Window.partitionBy(*part).orderBy(f"_key{i}"))
        ranked = deal(ranked, n_rows, range_rows, *part).select("*", (F.col(f"_before{i}") + inside).cast("int").alias(name))
        ranked = ranked.drop(f"_key{i}", f"_range{i}", f"_before{i}")
    return ranked
