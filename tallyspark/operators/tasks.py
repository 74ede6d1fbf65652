"""Choose how many tasks share the rows of a shuffle."""

from __future__ import annotations

from pyspark.sql import DataFrame


def deal(df: DataFrame, rows: int, task_rows: int, *keys: str) -> DataFrame:
    """``df``, which has about ``rows`` rows, hash-partitioned by ``keys``, with about ``task_rows`` for each task.

    Adaptive execution merges the partitions of a shuffle until few more are left than there
    are cores, however large the table, but keeps a number that is asked for.  A table that
    fits one task is returned as it is.
    """
    tasks = rows // task_rows
    if tasks == 0:
        return df
    usual = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartition(max(tasks, usual), *keys)
