"""Intermediate tables in the shared work folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tallyspark.session import new_work_dir


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written as Parquet and read back.

    Spark then knows its size in bytes: a join broadcasts it only below
    ``spark.sql.autoBroadcastJoinThreshold``, and otherwise shuffles both sides and can
    split a key that many rows share, which it cannot beside an aggregate.
    """
    df.write.parquet(path := new_work_dir(df.sparkSession, name))
    return df.sparkSession.read.parquet(path)
