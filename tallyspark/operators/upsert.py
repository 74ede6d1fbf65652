"""Replace all rows of some keys in a Parquet table without rewriting the others.

Every change is appended as a *batch*: first the new rows of the changed keys, then the
list of those keys, which commits the batch.  Readers take each key's rows from the latest
batch that lists it, so a key without rows is remembered too, a batch that failed half way
is never seen, and the files of unchanged keys stay as they are.  ``compact`` writes the
current rows as one batch when a table has collected many.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark.session import path_exists

BATCH = "batch"


def new_version() -> str:
    """A unique name that sorts after all earlier ones."""
    return f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


def replace_keys(spark: SparkSession, path: str, key: str, changed: DataFrame, new_rows: DataFrame) -> None:
    """Make the rows of every key in ``changed`` equal to its rows in ``new_rows``.

    ``changed`` has one row per key; its other columns are kept with the key.
    """
    version = new_version()
    new_rows.write.parquet(f"{path}/rows/{BATCH}={version}")
    changed.write.parquet(f"{path}/keys/{BATCH}={version}")


def read_keys(spark: SparkSession, path: str, key: str) -> DataFrame | None:
    """Every stored key with its batch and the columns kept with it; None when nothing is stored."""
    if not path_exists(spark, f"{path}/keys"):
        return None
    keys = spark.read.parquet(f"{path}/keys")
    kept = F.struct(*[c for c in keys.columns if c != key])
    return keys.groupBy(key).agg(F.max_by(kept, BATCH).alias("_latest")).select(key, "_latest.*")


def read_rows(spark: SparkSession, path: str, key: str, only: DataFrame | None = None) -> DataFrame | None:
    """The current rows, of the keys in ``only`` when given; None when nothing is stored."""
    keys = read_keys(spark, path, key)
    if keys is None:
        return None
    if only is not None:
        keys = keys.join(only, key, "left_semi")
    return spark.read.parquet(f"{path}/rows").join(keys.select(key, BATCH), [key, BATCH], "left_semi").drop(BATCH)


def compact(spark: SparkSession, path: str, key: str, target: str) -> None:
    """Write the current state of the table at ``path`` as one batch of a new table at ``target``."""
    keys = read_keys(spark, path, key)
    if keys is not None:
        replace_keys(spark, target, key, keys.drop(BATCH), read_rows(spark, path, key))
