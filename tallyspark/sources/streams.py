"""Streaming sources: folders of Parquet files that keep receiving new files.

The schema is taken from the files already present, so a stream can be
restarted on a folder without repeating its schema in code.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Most bytes of waiting files that one micro-batch takes.
BATCH_BYTES = 1 << 28


def parquet_stream(spark: SparkSession, folder: str, batch_bytes: int = BATCH_BYTES) -> DataFrame:
    """A streaming DataFrame over the Parquet files arriving in ``folder``.

    Waiting files are taken together, up to ``batch_bytes`` and at least one, so many small files
    do not each cost a micro-batch.
    """
    schema = spark.read.parquet(folder).schema
    return spark.readStream.schema(schema).option("maxBytesPerTrigger", batch_bytes).parquet(folder)
