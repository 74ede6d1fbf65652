"""Ingest decoded report pages as a stream into a de-duplicated pages table.

Files may arrive in any order and copies of a page at any time, so there is no
watermark: a page is dropped only if the same (src, page_idx, ingested_at) came before.
The stream's state holds these keys, not the pages, and grows with the table; use the
RocksDB state store where it outgrows memory.  The file sink and the checkpoint make a
stop and restart give the same table, with nothing lost or doubled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

PAGE_COLUMNS = ["src", "page_idx", "text", "tables", "ingested_at"]


def deduplicated_pages(stream: DataFrame) -> DataFrame:
    return stream.select(*PAGE_COLUMNS).dropDuplicates(["src", "page_idx", "ingested_at"])


def ingest_pages(stream: DataFrame, table_path: str, checkpoint_path: str) -> StreamingQuery:
    """Append every new page of ``stream`` to the Parquet table at ``table_path``.

    Runs until the files present at start are processed; run it again to
    pick up later files.
    """
    return (
        deduplicated_pages(stream)
        .writeStream.format("parquet")
        .option("path", table_path)
        .option("checkpointLocation", checkpoint_path)
        .outputMode("append")
        .trigger(availableNow=True)
        .start()
    )
