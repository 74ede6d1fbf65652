"""Answer view requests continuously from the request log.

Repeated log rows are copies with the same ``received_at``.  They may arrive at any
time and files in any order, so the state keeps every key and no request is lost.  Each micro-batch is answered
with the same rules as the batch job and written to its own partition of
the answers table, so a retried batch replaces its own output only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallyspark.plans.views.jobs import answer_requests

ANSWER_COLUMNS = ["request_id", "view", "kind", "n_rows", "total", "mean", "median", "modes"]


def deduplicated_requests(stream: DataFrame) -> DataFrame:
    return stream.dropDuplicates(["request_id", "received_at"])


def answer_batch(batch: DataFrame, batch_id: int, rows: DataFrame, catalog: DataFrame, answers_path: str) -> None:
    answers = answer_requests(batch, rows, catalog).withColumn("batch_id", F.lit(batch_id))
    answers.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("batch_id").parquet(
        answers_path
    )


def serve_requests(
    stream: DataFrame, rows: DataFrame, catalog: DataFrame, answers_path: str, checkpoint_path: str
) -> StreamingQuery:
    """Start answering requests of ``stream``; runs until the present files are processed."""
    return (
        deduplicated_requests(stream)
        .writeStream.foreachBatch(lambda df, bid: answer_batch(df, bid, rows, catalog, answers_path))
        .option("checkpointLocation", checkpoint_path)
        .trigger(availableNow=True)
        .start()
    )


def read_answers(spark: SparkSession, answers_path: str) -> DataFrame:
    return spark.read.parquet(answers_path).select(*ANSWER_COLUMNS)
