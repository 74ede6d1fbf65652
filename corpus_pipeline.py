"""Turn raw documents into token ids for training, stage by stage.

Every stage takes what the one before has kept: bad texts go, one text of each group of near
duplicates stays, passages that repeat are cut, texts that hold benchmark items go, and what
is left becomes token ids.  Each stage's result is written as Parquet and read again, so a
lost executor never sends the run back further than to the stage before.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from tallyspark.llm import byte_bpe, leaks, quality, repeats, simhash
from tallyspark.llm.text import documents
from tallyspark.session import new_work_dir
from tallyspark.sources.tables import read_table


def keep_good_texts(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return quality.keep_good(docs, read_table(spark, data_dir, "labels"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return simhash.keep_one_of_each(docs, shingle=3, max_bits=3)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return repeats.remove_repeats(docs, length=50)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return leaks.remove_leaks(docs, read_table(spark, data_dir, "benchmark"))


def encode_texts(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """doc_id and the token ids of each text."""
    return byte_bpe.encode_documents(docs, f"{os.environ['TOKENIZER_DIR']}/byte_bpe_multi_50k.tiktoken")


STAGES = [
    ("quality classifier", keep_good_texts),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", cut_repeated_passages),
    ("benchmark leaks", drop_benchmark_leaks),
    ("token ids", encode_texts),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the table of documents."""
    docs = documents(spark, data_dir)
    for _, stage in STAGES:
        stage(spark, docs, data_dir).write.parquet(path := new_work_dir(spark, "stage"))
        docs = spark.read.parquet(path)
    return docs
