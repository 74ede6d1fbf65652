"""Token ids as flat binary files, the form that training loaders memory-map.

Each partition of documents, in ascending ``doc_id`` order, becomes three files:

* ``.tokens``: the ids of all its documents, as unsigned 16- or 32-bit integers;
* ``.offsets``: for each document, where its ids start in that file, and last the
  file's length, as unsigned 64-bit integers;
* ``.docs``: the documents' ids as signed 64-bit integers (the smallest stands for null).

The manifest lists the files in order, each with its *base*: the number of ids in
all files before it.  A document's global start is base plus offset.

Null text counts as empty; every document ends with ``end_id``.  Rows that repeat a
``doc_id`` are written one by one, ordered by text.  An empty table gives no files.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Callable, Iterable, Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark.llm.files import locate, new_file, numbers
from tallyspark.llm.text import ROWS_PER_STEP, PieceCache, documents
from tallyspark.session import new_work_dir

NO_ID = -(2**63)
_MANIFEST = "part int, path string, dtype string, n_docs long, n_tokens long"
_ENCODERS: dict[str, PieceCache] = {}


def json_tokenizer(path: str) -> PieceCache:
    """The byte-level tokenizer of a ``tokenizer.json`` file, kept for a worker's later tasks."""
    if path not in _ENCODERS:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_file(path)
        tokenizer.encode_special_tokens = True  # their strings in a text are ordinary text

        def encode(texts: list[str]) -> list[list[int]]:
            return [e.ids for e in tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

        _ENCODERS[path] = PieceCache(encode, np.uint16 if tokenizer.get_vocab_size() <= 2**16 else np.uint32)
    return _ENCODERS[path]


def write_token_files(docs: DataFrame, folder: str, tokenizer: str, end_id: int = 0) -> list[dict]:
    """Encode ``docs`` (doc_id, text) into files under ``folder``; returns the manifest."""

    def write(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = next(iter(batches), None)
        if first is None:
            return
        from pyspark import TaskContext

        encoder = json_tokenizer(tokenizer)
        end = encoder.dtype.type(end_id).tobytes()
        stem = new_file(folder, "").removesuffix(".")
        system, inner = locate(stem)
        n_docs = at = 0
        with (
            system.open_output_stream(f"{inner}.tokens") as tokens,
            system.open_output_stream(f"{inner}.offsets") as offsets,
            system.open_output_stream(f"{inner}.docs") as ids,
        ):
            for batch in (b for rest in ([first], batches) for b in rest):
                for k in range(0, batch.num_rows, ROWS_PER_STEP):
                    rows = batch.slice(k, ROWS_PER_STEP)
                    starts = []
                    for encoded in encoder.all_ids(rows["text"].to_pylist()):
                        tokens.write(encoded + end)
                        starts.append(at)
                        at += len(encoded) // encoder.dtype.itemsize + 1
                    offsets.write(np.array(starts, "<u8").tobytes())
                    ids.write(rows["doc_id"].fill_null(NO_ID).to_numpy().astype("<i8").tobytes())
                    n_docs += rows.num_rows
            offsets.write(np.array([at], "<u8").tobytes())
        row = (TaskContext.get().partitionId(), stem, encoder.dtype.str, n_docs, at)
        yield pa.RecordBatch.from_arrays(
            [pa.array([v], t) for v, t in zip(row, (pa.int32(), pa.string(), pa.string(), pa.int64(), pa.int64()), strict=True)],
            ["part", "path", "dtype", "n_docs", "n_tokens"],
        )

    rows = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    ordered = rows.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    files = sorted((r.asDict() for r in ordered.mapInArrow(write, _MANIFEST).collect()), key=lambda f: f["part"])
    bases = accumulate((f["n_tokens"] for f in files), initial=0)
    return [f | {"base": base} for f, base in zip(files, bases, strict=False)]


def read_token_files(spark: SparkSession, manifest: list[dict], describe: Callable[[np.ndarray], int], name: str) -> DataFrame:
    """One row per stored document: doc_id, start, n_tokens and ``name``, which is ``describe(ids)``."""

    def read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file in batch.to_pylist():
                tokens = numbers(f"{file['path']}.tokens", file["dtype"])
                offsets = numbers(f"{file['path']}.offsets", "<u8").astype(np.int64)
                ids = numbers(f"{file['path']}.docs", "<i8")
                for k in range(0, len(ids), 10_000):
                    cut = offsets[k : k + 10_001]
                    own = ids[k : k + 10_000]
                    found = [describe(tokens[a:b]) for a, b in zip(cut[:-1], cut[1:], strict=True)]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(own, mask=own == NO_ID), pa.array(cut[:-1] + file["base"]), pa.array(np.diff(cut)), pa.array(found, pa.int64())],
                        ["doc_id", "start", "n_tokens", name],
                    )

    files = spark.createDataFrame(
        [(f["path"], f["dtype"], f["base"]) for f in manifest], "path string, dtype string, base long"
    ).repartition(max(1, len(manifest)))
    return files.mapInArrow(read, f"doc_id long, start long, n_tokens long, {name} long")


def ids_crc32(ids: np.ndarray) -> int:
    """crc32 of the ids as little-endian unsigned 32-bit integers."""
    return zlib.crc32(ids.astype("<u4").tobytes())


def token_file_index(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Write all documents as token files and read them back.

    Returns doc_id, start, n_tokens and ids_crc32 as the files hold them.  The
    files stay in a new folder under the session's work folder.
    """
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    manifest = write_token_files(documents(spark, data_dir), new_work_dir(spark, "tokens"), f"{folder}/byte_bpe_50k.json")
    return read_token_files(spark, manifest, ids_crc32, "ids_crc32")
