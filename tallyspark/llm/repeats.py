"""Passages that documents repeat from earlier documents, found by seed and extend.

A *window* is ``length`` consecutive words.  Winnowing picks one short word sequence in
each window, its *anchor*, by content alone, so equal windows have equal anchors.
Consecutive windows of a text with the same anchor form a *run*: the anchor with all the
words around it that its windows reach.

1. Documents meet on anchors.  A run that an earlier document holds word for word is
   repeated as a whole: the anchor's match extends both ways to the end of the run.
2. Other runs of shared anchors match in part at most.  For the first document that
   holds such a run, every window is looked up on its own, which finds exactly how far
   the matches extend.

Overlapping windows and neighbouring runs add up to the maximal repeats.  No pair of
documents is ever listed: each group of equal runs or windows is reduced to its smallest
doc_id before the join.
"""

from __future__ import annotations

import hashlib
import re

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark.llm.tables import stored
from tallyspark.llm.text import documents, map_arrow, row_key, unused_name, utf8, word_hashes

#: Words of an anchor.
ANCHOR = 10
_BASE = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2**64
_INVERSE = pow(_BASE, -1, 2**64)
_WORD = re.compile(rb"[^ \t-\r]+")


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return x ^ (x >> np.uint64(29))


class Sequences:
    """Hashes of any word sequence of a text, each from two running sums."""

    def __init__(self, words: list[bytes]) -> None:
        n = len(words)
        self.sums = np.zeros(n + 1, np.uint64)
        np.cumsum(_mixed(word_hashes(words)) * _powers(_BASE, n), out=self.sums[1:])
        self.shift = _powers(_INVERSE, n + 1)

    def hash(self, start: np.ndarray, length: np.ndarray | int) -> np.ndarray:
        return _mixed((self.sums[start + length] - self.sums[start]) * self.shift[start])


def text_runs(words: list[bytes], length: int) -> tuple[np.ndarray, ...]:
    """start, width (in windows), anchor hash and run hash of every run of a text."""
    text, n_windows = Sequences(words), len(words) - length + 1
    anchors = text.hash(np.arange(len(words) - ANCHOR + 1), ANCHOR)
    at = np.arange(n_windows) + np.lib.stride_tricks.sliding_window_view(anchors, length - ANCHOR + 1).argmin(1)
    start = np.concatenate([[0], np.flatnonzero(np.diff(at)) + 1])
    width = np.diff(np.append(start, n_windows))
    place = ((at[start] - start) * length + width).astype(np.uint64)
    return start, width, anchors[at[start]], _mixed(text.hash(start, width + length - 1) + place)


def _rows(docs: DataFrame) -> DataFrame:
    """Texts with a key that tells rows apart which share a doc_id."""
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), utf8().alias("text"), row_key().alias("row"))


def _runs(rows: DataFrame, length: int) -> DataFrame:
    def step(batch: pa.RecordBatch) -> pa.RecordBatch | None:
        found, which = [], []
        for i, text in enumerate(batch["text"].to_pylist()):
            words = text.split()
            if len(words) >= length:
                found.append(text_runs(words, length))
                which += [i] * len(found[-1][0])
        if not found:
            return None
        start, width, anchor, run = map(np.concatenate, zip(*found, strict=True))
        own = batch.select(["row", "doc_id"]).take(pa.array(which))
        return pa.RecordBatch.from_arrays(
            [own["row"], own["doc_id"], *(pa.array(x) for x in (start.astype(np.int32), width.astype(np.int32), anchor.view(np.int64), run.view(np.int64)))],
            ["row", "doc_id", "start", "width", "anchor", "run"],
        )

    return map_arrow(rows, step, "row long, doc_id long, start int, width int, anchor long, run long")


def _windows(rows: DataFrame, length: int) -> DataFrame:
    """Every window of the listed ``runs`` of each text: row, doc_id, start and hash."""

    def step(batch: pa.RecordBatch) -> pa.RecordBatch:
        found, which = [], []
        for i, (text, runs) in enumerate(zip(batch["text"].to_pylist(), batch["runs"].to_pylist(), strict=True)):
            start = np.concatenate([np.arange(r["start"], r["start"] + r["width"]) for r in runs])
            found.append((start, Sequences(text.split()).hash(start, length)))
            which += [i] * len(start)
        start, hashes = map(np.concatenate, zip(*found, strict=True))
        own = batch.select(["row", "doc_id"]).take(pa.array(which))
        return pa.RecordBatch.from_arrays(
            [own["row"], own["doc_id"], pa.array(start.astype(np.int32)), pa.array(hashes.view(np.int64))], ["row", "doc_id", "start", "window"]
        )

    return map_arrow(rows, step, "row long, doc_id long, start int, window long")


def _listed(runs: DataFrame) -> DataFrame:
    return runs.groupBy("row").agg(F.collect_list(F.struct("start", "width")).alias("runs"))


def repeated_runs(docs: DataFrame, length: int = 50) -> DataFrame:
    """``row`` and ``runs`` (start, width): the windows of each text that an earlier document holds.

    A run covers the words from ``start`` to ``start + width + length - 2``.  ``row`` is
    xxhash64 of doc_id and the text's bytes.
    """
    rows = _rows(docs)
    runs = stored(_runs(rows, length), "runs")
    anchors = (
        runs.groupBy("anchor")
        .agg(F.min("doc_id").alias("least"), F.max("doc_id").alias("most"), (F.min("run") < F.max("run")).alias("differ"))
        .filter("least < most")
        .select("anchor", "differ")
    )
    shared = stored(runs.join(stored(anchors, "anchors"), "anchor"), "shared-runs")
    first = stored(shared.groupBy("anchor", "run").agg(F.min("doc_id").alias("first_id")), "first-runs")
    known = shared.join(first, ["anchor", "run"])
    whole = known.filter("first_id < doc_id").select("row", "start", "width")
    partly = known.filter("differ and first_id = doc_id").select("row", "start", "width")

    windows = stored(_windows(rows.join(_listed(partly), "row"), length), "windows")
    earliest = windows.groupBy("window").agg(F.min("doc_id").alias("first_id"), F.max("doc_id").alias("last_id")).filter("first_id < last_id")
    single = windows.join(stored(earliest, "shared-windows"), "window").filter("first_id < doc_id").select("row", "start", F.lit(1).alias("width"))
    return _listed(whole.union(single))


def _kept(n_words: int, runs: list[dict] | None, length: int) -> np.ndarray:
    """Which words no repeated window covers."""
    change = np.zeros(n_words + 1, np.int64)
    for run in runs or ():
        change[run["start"]] += 1
        change[run["start"] + run["width"] + length - 1] -= 1
    return np.cumsum(change[:-1]) == 0


def without_repeats(text: bytes, runs: list[dict] | None, length: int) -> bytes:
    """The text's kept words with the white space between them; a space stands for a removed passage."""
    words = list(_WORD.finditer(text))
    kept = np.flatnonzero(np.diff(_kept(len(words), runs, length).astype(np.int8), prepend=0, append=0))
    return b" ".join(text[words[a].start() : words[b - 1].end()] for a, b in zip(kept[::2], kept[1::2], strict=True))


def remove_repeats(docs: DataFrame, length: int = 50) -> DataFrame:
    """``docs`` with repeated passages taken out of ``text``.

    Texts without a repeat stay as they are, and texts of which nothing is left go.  A
    ``n_chars`` column is brought up to date; all other columns stay.
    """
    row, runs, rest = (unused_name(docs, name) for name in ("_row", "_runs", "_rest"))
    found = repeated_runs(docs, length).withColumnRenamed("row", row).withColumnRenamed("runs", runs)
    joined = docs.withColumn(row, row_key()).join(found, row, "left")

    @F.udf("string", useArrow=True)
    def cut(text: str | None, runs: list | None) -> str | None:
        return None if runs is None else without_repeats(text.encode(), runs, length).decode()

    repeated = F.col(runs).isNotNull()
    # Spark would move the filter below this step, and so cut every text twice, in two workers a task.
    texts = joined.withColumn(rest, cut.asNondeterministic()(F.when(repeated, F.col("text")), runs))
    left = texts.filter(~repeated | (F.col(rest) != "")).withColumn("text", F.when(repeated, F.col(rest)).otherwise(F.col("text")))
    if "n_chars" in docs.columns:
        kind = docs.schema["n_chars"].dataType
        left = left.withColumn("n_chars", F.when(repeated, F.length("text").cast(kind)).otherwise(F.col("n_chars")))
    return left.select(*docs.columns)


def kept_words(docs: DataFrame, length: int = 50) -> DataFrame:
    """What is left of every text: doc_id, n_words, n_removed and kept_sha256.

    The digest is of the kept words joined by one space.  Null text has no words.  Rows that
    share a doc_id are judged one by one and never against each other; a null doc_id is
    neither earlier nor later than any.  Other columns are ignored, and an empty table gives
    an empty result.
    """

    def step(batch: pa.RecordBatch) -> pa.RecordBatch:
        n, removed, digests = [], [], []
        for text, runs in zip(batch["text"].to_pylist(), batch["runs"].to_pylist(), strict=True):
            words = text.split()
            left = [words[i] for i in np.flatnonzero(_kept(len(words), runs, length))] if runs else words
            n.append(len(words))
            removed.append(len(words) - len(left))
            digests.append(hashlib.sha256(b" ".join(left)).hexdigest())
        return pa.RecordBatch.from_arrays(
            [batch["doc_id"], pa.array(n, pa.int64()), pa.array(removed, pa.int64()), pa.array(digests)], ["doc_id", "n_words", "n_removed", "kept_sha256"]
        )

    rows = _rows(docs).join(repeated_runs(docs, length), "row", "left")
    return map_arrow(rows, step, "doc_id long, n_words long, n_removed long, kept_sha256 string")


def document_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """``kept_words`` of all documents: passages of 50 words or more that an earlier document holds."""
    return kept_words(documents(spark, data_dir), length=50)
