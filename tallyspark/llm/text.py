"""Small helpers the text operators share.

A *word* is a run of bytes other than ASCII white space (space and the codes
9 to 13), which is what ``bytes.split()`` yields.  Tasks receive text as
UTF-8 bytes through Arrow, so nothing is decoded that need not be.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Iterator
from itertools import chain, filterfalse

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark.sources.tables import read_table

#: Rows handed to one call of a batch function; bounds a task's working set.
ROWS_PER_STEP = 500

_SPACE = re.compile(r"\s")
_BREAK = re.compile(r"(?<=\S)(?=[ \n]\S)")


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents")


def unused_name(df: DataFrame, name: str) -> str:
    """``name``, lengthened until it differs from every column of ``df``."""
    taken = {column.lower() for column in df.columns}
    while name in taken:
        name = f"_{name}"
    return name


def utf8(column: str = "text") -> Column:
    """The column's UTF-8 bytes; null text counts as empty."""
    return F.coalesce(F.col(column), F.lit("")).cast("binary")


def row_key() -> Column:
    """Tells rows apart that share a doc_id but not their text."""
    return F.xxhash64(F.col("doc_id").cast("long"), utf8())


def fold(doc_id: str, folds: int) -> Column:
    """The fold of a row: crc32 of its id as text, modulo ``folds``; null ids are in fold 0."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % folds, F.lit(0))


def map_arrow(df: DataFrame, step: Callable[[pa.RecordBatch], pa.RecordBatch | None], schema: str) -> DataFrame:
    """Apply ``step`` to slices of at most ROWS_PER_STEP rows of every partition."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, ROWS_PER_STEP):
                out = step(batch.slice(at, ROWS_PER_STEP))
                if out is not None and out.num_rows:
                    yield out

    return df.mapInArrow(run, schema)


def word_hashes(words: list[bytes]) -> np.ndarray:
    """A 64-bit hash of every word."""
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def pieces_of(text: str) -> list[str]:
    """``text`` cut before every single space or line feed that stands between two non-spaces.

    Byte-level tokenizers never join characters across such a point, so the
    pieces can be encoded, and remembered, one by one.  The space that a piece
    starts with is left out; a line feed stays.  The first piece starts as the
    text does.
    """
    if text.replace("\n", " ") == " ".join(text.split()):  # single spaces and line feeds only
        return text.replace("\n", " \n").split(" ")
    parts = _BREAK.split(text)
    return [parts[0], *[p[1:] if p[0] == " " else p for p in parts[1:]]]


class PieceCache:
    """Token ids of whole texts, from a tokenizer that is asked once for each new piece.

    ``encode(texts)`` returns the ids of each text.  New pieces go to it as one
    text with tabs between them, since a call costs more than a piece.  The
    cache starts afresh when it takes ``most`` bytes.
    """

    #: What Python needs for a piece besides its letters and ids.
    PER_PIECE = 170

    def __init__(self, encode: Callable[[list[str]], Iterable[list[int]]], dtype: type = np.uint16, most: int = 160 << 20) -> None:
        self.encode, self.most, self.bytes = encode, most, 0
        self.dtype = np.dtype(dtype)
        (self.tab,), (line_feed,), *marks = encode(["\t", "\n", ".", ","])
        self.marks = {mark: self.dtype.type(i).tobytes() for mark, (i,) in zip(".,", marks, strict=True)}
        self.start = {"\n": self.dtype.type(line_feed).tobytes()}
        self.known = dict(self.start)

    def _one(self, text: str) -> bytes:
        (ids,) = self.encode([text])
        return np.asarray(ids, np.int64).astype(self.dtype).tobytes()

    def _learn(self, pieces: set[str]) -> None:
        before, plain, stops = len(self.known), [], []
        for piece in pieces:
            if _SPACE.search(piece, 1):
                self.known[piece] = self._one(piece if piece[0] == "\n" else " " + piece)
            elif piece[-1] in ".," and piece[-2:-1].isalpha():
                stops.append(piece)  # a stop or comma after a letter always starts a token of its own
            else:
                plain.append(piece)
        plain += {p[:-1] for p in stops}.difference(self.known, plain)
        if plain:
            (ids,) = self.encode(["\t".join([p if p[0] == "\n" else " " + p for p in plain])])
            ids = np.asarray(ids, np.int64)
            raw, size, start = ids.astype(self.dtype).tobytes(), self.dtype.itemsize, 0
            for piece, end in zip(plain, [*(np.flatnonzero(ids == self.tab) * size).tolist(), len(raw)], strict=True):
                self.known[piece] = raw[start:end]
                start = end + size
        for piece in stops:
            self.known[piece] = self.known[piece[:-1]] + self.marks[piece[-1]]
        self.bytes += (len(self.known) - before) * self.PER_PIECE + 2 * sum(map(len, pieces))

    def ids(self, text: str) -> bytes:
        """The ids of ``text`` as consecutive unsigned integers."""
        return next(self.all_ids([text]))

    def _unknown(self, split: list[list[str]]) -> set[str]:
        return set(filterfalse(self.known.__contains__, chain.from_iterable(split)))

    def all_ids(self, texts: list[str]) -> Iterator[bytes]:
        split = [pieces_of(text) for text in texts]
        heads = [b""] * len(texts)
        for i, (text, pieces) in enumerate(zip(texts, split, strict=True)):
            if text[:1].isspace():
                heads[i] = self._one(pieces.pop(0))
            else:  # read as the start of a line, whose line feed is taken off again
                pieces[0] = "\n" + pieces[0]
        if self.bytes > self.most:
            self.known, self.bytes = dict(self.start), 0
        self._learn(self._unknown(split))
        for text, head, pieces in zip(texts, heads, split, strict=True):
            ids = b"".join([self.known[p] for p in pieces])
            yield head + ids if head else ids[self.dtype.itemsize :]
