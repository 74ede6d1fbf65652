"""Quality scores from the nearest labelled documents in a latent-semantic space.

A text is described by its words, hashed to a fixed number of terms, and by *surface terms*:
pairs of neighbouring character classes, words that repeat the word before, and word pairs
seen before in the text.  Words tell prose from spam and keyword lists; surface terms tell it
from symbol runs, shouting, and looping text in any language.  Weighted by how many labelled
documents lack them (TF-IDF), and reduced to their main directions by a singular value
decomposition, they give each text a short vector.  The labelled vectors go to every task; their number is bounded by
``labelled.EXAMPLES``.  Every text is compared with all of them, block by block, and its
nearest neighbours vote, weighted by a power of their cosine.
"""

from __future__ import annotations

from dataclasses import dataclass
from operator import eq

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark.llm.labelled import class_sizes, examples, held_out, vote
from tallyspark.llm.text import ROWS_PER_STEP, documents, map_arrow, utf8, word_hashes
from tallyspark.sources.tables import read_table

#: Terms that words are hashed to.
WORD_TERMS = 1 << 13
DIMENSIONS = 64
NEIGHBOURS = 25
#: Cosines are raised to this power before they weight a vote, as even unlike texts share most directions.
SHARPNESS = 100
#: Texts scored at a time; each takes several rows of N_TERMS numbers.
TEXTS_AT_ONCE = 50
#: Texts scoring at least this are predicted to be good.
THRESHOLD = 0.3
_CLASSES = [b"abcdefghijklmnopqrstuvwxyz", b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b" ", b"\t\n\v\f\r", b".", b",", b"!?", b"#*$%&|<>", bytes(range(128, 256))]
_N = len(_CLASSES) + 1  # the last class takes all other characters
_CLASS_OF = bytes(next((k for k, own in enumerate(_CLASSES) if b in own), _N - 1) for b in range(256))
N_SURFACE = _N * _N + 2
N_TERMS = WORD_TERMS + N_SURFACE
# Letters in lower case; other ASCII characters but digits part words.
_WORD_BYTES = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in bytes(range(256)).lower())
_STEP = 1 << 20


def surface_terms(text: bytes) -> np.ndarray:
    """How often each surface term occurs in ``text``."""
    counts = np.zeros(N_SURFACE)
    kinds = np.frombuffer(text.translate(_CLASS_OF), np.uint8)
    for at in range(0, len(kinds) - 1, _STEP):
        part = kinds[at : at + _STEP + 1]
        counts[:-2] += np.bincount(part[:-1] * np.uint8(_N) + part[1:], minlength=_N * _N)
    words = text.split()
    counts[-2] = sum(map(eq, words, words[1:]))
    counts[-1] = max(0, len(words) - 1) - len(set(zip(words, words[1:], strict=False)))
    return counts


def text_terms(text: bytes) -> np.ndarray:
    """How often each word term, and after them each surface term, occurs in ``text``."""
    hashes = word_hashes(text.translate(_WORD_BYTES).split())
    words = np.bincount((hashes % np.uint64(WORD_TERMS)).astype(np.int64), minlength=WORD_TERMS)
    return np.concatenate([words, surface_terms(text)]).astype(np.float32)


def main_directions(rows: np.ndarray, most: int) -> np.ndarray:
    """The first right singular vectors of ``rows`` as columns, by subspace iteration."""
    found = np.random.default_rng(0).standard_normal((rows.shape[1], min(most + 16, *rows.shape))).astype(np.float32)
    for _ in range(8):
        found = np.linalg.qr(rows.T @ (rows @ found))[0]
    _, sizes, turn = np.linalg.svd(rows @ found, full_matrices=False)
    return found @ turn[: min(most, int((sizes > 1e-4 * sizes[0]).sum()))].T


@dataclass
class QualityModel:
    weights: np.ndarray  # of each term
    directions: np.ndarray  # terms x dimensions
    vectors: np.ndarray  # labelled documents x dimensions
    labels: np.ndarray
    class_weights: np.ndarray
    base: float

    def weigh(self, counts: np.ndarray) -> np.ndarray:
        """TF-IDF weights of the words, at length 1, and of the surface terms."""
        words = np.log1p(counts[:, :WORD_TERMS]) * self.weights[:WORD_TERMS]
        words /= np.maximum(np.linalg.norm(words, axis=1, keepdims=True), 1e-12)
        surface = counts[:, WORD_TERMS:]
        share = np.sqrt(surface / np.maximum(surface[:, :-2].sum(1, keepdims=True), 1))
        return np.hstack([words, share * self.weights[WORD_TERMS:]])

    def embed(self, counts: np.ndarray) -> np.ndarray:
        return self.place(self.weigh(counts))

    def place(self, weighed: np.ndarray) -> np.ndarray:
        latent = weighed @ self.directions
        return latent / np.maximum(np.linalg.norm(latent, axis=1, keepdims=True), 1e-12)

    def score(self, counts: np.ndarray) -> np.ndarray:
        near = min(NEIGHBOURS, len(self.labels))
        if not near:
            return np.full(len(counts), self.base)
        cosine = self.embed(counts) @ self.vectors.T
        best = np.argpartition(-cosine, near - 1, axis=1)[:, :near]
        close = np.take_along_axis(cosine, best, 1)
        return vote(np.maximum(close, 0) ** SHARPNESS, self.labels[best], self.class_weights[best], self.base)


def _count_terms(texts: DataFrame, kept: str) -> DataFrame:
    """``kept`` columns, the terms that each text has (16-bit integers), and how often (32-bit integers)."""

    def step(batch: pa.RecordBatch) -> pa.RecordBatch:
        counts = [text_terms(t) for t in batch["text"].to_pylist()]
        held = [np.flatnonzero(c) for c in counts]
        names = [f.split()[0] for f in kept.split(", ")]
        terms = pa.array([h.astype("<u2").tobytes() for h in held], pa.binary())
        often = pa.array([c[h].astype("<i4").tobytes() for c, h in zip(counts, held, strict=True)], pa.binary())
        return pa.RecordBatch.from_arrays([*(batch[n] for n in names), terms, often], [*names, "terms", "counts"])

    return map_arrow(texts, step, f"{kept}, terms binary, counts binary")


def fit(docs: DataFrame, labels: DataFrame) -> QualityModel:
    """Learn from labelled documents that are not held out, at most EXAMPLES of each class."""
    sizes = class_sizes(labels, "quality")
    chosen = examples(docs, labels, "quality").select("doc_id", F.col("label").cast("int"), utf8().alias("text"))
    rows = sorted(_count_terms(chosen, "doc_id long, label int").collect())
    return learn([(r.label, np.frombuffer(r.terms, "<u2"), np.frombuffer(r.counts, "<i4")) for r in rows], sizes)


def learn(rows: list[tuple[int, np.ndarray, np.ndarray]], sizes: dict[int, int]) -> QualityModel:
    """``rows``: label, terms and their counts of each document; ``sizes``: labelled documents of each class."""
    known = np.array([label for label, _, _ in rows], int)
    base = sizes.get(1, 0) / max(1, sum(sizes.values()))
    held = np.bincount(np.concatenate([np.empty(0, np.int64), *(terms for _, terms, _ in rows)]).astype(np.int64), minlength=N_TERMS)
    weights = (np.log((len(rows) + 1) / (held + 1)) + 1).astype(np.float32)
    share = np.array([sizes.get(c, 0) / max(1, (known == c).sum()) for c in (0, 1)])
    model = QualityModel(weights, np.zeros((N_TERMS, 0), np.float32), np.zeros((0, 0), np.float32), known, share[known], base)
    if len(rows):
        weighed = np.empty((len(rows), N_TERMS), np.float32)
        for at in range(0, len(rows), ROWS_PER_STEP):
            part = rows[at : at + ROWS_PER_STEP]
            counts = np.zeros((len(part), N_TERMS), np.float32)
            for own, (_, terms, often) in zip(counts, part, strict=True):
                own[terms] = often
            weighed[at : at + len(part)] = model.weigh(counts)
        model.directions = main_directions(weighed, DIMENSIONS)
        model.vectors = model.place(weighed)
    return model


def quality_score(spark: SparkSession, model: QualityModel, text: str = "text") -> Column:
    """The score of a text column; null counts as empty.

    A text without a term gets the share of good documents among labelled ones.
    """
    shared = spark.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        parts = [texts[at : at + TEXTS_AT_ONCE] for at in range(0, len(texts), TEXTS_AT_ONCE)]
        return pd.Series(np.concatenate([shared.value.score(np.array([text_terms(t) for t in part])) for part in parts] or [[]]))

    return score(utf8(text))


def keep_good(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``docs`` without the texts that score below THRESHOLD; all columns stay as they are."""
    score = quality_score(docs.sparkSession, fit(docs, labels))
    return docs.filter(score >= THRESHOLD)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """doc_id, held_out, score and predicted (1: good) of every document.

    Repeated rows give repeated results, other columns are ignored, and an empty table gives
    an empty result.  Without labels every score is 0.
    """
    docs = documents(spark, data_dir)
    score = quality_score(spark, fit(docs, read_table(spark, data_dir, "labels")))
    scored = docs.select(F.col("doc_id").cast("long"), score.alias("score"))
    return scored.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
