"""Labelled documents to learn from, and neighbours' votes."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyspark.llm.text import fold

#: Rows with crc32(doc_id) modulo this equal to 0 are held out.
FOLDS = 5
#: Labelled documents of each class that a classifier is fitted on, at most.
EXAMPLES = 3000


def held_out() -> F.Column:
    return fold("doc_id", FOLDS) == 0


def class_sizes(labels: DataFrame, label: str) -> dict[int, int]:
    """Learnable labelled documents of each class."""
    own = labels.filter(~held_out() & F.col(label).isin(0, 1)).groupBy("doc_id").agg(F.max(label).alias("label"))
    return {r.label: r["count"] for r in own.groupBy("label").count().collect()}


def _sketch(seed: int) -> F.Column:
    """The least hash of a text's 5-word shingles: equal for most pairs of near copies."""
    words = F.split(F.coalesce("text", F.lit("")), r"\s+")
    return F.transform(
        F.array(words), lambda w: F.array_min(F.transform(F.sequence(F.lit(1), F.greatest(F.size(w) - 4, F.lit(1))), lambda i: F.xxhash64(F.slice(w, i, 5), F.lit(seed))))
    )[0]


def examples(docs: DataFrame, labels: DataFrame, label: str, most: int = EXAMPLES) -> DataFrame:
    """doc_id, text and label (0 or 1) of at most ``most`` documents of each class, none held out.

    The choice is by a hash of the id, so it is the same in every run.  A document with both
    labels counts as 1, and a repeated doc_id gives its smallest text.  Of near copies with the
    same label only one is kept, or a text copied often would make its every word look telling.
    """
    own = labels.filter(~held_out() & F.col(label).isin(0, 1)).groupBy("doc_id").agg(F.max(label).alias("label"))
    chosen = [own.filter(F.col("label") == c).orderBy(F.xxhash64("doc_id"), "doc_id").limit(most) for c in (0, 1)]
    texts = docs.select(F.col("doc_id").cast("long"), "text").join(chosen[0].union(chosen[1]), "doc_id")
    texts = texts.groupBy("doc_id", "label").agg(F.min("text").alias("text"))
    for seed in (1, 2, 3):
        kept = texts.groupBy("label", _sketch(seed).alias("sketch")).agg(F.min(F.struct("doc_id", "text")).alias("one"))
        texts = kept.select("one.doc_id", "label", "one.text")
    return texts


def vote(similarity: np.ndarray, labels: np.ndarray, weights: np.ndarray, base: float) -> np.ndarray:
    """Share of label 1 among neighbours (last axis), weighted by similarity and class weight.

    ``base`` is the score where no neighbour is similar; it counts as a faint neighbour elsewhere.
    """
    power = np.maximum(similarity, 0) * weights
    return ((power * labels).sum(-1) + 1e-3 * base) / (power.sum(-1) + 1e-3)
