"""Toxicity scores from the nearest labelled documents by exact TF-IDF cosine.

Terms are all words that labelled documents hold, and those word stems (first letters, which
catches compounds) that toxic ones hold far more often than others do.  Document frequencies
are counted over all documents.  As most words of a toxic text are harmless, the weight of a term also
grows with the evidence that it tells the classes apart; no word is left out for a lack of it.
The labelled documents form an inverted index in blocks with their largest weights.  A block is skipped
only if it cannot hold a near enough document, so the nearest neighbours are exact.

The neighbours vote with their cosine as weight; their ids and cosines are returned as
evidence.  A text without any term gets the share of toxic documents among labelled ones
without a term.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark.llm.labelled import class_sizes, examples, held_out, vote
from tallyspark.llm.text import documents, map_arrow
from tallyspark.session import new_work_dir
from tallyspark.sources.tables import read_table

#: Letters of the stems of a word.
STEMS = (4, 5, 6, 7)
#: A stem must tell the classes apart by this log-likelihood ratio: chance does not reach it in a million terms.
EVIDENCE = 12
#: ... and be so many times as frequent in toxic documents.
PURITY = 10
NEIGHBOURS = 15
#: Terms held by more than this share of the labelled documents are searched by blocks ...
COMMON = 1 / 8
#: ... of so many documents, at least as many as there are neighbours.
BLOCK = 64
#: Sums in another order differ by less.
ROUNDING = 1e-9
#: Texts scoring at least this are predicted to be toxic.
THRESHOLD = 0.5
_WORD = re.compile(r"[^\W\d_]{2,}")
_VECTORS = "doc_id long, terms array<int>, counts array<int>"


def _words(text: str) -> list[str]:
    return _WORD.findall(text.lower())


def _terms(word: str) -> list[str]:
    return [word, *(word[:n] + "*" for n in STEMS if len(word) >= n)]


def find_terms(texts: DataFrame, sizes: dict[int, int]) -> dict[str, float]:
    """All words of labelled ``texts`` (text, label) and the stems that speak for toxicity, with their evidence."""

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: Counter = Counter()
        for batch in batches:
            for text, label in zip(batch["text"].to_pylist(), batch["label"].to_pylist(), strict=True):
                seen.update((t, label) for t in {t for w in set(_words(text)) for t in _terms(w)})
        if seen:
            terms, labels = zip(*seen, strict=True)
            yield pa.RecordBatch.from_arrays([pa.array(terms), pa.array(labels, pa.int32()), pa.array(list(seen.values()), pa.int64())], ["term", "label", "n"])

    found = texts.mapInArrow(count, "term string, label int, n long").groupBy("term")
    by_class = found.agg(*(F.sum(F.when(F.col("label") == c, F.col("n")).otherwise(0)).alias(f"n{c}") for c in (0, 1)))
    # Log-likelihood ratio of the split between the classes against a split by their sizes.
    total, n1, n0 = max(1, sum(sizes.values())), F.col("n1"), F.col("n0")
    expected = {c: (n1 + n0) * (sizes.get(c, 0) / total) for c in (0, 1)}
    evidence = sum(F.when(n > 0, n * F.log(n / expected[c])).otherwise(0.0) for c, n in ((1, n1), (0, n0)))
    telling = (F.col("evidence") >= EVIDENCE) & (n1 * sizes.get(0, 0) > PURITY * n0 * sizes.get(1, 0))
    kept = by_class.withColumn("evidence", F.greatest(evidence, F.lit(0.0))).filter(~F.col("term").endswith("*") | telling)
    return dict(sorted((r.term, r.evidence) for r in kept.select("term", "evidence").collect()))


def vectors(docs: DataFrame, terms: Iterable[str]) -> DataFrame:
    """doc_id, the numbers of the terms that a text holds, and how often it does."""
    numbers = {t: i for i, t in enumerate(terms)}
    shared = docs.sparkSession.sparkContext.broadcast((numbers, {t[: STEMS[0]] for t in numbers if t.endswith("*")}))

    def step(batch: pa.RecordBatch) -> pa.RecordBatch:
        number, stems = shared.value
        found = []
        for text in batch["text"].to_pylist():
            held: Counter = Counter()
            for word, n in Counter(_words(text)).items():
                if word in number:
                    held[number[word]] += n
                if word[: STEMS[0]] in stems:
                    for term in _terms(word)[1:]:
                        if term in number:
                            held[number[term]] += n
            found.append(held)
        own, counts = (pa.array([list(part) for part in parts], pa.list_(pa.int32())) for parts in (found, [f.values() for f in found]))
        return pa.RecordBatch.from_arrays([batch["doc_id"], own, counts], ["doc_id", "terms", "counts"])

    rows = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    return map_arrow(rows, step, _VECTORS)


class CosineIndex:
    """Labelled TF-IDF vectors by term, searched exactly.

    A term that few documents hold has a list of them.  Terms that many hold have their weights in *blocks*
    of documents that are alike, with the largest weight in each block.  A search adds up the lists, bounds
    what the other terms can add in each block, and looks into those blocks only that can still
    hold one of the nearest documents.
    """

    def __init__(self, rows: list[tuple[int, int, list[int], list[int]]], idf: np.ndarray, class_weights: dict[int, float], base: float) -> None:
        """``rows``: doc_id, label, terms and counts of each labelled document; ``idf``: weight of each term."""
        self.idf, self.base = idf, base
        rows = sorted((r for r in rows if r[2]), key=lambda r: r[0])
        terms = np.concatenate([np.empty(0, np.int64), *(r[2] for r in rows)]).astype(np.int64)
        order = np.argsort(terms, kind="stable")
        places = np.repeat(np.arange(len(rows)), [len(r[2]) for r in rows])[order]
        self.weights = np.concatenate([np.empty(0), *(self.weigh(r[2], r[3]) for r in rows)])[order]
        self.starts = np.searchsorted(terms[order], np.arange(len(idf) + 1))
        self.lengths = np.diff(self.starts)

        common = np.flatnonzero(self.lengths > len(rows) * COMMON)
        self.common = np.full(len(idf), -1)  # a common term's row in the blocks
        self.common[common] = np.arange(len(common))
        n_blocks = max(1, -(-len(rows) // BLOCK))
        table = np.zeros((len(common), n_blocks * BLOCK))
        for i, term in enumerate(common):
            held = slice(self.starts[term], self.starts[term + 1])
            table[i, places[held]] = self.weights[held]
        # Documents with the same weightiest common term and label are mostly alike in language and kind.
        heaviest = table[:, : len(rows)].argmax(0) if len(common) else np.zeros(len(rows))
        alike = np.lexsort(([r[1] for r in rows], heaviest))
        table[:, : len(rows)] = table[:, alike]
        self.blocks = np.ascontiguousarray(table.reshape(len(common), n_blocks, BLOCK).transpose(1, 0, 2))
        self.most = np.ascontiguousarray(self.blocks.max(2).T)
        self.places = np.argsort(alike)[places]
        self.ids = np.array([rows[i][0] for i in alike], np.int64)
        self.labels = np.array([rows[i][1] for i in alike], float)
        self.class_weights = np.array([class_weights[rows[i][1]] for i in alike], float)

    def weigh(self, terms: list[int], counts: list[int]) -> np.ndarray:
        weight = (1 + np.log(counts)) * self.idf[terms]
        return weight / np.linalg.norm(weight)

    def _listed(self, terms: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """What terms with lists add to each document's cosine, by block."""
        lengths = self.lengths[terms]
        ends = np.cumsum(lengths)
        held = np.repeat(self.starts[terms] - ends + lengths, lengths) + np.arange(lengths.sum())
        added = np.bincount(self.places[held], self.weights[held] * np.repeat(weights, lengths), len(self.blocks) * BLOCK)
        return added.reshape(-1, BLOCK)

    def nearest(self, terms: list[int], counts: list[int]) -> tuple[np.ndarray, np.ndarray]:
        """Positions and cosines of the NEIGHBOURS most similar documents, without those that share no term."""
        own, weights = np.asarray(terms), self.weigh(terms, counts)
        common = self.common[own]
        listed = self._listed(own[common < 0], weights[common < 0])
        shared = np.zeros(len(self.most))
        shared[common[common >= 0]] = weights[common >= 0]
        bounds = listed.max(1) + shared @ self.most
        cosines = np.zeros_like(listed)

        def look_into(blocks: np.ndarray) -> float:
            """Complete the cosines in ``blocks``; returns the least that a nearest document can have so far."""
            for block in blocks.tolist():
                cosines[block] = listed[block] + shared @ self.blocks[block]
            return np.partition(cosines, -NEIGHBOURS, axis=None)[-NEIGHBOURS]

        by_bound = np.argsort(-bounds)
        first = NEIGHBOURS // BLOCK + 1
        least = look_into(by_bound[:first])
        rest = by_bound[first:]
        least = look_into(rest[bounds[rest] >= least - ROUNDING])
        found = cosines.ravel()
        best = np.flatnonzero((found >= least) & (found > 0))
        best = best[np.lexsort((self.ids[best], -found[best]))][:NEIGHBOURS]
        return best, found[best]

    def score(self, terms: list[int], counts: list[int]) -> tuple[float, list[int], list[float]]:
        """Toxicity from 0 to 1, and the neighbours it rests on."""
        if not terms or not len(self.ids):
            return self.base, [], []
        best, cosines = self.nearest(terms, counts)
        score = vote(cosines, self.labels[best], self.class_weights[best], self.base)
        return float(score), self.ids[best].tolist(), cosines.tolist()


def score_toxicity(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """doc_id, score, and the ids and cosines of the labelled documents behind it.

    Learns from labelled documents that are not held out, at most labelled.EXAMPLES of each
    class.  Null text counts as empty; repeated rows give repeated results, other columns are
    ignored, and an empty table gives an empty result.  Without labels every score is 0.
    """
    spark = docs.sparkSession
    sizes = class_sizes(labels, "toxic")
    chosen = examples(docs, labels, "toxic").withColumn("label", F.col("label").cast("int")).fillna({"text": ""})
    chosen.write.parquet(path := new_work_dir(spark, "examples"))
    chosen = spark.read.parquet(path)
    sampled = {r.label: r["count"] for r in chosen.groupBy("label").count().collect()}
    terms = find_terms(chosen, sampled)

    vectors(docs, terms).write.parquet(path := new_work_dir(spark, "vectors"))
    found = spark.read.parquet(path)
    n_docs = found.count()
    idf = np.full(len(terms), np.log(n_docs + 1.0) + 1)
    for r in found.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        idf[r.term] = np.log((n_docs + 1) / (r["count"] + 1)) + 1
    weight = idf * (1 + np.fromiter(terms.values(), float, len(terms)))

    own = chosen.select("doc_id", "label").join(vectors(chosen, terms), "doc_id")
    rows = [(r.doc_id, r.label, r.terms, r.counts) for r in own.collect()]
    weights = {c: sizes.get(c, 0) / max(1, sampled.get(c, 0)) for c in (0, 1)}
    bare = [sum(weights[c] for _, label, held, _ in rows if label == c and not held) for c in (0, 1)]
    index = spark.sparkContext.broadcast(CosineIndex(rows, weight, weights, bare[1] / max(1.0, sum(bare))))

    def step(batch: pa.RecordBatch) -> pa.RecordBatch:
        scores, ids, cosines = zip(*map(index.value.score, batch["terms"].to_pylist(), batch["counts"].to_pylist()), strict=True)
        return pa.RecordBatch.from_arrays(
            [batch["doc_id"], pa.array(scores), pa.array(ids, pa.list_(pa.int64())), pa.array(cosines, pa.list_(pa.float64()))],
            ["doc_id", "score", "neighbours", "cosines"],
        )

    return map_arrow(found, step, "doc_id long, score double, neighbours array<long>, cosines array<double>")


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """doc_id, held_out, score, predicted (1: toxic) and the evidence of every document."""
    scored = score_toxicity(documents(spark, data_dir), read_table(spark, data_dir, "labels"))
    predicted = (F.col("score") >= THRESHOLD).cast("int").alias("predicted")
    return scored.select("doc_id", held_out().alias("held_out"), "score", predicted, "neighbours", "cosines")
