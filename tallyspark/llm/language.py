"""Language identification by unigrams over word pieces, summed over all segmentations.

For each language, every piece of a fixed public vocabulary has a probability, learned from
all labelled documents.  A word can usually be cut into pieces in many ways; a forward pass
over its letters adds up the probabilities of all of them.  The language under which a text's
words are likeliest wins.
"""

from __future__ import annotations

import os
import re
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark.llm.text import documents, fold, map_arrow

#: Rows with crc32(doc_id) modulo FOLDS equal to HELD_OUT are never learned from.
FOLDS, HELD_OUT = 3, 1
UNKNOWN = "und"
_START = "▁"  # begins the vocabulary's pieces that begin a word
_WORD = re.compile(r"[^\W\d_]+")
_SMOOTHING = 0.1
#: A letter that is no piece has this probability in every language.
_FLOOR = 1e-7
#: Longer words are read in parts of this many letters.
_LONGEST = 40
_MOST_WORDS = 400_000


def _words(text: str) -> list[str]:
    words = _WORD.findall(text.lower())
    if any(len(w) > _LONGEST for w in words):
        return [w[i : i + _LONGEST] for w in words for i in range(0, len(w), _LONGEST)]
    return words


def vocabulary(path: str) -> list[str]:
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=path)
    return [model.id_to_piece(i) for i in range(model.get_piece_size())]


def piece_counts(docs: DataFrame, path: str) -> DataFrame:
    """lang, piece (its id) and n over the words of ``docs`` (text, lang), cut by the vocabulary's own model."""

    def flush(seen: dict[str, Counter], model: object) -> Iterator[pa.RecordBatch]:
        for lang, words in seen.items():
            ids = model.encode(list(words), num_threads=1)
            total = np.bincount(np.concatenate([*map(np.asarray, ids)]), np.repeat([*words.values()], [*map(len, ids)]))
            own = np.flatnonzero(total)
            yield pa.RecordBatch.from_arrays([pa.array([lang] * len(own)), pa.array(own), pa.array(total[own].astype(np.int64))], ["lang", "piece", "n"])
        seen.clear()

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import sentencepiece

        model, seen = sentencepiece.SentencePieceProcessor(model_file=path), defaultdict(Counter)
        for batch in batches:
            for text, lang in zip(batch["text"].to_pylist(), batch["lang"].to_pylist(), strict=True):
                if words := _words(text):
                    seen[lang].update(words)
                    if len(seen[lang]) > _MOST_WORDS:
                        yield from flush(seen, model)
        yield from flush(seen, model)

    rows = docs.filter("text is not null and lang is not null").select("text", "lang")
    return rows.mapInArrow(count, "lang string, piece long, n long").groupBy("lang", "piece").agg(F.sum("n").alias("n"))


class LanguageModel:
    """Piece probabilities of every language."""

    def __init__(self, pieces: list[str], counts: dict[str, dict[int, int]]) -> None:
        self.languages = sorted(counts)
        total = np.full((len(pieces), len(self.languages)), _SMOOTHING)
        for k, lang in enumerate(self.languages):
            for piece, n in counts[lang].items():
                total[piece, k] += n
        self.chances = total / total.sum(0)
        self.number = {p: i for i, p in enumerate(pieces) if p.removeprefix(_START).isalpha() or p == _START}
        # Beginnings of pieces that are none themselves, so a search knows when to stop.
        self.begun = {p[:n]: None for p in self.number for n in range(1, len(p))} | self.number
        self._forget()

    def _forget(self) -> None:
        self.known: dict[str, int] = {}
        self.values = np.zeros((0, len(self.languages)), np.float32)

    def word_chances(self, words: list[str]) -> np.ndarray:
        """Log probability of each word in each language: a forward pass over all words at once."""
        begun = self.begun
        steps: dict[int, list[int]] = defaultdict(list)  # by end: word, start and piece in one number
        floor = len(self.chances)
        for k, word in enumerate(words):
            text = _START + word
            for a in range(len(text)):
                place = (k * 64 + a) << 32
                if self.number.get(text[a]) is None:
                    steps[a + 1].append(place + floor)
                for b in range(a + 1, len(text) + 1):
                    part = text[a:b]
                    if part not in begun:
                        break
                    if (piece := begun[part]) is not None:
                        steps[b].append(place + piece)
        sizes = np.array([len(w) + 1 for w in words])
        chances = np.vstack([self.chances, np.full(len(self.languages), _FLOOR)])
        forward = np.zeros((len(words), sizes.max(initial=0) + 1, len(self.languages)))
        forward[:, 0] = 1
        for b in sorted(steps):
            packed = np.array(steps[b], np.int64)
            k, a, piece = packed >> 38, packed >> 32 & 63, packed & 0xFFFFFFFF
            reached = forward[k, a] * chances[piece]
            first = np.flatnonzero(np.diff(k, prepend=-1))
            forward[k[first], b] = np.add.reduceat(reached, first)
        return np.log(np.maximum(forward[np.arange(len(words)), sizes], 1e-300))

    def predict(self, texts: list[str | None]) -> list[tuple[str, float]]:
        """The likeliest language of each text, and its share of the probability."""
        split = [_words(t or "") for t in texts]
        new = list(set().union(*split).difference(self.known))
        if len(self.known) + len(new) > _MOST_WORDS:
            self._forget()
            new = list(set().union(*split))
        for at in range(0, len(new), 20_000):
            part = new[at : at + 20_000]
            self.known.update(zip(part, range(len(self.known), len(self.known) + len(part)), strict=True))
            self.values = np.vstack([self.values, self.word_chances(part).astype(np.float32)])
        out = []
        for text, words in zip(texts, split, strict=True):
            if not self.languages or not any(map(str.isalpha, text or "")):
                out.append((UNKNOWN, 0.0))
                continue
            logs = self.values[[self.known[w] for w in words]].sum(0, dtype=float)
            share = np.exp(logs - logs.max())
            out.append((self.languages[int(share.argmax())], float(share.max() / share.sum())))
        return out


def identify_languages(docs: DataFrame, learned: DataFrame, path: str) -> DataFrame:
    """doc_id, lang_pred and score of every text of ``docs``, learning from ``learned`` (text, lang).

    Null text and text without a letter give ``und`` and 0; so does everything if nothing was
    learned.  Of equally likely languages the first by name is taken.  Repeated rows give
    repeated results, other columns are ignored, and an empty table gives an empty result.
    """
    counts: dict[str, dict[int, int]] = defaultdict(dict)
    for r in piece_counts(learned, path).collect():
        counts[r.lang][r.piece] = r.n
    model = docs.sparkSession.sparkContext.broadcast(LanguageModel(vocabulary(path), counts))

    def step(batch: pa.RecordBatch) -> pa.RecordBatch:
        langs, scores = zip(*model.value.predict(batch["text"].to_pylist()), strict=True)
        return pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(langs), pa.array(scores)], ["doc_id", "lang_pred", "score"])

    return map_arrow(docs.select(F.col("doc_id").cast("long"), "text"), step, "doc_id long, lang_pred string, score double")


def document_languages(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """doc_id, held_out, lang_pred and score of every document; held-out documents are never learned from."""
    docs, held_out = documents(spark, data_dir), fold("doc_id", FOLDS) == HELD_OUT
    path = f"{tokenizer_dir or os.environ['TOKENIZER_DIR']}/piece_bpe_32k.model"
    found = identify_languages(docs, docs.filter(~held_out), path)
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
