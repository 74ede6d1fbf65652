"""Held-out accuracy of the classifiers, exactness of the neighbour search, and odd rows."""

from __future__ import annotations

import math
import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tallyspark.llm import language, quality, toxicity
from tallyspark.sources.tables import read_table

ODD = [(10**6, None), (10**6 + 1, ""), (10**6 + 2, " 12 %"), (10**6 + 3, "x " * 50_000), (None, "some text"), (10**6, None)]


def odd_docs(spark):
    return spark.createDataFrame([(*r, 1.0) for r in ODD], "doc_id long, text string, score double")


def accuracy(found, labels, label):
    rows = found.filter("held_out").join(labels, "doc_id").collect()
    return sum(r.predicted == r[label] for r in rows) / len(rows)


def test_quality_and_toxicity_on_held_out_documents(spark, medium_dir, data_root):
    folder = os.path.join(data_root, "sf0.1")
    labels = read_table(spark, folder, "labels")
    assert accuracy(quality.document_quality(spark, folder), labels, "quality") > 0.97
    assert accuracy(toxicity.document_toxicity(spark, folder), labels, "toxic") > 0.95


def test_quality_depends_on_the_words(spark):
    # Prose and spam are made up for the test; their words have the same letter shapes.
    rng = random.Random(2)

    def texts(letters, n):
        own = ["".join(rng.choice(letters) for _ in range(5)) for _ in range(60)]
        return [" ".join(rng.choice(own) for _ in range(60)).capitalize() + "." for _ in range(n)]

    rows = [(i, t, i % 2) for i, t in enumerate(t for pair in zip(texts("abcdefghijklm", 150), texts("nopqrstuvwxyz", 150), strict=True) for t in pair)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    found = docs.select("doc_id", "quality", quality.quality_score(spark, quality.fit(docs, docs)).alias("score"), quality.held_out().alias("held_out"))
    assert all((r.score > 0.5) == r.quality for r in found.filter("held_out").collect())


def test_toxicity_rests_on_rare_words_too(spark):
    # Texts and insults are made up for the test; each insult is in 16 texts only.
    rng = random.Random(7)
    plain = ["".join(rng.choice("abcdefghijklm") for _ in range(6)) for _ in range(300)]
    rows = [(i, " ".join([*rng.choices(plain, k=12), *(["nopqrstuvw"[i // 2 % 10] * 5] * 2 if i % 2 else [])]), i % 2) for i in range(320)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    found = toxicity.score_toxicity(docs, docs).join(docs, "doc_id").filter(toxicity.held_out()).collect()
    assert found and all(r.neighbours for r in found)
    assert min(r.score for r in found if r.toxic) > max(r.score for r in found if not r.toxic)


def test_languages_of_held_out_documents(spark, medium_dir):
    found = language.document_languages(spark, medium_dir).filter("held_out").join(read_table(spark, medium_dir, "documents"), "doc_id")
    rows = found.filter("lang is not null").collect()
    assert sum(r.lang == r.lang_pred for r in rows) / len(rows) > 0.97


def test_forward_pass_sums_all_segmentations():
    model = language.LanguageModel(["▁", "a", "b", "ab", "▁a", "ba"], {"x": {1: 5, 3: 2}, "y": {2: 9, 4: 1}})

    def plain(text, k):
        if not text:
            return 1.0
        return sum(model.chances[model.number[text[:n]], k] * plain(text[n:], k) for n in range(1, len(text) + 1) if text[:n] in model.number)

    words = ["a", "abab", "bbaab"]
    for word, got in zip(words, model.word_chances(words), strict=True):
        assert np.allclose(got, [math.log(plain("▁" + word, k)) for k in (0, 1)])


def test_neighbour_search_is_exact():
    rng = random.Random(1)
    idf = np.array([rng.uniform(1, 9) for _ in range(40)])

    def vector():
        terms = rng.sample(range(40), rng.randint(1, 6))
        return terms, [rng.randint(1, 4) for _ in terms]

    rows = [(i, i % 2, *vector()) for i in range(700)]
    index = toxicity.CosineIndex(rows, idf, {0: 1.0, 1: 1.0}, 0.1)
    dense = np.zeros((700, 40))
    for i, _, terms, counts in rows:
        dense[i, terms] = index.weigh(terms, counts)
    for _ in range(50):
        terms, counts = vector()
        query = np.zeros(40)
        query[terms] = index.weigh(terms, counts)
        want = np.sort(dense @ query)[::-1][: toxicity.NEIGHBOURS]
        cosines = index.nearest(terms, counts)[1]
        assert np.allclose(cosines, want[want > 0])


@pytest.mark.parametrize("label", ["quality", "toxic"])
def test_odd_rows_get_scores(spark, small_dir, label):
    labels, docs = read_table(spark, small_dir, "labels"), odd_docs(spark)
    for table in (labels, labels.limit(0)):
        if label == "toxic":
            rows = toxicity.score_toxicity(docs, table).collect()
        else:
            rows = docs.select("doc_id", quality.quality_score(spark, quality.fit(docs, table)).alias("score")).collect()
        assert len(rows) == len(ODD) and all(0 <= r.score <= 1 for r in rows)


def test_odd_rows_get_languages(spark):
    path = f"{os.environ['TOKENIZER_DIR']}/piece_bpe_32k.model"
    learned = spark.createDataFrame([("the house", "en"), ("das haus", "de"), (None, "fr"), ("x", None)], "text string, lang string")
    got = {r.doc_id: r.lang_pred for r in language.identify_languages(odd_docs(spark), learned, path).collect()}
    assert got[10**6] == got[10**6 + 1] == got[10**6 + 2] == "und" and got[None] in ("de", "en")
    assert {r.lang_pred for r in language.identify_languages(odd_docs(spark), learned.limit(0), path).collect()} == {"und"}


def test_pipeline_keeps_columns_and_ends_in_tokens(spark, small_dir):
    docs = read_table(spark, small_dir, "documents")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, small_dir)
        assert kept.columns == docs.columns
        assert 0 < kept.count() <= docs.count()
        assert stage(spark, docs.limit(0), small_dir).count() == 0
        docs = kept.checkpoint()
    tokens = corpus_pipeline.run(spark, small_dir)
    assert tokens.columns == ["doc_id", "ids"] and tokens.count() == docs.count()


def test_pipeline_stages_leave_other_columns_alone(spark, small_dir):
    names = ["_score", "_row", "_runs", "_rest"]
    docs = read_table(spark, small_dir, "documents").withColumns({name: F.concat(F.lit(name), F.col("doc_id").cast("string")) for name in names})
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, small_dir)
        assert kept.columns == docs.columns
        assert all(r[name] == f"{name}{r.doc_id}" for r in kept.select("doc_id", *names).collect() for name in names)
