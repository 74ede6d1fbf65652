"""Repeated passages against a brute-force version over all windows."""

from __future__ import annotations

import hashlib
import random

from tallyspark.llm import repeats


def brute(docs: list[tuple[int | None, str | None]], length: int) -> list[tuple]:
    first: dict[tuple, int] = {}
    split = [(i, (t or "").encode().split()) for i, t in docs]
    for i, words in split:
        for k in range(len(words) - length + 1):
            window = tuple(words[k : k + length])
            if i is not None:
                first[window] = min(i, first.get(window, i))
    out = []
    for i, words in split:
        gone = set()
        for k in range(len(words) - length + 1):
            if i is not None and first[tuple(words[k : k + length])] < i:
                gone.update(range(k, k + length))
        kept = [w for k, w in enumerate(words) if k not in gone]
        out.append((i, len(words), len(gone), hashlib.sha256(b" ".join(kept)).hexdigest()))
    return out


def corpus(rng: random.Random) -> list[tuple[int | None, str | None]]:
    def prose(n: int) -> list[str]:
        return [f"w{rng.randrange(500)}" for _ in range(n)]

    passages = [prose(rng.choice([49, 50, 51, 80, 300])) for _ in range(8)]
    texts: list[str | None] = [None, "", " \n\t", "one", "no " * 49, "no " * 50, "no " * 51, "no " * 4000, "a b " * 60, "b a " * 60]
    for _ in range(120):
        parts = [prose(rng.randint(0, 90))]
        for _ in range(rng.randint(0, 3)):
            passage = list(rng.choice(passages))
            if rng.random() < 0.4:
                passage[rng.randrange(len(passage))] = "edited"
            parts += [passage[rng.choice([0, 0, 7]) :], prose(rng.randint(0, 60))]
        texts.append(rng.choice([" ", "\n", "  "]).join(w for p in parts for w in p))
    texts += texts[5:40]
    ids: list[int | None] = list(range(len(texts)))
    rng.shuffle(ids)
    return [*zip(ids, texts, strict=True), (3, texts[20]), (3, texts[30]), (None, texts[15]), (None, texts[15]), (ids[12], texts[12])]


def test_removed_words_match_brute_force(spark):
    rows = corpus(random.Random(8))
    docs = spark.createDataFrame([(*r, "x", 1) for r in rows], "doc_id long, text string, row string, start int").repartition(5)
    for length in (50, 20):
        got = sorted(map(tuple, repeats.kept_words(docs, length).collect()), key=str)
        assert got == sorted(brute(rows, length), key=str)
    assert repeats.kept_words(docs.limit(0)).count() == 0


def test_texts_lose_repeats_and_keep_their_form(spark):
    passage = " ".join(f"p{i}" for i in range(60))
    rows = [(1, f"First.\n{passage}\nend", "a", 0), (2, f"Other\n\nstart {passage}  tail \n", "b", 0), (3, passage, "c", 0), (4, None, "d", 7), (5, " as  it is ", "e", 7)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, n_chars int")
    got = sorted(map(tuple, repeats.remove_repeats(docs).collect()))
    assert got == [rows[0], (2, "Other\n\nstart tail", "b", 17), rows[3], rows[4]]


def test_every_text_is_cut_once(spark):
    docs = spark.createDataFrame([(1, "a b"), (2, None)], "doc_id long, text string")
    plan = repeats.remove_repeats(docs)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("ArrowEvalPython") == 1
