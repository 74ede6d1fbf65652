"""Benchmark leaks and quality rules, which use DataFrame functions only, against plain versions."""

from __future__ import annotations

import itertools
import math
import random
import re
from collections import Counter

from tallyspark.llm import leaks, rules
from tallyspark.llm.arrays import let
from pyspark.sql import functions as F


def plain_counts(text: str | None) -> tuple:
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    often = Counter(windows)
    covered = {k for i, w in enumerate(windows) if often[w] > 1 for k in range(i, i + 8)}
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    failed = len(words) < 20 or 100 * len(covered) > 30 * len(words)
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered), failed


def test_rule_counts_match_plain_version(spark):
    rng = random.Random(4)
    texts = [None, "", " \n\n", "a", "# a\n# a\n \n \n#", "日本 　x\x85y é", "no " * 3000, "a b c d e f g h " * 3, "x\ty\x0bz\x0c\r\n" * 9]
    for _ in range(60):
        words = [rng.choice(["the", "of", "A.", "%x", "été"]) + str(rng.randrange(rng.choice([1, 2, 40]))) for _ in range(rng.randint(1, 300))]
        texts.append("".join(w + rng.choice([" ", " ", " ", "\n", "  "]) for w in words))
    docs = spark.createDataFrame([(i, t, None, "k") for i, t in enumerate(texts)], "doc_id long, text string, lang string, kept string").repartition(3)
    got = {r.doc_id: r for r in rules.apply_rules(docs).collect()}
    for i, text in enumerate(texts):
        r = got[i]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words, r.base_failed) == plain_counts(text), repr(text)
        assert r.kept == (not r.base_failed)
    assert rules.apply_rules(docs.limit(0)).count() == 0


def test_texts_far_from_every_language_go(spark):
    rng = random.Random(5)
    prose = [" ".join(rng.choice(["the", "of", "and", "house", "tree", "runs", "was"]) + rng.choice("abcdefgh") * rng.randint(0, 2) for _ in range(90)) for _ in range(20)]
    noise = " ".join("%$#" + str(rng.randrange(10**6)) for _ in range(90))
    docs = spark.createDataFrame([(i, t, "en") for i, t in enumerate([*prose, noise])], "doc_id long, text string, lang string")
    assert [r.doc_id for r in rules.apply_rules(docs).filter("not kept").collect()] == [20]


def test_symbol_runs_and_texts_without_common_words_go(spark):
    # All texts are made up for the test; a tenth of them is deliberately corrupted.
    rng = random.Random(6)

    def words(n, common):
        own = ["the", "of", "and", "to", "in", "is", "that", "for"]
        return [rng.choice(own) if rng.random() < common else "".join(rng.choice("abcdefghinorst") for _ in range(rng.randint(3, 9))) for _ in range(n)]

    prose = [" ".join(words(rng.randint(130, 900), 0.35)).capitalize() + "." for _ in range(180)]
    symbols = [" ".join(w + rng.choice("#$%&*") * 3 for w in words(rng.randint(130, 900), 0.35)) for _ in range(10)]
    bare = [" ".join(words(rng.randint(130, 900), 0)) for _ in range(10)]
    docs = spark.createDataFrame([(i, t, "en") for i, t in enumerate([*prose, *symbols, *bare])], "doc_id long, text string, lang string")
    gone = {r.doc_id for r in rules.apply_rules(docs).filter("not kept").collect()}
    assert gone >= set(range(180, 200)) and len(gone) <= 22


def test_js_distance(spark):
    def plain(p, q):
        half = [(a + b) / 2 for a, b in zip(p, q)]
        return math.sqrt(sum(x * math.log2(x / m) for one in (p, q) for x, m in zip(one, half) if x) / 2)

    for p, q in (([0.5, 0.5], [0.5, 0.5]), ([1.0, 0.0], [0.0, 1.0]), ([0.2, 0.3, 0.5], [0.7, 0.0, 0.3])):
        got = spark.range(1).select(rules.js_distance(F.lit(p), F.lit(q)).alias("d")).first().d
        assert abs(got - plain(p, q)) < 1e-9
    assert spark.range(1).select(let(F.lit(3), lambda x: x * x).alias("n")).first().n == 9


def test_passages_of_items_are_leaks(spark):
    rng = random.Random(8)
    item = [f"w{i}" for i in range(59)]
    around = [f"v{i}" for i in range(80)]
    replaced = {k: f"x{k}" for k in rng.sample(range(59), 11)}
    between = {k: f"x{k}" for k in (20, 22, 31)}
    texts = [item[10:50], [replaced.get(k, w) for k, w in enumerate(item)], [between.get(k, item[k]) for k in range(15, 34)], item[30:42], item[::2], []]
    docs = spark.createDataFrame([(i, " ".join(around[:40] + t + around[40:])) for i, t in enumerate(texts)], "doc_id long, text string")
    benchmark = spark.createDataFrame([(1, " ".join(item))], "item_id long, text string")
    found = {r.doc_id: r.share for r in leaks.leaked_items(docs, benchmark).collect()}
    assert {i: round(59 * share) for i, share in found.items()} == {0: 40, 1: 48, 2: 16}


def test_passage_search_matches_plain_version(spark):
    def plain(equal):
        n = len(equal)
        least = min(13, n - n * 3 // 13)
        return any(equal[a] and equal[b - 1] and 13 * equal[a:b].count(False) <= 3 * (b - a) for a in range(n) for b in range(a + least, n + 1))

    rng = random.Random(9)
    rows = [([rng.random() < share for _ in range(rng.randint(8, 40))],) for share in (0.6, 0.7, 0.8, 0.9) for _ in range(60)]
    for r in spark.createDataFrame(rows, "equal array<boolean>").select("equal", leaks.has_passage(F.col("equal")).alias("got")).collect():
        assert r.got == plain(r.equal), r.equal


def test_leaks_are_found_despite_replaced_words(spark):
    rng = random.Random(3)

    def prose(n):
        return [f"w{rng.randrange(3000)}" for _ in range(n)]

    items = {i: prose(rng.randint(15, 60)) for i in range(30)}
    texts, want = {100: None, 101: "", 102: "short text"}, set()
    for i, item in items.items():
        near, far, longer = list(item), list(item), list(item)
        for k in range(3, len(item), 10):
            near[k] = "other"
        for k in range(0, len(item), 2):
            far[k] = "other"
        longer.insert(len(item) // 2, "added")
        for kind, words in enumerate((item, near, longer, far, item[: len(item) // 2])):
            doc_id = 1000 + 10 * i + kind
            texts[doc_id] = rng.choice([" ", ", ", "\n"]).join(prose(rng.randint(0, 300)) + words + prose(rng.randint(0, 40))).upper()
            if kind < 3 or kind == 4 and len(words) >= leaks.PASSAGE:
                want.add((doc_id, i))
    docs = spark.createDataFrame([(*r, 0) for r in texts.items()] * 2, "doc_id long, text string, item int").repartition(3)
    rows = [(i, " ".join(w)) for i, w in items.items()] + [(99, " ".join(items[0])), (98, None), (97, "w1 w2")]
    benchmark = spark.createDataFrame(rows, "item_id long, text string")
    want |= {(d, 99) for d, i in want if i == 0}
    found = [(r.doc_id, r.item_id) for r in leaks.leaked_items(docs, benchmark).collect()]
    assert sorted(found) == sorted(want)
    kept = leaks.remove_leaks(docs, benchmark)
    assert kept.columns == docs.columns and kept.count() == 2 * (len(texts) - len({d for d, _ in want}))
    assert leaks.leaked_items(docs.limit(0), benchmark).count() == leaks.leaked_items(docs, benchmark.limit(0)).count() == 0


def test_seeds_survive_replaced_words():
    size, ends = leaks.PASSAGE, (0, leaks.PASSAGE - 1)
    windows = [{start + at for at in mask} for mask in leaks.MASKS for start in range(size - leaks.SPAN + 1)]
    replaced = [set(places) for places in itertools.combinations(range(size), leaks.REPLACED) if not set(places) & set(ends)]
    assert sum(any(not window & places for window in windows) for places in replaced) >= 0.9 * len(replaced)


def test_texts_are_shuffled_and_not_their_word_codes(spark):
    docs = spark.createDataFrame([(i, f"text {i}") for i in range(9)], "doc_id long, text string")
    benchmark = spark.createDataFrame([(1, "one two three four five six seven eight nine")], "item_id long, text string")
    plan = leaks.leaked_items(docs, benchmark)._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin [row" in plan
    below = plan.split("SortMergeJoin [row")[1].split("Exchange", 1)[1]
    assert "text" in below and "split(" not in below
