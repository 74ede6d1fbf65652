"""The letter-group index finds what a scan of all labels finds."""

from __future__ import annotations

from tallyspark.operators.grams import gram_index, labels_with

LABELS = ["economics", "home economics", "eco", "e", "", " law ", "100% law", "a_b", "éco", "日本語学", "aaa", "aaaa", None]
KEYWORDS = ["eco", "economics", "e", "ec", "%", "_", " ", "law ", "本語", "日本語学科", "aaaa", "zzz", "ecoz", "éc", "nomics"]


def test_index_equals_a_full_scan(spark):
    labels = spark.createDataFrame([(x,) for x in LABELS * 2], "label string").repartition(3)
    keywords = spark.createDataFrame([(k,) for k in KEYWORDS * 2], "keyword string")
    got = sorted(map(tuple, labels_with(keywords, gram_index(labels)).collect()))
    assert got == sorted((k, x) for k in KEYWORDS for x in LABELS if x and k in x)


def test_empty_sides(spark):
    none = spark.createDataFrame([], "label string")
    some = spark.createDataFrame([("a",)], "keyword string")
    assert labels_with(some, gram_index(none)).count() == labels_with(some.limit(0), gram_index(some.withColumnRenamed("keyword", "label"))).count() == 0
