"""Substring search by an index of letter groups.

Each distinct label is listed under every group of one, two and three consecutive letters
that it holds.  A keyword is looked up by the rarest of its own groups of three (all of it, if
shorter), and only the labels listed there are compared with it.  So keywords never meet all labels.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

GRAM = 3


def _groups(text: Column, size: Column | int) -> Column:
    """All groups of ``size`` consecutive letters; none if the text is shorter."""
    starts = F.length(text) - size + 1
    return F.when(starts > 0, F.transform(F.sequence(F.lit(1), starts), lambda i: F.substring(text, i, size))).otherwise(F.array().cast("array<string>"))


def gram_index(labels: DataFrame) -> DataFrame:
    """``gram`` and ``label`` for every distinct, non-null ``label``."""
    groups = F.array_distinct(F.concat(*[_groups(F.col("label"), F.lit(size)) for size in range(1, GRAM + 1)]))
    return labels.filter(F.col("label").isNotNull()).select("label").distinct().select("label", F.explode(groups).alias("gram"))


def labels_with(keywords: DataFrame, index: DataFrame) -> DataFrame:
    """``keyword`` and ``label`` for every label of the index that holds the keyword (not empty, same case)."""
    size = F.least(F.length("keyword"), F.lit(GRAM))
    own = keywords.select("keyword").distinct().select("keyword", F.explode(_groups(F.col("keyword"), size)).alias("gram"))
    counts = index.join(own.select("gram").distinct(), "gram", "left_semi").groupBy("gram").count()
    # A group that no label holds rules its keyword out.
    rarest = own.join(counts, "gram", "left").groupBy("keyword").agg(F.min_by("gram", F.coalesce("count", F.lit(0))).alias("gram"))
    return rarest.join(index, "gram").filter(F.col("label").contains(F.col("keyword"))).select("keyword", "label")
