"""Documents that hold test items of a benchmark, found by spaced seeds.

A *seed* is a hash of some words of a short window, chosen by a fixed mask; the words that
the mask leaves out may differ.  Documents and items meet on equal seeds, each of which
fixes an alignment.  All words of the item are then compared along alignments that lie close
together.  An item has leaked if a passage of it, long enough to be no chance, stands in the
document with few of its words replaced.  So a part of an item is found as well as the whole,
and between two parts a few words may be added or left out.

Only DataFrame functions are used.  Words are runs of letters and digits, in lower case.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark.llm.arrays import let, numbered, total
from tallyspark.llm.tables import stored
from tallyspark.llm.text import documents, row_key, unused_name
from tallyspark.operators.materialize import materialize
from tallyspark.sources.tables import read_table

#: Places of a window that count, by mask; windows are SPAN words long.
MASKS = ((0, 1, 3, 4, 7), (0, 2, 3, 5, 6), (0, 1, 5, 6, 7))
SPAN = 8
#: Words of the shortest passage that proves a leak; it starts and ends with equal words.
PASSAGE = 13
#: At most REPLACED of PASSAGE words may differ, and as large a share of longer passages.
REPLACED = 3
#: Alignments less than this many words apart are followed together.
DRIFT = 4


def word_codes(text: str) -> Column:
    """A 64-bit hash of every word of the column; null text has none."""
    words = F.array_remove(F.split(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{N}]+"), "")
    return F.transform(words, lambda w: F.xxhash64(w))


def _seeds(codes: Column) -> Column:
    """The seeds of all windows, mask after mask."""

    def by_mask(number: int, mask: tuple[int, ...]) -> Column:
        return numbered(F.size(codes) - (SPAN - 1), lambda i: F.xxhash64(F.lit(number), *(F.get(codes, i + at) for at in mask)), "bigint")

    return F.concat(*(by_mask(k, mask) for k, mask in enumerate(MASKS)))


def _placed(rows: DataFrame, *keys: str) -> DataFrame:
    """``keys``, seed and the place of its window, for each seed of ``codes``."""
    found = rows.select(*keys, F.greatest(F.size("codes") - (SPAN - 1), F.lit(1)).alias("windows"), F.posexplode(let(F.col("codes"), _seeds)).alias("n", "seed"))
    return found.select(*keys, "seed", (F.col("n") % F.col("windows")).alias("place"))


def _equal_words(item: Column, codes: Column, shifts: Column) -> Column:
    """For each word of the item, whether it stands in ``codes`` at one of ``shifts``."""

    def same(i: Column, shift: Column) -> Column:
        place = i + shift
        return (place >= 0) & F.coalesce(F.get(item, i) == F.get(codes, F.greatest(place, F.lit(0))), F.lit(False))

    return F.transform(F.sequence(F.lit(0), F.size(item) - 1), lambda i: F.exists(shifts, lambda s: same(i, s)))


def has_passage(equal: Column) -> Column:
    """Whether some passage is long enough and has few enough words that are not ``equal``.

    Equal words add to a sum and others take from it, so that a passage with just as many
    replaced words as allowed adds nothing.  A passage qualifies if the sum after its end is not
    below that before its start; ``low`` is the least sum before any start so far.
    """
    size = F.size(equal)
    least = F.least(F.lit(PASSAGE), size - F.floor(size * REPLACED / PASSAGE).cast("int"))
    start = F.array(F.struct(F.lit(0).alias("sum"), F.lit(2**31 - 1).alias("low")))

    def follow(sums: Column, same: Column) -> Column:
        last = F.element_at(sums, -1)
        after = last["sum"] + F.when(same, REPLACED).otherwise(REPLACED - PASSAGE)
        return F.concat(sums, F.array(F.struct(after.alias("sum"), F.when(same, F.least(last["low"], last["sum"])).otherwise(last["low"]).alias("low"))))

    def ends(sums: Column) -> Column:
        return F.exists(F.sequence(least, size), lambda end: F.get(equal, end - 1) & (F.get(sums, end)["sum"] >= F.get(sums, end - least + 1)["low"]))

    return let(F.aggregate(equal, start, follow), ends)


def _share_leaked(item: Column, codes: Column, groups: Column) -> Column:
    """The largest share of the item's words found along one group of shifts that has a passage; null without any."""

    def share(equal: Column) -> Column:
        n = F.size(F.filter(equal, lambda same: same))
        enough = n * PASSAGE >= F.least(F.lit(PASSAGE), F.size(equal) - F.floor(F.size(equal) * REPLACED / PASSAGE)) * (PASSAGE - REPLACED)
        return F.when(enough, F.when(has_passage(equal), n / F.size(equal)))

    return F.array_max(F.transform(groups, lambda shifts: let(_equal_words(item, codes, shifts), share)))


def leaked_items(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """doc_id, ``row`` (xxhash64 of doc_id and text), item_id and the share of its words found, for every leak.

    Items of fewer than SPAN words are too short to prove a leak.  Null texts hold nothing and
    are held by nothing.  Items with equal words are looked up once and all returned; repeated
    documents give repeated rows once each, other columns are ignored, and empty tables give an
    empty result.
    """
    items = benchmark.select("item_id", word_codes("text").alias("codes")).filter(F.size("codes") >= SPAN)
    items = materialize(items.groupBy("codes").agg(F.collect_set("item_id").alias("items")).withColumn("item", F.xxhash64("codes")))
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", row_key().alias("row"))

    wanted = stored(_placed(items, "item").withColumnRenamed("place", "item_place"), "item-seeds")
    hits = _placed(texts.select("row", word_codes("text").alias("codes")), "row").join(wanted, "seed")
    shift = F.col("place") - F.col("item_place")
    # Each shift is in two groups, so any two less than DRIFT apart meet in one.
    near = hits.select("row", "item", shift.alias("shift"), F.explode(F.array(F.floor(shift / DRIFT), F.floor(shift / DRIFT) - 1)).alias("near"))
    groups = near.groupBy("row", "item", "near").agg(F.collect_set("shift").alias("shifts")).groupBy("row", "item").agg(F.collect_set("shifts").alias("groups"))
    aligned = stored(groups.join(items.select("item", "items", F.col("codes").alias("item_codes")), "item"), "aligned")

    # Alignments grow in number with the texts, so both are always shuffled.  Texts are shorter than the
    # codes of their words, and only those with an alignment need codes again.
    share = let(word_codes("text"), lambda codes: _share_leaked(F.col("item_codes"), codes, F.col("groups")))
    found = texts.join(aligned.hint("merge"), "row").withColumn("share", share)
    return found.filter(F.col("share").isNotNull()).select("doc_id", "row", F.explode("items").alias("item_id"), "share").distinct()


def remove_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` without the documents that hold a benchmark item; all columns stay as they are."""
    row = unused_name(docs, "_row")
    leaks = stored(leaked_items(docs, benchmark).select(F.col("row").alias(row)).distinct(), "leaks")
    return docs.withColumn(row, row_key()).join(leaks, row, "left_anti").select(*docs.columns)


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """doc_id, item_id and the share of its words found, for every item that a document holds."""
    return leaked_items(documents(spark, data_dir), read_table(spark, data_dir, "benchmark")).select("doc_id", "item_id", "share")
