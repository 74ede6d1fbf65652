"""Quality rules: repetition and length, and how far a text is from its language.

The histograms of a text's character classes and common words are compared with those of
each language by the Jensen-Shannon distance; the language references are sums over all
documents that pass the base rules.  How far a text may be from a language is learned from the
distances of that language's own texts of like length, for each histogram by itself, as short
texts have noisier histograms.  A text that is too far from every language goes.  Below a
number of words only the base rules count.

Only DataFrame functions are used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark.llm.arrays import let, numbered, total
from tallyspark.llm.text import documents
from tallyspark.session import new_work_dir

# Frequent function words of English, German, French and Spanish.
COMMON_WORDS = (
    *("the", "of", "and", "to", "in", "is", "that", "for"),
    *("der", "die", "und", "den", "von", "mit", "ein", "das"),
    *("le", "et", "les", "des", "est", "du", "pour", "dans"),
    *("el", "que", "los", "en", "un", "la", "de", "con"),
)
# Characters of each class but the last, which takes all others (mostly small letters).
CHARACTER_CLASSES = (r"\p{Lu}", r"\p{Nd}", r"\s", r"[.,;:!?'\"()\-]", r"[#*$%&|<>]")
WINDOW = 8
LEAST_WORDS = 20
MOST_REPEATED_PERCENT = 30
#: Texts with fewer words are not compared with the languages.
LEAST_COMPARED = 50
#: A text may be so many standard deviations farther from its language than the median text is.
MOST_DEVIATIONS = 3.5
#: The standard deviation counts as this share of the median at least.
LEAST_DEVIATION = 0.25
#: Lengths with fewer texts take the limits of the next shorter ones.
LEAST_PEERS = 20
_SPACES = " \t\n\x0b\f\r"


def repeated_words(words: Column) -> Column:
    """How many words lie in WINDOW-word windows that occur twice or more in the text."""

    def covered(hashes: Column) -> Column:
        ranked = F.array_sort(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        places = let(ranked, lambda r: F.filter(r, lambda x, k: (x["h"] == F.get(r, k + 1)["h"]) | ((k > 0) & (x["h"] == F.get(r, F.greatest(k - 1, F.lit(0)))["h"]))))
        ordered = F.array_sort(F.transform(places, lambda x: x["i"]))
        return let(ordered, lambda o: total(F.transform(o, lambda p, k: F.coalesce(F.least(F.get(o, k + 1) - p, F.lit(WINDOW)), F.lit(WINDOW)).cast("long"))))

    windows = numbered(F.size(words) - (WINDOW - 1), lambda i: F.xxhash64(F.slice(words, i + 1, WINDOW)), "bigint")
    return let(windows, lambda h: F.when(F.size(F.array_distinct(h)) < F.size(h), covered(h)).otherwise(F.lit(0).cast("long")))


def _occurrences(words: Column, word: str) -> Column:
    return F.size(F.filter(words, lambda w: w == word))


def text_counts(docs: DataFrame) -> DataFrame:
    """The numbers that the rules rest on, for every text; ``lang`` is kept."""
    text = F.coalesce("text", F.lit(""))
    lang = F.col("lang") if "lang" in docs.columns else F.lit(None).cast("string")
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), lang.alias("lang"), text.alias("text"))

    def of_words(words: Column) -> Column:
        common = F.filter(F.transform(words, lambda w: F.lower(w)), lambda w: w.isin(*COMMON_WORDS))
        return F.struct(
            F.size(words).cast("long").alias("n_words"),
            F.length(F.array_join(words, "")).cast("long").alias("word_chars"),
            repeated_words(words).alias("n_repeat_words"),
            let(common, lambda c: F.array(*(_occurrences(c, w) for w in COMMON_WORDS))).alias("common"),
        )

    def without(pattern: str) -> Column:
        return (F.length("text") - F.length(F.regexp_replace("text", pattern, ""))).cast("long")

    lines = F.filter(F.split("text", "\n"), lambda line: F.trim(line, F.lit(_SPACES)) != "")
    return rows.select(
        "doc_id",
        "lang",
        let(F.array_remove(F.split("text", r"[\x20\x09-\x0D]+"), ""), of_words).alias("w"),
        F.array(*(without(c) for c in CHARACTER_CLASSES)).alias("classes"),
        F.length("text").alias("n_chars"),
        let(lines, lambda x: (F.size(x) - F.size(F.array_distinct(x))).cast("long")).alias("n_dup_lines"),
    ).select("doc_id", "lang", "w.*", "classes", "n_chars", F.element_at("classes", -1).alias("n_symbols"), "n_dup_lines")


def _shares(counts: Column, all_: Column) -> Column:
    """Shares of ``all_``, with what the classes leave as the last."""
    return F.transform(F.concat(counts.cast("array<double>"), F.array((all_ - total(counts.cast("array<long>"))).cast("double"))), lambda n: n / F.greatest(all_, F.lit(1)))


def js_distance(p: Column, q: Column) -> Column:
    """Jensen-Shannon distance of two histograms of shares: 0 for equal, 1 for disjoint ones."""

    def part(a: Column, b: Column) -> Column:
        return F.when(a > 0, a * F.log2(2 * a / (a + b))).otherwise(0.0)

    return F.sqrt(F.greatest(total(F.zip_with(p, q, lambda a, b: part(a, b) + part(b, a)), "double") / 2, F.lit(0.0)))


def _length_band(n_words: Column) -> Column:
    """Texts of one band differ in length by less than the square root of two."""
    return F.floor(2 * F.log2(F.greatest(n_words, F.lit(1)))).cast("int")


def _limit(quartiles: list[float]) -> float:
    """The most distance allowed; quartiles give a spread that a few odd texts do not widen."""
    low, middle, high = quartiles
    return middle + MOST_DEVIATIONS * max((high - low) / 1.349, LEAST_DEVIATION * middle)


def distance_limits(compared: DataFrame) -> dict[str, list[tuple[float, float]]]:
    """For each language the most distance of both histograms, by length band.

    ``compared`` has lang, band, and the distances ``classes`` and ``common`` of each text from its own language.
    """
    quartiles = [F.percentile_approx(c, [0.25, 0.5, 0.75]).alias(c) for c in ("classes", "common")]
    limits: dict[str, list[tuple[float, float]]] = {}
    for r in sorted(compared.groupBy("lang", "band").agg(F.count("*").alias("n"), *quartiles).collect(), key=lambda r: (r.lang, r.band)):
        own = (_limit(r.classes), _limit(r.common))
        known = limits.setdefault(r.lang, [own] * r.band)
        known += [known[-1]] * (r.band - len(known))
        known.append(own if r.n >= LEAST_PEERS else known[-1])
    return limits


def apply_rules(docs: DataFrame) -> DataFrame:
    """Counts, distance from the nearest language, and verdict for every document.

    Null text has no words.  Documents without ``lang`` are judged but do not add to a
    reference or limit; if there is no reference, only the base rules count.  Repeated rows give repeated
    results, and an empty table gives an empty result.
    """
    spark = docs.sparkSession
    failed = (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED_PERCENT * F.col("n_words"))
    counted = text_counts(docs).withColumn("base_failed", failed)
    counted.write.parquet(path := new_work_dir(spark, "rule-counts"))
    counted = spark.read.parquet(path)

    n_classes, n_common = len(CHARACTER_CLASSES), len(COMMON_WORDS)
    sums = counted.filter("lang is not null and not base_failed").groupBy("lang").agg(
        F.array(*(F.sum(F.col("classes")[i]) for i in range(n_classes))).alias("classes"),
        F.sum("n_chars").alias("n_chars"),
        F.array(*(F.sum(F.col("common")[i]) for i in range(n_common))).alias("common"),
        F.sum("n_words").alias("n_words"),
    )
    languages = sums.select("lang", _shares(F.col("classes"), F.col("n_chars")).alias("classes"), _shares(F.col("common"), F.col("n_words")).alias("common")).collect()
    if not languages:
        return counted.withColumns({"distance": F.lit(None).cast("double"), "kept": ~F.col("base_failed")})

    own = counted.withColumns({"_classes": _shares(F.col("classes"), F.col("n_chars")), "_common": _shares(F.col("common"), F.col("n_words")), "_band": _length_band(F.col("n_words"))})
    apart = [F.struct(js_distance(F.col("_classes"), F.lit(r.classes)).alias("classes"), js_distance(F.col("_common"), F.lit(r.common)).alias("common")) for r in languages]
    own = own.withColumn("_apart", F.when(F.col("n_words") >= LEAST_COMPARED, F.array(*apart)))
    from_own = F.coalesce(*(F.when(F.col("lang") == r.lang, F.col("_apart")[i]) for i, r in enumerate(languages)))
    compared = own.filter(~F.col("base_failed") & F.col("_apart").isNotNull() & F.col("lang").isNotNull())
    limits = distance_limits(compared.select("lang", F.col("_band").alias("band"), from_own.alias("own")).select("lang", "band", "own.*"))

    def near(i: int, known: list[tuple[float, float]]) -> Column:
        classes, common = (F.get(F.lit(list(most)), F.least("_band", F.lit(len(known) - 1))) for most in zip(*known, strict=True))
        return (F.col("_apart")[i]["classes"] <= classes) & (F.col("_apart")[i]["common"] <= common)

    close = [near(i, limits[r.lang]) for i, r in enumerate(languages) if r.lang in limits]
    passes = F.coalesce(F.exists(F.array(*close), lambda c: c), F.lit(True)) if close else F.lit(True)
    judged = own.withColumn("distance", F.array_min(F.transform("_apart", lambda d: (d["classes"] + d["common"]) / 2)))
    return judged.withColumn("kept", ~F.col("base_failed") & passes)


def document_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """The counts, the base verdict and the final verdict for every document."""
    columns = ("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "distance")
    return apply_rules(documents(spark, data_dir)).select(*columns)
