"""Quality rules by distribution divergence.

A document's histograms of character classes and of common words are
compared with those of its language by Jensen-Shannon distance. The language
histograms sum over all documents; the common words come from a
frequent-items sketch, so no word list has to be supplied. Short documents
are judged by less: below a length, a histogram says nothing.

A null text has no words. Documents without a language form a language of
their own. An empty table gives an empty result.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from histra.sources.tables import shared_work_root

#: White space that parts words, and any other character.
BLANK = r"[\x20\x09-\x0D]+"
IN_WORD = r"[^\x20\x09-\x0D]"
SYMBOLS = "[#*$%&|<>]"
#: Words compared for each language, and the counters of the sketch that finds them.
COMMON_WORDS = 32
SKETCH_ITEMS = 4096
WINDOW = 5
LEAST_WORDS = 10
MOST_REPEATED_PERCENT = 20
#: Words from which a histogram is judged, and the largest distances allowed.
LEAST_CLASS_WORDS = 50
LEAST_COMMON_WORDS = 50
MOST_CLASS_DISTANCE = 0.30
MOST_COMMON_DISTANCE = 0.45


def _let(value: F.Column, use) -> F.Column:
    """``use(value)`` with ``value`` computed once."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def repeated_words(words: F.Column) -> F.Column:
    """How many words lie in a window of ``WINDOW`` words that occurs twice
    or more, its first occurrence included."""

    def covered(places: F.Column) -> F.Column:
        step = lambda at, k: F.least(F.lit(WINDOW), F.coalesce(F.get(places, k + 1) - at, F.lit(WINDOW)))
        return F.aggregate(F.transform(places, step), F.lit(0), lambda a, b: a + b)

    def in_order(found: F.Column) -> F.Column:
        same = lambda x, k: (F.get(found, k - 1)["h"] == x["h"]) | (F.get(found, k + 1)["h"] == x["h"])
        return F.sort_array(F.transform(F.filter(found, lambda x, k: F.coalesce(same(x, k), F.lit(False))), lambda x: x["at"]))

    def windows(hashes: F.Column) -> F.Column:
        starts = F.slice(F.sequence(F.lit(0), F.greatest(F.size(hashes) - WINDOW, F.lit(0))), F.lit(1), F.greatest(F.size(hashes) - WINDOW + 1, F.lit(0)))
        return F.transform(starts, lambda i: F.xxhash64(*(F.get(hashes, i + k) for k in range(WINDOW))))

    def count(w: F.Column) -> F.Column:
        placed = F.sort_array(F.transform(w, lambda h, at: F.struct(h.alias("h"), at.alias("at"))))
        # most texts repeat nothing; only the others are sorted
        return F.when(F.size(F.array_distinct(w)) == F.size(w), F.lit(0)).otherwise(_let(_let(placed, in_order), covered))

    return _let(_let(F.transform(words, lambda w: F.xxhash64(w)), windows), count)


def js_distance(p: F.Column, q: F.Column) -> F.Column:
    """Jensen-Shannon distance (0 to 1) of two histograms of counts; 0 if one is empty."""
    shares = lambda x: _let(F.aggregate(x, F.lit(0.0), lambda a, b: a + b), lambda total: F.transform(x, lambda v: F.try_divide(v, total)))
    part = lambda a, m: F.when(a > 0, a * F.log2(F.try_divide(a, m))).otherwise(0.0)
    terms = F.zip_with(shares(p), shares(q), lambda a, b: (part(a, (a + b) / 2) + part(b, (a + b) / 2)) / 2)
    total = F.aggregate(terms, F.lit(0.0), lambda a, b: a + b)
    return F.coalesce(F.sqrt(F.greatest(total, F.lit(0.0))), F.lit(0.0))


def common_words(docs: DataFrame) -> DataFrame:
    """(lang, common): the most frequent words of each language, in order of frequency."""
    words = docs.select("lang", F.explode(F.split(F.col("text"), BLANK)).alias("word")).where("word <> ''")
    sketches = words.groupBy("lang", (F.spark_partition_id() % 64).alias("part")).agg(F.expr(f"approx_top_k_accumulate(word, {SKETCH_ITEMS})").alias("sketch"))
    merged = sketches.groupBy("lang").agg(F.expr(f"approx_top_k_combine(sketch, {SKETCH_ITEMS})").alias("sketch"))
    return merged.select("lang", F.transform(F.expr(f"approx_top_k_estimate(sketch, {COMMON_WORDS})"), lambda x: x["item"]).alias("common"))


def _counts(docs: DataFrame) -> DataFrame:
    """Base counts and both histograms of every document."""
    lists = common_words(docs).withColumnRenamed("lang", "of").checkpoint()
    text = F.col("text")
    only = lambda chars: F.length(F.regexp_replace(text, f"[^{chars}]+", "")).cast("double")
    lines = F.filter(F.split(text, "\n"), lambda x: x.rlike(IN_WORD))
    seen = F.filter(F.col("words"), lambda w: F.array_contains(F.col("common"), w))
    histogram = _let(seen, lambda s: F.transform(F.col("common"), lambda c: (F.size(s) - F.size(F.array_remove(s, c))).cast("double")))
    return (
        docs.select("doc_id", "lang", F.coalesce("text", F.lit("")).alias("text"))
        .join(F.broadcast(lists), F.col("lang").eqNullSafe(F.col("of")), "left")
        .withColumn("common", F.coalesce("common", F.array().cast("array<string>")))
        .withColumn("words", F.filter(F.split(text, BLANK), lambda w: w != ""))
        .select(
            "doc_id",
            "lang",
            F.size("words").cast("long").alias("n_words"),
            F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
            F.regexp_count("text", F.lit(SYMBOLS)).cast("long").alias("n_symbols"),
            _let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
            repeated_words(F.col("words")).cast("long").alias("n_repeat_words"),
            F.length("text").cast("double").alias("chars"),
            only(r"\p{L}").alias("letters"),
            only(r"\p{Lu}").alias("capitals"),
            only(r"\p{Nd}").alias("digits"),
            histogram.alias("common"),
        )
        .withColumn("classes", F.array(F.col("letters") - F.col("capitals"), "capitals", "digits", F.col("chars") - F.col("word_chars"), F.col("word_chars") - F.col("letters") - F.col("digits")))
        .withColumn("common", F.concat("common", F.array(F.col("n_words") - F.aggregate("common", F.lit(0.0), lambda a, b: a + b))))
        .drop("chars", "letters", "capitals", "digits")
    )


def judge(docs: DataFrame) -> DataFrame:
    """One row per row of ``docs``: doc_id, n_words, word_chars, n_symbols,
    n_dup_lines, n_repeat_words, base_failed, kept, class_distance and
    common_distance.

    ``base_failed``: fewer than ``LEAST_WORDS`` words, or more than
    ``MOST_REPEATED_PERCENT`` of them in repeated windows. Other documents
    are kept unless a histogram long enough to judge is too far from that of
    their language.
    """
    shared_work_root(docs.sparkSession)
    counts = _counts(docs).checkpoint()
    sums = lambda name, n: F.array(*(F.coalesce(F.sum(F.get(name, F.lit(i))), F.lit(0.0)) for i in range(n)))
    languages = counts.groupBy(F.col("lang").alias("of")).agg(sums("classes", 5).alias("of_classes"), sums("common", COMMON_WORDS + 1).alias("of_common")).checkpoint()
    of_common = F.slice("of_common", F.lit(1), F.size("common"))
    far = [
        (F.col("n_words") >= LEAST_CLASS_WORDS) & (F.col("class_distance") > MOST_CLASS_DISTANCE),
        (F.col("n_words") >= LEAST_COMMON_WORDS) & (F.col("common_distance") > MOST_COMMON_DISTANCE),
    ]
    failed = (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED_PERCENT * F.col("n_words"))
    return (
        counts.join(F.broadcast(languages), F.col("lang").eqNullSafe(F.col("of")))
        .withColumn("class_distance", js_distance(F.col("classes"), F.col("of_classes")))
        .withColumn("common_distance", js_distance(F.col("common"), of_common))
        .withColumn("base_failed", failed)
        .withColumn("kept", ~F.col("base_failed") & ~reduce(lambda a, b: a | b, far))
        .select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "class_distance", "common_distance")
    )
