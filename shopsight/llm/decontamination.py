"""Benchmark decontamination by spaced-seed hashing.

A passage with some words replaced still agrees at many places. A spaced seed is a mask over
neighbouring words that ignores some positions: its hash survives replacements there. Hashes of all
benchmark positions are joined with those of the documents. Around every hit the aligned words are
compared, and the passage counts as leaked if a stretch of them is nearly equal.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopsight.llm.columns import let

#: 1 compares a word, 0 ignores it. Wherever 3 of 12 words are replaced, or a quarter of 8 to 11, one
#: of these masks fits between them at some place, so no such passage is missed.
MASKS = ("1010011", "1100101", "11101")
#: Items with fewer words must be quoted exactly.
LEAST_WORDS = 8
#: Items with fewer words say little, so only a whole line that equals one counts.
LEAST_WITHIN_LINE = 4
#: Most seed rows (at most 100 bytes each) that are broadcast; a larger benchmark is shuffled.
MOST_BROADCAST = 500_000


def normal_words(text: Column) -> Column:
    """Lower-case runs of letters and digits; a null text has none."""
    return F.filter(F.split(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{N}]+"),
                    lambda w: w != "")


def word_windows(rows: DataFrame) -> DataFrame:
    """One row for every word of the array ``words``: the other columns, its ``place``, and the hashes
    ``w0, w1, ...`` of it and the words after it (null beyond the end)."""
    keys = [c for c in rows.columns if c != "words"]
    codes = rows.filter(F.size("words") > 0).select(
        *keys, F.transform("words", lambda w: F.xxhash64(w)).alias("codes"))
    n = F.size("codes")
    ahead = [F.slice("codes", k + 1, n) for k in range(LEAST_WORDS - 1)]
    return (codes.select(*keys, F.inline(F.arrays_zip(F.sequence(F.lit(0), n - 1), *ahead)))
            .toDF(*keys, "place", *(f"w{k}" for k in range(len(ahead)))))


def seed_of(mask: str) -> Column:
    """The hash of the words that ``mask`` compares from here on; null if the text ends before."""
    return F.when(F.col(f"w{len(mask) - 1}").isNotNull(), F.xxhash64(
        F.lit(mask), *(F.col(f"w{k}") for k, c in enumerate(mask) if c == "1")))


def longest_agreement(equal: Column, width: int, least: int) -> Column:
    """Whether some ``width`` neighbours in an array of 0 and 1 hold at least ``least`` ones."""
    return F.exists(F.sequence(F.lit(1), F.greatest(F.size(equal) - width + 1, F.lit(1))),
                    lambda i: F.aggregate(F.slice(equal, i, width), F.lit(0),
                                          lambda a, x: a + x) >= least)


def find_lines(docs: DataFrame, items: DataFrame) -> DataFrame:
    """``doc_id, item_id, n_equal_words`` for lines that have just the words of an item."""
    lines = docs.select("doc_id", F.explode(F.split("text", "\n")).alias("line"))
    return (lines.select("doc_id", normal_words(F.col("line")).alias("item")).join(items, "item")
            .select("doc_id", "item_id", F.size("item")))


def find_leaks(docs: DataFrame, benchmark: DataFrame, width: int = 12, least: int = 9) -> DataFrame:
    """Benchmark passages found in documents: ``doc_id, item_id, n_equal_words``.

    A passage leaks if, for some alignment of the two texts, ``least`` of ``width`` neighbouring
    words are equal (all but a quarter of the words of a shorter item, and all of them if it has fewer
    than 8). An item of fewer than 4 words leaks only where it is a whole line of the document.
    Null texts and items hold nothing; repeated rows and items give one row per pair of ids; other
    columns are ignored; without documents or items there are no rows.
    """
    items = (benchmark.select("item_id", normal_words(F.col("text")).alias("item"))
             .filter(F.size("item") > 0))
    short = sorted(r.n for r in items.select(F.size("item").alias("n")).distinct()
                   .filter(F.col("n") < LEAST_WORDS).collect())
    tiny = [n for n in short if n < LEAST_WITHIN_LINE]
    as_lines = find_lines(docs, items.filter(F.size("item") < LEAST_WITHIN_LINE)) if tiny else None
    short = short[len(tiny):]
    whole = [F.when((F.col("n_item") == n) & (F.col("place") == 0), seed_of("1" * n)) for n in short]
    parts = [F.when(F.col("n_item") >= LEAST_WORDS, seed_of(m)) for m in MASKS]
    seeds = (word_windows(items.select("item_id", F.size("item").alias("n_item"),
                                       F.col("item").alias("words")))
             .select("item_id", "n_item", F.col("place").alias("item_place"),
                     F.explode(F.array(*parts, *whole)).alias("seed"))
             .filter("seed is not null").distinct())
    if seeds.limit(MOST_BROADCAST + 1).count() <= MOST_BROADCAST:
        seeds = F.broadcast(seeds)
    texts = docs.select("doc_id", "text", F.xxhash64("text").alias("text_code"))
    # Seeds travel without the text; only texts with a hit are split again and compared.
    hits = (word_windows(texts.select("text_code", normal_words(F.col("text")).alias("words")))
            .select("text_code", "place", F.explode(F.array(
                *(seed_of(m) for m in (*MASKS, *("1" * n for n in short))))).alias("seed"))
            .join(seeds, "seed")
            .select("text_code", "item_id", "n_item",
                    (F.col("place") - F.col("item_place")).alias("shift")).distinct()
            .groupBy("text_code").agg(F.collect_list(F.struct("item_id", "n_item", "shift"))
                                      .alias("hits")))

    def passage(words: Column, hit: Column) -> Column:
        return F.struct(hit["item_id"].alias("item_id"), hit["shift"].alias("shift"), F.slice(
            words, F.greatest(hit["shift"], F.lit(0)) + 1,
            hit["n_item"] + F.least(hit["shift"], F.lit(0))).alias("passage"))

    aligned = (texts.join(hits, "text_code").select("doc_id", F.inline(let(
        normal_words(F.col("text")), lambda words: F.transform("hits", lambda h: passage(words, h))))))
    here = F.slice("item", F.greatest(-F.col("shift"), F.lit(0)) + 1, F.size("passage"))
    compared = (aligned.join(items, "item_id")
                .withColumn("equal", F.zip_with("passage", here,
                                                lambda a, b: a.eqNullSafe(b).cast("int"))))
    n_equal = F.aggregate("equal", F.lit(0), lambda a, x: a + x)
    leaked = F.when(F.size("item") < LEAST_WORDS, n_equal == F.size("item")).when(
        F.size("item") < width, n_equal >= F.ceil(F.size("item") * 0.75)).otherwise(
        longest_agreement(F.col("equal"), width, least))
    found = compared.filter(leaked).select("doc_id", "item_id", n_equal.alias("n_equal_words"))
    if as_lines is not None:
        found = found.union(as_lines)
    return found.groupBy("doc_id", "item_id").agg(F.max("n_equal_words").alias("n_equal_words"))


def decontaminate(docs: DataFrame, benchmark: DataFrame, **settings) -> DataFrame:
    """The rows of ``docs`` in which ``find_leaks`` finds nothing; rows without an id stay."""
    leaked = find_leaks(docs, benchmark, **settings).select("doc_id").distinct()
    return docs.join(leaked, "doc_id", "left_anti")
