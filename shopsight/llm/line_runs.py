"""Line de-duplication by winnowing.

Of every window of neighbouring lines that is long enough, the line with the smallest hash is a fingerprint. Two texts
that share as many lines in a row share the fingerprint too, whatever stands around them, so it is
enough to join fingerprints. From each that occurs elsewhere the match is extended line by line
both ways, and the runs that an earlier text holds already are deleted.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopsight.llm.columns import let

WORD = r"[^\x20\x09-\x0D]+"
SPACES = " \t\v\f\r"


def line_codes(text: Column) -> Column:
    """``place, code, words`` of every line that is not blank; outer white space and case don't count."""
    lines = F.transform(F.split(F.coalesce(text, F.lit("")), "\n", -1),
                        lambda x, i: F.struct(i.alias("place"), F.xxhash64(F.lower(F.trim(x, F.lit(SPACES))))
                                              .alias("code"), F.regexp_count(x, F.lit(WORD))
                                              .alias("words")))
    return F.filter(lines, lambda x: x["words"] > 0)


def line_windows(lines: Column, run: int, words: int) -> Column:
    """Every window of ``run`` lines, every smaller one with ``words`` words, and a smaller text as a
    whole: its span, its code, and its smallest line code with that line's number (the fingerprint)."""
    def windows(codes: Column, counts: Column) -> Column:
        n = F.size(codes)

        def of_size(size: int) -> Column:
            def long(i: Column) -> Column:
                return sum((F.get(counts, i + k) for k in range(1, size)), F.get(counts, i)) >= words

            def code(w: Column, i: Column) -> Column:
                # A text of few words is equal to other whole texts only, not to lines in longer ones.
                return F.xxhash64(w) if size == run else F.when(long(i), F.xxhash64(w)).otherwise(
                    F.xxhash64(w, F.lit("whole")))

            def window(i: Column) -> Column:
                return let(F.slice(codes, i + 1, size), lambda w: let(F.array_min(w), lambda least: (
                    F.struct(F.struct(i.alias("start"), F.lit(size).alias("size"))
                             .alias("span"), code(w, i).alias("code"),
                             least.alias("least"),
                             (i + F.array_position(w, least).cast("int") - 1).alias("at")))))

            starts = F.when(n >= size, F.sequence(F.lit(0), F.greatest(n - size, F.lit(0)))
                            ).otherwise(F.array().cast("array<int>"))
            if size < run:
                starts = F.filter(starts, lambda i: (n == size) | long(i))
            return F.transform(starts, window)
        return F.concat(*(of_size(size) for size in range(1, run + 1)))
    return let(F.transform(lines, lambda x: x["code"]), lambda codes: let(
        F.transform(lines, lambda x: x["words"]), lambda counts: windows(codes, counts)))


def remove_line_runs(docs: DataFrame, run: int = 3, words: int = 50) -> DataFrame:
    """Delete runs of at least ``run`` lines or ``words`` words that stand earlier in the corpus.

    A line goes if it is part of ``run`` neighbouring lines, or of fewer with ``words`` words
    together, that also start at an earlier place: in a document with a smaller ``doc_id`` or
    further up in the same one. A text of fewer than ``run`` lines also goes if an earlier one has
    the same lines. Blank lines are skipped and stay. Returns ``doc_id, n_lines`` (without blank
    ones), ``n_removed, n_runs`` (deleted runs) and ``text``, what is left.

    A null text has no lines and stays null. Rows with the same id and text count as one document
    and are cut alike; different texts with the same id come in the order of a hash; rows without
    an id come after all others. Other columns are ignored; no rows give no rows.
    """
    doc = F.struct(F.col("doc_id").isNull().alias("late"), "doc_id",
                   F.xxhash64("text").alias("text_code"))
    rows = docs.select("doc_id", "text", doc.alias("doc"), line_codes(F.col("text")).alias("lines"))
    windows = (rows.filter(F.size("lines") > 0)
               .select("doc", F.explode(line_windows(F.col("lines"), run, words)).alias("w"))
               .select("doc", "w.*"))

    def first_and_last(place: str) -> list[Column]:
        return [F.min(F.struct("doc", place)).alias("first"), F.max(F.struct("doc", place)).alias("last")]

    # Fingerprints with more than one place, then the windows around them. Both uses of these read
    # the same columns, so that Spark makes them once.
    shared = windows.groupBy("least").agg(*first_and_last("at")).filter("first < last").select("least")
    around = windows.join(shared, "least")
    first = around.groupBy("code").agg(*first_and_last("span")).filter("first < last")
    later = (around.join(first.select("code", "first"), "code")
             .filter(F.col("first") < F.struct("doc", "span"))
             .groupBy(F.col("doc").alias("cut"))
             .agg(F.collect_set("span").alias("found")))

    covered = F.array_distinct(F.flatten(F.transform(
        F.coalesce("found", F.array().cast("array<struct<start:int,size:int>>")),
        lambda w: F.sequence(w["start"], w["start"] + w["size"] - 1))))
    places = F.transform("lines", lambda x: x["place"]).alias("places")
    cut = (rows.select("doc_id", "text", "doc", places).join(later, F.expr("doc <=> cut"), "left")
           .select("doc_id", "text", "places", covered.alias("gone")))

    def without(lines: Column) -> Column:
        cut_places = F.transform("gone", lambda i: F.get("places", i))
        kept = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), cut_places)
        return F.array_join(F.transform(kept, lambda i: F.get(lines, i)), "\n")

    return cut.select(
        "doc_id", F.size("places").cast("long").alias("n_lines"),
        F.size("gone").cast("long").alias("n_removed"),
        F.size(F.array_except("gone", F.transform("gone", lambda i: i + 1))).cast("long")
        .alias("n_runs"),
        F.when(F.size("gone") == 0, F.col("text")).otherwise(
            let(F.split("text", "\n", -1), without)).alias("text"))
