"""Quality rules: base measures of every text, and boilerplate found by cross-document line frequency.

Lines that many different documents of one host share are menus, notices or templates. Normalised
lines are hashed, the distinct documents of each host that hold a line are counted, and lines in
too many of them are taken out. A document that loses most of its words that way is rejected, as is
one whose remaining text fails a base rule.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopsight.llm.columns import let

WORD = r"[^\x20\x09-\x0D]+"
SPACES = " \t\n\x0b\f\r"
SYMBOLS = "#*$%&|<>"


def _text() -> Column:
    return F.coalesce(F.col("text"), F.lit(""))


def _count_characters(text: Column, signs: str) -> Column:
    return (F.char_length(text) - F.char_length(F.translate(text, signs, ""))).cast("long")


def repeated_window_words(words: Column, width: int = 8) -> Column:
    """How many words lie in windows of ``width`` words that occur at least twice in the array."""
    def covered(codes: Column) -> Column:
        # Sorted by code, equal windows are neighbours.
        pairs = F.array_sort(F.transform(codes, lambda c, i: F.struct(c.alias("c"), i.alias("i"))))
        return let(pairs, lambda x: let(repeated_places(x), covered_words))

    def repeated_places(x: Column) -> Column:
        return F.array_sort(F.transform(F.filter(x, lambda p, k: (
            F.coalesce(F.get(x, k - 1)["c"] == p["c"], F.lit(False))
            | F.coalesce(F.get(x, k + 1)["c"] == p["c"], F.lit(False)))), lambda p: p["i"]))

    def covered_words(starts: Column) -> Column:
        return F.size(starts) + F.aggregate(
            F.sequence(F.lit(0), F.size(starts) - 1), F.lit(0),
            lambda n, k: n + F.least(F.lit(width), F.coalesce(
                F.get(starts, k + 1) - F.get(starts, k), F.lit(width))) - 1)

    def counted(words: Column) -> Column:
        codes = F.transform(F.sequence(F.lit(1), F.size(words) - (width - 1)),
                            lambda i: F.xxhash64(F.slice(words, i, width)))
        return F.when(F.size(words) <= width, 0).otherwise(let(codes, lambda c: F.when(
            F.size(F.array_distinct(c)) == F.size(c), 0).otherwise(covered(c))))

    return let(words, counted).cast("long")


def text_lines(text: Column) -> Column:
    """The ``\\n``-separated lines that hold a word."""
    return F.filter(F.split(text, "\n", -1), lambda x: x.rlike(WORD))


def line_code(source: Column, line: Column) -> Column:
    """Hash of a host and a line, whose digits, signs and case don't count beside letters."""
    plain = F.lower(F.regexp_replace(F.trim(line), r"[\s\d\p{Punct}]+", " "))
    return F.xxhash64(source, F.when(F.trim(plain) == "", F.trim(line)).otherwise(plain))


def frequent_lines(docs: DataFrame, most_docs: int) -> DataFrame:
    """Lines that more than ``most_docs`` documents of a host hold, by the texts that hold them:
    ``text_code, frequent`` (line codes).

    Exact copies of a text count as one document, so a text is not boilerplate for being copied.
    """
    texts = (docs.select("text_code", F.array_distinct(F.transform(
                 text_lines(F.col("text")), lambda x: line_code(F.col("source"), x))).alias("lines"))
             .groupBy("text_code").agg(F.first("lines").alias("lines")))
    lines = texts.select("text_code", F.explode("lines").alias("line"))
    frequent = lines.groupBy("line").agg(F.count("*").alias("n")).filter(F.col("n") > most_docs)
    return (lines.join(frequent.select("line"), "line")
            .groupBy("text_code").agg(F.collect_list("line").alias("frequent")))


def _n_words(text: Column) -> Column:
    return F.regexp_count(text, F.lit(WORD)).cast("long")


def _n_repeat_words(text: Column) -> Column:
    return repeated_window_words(F.filter(F.split(text, r"[\x20\x09-\x0D]+"), lambda w: w != ""))


def _fails(n_words: Column, n_repeat_words: Column) -> Column:
    return (n_words < 20) | (100 * n_repeat_words > 30 * n_words)


def rate_quality(docs: DataFrame, most_docs: int = 20, least_left: float = 0.5) -> DataFrame:
    """Measures of every document, its text without boilerplate, and a verdict on that text.

    Returns ``doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed,
    n_boilerplate_words, kept, text``. The base rules fail a text with fewer than 20 words or with
    more than 30 % of them in repeated windows of 8 words. A line is boilerplate if more than
    ``most_docs`` different documents of its host hold it, however large the host is. ``text`` is
    what is left without such lines; a document is kept if it and this text both pass the base rules
    and the text has at least ``least_left`` of its words. The measures are those of the whole document.

    A null text has no words, fails and stays null; documents without a source count as one host;
    repeated rows stay; other columns are ignored; no rows give no rows.
    """
    texts = docs.select("doc_id", "source", "text", F.xxhash64("source", _text()).alias("text_code"))
    found = frequent_lines(texts, most_docs).withColumnRenamed("text_code", "_code")
    text = _text()
    clean = F.when(F.col("frequent").isNull(), F.col("text")).otherwise(F.array_join(F.filter(
        F.split("text", "\n", -1), lambda x: ~(x.rlike(WORD) & F.array_contains(
            "frequent", line_code(F.col("source"), x)))), "\n"))
    measured = (texts.select(
        "doc_id", "source", "text", "text_code", _n_words(text).alias("n_words"),
        (F.char_length(text) - _count_characters(text, SPACES)).alias("word_chars"),
        _count_characters(text, SYMBOLS).alias("n_symbols"),
        let(text_lines(text), lambda x: F.size(x) - F.size(F.array_distinct(x))
            ).cast("long").alias("n_dup_lines"),
        _n_repeat_words(text).alias("n_repeat_words"))
        .join(found, F.expr("text_code = _code"), "left")
        .withColumn("base_failed", _fails(F.col("n_words"), F.col("n_repeat_words")))
        .withColumn("clean", clean))
    # Only texts that have lost lines are measured again.
    same = F.col("frequent").isNull()
    left = F.when(same, F.col("n_words")).otherwise(_n_words(F.col("clean")))
    failed = F.when(same, F.col("base_failed")).otherwise(
        _fails(_n_words(F.col("clean")), _n_repeat_words(F.col("clean"))))
    return measured.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        "base_failed", (F.col("n_words") - left).alias("n_boilerplate_words"),
        (~F.col("base_failed") & ~failed & (left >= least_left * F.col("n_words"))).alias("kept"),
        F.col("clean").alias("text"))
