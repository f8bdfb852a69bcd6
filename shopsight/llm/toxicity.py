"""Toxicity scores: gradient-boosted trees over dense text features, calibrated by isotonic regression.

The features are rates and bounded counts, so they mean the same at every corpus size: the density
of insults (also of disguised ones), how many stand close to words that address the reader,
capitals, exclamation marks, punctuation, digits and signs inside words. The trees learn from
labelled rows, as does a second lexicon of word beginnings that toxic texts of any language share;
an isotonic fit on rows that the trees have not seen turns their margin into a
probability.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopsight.llm.code_exchange import look_up
from shopsight.llm.text_codes import IS_SPACE, LOWER, prefix_codes, span_codes, text_parts

#: Common English insults.
INSULTS = ("clown", "disgusting", "dumb", "fool", "garbage", "idiot", "imbecile", "jerk", "loser",
           "moron", "pathetic", "scum", "stupid", "trash", "vermin", "worthless")
#: Words that address the reader, in English, French, German and Spanish.
SECOND_PERSON = ("you", "your", "yours", "yourself", "u", "ur", "tu", "toi", "vous", "votre", "du",
                 "dich", "dir", "dein", "usted", "ti", "tus")
#: Signs that stand for a letter in disguised insults.
LOOKALIKES = {"a": "4@", "e": "3", "i": "1!", "o": "0", "s": "5$", "t": "7"}
FEATURES = ("insults", "insult_rate", "disguised", "near_second_person", "capitals",
            "exclamations", "punctuation", "digits", "signs_in_words", "log_words",
            "learned", "learned_rate")
#: Bytes of the word beginnings that can enter the learned lexicon.
BEGINNINGS = (4, 5, 6)
#: A beginning is learned if most labelled texts with it are toxic, and if a likelihood-ratio test
#: makes that no chance even among tens of thousands of candidates.
LEAST_TOXIC_SHARE, LEAST_EVIDENCE = 0.6, 16.0
MOST_LEARNED = 5_000
#: Labelled rows that the model learns from at most, drawn evenly by a hash of their id.
MOST_LABELLED = 20_000
NEAR_CHARS = 60

_SECOND = re.compile(r"(?<!\w)(?:" + "|".join(SECOND_PERSON) + r")(?!\w)")


def insult_pattern(words: tuple[str, ...] = INSULTS) -> re.Pattern:
    """Whole insults in lower-cased text, also with look-alike signs or stars for inner letters."""
    def disguise(word: str) -> str:
        return word[0] + "".join(f"[{c}{LOOKALIKES.get(c, '')}*]" for c in word[1:])
    return re.compile(r"\b(?:" + "|".join(map(disguise, words)) + r")(?!\w)")


def word_starts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Whether each byte begins a word."""
    begins = ~IS_SPACE[data]
    edges = offsets[:-1][np.diff(offsets) > 0]
    first = begins[edges]
    begins[1:] &= IS_SPACE[data[:-1]]
    begins[edges] = first
    return begins


def beginnings(data: np.ndarray, starts: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
    """Per length in ``BEGINNINGS``: the words that are as long, and the codes of their beginnings."""
    sums = prefix_codes(LOWER[data])
    spaces = np.concatenate([[0], np.cumsum(IS_SPACE[data])])
    out = []
    for length in BEGINNINGS:
        fits = np.flatnonzero(starts + length <= len(data))
        at = starts[fits]
        whole = spaces[at + length] == spaces[at]
        out.append((fits[whole], span_codes(sums, at[whole], at[whole] + length)))
    return out


def learn_lexicon(labelled: DataFrame) -> np.ndarray:
    """Codes of word beginnings that mark toxic texts among ``labelled`` (``text, toxic``)."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            toxic = batch.column(1).to_numpy(zero_copy_only=False) > 0
            codes, marks = [np.zeros(0, np.uint64)], [np.zeros(0, bool)]
            for first, data, offsets in text_parts(batch.column(0)):
                starts = np.flatnonzero(word_starts(data, offsets))
                text = np.searchsorted(offsets, starts, side="right") - 1
                for words, found in beginnings(data, starts):
                    pairs = np.unique(np.stack([found, text[words].astype(np.uint64)]), axis=1)
                    codes.append(pairs[0])
                    marks.append(toxic[first + pairs[1].astype(np.int64)])
            known, place = np.unique(np.concatenate(codes), return_inverse=True)
            marks = np.concatenate(marks)
            yield pa.RecordBatch.from_arrays(
                [pa.array(known.view(np.int64)),
                 pa.array(np.bincount(place[marks], minlength=len(known)).astype(np.int64)),
                 pa.array(np.bincount(place, minlength=len(known)).astype(np.int64))],
                ["code", "toxic", "n"])

    share = labelled.agg(F.avg("toxic")).first()[0] or 0.0
    if not 0 < share < LEAST_TOXIC_SHARE:
        return np.zeros(0, np.uint64)
    counts = (labelled.select("text", "toxic").mapInArrow(count, "code long, toxic long, n long")
              .groupBy("code").agg(F.sum("toxic").alias("toxic"), F.sum("n").alias("n")))
    part = F.col("toxic") / F.col("n")
    evidence = 2 * (F.col("toxic") * F.log(part / share) + F.when(part < 1, (
        F.col("n") - F.col("toxic")) * F.log((1 - part) / (1 - share))).otherwise(0))
    learned = (counts.filter(part >= LEAST_TOXIC_SHARE).filter(evidence >= LEAST_EVIDENCE)
               .orderBy(evidence.desc(), "code").limit(MOST_LEARNED).toArrow()["code"].to_numpy())
    return np.sort(learned.view(np.uint64))


def text_features(column: pa.Array, lexicon: np.ndarray) -> np.ndarray:
    """One row of ``FEATURES`` per text; a null text, or one without words, has only zeros."""
    table = np.zeros((7, 256), np.int64)
    code = np.arange(256)
    letter = ((code | 32) >= 97) & ((code | 32) <= 122) & (code < 128) | (code >= 128)
    digit = (code >= 48) & (code <= 57)
    sign = (code > 32) & (code < 127) & ~letter & ~digit
    table[0], table[1], table[2] = (code >= 65) & (code <= 90), code == 33, sign
    table[3] = digit
    out = np.zeros((len(column), len(FEATURES)))
    pattern, plain = insult_pattern(), set(INSULTS)
    for first, data, offsets in text_parts(column):
        rows = slice(first, first + len(offsets) - 1)

        def per_text(flags: np.ndarray) -> np.ndarray:
            sums = np.concatenate([[0], np.cumsum(flags, dtype=np.int64)])
            return sums[offsets[1:]] - sums[offsets[:-1]]

        size = np.maximum(np.diff(offsets), 1)
        space = IS_SPACE[data]
        begins = word_starts(data, offsets)
        words = per_text(begins)
        inside = np.zeros(len(data), bool)
        inside[1:-1] = letter[data[:-2]] & ~letter[data[1:-1]] & ~space[1:-1] & letter[data[2:]]
        some = np.maximum(words, 1)
        for k, name in enumerate(("capitals", "exclamations", "punctuation", "digits")):
            out[rows, FEATURES.index(name)] = per_text(table[k][data]) / size
        out[rows, FEATURES.index("signs_in_words")] = per_text(inside) / some
        out[rows, FEATURES.index("log_words")] = np.log1p(words)
        if len(lexicon):
            starts = np.flatnonzero(begins)
            marked = np.zeros(len(data), bool)
            for which, codes in beginnings(data, starts):
                marked[starts[which]] |= look_up(codes, lexicon, np.ones(len(lexicon), bool),
                                                 np.zeros(1, bool))
            learned = per_text(marked)
            out[rows, FEATURES.index("learned")] = np.minimum(learned, 50)
            out[rows, FEATURES.index("learned_rate")] = learned / some
        raw = data.tobytes()
        for i, (start, end) in enumerate(zip(offsets[:-1], offsets[1:])):
            text = raw[start:end].decode("utf-8", "replace").lower()
            found = list(pattern.finditer(text))
            if found:
                near = sum(bool(_SECOND.search(text, max(0, m.start() - NEAR_CHARS),
                                               m.end() + NEAR_CHARS)) for m in found)
                disguised = sum(m.group() not in plain for m in found)
                out[first + i, :4] = (min(len(found), 50), len(found) / some[i],
                                      min(disguised, 50), min(near, 50))
        out[rows][words == 0] = 0
    return out


def with_features(docs: DataFrame, lexicon: np.ndarray, keep: tuple[str, ...] = ()) -> DataFrame:
    """``doc_id``, the columns ``keep`` and the ``FEATURES`` of every whole text."""
    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = text_features(batch.column(0), lexicon)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[1:], *(pa.array(values[:, k]) for k in range(len(FEATURES)))],
                [*batch.schema.names[1:], *FEATURES])

    rows = docs.select("text", "doc_id", *keep)
    schema = ", ".join([f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema.fields[1:]]
                       + [f"{name} double" for name in FEATURES])
    return rows.mapInArrow(compute, schema)


@dataclass
class ToxicityModel:
    """A learned lexicon, boosted trees and the steps (margin, probability) of their calibration."""

    lexicon: np.ndarray
    trees: GBTClassificationModel | None
    margins: list[float]
    probabilities: list[float]

    def score(self, features: DataFrame) -> DataFrame:
        """Replace the feature columns by ``score``, a probability between 0 and 1."""
        if self.trees is None:
            return features.withColumn("score", F.lit(self.probabilities[0])).drop(*FEATURES)
        assembled = VectorAssembler(inputCols=list(FEATURES), outputCol="_features"
                                    ).transform(features)
        scored = self.trees.transform(assembled)
        return (scored.withColumn("score", self.calibrated(margin()))
                .drop(*FEATURES, "_features", "rawPrediction", "probability", "prediction"))

    def calibrated(self, value: Column) -> Column:
        """Straight lines between the calibration's points, level beyond its ends."""
        out = F.lit(self.probabilities[-1])
        points = list(zip(self.margins, self.probabilities))
        for (x0, y0), (x1, y1) in reversed(list(zip(points, points[1:]))):
            line = F.lit(y0) + (value - x0) * ((y1 - y0) / (x1 - x0) if x1 > x0 else 0.0)
            out = F.when(value < x1, line).otherwise(out)
        return F.when(value <= self.margins[0], F.lit(self.probabilities[0])).otherwise(out)


def margin() -> Column:
    return vector_to_array("rawPrediction")[1]


def train_toxicity(docs: DataFrame, labels: DataFrame, most: int = MOST_LABELLED) -> ToxicityModel:
    """Learn from ``labels`` (``doc_id, toxic``) and the texts of ``docs``.

    At most ``most`` labelled rows are used, those with the smallest hash of their id. Three
    quarters of them grow the trees, the rest calibrates. Null labels are ignored. If the labels
    do not hold both kinds, every score is the share of toxic labels (0 without labels).
    """
    order = F.xxhash64(F.col("doc_id"), F.lit("labelled"))
    chosen = (labels.filter("doc_id is not null and toxic is not null")
              .select("doc_id", F.col("toxic").cast("double").alias("toxic"))
              .dropDuplicates(["doc_id"]).orderBy(order, "doc_id").limit(most))
    texts = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")  # `most` rows
    lexicon = learn_lexicon(texts)
    known = with_features(texts, lexicon, ("toxic",)).withColumn("_part", F.pmod(order, F.lit(4)))
    table = known.toPandas().sort_values("doc_id")  # `most` rows of a dozen numbers
    if table["toxic"].nunique() < 2:
        return ToxicityModel(lexicon, None, [0.0], [float(table["toxic"].mean()) if len(table) else 0.0])
    spark = docs.sparkSession
    known = VectorAssembler(inputCols=list(FEATURES), outputCol="_features").transform(
        spark.createDataFrame(table)).select("toxic", "_features", "_part").coalesce(2).cache()
    trees = GBTClassifier(featuresCol="_features", labelCol="toxic", maxIter=20, maxDepth=4,
                          stepSize=0.2, seed=7).fit(known.filter("_part != 0"))
    unseen = trees.transform(known.filter("_part = 0")).select("toxic", margin().alias("margin"))
    if unseen.isEmpty():
        unseen = trees.transform(known).select("toxic", margin().alias("margin"))
    steps = IsotonicRegression(featuresCol="margin", labelCol="toxic").fit(unseen)
    known.unpersist()
    return ToxicityModel(lexicon, trees, [float(x) for x in steps.boundaries.toArray()],
                         [float(x) for x in steps.predictions.toArray()])


def held_out(doc_id: Column) -> Column:
    """A fixed third of all ids, kept out of training for measuring the model."""
    return F.coalesce(F.pmod(F.crc32(doc_id.cast("string").cast("binary")), F.lit(3)) == 1,
                      F.lit(False))


def score_toxicity(docs: DataFrame, labels: DataFrame, threshold: float = 0.7) -> DataFrame:
    """Score every whole text: ``doc_id, held_out, score, predicted``.

    The model learns only from labels outside the held-out third of ids. Null and empty texts get
    the score of a text without any feature; repeated rows and null ids are scored as they are;
    other columns are ignored; no documents give no rows.
    """
    model = train_toxicity(docs, labels.filter(~held_out(F.col("doc_id"))))
    scored = model.score(with_features(docs, model.lexicon))
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score",
                         (F.col("score") >= threshold).cast("int").alias("predicted"))


def drop_toxic(docs: DataFrame, labels: DataFrame, threshold: float = 0.7) -> DataFrame:
    """The rows of ``docs`` that score below ``threshold``; see ``score_toxicity``."""
    model = train_toxicity(docs, labels.filter(~held_out(F.col("doc_id"))))
    names = {c: f"_kept_{i}" for i, c in enumerate(docs.columns)}
    rows = docs.select("doc_id", "text", *(F.col(c).alias(n) for c, n in names.items()))
    scored = model.score(with_features(rows, model.lexicon, tuple(names.values())))
    return scored.filter(F.col("score") < threshold).select(
        *(F.col(n).alias(c) for c, n in names.items()))
