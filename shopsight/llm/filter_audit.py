"""What each filter removes, for every order in which filters can be applied.

Each filter stores one table with the ids of the documents that fail it, and nothing else is read
afterwards. What a filter removes behind others are its ids without those of the others (a left-anti
join); what the others have removed before it is the rest (a left-semi join). Which of the others
came first makes no difference, so every set of preceding filters is worked out once and serves all
orders that begin with it.
"""

from __future__ import annotations

import re
from itertools import combinations, permutations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopsight.llm.columns import let
from shopsight.session import work_dir

WHITE_SPACE = r"[\x20\x09-\x0D]+"
#: A document: its id and the hash of its text, so that rows with the same id stay apart.
KEY = ["doc_id", "text_code"]
FAILED = "part string, doc_id long, text_code binary, filter string"


def text_filters(min_words: int = 100, min_distinct_percent: int = 80, max_capitals_percent: int = 10,
                 symbols: str = "#$%&*|") -> dict[str, Column]:
    """Failure conditions: few words (A), repeated words (B), capitals (C), symbols (D).

    They read ``text`` and the column ``word_counts``, in which ``store_failing_ids`` puts the
    numbers of words (``n``) and of distinct words.
    """
    text = F.coalesce("text", F.lit(""))
    n, distinct = F.col("word_counts.n"), F.col("word_counts.distinct")
    n_capitals = F.length(F.regexp_replace(text, "[^A-Z]+", ""))
    return {"A": n < min_words, "B": 100 * distinct < min_distinct_percent * n,
            "C": 100 * n_capitals > max_capitals_percent * F.length(text),
            "D": text.rlike("[" + re.escape(symbols) + "]")}


def store_failing_ids(docs: DataFrame, filters: dict[str, Column], copies: str, folder: str) -> None:
    """Write one table of ids for each filter below ``folder``, as ``filter=<name>``, and one of all
    documents, ``filter=all``. The filter ``copies`` fails texts that a smaller ``doc_id`` has."""
    words = F.array_remove(F.split(F.coalesce("text", F.lit("")), WHITE_SPACE), "")
    counted = docs.withColumn("word_counts", let(words, lambda w: F.struct(
        F.size(w).alias("n"), F.size(F.array_distinct(w)).alias("distinct"))))
    # One row for each document and filter that it fails, so that texts are read once. For a plain
    # explode, Spark would test the names for emptiness first and so compute them twice.
    names = F.filter(F.array(F.lit("all"), *(F.when(c, F.lit(name)) for name, c in filters.items())),
                     lambda name: name.isNotNull())
    (counted.select(F.coalesce("lang", F.lit("")).alias("part"),
                    F.coalesce(F.col("doc_id").cast("long"), F.lit(2**63 - 1)).alias("doc_id"),
                    F.unhex(F.md5(F.coalesce("text", F.lit("")))).alias("text_code"),
                    names.alias("names"))
     .select("part", *KEY, F.explode_outer("names").alias("filter"))
     .write.partitionBy("filter").parquet(folder))
    everything = (docs.sparkSession.read.schema(FAILED).parquet(folder).filter("filter = 'all'")
                  .drop("filter"))
    first = everything.groupBy("text_code").agg(F.min("doc_id").alias("doc_id"))
    everything.join(first, KEY, "left_anti").write.parquet(f"{folder}/filter={copies}")


def losses(failing: DataFrame, sets: list[str]) -> DataFrame:
    """What each filter removes behind each set of others: ``part, filter, before`` (the names of the
    set) with ``removed, good_lost, toxic_lost`` and ``redundant``."""
    # Copies of an id for all sets stay in the partition in which it meets the other filters.
    behind = (failing.repartition("doc_id")
              .withColumn("before", F.explode(F.filter(F.array(*map(F.lit, sets)), lambda names:
                                                       ~F.contains(names, F.col("filter"))))))
    others = failing.select(*(F.col(k).alias(f"_{k}") for k in KEY), F.col("filter").alias("_other"))
    failed_before = ((F.col("doc_id") == F.col("_doc_id")) & (F.col("text_code") == F.col("_text_code"))
                     & F.contains("before", F.col("_other")))
    removed = behind.join(others, failed_before, "left_anti").withColumn("removed", F.lit(1))
    redundant = behind.join(others, failed_before, "left_semi").withColumn("removed", F.lit(0))
    return removed.union(redundant).groupBy("part", "filter", "before").agg(
        F.sum("removed").alias("removed"), F.sum(1 - F.col("removed")).alias("redundant"),
        F.sum(F.col("removed") * F.col("good")).alias("good_lost"),
        F.sum(F.col("removed") * F.col("toxic")).alias("toxic_lost"))


def audit_filters(docs: DataFrame, labels: DataFrame, filters: dict[str, Column] | None = None,
                  copies: str = "E") -> DataFrame:
    """Every step of every order of the filters, for each ``lang`` of the documents (``part``).

    Columns: ``part, filter_order, step``, then numbers of documents: ``kept`` after the step,
    ``removed`` by it, ``redundant`` (failing its filter but removed before), ``unique_fails``
    (failing no other filter), ``good_lost`` and ``toxic_lost`` (removed by the step, with
    ``quality`` or ``toxic`` 1 in ``labels``), and ``shapley``, what the filter removes summed over
    all orders. ``filters`` gives a failure condition for each one-letter name (those of
    ``text_filters`` if missing); ``copies`` names one more, which fails texts that a document with
    a smaller ``doc_id`` has. With n filters there are n! orders, so n should stay small.

    A null text counts as empty, a null ``lang`` as ''. Rows without an id count, as if theirs were
    the last. Repeated rows count as often as they occur and are no copies of each other. Ids
    without a label count as neither good nor toxic. Other columns are ignored (``word_counts``
    is replaced); no documents give no rows.
    """
    spark = docs.sparkSession
    folder = work_dir(spark, "filter-audit")
    filters = text_filters() if filters is None else filters
    names = sorted([*filters, copies])
    store_failing_ids(docs, filters, copies, folder)
    ids = spark.read.schema(FAILED).parquet(folder)

    marks = labels.groupBy(F.col("doc_id").cast("long").alias("doc_id")).agg(
        F.max((F.col("quality") == 1).cast("int")).alias("good"),
        F.max((F.col("toxic") == 1).cast("int")).alias("toxic"))
    failing = (ids.filter("filter <> 'all'").join(marks, "doc_id", "left")
               .fillna(0, ["good", "toxic"]))
    sets = ["".join(c) for n in range(len(names)) for c in combinations(names, n)]
    n_before = F.length("before")
    every_order = Window.partitionBy("part", "filter")
    found = losses(failing, sets).withColumns({
        "unique_fails": F.sum(F.when(n_before == len(names) - 1, F.col("removed"))).over(every_order),
        "shapley": F.sum(F.col("removed") * F.factorial(n_before)
                         * F.factorial(len(names) - 1 - n_before)).over(every_order)})

    orders = F.array(*(F.lit("".join(p)) for p in permutations(names)))
    step = F.explode(F.sequence(F.lit(1), F.lit(len(names))))
    before = F.array_join(F.array_sort(F.split(F.expr("left(filter_order, step - 1)"), "")), "")
    steps = (ids.filter("filter = 'all'").groupBy("part").agg(F.count("*").alias("total"))
             .select("part", "total", F.explode(orders).alias("filter_order"))
             .select("*", step.alias("step"))
             .select("*", F.expr("substr(filter_order, step, 1)").alias("filter"),
                     before.alias("before")))
    counts = ["removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley"]
    so_far = Window.partitionBy("part", "filter_order").orderBy("step")
    return (steps.join(found, ["part", "filter", "before"], "left").fillna(0, counts)
            .withColumn("kept", F.col("total") - F.sum("removed").over(so_far))
            .select("part", "filter_order", "step", *(F.col(c).cast("long").alias(c)
                                                      for c in ["kept", *counts])))
