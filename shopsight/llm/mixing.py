"""Mixing sources to target weights by weighted fair queueing.

Every source is a queue of its documents in a fixed random order. A document's virtual finish time
is the number of its source's tokens up to and with it, divided by the source's target: sources
with a large target run slowly through their time, so that at any moment of the common clock each
has given out its share. All documents are then put in the order of their finish times and taken
until the total budget is used up. A source whose target is above its size goes round again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Blocks that one source's queue, and the common clock, are summed in; a window holds one block.
BLOCKS = 1024


def word_count(text: Column) -> Column:
    """Words between ASCII white space; 0 for a null text."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = (5, 2, 1), total_percent: int = 150,
                   most_rounds: int = 2) -> DataFrame:
    """Tokens to take of each source: ``source, source_size, target``.

    ``sizes`` has one row per source (``source, source_size``). Sources in the order of their
    names, null last, get ``weights`` in turn and share ``total_percent`` of all tokens by weight.
    No target exceeds ``most_rounds`` times its source; what is over is shared out again by weight
    among the others. With x the tokens per unit of weight, a source is full when
    ``most_rounds * size <= weight * x``; sources fill up in the order of ``size / weight``, so
    one running sum finds how many are full.
    """
    # One row per source in these windows, not per document.
    named = Window.orderBy(F.col("source").isNull(), "source")
    turn = F.pmod(F.row_number().over(named) - 1, F.lit(len(weights)))
    rows = (sizes.withColumn("_weight", F.array(*map(F.lit, weights))[turn].cast("double"))
            .withColumn("_limit", (most_rounds * F.col("source_size")).cast("double")))
    filling = Window.orderBy(F.col("_limit") / F.col("_weight"), F.col("source").isNull(), "source")
    earlier = filling.rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    budget = F.sum("source_size").over(everything) * total_percent / 100
    full_before = F.coalesce(F.sum("_limit").over(earlier), F.lit(0.0))
    weight_left = (F.sum("_weight").over(everything)
                   - F.coalesce(F.sum("_weight").over(earlier), F.lit(0.0)))
    # The tokens per weight if exactly the sources before this one are full.
    rows = rows.select("*", F.row_number().over(filling).alias("_place"),
                       ((budget - full_before) / weight_left).alias("_level"))
    first_open = F.min(F.when(F.col("_level") * F.col("_weight") < F.col("_limit"),
                              F.struct("_place", "_level"))).over(everything)
    target = F.coalesce(F.least(F.col("_limit"), first_open["_level"] * F.col("_weight")),
                        F.col("_limit"))
    return rows.select("source", "source_size", target.alias("target"))


def mix_sources(docs: DataFrame, weights: tuple[int, ...] = (5, 2, 1), total_percent: int = 150,
                most_rounds: int = 2, seed: int = 11, keep_row: bool = False) -> DataFrame:
    """What the mix takes of every document.

    Returns ``doc_id, source, size, source_size, target, times, taken, finish`` and, with
    ``keep_row``, the whole row of ``docs`` as ``row``. A document is taken whole, ``times`` times,
    ``taken`` words in all; ``finish`` is its first virtual finish time. The targets add up to the budget, so the budget is used up when the
    common clock stands at 1: the documents that finish by then are the mix. Times are read at a
    document's middle, which brings each source within half a document of its target.

    A null text has no words and is never taken; ``finish`` is null in a source without words. Documents without a source form a source of their
    own. Repeated rows are documents of their own. The order depends only on ids and ``seed``, so
    reruns agree. Other columns are ignored; no rows give no rows.
    """
    order = F.xxhash64(F.lit(seed), F.col("doc_id"))
    keep = [F.struct(*docs.columns).alias("row")] if keep_row else []
    rows = (docs.select("doc_id", "source", *keep, word_count(F.col("text")).alias("size"))
            .withColumn("_order", order)
            .withColumn("_block", F.pmod(F.shiftrightunsigned("_order", 40), F.lit(BLOCKS))))
    # One source may hold a third of all rows, so its queue is summed in BLOCKS separate parts.
    parts = (rows.groupBy("source", "_block").agg(F.sum("size").alias("_sum"))
             .withColumn("_before", F.coalesce(F.sum("_sum").over(
                 Window.partitionBy("source").orderBy("_block")
                 .rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))))
    targets = source_targets(parts.groupBy("source").agg(F.sum("_sum").alias("source_size")),
                             weights, total_percent, most_rounds)
    parts = parts.alias("p").join(targets.alias("t"), F.expr("p.source <=> t.source")).select(
        F.col("p.source").alias("_source"), F.col("_block").alias("_part"), "_before",
        "source_size", "target")
    within = (Window.partitionBy("source", "_block").orderBy("_order", "doc_id", "size")
              .rowsBetween(Window.unboundedPreceding, -1))
    queued = (rows.withColumn("_ahead", F.coalesce(F.sum("size").over(within), F.lit(0)))
              .join(parts, F.expr("source <=> _source and _block = _part")))
    middle = F.col("_before") + F.col("_ahead") + F.col("size") / 2
    rounds = F.floor(F.try_divide(F.col("target") - middle, "source_size")) + 1
    times = F.when(F.col("size") > 0, F.greatest(F.lit(0), F.least(F.lit(most_rounds), rounds))
                   ).otherwise(0).cast("int")
    return (queued.withColumn("times", times)
            .select("doc_id", "source", *(["row"] if keep_row else []), "size", "source_size", "target", "times",
                    (F.col("size") * F.col("times")).alias("taken"),
                    F.try_divide(middle, "target").alias("finish")))


def mixed_documents(docs: DataFrame, **settings) -> DataFrame:
    """The mix itself: the rows of ``docs`` that are taken, repeated as often, in mixed order.

    Settings are those of ``mix_sources``. The rows are range-sorted by finish time over all
    partitions, so files written from them hold each source in its share.
    """
    mix = mix_sources(docs, keep_row=True, **settings)
    turn = F.explode(F.sequence(F.lit(0), F.col("times") - 1))
    return (mix.filter("times > 0").withColumn("_turn", turn)
            .withColumn("_time", F.col("finish") + F.col("_turn") * F.col("source_size")
                        / F.col("target"))
            .repartitionByRange("_time", "doc_id").sortWithinPartitions("_time", "doc_id")
            .select("row.*"))
