"""Exact global ranking without a single-partition window.

``row_number()`` or ``ntile()`` over a window with no ``partitionBy`` moves every row into one
task. Here the rows are range-sorted across all partitions instead, each row is tagged with its
partition and its place inside it, and the result is checkpointed to the shared folder so that
every later read sees the same partition boundaries. One count per partition (as many rows as
there are partitions) gives each partition's offset, which is broadcast back. The position of a
row is its partition's offset plus its place in the partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopsight.session import shared_dir

_PART = "_rank_part"
_MONO = "_rank_mono"
_ROW_BITS = 33  # monotonically_increasing_id keeps the in-partition record number in 33 bits


def with_global_position(df: DataFrame, order_by: Sequence[Column], name: str = "position",
                         total: str | None = None) -> DataFrame:
    """Add ``name``: the 1-based position of each row in the total order ``order_by``.

    ``order_by`` must be a total order (end it with a unique key) for the result to be
    deterministic. With ``total`` set, also adds the number of rows under that name.
    """
    spark = df.sparkSession
    shared_dir(spark)  # fail early without a shared folder for the checkpoint
    tagged = (df.orderBy(*order_by)
              .withColumn(_PART, F.spark_partition_id())
              .withColumn(_MONO, F.monotonically_increasing_id())
              .checkpoint(eager=True))
    counts = tagged.groupBy(_PART).agg(F.count(F.lit(1)).alias("_rank_n"))
    every = Window.orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(
        _PART,
        F.coalesce(F.sum("_rank_n").over(every), F.lit(0)).alias("_rank_offset"),
        F.sum("_rank_n").over(Window.partitionBy()).alias("_rank_total"),
    )
    # One row per partition of the sort: its size is bounded by the partition count.
    joined = tagged.join(F.broadcast(offsets), _PART)
    local = F.col(_MONO) - F.shiftleft(F.col(_PART).cast("long"), _ROW_BITS)
    out = joined.withColumn(name, F.col("_rank_offset") + local + F.lit(1))
    if total:
        out = out.withColumn(total, F.col("_rank_total"))
    return out.drop(_PART, _MONO, "_rank_offset", "_rank_total")


def ntile_from_position(position: Column | str, total: Column | str, tiles: int) -> Column:
    """The ``ntile(tiles)`` bucket of a 1-based position among ``total`` rows.

    Buckets differ in size by at most one and the larger ones come first, exactly like SQL
    ``NTILE``.
    """
    r = F.col(position) if isinstance(position, str) else position
    n = F.col(total) if isinstance(total, str) else total
    q = F.floor(n / tiles).cast("long")
    m = (n % tiles).cast("long")
    big = m * (q + 1)
    return (F.when(r <= big, F.floor((r - 1) / (q + 1)) + 1)
            .otherwise(m + F.floor((r - 1 - big) / F.greatest(q, F.lit(1))) + 1)
            ).cast("int")


def with_ntile(df: DataFrame, order_by: Sequence[Column], tiles: int, name: str) -> DataFrame:
    """Add ``name``: the SQL ``NTILE(tiles)`` bucket of each row in the order ``order_by``."""
    pos = f"_{name}_pos"
    tot = f"_{name}_total"
    ranked = with_global_position(df, order_by, name=pos, total=tot)
    return ranked.withColumn(name, ntile_from_position(pos, tot, tiles)).drop(pos, tot)
