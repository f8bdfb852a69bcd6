"""Resharding by minimum-cost flow: even shards again, with the fewest bytes moved.

Shards that grew apart are brought back to given capacities. The old shards' bytes are the supply,
the new shards' capacities the demand, and a byte costs nothing where it is and something elsewhere.
The cheapest flow tells how many bytes go from which shard to which; whole documents are then cut
off each shard in these amounts, smallest documents last, so that an amount is met closely.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Parts that the documents of one shard and size class are summed in; a window holds one part.
PARTS = 64


def cheapest_flow(supply: Sequence[int], demand: Sequence[int],
                  cost: Callable[[int, int], int] = lambda old, new: int(old != new)
                  ) -> list[tuple[int, int, int]]:
    """Amounts ``(from, to, amount)`` that bring all of ``supply`` to ``demand`` at the least cost.

    Both have the same sum. Flow is sent along the cheapest path that is left, which may take back
    earlier flow, until everything is placed. Costs must not be negative.
    """
    n, m = len(supply), len(demand)
    left, room = list(supply), list(demand)
    flow = [[0] * m for _ in range(n)]
    while any(left):
        # Cheapest way to every node (old shards, then new ones) from any old shard with supply.
        far = [0 if x else float("inf") for x in left] + [float("inf")] * m
        via: list[int | None] = [None] * (n + m)
        changed = True
        while changed:
            changed = False
            for i in range(n):
                for j in range(m):
                    c = cost(i, j)
                    if far[i] + c < far[n + j]:
                        far[n + j], via[n + j], changed = far[i] + c, i, True
                    if flow[i][j] and far[n + j] - c < far[i]:
                        far[i], via[i], changed = far[n + j] - c, n + j, True
        end = min((n + j for j in range(m) if room[j]), key=lambda k: far[k])
        path = [end]
        while via[path[-1]] is not None:
            path.append(via[path[-1]])
        path.reverse()
        back = [flow[b][a - n] for a, b in zip(path, path[1:]) if a >= n]
        amount = min([left[path[0]], room[end - n], *back])
        for a, b in zip(path, path[1:]):
            if a < n:
                flow[a][b - n] += amount
            else:
                flow[b][a - n] -= amount
        left[path[0]] -= amount
        room[end - n] -= amount
    return [(i, j, flow[i][j]) for i in range(n) for j in range(m) if flow[i][j]]


def source_shard(shards: int = 16) -> Column:
    """A layout by source: simple, but as uneven as the sources."""
    return F.pmod(F.crc32(F.coalesce("source", F.lit("")).cast("binary")), F.lit(shards)).cast("int")


def file_shard(shards: int = 16) -> Column:
    """The present layout of documents read from files: file n belongs to shard n modulo ``shards``."""
    number = F.regexp_extract(F.input_file_name(), r"part-(\d+)", 1)
    return F.pmod(number.try_cast("int"), F.lit(shards))


def reshard(docs: DataFrame, old_shard: Column, capacities: Sequence[int] | int = 16) -> DataFrame:
    """Give every document its new shard: the columns of ``docs`` and ``size, old_shard, shard, slot``.

    ``old_shard`` numbers the present shards from 0 (null counts as 0). ``capacities`` are the bytes
    that each new shard should hold in proportion, or a number of equal shards; more shards than
    before are new ones, fewer mean that the last ones are emptied. A document's size is that of
    its UTF-8 text plus 1, so null and empty texts take part. A shard misses its capacity by about
    half a small document per transfer. ``slot`` numbers the documents of a shard from 0, in random
    order.

    Repeated rows and rows without an id are placed like all others; columns of ``docs`` with the
    names of new ones are replaced; no rows give no rows. Reruns agree.
    """
    docs = docs.drop("size", "old_shard", "shard", "slot")
    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long") + 1
    order = F.xxhash64(F.col("doc_id"), F.lit("reshard"))
    # Half powers of two, the largest first.
    rows = (docs.withColumn("size", size).withColumn("old_shard", F.coalesce(old_shard, F.lit(0)))
            .withColumn("_class", -F.floor(F.log2("size") * 2).cast("int"))
            .withColumn("_order", order).withColumn("_part", F.pmod("_order", F.lit(PARTS))))
    part = ["old_shard", "_class", "_part"]
    before = (Window.partitionBy("old_shard").orderBy("_class", "_part")
              .rowsBetween(Window.unboundedPreceding, -1))
    parts = (rows.groupBy(*part).agg(F.sum("size").alias("_sum"))
             .withColumn("_before", F.coalesce(F.sum("_sum").over(before), F.lit(0))))
    sizes = {r[0]: r[1] for r in parts.groupBy("old_shard").agg(F.sum("_sum")).collect()}  # shards
    supply = [sizes.get(k, 0) for k in range(max(sizes, default=0) + 1)]
    total = sum(supply)
    if isinstance(capacities, int):
        capacities = [1] * capacities
    ends = [total * sum(capacities[:k + 1]) // sum(capacities) for k in range(len(capacities))]
    flow = cheapest_flow(supply, [b - a for a, b in zip([0, *ends], ends)])

    # Each old shard is cut into the amounts of its flow; what stays comes first.
    cuts: dict[int, list[tuple[int, int]]] = {}
    for old, new, amount in sorted(flow, key=lambda f: (f[0], f[0] != f[1], f[1])):
        done = cuts.setdefault(old, [])
        done.append(((done[-1][0] if done else 0) + amount, new))
    middle = F.col("_before") + F.col("_ahead") + F.col("size") / 2
    shard = F.lit(0)
    for old, ways in cuts.items():
        target = F.lit(ways[-1][1])
        for end, new in reversed(ways[:-1]):
            target = F.when(middle < end, new).otherwise(target)
        shard = F.when(F.col("old_shard") == old, target).otherwise(shard)

    within = Window.partitionBy(*part).orderBy("_order", "doc_id", "size")
    ahead = F.coalesce(F.sum("size").over(within.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    placed = (rows.withColumn("_ahead", ahead).join(parts.drop("_sum"), part)
              .withColumn("shard", shard.cast("int")))
    return with_slots(placed, ["_part"]).drop("_class", "_part", "_order", "_ahead", "_before")


def with_slots(placed: DataFrame, part: list[str]) -> DataFrame:
    """Number the rows of every ``shard`` from 0, counting part by part."""
    piece = ["shard", *part]
    before = Window.partitionBy("shard").orderBy(*part).rowsBetween(Window.unboundedPreceding, -1)
    counts = (placed.groupBy(*piece).agg(F.count("*").alias("_n"))
              .withColumn("_first", F.coalesce(F.sum("_n").over(before), F.lit(0))).drop("_n"))
    place = F.row_number().over(Window.partitionBy(*piece).orderBy("_order", "doc_id", "size"))
    return (placed.withColumn("_place", place).join(counts, piece)
            .withColumn("slot", F.col("_first") + F.col("_place") - 1).drop("_first", "_place"))


def rewrite_affected(resharded: DataFrame, target: str) -> list[int]:
    """Write the new files of every shard that lost or gained documents; return these shards.

    Files go to ``<target>/shard=<n>``, a folder that must not exist yet. Shards not listed keep
    their files.
    """
    moved = resharded.filter("shard <> old_shard")
    touched = sorted(r[0] for r in moved.select(F.explode(F.array("shard", "old_shard")))
                     .distinct().collect())  # shard numbers
    (resharded.filter(F.col("shard").isin(touched)).repartition("shard", F.pmod("slot", F.lit(PARTS)))
     .write.partitionBy("shard").parquet(target))
    return touched
