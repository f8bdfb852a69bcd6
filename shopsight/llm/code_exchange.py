"""Comparing 64-bit codes across all blocks of a corpus with little shuffling.

A block is a group of whole documents. It sends each of its codes once, however often it holds
them, packed into one row per bucket of the code range; so a code that a third of all documents
hold is as cheap as any other. Buckets report back to the blocks.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BLOCK_BYTES = 4 << 20
FEWEST_BUCKETS = 8
ENTRIES = "block long, level int, bucket int, codes binary, tails binary, holders binary"
REPORTS = "block long, level int, codes binary, holders binary"


def pack(values: np.ndarray) -> bytes:
    """64-bit values byte plane by byte plane: sorted codes then compress well."""
    return np.ascontiguousarray(values).view(np.uint8).reshape(-1, 8).T.tobytes()


def unpack(packed: bytes, kind: type = np.uint64) -> np.ndarray:
    planes = np.frombuffer(packed, np.uint8).reshape(8, -1)
    return np.ascontiguousarray(planes.T).reshape(-1).view(kind)


def group_starts(*sorted_keys: np.ndarray) -> np.ndarray:
    """Where a new combination of the sorted keys begins."""
    if not len(sorted_keys[0]):
        return np.zeros(0, np.int64)
    new = np.ones(len(sorted_keys[0]), bool)
    new[1:] = np.any([k[1:] != k[:-1] for k in sorted_keys], axis=0)
    return np.flatnonzero(new)


def first_holders(codes: np.ndarray, holders: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct codes, sorted, and the smallest holder of each."""
    order = np.argsort(codes, kind="stable")
    codes = codes[order]
    starts = group_starts(codes)
    least = np.minimum.reduceat(holders[order], starts) if len(starts) else holders[:0]
    return codes[starts], least


def look_up(codes: np.ndarray, known: np.ndarray, values: np.ndarray, other: np.ndarray
            ) -> np.ndarray:
    """The value of each code among the sorted ``known`` ones, or that of ``other``."""
    if not len(known):
        return other
    at = np.minimum(np.searchsorted(known, codes), len(known) - 1)
    return np.where(known[at] == codes, values[at], other)


def entries(block: int, level: int, n_buckets: int, codes: np.ndarray,
            tails: np.ndarray | None = None, holders: np.ndarray | None = None) -> pa.Table:
    """Rows of ``ENTRIES`` for the sorted ``codes`` of a block, one for each bucket it meets."""
    bucket = ((codes >> np.uint64(32)) * np.uint64(n_buckets)) >> np.uint64(32)
    starts = group_starts(bucket)
    ends = np.append(starts[1:], len(codes))

    def parts(values: np.ndarray | None) -> pa.Array:
        return pa.array([None if values is None else pack(values[a:b])
                         for a, b in zip(starts, ends)], pa.binary())

    n = len(starts)
    return pa.table({"block": pa.array([block] * n, pa.int64()),
                     "level": pa.array([level] * n, pa.int32()),
                     "bucket": pa.array(bucket[starts].astype(np.int32)),
                     "codes": parts(codes), "tails": parts(tails), "holders": parts(holders)})


def exchange(sent: DataFrame, judge: Callable[..., tuple[np.ndarray, np.ndarray]]) -> DataFrame:
    """What buckets report to blocks: rows of ``REPORTS`` for the ``ENTRIES`` in ``sent``.

    ``judge(codes, tails, holders, sender)`` gets all entries of a bucket and returns which of
    them are reported, and a value for each entry. Entries without holders are held by their block.
    """
    def meet(table: pa.Table) -> pa.Table:
        rows = table.to_pylist()
        codes = [unpack(r["codes"]) for r in rows]
        sizes = [len(c) for c in codes]
        sender = np.repeat(np.arange(len(rows)), sizes)
        holders = (np.array([r["block"] for r in rows])[sender] if rows[0]["holders"] is None
                   else np.concatenate([unpack(r["holders"], np.int64) for r in rows]))
        tails = (None if rows[0]["tails"] is None
                 else np.concatenate([unpack(r["tails"]) for r in rows]))
        codes = np.concatenate(codes)
        reported, values = judge(codes, tails, holders, sender)
        codes = codes if tails is None else tails
        out = []
        for row, end, n in zip(rows, np.cumsum(sizes), sizes):
            here = np.flatnonzero(reported[end - n:end]) + end - n
            if len(here):
                out.append({"block": row["block"], "level": row["level"],
                            "codes": pack(codes[here]), "holders": pack(values[here])})
        return pa.Table.from_pylist(out, pa.schema([
            ("block", pa.int64()), ("level", pa.int32()), ("codes", pa.binary()),
            ("holders", pa.binary())]))

    return sent.groupBy("bucket").applyInArrow(meet, REPORTS)


def reports_of(table: pa.Table, level: int, kind: type = np.int64) -> tuple[np.ndarray, np.ndarray]:
    """All codes, sorted, and their values that a block was told at ``level``."""
    rows = [r for r in table.select(["level", "codes", "holders"]).to_pylist()
            if r["level"] == level]
    if not rows:
        return np.zeros(0, np.uint64), np.zeros(0, kind)
    codes = np.concatenate([unpack(r["codes"]) for r in rows])
    values = np.concatenate([unpack(r["holders"], kind) for r in rows])
    order = np.argsort(codes)
    return codes[order], values[order]


def held_by_two(codes: np.ndarray, tails: None, holders: np.ndarray, sender: np.ndarray
                ) -> tuple[np.ndarray, np.ndarray]:
    """Report the codes that more than one block holds."""
    _, place, count = np.unique(codes, return_inverse=True, return_counts=True)
    return count[place] > 1, holders


def block_counts(total_bytes: int, shuffle_partitions: int) -> tuple[int, int]:
    """How many blocks of about ``BLOCK_BYTES``, and how many buckets for their codes.

    At least one block for every shuffle partition. A bucket takes as many codes as four full
    blocks send, however many partitions there are, so that rows stay few and well filled.
    """
    full = -(-total_bytes // BLOCK_BYTES)
    return max(full, shuffle_partitions), max(-(-full // 4), FEWEST_BUCKETS)


def with_blocks(docs: DataFrame, n_blocks: int) -> DataFrame:
    """``doc_id``, ``text`` and the block that the document belongs to."""
    return docs.select(F.pmod(F.xxhash64("doc_id", F.crc32(F.col("text").cast("binary"))),
                              F.lit(n_blocks)).alias("block"),
                       F.col("doc_id").cast("long").alias("doc_id"), "text")

