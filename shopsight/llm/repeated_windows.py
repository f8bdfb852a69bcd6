"""Suffix-array de-duplication by a depth-limited radix sort.

Two suffixes need to be ordered only through their first ``width`` bytes: those that are equal that
far form a group, and the groups with more than one document are exactly the repeated windows. The
sort goes digit by digit, and only groups that are still shared go on to the next digit:

1. the *leading digit* is the least of all 24-byte pieces inside the window (by a fixed hash order).
   Neighbouring windows mostly share theirs, so one digit stands for a dozen suffixes; four in
   five are found in one document only and are finished;
2. the *middle digit* is the whole stretch of neighbouring windows with one leading digit. If an
   earlier document holds the same stretch, all of its windows are repeated;
3. the *last digit* is the full window, for suffixes whose groups still differ: the borders of
   repeated passages and short chance repeats.

Codes of 64 bits stand for the digits. All of a corpus' documents take part, in any number of tasks.
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopsight.llm import code_exchange as ce
from shopsight.llm.text_codes import BASE, BYTE_VALUES, INVERSE, powers, scramble

CHUNK_BITS = 17
#: Bits of a leading digit that are compared; a chance agreement only costs another digit.
LEADING = ~np.uint64(0xFFFF)
LAST_ID = np.iinfo(np.int64).max


def sliding_least(values: np.ndarray, width: int) -> np.ndarray:
    """The least of every ``width`` neighbours."""
    reach = 1
    while reach * 2 <= width:
        values = np.minimum(values[:-reach], values[reach:])
        reach *= 2
    rest = width - reach
    return np.minimum(values[:-rest], values[rest:]) if rest else values


@dataclass
class Block:
    """The windows of some whole documents, as stretches that share a leading digit."""

    ids: np.ndarray
    data: np.ndarray
    offsets: np.ndarray
    width: int
    digit: np.ndarray = field(init=False)    # leading digit of each stretch
    begin: np.ndarray = field(init=False)    # its first window and the one after its last
    end: np.ndarray = field(init=False)
    stretch: np.ndarray = field(init=False)  # code of all of its bytes
    holder: np.ndarray = field(init=False)   # id of its document

    @classmethod
    def of(cls, table: pa.Table, width: int) -> Block:
        texts = table["text"].cast(pa.large_binary()).combine_chunks().fill_null(b"")
        offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:][:len(texts) + 1]
        data = (np.frombuffer(texts.buffers()[2], np.uint8)[offsets[0]:offsets[-1]]
                if offsets[-1] > offsets[0] else np.zeros(0, np.uint8))
        # A document without an id comes after all others.
        ids = table["doc_id"].fill_null(LAST_ID).to_numpy()
        return cls(ids, data, offsets - offsets[0], width)

    def __post_init__(self) -> None:
        piece = max(1, self.width // 2 - 1)
        n_pieces = self.width - piece + 1
        whole = np.ones(len(self.data), bool)  # windows that end inside their document
        for start, end in zip(self.offsets[:-1], self.offsets[1:]):
            whole[max(start, end - self.width + 1):end] = False
        chunk = (1 << CHUNK_BITS) - self.width
        up, down = powers(1 << CHUNK_BITS), powers((1 << CHUNK_BITS) + 1, INVERSE)
        places = np.arange(1 << CHUNK_BITS, dtype=np.uint64)
        low = np.uint64((1 << CHUNK_BITS) - 1)
        found = []
        for first in range(0, len(self.data) - self.width + 1, chunk):
            part = self.data[first:first + chunk + self.width - 1]
            sums = np.zeros(len(part) + 1, np.uint64)
            np.cumsum(BYTE_VALUES[part] * up[:len(part)], out=sums[1:])
            codes = (sums[piece:] - sums[:-piece]) * down[:len(part) - piece + 1]
            codes ^= codes >> np.uint64(32)
            codes *= np.uint64(0xD6E8FEB86659FD93)
            least = sliding_least((codes & ~low) | places[:len(codes)], n_pieces) & low
            fits = whole[first:first + len(least)]
            change = np.ones(len(least), bool)
            change[1:] = (least[1:] != least[:-1]) | (fits[1:] != fits[:-1])
            begin = np.flatnonzero(change)
            end = np.append(begin[1:], len(least))
            begin, end = begin[fits[begin]], end[fits[begin]]
            tails = scramble((sums[end + self.width - 1] - sums[begin]) * down[begin])
            # The least of many codes is small; scrambled, they fill all buckets alike.
            digits = scramble(codes[least[begin].astype(np.int64)])
            found.append((digits, begin + first, end + first, tails))
        self.digit, self.begin, self.end, self.stretch = (
            map(np.concatenate, zip(*found)) if found
            else (np.zeros(0, t) for t in (np.uint64, np.int64, np.int64, np.uint64)))
        self.holder = self.ids[np.searchsorted(self.offsets, self.begin, side="right") - 1]

    def keep(self, chosen: np.ndarray) -> None:
        for name in ("digit", "begin", "end", "stretch", "holder"):
            setattr(self, name, getattr(self, name)[chosen])

    def leading_digits(self) -> np.ndarray:
        return np.unique(self.digit & LEADING)

    def drop_single(self, reports: pa.Table) -> None:
        """Leave the stretches whose leading digit two documents hold."""
        digits = self.digit & LEADING
        known, _ = ce.reports_of(reports, 1)
        shared = np.zeros(len(digits), bool)
        order = np.argsort(digits, kind="stable")
        starts = ce.group_starts(digits[order])
        if len(starts):
            held = self.holder[order]
            here = np.minimum.reduceat(held, starts) != np.maximum.reduceat(held, starts)
            shared[order] = np.repeat(here, np.diff(np.append(starts, len(order))))
        self.keep(shared | ce.look_up(digits, known, np.ones(len(known), bool), np.zeros(1, bool)))

    def stretches(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Distinct stretches by leading digit: digit, stretch and first holder."""
        order = np.lexsort((self.holder, self.stretch, self.digit))
        digit, stretch = self.digit[order], self.stretch[order]
        starts = ce.group_starts(digit, stretch)
        return digit[starts], stretch[starts], self.holder[order][starts]

    def split_repeated(self, reports: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        """Windows of stretches that an earlier document holds, as starts and ends.

        Leaves the stretches whose windows must be compared one by one.
        """
        codes, holders = ce.first_holders(self.stretch, self.holder)
        first = ce.look_up(self.stretch, codes, holders, self.holder)
        known, values = ce.reports_of(reports, 2)
        told = ce.look_up(self.stretch, known, np.ones(len(known), bool), np.zeros(1, bool))
        first = np.minimum(first, ce.look_up(self.stretch, known, values, first))
        repeated = first < self.holder
        spans = self.begin[repeated], self.end[repeated]
        self.keep(told & ~repeated)
        return spans

    def windows(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Start, code and holder of every window that is left."""
        sizes = self.end - self.begin
        ends = np.cumsum(sizes)
        starts = np.arange(ends[-1] if len(ends) else 0) + np.repeat(self.begin - ends + sizes, sizes)
        codes = np.zeros(len(starts), np.uint64)
        step = 1 << 16
        for i in range(0, len(starts), step):
            at = starts[i:i + step]
            value = np.zeros(len(at), np.uint64)
            for k in range(self.width):
                value = value * BASE + BYTE_VALUES[self.data[at + k]]
            codes[i:i + step] = scramble(value)
        return starts, codes, np.repeat(self.holder, sizes)



def first_stretches(codes: np.ndarray, tails: np.ndarray, holders: np.ndarray, sender: np.ndarray
                    ) -> tuple[np.ndarray, np.ndarray]:
    """Report stretches that an earlier document holds, or whose leading digit has others too."""
    order = np.lexsort((holders, tails, codes))
    digit, stretch, holder = codes[order], tails[order], holders[order]
    starts = ce.group_starts(digit, stretch)
    sizes = np.diff(np.append(starts, len(order)))
    first = np.repeat(holder[starts], sizes)
    tops = ce.group_starts(digit)
    n_stretches = np.diff(np.append(np.searchsorted(starts, tops), len(starts)))
    several = np.repeat(n_stretches > 1, np.diff(np.append(tops, len(order))))
    reported, values = np.zeros(len(order), bool), np.zeros(len(order), np.int64)
    reported[order], values[order] = several | (first < holder), first
    return reported, values


def first_windows(codes: np.ndarray, tails: None, holders: np.ndarray, sender: np.ndarray
                  ) -> tuple[np.ndarray, np.ndarray]:
    """Report the windows that an earlier document holds."""
    known, least = ce.first_holders(codes, holders)
    values = ce.look_up(codes, known, least, holders)
    return values < holders, values


def removed_bytes(block: Block, reports: pa.Table) -> np.ndarray:
    """Which bytes of a block lie in a window that an earlier document holds."""
    block.drop_single(reports)
    begin, end = block.split_repeated(reports)
    edges = np.zeros(len(block.data) + 1, np.int32)
    starts, codes, holders = block.windows()
    if len(starts):
        first = ce.look_up(codes, *ce.first_holders(codes, holders), holders)
        first = np.minimum(first, ce.look_up(codes, *ce.reports_of(reports, 3), first))
        starts = starts[first < holders]
        begin, end = np.append(begin, starts), np.append(end, starts + 1)
    np.add.at(edges, begin, 1)
    np.add.at(edges, end + block.width - 1, -1)
    return np.cumsum(edges[:-1]) > 0


def remove_repeats(docs: DataFrame, width: int = 50, with_bytes: bool = True) -> DataFrame:
    """Take every byte out that lies in a ``width``-byte string of an earlier document.

    Texts are UTF-8 bytes. A string counts if it also starts in a document with a smaller
    ``doc_id``; strings never cross documents and are judged on the input. Returns ``doc_id,
    n_bytes, n_removed, n_spans`` (maximal removed runs), ``kept_sha256`` and, with
    ``with_bytes``, the remaining bytes as ``kept`` (binary: a cut may fall inside a character).

    A null text has no bytes. Rows with equal ids never lose anything to each other; a row without
    an id comes after all others. Repeated rows stay rows; other columns are ignored; no rows give
    no rows.
    """
    spark = docs.sparkSession
    total = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks, n = ce.block_counts(total, int(spark.conf.get("spark.sql.shuffle.partitions")))
    texts = ce.with_blocks(docs, blocks)

    def leading(key: tuple, table: pa.Table) -> pa.Table:
        return ce.entries(key[0].as_py(), 1, n, Block.of(table, width).leading_digits())

    def middle(key: tuple, table: pa.Table, reports: pa.Table) -> pa.Table:
        block = Block.of(table, width)
        block.drop_single(reports)
        return ce.entries(key[0].as_py(), 2, n, *block.stretches())

    def last(key: tuple, table: pa.Table, reports: pa.Table) -> pa.Table:
        block = Block.of(table, width)
        block.drop_single(reports)
        block.split_repeated(reports)
        _, codes, holders = block.windows()
        codes, holders = ce.first_holders(codes, holders)
        return ce.entries(key[0].as_py(), 3, n, codes, holders=holders)

    def cut(key: tuple, table: pa.Table, reports: pa.Table) -> pa.Table:
        block = Block.of(table, width)
        gone = removed_bytes(block, reports)
        out = {name: [] for name in ("n_removed", "n_spans", "kept_sha256", "kept")}
        for start, end in zip(block.offsets[:-1], block.offsets[1:]):
            here = gone[start:end]
            kept = block.data[start:end][~here].tobytes()
            out["n_removed"].append(int(here.sum()))
            out["n_spans"].append(int(here[:1].sum() + (here[1:] & ~here[:-1]).sum()))
            out["kept_sha256"].append(hashlib.sha256(kept).hexdigest())
            out["kept"].append(kept if with_bytes else None)
        return pa.table({"doc_id": table["doc_id"], "n_bytes": np.diff(block.offsets),
                         "n_removed": pa.array(out["n_removed"], pa.int64()),
                         "n_spans": pa.array(out["n_spans"], pa.int64()),
                         "kept_sha256": pa.array(out["kept_sha256"], pa.string()),
                         "kept": pa.array(out["kept"], pa.binary())})

    def with_reports(reports: DataFrame, work, schema: str) -> DataFrame:
        return (texts.groupBy("block").cogroup(reports.groupBy("block"))
                .applyInArrow(work, schema))

    # Every step reads the one shuffle of the texts again.
    reports = ce.exchange(texts.groupBy("block").applyInArrow(leading, ce.ENTRIES), ce.held_by_two)
    reports = reports.union(
        ce.exchange(with_reports(reports, middle, ce.ENTRIES), first_stretches))
    reports = reports.union(ce.exchange(with_reports(reports, last, ce.ENTRIES), first_windows))
    result = with_reports(reports, cut, "doc_id long, n_bytes long, n_removed long, n_spans long, "
                                        "kept_sha256 string, kept binary")
    return result if with_bytes else result.drop("kept")
