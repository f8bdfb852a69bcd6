"""Which tokens of one tokenizer stand for which tokens of another.

Both tokenizers cut the same bytes, so every token is an interval. The intervals of both are sorted
by start; where one starts at the running maximum of the ends before it, all tokens so far are
complete and a new group begins. Within a group, overlapping intervals are linked. Links of a whole
corpus tell which counterpart of an id is the usual one.

Tokenizers hardly ever join white space to what stands before it, so a text is a sequence of words
that begin with white space, and each distinct word of a block of documents is encoded and aligned
once.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain, count

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopsight.llm.piece_encoding import SPACE, TABLE_WORDS, PieceEncoder, text_slices
from shopsight.session import work_dir

#: Characters of text whose distinct words are aligned together.
BLOCK_CHARS = 1 << 22
#: Words that the byte-level tokenizer gets as one text, which spares it work for each.
JOINED_WORDS = 64
#: Words in one row of the table that collects the counts of pairs.
ROW_WORDS = 1 << 17


def sums_between(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """The sum of ``values`` from each bound to the next."""
    return np.diff(np.append(0, np.cumsum(values))[bounds])


def packed(values: np.ndarray) -> bytes:
    """32-bit numbers, compressed byte plane by byte plane: small ones take little room."""
    planes = np.ascontiguousarray(values, np.int32).view(np.uint8).reshape(-1, 4).T
    return zstandard.compress(planes.tobytes(), 1)


def unpacked(data: bytes) -> np.ndarray:
    planes = np.frombuffer(zstandard.decompress(data), np.uint8).reshape(4, -1)
    return np.ascontiguousarray(planes.T).reshape(-1).view(np.int32)


@dataclass
class AlignedWords:
    """Words with their tokens and links; ``links`` are pairs ``b << 32 | a`` of ids."""

    counts: np.ndarray  # a row of four numbers for each word: A tokens, B tokens, groups, links
    groups: list[str]
    links: np.ndarray
    link_bounds: np.ndarray

    def links_of(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The links of some of the words, and the bounds between the words."""
        starts, sizes = self.link_bounds[words], np.diff(self.link_bounds)[words]
        bounds = np.append(0, np.cumsum(sizes))
        return self.links[np.arange(bounds[-1]) + np.repeat(starts - bounds[:-1], sizes)], bounds


class TokenAligner:
    """Aligns a byte-level tokenizer (A) with a merge-type piece model (B)."""

    def __init__(self, definition: str, model: bytes):
        self.definition = definition
        self.pieces = PieceEncoder(model)
        # White space that pieces have behind other characters does not begin a word.
        inner = {c for p in self.pieces.pieces.values()
                 for c in re.findall(r"(?<=\S)\s", p.replace(SPACE, " "))}
        self.word = re.compile(r"\s+\S*" + (rf"(?:[{re.escape(''.join(sorted(inner)))}]\s*\S*)*"
                                           if inner else ""))
        self.b_bytes = np.ones(self.pieces.n_ids, np.int64)
        for i, piece in self.pieces.pieces.items():
            self.b_bytes[i] = len(piece.replace(SPACE, " ").encode())
        self.tokenizer = None

    def load(self) -> None:
        """Make the A tokenizer, which does not travel between processes."""
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task per core already
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(self.definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.tokenizer.encode_special_tokens = True
        vocabulary = self.tokenizer.get_vocab()
        self.a_bytes = np.ones(max(vocabulary.values()) + 1, np.int64)
        for token, i in vocabulary.items():
            self.a_bytes[i] = len(token)  # one character for each byte
        # Every id as it stands in the text of a group: before another one, and as the last.
        self.token_texts = [f"{i}{end}" for n, last in ((len(self.a_bytes), "|"), (self.pieces.n_ids, ";"))
                            for i in range(n) for end in (",", last)]
        self.text_lengths = np.array(list(map(len, self.token_texts)))

    def words(self, text: str) -> list[str]:
        """The words of a space and ``text``; none if a model would change the text."""
        if not text or SPACE in text or (self.pieces.library.normalize(text)
                                         != SPACE + text.replace(" ", SPACE)):
            return []
        return self.word.findall(" " + text)

    def align(self, words: list[str]) -> AlignedWords:
        if self.tokenizer is None:
            self.load()
        parts = [self.align_together(words[start:start + TABLE_WORDS])
                 for start in range(0, max(len(words), 1), TABLE_WORDS)]
        offsets = np.cumsum([0, *(len(p.links) for p in parts)])
        return AlignedWords(
            np.concatenate([p.counts for p in parts], axis=1), [g for p in parts for g in p.groups],
            np.concatenate([p.links for p in parts]),
            np.concatenate([[0], *(p.link_bounds[1:] + o for p, o in zip(parts, offsets))]))

    def encode_joined(self, words: list[str], size: int) -> np.ndarray:
        """The A ids of all words, encoded up to ``size`` words at a time."""
        # White space at the end of a text would be cut differently if a word followed.
        cuts = sorted({*range(0, len(words), size), len(words),
                       *(k for k, w in enumerate(words, 1) if w[-1].isspace())})
        texts = ["".join(words[i:j]) for i, j in zip(cuts, cuts[1:])]
        found = [e.ids for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
        return np.fromiter(chain.from_iterable(found), np.int64, sum(map(len, found)))

    def align_together(self, words: list[str]) -> AlignedWords:
        found = self.pieces.encode_words([w.replace(" ", SPACE) for w in words])
        b_bounds = np.cumsum([0, *map(len, found)]) // 4
        b = np.frombuffer(b"".join(found), np.int32).astype(np.int64)

        # All words lie one behind the other, and both tokenizers cover each of them exactly. If an A
        # token reaches from one word into the next, each word is encoded by itself.
        b_end = np.cumsum(self.b_bytes[b])
        word_start = np.append(0, b_end)[b_bounds]
        for size in (JOINED_WORDS, 1):
            a = self.encode_joined(words, size)
            a_end = np.cumsum(self.a_bytes[a])
            # How many tokens end at each byte or before it.
            a_ended, b_ended = (np.cumsum(np.bincount(end, minlength=1)) for end in (a_end, b_end))
            a_bounds = a_ended[word_start]
            if np.array_equal(np.append(0, a_end)[a_bounds], word_start):
                break
        a_start, b_start = a_end - self.a_bytes[a], b_end - self.b_bytes[b]
        starts, ends = np.append(a_start, b_start), np.append(a_end, b_end)
        order = np.argsort(starts, kind="stable")
        starts, reach = starts[order], np.maximum.accumulate(ends[order])
        breaks = starts[np.append(True, starts[1:] >= reach[:-1])] if len(a) else a
        a_cuts, b_cuts = np.append(a_ended[breaks], len(a)), np.append(b_ended[breaks], len(b))

        # The text of the groups: the A tokens of each, then its B tokens.
        a_text, b_text = 2 * a, 2 * (b + len(self.a_bytes))
        a_text[a_cuts[1:] - 1] += 1
        b_text[b_cuts[1:] - 1] += 1
        tokens = np.empty(len(a) + len(b), np.int64)
        tokens[np.arange(len(a)) + np.repeat(b_cuts[:-1], np.diff(a_cuts))] = a_text
        tokens[np.arange(len(b)) + np.repeat(a_cuts[1:], np.diff(b_cuts))] = b_text
        text = "".join(map(self.token_texts.__getitem__, tokens.tolist()))
        cuts = np.append(0, np.cumsum(self.text_lengths[tokens]))[a_bounds + b_bounds].tolist()
        groups = [text[i:j - 1] for i, j in zip(cuts, cuts[1:])]

        # Each A token is linked with the B tokens from the first that ends behind its start to the
        # last that starts before its end.
        first = b_ended[a_start]
        n = b_ended[a_end - 1] + 1 - first
        link_ends = np.cumsum(n)
        b_at = np.arange(link_ends[-1] if len(n) else 0) + np.repeat(first - link_ends + n, n)
        link_bounds = np.append(0, link_ends)[a_bounds]
        group_bounds = np.searchsorted(breaks, word_start)
        counts = np.stack([np.diff(a_bounds), np.diff(b_bounds), np.diff(group_bounds),
                           np.diff(link_bounds)])
        return AlignedWords(counts, groups, b[b_at] << 32 | np.repeat(a, n), link_bounds)


def text_blocks(aligner: TokenAligner, batches: Iterator[pa.RecordBatch]
                ) -> Iterator[tuple[list, np.ndarray, np.ndarray, AlignedWords]]:
    """Documents in blocks: their ids, the numbers of their words, where each document's words
    begin, and the block's distinct words."""
    names, found, number, chars = [], [], defaultdict(count().__next__), 0

    def block():
        bounds = np.cumsum([0, *map(len, found)])
        return names, np.concatenate(found), bounds, aligner.align(list(number))

    for batch in batches:
        for ids, texts in text_slices(batch):
            names += ids.to_pylist()
            for text in texts:
                words = aligner.words(text)
                found.append(np.fromiter(map(number.__getitem__, words), np.int32, len(words)))
                chars += len(text)
            if chars > BLOCK_CHARS:
                yield block()
                names, found, number, chars = [], [], defaultdict(count().__next__), 0
    if names:
        yield block()


def shared_aligner(docs: DataFrame, byte_level_file: str, piece_file: str):
    with open(byte_level_file, encoding="utf-8") as a, open(piece_file, "rb") as b:
        return docs.sparkSession.sparkContext.broadcast(TokenAligner(a.read(), b.read()))


def align_tokens(docs: DataFrame, byte_level_file: str, piece_file: str) -> DataFrame:
    """The groups of every text: ``doc_id, groups``, such as ``11,12|7;13|8,9``.

    Before the bar stand ids of the byte-level tokenizer for a space and the text, behind it those
    of the piece model for the text. A group ends where tokens of both end. Texts that are null,
    empty, or changed by a tokenizer have no tokens, and '' as groups. Repeated rows and null ids
    stay as they are; other columns are ignored; no rows give no rows.
    """
    shared = shared_aligner(docs, byte_level_file, piece_file)

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for names, numbers, bounds, words in text_blocks(shared.value, batches):
            groups = [";".join(map(words.groups.__getitem__, numbers[i:j].tolist()))
                      for i, j in zip(bounds, bounds[1:])]
            yield pa.RecordBatch.from_arrays([pa.array(names, pa.int64()), pa.array(groups)],
                                             ["doc_id", "groups"])

    rows = docs.select(docs["doc_id"].cast("long").alias("doc_id"), docs["text"])
    return rows.mapInArrow(align, "doc_id long, groups string")


def rate_alignment(docs: DataFrame, byte_level_file: str, piece_file: str) -> DataFrame:
    """How usual the alignment of every text is: ``doc_id, n_a, n_b, n_groups, n_links, n_best,
    count_sum, groups_sha256``.

    The count of a pair of ids is the number of links between them in all texts. ``n_best`` counts
    a text's links whose pair has the highest count of all pairs with the same B id, and
    ``count_sum`` adds up the counts of all its links. ``groups_sha256`` is the hash of the groups
    that ``align_tokens`` gives, and '' without tokens; all numbers are 0 then. Repeated rows count
    as often as they occur and null ids stay; other columns are ignored; no rows give no rows.

    Counts are summed over blocks of documents. Each block then gets those of its own pairs back,
    so no task holds the pairs of all texts.
    """
    spark = docs.sparkSession
    folder = work_dir(spark, "alignment")
    shared = shared_aligner(docs, byte_level_file, piece_file)

    def stored(table: DataFrame, name: str) -> DataFrame:
        table.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = TaskContext.get().partitionId() << 32
        for names, numbers, bounds, words in text_blocks(shared.value, batches):
            cuts = np.unique(np.searchsorted(bounds, np.arange(0, bounds[-1], ROW_WORDS)))
            for low, high in zip(np.append(0, cuts[cuts > 0]), np.append(cuts[cuts > 0], len(names))):
                if low < high:
                    yield row(block, names[low:high], numbers[bounds[low]:bounds[high]],
                              bounds[low:high + 1] - bounds[low], words)
                    block += 1

    def row(block: int, names: list, numbers: np.ndarray, bounds: np.ndarray, words: AlignedWords
            ) -> pa.RecordBatch:
        digests = []
        for i, j in zip(bounds, bounds[1:]):
            groups = ";".join(map(words.groups.__getitem__, numbers[i:j].tolist()))
            digests.append(hashlib.sha256(groups.encode()).hexdigest() if groups else "")
        used, local, uses = np.unique(numbers, return_inverse=True, return_counts=True)
        links, link_bounds = words.links_of(used)
        pairs, place = np.unique(links, return_inverse=True)
        pair_uses = np.bincount(place, weights=np.repeat(uses, np.diff(link_bounds)),
                                minlength=len(pairs)).astype(np.int64)
        totals = [sums_between(c[numbers], bounds) for c in words.counts]
        columns = {"doc_id": pa.array(names, pa.int64()),
                   **dict(zip(["n_a", "n_b", "n_groups", "n_links"], totals)),
                   "groups_sha256": pa.array(digests), "word_bounds": bounds[1:], "pairs": pairs,
                   "uses": pair_uses}
        numbers_of = {"words": local, "links": place, "link_counts": np.diff(link_bounds)}
        return pa.RecordBatch.from_arrays(
            [pa.array([block]), *(pa.array([packed(v)]) for v in numbers_of.values()),
             *(pa.ListArray.from_arrays([0, len(v)], v) for v in columns.values())],
            ["block", *numbers_of, *columns])

    rows = docs.select(docs["doc_id"].cast("long").alias("doc_id"), docs["text"])
    blocks = stored(rows.mapInArrow(count, (
        "block long, words binary, links binary, link_counts binary, doc_id array<long>, "
        "n_a array<long>, n_b array<long>, n_groups array<long>, n_links array<long>, "
        "groups_sha256 array<string>, word_bounds array<long>, pairs array<long>, uses array<long>")),
        "blocks")

    used = blocks.select(F.explode(F.arrays_zip("pairs", "uses")).alias("_p")).select("_p.*")
    counts = stored(used.groupBy("pairs").agg(F.sum("uses").alias("n")), "counts")
    b_id = F.shiftright("pairs", 32).alias("b")
    best = counts.groupBy(b_id).agg(F.max("n").alias("most"))
    rated = (counts.select("pairs", "n", b_id).join(best, "b")
             .select("pairs", "n", (F.col("n") == F.col("most")).alias("best")))
    values = (blocks.select(F.col("block").alias("to"), F.posexplode("pairs").alias("position", "pairs"))
              .join(rated, "pairs").select("to", "position", "n", "best"))

    def rate(key: tuple, block: pa.Table, values: pa.Table) -> pa.Table:
        words, links, counts = (unpacked(block[name][0].as_py()) for name in block.column_names[1:4])
        row = {name: block[name].combine_chunks().flatten() for name in block.column_names[4:]}
        at, link_bounds = values["position"].to_numpy(), np.append(0, np.cumsum(counts))
        for name, column in (("n_best", "best"), ("count_sum", "n")):
            of_pair = np.zeros(len(at), np.int64)
            of_pair[at] = values[column].to_numpy()
            of_word = sums_between(of_pair[links], link_bounds)
            row[name] = sums_between(of_word[words], np.append(0, row["word_bounds"].to_numpy()))
        return pa.table({name: row[name] for name in (
            "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")})

    return (blocks.drop("pairs", "uses").groupBy("block").cogroup(values.groupBy("to"))
            .applyInArrow(rate, "doc_id long, n_a long, n_b long, n_groups long, n_links long, "
                                "n_best long, count_sum long, groups_sha256 string"))
