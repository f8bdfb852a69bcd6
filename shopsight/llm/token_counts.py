"""Token counts of whole texts, however long.

A huge text is encoded in overlapping chunks, so no call of the tokenizer holds more than a chunk
and its overlap. Two neighbouring chunks are spliced where both begin a new pre-token at the same
character: a byte-level tokenizer reads from left to right and looks back at nothing, so from a
start that the left chunk proves right, the right chunk gives the tokens of the whole text. The
last characters of a chunk prove nothing, since an added token or a word may go on after the cut.
Where an overlap holds no common start (one endless word), the overlap is doubled until it does.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame

#: Pieces whose token counts a task remembers; beyond it the memory is emptied.
REMEMBERED_PIECES = 1_500_000


class TokenCounter:
    """Counts the tokens of one byte-level tokenizer definition (the text of its JSON file)."""

    def __init__(self, definition: str, chunk_chars: int = 65_536, overlap_chars: int = 256):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task per core already
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        added = self.tokenizer.get_added_tokens_decoder().values()
        #: A cut can hide an added token that begins this close before it.
        self.unproven = max((len(t.content) for t in added), default=0) + 2
        self.chunk_chars = max(chunk_chars, 4 * self.unproven)
        self.overlap_chars = max(overlap_chars, 2 * self.unproven)
        self.known: dict[str, int] = {}

    def count(self, text: str) -> int:
        if len(text) > self.chunk_chars:
            return self.count_in_chunks(text)
        return self.count_in_pieces(text)

    def count_in_pieces(self, text: str) -> int:
        """Sum the counts of the pieces between single spaces, each encoded once per task.

        A byte-level pre-token that holds a space begins with it, so every space before a
        non-space character begins a pre-token and the pieces are independent of each other.
        """
        pieces = text.split(" ")
        pieces[1:] = [" " + p for p in pieces[1:]]
        if any(len(p) < 2 or p[1].isspace() for p in pieces[1:]):
            joined = pieces[:1]
            for p in pieces[1:]:
                if len(p) < 2 or p[1].isspace():
                    joined[-1] += p
                else:
                    joined.append(p)
            pieces = joined
        new = list(set(pieces).difference(self.known))
        if new:
            if len(self.known) + len(new) > REMEMBERED_PIECES:
                self.known.clear()
                new = list(set(pieces))
            encoded = self.tokenizer.encode_batch_fast(new, add_special_tokens=False)
            self.known.update(zip(new, map(len, encoded)))
        return sum(map(self.known.__getitem__, pieces))

    def pre_token_starts(self, chunk: str) -> tuple[list[int], dict[int, int], int]:
        """The starts of the chunk's pre-tokens, the tokens before each, and all its tokens."""
        encoded = self.tokenizer.encode(chunk, add_special_tokens=False)
        words, offsets = encoded.word_ids, encoded.offsets
        before = {}
        for i, (start, _) in enumerate(offsets):
            if i == 0 or words[i] != words[i - 1]:
                before.setdefault(start, i)
        return sorted(before), before, len(words)

    def count_in_chunks(self, text: str) -> int:
        """Count by overlapping chunks spliced at starts that both neighbours agree on."""
        start, total = 0, 0
        end = min(len(text), self.chunk_chars)
        _, left, n_left = self.pre_token_starts(text[:end])
        base = 0  # tokens of the left chunk that an earlier splice has counted already
        while end < len(text):
            overlap = self.overlap_chars
            while True:
                next_start = max(start, end - overlap)
                next_end = min(len(text), end + self.chunk_chars)
                if next_start == start:  # the overlap has grown to the whole left chunk
                    _, right, n_right = self.pre_token_starts(text[start:next_end])
                    left, n_left, end = right, n_right, next_end
                    break
                starts, right, n_right = self.pre_token_starts(text[next_start:next_end])
                proven = end - self.unproven
                common = next((s + next_start for s in starts
                               if 0 < s + next_start < proven and s + next_start - start in left
                               and left[s + next_start - start] >= base), None)
                if common is not None:
                    total += left[common - start] - base
                    base = right[common - next_start]
                    start, end, left, n_left = next_start, next_end, right, n_right
                    break
                overlap *= 2
        return total + n_left - base


@lru_cache(maxsize=2)
def shared_counter(definition: str, chunk_chars: int, overlap_chars: int) -> TokenCounter:
    """One counter per Python worker, so that later tasks know the pieces of earlier ones."""
    return TokenCounter(definition, chunk_chars, overlap_chars)


def count_tokens(docs: DataFrame, tokenizer_file: str, limit: int = 512,
                 chunk_chars: int = 65_536, overlap_chars: int = 256) -> DataFrame:
    """Bytes and tokens of every text: ``doc_id, n_bytes, n_tokens, over_limit``.

    ``tokenizer_file`` is the JSON definition of a byte-level BPE tokenizer; the driver reads it
    and sends it along, so executors need no copy. Special strings in a text count as the
    tokenizer's default has them; none are added. ``over_limit`` tells whether a text has more
    than ``limit`` tokens. A null or empty text has 0 bytes and 0 tokens; repeated rows and null
    ids stay as they are; other columns are ignored; no rows give no rows.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        definition = f.read()

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = shared_counter(definition, chunk_chars, overlap_chars)
        for batch in batches:
            texts = batch.column(1)
            sizes, tokens = [], []
            for value in texts:
                text = value.as_py() or ""
                sizes.append(len(text.encode()))
                tokens.append(counter.count(text))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()), pa.array(tokens, pa.int64()),
                 pa.array([t > limit for t in tokens], pa.bool_())],
                ["doc_id", "n_bytes", "n_tokens", "over_limit"])

    rows = docs.select(docs["doc_id"].cast("long").alias("doc_id"), docs["text"])
    return rows.mapInArrow(count, "doc_id long, n_bytes long, n_tokens long, over_limit boolean")
