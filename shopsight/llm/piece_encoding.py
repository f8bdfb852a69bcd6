"""Encoding with a merge-type piece vocabulary, and decoding, by a table over prefixes.

A merge-type tokenizer joins neighbouring symbols, best-scored pair first, until no pair is a piece
of its vocabulary. Two facts make its result computable from left to right:

* a boundary that is left at the end was never crossed, so the tokens before it are those of the
  text before it alone. Hence every prefix has exactly one last token;
* a sequence of pieces is what the tokenizer gives exactly if each neighbouring pair is what it
  gives for the text of that pair.

For every position the table stores the last token of the prefix that ends there: an automaton
lists the pieces that end at the position, and the one that is compatible with the last token
before it is stored. The ids are then read backwards from the end. The work is proportional to the
text, however long a word is.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame

SPACE = "▁"
ALIVE = float("inf")
#: Words whose ids a task remembers; beyond it the memory is emptied.
REMEMBERED_WORDS = 600_000
#: Words whose tables are filled together.
TABLE_WORDS = 8_000
#: Characters of text in one batch of results.
BATCH_CHARS = 1 << 21


class PieceEncoder:
    """Encodes as the merge-type model in ``model`` (the bytes of its file) does.

    The model needs a piece for every byte; other characters than those of its pieces are encoded
    by them.
    """

    def __init__(self, model: bytes):
        self.library = sp = sentencepiece.SentencePieceProcessor(model_proto=model)
        ids = range(sp.get_piece_size())
        self.byte_ids = {int(sp.id_to_piece(i)[3:5], 16): i for i in ids if sp.is_byte(i)}
        pieces = {sp.id_to_piece(i): i for i in ids
                  if not (sp.is_byte(i) or sp.is_control(i) or sp.is_unknown(i))}
        if (len(self.byte_ids) < 256 or any(map(sp.is_unused, ids))
                or not set("".join(pieces)) <= set(pieces)):
            raise ValueError("this model needs pieces for all bytes and for all characters of pieces")
        self.cost = {p: -sp.get_score(i) for p, i in pieces.items()}
        in_order = sorted(self.cost.values())
        ties = {a for a, b in zip(in_order, in_order[1:]) if a == b}

        self.pieces = {i: p for p, i in pieces.items()}
        #: Of each piece, its first and its last symbol while it is merged, with the costs at which
        #: they grow. Pieces whose merges are not in order of cost have none.
        self.starts: dict[int, list[tuple[str, float]]] = {}
        self.ends: dict[int, list[tuple[str, float]]] = {}
        used = {}
        for piece, i in pieces.items():
            tokens, costs, starts, ends = self.merge(piece)
            if len(tokens) == 1:  # otherwise no text is ever encoded by this piece
                used[piece] = i
                if costs == sorted(costs) and not ties.intersection(costs):
                    self.starts[i], self.ends[i] = starts, ends

        # The automaton: a state for every beginning of a piece, and steps between them.
        self.n_ids = len(ids)
        self.longest = max(map(len, used))
        states = {p: k for k, p in enumerate(sorted({p[:n] for p in used for n in range(len(p) + 1)}))}
        known_chars = sorted({p for p in used if len(p) == 1})
        self.n_chars = len(known_chars) + 1
        self.char_of = np.zeros(0x110000, np.int32)
        self.char_of[[ord(c) for c in known_chars]] = np.arange(1, self.n_chars)
        steps = sorted((states[p[:-1]] * self.n_chars + int(self.char_of[ord(p[-1])]), k)
                       for p, k in states.items() if p)
        self.steps, self.next_state = np.array(steps).T.copy()
        self.piece_at = np.array([used.get(p, -1) for p in states])
        self.lengths = np.ones(self.n_ids, np.int64)
        self.lengths[list(self.pieces)] = [len(p) for p in self.pieces.values()]

        # Characters that no piece has are never merged, and if no piece has a space behind another
        # character, each such space begins a new token.
        alone = "".join(map(re.escape, sorted(set(map(chr, range(128))).difference(pieces))))
        words_alone = not any(re.search(f"[^{SPACE}]{SPACE}", p) for p in pieces)
        self.words = re.compile(f"[{alone}]|{SPACE}*[^{SPACE}{alone}]+|{SPACE}+" if words_alone
                                else "(?s).+")
        self.known: dict[str, bytes] = {}
        #: Pairs of pieces that were tested, sorted, and the latest ones.
        self.tested, self.fits = np.full(1, -1), np.zeros(1, bool)
        self.recent: dict[int, bool] = {}

    def merge(self, text: str) -> tuple[list[str], list[float], list, list]:
        """Merge a short text: its tokens, the costs of the merges, and how its edges grew."""
        symbols = list(text)
        costs, starts, ends = [], [], []
        while True:
            found = [(self.cost[a + b], k) for k, (a, b) in enumerate(zip(symbols, symbols[1:]))
                     if a + b in self.cost]
            if not found:
                return (symbols, costs, [*starts, (symbols[0], ALIVE)], [*ends, (symbols[-1], ALIVE)])
            cost, k = min(found)
            costs.append(cost)
            if k == 0:
                starts.append((symbols[0], cost))
            if k == len(symbols) - 2:
                ends.append((symbols[-1], cost))
            symbols[k:k + 2] = [symbols[k] + symbols[k + 1]]

    def fit(self, a: int, b: int) -> bool:
        """Whether the text of pieces ``a`` and ``b`` is encoded as just these two.

        It is unless the last symbol of ``a`` and the first of ``b`` are merged with each other
        before one of them has grown.
        """
        if a not in self.ends or b not in self.starts:
            return self.merge(self.pieces[a] + self.pieces[b])[0] == [self.pieces[a], self.pieces[b]]
        left, right = iter(self.ends[a]), iter(self.starts[b])
        (x, x_grows), (y, y_grows) = next(left), next(right)
        while (cost := self.cost.get(x + y, ALIVE)) >= x_grows or cost > y_grows:  # ties: left first
            if x_grows == y_grows == ALIVE:
                return True
            if x_grows <= y_grows:
                x, x_grows = next(left)
            else:
                y, y_grows = next(right)
        return False

    def all_fit(self, codes: np.ndarray) -> np.ndarray:
        """``fit`` for pairs of ids, given as ``a * n_ids + b``; each is tested once."""
        at = np.minimum(np.searchsorted(self.tested, codes), len(self.tested) - 1)
        fits, new = self.fits[at], np.flatnonzero(self.tested[at] != codes)
        if len(new):
            distinct, place = np.unique(codes[new], return_inverse=True)
            for code in distinct.tolist():
                if code not in self.recent:
                    self.recent[code] = self.fit(*divmod(code, self.n_ids))
            fits[new] = np.array([self.recent[c] for c in distinct.tolist()])[place]
        return fits

    def settle(self) -> None:
        """Put newly tested pairs into the sorted table."""
        if self.recent:
            codes = np.append(self.tested, np.fromiter(self.recent, np.int64))
            fits = np.append(self.fits, np.fromiter(self.recent.values(), bool))
            order = np.argsort(codes, kind="stable")
            self.tested, self.fits, self.recent = codes[order], fits[order], {}

    def matches(self, chars: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, ...]:
        """All pieces in the words: start, last character and id, by distance from the word's start."""
        ends_of = np.repeat(offsets[1:], np.diff(offsets))
        start = np.arange(len(chars))
        state = np.zeros(len(chars), np.int64)
        found = []
        for depth in range(self.longest):
            inside = start + depth < ends_of[start]
            start, state = start[inside], state[inside]
            step = state * self.n_chars + chars[start + depth]
            at = np.minimum(np.searchsorted(self.steps, step), len(self.steps) - 1)
            goes_on = self.steps[at] == step
            start, state = start[goes_on], self.next_state[at[goes_on]]
            piece = self.piece_at[state]
            here = piece >= 0
            found.append((start[here], start[here] + depth, piece[here]))
        return tuple(np.concatenate(part) for part in zip(*found))

    def encode_words(self, words: list[str]) -> list[bytes]:
        """The ids of each word as 32-bit numbers."""
        found = []
        for start in range(0, len(words), TABLE_WORDS):
            found += self.encode_together(words[start:start + TABLE_WORDS])
        return found

    def encode_together(self, words: list[str]) -> list[bytes]:
        """Fill the tables of several words at once and read their ids from them."""
        text = "".join(words)
        points = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
        offsets = np.cumsum([0, *map(len, words)])
        word_start = np.repeat(offsets[:-1], np.diff(offsets))
        start, end, piece = self.matches(self.char_of[points], offsets)
        distance = end - word_start[end]
        order = np.argsort(distance.astype(np.uint16) if distance.max(initial=0) < 1 << 16 else distance,
                           kind="stable")
        start, end, piece = start[order], end[order], piece[order]
        bounds = np.cumsum(np.bincount(distance))
        first = start == word_start[start]

        # The last token of the prefix that ends with each character; -1 if no piece has that one.
        last = np.full(len(points) + 1, -1, np.int64)
        for low, high in zip(np.append(0, bounds), bounds):
            before = np.where(first[low:high], -1, last[start[low:high] - 1])
            fits = before < 0
            tested = np.flatnonzero(~fits)
            fits[tested] = self.all_fit(before[tested] * self.n_ids + piece[low:high][tested])
            last[end[low:high][fits]] = piece[low:high][fits]
        self.settle()

        # Backwards from the end of every word, one token at a time.
        chosen = np.zeros(len(points), bool)
        at, stop = offsets[1:] - 1, offsets[:-1]
        while len(at):
            chosen[at] = True
            at = at - self.lengths[last[at]]
            going = at >= stop
            at, stop = at[going], stop[going]
        places = np.flatnonzero(chosen)
        ids = last[places]
        counts = np.ones(len(places), np.int64)
        for k in np.flatnonzero(ids < 0).tolist():
            counts[k] = len(text[places[k]].encode())
        sums = np.append(0, np.cumsum(counts))
        flat = np.repeat(ids, counts).astype(np.int32)
        for k in np.flatnonzero(ids < 0).tolist():
            flat[sums[k]:sums[k + 1]] = [self.byte_ids[b] for b in text[places[k]].encode()]
        packed = flat.tobytes()
        cuts = (4 * sums[np.searchsorted(places, offsets)]).tolist()
        return [packed[a:b] for a, b in zip(cuts, cuts[1:])]

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """The ids of whole texts, without begin or end."""
        found = [self.words.findall(self.library.normalize(t)) if t else [] for t in texts]
        new = set(chain.from_iterable(found)).difference(self.known)
        if len(self.known) + len(new) > REMEMBERED_WORDS:
            self.known.clear()
            new = set(chain.from_iterable(found))
        words = list(new)
        self.known.update(zip(words, self.encode_words(words)))
        return [np.frombuffer(b"".join(map(self.known.__getitem__, ws)), np.int32) for ws in found]

    def decode(self, ids: np.ndarray) -> str:
        return self.library.decode(ids.tolist())


def text_slices(batch: pa.RecordBatch) -> Iterator[tuple[pa.Array, list[str]]]:
    """The first column and the texts of the second, about ``BATCH_CHARS`` characters at a time."""
    ends = np.cumsum(pc.fill_null(pc.utf8_length(batch.column(1)), 0).to_numpy(zero_copy_only=False))
    start = 0
    while start < len(batch):
        before = ends[start - 1] if start else 0
        end = max(start + 1, int(np.searchsorted(ends, before + BATCH_CHARS, side="right")))
        part = batch.slice(start, end - start)
        yield part.column(0), [t or "" for t in part.column(1).to_pylist()]
        start = end


def encode_pieces(docs: DataFrame, model_file: str) -> DataFrame:
    """Encode every whole text and decode it again: ``doc_id, ids, decoded``.

    ``model_file`` is a merge-type SentencePiece model with byte fallback; the driver reads it and
    sends its tables along (their size is that of the vocabulary), so executors need no copy.
    ``ids`` has no begin or end. A null text counts as empty and has no ids; texts with any
    characters decode as the model's library decodes them. Repeated rows and null ids stay as they
    are; other columns are ignored; no rows give no rows.
    """
    with open(model_file, "rb") as f:
        shared = docs.sparkSession.sparkContext.broadcast(PieceEncoder(f.read()))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = shared.value
        for batch in batches:
            for names, texts in text_slices(batch):
                ids = encoder.encode(texts)
                bounds = np.cumsum([0, *map(len, ids)], dtype=np.int32)
                lists = pa.ListArray.from_arrays(pa.array(bounds), pa.array(np.concatenate(ids)))
                yield pa.RecordBatch.from_arrays(
                    [names, lists, pa.array(map(encoder.decode, ids), pa.string())],
                    ["doc_id", "ids", "decoded"])

    rows = docs.select(docs["doc_id"].cast("long").alias("doc_id"), docs["text"])
    return rows.mapInArrow(encode, "doc_id long, ids array<int>, decoded string")
