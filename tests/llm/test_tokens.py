"""Piece encoding and tokenizer alignment against the tokenizers' own libraries."""

from __future__ import annotations

import json
import os
import random
from collections import Counter
from hashlib import sha256
from itertools import accumulate

import pytest
import sentencepiece
from tokenizers import Tokenizer

from shopsight.llm.piece_encoding import PieceEncoder, encode_pieces
from shopsight.llm.token_alignment import TokenAligner, align_tokens, rate_alignment
from tests.llm.rows import frame, odd_corpus, ordered

TEXTS = [None, "", " ", "  two  <|endoftext|> \n x　y \n\n  z ", "a ▁b", "x" * 300 + "\n" * 5,
         " if (a);\r\r\n  b);\r c\r  d \r e);\r\n", " a\x1c b\x85 c 😀 é中 日本語 \0 <s> <0x41>",
         "=" * 50 + " 72eee文", " " * 45 + "x"]


@pytest.fixture(scope="module")
def files():
    folder = os.environ["TOKENIZER_DIR"]
    return f"{folder}/byte_bpe_50k.json", f"{folder}/piece_bpe_32k.model"


@pytest.fixture(scope="module")
def library(files):
    return sentencepiece.SentencePieceProcessor(model_file=files[1])


def corpus():
    return odd_corpus() + [(1000 + k, text, "a") for k, text in enumerate(TEXTS)]


def test_prefix_table_gives_the_ids_of_the_library(files, library):
    with open(files[1], "rb") as f:
        encoder = PieceEncoder(f.read())
    rng = random.Random(5)
    letters = "abcdefgh  thethein0123=-.,!?\n\t\r▁éüñß中文人ก😀́\0"
    texts = ["".join(rng.choices(letters, k=rng.randrange(14))) for _ in range(5000)]
    pieces = list(encoder.pieces.values())
    texts += ["".join(rng.choices(pieces, k=rng.randrange(6))) for _ in range(5000)]
    assert [ids.tolist() for ids in encoder.encode(texts)] == library.encode(texts)


def test_encoding_and_decoding_of_odd_rows(spark, files, library):
    rows = corpus()
    found = encode_pieces(frame(spark, rows), files[1]).collect()
    ids = [(i, library.encode(text or "")) for i, text, _ in rows]
    assert ordered(found) == ordered((i, x, library.decode(x)) for i, x in ids)
    assert encode_pieces(frame(spark, rows).limit(0), files[1]).count() == 0


def token_bytes(files, library):
    """The bytes of A ids and of B ids."""
    tokenizer = Tokenizer.from_file(files[0])
    tokenizer.encode_special_tokens = True
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    byte = {chr(b): b for b in plain} | {chr(256 + k): b for k, b in enumerate(others)}

    def encode(text):
        a = tokenizer.encode(" " + text, add_special_tokens=False).ids
        b = library.encode(text)
        return ([(i, bytes(byte[c] for c in tokenizer.id_to_token(i))) for i in a],
                [(i, bytes([int(library.id_to_piece(i)[3:5], 16)]) if library.is_byte(i)
                  else library.id_to_piece(i).replace("▁", " ").encode()) for i in b])
    return encode


def test_alignment_matches_a_walk_over_both_token_lists(spark, files, library):
    encode = token_bytes(files, library)
    rows, walked, uses = corpus(), [], Counter()
    for i, text, _ in rows:
        a, b = encode(text) if text else ([], [])
        whole = (" " + text).encode() if text else b""
        if any(b"".join(t for _, t in tokens) != whole for tokens in (a, b)):
            a, b = [], []
        a_ends, b_ends = ([*accumulate(len(t) for _, t in tokens)] for tokens in (a, b))
        links, groups, j, k, start = [], [], 0, 0, (0, 0)
        while j < len(a):
            links.append((a[j][0], b[k][0]))
            step = a_ends[j] <= b_ends[k], b_ends[k] <= a_ends[j]
            j, k = j + step[0], k + step[1]
            if all(step):
                groups.append("|".join(",".join(str(x) for x, _ in part)
                                       for part in (a[start[0]:j], b[start[1]:k])))
                start = j, k
        uses.update(links)
        walked.append((i, len(a), len(b), groups, links))
    most = Counter()
    for (_, b), n in uses.items():
        most[b] = max(most[b], n)
    expected = [(i, n_a, n_b, len(groups), len(links), sum(uses[p] == most[p[1]] for p in links),
                 sum(uses[p] for p in links),
                 sha256(";".join(groups).encode()).hexdigest() if groups else "")
                for i, n_a, n_b, groups, links in walked]
    docs = frame(spark, rows)
    assert ordered(rate_alignment(docs, *files).collect()) == ordered(expected)
    assert ordered(align_tokens(docs, *files).collect()) == ordered(
        (i, ";".join(groups)) for i, _, _, groups, _ in walked)
    assert rate_alignment(docs.limit(0), *files).count() == 0


class CountedTokenizer:
    """A tokenizer that counts the texts it gets."""

    def __init__(self, tokenizer):
        self.tokenizer, self.texts = tokenizer, 0

    def encode_batch_fast(self, texts, **options):
        self.texts += len(texts)
        return self.tokenizer.encode_batch_fast(texts, **options)


def test_joined_words_are_aligned_as_single_ones(files):
    with open(files[0], encoding="utf-8") as a, open(files[1], "rb") as b:
        definition, model = a.read(), b.read()
    aligner = TokenAligner(definition, model)
    aligner.load()
    words = [f" {k}th" if k % 3 else f"\n  é{k};" for k in range(2000)] + ["  ", "  x", "\n\n", " y"]
    single = [aligner.align([w]).groups[0] for w in words]
    aligner.tokenizer = counted = CountedTokenizer(aligner.tokenizer)
    assert aligner.align(words).groups == single
    assert counted.texts < len(words) / 20

    # A vocabulary made up for the test: its first merge joins a letter with the space behind it.
    changed = json.loads(definition)
    changed["pre_tokenizer"]["use_regex"] = False
    changed["model"]["vocab"]["xĠ"] = len(changed["model"]["vocab"]) + 1
    changed["model"]["merges"].insert(0, ["x", "Ġ"])
    aligner = TokenAligner(json.dumps(changed), model)
    assert aligner.align([" x", " y"]).groups == [aligner.align([w]).groups[0] for w in (" x", " y")]
