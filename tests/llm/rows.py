"""Small made-up corpora with odd rows, for the tests in this folder."""

from __future__ import annotations

import random

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, size int, shard int"
WORDS = ["sun", "River", "été", "Baum", "stone", "cloud", "ночь", "leaf", "rain", "moss", "fern"]


def prose(rng: random.Random, n: int, words: list[str] = WORDS) -> str:
    return " ".join(rng.choice(words) + str(rng.randrange(60)) for _ in range(n))


def odd_corpus(seed: int = 1) -> list[tuple[int | None, str | None, str | None]]:
    """``doc_id, text, source``: nulls, empty and long texts, copies, near copies, repeated rows."""
    rng = random.Random(seed)
    passage = prose(rng, 60)
    lines = "\n".join(prose(rng, 6) for _ in range(5))
    base = prose(rng, 200)
    near = base.split(" ")
    near[50] = "changed"
    rows = [(1, base, "a"), (2, base, "a"), (3, " ".join(near), "b"), (3, " ".join(near), "b"),
            (4, None, "a"), (5, "", "b"), (6, " \n\t ", None), (None, base, None), (7, "one two", "c"),
            (8, "One TWO", "c"), (9, passage, "a"), (10, prose(rng, 80) + " " + passage, "b"),
            (11, passage + "\n" + prose(rng, 40), None), (12, lines, "c"),
            (13, prose(rng, 9) + "\n" + lines + "\n" + prose(rng, 4), "c"), (14, "x" * 400, "a"),
            (15, "ab" * 300, "a"), (16, "x" * 130, "a"), (17, prose(rng, 4000), "b"),
            (12, prose(rng, 30), "c"), (18, "\n".join(["same line here"] * 6), "a")]
    rows += [(100 + i, prose(rng, rng.randrange(1, 60)), rng.choice("abc")) for i in range(40)]
    rng.shuffle(rows)
    return rows


def frame(spark, rows):
    """A table of documents; it has extra columns whose names operators use for themselves."""
    return spark.createDataFrame([(i, t, "en", s, len(t or ""), 7, 7) for i, t, s in rows], SCHEMA)


def ordered(rows) -> list[tuple]:
    return sorted((tuple(r) for r in rows), key=repr)
