"""Line runs, repeated windows and near duplicates against brute-force versions."""

from __future__ import annotations

import hashlib
import random
import re

import numpy as np
import pytest

from shopsight.functions.components import connected_components
from shopsight.llm.line_runs import remove_line_runs
from shopsight.llm.ngram_join import (apart, common_shingles, differing_bits, full_sketch,
                                       keep_one_of_each_group, likeliest_pairs, near_duplicates)
from shopsight.llm.repeated_windows import remove_repeats
from tests.llm.rows import frame, odd_corpus, ordered, prose

LAST = 2**63 - 1


def cut_windows(rows, width):
    first = {}
    texts = [(LAST if i is None else i, (t or "").encode()) for i, t, _ in rows]
    for i, text in texts:
        for p in range(len(text) - width + 1):
            piece = text[p:p + width]
            first[piece] = min(first.get(piece, i), i)
    out = []
    for (i, text), row in zip(texts, rows):
        gone = bytearray(len(text))
        for p in range(len(text) - width + 1):
            if first[text[p:p + width]] < i:
                gone[p:p + width] = b"\1" * width
        kept = bytes(b for b, g in zip(text, gone) if not g)
        spans = len(re.findall(b"\1+", bytes(gone)))
        out.append((row[0], len(text), sum(gone), spans, hashlib.sha256(kept).hexdigest(), kept))
    return out


@pytest.mark.parametrize("width", [20, 50])
def test_repeated_windows_match_brute_force(spark, width):
    rows = odd_corpus()
    found = [(*r[:5], bytes(r[5])) for r in remove_repeats(frame(spark, rows), width).collect()]
    assert ordered(found) == ordered(cut_windows(rows, width))


def jaccard_groups(rows, width, percent):
    sets = []
    for _, text, _ in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets.append({tuple(words[k:k + width]) for k in range(max(1, len(words) - width + 1))}
                    if words else set())
    group = list(range(len(rows)))
    for a in range(len(rows)):
        for b in range(a):
            if 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]) and sets[a]:
                old, new = group[a], group[b]
                group = [new if g == old else g for g in group]
    names = {}
    for g, (i, _, s) in zip(group, rows):
        if i is not None:
            names[g] = min(names.get(g, i), i)
    return [(i, len(s), names.get(g)) for g, s, (i, _, _) in zip(group, sets, rows)]


@pytest.mark.parametrize("width,percent", [(5, 80), (2, 30)])
def test_near_duplicates_match_brute_force(spark, width, percent):
    rows = odd_corpus()
    found = near_duplicates(frame(spark, rows), width, percent).collect()
    assert ordered(found) == ordered(jaccard_groups(rows, width, percent))


def test_passages_that_dozens_of_different_texts_share(spark):
    """Crowded n-grams: several groups and many strangers meet in the same ones."""
    rng = random.Random(12)
    passage, rows = prose(rng, 40), []
    for group in range(6):
        base = prose(rng, rng.randrange(8, 60))
        for copy in range(8):
            words = base.split(" ")
            words[rng.randrange(len(words))] = f"new{copy}"
            rows.append((100 * group + copy, passage + " " + " ".join(words), "a"))
    rows += [(1000 + k, prose(rng, rng.randrange(5, 30)) + " " + passage, "b") for k in range(40)]
    found = near_duplicates(frame(spark, rows)).collect()
    assert ordered(found) == ordered(jaccard_groups(rows, 5, 80))


def test_common_ngrams_can_be_looked_up(spark):
    text = " ".join(f"w{i}" for i in range(100))
    common = common_shingles(frame(spark, [(i, text, "en") for i in range(40)]).coalesce(1), 5)
    assert len(common) == 96 and (common[1:] > common[:-1]).all()


def test_full_sketches_never_differ_more_than_their_sets():
    rng = np.random.default_rng(3)
    codes = np.unique(rng.integers(0, 2**64, 6000, np.uint64))
    for begin, end in [(0, 6000), (0, 4000), (900, 5000), (3000, 6000), (5990, 6000)]:
        a, b = codes[:4500], codes[begin:end]
        apart_by = len(np.setxor1d(a, b))
        differ = differing_bits(full_sketch(a), full_sketch(b))
        assert differ <= apart_by and differ % 2 == apart_by % 2
    # Long sets with nothing in common are told apart.
    assert 180 * differing_bits(full_sketch(codes[:3000]), full_sketch(codes[3000:])) > 20 * 6000


def test_one_row_of_each_group_stays(spark):
    kept = keep_one_of_each_group(frame(spark, odd_corpus()))
    ids = [r.doc_id for r in kept.collect()]
    assert {1, 4, 5, 6, 7, None} <= set(ids) and not {2, 3, 8} & set(ids)
    assert kept.columns == frame(spark, []).columns


def test_components_of_a_long_path(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(1, 40)] + [(70, 60), (60, 65)],
                                  "a long, b long")
    roots = {r.node: r.root for r in connected_components(links).collect()}
    assert roots == {**{i: 1 for i in range(1, 41)}, 60: 60, 65: 60, 70: 60}


def cut_lines(rows, run, words):
    def code(line):
        return line.strip(" \t\v\f\r").lower()

    docs = sorted({(i is None, i or 0, t) for i, t, _ in rows if t is not None})
    seen, gone = set(), {}
    for doc in docs:
        lines = [(k, code(x)) for k, x in enumerate(doc[2].split("\n")) if x.strip(" \t\n\v\f\r")]
        cut = set()
        for s in range(len(lines)):
            for size in range(1, min(run, len(lines) - s) + 1):
                window = tuple(x for _, x in lines[s:s + size])
                if size < run and sum(len(x.split()) for x in window) < words:
                    if size < len(lines):
                        continue
                    window = ("whole", window)
                if window in seen:
                    cut |= set(range(s, s + size))
                seen.add(window)
        gone[doc] = (len(lines), {lines[k][0] for k in cut}, sum(k - 1 not in cut for k in cut))
    out = []
    for i, t, _ in rows:
        if t is None:
            out.append((i, 0, 0, 0, None))
            continue
        n, cut, runs = gone[(i is None, i or 0, t)]
        left = "\n".join(x for k, x in enumerate(t.split("\n")) if k not in cut)
        out.append((i, n, len(cut), runs, left))
    return out


def test_line_runs_match_brute_force(spark):
    # Texts that share an id are left out: a hash orders them.
    rows = [r for r in odd_corpus() if r[0] != 12] + [
        (12, "a\nb\n\nc\nd\ne", "a"), (20, "A\nb\nc \nx\nb\nc\nd\ne", "a"), (21, "b\nc\nd", "b")]
    for words in (12, 50):
        found = ordered(remove_line_runs(frame(spark, rows), 3, words).collect())
        assert found == ordered(cut_lines(rows, 3, words))
        assert sum(r[2] for r in found) > 10


def test_tabs_and_other_line_ends_do_not_hide_a_copy(spark):
    lines = ["first line", "second line", "third line", "fourth line"]
    rows = [(1, "\n".join(lines), "a"), (2, "\r\n".join(lines), "a"), (3, "\t" + "\n\t".join(lines), "a")]
    assert [r.n_removed for r in remove_line_runs(frame(spark, rows)).orderBy("doc_id").collect()] == [0, 4, 4]


def test_long_lines_and_copies_of_short_texts_go(spark):
    passage = " ".join(f"word{i}" for i in range(50))
    rows = [(1, "one\n" + passage, "a"), (2, passage + "\nother", "a"), (3, "short text\nend", "a"),
            (4, "Short text\n\nend", "b"), (5, "short text\nmore\nlines", "b"), (6, "end", "b")]
    left = {r.doc_id: r.text for r in remove_line_runs(frame(spark, rows)).collect()}
    assert left == {**{i: t for i, t, _ in rows}, 2: "other", 4: ""}


@pytest.mark.parametrize("work", [remove_repeats, near_duplicates, remove_line_runs,
                                  keep_one_of_each_group])
def test_no_rows_give_no_rows(spark, work):
    assert work(frame(spark, [])).count() == 0


def test_a_group_is_compared_with_one_of_its_sets_first(spark):
    pairs = spark.createDataFrame([(a, b) for b in range(8) for a in range(b)] + [(7, 20), (30, 31)],
                                  "a long, b long")
    found = ordered(tuple(r) for r in likeliest_pairs(pairs).collect())
    assert found == ordered([(k, 7) for k in range(7)] + [(7, 20), (30, 31)])


def test_pairs_within_a_component_are_not_compared_again(spark):
    pairs = spark.createDataFrame([(1, 2), (2, 3), (3, 4), (5, 6)], "a long, b long")
    roots = spark.createDataFrame([(1, 1), (2, 1), (3, 1)], "node long, root long")
    assert ordered(tuple(r) for r in apart(pairs, roots).collect()) == [(3, 4), (5, 6)]
