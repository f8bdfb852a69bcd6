"""Token counts, pseudonyms, toxicity, quality rules and benchmark leaks."""

from __future__ import annotations

import os
import random
import re
from itertools import combinations

import pytest
from tokenizers import Tokenizer

from shopsight.llm.decontamination import decontaminate, find_leaks
from shopsight.llm.personal_data import (PATTERN, Pseudonymizer, check_digit, pseudonym,
                                           pseudonymize)
from shopsight.llm.quality_rules import rate_quality
from shopsight.llm.token_counts import TokenCounter, count_tokens
from shopsight.llm.toxicity import drop_toxic, score_toxicity
from tests.llm.rows import frame, odd_corpus, ordered, prose

WORD = r"[^\x20\x09-\x0D]+"


@pytest.fixture(scope="module")
def tokenizer_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


# Made up: the separators and special strings that tokenizers treat in their own way.
ODD_TEXTS = ["", " ", "\n\n", "a  b   c", " lead", "trail ", "it's I'LL we've", "x y　z", "<|endoftext|>",
             "a <|endoftext|> b", "a<|endoftext|>", "tab\t tab \t x", "é" * 50, "123 4567 89", "…!? ..",
             "<|endof text|>", "  <|endoftext|>  x", "a \n b", "\r\n \r\n", "😀 😀😀", "क्षि त्र"]


def test_token_counts_match_the_tokenizer(spark, tokenizer_file):
    rng = random.Random(3)
    signs = ODD_TEXTS + ["word", " ", "  ", "\n", "'s"]
    mixed = ["".join(rng.choice(signs) for _ in range(60)) for _ in range(60)]
    rows = odd_corpus() + [(1000 + i, t, "a") for i, t in enumerate(ODD_TEXTS + mixed)]
    plain = Tokenizer.from_file(tokenizer_file)
    expected = []
    for i, t, _ in rows:
        n = len(plain.encode(t or "", add_special_tokens=False).ids)
        expected.append((i, len((t or "").encode()), n, n > 512))
    assert ordered(count_tokens(frame(spark, rows), tokenizer_file).collect()) == ordered(expected)


def test_chunks_are_spliced_where_both_sides_agree(tokenizer_file):
    with open(tokenizer_file, encoding="utf-8") as f:
        counter = TokenCounter(f.read(), chunk_chars=80, overlap_chars=32)
    rng = random.Random(4)
    texts = ["".join(rng.choice(ODD_TEXTS + ["word ", "longer words ", " 12 ", "\n "])
                     for _ in range(200)) for _ in range(40)]
    texts += ["x" * 1000, " " * 1000, "ab" * 500 + " end", "1" * 300 + " " * 300 + "z"]
    for text in texts:
        n = len(counter.tokenizer.encode(text, add_special_tokens=False).ids)
        assert counter.count_in_chunks(text) == n
        assert counter.count_in_pieces(text) == n


# Made up: none of these values belongs to anyone.
PRIVATE = {"card": "4111 1111 1111 1111", "date": "1987-03-14", "email": "jane.roe@mail.example.org",
           "ip": "192.168.17.4", "phone": "+49 30 1234567", "ssn": "123-45-6789",
           "token": "9f86d081884c7d659a2feaa0c55ad015"}


@pytest.mark.parametrize("kind", PRIVATE)
def test_pseudonyms_keep_the_format_and_turn_back(kind):
    value = PRIVATE[kind]
    new = pseudonym(kind, value, b"k" * 32)
    assert new != value and pseudonym(kind, new, b"k" * 32, back=True) == value
    assert PATTERN.fullmatch(new).lastgroup == kind and len(new) == len(value)
    assert new != pseudonym(kind, value, b"x" * 32)
    if kind == "card":
        digits = re.sub(r"\D", "", new)
        assert check_digit(digits[:-1]) == digits[-1]


# Made up: an example account and numbers that belong to no one.
@pytest.mark.parametrize("kind,value", [
    ("phone", "+33 6 12 34 56 78"), ("phone", "06 12 34 56 78"), ("phone", "01.23.45.67.89"),
    ("phone", "+44 (0)20 7946 0958"), ("phone", "(030) 1234567"), ("phone", "0612345678"),
    ("phone", "212 555 0123"), ("phone", "(212) 555-0123"), ("phone", "612 34 56 78"),
    ("phone", "0049 30 1234567"), ("iban", "DE89 3704 0044 0532 0130 00"),
    ("iban", "GB82WEST12345698765432"), ("iban", "ES91 2100 0418 4502 0005 1332")])
def test_national_phone_numbers_and_accounts(kind, value):
    worker = Pseudonymizer(b"key")
    text, counts = worker.replace(f"Is it {value} AND more?")
    new = text.removeprefix("Is it ").removesuffix(" AND more?")
    assert counts == {kind: 1} and new != value
    assert re.sub("[0-9]", "9", re.sub("[A-Z]", "A", new)) == re.sub(
        "[0-9]", "9", re.sub("[A-Z]", "A", value))
    assert PATTERN.fullmatch(new).lastgroup == kind
    assert pseudonym(kind, new, worker.key, back=True) == value
    if kind == "iban":
        plain = new.replace(" ", "")
        assert int("".join(str(int(c, 36)) for c in plain[4:] + plain[:4])) % 97 == 1


def test_other_numbers_stay():
    text = "On 01-02-2024 10:30 it was 0.123456789 of 12 345 678, +5 or 1 in 7."
    assert Pseudonymizer(b"key").replace(text) == (text, {})
    # Made up: an account with wrong check digits, and long numbers with a leading 0.
    for number in ("DE88 3704 0044 0532 0130 00", "0123 4567 8901 2345", "0123456789012345"):
        assert Pseudonymizer(b"key").replace(number)[1] == {"card": 1}


def test_equal_values_stay_linked_across_documents(spark):
    text = "Call +49 30 1234567 or write to jane.roe@mail.example.org."
    rows = [(1, text, "a"), (2, "x " + text, "a"), (3, None, "a"), (4, "", "a"), (5, "no 12 here", "a")]
    found = {r.doc_id: r for r in pseudonymize(frame(spark, rows), b"key").collect()}
    assert found[2].text == "x " + found[1].text and found[1].text != text
    assert "1234567" not in found[1].text and "jane" not in found[1].text
    assert found[1].n_replaced == 2 and found[1].n_email == found[1].n_phone == 1
    assert (found[3].text, found[4].text, found[5].text) == (None, "", "no 12 here")


def test_toxicity_on_held_out_labels(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    labels = spark.read.parquet(f"{sf001}/labels.parquet")
    scores = score_toxicity(docs, labels).cache()
    assert scores.count() == docs.count()
    known = [(r.score, r.toxic) for r in scores.filter("held_out").join(labels, "doc_id").collect()]
    toxic = [s for s, t in known if t == 1]
    clean = [s for s, t in known if t == 0]
    wins = sum((a > b) + (a == b) / 2 for a in toxic for b in clean)
    assert toxic and wins / (len(toxic) * len(clean)) > 0.9
    assert sum(s >= 0.7 for s in clean) <= 0.02 * len(clean)


def test_toxicity_of_odd_rows(spark):
    docs = frame(spark, odd_corpus())
    labels = spark.createDataFrame([(1, None), (None, 1)], "doc_id long, toxic int")
    assert {(r.score, r.predicted) for r in score_toxicity(docs, labels).collect()} == {(0.0, 0)}
    kept = drop_toxic(docs, labels)
    assert kept.columns == docs.columns and ordered(kept.collect()) == ordered(docs.collect())


def measures(text):
    words = re.findall(WORD, text or "")
    lines = [x for x in (text or "").split("\n") if re.search(WORD, x)]
    windows = [tuple(words[k:k + 8]) for k in range(len(words) - 7)]
    repeated = {w for w in windows if windows.count(w) > 1} if len(set(windows)) < len(windows) else ()
    covered = {k + i for k, w in enumerate(windows) if w in repeated for i in range(8)}
    failed = len(words) < 20 or 100 * len(covered) > 30 * len(words)
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")),
            len(lines) - len(set(lines)), len(covered), failed)


def test_quality_measures_match_brute_force(spark):
    rows = odd_corpus() + [(50, "a b c d e f g h " * 5 + prose(random.Random(5), 90), "a"),
                           (51, "# * $\n" * 30, "b"), (52, "a b c d e f g h i a b c d e f g h", "b")]
    found = rate_quality(frame(spark, rows)).drop("n_boilerplate_words", "kept", "text").collect()
    assert ordered(found) == ordered((i, *measures(t)) for i, t, _ in rows)


def test_lines_that_a_host_repeats_are_boilerplate(spark):
    rng = random.Random(6)
    menu = "\n".join(prose(rng, 12) for _ in range(3))
    rows = [(i, menu + "\n" + prose(rng, 8 if i < 5 else 200), "host") for i in range(30)]
    rows += [(100 + i, prose(rng, 50), "host") for i in range(30)]
    rows += [(200, menu, "other")]
    kept = {r.doc_id: r.kept for r in rate_quality(frame(spark, rows)).collect()}
    assert [i for i, k in kept.items() if not k] == unordered(range(5))


def test_frequent_lines_are_removed_on_hosts_of_any_size(spark):
    rng = random.Random(8)
    own = [prose(rng, 40) + "\n\n" + prose(rng, 5) for _ in range(300)]
    rows = [(i, f"Page {i} of the shop\n{t}\n7{i}" if i < 21 else t, "host") for i, t in enumerate(own)]
    rows += [(400 + i, f"Page {i} of the shop\n{t}", "other") for i, t in enumerate(own[:20])]
    found = {r.doc_id: r for r in rate_quality(frame(spark, rows)).collect()}
    # Numbers alone are different lines; 20 documents of the other host are not too many.
    assert {i: r.text for i, r in found.items()} == {
        i: t.split("\n", 1)[1] if i < 21 else t for i, t, _ in rows}
    assert {r.n_boilerplate_words for i, r in found.items() if i < 21} == {5}
    assert all(r.kept for r in found.values())


class unordered(list):
    def __eq__(self, other):
        return sorted(self) == sorted(other)


def test_leaks_survive_replaced_words(spark):
    rng = random.Random(7)
    items = [prose(rng, 30), prose(rng, 12), prose(rng, 5), None]
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    words = items[0].split(" ")
    for k in (6, 14, 23):
        words[k] = "other"
    rows = odd_corpus() + [(500, prose(rng, 70) + " " + " ".join(words) + " " + prose(rng, 9), "a"),
                           (501, items[1].upper(), "a"), (502, prose(rng, 40), "a"),
                           (503, " ".join(items[0].split(" ")[::2]), "a")]
    docs = frame(spark, rows)
    leaks = {(r.doc_id, r.item_id) for r in find_leaks(docs, benchmark).collect()}
    assert leaks == {(500, 0), (501, 1)}
    clean = decontaminate(docs, benchmark)
    assert clean.columns == docs.columns
    assert ordered(clean.collect()) == ordered(docs.filter("doc_id is null or doc_id not in (500, 501)")
                                               .collect())
    assert find_leaks(frame(spark, []), benchmark).count() == 0
    assert find_leaks(docs, benchmark.limit(0)).count() == 0


def test_no_passage_within_the_rule_is_missed(spark):
    words = [f"word{i}" for i in range(12)]
    lengths = {12: 3, 11: 2, 8: 2, 7: 0, 5: 0, 4: 0}
    benchmark = spark.createDataFrame([(n, " ".join(f"n{n}{w}" for w in words[:n])) for n in lengths],
                                      "item_id long, text string")
    rows, expected = [], set()
    for n, replaced in lengths.items():
        for gone in combinations(range(n), replaced):
            expected.add((len(rows), n, n - replaced))
            rows.append((len(rows), "so " + " ".join("other" if k in gone else f"n{n}{w}" for k, w
                                                     in enumerate(words[:n])) + " it is", "a"))
    rows.append((len(rows), " ".join(f"n7{w}" for w in words[:6]), "a"))
    assert {tuple(r) for r in find_leaks(frame(spark, rows), benchmark).collect()} == expected


def test_tiny_items_leak_only_as_whole_lines(spark):
    items = spark.createDataFrame([(1, "Yes"), (2, "red green blue"), (3, "one two three four")],
                                  "item_id long, text string")
    rows = [(1, "yes it is", "a"), (2, "well\nYes.\nno", "a"), (3, "red green blue sky", "a"),
            (4, "Red, green, blue", "b"), (5, "so one two three four it is", "b"), (6, None, "b")]
    found = find_leaks(frame(spark, rows), items).collect()
    assert ordered(found) == [(2, 1, 1), (4, 2, 3), (5, 3, 4)]


def test_no_failed_document_is_kept(spark):
    boilerplate = " ".join(["buy now and save"] * 12)
    rng = random.Random(3)
    rows = [(i, boilerplate + "\n" + prose(rng, 60), "shop") for i in range(30)] + odd_corpus()
    found = rate_quality(frame(spark, rows)).collect()
    assert any(r.base_failed and r.n_boilerplate_words for r in found) and any(r.kept for r in found)
    assert not any(r.base_failed and r.kept for r in found)
