"""Format-preserving pseudonyms for personal data, by a keyed Feistel network.

Card numbers, bank accounts (IBAN), phone numbers, IP addresses, dates and e-mail addresses are validated, then replaced
by another valid value of the same format: letters and digits are permuted within their kind under
a secret key, signs stay. Equal values always get equal pseudonyms, so records stay linked across
documents, and the holder of the key can turn them back. Access tokens have no use once disguised
and go through the same permutation.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from datetime import date, datetime
from functools import lru_cache
from math import isqrt

import pyarrow as pa
from pyspark.sql import DataFrame

ROUNDS = 8
#: Every kind holds a digit or an @; the pattern is tried only on words with one.
HINT = re.compile(r"[0-9@]")
SPACE = re.compile(r"[ \n]")
MOST_CHARS = 320

#: Characters of an IBAN by country.
IBAN_LENGTHS = {
    15: "NO", 16: "BE", 18: "DK FI FK FO GL NL SD", 19: "MK SI", 20: "AT BA EE KZ LT LU MN XK",
    21: "CH HR LI LV", 22: "BG BH CR DE GB GE IE ME RS VA", 23: "AE GI IL IQ OM SO TL",
    24: "AD CZ ES MD PK RO SA SE SK TN VG", 25: "LY PT ST", 26: "IS TR",
    27: "BI DJ FR GR IT MC MR SM", 28: "AL AZ BY CY DO GT HN HU LB NI PL SV", 29: "BR EG PS QA UA",
    30: "JO KW MU YE", 31: "MT SC", 32: "LC", 33: "RU"}
IBAN = "|".join(rf"(?:{'|'.join(c.split())})\d\d(?: ?[0-9A-Z]){{{n - 4}}}"
                for n, c in IBAN_LENGTHS.items())
#: International numbers, national ones with a leading 0, and groupings that are used for nothing else.
PHONE = (r"\+\d{1,3}(?:[ .-]?\(\d{1,4}\))?(?:[ ./-]?\d){4,14}"
         r"|\(\d{3}\) ?\d{3}[ .-]\d{4}|\d{3}[.-]\d{3}[.-]\d{4}"
         r"|(?:(?<![.,:/-])\(?(?:0[1-9](?:[ ./()-]{0,2}\d){7,10}|00[1-9](?:[ ./()-]{0,2}\d){7,12})"
         r"|\d{3} \d{3} \d{4}|[6-9]\d\d \d\d \d\d \d\d)(?!:|[ -]?\d)")
#: What stays of a phone number: the country code, or the leading 0 and the digit after it.
PHONE_PREFIX = re.compile(r"\+\d{1,3}|\(?00?[1-9]")
#: What the scan looks for; the first that matches at a place counts.
PATTERN = re.compile(
    r"(?P<email>[\w.+-]+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+)"
    r"|(?P<token>(?<![0-9A-Za-z])(?=[A-Fa-f]*[0-9])[0-9a-fA-F]{32,128}(?![0-9A-Za-z]))"
    rf"|(?P<iban>(?<![0-9A-Za-z])(?:{IBAN})(?![0-9A-Za-z]))"
    r"|(?P<date>(?<![\d.-])(?:\d{4}-\d\d-\d\d|\d\d/\d\d/\d{4}|\d\d\.\d\d\.\d{4})(?![\d-]))"
    r"|(?P<ip>(?<![\d.])\d{1,3}(?:\.\d{1,3}){3}(?![\d]|\.\d))"
    rf"|(?P<phone>(?<![\w+])(?:{PHONE})(?![\d]))"
    r"|(?P<ssn>(?<![\d-])\d{3}-\d\d-\d{4}(?![\d-]))"
    r"|(?P<card>(?<![\d])\d(?:[ -]?\d){12,18}(?![\d]))")
KINDS = ("card", "date", "email", "iban", "ip", "phone", "ssn", "token")


def _round(key: bytes, tweak: bytes, number: int, value: int, modulus: int) -> int:
    text = b"%s|%d|%d" % (tweak, number, value)
    return int.from_bytes(hashlib.blake2b(text, key=key, digest_size=16).digest(), "big") % modulus


def permute(value: int, size: int, key: bytes, tweak: bytes, back: bool = False) -> int:
    """A keyed permutation of ``0 .. size - 1``; ``back`` inverts it.

    An unbalanced Feistel network permutes the smallest ``a * b >= size``; a value that falls
    beyond ``size`` is sent through again until it lands inside (cycle walking).
    """
    if size < 2:
        return value
    a = isqrt(size - 1) + 1
    b = -(-size // a)
    while True:
        left, right = divmod(value, b)
        if not back:
            for i in range(ROUNDS):
                if i % 2:
                    right = (right + _round(key, tweak, i, left, b)) % b
                else:
                    left = (left + _round(key, tweak, i, right, a)) % a
        else:
            for i in reversed(range(ROUNDS)):
                if i % 2:
                    right = (right - _round(key, tweak, i, left, b)) % b
                else:
                    left = (left - _round(key, tweak, i, right, a)) % a
        value = left * b + right
        if value < size:
            return value


def permute_signs(text: str, key: bytes, tweak: bytes, back: bool = False) -> str:
    """Permute all digits and Latin letters together, each within its kind; the rest stays."""
    sets = [next((s for s in ("0123456789", "abcdefghijklmnopqrstuvwxyz",
                              "ABCDEFGHIJKLMNOPQRSTUVWXYZ") if c in s), None) for c in text]
    number, size = 0, 1
    for c, s in zip(text, sets):
        if s:
            number, size = number * len(s) + s.index(c), size * len(s)
    number = permute(number, size, key, tweak, back)
    out = []
    for c, s in zip(reversed(text), reversed(sets)):
        if s:
            number, k = divmod(number, len(s))
            c = s[k]
        out.append(c)
    return "".join(reversed(out))


def check_digit(digits: str) -> str:
    """The Luhn digit that completes ``digits``."""
    doubled = [int(c) * (2 if i % 2 == 0 else 1) for i, c in enumerate(reversed(digits))]
    return str(-sum(d - 9 if d > 9 else d for d in doubled) % 10)


def iban_check(country: str, account: str) -> str:
    """The two check digits of an IBAN."""
    number = "".join(str(int(c, 36)) for c in f"{account}{country}00" if c != " ")
    return f"{98 - int(number) % 97:02d}"


def _fill(form: str, digits: str) -> str:
    """``form`` with its digits replaced in order."""
    it = iter(digits)
    return "".join(next(it) if c.isdigit() else c for c in form)


@lru_cache(maxsize=2)
def _days(late: bool) -> tuple[list[date], dict[date, int]]:
    """All days of 1900 to 2099, or only those after the 12th, and their places."""
    days = [date.fromordinal(n) for n in range(date(1900, 1, 1).toordinal(),
                                               date(2100, 1, 1).toordinal())]
    days = [d for d in days if d.day > 12] if late else days
    return days, {d: i for i, d in enumerate(days)}


def _date(value: str, key: bytes, back: bool) -> str | None:
    """Another day in the same notation; a day-first date with slashes stays clearly day-first."""
    styles = {"-": "%Y-%m-%d", ".": "%d.%m.%Y", "/": "%m/%d/%Y"}
    style = next(f for c, f in styles.items() if c in value)
    late = style == "%m/%d/%Y" and int(value[:2]) > 12
    style = "%d/%m/%Y" if late else style
    days, places = _days(late)
    try:
        place = places[datetime.strptime(value, style).date()]
    except (ValueError, KeyError):
        return None
    return days[permute(place, len(days), key, b"date" + style.encode(), back)].strftime(style)


def pseudonym(kind: str, value: str, key: bytes, back: bool = False) -> str | None:
    """The pseudonym of one value, of the same format, or None if the value is not valid.

    With ``back`` the original of a pseudonym. Card numbers with a right check digit keep one;
    other long numbers are permuted as they are. An IBAN keeps its country and gets right check
    digits. Only the part of an e-mail address before the @
    and its host's first label change, so the domain stays a domain.
    """
    digits = re.sub(r"\D", "", value)
    if kind == "date":
        return _date(value, key, back)
    if kind == "ip":
        parts = [int(p) for p in value.split(".")]
        if max(parts) > 255:
            return None
        number = permute(int.from_bytes(bytes(parts), "big"), 2**32, key, b"ip", back)
        return ".".join(map(str, number.to_bytes(4, "big")))
    if kind == "card":
        if check_digit(digits[:-1]) == digits[-1]:
            body = permute(int(digits[:-1]), 10 ** (len(digits) - 1), key, b"card%d" % len(digits),
                           back)
            text = f"{body:0{len(digits) - 1}d}"
            return _fill(value, text + check_digit(text))
        # The others among themselves, so that none turns into a valid card number.
        new = value
        while True:
            new = permute_signs(new, key, b"number", back)
            plain = re.sub(r"\D", "", new)
            if check_digit(plain[:-1]) != plain[-1]:
                return new
    if kind == "iban":
        country, check, account = value[:2], value[2:4], value[4:]
        if check != iban_check(country, account):
            return None
        account = permute_signs(account, key, b"iban" + country.encode(), back)
        return country + iban_check(country, account) + account
    if kind == "phone":
        if prefix := PHONE_PREFIX.match(value):
            start = prefix.group()
            return start + permute_signs(value[len(start):], key, b"phone" + start.encode(), back)
        if not re.fullmatch(PHONE, value):
            return None
        # The others among themselves, so that none gets a prefix that would stay.
        new = value
        while True:
            new = permute_signs(new, key, b"phone", back)
            if re.fullmatch(PHONE, new) and not PHONE_PREFIX.match(new):
                return new
    if kind == "email":
        name, host = value.rsplit("@", 1)
        label, rest = host.split(".", 1)
        return f"{permute_signs(f'{name}@{label}', key, b'email', back)}.{rest}"
    if kind == "token":
        number = permute(int(value, 16), 16 ** len(value), key, b"token%d" % len(value), back)
        return f"{number:0{len(value)}{'X' if re.search('[A-F]', value) else 'x'}}"
    return permute_signs(value, key, kind.encode(), back)


class Pseudonymizer:
    """Replaces personal data in whole texts; remembers values it has met in this task."""

    def __init__(self, key: bytes):
        self.key = hashlib.blake2b(key).digest()
        self.known = lru_cache(maxsize=100_000)(lambda kind, value: pseudonym(kind, value, self.key))

    def replace(self, text: str) -> tuple[str, dict[str, int]]:
        """The text with pseudonyms, and how many values of each kind were replaced."""
        out, counts, copied, at = [], {}, 0, 0
        while hint := HINT.search(text, at):
            begin = max(at, text.rfind(" ", at, hint.start()) + 1,
                        text.rfind("\n", at, hint.start()) + 1)
            space = SPACE.search(text, hint.end())
            word_end = space.start() if space else len(text)
            found = PATTERN.search(text, begin, min(len(text), word_end + MOST_CHARS))
            if not found or found.start() >= word_end:
                at = word_end
                continue
            new = self.known(found.lastgroup, found.group())
            # What only looks like an IBAN can still hold another number.
            at = found.start() + 2 if new is None and found.lastgroup == "iban" else found.end()
            if new is not None:
                out += [text[copied:found.start()], new]
                copied = found.end()
                counts[found.lastgroup] = counts.get(found.lastgroup, 0) + 1
        return "".join([*out, text[copied:]]), counts


def pseudonymize(docs: DataFrame, key: bytes) -> DataFrame:
    """Texts with pseudonyms: ``doc_id, text, n_replaced`` and one count ``n_<kind>`` per kind.

    The same ``key`` gives the same pseudonyms in every run. A null text stays null with counts
    of 0; repeated rows and null ids stay as they are; other columns are ignored; no rows give no
    rows.
    """
    def replace(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        worker = Pseudonymizer(key)
        for batch in batches:
            texts, counts = [], []
            for value in batch.column(1):
                text = value.as_py()
                new, found = worker.replace(text) if text else (text, {})
                texts.append(new)
                counts.append([sum(found.values()), *(found.get(k, 0) for k in KINDS)])
            columns = zip(*counts) if counts else [()] * (len(KINDS) + 1)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(texts, pa.string()),
                 *(pa.array(c, pa.int64()) for c in columns)],
                ["doc_id", "text", "n_replaced", *(f"n_{k}" for k in KINDS)])

    rows = docs.select(docs["doc_id"].cast("long").alias("doc_id"), docs["text"])
    return rows.mapInArrow(replace, "doc_id long, text string, n_replaced long, "
                           + ", ".join(f"n_{k} long" for k in KINDS))
