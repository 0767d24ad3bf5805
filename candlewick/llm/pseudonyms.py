"""Pseudonyms for personal data that keep the format of what they replace.

Each value found is checked first: card numbers by their check digit, account
numbers by their remainder, dates by the calendar.  It is then read as a number
among all values of its format and moved by a keyed permutation (a Feistel
network) of that range.  The same key turns equal values into equal pseudonyms in every
document, whatever their punctuation or case, and distinct values into distinct
ones; only a holder of the key can undo it.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator, Sequence
from datetime import date
from hashlib import blake2b, shake_256
from math import isqrt

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlewick.llm.tables import whole_text

ROUNDS = 8
#: Values of more characters are permuted half by half, as numbers of that length take long to divide.
LONG = 1024
DIGITS, LETTERS, HEX = "0123456789", "abcdefghijklmnopqrstuvwxyz", "0123456789abcdef"
#: Dates are permuted among the days from 1900 to 2099.
FIRST_DAY, DAYS = date(1900, 1, 1).toordinal(), date(2100, 1, 1).toordinal() - date(1900, 1, 1).toordinal()


def permute(value: int, size: int, key: bytes, kind: str) -> int:
    """Place of ``value`` under the keyed permutation of ``range(size)`` that belongs to ``kind``.

    The range is laid out as a grid a little larger than itself; a result that
    falls outside is permuted again until it is inside.
    """
    if size < 2:
        return value
    a = isqrt(size - 1) + 1
    b = -(-size // a)
    length = (a.bit_length() + 7) // 8 + 8
    while True:
        left, right = divmod(value, b)
        for i in range(ROUNDS):
            known, most = (right, a) if i % 2 == 0 else (left, b)
            digest = b"".join(
                blake2b(f"{kind}|{size}|{i}|{part}|{known}".encode(), key=key, digest_size=64).digest()
                for part in range(-(-length // 64))
            )
            moved = int.from_bytes(digest[:length], "big")
            if i % 2 == 0:
                left = (left + moved) % most
            else:
                right = (right + moved) % most
        value = left * b + right
        if value < size:
            return value


def permute_places(places: Sequence[int], sizes: Sequence[int], key: bytes, kind: str) -> list[int]:
    """Permute a value given by its place in each of several ranges, as one number."""
    if len(places) > LONG:
        return _permute_halves(places, sizes, key, kind)
    value, size = 0, 1
    for p, s in zip(places, sizes):
        value, size = value * s + p, size * s
    value, moved = permute(value, size, key, kind), []
    for s in reversed(sizes):
        value, p = divmod(value, s)
        moved.append(p)
    return moved[::-1]


def _permute_halves(places: Sequence[int], sizes: Sequence[int], key: bytes, kind: str) -> list[int]:
    """Permute many places in linear time: in turn, each half moves every place of the other."""
    cut = len(places) // 2
    halves = [np.array(places[:cut], np.uint64), np.array(places[cut:], np.uint64)]
    limits = [np.array(sizes[:cut], np.uint64), np.array(sizes[cut:], np.uint64)]
    for i in range(ROUNDS):
        known, moved = (1, 0) if i % 2 == 0 else (0, 1)
        seed = blake2b(f"{kind}|{len(places)}|{i}|".encode() + halves[known].tobytes(), key=key).digest()
        steps = np.frombuffer(shake_256(seed).digest(8 * len(halves[moved])), "<u8") % limits[moved]
        halves[moved] = (halves[moved] + steps) % limits[moved]
    return np.concatenate(halves).tolist()


def _characters(text: str, key: bytes, kind: str, alphabets: Sequence[str] | None = None) -> str:
    """Permute letters among letters and digits among digits; other characters and the case of letters stay."""
    at = [i for i, c in enumerate(text) if c.isascii() and c.isalnum()]
    chars = [text[i].lower() for i in at]
    sets = alphabets or [DIGITS if c in DIGITS else LETTERS for c in chars]
    moved = permute_places([s.index(c) for s, c in zip(sets, chars)], [len(s) for s in sets], key, kind)
    out = list(text)
    for i, s, p in zip(at, sets, moved):
        out[i] = s[p].upper() if text[i].isupper() else s[p]
    return "".join(out)


def _put_digits(layout: str, digits: str) -> str:
    """``layout`` with its digits replaced, in order."""
    new = iter(digits)
    return "".join(next(new) if c in DIGITS else c for c in layout)


def check_digit(payload: str) -> str:
    """The digit that completes a card number (Luhn)."""
    total = sum(sum(divmod(int(c) * (2 if i % 2 == 0 else 1), 10)) for i, c in enumerate(reversed(payload)))
    return str(-total % 10)


def _card(text: str, key: bytes) -> str | None:
    digits = re.sub(r"\D", "", text)
    if check_digit(digits[:-1]) != digits[-1] or len(set(digits)) == 1:
        return None
    payload = digits[0] + _characters(digits[1:-1], key, "card")  # the first digit tells the network
    return _put_digits(text, payload + check_digit(payload))


def _remainder(account: str) -> int:
    return int("".join(str(int(c, 36)) for c in account[4:] + account[:4])) % 97


def _account(text: str, key: bytes) -> str | None:
    plain = text.replace(" ", "")
    if _remainder(plain) != 1:
        return None
    body = _characters(plain[4:], key, f"account {plain[:2]}")
    new = iter(f"{plain[:2]}{98 - _remainder(plain[:2] + '00' + body):02d}{body}")
    return "".join(c if c == " " else next(new) for c in text)


def _phone(text: str, key: bytes) -> str | None:
    digits = re.sub(r"\D", "", text)
    if not 9 <= len(digits) <= 15:
        return None
    if len(digits) == 10 and text[0] != "+" or len(digits) == 11 and digits[0] == "1":  # area and exchange start at 2
        country, number = digits[:-10], digits[-10:]
        sets = [DIGITS[2:] if i in (0, 3) else DIGITS for i in range(10)]
        if number[0] in "01" or number[3] in "01":
            sets = [DIGITS] * 10
        return _put_digits(text, country + _characters(number, key, "phone", sets))
    return _put_digits(text, digits[:2] + _characters(digits[2:], key, "phone"))


def _social(text: str, key: bytes) -> str | None:
    area, group, serial = map(int, text.split("-"))
    if area in (0, 666) or area >= 900 or not group or not serial:
        return None
    area, group, serial = permute_places([area - 1 - (area > 666), group - 1, serial - 1], [898, 99, 9999], key, "social")
    return f"{area + 1 + (area >= 665):03d}-{group + 1:02d}-{serial + 1:04d}"


def _address(text: str, key: bytes) -> str | None:
    parts = [int(p) for p in text.split(".")]
    if max(parts) > 255 or not 1 <= parts[0] <= 223:
        return None
    moved = permute_places([parts[0] - 1, *parts[1:]], [223, 256, 256, 256], key, "address")
    return ".".join(map(str, [moved[0] + 1, *moved[1:]]))


def _date(text: str, key: bytes) -> str | None:
    parts = re.split(r"\D", text)
    year_first = len(parts[0]) == 4
    numbers = [int(p) for p in parts]
    year, (first, second) = (numbers[0], numbers[1:]) if year_first else (numbers[2], numbers[:2])
    day_first = not year_first and (first > 12 or text[2] == ".")
    month, day = (second, first) if day_first else (first, second)
    try:
        place = date(year, month, day).toordinal() - FIRST_DAY
    except ValueError:
        return None
    if not 0 <= place < DAYS:
        return None
    new = date.fromordinal(FIRST_DAY + permute(place, DAYS, key, "date"))
    # A day up to the 12th could be read as a month; what was written day first stays so only if it shows.
    order = [new.year, new.month, new.day] if year_first else [new.day, new.month, new.year] if day_first else [new.month, new.day, new.year]
    return _put_digits(text, "".join(f"{n:0{len(p)}d}" for n, p in zip(order, parts)))


def _email(text: str, key: bytes) -> str:
    host, dot, top = text.rpartition(".")
    return _characters(host, key, "email") + dot + top


#: A secret after its name; exactly one group holds the value.  In quotes it goes on to the closing quote, otherwise
#: to white space or a quote that closes something around it.
_SECRET = (
    r"(?i:password|passwd|pwd|secret|token|api_?key)[ \t]{0,3}[=:][ \t]{0,3}(?:"
    r"\"((?:[^\"\\]|\\.){6,}+)\"|'((?:[^'\\]|\\.){6,}+)'(?!\w)|[\"']([^\s\"']{6,}+)(?!\S)"
    r"|((?:[^\s\"']|(?<=[^\s=:])[\"'](?=\w)){6,}+))"
)
_SECRET_VALUE = re.compile(_SECRET)


def _secret(text: str, key: bytes) -> str | None:
    found = _SECRET_VALUE.fullmatch(text)
    start, end = found.span(found.lastindex)
    value = found[found.lastindex]
    plain = [c for c in value if c.isascii() and c.isalnum()]
    if not plain:
        return None
    new = _characters(value, key, "secret", [HEX] * len(plain) if set(plain) <= set(HEX) else None)
    return text[:start] + new + text[end:]


def _access_key(text: str, key: bytes) -> str:
    return text[:4] + _characters(text[4:], key, "access key")


#: What is looked for, in this order at each place: the kind, its pattern, and what checks and replaces a match.
KINDS: dict[str, tuple[str, Callable[[str, bytes], str | None]]] = {
    "email": (r"[A-Za-z0-9][A-Za-z0-9._%+-]{0,63}@(?:[A-Za-z0-9-]{1,63}\.){1,8}[A-Za-z]{2,24}(?![A-Za-z0-9])", _email),
    "access_key": (r"(?<![A-Za-z0-9])A[KS]IA[0-9A-Z]{16}(?![A-Za-z0-9])", _access_key),
    "secret": (_SECRET, _secret),
    "account": (r"(?<![A-Za-z0-9])[A-Z]{2}\d{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?(?![A-Za-z0-9])", _account),
    "address": (r"(?<![\d.])\d{1,3}\.\d{1,3}\.\d{1,3}\.\d{1,3}(?!\.?\d)", _address),
    "date": (r"(?<![\d./-])(?:\d{4}-\d\d-\d\d|\d{4}/\d\d/\d\d|\d\d/\d\d/\d{4}|\d\d\.\d\d\.\d{4}|\d\d-\d\d-\d{4})(?![\d/-])", _date),
    "social": (r"(?<![\d-])\d{3}-\d\d-\d{4}(?![\d-])", _social),
    "card": (r"(?<![\d.])(?:\d{13,19}|\d{4}([ -])\d{4}\1\d{4}\1\d{4}|\d{4}([ -])\d{6}\2\d{5})(?!\d)", _card),
    "phone": (
        r"(?<![\w.])(?:\+\d{1,3}[ .-]?(?:\(\d{2,4}\)|\d{2,4})(?:[ .-]?\d{2,4}){2,3}|(?:\([2-9]\d\d\) ?|[2-9]\d\d[ .-])\d{3}[ .-]\d{4})(?![\w-])",
        _phone,
    ),
}


def _pattern() -> re.Pattern[str]:
    parts, groups = [], 0
    for kind, (pattern, _) in KINDS.items():
        groups += 1  # the kind's own group; references inside a pattern move on by the groups before it
        shifted = re.sub(r"\\([1-9])", lambda m, g=groups: f"\\{int(m[1]) + g}", pattern)
        parts.append(f"(?P<{kind}>{shifted})")
        groups += re.compile(pattern).groups
    return re.compile("|".join(parts))


_ANY = _pattern()
#: Every match holds one of these.
_HINT = re.compile("[0-9@=:]|A[KS]IA")


def pseudonymise(text: str, key: bytes) -> tuple[str, list[str]]:
    """The text with every checked value replaced, and the kinds of what was found, in order."""
    found: list[str] = []

    def put(match: re.Match[str]) -> str:
        kind = next(k for k in KINDS if match[k] is not None)
        new = KINDS[kind][1](match[0], key)
        if new is None:
            return match[0]
        found.append(kind)
        return new

    if not _HINT.search(text):
        return text, found
    # No pattern goes past a line; most lines hold nothing to look at.
    return "\n".join([_ANY.sub(put, line) if _HINT.search(line) else line for line in text.split("\n")]), found


def pseudonymise_documents(documents: DataFrame, key: bytes, kinds: str = "found") -> DataFrame:
    """Replace personal data in ``text``; append ``kinds``, the kinds of the values replaced.

    All other columns stay, an earlier column ``kinds`` gives way.  A null text
    stays null and has no kinds.  ``key`` may have 1 to 64 bytes.
    """

    @F.pandas_udf("text string, found array<string>")
    def run(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            yield pd.DataFrame([pseudonymise(t, key) for t in texts], columns=["text", "found"])

    done = documents.withColumn("_new", run(whole_text()))
    return done.withColumns({
        "text": F.when(F.col("text").isNotNull(), F.col("_new.text")),
        kinds: F.col("_new.found"),
    }).drop("_new")
