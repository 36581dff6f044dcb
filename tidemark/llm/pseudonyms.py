"""Replace personal numbers and dates by pseudonyms of the same form.

Each value is checked (card and IBAN checksums, number ranges, the calendar),
turned into a number within its format and moved by a keyed Feistel permutation
of exactly that range. A pseudonym is thus a valid value of the same format,
equal values get equal pseudonyms in every document, and different values never
share one. The names in mail addresses and the secret part of access keys are
treated alike, letter for letter and digit for digit.

Null and empty texts stay as they are. Values that fail their check stay too. A
card number or IBAN is also found with other numbers or words next to it."""

from __future__ import annotations

import datetime as dt
import hashlib
import re
import warnings
from collections.abc import Callable

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.shipping import ship_package

#: Session setting with the key. Without it a public one is used, which only suits trials.
KEY_SETTING, TRIAL_KEY = "spark.tidemark.pseudonymKey", "trial"
ROUNDS = 8
DIGITS, LOWER, UPPER = "0123456789", "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
FIRST_DAY, LAST_DAY = dt.date(1900, 1, 1).toordinal(), dt.date(2099, 12, 31).toordinal()

EMAIL = re.compile(r"(?<![\w.+-])[A-Za-z0-9][\w.+-]*+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
DIGIT = re.compile(r"\d")
#: Every number starts with one of the characters checked first.
NUMBER = re.compile(
    r"(?=[\d+(A-Z])(?:"
    r"(?P<iban>\b[A-Z]{2}\d{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?\b)"
    r"|(?P<key>\bAKIA[A-Z0-9]{16}\b)"
    r"|(?P<ip>(?<![\d.])\d{1,3}\.\d{1,3}\.\d{1,3}\.\d{1,3}(?!\.?\d))"
    r"|(?P<date>(?<![\d./-])(?:\d{4}-\d{2}-\d{2}|\d{2}\.\d{2}\.\d{4}|\d{2}/\d{2}/\d{4})(?![\d/-]))"
    r"|(?P<ssn>(?<![\d-])\d{3}-\d{2}-\d{4}(?![\d-]))"
    r"|(?P<card>(?<![\d-])\d(?:[ -]?\d){12,18}(?![\d-]))"
    r"|(?P<phone>(?<![\w+])\+\d{1,3}[ .-]?(?:\(\d{2,4}\)|\d{2,4})(?:[ .-]?\d{2,4}){2,3}(?!\d)|\(\d{3}\) \d{3}-\d{4}(?!\d)"
    r"|(?<![\w.+/-])(?:[2-9]\d\d-[2-9]\d\d-\d{4}|[2-9]\d\d\.[2-9]\d\d\.\d{4}|0[1-9]\d{1,3}[ /-]\d{6,8})(?![\w/-]|\.\d))"
    r")"
)
#: How numbers without a country code start.
NATIONAL = re.compile(r"0[1-9]|[2-9]\d\d[.-][2-9]")
#: Date formats by their separator. A date that fits the first is never read as the second.
DATE_FORMS = {"-": ["%Y-%m-%d"], ".": ["%d.%m.%Y"], "/": ["%m/%d/%Y", "%d/%m/%Y"]}


def permute(value: int, size: int, key: bytes, kind: str) -> int:
    """Keyed permutation of the numbers below ``size``.

    A balanced Feistel network permutes the next power of four; numbers that
    leave the range walk on until they are back."""
    if size < 2:
        return value
    half = max(1, ((size - 1).bit_length() + 1) // 2)
    mask = (1 << half) - 1
    person = hashlib.blake2b(f"{kind}:{size}".encode(), digest_size=16).digest()
    while True:
        left, right = value >> half, value & mask
        for n in range(ROUNDS):
            block = hashlib.blake2b(
                right.to_bytes(half // 8 + 1, "big") + bytes([n]), key=key, person=person, digest_size=min(64, half // 8 + 8)
            ).digest()
            left, right = right, left ^ (int.from_bytes(block, "big") & mask)
        value = left << half | right
        if value < size:
            return value


def permute_text(text: str, key: bytes, kind: str) -> str:
    """Permute letters and digits, each within its own alphabet."""
    alphabets = [next((a for a in (DIGITS, LOWER, UPPER) if c in a), "") for c in text]
    value, size = 0, 1
    for c, a in zip(text, alphabets):
        if a:
            value, size = value * len(a) + a.index(c), size * len(a)
    # Formats that differ in where letters and digits stand are permuted apart.
    shape = "".join("-" if not a else a[0] for a in alphabets)
    value, out = permute(value, size, key, f"{kind}:{shape}"), []
    for c, a in zip(reversed(text), reversed(alphabets)):
        if a:
            value, i = divmod(value, len(a))
            c = a[i]
        out.append(c)
    return "".join(reversed(out))


def put_digits(form: str, digits: str) -> str:
    """``form`` with its digits replaced in order."""
    new = iter(digits)
    return "".join(next(new) if c in DIGITS else c for c in form)


def luhn_digit(digits: str) -> str:
    total = sum(d if i % 2 else d * 2 - 9 * (d > 4) for i, d in enumerate(map(int, reversed(digits))))
    return str(-total % 10)


def iban_check(country: str, rest: str) -> str:
    return f"{98 - int(''.join(str(int(c, 36)) for c in f'{rest}{country}00')) % 97:02d}"


def _card(text: str, key: bytes) -> str:
    digits = re.sub(r"\D", "", text)
    if luhn_digit(digits[:-1]) != digits[-1] or len(set(digits)) == 1:
        return text
    body = digits[0] + permute_text(digits[1:-1], key, "card")
    return put_digits(text, body + luhn_digit(body))


def _iban(text: str, key: bytes) -> str:
    plain = text.replace(" ", "")
    if iban_check(plain[:2], plain[4:]) != plain[2:4]:
        return text
    rest = permute_text(plain[4:], key, "iban")
    new = iter(plain[:2] + iban_check(plain[:2], rest) + rest)
    return "".join(c if c == " " else next(new) for c in text)


def _ip(text: str, key: bytes) -> str:
    parts = [int(p) for p in text.split(".")]
    if max(parts) > 255:
        return text
    value = permute(int.from_bytes(bytes(parts), "big"), 2**32, key, "ip")
    return ".".join(map(str, value.to_bytes(4, "big")))


def day_of(text: str) -> tuple[int, str] | None:
    """The day number and format of a date in the calendar."""
    for form in DATE_FORMS[next(c for c in text if c not in DIGITS)]:
        try:
            return dt.datetime.strptime(text, form).toordinal(), form
        except ValueError:
            pass
    return None


def _date(text: str, key: bytes) -> str:
    found = day_of(text)
    if not found or not FIRST_DAY <= found[0] <= LAST_DAY:
        return text
    day, form = found
    while True:
        day = FIRST_DAY + permute(day - FIRST_DAY, LAST_DAY - FIRST_DAY + 1, key, "date")
        new = dt.date.fromordinal(day).strftime(form)
        if day_of(new) == (day, form):  # readers must see the same format in it
            return new


def _ssn(text: str, key: bytes) -> str:
    def valid(d: str) -> bool:
        return d[:3] not in ("000", "666") and d[0] != "9" and d[3:5] != "00" and d[5:] != "0000"

    digits = text.replace("-", "")
    if not valid(digits):
        return text
    digits = permute_text(digits, key, "ssn")
    while not valid(digits):
        digits = permute_text(digits, key, "ssn")
    return put_digits(text, digits)


def _phone(text: str, key: bytes) -> str:
    start = m[0] if (m := re.match(r"\+\d{1,3}(?=[ .(-])|0", text)) else ""
    rest = text[len(start) :]
    while True:
        rest = put_digits(rest, permute_text(re.sub(r"\D", "", rest), key, "phone"))
        if text[0] not in DIGITS or NATIONAL.match(start + rest):
            return start + rest


def _email(text: str, key: bytes) -> str:
    name, at, domain = text.rpartition("@")
    return permute_text(name, key, "email") + at + domain


def _key(text: str, key: bytes) -> str:
    # All letters and digits are one alphabet here: keys mix them freely.
    both = DIGITS + UPPER
    value = 0
    for c in text[4:]:
        value = value * 36 + both.index(c)
    value, out = permute(value, 36 ** len(text[4:]), key, "key"), ""
    for _ in text[4:]:
        value, i = divmod(value, 36)
        out = both[i] + out
    return text[:4] + out


RULES: dict[str, Callable[[str, bytes], str]] = {
    "iban": _iban, "key": _key, "ip": _ip, "date": _date, "ssn": _ssn, "card": _card, "phone": _phone, "email": _email,
}


def value_inside(text: str, kind: str, key: bytes) -> tuple[int, int, str] | None:
    """Start, end and pseudonym of the card number or IBAN that is made of some
    of the words of ``text``. Cards of 16 digits come first, then longer ones."""
    words = [m.span() for m in re.finditer(r"[^ -]+", text)]
    spans = [(a, b) for a, _ in (words if kind == "card" else words[:1]) for _, b in words if b > a]
    sizes = {(a, b): sum(c not in " -" for c in text[a:b]) for a, b in spans}
    for a, b in sorted(spans, key=lambda s: (kind == "card" and sizes[s] != 16, -sizes[s])):
        if sizes[a, b] >= (13 if kind == "card" else 15) and (new := RULES[kind](text[a:b], key)) != text[a:b]:
            return a, b, new
    return None


def replace_numbers(text: str, key: bytes) -> tuple[str, int]:
    """The text with pseudonyms for all but mail addresses, and how many."""
    parts, done, at, n = [], 0, 0, 0
    while m := NUMBER.search(text, at):
        kind, (start, at) = m.lastgroup, m.span()
        new = RULES[kind](m[0], key)
        if new == m[0] and kind in ("card", "iban"):
            if found := value_inside(m[0], kind, key):
                start, at, new = start + found[0], start + found[1], found[2]
            else:  # another value may start at the next word
                at = start + len(re.split("[ -]", m[0])[0])
                continue
        parts += [text[done:start], new]
        n += new != text[start:at]
        done = at
    return "".join(parts) + text[done:], n


def pseudonymise(text: str | None, key: bytes) -> tuple[str | None, int]:
    """The text with pseudonyms, and how many there are."""
    if not text:
        return text, 0
    n = 0

    def new(m: re.Match) -> str:
        nonlocal n
        out = _email(m[0], key)
        n += out != m[0]
        return out

    # Mail addresses come last: their digits are part of no number.
    if DIGIT.search(text):
        text, n = replace_numbers(text, key)
    return EMAIL.sub(new, text) if "@" in text else text, n


def pseudonymise_documents(docs: DataFrame, key: str) -> DataFrame:
    """One row per row of ``docs`` (doc_id, text): doc_id, text with
    pseudonyms, and ``n_replaced``."""
    secret = hashlib.blake2b(key.encode(), digest_size=32).digest()

    @F.pandas_udf("text string, n_replaced long")
    def replaced(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([pseudonymise(t, secret) for t in texts], columns=["text", "n_replaced"])

    return docs.select("doc_id", replaced("text").alias("new")).select("doc_id", "new.text", "new.n_replaced")


def pseudonymous_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with its personal numbers and dates replaced."""
    ship_package(spark)
    key = spark.conf.get(KEY_SETTING, None)
    if key is None:
        warnings.warn(f"{KEY_SETTING} is not set: everyone who knows the trial key can undo these pseudonyms")
        key = TRIAL_KEY
    return pseudonymise_documents(spark.read.parquet(f"{tables_dir}/documents.parquet"), key)
