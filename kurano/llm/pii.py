"""Pseudonyms that keep the format of personal numbers, dates and addresses.

Each value found is checked (card and account checksums, octets, real dates),
turned into a number within the set of all values of its format, and sent
through a permutation under a secret key. So a card number becomes another card
number with a right check digit, equal values get equal pseudonyms in every
document, and the holder of the key can undo it.
"""

from __future__ import annotations

import datetime
import math
import re
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kurano.llm.feistel import permute_secret

_EMAIL = re.compile(r"(?<![\w.+%-])([\w.+%-]++)@((?:[A-Za-z0-9-]++\.)+[A-Za-z]{2,})")
_ACCOUNT = re.compile(r"(?<!\w)[A-Z]{2}\d{2}(?: ?[A-Z0-9]){11,30}(?!\w)")
_SECRET = re.compile(r"(?<![A-Za-z0-9_])(?=[A-Za-z_-]*+[0-9])[A-Za-z0-9_-]{32,}+")
_ADDRESS = re.compile(r"(?<![\d.])\d{1,3}(?:\.\d{1,3}){3}(?![\d]|\.\d)")
_DATE = re.compile(
    r"(?<![\d./-])(?:(?P<y>\d{4})(?P<s>[-/.])(?P<m>\d{2})(?P=s)(?P<d>\d{2})"
    r"|(?P<a>\d{2})(?P<t>[-/.])(?P<b>\d{2})(?P=t)(?P<z>\d{4}))(?!\d|[./-]\d)"
)
_NUMBER = re.compile(
    r"(?<![\w.])(?:\+?\d{7,19}|\d{4}(?P<c>[ -])\d{4}(?P=c)\d{4}(?P=c)\d{1,7}|\d{3}-\d{2}-\d{4}"
    r"|(?:\+\d{1,3}[ .-]?)?(?:\(\d{1,5}\)[ .-]?)?\d{1,5}(?:[ .-]\d{2,5}){1,4})(?!\w|\.\d)"
)

_FIRST_DAY = datetime.date(1900, 1, 1).toordinal()
_DAYS = datetime.date(2100, 1, 1).toordinal() - _FIRST_DAY
_CLASSES = ("0123456789", "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ")
_CLASS_OF = {c: kind for kind in _CLASSES for c in kind}


def passes_luhn(digits: str) -> bool:
    """The check digit of payment cards."""
    doubled = (sum(divmod(2 * int(c), 10)) for c in digits[-2::-2])
    return (sum(map(int, digits[-1::-2])) + sum(doubled)) % 10 == 0


def _account_rest(account: str) -> int:
    """Remainder of an international account number; 1 if it is valid."""
    return int("".join(str(int(c, 36)) for c in account[4:] + account[:4])) % 97


def _find_accounts(text: str) -> Iterator[re.Match]:
    """Valid account numbers. Capitals and digits after a number look like more of
    it, so of each candidate the longest valid part that ends at a space counts."""
    at = 0
    while m := _ACCOUNT.search(text, at):
        ends = [m.end(), *(i for i in range(m.end() - 1, m.start(), -1) if text[i] == " ")]
        parts = (_ACCOUNT.fullmatch(text, m.start(), end) for end in ends)
        valid = next((p for p in parts if p and _account_rest(p[0].replace(" ", "")) == 1), None)
        if valid:
            yield valid
        at = valid.end() if valid else m.start() + 1


class Pseudonyms:
    """Replaces personal values in texts under one key."""

    def __init__(self, key: bytes) -> None:
        self.key = key
        self.permuted = lru_cache(1 << 16)(self._permuted)

    def _permuted(self, chars: str, kind: bytes) -> str:
        """Another string with a digit, small or capital letter where this one has it."""
        sets = [_CLASS_OF.get(c, c) for c in chars]
        value = 0
        for c, s in zip(chars, sets, strict=True):
            value = value * len(s) + s.index(c)
        value = permute_secret(value, math.prod(map(len, sets)), self.key, kind)
        out = []
        for s in reversed(sets):
            value, k = divmod(value, len(s))
            out.append(s[k])
        return "".join(reversed(out))

    def _refill(self, shape: str, digits: str) -> str:
        """``shape`` with its digits replaced in order."""
        fresh = iter(digits)
        return "".join(next(fresh) if c in _CLASSES[0] else c for c in shape)

    def _email(self, m: re.Match) -> str:
        return f"{self.permuted(m[1], b'email')}@{m[2]}"

    def _secret(self, m: re.Match) -> str:
        return self.permuted(m[0], b"secret")

    def _account(self, m: re.Match) -> str:
        account = m[0].replace(" ", "")
        body = account[:2] + "00" + self.permuted(account[4:], b"account")
        fresh = iter(f"{body[:2]}{98 - _account_rest(body):02d}{body[4:]}")
        return "".join(c if c == " " else next(fresh) for c in m[0])

    def _address(self, m: re.Match) -> str:
        octets = [int(o) for o in m[0].split(".")]
        if max(octets) > 255:
            return m[0]
        value = permute_secret(int.from_bytes(bytes(octets), "big"), 1 << 32, self.key, b"address")
        return ".".join(map(str, value.to_bytes(4, "big")))

    def _date(self, m: re.Match) -> str:
        """Day and month swap places if only that makes a real date."""
        year = int(m["y"] or m["z"])
        first, second = (int(m["m"]), int(m["d"])) if m["y"] else (int(m["b"]), int(m["a"]))
        swapped = first > 12
        month, day = (second, first) if swapped else (first, second)
        try:
            value = datetime.date(year, month, day).toordinal() - _FIRST_DAY
        except ValueError:
            return m[0]
        if not 0 <= value < _DAYS:
            return m[0]
        new = datetime.date.fromordinal(_FIRST_DAY + permute_secret(value, _DAYS, self.key, b"date"))
        while swapped and new.day <= 12:  # so that it reads as a date of the same order
            value = new.toordinal() - _FIRST_DAY
            new = datetime.date.fromordinal(_FIRST_DAY + permute_secret(value, _DAYS, self.key, b"date"))
        month, day = (new.day, new.month) if swapped else (new.month, new.day)
        sep = m["s"] or m["t"]
        if m["y"]:
            return f"{new.year}{sep}{month:02d}{sep}{day:02d}"
        return f"{day:02d}{sep}{month:02d}{sep}{new.year}"

    def _number(self, m: re.Match) -> str:
        """Cards, phone, identity and account numbers of 7 to 19 digits."""
        country = re.match(r"\+\d{1,3}(?=[ .(-])", m[0])
        head = country[0] if country else ""
        shape = m[0][len(head) :]
        digits = "".join(c for c in shape if c in _CLASSES[0])
        if not 7 <= len(digits) <= 19 or _DATE.fullmatch(m[0]):
            return m[0]
        if len(digits) >= 13 and not head and passes_luhn(digits):
            fresh = digits[0] + self.permuted(digits[1:-1], b"card")
            fresh += next(c for c in _CLASSES[0] if passes_luhn(fresh + c))
        else:
            fresh = self.permuted(digits, b"number")
        return head + self._refill(shape, fresh)

    def replace(self, text: str) -> str:
        """The text with every personal value replaced; one pass per kind, and
        what one pass has put in is not looked at by the next."""
        rules = []
        if "@" in text:
            rules.append((_EMAIL.finditer, self._email))
        if re.search(r"\d{2}", text):
            rules += [
                (_find_accounts, self._account), (_SECRET.finditer, self._secret), (_ADDRESS.finditer, self._address),
                (_DATE.finditer, self._date), (_NUMBER.finditer, self._number),
            ]
        parts = [(text, True)]  # (piece, still open)
        for find, pseudonym in rules:
            out: list[tuple[str, bool]] = []
            for piece, is_open in parts:
                at = 0
                for m in find(piece) if is_open else ():
                    if (new := pseudonym(m)) != m[0]:
                        out += [(piece[at : m.start()], True), (new, False)]
                        at = m.end()
                out.append((piece[at:], is_open))
            parts = out
        return "".join(p for p, _ in parts)


def pseudonymise(docs: DataFrame, key: bytes, column: str = "text") -> DataFrame:
    """``docs`` with the personal values in ``column`` replaced.

    Replaced are e-mail names, international account numbers, keys and tokens of 32
    characters or more that hold a digit, IPv4 addresses, dates from 1900 to 2099, and
    numbers of 7 to 19 digits (cards, phones, identity numbers). What fails its check, such as
    31 February, stays. NULL and empty texts stay as they are, as do all rows and other columns.
    """
    if not 16 <= len(key) <= 64:
        raise ValueError("the key must have 16 to 64 bytes")

    @F.arrow_udf("string")
    def replace(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        names = Pseudonyms(key)
        for texts in batches:
            yield pa.array([t and names.replace(t) for t in texts.to_pylist()], pa.string())

    return docs.withColumn(column, replace(F.col(column)))
