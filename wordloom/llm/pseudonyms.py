"""Pseudonyms for personal data that keep its format.

Card, account and phone numbers, addresses, identifiers and dates found in
texts are replaced by a keyed permutation of all values of the same format: a
Feistel network over the number of such values, walked until it lands inside
the range.  Equal values get equal pseudonyms in every document, different
ones never collide, check digits stay valid, and the key turns them back.
"""

from __future__ import annotations

import datetime
import hashlib
import re
from collections.abc import Callable

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ROUNDS = 8
_FIRST_DAY = datetime.date(1900, 1, 1).toordinal()
_DAYS = datetime.date(2100, 1, 1).toordinal() - _FIRST_DAY

# Countries by the length of their IBANs.
_IBAN_LENGTHS = {
    15: "NO", 16: "BE", 18: "DK FI FK FO GL NL SD", 19: "MK SI", 20: "AT BA EE KZ LT LU MN XK", 21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA", 23: "AE GI IL IQ OM SO TL", 24: "AD CZ ES MD PK RO SA SE SK TN VG",
    25: "AO CV GW LY MZ PT ST", 26: "DZ IR IS TR", 27: "BI CF CG CM DJ FR GA GQ GR IT KM MC MG MR SM TD",
    28: "AL AZ BF BJ BY CI CY DO GT HN HU LB MA ML NE NI PL SN SV TG", 29: "BR EG PS QA UA", 30: "JO KW MU YE",
    31: "MT SC", 32: "LC", 33: "RU"}


def _iban_pattern(length: int, countries: str) -> str:
    """IBANs of ``length`` characters, in one piece or in groups of four."""
    groups, rest = divmod(length - 4, 4)
    last = f"[ ]?[A-Z0-9]{{{rest}}}" if rest else ""
    return f"(?:{countries.replace(' ', '|')})[0-9][0-9](?:[ ]?[A-Z0-9]{{4}}){{{groups}}}{last}"


_IBANS = "|".join(_iban_pattern(length, countries) for length, countries in _IBAN_LENGTHS.items())

# Digits are spelt out, since \d also matches those of other scripts.
_FOUND = re.compile(r"""
    (?P<secret>(?i:\b(?:token|api[_-]?key|secret|password)\b\s*[=:]\s*["']?)(?P<secret_value>[\w/+-]{16,}(?:\.[\w/+-]{16,})*))
  | (?P<email>(?<![\w.+-])(?P<email_local>[A-Za-z0-9][\w.+-]{0,63})@(?:[A-Za-z0-9-]+\.)+[A-Za-z]{2,24}\b)
  | (?P<iban>\b(?=[A-Z]{2}[0-9][0-9])(?:""" + _IBANS + r""")\b)
  | (?P<phone>\+1[ .-]?\(?[0-9]{3}\)?[ .-]?[0-9]{3}[ .-]?[0-9]{4}(?![0-9])
             |\+[2-9][0-9]{9,14}(?![0-9])|\+[2-9](?:[ .-]?\(?[0-9]\)?){7,14}(?![0-9])
             |(?<![\w(])\([0-9]{3}\)[ ]?[0-9]{3}-[0-9]{4}(?![0-9])
             |(?<![\w.+-])(?:1[ .-])?[0-9]{3}[ .-][0-9]{3}[.-][0-9]{4}(?![\w-]|\.[0-9]))
  | (?P<ip>(?<![\w.])[0-9]{1,3}(?:\.[0-9]{1,3}){3}(?!\.?\w))
  | (?P<date>(?<![\w.-])(?:[0-9]{4}-[0-9][0-9]-[0-9][0-9]|[0-9][0-9]\.[0-9][0-9]\.[0-9]{4}|[0-9][0-9]/[0-9][0-9]/[0-9]{4})(?![\w-]))
  | (?P<ssn>(?<![\w-])[0-9]{3}-[0-9][0-9]-[0-9]{4}(?![\w-]))
  | (?P<card>(?<![\w.-])(?:[0-9]{13,19}|[0-9]{4}(?:[ -][0-9]{4}){3}|[0-9]{4}[ -][0-9]{6}[ -][0-9]{5})(?![\w-]))
""", re.X)
# What stands before a phone number's own digits: a country code of one to three digits, or the 1 dialled first in the US.
_COUNTRY = re.compile(r"\+(?:[17]|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|[0-9](?:[ .-]?[0-9]){2})|1[ .-]|")
# Longer secrets are permuted in parts of this length, so that time grows with their length only.
_SECRET_PART = 128
_MAY_HOLD = re.compile(r"[0-9@]|[=:]")


class Permutation:
    """A keyed permutation of ``range(size)`` for every size and ``use``; ``undo`` inverts it."""

    def __init__(self, key: bytes, undo: bool = False):
        self._key, self._undo = hashlib.blake2b(key, digest_size=32).digest(), undo

    def __call__(self, value: int, size: int, use: str) -> int:
        bits = max(1, -(-(size - 1).bit_length() // 2))
        mask, width = (1 << bits) - 1, -(-bits // 8)

        def mixed(half: int, turn: int) -> int:
            data = b"%d:%d:%s:" % (turn, size, use.encode()) + half.to_bytes(width, "little")
            out = hashlib.blake2b(data, key=self._key, digest_size=64).digest()
            while len(out) < width:
                out += hashlib.blake2b(out, key=self._key, digest_size=64).digest()
            return int.from_bytes(out, "little") & mask

        while True:
            left, right = value >> bits, value & mask
            for turn in range(ROUNDS):
                if self._undo:
                    left, right = right ^ mixed(left, ROUNDS - 1 - turn), left
                else:
                    left, right = right, left ^ mixed(right, turn)
            value = left << bits | right
            if value < size:
                return value

    def text(self, value: str, use: str) -> str:
        """Permute ASCII digits among digits and letters among letters; case and the rest stay."""
        kinds = [10 if c in "0123456789" else 26 if c.isascii() and c.isalpha() else 0 for c in value]
        size, number = 1, 0
        for c, radix in zip(value, kinds):
            if radix:
                size, number = size * radix, number * radix + (ord(c.lower()) - (48 if radix == 10 else 97))
        number, out = self(number, size, use), []
        for c, radix in zip(reversed(value), reversed(kinds)):
            if radix:
                number, digit = divmod(number, radix)
                new = chr(digit + (48 if radix == 10 else 97))
                c = new.upper() if c.isupper() else new
            out.append(c)
        return "".join(reversed(out))


def luhn_digit(digits: str) -> str:
    """The check digit that makes ``digits`` followed by it a valid card number."""
    doubled = (int(d) * (2 - i % 2) for i, d in enumerate(reversed(digits)))
    return str(-sum(d - 9 * (d > 9) for d in doubled) % 10)


def _iban_remainder(code: str) -> int:
    return int("".join(str(int(c, 36)) for c in code[4:] + code[:4])) % 97


def _in_place(found: str, characters: str) -> str:
    """``found`` with its letters and digits replaced in order."""
    new = iter(characters)
    return "".join(next(new) if c.isalnum() else c for c in found)


def _card(found: str, permuted: Permutation) -> str:
    digits = re.sub("[ -]", "", found)
    if luhn_digit(digits[:-1]) != digits[-1]:
        return found
    body = permuted.text(digits[:-1], "card")
    return _in_place(found, body + luhn_digit(body))


def _iban(found: str, permuted: Permutation) -> str:
    code = found.replace(" ", "")
    if _iban_remainder(code) != 1:
        return found
    account = permuted.text(code[4:], f"iban {code[:2]}")
    check = 98 - _iban_remainder(f"{code[:2]}00{account}")
    return _in_place(found, f"{code[:2]}{check:02}{account}")


def _phone(found: str, permuted: Permutation) -> str:
    country = _COUNTRY.match(found)[0]
    digits = re.sub(r"\D", "", found[len(country):])
    if not 6 <= len(digits) <= 14:
        return found
    return country + _in_place(found[len(country):], permuted.text(digits, "phone"))


def _secret(value: str, permuted: Permutation) -> str:
    return "".join(permuted.text(value[at:at + _SECRET_PART], f"secret {at}" if at else "secret")
                   for at in range(0, len(value), _SECRET_PART))


def _ip(found: str, permuted: Permutation) -> str:
    parts = [int(p) for p in found.split(".")]
    if max(parts) > 255 or any(len(p) > 1 and p[0] == "0" for p in found.split(".")):
        return found
    return ".".join(map(str, permuted(int.from_bytes(bytes(parts), "big"), 1 << 32, "ip").to_bytes(4, "big")))


def _ssn(found: str, permuted: Permutation) -> str:
    area, group, serial = map(int, found.split("-"))
    if not 0 < area < 900 or area == 666 or not group or not serial:
        return found
    number = ((area - 1 - (area > 666)) * 99 + group - 1) * 9999 + serial - 1
    number, serial = divmod(permuted(number, 898 * 99 * 9999, "ssn"), 9999)
    area, group = divmod(number, 99)
    return f"{area + 1 + (area >= 665):03}-{group + 1:02}-{serial + 1:04}"


def _date(found: str, permuted: Permutation) -> str:
    form = "%Y-%m-%d" if "-" in found else "%d.%m.%Y" if "." in found else "%m/%d/%Y"
    try:
        day = datetime.datetime.strptime(found, form).toordinal() - _FIRST_DAY
    except ValueError:
        return found
    if not 0 <= day < _DAYS:
        return found
    return datetime.date.fromordinal(permuted(day, _DAYS, "date") + _FIRST_DAY).strftime(form)


_KINDS: dict[str, Callable[[str, Permutation], str]] = {
    "card": _card, "iban": _iban, "phone": _phone, "ip": _ip, "ssn": _ssn, "date": _date}


def pseudonymised(text: str | None, permuted: Permutation) -> str | None:
    """``text`` with every valid value replaced; null stays null.

    Replaced are card numbers (valid check digit), IBANs (valid remainder),
    phone numbers, IPv4 addresses, US social security numbers, dates from 1900
    to 2099, the names in mail addresses, and values of 16 characters or more
    given for a token, key, secret or password.  Numbers that fail their check are left alone.
    """
    if not text or not _MAY_HOLD.search(text):
        return text

    def replace(match: re.Match) -> str:
        kind, found = match.lastgroup, match[0]
        if match["email"]:
            name = match["email_local"]
            return permuted.text(name, "email") + found[len(name):]
        if match["secret"]:
            value = match["secret_value"]
            return found[:-len(value)] + _secret(value, permuted)
        return _KINDS[kind](found, permuted)

    return _FOUND.sub(replace, text)


def with_pseudonyms(docs: DataFrame, key: bytes, column: str = "text", undo: bool = False) -> DataFrame:
    """``docs`` with the personal data in ``column`` replaced; ``undo`` restores it with the same key."""
    permuted = Permutation(key, undo)

    @F.pandas_udf("string")
    def replaced(texts: pd.Series) -> pd.Series:
        return texts.map(lambda text: pseudonymised(text, permuted), na_action="ignore")

    return docs.withColumn(column, replaced(F.col(column)))
