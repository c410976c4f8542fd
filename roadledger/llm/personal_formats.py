"""PII formats: detection patterns, validation and format-preserving permutation.

Each format's ``rewrite`` returns a valid pseudonym in the same format, or None if the match fails
validation. It permutes the normalized value, so a card number gets the same pseudonym with or
without spaces, and a date gets the same pseudonym regardless of field order.
"""

from __future__ import annotations

import datetime
import re
from collections.abc import Callable, Iterable
from string import ascii_lowercase, ascii_uppercase, digits
from typing import NamedTuple

from roadledger.llm.feistel import FeistelCipher

FIRST_DAY = datetime.date(1900, 1, 1)
LAST_DAY = datetime.date(2099, 12, 31)
MONTHS = (
    "January February March April May June July August September October November December"
).split()
# IPv4 octet values with one, two and three digits.
OCTET_RANGES = (range(10), range(10, 100), range(100, 256))
# Valid area, group and serial numbers for US Social Security numbers.
SSN_FIELDS = (
    [area for area in range(1, 900) if area != 666],
    range(1, 100),
    range(1, 10_000),
)

# Match only complete numbers, never part of a word, a decimal or a longer identifier.
_LEFT_BOUNDARY = r"(?<![0-9A-Za-z_])(?<![0-9][./-])"
_RIGHT_BOUNDARY = r"(?:(?![0-9A-Za-z_])(?![./-][0-9])|(?=T\d\d:))"
_MONTH_PATTERN = f"(?P<month>{'|'.join(MONTHS)})"


class PiiFormat(NamedTuple):
    kind: str
    pattern: re.Pattern
    rewrite: Callable[[re.Match, FeistelCipher], str | None]


def _rewrite_email(found: re.Match, cipher: FeistelCipher) -> str:
    """Permute ASCII letters and digits, preserving other characters and the top-level domain."""
    name = found["name"]
    symbols = re.findall("[0-9a-z]", name.encode().lower().decode())
    permuted = cipher.permute_each(symbols, _get_alphabets(symbols), "email")
    return _replace_alphanumerics(name, permuted) + found["top"]


def _rewrite_iban(found: re.Match, cipher: FeistelCipher) -> str | None:
    """Permute the account number, preserving the country code and recomputing the check digits."""
    iban = found[0].replace(" ", "")
    country, account = iban[:2], iban[4:]

    def compute_check_digits(account: str) -> str:
        number = int(
            "".join(str(int(symbol, 36)) for symbol in f"{account}{country}00")
        )
        return f"{98 - number % 97:02d}"

    if len(account) < 11 or iban[2:4] != compute_check_digits(account):
        return None
    account = "".join(
        cipher.permute_each(account, _get_alphabets(account), f"iban {country}")
    )
    return _replace_alphanumerics(
        found[0], country + compute_check_digits(account) + account
    )


def _rewrite_card(found: re.Match, cipher: FeistelCipher) -> str | None:
    """Permute a card number, preserving the first (network) digit and recomputing the checksum."""
    number = re.sub("[ -]", "", found[0])

    def compute_luhn_digit(payload: str) -> str:
        weighted = (
            int(digit) * (2 - i % 2) for i, digit in enumerate(reversed(payload))
        )
        return str(-sum(sum(divmod(product, 10)) for product in weighted) % 10)

    if number[-1] != compute_luhn_digit(number[:-1]):
        return None
    payload = number[0] + _permute_digits(number[1:-1], cipher, f"card {number[0]}")
    return _replace_alphanumerics(found[0], payload + compute_luhn_digit(payload))


def _rewrite_phone(found: re.Match, cipher: FeistelCipher) -> str | None:
    """Permute a phone number, preserving the country code (only its first digit if undelimited)."""
    number = re.sub("[^0-9]", "", found["number"])
    if not 7 <= len(number) <= 14:
        return None
    prefix = found[0].removesuffix(found["number"])
    return prefix + _replace_alphanumerics(
        found["number"], _permute_digits(number, cipher, "phone")
    )


def _rewrite_ssn(found: re.Match, cipher: FeistelCipher) -> str | None:
    fields = list(map(int, found[0].split("-")))
    if not all(
        value in valid_values for value, valid_values in zip(fields, SSN_FIELDS)
    ):
        return None
    return "{:03d}-{:02d}-{:04d}".format(
        *cipher.permute_each(fields, SSN_FIELDS, "ssn")
    )


def _rewrite_ip_address(found: re.Match, cipher: FeistelCipher) -> str | None:
    """Permute an IPv4 address, preserving the number of digits in each octet."""
    parts = found[0].split(".")
    octets = list(map(int, parts))
    alphabets = [OCTET_RANGES[len(octet) - 1] for octet in parts]
    if not all(octet in alphabet for octet, alphabet in zip(octets, alphabets)):
        return None
    return ".".join(map(str, cipher.permute_each(octets, alphabets, "ip address")))


def _rewrite_date(found: re.Match, cipher: FeistelCipher) -> str | None:
    """Permute to a valid date, zero-padded if the original month and day both have two digits."""
    has_month_name = found["month"] in MONTHS
    month = MONTHS.index(found["month"]) + 1 if has_month_name else int(found["month"])
    try:
        date = datetime.date(int(found["year"]), month, int(found["day"]))
    except ValueError:
        return None
    if not FIRST_DAY <= date <= LAST_DAY:
        return None
    day_offset = cipher.permute(
        (date - FIRST_DAY).days, (LAST_DAY - FIRST_DAY).days + 1, "date"
    )
    date = FIRST_DAY + datetime.timedelta(day_offset)
    width = 1 if has_month_name else min(len(found["month"]), len(found["day"]))
    formatted = {
        name: str(getattr(date, name)).zfill(width) for name in found.groupdict()
    }
    if has_month_name:
        formatted["month"] = MONTHS[date.month - 1]
    fields = iter(formatted.values())
    return re.sub("[0-9A-Za-z]+", lambda _: next(fields), found[0])


def _get_alphabets(symbols: Iterable[str]) -> list[str]:
    alphabets = (digits, ascii_lowercase, ascii_uppercase)
    return [
        next(alphabet for alphabet in alphabets if symbol in alphabet)
        for symbol in symbols
    ]


def _permute_digits(number: str, cipher: FeistelCipher, tweak: str) -> str:
    return "".join(cipher.permute_each(number, _get_alphabets(number), tweak))


def _replace_alphanumerics(text: str, symbols: Iterable[str]) -> str:
    """Replace the ASCII letters and digits in ``text`` with ``symbols``, preserving case."""
    symbols = iter(symbols)
    return re.sub(
        "[0-9A-Za-z]",
        lambda match: next(symbols).upper() if match[0].isupper() else next(symbols),
        text,
    )


def _make_numeric_format(kind: str, pattern: str, rewrite: Callable) -> PiiFormat:
    return PiiFormat(
        kind,
        re.compile(f"{_LEFT_BOUNDARY}(?:{pattern}){_RIGHT_BOUNDARY}", re.ASCII),
        rewrite,
    )


EMAIL_FORMAT = PiiFormat(
    "email",
    re.compile(
        r"(?<![\w%+-])(?P<name>[\w%+-][\w.%+-]{0,63}@(?:[\w-]{1,63}\.){1,8})(?P<top>[A-Za-z]{2,24})"
    ),
    _rewrite_email,
)
# When matches overlap, the format listed first takes priority.
PII_FORMATS = (
    EMAIL_FORMAT,
    _make_numeric_format(
        "iban",
        r"[A-Z]{2}\d\d(?:[A-Z\d]{11,30}|(?: [A-Z\d]{4}){2,7}(?: \d{1,3})?)",
        _rewrite_iban,
    ),
    _make_numeric_format("phone", r"\+\d(?P<number>\d{7,14})", _rewrite_phone),
    _make_numeric_format(
        "phone",
        r"(?:\+?1[ .-]?)?(?P<number>(?:\(\d{3}\) ?|\d{3}[.-])\d{3}[.-]\d{4})",
        _rewrite_phone,
    ),
    _make_numeric_format(
        "phone",
        r"\+\d{1,3}[ -](?P<number>\(?\d{1,4}\)?(?:[ -]?\d{2,4}){2,4})",
        _rewrite_phone,
    ),
    _make_numeric_format(
        "card",
        r"\d{13,19}|\d{4}([ -])\d{4}\1\d{4}\1\d{4}|\d{4}([ -])\d{6}\2\d{4,5}",
        _rewrite_card,
    ),
    _make_numeric_format("ssn", r"\d{3}-\d\d-\d{4}", _rewrite_ssn),
    _make_numeric_format("ip_address", r"\d{1,3}(?:\.\d{1,3}){3}", _rewrite_ip_address),
    _make_numeric_format(
        "date", r"(?P<year>\d{4})-(?P<month>\d\d)-(?P<day>\d\d)", _rewrite_date
    ),
    _make_numeric_format(
        "date", r"(?P<month>\d\d?)/(?P<day>\d\d?)/(?P<year>\d{4})", _rewrite_date
    ),
    _make_numeric_format(
        "date", r"(?P<day>\d\d?)\.(?P<month>\d\d?)\.(?P<year>\d{4})", _rewrite_date
    ),
    _make_numeric_format(
        "date", rf"{_MONTH_PATTERN} (?P<day>[1-9]\d?), (?P<year>\d{{4}})", _rewrite_date
    ),
    _make_numeric_format(
        "date", rf"(?P<day>[1-9]\d?) {_MONTH_PATTERN} (?P<year>\d{{4}})", _rewrite_date
    ),
)
