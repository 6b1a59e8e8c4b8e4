"""PII formats: how each is detected, validated and permuted within its domain of valid values.

A pseudonym preserves every property that affects parsing, such as length, country and which fields have a single
digit. The same value therefore gets the same pseudonym in every layout, and a pseudonym parses as it was formatted.
"""

import re
import unicodedata
from collections.abc import Callable, Iterable, Sequence
from datetime import date, timedelta
from ipaddress import IPv6Address
from math import prod
from string import ascii_lowercase, digits
from typing import NamedTuple

from scorelake.llm.feistel import FeistelCipher

FIRST_DAY = date(1900, 1, 1)
LAST_DAY = date(2099, 12, 31)
MONTHS = "January February March April May June July August September October November December".split()
# Country codes by IBAN length. IBANs from unlisted countries are tried at every length.
IBAN_COUNTRIES = {
    15: "NO",
    16: "BE",
    18: "DK FI FO GL NL",
    19: "MK SI",
    20: "AT BA EE KZ LT LU XK",
    21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA",
    23: "AE GI IL IQ",
    24: "AD CZ ES MD PK RO SA SE SK TN VG",
    25: "PT",
    26: "IS TR",
    27: "FR GR IT MC MR SM",
    28: "AL AZ BY CY DO GT HU LB PL",
    29: "BR EG QA UA",
    30: "JO KW MU",
    31: "MT",
}
# One- and two-digit calling codes, keyed by the length of a full national number. All other codes have three digits.
CALLING_CODES = {
    8: "45 47 53 65",
    9: "27 31 32 33 34 36 40 41 46 48 51 56 61 66 93 94",
    10: "1 7 20 30 39 44 52 57 58 60 63 64 81 82 84 90 91 92 95 98",
    11: "43 49 54 55 62 86",
}

_IBAN_LENGTHS = {
    country: length
    for length, countries in IBAN_COUNTRIES.items()
    for country in countries.split()
}
_NATIONAL_DIGITS = {
    code: length for length, codes in CALLING_CODES.items() for code in codes.split()
}
_LEAST_NATIONAL_DIGITS = 6
_USUAL_NATIONAL_DIGITS = 9
_MOST_PHONE_DIGITS = 15
_SHORT_MONTHS = [name[:3] for name in MONTHS]
# Non-ASCII letter ranges allowed in email addresses: Latin-1, two extended Latin ranges, Greek and Cyrillic.
_LETTER_BLOCKS = (
    (0xC0, 0xFF),
    (0x100, 0x24F),
    (0x1E00, 0x1EFF),
    (0x388, 0x3CE),
    (0x400, 0x45F),
)


def _get_cased_letters(first: int, last: int) -> str:
    """Return the lowercase letters in a code point range that map one-to-one to an uppercase letter in that range."""
    block = set(map(chr, range(first, last + 1)))
    lowercase = (
        char
        for char in block
        if unicodedata.category(char) == "Ll" and char.upper() in block - {char}
    )
    return "".join(sorted(char for char in lowercase if char.upper().lower() == char))


# Email address characters are permuted within these alphabets; all other characters are left unchanged.
_ALPHABETS = (
    digits,
    ascii_lowercase,
    *(_get_cased_letters(*block) for block in _LETTER_BLOCKS),
)
_ALPHABET_BY_CHAR = {
    char: alphabet for alphabet in _ALPHABETS for char in alphabet + alphabet.upper()
}


def _extract_digits(value: str) -> str:
    return "".join(filter(str.isdigit, value))


def _replace_digits(value: str, new_digits: Iterable[str]) -> str:
    """Replace the digits of ``value`` with ``new_digits``, preserving all other characters."""
    replacements = iter(new_digits)
    return "".join(next(replacements) if char.isdigit() else char for char in value)


def _permute_digits(
    number: str,
    cipher: FeistelCipher,
    tweak: str,
    is_valid: Callable[[str], bool] = bool,
) -> str:
    width = len(number)
    return f"{cipher.permute(int(number), 10**width, tweak, lambda value: is_valid(f'{value:0{width}}')):0{width}}"


def _permute_mixed_radix(
    items: Sequence, domains: Sequence[Sequence], cipher: FeistelCipher, tweak: str
) -> list:
    """Permute ``items`` as a single mixed-radix number, so that each item stays within its entry in ``domains``."""
    number = 0
    for item, domain in zip(items, domains):
        number = number * len(domain) + domain.index(item)
    number = cipher.permute(
        number, prod(map(len, domains)), f"{tweak} {[domain[0] for domain in domains]}"
    )
    permuted = []
    for domain in reversed(domains):
        number, index = divmod(number, len(domain))
        permuted.append(domain[index])
    return permuted[::-1]


def _luhn_check_digit(number: str) -> str:
    doubled = (
        int(digit) * (2 - position % 2)
        for position, digit in enumerate(reversed(number))
    )
    return str(-sum(value // 10 + value % 10 for value in doubled) % 10)


def _pseudonymize_card(value: str, cipher: FeistelCipher) -> str | None:
    """Permute a card number, preserving the first digit (industry identifier) and recomputing the Luhn check digit."""
    number = _extract_digits(value)
    if _luhn_check_digit(number[:-1]) != number[-1]:
        return None
    payload = number[0] + _permute_digits(number[1:-1], cipher, f"card {number[0]}")
    return _replace_digits(value, payload + _luhn_check_digit(payload))


def _pseudonymize_iban(value: str, cipher: FeistelCipher) -> str | None:
    """Permute an IBAN, preserving the country code and letters and recomputing the check digits."""

    def compute_check_digits(iban: str) -> str:
        rearranged = iban[4:].replace(" ", "") + iban[:2] + "00"
        return f"{98 - int(''.join(str(int(char, 36)) for char in rearranged)) % 97:02}"

    length = len(value.replace(" ", ""))
    if (
        _IBAN_LENGTHS.get(value[:2], length) != length
        or compute_check_digits(value) != value[2:4]
        or not _extract_digits(value[4:])
    ):
        return None
    permuted = value[:4] + _replace_digits(
        value[4:],
        _permute_digits(_extract_digits(value[4:]), cipher, f"iban {value[:2]}"),
    )
    return permuted[:2] + compute_check_digits(permuted) + permuted[4:]


def _pseudonymize_ssn(value: str, cipher: FeistelCipher) -> str | None:
    def is_valid_ssn(number: str) -> bool:
        return (
            "000" < number[:3] < "900"
            and number[:3] != "666"
            and number[3:5] != "00"
            and number[5:] != "0000"
        )

    number = _extract_digits(value)
    return (
        _replace_digits(value, _permute_digits(number, cipher, "ssn", is_valid_ssn))
        if is_valid_ssn(number)
        else None
    )


def _pseudonymize_north_american_phone(value: str, cipher: FeistelCipher) -> str:
    number = _extract_digits(value)
    return _replace_digits(
        value, number[:-10] + _permute_digits(number[-10:], cipher, "phone")
    )


def _pseudonymize_international_phone(value: str, cipher: FeistelCipher) -> str | None:
    """Permute a phone number, preserving the calling code. Reject a complete number with an extra digit group."""
    number = _extract_digits(value)
    code = next(
        (number[:size] for size in (1, 2) if number[:size] in _NATIONAL_DIGITS),
        number[:3],
    )
    national = number[len(code) :]
    before_last_group = _extract_digits(value.rstrip(digits))[len(code) :]
    has_extra_group = len(before_last_group) >= _NATIONAL_DIGITS.get(
        code, _USUAL_NATIONAL_DIGITS
    )
    if (
        has_extra_group
        or len(national) < _LEAST_NATIONAL_DIGITS
        or len(number) > _MOST_PHONE_DIGITS
    ):
        return None
    return _replace_digits(value, code + _permute_digits(national, cipher, "phone"))


def _pseudonymize_ipv4(value: str, cipher: FeistelCipher) -> str | None:
    octets = value.split(".")
    if any(int(octet) > 255 or octet != str(int(octet)) for octet in octets):
        return None
    domains = [
        (range(10), range(10, 100), range(100, 256))[len(octet) - 1] for octet in octets
    ]
    return ".".join(
        map(str, _permute_mixed_radix(list(map(int, octets)), domains, cipher, "ipv4"))
    )


def _pseudonymize_ipv6(value: str, cipher: FeistelCipher) -> str | None:
    """Permute the nonzero groups after the first, preserving whether any has a hex letter, which determines case."""

    def has_letter(groups: list[int]) -> bool:
        return not all(f"{group:x}".isdigit() for group in groups)

    try:
        groups = [
            int(group, 16)
            for group in IPv6Address(value).exploded.split(":")[1:]
            if group != "0000"
        ]
    except ValueError:
        return None
    if not groups:
        return None
    domains = [
        range(16 ** (width - 1), 16**width)
        for width in (len(f"{group:x}") for group in groups)
    ]
    permuted = _permute_mixed_radix(groups, domains, cipher, "ipv6")
    while has_letter(permuted) != has_letter(groups):
        permuted = _permute_mixed_radix(permuted, domains, cipher, "ipv6")
    replacements = (
        format(group, "X" if value[4:].isupper() else "x") for group in permuted
    )
    return value[:4] + re.sub("[^0:][^:]*", lambda _: next(replacements), value[4:])


def _permute_date(original: date, cipher: FeistelCipher) -> date:
    def get_layout(value: date) -> tuple[bool, ...]:
        return (
            value.day < 10,
            value.day <= len(MONTHS),
            value.month < 10,
            MONTHS[value.month - 1] in _SHORT_MONTHS,
        )

    def has_same_layout(day_offset: int) -> bool:
        return get_layout(FIRST_DAY + timedelta(day_offset)) == get_layout(original)

    n_days = (LAST_DAY - FIRST_DAY).days + 1
    return FIRST_DAY + timedelta(
        cipher.permute((original - FIRST_DAY).days, n_days, "date", has_same_layout)
    )


def _make_date_rule(*orders: str) -> Callable[[str, FeistelCipher], str | None]:
    """Build a rule that pseudonymizes a date using the first year/month/day order in ``orders`` that is valid."""

    def rule(value: str, cipher: FeistelCipher) -> str | None:
        return next(
            filter(
                None, (_pseudonymize_date(value, order, cipher) for order in orders)
            ),
            None,
        )

    return rule


def _pseudonymize_date(value: str, order: str, cipher: FeistelCipher) -> str | None:
    year, month, day = (
        re.findall(r"\w+", value)[order.index(field_code)] for field_code in "ymd"
    )
    try:
        parsed = date(
            int(year),
            int(month) if month.isdigit() else _SHORT_MONTHS.index(month[:3]) + 1,
            int(day),
        )
    except ValueError:
        return None
    if not FIRST_DAY <= parsed <= LAST_DAY:
        return None
    permuted = _permute_date(parsed, cipher)
    month_name = (MONTHS if month in MONTHS else _SHORT_MONTHS)[permuted.month - 1]
    fields = (
        str(permuted.year),
        f"{permuted.month:0{len(month)}}" if month.isdigit() else month_name,
        f"{permuted.day:0{len(day)}}",
    )
    replacements = (fields["ymd".index(field_code)] for field_code in order)
    return re.sub(r"\w+", lambda _: next(replacements), value)


def _pseudonymize_email(value: str, cipher: FeistelCipher) -> str:
    """Permute an email address case-insensitively, preserving the top-level domain and the case at each position."""
    prefix, _, tld = value.rpartition(".")
    lowercase = [char.lower() if char in _ALPHABET_BY_CHAR else char for char in prefix]
    alphabets = [_ALPHABET_BY_CHAR.get(char, char) for char in prefix]
    chars = zip(
        _permute_mixed_radix(lowercase, alphabets, cipher, "email"), lowercase, prefix
    )
    return f"{''.join(new if lower == original else new.upper() for new, lower, original in chars)}.{tld}"


class PiiFormat(NamedTuple):
    """A PII format: ``body`` matches the value and ``end`` the text after it. ``rule`` returns None if invalid."""

    kind: str
    body: re.Pattern
    end: re.Pattern
    rule: Callable[[str, FeistelCipher], str | None]


def _make_numeric_format(
    kind: str,
    pattern: str,
    rule: Callable[[str, FeistelCipher], str | None],
    separators: str = ".-",
) -> PiiFormat:
    """Build a format whose matches cannot adjoin a letter or digit, or be joined to a number by ``separators``."""
    body = re.compile(
        rf"(?<![0-9A-Za-z])(?<![0-9][{separators}])(?:{pattern})", re.ASCII
    )
    return PiiFormat(
        kind,
        body,
        re.compile(rf"(?![0-9A-Za-z])(?![{separators}][0-9])|T[0-9][0-9]:"),
        rule,
    )


_LETTERS = "A-Za-z" + "".join(
    f"{chr(first)}-{chr(last)}" for first, last in _LETTER_BLOCKS
)
_LOCAL_PART_CHARS = f"[{_LETTERS}0-9._%+-]"
_EMAIL_PATTERN = rf"(?<!{_LOCAL_PART_CHARS}){_LOCAL_PART_CHARS}{{1,254}}+@(?:[{_LETTERS}0-9-]{{1,63}}\.){{1,8}}[{_LETTERS}]{{2,24}}"
_MONTH_PATTERN = rf"(?:{'|'.join(MONTHS)}|(?:{'|'.join(_SHORT_MONTHS)})\.?)"
_NO_LEADING_YEAR_PATTERN = r"(?!(?:19|20)\d\d(?:[ -]\d{4}){4})"
# Order matters: the first format with a valid match determines the kind.
PII_FORMATS = (
    PiiFormat("email", re.compile(_EMAIL_PATTERN), re.compile(""), _pseudonymize_email),
    _make_numeric_format(
        "iban",
        r"[A-Z]{2}\d\d(?:[A-Z0-9]{11,30}|(?: [A-Z0-9]{4}){2,7}(?: [A-Z0-9]{1,3})?)",
        _pseudonymize_iban,
    ),
    _make_numeric_format(
        "date", r"\d{4}(?:-\d\d?-|/\d\d?/)\d\d?", _make_date_rule("ymd")
    ),
    _make_numeric_format(
        "date", r"\d\d?/\d\d?/\d{4}", _make_date_rule("mdy", "dmy"), "."
    ),
    _make_numeric_format(
        "date", r"\d\d?\.\d\d?\.\d{4}", _make_date_rule("dmy", "mdy"), "."
    ),
    _make_numeric_format("date", r"\d\d?-\d\d?-\d{4}", _make_date_rule("dmy", "mdy")),
    _make_numeric_format(
        "date", rf"{_MONTH_PATTERN} \d\d?,? \d{{4}}", _make_date_rule("mdy"), "."
    ),
    _make_numeric_format(
        "date",
        rf"\d\d?(?:\.? {_MONTH_PATTERN},? |-{_MONTH_PATTERN}-)\d{{4}}",
        _make_date_rule("dmy"),
        ".",
    ),
    _make_numeric_format(
        "ip_address", r"\d{1,3}(?:\.\d{1,3}){3}", _pseudonymize_ipv4, "."
    ),
    _make_numeric_format(
        "ip_address",
        r"[23Ff][0-9A-Fa-f]{3}(?::[0-9A-Fa-f]{0,4}){2,7}",
        _pseudonymize_ipv6,
        ".",
    ),
    _make_numeric_format("social_security", r"\d{3}-\d\d-\d{4}", _pseudonymize_ssn),
    _make_numeric_format(
        "phone",
        r"(?:\+?1[ .-]|\+1)?(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}",
        _pseudonymize_north_american_phone,
    ),
    _make_numeric_format(
        "phone", r"\+(?:\d[ -]?){7,14}\d", _pseudonymize_international_phone
    ),
    _make_numeric_format(
        "card",
        rf"\d{{13,19}}|{_NO_LEADING_YEAR_PATTERN}\d{{4}}(?:[ -]\d{{4}}){{3}}",
        _pseudonymize_card,
    ),
    _make_numeric_format("card", r"\d{4}[ -]\d{6}[ -]\d{4,5}", _pseudonymize_card),
)
# Finds the next candidate match of any format. The first-character lookahead skips numeric formats at most positions.
PII_PATTERN = re.compile(
    f"{_EMAIL_PATTERN}|(?=[0-9A-Zf+(])(?:{'|'.join(fmt.body.pattern for fmt in PII_FORMATS[1:])})",
    re.ASCII,
)
