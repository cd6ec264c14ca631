"""PII formats, each defined by a regex pattern, a validation rule and an encoding of its valid values.

A format parses a match into mixed-radix *digits* and renders any such digits as another valid value
with the same layout. Check digits are excluded from the encoding and recomputed on write.
"""

import string
from collections.abc import Callable
from datetime import date
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

from clubstats.llm.documents import let

# Inclusive code point ranges of the Latin-1, Latin Extended-A, Greek, Russian and other Cyrillic letters.
_LETTER_RANGES = (
    (0xE0, 0xFE),
    (0x100, 0x17F),
    (0x3AC, 0x3CE),
    (0x430, 0x44F),
    (0x450, 0x45F),
)
# Replacement preserves a character's alphabet and case, so each letter must have exactly two case forms.
ALPHABETS = (
    string.digits,
    string.ascii_lowercase,
    *(
        "".join(
            char
            for char in map(chr, range(first, last + 1))
            if char.upper().lower() == char != char.upper()
        )
        for first, last in _LETTER_RANGES
    ),
)
_LETTER = "A-Za-zÀ-ÖØ-öø-ɏΆΈ-ώЀ-ӿḀ-ỿ"
OTHER_LETTER = rf"[\p{{L}}&&[^{_LETTER}]]"

# Dates from 1900 to 2099 are permuted: 73,049 days, which is 17 times 4,297.
MIN_DATE = date(1900, 1, 1)
DAY_RADICES = (17, 4297)
_MONTH = "(?:January|February|March|April|May|June|July|August|September|October|November|December)"
_SHORT_MONTH = "(?:Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec)"
_ABOVE_TWELVE = r"(?:1[3-9]|[23]\d)"
# Maps each date regex to its Spark datetime pattern; the first match wins. Dates with slashes or dashes are
# therefore parsed month-first, unless the first number is too large to be a month.
DATE_LAYOUTS = {
    r"\d{4}-\d\d-\d\d": "yyyy-MM-dd",
    r"\d{4}/\d\d/\d\d": "yyyy/MM/dd",
    r"\d\d\.\d\d\.\d{4}": "dd.MM.yyyy",
    r"\d\d?\.\d\d?\.\d{4}": "d.M.yyyy",
    rf"{_ABOVE_TWELVE}/\d\d/\d{{4}}": "dd/MM/yyyy",
    rf"{_ABOVE_TWELVE}/\d/\d{{4}}": "d/M/yyyy",
    r"\d\d/\d\d/\d{4}": "MM/dd/yyyy",
    r"\d\d?/\d\d?/\d{4}": "M/d/yyyy",
    rf"{_ABOVE_TWELVE}-\d\d-\d{{4}}": "dd-MM-yyyy",
    r"\d\d-\d\d-\d{4}": "MM-dd-yyyy",
    rf"{_MONTH} \d\d?, \d{{4}}": "MMMM d, yyyy",
    rf"\d\d? {_MONTH} \d{{4}}": "d MMMM yyyy",
    rf"{_SHORT_MONTH} \d\d?, \d{{4}}": "MMM d, yyyy",
    rf"\d\d? {_SHORT_MONTH} \d{{4}}": "d MMM yyyy",
}
# Number of leading card digits to preserve. They identify the card network, not the cardholder.
NETWORK_DIGITS = 2
# Countries whose IBANs end in a full group of four, keyed by length. Only the length shows where these IBANs end.
WHOLE_GROUP_IBANS = {
    16: "BE",
    20: "AT|BA|EE|KZ|LT|LU|MN|XK",
    24: "AD|CZ|ES|MD|PK|RO|SA|SE|SK|TN|VG",
    28: "AL|AZ|BY|CY|DO|GT|HN|HU|LB|NI|PL|SV",
    32: "LC",
}
# Only this many trailing digits are replaced, so a phone number maps consistently with or without its country code.
PHONE_DIGITS = 10


class PiiFormat(NamedTuple):
    """``read(match)`` returns an array of (digit, radix), or null if invalid; ``write(match, digits)`` returns a string."""

    kind: str
    pattern: str
    read: Callable[[Column], Column]
    write: Callable[[Column, Column], Column]


def _digit_struct(value: Column, radix: Column | int) -> Column:
    return F.struct(
        value.cast("long").alias("digit"), F.lit(radix).cast("long").alias("radix")
    )


def _get_alphabet(char: Column) -> Column:
    """Return the alphabet containing a lower-case character, or the character itself if there is none."""
    return F.coalesce(
        *(F.when(F.lit(alphabet).contains(char), alphabet) for alphabet in ALPHABETS),
        char,
    )


def _read_characters(text: Column) -> Column:
    def read_char(char: Column) -> Column:
        def to_digit(alphabet: Column) -> Column:
            return _digit_struct(
                F.position(char, alphabet) - 1,
                F.when(alphabet == char, 1).otherwise(F.length(alphabet)),
            )

        return let(_get_alphabet(char), to_digit)

    return F.transform(F.split(text, ""), lambda char: let(F.lower(char), read_char))


def _write_characters(text: Column, digits: Column) -> Column:
    def write_char(char: Column, digit: Column) -> Column:
        alphabet = _get_alphabet(F.lower(char))
        new_char = alphabet.substr(digit.cast("int") + 1, F.lit(1))
        return (
            F.when(alphabet == F.lower(char), char)
            .when(alphabet.contains(char), new_char)
            .otherwise(F.upper(new_char))
        )

    return F.array_join(F.zip_with(F.split(text, ""), digits, write_char), "")


def _strip_separators(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9A-Z]", "")


def _restore_separators(match: Column, compact: Column) -> Column:
    """Insert the separators from ``match`` into ``compact`` at their original positions."""
    separators = F.split(match, "[0-9A-Z]")
    return F.array_join(
        F.zip_with(
            separators,
            F.split(compact, ""),
            lambda sep, char: F.concat_ws("", sep, char),
        ),
        "",
    )


def _drop_last_chars(text: Column, count: int) -> Column:
    return F.left(text, F.length(text) - count)


def _append_luhn_digit(body: Column) -> Column:
    def weight_digit(digit: Column, index: Column) -> Column:
        return (
            F.when(index % 2 == 0, F.translate(digit, "0123456789", "0246813579"))
            .otherwise(digit)
            .cast("int")
        )

    total = F.aggregate(
        F.transform(F.split(F.reverse(body), ""), weight_digit),
        F.lit(0),
        lambda acc, x: acc + x,
    )
    return F.concat(body, F.pmod(-total, F.lit(10)).cast("string"))


def _read_card(match: Column) -> Column:
    body = _drop_last_chars(_strip_separators(match), 1)
    account = F.substr(body, F.lit(NETWORK_DIGITS + 1))
    return F.when(
        let(body, _append_luhn_digit) == _strip_separators(match),
        _read_characters(account),
    )


def _write_card(match: Column, digits: Column) -> Column:
    body = F.concat(match.substr(1, NETWORK_DIGITS), F.array_join(digits, ""))
    return _restore_separators(match, let(body, _append_luhn_digit))


def _build_iban(country: Column, account: Column) -> Column:
    def update_mod97(acc: Column, char: Column) -> Column:
        return F.concat(acc.cast("string"), F.conv(char, 36, 10)).cast("int") % 97

    remainder = F.aggregate(
        F.split(F.concat(account, country, F.lit("00")), ""), F.lit(0), update_mod97
    )
    return F.format_string("%s%02d%s", country, 98 - remainder, account)


def _iban_account(match: Column) -> Column:
    return F.substr(_strip_separators(match), F.lit(5))


def _read_iban(match: Column) -> Column:
    return F.when(
        _build_iban(match.substr(1, 2), _iban_account(match))
        == _strip_separators(match),
        _read_characters(_iban_account(match)),
    )


def _write_iban(match: Column, digits: Column) -> Column:
    account = _write_characters(_iban_account(match), digits)
    return _restore_separators(
        match,
        let(account, lambda new_account: _build_iban(match.substr(1, 2), new_account)),
    )


def _read_phone(match: Column) -> Column:
    number = _strip_separators(match)
    return F.when(
        F.length(number).between(8, 15),
        _read_characters(F.right(number, F.lit(PHONE_DIGITS))),
    )


def _write_phone(match: Column, digits: Column) -> Column:
    return _restore_separators(
        match,
        F.concat(
            _drop_last_chars(_strip_separators(match), PHONE_DIGITS),
            F.array_join(digits, ""),
        ),
    )


def _read_ssn(match: Column) -> Column:
    """Parse an SSN, returning null if any part is zero or the area number is never issued (666, 900 to 999)."""
    area, group, serial = (
        F.split_part(match, F.lit("-"), F.lit(part)).try_cast("int")
        for part in (1, 2, 3)
    )
    is_valid = area.between(1, 899) & (area != 666) & (group > 0) & (serial > 0)
    area_index = area - F.when(area > 666, 2).otherwise(1)
    return F.when(
        is_valid,
        F.array(
            _digit_struct(area_index, 898),
            _digit_struct(group - 1, 99),
            _digit_struct(serial - 1, 9999),
        ),
    )


def _write_ssn(match: Column, digits: Column) -> Column:
    area = digits[0] + F.when(digits[0] >= 665, 2).otherwise(1)
    return _restore_separators(
        match, F.format_string("%03d%02d%04d", area, digits[1] + 1, digits[2] + 1)
    )


def _min_octet_value(octet: Column) -> Column:
    return F.get(F.lit([0, 10, 100]), F.length(octet) - 1)


def _read_ip_address(match: Column) -> Column:
    """Parse an IPv4 address, encoding each octet so that its replacement has the same length."""

    def read_octet(octet: Column) -> Column:
        return _digit_struct(
            octet.try_cast("int") - _min_octet_value(octet),
            F.get(F.lit([10, 90, 156]), F.length(octet) - 1),
        )

    return let(F.transform(F.split(match, r"\."), read_octet), _digits_in_range_or_null)


def _write_ip_address(match: Column, digits: Column) -> Column:
    return F.array_join(
        F.zip_with(
            F.split(match, r"\."),
            digits,
            lambda octet, digit: digit + _min_octet_value(octet),
        ),
        ".",
    )


def _map_date_layout(match: Column, func: Callable[[str], Column]) -> Column:
    return F.coalesce(
        *(
            F.when(match.rlike(f"^{pattern}$"), func(layout))
            for pattern, layout in DATE_LAYOUTS.items()
        )
    )


def _read_date(match: Column) -> Column:
    def to_digits(days: Column) -> Column:
        high_radix, low_radix = DAY_RADICES
        return _digits_in_range_or_null(
            F.array(
                _digit_struct(F.floor(days / low_radix), high_radix),
                _digit_struct(days % low_radix, low_radix),
            )
        )

    return let(
        F.date_diff(
            _map_date_layout(match, lambda layout: F.try_to_date(match, layout)),
            F.lit(MIN_DATE),
        ),
        to_digits,
    )


def _write_date(match: Column, digits: Column) -> Column:
    """Format a date in the layout of ``match``, swapping day and month if a leading day would be parsed as the month."""
    new_date = F.date_add(
        F.lit(MIN_DATE), (digits[0] * DAY_RADICES[1] + digits[1]).cast("int")
    )
    is_ambiguous = match.rlike(f"^{_ABOVE_TWELVE}[/-]") & (F.day(new_date) <= 12)

    def disambiguate(formatted: Column) -> Column:
        return F.when(
            is_ambiguous, F.regexp_replace(formatted, r"^(\d+)(\D)(\d+)", "$3$2$1")
        ).otherwise(formatted)

    return let(
        _map_date_layout(match, lambda layout: F.date_format(new_date, layout)),
        disambiguate,
    )


def _digits_in_range_or_null(digits: Column) -> Column:
    return F.when(
        F.forall(digits, lambda x: (x["digit"] >= 0) & (x["digit"] < x["radix"])),
        digits,
    )


def _strip_tld(match: Column) -> Column:
    """Return an email address without its top-level domain, which is never replaced."""
    return F.regexp_replace(match, r"[^.]+$", "")


def _read_email(match: Column) -> Column:
    return _read_characters(_strip_tld(match))


def _write_email(match: Column, digits: Column) -> Column:
    return F.concat(
        _write_characters(_strip_tld(match), digits), F.substring_index(match, ".", -1)
    )


_ANY_DOMAIN = r"(?:[\p{L}\d-]{1,63}+\.){1,8}\p{L}{2,24}"
# Other scripts may be written without spaces, so they only count as part of an address when adjacent to the "@".
_EMAIL = (
    rf"(?<![{_LETTER}_])[{_LETTER}\d_][{_LETTER}\d_.+%'-]{{0,63}}+@"
    rf"(?:(?:[{_LETTER}\d-]{{1,63}}+\.){{1,8}}[{_LETTER}]{{2,24}}|{_ANY_DOMAIN})"
    rf"|(?<!\p{{L}})[\p{{L}}\d_][\p{{L}}\d_.+%'-]{{0,63}}+(?<={OTHER_LETTER})@{_ANY_DOMAIN}"
)
_IBAN = (
    "".join(
        rf"(?:{country_codes})\d\d(?: [A-Z\d]{{4}}){{{length // 4 - 1}}}|"
        for length, country_codes in WHOLE_GROUP_IBANS.items()
    )
    + r"[A-Z]{2}\d\d(?:[A-Z\d]{11,30}|(?: [A-Z\d]{4}){2,7}(?: [A-Z\d]{1,3})?)"
)
_NOT_DATE_LOOKAHEAD = r"(?!(?<= (?:19|20)\d\d)[-/]\d\d[-/]\d\d)"
# No 16-digit card starts with 0, 1 or 20, so such a group followed by four more is not part of the card number.
_CARD = (
    r"(?!(?:[01]\d|20)\d\d(?:[ -]\d{4}){4})"
    r"(?:\d{13,19}|\d{4}(?: \d{4}){3}|\d{4}(?:-\d{4}){3}|\d{4}[ -]\d{6}[ -]\d{4,5})"
    + _NOT_DATE_LOOKAHEAD
)
# Matches a run of four-digit groups too long for one card, whose last group doesn't start a date or another card format.
DIGIT_GROUP_RUN = rf"\d{{4}}(?:[ -]\d{{4}}{_NOT_DATE_LOOKAHEAD}(?![ -]\d{{6}})){{4,63}}"
_PHONE = (
    r"(?:\+\d{1,3}[ .-]?)?(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}"
    r"|\+\d{8,15}|\+\d{1,3}(?:[ .-]\d{1,2}){4,5}|\+\d{1,3}[ .-]\d{1,4}[ .-](?:\d{6,8}|\d{3,4}[ .-]\d{3,4})"
)

FORMATS = (
    PiiFormat("email", _EMAIL, _read_email, _write_email),
    PiiFormat("iban", _IBAN, _read_iban, _write_iban),
    PiiFormat("card", _CARD, _read_card, _write_card),
    PiiFormat("phone", _PHONE, _read_phone, _write_phone),
    PiiFormat("ssn", r"\d{3}-\d\d-\d{4}", _read_ssn, _write_ssn),
    PiiFormat(
        "ip_address", r"\d{1,3}(?:\.\d{1,3}){3}", _read_ip_address, _write_ip_address
    ),
    PiiFormat("date", "|".join(DATE_LAYOUTS), _read_date, _write_date),
)
