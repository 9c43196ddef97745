"""PII formats: how each is matched, parsed into digits and rendered back to text.

A format's digits and radices encode exactly its valid values, so any permutation of that domain yields a valid value.
"""

import datetime
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    array_position,
    array_repeat,
    array_size,
    coalesce,
    concat,
    concat_ws,
    conv,
    date_add,
    datediff,
    format_string,
    lit,
    pmod,
    regexp_extract,
    regexp_extract_all,
    reverse,
    split,
    substr,
    transform,
    when,
    year,
    zip_with,
)

from wardline.functions.binding import let
from wardline.functions.time_layouts import MONTHS


class PiiFormat(NamedTuple):
    """A text format for one PII type."""

    kind: str
    pattern: str
    read: Callable[[Column], tuple[Column, Column]]
    """Parse a match into digits and their radices. The digits are null if the match is invalid."""
    write: Callable[[Column, Column], Column]
    """Given a match and replacement digits, render the digits in the match's format."""


def replace_matches(text: Column, pattern: str, replacements: Column) -> Column:
    """Replace each match of ``pattern`` with the corresponding element of the ``replacements`` array."""
    segments = zip_with(
        split(text, pattern),
        replacements,
        lambda segment, replacement: concat_ws("", segment, replacement),
    )
    return array_join(segments, "")


def _extract_matches(text: Column, pattern: str) -> Column:
    return regexp_extract_all(text, lit(pattern), 0)


def _extract_numbers(text: Column, pattern: str = r"\d") -> Column:
    return _extract_matches(text, pattern).cast("array<int>")


def _with_decimal_radices(digits: Column) -> tuple[Column, Column]:
    return digits, array_repeat(lit(10), array_size(digits))


def _replace_digits(value: Column, *digits: Column) -> Column:
    return replace_matches(value, r"\d", concat(*digits).cast("array<string>"))


def _with_token_boundaries(pattern: str) -> str:
    """Add lookarounds so the pattern cannot match inside a longer word, decimal fraction or dotted number."""
    return rf"(?<![A-Za-z0-9])(?<!\d\.)(?:{pattern})(?![A-Za-z0-9]|\.\d)"


def _make_band_lookups(
    bands: list[range],
) -> tuple[Callable[[Column], Column], Callable[[Column], Column]]:
    """Return lookups for the start and size of the range containing a number. ``bands`` must be in ascending order."""

    def make_lookup(getter: Callable[[range], int]) -> Callable[[Column], Column]:
        return lambda number: coalesce(
            *[when(number < band.stop, getter(band)) for band in bands]
        )

    return make_lookup(lambda band: band.start), make_lookup(len)


def _email_format() -> PiiFormat:
    """Build the email format. ASCII letters and digits before the top-level domain change within their character class.

    Addresses that differ only in case parse to the same digits.
    """
    char_pattern = r"[A-Za-z0-9](?=.*\.)"
    band_start, band_size = _make_band_lookups(
        [
            range(ord("0"), ord("9") + 1),
            range(ord("A"), ord("Z") + 1),
            range(ord("a"), ord("z") + 1),
        ]
    )

    def to_ascii_codes(value: Column) -> Column:
        return transform(
            _extract_matches(value, char_pattern), lambda character: F.ascii(character)
        )

    def parse(value: Column) -> tuple[Column, Column]:
        return transform(
            to_ascii_codes(value), lambda code: code - band_start(code)
        ), transform(to_ascii_codes(value), band_size)

    def render(value: Column, digits: Column) -> Column:
        return replace_matches(
            value,
            char_pattern,
            zip_with(
                to_ascii_codes(value),
                digits,
                lambda code, digit: F.char(band_start(code) + digit),
            ),
        )

    local_char = r"[\p{L}\d._%+-]"
    domain_char = r"[\p{L}\d-]"
    pattern = rf"(?<![A-Za-z0-9]){local_char}{{1,64}}+@(?:{domain_char}{{1,63}}\.){{1,8}}\p{{L}}{{2,24}}"
    return PiiFormat("email", pattern, parse, render)


def _build_ip_address_format() -> PiiFormat:
    """Build the IPv4 address format, which preserves the number of digits in each octet."""
    band_start, band_size = _make_band_lookups(
        [range(10), range(10, 100), range(100, 256)]
    )

    def parse(value: Column) -> tuple[Column, Column]:
        octets = _extract_numbers(value, r"\d+")
        return transform(octets, lambda octet: octet - band_start(octet)), transform(
            octets, band_size
        )

    def render(value: Column, digits: Column) -> Column:
        octets = zip_with(
            _extract_numbers(value, r"\d+"),
            digits,
            lambda octet, digit: band_start(octet) + digit,
        )
        return array_join(octets.cast("array<string>"), ".")

    octet_pattern = r"(?:25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)"
    return PiiFormat(
        "ip_address",
        _with_token_boundaries(rf"{octet_pattern}(?:\.{octet_pattern}){{3}}"),
        parse,
        render,
    )


def _luhn_remainder(digits: Column) -> Column:
    def apply_weight(digit: Column, position: Column) -> Column:
        return (
            when(position % 2 == 0, digit)
            .when(digit < 5, 2 * digit)
            .otherwise(2 * digit - 9)
        )

    return (
        aggregate(
            transform(reverse(digits), apply_weight),
            lit(0),
            lambda acc, term: acc + term,
        )
        % 10
    )


def _build_long_number_format(pii_type: str, passes_luhn: bool) -> PiiFormat:
    """Build a card or account number format.

    The last digit is chosen to preserve the Luhn remainder, so cards stay valid and other numbers stay invalid.
    """

    def parse(value: Column) -> tuple[Column, Column]:
        digits, radices = _with_decimal_radices(_extract_numbers(value, r"\d(?!$)"))
        return (
            when(
                (_luhn_remainder(_extract_numbers(value)) == 0) == lit(passes_luhn),
                digits,
            ),
            radices,
        )

    def render(value: Column, digits: Column) -> Column:
        check_digit = pmod(
            _luhn_remainder(_extract_numbers(value))
            - _luhn_remainder(array_append(digits, 0)),
            10,
        )
        return _replace_digits(value, digits, array(check_digit))

    return PiiFormat(
        pii_type,
        _with_token_boundaries(
            r"\d{13,19}|\d{4}(?:[ -]\d{4}){3}|\d{4}[ -]\d{6}[ -]\d{5}"
        ),
        parse,
        render,
    )


# European country codes, keyed by IBAN length.
_IBAN_COUNTRIES = {
    15: "NO",
    16: "BE",
    18: "DK|FI|NL",
    19: "SI",
    20: "AT|EE|LT|LU",
    21: "CH|HR|LI|LV",
    22: "BG|DE|GB|IE",
    24: "CZ|ES|RO|SE|SK",
    25: "PT",
    26: "IS|TR",
    27: "FR|GR|IT|MC",
    28: "CY|HU|PL",
    31: "MT",
}


def _build_iban_format() -> PiiFormat:
    """Build the IBAN format, which replaces the digits of the account number (BBAN).

    The check digits are recomputed to preserve the remainder modulo 97, so a valid IBAN stays valid.
    """

    def extract_bban(value: Column) -> Column:
        return substr(value, lit(5))

    def mod97(*parts: Column) -> Column:
        chars = _extract_matches(concat(*parts), r"\w")
        return aggregate(
            chars,
            lit(0),
            lambda acc, char: concat(acc, conv(char, 36, 10)).cast("int") % 97,
        )

    def render(value: Column, digits: Column) -> Column:
        country = value.substr(1, 2)
        new_bban = _replace_digits(extract_bban(value), digits)
        checksum_diff = mod97(extract_bban(value), value.substr(1, 4)) - mod97(
            new_bban, country, lit("02")
        )
        return format_string("%s%02d%s", country, 2 + pmod(checksum_diff, 97), new_bban)

    country_patterns = [
        rf"(?:{codes})\d\d(?: ?[A-Z\d]){{{length - 4}}}"
        for length, codes in _IBAN_COUNTRIES.items()
    ]
    pattern = _with_token_boundaries(
        rf"(?=[A-Z]{{2}}(?!0[01]|99)\d)(?:{'|'.join(country_patterns)})"
    )
    return PiiFormat(
        "iban",
        pattern,
        lambda value: _with_decimal_radices(_extract_numbers(extract_bban(value))),
        render,
    )


def _build_ssn_format() -> PiiFormat:
    """Build the SSN format. Area numbers range from 001 to 899 excluding 666; groups start at 01 and serials at 0001."""

    def parse(value: Column) -> tuple[Column, Column]:
        area, group, serial = (split(value, "-")[i].cast("int") for i in range(3))
        return array(area - 1 - (area > 666).cast("int"), group - 1, serial - 1), lit(
            [898, 99, 9999]
        )

    def render(_: Column, digits: Column) -> Column:
        area = digits[0] + 1 + (digits[0] >= 665).cast("int")
        return format_string("%03d-%02d-%04d", area, digits[1] + 1, digits[2] + 1)

    pattern = _with_token_boundaries(r"(?!000|666|9)\d{3}-(?!00)\d\d-(?!0000)\d{4}")
    return PiiFormat("social_security_number", pattern, parse, render)


def _build_phone_format() -> PiiFormat:
    """Build the phone number format.

    Only the last ten digits are replaced, so a number maps consistently with or without its country code.
    """

    def parse(value: Column) -> tuple[Column, Column]:
        return _with_decimal_radices(_extract_numbers(value, r"\d(?!(?:\D*\d){10})"))

    def render(value: Column, digits: Column) -> Column:
        return _replace_digits(
            value, _extract_numbers(value, r"\d(?=(?:\D*\d){10})"), digits
        )

    north_american = r"(?:\+\d{1,3}[ .-]?)?(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}"
    international = r"\+\d(?:[ ()-]{0,2}\d){7,14}"
    return PiiFormat(
        "phone",
        _with_token_boundaries(f"{north_american}|{international}"),
        parse,
        render,
    )


_MIN_DATE = datetime.date(1900, 1, 1)
# Factors of 73,049, the number of days in the years 1900 to 2099.
_DAY_RADICES = (17, 4297)


def _build_date_format(date_format: str, day: str = r"\d\d?") -> PiiFormat:
    """Build a date format. A given date maps to the same replacement date in every format."""
    field_patterns = {
        "year": r"(?:19|20)\d\d",
        "month": "(?:0?[1-9]|1[0-2])",
        "day": day,
        "name": f"(?:{'|'.join(MONTHS)})",
    }
    template = date_format.replace(".", r"\.")

    def extract_field(value: Column, name: str) -> Column:
        return regexp_extract(
            value,
            "^"
            + template.format(**{**field_patterns, name: f"({field_patterns[name]})"})
            + "$",
            1,
        )

    def parse(value: Column) -> tuple[Column, Column]:
        month = (
            array_position(lit(MONTHS), extract_field(value, "name"))
            if "{name}" in date_format
            else extract_field(value, "month")
        )
        date = concat_ws(
            "-", extract_field(value, "year"), month, extract_field(value, "day")
        ).try_cast("date")

        def to_digits(days: Column) -> Column:
            return when(
                days.isNotNull(),
                array((days / _DAY_RADICES[1]).cast("int"), days % _DAY_RADICES[1]),
            )

        return let(datediff(date, lit(_MIN_DATE)), to_digits), lit(list(_DAY_RADICES))

    def render(_: Column, digits: Column) -> Column:
        date = date_add(lit(_MIN_DATE), digits[0] * _DAY_RADICES[1] + digits[1])
        output_format = date_format.format(
            year="%1$d",
            month="%2$02d",
            day="%3$d" if "{name}" in date_format else "%3$02d",
            name="%4$s",
        )
        return format_string(
            output_format,
            year(date),
            F.month(date),
            F.day(date),
            lit(MONTHS)[F.month(date) - 1],
        )

    return PiiFormat(
        "date",
        rf"(?<![A-Za-z0-9])(?<!\d\.){template.format(**field_patterns)}(?!\.?\d)",
        parse,
        render,
    )


# Order matters: if several formats match at the same position, the first takes precedence.
FORMATS = (
    _email_format(),
    _build_ip_address_format(),
    _build_iban_format(),
    _build_long_number_format("card", passes_luhn=True),
    _build_long_number_format("account_number", passes_luhn=False),
    _build_ssn_format(),
    _build_phone_format(),
    _build_date_format("{year}-{month}-{day}"),
    _build_date_format("{day}-{month}-{year}"),
    _build_date_format("{day}.{month}.{year}"),
    _build_date_format("{month}/{day}/{year}"),
    _build_date_format("{day}/{month}/{year}", day=r"(?:1[3-9]|[23]\d)"),
    _build_date_format("{name} {day}, {year}"),
    _build_date_format("{day} {name} {year}"),
)
PII_TYPES = tuple(dict.fromkeys(pii_format.kind for pii_format in FORMATS))
