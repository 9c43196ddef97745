"""Strict JSON object parsing that preserves each value's JSON type.

``from_json`` is too permissive for request validation: it ignores trailing content after the first value,
and it does not distinguish the number 1 from the string "1". To work around this, every string is prefixed
with a tag, and the document is parsed inside an envelope ending in an untagged sentinel that it cannot forge.
A *token* is the parsed value for one key: a tagged string, or the source text of any other value.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    from_json,
    get,
    left,
    length,
    lit,
    regexp_replace,
    repeat,
    rtrim,
    split,
    substr,
    when,
)

from wardline.functions.binding import let

_STRING_TAG = "~"
_JSON_STRING = r'(?s)"((?:[^"\\]++|\\.)*+"?+)'
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "corrupt",
}
_TAGGED_PLAIN_DECIMAL = rf"\A{_STRING_TAG}[+-]?+(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)\z"
_NUMERAL_PARTS = r"\A([+-]?+)([0-9]*+)\.?+([0-9]*+)[eE]?+(.*+)"
_MAX_LONG_DIGITS = 19

# The parser would round these numbers to doubles or reject them as too long, so they are quoted as untagged strings.
_LOSSY_NUMBER = r"(?=[-.\d]{16}|[-.\d]*+[eE])-?+(?:0|[1-9]\d*+)(?:\.\d++)?+(?:[eE][+-]?+\d++)?+(?=\s*+[,\]}])"
_NEXT_LOSSY_NUMBER = rf'(?s)\G((?:"(?:[^"\\]++|\\.)*+"|[^"\d-]++|(?!{_LOSSY_NUMBER})[-+.\deE]++)*+)({_LOSSY_NUMBER})'
_LOSSY_NUMBER_PREFILTER = r"\d(?:[.\d]{14}|[eE])"


def parse_object(document: Column, keys: Sequence[str]) -> Column:
    """Parse the given keys into a struct of tokens; return null unless the input is exactly one valid JSON object."""
    tagged = regexp_replace(document, _JSON_STRING, f'"{_STRING_TAG}$1')
    with_quoted_numbers = regexp_replace(tagged, _NEXT_LOSSY_NUMBER, '$1"$2"')
    tagged = when(
        document.rlike(_LOSSY_NUMBER_PREFILTER), with_quoted_numbers
    ).otherwise(tagged)
    fields_ddl = ", ".join(f"`{_STRING_TAG}{key}`: string" for key in keys)
    schema = f"items array<struct<{fields_ddl}, end: boolean>>, corrupt string"
    envelope = from_json(
        concat(lit('{"items":['), tagged, lit(',{"end":true}]}')),
        schema,
        _STRICT_JSON_OPTIONS,
    )
    return let(envelope, _unwrap_single_item)


def token(parsed: Column, key: str) -> Column:
    """Return the token for the last occurrence of a top-level key, or null if it is missing or JSON null."""
    return parsed[_STRING_TAG + key]


def as_string(value: Column) -> Column:
    """Return the untagged text if the token is a JSON string, otherwise null."""
    return when(value.startswith(_STRING_TAG), substr(value, lit(len(_STRING_TAG) + 1)))


def as_numeral(value: Column) -> Column:
    """Convert a JSON number, plain decimal string or boolean (1 or 0) token to a numeric string, otherwise null."""
    return (
        when(left(value, lit(1)).between("-", "9"), value)
        .when(value.rlike(_TAGGED_PLAIN_DECIMAL), as_string(value))
        .when(value == "true", "1")
        .when(value == "false", "0")
    )


def parse_exact_long(text: Column) -> Column:
    """Parse a numeric string as a long, or null if fractional or out of range. Works on digits to avoid rounding."""

    def build_long(parts: Column) -> Column:
        sign, integer, fraction, exponent = (parts[i] for i in range(4))
        digits = rtrim(concat(integer, fraction), lit("0"))
        zero_count = (
            when(exponent == "", 0).otherwise(exponent.try_cast("double"))
            + length(integer)
            - length(digits)
        )
        expanded = concat(sign, digits, repeat(lit("0"), zero_count.try_cast("int")))
        return when(digits == "", 0).when(
            zero_count.between(0, _MAX_LONG_DIGITS), expanded.try_cast("long")
        )

    parts = split(regexp_replace(text, _NUMERAL_PARTS, "$1,$2,$3,$4"), ",")
    return when(text.rlike("[.eE]"), let(parts, build_long)).otherwise(
        text.try_cast("long")
    )


def _unwrap_single_item(envelope: Column) -> Column:
    items = envelope["items"]
    return when(envelope["corrupt"].isNull() & get(items, 1)["end"], get(items, 0))
