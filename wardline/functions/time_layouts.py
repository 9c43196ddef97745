"""Parse timezone-naive timestamps using explicit format patterns (layouts).

| Pattern | Meaning |
|---|---|
| ``yyyy``, ``MM``, ``dd``, ``HH``, ``mm``, ``ss`` | exactly one ASCII digit per letter |
| ``M``, ``d``, ``H`` | one or two digits |
| ``MMM`` | a full or three-letter English month name |
| ``a`` | AM or PM; requires an hour from 1 to 12 |
| ``[...]``, ``(...|...)``, ``_`` | an optional section, alternatives, and one or more spaces |
| ``~`` at the start | ignore case and surrounding whitespace |

Spark's built-in parser fails the job on some malformed timezone-naive timestamps, so fields are extracted manually.
"""

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_position,
    coalesce,
    concat,
    left,
    lit,
    lower,
    nullif,
    regexp_replace,
    split,
    try_make_timestamp_ntz,
    when,
    zeroifnull,
)

from wardline.errors import SettingError
from wardline.functions.binding import let
from wardline.functions.text import strip

MONTHS = "January February March April May June July August September October November December".split()

# Common timestamp formats. Month-first parsing applies only when the day-first date is invalid.
COMMON_LAYOUTS = tuple(
    f"~{date_format}(_|T)H:mm[:ss][[ ]a]"
    for date_format in (
        "d-M-yyyy",
        "d/M/yyyy",
        "yyyy-M-d",
        "yyyy/M/d",
        "M-d-yyyy",
        "M/d/yyyy",
        "d MMM yyyy",
        "MMM d, yyyy",
    )
)

_LAYOUT_FIELDS = {
    "yyyy": ("year", "(?!0000)[0-9]{4}"),
    "MMM": ("month", "|".join([*MONTHS, *(month[:3] for month in MONTHS)])),
    "MM": ("month", "[0-9]{2}"),
    "M": ("month", "[0-9]{1,2}"),
    "dd": ("day", "[0-9]{2}"),
    "d": ("day", "[0-9]{1,2}"),
    "HH": ("hour", "[0-9]{2}"),
    "H": ("hour", "[0-9]{1,2}"),
    "mm": ("minute", "[0-9]{2}"),
    "ss": ("second", "[0-5][0-9]"),
    "a": ("half", "[AP]M"),
}
_LAYOUT_SYNTAX = {
    "[": "(?:",
    "]": ")?",
    "(": "(?:",
    ")": ")",
    "|": "|",
    "_": " +",
    "~": "(?i)",
}
_FIXED_WIDTH_FIELDS = ("yyyy", "MM", "dd", "HH", "mm", "ss")
_ISO_SEPARATORS = ("", "-", "-", " ", ":", ":")
_REQUIRED_FIELDS = _FIXED_WIDTH_FIELDS[:-1]


def listed_layouts(listing: str) -> tuple[str, ...]:
    """Split a list of layouts on commas not followed by a space, expanding ``common`` to ``COMMON_LAYOUTS``."""
    items = filter(None, re.split(",(?! )", listing))
    return tuple(
        layout
        for item in items
        for layout in (COMMON_LAYOUTS if item == "common" else [item])
    )


def parse_time(text: Column, layouts: Sequence[str]) -> Column:
    """Parse text as ``timestamp_ntz`` using the first layout that yields a valid timestamp, or return null."""
    return coalesce(*[_parse_layout(text, layout) for layout in layouts])


def _parse_layout(text: Column, layout: str) -> Column:
    tokens = re.findall("|".join([*_LAYOUT_FIELDS, "."]), layout)
    fields = [_LAYOUT_FIELDS[token][0] for token in tokens if token in _LAYOUT_FIELDS]
    if missing := [
        token for token in _REQUIRED_FIELDS if _LAYOUT_FIELDS[token][0] not in fields
    ]:
        raise SettingError(f"The time layout {layout!r} lacks {', '.join(missing)}")
    if len(set(fields)) < len(fields) or sum(map(tokens.count, "[(")) != sum(
        map(tokens.count, "])")
    ):
        raise SettingError(
            f"The time layout {layout!r} repeats a part or leaves a bracket open"
        )
    patterns = {
        token: f"({pattern})" for token, (_, pattern) in _LAYOUT_FIELDS.items()
    } | _LAYOUT_SYNTAX
    regex = (
        r"\A(?:"
        + "".join(patterns.get(token, re.escape(token)) for token in tokens)
        + r")\z"
    )
    if patterns.keys() & tokens <= set(_FIXED_WIDTH_FIELDS):
        return when(text.rlike(regex), _parse_fixed_width(text, layout))
    text = strip(text) if layout.startswith("~") else text
    values = split(
        regexp_replace(text, regex, ",".join(f"${i + 1}" for i in range(len(fields)))),
        ",",
    )
    return when(
        text.rlike(regex), let(values, lambda groups: _build_timestamp(groups, fields))
    )


def _parse_fixed_width(text: Column, layout: str) -> Column:
    """Parse fixed-width fields by position, which avoids a second regex match and supports Spark codegen."""
    iso_parts = []
    for token, separator in zip(_FIXED_WIDTH_FIELDS, _ISO_SEPARATORS):
        if token in layout:
            iso_parts += [
                lit(separator),
                text.substr(layout.index(token) + 1, len(token)),
            ]
    return concat(*iso_parts).try_cast("timestamp_ntz")


def _build_timestamp(values: Column, fields: Sequence[str]) -> Column:
    def get_text(field: str) -> Column:
        return lower(values[fields.index(field)]) if field in fields else lit("")

    def get_int(field: str) -> Column:
        return nullif(get_text(field), lit("")).try_cast("int")

    month_from_name = array_position(
        lit([month[:3].lower() for month in MONTHS]), left(get_text("month"), lit(3))
    )
    month = when(month_from_name > 0, month_from_name.cast("int")).otherwise(
        get_int("month")
    )
    hour_from_am_pm = get_int("hour") % 12 + when(
        get_text("half") == "pm", 12
    ).otherwise(0)
    hour = when(get_text("half") == "", get_int("hour")).when(
        get_int("hour").between(1, 12), hour_from_am_pm
    )
    second = zeroifnull(get_int("second"))
    return try_make_timestamp_ntz(
        get_int("year"), month, get_int("day"), hour, get_int("minute"), second
    )
