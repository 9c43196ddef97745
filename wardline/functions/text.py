"""Normalize missing values, whitespace and admission flags in raw string columns."""

from pyspark.sql import Column
from pyspark.sql.functions import btrim, coalesce, lit, lower, substring, when

# Strings that export tools write for missing values; matching is case- and whitespace-sensitive.
MISSING_MARKERS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

# Placeholder category used in silver for a missing gender, race or department.
MISSING_CATEGORY = "nan"

# The code points with Unicode's White_Space property.
WHITE_SPACE_CODES = (
    *range(0x09, 0x0E),
    0x20,
    0x85,
    0xA0,
    0x1680,
    *range(0x2000, 0x200B),
    0x2028,
    0x2029,
    0x202F,
    0x205F,
    0x3000,
)
WHITE_SPACE = "".join(map(chr, WHITE_SPACE_CODES))

_VISIBLE_ASCII = (b"!", b"~")

# Accepted admission flag values, after trimming and lowercasing.
ADMITTED_VALUES = ("admission", "1", "true", "yes")
NOT_ADMITTED_VALUES = ("not admission", "0", "false", "no")


def is_missing_marker(text: Column) -> Column:
    """Check whether the text exactly matches a missing-value marker."""
    return text.isin(*MISSING_MARKERS)


def null_if_missing_marker(text: Column) -> Column:
    """Replace missing-value markers with null."""
    return when(~is_missing_marker(text), text)


def strip(text: Column) -> Column:
    """Strip leading and trailing Unicode whitespace; ``trim`` alone removes only ASCII spaces."""
    # Trimming by a set of characters is slow, so check the first and last bytes to skip it for most values.
    first_byte, last_byte = (
        substring(text.cast("binary"), position, 1) for position in (1, -1)
    )
    is_trimmed = first_byte.between(*_VISIBLE_ASCII) & last_byte.between(
        *_VISIBLE_ASCII
    )
    return when(is_trimmed, text).otherwise(btrim(text, lit(WHITE_SPACE)))


def to_category(text: Column) -> Column:
    """Trim whitespace and replace null with ``MISSING_CATEGORY``."""
    return coalesce(strip(text), lit(MISSING_CATEGORY))


def normalize_flag(flag: Column) -> Column:
    """Trim and lowercase the admission flag for lookup, replacing null with ``MISSING_CATEGORY``."""
    return lower(to_category(flag))


def flag_to_label(normalized_flag: Column) -> Column:
    """Map a normalized admission flag to 1 or 0, or null if it is unrecognized."""
    return when(normalized_flag.isin(*NOT_ADMITTED_VALUES), 0).when(
        normalized_flag.isin(*ADMITTED_VALUES), 1
    )
