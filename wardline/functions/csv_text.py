"""Parse CSV documents stored in a string column, each with its own header.

Records end with LF or CRLF. A field that starts with a double quote may contain commas, line breaks and
doubled quotes; any other quote is treated as a literal. A leading byte-order mark and blank lines are skipped.
All regex quantifiers are possessive, which keeps matching linear and avoids stack overflows on large files.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    lit,
    octet_length,
    regexp_extract,
    regexp_extract_all,
    replace,
    size,
    split,
    transform,
    when,
)

_QUOTED_CONTENT = r'(?:[^"]++|"")*+'
_FIELD = rf'(?:"{_QUOTED_CONTENT}"?+)?+(?:[^,\r\n]++|\r(?!\n))*+'
_BOM_AND_BLANK_LINES = r"(?:\A\x{FEFF})?+(?:[ \t]*+\r?\n)*+(?![ \t]*+\z)"
_NEXT_RECORD = rf"\G{_BOM_AND_BLANK_LINES}({_FIELD}(?:,{_FIELD})*+)(?:\r?\n|\z)"
_NEXT_FIELD = rf",({_FIELD})"
_QUOTED_FIELD = rf'(?s)\A"({_QUOTED_CONTENT})"?+(.*+)'
_UNTERMINATED_QUOTE = rf'\A(?:{_FIELD},)*+"{_QUOTED_CONTENT}\z'


def extract_first_record(document: Column) -> Column:
    """Return the first raw record, or an empty string if there is none, without scanning the rest."""
    return regexp_extract(coalesce(document, lit("")), _NEXT_RECORD, 1)


def records(document: Column) -> Column:
    """Split a document into raw records, header first. An unterminated quote consumes the rest of the document."""
    return regexp_extract_all(coalesce(document, lit("")), lit(_NEXT_RECORD), 1)


def fields(record: Column) -> Column:
    """Split a record into unquoted field values, preserving whitespace."""
    return when(
        record.contains('"'), transform(_extract_raw_fields(record), _unquote)
    ).otherwise(split(record, ","))


def exceeds_field_limit(record: Column, limit: Column) -> Column:
    """Check whether the record has more than ``limit`` fields, using the comma count as a cheap prefilter."""
    comma_count = octet_length(record) - octet_length(replace(record, lit(",")))
    return (comma_count >= limit) & (size(_extract_raw_fields(record)) > limit)


def ends_inside_quotes(record: Column) -> Column:
    """Check whether the record's last field has an unterminated quote."""
    return record.rlike(_UNTERMINATED_QUOTE)


def _extract_raw_fields(record: Column) -> Column:
    return regexp_extract_all(concat(lit(","), record), lit(_NEXT_FIELD), 1)


def _unquote(field: Column) -> Column:
    unescaped = replace(regexp_extract(field, _QUOTED_FIELD, 1), lit('""'), lit('"'))
    return when(
        field.startswith('"'),
        concat(unescaped, regexp_extract(field, _QUOTED_FIELD, 2)),
    ).otherwise(field)
