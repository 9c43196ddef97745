"""Format-preserving pseudonymisation of PII, using only built-in Spark functions and no shuffle.

A pseudonym depends only on the secret and the value, so a value maps consistently across documents, formats and runs
without a lookup table. Distinct values never collide, and anyone with the secret can reverse the mapping.
"""

import hashlib
from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    get,
    lit,
    regexp_extract_all,
    size,
    struct,
    transform,
    when,
)

from wardline.errors import UnknownNameError
from wardline.functions.binding import let
from wardline.llm.documents import with_passthrough_columns, with_results
from wardline.llm.feistel import permute
from wardline.llm.personal_formats import FORMATS, PII_TYPES, PiiFormat, replace_matches


def pseudonymise(
    docs: DataFrame, secret: str, pii_types: Collection[str] = PII_TYPES
) -> DataFrame:
    """Replace PII in ``text`` with pseudonyms, and add the count ``n_replaced`` and the array ``replaced``.

    The array holds each replacement's ``kind`` and new ``value``, in order. Supported types are email and IPv4
    addresses, phone and social security numbers, IBANs, valid dates from 1900 to 2099, and numbers of 13 to 19 digits
    (``card`` if the Luhn check passes, otherwise ``account_number``). Invalid matches such as 30 February are unchanged.

    Null and empty texts are unchanged and have no replacements. Rows are processed independently and none are dropped.
    The new columns overwrite existing columns with the same names. A key derived from the secret appears in the query
    plan, so restrict access to Spark's logs.
    """
    return _replace(docs, secret, pii_types, inverse=False)


def depseudonymise(
    docs: DataFrame, secret: str, pii_types: Collection[str] = PII_TYPES
) -> DataFrame:
    """Reverse ``pseudonymise``, given the same secret and PII types.

    Days and months are restored with their format's default padding. Slash-separated dates are parsed month-first
    where possible, so a day-first date round-trips only if its pseudonym's day is greater than 12.
    """
    return _replace(docs, secret, pii_types, inverse=True)


def _replace(
    docs: DataFrame, secret: str, pii_types: Collection[str], inverse: bool
) -> DataFrame:
    if not secret or not pii_types:
        raise ValueError("Pseudonyms need a secret and at least one kind")
    if unknown_types := sorted(set(pii_types) - set(PII_TYPES)):
        raise UnknownNameError("kind", unknown_types[0], list(PII_TYPES))
    formats = [pii_format for pii_format in FORMATS if pii_format.kind in pii_types]
    pattern = "|".join(dict.fromkeys(pii_format.pattern for pii_format in formats))
    key = hashlib.sha256(secret.encode()).hexdigest()
    text = col("text")
    # Every format contains a digit or "@", and prefiltering on those is much cheaper than running the full regex.
    matches = when(text.rlike("[0-9@]"), regexp_extract_all(text, lit(pattern), 0))
    permuted_matches = transform(
        matches, lambda value: _permute_match(value, formats, key, inverse)
    )
    docs_with_matches = with_passthrough_columns(docs, "text").withColumn(
        "found", coalesce(permuted_matches, array())
    )
    replacements = F.filter("found", lambda match: match["kind"].isNotNull())
    new_text = when(
        size("found") > 0, replace_matches(text, pattern, col("found.value"))
    ).otherwise(text)
    return with_results(
        docs_with_matches,
        text=new_text,
        n_replaced=size(replacements),
        replaced=replacements,
    )


def _permute_match(
    value: Column, formats: Sequence[PiiFormat], key: str, inverse: bool
) -> Column:
    """Return a match's ``kind`` and permuted ``value``, or a null ``kind`` and the original value if it is invalid."""

    def try_parse(format_index: int, pii_format: PiiFormat) -> Column:
        digits, radices = pii_format.read(value)
        fields = {
            "format": lit(format_index),
            "kind": lit(pii_format.kind),
            "digits": digits,
            "radices": radices,
        }
        parsed = struct(*[field.alias(name) for name, field in fields.items()])
        return when(value.rlike(f"^(?:{pii_format.pattern})$"), parsed)

    def build_replacement(parsed: Column) -> Column:
        def render(digits: Column) -> Column:
            cases = [
                when(parsed["format"] == i, pii_format.write(value, digits))
                for i, pii_format in enumerate(formats)
            ]
            return coalesce(*cases, value)

        digits = permute(
            parsed["digits"],
            parsed["radices"],
            concat(lit(key), parsed["kind"]),
            inverse,
        )
        return struct(parsed["kind"].alias("kind"), let(digits, render).alias("value"))

    parse_results = array(
        *[try_parse(i, pii_format) for i, pii_format in enumerate(formats)]
    )
    return let(
        get(F.filter(parse_results, lambda parsed: parsed["digits"].isNotNull()), 0),
        build_replacement,
    )
